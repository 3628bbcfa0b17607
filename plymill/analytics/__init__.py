"""Piece, game, opening and player analytics over the warehouse tables and the raw archive."""
