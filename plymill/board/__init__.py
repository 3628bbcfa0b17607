"""Analyses that require board state: move legality, captured pieces, positions and game repair."""
