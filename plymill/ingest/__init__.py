"""Ingest raw game records into the games and moves tables: filtering, cleaning, id assignment and auditing."""
