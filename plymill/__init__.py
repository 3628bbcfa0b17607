"""Load, validate and analyse archives of chess games in algebraic notation on Apache Spark."""

__version__ = "0.1.0"
