"""Deterministic train/holdout split. Every game belongs to exactly one of the two sets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOLDOUT_MODULUS = 5


def is_held_out() -> Column:
    return F.col("src_row") % HOLDOUT_MODULUS == 0
