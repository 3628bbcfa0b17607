"""Stratified sampling with exact sample sizes, without fully sorting any stratum."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plymill.operators.joins import join_lookup
from plymill.sources.scratch import materialize

_RANDOM_BITS = 52


def stratified_sample(
    df: DataFrame, stratum_col: str, id_col: str, fraction: float, seed: int
) -> DataFrame:
    """Sample ``fraction`` of each stratum, randomly rounding the size up or down, and add ``stratum_rows``.

    Each row's id is hashed with the seed, and the rows with the lowest hashes in each stratum are selected.
    Rows are counted in hash bands that narrow towards the expected cutoff at ``fraction``. Bands below the
    cutoff are selected in full, so only about sqrt(n) rows are ranked in a stratum of size n.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("The fraction must lie between 0 and 1")
    ratio = Fraction(str(fraction)).limit_denominator(10**15)
    sample_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), id_col), 64 - _RANDOM_BITS
    )
    distance = F.col("_draw") - int(ratio * 2**_RANDOM_BITS)
    band = (F.signum(distance) * F.length(F.bin(F.abs(distance)))).cast("int")
    banded_df = df.withColumn("_draw", sample_hash).withColumn("_band", band)

    stratum_window = Window.partitionBy(stratum_col)
    stratum_size = F.sum("_rows").over(stratum_window)
    rounding_offset = F.pmod(
        F.xxhash64(F.lit(seed), stratum_col), F.lit(ratio.denominator)
    )
    scaled_size = stratum_size.cast("decimal(20,0)") * ratio.numerator + rounding_offset
    quota = F.call_function("div", scaled_size, F.lit(ratio.denominator))
    remaining_quota = quota - (
        F.sum("_rows").over(stratum_window.orderBy("_band")) - F.col("_rows")
    )
    bands = materialize(
        banded_df.groupBy(stratum_col, "_band")
        .agg(F.count("*").alias("_rows"))
        .withColumns({"stratum_rows": stratum_size, "_wanted": remaining_quota})
        .filter(F.col("_wanted") > 0)
    )

    candidates = join_lookup(
        banded_df, bands, [stratum_col, "_band"], table_rows=bands.count()
    )
    full_band_salt = F.when(F.col("_wanted") >= F.col("_rows"), F.col(id_col))
    rank = F.row_number().over(
        Window.partitionBy(stratum_col, "_band", full_band_salt).orderBy(
            "_draw", id_col
        )
    )
    sampled_df = candidates.withColumn("_place", rank).filter(
        F.col("_place") <= F.col("_wanted")
    )
    return sampled_df.select(*df.columns, "stratum_rows")
