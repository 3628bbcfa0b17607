"""The five load filters. Order matters: opening counts are computed after the first three."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plymill.functions import movetext
from plymill.functions.common import first_match
from plymill.ingest.rules import DEFAULT_RULES, LoadRules
from plymill.operators.joins import join_lookup
from plymill.schemas import UNFINISHED
from plymill.sources.scratch import materialize

# Terminations unrelated to gameplay, and the tag that marks an engine evaluation.
VOID_TERMINATIONS = ("Abandoned", "Rules infraction")
SCORE_TAG = "[%eval"

# Maps each filter to its rejection reason, in evaluation order.
FILTER_REASONS = {
    "finished": "unfinished",
    "min_length": "too_short",
    "unannotated": "annotated",
    "common_openings": "rare_opening",
    "max_length": "too_long",
}


def is_finished() -> Column:
    """Check that a game is neither unfinished nor void. An unknown result or termination does not reject it."""
    is_void = (F.col("result") == UNFINISHED) | F.col("termination").isin(
        *VOID_TERMINATIONS
    )
    return ~is_void.eqNullSafe(True)


def is_long_enough(rules: LoadRules = DEFAULT_RULES) -> Column:
    return F.col("an").isNotNull() & movetext.is_longer_than(
        F.col("an"), rules.longer_than
    )


def is_unannotated() -> Column:
    return ~F.col("an").contains(SCORE_TAG)


def is_short_enough(rules: LoadRules = DEFAULT_RULES) -> Column:
    return ~movetext.is_longer_than(F.col("an"), rules.max_length)


def is_eligible(rules: LoadRules = DEFAULT_RULES) -> Column:
    """Check whether a game passes the first three filters and is therefore included in the opening counts."""
    return is_finished() & is_long_enough(rules) & is_unannotated()


def with_rejection_reason(
    raw_df: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Add the rejection ``reason`` from the first filter that a game fails, or null if it passes all of them."""
    return reject_rare_openings(with_row_rejection_reason(raw_df, rules), rules)


def with_row_rejection_reason(
    raw_df: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Add the rejection ``reason`` from the four row-level filters. Supports streaming DataFrames."""
    conditions = {
        "finished": is_finished(),
        "min_length": is_long_enough(rules),
        "unannotated": is_unannotated(),
        "max_length": is_short_enough(rules),
    }
    return raw_df.withColumn(
        "reason",
        first_match((~cond, FILTER_REASONS[name]) for name, cond in conditions.items()),
    )


def reject_rare_openings(
    flagged_df: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Flag rare openings in the output of ``with_row_rejection_reason``, using dataset-wide counts.

    At most ``input_rows / threshold`` openings can be common (533 by default, at any scale), so they
    are broadcast to avoid shuffling the games.
    """
    input_rows = flagged_df.count()
    threshold = rules.min_opening_games(input_rows)
    if threshold <= 1:
        return flagged_df
    opening_counts = (
        flagged_df.filter(passed("unannotated"))
        .groupBy("opening")
        .agg(F.count("*").alias("_games"))
    )
    common_openings = materialize(opening_counts.filter(F.col("_games") >= threshold))
    joined_df = join_lookup(
        flagged_df,
        common_openings,
        ["opening"],
        "left",
        table_rows=input_rows // threshold,
    )
    is_rare = (
        passed("unannotated") & F.col("opening").isNotNull() & F.col("_games").isNull()
    )
    reason = F.when(is_rare, FILTER_REASONS["common_openings"]).otherwise(
        F.col("reason")
    )
    return joined_df.withColumn("reason", reason).drop("_games")


def passes_filters() -> Column:
    """Check whether a game passed all filters, based on its ``reason`` column."""
    return F.col("reason").isNull()


def passed(last_filter: str) -> Column:
    """Check whether a game passed the filters up to and including ``last_filter``, based on its ``reason`` column."""
    filter_names = list(FILTER_REASONS)
    rejection_reasons = [
        FILTER_REASONS[name]
        for name in filter_names[: filter_names.index(last_filter) + 1]
    ]
    return ~F.coalesce("reason", F.lit("")).isin(rejection_reasons)
