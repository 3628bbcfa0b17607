"""Pre-load audits of a batch's headers: unmapped events, spelling variants and distribution drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plymill.functions import headers
from plymill.functions.common import first_match
from plymill.ingest.rules import DEFAULT_RULES, LoadRules

DRIFT_COLUMNS = ("event", "result", "opening", "termination", "tournament")


def unmapped_events(
    raw_games: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Return the event spellings that the load maps to null, with their game counts.

    ``suggested_class`` is the class of a known spelling that differs only in case and padding.
    """
    event = F.col("event")
    suggestion = first_match(
        (
            F.lower(F.trim(event)).isin(
                [spelling.strip().lower() for spelling in spellings]
            ),
            name,
        )
        for name, spellings in rules.event_spellings.items()
    )
    unmapped = raw_games.filter(
        event.isNotNull() & headers.event_class(event, rules.event_spellings).isNull()
    )
    return (
        unmapped.groupBy("event")
        .agg(F.count("*").alias("games"))
        .withColumn("suggested_class", suggestion)
    )


def opening_spelling_variants(raw_games: DataFrame) -> DataFrame:
    """Return the opening names that differ from another only in case, padding, accents or Unicode form.

    The load counts each spelling separately, so it drops these games as rare even if the opening is
    common. ``usual_spelling`` is the most frequent spelling, with ties broken by name.
    """
    spellings = (
        raw_games.filter(F.col("opening").isNotNull())
        .groupBy("opening")
        .agg(F.count("*").alias("games"))
    )
    window = Window.partitionBy(F.collate(F.trim("opening"), "UNICODE_CI_AI")).orderBy(
        F.desc("games"), "opening"
    )
    with_canonical = spellings.withColumns(
        {
            "usual_spelling": F.first("opening").over(window),
            "usual_games": F.first("games").over(window),
        }
    )
    return with_canonical.filter(F.col("opening") != F.col("usual_spelling"))


def measure_drift(
    baseline: DataFrame, batch: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS
) -> DataFrame:
    """Measure per-column drift between a batch of games and the baseline. Return no rows if either is empty.

    ``distance`` is the total variation distance: the fraction of the batch that would have to change value
    for the distributions to match. ``new_values`` counts the values absent from the baseline, and
    ``new_games`` counts the games with one of those values.
    """
    combined = baseline.select(F.lit(False).alias("is_new"), *columns).union(
        batch.select(F.lit(True), *columns)
    )
    row_counts = dict(combined.groupBy("is_new").count().collect())
    unpivoted = combined.filter(F.lit(len(row_counts) == 2)).unpivot(
        "is_new",
        [F.col(name).cast("string") for name in columns],
        "column_name",
        "value",
    )
    value_counts = unpivoted.groupBy("column_name", "value").agg(
        F.count_if(~F.col("is_new")).alias("before"), F.count_if("is_new").alias("now")
    )
    frequency_diff = F.abs(
        F.col("now") / row_counts.get(True, 1)
        - F.col("before") / row_counts.get(False, 1)
    )
    is_unseen = F.col("before") == 0
    return value_counts.groupBy("column_name").agg(
        (F.sum(frequency_diff) / 2).alias("distance"),
        F.count_if(is_unseen).alias("new_values"),
        F.sum(F.when(is_unseen, F.col("now")).otherwise(0)).alias("new_games"),
    )
