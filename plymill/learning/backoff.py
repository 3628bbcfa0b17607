"""A backoff classifier that predicts the most frequent label of the longest context prefix seen in training.

A context is a space-separated string of tokens, most important first; backoff drops trailing tokens.
The model is a DataFrame, so neither training nor prediction needs it to fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plymill.functions.movetext import token_count
from plymill.operators.joins import join_lookup
from plymill.sources.scratch import materialize


def fit(examples: DataFrame) -> DataFrame:
    """Fit on ``context`` and ``label`` rows, returning ``prediction`` and ``support`` per ``known`` prefix.

    Ties are broken by the first label in code point order.
    """
    prefix_counts = _explode_backoff_contexts(
        examples.groupBy("context", "label").count()
    )
    label_counts = prefix_counts.groupBy("known", "label").agg(
        F.sum("count").alias("votes")
    )
    top_label = F.min(F.struct(-F.col("votes"), "label"))["label"]
    return label_counts.groupBy("known").agg(
        top_label.alias("prediction"), F.max("votes").alias("support")
    )


def predict(df: DataFrame, model: DataFrame) -> DataFrame:
    """Add the ``prediction`` for each row's ``context``, or null if no prefix of it was seen in training.

    Contexts are deduplicated so that each is looked up only once.
    """
    contexts = materialize(df.groupBy("context").count())
    matches = join_lookup(
        _explode_backoff_contexts(contexts), model, ["known"], table_rows=model.count()
    )
    longest_matches = matches.groupBy("context").agg(
        F.max_by("prediction", "words").alias("prediction")
    )
    return join_lookup(
        df,
        longest_matches,
        ["context"],
        "left",
        table_rows=contexts.count(),
        key_counts=contexts,
    )


def _explode_backoff_contexts(df: DataFrame) -> DataFrame:
    exploded_df = df.withColumn(
        "words", F.explode(F.sequence(F.lit(1), token_count(F.col("context"))))
    )
    return exploded_df.withColumn(
        "known", F.expr("substring_index(context, ' ', words)")
    )
