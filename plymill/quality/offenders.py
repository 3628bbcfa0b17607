"""List the games and moves that fail quality checks, in a single table for all rule types."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plymill.quality import listings
from plymill.quality.report import CHEAP_MODELS
from plymill.quality.rules import (
    CountLimit,
    EqualRowCount,
    Models,
    Relationship,
    Unique,
    ValueRule,
)
from plymill.quality.suite import Check
from plymill.sources.scratch import materialize
from plymill.sources.tables import create_empty_df
from plymill.sources.warehouse import AUDIT, Warehouse

FAILURES_TABLE = "quality_failures"
_FAILURES_SCHEMA = "model string, check_name string, severity string, game_id bigint, move_id bigint, bad_value string, n_rows bigint"


def list_failures(
    spark: SparkSession, checks: Sequence[Check], read_model: Callable[[str], DataFrame]
) -> DataFrame:
    """Return one row per check and violation. A check appears if and only if it fails in ``run_checks``.

    A violation is identified by ``game_id``, ``move_id`` and ``bad_value``, each null if it does not apply
    to the rule. ``n_rows`` is the number of affected rows in the model.
    """
    schema = StructType.fromDDL(_FAILURES_SCHEMA)
    failure_dfs = [create_empty_df(spark, schema)]
    for model in dict.fromkeys(check.model for check in checks):
        model_checks = [check for check in checks if check.model == model]
        df = (
            read_model(model)
            if model in CHEAP_MODELS
            else materialize(read_model(model))
        )
        models = {
            name: read_model(name)
            for check in model_checks
            for name in check.other_models
        } | {model: df}
        severities = F.create_map(
            *(
                F.lit(text)
                for check in model_checks
                for text in (check.name, check.severity)
            )
        )
        labels = {"model": F.lit(model), "severity": severities[F.col("check_name")]}
        failure_dfs.append(
            _union_by_name(
                list(_list_model_failures(df, model_checks, models))
            ).withColumns(labels)
        )
    return _union_by_name(failure_dfs).select(*schema.names)


def store_failures(
    warehouse: Warehouse,
    checks: Sequence[Check],
    read_model: Callable[[str], DataFrame],
) -> DataFrame:
    """Overwrite the failures table, stored alongside the report in the audit layer, and return it."""
    warehouse.store(
        AUDIT, FAILURES_TABLE, list_failures(warehouse.spark, checks, read_model)
    )
    return warehouse.read(AUDIT, FAILURES_TABLE)


def _list_model_failures(
    df: DataFrame, checks: Sequence[Check], models: Models
) -> Iterator[DataFrame]:
    """Yield a model's failures. Value rules share one scan, as do count limits with the same grain."""
    id_columns = [name for name in ("game_id", "move_id") if name in df.columns]
    value_checks = {
        check.name: check for check in checks if isinstance(check.rule, ValueRule)
    }
    limit_checks = [
        check for check in checks if type(check.rule) is CountLimit and check.rule.grain
    ]
    if value_checks:
        violations = listings.find_invalid_values(df, value_checks, *id_columns)
        yield _count_by(
            violations, F.col("label").alias("check_name"), *id_columns, "bad_value"
        )
    if limit_checks:
        exceeded = listings.find_exceeded_limits(df, limit_checks).withColumnRenamed(
            "rule", "check_name"
        )
        player = F.col("player") if "player" in exceeded.columns else F.lit(None)
        yield exceeded.withColumn("bad_value", player.cast("string"))
    for check in checks:
        if check.name not in value_checks and check not in limit_checks:
            yield _list_check_failures(check, models, id_columns).withColumn(
                "check_name", F.lit(check.name)
            )


def _list_check_failures(
    check: Check, models: Models, id_columns: Sequence[str]
) -> DataFrame:
    match check.rule:
        case Unique(column=column):
            duplicates = check.rule.holders(models[check.model].filter(check.where))
            return _count_by(
                duplicates, *id_columns, F.col(column).cast("string").alias("bad_value")
            )
        case Relationship(column=column):
            return _count_by(
                check.violations(models),
                *id_columns,
                F.col(column).cast("string").alias("bad_value"),
            )
        case CountLimit():
            return check.violations(models)
        case EqualRowCount():
            return check.violations(models).select(F.col("actual").alias("n_rows"))
        case _:
            return check.violations(models).select("game_id", F.lit(1).alias("n_rows"))


def _count_by(df: DataFrame, *columns: Column | str) -> DataFrame:
    return df.groupBy(*columns).agg(F.count("*").alias("n_rows"))


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
