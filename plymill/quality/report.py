"""Run quality checks in a few shared scans, and report the result of each check."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plymill.operators.concurrent import map_concurrently
from plymill.quality.listings import count_invalid_values
from plymill.quality.rules import (
    EqualRowCount,
    GroupRule,
    Models,
    Relationship,
    ValueRule,
)
from plymill.quality.suite import ERROR, PASS, WARN, Check
from plymill.sources.scratch import Keep, staged
from plymill.sources.tables import create_local_df
from plymill.sources.warehouse import AUDIT, Warehouse

log = logging.getLogger(__name__)

REPORT_TABLE = "quality_report"
_REPORT_SCHEMA = "model string, check_name string, severity string, failures bigint, status string, run_status string"

# These models are simple projections, so rescanning them is cheaper than materializing them.
CHEAP_MODELS = ("staged_games", "staged_moves")


class QualityError(Exception):
    """Raised when at least one check of severity ``error`` fails."""


@dataclass(frozen=True)
class CheckResult:
    check: Check
    failures: int

    @property
    def status(self) -> str:
        return self.check.severity if self.failures else PASS


@dataclass(frozen=True)
class Report:
    outcomes: tuple[CheckResult, ...]

    @property
    def status(self) -> str:
        """The most severe status of any check."""
        statuses = {outcome.status for outcome in self.outcomes}
        return next((status for status in (ERROR, WARN) if status in statuses), PASS)

    def store(self, warehouse: Warehouse) -> DataFrame:
        """Overwrite the report table in the audit layer, and return it."""
        rows = [
            (
                result.check.model,
                result.check.name,
                result.check.severity,
                result.failures,
                result.status,
                self.status,
            )
            for result in self.outcomes
        ]
        warehouse.store(
            AUDIT, REPORT_TABLE, create_local_df(warehouse.spark, rows, _REPORT_SCHEMA)
        )
        return warehouse.read(AUDIT, REPORT_TABLE)

    def raise_on_errors(self) -> None:
        """Raise ``QualityError`` if any check of severity ``error`` failed. Warnings do not raise."""
        failed = [
            f"{result.check.model} {result.check.name}"
            for result in self.outcomes
            if result.status == ERROR
        ]
        if failed:
            raise QualityError(
                f"{len(failed)} of {len(self.outcomes)} checks failed: {', '.join(failed)}"
            )


def run_checks(
    spark: SparkSession, checks: Sequence[Check], read_model: Callable[[str], DataFrame]
) -> Report:
    """Count each check's failures in one Spark query per model. Only the counts are collected to the driver."""
    if len({(check.model, check.name) for check in checks}) < len(checks):
        raise ValueError("The checks of a model need different names")

    def count_failures(model: str) -> dict[str, int]:
        model_checks = [check for check in checks if check.model == model]
        other_models = {
            name: read_model(name)
            for check in model_checks
            for name in check.other_models
        }
        with ExitStack() as stack:
            counts = _count_model_failures(
                model,
                read_model(model),
                model_checks,
                other_models,
                lambda df: stack.enter_context(staged(df)),
            )
            return dict(
                reduce(DataFrame.union, counts)
                .toDF("check", "n")
                .dropna()
                .groupBy("check")
                .sum("n")
                .collect()
            )

    models = sorted({check.model for check in checks})
    failures = dict(
        zip(models, map_concurrently(spark, count_failures, models), strict=True)
    )
    report = Report(
        tuple(
            CheckResult(check, failures[check.model].get(check.name, 0))
            for check in checks
        )
    )
    log.info("Ran %d checks: %s", len(checks), report.status)
    return report


def _count_model_failures(
    model: str,
    df: DataFrame,
    checks: Sequence[Check],
    other_models: Models,
    materialize: Keep,
) -> Iterator[DataFrame]:
    """Yield (check name, failure count) DataFrames, using one scan for all value rules and one per finest grain."""
    df = df if model in CHEAP_MODELS else materialize(df)
    if value_checks := {
        check.name: check for check in checks if isinstance(check.rule, ValueRule)
    }:
        counts_rows = F.col("label").isin(
            [name for name, check in value_checks.items() if check.rule.counts_rows]
        )
        yield count_invalid_values(df, value_checks).select(
            "label", F.when(counts_rows, F.col("n_rows")).otherwise(1)
        )

    group_checks = [
        check for check in checks if isinstance(check.rule, GroupRule | Relationship)
    ]
    while group_checks:
        finest_grain = max((check.rule.grain for check in group_checks), key=len)
        covered_checks = [
            check
            for check in group_checks
            if set(check.rule.grain) <= set(finest_grain)
        ]
        yield from _count_group_failures(
            df, finest_grain, covered_checks, other_models, materialize
        )
        group_checks = [check for check in group_checks if check not in covered_checks]

    for check in checks:
        if isinstance(check.rule, EqualRowCount):
            yield check.rule.failure_count(df.filter(check.where), other_models).select(
                F.lit(check.name), "failures"
            )


def _count_group_failures(
    df: DataFrame,
    finest_grain: tuple[str, ...],
    checks: Sequence[Check],
    other_models: Models,
    materialize: Keep,
) -> Iterator[DataFrame]:
    """Yield failure counts by aggregating all measures at the finest grain and rolling up to each check's grain."""
    measures = {
        check: {
            f"{name}_{index}": measure
            for name, measure in check.rule.measures(check.counted_rows()).items()
        }
        for index, check in enumerate(checks)
    }
    aggs = [
        agg_fn(value).alias(name)
        for specs in measures.values()
        for name, (agg_fn, value) in specs.items()
    ]
    summary = (
        df.filter(reduce(or_, (check.counted_rows() for check in checks)))
        .groupBy(*finest_grain)
        .agg(*aggs)
    )
    grains = dict.fromkeys(check.rule.grain for check in checks)
    # A table-level row count alone does not justify materializing the summary.
    summary = materialize(summary) if sum(map(bool, grains)) > 1 else summary

    for grain in grains:
        grain_checks = [check for check in checks if check.rule.grain == grain]
        rollup_aggs = [
            agg_fn(F.col(name)).alias(name)
            for c in grain_checks
            for name, (agg_fn, _) in measures[c].items()
        ]
        groups = (
            summary
            if grain == finest_grain
            else summary.groupBy(*grain).agg(*rollup_aggs)
        )
        failure_labels = []
        for check in grain_checks:
            if isinstance(check.rule, Relationship):
                yield check.rule.orphans(groups, other_models).select(
                    F.lit(check.name), *measures[check]
                )
            else:
                failure_labels.append(
                    F.when(
                        check.rule.is_broken_by(*map(F.col, measures[check])),
                        check.name,
                    )
                )
        if failure_labels:
            yield groups.select(F.explode(F.array(*failure_labels)), F.lit(1))
