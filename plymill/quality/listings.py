"""Find the violations of multiple checks of the same rule type in a single scan."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plymill.quality.rules import GroupRule, ValueRule
from plymill.quality.suite import Check


def find_invalid_values(
    df: DataFrame, checks: Mapping[str, Check], *keep_columns: str
) -> DataFrame:
    """Return one row per input row and violated value rule, with the check's ``label`` and a string ``bad_value``."""
    conditions = {label: check.counted_rows() for label, check in checks.items()}
    violations = [
        F.when(
            conditions[label],
            F.struct(
                F.lit(label).alias("label"),
                F.col(check.rule.column).cast("string").alias("bad_value"),
            ),
        )
        for label, check in checks.items()
    ]
    exploded = df.filter(reduce(or_, conditions.values())).select(
        *keep_columns, F.inline(F.array(*violations))
    )
    return exploded.filter(F.col("label").isNotNull())


def count_invalid_values(df: DataFrame, checks: Mapping[str, Check]) -> DataFrame:
    """Count the rows per check and distinct invalid value."""
    return (
        find_invalid_values(df, checks)
        .groupBy("label", "bad_value")
        .agg(F.count("*").alias("n_rows"))
    )


def find_exceeded_limits(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return the groups that exceed a count limit, by ``rule``. Grouping columns outside a rule's grain are null."""

    def find_at_grain(grain: tuple[str, ...]) -> DataFrame:
        grain_checks = [check for check in checks if check.rule.grain == grain]
        counts = (
            df.filter(reduce(or_, (check.counted_rows() for check in grain_checks)))
            .groupBy(*grain)
            .agg(
                *(
                    F.count_if(check.counted_rows()).alias(check.name)
                    for check in grain_checks
                )
            )
        )
        exceeded = [
            F.when(F.col(c.name) > c.rule.limit, F.col(c.name)).alias(c.name)
            for c in grain_checks
        ]
        return counts.unpivot(list(grain), exceeded, "rule", "n_rows").filter(
            F.col("n_rows").isNotNull()
        )

    grains = dict.fromkeys(check.rule.grain for check in checks)
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        map(find_at_grain, grains),
    )


def find_failing_games(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return the ``game_id`` of each game that fails any of the checks. The result may contain duplicates.

    Table-level and cross-table checks are skipped because their failures are not attributed to a game.
    """
    value_conditions = [
        check.counted_rows() for check in checks if isinstance(check.rule, ValueRule)
    ]
    conditions_by_grain = defaultdict(
        list, {("game_id",): [F.bool_or(reduce(or_, value_conditions, F.lit(False)))]}
    )
    for check in checks:
        if isinstance(check.rule, GroupRule) and check.rule.grain:
            grain = tuple(dict.fromkeys(("game_id", *check.rule.grain)))
            conditions_by_grain[grain].append(
                check.rule.is_broken(check.counted_rows())
            )
    failure_dfs = (
        df.groupBy(*grain)
        .agg(reduce(or_, conditions).alias("broken"))
        .filter("broken")
        .select("game_id")
        for grain, conditions in conditions_by_grain.items()
    )
    return reduce(DataFrame.union, failure_dfs)
