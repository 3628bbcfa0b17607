"""Data quality rules. Each rule can list and count its violations, and passes if there are none."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plymill.operators.joins import join_lookup
from plymill.schemas import CHECKMATE
from plymill.sources.scratch import materialize

Models = Mapping[str, DataFrame]
# An aggregate function and its per-row input. The function (sum, min or max) must support multi-stage aggregation.
Measure = tuple[Callable[[Column], Column], Column]


class Rule(ABC):
    @abstractmethod
    def violations(self, df: DataFrame, models: Models) -> DataFrame:
        """Return the violations in ``df``. Cross-model rules look up the other model in ``models``."""


class ValueRule(Rule):
    """A rule on individual values of ``column``. All of a model's value rules are evaluated in one pass."""

    column: str
    # True to count one failure per invalid row, False to count one per distinct invalid value.
    counts_rows: bool

    @abstractmethod
    def concerns(self) -> Column:
        """Return a predicate matching the rows that violate the rule."""


@dataclass(frozen=True)
class NotNull(ValueRule):
    column: str
    counts_rows = True

    def concerns(self) -> Column:
        return F.col(self.column).isNull()

    def violations(self, df: DataFrame, models: Models) -> DataFrame:
        return df.filter(self.concerns())


@dataclass(frozen=True)
class AcceptedValues(ValueRule):
    """Require every non-null value of ``column`` to be in ``values``."""

    column: str
    values: tuple[object, ...]
    counts_rows = False

    def concerns(self) -> Column:
        return ~F.col(self.column).isin(*self.values)

    def violations(self, df: DataFrame, models: Models) -> DataFrame:
        return (
            df.filter(self.concerns())
            .groupBy(self.column)
            .agg(F.count("*").alias("n_rows"))
        )


class GroupRule(Rule):
    """A rule on groups of rows. Rules share a pass if the ``grain`` of one includes those of the others."""

    grain: tuple[str, ...]

    def concerns(self) -> Column:
        """Return a predicate matching the rows that the rule applies to."""
        return F.lit(True)

    @abstractmethod
    def measures(self, row_filter: Column) -> dict[str, Measure]:
        """Return the measures to aggregate per group over the rows matching ``row_filter``."""

    @abstractmethod
    def is_broken_by(self, *aggregates: Column) -> Column:
        """Return whether a group with these aggregated measures violates the rule."""

    def is_broken(self, row_filter: Column) -> Column:
        """Return an aggregate that is true if a group's rows matching ``row_filter`` violate the rule."""
        return self.is_broken_by(
            *(agg_fn(value) for agg_fn, value in self.measures(row_filter).values())
        )

    def violations(self, df: DataFrame, models: Models) -> DataFrame:
        measures = self.measures(F.lit(True))
        aggregates = [
            agg_fn(value).alias(name) for name, (agg_fn, value) in measures.items()
        ]
        aggregated_df = df.filter(self.concerns()).groupBy(*self.grain).agg(*aggregates)
        return aggregated_df.filter(self.is_broken_by(*map(F.col, measures)))


def row_count(row_filter: Column) -> dict[str, Measure]:
    return {"n_rows": (F.sum, row_filter.cast("bigint"))}


@dataclass(frozen=True)
class CountLimit(GroupRule):
    """Allow at most ``limit`` rows matching ``condition``, per ``grain`` group or in the whole model."""

    limit: int
    grain: tuple[str, ...] = ()
    condition: str = "true"

    def concerns(self) -> Column:
        return F.expr(self.condition)

    def measures(self, row_filter: Column) -> dict[str, Measure]:
        return row_count(row_filter)

    def is_broken_by(self, n_rows: Column) -> Column:
        return n_rows > self.limit


class Unique(CountLimit):
    """Require the non-null values of ``column`` to be unique."""

    @property
    def column(self) -> str:
        return self.grain[0]

    def holders(self, df: DataFrame) -> DataFrame:
        """Return all rows with a duplicate value in ``column``."""
        duplicates_df = materialize(
            self.violations(df, {}).withColumnRenamed("n_rows", "count")
        )
        return join_lookup(
            df,
            duplicates_df,
            self.grain,
            "left_semi",
            table_rows=duplicates_df.count(),
            key_counts=duplicates_df,
        )


def unique(column: str) -> Unique:
    return Unique(1, (column,), f"{column} IS NOT NULL")


@dataclass(frozen=True)
class CheckmateIsLast(GroupRule):
    """Forbid moves after a game's first checkmate, as marked by either the position code or a ``#`` suffix."""

    grain: tuple[str, ...] = ("game_id",)

    def measures(self, row_filter: Column) -> dict[str, Measure]:
        ply = F.when(row_filter, F.col("move_num"))
        return {
            "last_move": (F.max, ply),
            "last_position_move": (F.min, F.when(F.col("position") == CHECKMATE, ply)),
            "last_hashtag_move": (F.min, F.when(F.col("move").endswith("#"), ply)),
        }

    def is_broken_by(
        self, last_move: Column, last_position_move: Column, last_hashtag_move: Column
    ) -> Column:
        return F.least(last_position_move, last_hashtag_move) < last_move


class CrossModelRule(Rule):
    """A rule that compares a model with the model named ``other``."""

    other: str


@dataclass(frozen=True)
class Relationship(CrossModelRule):
    """Referential integrity: every non-null value of ``column`` must exist in the other model's ``other_column``."""

    column: str
    other: str
    other_column: str

    @property
    def grain(self) -> tuple[str, ...]:
        return (self.column,)

    def concerns(self) -> Column:
        return F.col(self.column).isNotNull()

    def measures(self, row_filter: Column) -> dict[str, Measure]:
        return row_count(row_filter)

    def orphans(self, keys_df: DataFrame, models: Models) -> DataFrame:
        """Return the rows of ``keys_df`` whose non-null key has no parent. Expects one row per key."""
        parent_keys_df = (
            models[self.other]
            .select(F.col(self.other_column).alias(self.column))
            .distinct()
        )
        return keys_df.filter(self.concerns()).join(
            parent_keys_df, self.column, "left_anti"
        )

    def violations(self, df: DataFrame, models: Models) -> DataFrame:
        """Return orphan rows. Their keys are found first and are usually few enough to join without shuffling ``df``."""
        orphan_keys_df = materialize(
            self.orphans(df.select(self.column).distinct(), models)
        )
        return join_lookup(
            df,
            orphan_keys_df,
            [self.column],
            "left_semi",
            table_rows=orphan_keys_df.count(),
        )


@dataclass(frozen=True)
class EqualRowCount(CrossModelRule):
    """Require equal row counts in both models. The failure count is the absolute difference."""

    other: str

    def counts(self, df: DataFrame, models: Models) -> DataFrame:
        """Return one row with the ``actual`` count of this model and the ``target`` count of the other."""
        union_df = df.select(F.lit(True).alias("own")).union(
            models[self.other].select(F.lit(False))
        )
        return union_df.agg(
            F.count_if("own").alias("actual"), F.count_if(~F.col("own")).alias("target")
        )

    def failure_count(self, df: DataFrame, models: Models) -> DataFrame:
        return self.counts(df, models).select(
            F.abs(F.col("actual") - F.col("target")).alias("failures")
        )

    def violations(self, df: DataFrame, models: Models) -> DataFrame:
        return self.counts(df, models).filter(F.col("actual") != F.col("target"))
