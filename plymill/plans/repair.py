"""Rewrite the moves table, deduplicating plies and recomputing the codes from each move token."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plymill.functions import notation
from plymill.models.plies import deduplicate_plies
from plymill.sources.warehouse import MARTS, MOVES_TABLE, Warehouse


@dataclass(frozen=True)
class RepairReport:
    """The number of duplicate rows dropped, and one row per corrected column of each retained move."""

    dropped_rows: int
    corrections: DataFrame


def repair_moves(warehouse: Warehouse) -> RepairReport:
    """Repair the published moves table. Readers see the old version until the new one is complete."""
    original = warehouse.read(MARTS, MOVES_TABLE)
    warehouse.moves.replace(
        deduplicate_plies(original).withColumns(_expected_codes()), regroup=True
    )
    repaired = warehouse.moves.read()
    report = RepairReport(
        dropped_rows=original.count() - repaired.count(),
        corrections=find_incorrect_codes(original)
        .distinct()
        .join(repaired.select("move_id"), "move_id"),
    )
    warehouse.publish(MARTS, MOVES_TABLE, warehouse.moves)
    warehouse.record("repair", {"surplus_rows_dropped": report.dropped_rows})
    return report


def find_incorrect_codes(moves: DataFrame) -> DataFrame:
    """Return one row per input row and code that differs from the value derived from its ply number and token."""
    expected_codes = _expected_codes()
    with_expected = moves.withColumns(
        {f"true_{name}": code for name, code in expected_codes.items()}
    )
    mismatches = {
        name: ~F.col(name).eqNullSafe(F.col(f"true_{name}")) for name in expected_codes
    }
    comparisons = [
        F.struct(
            F.lit(name).alias("column_name"),
            "game_id",
            F.col(name).cast("tinyint").alias("old_value"),
            F.col(f"true_{name}").cast("tinyint").alias("new_value"),
        )
        for name in expected_codes
    ]
    exploded = with_expected.filter(reduce(or_, mismatches.values())).select(
        "move_id", F.inline(F.array(*comparisons))
    )
    return exploded.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))


def _expected_codes() -> dict[str, Column]:
    return {
        "player": notation.player(F.col("move_num")),
        **notation.move_codes(F.col("move")),
    }
