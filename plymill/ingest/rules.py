"""Configuration for loading games."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from plymill.functions.headers import DATE_FORMAT, EVENT_SPELLINGS

# Maximum number of rows per dashboard table.
DASHBOARD_ROW_LIMIT = 15_000_000

# Row count of a bounded run, also the baseline for the opening threshold.
BOUNDED_RUN_ROWS = 800_000


@dataclass(frozen=True)
class LoadRules:
    """Filter thresholds and header parsing options for a load.

    Attributes:
        longer_than: Exclusive minimum movetext length in characters, including move numbers and result.
        max_length: Inclusive maximum movetext length in characters.
        opening_games: Minimum number of games per opening for every ``per_input_rows`` rows read.
        per_input_rows: Baseline row count for ``opening_games``. None makes the threshold absolute.
        row_cap: Maximum number of rows to read from the start of the source. None reads all rows.
    """

    longer_than: int = 50
    max_length: int = 540
    opening_games: int = 1_500
    per_input_rows: int | None = BOUNDED_RUN_ROWS
    row_cap: int | None = None
    date_format: str = DATE_FORMAT
    event_spellings: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: EVENT_SPELLINGS
    )

    def min_opening_games(self, input_rows: int) -> int:
        """Return the minimum game count for a common opening. Integer ceiling division avoids float rounding errors."""
        if self.per_input_rows is None:
            return self.opening_games
        return -(-self.opening_games * input_rows // self.per_input_rows)


DEFAULT_RULES = LoadRules()
