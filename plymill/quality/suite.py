"""Data quality check definitions for the five models."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plymill import schemas as codes
from plymill.functions.headers import EVENT_SPELLINGS
from plymill.ingest.rules import DASHBOARD_ROW_LIMIT
from plymill.quality import rules
from plymill.quality.rules import AcceptedValues, CountLimit, Models, Rule

PASS, WARN, ERROR = "pass", "warn", "error"

# Tags for selecting checks.
COMPLETENESS = "completeness"
KEYS = "keys"
DOMAINS = "domains"
SIZE = "size"
MOVE_RULES = "move_rules"
GAME_LIMITS = "game_limits"
GAME_END = "game_end"


@dataclass(frozen=True)
class Check:
    """A rule applied to the rows of ``model`` that match the SQL condition ``where``."""

    model: str
    name: str
    rule: Rule
    tags: tuple[str, ...] = ()
    severity: str = ERROR
    where: str = "true"

    @property
    def other_models(self) -> tuple[str, ...]:
        return (self.rule.other,) if isinstance(self.rule, rules.CrossModelRule) else ()

    def counted_rows(self) -> Column:
        """Combine the ``where`` condition with the row predicate of a value or group rule."""
        return F.expr(self.where) & self.rule.concerns()

    def violations(self, models: Models) -> DataFrame:
        return self.rule.violations(models[self.model].filter(self.where), models)


# Accepted values for each column.
GAME_DOMAINS = {
    "event": tuple(EVENT_SPELLINGS),
    "result": codes.FINAL_RESULTS,
    "termination": ("Normal", "Time forfeit"),
}
_PLAYERS = (codes.WHITE, codes.BLACK)
_WINGS = (codes.KINGSIDE, codes.QUEENSIDE)
MOVE_DOMAINS = {
    "player": _PLAYERS,
    "castling": (0, *_WINGS),
    "piece_name": codes.PIECES,
    "pawn_promotion": (0, *codes.PROMOTION_PIECES),
    "position": (0, codes.CHECK, codes.CHECKMATE),
}
_PAIR_DOMAINS = {
    "player": _PLAYERS,
    "castling": _WINGS,
    "next_player": _PLAYERS,
    "next_castling": _WINGS,
}

# Per-game limits: each side has 15 capturable pieces, 8 pawns and one king.
MAX_CAPTURES_PER_SIDE = 15
MAX_CAPTURES = 30
MAX_CASTLINGS = 2
MAX_PROMOTIONS = 16
MAX_CHECKMATES = 1

_REQUIRED_GAME_COLUMNS = ("game_id", "event", "result", "opening", "tournament")


def _column_checks(
    model: str,
    key: str,
    required_columns: Iterable[str],
    domains: Mapping[str, tuple],
    domain_severity: str = ERROR,
) -> list[Check]:
    return [
        Check(model, f"unique:{key}", rules.unique(key), (KEYS,)),
        *(
            Check(model, f"not_null:{name}", rules.NotNull(name), (COMPLETENESS,))
            for name in required_columns
        ),
        *(
            Check(
                model,
                f"accepted_values:{name}",
                AcceptedValues(name, values),
                (DOMAINS,),
                domain_severity,
            )
            for name, values in domains.items()
        ),
    ]


def _move_rule_check(
    name: str, where: str, column: str, *values: object, severity: str = ERROR
) -> Check:
    return Check(
        "staged_moves",
        name,
        AcceptedValues(column, values),
        (MOVE_RULES,),
        severity,
        where,
    )


def _game_limit_check(
    name: str, condition: str, limit: int, *extra_group_keys: str
) -> Check:
    return Check(
        "staged_moves",
        name,
        CountLimit(limit, ("game_id", *extra_group_keys), condition),
        (GAME_LIMITS,),
    )


SUITE: tuple[Check, ...] = (
    *_column_checks(
        "staged_games", "game_id", _REQUIRED_GAME_COLUMNS, GAME_DOMAINS, WARN
    ),
    Check(
        "staged_games", "row_limit:game_id", CountLimit(DASHBOARD_ROW_LIMIT), (SIZE,)
    ),
    *_column_checks("staged_moves", "move_id", codes.MOVES.names, MOVE_DOMAINS),
    Check(
        "staged_moves", "row_limit:move_id", CountLimit(DASHBOARD_ROW_LIMIT), (SIZE,)
    ),
    Check(
        "staged_moves",
        "relationships:game_id",
        rules.Relationship("game_id", "staged_games", "game_id"),
        (KEYS,),
    ),
    # Cross-column consistency checks based on the rules of chess.
    _move_rule_check("white_moves_first", "move_num = 1", "player", codes.WHITE),
    _move_rule_check(
        "knight_or_pawn_first", "move_num = 1", "piece_name", codes.KNIGHT, codes.PAWN
    ),
    _move_rule_check("only_king_castles", f"piece_name != {codes.KING}", "castling", 0),
    _move_rule_check(
        "only_pawn_promotes", f"piece_name != {codes.PAWN}", "pawn_promotion", 0
    ),
    _move_rule_check("castling_never_captures", "castling != 0", "capture", False),
    _move_rule_check(
        "king_gives_no_check",
        f"piece_name = {codes.KING} AND castling = 0",
        "position",
        0,
        severity=WARN,
    ),
    _game_limit_check(
        "captures_per_player", "capture", MAX_CAPTURES_PER_SIDE, "player"
    ),
    _game_limit_check("captures_per_game", "capture", MAX_CAPTURES),
    _game_limit_check("castlings_per_game", "castling != 0", MAX_CASTLINGS),
    _game_limit_check("promotions_per_game", "pawn_promotion != 0", MAX_PROMOTIONS),
    _game_limit_check("one_checkmate", f"position = {codes.CHECKMATE}", MAX_CHECKMATES),
    Check("staged_moves", "checkmate_is_last", rules.CheckmateIsLast(), (GAME_END,)),
    *_column_checks(
        "mirror_castling",
        "game_id",
        ("game_id", "move_num", "next_move_num", *_PAIR_DOMAINS),
        _PAIR_DOMAINS,
    ),
    *_column_checks(
        "win_with_fewer_captures", "game_id", _REQUIRED_GAME_COLUMNS, GAME_DOMAINS, WARN
    ),
    *_column_checks(
        "winning_last_move",
        "game_id",
        ("game_id", "game_length", "move", "piece_name"),
        {"piece_name": codes.PIECES},
    ),
    Check(
        "winning_last_move",
        "equal_rowcount",
        rules.EqualRowCount("staged_games"),
        (SIZE,),
    ),
)


def select_checks(
    models: Collection[str] = (),
    tags: Collection[str] = (),
    checks: Collection[Check] = SUITE,
) -> list[Check]:
    """Return the checks on any of ``models`` that have any of ``tags``. An empty filter matches all checks."""
    unknown = {*models, *tags} - {
        label for check in checks for label in (check.model, *check.tags)
    }
    if unknown:
        raise ValueError(f"No check has the model or tag {', '.join(sorted(unknown))}")
    return [
        check
        for check in checks
        if (not models or check.model in models)
        and (not tags or not set(tags).isdisjoint(check.tags))
    ]
