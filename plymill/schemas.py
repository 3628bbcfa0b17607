"""Table schemas and the codes stored in their columns. No reader in this package uses schema inference."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Codes used in the moves table.
WHITE, BLACK = 1, 2
KING = 1
QUEEN = 2
ROOK = 3
BISHOP = 4
KNIGHT = 5
PAWN = 6
PIECES = (KING, QUEEN, ROOK, BISHOP, KNIGHT, PAWN)
PROMOTION_PIECES = (QUEEN, ROOK, BISHOP, KNIGHT)
KINGSIDE, QUEENSIDE = 1, 2
CHECK, CHECKMATE = 1, 2

# Standard piece values, in pawns.
PIECE_VALUES = {KING: 0, QUEEN: 9, ROOK: 5, BISHOP: 3, KNIGHT: 3, PAWN: 1}
# The piece_costs table stores values in centipawns.
COST_PER_PAWN = 100

# Result strings as they appear in game records.
WHITE_WIN = "1-0"
DRAW = "1/2-1/2"
BLACK_WIN = "0-1"
UNFINISHED = "*"
FINAL_RESULTS = (WHITE_WIN, DRAW, BLACK_WIN)


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_GAMES = schema_of(
    src_row=LongType(),
    event=StringType(),
    white=StringType(),
    black=StringType(),
    result=StringType(),
    utcdate=StringType(),
    utctime=StringType(),
    white_elo=IntegerType(),
    black_elo=IntegerType(),
    eco=StringType(),
    opening=StringType(),
    time_control=StringType(),
    termination=StringType(),
    an=StringType(),
)

# CSV header names of the six columns required for loading.
REQUIRED_HEADERS = ("Event", "Result", "UTCDate", "Opening", "Termination", "AN")
REQUIRED_COLUMNS = tuple(header.lower() for header in REQUIRED_HEADERS)
# Optional archive columns, mapped to their CSV header names.
OPTIONAL_HEADERS = {
    "white": "White",
    "black": "Black",
    "utctime": "UTCTime",
    "white_elo": "WhiteElo",
    "black_elo": "BlackElo",
    "eco": "ECO",
    "time_control": "TimeControl",
}

CSV_LINES = schema_of(file_id=LongType(), line_no=LongType(), line=StringType())

GAMES = schema_of(
    game_id=LongType(),
    event=StringType(),
    result=StringType(),
    utcdate=DateType(),
    opening=StringType(),
    termination=StringType(),
    tournament=BooleanType(),
)

MOVES = schema_of(
    move_id=LongType(),
    game_id=LongType(),
    move_num=ShortType(),
    player=ByteType(),
    move=StringType(),
    castling=ByteType(),
    piece_name=ByteType(),
    capture=BooleanType(),
    pawn_promotion=ByteType(),
    position=ByteType(),
)

GAME_FIXES = StructType(
    schema_of(
        fix_id=LongType(), fixed_at=TimestampNTZType(), withdrawn=BooleanType()
    ).fields
    + GAMES.fields
)

PIECE_COSTS = schema_of(piece_id=LongType(), piece_cost=IntegerType())

SOURCE_GAMES = schema_of(
    game_id=LongType(), **dict.fromkeys(REQUIRED_COLUMNS, StringType())
)

TABLES = {
    "raw_games": RAW_GAMES,
    "csv_lines": CSV_LINES,
    "loaded_games": GAMES,
    "loaded_moves": MOVES,
    "game_fixes": GAME_FIXES,
    "piece_costs": PIECE_COSTS,
    "source_games": SOURCE_GAMES,
}
