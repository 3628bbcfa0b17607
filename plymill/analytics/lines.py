"""Opening tree, minimax and novelty detection over lines (prefixes of a game's plies)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plymill.analytics.archive import with_plies
from plymill.functions import movetext, results
from plymill.functions.common import with_pushdown_barrier
from plymill.operators.joins import join_lookup
from plymill.operators.numbering import KeyRanges
from plymill.sources.scratch import materialize

MAX_DEPTH = 20
MIN_GAMES = 5

_MIN_GAMES_PER_RANGE = 1_000
_LEVELS_PER_BAND = 4
# Depths at which a game's prefix is checked for uniqueness.
_PROBE_DEPTHS = (6, 10, 16, 24, 40, 64)
_LINE_HASH_COLUMNS = ("line_high", "line_low")


def opening_tree(
    raw: DataFrame, max_depth: int = MAX_DEPTH, min_games: int = MIN_GAMES
) -> DataFrame:
    """Count outcomes for each line of up to ``max_depth`` plies played in at least ``min_games`` decided games."""
    # The trailing space keeps games that share a line contiguous when sorted by text.
    sort_key = F.concat(movetext.line(F.col("plies"), max_depth), F.lit(" ")).alias(
        "text"
    )
    games = materialize(
        with_plies(raw.filter(results.is_decided()), at_least=1).select(
            sort_key, "src_row", "result"
        )
    )
    prefix_plies = _truncate_to_frequent_prefix(games, min_games).select(
        "result", "start", F.posexplode("start").alias("at", "move")
    )
    outcome_counts = prefix_plies.groupBy(
        movetext.line(F.col("start"), F.col("at") + 1).alias("line")
    ).agg(*results.count_outcomes())
    return outcome_counts.filter(F.col("games") >= min_games).select(
        "line",
        movetext.token_count(F.col("line")).alias("depth"),
        F.substring_index("line", " ", -1).alias("move"),
        *results.OUTCOME_COUNT_COLUMNS,
    )


def minimax(tree: DataFrame) -> DataFrame:
    """Compute the minimax value (white's score) and best move for each node of an opening tree.

    Leaves keep their own score. Ties are broken by highest game count, then by move name. The tree is
    processed bottom-up in bands of a few levels. One shuffle per band co-locates each subtree rooted at
    the band's top level; these subtrees are bounded in size.
    """
    null_best_move = F.lit(None).cast("string").alias("best_move")
    nodes = materialize(
        tree.select(
            "line",
            "depth",
            "move",
            "games",
            results.white_score().alias("value"),
            null_best_move,
        )
    )
    depth = F.col("depth")
    max_depth = nodes.agg(F.max("depth")).first()[0] or 1
    frontier = nodes.filter(depth == max_depth)
    evaluated_bands = []
    while max_depth > 1:
        min_depth = max(max_depth - _LEVELS_PER_BAND, 1)
        band = nodes.filter(depth.between(min_depth, max_depth - 1)).union(frontier)
        band = band.withColumn(
            "trunk", F.substring_index("line", " ", min_depth)
        ).repartition("trunk")
        band = materialize(
            reduce(
                _propagate_minimax_values, range(max_depth - 1, min_depth - 1, -1), band
            ).drop("trunk")
        )
        evaluated_bands.append(band.filter(depth > min_depth))
        frontier = band.filter(depth == min_depth)
        max_depth = min_depth
    return reduce(DataFrame.union, evaluated_bands, frontier).select(
        "line", "depth", "value", "best_move"
    )


def opening_novelties(raw: DataFrame) -> DataFrame:
    """For each game, return the length of its longest previously seen line, that line's first game, and the new move.

    The games form a prefix tree in which each branch's ``owner`` is the earliest game to play it. A game's
    novelty is the branch where it is the earliest game, but was not the earliest for the parent line.
    """
    games = materialize(
        _truncate_to_unique_prefix(
            with_plies(raw, at_least=1).select("src_row", "plies")
        )
    )
    branches = materialize(
        _explode_line_prefixes(games)
        .groupBy(*_LINE_HASH_COLUMNS, "depth", "move")
        .agg(F.min("src_row").alias("owner"), F.count("*").alias("count"))
        .withColumn(
            "line_owner", F.min("owner").over(Window.partitionBy(*_LINE_HASH_COLUMNS))
        )
        .filter("depth = 0 OR owner > line_owner OR (move IS NULL AND count > 1)")
    )
    novelties = branches.filter(
        "move IS NOT NULL AND (depth = 0 OR owner > line_owner)"
    ).select(
        F.col("owner").alias("src_row"),
        F.col("depth").alias("known_plies"),
        F.when(F.col("depth") > 0, F.col("line_owner")).alias("first_src_row"),
        F.col("move").alias("novelty"),
    )
    end_markers = branches.filter(F.col("move").isNull())
    games_without_novelty = join_lookup(
        _hash_full_lines(games), end_markers, _LINE_HASH_COLUMNS, key_counts=end_markers
    ).filter("src_row > line_owner")
    return novelties.union(
        games_without_novelty.select("src_row", "depth", "line_owner", "move")
    )


def _truncate_to_frequent_prefix(games: DataFrame, min_games: int) -> DataFrame:
    """Truncate each game to ``start``, its longest prefix that could occur in at least ``min_games`` games.

    No frequent prefix is lost: in sorted order, a game must share it with the row ``min_games // 2`` before
    or after it. Games too close to a range boundary for this comparison are not truncated.
    """
    ranges = KeyRanges.of(games, ["text", "src_row"], min_rows=_MIN_GAMES_PER_RANGE)
    partitioned = games.withColumn(
        "range", with_pushdown_barrier(ranges.index())
    ).repartitionById(ranges.count, "range")
    range_window = Window.partitionBy("range").orderBy("text")
    neighbours = {
        "earlier": F.lag("plies", min_games // 2),
        "later": F.lead("plies", min_games // 2),
    }
    with_neighbours = partitioned.withColumn(
        "plies", F.split(F.rtrim("text"), " ")
    ).withColumns(
        {name: neighbour.over(range_window) for name, neighbour in neighbours.items()}
    )

    def common_prefix_length(neighbour_column: str) -> Column:
        first_mismatch = F.array_position(
            F.zip_with("plies", neighbour_column, lambda a, b: a.eqNullSafe(b)), False
        )
        return F.coalesce(F.nullif(first_mismatch, F.lit(0)) - 1, F.size("plies"))

    prefix = F.slice(
        "plies", 1, F.greatest(*map(common_prefix_length, neighbours)).cast("int")
    )
    return with_neighbours.select(
        "result", with_pushdown_barrier(prefix).alias("start")
    )


def _propagate_minimax_values(band: DataFrame, depth: int) -> DataFrame:
    """Update each node at ``depth`` with the value and move of its best child."""
    loss = -F.col("value") if depth % 2 == 0 else F.col("value")
    sort_key = F.struct(
        loss.alias("loss"), (-F.col("games")).alias("rarity"), "move", "value"
    )
    subtree_window = Window.partitionBy("trunk", F.substring_index("line", " ", depth))
    best_child = F.min(F.when(F.col("depth") == depth + 1, sort_key)).over(
        subtree_window
    )
    updates = {
        "value": F.coalesce("best.value", "value"),
        "best_move": F.coalesce("best.move", "best_move"),
    }
    return (
        band.withColumn("best", F.when(F.col("depth") == depth, best_child))
        .withColumns(updates)
        .drop("best")
    )


def _truncate_to_unique_prefix(games: DataFrame) -> DataFrame:
    """Truncate each game at the first probe depth where its prefix is unique; later plies cannot affect novelties.

    Games with no unique probed prefix are unchanged. Hash collisions are safe: they can only reduce truncation.
    """
    games = materialize(games)
    depth = F.col("depth")
    probes = games.withColumn("depth", F.explode(F.lit(list(_PROBE_DEPTHS)))).filter(
        depth <= F.size("plies")
    )
    unique_depths = (
        probes.groupBy("depth", F.xxhash64(F.slice("plies", 1, depth)))
        .agg(F.count("*").alias("games"), F.min("src_row").alias("src_row"))
        .filter(F.col("games") == 1)
        .groupBy("src_row")
        .agg(F.min("depth").alias("depth"))
    )
    prefix = F.slice("plies", 1, F.coalesce(depth, F.size("plies")))
    return games.join(unique_depths, "src_row", "left").select(
        "src_row", prefix.alias("plies")
    )


def _explode_line_prefixes(games: DataFrame) -> DataFrame:
    """Return one row per ``move`` with its preceding line. A trailing null sentinel makes the full game a line too.

    Each line is represented by a 128-bit Zobrist hash, the XOR of its ply hashes. Unlike the line's text,
    this takes constant time and space per ply regardless of game length.
    """
    plies_with_sentinel = F.array_append("plies", F.lit(None).cast("string"))
    moves = games.repartition("src_row").select(
        "src_row", F.posexplode(plies_with_sentinel).alias("depth", "move")
    )
    prefix_window = (
        Window.partitionBy("src_row")
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return moves.withColumns(
        {
            hash_column: F.bit_xor(
                F.xxhash64(F.lit(hash_column), "depth", "move")
            ).over(prefix_window)
            for hash_column in _LINE_HASH_COLUMNS
        }
    )


def _hash_full_lines(games: DataFrame) -> DataFrame:
    """Hash each game's full line, matching the hash on its sentinel row in ``_explode_line_prefixes``."""

    def hash_line(hash_column: str) -> Column:
        ply_hashes = F.transform(
            "plies", lambda move, depth: F.xxhash64(F.lit(hash_column), depth, move)
        )
        return F.aggregate(
            ply_hashes,
            F.lit(0).cast("bigint"),
            lambda acc, ply_hash: acc.bitwiseXOR(ply_hash),
        ).alias(hash_column)

    return games.select("src_row", *map(hash_line, _LINE_HASH_COLUMNS))
