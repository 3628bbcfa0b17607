"""Repair games that have a missing, duplicated or corrupted ply."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plymill.analytics.archive import with_plies
from plymill.board import replay
from plymill.board.edits import (
    DELETE,
    INSERT,
    PLY_INDICES_PER_BLOCK,
    REPLACE,
    find_legal_edits,
)
from plymill.functions import movetext
from plymill.functions.common import first_match
from plymill.operators.joins import join_lookup
from plymill.sources.scratch import materialize

RESPELL = "respell"

_PLY_INDICES_PER_TASK = 100_000

# Log-likelihood penalties (natural log) for these errors, relative to a missing or duplicated ply.
_COST_PER_WRONG_CHARACTER = 3.0
_EXTRA_PLY_COST = 10.0
# Additive smoothing of the reply counts: the prior's weight and the number of replies it is spread over.
_PRIOR_WEIGHT = 100.0
_PRIOR_REPLIES = 1_000


def repair_damaged_games(raw_games: DataFrame) -> DataFrame:
    """Return one row per game with nonstandard notation or illegal moves, with its most likely single-edit repair.

    Figurines and castling written with zeros are normalized first. If the game is still illegal, every
    deletion, insertion and replacement is tried at every index up to its first illegal ply, since an error
    may only surface much later. Edits that make the game legal are scored by the frequency of the
    resulting replies in the archive and by the likelihood of the implied error.

    Returns:
        ``src_row``; the ``edit`` (null if no single edit repairs the game), its ``move_num``, ``old_move``
        and ``new_move``; the number of legal ``alternatives`` scored; the selected edit's share of their
        total likelihood as ``confidence``; and the space-separated ``repaired`` plies.
    """
    games = materialize(_find_damaged_games(raw_games))
    illegal_games = games.filter(~F.col("is_legal"))

    blocks = illegal_games.withColumn(
        "first_place",
        F.explode(F.sequence(F.lit(0), "legal_plies", F.lit(PLY_INDICES_PER_BLOCK))),
    )
    blocks = blocks.withColumn(
        "last_place",
        F.least(F.col("first_place") + PLY_INDICES_PER_BLOCK - 1, "legal_plies"),
    )
    # Block rows are small but expensive to process, so size partitions by ply index count rather than bytes.
    num_ply_indices = illegal_games.agg(F.sum(F.col("legal_plies") + 1)).first()[0] or 0
    num_partitions = max(
        raw_games.sparkSession.sparkContext.defaultParallelism,
        num_ply_indices // _PLY_INDICES_PER_TASK,
    )
    edits = find_legal_edits(
        blocks.repartition(num_partitions, "src_row", "first_place")
    )

    best_edits = _select_most_likely_edits(
        edits.join(illegal_games, "src_row"), with_plies(raw_games)
    )
    edit, ply_index = F.col("edit"), F.col("place")
    return games.join(best_edits, "src_row", "left").select(
        "src_row",
        F.when(F.col("is_legal"), RESPELL).otherwise(edit).alias("edit"),
        (ply_index + 1).alias("move_num"),
        F.when(edit != INSERT, F.get("plies", ply_index)).alias("old_move"),
        "new_move",
        F.coalesce("alternatives", F.col("is_legal").cast("bigint")).alias(
            "alternatives"
        ),
        F.when(F.col("is_legal"), 1.0)
        .otherwise(F.col("confidence"))
        .alias("confidence"),
        F.array_join(
            F.when(F.col("is_legal"), F.col("plies")).otherwise(_edited_plies()), " "
        ).alias("repaired"),
    )


def _find_damaged_games(raw_games: DataFrame) -> DataFrame:
    """Find games that have more parseable plies after normalization, or that are still illegal after it."""
    an = F.col("an")
    may_need_normalization = an.contains(" 0-0") | (F.octet_length(an) != F.length(an))
    normalized = raw_games.select(
        "src_row",
        F.when(may_need_normalization, F.size(movetext.plies(an))).alias("readable"),
        F.when(may_need_normalization, _normalize_notation(an))
        .otherwise(an)
        .alias("an"),
    )
    games = with_plies(normalized).select(
        "src_row", "readable", "plies", F.col("plies").alias("written")
    )
    damaged_games = replay.final_positions(games).filter(
        "least(ply, readable) < size(written)"
    )
    return damaged_games.selectExpr(
        "src_row",
        "written AS plies",
        "ply AS legal_plies",
        "ply = size(written) AS is_legal",
    )


def _normalize_notation(an: Column) -> Column:
    translated = F.translate(an, "♔♕♖♗♘♚♛♜♝♞♙♟", "KQRBNKQRBN")
    return F.replace(
        F.replace(translated, F.lit(" 0-0-0"), F.lit(" O-O-O")),
        F.lit(" 0-0"),
        F.lit(" O-O"),
    )


def _index_after_edit() -> Column:
    """Return the zero-based index of the first original ply after the edit."""
    return F.col("place") + (F.col("edit") != INSERT).cast("int")


def _edited_plies() -> Column:
    prefix = F.slice("plies", 1, F.col("place"))
    suffix = F.slice("plies", _index_after_edit() + 1, F.size("plies"))
    return F.concat(prefix, F.array_compact(F.array("new_move")), suffix)


def _select_most_likely_edits(edits: DataFrame, archive: DataFrame) -> DataFrame:
    """Select each game's edit with the highest posterior probability under a ply bigram model."""
    ply_index = F.col("place")
    edit = F.col("edit")
    new_move = _strip_check_marks(F.col("new_move"))
    old_move = F.when(edit != INSERT, _strip_check_marks(F.get("plies", ply_index)))
    prev_move = F.coalesce(_strip_check_marks(F.get("plies", ply_index - 1)), F.lit(""))
    next_move = _strip_check_marks(F.get("plies", _index_after_edit()))
    error_penalty = first_match(
        [
            (
                edit == REPLACE,
                _COST_PER_WRONG_CHARACTER * F.levenshtein(old_move, new_move),
            ),
            ((edit == DELETE) & (old_move != prev_move), F.lit(_EXTRA_PLY_COST)),
        ],
        0.0,
    )
    # Add the log probabilities of the bigrams the edit creates, and subtract those of the bigrams it removes.
    signed_sequences = F.create_map(
        F.lit(1),
        F.array(prev_move, new_move, next_move),
        F.lit(-1),
        F.array(prev_move, old_move, next_move),
    )
    edit_keys = ["src_row", "place", "edit", "new_move", "fault_cost"]
    bigrams = (
        edits.withColumn("fault_cost", error_penalty)
        .select(*edit_keys, F.explode(signed_sequences).alias("sign", "passage"))
        .select(*edit_keys, "sign", F.inline(_ply_bigrams(F.array_compact("passage"))))
    )
    # Round so that ties do not depend on summation order.
    log_odds = F.round(
        F.sum(F.col("sign") * F.col("log_chance")) - F.col("fault_cost"), 6
    ).alias("log_odds")
    scored_edits = (
        _with_log_probability(materialize(bigrams), archive)
        .groupBy(*edit_keys)
        .agg(log_odds)
    )
    relative_odds = F.exp(
        F.col("log_odds") - F.max("log_odds").over(Window.partitionBy("src_row"))
    )
    return (
        scored_edits.withColumn("odds", relative_odds)
        .groupBy("src_row")
        .agg(
            F.max(F.struct("odds", "place", "edit", "new_move")).alias("best"),
            F.count("*").alias("alternatives"),
            F.round(F.max("odds") / F.sum("odds"), 4).alias("confidence"),
        )
        .select(
            "src_row",
            "best.place",
            "best.edit",
            "best.new_move",
            "alternatives",
            "confidence",
        )
    )


def _with_log_probability(bigrams: DataFrame, archive: DataFrame) -> DataFrame:
    """Add the smoothed log probability that ``reply`` follows ``move`` in the archive, ignoring check marks."""
    archive_bigrams = archive.select(
        F.inline(_ply_bigrams(F.array_prepend("plies", "")))
    )
    bigram_counts = archive_bigrams.groupBy(
        *(_strip_check_marks(F.col(name)).alias(name) for name in ("move", "reply"))
    ).count()
    reply_counts = materialize(bigram_counts.withColumnRenamed("count", "together"))
    move_counts = reply_counts.groupBy("move").agg(F.sum("together").alias("alone"))
    max_lookup_rows = reply_counts.count()
    with_counts = join_lookup(
        bigrams, reply_counts, ["move", "reply"], "left", table_rows=max_lookup_rows
    )
    with_counts = join_lookup(
        with_counts, move_counts, ["move"], "left", table_rows=max_lookup_rows
    ).fillna(0, ["together", "alone"])
    probability = (F.col("together") + _PRIOR_WEIGHT / _PRIOR_REPLIES) / (
        F.col("alone") + _PRIOR_WEIGHT
    )
    return with_counts.withColumn("log_chance", F.log(probability))


def _ply_bigrams(plies: Column) -> Column:
    """Return the consecutive (``move``, ``reply``) pairs of a non-empty array of plies."""
    num_pairs = F.size(plies) - 1
    return F.arrays_zip(
        F.slice(plies, 1, num_pairs).alias("move"),
        F.slice(plies, 2, num_pairs).alias("reply"),
    )


def _strip_check_marks(move: Column) -> Column:
    return F.rtrim(move, F.lit("+#"))
