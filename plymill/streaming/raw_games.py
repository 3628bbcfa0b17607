"""Streaming jobs over raw games."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plymill.analytics.duplicates import record_fingerprint
from plymill.functions import headers, results
from plymill.ingest import filters, reshape
from plymill.ingest.rules import DEFAULT_RULES, LoadRules
from plymill.operators.joins import join_lookup
from plymill.sources.batch_table import BatchTable
from plymill.sources.files import Folder
from plymill.sources.stored_table import BucketedTable
from plymill.streaming.job import StreamJob
from plymill.streaming.totals import change_id

# Salt buckets for the first deduplication pass, so one task does not receive every duplicate of a record.
_DEDUP_BUCKETS = 256


def etl_moves(
    raw: DataFrame, folder: Folder, rules: LoadRules = DEFAULT_RULES
) -> StreamJob:
    """Append the classified moves of incoming games, and quarantine games rejected by the filters.

    Rare openings are not filtered out, since an opening's frequency is unknown when its first game arrives.
    """
    validated = filters.with_row_rejection_reason(raw, rules)
    parallelism = folder.spark.sparkContext.defaultParallelism

    def extract_moves(games: DataFrame) -> DataFrame:
        tokens = reshape.explode_moves(
            reshape.clean_movetext(games.filter(filters.passes_filters())), "src_row"
        )
        return reshape.classify_moves(reshape.narrow_moves(tokens))

    moves = BatchTable(folder / "moves", extract_moves(validated).schema)
    quarantine = BatchTable(folder / "quarantine", validated.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Repartition only small batches: they may be a single row group, and exploding yields about 50x the rows.
        is_small = batch_df.rdd.getNumPartitions() <= parallelism
        moves.write(
            extract_moves(
                batch_df.repartition(parallelism, "src_row") if is_small else batch_df
            ),
            batch_id,
        )
        quarantine.write(batch_df.filter(~filters.passes_filters()), batch_id)

    return StreamJob(
        validated, "append", write_batch, moves.read, folder, reads_batch_once=True
    )


def dedup_games(raw: DataFrame, folder: Folder) -> StreamJob:
    """Append the first occurrence of each record. The state stores fingerprints rather than full records."""
    deduplicated = (
        raw.withColumns(
            {
                "record": record_fingerprint(raw),
                "lane": F.pmod(F.xxhash64("src_row"), _DEDUP_BUCKETS),
            }
        )
        .dropDuplicates(["record", "lane"])
        .dropDuplicates(["record"])
        .drop("src_row", "record", "lane")
    )
    games = BatchTable(folder / "games", deduplicated.schema)
    return StreamJob(
        deduplicated, "append", games.write, games.read, folder, reads_batch_once=True
    )


def hourly_results(raw: DataFrame, folder: Folder) -> StreamJob:
    """Maintain hourly game and result counts. Games without a valid timestamp share one row with null keys."""
    day = headers.played_on(F.col("utcdate"))
    hour = headers.start_hour(F.col("utctime"))
    parsed = raw.withColumns({"utcdate": day, "hour": hour})
    has_time = F.col("utcdate").isNotNull() & F.col("hour").isNotNull()
    keys = ["utcdate", "hour"]
    counts = parsed.groupBy(
        *(F.when(has_time, F.col(key)).alias(key) for key in keys)
    ).agg(
        *results.count_outcomes(),
        F.count_if(F.col("termination") == "Time forfeit").alias("time_forfeits"),
    )
    hourly_totals = BucketedTable(folder / "hours", counts.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        hourly_totals.merge(change_id(batch_id), batch_df.select(*keys), batch_df)

    return StreamJob(counts, "update", write_batch, hourly_totals.read, folder)


def common_openings(
    raw: DataFrame, folder: Folder, min_games: int, rules: LoadRules = DEFAULT_RULES
) -> StreamJob:
    """Buffer games until their opening has ``min_games`` eligible games, then emit them all.

    Pending games are buffered in a table rather than in per-opening state, so no task has to hold
    an opening's backlog. The table is read only when an opening reaches the threshold.

    Emitted games cannot be retracted, so restarting with a different ``min_games`` raises ValueError.
    """
    threshold_folder = folder / "min_games"
    if conflicting := set(threshold_folder.names()) - {str(min_games)}:
        raise ValueError(
            f"The job in {folder.path} was started with min_games={min(conflicting)}, not {min_games}"
        )
    threshold_folder.mark(str(min_games))
    eligible = raw.filter(filters.is_eligible(rules)).select(
        "src_row", "opening", "result", filters.is_short_enough(rules).alias("fits")
    )
    emitted = BatchTable(folder / "released", eligible.drop("fits").schema)
    pending = BatchTable(folder / "held", emitted.schema)
    openings = BucketedTable(
        folder / "openings",
        StructType.fromDDL("opening string, games bigint, common_since bigint"),
    )

    def update_opening_counts(games: DataFrame, batch_id: int) -> None:
        incoming = (
            games.filter(F.col("opening").isNotNull())
            .groupBy("opening")
            .agg(F.count("*").alias("games"))
        )
        existing = openings.read().join(incoming, "opening", "left_semi")
        total = F.sum("games")
        common_since = F.coalesce(
            F.min("common_since"), F.when(total >= min_games, batch_id)
        )
        updated = (
            existing.unionByName(incoming, allowMissingColumns=True)
            .groupBy("opening")
            .agg(total.alias("games"), common_since.alias("common_since"))
        )
        openings.merge(change_id(batch_id), incoming.select("opening"), updated)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not openings.has_applied(change_id(batch_id)):
            update_opening_counts(batch_df, batch_id)
        common = openings.read().filter(F.col("common_since").isNotNull()).drop("games")
        newly_common = F.col("common_since") == batch_id
        common_count, new_count = common.agg(
            F.count("*"), F.count_if(newly_common)
        ).first()
        joined = join_lookup(
            batch_df.filter("fits"),
            common,
            ["opening"],
            "left",
            table_rows=common_count,
        )
        is_pending = F.col("opening").isNotNull() & F.col("common_since").isNull()
        to_emit = joined.filter(~is_pending).select(*emitted.schema.names)
        if new_count:
            backlog = pending.read(before=batch_id)
            ready = join_lookup(
                backlog,
                common.filter(newly_common),
                ["opening"],
                "left_semi",
                table_rows=new_count,
            )
            to_emit = to_emit.unionByName(ready)
        emitted.write(to_emit, batch_id)
        pending.write(joined.filter(is_pending), batch_id)

    return StreamJob(eligible, "append", write_batch, emitted.read, folder)
