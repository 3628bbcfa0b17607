"""Parquet tables with restart-safe overwrite, append and merge operations."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from plymill.operators.joins import BROADCAST_ROWS, join_null_safe, join_lookup
from plymill.sources.files import Folder
from plymill.sources.tables import create_empty_df
from plymill.sources.versions import VersionStore, commit, is_committed

BUCKET = "bucket"
ROWS_PER_BUCKET = 4_000_000
# Target bucket count for small tables, subject to a minimum number of rows and ids per bucket.
_FEW_BUCKETS = 24
MIN_ROWS_PER_BUCKET = 200
MIN_IDS_PER_BUCKET = 16
_MAX_BUCKETS = 65_536
# Appended ids go to new buckets until the table has grown by this factor, then wrap around to existing ones.
_GROWTH_FACTOR = 4
# Marker and staging folders. Parquet readers skip names that start with an underscore.
_LAYOUT = "_layout"
_STAGED = "_staged"
_EMPTIED = "_emptied"
_APPLIED = "_applied"


@dataclass(frozen=True)
class BucketLayout:
    """Round-robin assignment of blocks of consecutive ids to buckets, so that nearby ids span few buckets."""

    ids_per_block: int = 2**20
    buckets: int = _GROWTH_FACTOR * _FEW_BUCKETS

    @classmethod
    def for_size(cls, row_count: int, id_span: int) -> BucketLayout:
        """Compute a layout for ``row_count`` rows spread over ``id_span`` consecutive ids."""
        if not row_count:
            return cls()
        min_buckets = min(row_count // MIN_ROWS_PER_BUCKET, _FEW_BUCKETS)
        target_buckets = min(
            max(math.ceil(row_count / ROWS_PER_BUCKET), min_buckets), _MAX_BUCKETS
        )
        return cls(
            max(math.ceil(id_span / target_buckets), MIN_IDS_PER_BUCKET),
            _GROWTH_FACTOR * max(target_buckets, _FEW_BUCKETS),
        )

    @classmethod
    def of(cls, df: DataFrame, id_column: str) -> BucketLayout:
        """Compute a layout for ``df``, using the 1st to 99th percentile id range to ignore outliers."""
        row_count, bounds = df.agg(
            F.count("*"), F.percentile_approx(id_column, [0.01, 0.99], 1_000)
        ).first()
        return (
            cls.for_size(row_count, min(bounds[1] - bounds[0] + 1, 2**62))
            if bounds
            else cls()
        )


@dataclass(frozen=True)
class BucketedTable(VersionStore):
    """A table partitioned into buckets by ``bucket_by``, so that a change rewrites only the affected buckets.

    Each version has its own bucket layout, based on its size.
    """

    schema: StructType
    bucket_by: str | None = None

    def read(self, version: Folder | None = None) -> DataFrame:
        """Read the given or current version. Return an empty DataFrame if the table has not been written yet."""
        return self._scan(version or self.current()).drop(BUCKET)

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read only the buckets that the rows of ``df`` map to."""
        version = self.current()
        if version is None or self.bucket_by is None:
            return self.read()
        buckets = list(self._rows_per_bucket(version, df))
        return self._scan(version).filter(F.col(BUCKET).isin(buckets)).drop(BUCKET)

    def replace(self, df: DataFrame, *, regroup: bool = False) -> None:
        """Commit ``df`` as the next version. Set ``regroup`` to rebalance if each task has rows of every bucket."""
        commit(self.draft(df, regroup=regroup))

    def draft(
        self,
        df: DataFrame,
        *,
        regroup: bool = False,
        layout: BucketLayout | None = None,
    ) -> Folder:
        """Write the next version, hidden from readers until committed. Passing ``layout`` saves a scan of ``df``."""
        layout = layout or (
            BucketLayout.of(df, self.bucket_by) if self.bucket_by else BucketLayout()
        )
        version = self.next_draft()
        (version / _LAYOUT).mark(f"{layout.ids_per_block}x{layout.buckets}")
        _append_bucket_files(self._bucketed(version, df, regroup), version)
        return version

    def append_missing(
        self,
        df: DataFrame,
        keys: Sequence[str],
        *,
        among: Column | None = None,
        regroup: bool = False,
    ) -> None:
        """Append only the rows whose keys are not already in the table, making the append idempotent.

        ``among`` filters the existing rows checked for key conflicts, and is pushed down to the scan.
        """
        version = self.recover()
        if version is None:
            self.replace(df, regroup=regroup)
            return
        existing_df = self.read_near(df) if among is None else self.read().filter(among)
        if not existing_df.isEmpty():
            df = join_null_safe(df, existing_df.select(*keys), keys, "left_anti")
        _append_bucket_files(self._bucketed(version, df, regroup), version)

    def merge(
        self,
        change_id: str,
        changed_keys_df: DataFrame,
        upserts_df: DataFrame | None = None,
    ) -> None:
        """Delete the rows matching ``changed_keys_df`` and insert ``upserts_df``, once per ``change_id``.

        The new contents of the affected buckets are staged before any bucket is overwritten. An interrupted
        merge resumes from the staged data and is never recomputed from a partially updated table.
        """
        upserts_df = self._scan(None) if upserts_df is None else upserts_df
        if self.has_applied(change_id):
            return
        version = self.current()
        if version is None:
            initial_version = self.draft(upserts_df, regroup=True)
            (initial_version / _APPLIED).mark(change_id)
            commit(initial_version)
            return
        changes_per_bucket = self._rows_per_bucket(version, changed_keys_df)
        change_count = sum(changes_per_bucket.values())
        existing_df = self._scan(version).filter(
            F.col(BUCKET).isin(list(changes_per_bucket))
        )
        unchanged_df = join_lookup(
            existing_df,
            changed_keys_df,
            changed_keys_df.columns,
            "left_anti",
            table_rows=change_count,
        )
        # A broadcast join keeps the unchanged rows grouped by bucket; only a shuffle join requires a rebalance.
        unchanged_df = self._bucketed(
            version, unchanged_df, regroup=change_count > BROADCAST_ROWS
        )
        merged_df = unchanged_df.union(
            self._bucketed(version, upserts_df, regroup=True)
        )
        with (version / _STAGED).working_child(
            change_id, keep_on_failure=True
        ) as staging_dir:
            _append_bucket_files(merged_df, staging_dir)
            for empty_partition in {
                f"{BUCKET}={bucket}" for bucket in changes_per_bucket
            } - set(staging_dir.names()):
                (staging_dir / _EMPTIED).mark(empty_partition)
            commit(staging_dir)
            self._apply(version, staging_dir, change_id)

    def has_applied(self, change_id: str) -> bool:
        """Recover any interrupted merge, then return whether ``change_id`` has been applied."""
        version = self.recover()
        return version is not None and (version / _APPLIED / change_id).exists()

    def recover(self) -> Folder | None:
        """Complete any merge interrupted after its staged data was committed, and return the current version."""
        version = self.current()
        for name in (version / _STAGED).names() if version else []:
            staging_dir = version / _STAGED / name
            change_id = name.rpartition(".")[0]
            if (
                is_committed(staging_dir)
                and not (version / _APPLIED / change_id).exists()
            ):
                self._apply(version, staging_dir, change_id)
        return version

    def _apply(self, version: Folder, staging_dir: Folder, change_id: str) -> None:
        writer = (
            self._scan(staging_dir)
            .write.partitionBy(BUCKET)
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.parquet(version.path, mode="overwrite")
        for empty_partition in (staging_dir / _EMPTIED).names():
            self._scan(None).drop(BUCKET).write.parquet(
                (version / empty_partition).path, mode="overwrite"
            )
        (version / _APPLIED).mark(change_id)

    def _bucket(self, version: Folder) -> Column:
        [marker] = (version / _LAYOUT).names()
        layout = BucketLayout(*map(int, marker.split("x")))
        return F.expr(
            f"int(pmod({self.bucket_by or 0} div {layout.ids_per_block}, {layout.buckets}))"
        )

    def _rows_per_bucket(self, version: Folder, df: DataFrame) -> dict[int, int]:
        return dict(df.groupBy(self._bucket(version)).count().collect())

    def _scan(self, folder: Folder | None) -> DataFrame:
        schema = StructType([*self.schema.fields, StructField(BUCKET, IntegerType())])
        if folder is None:
            return create_empty_df(self.folder.spark, schema)
        return folder.spark.read.schema(schema).parquet(folder.path)

    def _bucketed(self, version: Folder, df: DataFrame, regroup: bool) -> DataFrame:
        typed_df = df.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )
        bucketed_df = typed_df.withColumn(BUCKET, self._bucket(version))
        return bucketed_df.hint("rebalance", BUCKET) if regroup else bucketed_df


def _append_bucket_files(bucketed_df: DataFrame, folder: Folder) -> None:
    bucketed_df.write.partitionBy(BUCKET).parquet(folder.path, mode="append")
