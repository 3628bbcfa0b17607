"""A merge-on-read table with one row per key, for streams whose updates are spread across the table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plymill.operators.joins import broadcast_if_small
from plymill.sources.batch_table import BATCH_COLUMN, BatchTable
from plymill.sources.files import Folder
from plymill.sources.stored_table import BucketedTable
from plymill.sources.versions import commit

# At this batch interval, compact pending changes if they have reached the threshold fraction of the snapshot size.
BATCHES_PER_COMPACTION = 16
COMPACTION_THRESHOLD = 0.125
_COMPACTED = "_folded"


@dataclass(frozen=True)
class ChangeLog:
    """A snapshot plus later changes. Each batch writes only its own rows; reads return the latest row per key.

    A replayed batch overwrites its earlier output and can still read the table state that preceded it.
    """

    folder: Folder
    schema: StructType
    key: str

    def start_from(self, df: DataFrame) -> None:
        """Write ``df`` as the initial snapshot if none exists."""
        if not self._snapshot.exists():
            self._snapshot.replace(df, regroup=True)

    def record(
        self, batch_no: int, df: DataFrame, deleted: Column | None = None
    ) -> None:
        """Write a batch of upserts, one row per key. Rows matching ``deleted`` are tombstones for their key."""
        if batch_no % BATCHES_PER_COMPACTION == 0:
            self._compact(before=batch_no)
        self._changes.write(
            df.withColumn("_deleted", F.lit(False) if deleted is None else deleted),
            batch_no,
        )

    def read(
        self, before: int | None = None, ids: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest state, or the state prior to batch ``before``, optionally filtered to distinct ``ids``."""
        snapshot_df = (
            self._snapshot.read() if ids is None else self._snapshot.read_near(ids)
        )
        changes_df = self._changes.read_numbered(since=self._folded(), before=before)
        if ids is not None:
            keys_df = broadcast_if_small(ids.select(self.key), ids.count())
            snapshot_df, changes_df = (
                df.join(keys_df, self.key, "left_semi")
                for df in (snapshot_df, changes_df)
            )
        latest_df = changes_df.groupBy(self.key).agg(
            F.max_by(F.struct(*self.schema.names, "_deleted"), BATCH_COLUMN).alias(
                "row"
            )
        )
        unchanged_df = snapshot_df.join(changes_df, self.key, "left_anti")
        return (
            latest_df.filter("not row._deleted")
            .select("row.*")
            .drop("_deleted")
            .unionByName(unchanged_df)
        )

    def _compact(self, before: int) -> None:
        snapshot = self._snapshot.current()
        pending = range(self._folded(), before)
        if pending and self._changes.size(pending) >= COMPACTION_THRESHOLD * (
            snapshot.size() if snapshot else 0
        ):
            new_version = self._snapshot.draft(self.read(before), regroup=True)
            (new_version / _COMPACTED).mark(str(before))
            commit(new_version)

    def _folded(self) -> int:
        """Return the number of the first batch not yet compacted into the snapshot."""
        snapshot = self._snapshot.current()
        return (
            max(map(int, (snapshot / _COMPACTED).names()), default=0) if snapshot else 0
        )

    @property
    def _snapshot(self) -> BucketedTable:
        return BucketedTable(self.folder / "snapshot", self.schema, self.key)

    @property
    def _changes(self) -> BatchTable:
        return BatchTable(
            self.folder / "changes",
            StructType([*self.schema, *StructType.fromDDL("_deleted boolean")]),
        )
