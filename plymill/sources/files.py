"""Folder operations for any file system Spark can write to: local, HDFS or an object store."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_HADOOP_PATH_CLASS = "org.apache.hadoop.fs.Path"


def input_file_count(df: DataFrame) -> int:
    """Count the input files of ``df`` without fetching every path into Python as ``inputFiles`` does."""
    return len(df._jdf.inputFiles())


@dataclass(frozen=True)
class Folder:
    """A path on a Hadoop-compatible file system."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> Folder:
        return Folder(self.spark, self.uri().rpartition("/")[0])

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._resolve()
        return fs.isFile(path)

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def size(self) -> int:
        """Return the total size in bytes, including subfolders."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def mark(self, name: str) -> None:
        """Create an empty marker file."""
        self.write_text(name, "")

    def write_text(self, name: str, text: str) -> None:
        """Create or overwrite a small text file."""
        fs, path = (self / name)._resolve()
        with closing(fs.create(path)) as file:
            file.write(text.encode())

    def claim(self) -> str:
        """Mark the folder as an output that reruns may overwrite and return its path. Fail if it has unmanaged files.

        The ownership marker is stored next to the folder, so it survives an interrupted write.
        """
        parent = self.parent
        marker = f".{self.name}.plymill"
        if not (parent / marker).exists():
            if self.names():
                raise FileExistsError(
                    f"{self.path} holds files that were not written by this package"
                )
            parent.mark(marker)
        return self.path

    def session_child(self, prefix: str) -> Folder:
        """Create a uniquely named subfolder that is deleted when the Spark process exits."""
        child = self._new_child(prefix)
        fs, path = child._resolve()
        fs.deleteOnExit(path)
        return child

    @contextmanager
    def working_child(
        self, prefix: str, *, keep_on_failure: bool = False
    ) -> Iterator[Folder]:
        """Yield a uniquely named temporary subfolder and delete it when the context exits."""
        child = self._new_child(prefix)
        fs, path = child._resolve()
        skip_cleanup = keep_on_failure
        try:
            yield child
            skip_cleanup = False
        finally:
            if not skip_cleanup:
                fs.delete(path, True)

    def _new_child(self, prefix: str) -> Folder:
        child = self / f"{prefix}.{uuid.uuid4().hex}"
        fs, path = child._resolve()
        fs.mkdirs(path)
        return child

    def _resolve(self):
        path = getattr(self.spark._jvm, _HADOOP_PATH_CLASS)(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
