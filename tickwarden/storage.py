"""Utilities for the cluster's shared file system and scratch space.

Scratch directories are not deleted because lazily evaluated DataFrames may still read from them.
Use the storage system's retention policy to clean them up.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tickwarden.session import is_single_machine

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SUCCESS_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class SharedPath:
    """A path on any Hadoop-compatible file system accessible to the Spark session."""

    spark: SparkSession
    location: str

    def __str__(self) -> str:
        return self.location

    def __truediv__(self, child: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.location.rstrip('/')}/{child}")

    def exists(self) -> bool:
        return self._file_system().exists(self._path())

    def is_file(self) -> bool:
        return self._file_system().isFile(self._path())

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system().getContentSummary(self._path()).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the full paths of entries under this directory that match ``pattern``."""
        matches = self._file_system().globStatus(
            self._path(f"{verbatim(self.location)}/{pattern}")
        )
        return [status.getPath().toString() for status in matches or []]

    def finished(self, pattern: str) -> list[str]:
        """Return matching directories with a ``_SUCCESS`` marker (see ``with_success_marker``)."""
        return [
            marker.removesuffix(f"/{_SUCCESS_MARKER}")
            for marker in self.glob(f"{pattern}/{_SUCCESS_MARKER}")
        ]

    def make_folder(self) -> None:
        self._file_system().mkdirs(self._path())

    def move_to(self, target: "SharedPath") -> None:
        if not self._file_system().rename(self._path(), target._path()):
            raise OSError(f"could not move {self} to {target}")

    def remove(self) -> None:
        """Delete this path recursively. Only use on paths the caller created in the current run."""
        self._file_system().delete(self._path(), True)

    def write_text(self, text: str) -> None:
        """Create a small text file atomically."""
        parent_dir = SharedPath(self.spark, self._path().getParent().toString())
        temp_path = parent_dir / f"_draft-{uuid.uuid4().hex}"
        temp_path.overwrite_text(text)
        temp_path.move_to(self)

    def overwrite_text(self, text: str) -> None:
        """Overwrite a small text file. Not atomic: a concurrent reader may see an empty file."""
        stream = self._file_system().create(self._path(), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Return the contents of a small text file."""
        stream = self._file_system().open(self._path())
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _path(self, location: str | None = None):
        return self.spark._jvm.org.apache.hadoop.fs.Path(location or self.location)

    def _file_system(self):
        return self._path().getFileSystem(self.spark._jsc.hadoopConfiguration())


def verbatim(location: str) -> str:
    """Escape glob characters in ``location``, since Spark readers treat every path as a glob."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in location)


def with_success_marker(writer: DataFrameWriter) -> DataFrameWriter:
    """Enable the ``_SUCCESS`` marker for this write, even if the cluster disables it."""
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def write_once(
    df: DataFrame, base_dir: SharedPath, file_format: str = "parquet"
) -> SharedPath:
    """Return the committed ``attempt=K`` path under ``base_dir``, writing ``df`` if none exists."""
    if committed_paths := base_dir.finished("attempt=*"):
        return SharedPath(base_dir.spark, committed_paths[0])
    attempt_ids = [
        int(attempt_dir.rpartition("=")[2])
        for attempt_dir in base_dir.glob("attempt=*")
    ]
    attempt_dir = base_dir / f"attempt={max(attempt_ids, default=0) + 1}"
    with_success_marker(df.write).save(str(attempt_dir), file_format)
    return attempt_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the session's shared checkpoint directory."""
    return f"{_get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame, prefix: str) -> DataFrame:
    """Write ``frame`` to shared scratch space and read it back.

    This truncates the lineage of a reused DataFrame, and the written copy survives executor loss.
    """
    spark = frame.sparkSession
    scratch_path = new_scratch_path(spark, prefix)
    frame.write.parquet(scratch_path)
    return spark.read.schema(frame.schema).parquet(scratch_path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` within the context. Lineage is preserved, so lost blocks are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_machine(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickwarden-"))
    return sc.getCheckpointDir()
