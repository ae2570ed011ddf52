"""Parquet tables that remain consistent when a write is interrupted or retried.

Each write goes to a new subfolder and becomes visible only after Spark writes its success marker.
Data files are immutable, so no atomic rename is needed and readers see a stable snapshot.
Each table supports one writer at a time.
"""

import json
import logging
import re
from collections.abc import Collection, Iterable
from contextlib import suppress
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwarden.functions.clock import SECONDS_PER_DAY, period_number
from tickwarden.operators.ordered import greatest_per_key
from tickwarden.sinks.layouts import KeyedTable, TableLayout, empty_dataframe
from tickwarden.storage import SharedPath, with_success_marker, verbatim, write_once

logger = logging.getLogger(__name__)

_MANIFEST_FILE = "_live.json"
_LATEST_HINT_FILE = "_newest"

LiveFolders = dict[int, list[str]]
"""Maps each epoch day to its table-relative folders since the last compaction, oldest first."""


@dataclass(frozen=True)
class KeyedFolderTable(KeyedTable):
    """A keyed table laid out as ``commit=N/kind=upsert|compaction/epoch_day=D``.

    An upsert writes only its own rows, and a list of the folders that are live after it. Readers
    start from the newest list, so neither depends on the table's age. They merge the days that
    several commits have touched, and scan the others as they are. Such a day is rewritten as one
    folder when it has ``compact_every`` of them, or when as many commits have passed it by.
    """

    spark: SparkSession
    path: str
    layout: TableLayout
    compact_every: int = 32

    def upsert_unique(self, df: DataFrame) -> None:
        latest_id, live_folders = self._commit(df, "upsert")

        def should_compact(folders: list[str]) -> bool:
            return (
                max(
                    len(folders),
                    latest_id - _parse_partition_value(folders[-1], "commit"),
                )
                >= self.compact_every
            )

        self._compact(filter(should_compact, live_folders.values()))

    def read(
        self, days: Collection[int] | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read a snapshot of the table, pruning partitions to ``days`` if given.

        Filters on key columns are pushed down to the files, while other filters run after the
        merge. Passing a filter as ``where`` returns the same rows but also pushes it down to each
        partition's oldest folder, unless the layout has version columns.
        """
        _, live_folders = self._state()
        partitions = [
            folders
            for day, folders in live_folders.items()
            if days is None or day in days
        ]
        single_commit_folders = [
            folders[0] for folders in partitions if len(folders) == 1
        ]
        df = self._scan(single_commit_folders)
        if partitions_to_merge := _days_needing_merge(partitions):
            df = df.unionByName(self._merged(partitions_to_merge, where))
        df = df.select(*self.layout.schema.names)
        return df if where is None else df.where(where)

    def compact(self) -> None:
        """Rewrite partitions that span multiple commits so that reads can skip the merge."""
        _, live_folders = self._state()
        self._compact(live_folders.values())

    def superseded_commits(self) -> list[str]:
        """Return the commit folders unused by new snapshots, which retention may expire."""
        hinted_id, (_, live_folders) = self._hinted_commit(), self._state()
        live_ids = {
            _parse_partition_value(folder, "commit")
            for folders in live_folders.values()
            for folder in folders
        }
        superseded_ids = set(range(hinted_id)) - live_ids
        commit_dirs = self._root.glob("commit=*")
        return [
            folder
            for folder in commit_dirs
            if _parse_partition_value(folder, "commit") in superseded_ids
        ]

    @property
    def _root(self) -> SharedPath:
        return SharedPath(self.spark, self.path)

    def _compact(self, partitions: Iterable[list[str]]) -> None:
        if partitions_to_merge := _days_needing_merge(partitions):
            self._commit(self._merged(partitions_to_merge), "compaction")

    def _commit(self, df: DataFrame, kind: str) -> tuple[int, LiveFolders]:
        """Write the next commit and return the new table state. Empty commits are rolled back."""
        latest_id, live_folders = self._state()
        commit_dir = self._root / f"commit={latest_id + 1}"
        writer = with_success_marker(self._by_day(self.layout.conformed(df)).write)
        writer.partitionBy("epoch_day").parquet(f"{commit_dir}/kind={kind}")
        if not (folders := commit_dir.glob(f"kind={kind}/epoch_day=*")):
            commit_dir.remove()
            return latest_id, live_folders
        _add_live_folders(live_folders, folders)
        (commit_dir / _MANIFEST_FILE).write_text(json.dumps(list(live_folders.items())))
        (self._root / _LATEST_HINT_FILE).overwrite_text(str(latest_id + 1))
        logger.info("Wrote %s", commit_dir)
        return latest_id + 1, live_folders

    def _state(self) -> tuple[int, LiveFolders]:
        """Return the ID of the last started commit and the current live folders.

        The hint file and manifests are only optimizations. If a writer failed before writing them,
        the state is recovered by listing the commits completed since the last manifest.
        """
        latest_id = self._hinted_commit() or max(
            (
                _parse_partition_value(path, "commit")
                for path in self._root.glob("commit=*")
            ),
            default=0,
        )
        while (self._root / f"commit={latest_id + 1}").exists():
            latest_id += 1
        live_folders, recovered_folders = {}, []
        for commit_id in range(latest_id, 0, -1):
            commit_dir = self._root / f"commit={commit_id}"
            if commit_dir.finished("kind=*"):
                if (commit_dir / _MANIFEST_FILE).exists():
                    live_folders = dict(
                        json.loads((commit_dir / _MANIFEST_FILE).read_text())
                    )
                    break
                recovered_folders += commit_dir.glob("kind=*/epoch_day=*")
        _add_live_folders(live_folders, reversed(recovered_folders))
        return latest_id, live_folders

    def _hinted_commit(self) -> int:
        """Return a recent commit ID, or 0 if the hint file is missing or being rewritten."""
        hint_file = self._root / _LATEST_HINT_FILE
        with suppress(Py4JJavaError, ValueError):
            if hint_file.exists():
                return int(hint_file.read_text())
        return 0

    def _by_day(self, df: DataFrame) -> DataFrame:
        """Add the ``epoch_day`` partition column and rebalance on it to avoid small files.

        Rebalancing needs adaptive execution to split large partitions. That is disabled in stateful
        micro-batches, which span only a few days anyway.
        """
        if not self.layout.time:
            return df.withColumn("epoch_day", F.lit(0))
        dated_df = df.withColumn(
            "epoch_day", period_number(self.layout.time, SECONDS_PER_DAY)
        )
        aqe_enabled = (
            df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
        )
        return dated_df.hint("rebalance", "epoch_day") if aqe_enabled else dated_df

    def _scan(self, folders: list[str]) -> DataFrame:
        paths = [str(self._root / folder) for folder in folders]
        return _read_folders(
            self.spark, self.path, paths, self.layout.schema.add("commit", "long")
        )

    def _merged(
        self, partitions: list[list[str]], predicate: Column | None = None
    ) -> DataFrame:
        if predicate is None or self.layout.version:
            df = self._scan([folder for folders in partitions for folder in folders])
        else:
            # A partition's oldest rows never overwrite others, so filtering them early is safe.
            base_df = self._scan([folders[0] for folders in partitions]).where(
                predicate
            )
            updates_df = self._scan(
                [folder for folders in partitions for folder in folders[1:]]
            )
            df = base_df.unionByName(updates_df)
        order_cols = [*self.layout.version, "commit"]
        return greatest_per_key(df, self.layout.sort_key, order_cols)


@dataclass(frozen=True)
class BatchLog:
    """An append-only table with idempotent micro-batch writes, stored as ``batch_id=N/attempt=K``.

    Batch IDs are scoped to a checkpoint, so a stream with a new checkpoint needs a new log.
    """

    spark: SparkSession
    path: str
    ddl: str

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch unless an earlier attempt has already committed it."""
        write_once(df, SharedPath(self.spark, self.path) / f"batch_id={batch_id}")

    def read(self) -> DataFrame:
        """Return all committed rows with their ``batch_id``."""
        folders = SharedPath(self.spark, self.path).finished("batch_id=*/attempt=*")
        schema = StructType.fromDDL(f"batch_id bigint, {self.ddl}")
        return _read_folders(self.spark, self.path, folders, schema)


@dataclass(frozen=True)
class AppendFolderTable:
    """A plain Parquet folder, created on the first append."""

    spark: SparkSession
    path: str

    def append(self, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(verbatim(self.path))


def _add_live_folders(
    live_folders: LiveFolders, partition_paths: Iterable[str]
) -> None:
    """Add ``partition_paths`` (full paths, oldest first) to ``live_folders`` in place."""
    for path in partition_paths:
        commit, kind, day = path.split("/")[-3:]
        folders = live_folders.setdefault(_parse_partition_value(day, "epoch_day"), [])
        if kind == "kind=compaction":
            folders.clear()
        folders.append(f"{commit}/{kind}/{day}")


def _days_needing_merge(partitions: Iterable[list[str]]) -> list[list[str]]:
    return [folders for folders in partitions if len(folders) > 1]


def _parse_partition_value(folder: str, column: str) -> int:
    return int(re.findall(rf"\b{column}=(-?\d+)", folder)[-1])


def _read_folders(
    spark: SparkSession, root: str, folders: list[str], schema: StructType
) -> DataFrame:
    if not folders:
        return empty_dataframe(spark, schema)
    reader = spark.read.schema(schema).option("basePath", root)
    return reader.parquet(*map(verbatim, folders)).select(*schema.names)
