"""Temporary tables and checkpoints in shared scratch space for a single plan run."""

from pyspark.sql import SparkSession

from tickwarden.sinks.folders import AppendFolderTable, KeyedFolderTable
from tickwarden.sinks.layouts import TableLayout
from tickwarden.storage import new_scratch_path
from tickwarden.streaming.runtime import Mode, StreamRun


def new_keyed_table(spark: SparkSession, layout: TableLayout) -> KeyedFolderTable:
    """Return an empty keyed table."""
    return KeyedFolderTable(spark, new_scratch_path(spark, "keyed-table"), layout)


def new_append_table(spark: SparkSession) -> AppendFolderTable:
    """Return an append-only table that is created on the first append."""
    return AppendFolderTable(spark, new_scratch_path(spark, "table"))


def new_run(spark: SparkSession, mode: Mode = Mode.DRAIN) -> StreamRun:
    """Return a stream run with a new checkpoint.

    By default, the run processes the available backlog and closes all windows.
    """
    return StreamRun(spark, new_scratch_path(spark, "checkpoint"), mode)
