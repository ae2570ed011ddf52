"""Spark sessions configured for the library's jobs.

The operators work in any session, regardless of its time zone or ANSI mode.
"""

import os
import sys
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_COMMON_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when build-side partitions fit this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    # Unlike the legacy INT96 default, this type has statistics for row group pruning.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Let streams share generated code instead of recompiling it for each stream's class loader.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Without Hadoop's native library every new local file forks a process. Checksum files double that.
_LOCAL_CONF = {"spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem"}

# Without Hadoop's native library the default manager forks several processes per state file.
_LOCAL_STREAMING_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

# The default state store is on-heap and can run out of memory on a large backlog of open windows.
CLUSTER_STREAMING_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_PAUSING_CLUSTER_STREAMING_CONF = CLUSTER_STREAMING_CONF | {
    # Changelog checkpointing defers snapshots to background maintenance, which short runs never
    # trigger. Each run would then start by replaying the changelogs of all previous runs.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
    # Each run opens its own state stores. They outlive it and would each preallocate megabytes
    # of disk space.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def job_session(app_name: str) -> SparkSession:
    """Return a session using the ``spark-submit`` master and resources, or else a local one."""
    if "PYSPARK_GATEWAY_PORT" not in os.environ:
        return local_session()
    return SparkSession.builder.appName(app_name).config(map=_COMMON_CONF).getOrCreate()


def local_session(cores: int | str = "*", memory: str = "8g") -> SparkSession:
    """Return a local session with garbage collection tuned for throughput over pause time."""
    jvm_options = (
        f"-XX:+UseParallelGC -Xms{memory} -XX:NewRatio=7 -XX:MetaspaceSize=256m"
    )
    if sys.platform == "linux":
        jvm_options += " -XX:+UseTransparentHugePages"
    spark = (
        SparkSession.builder.appName("tickwarden")
        .master(f"local[{cores}]")
        .config(map=_COMMON_CONF | _LOCAL_CONF)
        .config("spark.driver.memory", memory)
        .config("spark.driver.extraJavaOptions", jvm_options)
        .config("spark.ui.showConsoleProgress", False)
        .getOrCreate()
    )
    spark.conf.set(_SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    return spark


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


def stream_partitions(spark: SparkSession) -> int:
    """Return a new stream's shuffle partition count, defaulting to one per core in local mode.

    Each state partition writes files in every batch, and adaptive execution cannot coalesce them.
    """
    if (
        is_single_machine(spark)
        and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None
    ):
        return spark.sparkContext.defaultParallelism
    return shuffle_partitions(spark)


@contextmanager
def stream_defaults(spark: SparkSession, pausing: bool = False) -> Iterator[None]:
    """Apply defaults to unset config keys for streams started within this context.

    A ``pausing`` stream stops once it has caught up and retains its state for a later run.
    """
    cluster_conf = (
        _PAUSING_CLUSTER_STREAMING_CONF if pausing else CLUSTER_STREAMING_CONF
    )
    defaults = _LOCAL_STREAMING_CONF if is_single_machine(spark) else cluster_conf
    defaults = {**defaults, _SHUFFLE_PARTITIONS_KEY: str(stream_partitions(spark))}
    unset_keys = [key for key in defaults if not spark.conf.get(key, None)]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
