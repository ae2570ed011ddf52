"""Streaming sources and topics. Topics support publishing as well as reading.

Topics return rows matching ``schemas.QUOTE_MESSAGES``, and accept DataFrames with a binary
``payload`` and a ``received_at`` ingestion timestamp.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.operators.sizing import broadcast_if_small
from tickwarden.sources import defaults, schemas
from tickwarden.storage import SharedPath, verbatim, write_once

# At or above this input size per core, file splits alone keep all cores busy.
_BYTES_PER_CORE = 16 * 1024**2


class StreamSource(Protocol):
    """An input source for a streaming job."""

    def read_stream(
        self, spark: SparkSession, checkpoint: str, throttled: bool
    ) -> DataFrame:
        """Subscribe for the job that owns ``checkpoint``; rate limits apply if ``throttled``."""


class Topic(StreamSource, Protocol):
    """A log of unkeyed messages."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""

    def publish(self, messages: DataFrame) -> None:
        """Append a batch of messages."""

    def publish_batch(self, messages: DataFrame, batch_key: str) -> None:
        """Append a micro-batch. A retry after a failure uses the same ``batch_key``."""


@dataclass(frozen=True)
class FolderSource:
    """A file source backed by a directory or a single file.

    Attributes:
        path: Input directory or file.
        schema: Schema of the files, as a DDL string.
        file_format: Any file format supported by Spark.
        nested: Read subdirectories recursively instead of using partition discovery.
        max_files_per_batch: Maximum number of files per micro-batch when throttled.
        from_latest: Skip files that exist when the job first starts, and ignore files that
            are deleted before they are read.
        spread: Repartition across all cores if the input is too small to use them all. JSON
            compresses so well that a single Parquet row group can take minutes to parse.
    """

    path: str
    schema: str
    file_format: str = "parquet"
    nested: bool = False
    max_files_per_batch: int | None = None
    from_latest: bool = False
    spread: bool = False

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all existing files as a batch DataFrame."""
        reader = spark.read.option("recursiveFileLookup", self.nested)
        return self._dealt_out(reader.load(self.path, self.file_format, self.schema))

    def read_stream(
        self, spark: SparkSession, checkpoint: str, throttled: bool
    ) -> DataFrame:
        options = {
            "recursiveFileLookup": self.nested,
            "ignoreMissingFiles": self.from_latest,
        }
        if throttled and self.max_files_per_batch:
            options["maxFilesPerTrigger"] = self.max_files_per_batch
        df = spark.readStream.load(
            self._pattern(spark), self.file_format, self.schema, **options
        )
        if self.from_latest:
            initial_files = broadcast_if_small(self._files_at_attach(spark, checkpoint))
            df = (
                _with_file_path(df)
                .join(initial_files, "_file", "left_anti")
                .drop("_file")
            )
        return self._dealt_out(df)

    def _dealt_out(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        cores = spark.sparkContext.defaultParallelism
        if (
            self.spread
            and SharedPath(spark, self.path).size() < cores * _BYTES_PER_CORE
        ):
            return df.repartition(cores)
        return df

    def _pattern(self, spark: SparkSession) -> str:
        """Convert a single-file path to a glob, since Spark only streams directories and globs."""
        if SharedPath(spark, self.path).is_file():
            parent, sep, filename = self.path.rpartition("/")
            return f"{parent}{sep}{{{filename}}}"
        return self.path

    def _files_at_attach(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Return the files that existed when the job first ran. Restarts reuse this snapshot.

        Modification times are unreliable here: they are coarse, and moved files keep their mtime.
        """
        existing_files = (
            _with_file_path(replace(self, spread=False).read(spark))
            .select("_file")
            .distinct()
        )
        snapshot_path = write_once(
            existing_files, SharedPath(spark, checkpoint) / "files_at_attach"
        )
        return spark.read.schema(existing_files.schema).parquet(
            verbatim(str(snapshot_path))
        )


@dataclass(frozen=True)
class FolderTopic(FolderSource):
    """A file-backed topic."""

    schema: str = schemas.QUOTE_MESSAGES

    def read(self, spark: SparkSession) -> DataFrame:
        SharedPath(spark, self.path).make_folder()
        return super().read(spark)

    def read_stream(
        self, spark: SparkSession, checkpoint: str, throttled: bool
    ) -> DataFrame:
        SharedPath(spark, self.path).make_folder()
        return super().read_stream(spark, checkpoint, throttled)

    def publish(self, messages: DataFrame) -> None:
        writer = messages.select("received_at", "payload").write
        writer.save(self.path, self.file_format, mode="append")

    def publish_batch(self, messages: DataFrame, batch_key: str) -> None:
        """Publish exactly once by staging the batch in a hidden directory, then moving its files."""
        topic_dir = SharedPath(messages.sparkSession, self.path)
        if (topic_dir / "_spark_metadata").exists():
            raise ValueError(
                f"{topic_dir} has a file sink's log, so readers would miss new files"
            )
        df = messages.select("received_at", "payload")
        staging_dir = write_once(
            df, topic_dir / "_staged" / batch_key, self.file_format
        )
        for filename in (
            location.rpartition("/")[2] for location in staging_dir.glob("part-*")
        ):
            (staging_dir / filename).move_to(topic_dir / filename)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka`` package on the classpath.

    Attributes:
        servers: Bootstrap servers.
        name: Topic name.
        from_latest: Start from the latest offsets instead of the earliest.
        max_offsets_per_batch: Maximum number of offsets per micro-batch when throttled.
        options: Additional connector options, such as security settings.
    """

    servers: str
    name: str = defaults.QUOTE_TOPIC
    from_latest: bool = True
    max_offsets_per_batch: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        options = {**self._connection(), "subscribe": self.name}
        return messages_from_kafka(spark.read.load(format="kafka", **options))

    def read_stream(
        self, spark: SparkSession, checkpoint: str, throttled: bool
    ) -> DataFrame:
        records = spark.readStream.load(format="kafka", **self.subscription(throttled))
        return messages_from_kafka(records)

    def publish(self, messages: DataFrame) -> None:
        values = messages.select(F.col("payload").alias("value"))
        values.write.save(format="kafka", topic=self.name, **self._connection())

    def publish_batch(self, messages: DataFrame, batch_key: str) -> None:
        """Publish at least once, since Spark's Kafka connector does not support transactions."""
        self.publish(messages)

    def subscription(self, throttled: bool) -> dict[str, str]:
        """Return the stream reader options. Offsets expired by the broker do not fail the job."""
        options = {
            "subscribe": self.name,
            "startingOffsets": "latest" if self.from_latest else "earliest",
            "failOnDataLoss": "false",
        }
        if throttled and self.max_offsets_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.max_offsets_per_batch)
        return options | self._connection()

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def messages_from_kafka(records: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the raw message schema."""
    return records.select(
        F.col("partition").cast("long").alias("partition_id"),
        F.col("offset").alias("offset_no"),
        F.col("timestamp").alias("received_at"),
        F.col("value").alias("payload"),
    )


def _with_file_path(df: DataFrame) -> DataFrame:
    return df.withColumn("_file", F.col("_metadata.file_path"))
