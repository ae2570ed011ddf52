"""Replay a raw table to a streaming job in batches, simulating its original arrival order."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame

from tickwarden.sources.streams import FolderSource
from tickwarden.storage import SharedPath
from tickwarden.streaming.runtime import Mode, StreamRun


def replay_in_batches(
    df: DataFrame, batch_id_col: Column, work_dir: str
) -> Iterator[tuple[StreamRun, FolderSource]]:
    """Replay ``df`` into an input directory in ascending order of the integer ``batch_id_col``.

    After each batch, yield a run and the source it should read. All runs share a checkpoint, and
    the last one uses drain mode. The data is staged once under ``work_dir``, which must be a new
    directory; each batch then only moves files.
    """
    spark = df.sparkSession
    staging_dir = SharedPath(spark, work_dir) / "held"
    input_dir = SharedPath(spark, work_dir) / "inbox"
    df.withColumn("delivery", batch_id_col).write.partitionBy("delivery").parquet(
        str(staging_dir)
    )
    batch_ids = sorted(
        int(path.rpartition("=")[2]) for path in staging_dir.glob("delivery=*")
    )

    input_dir.make_folder()
    source = FolderSource(str(input_dir), df.schema.toDDL(), nested=True, spread=True)
    checkpoint = f"{work_dir}/checkpoint"
    for batch_id in batch_ids:
        (staging_dir / f"delivery={batch_id}").move_to(
            input_dir / f"delivery-{batch_id}"
        )
        if batch_id < batch_ids[-1]:
            yield StreamRun(spark, checkpoint, Mode.CATCH_UP), source
    yield StreamRun(spark, checkpoint, Mode.DRAIN), source
