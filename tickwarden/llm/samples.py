"""Deterministic, size-limited sampling of labelled texts for training small models."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.llm.corpus import join_summaries
from tickwarden.storage import materialize


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of rows and text bytes that a sample collects to the driver."""

    rows: int
    text_bytes: int


def bounded_sample(
    labelled: DataFrame, limits: SampleLimits, balanced: bool = False
) -> pa.Table:
    """Sample distinct pairs of ``text`` and non-null ``label``, ordered by hash.

    Texts that would exceed the byte limit are skipped, not truncated. With ``balanced``, labels are
    sampled about equally, subject to available rows, so that rare classes are represented.
    """
    labelled = labelled.where(F.isnotnull("label")).withColumn(
        "lot", F.xxhash64("text", "label")
    )
    candidates = labelled.select(
        "lot", "label", F.octet_length("text").alias("n_bytes")
    ).distinct()
    sort_key = F.shiftrightunsigned("lot", 1).cast("double")
    if balanced:
        candidates = materialize(candidates, "sample-lots")
        label_counts = materialize(candidates.groupBy("label").count(), "label-counts")
        candidates = join_summaries(candidates, label_counts, ["label"], row_id="lot")
        sort_key = sort_key * F.col("count")

    selected_hashes = []
    remaining_bytes = limits.text_bytes
    for row_hash, n_bytes in (
        candidates.orderBy(sort_key, "lot").select("lot", "n_bytes").take(limits.rows)
    ):
        if n_bytes <= remaining_bytes:
            selected_hashes.append(row_hash)
            remaining_bytes -= n_bytes

    sample_keys = labelled.sparkSession.createDataFrame(
        pa.table({"lot": pa.array(selected_hashes, pa.int64())})
    )
    sample = labelled.join(F.broadcast(sample_keys), "lot", "left_semi").select(
        "lot", "text", "label"
    )
    return sample.distinct().toArrow().sort_by("lot").drop_columns("lot")
