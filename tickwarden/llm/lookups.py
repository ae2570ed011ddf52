"""Count keys in texts, and sum their values per document using a lookup table of any size."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.llm.arrays import Ragged, iter_chunk_slices

HEAD_KEYS = 200_000
MAX_HEAD_KEY_BYTES = 64

_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class KeyExtractor:
    """A function that extracts a list of keys from each text, and the SQL type of those keys."""

    of: Callable[[pa.Array], pa.ListArray]
    sql_type: str


def count_keys(texts: DataFrame, extractor: KeyExtractor) -> DataFrame:
    """Return the ``count`` of each ``key`` in non-null ``text``, pre-aggregating within tasks."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
                counts = pc.value_counts(extractor.of(batch["text"][rows]).flatten())
                yield pa.record_batch(counts.flatten(), ["key", "count"])

    partial_counts = texts.select("text").mapInArrow(
        count_partition, f"key {extractor.sql_type}, count long"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def sum_per_document(
    texts: DataFrame,
    extractor: KeyExtractor,
    lookup_df: DataFrame,
    head_keys: int = HEAD_KEYS,
) -> DataFrame:
    """Return ``n_keys``, the number matched (``n_found``) and their ``total`` per ``doc_id``.

    ``lookup_df`` must be materialized and have ``key``, ``count`` and ``value`` columns. Its
    ``head_keys`` most frequent short keys are sent to every task, so most lookups resolve map-side.
    Only the remaining keys go through a shuffle join, which keeps those hot keys out of the
    shuffle. The result does not depend on this split.
    """
    short_keys = lookup_df.where(
        F.octet_length(F.col("key").cast("string")) <= MAX_HEAD_KEY_BYTES
    )
    hot_keys = (
        short_keys.orderBy(F.desc("count"), "key")
        .limit(head_keys)
        .select("key", "value")
        .toArrow()
    )

    def look_up_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
                key_lists = extractor.of(batch["text"][rows])
                yield from _partial_sums(
                    batch["doc_id"][rows], key_lists, hot_keys
                ).to_batches()

    schema = f"doc_id long, n_keys long, n_found long, total double, key {extractor.sql_type}"
    partial_sums = texts.select("doc_id", "text").mapInArrow(look_up_partition, schema)

    # Map-side sums have a null key. Salt them by doc_id so they don't all land in one partition.
    partial_sums = partial_sums.withColumn(
        "spread", F.when(F.isnull("key"), F.col("doc_id")).otherwise(0)
    )
    values = lookup_df.select("key", "value", F.lit(0).cast("long").alias("spread"))
    n_matched = F.when(F.isnotnull("value"), F.col("n_keys"))
    return (
        partial_sums.join(values, ["key", "spread"], "left")
        .groupBy("doc_id")
        .agg(
            F.sum("n_keys").alias("n_keys"),
            F.sum(F.coalesce("n_found", n_matched)).alias("n_found"),
            F.sum(F.coalesce("total", F.col("value") * F.col("n_keys"))).alias("total"),
        )
    )


def _partial_sums(
    doc_ids: pa.Array, key_lists: pa.ListArray, hot_keys: pa.Table
) -> pa.Table:
    """For each document, return one row of hot-key totals and one per distinct unmatched key."""
    keys = key_lists.flatten()
    key_indices = pc.index_in(keys, hot_keys["key"]).fill_null(len(hot_keys)).to_numpy()
    values = np.append(hot_keys["value"].to_numpy(), 0.0)[key_indices]
    values = Ragged.of_sizes(values, pc.list_value_length(key_lists).to_numpy())

    miss_indices = np.flatnonzero(key_indices == len(hot_keys))
    doc_indices = np.searchsorted(values.offsets, miss_indices, side="right") - 1
    n_found = values.sizes - np.bincount(doc_indices, minlength=len(doc_ids))
    matched = pa.table(
        {
            "doc_id": doc_ids,
            "n_keys": n_found,
            "n_found": n_found,
            "total": values.sums(),
        }
    )
    unmatched = pa.table(
        {"doc_id": doc_ids.take(doc_indices), "key": keys.take(miss_indices)}
    )
    unmatched = unmatched.group_by(["doc_id", "key"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    unmatched = unmatched.rename_columns({"count_all": "n_keys"})
    return pa.concat_tables([matched, unmatched], promote_options="default")
