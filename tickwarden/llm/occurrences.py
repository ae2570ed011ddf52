"""Look up the corpus-wide frequency of each text's hashed keys.

A corpus has about as many distinct shingles as words, too many to broadcast or to join as rows.
Texts are therefore grouped into chunks. Each chunk pre-aggregates its key counts and packs them
into one row per slice of the key space. The counts are summed per slice, and one byte per key is
returned. This limits skew: a hot key adds one entry per chunk to its slice, not one per occurrence.
If there are too many chunks for one task, tree aggregation first merges them in bounded groups,
identified by the ``relay`` column.

Keys are truncated before the shuffle. Collisions can only inflate counts, and every chunk sees the
same count, so a key reported as unique is guaranteed to be unique.
"""

import math
from collections.abc import Callable
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.llm.arrays import CHUNK_BYTES, Ragged, run_start_mask

Parsed = TypeVar("Parsed")

MAX_SENDERS = 250_000

_KEYS_PER_SLICE = 1_500_000
_COUNTS_SCHEMA = "slice long, sender long, keys binary, counts binary"
_LEVELS_SCHEMA = "slice long, sender long, levels binary"


def map_with_frequencies(
    rows: DataFrame,
    chunk_by: str,
    total_bytes: int,
    keys_per_byte: float,
    parse: Callable[[pa.Table], tuple[np.ndarray, Parsed]],
    finish: Callable[[Parsed, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``finish`` to each parsed chunk of ``rows`` and the global frequencies of its keys.

    ``parse`` returns a chunk's 64-bit keys and any other data ``finish`` needs. ``finish`` also
    receives each key's frequency *level*: ``floor(log2(count))`` over all chunks, so 0 for a unique
    key. ``total_bytes`` and the estimate ``keys_per_byte`` are only used to size chunks and slices.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    n_chunks = max(2 * parallelism, math.ceil(total_bytes / CHUNK_BYTES))
    n_slices = max(
        2 * parallelism, math.ceil(total_bytes * keys_per_byte / _KEYS_PER_SLICE)
    )
    n_slots = np.uint64(n_slices << 32)

    def count_chunk_keys(chunk: pa.Table) -> pa.Table:
        return _pack_counts(parse(chunk)[0] % n_slots, chunk["chunk"][0].as_py())

    def finish_chunk(chunk: pa.Table, packed_levels: pa.Table) -> pa.Table:
        keys, parsed = parse(chunk)
        levels = Ragged.of_bytes(packed_levels.sort_by("slice")["levels"]).values
        return finish(parsed, levels[np.unique(keys % n_slots, return_inverse=True)[1]])

    chunks = rows.withColumn("chunk", F.pmod(F.xxhash64(chunk_by), F.lit(n_chunks)))
    chunks = chunks.repartition("chunk").groupBy("chunk")
    levels = _frequency_levels(
        chunks.applyInArrow(count_chunk_keys, _COUNTS_SCHEMA), n_chunks
    )
    return chunks.cogroup(levels.groupBy("sender")).applyInArrow(finish_chunk, schema)


def _frequency_levels(counts: DataFrame, n_senders: int) -> DataFrame:
    """Return the frequency levels for each row of packed ``counts``, preserving key order."""
    if n_senders <= MAX_SENDERS:
        return counts.groupBy("slice").applyInArrow(
            _sum_counts_to_levels, _LEVELS_SCHEMA
        )
    n_groups = math.ceil(n_senders / MAX_SENDERS)
    groups = counts.withColumn("relay", F.col("sender") % n_groups).groupBy(
        "slice", "relay"
    )
    levels = _frequency_levels(
        groups.applyInArrow(_merge_partial_counts, _COUNTS_SCHEMA), n_groups
    )
    return groups.cogroup(levels.groupBy("slice", "sender")).applyInArrow(
        _distribute_levels, _LEVELS_SCHEMA
    )


def _pack_counts(slots: np.ndarray, sender: int) -> pa.Table:
    unique_slots, counts = np.unique(slots, return_counts=True)
    slices = (unique_slots >> np.uint64(32)).astype(np.int64)
    starts = np.flatnonzero(run_start_mask(slices))
    keys = Ragged(unique_slots.astype(np.uint32), np.append(starts, len(unique_slots)))
    return pa.table(
        {
            "slice": slices[starts],
            "sender": np.full(len(starts), sender, np.int64),
            "keys": keys.to_binary(),
            "counts": keys.holding(counts.astype(np.uint32)).to_binary(),
        }
    )


def _sum_counts_to_levels(packed: pa.Table) -> pa.Table:
    _, inverse, totals = _merged(packed)
    return _pack_levels(packed, np.log2(totals).astype(np.uint8)[inverse])


def _merge_partial_counts(packed: pa.Table) -> pa.Table:
    keys, _, totals = _merged(packed)
    counts = np.minimum(totals, np.iinfo(np.uint32).max).astype(np.uint32)
    group_key = {"slice": packed["slice"][:1], "sender": packed["relay"][:1]}
    return pa.table(
        {**group_key, "keys": [keys.tobytes()], "counts": [counts.tobytes()]}
    )


def _distribute_levels(packed: pa.Table, reply: pa.Table) -> pa.Table:
    _, inverse, _ = _merged(packed)
    return _pack_levels(packed, Ragged.of_bytes(reply["levels"]).values[inverse])


def _merged(packed: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unique keys across all rows, the inverse indices, and the total count per key."""
    keys, counts = (Ragged.of_bytes(packed[name]).values for name in ("keys", "counts"))
    unique_keys, inverse = np.unique(keys.view(np.uint32), return_inverse=True)
    return unique_keys, inverse, np.bincount(inverse, counts.view(np.uint32))


def _pack_levels(packed: pa.Table, levels: np.ndarray) -> pa.Table:
    levels_by_row = Ragged(levels, Ragged.of_bytes(packed["keys"]).offsets // 4)
    return packed.select(["slice", "sender"]).append_column(
        "levels", levels_by_row.to_binary()
    )
