"""Exact substring deduplication with a distributed sparse suffix array.

A *window* is a substring of ``min_bytes`` bytes in one document. Its *anchor* is its minimizer, the
shorter substring with the smallest hash. Equal windows have the same anchor at the same offset, and
adjacent windows usually share one. Consecutive windows with the same anchor form a *segment*.

1. Count anchors across the corpus. A segment with a unique anchor cannot contain duplicates.
2. Partition the remaining segments by anchor. Each partition uses deep-shallow sorting on the
   suffixes that start at its anchors and the reversed prefixes that end there.
3. Two windows are equal if their forward and backward longest common prefixes (LCP) cover the
   whole window. Keep only the first occurrence.

A hot anchor would skew its partition, so its segments are reprocessed with each full window as its
own anchor, and windows are deduplicated before the shuffle. Hashes only select and partition
candidates: every removal is verified by comparing bytes.
"""

import math
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwarden.functions.binding import let
from tickwarden.llm.arrays import Ragged, sliding_uint64, run_start_mask, splitmix64
from tickwarden.llm.corpus import split_exact_duplicates, get_texts_by_id
from tickwarden.llm.occurrences import map_with_frequencies
from tickwarden.llm.suffix_sort import sort_suffixes
from tickwarden.storage import materialize

MAX_BROADCAST_SPANS = 500_000

_SEGMENTS_PER_SORT = 40_000
_SPAN_SCHEMA = "doc_id long, start long, end long"
_SEGMENT_SCHEMA = f"{_SPAN_SCHEMA}, lead long, route long, hot boolean, data binary"


@dataclass(frozen=True)
class RepeatSettings:
    """``min_bytes`` is the minimum duplicate length. The other settings only affect performance.

    An anchor is hot if it occurs at least ``2 ** hot_level`` times. Texts longer than
    ``piece_bytes`` are split into pieces.
    """

    min_bytes: int = 100
    anchor_bytes: int = 32
    hot_level: int = 10
    piece_bytes: int = 1 << 18

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1 or self.anchor_bytes > self.min_bytes:
            raise ValueError(
                f"all values must be positive, and an anchor fit a window: {self}"
            )


def find_repeated_spans(
    documents: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Return ``doc_id``, ``start`` and exclusive ``end`` for each maximal run of repeated UTF-8 bytes.

    A byte is repeated if a window covering it also occurs earlier: in a document with a smaller
    id, or at a lower offset in the same one, even if the two overlap. Null, empty and short texts
    have no spans; long texts are not truncated. Rows with a null id are dropped, duplicate ids keep
    the greatest text, and other columns are ignored.
    """
    corpus = split_exact_duplicates(get_texts_by_id(documents))
    segments = _find_candidate_segments(
        _split_texts(corpus.originals, settings), corpus.total_bytes, settings
    )

    hot_segments = segments.where("hot").select("doc_id", "start", "route", "data")
    if (
        hot_bytes := segments.where("hot")
        .agg(F.sum(F.col("end") - F.col("start")))
        .first()[0]
    ):
        window_settings = RepeatSettings(settings.min_bytes, settings.min_bytes)
        windows = _find_candidate_segments(hot_segments, hot_bytes, window_settings)
        segments = segments.where("hot IS NOT TRUE").union(windows)

    def find_duplicates(partition: pa.Table) -> pa.Table:
        return _find_duplicate_windows(partition, settings.min_bytes)

    candidates = segments.where("route IS NOT NULL")
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        2 * parallelism, math.ceil(candidates.count() / _SEGMENTS_PER_SORT)
    )
    partitions = candidates.withColumn(
        "route", F.pmod("route", F.lit(n_partitions))
    ).groupBy("route")
    duplicate_docs = corpus.copies.where(F.col("n_bytes") >= settings.min_bytes)
    spans = (
        partitions.applyInArrow(find_duplicates, _SPAN_SCHEMA)
        .union(segments.where("route IS NULL").select("doc_id", "start", "end"))
        .union(duplicate_docs.select("doc_id", F.lit(0), "n_bytes"))
    )
    return materialize(_merge_spans(spans), "repeated-spans")


def with_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Add a sorted ``spans`` array to ``documents``, replacing any existing column of that name."""
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )
    spans_by_doc = (
        F.broadcast(spans_by_doc)
        if spans.count() <= MAX_BROADCAST_SPANS
        else spans_by_doc
    )
    joined = documents.drop("spans").join(spans_by_doc, "doc_id", "left")
    return joined.withColumn("spans", F.coalesce("spans", F.array()))


def remove_span_bytes(text: Column, spans: Column) -> Column:
    """Return the bytes of ``text`` outside ``spans``. A span may split a multi-byte character."""
    return let(text.cast("binary"), lambda data: _remove_spans(data, spans)).cast(
        "binary"
    )


def remove_span_chars(text: Column, spans: Column) -> Column:
    """Remove the characters of ``text`` that are fully contained in one of ``spans``."""
    cleaned = let(
        text.cast("binary"),
        lambda data: _remove_spans(data, _align_to_char_boundaries(data, spans)),
    )
    return F.when(F.size(spans) > 0, cleaned).otherwise(text)


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"].cast("array<int>"), 0)
    ends = F.array_append(spans["start"].cast("array<int>"), F.length(data))
    parts = F.zip_with(
        starts,
        ends,
        lambda start, end: data.substr(start + 1, end - start).cast("string"),
    )
    return F.array_join(parts, "")


def _align_to_char_boundaries(data: Column, spans: Column) -> Column:
    """Shrink ``spans`` to character boundaries by skipping UTF-8 continuation bytes."""

    def find_boundary(offset: Column, step: int) -> Column:
        positions = [offset.cast("int") + step * n for n in range(4)]
        is_continuation = [
            data.substr(pos + 1, F.lit(1)).between(b"\x80", b"\xbf")
            for pos in positions
        ]
        return F.coalesce(
            *(F.when(~flag, pos) for pos, flag in zip(positions, is_continuation))
        )

    def align_span(span: Column) -> Column:
        start = find_boundary(span["start"], 1)
        end = find_boundary(span["end"], -1)
        return F.struct(start.alias("start"), F.greatest(start, end).alias("end"))

    return F.transform(spans, align_span)


def _merge_spans(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens", F.when(F.col("start") <= prev_max_end, 0).otherwise(1)
        )
        .withColumn("run", F.sum("opens").over(doc_window))
        .groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _split_texts(texts: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Split texts into overlapping pieces of bounded size, so each window falls in exactly one."""
    texts = texts.select("doc_id", F.col("text").cast("binary").alias("data"))
    last_window_start = F.greatest(F.length("data") - settings.min_bytes, F.lit(0))
    starts = F.explode(
        F.sequence(F.lit(0), last_window_start, F.lit(settings.piece_bytes))
    )
    length = F.lit(settings.piece_bytes + settings.min_bytes - 1)
    return texts.withColumn("start", starts).select(
        "doc_id",
        F.col("start").cast("long"),
        F.xxhash64("doc_id", "start").alias("route"),
        F.col("data").substr(F.col("start") + 1, length).alias("data"),
    )


def _find_candidate_segments(
    texts: DataFrame, total_bytes: int, settings: RepeatSettings
) -> DataFrame:
    """Return the segments with a non-unique anchor. A null ``route`` marks a confirmed duplicate."""
    segments = map_with_frequencies(
        texts,
        chunk_by="route",
        total_bytes=total_bytes,
        keys_per_byte=2 / (settings.min_bytes - settings.anchor_bytes + 2),
        parse=partial(_find_anchors, settings=settings),
        finish=partial(_extract_segments, settings=settings),
        schema=_SEGMENT_SCHEMA,
    )
    return materialize(segments, "stretches")


def _find_anchors(chunk: pa.Table, settings: RepeatSettings):
    """Return the anchor hashes and their segments; ``at`` is the offset into the chunk's bytes."""
    chunk = chunk.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    texts = Ragged.of_bytes(chunk["data"])
    prefix_bytes = min(settings.anchor_bytes, 8)
    hashes = sliding_uint64(texts.values) >> np.uint64(64 - 8 * prefix_bytes)
    hashes = splitmix64(
        _extend_window_aggregates(
            hashes, prefix_bytes, settings.anchor_bytes, lambda a, b: splitmix64(a) + b
        )
    )

    # Pack the position into the low 32 bits so a window's minimum also gives its argmin.
    low_mask = np.uint64(0xFFFFFFFF)
    packed = (hashes & ~low_mask) | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _extend_window_aggregates(
        packed, 1, settings.min_bytes - settings.anchor_bytes + 1, np.minimum
    )
    window_starts = np.flatnonzero(texts.remaining >= settings.min_bytes)
    run_starts = np.flatnonzero(run_start_mask(minimizers[window_starts]))
    segment_offsets = window_starts[run_starts]
    n_windows = np.diff(run_starts, append=len(window_starts))

    anchor_offsets = (minimizers[segment_offsets] & low_mask).astype(np.int64)
    rows = np.searchsorted(texts.offsets, segment_offsets, side="right") - 1
    starts = chunk["start"].to_numpy()[rows] + segment_offsets - texts.offsets[rows]
    keys = splitmix64(hashes[anchor_offsets])
    segments = {
        "doc_id": chunk["doc_id"].to_numpy()[rows],
        "start": starts,
        "end": starts + n_windows - 1 + settings.min_bytes,
        "lead": anchor_offsets - segment_offsets,
        "route": keys.view(np.int64),
        "at": segment_offsets,
    }
    return keys, (segments, texts.values)


def _extend_window_aggregates(
    values: np.ndarray, width: int, target_width: int, combine
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` positions by doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _extract_segments(parsed, levels: np.ndarray, settings: RepeatSettings) -> pa.Table:
    """Extract candidate segments, resolving duplicates within the chunk locally."""
    segments, data = parsed
    is_hot = (levels >= settings.hot_level) & (
        settings.anchor_bytes < settings.min_bytes
    )
    n_salts = 1 << np.where(is_hot, levels.astype(np.int64) - settings.hot_level, 0)
    salts = splitmix64(segments["doc_id"].view(np.uint64)).view(np.int64) % n_salts
    table = pa.table({**segments, "route": segments["route"] ^ salts, "hot": is_hot})
    non_unique_rows = np.flatnonzero(levels)
    table = table.take(
        non_unique_rows[np.argsort(segments["route"][non_unique_rows], kind="stable")]
    )

    max_size = 2 * settings.min_bytes - settings.anchor_bytes
    byte_windows = sliding_window_view(
        np.concatenate((data, np.zeros(max_size, np.uint8))), max_size
    )
    candidates, duplicates = [], []
    for offset in range(0, max(len(table), 1), _SEGMENTS_PER_SORT):
        batch = table.slice(offset, _SEGMENTS_PER_SORT)
        sizes = batch["end"].to_numpy() - batch["start"].to_numpy()
        content = byte_windows[batch["at"].to_numpy()][
            np.arange(max_size) < sizes[:, None]
        ]
        content = Ragged.of_sizes(content, sizes).to_binary()
        codes = content.dictionary_encode().indices.to_numpy()
        is_first = run_start_mask(np.maximum.accumulate(codes))
        candidates.append(
            batch.drop_columns("at").append_column("data", content).filter(is_first)
        )
        duplicates.append(batch.select(["doc_id", "start", "end"]).filter(~is_first))
    duplicates = _merged(pa.concat_tables(duplicates))
    sort_keys = [("doc_id", "ascending"), ("start", "ascending")]
    candidates = pa.concat_tables(candidates).sort_by(sort_keys)
    return pa.concat_tables([candidates, duplicates], promote_options="default")


def _find_duplicate_windows(segments: pa.Table, min_bytes: int) -> pa.Table:
    """Return the spans of windows that duplicate an earlier window in ``segments``."""
    segments = segments.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    texts = Ragged.of_bytes(segments["data"])
    lead = segments["lead"].to_numpy()
    tail, max_lead = texts.sizes - lead, lead.max()
    offsets = np.arange(-max_lead, min_bytes)
    aligned = np.zeros((len(texts), len(offsets)), np.uint8)
    aligned[(offsets >= -lead[:, None]) & (offsets < tail[:, None])] = texts.values
    forward = sort_suffixes(aligned[:, max_lead:])
    backward = sort_suffixes(aligned[:, :max_lead][:, ::-1])

    # Column c is the window that starts max_lead - c bytes before the anchor.
    is_duplicate = np.zeros((len(texts), max_lead + 1), bool)
    for prefix_len in range(max_lead + 1):
        rows = np.flatnonzero((lead >= prefix_len) & (tail >= min_bytes - prefix_len))
        left = _lcp_interval_ids(*backward, prefix_len)
        right = _lcp_interval_ids(*forward, min_bytes - prefix_len)
        first_indices = np.unique(
            left[rows] * len(texts) + right[rows], return_index=True
        )[1]
        is_duplicate[np.delete(rows, first_indices), max_lead - prefix_len] = True

    rows, columns = np.nonzero(
        np.diff(is_duplicate, axis=1, prepend=False, append=False)
    )
    boundaries = (segments["start"].to_numpy() + lead - max_lead)[rows] + columns
    doc_ids = segments["doc_id"].to_numpy()[rows[::2]]
    return pa.table(
        {
            "doc_id": doc_ids,
            "start": boundaries[::2],
            "end": boundaries[1::2] - 1 + min_bytes,
        }
    )


def _lcp_interval_ids(order: np.ndarray, lcp: np.ndarray, depth: int) -> np.ndarray:
    """Assign ids so that rows share an id if and only if their first ``depth`` bytes match."""
    interval_ids = np.zeros(len(order), np.int64)
    interval_ids[order[1:]] = np.cumsum(lcp[1:] < depth)
    return interval_ids


def _merged(segments: pa.Table) -> pa.Table:
    """Merge overlapping or adjacent segments per document. None are nested, so ends are sorted too."""
    segments = segments.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    doc_ids, starts, ends = (column.to_numpy() for column in segments.columns)
    is_start = run_start_mask(doc_ids) | (starts > np.roll(ends, 1))
    return pa.table(
        {
            "doc_id": doc_ids[is_start],
            "start": starts[is_start],
            "end": ends[np.roll(is_start, -1)],
        }
    )
