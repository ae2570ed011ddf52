"""Find benchmark items inside documents: size-partitioned MinHash search, then an exact check.

An item is *contained* in a document if a given fraction of its word shingles appear there. The
implied Jaccard similarity falls as the document grows, so no single signature length fits all
documents. As in LSH Ensemble (Zhu et al., 2016), documents are partitioned by size, and each
partition's signature length is chosen for its largest member. Signatures use one-permutation
hashing (Li, Owen and Zhang, 2012): the hash range is split into bins and the minimum hash in each
bin is kept, so a long signature costs no more hashing than a short one.

Everything here is a DataFrame expression and runs in the JVM.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.binding import let
from tickwarden.llm.corpus import get_texts_by_id, sanitize_text
from tickwarden.operators.sizing import broadcast_if_small
from tickwarden.storage import materialize

MAX_BROADCAST_BYTES = 64 << 20

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_MAX_SIZE_PARTITION = 30
_ROW_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class ContainmentSettings:
    """An item matches a document containing at least ``percent`` of its ``width``-word shingles.

    ``miss_rate`` is an upper bound on the false negative probability for such a pair.
    """

    width: int = 5
    percent: int = 80
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100 or not 0 < self.miss_rate < 1:
            raise ValueError(f"width, percent or miss_rate is out of range: {self}")


def find_contained_items(
    documents: DataFrame,
    items: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and exact ``containment`` for each item found in a document.

    Words are lowercased runs of letters and digits, so punctuation and layout are ignored. A text
    shorter than the shingle width becomes a single shingle, so such an item only matches a document
    with exactly the same words. Null texts and texts without words never match, and long texts are
    not truncated. Items are deduplicated, and those with a null id are kept. Documents with a null
    id are dropped, duplicate ids keep their greatest text, and other columns are ignored.
    """
    texts = get_texts_by_id(documents)
    items = materialize(_build_item_shingle_sets(items, settings), "benchmark-items")
    n_bytes = F.octet_length(
        F.array_join("shingles", "")
    ) + _ROW_OVERHEAD_BYTES * F.col("size")
    min_overlap, total_bytes = items.agg(F.min("needed"), F.sum(n_bytes)).first()
    join_hint = (
        F.broadcast if (total_bytes or 0) <= MAX_BROADCAST_BYTES else lambda df: df
    )

    candidates = materialize(
        _find_candidate_pairs(texts, items, min_overlap or 1, join_hint, settings),
        "suspects",
    )
    candidate_docs = texts.join(
        broadcast_if_small(candidates.select("doc_id")), "doc_id", "left_semi"
    )
    doc_shingles = candidate_docs.select(
        "doc_id", F.explode(_shingle_set(settings.width)).alias("shingle")
    )
    item_columns = ["item", "item_id", "size", "needed"]
    item_shingles = items.select(*item_columns, F.explode("shingles").alias("shingle"))
    return (
        doc_shingles.join(join_hint(item_shingles), "shingle")
        .groupBy("doc_id", *item_columns)
        .count()
        .where(F.col("count") >= F.col("needed"))
        .select(
            "doc_id", "item_id", (F.col("count") / F.col("size")).alias("containment")
        )
    )


def _build_item_shingle_sets(
    items: DataFrame, settings: ContainmentSettings
) -> DataFrame:
    shingle_sets = (
        items.select("item_id", sanitize_text().alias("text"))
        .distinct()
        .select(
            F.xxhash64("item_id", "text").alias("item"),
            "item_id",
            _shingle_set(settings.width).alias("shingles"),
            _sorted_hashes(settings.width).alias("hashes"),
        )
        .withColumn("size", F.size("shingles").cast("long"))
    )
    required_overlap = F.ceil(F.col("size") * settings.percent / 100)
    return shingle_sets.where("size > 0").withColumn("needed", required_overlap)


def _find_candidate_pairs(
    texts: DataFrame,
    items: DataFrame,
    min_overlap: int,
    join_hint: Callable[[DataFrame], DataFrame],
    settings: ContainmentSettings,
) -> DataFrame:
    """Return the ``(doc_id, item)`` pairs whose signatures match in enough bins."""
    extra_bits, match_prob = _choose_bin_resolution(min_overlap, settings)
    shift = F.least(
        F.greatest(64 - extra_bits - F.col("partition"), F.lit(0)), F.lit(63)
    )

    def explode_signatures(df: DataFrame, *keep_columns: str) -> DataFrame:
        minima = _bin_minima(F.col("hashes"), F.col("shift"))
        return df.withColumn("shift", shift).select(
            *keep_columns, "partition", F.explode(minima)
        )

    # Bins are nested, so a hash in an item's signature is also present for all larger partitions.
    partitions = F.sequence(
        _size_partition(F.col("needed")), F.lit(_MAX_SIZE_PARTITION)
    )
    index = (
        explode_signatures(
            items.withColumn("partition", F.explode(partitions)), "item", "needed"
        )
        .groupBy("col", "item", "needed")
        .agg(F.min("partition").alias("first_partition"))
    )
    doc_hashes = texts.select("doc_id", _sorted_hashes(settings.width).alias("hashes"))
    probes = explode_signatures(
        doc_hashes.withColumn("partition", _size_partition(F.size("hashes"))), "doc_id"
    )

    # By Hoeffding's inequality, this margin keeps the false negative probability within miss_rate.
    margin = F.sqrt(F.col("needed") * math.log(1 / settings.miss_rate) / 2)
    return (
        probes.join(join_hint(index), "col")
        .where(F.col("partition") >= F.col("first_partition"))
        .groupBy("doc_id", "item", "needed")
        .count()
        .where(F.col("count") >= F.col("needed") * match_prob - margin)
        .select("doc_id", "item")
    )


def _choose_bin_resolution(
    min_overlap: int, settings: ContainmentSettings
) -> tuple[int, float]:
    """Return the smallest ``extra_bits`` where ``2 ** (partition + extra_bits)`` bins meet the miss rate.

    Also returns the probability that a shared shingle is the bin minimum in both signatures. The
    union of a document and a contained item is at most ``100 / percent`` times the document's size.
    """
    for extra_bits in range(-_MAX_SIZE_PARTITION, 64):
        load_factor = 100 / settings.percent / 2.0**extra_bits
        match_prob = -math.expm1(-load_factor) / load_factor
        if (1 - match_prob) ** min_overlap <= settings.miss_rate:
            break
    return extra_bits, match_prob


def _size_partition(size: Column) -> Column:
    """Return the size partition, where partition ``p`` holds sets of up to ``2 ** p`` shingles."""
    return F.coalesce(F.ceil(F.log2(size)), F.lit(0)).cast("int")


def _bin_minima(ascending: Column, shift: Column) -> Column:
    def is_first_in_bin(value: Column, index: Column) -> Column:
        changed_bits = value.bitwiseXOR(F.get(ascending, index - 1))
        return (index == 0) | (
            F.call_function("shiftrightunsigned", changed_bits, shift) != 0
        )

    return F.filter(ascending, is_first_in_bin)


def _sorted_hashes(width: int) -> Column:
    hashed_words = F.transform(_words(), lambda word: F.xxhash64(word))
    return F.sort_array(_shingles(hashed_words, width, F.xxhash64))


def _shingle_set(width: int) -> Column:
    return F.array_distinct(
        _shingles(_words(), width, lambda *words: F.concat_ws(" ", *words))
    )


def _words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)


def _shingles(words: Column, width: int, combine: Callable[..., Column]) -> Column:
    def build_shingles(tokens: Column) -> Column:
        starts = F.slice(tokens, 1, F.greatest(F.size(tokens) - width + 1, F.lit(1)))
        return F.transform(
            starts,
            lambda word, i: combine(
                word, *(F.get(tokens, i + n) for n in range(1, width))
            ),
        )

    return let(words, build_shingles)
