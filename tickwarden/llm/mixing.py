"""Mix sources to target weights by systematic sampling (Madow, 1949).

Within each source, the cumulative sum of expected copy counts, shifted by one random offset,
assigns each document an interval. A document is sampled once per integer in its interval, so its
copy count is the floor or the ceiling of its expected count. Documents are sorted by size, which
keeps the gap between a source's sampled and target word counts within its longest document's size.

Everything is computed with DataFrame expressions, so neither a single source nor the list of
sources has to fit in one task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwarden.llm.corpus import (
    WORD_PATTERN,
    join_summaries,
    deduplicate_by_key,
    sanitize_text,
)
from tickwarden.storage import materialize

# Fixed-point sums are exact, so the sample does not depend on how the rows are partitioned.
_DECIMAL_TYPE = "decimal(20, 12)"
_OFFSET_STEPS = 10**12


@dataclass(frozen=True)
class MixSettings:
    """Source weights and size limits for a data mix.

    The mix targets ``volume`` times the corpus's word count, with each source capped at
    ``max_epochs`` epochs.

    ``weights`` is either a mapping from source to weight, where missing sources default to 0, or a
    sequence that is cycled over the sources in code-point order, nulls last.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1.0,)
    volume: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume, self.max_epochs) < 0:
            raise ValueError(f"need at least one weight and no negative number: {self}")


def plan_mix(documents: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """Compute how many copies of each document to sample.

    Returns one row per document with ``doc_id``, ``source``, ``size``, ``source_size``, ``target``
    and ``copies``.

    Sizes and targets are word counts. Documents with null or empty text have size 0 but are still
    sampled, and a null source is treated as a separate source. Ties in size are broken by a seeded
    hash of the id, so results are deterministic. Rows with a null id are dropped, rows that share
    an id are deduplicated by keeping the greatest text and source, and other columns are ignored.
    """
    deduped = deduplicate_by_key(
        documents.select("doc_id", "text", "source"), "doc_id", "text", "source"
    )
    size = (
        F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    doc_sizes = deduped.select(
        "doc_id", "source", _source_key(F.col("source")).alias("group"), size
    )
    doc_sizes = materialize(doc_sizes, "document-sizes")

    source_sizes = doc_sizes.groupBy("group").agg(F.sum("size").alias("source_size"))
    targets = _allocate_targets(
        materialize(_with_weights(source_sizes, settings.weights), "sources"), settings
    )
    sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    expected_copies = join_summaries(doc_sizes, targets, ["group"]).withColumns(
        {
            "expected": sampling_rate.cast(_DECIMAL_TYPE),
            "lot": F.xxhash64(F.lit(settings.seed), "doc_id"),
        }
    )

    cumulative = _with_prefix_sum(
        expected_copies, "expected", "group", ["size", "lot", "doc_id"]
    )
    random_offset = F.pmod(
        F.xxhash64(F.lit(settings.seed), "group"), F.lit(_OFFSET_STEPS)
    )
    end = F.col("prefix_sum") + (random_offset / _OFFSET_STEPS).cast(_DECIMAL_TYPE)
    copies = (
        (F.floor(end) - F.floor(end - F.col("expected"))).cast("int").alias("copies")
    )
    return cumulative.select(
        "doc_id", "source", "size", "source_size", "target", copies
    )


def mix(documents: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """Return one row per document copy sampled by ``plan_mix``, numbered from 1 in ``copy``.

    All input columns are preserved, except that an existing ``copy`` column is overwritten.
    """
    sampled = plan_mix(documents, settings).where("copies > 0")
    sampled = materialize(
        sampled.select("doc_id", F.col("copies").alias("copy")), "mix"
    )
    deduped = deduplicate_by_key(documents.drop("copy"), "doc_id", "text", "source")
    copy_number = F.explode(F.sequence(F.lit(1), "copy"))
    return join_summaries(deduped, sampled, ["doc_id"]).withColumn("copy", copy_number)


def _source_key(source: Column) -> Column:
    """Build a non-null source key that sorts by code point, with the null source last."""
    return F.coalesce(F.concat(F.lit("+"), source), F.lit("~"))


def _with_weights(sources: DataFrame, weights: Mapping | Sequence[float]) -> DataFrame:
    if isinstance(weights, Mapping):
        source_keys = F.array(
            *(_source_key(F.lit(source).cast("string")) for source in weights)
        )
        weight_map = F.map_from_arrays(
            source_keys, F.lit([float(value) for value in weights.values()])
        )
        return sources.withColumn(
            "weight", F.coalesce(weight_map[F.col("group")], F.lit(0.0))
        )
    ranked = _with_prefix_sum(
        sources.withColumn("one", F.lit(1)), "one", "one", ["group"]
    )
    weight_index = ((F.col("prefix_sum") - 1) % len(weights)).cast("int")
    weight = F.lit([float(value) for value in weights])[weight_index]
    return ranked.select(*sources.columns, weight.alias("weight"))


def _allocate_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Allocate the word budget by weight, redistributing excess until no source exceeds its cap."""
    cap = F.col("source_size") * float(settings.max_epochs)
    words_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = F.col("weight") * words_per_weight >= cap
        stats = sources.agg(
            F.count_if(is_capped).alias("n_capped"),
            F.sum("source_size").alias("all_words"),
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)).alias(
                "capped_words"
            ),
            F.sum(F.when(~is_capped, F.col("weight").cast(_DECIMAL_TYPE))).alias(
                "open_weight"
            ),
        ).first()
        if stats.n_capped <= n_capped or not stats.open_weight:
            break
        remaining_budget = (
            settings.volume * stats.all_words - settings.max_epochs * stats.capped_words
        )
        words_per_weight = remaining_budget / float(stats.open_weight)
        n_capped = stats.n_capped
    target = F.least(cap, F.col("weight") * words_per_weight).alias("target")
    return sources.select("group", "source_size", target)


def _with_prefix_sum(
    df: DataFrame, value_col: str, key_col: str, order: list[str]
) -> DataFrame:
    """Add ``prefix_sum``, the inclusive running total of ``value_col`` within each ``key_col``.

    Rows are range-partitioned by key and sort order. Only one subtotal per key and partition is
    needed to combine the sums across partitions.
    """
    partitioned = df.repartitionByRange(key_col, *order).withColumn(
        "range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    subtotals = partitioned.groupBy(key_col, "range").agg(
        F.sum(value_col).alias("total")
    )
    preceding_window = (
        Window.partitionBy(key_col)
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        F.sum("total").over(preceding_window).cast(subtotals.schema["total"].dataType)
    )
    offsets = subtotals.select(
        key_col, "range", F.coalesce(offsets, F.lit(0)).alias("carried")
    )
    local_window = Window.partitionBy(key_col, "range").orderBy(*order)
    local_sum = F.sum(value_col).over(
        local_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(offsets, [key_col, "range"]).withColumn(
        "prefix_sum", F.col("carried") + local_sum
    )
