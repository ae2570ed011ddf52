"""Language-model scoring with prediction by partial matching (PPM; Cleary and Witten, 1984).

Each byte is predicted from the longest context seen in training. If it never followed that context,
the model escapes (backs off) to the next shorter one, excluding the bytes already ruled out, and
finally to a uniform distribution. Escape probabilities use method C (Moffat, 1990): a context
counts one escape for each distinct byte that followed it.

The context trie is a DataFrame with one row per node and is never collected to the driver. A node
has at most 256 children and 256 counts, so skewed text cannot produce a hot grouping or join key.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.llm.arrays import Ragged, sliding_uint64
from tickwarden.llm.corpus import get_texts_by_id
from tickwarden.llm.lookups import HEAD_KEYS, KeyExtractor, count_keys, sum_per_document
from tickwarden.storage import materialize

MAX_ORDER = 6
ALPHABET = 256

# Sentinel bytes that never occur in UTF-8: start-of-text padding and the end-of-text symbol.
START, END = b"\xfe", b"\xff"


@dataclass(frozen=True)
class ContextTrie:
    """A trained PPM model. Save ``nodes`` as a table to score other corpora later.

    Each node has a ``depth``, a ``context`` (``depth`` bytes as a big-endian integer), next-byte
    ``counts``, a ``weight`` (the total count including escapes), and ``escape``: the log10 backoff
    factor applied to the parent's probability of an unseen byte, adjusted for exclusion.
    """

    order: int
    nodes: DataFrame


def train_ppm(documents: DataFrame, order: int = 4) -> ContextTrie:
    """Train a PPM model on contexts of up to ``order`` bytes in ASCII-lowercased ``documents``.

    Nulls and duplicate ids are handled as in ``ppm_scores``. Empty input gives a uniform model.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}, not {order}")
    ngrams = count_keys(get_texts_by_id(documents), _ngram_keys(order))
    edges = (
        _explode_suffixes(ngrams, order)
        .groupBy("depth", "key")
        .agg(F.sum("count").alias("count"))
    )
    nodes = edges.groupBy("depth", _context().alias("context")).agg(
        F.map_from_entries(F.collect_list(F.struct(_symbol(), "count"))).alias(
            "counts"
        ),
        (F.sum("count") + F.count("*")).alias("weight"),
    )
    nodes = materialize(nodes, "context-counts")
    return ContextTrie(
        order, materialize(_with_escape_probabilities(nodes), "context-trie")
    )


def ppm_scores(
    documents: DataFrame, trie: ContextTrie, head_keys: int = HEAD_KEYS
) -> DataFrame:
    """Return the log10 probability (``score``) and code length for each ``doc_id``.

    ``n_symbols`` is the byte count plus one end symbol; ``bits`` and ``bits_per_symbol`` give the
    code length. Null or empty texts are scored as just the end symbol, and long texts are not
    truncated. Rows with a null id are dropped, duplicate ids keep the greatest text, and other
    columns are ignored.
    """
    texts = get_texts_by_id(documents)
    extractor = _ngram_keys(trie.order)
    ngram_scores = materialize(
        _log_probabilities(count_keys(texts, extractor), trie), "gram-scores"
    )
    bits = -F.col("total") / math.log10(2)
    return sum_per_document(texts, extractor, ngram_scores, head_keys).select(
        "doc_id",
        F.col("total").alias("score"),
        F.col("n_keys").alias("n_symbols"),
        bits.alias("bits"),
        (bits / F.col("n_keys")).alias("bits_per_symbol"),
    )


def _with_escape_probabilities(nodes: DataFrame) -> DataFrame:
    parents = nodes.select(
        (F.col("depth") + 1).alias("depth"),
        F.col("context").alias("parent"),
        F.col("counts").alias("parent_counts"),
        F.col("weight").alias("parent_weight"),
    )
    children = nodes.withColumn(
        "parent", _last_bytes(F.col("context"), F.col("depth") - 1)
    )

    # The root backs off to the uniform distribution, where every symbol has a count of 1.
    parent_weight = F.coalesce("parent_weight", F.lit(ALPHABET))
    excluded_weight = F.aggregate(
        F.map_keys("counts"),
        F.lit(0).cast("long"),
        lambda acc, symbol: acc + F.coalesce(F.col("parent_counts")[symbol], F.lit(1)),
    )
    escape = (
        F.size("counts")
        / F.col("weight")
        * parent_weight
        / (parent_weight - excluded_weight)
    )
    joined = children.join(parents, ["depth", "parent"], "left")
    return joined.select(*nodes.columns, F.log10(escape).alias("escape"))


def _log_probabilities(ngrams: DataFrame, trie: ContextTrie) -> DataFrame:
    """Walk the trie from the root to get ``key``, ``count`` and ``value`` per distinct n-gram."""
    suffixes = (
        _explode_suffixes(ngrams, trie.order)
        .groupBy("depth", "key")
        .agg(F.sum("count").alias("count"))
    )
    joined = suffixes.withColumn("context", _context()).join(
        trie.nodes, ["depth", "context"], "left"
    )
    seen_log_prob = F.log10(F.col("counts")[_symbol()] / F.col("weight")).alias("seen")
    escape = F.coalesce("escape", F.lit(0.0)).alias("escape")
    steps = materialize(
        joined.select("depth", "key", "count", seen_log_prob, escape), "trie-steps"
    )

    log_prob = F.coalesce("seen", F.col("escape") + F.col("shorter")).alias("value")
    level = steps.where("depth = 0").withColumn("shorter", F.lit(-math.log10(ALPHABET)))
    for depth in range(1, trie.order + 1):
        backoff = level.select(F.col("key").alias("suffix"), log_prob.alias("shorter"))
        level = steps.where(F.col("depth") == depth)
        level = level.withColumn("suffix", _last_bytes(F.col("key"), F.lit(depth)))
        level = level.join(backoff, "suffix")
    return level.select("key", "count", log_prob)


def _explode_suffixes(ngrams: DataFrame, order: int) -> DataFrame:
    """Emit one row per n-gram and ``depth``, keeping the symbol and ``depth`` bytes of context."""
    exploded = ngrams.withColumn("depth", F.explode(F.lit(list(range(order + 1)))))
    return exploded.withColumn("key", _last_bytes(F.col("key"), F.col("depth") + 1))


def _last_bytes(value: Column, n_bytes: Column) -> Column:
    return value.bitwiseAND(
        F.call_function("shiftleft", F.lit(1).cast("long"), 8 * n_bytes) - 1
    )


def _context() -> Column:
    return F.shiftright("key", 8)


def _symbol() -> Column:
    return (F.col("key") % ALPHABET).cast("short")


def _ngram_keys(order: int) -> KeyExtractor:
    return KeyExtractor(partial(_extract_ngrams, order=order), "long")


def _extract_ngrams(texts: pa.Array, order: int) -> pa.ListArray:
    """Encode each n-gram (``order`` context bytes plus one symbol) as a big-endian integer."""
    lowercased = pc.ascii_lower(texts).cast(pa.binary())
    padded = Ragged.of_bytes(
        pc.binary_join_element_wise(START * order, lowercased, END, b"")
    )
    ngrams = sliding_uint64(padded.values) >> np.uint64(56 - 8 * order)
    cross_boundary_indices = (
        padded.offsets[1:, None] - np.arange(1, order + 1)
    ).ravel()
    valid_ngrams = np.delete(ngrams, cross_boundary_indices).view(np.int64)
    return Ragged.of_sizes(valid_ngrams, padded.sizes - order).to_lists()
