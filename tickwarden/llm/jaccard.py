"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings.

If all shingles are ranked in one global ordering, two sets with similarity ``t`` share a shingle
among the first ``(1 - t) * size + 1`` of each. This holds for any ordering, so a candidate pair is
verified only if its prefixes overlap under each of several (Rong et al., 2013). All orderings here
put rare shingles first and differ in how they break ties between shingles of similar frequency.

Texts of equal size that differ only in shingles unique to each, such as a template filled with
serial numbers, form an *equivalence class*: any other text is equally similar to all of them. Like
exact duplicates, they are compared through one representative, the *proxy*, weighted by the number
of documents it represents.

Document pairs are never materialized as rows. Documents are assigned to blocks of bounded size,
with near-duplicates mostly in the same block. A *cell* joins two blocks, or one block with itself,
and receives only the documents that pass the filters against the other side. It returns a spanning
forest and link counts.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.llm.arrays import Ragged, run_start_mask, splitmix64, word_hashes
from tickwarden.llm.corpus import (
    ExactDuplicateSplit,
    join_summaries,
    split_exact_duplicates,
    get_texts_by_id,
)
from tickwarden.llm.occurrences import map_with_frequencies
from tickwarden.operators.graph import connected_components
from tickwarden.operators.sizing import broadcast_if_small
from tickwarden.storage import materialize

_SHINGLES_PER_BYTE = 1 / 6
_SHINGLES_PER_SLOT = 512
_MATRIX_COLUMNS = 4096
_PREFIX_SCHEMA = "doc_id long, n_shingles long, n_shared long, shared_hash long, home long, prefixes array<long>"
_EQUIVALENCE_KEY = ["shared_hash", "home", "n_shingles"]


@dataclass(frozen=True)
class JoinSettings:
    """Documents link when ``100 * intersection >= percent * union`` on ``width``-word shingles.

    ``orders`` and ``block_places`` affect only performance. A document uses one of its block's
    ``block_places`` slots per 512 shingles, rounded up.
    """

    width: int = 5
    percent: int = 80
    orders: int = 3
    block_places: int = 512

    def __post_init__(self) -> None:
        if (
            min(self.width, self.orders, self.block_places) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(f"sizes must be positive and percent at most 100: {self}")


def jaccard_join(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    ``component_id`` is the smallest id in the connected component, and ``n_links`` is the number of
    directly linked documents, including exact duplicates. Text is split on ASCII whitespace, A-Z is
    lowercased, and shingles are compared by 64-bit hash.

    A text shorter than the shingle width yields one shingle. A null text, or one without words, has
    no shingles and no links. Texts are not truncated. Rows with a null id are dropped, duplicate
    ids keep their greatest text, and other columns are ignored.
    """
    corpus = split_exact_duplicates(get_texts_by_id(documents))
    signatures = _build_text_signatures(corpus, settings)
    blocked = _assign_proxy_blocks(signatures, settings)
    grouped_by_block = blocked.withColumns(
        {"group": F.col("block"), "members": F.lit(1)}
    )
    visits = _find_cross_block_candidates(grouped_by_block, settings).union(
        blocked.select("doc_id", "block")
    )
    return _propagate_to_documents(
        signatures, _link(visits, blocked, corpus, settings), corpus.copies
    )


def jaccard_groups(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return the same ``doc_id``, ``n_shingles`` and ``component_id`` as ``jaccard_join``.

    Counting links requires comparing every pair of blocks in a large near-duplicate group. Here
    each block is compared only with itself and the group's first block, then with documents it is
    not yet connected to. The cost for such a group is linear in its size rather than quadratic.
    """
    corpus = split_exact_duplicates(get_texts_by_id(documents))
    signatures = _build_text_signatures(corpus, settings)
    blocked = _assign_proxy_blocks(signatures, settings)
    first_part = F.lit(0).cast("long")
    part = F.col("part")
    partner_parts = F.when(
        part == 0, F.sequence(first_part, F.col("parts") - 1)
    ).otherwise(F.array(first_part, part))
    partner_blocks = F.explode(
        F.transform(partner_parts, lambda x: F.xxhash64("home", x))
    )
    local_links = _link(
        blocked.select("doc_id", partner_blocks.alias("partner")),
        blocked,
        corpus,
        settings,
    )

    grouped = blocked.join(_connected_components(local_links), "doc_id", "left").fillna(
        {"members": 1}
    )
    grouped = materialize(
        grouped.withColumn("group", F.coalesce("first", "doc_id")), "grouped"
    )
    cross_links = _link(
        _find_cross_block_candidates(grouped, settings), blocked, corpus, settings
    )
    return _propagate_to_documents(
        signatures, local_links.union(cross_links), corpus.copies
    ).drop("n_links")


def shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int) -> Ragged:
    """Return the distinct shingle hashes of each text, in ascending order."""
    words = word_hashes(Ragged.of_bytes(pc.ascii_lower(texts)))
    hashes, remaining = words.values, words.remaining
    for offset in range(1, width):
        hashes = splitmix64(hashes) + np.roll(words.values, -offset) * (
            remaining > offset
        )
    shingles = words.holding(hashes)
    shingles = shingles.where(
        remaining >= np.repeat(np.minimum(words.sizes, width), words.sizes)
    )
    for row in shingles:
        row.sort()
    return shingles.where(
        run_start_mask(shingles.values) | run_start_mask(shingles.owners)
    )


def _build_text_signatures(
    corpus: ExactDuplicateSplit, settings: JoinSettings
) -> DataFrame:
    """Compute each distinct text's ``prefixes``, ``proxy`` and proxy ``weight`` (document count).

    A text links to its exact duplicates, and to the rest of its equivalence class if they meet the
    similarity threshold. ``known_links`` counts those links, and ``known_first`` is the smallest id
    reachable through them.
    """
    prefixes_df = map_with_frequencies(
        corpus.originals,
        chunk_by="doc_id",
        total_bytes=corpus.total_bytes,
        keys_per_byte=_SHINGLES_PER_BYTE,
        parse=partial(_parse_chunk, width=settings.width),
        finish=partial(_compute_prefixes, settings=settings),
        schema=_PREFIX_SCHEMA,
    )
    duplicate_counts = corpus.copies.groupBy(F.col("original").alias("doc_id")).count()
    texts = materialize(prefixes_df, "shingle-prefixes").join(
        duplicate_counts, "doc_id", "left"
    )
    texts = texts.withColumn("n_equal", F.coalesce("count", F.lit(0)) + 1)

    grouped = texts.where(F.isnotnull("shared_hash")).groupBy(*_EQUIVALENCE_KEY)
    equivalence_classes = grouped.agg(
        F.min("doc_id").alias("proxy"),
        F.sum("n_equal").alias("n_alike"),
        F.count("*").alias("n"),
    )
    equivalence_classes = materialize(
        equivalence_classes.where("n > 1").drop("n"), "twins"
    )
    union_size = 2 * F.col("n_shingles") - F.col("n_shared")
    meets_threshold = 100 * F.col("n_shared") >= settings.percent * union_size
    return join_summaries(texts, equivalence_classes, _EQUIVALENCE_KEY, "left").select(
        *["doc_id", "n_shingles", "home", "prefixes"],
        F.coalesce("proxy", "doc_id").alias("proxy"),
        F.coalesce("n_alike", "n_equal").alias("weight"),
        (F.coalesce(F.when(meets_threshold, F.col("n_alike")), "n_equal") - 1).alias(
            "known_links"
        ),
        F.coalesce(F.when(meets_threshold, F.col("proxy")), "doc_id").alias(
            "known_first"
        ),
    )


def _assign_proxy_blocks(signatures: DataFrame, settings: JoinSettings) -> DataFrame:
    """Assign each proxy with non-empty prefixes to a ``block``.

    Each blocking key (``home``) is salted into ``parts`` blocks, with ``part`` as the salt.
    """
    proxies = signatures.where(
        (F.col("doc_id") == F.col("proxy")) & (F.size("prefixes") > 0)
    )
    proxies = proxies.select("doc_id", "n_shingles", "weight", "home", "prefixes")
    proxies = materialize(proxies, "proxies")

    n_slots = F.sum(F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT))
    block_counts = proxies.groupBy("home").agg(
        F.ceil(n_slots / settings.block_places).alias("parts")
    )
    skewed_keys = materialize(block_counts.where("parts > 1"), "crowded-homes")
    return (
        join_summaries(proxies, skewed_keys, ["home"], "left")
        .fillna({"parts": 1})
        .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")))
        .withColumn("block", F.xxhash64("home", "part"))
    )


def _parse_chunk(chunk: pa.Table, width: int):
    sets = shingle_sets(chunk["text"], width)
    return sets.values, (chunk["doc_id"], sets)


def _compute_prefixes(parsed, levels: np.ndarray, settings: JoinSettings) -> pa.Table:
    """Compute each set's prefixes, concatenated across orderings, and its blocking key ``home``.

    Most near-duplicates get the same blocking key. Shingles unique to one text sort first in every
    ordering and cannot match, so they are omitted. A text with enough of them has empty prefixes
    and needs no comparison. The others get a hash of their shared shingles, which is the same
    within an equivalence class. Each ordering hashes the shingles with a different seed.
    """
    doc_ids, sets = parsed
    sizes, is_shared = sets.sizes, levels > 0
    min_overlap = -(-sizes * settings.percent // 100)
    n_shared = sets.holding(is_shared).sums(np.int64)
    prefix_lengths = np.clip(n_shared - min_overlap + 1, 0, n_shared)

    blocking_keys, shared_hashes = np.zeros((2, len(sets)), np.uint64)
    prefixes = [np.zeros(0, np.uint64)]
    for row in np.flatnonzero(prefix_lengths):
        span = slice(sets.offsets[row], sets.offsets[row + 1])
        shingles = sets.values[span][is_shared[span]]
        freq_levels = levels[span][is_shared[span]]
        shared_hashes[row] = splitmix64(shingles).sum()
        sorted_levels = np.sort(freq_levels)
        blocking_keys[row] = shingles[
            freq_levels == sorted_levels[len(sorted_levels) // 3]
        ][0]
        eligible = freq_levels <= sorted_levels[prefix_lengths[row] - 1]
        for order in range(settings.orders):
            tokens = splitmix64(shingles[eligible] + np.uint64(order))
            prefixes.append(
                tokens[
                    np.lexsort((tokens, freq_levels[eligible]))[: prefix_lengths[row]]
                ]
            )
    packed = Ragged.of_sizes(
        np.concatenate(prefixes).view(np.int64), prefix_lengths * settings.orders
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_shingles": sizes,
            "n_shared": n_shared,
            "shared_hash": pa.array(
                shared_hashes.view(np.int64), mask=prefix_lengths == 0
            ),
            "home": blocking_keys.view(np.int64),
            "prefixes": packed.to_lists(),
        }
    )


def _find_cross_block_candidates(
    grouped: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Pair each ``doc_id`` with the ``partner`` blocks that overlap its prefix in every ordering.

    Documents in the same ``group`` need no comparison. For each token, documents in the largest
    group are joined only to blocks where another group has that token, so the largest group is
    never self-joined.
    """
    prefix_length = (F.size("prefixes") / settings.orders).alias("length")
    tokens = grouped.select(
        "*", prefix_length, F.posexplode("prefixes").alias("at", "token")
    )
    token_stats = tokens.groupBy("token").agg(
        F.max_by("group", "members").alias("largest"),
        ((F.min("block") < F.max("block")) & (F.min("group") < F.max("group"))).alias(
            "bridges"
        ),
    )
    cross_block_tokens = materialize(
        token_stats.where("bridges").drop("bridges"), "bridge-tokens"
    )
    postings = join_summaries(tokens, cross_block_tokens, ["token"]).select(
        *["token", "doc_id", "block"],
        F.floor(F.col("at") / F.col("length")).alias("order"),
        (F.col("group") == F.col("largest")).alias("in_largest"),
    )
    postings = materialize(postings, "bridging-prefixes")

    token_blocks = postings.groupBy("token", "block").agg(
        F.bool_or(~F.col("in_largest")).alias("other")
    )
    in_largest_key = F.explode(F.array_distinct(F.array(F.lit(False), "other"))).alias(
        "in_largest"
    )
    partner_blocks = token_blocks.select(
        "token", F.col("block").alias("partner"), in_largest_key
    )
    partner_blocks = materialize(partner_blocks, "bridged-blocks")
    return (
        join_summaries(postings, partner_blocks, ["token", "in_largest"])
        .where("block != partner")
        .groupBy("doc_id", "partner")
        .agg(F.size(F.collect_set("order")).alias("orders"))
        .where(F.col("orders") == settings.orders)
        .drop("orders")
    )


def _link(
    visits: DataFrame,
    blocked: DataFrame,
    corpus: ExactDuplicateSplit,
    settings: JoinSettings,
) -> DataFrame:
    """Group texts into cells by block and ``partner``, join each cell and materialize the links."""

    def join_cell(cell: pa.Table) -> pa.Table:
        return _join_cell(cell, settings)

    visits = materialize(visits, "cell-visits")
    cells = (
        corpus.originals.join(
            broadcast_if_small(visits.select("doc_id")), "doc_id", "left_semi"
        )
        .join(blocked, "doc_id")
        .join(visits, "doc_id")
        .select(
            F.least("block", "partner").alias("low"),
            F.greatest("block", "partner").alias("high"),
            *["block", "doc_id", "weight", "text", "prefixes"],
        )
        .groupBy("low", "high")
    )
    return materialize(
        cells.applyInArrow(join_cell, "doc_id long, root long, links long"), "links"
    )


def _join_cell(cell: pa.Table, settings: JoinSettings) -> pa.Table:
    """Return each linked document's smallest reachable id and link count within the cell."""
    cell = cell.sort_by("doc_id")
    blocks = cell["block"].to_numpy()
    left, right = (
        np.flatnonzero(blocks == cell[side][0].as_py()) for side in ("low", "high")
    )
    is_candidate = (blocks[left, None] != blocks[right]) | (left[:, None] < right)

    prefixes = Ragged.of_lists(cell["prefixes"])
    prefix_lengths = np.repeat(prefixes.sizes // settings.orders, settings.orders)
    prefixes = Ragged.of_sizes(prefixes.values, prefix_lengths)
    for order in range(settings.orders):
        sides = (
            prefixes.take(side * settings.orders + order) for side in (left, right)
        )
        is_candidate &= _intersection_sizes(*sides) > 0

    rows = is_candidate.any(axis=1)
    columns = is_candidate.any(axis=0)
    left, right, is_candidate = (
        left[rows],
        right[columns],
        is_candidate[np.ix_(rows, columns)],
    )
    sets = shingle_sets(cell["text"], settings.width)
    intersection = _intersection_sizes(sets.take(left), sets.take(right))
    union = sets.sizes[left, None] + sets.sizes[right] - intersection
    rows, columns = np.nonzero(
        is_candidate & (100 * intersection >= settings.percent * union)
    )

    src = np.concatenate((left[rows], right[columns]))
    dst = np.concatenate((right[columns], left[rows]))
    link_counts = np.bincount(src, cell["weight"].to_numpy()[dst], len(cell)).astype(
        np.int64
    )
    doc_ids = cell["doc_id"].to_numpy()
    roots = _find_component_roots(src, dst, len(cell))
    return pa.table(
        {"doc_id": doc_ids, "root": doc_ids[roots], "links": link_counts}
    ).filter(link_counts > 0)


def _intersection_sizes(left: Ragged, right: Ragged) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between two lists of sets."""
    common = np.intersect1d(left.values, right.values)
    sides = [side.where(np.isin(side.values, common)) for side in (left, right)]
    entries = [
        (len(side), side.owners, np.searchsorted(common, side.values)) for side in sides
    ]
    sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common), _MATRIX_COLUMNS):
        stop = min(start + _MATRIX_COLUMNS, len(common))
        incidence = []
        for n_sets, rows, columns in entries:
            in_range = (columns >= start) & (columns < stop)
            incidence.append(np.zeros((n_sets, stop - start), np.float32))
            incidence[-1][rows[in_range], columns[in_range] - start] = 1
        sizes += (incidence[0] @ incidence[1].T).astype(np.int64)
    return sizes


def _find_component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    return roots


def _connected_components(forest: DataFrame) -> DataFrame:
    """Label each linked ``doc_id`` with its component's min id (``first``) and size (``members``)."""
    labels = connected_components(forest.select("doc_id", "root")).toDF(
        "doc_id", "label"
    )
    labels = materialize(labels, "component-labels")
    component_stats = labels.groupBy("label").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("members")
    )
    return join_summaries(
        labels, materialize(component_stats, "components"), ["label"]
    ).drop("label")


def _propagate_to_documents(
    signatures: DataFrame, forest: DataFrame, copies: DataFrame
) -> DataFrame:
    """Propagate each proxy's results to its equivalence class, then to their exact duplicates."""
    link_counts = forest.groupBy("doc_id").agg(F.sum("links").alias("links"))
    proxy_results = (
        _connected_components(forest)
        .join(link_counts, "doc_id")
        .withColumnRenamed("doc_id", "proxy")
    )
    proxy_results = materialize(
        proxy_results.select("proxy", "first", "links"), "linked-proxies"
    )
    originals = join_summaries(signatures, proxy_results, ["proxy"], "left").select(
        F.col("doc_id").alias("original"),
        "n_shingles",
        F.coalesce("first", "known_first").alias("first"),
        (F.coalesce("links", F.lit(0)) + F.col("known_links")).alias("n"),
    )
    originals = materialize(originals, "linked-texts")
    all_documents = originals.withColumn("doc_id", F.col("original")).unionByName(
        join_summaries(copies.drop("n_bytes"), originals.where("n > 0"), ["original"])
    )
    has_words = F.col("n_shingles") > 0
    return all_documents.select(
        "doc_id",
        "n_shingles",
        F.when(has_words, F.col("first"))
        .otherwise(F.col("doc_id"))
        .alias("component_id"),
        F.when(has_words, F.col("n")).otherwise(0).alias("n_links"),
    )
