"""Approximate maximum-inner-product search by query-aware collision counting (Huang et al., 2015).

Each random projection stores the vectors in a sorted array. A vector *collides* with a query in a
projection if it falls in a window centred on the query's projected value. Vectors that reach the
collision threshold are scored exactly. The windows then widen (virtual rehashing) until the search
radius covers the current top ``k``: any better vector would very likely have collided by then.

Vectors are hash-partitioned into shards and queries into blocks by id, so duplicate embeddings do
not cause skew. Each task indexes one shard and searches it for one block of queries.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwarden.llm.arrays import Ragged
from tickwarden.llm.corpus import deduplicate_by_key

_HALF_WINDOW = 1.5
_PAGES = 255
_MIN_RADIUS = 0.05
_RADIUS_PROBES = 16
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class SearchSettings:
    """Search parameters. Each true top-``k`` match is found with probability about ``recall`` or more.

    Windows widen by a factor of ``growth``. The row counts limit per-task memory.
    """

    k: int = 20
    recall: float = 0.95
    projections: int = 128
    growth: float = 1.15
    shard_rows: int = 8192
    block_rows: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        sizes = (self.k, self.projections, self.shard_rows, self.block_rows)
        if min(sizes) < 1 or self.growth <= 1 or not 0.5 <= self.recall < 1:
            raise ValueError(
                f"a size, the growth or the recall is out of range: {self}"
            )


def nearest_neighbours(
    queries: DataFrame, vectors: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's approximate top ``k``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the inner
    product in double precision, and ties go to the smaller id. A query is matched against vectors
    of the same dimension, excluding its own id. Rows with a null id are dropped, as are vectors
    that are null, empty, zero, or contain a null or non-finite value. Rows are deduplicated by id,
    keeping the greatest embedding.
    """
    queries = _filter_valid_vectors(queries)
    vectors = _filter_valid_vectors(vectors)
    n_blocks = max(1, math.ceil(queries.count() / settings.block_rows))
    n_shards = max(1, math.ceil(vectors.count() / settings.shard_rows))

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, settings)

    blocks = _partition_and_replicate(queries, "block", n_blocks, "shard", n_shards)
    shards = _partition_and_replicate(vectors, "shard", n_shards, "block", n_blocks)
    matches = blocks.cogroup(shards).applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(F.col("rank") <= settings.k)


class SearchResult(NamedTuple):
    """A shard's top row indices and scores, the final radius, and the number of vectors scored."""

    rows: np.ndarray
    scores: np.ndarray
    radius: float
    n_verified: int


class CollisionIndex:
    """Index of sorted random projections over one shard's vectors.

    The vectors are scaled into the unit ball and mapped onto the unit sphere with an extra
    coordinate (Neyshabur and Srebro, 2015), so a larger inner product means a smaller distance.
    """

    def __init__(self, vectors: np.ndarray, settings: SearchSettings) -> None:
        self.vectors, self.settings = vectors, settings
        scaled = vectors / np.abs(vectors).max()
        scaled /= np.linalg.norm(scaled, axis=1).max()
        extra_coord = np.sqrt(np.maximum(0, 1 - np.square(scaled).sum(axis=1)))
        self.points = np.column_stack((scaled, extra_coord))
        self.directions = _random_directions(self.points.shape[1], settings)

        # Shift the projections into disjoint ranges so one binary search covers them all.
        projected = self.directions @ self.points.T
        order = np.argsort(projected, axis=1)
        self.reach = 2 * math.sqrt(self.points.shape[1]) + 1
        self.shifts = 4 * self.reach * np.arange(settings.projections)
        self.arrays = (
            np.take_along_axis(projected, order, 1) + self.shifts[:, None]
        ).ravel()

        # Windows are page-aligned, so a vector's position can be stored as a one-byte page number.
        self.page_rows = math.ceil(len(vectors) / _PAGES)
        self.pages, self.scratch = np.empty((2, *order.shape), np.uint8)
        np.put_along_axis(
            self.pages, order, np.arange(len(vectors)) // self.page_rows, 1
        )
        self.threshold = _collision_threshold(self.points.shape[1], settings)

    def search(
        self, query: np.ndarray, excluded: np.ndarray, radius: float
    ) -> SearchResult:
        """Find the top ``k`` vectors that are not ``excluded``, widening the search from ``radius``."""
        point = np.append(query / np.abs(query).max(), 0)
        point /= np.linalg.norm(point)
        centres = self.directions @ point + self.shifts
        unseen = ~excluded
        rows = np.zeros(0, np.int64)
        scores = np.zeros(0)
        while True:
            is_candidate = self._collisions(centres, radius) >= self.threshold
            new_rows = np.flatnonzero(is_candidate & unseen)
            unseen[new_rows] = False
            rows = np.concatenate((rows, new_rows))
            scores = np.concatenate(
                (scores, (self.vectors[new_rows] * query).sum(axis=1))
            )
            top_k = np.lexsort((rows, -scores))[: self.settings.k]
            rows, scores = rows[top_k], scores[top_k]

            is_full = len(rows) == self.settings.k
            kth_distance = (
                np.linalg.norm(self.points[rows[-1]] - point) if is_full else math.inf
            )
            if kth_distance <= radius or not unseen.any():
                return SearchResult(
                    rows, scores, min(kth_distance, radius), (~unseen & ~excluded).sum()
                )
            radius = min(radius * self.settings.growth, kth_distance)

    def _collisions(self, centres: np.ndarray, radius: float) -> np.ndarray:
        """Count, for each vector, the projections in which it falls inside the query's window."""
        half_width = min(_HALF_WINDOW * radius, self.reach)
        offsets = len(self.vectors) * np.arange(len(centres))
        start_page = (
            np.searchsorted(self.arrays, centres - half_width) - offsets
        ) // self.page_rows
        end_page = -(
            (offsets - np.searchsorted(self.arrays, centres + half_width, "right"))
            // self.page_rows
        )
        # Pages before the window wrap around to large uint8 values.
        in_window = np.subtract(
            self.pages, start_page.astype(np.uint8)[:, None], out=self.scratch
        )
        np.less(
            in_window,
            (end_page - start_page).astype(np.uint8)[:, None],
            out=in_window.view(bool),
        )
        return in_window.sum(axis=0, dtype=np.min_scalar_type(len(centres)))


def _random_directions(dimension: int, settings: SearchSettings) -> np.ndarray:
    """Generate random directions, orthogonalized in batches to reduce collision count variance."""
    rng = np.random.default_rng(settings.seed)
    batch_size = min(dimension, settings.projections)
    matrices = rng.standard_normal(
        (math.ceil(settings.projections / batch_size), dimension, batch_size)
    )
    bases = np.concatenate([np.linalg.qr(matrix)[0].T for matrix in matrices])
    return bases[: settings.projections] * math.sqrt(dimension)


def _collision_threshold(dimension: int, settings: SearchSettings) -> int:
    """Return the collision count a vector at exactly the radius reaches with probability ``recall``.

    Orthogonal projections split a fixed squared distance, so the variance explained by that
    distance is subtracted from the count's binomial variance.
    """
    normal = NormalDist()
    n_projections = settings.projections
    collision_prob = 2 * normal.cdf(_HALF_WINDOW) - 1
    explained_var = (
        2
        * (_HALF_WINDOW * normal.pdf(_HALF_WINDOW)) ** 2
        * min(1, n_projections / dimension)
    )
    stddev = math.sqrt(
        n_projections * (collision_prob * (1 - collision_prob) - explained_var)
    )
    return math.floor(
        n_projections * collision_prob - normal.inv_cdf(settings.recall) * stddev
    )


def _search_shard(
    block: pa.Table, shard: pa.Table, settings: SearchSettings
) -> pa.Table:
    """Search a shard for each query, warm-starting from the median radius of the first few."""
    if not len(block) or not len(shard):
        return _MATCH_SCHEMA.empty_table()
    (query_ids, queries), (vec_ids, vectors) = _to_ids_and_matrix(
        block
    ), _to_ids_and_matrix(shard)
    index = CollisionIndex(vectors, settings)
    results, start_radius = [], _MIN_RADIUS
    for query_id, query in zip(query_ids, queries):
        results.append(index.search(query, vec_ids == query_id, start_radius))
        if len(results) == _RADIUS_PROBES:
            start_radius = max(
                np.median([result.radius for result in results]), _MIN_RADIUS
            )
    rows, scores, *_ = zip(*results)
    match_query_ids = np.repeat(query_ids, [len(matches) for matches in rows])
    return pa.table(
        [match_query_ids, vec_ids[np.concatenate(rows)], np.concatenate(scores)],
        schema=_MATCH_SCHEMA,
    )


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("vec_id")
    values = Ragged.of_lists(table["embedding"]).values.astype(np.float64)
    return table["vec_id"].to_numpy(), values.reshape(len(table), -1)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    df = df.select(F.col("vec_id").cast("long"), F.col("embedding").alias("embedding"))
    return deduplicate_by_key(df, "vec_id", "embedding").where(is_finite & is_nonzero)


def _partition_and_replicate(
    df: DataFrame, bucket_col: str, n_buckets: int, replica_col: str, n_replicas: int
):
    """Hash rows into buckets, replicate them for each bucket of the other input, and group them."""
    return (
        df.withColumn(
            bucket_col, F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets)).cast("int")
        )
        .withColumn(replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))))
        .withColumn("length", F.size("embedding"))
        .groupBy("shard", "block", "length")
    )
