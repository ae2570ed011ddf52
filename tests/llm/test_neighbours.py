import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import with_conflicting_columns, with_duplicate_and_null_ids
from tickwarden.llm.neighbours import CollisionIndex, SearchSettings, nearest_neighbours
from tickwarden.llm.queries import embedding_neighbours

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def recall(rows, vectors, query_ids, k):
    """Validate ranks, ordering and scores, then return recall@k against an exact search."""
    matches_by_query = defaultdict(list)
    for row in sorted(rows):
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], rel=1e-12
        )
        matches_by_query[row.query_id].append((-row.score, row.vec_id))
        assert row.rank == len(matches_by_query[row.query_id])
    assert sorted(matches_by_query) == list(query_ids)
    hits = 0
    for query_id, matches in matches_by_query.items():
        assert len(matches) == k and matches == sorted(matches)
        ranking = np.argsort(-(vectors * vectors[query_id]).sum(axis=1), kind="stable")
        hits += len(
            set(ranking[ranking != query_id][:k]) & {vec_id for _, vec_id in matches}
        )
    return hits / (k * len(matches_by_query))


def test_query_recall(spark, large_dir):
    table = pq.read_table(f"{large_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    rows = embedding_neighbours(spark, large_dir).collect()
    assert recall(rows, vectors, range(0, len(vectors), 20), 20) >= 0.95


def test_recall_across_shards_with_skewed_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((1500, 24)) * rng.lognormal(0, 1, (1500, 1))
    vectors[::3] = vectors[0] * 5
    vectors_df = spark.createDataFrame(enumerate(vectors.tolist()), VECTOR_SCHEMA)
    settings = SearchSettings(k=10, shard_rows=400, block_rows=50)
    rows = nearest_neighbours(
        vectors_df.where("vec_id % 10 = 0"), vectors_df, settings
    ).collect()
    assert recall(rows, vectors, range(0, 1500, 10), 10) >= 0.95


def test_collision_threshold_prunes_most_candidates():
    vectors = np.random.default_rng(0).standard_normal((8000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = CollisionIndex(vectors[1:], SearchSettings())
    result = index.search(vectors[0], np.zeros(7999, bool), radius=0.01)
    assert 20 <= result.n_verified < 800


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_vectors = [[1.0, 0.0], [2.0, 1.0], [2.0, -1.0], [-1.0, 0.0], [1.0, 1.0, 1.0]]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    vectors_df = spark.createDataFrame(
        enumerate(valid_vectors + invalid_vectors), VECTOR_SCHEMA
    )
    vectors_df = with_duplicate_and_null_ids(
        with_conflicting_columns(vectors_df), "vec_id"
    )
    rows = nearest_neighbours(
        vectors_df.where("vec_id NOT IN (1, 2, 3)"), vectors_df
    ).collect()
    assert sorted(map(tuple, rows)) == [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -1.0)]


def test_empty_tables(spark):
    empty_df = spark.createDataFrame([], VECTOR_SCHEMA)
    single_row_df = spark.createDataFrame([(0, [1.0])], VECTOR_SCHEMA)
    assert (
        nearest_neighbours(empty_df, single_row_df).isEmpty()
        and nearest_neighbours(single_row_df, empty_df).isEmpty()
    )
