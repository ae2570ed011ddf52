import math
import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    edge_case_texts,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
    words,
)
from tickwarden.llm.mixing import MixSettings, mix, plan_mix
from tickwarden.llm.queries import TRAINING_MIX, source_mix

SOURCES = ["hot", "hot", "hot", "hot", "", "B", "a", "~", "\uffff", "🙂", None]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    texts = [*edge_case_texts(), *("w " * rng.randrange(400) for _ in range(900))]
    doc_rows = [
        (doc_id, text, None, rng.choice(SOURCES), None)
        for doc_id, text in enumerate(texts)
    ]
    return [
        *doc_rows,
        (-1, "one two", None, "tiny", None),
        (-2, None, None, "wordless", None),
    ]


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        size_per_weight = (
            1.5 * sum(sizes.values()) - sum(capped_targets.values())
        ) / sum(weights.values())
        sources_over_cap = [
            source
            for source, weight in weights.items()
            if weight * size_per_weight > 2 * sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | {
                source: weight * size_per_weight for source, weight in weights.items()
            }
        for source in sources_over_cap:
            capped_targets[source] = 2 * sizes[source]
            del weights[source]


def assert_meets_targets(plan):
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        source_rows, rate = rows_by_source[source], target / max(sizes[source], 1)
        assert all(row.source_size == sizes[source] for row in source_rows)
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert {row.copies for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        sampled_size = sum(row.copies * row.size for row in source_rows)
        assert abs(sampled_size - target) <= max(row.size for row in source_rows)


def test_sources_meet_capped_targets(spark, rows):
    docs = with_duplicate_and_null_ids(
        with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    )
    plan = collect_by_id(plan_mix(docs, TRAINING_MIX))
    assert {doc_id: row.size for doc_id, row in plan.items()} == {
        doc_id: len(words(text)) for doc_id, text, *_ in rows
    }
    assert_meets_targets(plan.values())


def test_sampling_depends_on_seed_but_not_partitioning(spark, configure, rows):
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    baseline = collect_by_id(plan_mix(docs, TRAINING_MIX))
    assert collect_by_id(plan_mix(docs, replace(TRAINING_MIX, seed=1))) != baseline
    configure({"spark.sql.shuffle.partitions": 13})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    assert collect_by_id(plan_mix(docs.repartition(7), TRAINING_MIX)) == baseline


def test_explicit_source_weights_replicate_full_rows(spark):
    doc_rows = [
        (doc_id, "w", None, ["a", None, "c"][doc_id % 3], None) for doc_id in range(30)
    ]
    docs = with_conflicting_columns(spark.createDataFrame(doc_rows, DOCUMENT_SCHEMA))
    mixed_rows = mix(docs, MixSettings({"a": 5, None: 1}, max_epochs=3)).collect()
    assert Counter(row.source for row in mixed_rows) == {"a": 25, None: 5}
    assert Counter(row["copy"] for row in mixed_rows) == {1: 15, 2: 10, 3: 5}
    assert {row.size for row in mixed_rows} == {"extra"}


def test_empty_table(spark):
    assert mix(spark.createDataFrame([], DOCUMENT_SCHEMA), TRAINING_MIX).isEmpty()


def test_query_meets_source_targets(spark, sample_dir):
    plan = source_mix(spark, sample_dir).collect()
    assert all(row.taken == row.size * row.copies for row in plan)
    assert_meets_targets(plan)
