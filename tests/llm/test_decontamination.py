import re

import pytest

from tests.llm.corpora import (
    assert_matches_sql,
    make_documents_df,
    apply_random_edits,
    edge_case_texts,
    random_text,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
)
from tickwarden.llm import decontamination
from tickwarden.llm.decontamination import ContainmentSettings, find_contained_items
from tickwarden.llm.queries import benchmark_contamination


def shingles(text, width):
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_containment(texts, items, settings):
    item_shingle_sets = [
        (item_id, shingles(text, settings.width)) for item_id, text in set(items)
    ]
    doc_shingle_sets = [shingles(text, settings.width) for text in texts]
    return {
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in enumerate(doc_shingle_sets)
        for item_id, item_shingles in item_shingle_sets
        if item_shingles
        and 100 * len(item_shingles & doc_shingles)
        >= settings.percent * len(item_shingles)
    }


def search(spark, texts, items, settings=ContainmentSettings()):
    items_df = with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )
    rows = find_contained_items(
        with_duplicate_and_null_ids(make_documents_df(spark, texts)), items_df, settings
    ).collect()
    assert len(set(rows)) == len(rows)
    return set(map(tuple, rows))


def make_contaminated_texts(items):
    """Embed each item, with up to three edits, in documents with 0 to 10,000 words of padding."""
    return [
        f"{random_text(-item_id, padding)}\n{apply_random_edits(text, item_id, n_edits)} {random_text(-padding, padding)}"
        for item_id, text in items
        for n_edits, padding in [
            (0, 0),
            (0, 5000),
            (1, 40),
            (1, 700),
            (2, 300),
            (3, 10),
        ]
    ]


@pytest.mark.parametrize("n_words", [5, 30, 150])
def test_containment_matches_brute_force(spark, n_words):
    items = [
        (item_id, random_text(10**6 + item_id, n_words + item_id))
        for item_id in range(12)
    ]
    texts = make_contaminated_texts(items)
    expected = brute_force_containment(texts, items, ContainmentSettings())
    assert len(expected) >= 24
    assert search(spark, texts, items) == expected


def test_handles_edge_case_items_and_skew_without_broadcast(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", -1)
    item = random_text(7, 20)
    settings = ContainmentSettings(width=3, percent=50)
    items = [
        (1, item),
        (1, item),
        (2, item),
        (None, item),
        (3, None),
        (4, "?!"),
        (5, "two words"),
    ]
    texts = [
        *edge_case_texts(),
        item.upper().replace(" ", ", "),
        *make_contaminated_texts([(1, item)] * 3),
    ]
    assert search(spark, texts, items, settings) == brute_force_containment(
        texts, items, settings
    )


def test_containment_threshold_is_inclusive(spark):
    texts = ["so a b c d e f g h then", "so a b c d e f g then"]
    assert search(spark, texts, [(1, "a b c d e f g h i")]) == {(0, 1, 0.8)}


def test_empty_tables(spark):
    assert not search(spark, [], [(1, random_text(1, 20))]) and not search(
        spark, [random_text(1, 20)], []
    )


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(benchmark_contamination, spark, sample_dir)
