import random
from itertools import combinations

import pytest

from tests.llm.corpora import (
    assert_matches_sql,
    make_documents_df,
    apply_random_edits,
    edge_case_texts,
    random_text,
    with_duplicate_and_null_ids,
    words,
)
from tickwarden.llm import jaccard
from tickwarden.llm.jaccard import JoinSettings, jaccard_groups, jaccard_join
from tickwarden.llm.queries import near_duplicate_groups
from tickwarden.operators import sizing


def brute_force_jaccard_join(texts, settings):
    shingle_sets = []
    for tokens in map(words, texts):
        starts = range(max(len(tokens) - settings.width + 1, bool(tokens)))
        shingle_sets.append(
            {tuple(tokens[start : start + settings.width]) for start in starts}
        )
    components, degrees = list(range(len(texts))), [0] * len(texts)
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= settings.percent * (
            len(left) + len(right) - overlap
        ):
            degrees[i] += 1
            degrees[j] += 1
            min_label, max_label = sorted((components[i], components[j]))
            components = [
                min_label if label == max_label else label for label in components
            ]
    return list(zip(range(len(texts)), map(len, shingle_sets), components, degrees))


def make_near_duplicate_texts():
    """Build a corpus in which a third of the texts are near-duplicates of one base text.

    The rest include a chain of overlapping windows, prefixes and texts of high-frequency words.
    """
    base_text = random_text(1, 150)
    tokens = random_text(2, 400).split()
    texts = [apply_random_edits(base_text, seed, seed % 6) for seed in range(90)]
    texts += [" ".join(tokens[start : start + 120]) for start in range(0, 200, 4)]
    texts += [
        " ".join(tokens[:length]) for length in (1, 2, 3, 4, 8, 9, 11, 12, 20, 22)
    ]
    texts += [
        " ".join(random.Random(seed).choices("ab", k=2 + seed % 30))
        for seed in range(100)
    ]
    texts += [
        *edge_case_texts(),
        base_text.upper(),
        apply_random_edits(edge_case_texts()[-1], 0, 200),
    ]
    return random.Random(0).sample(texts, len(texts))


@pytest.mark.parametrize(
    "settings",
    [
        JoinSettings(),
        JoinSettings(width=3, percent=90, block_places=4),
        JoinSettings(width=2, percent=35, orders=2, block_places=16),
        JoinSettings(width=1, percent=100, orders=1),
    ],
    ids=str,
)
def test_components_and_degrees_match_brute_force(spark, settings):
    texts = make_near_duplicate_texts()
    joined_df = jaccard_join(
        with_duplicate_and_null_ids(make_documents_df(spark, texts)), settings
    )
    assert sorted(map(tuple, joined_df.collect())) == brute_force_jaccard_join(
        texts, settings
    )


def test_jaccard_groups_match_brute_force_without_broadcast(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", -1)
    texts = make_near_duplicate_texts()
    settings = JoinSettings(block_places=8)
    groups_df = jaccard_groups(make_documents_df(spark, texts), settings)
    assert sorted(map(tuple, groups_df.collect())) == [
        row[:3] for row in brute_force_jaccard_join(texts, settings)
    ]


@pytest.fixture
def n_visits(monkeypatch) -> list[int]:
    """Record the number of texts sent to comparison cells in each join pass."""
    counts, original_link = [], jaccard._link

    def link_spy(visits_df, *args):
        counts.append(visits_df.count())
        return original_link(visits_df, *args)

    monkeypatch.setattr(jaccard, "_link", link_spy)
    return counts


def test_work_scales_linearly_with_near_duplicate_group_size(spark, n_visits):
    """Each text shares a trailing segment with each neighbour, so no two can be collapsed."""
    texts = [
        f"{random_text(-1, 100)} {random_text(i + 2, 5)} {random_text(i + 3, 5)}"
        for i in range(1000)
    ]
    groups_df = jaccard_groups(
        make_documents_df(spark, texts), JoinSettings(block_places=20)
    )
    assert {row.component_id for row in groups_df.collect()} == {0}
    assert len(texts) <= sum(n_visits) < 4 * len(texts)


def test_texts_differing_only_in_unique_shingles_link_without_comparison(
    spark, n_visits
):
    texts = [f"{random_text(1, 100)} copy{doc_id}" for doc_id in range(1000)]
    joined_df = jaccard_join(
        make_documents_df(spark, texts), JoinSettings(block_places=20)
    )
    assert sorted(map(tuple, joined_df.collect())) == [
        (doc_id, 97, 0, 999) for doc_id in range(1000)
    ]
    assert n_visits == [1]


def test_variants_below_threshold_are_only_connected_transitively(spark):
    connected_base = random_text(1, 20)
    isolated_base = random_text(2, 20)
    texts = [
        f"{base} {random_text(10 + i, 3)}"
        for i, base in enumerate([connected_base, isolated_base] * 3)
    ]
    texts += [texts[2], texts[3], connected_base]
    expected = brute_force_jaccard_join(texts, JoinSettings())
    assert [component for _, _, component, _ in expected] == [0, 1, 0, 3, 0, 5, 0, 3, 0]
    assert (
        sorted(map(tuple, jaccard_join(make_documents_df(spark, texts)).collect()))
        == expected
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        "a b c d e f g h i",
        "a b c d e f g h i j",
        "k l m n o p q r",
        "k l m n o p q r s",
    ]
    joined_df = jaccard_join(
        make_documents_df(spark, texts), JoinSettings(width=1, percent=90)
    )
    assert [row.component_id for row in joined_df.orderBy("doc_id").collect()] == [
        0,
        0,
        2,
        3,
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_tables_and_blank_texts(spark, texts):
    joined_df = jaccard_join(make_documents_df(spark, texts))
    assert sorted(map(tuple, joined_df.collect())) == brute_force_jaccard_join(
        texts, JoinSettings()
    )


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(near_duplicate_groups, spark, sample_dir)
