import hashlib
import os.path
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    apply_random_edits,
    edge_case_texts,
    random_text,
    with_duplicate_and_null_ids,
)
from tickwarden.llm.queries import repeated_passages
from tickwarden.llm.repeats import (
    RepeatSettings,
    remove_span_bytes,
    remove_span_chars,
    find_repeated_spans,
    with_spans,
)
from tickwarden.llm.suffix_sort import sort_suffixes


def reference_removal_masks(texts, min_bytes):
    """Yield each text's bytes and a mask marking the bytes in any previously seen window."""
    seen = set()
    for data in ((text or "").encode() for text in texts):
        mask = bytearray(len(data))
        for offset in range(len(data) - min_bytes + 1):
            if (window := data[offset : offset + min_bytes]) in seen:
                mask[offset : offset + min_bytes] = b"\1" * min_bytes
            seen.add(window)
        yield data, bytes(mask)


def make_overlapping_texts():
    """Build texts with varied overlaps; about a third embed a shared line in random words."""
    line = random_text(1, 12)
    passage = random_text(2, 80)
    rng = random.Random(0)
    texts = [
        f"{random_text(seed, seed % 9)} {line} {random_text(-seed, seed % 7)}"
        for seed in range(10, 70)
    ]
    texts += [apply_random_edits(passage, seed, seed % 4) for seed in range(30)]
    texts += [
        f"<{length}{passage[length : 2 * length]}{length}>" for length in range(95, 106)
    ]
    texts += [
        "".join(rng.choices("aaaaaaab\0", k=rng.randrange(400))) for _ in range(40)
    ]
    texts += [
        "ab" * 50,
        "ab" * 51,
        "z" * 99,
        "z" * 99,
        "y" * 101,
        passage * 3,
        *edge_case_texts(),
    ]
    return rng.sample(texts, len(texts))


@settings(deadline=None)
@given(
    st.integers(0, 10**6),
    st.integers(0, 60),
    st.integers(0, 70),
    st.sampled_from([0, 8, 40]),
)
def test_deep_shallow_sort_matches_builtin_sort(seed, n_rows, width, shallow_depth):
    rows = np.random.default_rng(seed).choice(
        [0, 1, 255], (n_rows, width), p=[0.96, 0.02, 0.02]
    )
    order, lcp_lengths = sort_suffixes(rows.astype(np.uint8), shallow_depth)
    expected = sorted(rows.tolist())
    assert sorted(order) == list(range(n_rows)) and rows[order].tolist() == expected
    adjacent_pairs = zip([[], *expected], expected)
    assert lcp_lengths.tolist() == [
        len(os.path.commonprefix(pair)) for pair in adjacent_pairs
    ]


@pytest.mark.parametrize(
    "chosen",
    [
        RepeatSettings(),
        RepeatSettings(hot_level=2, piece_bytes=150),
        RepeatSettings(min_bytes=20, anchor_bytes=5, hot_level=4),
        RepeatSettings(min_bytes=12, anchor_bytes=12),
    ],
    ids=str,
)
def test_spans_match_brute_force_reference(spark, chosen):
    texts = make_overlapping_texts()
    spans_df = find_repeated_spans(
        with_duplicate_and_null_ids(make_documents_df(spark, texts)), chosen
    )
    assert sorted(map(tuple, spans_df.collect())) == [
        (doc_id, *match.span())
        for doc_id, (_, mask) in enumerate(
            reference_removal_masks(texts, chosen.min_bytes)
        )
        for match in re.finditer(b"\1+", mask)
    ]


def test_byte_removal_is_exact_and_text_removal_respects_char_boundaries(spark):
    # The non-ASCII characters on either side of the passage differ in one of their two UTF-8 bytes.
    passage = random_text(5, 30)
    documents_df = make_documents_df(
        spark, [f"é{passage}é", f"©{passage}è", "", passage]
    )
    text, spans = F.col("text"), F.col("spans")
    annotated_df = with_spans(documents_df, find_repeated_spans(documents_df))
    deduplicated = collect_by_id(
        annotated_df.select(
            "doc_id", remove_span_bytes(text, spans), remove_span_chars(text, spans)
        )
    )
    assert deduplicated[0][1:] == (f"é{passage}é".encode(), f"é{passage}é")
    assert deduplicated[1][1:] == (b"\xc2\xa8", "©è")
    assert deduplicated[2][1:] == deduplicated[3][1:] == (b"", "")


def test_removes_many_spans_from_long_text(spark):
    long_text_df = spark.range(1).selectExpr(
        "repeat('ab', int(id) + 5000000) AS text",
        "transform(sequence(0, 99999), n -> (100 * n + 1 AS start, 100 * n + 100 AS end)) AS spans",
    )
    text, spans = F.col("text"), F.col("spans")
    actual = long_text_df.select(
        remove_span_bytes(text, spans), remove_span_chars(text, spans)
    ).first()
    assert tuple(actual) == (b"a" * 100_000, "a" * 100_000)


@pytest.mark.parametrize("texts", [[], [None, "", "short", "short"]])
def test_empty_or_short_input_has_no_spans(spark, texts):
    assert find_repeated_spans(make_documents_df(spark, texts)).isEmpty()


def test_repeated_passages_query_matches_brute_force_reference(spark, sample_dir):
    documents = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    actual = collect_by_id(repeated_passages(spark, sample_dir))
    assert sorted(actual) == documents["doc_id"]
    for doc_id, (data, mask) in zip(
        documents["doc_id"], reference_removal_masks(documents["text"], 100)
    ):
        expected_digest = hashlib.sha256(
            bytes(byte for byte, is_removed in zip(data, mask) if not is_removed)
        ).hexdigest()
        assert actual[doc_id][1:] == (
            len(data),
            sum(mask),
            len(re.findall(b"\1+", mask)),
            expected_digest,
        )
