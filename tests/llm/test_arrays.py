from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import collect_by_id, make_documents_df, words
from tickwarden.llm import occurrences
from tickwarden.llm.arrays import Ragged, iter_chunk_slices, word_hashes
from tickwarden.llm.corpus import split_exact_duplicates, get_texts_by_id
from tickwarden.llm.occurrences import map_with_frequencies

TEXTS = st.lists(st.none() | st.text("ab\x00é \n", max_size=30), max_size=8)


@settings(deadline=None)
@given(TEXTS)
def test_word_hashes_match_iff_words_are_equal(texts):
    hashes = word_hashes(
        Ragged.of_bytes(pa.array(["skipped", *texts], pa.string())[1:])
    )
    assert hashes.sizes.tolist() == [len(words(text)) for text in texts]
    tokens = [word for text in texts for word in words(text)]
    assert (
        len(set(zip(tokens, hashes.values)))
        == len(set(tokens))
        == len(set(hashes.values))
    )


@settings(deadline=None)
@given(TEXTS)
def test_chunk_slices_cover_each_row_exactly_once(texts):
    column = pa.array(texts, pa.string())
    assert [
        text
        for row_slice in iter_chunk_slices(column, 10)
        for text in column[row_slice].to_pylist()
    ] == texts


def test_ragged_sums_are_zero_for_empty_rows():
    assert Ragged.of_sizes(np.arange(1, 5), [0, 3, 0, 1, 0]).sums().tolist() == [
        0,
        6,
        0,
        4,
        0,
    ]


def test_deduplication_keeps_max_text_per_id(spark):
    rows = [(1, "a"), (1, "c"), (1, None), (None, "z"), (2, None)]
    texts_df = get_texts_by_id(spark.createDataFrame(rows, "doc_id int, text string"))
    assert sorted(map(tuple, texts_df.collect())) == [(1, "c"), (2, "")]


def test_malformed_bytes_become_replacement_characters(spark):
    # Intentionally malformed: the middle byte is invalid UTF-8.
    malformed_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert get_texts_by_id(malformed_df).first().text == "a\ufffdb"


def test_exact_duplicates_map_to_smallest_id(spark):
    corpus = split_exact_duplicates(
        get_texts_by_id(make_documents_df(spark, ["é", "b", "é", None, "", "é"]))
    )
    assert sorted(collect_by_id(corpus.originals)) == [0, 1, 3]
    assert sorted(map(tuple, corpus.copies.collect())) == [
        (2, 0, 2),
        (4, 3, 0),
        (5, 0, 2),
    ]
    assert corpus.total_bytes == 7


@pytest.mark.parametrize("max_senders", [4, 100], ids=["relayed", "direct"])
def test_each_chunk_receives_global_frequencies(spark, monkeypatch, max_senders):
    monkeypatch.setattr(occurrences, "MAX_SENDERS", max_senders)
    keys_df = spark.range(3000).selectExpr(
        "id", "xxhash64(IF(id % 3 = 0, 0, id * id % 1777)) AS key"
    )

    def extract_keys(chunk):
        return chunk["key"].to_numpy().view(np.uint64), chunk["key"]

    def build_result(keys, levels):
        return pa.table({"key": keys, "level": levels.astype(np.int64)})

    result_df = map_with_frequencies(
        keys_df, "id", 20 << 20, 1, extract_keys, build_result, "key long, level long"
    )
    counts = Counter(row.key for row in keys_df.collect())
    expected = {(key, count.bit_length() - 1): count for key, count in counts.items()}
    assert Counter(map(tuple, result_df.collect())) == expected
