import math
import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    lower,
    edge_case_texts,
    random_text,
    with_duplicate_and_null_ids,
    words,
)
from tickwarden.llm.ppm import ALPHABET, END, START, ppm_scores, train_ppm
from tickwarden.llm.queries import language_model_scores
from tickwarden.llm.unigrams import unigram_scores

TRAINING_TEXTS = [
    *edge_case_texts()[:-1],
    *(random_text(seed, 60) for seed in range(20)),
]
SCORING_TEXTS = [
    *edge_case_texts(),
    random_text(3, 60),
    random_text(99, 80),
    "Unseen: XYZ ÿ 123",
]


class ReferencePpmCoder:
    """Reference PPM (prediction by partial matching): scores each symbol with an explicit exclusion set."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = defaultdict(Counter)
        for text in texts:
            for context, symbol in self.events(text):
                for backoff in range(order + 1):
                    self.counts[context[backoff:]][symbol] += 1

    def events(self, text):
        data = START * self.order + lower(text).encode() + END
        return [
            (data[pos - self.order : pos], data[pos])
            for pos in range(self.order, len(data))
        ]

    def chance(self, context, symbol):
        probability, excluded = 1.0, set()
        for backoff in range(self.order + 1):
            if counts := self.counts.get(context[backoff:]):
                total = len(counts) + sum(
                    n for candidate, n in counts.items() if candidate not in excluded
                )
                if symbol in counts:
                    return probability * counts[symbol] / total
                probability *= len(counts) / total
                excluded |= set(counts)
        return probability / (ALPHABET - len(excluded))

    def score(self, text):
        return sum(math.log10(self.chance(*event)) for event in self.events(text))


@pytest.mark.parametrize("context", [b"aaa", b"ka ", b"zzz", START * 3])
def test_reference_coder_probabilities_sum_to_one(context):
    coder = ReferencePpmCoder(TRAINING_TEXTS, 3)
    assert sum(
        coder.chance(context, symbol) for symbol in range(ALPHABET)
    ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "head_keys"), [(0, 5), (4, 300), (6, 10**6)])
def test_ppm_scores_match_reference_coder(spark, order, head_keys):
    trie = train_ppm(
        with_duplicate_and_null_ids(make_documents_df(spark, TRAINING_TEXTS)), order
    )
    scores = collect_by_id(
        ppm_scores(
            with_duplicate_and_null_ids(make_documents_df(spark, SCORING_TEXTS)),
            trie,
            head_keys,
        )
    )
    coder = ReferencePpmCoder(TRAINING_TEXTS, order)
    assert len(scores) == len(SCORING_TEXTS)
    for doc_id, text in enumerate(SCORING_TEXTS):
        assert scores[doc_id].score == pytest.approx(coder.score(text), rel=1e-9)
        assert scores[doc_id].n_symbols == len((text or "").encode()) + 1


@pytest.mark.parametrize("head_keys", [0, 40])
def test_unigram_scores_match_reference_counts(spark, head_keys):
    scoring_df, training_df = (
        with_duplicate_and_null_ids(make_documents_df(spark, texts))
        for texts in (SCORING_TEXTS, TRAINING_TEXTS)
    )
    scores = collect_by_id(unigram_scores(scoring_df, training_df, head_keys))
    counts = Counter(token for text in TRAINING_TEXTS for token in [*words(text), None])
    denominator = counts.total() + len(counts) + 1
    for doc_id, text in enumerate(SCORING_TEXTS):
        token_counts = [counts[token] for token in [*words(text), None]]
        baseline_score = sum(
            math.log10((count + 1) / denominator) for count in token_counts
        )
        expected = (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            baseline_score,
        )
        assert tuple(scores[doc_id]) == pytest.approx(expected, rel=1e-9)


def test_handles_empty_tables(spark):
    empty_df = make_documents_df(spark, [])
    single_doc_df = make_documents_df(spark, ["ab"])
    empty_trie = train_ppm(empty_df, order=2)
    assert ppm_scores(single_doc_df, empty_trie).first().bits == pytest.approx(24)
    assert tuple(unigram_scores(single_doc_df, empty_df).first()) == (0, 2, 0, 0, 0.0)
    assert (
        ppm_scores(empty_df, empty_trie).isEmpty()
        and unigram_scores(empty_df, single_doc_df).isEmpty()
    )


def test_held_out_documents_compress_well(spark, sample_dir):
    rows = language_model_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 7 == 2) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert sum(row.bits for row in held_out) < 2.7 * sum(
        row.n_symbols for row in held_out
    )
