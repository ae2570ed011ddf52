import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    edge_case_texts,
    random_text,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
)
from tickwarden.llm.corpus import read_corpus
from tickwarden.llm.language import train_language_model
from tickwarden.llm.quality import train_quality_model
from tickwarden.llm.queries import document_languages, document_quality
from tickwarden.llm.samples import SampleLimits, bounded_sample

ALPHABETS = {"aa": "aeiklmn", "bb": "aeiprst", "cc": "aeoöxyz"}
LABEL_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [
        (random_text(seed, 40, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(100)
    ]
    rows += [(text, None) for text in edge_case_texts()] + [(None, "dd"), ("123", "dd")]
    train_df = spark.createDataFrame(rows, "text string, lang string")
    return train_language_model(with_conflicting_columns(train_df))


def predict_verdicts(spark, model, texts):
    predictions_df = make_documents_df(spark, texts).select(
        "doc_id", model.identify("text").alias("verdict")
    )
    return [row.verdict for row in sorted(predictions_df.collect())]


def test_language_accuracy_on_held_out_documents(spark, large_dir):
    ground_truth = collect_by_id(
        read_corpus(spark, large_dir, "documents").select("doc_id", "lang")
    )
    rows = document_languages(spark, large_dir).collect()
    assert len(rows) == len(ground_truth)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    accuracy = np.mean(
        [row.lang_pred == ground_truth[row.doc_id].lang for row in held_out]
    )
    assert accuracy > 0.97
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.02)
    assert np.mean([row.rejected for row in held_out]) < 0.02


def test_texts_without_letters_are_undetermined(spark, language_model):
    predictions = predict_verdicts(
        spark, language_model, [None, "", " \n", "12 + 3 🙂"]
    )
    assert set(map(tuple, predictions)) == {("und", 0.0, True)}


def test_ambiguous_and_unknown_language_texts_are_rejected_but_labelled(
    spark, language_model
):
    predictions = predict_verdicts(
        spark, language_model, ["e", random_text(1, 200, "αβγδεζη")]
    )
    assert all(
        prediction.rejected and prediction.lang in ALPHABETS
        for prediction in predictions
    )


def test_language_prediction_uses_full_text(spark, language_model):
    text = random_text(1, 5000, ALPHABETS["aa"]) + random_text(
        2, 60_000, ALPHABETS["bb"]
    )
    [prediction] = predict_verdicts(spark, language_model, [text])
    assert (prediction.lang, prediction.rejected) == ("bb", False)


def test_logits_are_independent_of_batching(language_model):
    texts = [text or "" for text in edge_case_texts()]
    batched_logits = language_model.classifier.logits(pa.array(texts))
    unbatched_logits = [
        language_model.classifier.logits(pa.array([text]))[0] for text in texts
    ]
    assert batched_logits.tolist() == np.array(unbatched_logits).tolist()


def test_models_handle_empty_training_data(spark):
    empty_df = make_documents_df(spark, [])
    lang_model = train_language_model(empty_df)
    assert [
        tuple(prediction) for prediction in predict_verdicts(spark, lang_model, ["a"])
    ] == [("und", 0.0, True)]
    assert predict_verdicts(spark, lang_model, []) == []
    quality_model = train_quality_model(
        empty_df, spark.createDataFrame([(1, 1)], LABEL_SCHEMA)
    )
    assert (
        make_documents_df(spark, ["a"]).select(quality_model.score("text")).first()[0]
        == 0.5
    )


def test_quality_accuracy_on_held_out_documents(spark, large_dir):
    scores = collect_by_id(document_quality(spark, large_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in scores.items()
    )
    assert all(row.predicted == (row.score >= 0.7) for row in scores.values())
    labels = read_corpus(spark, large_dir, "labels").collect()
    for quality in (0, 1):
        class_rows = [scores[row.doc_id] for row in labels if row.quality == quality]
        assert (
            np.mean([row.predicted == quality for row in class_rows if row.held_out])
            > 0.9
        )


def test_quality_model_generalises_to_unseen_repeated_words_and_handles_edge_cases(
    spark,
):
    texts = [
        random_text(seed, 50) if seed % 2 else f"{random_text(seed, 1)} " * 50
        for seed in range(200)
    ]
    docs = make_documents_df(spark, texts + edge_case_texts())
    label_rows = [(doc_id, doc_id % 2) for doc_id in range(150)]
    labels_df = spark.createDataFrame(
        [*label_rows, (200, 1), (201, None), (202, 7), (999, 0)], LABEL_SCHEMA
    )
    model = train_quality_model(
        with_duplicate_and_null_ids(docs),
        with_duplicate_and_null_ids(with_conflicting_columns(labels_df)),
    )
    scores = [
        row[1] for row in sorted(docs.select("doc_id", model.score("text")).collect())
    ]
    assert [round(score) for score in scores[150:200]] == [0, 1] * 25
    assert all(0 <= score <= 1 for score in scores) and scores[200] == scores[201]


def test_samples_are_bounded_distinct_deterministic_and_balanced(spark):
    rows = [(random_text(seed % 300, 20), "common") for seed in range(900)]
    rows += [
        ("huge" * 9000, "common"),
        ("one", "rare"),
        ("two", "rare"),
        ("three", None),
    ]
    df = spark.createDataFrame(rows, "text string, label string")
    limits = SampleLimits(rows=50, text_bytes=4000)
    sample = bounded_sample(df, limits, balanced=True)
    texts = sample["text"].to_pylist()
    assert 20 < len(set(texts)) == len(texts) <= 50 and len("".join(texts)) <= 4000
    assert {"one", "two"} < set(texts) and "three" not in texts
    assert bounded_sample(df.repartition(5), limits, balanced=True).equals(sample)
