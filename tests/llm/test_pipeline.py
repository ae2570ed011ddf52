from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    apply_random_edits,
    edge_case_texts,
    random_text,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
)
from tickwarden.llm.corpus import read_corpus
from tickwarden.storage import materialize

ITEM = random_text(1001, 30)
PASSAGE = random_text(1002, 60)
CLEAN_TEXTS = [random_text(seed, 200) for seed in range(2, 42)]


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    items_df = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    items_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def make_corpus_df(spark, texts):
    rows = [
        (
            doc_id,
            text,
            "en" if doc_id % 9 else None,
            ["a", "b", None][doc_id % 3],
            len(text or ""),
        )
        for doc_id, text in enumerate(texts)
    ]
    return with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))


def test_each_stage_drops_only_expected_documents(spark, tables_dir):
    injected_texts = {
        40: None,
        41: "12 34",
        42: CLEAN_TEXTS[0],
        43: apply_random_edits(CLEAN_TEXTS[1], 0, 2),
        44: f"{random_text(50, 90)} <{PASSAGE}>",
        45: f"[{PASSAGE}] {random_text(51, 90)}",
        46: PASSAGE,
        47: f"{random_text(52, 90)} {ITEM}",
    }
    docs = make_corpus_df(spark, [*CLEAN_TEXTS, *injected_texts.values()])
    original_by_id = collect_by_id(docs)
    expected_dtypes = docs.dtypes
    dropped_ids = []
    for name, stage in STAGES[:-1]:
        input_by_id = collect_by_id(docs)
        docs = materialize(stage(spark, docs, tables_dir), name)
        assert docs.dtypes == expected_dtypes
        dropped_ids.append(sorted(input_by_id.keys() - collect_by_id(docs).keys()))
    assert dropped_ids == [[40, 41], [42, 43], [46], [47]]

    retained_by_id = collect_by_id(docs)
    expected_text = f"[] {random_text(51, 90)}"
    assert [
        doc_id
        for doc_id, row in retained_by_id.items()
        if row != original_by_id[doc_id]
    ] == [45]
    assert (retained_by_id[45].text, retained_by_id[45].n_chars) == (
        expected_text,
        len(expected_text),
    )
    mixed_rows = STAGES[-1][1](spark, docs, tables_dir).collect()
    assert all(row.text == retained_by_id[row.doc_id].text for row in mixed_rows)
    assert len(mixed_rows) == pytest.approx(1.5 * len(retained_by_id), abs=3)


@pytest.mark.parametrize(("name", "stage"), STAGES, ids=[name for name, _ in STAGES])
def test_stages_handle_edge_cases_and_empty_tables(spark, tables_dir, name, stage):
    texts = edge_case_texts()
    docs = with_duplicate_and_null_ids(make_corpus_df(spark, texts))
    retained_ids = {row.doc_id for row in stage(spark, docs, tables_dir).collect()}
    blank_ids = {0, 1, 2, 8, 9, 10}
    all_ids = set(range(len(texts)))
    expected = {
        "language_id": all_ids - blank_ids | {None},
        "near_duplicates": all_ids - {11, 12, 13, 14, 15, 16},
        "repeated_passages": all_ids - {14, 15},
        "decontamination": all_ids,
    }
    assert (
        retained_ids == expected[name]
        if name in expected
        else set() < retained_ids <= all_ids
    )
    assert stage(spark, make_corpus_df(spark, []), tables_dir).isEmpty()


@pytest.mark.parametrize("stage", dict(STAGES).values(), ids=list(dict(STAGES)))
def test_stages_are_independent_of_row_order_and_partitioning(
    spark, configure, tables_dir, stage
):
    """A task retried after executor loss may receive its rows in a different order."""
    near_duplicates = [apply_random_edits(CLEAN_TEXTS[1], seed, 2) for seed in range(6)]
    contaminated_texts = [
        f"{random_text(seed, 90)} {PASSAGE} {ITEM}" for seed in range(50, 54)
    ]
    docs = make_corpus_df(
        spark,
        [*CLEAN_TEXTS, None, CLEAN_TEXTS[0], *near_duplicates, *contaminated_texts],
    )

    def run_stage(df, n_partitions):
        configure({"spark.sql.shuffle.partitions": n_partitions})
        materialized_df = materialize(df, "documents")
        return Counter(map(tuple, stage(spark, materialized_df, tables_dir).collect()))

    baseline = run_stage(docs.coalesce(1), 1)
    reordered_df = docs.repartition(5).sortWithinPartitions("doc_id", ascending=False)
    assert baseline and baseline == run_stage(reordered_df, 7)


def test_end_to_end_run_retains_most_documents_and_removes_duplicates(
    spark, sample_dir
):
    mixed_df = run(spark, sample_dir)
    first_copies_df = mixed_df.where("copy = 1")
    docs = read_corpus(spark, sample_dir, "documents")
    assert mixed_df.columns == [*docs.columns, "copy"]
    assert (
        first_copies_df.count()
        == first_copies_df.select("text").distinct().count()
        > 0.6 * docs.count()
    )
