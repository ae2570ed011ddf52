"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string

import duckdb
import pytest

from tickwarden.llm.queries import equivalent_sql

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their own intermediate and result columns.
CONFLICTING_COLUMNS = "count key value score size start end chunk group row label lot spans copy block".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def random_text(seed: int, n_words: int, alphabet: str = "aeiouklmnprst") -> str:
    rng = random.Random(seed)
    word_chars = (rng.choices(alphabet, k=rng.randint(2, 9)) for _ in range(n_words))
    return " ".join(map("".join, word_chars))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, tokens = random.Random(seed), text.split()
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


def edge_case_texts() -> list[str | None]:
    """Return null, blank, short, repetitive, multi-byte and very long texts, most duplicated."""
    texts = [
        None,
        "",
        " \t\n",
        "x",
        "Two words",
        "a\x00b c\x0bd",
        "É é 語 🙂 " * 40,
        "a" * 700,
    ]
    return [
        *texts,
        *texts,
        "two  WORDS\n",
        "w" * 5000 + " end",
        random_text(-1, 30_000),
    ]


def make_documents_df(spark, texts, lang="en", source="web"):
    """Build a DataFrame of ``texts`` with ids from 0 and extra columns to test name collisions."""
    rows = [
        (doc_id, text, lang, source, len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def with_duplicate_and_null_ids(df, id_col="doc_id"):
    """Return two copies of every row, plus a third with a null id."""
    return df.union(df).union(df.withColumn(id_col, df[id_col] + None))


def collect_by_id(df, id_col="doc_id") -> dict:
    rows = df.collect()
    assert len({row[id_col] for row in rows}) == len(rows)
    return {row[id_col]: row for row in rows}


def assert_matches_sql(query, spark, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(equivalent_sql(query.__name__))
        expected_columns, expected = expected.columns, sorted(expected.fetchall())
    result_df = query(spark, data_dir)
    assert result_df.columns == expected_columns
    assert sorted(map(tuple, result_df.collect())) == [
        pytest.approx(row) for row in expected
    ]
