"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and
returns the retained documents with all their columns. The second stage drops rows with a null id
and deduplicates by id, keeping the row whose text sorts last. Every stage returns an empty
DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.llm.corpus import deduplicate_by_key, read_corpus, sanitize_text
from tickwarden.llm.decontamination import find_contained_items
from tickwarden.llm.jaccard import jaccard_groups
from tickwarden.llm.language import train_language_model
from tickwarden.llm.mixing import mix
from tickwarden.llm.queries import TRAINING_MIX
from tickwarden.llm.repeats import remove_span_chars, find_repeated_spans, with_spans
from tickwarden.operators.sizing import broadcast_if_small
from tickwarden.storage import materialize


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail language identification, including null and letterless texts.

    The model is trained on the input's ``lang`` column. A null ``lang`` does not exclude a row.
    """
    return docs.where(~train_language_model(docs).identify("text")["rejected"])


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each connected component of near-duplicates.

    Documents are linked when their five-word shingles have at least 80% Jaccard similarity.
    Texts without words never match and are retained.
    """
    docs = _deduplicate_by_id(docs)
    return _exclude_documents(
        docs, jaccard_groups(docs).where("doc_id != component_id")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 100 or more bytes that repeat earlier text, respecting character boundaries.

    Modified documents have ``n_chars`` recomputed and are dropped if only whitespace remains. All
    other documents, including null and empty texts, pass through unchanged.
    """
    docs = _deduplicate_by_id(docs)
    spans_df = with_spans(
        docs.select("doc_id", F.struct("*").alias("row")), find_repeated_spans(docs)
    )
    has_spans, row = F.size("spans") > 0, F.col("row")
    remaining_text = F.explode(
        F.array(remove_span_chars(sanitize_text(row["text"]), F.col("spans")))
    ).alias("rest")
    remaining_length = F.length("rest").cast(docs.schema["n_chars"].dataType)
    updated_row = row.withField("text", F.col("rest")).withField(
        "n_chars", remaining_length
    )
    return (
        spans_df.select("row", "spans", remaining_text)
        .where(~has_spans | F.col("rest").rlike(r"\S"))
        .select(F.when(has_spans, updated_row).otherwise(row).alias("row"))
        .select("row.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least 80% of any benchmark item's shingles.

    Texts without words are retained.
    """
    docs = _deduplicate_by_id(docs)
    return _exclude_documents(
        docs, find_contained_items(docs, read_corpus(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights; ``copy`` numbers each copy."""
    return mix(docs, TRAINING_MIX)


STAGES = [
    ("language_id", keep_identified),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    return deduplicate_by_key(docs, "doc_id", "text", "source", "lang")


def _exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    ids_df = materialize(excluded_df.select("doc_id"), "dropped-ids")
    return docs.join(
        broadcast_if_small(ids_df), docs["doc_id"] == ids_df["doc_id"], "left_anti"
    )
