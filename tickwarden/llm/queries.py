"""Predefined queries that run the corpus operators on the full tables in a data directory.

The directory has ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding), ``pages`` (page_id, url, html).
Models are trained on all but one fold of the documents, which the results flag as ``held_out``.
"""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.llm.corpus import in_fold, read_corpus, get_texts_by_id
from tickwarden.llm.decontamination import find_contained_items
from tickwarden.llm.jaccard import JoinSettings, jaccard_join
from tickwarden.llm.language import train_language_model
from tickwarden.llm.main_text import train_block_labeller
from tickwarden.llm.mixing import MixSettings, plan_mix
from tickwarden.llm.neighbours import nearest_neighbours
from tickwarden.llm.ppm import ppm_scores, train_ppm
from tickwarden.llm.quality import train_quality_model
from tickwarden.llm.repeats import remove_span_bytes, find_repeated_spans, with_spans
from tickwarden.llm.unigrams import unigram_scores
from tickwarden.llm.warc import build_capture_index, read_warc, write_warc
from tickwarden.storage import new_scratch_path

TRAINING_MIX = MixSettings(weights=(5, 2, 1), volume=1.5, max_epochs=2)
MIN_QUALITY = 0.7


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under byte-level PPM and a unigram baseline."""
    documents = read_corpus(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    training = documents.where(~held_out)
    baseline = unigram_scores(documents, training)
    scores = baseline.join(ppm_scores(documents, train_ppm(training)), "doc_id")
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count and maximum containment."""
    documents = read_corpus(spark, data_dir, "documents")
    matches = find_contained_items(documents, read_corpus(spark, data_dir, "benchmark"))
    doc_ids = documents.select("doc_id").dropna().distinct()
    return (
        doc_ids.join(matches, "doc_id", "left")
        .groupBy("doc_id")
        .agg(
            (F.count("containment") > 0).alias("contaminated"),
            F.count("containment").alias("n_items"),
            F.coalesce(F.max("containment"), F.lit(0.0)).alias("containment"),
        )
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every 20th vector."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.where(F.col("vec_id") % 20 == 0), vectors)


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to deduplicated WARC archives, read them back and build a capture index."""
    archive_dir = new_scratch_path(spark, "archives")
    write_warc(read_corpus(spark, data_dir, "pages"), archive_dir)
    return build_capture_index(read_warc(spark, archive_dir))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, with its length in code points."""
    pages = read_corpus(spark, data_dir, "pages")
    text = train_block_labeller(pages).main_text("html").alias("text")
    return pages.select("page_id", "url", text).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with its probability and a low-confidence flag."""
    documents = read_corpus(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    prediction = (
        train_language_model(documents.where(~held_out))
        .identify("text")
        .alias("verdict")
    )
    return (
        documents.select("doc_id", held_out.alias("held_out"), prediction)
        .select("doc_id", "held_out", "verdict.*")
        .withColumnRenamed("lang", "lang_pred")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the training mix, with its source's size and target."""
    plan = plan_mix(read_corpus(spark, data_dir, "documents"), TRAINING_MIX)
    n_sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "copies", "source"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at 90% Jaccard similarity of word trigrams."""
    documents = read_corpus(spark, data_dir, "documents")
    return jaccard_join(documents, JoinSettings(width=3, percent=90))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted quality score and whether it meets ``MIN_QUALITY``."""
    documents = read_corpus(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    labels = read_corpus(spark, data_dir, "labels").where(~held_out)
    score = train_quality_model(documents, labels).score("text").alias("score")
    scored = documents.select("doc_id", held_out.alias("held_out"), score)
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's duplicate spans of 100+ bytes and hash the deduplicated text."""
    texts = get_texts_by_id(read_corpus(spark, data_dir, "documents"))
    spans = F.col("spans")
    n_removed = F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return with_spans(texts, find_repeated_spans(texts)).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        F.sha2(remove_span_bytes(F.col("text"), spans), 256).alias("kept_sha256"),
    )


def equivalent_sql(query_name: str) -> str:
    """Load the DuckDB SQL that returns the same rows as the function named ``query_name``."""
    return (resources.files(__package__) / "sql" / f"{query_name}.sql").read_text()
