"""Shared helpers for reading corpus tables, sanitizing text and deduplicating documents."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.operators.sizing import broadcast_if_small, join_stored
from tickwarden.storage import SharedPath, materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SMALL_FILE_BYTES = 64 << 20

# Broadcast-joins materialized summaries if they are small; otherwise salts hot keys by doc_id.
join_summaries = partial(join_stored, row_id="doc_id")


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, repartitioning a single small file to avoid running in one task."""
    path = SharedPath(spark, data_dir) / f"{name}.parquet"
    df = spark.read.parquet(str(path))
    if path.is_file() and path.size() <= _SMALL_FILE_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def sanitize_text(column: Column | str = "text") -> Column:
    """Return valid UTF-8, replacing nulls with empty strings and malformed bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``. Uses CRC32 so other tools can reproduce it."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def deduplicate_by_key(df: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Keep the row with the greatest ``order_by`` values per ``key``, dropping null keys.

    Keys are usually unique, so the key column is checked first. If it has no duplicates, the full
    rows are never shuffled.
    """
    df = df.where(F.col(key).isNotNull())
    if not df.groupBy(key).count().where("count > 1").count():
        return df
    max_row = F.max_by(F.struct("*"), F.struct(*order_by)).alias("row")
    return df.groupBy(key).agg(max_row).select("row.*")


def get_texts_by_id(documents: DataFrame) -> DataFrame:
    """Return one non-null ``text`` per ``doc_id``, keeping the lexicographically greatest."""
    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    return deduplicate_by_key(texts, "doc_id", "text")


@dataclass(frozen=True)
class ExactDuplicateSplit:
    """A corpus split into original documents and their exact duplicates."""

    originals: DataFrame
    """``doc_id`` and ``text`` of the document with the lowest id for each distinct text."""
    copies: DataFrame
    """``doc_id``, ``original`` and ``n_bytes`` of all other documents."""
    total_bytes: int


def split_exact_duplicates(texts: DataFrame) -> ExactDuplicateSplit:
    """Split originals from exact duplicates, grouping by SHA-256 so only digests are shuffled."""
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    digests = materialize(
        texts.select("doc_id", digest, F.octet_length("text").alias("n_bytes")),
        "text-digests",
    )
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("n")
    )
    duplicate_groups = materialize(groups.where("n > 1").drop("n"), "repeated-texts")
    duplicates = join_summaries(digests, duplicate_groups, ["digest"]).where(
        "doc_id != original"
    )
    copies = materialize(
        duplicates.select("doc_id", "original", "n_bytes"), "exact-copies"
    )
    return ExactDuplicateSplit(
        originals=texts.join(
            broadcast_if_small(copies.select("doc_id")), "doc_id", "left_anti"
        ),
        copies=copies,
        total_bytes=digests.agg(F.sum("n_bytes")).first()[0] or 0,
    )
