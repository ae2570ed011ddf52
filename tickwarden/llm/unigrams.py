"""A unigram model with add-one smoothing, used as a baseline for language model scores."""

import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.llm.corpus import get_texts_by_id
from tickwarden.llm.lookups import HEAD_KEYS, KeyExtractor, count_keys, sum_per_document
from tickwarden.storage import materialize


def unigram_scores(
    documents: DataFrame, training: DataFrame, head_keys: int = HEAD_KEYS
) -> DataFrame:
    """Return ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` per ``doc_id``.

    Tokens are ASCII-lowercased words plus an end token. If ``training`` has N tokens and vocabulary
    size V, a token that occurs c times scores ``log10((c + 1) / (N + V + 1))``. A null or empty text
    has only the end token. Rows with a null id are dropped, duplicate ids keep their maximum text,
    and other columns are ignored.
    """
    tokenizer = KeyExtractor(_tokenize, "string")
    counts = materialize(
        count_keys(get_texts_by_id(training), tokenizer), "word-counts"
    )
    n_tokens, vocab_size = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    log_counts = counts.withColumn("value", F.log10(F.col("count") + 1))
    return sum_per_document(
        get_texts_by_id(documents), tokenizer, log_counts, head_keys
    ).select(
        "doc_id",
        F.col("n_keys").alias("n_tokens"),
        F.col("n_found").alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (
            F.col("total") - F.col("n_keys") * math.log10(n_tokens + vocab_size + 1)
        ).alias("base_score"),
    )


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Split texts into words, appending a space to produce an empty string as the end token."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), "", " "
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))
