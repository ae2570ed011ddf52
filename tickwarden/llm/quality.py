"""Quality classifier trained on hashed word and character n-grams of labelled documents.

Case and punctuation are preserved because all caps, symbols and list markup indicate low quality.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.llm.corpus import sanitize_text
from tickwarden.llm.samples import SampleLimits, bounded_sample
from tickwarden.llm.subwords import (
    SGDSettings,
    SubwordModel,
    Subwords,
    fit_subword_model,
    softmax,
)

# Oversampling factor for labels, to compensate for documents later dropped as duplicates.
_DRAWS_PER_ROW = 4


@dataclass(frozen=True)
class QualitySettings:
    """Training settings. ``sample`` limits the size of the labelled training set."""

    sample: SampleLimits = SampleLimits(rows=5000, text_bytes=12 << 20)
    subwords: Subwords = Subwords(characters=(2, 3), words=(1, 2))
    descent: SGDSettings = SGDSettings(dimension=8, epochs=8)


@dataclass(frozen=True)
class QualityModel:
    classifier: SubwordModel

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality, treating null as empty.

        A model trained on no data returns 0.5.
        """

        @F.arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            return pa.array(softmax(self.classifier.logits(texts))[:, 1])

        return predict_quality(sanitize_text(text))


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Train a classifier on the ``text`` of a bounded sample of labelled documents.

    ``labels`` has ``doc_id`` and ``quality``; rows with no matching document or a value other than
    0 or 1 are dropped. Texts are deduplicated per label, and other columns are ignored. Ids are
    sampled first to avoid shuffling the corpus text.
    """
    valid_labels = labels.where(F.col("quality").isin(0, 1)).select(
        "doc_id", F.col("quality").cast("int").alias("label")
    )
    sampled_labels = (
        valid_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "label")
        .limit(_DRAWS_PER_ROW * settings.sample.rows)
    )
    texts = documents.select("doc_id", sanitize_text().alias("text"))
    labelled = texts.join(F.broadcast(sampled_labels), "doc_id")
    sample = bounded_sample(labelled.drop("doc_id"), settings.sample)
    texts = sample["text"].combine_chunks()
    classes = sample["label"].to_pylist()
    return QualityModel(
        fit_subword_model(texts, classes, 2, settings.subwords, settings.descent)
    )
