"""Language identification from hashed character n-grams, with calibrated rejection.

Mean-pooled embeddings can give equally extreme logits for three words and for three thousand, so
raw softmax outputs are poorly calibrated. The logits are therefore scaled by a length-dependent
temperature fitted on held-out texts. The model has no bias term, so a text of unseen n-grams, such
as one in another script, favours no language and is rejected.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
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

UNDETERMINED = "und"

_CALIBRATION_STRIDE = 5
_TRAINING_EXCERPT_LENGTHS = (16, 50, 160)
_CALIBRATION_EXCERPT_LENGTHS = (1, 3, 8, 20, 50, 160)
_SCALES = 2.0 ** np.arange(-1, 4.1, 0.5)
_HALF_LENGTHS = (0, 8, 32, 128, 512)


@dataclass(frozen=True)
class LanguageSettings:
    """``sample`` limits the training data; scores below ``min_confidence`` are rejected."""

    sample: SampleLimits = SampleLimits(rows=4000, text_bytes=8 << 20)
    subwords: Subwords = Subwords(characters=(2, 3, 4), fold_case=True)
    descent: SGDSettings = SGDSettings(dimension=16, epochs=3, bias_rate=0)
    min_confidence: float = 0.7


@dataclass(frozen=True)
class LanguageModel:
    """Classifier with logits scaled by ``scale * n / (n + half_length)`` for n-character texts."""

    languages: tuple[str, ...]
    classifier: SubwordModel
    scale: float
    half_length: float
    min_confidence: float

    def identify(self, text: Column | str) -> Column:
        """Return a struct of ``lang``, its calibrated probability ``score``, and ``rejected``.

        Texts are not truncated. A rejected text still reports its most likely language, with ties
        broken by code-point order. A null text, or one without letters, is rejected as ``und`` with
        score 0, as is every text if the model had no training data.
        """

        @F.arrow_udf("lang string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            logits = self.classifier.logits(texts)
            probs = _calibrated_probabilities(
                logits, _lengths(texts), self.scale, self.half_length
            )
            languages = pa.array(self.languages or [UNDETERMINED]).take(
                probs.argmax(axis=1)
            )
            return pa.StructArray.from_arrays(
                [languages, probs.max(axis=1)], ["lang", "score"]
            )

        text = sanitize_text(text)
        undetermined = F.struct(
            F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")
        )
        is_classifiable = text.rlike(r"\p{L}") & F.lit(bool(self.languages))
        prediction = F.when(is_classifiable, predict_language(text)).otherwise(
            undetermined
        )
        return prediction.withField(
            "rejected", ~is_classifiable | (prediction["score"] < self.min_confidence)
        )


def train_language_model(
    documents: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns of a bounded sample balanced across languages.

    The sample is augmented with short excerpts so that training and calibration also cover short
    inputs. Rows without a language or without letters are skipped, duplicate rows count once, and
    other columns are ignored.
    """
    labelled_df = documents.select(
        sanitize_text().alias("text"), F.col("lang").alias("label")
    )
    valid_df = labelled_df.where(F.col("text").rlike(r"\p{L}"))
    sample = bounded_sample(valid_df, settings.sample, balanced=True)
    languages = tuple(sorted(set(sample["label"].to_pylist())))

    rng = np.random.default_rng(settings.descent.seed)
    train_set = []
    calibration_set = []
    n_seen = dict.fromkeys(languages, 0)
    for text, language in zip(sample["text"].to_pylist(), sample["label"].to_pylist()):
        n_seen[language] += 1
        class_id = languages.index(language)
        if n_seen[language] % _CALIBRATION_STRIDE:
            train_set += [
                (excerpt, class_id)
                for excerpt in _sample_excerpts(text, _TRAINING_EXCERPT_LENGTHS, rng)
            ]
        else:
            calibration_set += [
                (excerpt, class_id)
                for excerpt in _sample_excerpts(text, _CALIBRATION_EXCERPT_LENGTHS, rng)
            ]

    classifier = fit_subword_model(
        *_examples_to_arrays(train_set),
        max(len(languages), 1),
        settings.subwords,
        settings.descent
    )
    scale, half_length = _fit_temperature(
        classifier, *_examples_to_arrays(calibration_set or train_set)
    )
    del sample
    pa.default_memory_pool().release_unused()
    return LanguageModel(
        languages, classifier, scale, half_length, settings.min_confidence
    )


def _sample_excerpts(
    text: str, lengths: tuple[int, ...], rng: np.random.Generator
) -> list[str]:
    """Return the full text plus a random substring for each of ``lengths`` shorter than it."""
    lengths = [length for length in lengths if length < len(text)]
    starts = [rng.integers(len(text) - length) for length in lengths]
    return [
        text,
        *(text[start : start + length] for start, length in zip(starts, lengths)),
    ]


def _examples_to_arrays(examples: list[tuple[str, int]]) -> tuple[pa.Array, np.ndarray]:
    texts = pa.array([text for text, _ in examples], pa.string())
    return texts, np.array([class_id for _, class_id in examples], np.int64)


def _fit_temperature(classifier: SubwordModel, texts: pa.Array, labels: np.ndarray):
    """Grid-search for the scale and half length that minimise log loss."""
    logits = classifier.logits(texts)
    lengths = _lengths(texts)

    def log_loss(temperature: tuple[float, float]) -> float:
        probs = _calibrated_probabilities(logits, lengths, *temperature)[
            np.arange(len(labels)), labels
        ]
        return -np.log(probs + 1e-6).sum()

    return min(product(_SCALES.tolist(), _HALF_LENGTHS), key=log_loss)


def _calibrated_probabilities(
    logits: np.ndarray, lengths: np.ndarray, scale: float, half_length: float
):
    return softmax(logits * (scale * lengths / (lengths + half_length))[:, None])


def _lengths(texts: pa.Array) -> np.ndarray:
    return np.maximum(pc.utf8_length(texts).to_numpy(), 1)
