"""A linear text classifier on averaged embeddings of hashed n-grams (Joulin et al., 2017).

Each text is represented by the mean of its character and word n-gram embeddings, which is fed to a
softmax layer. Both are trained with stochastic gradient descent. All n-gram types are weighted
equally in the mean, so the more numerous character n-grams do not dominate the word n-grams.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickwarden.llm.arrays import Ragged, iter_chunk_slices, splitmix64, word_hashes

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class Subwords:
    """Hashes character and word n-grams of the given lengths into ``2 ** bits`` buckets."""

    characters: tuple[int, ...]
    words: tuple[int, ...] = ()
    fold_case: bool = False
    bits: int = 18

    def buckets(self, texts: pa.Array) -> Iterator[Ragged]:
        """Yield the hash buckets of each non-null text, one ragged array per n-gram type."""
        texts = pc.utf8_lower(texts) if self.fold_case else texts
        yield from self._character_buckets(texts)
        if self.words:
            yield from self._word_buckets(texts)

    def _character_buckets(self, texts: pa.Array) -> Iterator[Ragged]:
        """Hash the n-grams at every character, padding texts with spaces as word boundaries."""
        max_n = max(self.characters)
        padded = [f" {text}{' ' * (max_n - 1)}" for text in texts.to_pylist()]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        sizes = np.fromiter(map(len, padded), np.int64, len(padded))
        is_valid_start = np.ones(len(code_points), bool)
        is_valid_start[(np.cumsum(sizes)[:, None] - np.arange(1, max_n)).ravel()] = (
            False
        )
        hashes = np.ones(len(code_points), np.uint32)
        for n in range(1, max_n + 1):
            hashes = (
                (hashes ^ (hashes >> 15)) + np.roll(code_points, 1 - n)
            ) * _HASH_MULTIPLIER
            if n in self.characters:
                yield Ragged.of_sizes(
                    hashes[is_valid_start] >> (32 - self.bits), sizes - (max_n - 1)
                )

    def _word_buckets(self, texts: pa.Array) -> Iterator[Ragged]:
        """Hash word n-grams by deltas, so all doubled words, even unseen ones, share a bucket."""
        words = word_hashes(Ragged.of_bytes(texts))
        deltas = np.roll(words.values, -1) - words.values
        hashes = words.values
        for n in range(1, max(self.words) + 1):
            if n in self.words:
                buckets = (splitmix64(hashes) >> np.uint64(64 - self.bits)).astype(
                    np.uint32
                )
                yield words.holding(buckets).where(words.remaining >= n)
            hashes = deltas if n == 1 else splitmix64(hashes) + np.roll(deltas, 1 - n)


@dataclass(frozen=True)
class SGDSettings:
    """Embedding size and training hyperparameters. Learning rates decay linearly to zero."""

    dimension: int = 8
    epochs: int = 4
    min_steps: int = 4000
    embedding_rate: float = 0.3
    weight_rate: float = 0.03
    bias_rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class SubwordModel:
    """A classifier with one ``embeddings`` column per bucket and one ``weights`` row per class."""

    subwords: Subwords
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return one row of class logits per non-null text, using all of its n-grams."""
        means = [np.zeros((0, len(self.embeddings)))]
        for chunk in iter_chunk_slices(texts, _CHUNK_BYTES):
            means_by_type = []
            for ngrams in self.subwords.buckets(texts[chunk]):
                buckets = ngrams.values.astype(np.intp)
                sums = [
                    ngrams.holding(component.take(buckets)).sums()
                    for component in self.embeddings
                ]
                means_by_type.append(
                    np.column_stack(sums) / np.maximum(ngrams.sizes, 1)[:, None]
                )
            means.append(sum(means_by_type) / len(means_by_type))
        return (np.concatenate(means)[:, None, :] * self.weights).sum(
            axis=2
        ) + self.bias


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_subword_model(
    texts: pa.Array,
    labels: Sequence[int],
    n_classes: int,
    subwords: Subwords,
    settings: SGDSettings,
) -> SubwordModel:
    """Train the classifier with SGD, one text per step. Unseen buckets keep a zero embedding.

    The embedding update is divided by the squared norm of the text's feature weights, so the change
    in the text's vector does not depend on its length.
    """
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((1 << subwords.bits, settings.dimension), np.float32)
    weights = rng.normal(0, settings.dimension**-0.5, (n_classes, settings.dimension))
    weights = weights.astype(np.float32)
    bias = np.zeros(n_classes, np.float32)

    bags = list(_build_feature_bags(texts, subwords))
    n_steps = max(settings.epochs * len(bags), settings.min_steps) if bags else 0
    for step, sample_index in enumerate(rng.permutation(n_steps) % max(len(bags), 1)):
        buckets, feature_weights = bags[sample_index]
        bag_embeddings = embeddings.take(buckets, axis=0)
        text_vector = feature_weights @ bag_embeddings
        error = softmax(weights @ text_vector + bias)
        error[labels[sample_index]] -= 1
        error *= 1 - step / n_steps
        step_size = settings.embedding_rate / (feature_weights @ feature_weights)
        embeddings[buckets] = bag_embeddings - np.outer(
            step_size * feature_weights, error @ weights
        )
        weights -= np.outer(settings.weight_rate * error, text_vector)
        bias -= settings.bias_rate * error

    # With fewer classes than dimensions, only the projection onto the weights' span affects logits.
    basis, reduced = np.linalg.qr(weights.T)
    return SubwordModel(
        subwords, np.ascontiguousarray((embeddings @ basis).T), reduced.T, bias
    )


def _build_feature_bags(
    texts: pa.Array, subwords: Subwords
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct buckets and their weights in its mean embedding.

    All arrays are views into one buffer, which is released to the OS after training. Allocating
    thousands of small arrays would permanently increase the process's memory footprint.
    """
    n_ngram_types = len(subwords.characters) + len(subwords.words)
    buffer = np.empty(2 * n_ngram_types * (texts.nbytes + len(texts)), np.uint32)
    for chunk in iter_chunk_slices(texts, _CHUNK_BYTES):
        for ngrams_by_type in zip(*subwords.buckets(texts[chunk])):
            sizes = [len(ngrams) for ngrams in ngrams_by_type]
            ngram_weights = np.repeat(
                1 / np.maximum(sizes, 1) / len(ngrams_by_type), sizes
            )
            buckets, inverse = np.unique(
                np.concatenate(ngrams_by_type), return_inverse=True
            )
            bag = buffer[: 2 * len(buckets)].reshape(2, -1)
            buffer = buffer[2 * len(buckets) :]
            bag[0], bag.view(np.float32)[1] = buckets, np.bincount(
                inverse, ngram_weights
            )
            yield bag[0], bag[1].view(np.float32)
