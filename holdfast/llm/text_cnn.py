"""A convolutional text classifier (Kim, 2014) on hashed word embeddings, in NumPy.

Convolutions of several widths are followed by ReLU, global max pooling and a logistic output layer.
Max pooling lets a single positive passage drive the score regardless of text length.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from holdfast.defaults import SEED
from holdfast.llm.optimisers import Adam
from holdfast.llm.texts import splitmix64_mix, word_hashes

_BLANK = 0
_SKETCH_PAIRS = 3
_WINDOW_BATCH_SIZE = 2**14


@dataclass(frozen=True)
class NetworkSettings:
    """Model and training settings. Buckets in fewer than ``min_texts`` texts embed as zero."""

    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    min_texts: int = 2
    steps: int = 600
    batch_texts: int = 32
    dense_rate: float = 0.01
    embedding_rate: float = 0.3
    seed: int = SEED


def word_buckets(text: str) -> np.ndarray:
    """Hash each word into one of 2**32 buckets."""
    return word_hashes(text).astype(np.uint32)


@dataclass(frozen=True)
class TextNetwork:
    """Text CNN in which row ``n + 1`` of ``embeddings`` corresponds to ``buckets[n]``.

    Unknown buckets share a zero row. Narrower filters are zero-padded to the maximum width.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls, texts: Sequence[np.ndarray], labels: np.ndarray, settings: NetworkSettings
    ) -> "TextNetwork":
        """Train on arrays of word buckets and their 0/1 labels, using class-balanced batches.

        If either class is missing, training is skipped and every text scores 0.5.
        """
        rng = np.random.default_rng(settings.seed)
        unique_idx = _deduplicate_texts(texts, labels)
        texts, labels = [texts[i] for i in unique_idx], labels[unique_idx]
        network = cls._initial(texts, labels, settings, rng)
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        if not all(map(len, class_indices)):
            network.weights[:] = network.bias[:] = 0
            return network

        rows = [network.rows(text) for text in texts]
        dense_params = [
            network.filters,
            network.filter_biases,
            network.weights,
            network.bias,
        ]
        optimiser = Adam(dense_params, settings.dense_rate)
        filter_mask = network.filters != 0
        for _ in range(settings.steps):
            batch = np.ravel(
                [rng.choice(ids, settings.batch_texts // 2) for ids in class_indices]
            )
            max_rows, embedding_grads, dense_grads = network.gradients(
                [rows[i] for i in batch], labels[batch]
            )
            np.subtract.at(
                network.embeddings, max_rows, settings.embedding_rate * embedding_grads
            )
            network.embeddings[_BLANK] = 0
            optimiser.descend([dense_grads[0] * filter_mask, *dense_grads[1:]])
        return network

    @classmethod
    def _initial(
        cls,
        texts: Sequence[np.ndarray],
        labels: np.ndarray,
        settings: NetworkSettings,
        rng: np.random.Generator,
    ) -> "TextNetwork":
        """Initialise weights randomly, seeding one channel with each word's evidence for label 1.

        Max pooling only backpropagates to the argmax window. With purely random weights, that
        window rarely holds the informative word of a long text, and the network overfits instead.
        """
        buckets, evidence = _word_evidence(texts, labels, settings.min_texts)
        embeddings = rng.normal(0, 0.05, (len(buckets) + 1, settings.dimensions))
        embeddings[1:, 0], embeddings[_BLANK] = evidence, 0
        widths = np.repeat(settings.widths, settings.filters_per_width)
        filters = rng.normal(0, 0.2, (widths.max(), settings.dimensions, len(widths)))
        filters[0, 0, ::2] = 1
        filters *= np.arange(widths.max())[:, None, None] < widths
        weights = np.where(
            np.arange(len(widths)) % 2, rng.normal(0, 0.2, len(widths)), 0.2
        )
        params = (
            embeddings,
            filters.reshape(-1, len(widths)),
            0 * weights,
            weights,
            np.array([-2]),
        )
        return cls(buckets, *(param.astype(np.float32) for param in params))

    @property
    def width(self) -> int:
        """The largest filter width."""
        return len(self.filters) // self.embeddings.shape[1]

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the probability of label 1 for each text."""
        return pa.array(self.score(map(word_buckets, texts.to_pylist())))

    def score(self, texts: Iterable[np.ndarray]) -> np.ndarray:
        """Return the probability of label 1 for each array of word buckets."""
        pooled = [self.pool(self.rows(text))[0] for text in texts]
        return self.probabilities(np.reshape(pooled, (-1, len(self.weights))))

    def rows(self, buckets: np.ndarray) -> np.ndarray:
        """Return each word's embedding row index, padded on both sides by the filter width."""
        indices = np.searchsorted(self.buckets, buckets, side="right")
        rows = np.full(len(buckets) + 2 * self.width, _BLANK, np.int32)
        if self.buckets.size:
            rows[self.width : -self.width] = indices * (
                self.buckets[indices - 1] == buckets
            )
        return rows

    def pool(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's max-pooled ReLU activation and the window that produced it."""
        windows = sliding_window_view(rows, self.width)
        filter_idx = np.arange(len(self.weights))
        maxima = np.full(len(filter_idx), -np.inf)
        max_idx = np.zeros(len(filter_idx), int)
        for start, stop in pairwise(
            [*range(0, len(windows), _WINDOW_BATCH_SIZE), len(windows)]
        ):
            inputs = self.embeddings.take(windows[start:stop], axis=0).reshape(
                stop - start, -1
            )
            responses = self.filters.T @ inputs.T
            argmax = responses.argmax(axis=1)
            max_idx = np.where(
                responses[filter_idx, argmax] > maxima, start + argmax, max_idx
            )
            maxima = np.maximum(maxima, responses[filter_idx, argmax])
        return np.maximum(maxima + self.filter_biases, 0), windows[max_idx]

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        """Apply the logistic output layer to pooled activations, one row per text."""
        return 0.5 + 0.5 * np.tanh(
            0.5 * ((pooled * self.weights).sum(axis=1) + self.bias)
        )

    def gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Compute gradients of the mean log loss.

        Returns the embedding rows selected by max pooling, their gradients, and the gradients of
        the dense parameters.
        """
        pooled, max_rows = map(np.array, zip(*map(self.pool, texts)))
        d_logits = (self.probabilities(pooled) - labels) / len(labels)
        d_pooled = d_logits[:, None] * self.weights * (pooled > 0)
        inputs = self.embeddings[max_rows].reshape(*pooled.shape, -1)
        filter_grads = np.einsum("tfi,tf->if", inputs, d_pooled)
        embedding_grads = (d_pooled[:, :, None] * self.filters.T).reshape(
            *max_rows.shape, -1
        )
        dense_grads = [
            filter_grads,
            d_pooled.sum(axis=0),
            d_logits @ pooled,
            d_logits.sum(),
        ]
        return max_rows, embedding_grads, dense_grads


def _deduplicate_texts(texts: Sequence[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Return one text index per label and bigram MinHash, so duplicates do not inflate evidence."""
    bigram_hashes = (
        splitmix64_mix(text[1:].astype(np.uint64) << 32 | text[:-1]) for text in texts
    )
    keys = [
        (label, np.unique(bigrams if bigrams.size else text)[:_SKETCH_PAIRS].tobytes())
        for label, text, bigrams in zip(labels, texts, bigram_hashes)
    ]
    return np.fromiter({key: i for i, key in enumerate(keys)}.values(), int)


def _word_evidence(
    texts: Sequence[np.ndarray], labels: np.ndarray, min_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the frequent buckets and their evidence scores for label 1.

    A score measures how far the lower bound on a bucket's positive rate exceeds the base rate.
    """
    distinct = [np.unique(text) for text in texts]
    words = np.concatenate([np.uint32([]), *distinct])
    # Long texts contain more words by chance, so compute the base rate over words, not texts.
    pos_words = np.sort(words[np.repeat(labels == 1, list(map(len, distinct)))])
    base_rate = (len(pos_words) + 1) / (len(words) + 2)
    buckets, doc_freq = np.unique(words, return_counts=True)
    buckets = buckets[doc_freq >= min_texts]
    doc_freq = doc_freq[doc_freq >= min_texts]
    pos_freq = np.searchsorted(pos_words, buckets, "right") - np.searchsorted(
        pos_words, buckets
    )
    # Lower bound of the Wilson score interval with z = 2.
    lower = (pos_freq + 2 - 2 * np.sqrt(pos_freq * (1 - pos_freq / doc_freq) + 1)) / (
        doc_freq + 4
    )
    return buckets, 3 * np.maximum(lower - base_rate, 0) / (1 - base_rate)
