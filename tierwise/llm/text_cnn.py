"""A convolutional text classifier (Kim 2014) over hashed word embeddings.

A word's embedding is the sum of a few rows of one table, indexed by hashes of the word and its stem,
so no vocabulary is needed and inflected forms share parameters. Convolution filters of several widths
are applied to the embeddings, followed by global max pooling and a logistic output layer. A text is
therefore scored by its highest-activation passages, regardless of its length.
"""

import io
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tierwise.llm.descent import Adam, sigmoid
from tierwise.llm.tasks import lengths_to_offsets, concat_ranges, text_chunks
from tierwise.llm.words import Words, is_ascii_alnum, window_hashes

_TABLE_BITS = 20
_EMBEDDING_DIM = 12
# Number of dimensions initialised from the labels, each with a width-1 filter. The rest are initialised randomly.
_NUM_SEEDED_DIMS = 8
_STEM_BYTES = 6
_FILTER_WIDTHS = np.repeat([1, 2, 3], _NUM_SEEDED_DIMS)
_MAX_FILTER_WIDTH = int(_FILTER_WIDTHS.max())
# All filters are stored at the maximum width; the mask zeroes the unused weights of narrower filters.
_FILTER_MASK = (
    np.arange(_MAX_FILTER_WIDTH * _EMBEDDING_DIM)
    < _FILTER_WIDTHS[:, None] * _EMBEDDING_DIM
).astype(np.float32)
# The last embedding row is always zero. It pads each text so that no window spans two texts.
_PADDING_INDEX = 2**_TABLE_BITS

_WINDOW_BATCH_SIZE = 8192
_TEXTS_PER_STEP = 32
# Small samples train for extra epochs, until the target number of texts or words is reached.
_EPOCHS = 3
_ENOUGH_TEXTS = 9600
_ENOUGH_WORDS = 10_000_000
_RATE, _TABLE_RATE = 0.02, 0.5
# Word dropout stops the model from learning only the most predictive word of each text.
_DROPOUT_RATE = 0.2
# With a million embedding rows, many correlate with a label by chance. Discount this many standard errors.
_WILSON_Z_SCORE = 3.5
# Rarer features are zero-initialised. A random embedding for a rare word would let the network memorise its text.
_COMMON_FEATURE_DOC_COUNT = 100


@dataclass(frozen=True)
class TextCNN:
    table: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: np.ndarray, prior: float, seed: int = 0
    ) -> Self:
        """Train by gradient descent on texts labelled 0 or 1, sampled from a population with positive rate ``prior``.

        If either class is missing, the model predicts the probability ``prior`` for every text.
        """
        rng, examples = np.random.default_rng(seed), []
        for chunk in text_chunks(texts):
            indices, offsets = _embedding_indices(texts[chunk])
            examples += np.split(indices, offsets[1:-1])
        model = cls(
            table=np.zeros((_PADDING_INDEX + 1, _EMBEDDING_DIM), np.float32),
            filters=rng.normal(0, 0.1, _FILTER_MASK.shape).astype(np.float32)
            * _FILTER_MASK,
            filter_biases=np.zeros(len(_FILTER_WIDTHS), np.float32),
            weights=np.zeros(len(_FILTER_WIDTHS), np.float32),
            bias=np.zeros(1, np.float32),
        )
        if 0 < labels.sum() < len(labels):
            model._seed(examples, labels, rng)
            model.weights[:] = 1 / len(_FILTER_WIDTHS)
            model.bias[:] = _logit(labels.mean())
            model._descend(examples, labels.astype(np.float32), rng)
            model.bias[:] -= _logit(labels.mean())
        model.bias[:] += _logit(prior)
        return replace(model, table=model.table.astype(np.float16))

    def to_bytes(self) -> bytes:
        """Serialise the model to a compressed archive. It compresses well because most embedding rows are zero."""
        np.savez_compressed(archive := io.BytesIO(), **vars(self))
        return archive.getvalue()

    @classmethod
    def from_bytes(cls, archive: bytes) -> Self:
        return cls(**np.load(io.BytesIO(archive)))

    def log_odds(self, texts: pa.Array) -> np.ndarray:
        """Return the log odds of label 1 for each text, without truncating it."""
        return (
            self._pooled(*_embedding_indices(texts))[0].astype(float) @ self.weights
            + self.bias
        )

    def _pooled(
        self, indices: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the max-pooled ReLU activation per text and filter, and the start position of its window."""
        filter_ids = np.arange(len(self.filters))
        max_activations = np.full(
            (len(offsets) - 1, len(filter_ids)), -np.inf, np.float32
        )
        max_positions = np.zeros(max_activations.shape, int)
        for start in range(0, len(indices) - _MAX_FILTER_WIDTH + 1, _WINDOW_BATCH_SIZE):
            activations = (
                self.filters
                @ self._windows(
                    indices[start : start + _WINDOW_BATCH_SIZE + _MAX_FILTER_WIDTH - 1]
                ).T
            )
            first, last = (
                np.searchsorted(
                    offsets, [start, start + activations.shape[1] - 1], "right"
                )
                - 1
            )
            for text_idx, (begin, end) in enumerate(
                pairwise(np.maximum(offsets[first : last + 2] - start, 0)), first
            ):
                positions = begin + activations[:, begin:end].argmax(axis=1)
                batch_max = activations[filter_ids, positions]
                np.copyto(
                    max_positions[text_idx],
                    start + positions,
                    where=batch_max > max_activations[text_idx],
                )
                np.maximum(
                    max_activations[text_idx], batch_max, out=max_activations[text_idx]
                )
        return np.maximum(max_activations + self.filter_biases, 0), max_positions

    def _windows(self, indices: np.ndarray) -> np.ndarray:
        """Concatenate ``_MAX_FILTER_WIDTH`` embeddings from each position. Windows starting on padding are zeroed."""
        embeddings = sum(
            self.table.take(column, axis=0).astype(np.float32, copy=False)
            for column in indices.T
        )
        num_windows = len(indices) - _MAX_FILTER_WIDTH + 1
        windows = np.concatenate(
            [
                embeddings[offset : offset + num_windows]
                for offset in range(_MAX_FILTER_WIDTH)
            ],
            axis=1,
        )
        windows[indices[:num_windows, 0] == _PADDING_INDEX] = 0
        return windows

    def _seed(
        self,
        examples: Sequence[np.ndarray],
        labels: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Initialise embeddings and filters from the words and phrases that predict label 1 (after Li et al. 2017).

        Max pooling passes gradients to only one window per filter, so with random initialisation these
        features would be found only by chance.
        """
        doc_freqs = _document_frequencies(examples, labels)
        is_common = doc_freqs.sum(axis=0) >= _COMMON_FEATURE_DOC_COUNT
        self.table[is_common, _NUM_SEEDED_DIMS:] = rng.normal(
            0, 0.3, (is_common.sum(), _EMBEDDING_DIM - _NUM_SEEDED_DIMS)
        )
        self.table[:, 0] = _association_scores(doc_freqs, labels)
        # A single max cannot distinguish one predictive word from many. Spread them over dimensions to count them.
        predictive_rows = np.flatnonzero(self.table[:, 0])
        self.table[predictive_rows, 1 + predictive_rows % (_NUM_SEEDED_DIMS - 1)] = (
            np.tanh(5 * self.table[predictive_rows, 0])
        )
        self.filters[:_NUM_SEEDED_DIMS] = self.filters[
            :_NUM_SEEDED_DIMS
        ] / 5 + 2 * np.eye(_NUM_SEEDED_DIMS, self.filters.shape[1])
        for width in range(2, _MAX_FILTER_WIDTH + 1):
            phrases = _find_predictive_phrases(
                examples, labels, self.table[:, 0], width
            )
            for filter_id, indices in zip(
                np.flatnonzero(_FILTER_WIDTHS == width), phrases
            ):
                pattern = rng.choice([-0.5, 0.5], (width, _EMBEDDING_DIM)) * (
                    np.arange(_EMBEDDING_DIM) >= _NUM_SEEDED_DIMS
                )
                self.table[indices] += pattern[:, None]
                self.filters[filter_id, : pattern.size] = pattern.ravel()
                # Set the bias so that only the full phrase activates the filter.
                self.filter_biases[filter_id] = -indices.shape[1] * np.sum(
                    pattern[1:] ** 2
                )

    def _descend(
        self,
        examples: Sequence[np.ndarray],
        labels: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        optimisers = [
            Adam(param)
            for param in (self.filters, self.filter_biases, self.weights, self.bias)
        ]
        epochs = max(
            _EPOCHS,
            min(
                _ENOUGH_TEXTS // len(examples), _ENOUGH_WORDS // sum(map(len, examples))
            ),
        )
        order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
        for start in range(0, len(order), _TEXTS_PER_STEP):
            batch, lr_decay = order[start : start + _TEXTS_PER_STEP], 1 - start / len(
                order
            )
            indices = np.concatenate([examples[text_idx] for text_idx in batch])
            offsets = lengths_to_offsets(
                [len(examples[text_idx]) for text_idx in batch]
            )
            indices[rng.random(len(indices)) < _DROPOUT_RATE] = _PADDING_INDEX
            pooled, max_positions = self._pooled(indices, offsets)
            window_indices = indices[
                max_positions[..., None] + np.arange(_MAX_FILTER_WIDTH)
            ]
            windows = self._windows(window_indices.reshape(-1, indices.shape[1]))[
                ::_MAX_FILTER_WIDTH
            ].reshape(*max_positions.shape, -1)

            grad_logits = (
                sigmoid(pooled @ self.weights + self.bias) - labels[batch]
            ) / len(batch)
            grad_pooled = np.outer(grad_logits, self.weights) * (pooled > 0)
            grad_filters = np.einsum("tf,tfw->fw", grad_pooled, windows) * _FILTER_MASK
            grad_embeddings = (grad_pooled[..., None] * self.filters).reshape(
                *max_positions.shape, _MAX_FILTER_WIDTH, 1, _EMBEDDING_DIM
            )
            np.subtract.at(
                self.table, window_indices, _TABLE_RATE * lr_decay * grad_embeddings
            )
            self.table[_PADDING_INDEX] = 0
            gradients = (
                grad_filters,
                grad_pooled.sum(axis=0),
                grad_logits @ pooled,
                grad_logits.sum(),
            )
            for optimiser, gradient in zip(optimisers, gradients):
                optimiser.step(gradient, _RATE * lr_decay)


def _embedding_indices(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding indices of each word, with padding after each text, and the offsets of the texts.

    Case and ASCII punctuation are ignored. The full word is hashed to two rows, so a single hash
    collision does not make two words look alike.
    """
    words = Words.of(
        pc.utf8_lower(texts), lambda data: is_ascii_alnum(data) | (data >= 0x80)
    )
    word_hashes = words.hashes()
    stem_hashes = words.hashes(_STEM_BYTES)
    offsets = lengths_to_offsets(words.counts + _MAX_FILTER_WIDTH)
    indices = np.full((offsets[-1], 3), _PADDING_INDEX, np.int32)
    positions = concat_ranges(offsets[:-1], words.counts)
    for column, hashes in enumerate(
        [word_hashes, word_hashes >> _TABLE_BITS, stem_hashes >> 2 * _TABLE_BITS]
    ):
        indices[positions, column] = hashes & (_PADDING_INDEX - 1)
    return indices, offsets


def _document_frequencies(
    examples: Sequence[np.ndarray], labels: np.ndarray
) -> np.ndarray:
    """Count the texts that use each embedding row, per label."""
    counts = np.zeros((2, _PADDING_INDEX + 1), np.float32)
    for indices, label in zip(examples, labels):
        counts[label, indices.ravel()] += 1
    counts[:, _PADDING_INDEX] = 0
    return counts


def _association_scores(doc_freqs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return how far the Wilson lower bound of each feature's positive rate exceeds the base rate, clipped at zero."""
    (negative, positive), total = doc_freqs, doc_freqs.sum(axis=0)
    margin = _WILSON_Z_SCORE * np.sqrt(
        positive * negative / np.maximum(total, 1) + _WILSON_Z_SCORE**2 / 4
    )
    return np.maximum(
        (positive + _WILSON_Z_SCORE**2 / 2 - margin) / (total + _WILSON_Z_SCORE**2)
        - labels.mean(),
        0,
    )


def _find_predictive_phrases(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    word_scores: np.ndarray,
    width: int,
) -> list[np.ndarray]:
    """Return embedding indices of phrases with over twice the association score of any of their words, best first."""
    ngram_hashes = [
        (window_hashes(indices[:, 0].astype(np.uint64), width) % _PADDING_INDEX).astype(
            np.int32
        )
        for indices in examples
    ]
    phrase_scores = _association_scores(
        _document_frequencies(ngram_hashes, labels), labels
    )
    best_phrases = {}
    for text_idx in np.flatnonzero(labels):
        indices, phrases = examples[text_idx], ngram_hashes[text_idx]
        gains = phrase_scores[phrases] - 2 * sliding_window_view(
            word_scores[indices].max(axis=1), width
        ).max(axis=1)
        gains[indices[width - 1 :, 0] == _PADDING_INDEX] = 0
        if gains[start := gains.argmax()] > 0:
            best_phrases[gains[start], phrases[start]] = indices[start : start + width]
    return [best_phrases[key] for key in sorted(best_phrases, reverse=True)]


def _logit(probability: float) -> float:
    return np.log(probability / (1 - probability))
