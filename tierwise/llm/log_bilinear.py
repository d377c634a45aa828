"""A log-bilinear model for next-symbol prediction (Mnih and Hinton 2007), with the gradient for
noise-contrastive estimation, or NCE (Mnih and Teh 2012).

The predicted embedding is the sum of the context embeddings, each multiplied by the matrix for its
position. A symbol's logit is the dot product of its output embedding with that prediction, plus a bias.
"""

from typing import Self

import numpy as np

from tierwise.llm.descent import sigmoid

NUM_SYMBOLS = 256
CONTEXT_SIZE = 4
EMBEDDING_DIM = 16

# Examples in a group share their noise samples, so those can be scored with one matrix multiplication.
EXAMPLES_PER_GROUP = 32
NOISE_SAMPLES_PER_GROUP = 16
# Small enough for a batch of logits to stay in the CPU cache during normalisation.
_SCORING_BATCH_SIZE = 512

_PARAM_SHAPES = (
    (NUM_SYMBOLS, EMBEDDING_DIM),
    (CONTEXT_SIZE, EMBEDDING_DIM, EMBEDDING_DIM),
    (NUM_SYMBOLS, EMBEDDING_DIM),
    (NUM_SYMBOLS,),
)
_PARAM_END_OFFSETS = np.cumsum([np.prod(shape) for shape in _PARAM_SHAPES])


class LogBilinear:
    """A model whose weights are views into one flat ``parameters`` vector, so replicas can be averaged as vectors."""

    def __init__(self, parameters: np.ndarray):
        self.parameters = parameters
        views = map(
            np.reshape, np.split(parameters, _PARAM_END_OFFSETS[:-1]), _PARAM_SHAPES
        )
        self.inputs, self.positions, self.outputs, self.biases = views

    @classmethod
    def untrained(cls, frequencies: np.ndarray, seed: int) -> Self:
        """Initialise a model that predicts approximately the given relative frequencies for any context."""
        model = cls(
            np.random.default_rng(seed)
            .normal(0, 0.05, _PARAM_END_OFFSETS[-1])
            .astype(np.float32)
        )
        model.positions += np.eye(EMBEDDING_DIM) / 2
        model.biases[:] = np.log(frequencies)
        return model

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target given its context, using a softmax over all symbols."""
        projected = self.inputs @ self.positions
        log_probs = np.empty(len(targets))
        for start in range(0, len(targets), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            logits = self.outputs @ _predict_embeddings(projected, contexts[batch]).T
            logits += self.biases[:, None]
            logits -= logits.max(axis=0)
            target_logits = logits[targets[batch], np.arange(logits.shape[1])]
            log_probs[batch] = target_logits - np.log(
                np.exp(logits, out=logits).sum(axis=0)
            )
        return log_probs

    def contrastive_gradient(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        noise_probs: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Return the gradient of the mean NCE loss, with noise samples drawn from ``noise_probs``.

        The number of examples must be a multiple of ``EXAMPLES_PER_GROUP``.
        """
        num_groups = len(targets) // EXAMPLES_PER_GROUP
        noise_samples = rng.choice(
            NUM_SYMBOLS, (num_groups, NOISE_SAMPLES_PER_GROUP), p=noise_probs
        )
        logit_offsets = self.biases - np.log(
            NOISE_SAMPLES_PER_GROUP * noise_probs, dtype=np.float32
        )
        predictions = _predict_embeddings(self.inputs @ self.positions, contexts)
        grouped = predictions.reshape(num_groups, EXAMPLES_PER_GROUP, EMBEDDING_DIM)
        target_embeddings = self.outputs.take(targets, axis=0)
        noise_embeddings = self.outputs.take(noise_samples, axis=0)

        target_errors = (
            sigmoid(
                np.einsum("ed,ed->e", predictions, target_embeddings)
                + logit_offsets[targets]
            )[:, None]
            - 1
        )
        noise_errors = sigmoid(
            grouped @ noise_embeddings.mT + logit_offsets[noise_samples][:, None, :]
        )

        grad_predictions = target_errors * target_embeddings + (
            noise_errors @ noise_embeddings
        ).reshape(predictions.shape)
        grad_projected = np.stack(
            [_sum_by_symbol(column, grad_predictions) for column in contexts.T]
        )
        grads = (
            (grad_projected @ self.positions.mT).sum(axis=0),
            self.inputs.T @ grad_projected,
            _sum_by_symbol(targets, target_errors * predictions)
            + _sum_by_symbol(noise_samples, noise_errors.mT @ grouped),
            _sum_by_symbol(targets, target_errors)
            + _sum_by_symbol(noise_samples, noise_errors.sum(axis=1)[..., None]),
        )
        return np.concatenate([grad.ravel() for grad in grads]) / len(targets)


def _predict_embeddings(projected: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    return sum(
        embeddings.take(column, axis=0)
        for embeddings, column in zip(projected, contexts.T)
    )


def _sum_by_symbol(symbols: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    dim = vectors.shape[-1]
    sums = np.zeros(NUM_SYMBOLS * dim, vectors.dtype)
    flat_idx = (
        np.arange(len(sums)).reshape(NUM_SYMBOLS, dim).take(symbols.ravel(), axis=0)
    )
    np.add.at(sums, flat_idx.ravel(), vectors.ravel())
    return sums.reshape(NUM_SYMBOLS, dim)
