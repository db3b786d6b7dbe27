"""A small neural network that predicts a masked word from its left and right context.

The concatenated context embeddings feed one ReLU layer. The output is a two-level hierarchical
softmax (Goodman, 2001), first over groups and then within the group, so a prediction over
`NUM_OUTPUTS` classes needs only 2 * sqrt(NUM_OUTPUTS) logits. All weights are stored in one flat
vector for easy averaging.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from pulseloom.llm.arrays import lengths_to_offsets

CONTEXT_RADIUS = 2
NUM_INPUTS = 8192
NUM_GROUPS = 32
NUM_OUTPUTS = NUM_GROUPS * NUM_GROUPS

# Target for padding positions, which are ignored in scoring and training.
NO_OUTPUT = -1

_EMBEDDING_DIM = 12
_HIDDEN_DIM = 24
_CONTEXT_POSITIONS = [
    offset for offset in range(2 * CONTEXT_RADIUS + 1) if offset != CONTEXT_RADIUS
]
_WEIGHT_SHAPES = [
    (NUM_INPUTS, _EMBEDDING_DIM),
    (len(_CONTEXT_POSITIONS) * _EMBEDDING_DIM, _HIDDEN_DIM),
    (_HIDDEN_DIM, NUM_GROUPS),
    (NUM_GROUPS, _HIDDEN_DIM, NUM_GROUPS),
]
_WEIGHT_OFFSETS = lengths_to_offsets([np.prod(shape) for shape in _WEIGHT_SHAPES])
NUM_WEIGHTS = int(_WEIGHT_OFFSETS[-1])

_LOGIT_LIMIT = 30
_INITIAL_ACCUMULATOR = 0.1


class _Layers(NamedTuple):
    embeddings: np.ndarray
    hidden: np.ndarray
    groups: np.ndarray
    members: np.ndarray

    @classmethod
    def of(cls, vector: np.ndarray) -> "_Layers":
        parts = np.split(vector, _WEIGHT_OFFSETS[1:-1])
        return cls(*(part.reshape(shape) for part, shape in zip(parts, _WEIGHT_SHAPES)))


class _ForwardPass(NamedTuple):
    """Forward pass results. Rows correspond to the predicted `positions`, sorted by target group."""

    positions: np.ndarray
    group_rows: list[slice]
    contexts: np.ndarray
    hidden: np.ndarray
    chances: np.ndarray
    truth: np.ndarray


def initial_weights(unigram_probs: np.ndarray, seed: int) -> np.ndarray:
    """Initialize weights so that the network ignores context and predicts the unigram distribution."""
    weights = np.zeros(NUM_WEIGHTS, np.float32)
    rng = np.random.default_rng(seed)
    layers = _Layers.of(weights)
    layers.embeddings[:] = rng.normal(0, 0.3, layers.embeddings.shape)
    layers.hidden[:] = rng.normal(
        0, np.sqrt(2 / len(layers.hidden)), layers.hidden.shape
    )
    probs = unigram_probs.reshape(NUM_GROUPS, NUM_GROUPS) + np.exp(-_LOGIT_LIMIT)
    layers.groups[0] = np.log(probs.sum(axis=1))
    layers.members[:, 0] = np.log(probs / probs.sum(axis=1, keepdims=True))
    return weights


class WindowNetwork:
    """A masked-word prediction network that holds its own copy of `weights`.

    It operates on text segments: each row of `inputs` is a word sequence, and the same row of
    `targets` holds their output ids, excluding the `CONTEXT_RADIUS` context-only words at each end.
    """

    def __init__(self, weights: np.ndarray) -> None:
        self.weights = weights.copy()
        self._layers = _Layers.of(self.weights)
        self._squares = _Layers.of(np.full_like(weights, _INITIAL_ACCUMULATOR))

    def log_probabilities(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the log-probability of each target given its context."""
        result = np.zeros(targets.shape)
        forward = self._forward(inputs, targets)
        result.ravel()[forward.positions] = np.log(
            forward.chances.take(forward.truth)
        ).sum(axis=0)
        return result

    def learn(
        self, inputs: np.ndarray, targets: np.ndarray, learning_rate: float
    ) -> None:
        """Take one Adagrad step to increase the sum of `log_probabilities`."""
        unique_ids, gradients = self.gradients(inputs, targets)
        update_indices = (unique_ids, ..., ..., ...)
        for layer, accumulator, gradient, index in zip(
            self._layers, self._squares, gradients, update_indices
        ):
            accumulator[index] = sum_squares = accumulator[index] + gradient * gradient
            layer[index] -= learning_rate * gradient / np.sqrt(sum_squares)

    def gradients(
        self, inputs: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, _Layers]:
        """Return the unique input ids and loss gradients. Embedding gradients cover only those ids."""
        layers = self._layers
        forward = self._forward(inputs, targets)
        grad_logits = forward.chances
        grad_logits.ravel()[forward.truth] -= 1

        grad_hidden = grad_logits[0] @ layers.groups.T
        grad_members = np.empty_like(layers.members)
        for group, rows in enumerate(forward.group_rows):
            grad_members[group] = forward.hidden[rows].T @ grad_logits[1, rows]
            grad_hidden[rows] += grad_logits[1, rows] @ layers.members[group].T
        grad_hidden *= forward.hidden > 0
        grad_hidden[:, 0] = 0

        grad_hidden_by_position = np.zeros(
            (targets.size, _HIDDEN_DIM), grad_hidden.dtype
        )
        grad_hidden_by_position[forward.positions] = grad_hidden
        grad_inputs = np.zeros((*inputs.shape, _EMBEDDING_DIM), grad_hidden.dtype)
        for offset, weight_block in zip(
            _CONTEXT_POSITIONS, layers.hidden.reshape(-1, _EMBEDDING_DIM, _HIDDEN_DIM)
        ):
            grad_context = (grad_hidden_by_position @ weight_block.T).reshape(
                *targets.shape, _EMBEDDING_DIM
            )
            grad_inputs[:, offset : offset + targets.shape[1]] += grad_context

        unique_ids, rows = np.unique(inputs.ravel(), return_inverse=True)
        flat_indices = rows[:, None] * _EMBEDDING_DIM + np.arange(_EMBEDDING_DIM)
        grad_embeddings = np.bincount(flat_indices.ravel(), grad_inputs.ravel()).astype(
            grad_inputs.dtype
        )
        return unique_ids, _Layers(
            grad_embeddings.reshape(-1, _EMBEDDING_DIM),
            forward.contexts.T @ grad_hidden_by_position,
            forward.hidden.T @ grad_logits[0],
            grad_members,
        )

    def _forward(self, inputs: np.ndarray, targets: np.ndarray) -> _ForwardPass:
        layers, seq_len = self._layers, targets.shape[1]
        groups, members = np.divmod(targets.ravel(), NUM_GROUPS)
        positions = np.argsort(groups.astype(np.int8), kind="stable")[
            np.sum(groups < 0) :
        ]
        labels = np.array([groups[positions], members[positions]])
        group_offsets = np.searchsorted(labels[0], np.arange(NUM_GROUPS + 1)).tolist()
        group_rows = [slice(start, end) for start, end in pairwise(group_offsets)]

        context_ids = np.stack(
            [inputs[:, offset : offset + seq_len] for offset in _CONTEXT_POSITIONS],
            axis=2,
        )
        contexts = layers.embeddings.take(context_ids, axis=0).reshape(targets.size, -1)
        hidden = np.maximum(contexts @ layers.hidden, 0).take(positions, axis=0)
        # The first unit is constant, so its outgoing weights act as biases.
        hidden[:, 0] = 1

        probs = np.empty((2, len(positions), NUM_GROUPS), hidden.dtype)
        np.matmul(hidden, layers.groups, out=probs[0])
        for group, rows in enumerate(group_rows):
            np.matmul(hidden[rows], layers.members[group], out=probs[1, rows])
        np.exp(probs.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=probs), out=probs)
        probs *= 1 / (probs @ np.ones((NUM_GROUPS, 1), hidden.dtype))
        target_indices = labels + NUM_GROUPS * np.arange(labels.size).reshape(
            labels.shape
        )
        return _ForwardPass(
            positions, group_rows, contexts, hidden, probs, target_indices
        )
