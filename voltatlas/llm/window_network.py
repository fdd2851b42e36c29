"""A small neural network that predicts a masked token from its left and right context.

The context embeddings are concatenated and projected into a hidden layer. The masked token's id is then
predicted by a hierarchical softmax over three digits, each conditioned on the previous ones, so an exactly
normalised probability over 32,768 tokens costs three 32-way softmaxes. Biases are initialised from corpus
frequencies: the untrained network is a unigram model, and training learns the effect of context.
"""

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np

_DIGIT_BITS, _DIGITS = 5, 3
_BASE = 2**_DIGIT_BITS
VOCABULARY_SIZE = _BASE**_DIGITS
# Token id for positions before the start or after the end of a text.
PADDING_ID = VOCABULARY_SIZE

_EMBEDDING, _HIDDEN = 16, 24
_SCORING_ROWS, _TRAINING_ROWS = 1024, 512
_LEARNING_RATE = 0.1
_MAX_LOGIT = 80
# Context and target ids don't depend on the weights, so they are prefetched for several steps at once.
_LOOKAHEAD_STEPS = 8

_SHIFTS = _DIGIT_BITS * np.arange(_DIGITS)[:, None]
_PREFIX_MASKS = 2**_SHIFTS - 1
_ROW_OFFSETS = _PREFIX_MASKS // (_BASE - 1)
_ONE_HOT = np.eye(_BASE)
_ONES = np.ones(_BASE, np.float32)


class Weights(NamedTuple):
    """Model parameters. ``offsets`` and ``biases`` have a row per digit prefix, ``outputs`` a matrix per digit."""

    embeddings: np.ndarray
    mixer: np.ndarray
    offsets: np.ndarray
    outputs: np.ndarray
    biases: np.ndarray

    def flat(self) -> np.ndarray:
        """Flatten all weights into one vector."""
        return np.concatenate([param.ravel() for param in self])

    def shaped(self, vector: np.ndarray) -> "Weights":
        """Unflatten ``vector`` into weights with the same shapes as this instance."""
        chunks = np.split(
            vector.astype(np.float32), np.cumsum([param.size for param in self])[:-1]
        )
        return Weights(
            *(
                chunk.reshape(param.shape)
                for chunk, param in zip(chunks, self, strict=True)
            )
        )


def initial_weights(frequencies: np.ndarray, reach: int, seed: int) -> Weights:
    """Initialise a unigram model from positive token ``frequencies``, with ``reach`` context tokens per side."""
    rng = np.random.default_rng(seed)
    counts = np.concatenate(
        [
            frequencies.reshape(-1, _BASE, _BASE**prefix_len).sum(axis=0).T
            for prefix_len in range(_DIGITS)
        ],
    )
    params = (
        rng.normal(0, 0.3, (VOCABULARY_SIZE + 1, _EMBEDDING)),
        rng.normal(
            0, (2 * reach * _EMBEDDING) ** -0.5, (2 * reach * _EMBEDDING, _HIDDEN)
        ),
        rng.normal(0, 0.3, (len(counts), _HIDDEN)),
        np.zeros((_DIGITS, _HIDDEN, _BASE)),
        np.log(counts / counts.sum(axis=1, keepdims=True)),
    )
    return Weights(*(np.ascontiguousarray(param, np.float32) for param in params))


def get_context_radius(weights: Weights) -> int:
    """Return the number of context tokens on each side of the target."""
    return len(weights.mixer) // (2 * _EMBEDDING)


def log_probabilities(
    weights: Weights, tokens: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the natural log probability of the token at each position, given its context."""
    log_probs = np.zeros(len(positions), np.float32)
    clip = _needs_clipping(weights, steps=0)
    for start in range(0, len(positions), _SCORING_ROWS):
        batch = positions[start : start + _SCORING_ROWS]
        for _, target_indices, _, logits in _predict(
            weights, _embed_context(weights, tokens, batch)[1], tokens.take(batch), clip
        ):
            target_logits = logits.take(target_indices)
            log_probs[start : start + len(batch)] += target_logits - np.log(
                np.exp(logits, out=logits) @ _ONES
            )
    return log_probs


def train(
    weights: Weights, squared_grads: Weights, tokens: np.ndarray, positions: np.ndarray
) -> None:
    """Run Adagrad on the tokens at ``positions``, updating ``weights`` and accumulating ``squared_grads`` in place."""
    trainer = _AdagradTrainer(weights, squared_grads)
    for chunk_start in range(0, len(positions), _LOOKAHEAD_STEPS * _TRAINING_ROWS):
        chunk = positions[chunk_start : chunk_start + _LOOKAHEAD_STEPS * _TRAINING_ROWS]
        context_ids, (prefix_rows, digits) = _context_tokens(
            weights, tokens, chunk
        ), _decompose_targets(tokens.take(chunk))
        clip = _needs_clipping(weights, _LOOKAHEAD_STEPS)
        for start in range(0, len(chunk), _TRAINING_ROWS):
            batch = slice(start, start + _TRAINING_ROWS)
            trainer.step(
                context_ids[batch], prefix_rows[:, batch], digits[:, batch], clip
            )


class _RowGroups:
    """Groups a batch by table row index. A scratch buffer with one slot per table row avoids a sort."""

    def __init__(self, rows: np.ndarray, slots: np.ndarray):
        slots[rows] = indices = np.arange(len(rows), dtype=slots.dtype)
        is_head = slots.take(rows) == indices
        self._heads = is_head.nonzero()[0]
        self._repeats = (~is_head).nonzero()[0]
        self.rows = rows.take(self._heads)
        slots[self.rows] = indices[: len(self.rows)]
        self._codes = slots.take(rows.take(self._repeats))

    def sums(self, gradients: np.ndarray) -> np.ndarray:
        """Sum the batch's ``gradients`` per distinct row, in double precision."""
        sums = gradients.take(self._heads, axis=0).astype(np.float64)
        duplicate_grads = gradients.take(self._repeats, axis=0).astype(np.float64)
        # Viewing the values as complex numbers adds two columns per operation.
        flat_indices = _cell_numbers(
            2 ** len(sums).bit_length(), sums.shape[1] // 2
        ).take(self._codes, axis=0)
        np.add.at(
            sums.ravel().view(np.complex128),
            flat_indices.ravel(),
            duplicate_grads.ravel().view(np.complex128),
        )
        return sums


class _SparseUpdateTable:
    """A weight table with sparse row updates. Writing each row as one item is much faster than element-wise."""

    def __init__(self, weights: np.ndarray, squared_grads: np.ndarray):
        self._weights = weights
        self._squares = squared_grads
        self._item = np.dtype((np.void, weights.strides[0]))
        self._weight_items, self._square_items = (
            weights.view(self._item)[:, 0],
            squared_grads.view(self._item)[:, 0],
        )

    def step(self, rows: np.ndarray, gradient: np.ndarray) -> None:
        """Apply one Adagrad update to ``rows``, which must be distinct."""
        weights = self._weights.take(rows, axis=0)
        squared_grads = self._squares.take(rows, axis=0)
        _step(weights, squared_grads, gradient)
        self._weight_items[rows] = weights.view(self._item).ravel()
        self._square_items[rows] = squared_grads.view(self._item).ravel()


class _AdagradTrainer:
    """Runs Adagrad on all digits at once, reusing scratch buffers across steps."""

    def __init__(self, weights: Weights, squared_grads: Weights):
        self._weights = weights
        self._squares = squared_grads
        self._embeddings = _SparseUpdateTable(
            weights.embeddings, squared_grads.embeddings
        )
        self._offsets = _SparseUpdateTable(weights.offsets, squared_grads.offsets)
        self._biases = _SparseUpdateTable(weights.biases, squared_grads.biases)
        self._slots = np.empty(len(weights.embeddings), np.int32)
        self._ones = np.ones((1, _TRAINING_ROWS))

    def step(
        self,
        context_ids: np.ndarray,
        prefix_rows: np.ndarray,
        digits: np.ndarray,
        clip: bool,
    ) -> None:
        """Run one training step on a batch of ``context_ids``, with targets from `_decompose_targets`."""
        mixer = self._weights.mixer
        inputs = self._weights.embeddings.take(context_ids, axis=0).reshape(
            len(context_ids), -1
        )
        grad_projected = self._step_digits(inputs @ mixer, prefix_rows, digits, clip)
        grad_mixer = inputs.T @ grad_projected
        grad_embeddings = np.matmul(grad_projected, mixer.T.copy(), out=inputs).reshape(
            -1, _EMBEDDING
        )
        _step(mixer, self._squares.mixer, grad_mixer)
        groups = _RowGroups(context_ids.ravel(), self._slots)
        self._embeddings.step(
            groups.rows, groups.sums(grad_embeddings).astype(np.float32)
        )

    def _step_digits(
        self,
        projected: np.ndarray,
        prefix_rows: np.ndarray,
        digits: np.ndarray,
        clip: bool,
    ) -> np.ndarray:
        """Update all weights downstream of the mixer and return the gradient with respect to its output."""
        outputs = self._weights.outputs
        hidden, logits = _forward(self._weights, outputs, projected, prefix_rows, clip)
        grad_logits = np.exp(logits, out=logits)
        grad_logits /= (grad_logits @ _ONES)[..., None]
        grad_logits.ravel()[np.arange(0, logits.size, _BASE) + digits.ravel()] -= 1
        grad_outputs = hidden.mT @ grad_logits
        grad_offsets = np.subtract(1, np.square(hidden, out=hidden), out=hidden)
        grad_offsets *= grad_logits @ outputs.mT
        _step(outputs, self._squares.outputs, grad_outputs)
        grad_projected = grad_offsets[0] + grad_offsets[1]
        grad_projected += grad_offsets[2]

        # The first two digits have so few rows that matrix products are the fastest way to sum their gradients.
        ones = self._ones[:, : len(projected)]
        one_hot = _ONE_HOT.take(digits[0], axis=0).T
        groups = _RowGroups(prefix_rows[2], self._slots)
        rows = np.concatenate([np.arange(1 + _BASE), groups.rows])
        for table, (first, second, third) in (self._offsets, grad_offsets), (
            self._biases,
            grad_logits,
        ):
            sums = (
                ones @ first.astype(np.float64),
                one_hot @ second.astype(np.float64),
                groups.sums(third),
            )
            table.step(rows, np.concatenate(sums, dtype=np.float32))
        return grad_projected


def _context_tokens(
    weights: Weights, tokens: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the context tokens around each position, excluding the target token."""
    radius = get_context_radius(weights)
    context_positions = np.add.outer(
        [*range(-radius, 0), *range(1, radius + 1)], positions
    )
    return np.stack(tokens.take(context_positions), axis=1, dtype=np.intp)


def _embed_context(
    weights: Weights, tokens: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `_context_tokens` of each position and their concatenated embeddings."""
    context_ids = _context_tokens(weights, tokens, positions)
    return context_ids, weights.embeddings.take(context_ids, axis=0).reshape(
        len(positions), -1
    )


def _decompose_targets(targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split target ids into prefix row indices and digit values, both shaped (digits, targets)."""
    targets = targets.astype(np.intp)
    return (targets & _PREFIX_MASKS) + _ROW_OFFSETS, (targets >> _SHIFTS) & (_BASE - 1)


def _predict(
    weights: Weights, inputs: np.ndarray, targets: np.ndarray, clip: bool = True
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the prefix rows, flat target logit indices, hidden activations and logits for each digit."""
    projected = inputs @ weights.mixer
    logit_offsets = np.arange(0, _BASE * len(targets), _BASE)
    return (
        (
            prefix_rows,
            logit_offsets + digit,
            *_forward(weights, outputs, projected, prefix_rows, clip),
        )
        for prefix_rows, digit, outputs in zip(
            *_decompose_targets(targets), weights.outputs, strict=True
        )
    )


def _forward(
    weights: Weights,
    outputs: np.ndarray,
    projected: np.ndarray,
    prefix_rows: np.ndarray,
    clip: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute hidden activations and logits from the ``outputs`` and ``prefix_rows`` of one digit or all digits."""
    hidden = weights.offsets.take(prefix_rows, axis=0)
    hidden += projected
    logits = np.tanh(hidden, out=hidden) @ outputs
    logits += weights.biases.take(prefix_rows, axis=0)
    return hidden, logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits) if clip else logits


def _needs_clipping(weights: Weights, steps: int) -> bool:
    """Return whether a logit could overflow `np.exp`, now or within ``steps`` updates.

    Hidden activations lie between -1 and 1, and an update changes no weight by more than the learning rate.
    """
    logit_bound = (
        np.abs(weights.biases).max() + np.abs(weights.outputs).sum(axis=1).max()
    )
    return logit_bound + steps * _LEARNING_RATE * (1 + _HIDDEN) >= _MAX_LOGIT


@cache
def _cell_numbers(height: int, width: int) -> np.ndarray:
    return np.arange(height * width).reshape(height, width)


def _step(weights: np.ndarray, squared_grads: np.ndarray, gradient: np.ndarray) -> None:
    """Apply one Adagrad update in place. Overwrites ``gradient``."""
    scale = np.square(gradient)
    squared_grads += scale
    np.sqrt(np.add(squared_grads, 1, out=scale), out=scale)
    gradient *= _LEARNING_RATE
    gradient /= scale
    weights -= gradient
