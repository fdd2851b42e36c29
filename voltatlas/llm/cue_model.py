"""A linear classifier on binary cue features, trained with positive-unlabelled (PU) learning.

A cue is a word or a word prefix, so unseen inflections also match. Features record presence rather than
frequency, so the signal from a slur is not diluted in a long text.

Unlabelled data contains positives at a known rate, the class prior. The loss on negatives is therefore the
loss on unlabelled texts minus the prior times the loss on positives. A flexible model can drive this estimate
below zero by overfitting the positives; the non-negative risk estimator of Kiryo et al. (2017) prevents this.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from voltatlas.llm.arrays import lengths_to_offsets
from voltatlas.llm.words import TokenizedTexts, split_words

_PREFIX_BYTES = range(4, 9)
# Log-likelihood ratio in nats, against the null hypothesis that a cue is as common in positives as overall.
_MIN_SIGNIFICANCE = 3
# Cap mentions per text, since repetitions within one text are not independent evidence.
_MAX_MENTIONS = 4
_L1_PENALTY = 0.01
_TRAINING_STEPS = 600
_LEARNING_RATE = 0.2


@dataclass(frozen=True)
class CueOccurrences:
    """A sparse binary text-by-cue matrix with ``texts`` rows, stored as paired ``text`` and ``cue`` indices."""

    texts: int
    text: np.ndarray
    cue: np.ndarray

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum the weights of the cues in each text."""
        return np.bincount(self.text, weights[self.cue], self.texts)

    def gradient(self, logit_grads: np.ndarray, num_cues: int) -> np.ndarray:
        """Compute the mean loss gradient with respect to the weights and bias from per-text logit gradients."""
        return (
            np.append(
                np.bincount(self.cue, logit_grads[self.text], num_cues),
                logit_grads.sum(),
            )
            / self.texts
        )


@dataclass(frozen=True)
class CueModel:
    """A linear model with hashed ``cues``, their ``weights``, and a ``bias`` (the log odds of a text with no cues)."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is positive."""
        occurrences, _ = find_cue_occurrences(split_words(texts), self.cues)
        return _sigmoid(self.bias + occurrences.totals(self.weights))


def hash_candidate_cues(words: TokenizedTexts) -> np.ndarray:
    """Return one row per vocabulary entry with its word hash and prefix hashes; 0 marks a missing value."""
    return np.stack([words.hashes(), *map(words.openings, _PREFIX_BYTES)], axis=1)


def find_cue_occurrences(
    words: TokenizedTexts, cues: np.ndarray
) -> tuple[CueOccurrences, np.ndarray]:
    """Return the occurrences of ``cues`` in ``words`` and the mention count of each (text, cue) pair."""
    candidates = hash_candidate_cues(words)
    cue_lookup = (
        pc.index_in(pa.array(candidates.ravel()), pa.array(cues))
        .fill_null(-1)
        .to_numpy()
        .reshape(candidates.shape)
    )
    positions = np.flatnonzero((cue_lookup >= 0).any(axis=1)[words.codes])
    text_idx = np.searchsorted(lengths_to_offsets(words.counts), positions, "right") - 1
    cue_idx = cue_lookup[words.codes[positions]]
    pairs, mention_counts = np.unique(
        (text_idx[:, None] << 32 | cue_idx)[cue_idx >= 0], return_counts=True
    )
    return (
        CueOccurrences(len(words.counts), pairs >> 32, pairs & 0xFFFFFFFF),
        mention_counts,
    )


def count_cue_frequencies(words: TokenizedTexts, cues: np.ndarray) -> np.ndarray:
    """Return two rows with one column per cue: document frequency and total mentions, capped per text."""
    occurrences, mention_counts = find_cue_occurrences(words, cues)
    return np.int64(
        [
            np.bincount(occurrences.cue, np.minimum(mention_counts, cap), len(cues))
            for cap in (1, _MAX_MENTIONS)
        ]
    )


def select_significant_cues(
    positive_counts: np.ndarray,
    num_positives: int,
    unlabelled_counts: np.ndarray,
    num_unlabelled: int,
    prior: float,
    max_cues: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of the cues most significantly overrepresented in the positives.

    Both count arrays are outputs of `count_cue_frequencies`.
    """
    expected = num_positives * (unlabelled_counts + 1) / (num_unlabelled + 1)
    lift = positive_counts / expected
    _, significance = positive_counts * np.log(lift) - positive_counts + expected
    # By Bayes' rule, prior * lift estimates the fraction of positives among the texts with the cue.
    candidates = np.flatnonzero(
        (prior * lift[0] > (1 + prior) / 2) & (significance > _MIN_SIGNIFICANCE)
    )
    selected = candidates[
        np.argsort(-significance[candidates], kind="stable")[:max_cues]
    ]
    return selected, significance[selected]


def fit_weights(
    cues: np.ndarray,
    significance: np.ndarray,
    positive: CueOccurrences,
    unlabelled: CueOccurrences,
    prior: float,
) -> CueModel:
    """Minimise the non-negative risk under the sigmoid loss using full-batch Adam.

    Each cue's weight is clipped between zero and its significance, and the L1 penalty is strongest for the least
    significant cues. This avoids overfitting to harmless words that happen to occur in a few positive texts.
    """
    penalty = np.append(_L1_PENALTY * prior / significance**2, 0)
    parameters = np.append(np.zeros(len(cues)), np.log(prior / (1 - prior)))
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _TRAINING_STEPS + 1):
        gradient = risk_gradient(parameters, positive, unlabelled, prior) + penalty
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += max(0.01, 1 / step) * (gradient**2 - second_moment)
        parameters -= (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-12)
        )
        parameters[:-1] = np.clip(parameters[:-1], 0, significance)
    is_active = parameters[:-1] > 0
    return CueModel(cues[is_active], parameters[:-1][is_active], float(parameters[-1]))


def risk_gradient(
    parameters: np.ndarray,
    positive: CueOccurrences,
    unlabelled: CueOccurrences,
    prior: float,
) -> np.ndarray:
    """Compute the gradient of: prior * loss on positives + max(0, estimated loss on negatives)."""
    weights, bias = parameters[:-1], parameters[-1]
    positive_probs, unlabelled_probs = (
        _sigmoid(bias + occurrences.totals(weights))
        for occurrences in (positive, unlabelled)
    )
    positive_grad = prior * positive.gradient(
        positive_probs * (1 - positive_probs), len(weights)
    )
    if unlabelled_probs.mean() <= prior * positive_probs.mean():
        return -positive_grad
    return (
        unlabelled.gradient(unlabelled_probs * (1 - unlabelled_probs), len(weights))
        - 2 * positive_grad
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
