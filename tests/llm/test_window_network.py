"""Tests for window network training against a reference Adagrad implementation."""

import numpy as np
import pytest

from voltatlas.llm import window_network as network


def reference_train_step(weights, accumulators, tokens, positions):
    """Apply one Adagrad step in place, using dense gradients for all weights."""
    gradients = network.Weights(*(np.zeros(param.shape) for param in weights))
    context_ids, inputs = network._embed_context(weights, tokens, positions)
    grad_projection = 0
    for digit, (prefix_ids, target_indices, hidden, logits) in enumerate(
        network._predict(weights, inputs, tokens[positions])
    ):
        grad_logits = np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)
        grad_logits.ravel()[target_indices] -= 1
        grad_offset = (grad_logits @ weights.outputs[digit].T) * (1 - hidden**2)
        grad_projection += grad_offset
        gradients.outputs[digit] = hidden.T @ grad_logits
        np.add.at(gradients.offsets, prefix_ids, grad_offset)
        np.add.at(gradients.biases, prefix_ids, grad_logits)
    np.add.at(
        gradients.embeddings,
        context_ids,
        (grad_projection @ weights.mixer.T).reshape(*context_ids.shape, -1),
    )
    gradients.mixer[:] = inputs.T @ grad_projection
    for param, accumulator, gradient in zip(
        weights, accumulators, gradients, strict=True
    ):
        accumulator += gradient**2
        param -= 0.1 * gradient / np.sqrt(accumulator + 1)


@pytest.mark.parametrize("distinct", [1, 50, network.VOCABULARY_SIZE])
def test_training_matches_reference_adagrad_without_sorting(monkeypatch, distinct):
    rng = np.random.default_rng(0)
    tokens = np.pad(
        rng.zipf(1.2, 1025) % distinct, 2, constant_values=network.PADDING_ID
    ).astype(np.int32)
    positions = 2 + rng.permutation(1025)
    weights = network.initial_weights(np.ones(network.VOCABULARY_SIZE), reach=2, seed=0)
    expected, actual = (
        [weights.shaped(weights.flat()), weights.shaped(0 * weights.flat())]
        for _ in range(2)
    )
    for batch in np.split(positions, [512, 1024]):
        reference_train_step(*expected, tokens, batch)
    with monkeypatch.context() as patched:
        for name in ("unique", "sort", "argsort"):
            patched.setattr(
                np, name, lambda *_, **__: pytest.fail("A batch was sorted.")
            )
        network.train(*actual, tokens, positions)
    for actual_state, expected_state in zip(actual, expected, strict=True):
        np.testing.assert_allclose(
            actual_state.flat(), expected_state.flat(), rtol=1e-3, atol=1e-4
        )


def test_batch_updates_each_weight_tensor_once(monkeypatch):
    weights = network.initial_weights(np.ones(network.VOCABULARY_SIZE), reach=2, seed=0)
    step_calls = []
    monkeypatch.setattr(network, "_step", lambda *args: step_calls.append(args))
    network.train(
        weights,
        weights.shaped(0 * weights.flat()),
        np.arange(516, dtype=np.int32),
        2 + np.arange(512),
    )
    assert len(step_calls) == len(network.Weights._fields)


@pytest.mark.parametrize("part", ["biases", "outputs"])
@pytest.mark.parametrize("size", [-500, 500])
def test_large_weights_do_not_overflow(part, size):
    weights = network.initial_weights(np.ones(network.VOCABULARY_SIZE), reach=2, seed=0)
    getattr(weights, part)[:] = size
    tokens = np.arange(104, dtype=np.int32)
    positions = 2 + np.arange(100)
    assert network.log_probabilities(weights, tokens, positions) == pytest.approx(
        -np.log(32**3), abs=1e-3
    )
    network.train(weights, weights.shaped(0 * weights.flat()), tokens, positions)
    assert np.isfinite(weights.flat()).all()


def test_batch_lookahead_matches_batch_by_batch_training():
    rng = np.random.default_rng(0)
    tokens = (rng.zipf(1.2, 9004) % network.VOCABULARY_SIZE).astype(np.int32)
    positions = 2 + rng.permutation(9000)
    weights = network.initial_weights(np.ones(network.VOCABULARY_SIZE), reach=2, seed=0)
    expected, actual = (
        [weights.shaped(weights.flat()), weights.shaped(0 * weights.flat())]
        for _ in range(2)
    )
    for batch in np.split(positions, range(512, 9000, 512)):
        network.train(*expected, tokens, batch)
    network.train(*actual, tokens, positions)
    np.testing.assert_array_equal(actual[0].flat(), expected[0].flat())
