"""The language model's recursions against sums over all state paths, and the noisy-or fit against its own loss."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa

from kosha.llm.markov_model import Model, expected_counts, log_likelihoods
from kosha.llm.toxicity import fit

TEXTS = [[0, 2, 1, 1], [2], [1, 0, 2, 2, 0], [0, 0]]


def model() -> Model:
    rng = np.random.default_rng(5)
    start, step, emit = rng.random(2), rng.random((2, 2)), rng.random((3, 2))
    return Model(start / start.sum(), step / step.sum(1, keepdims=True), emit / emit.sum(0))


def paths(text: list[int], m: Model):
    """Every path of states with its joint probability with the text."""
    for path in itertools.product(range(2), repeat=len(text)):
        p = m.start[path[0]] * math.prod(m.step[a, b] for a, b in zip(path, path[1:]))
        yield path, p * math.prod(m.emit[c, s] for c, s in zip(text, path))


def test_likelihood_is_the_sum_over_all_paths():
    m = model()
    got = log_likelihoods(np.concatenate(TEXTS).astype(np.uint16), np.cumsum([0, *map(len, TEXTS)]), m)
    np.testing.assert_allclose(got, [math.log10(sum(p for _, p in paths(t, m))) for t in TEXTS], rtol=1e-12)


def test_training_counts_are_expectations_over_all_paths():
    m = model()
    start, moves, emitted = np.zeros(2), np.zeros((2, 2)), np.zeros((3, 2))
    for text in TEXTS:
        whole = sum(p for _, p in paths(text, m))
        for path, p in paths(text, m):
            start[path[0]] += p / whole
            for a, b in zip(path, path[1:]):
                moves[a, b] += p / whole
            for c, s in zip(text, path):
                emitted[c, s] += p / whole
    got = expected_counts(np.concatenate(TEXTS).astype(np.uint16), np.cumsum([*map(len, TEXTS)]), m)
    np.testing.assert_allclose(got, np.concatenate([start, moves.ravel(), emitted.ravel()]), rtol=1e-4)


def test_fitted_weights_minimise_the_noisy_or_loss():
    # Word 1 marks a toxic sentence, word 2 often stands beside it. Words 3 and 4 are too common in
    # clean texts to get a weight.
    texts = [[[3, 4], [1, 2]]] * 6 + [[[1], [3]]] * 2 + [[[3], [4, 3]]] * 20 + [[[4]]] * 12
    toxic = np.array([True] * 8 + [False] * 32)
    ridge = 0.02
    weights, bias = fit(toxic, pa.array(texts, pa.list_(pa.list_(pa.int32()))), ridge, 4000)

    def loss(w: dict[int, float], b: float) -> float:
        total = 0.0
        for label, text in zip(toxic, texts):
            none = math.prod(1 - 1 / (1 + math.exp(-b - sum(w.get(x, 0.0) for x in s))) for s in text)
            total -= math.log(1 - none if label else none)
        return total / len(texts) + ridge / 2 * sum(x * x for x in w.values())

    best = {1: float(weights[1]), 2: float(weights[2])}
    assert best[1] > best[2] and weights[3] == weights[4] == 0
    least = loss(best, bias)
    for change in (-0.1, 0.1):
        assert loss(best, bias + change) > least
        for word in best:
            assert loss(best | {word: best[word] + change}, bias) > least
