"""Recursions over state chains give what adding up all state paths gives."""

from __future__ import annotations

from itertools import product

import numpy as np

from tessera.llm.chains import Chains, backward, forward


def test_step_order_keeps_the_tokens_of_a_step_together():
    assert Chains.of(np.array([2, 0, 3, 1])).order().tolist() == [2, 0, 5, 3, 1, 4]


def test_chains_agree_with_all_state_paths():
    rng = np.random.default_rng(3)
    lengths, start, transition = np.array([2, 0, 4, 1]), rng.random(2), rng.random((2, 2))
    emission = rng.random((lengths.sum(), 2))
    chains = Chains.of(lengths)
    order = chains.order()
    alpha, factor = forward(emission[order], chains, start, transition)
    gamma, changes = backward(emission[order], chains, transition, alpha, factor)
    expected, moved, total = np.zeros_like(emission), np.zeros((2, 2)), 1.0
    for first, length in zip(np.cumsum(lengths) - lengths, lengths):
        weights = {}
        for path in product(range(2), repeat=int(length)):
            weight = np.prod([emission[first + i, s] for i, s in enumerate(path)])
            weights[path] = weight * np.prod([start[s] for s in path[:1]] + [transition[p] for p in zip(path, path[1:])])
        whole = sum(weights.values())
        total *= whole
        for path, weight in weights.items():
            for i, s in enumerate(path):
                expected[first + i, s] += weight / whole
            for change in zip(path, path[1:]):
                moved[change] += weight / whole
    assert np.allclose(np.prod(factor), total)
    assert np.allclose(gamma, expected[order])
    assert np.allclose(changes, moved)
