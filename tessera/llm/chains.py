"""Scaled forward and backward recursions over many state chains at once.

Step t handles the t-th token of every chain (document of a slice) that has one, so the work per
token is a few array operations. Tokens are given and returned in step order (:meth:`Chains.order`):
those of one step lie side by side, and no step has to gather or scatter them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Chains(NamedTuple):
    """Where the chains lie: the first token of each, the longest chain first, and its length."""

    first: np.ndarray
    length: np.ndarray

    @classmethod
    def of(cls, lengths: np.ndarray) -> Chains:
        order = np.argsort(-lengths, kind="stable")
        return cls((np.cumsum(lengths) - lengths)[order], lengths[order])

    def steps(self) -> list[int]:
        """How many chains have a t-th token, for each t."""
        longest = int(self.length[0]) if len(self.length) else 0
        return np.searchsorted(-self.length, -np.arange(longest), "left").tolist()

    def order(self) -> np.ndarray:
        """Places of the tokens in step order, where the chains lie end to end."""
        active = np.array(self.steps(), np.int64)
        start = np.cumsum(active) - active
        chain = np.arange(active.sum()) - np.repeat(start, active)
        return self.first[chain] + np.repeat(np.arange(len(active)), active)


def forward(emission: np.ndarray, chains: Chains, start: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """State probabilities given the tokens so far, and the factor that each token contributes.

    ``emission[i, s]`` is the weight of token i in state s. The product of the factors over a
    chain is the chain's total weight; for a hidden Markov model, the likelihood of its tokens.
    """
    alpha, factor = np.empty_like(emission), np.empty(len(emission))
    now, ones, end = start, np.ones(emission.shape[1]), 0
    for t, active in enumerate(chains.steps()):
        rows = slice(end, end := end + active)
        now = np.multiply(start if t == 0 else now[:active] @ transition, emission[rows], out=alpha[rows])
        total = np.matmul(now, ones, out=factor[rows])
        now /= total[:, None]
    return alpha, factor


def backward(
    emission: np.ndarray, chains: Chains, transition: np.ndarray, alpha: np.ndarray, factor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """State probabilities of each token given its whole chain, and expected state changes."""
    gamma, changes = np.ones_like(alpha), np.zeros_like(transition)  # gamma holds the later tokens' weight first
    weight, back = emission / factor[:, None], np.ascontiguousarray(transition.T)
    steps, start = chains.steps(), len(alpha)
    for active, following in zip(reversed(steps), [0, *reversed(steps)]):
        after, start = start, start - active
        if following:
            weighted = gamma[after : after + following] * weight[after : after + following]
            changes += alpha[start : start + following].T @ weighted
            np.matmul(weighted, back, out=gamma[start : start + following])
    gamma *= alpha
    return gamma, changes * transition
