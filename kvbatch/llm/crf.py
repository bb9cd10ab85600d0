"""A linear-chain conditional random field with two labels, in numpy.

Many sequences are processed side by side, one position at a time. Sequences
are given as one concatenated array and the length of each.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Chain(NamedTuple):
    """Weights: of each feature for label 1 against 0, with the bias last, and
    of each step from one label (row) to the next (column)."""

    features: np.ndarray
    steps: np.ndarray


def scores(chain: Chain, features: np.ndarray) -> np.ndarray:
    """Score of label 1 per element. ``features`` has a row of feature numbers
    per element, padded with the number of the bias, which counts once."""
    bias = len(chain.features) - 1
    weights = np.append(chain.features[:-1], 0.0)
    return weights[np.minimum(features, bias)].sum(axis=1) + chain.features[-1]


def _layout(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First element of each sequence, longest first, and how many sequences
    reach each position."""
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    reach = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    return starts, reach


def marginals(
    emit: np.ndarray, lengths: np.ndarray, steps: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward: the chance of label 1 for every element, and the
    expected number of each step summed over all sequences."""
    starts, reach = _layout(lengths)
    odds = np.exp(np.clip(emit, -30, 30))
    (s00, s01), (s10, s11) = np.exp(steps)
    ahead, behind = np.empty(len(emit)), np.empty(len(emit))
    for t, live in enumerate(reach):
        at = starts[:live] + t
        if t == 0:
            ahead[at] = odds[at] / (1 + odds[at])
            continue
        f = ahead[at - 1]
        one = (f * s11 + (1 - f) * s01) * odds[at]
        ahead[at] = one / (one + f * s10 + (1 - f) * s00)
    expected = np.zeros((2, 2))
    last = np.cumsum(lengths)[lengths > 0] - 1
    behind[last] = 0.5
    for t in range(len(reach) - 1, 0, -1):
        at = starts[: reach[t]] + t
        g, f = behind[at], ahead[at - 1]
        v1, v0 = g * odds[at], 1 - g
        b1, b0 = s11 * v1 + s10 * v0, s01 * v1 + s00 * v0
        behind[at - 1] = b1 / (b1 + b0)
        total = f * b1 + (1 - f) * b0
        expected[1, 1] += (f * s11 * v1 / total).sum()
        expected[1, 0] += (f * s10 * v0 / total).sum()
        expected[0, 1] += ((1 - f) * s01 * v1 / total).sum()
        expected[0, 0] += ((1 - f) * s00 * v0 / total).sum()
    both = ahead * behind
    return both / (both + (1 - ahead) * (1 - behind)), expected


def best_labels(emit: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Viterbi: the most likely labels of one sequence."""
    zero, one, back = 0.0, 0.0, []
    (s00, s01), (s10, s11) = steps.tolist()
    for i, e in enumerate(emit.tolist()):
        if i:
            from_one = (one + s10 > zero + s00, one + s11 > zero + s01)
            back.append(from_one)
            zero, one = max(zero + s00, one + s10), max(zero + s01, one + s11)
        one += e
    labels = [int(one > zero)] if len(emit) else []
    for from_one in reversed(back):
        labels.append(int(from_one[labels[-1]]))
    return np.array(labels[::-1], np.int8)


def train(
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    n_features: int,
    rounds: int = 80,
    penalty: float = 0.05,
) -> Chain:
    """Fit the weights to labelled sequences by maximum likelihood with a
    quadratic penalty (Adam steps over all sequences)."""
    weights = np.zeros(n_features + 1 + 4)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    same = np.repeat(np.arange(len(lengths)), lengths)
    pairs = same[1:] == same[:-1]
    observed = np.bincount((2 * labels[:-1] + labels[1:])[pairs], minlength=4)
    used = features < n_features
    flat, owner = features[used], np.nonzero(used)[0]
    for i in range(1, rounds + 1):
        chain = Chain(weights[: n_features + 1], weights[n_features + 1 :].reshape(2, 2))
        chance, expected = marginals(scores(chain, features), lengths, chain.steps)
        error = labels - chance
        slope = np.concatenate(
            [
                np.bincount(flat, error[owner], minlength=n_features),
                [error.sum()],
                observed - expected.ravel(),
            ]
        )
        slope -= penalty * weights
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        weights = weights + 0.2 * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
    return Chain(weights[: n_features + 1], weights[n_features + 1 :].reshape(2, 2))
