"""Anchor points that cover all 64-bit fingerprints.

The anchors are the codewords of a covering code: two binary Golay codes over
23 bits each (covering radius 3) and a Hamming code over 15 bits (radius 1),
side by side; the last 3 bits are free. Every fingerprint has an anchor within
the radius of each block. Two fingerprints at most 2r bits apart have a point
halfway, within r bits of both, so the anchor of that point lies within the
covering radius plus r of both: sending each fingerprint to all anchors within
that reach brings every such pair together.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations, product
from typing import NamedTuple

import numpy as np

GOLAY = 0b110001110101  # generator polynomial of the binary Golay code


def _golay_columns() -> list[int]:
    columns, value = [], 1
    for _ in range(23):
        columns.append(value)
        value <<= 1
        if value >> 11:
            value ^= GOLAY
    return columns


class Block(NamedTuple):
    """One code: its place, its parity-check columns and covering radius."""

    shift: int
    columns: tuple[int, ...]
    radius: int


BLOCKS = (
    Block(0, tuple(_golay_columns()), 3),
    Block(23, tuple(_golay_columns()), 3),
    Block(46, tuple(range(1, 16)), 1),
)


@cache
def _patterns(block: Block, beyond: int) -> tuple[np.ndarray, np.ndarray]:
    """Bit patterns that lead from a point to a codeword, ordered by the
    point's syndrome, and where each syndrome's patterns start. ``beyond`` 0:
    within the covering radius; otherwise exactly so many bits beyond it."""
    top = block.radius + beyond
    found = []
    for weight in range(top + 1) if beyond == 0 else (top,):
        for bits in combinations(range(len(block.columns)), weight):
            syndrome = 0
            for b in bits:
                syndrome ^= block.columns[b]
            found.append((syndrome, sum(1 << b for b in bits)))
    table = np.array(sorted(found), np.int64).reshape(-1, 2)
    n_syndromes = 1 << max(block.columns).bit_length()
    return table[:, 1].astype(np.uint64), np.searchsorted(table[:, 0], np.arange(n_syndromes + 1))


def _syndromes(points: np.ndarray, block: Block) -> np.ndarray:
    out = np.zeros(len(points), np.int64)
    for bit, column in enumerate(block.columns):
        out ^= ((points >> np.uint64(bit)) & np.uint64(1)).astype(np.int64) * column
    return out


def anchors_within(prints: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """All anchors within the covering radius plus ``reach`` bits of each
    unsigned 64-bit fingerprint, as (index of the fingerprint, anchor)."""
    points = [
        (prints >> np.uint64(b.shift)) & np.uint64((1 << len(b.columns)) - 1) for b in BLOCKS
    ]
    syndromes = [_syndromes(p, b) for p, b in zip(points, BLOCKS, strict=True)]
    owners, anchors = [], []
    for split in product(range(reach + 1), repeat=len(BLOCKS)):
        if sum(split) > reach:
            continue
        rows, keys = np.arange(len(prints)), np.zeros(len(prints), np.uint64)
        for block, beyond, point, syndrome in zip(BLOCKS, split, points, syndromes, strict=True):
            patterns, starts = _patterns(block, beyond)
            first = starts[syndrome[rows]]
            count = starts[syndrome[rows] + 1] - first
            again = np.repeat(np.arange(len(rows)), count)
            nth = np.arange(len(again)) - np.repeat(np.cumsum(count) - count, count)
            word = point[rows[again]] ^ patterns[first[again] + nth]
            keys, rows = keys[again] | (word << np.uint64(block.shift)), rows[again]
        owners.append(rows)
        anchors.append(keys)
    return np.concatenate(owners), np.concatenate(anchors)


def points_around(prints: np.ndarray, reach: int) -> np.ndarray:
    """All points within ``reach`` bits of each fingerprint, one row each."""
    masks = [
        sum(1 << b for b in bits) for k in range(reach + 1) for bits in combinations(range(64), k)
    ]
    return prints[:, None] ^ np.array(masks, np.uint64)[None, :]
