"""Double-array tries over numbered symbols, walked from many places at once."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


class Trie:
    """A set of sequences of positive symbols.

    The child of state s under symbol c is state base[s] + c, if that state's
    ``parent`` is s. State 0 is the root. ``ends`` holds each sequence's state.
    """

    def __init__(self, sequences: Sequence[tuple[int, ...]]):
        order = sorted(range(len(sequences)), key=sequences.__getitem__)
        children: list[dict[int, int]] = [{}]  # by node: symbol -> node
        last_of = [0] * len(sequences)
        for i in order:
            node = 0
            for symbol in sequences[i]:
                nxt = children[node].get(symbol)
                if nxt is None:
                    nxt = children[node][symbol] = len(children)
                    children.append({})
                node = nxt
            last_of[i] = node
        self._place(children)
        self.ends = self._state[last_of]

    def _place(self, children: list[dict[int, int]]) -> None:
        """Give every node a state, those with most children first, so that the
        children of small nodes fill the gaps that large ones leave."""
        widest = max((max(c, default=0) for c in children), default=0) + 1
        size = 2 * len(children) + 2 * widest
        free = np.ones(size, bool)
        free[0] = False
        state = np.zeros(len(children), np.int64)
        base_of = np.zeros(len(children), np.int64)
        parent_of = np.full(len(children), -1, np.int64)
        first_free = 1
        for node in sorted(range(len(children)), key=lambda n: -len(children[n])):
            if not children[node]:
                break
            symbols = np.fromiter(sorted(children[node]), np.int64, len(children[node]))
            start = max(first_free, int(symbols[0]))
            while True:
                while start + 4096 + widest > len(free):
                    free = np.concatenate([free, np.ones(len(free), bool)])
                places = start + np.flatnonzero(free[start : start + 4096])
                fits = np.ones(len(places), bool)
                for gap in (symbols - symbols[0])[1:]:
                    fits &= free[places + gap]
                    if not fits.any():
                        break
                if fits.any():
                    break
                start += 4096
            base = int(places[fits.argmax()] - symbols[0])
            free[base + symbols] = False
            while first_free < len(free) and not free[first_free]:
                first_free += 1
            below = [children[node][int(s)] for s in symbols]
            state[below] = base + symbols
            base_of[node] = base
            parent_of[below] = node
        self._state = state
        top = int(state.max()) + widest + 1
        self.base = np.zeros(top, np.int64)
        self.parent = np.full(top, -1, np.int64)
        self.base[state] = base_of
        self.parent[state[1:]] = state[parent_of[1:]]

    def count(self, roots: np.ndarray, symbols: np.ndarray, depth: int, counts: np.ndarray) -> None:
        """Walk from every position of ``symbols`` at once, level by level, and
        add to ``counts`` how often each state is reached. ``roots`` names the state
        each position starts from; symbol 0 leads nowhere."""
        at, states = np.arange(len(symbols)), roots
        for _ in range(depth):
            inside = at < len(symbols)
            at, states = at[inside], states[inside]
            known = symbols[at] > 0
            at, states = at[known], states[known]
            reached = self.base[states] + symbols[at]
            right = self.parent[reached] == states
            at, states = at[right] + 1, reached[right]
            counts += np.bincount(states, minlength=len(counts))
