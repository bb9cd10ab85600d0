"""Counts over whole texts that quality rules are built on."""

from __future__ import annotations

import numpy as np

SYMBOLS = b"#*$%&|<>"
#: '|' is not among them: it separates the columns of texts laid out as tables.
MARKS = b"!?#*$%&<>=+~^_@\\/{}[]"
WINDOW = 8


def word_numbers(words: list[bytes]) -> np.ndarray:
    """Equal numbers for equal words."""
    seen: dict[bytes, int] = {}
    return np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))


def repeated_words(numbers: np.ndarray) -> int:
    """Words inside 8-word windows that occur at least twice in the text.

    Windows get equal numbers exactly when their words are equal: numbers of
    2, 4 and 8 words are built from pairs of the previous ones.
    """
    n_words = len(numbers)
    if n_words <= WINDOW:
        return 0
    for step in (1, 2, 4):
        pairs = numbers[:-step] * (numbers.max() + 1) + numbers[step:]
        _, numbers, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        if len(counts) == len(pairs):
            return 0
    starts = np.flatnonzero(counts[numbers] > 1)
    edges = np.zeros(n_words + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int((np.cumsum(edges[:-1]) > 0).sum())


COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_marks",
    "n_echoes",
)


def text_counts(text: str | None) -> tuple[int, ...]:
    """The COUNTS of a whole text (null: all zero): words between ASCII white
    space, characters in them, symbols, lines with a word that equal an
    earlier line, words in repeated windows, marks other than plain
    punctuation, and words equal to the one before."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return (0,) * len(COUNTS)
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    numbers = word_numbers(words)
    return (
        len(words),
        len(b"".join(words).decode()),
        len(raw) - len(raw.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(numbers),
        len(raw) - len(raw.translate(None, MARKS)),
        int((numbers[1:] == numbers[:-1]).sum()),
    )
