"""Removal of repeated passages against a comparison of all windows."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from kvbatch.llm import repeats
from kvbatch.llm.recompression import inner_symbols
from tests.llm.conftest import document_rows


def expected(rows, width):
    """{doc_id: (n_words, n_removed, kept)} for rows with different ids."""
    texts = [(i, (t or "").encode().split()) for i, t in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))]
    seen, out = set(), {}
    for doc_id, words in texts:
        gone = set()
        for i in range(len(words) - width + 1):
            window = tuple(words[i : i + width])
            if window in seen:
                gone.update(range(i, i + width))
            seen.add(window)
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        out[doc_id] = (len(words), len(gone), kept)
    return out


def made_up_texts(seed):
    """Texts from few words, with runs, periods and passages taken from each other."""
    draw = random.Random(seed)
    texts = []
    for _ in range(300):
        words = []
        while draw.random() < 0.9:
            kind = draw.random()
            if kind < 0.4:
                words += draw.choices("abcdefghijklmnop", k=draw.randrange(30))
            elif kind < 0.5:
                words += [draw.choice("ab")] * draw.randrange(40)
            elif kind < 0.6:
                words += draw.choices("abc", k=draw.randint(1, 4)) * draw.randrange(12)
            elif texts:
                source = draw.choice(texts)
                start = draw.randrange(len(source) + 1)
                words += source[start : start + draw.randrange(60)]
        texts.append(words)
    return [(i * 3 % 301, draw.choice([" ", "\n", " \t "]).join(t)) for i, t in enumerate(texts)]


@pytest.mark.parametrize("width", [5, 20])
def test_repeats_equal_a_comparison_of_all_windows(spark, width):
    rows = made_up_texts(width)
    again = rows[::5] * 2  # repeated rows change nothing
    docs = spark.createDataFrame(rows + again, "doc_id long, text string").repartition(7)
    got = [(r.doc_id, (r.n_words, r.n_removed, r.kept)) for r in repeats.remove_repeats(docs, width).collect()]
    assert len(got) == len(rows + again)
    wanted = expected(rows, width)
    assert set(got) == set(wanted.items())


def test_full_filters_and_plain_joins_change_nothing(spark, monkeypatch):
    rows = made_up_texts(1)
    full = np.full(1 << (repeats.FILTER_BITS - 3), 255, np.uint8)
    monkeypatch.setattr(repeats, "_filters_of", lambda names: (full, full))
    monkeypatch.setattr(repeats, "MOST_BROADCAST", 0)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeats.remove_repeats(docs).collect()}
    assert got == expected(rows, 20)


def test_equal_windows_have_equal_names():
    draw = np.random.default_rng(2)
    ids = draw.integers(0, 2**63, 12).astype(np.uint64)
    words = ids[draw.integers(0, 12, 60_000)]
    words[30_000:40_000] = words[5_000:15_000]
    names, places = inner_symbols(words, 20)
    found = defaultdict(set)
    for i in range(len(names)):
        found[words[i : i + 20].tobytes()].add((int(names[i]), int(places[i]) - i))
    assert len(found) < len(names) - 9_000
    assert all(len(own) == 1 for own in found.values())
    assert len(set(names.tolist())) < len(names) / 2  # neighbours share names


def test_repeats_of_odd_rows(spark, odd_docs, no_docs):
    assert repeats.remove_repeats(no_docs).count() == 0
    got = sorted((r.doc_id or 0, r.n_words, r.n_removed, r.kept) for r in repeats.remove_repeats(odd_docs).collect())
    distinct = {(r[0], r[1]) for r in document_rows() if r[0] is not None or r[1] is not None}
    wanted = expected(distinct, 20)
    rows = [(r[0] or 0, *(wanted[r[0]] if r[0] is not None or r[1] is not None else (0, 0, ""))) for r in document_rows()]
    assert got == sorted(rows)
