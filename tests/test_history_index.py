"""Key histories on chosen days, and the word index against plain Python."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pytest

from kvbatch.plans.history import folder_day, versions_of
from kvbatch.plans.word_index import word_index
from tests import brute as B
from tests.oracle import normalized


def test_folder_day(spark):
    days = {
        "/dumps/dt=2026-10-02/a.tsv": dt.date(2026, 10, 2),
        "/dumps/dt=2026-02-30/dt=2026-10-03/a.tsv": dt.date(2026, 10, 3),
        "/dumps/dt=2026-10-02": None,
        "/dumps/xdt=2026-10-02/a.tsv": None,
        "a.tsv": None,
    }
    got = spark.createDataFrame([(p,) for p in days], "path string").select("path", folder_day("path"))
    assert {p: d for p, d in got.collect()} == days


def test_equal_days_form_one_version(spark):
    day = [dt.date(2026, 10, d) for d in range(1, 7)]
    rows = [(1, day[0], "a"), (1, day[1], "a"), (1, day[3], "b"), (1, day[5], "a"), (2, day[2], "")]
    got = versions_of(spark.createDataFrame(rows, "key int, day date, value string"))
    assert {tuple(r) for r in got.collect()} == {
        (1, "a", day[0], day[3]),
        (1, "b", day[3], day[5]),
        (1, "a", day[5], None),
        (2, "", day[2], None),
    }


@pytest.mark.parametrize("which", ["small", "odd"])
def test_word_index(spark, request, which):
    base = request.getfixturevalue(which)
    n, first = Counter(), {}
    for _, path, archive, content, _ in B.latest(B.files(base), key=lambda r: (r[2] or "") + r[1]):
        for offset, text, _, _ in B.lines_of(B.decompress(path, content)):
            for word in re.findall(r"[^ \t]+", text):
                at = (word, (archive or "") + path)
                n[at] += 1
                first.setdefault(at, offset)
    expected = [(w, f, n[w, f], first[w, f]) for w, f in n]
    assert normalized(word_index(spark, base).collect()) == normalized(expected)
