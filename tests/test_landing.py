"""Landed-file jobs against the independent plain-Python line rules."""

from __future__ import annotations

from collections import Counter

import pytest

from kvbatch.plans import landing as L
from tests import brute as B
from tests.oracle import normalized


def _same(df, expected):
    got, want = normalized(df.collect()), normalized(expected)
    assert got == want, (list((want - got))[:3], list((got - want))[:3])


@pytest.fixture(params=["small", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def test_line_jobs(spark, base):
    plain = B.files(base, B.PLAIN)
    _same(L.line_scan(spark, base), [(f, i + 1, t) for f, p, a, c, _ in plain for i, (o, t, l, m) in enumerate(B.lines_of(c))])
    _same(L.line_offsets(spark, base), [(f, o, t) for f, p, a, c, _ in plain for (o, t, l, m) in B.lines_of(c)])
    _same(L.delimited_records(spark, base), [(f, o, t) for f, p, a, c, _ in plain for (o, t) in B.records_of(c, b"##")])
    _same(L.drop_long_records(spark, base), [(f, o, t) for f, p, a, c, _ in plain for (o, t, l, m) in B.lines_of(c) if l < 1000])
    _same(
        L.long_record_quarantine(spark, base),
        [(f, o, l) for f, p, a, c, _ in plain for (o, t, l, m) in B.lines_of(c) if l >= 1000],
    )
    every = B.files(base)
    _same(
        L.compressed_line_scan(spark, base),
        [(f, o, t) for f, p, a, c, _ in every for (o, t, l, m) in B.lines_of(B.decompress(p, c))],
    )


def test_loose_file_jobs(spark, base):
    loose = B.latest(B.files(base, B.LOOSE))
    lines = [(p, f"[{o}]", t) for f, p, a, c, _ in loose for (o, t, l, m) in B.lines_of(B.decompress(p, c))]
    _same(L.offset_regroup(spark, base), lines)
    keys = len({k for _, k, _ in lines})
    _same(L.record_counters(spark, base), [("MAPPER", len(lines)), ("REDUCE", keys), ("TOTAL", len(lines) + keys)])
    _same(L.recompress_text(spark, base), list(Counter(t for _, _, t in lines).items()))
    packed = [(p, f"[{o}]", t) for f, p, a, c, _ in loose if p.endswith((".gz", ".bz2"))
              for (o, t, l, m) in B.lines_of(B.decompress(p, c))]
    _same(L.decompress_text(spark, base), list(Counter(t for _, _, t in packed).items()))


def test_regroup_output_is_sorted_by_key(spark, small):
    import glob

    from kvbatch.sources.versions import current_version
    from kvbatch.sources.workspace import fresh_dir

    root = fresh_dir(spark, "t-regroup")
    L.offset_regroup(spark, small, out_dir=root)
    out = current_version(spark, root)
    keys = []
    for name in sorted(glob.glob(out.replace("file:", "") + "/text/part-*")):
        with open(name, "rb") as fh:
            keys += [line.split(b"\t", 1)[0] for line in fh.read().split(b"\n") if line]
    assert keys and keys == sorted(keys)
    counters = {r.counter: r.value for r in L.read_counters(spark, out).collect()}
    assert counters["TOTAL"] == counters["MAPPER"] + counters["REDUCE"]
