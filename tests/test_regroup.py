"""Regrouping keeps each key in one part, orders the parts, and numbers the
rows inside each part; binary-search range parts agree with a linear count."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from kvbatch.operators.splits import range_part
from kvbatch.plans import dumps


def test_regroup_laws(spark, small):
    got = dumps.regroup(spark, small).collect()
    src = dumps.kv_records(spark, small).collect()
    assert sorted((r.key, r.value, r.path, r.offset) for r in got) == sorted(tuple(r)[2:] + tuple(r)[:2] for r in src)
    part_of = {}
    for r in got:
        assert part_of.setdefault(r.key, r.part) == r.part
    by_part = {}
    for r in got:
        by_part.setdefault(r.part, []).append(r)
    parts = sorted(by_part)
    for p in parts:
        seq = sorted(by_part[p], key=lambda r: r.pos)
        assert [r.pos for r in seq] == list(range(1, len(seq) + 1))
        order = [(r.key.encode(), r.value.encode(), r.path, r.offset) for r in seq]
        assert order == sorted(order)
    for a, b in zip(parts, parts[1:]):
        assert max(r.key.encode() for r in by_part[a]) < min(r.key.encode() for r in by_part[b])


def test_range_part_binary_search(spark):
    rnd = random.Random(2)
    splits = sorted(rnd.randint(0, 100) for _ in range(37))
    keys = list(range(-5, 110))
    df = spark.createDataFrame([(k,) for k in keys], "k int")
    got = {r.k: r.p for r in df.select("k", range_part("k", splits).alias("p")).collect()}
    assert got == {k: sum(1 for s in splits if s <= k) for k in keys}
    assert df.select(range_part(F.col("k"), []).alias("p")).distinct().first().p == 0
