"""Positions inside parts, range parts and exact split points."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from kvbatch.operators.positions import range_parts, with_positions, with_running_total
from kvbatch.operators.splits import exact_split_points, range_part, split_values
from tests.plans import plan_text


def _rows(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # A hot key holding a third of the rows, plus repeated rows.
        key = 0 if rnd.random() < 0.33 else rnd.randint(-50, 50)
        rows.append((key, f"v{rnd.randint(0, 40)}", i))
    return rows + rows[:40]


def test_positions_match_a_sorted_numbering(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "key int, value string, id long").withColumn(
        "part", (F.col("key") % 3).cast("int")
    )
    got = with_positions(df, ["key", "value", "id"], ["part"], partitions=7, few_parts=True)
    got = sorted((r.part, r.pos, r.key, r.value, r.id) for r in got.collect())
    expected = []
    for p in sorted({(k % 3) if k >= 0 else -((-k) % 3) for k, _, _ in rows}):
        members = sorted((k, v, i) for k, v, i in rows if ((k % 3) if k >= 0 else -((-k) % 3)) == p)
        expected += [(p, n + 1, k, v, i) for n, (k, v, i) in enumerate(members)]
    assert got == sorted(expected)


def test_positions_are_consistent_after_a_shuffle(spark):
    # Row order after a shuffle varies between evaluations; numbering must not.
    rows = _rows(2000, seed=3)
    df = spark.createDataFrame(rows, "key int, value string, id long")
    deduped = df.unionByName(df).dropDuplicates(["id"]).withColumn("part", F.lit(0))
    got = with_positions(deduped, ["key", "value", "id"], ["part"], partitions=5, few_parts=True)
    stats = got.agg(F.count(F.lit(1)), F.max("pos"), F.count_distinct("pos")).first()
    n = len({r[2] for r in rows})
    assert tuple(stats) == (n, n, n)


def test_many_groups_use_a_plain_join(spark):
    rows = [(f"f{i % 37}", i) for i in range(1500)]
    df = spark.createDataFrame(rows, "src string, offset long")
    got = with_positions(df, ["offset"], ["src"], partitions=6)
    for r in got.collect():
        assert r.pos == r.offset // 37 + 1


def test_range_parts_keep_keys_whole_and_ordered(spark):
    rows = _rows(1500, seed=11)
    df = spark.createDataFrame(rows, "key int, value string, id long")
    got = range_parts(df, ["key"], ["value", "id"], partitions=6).collect()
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
        assert [(r.key, r.value, r.id) for r in seq] == sorted((r.key, r.value, r.id) for r in seq)
    for a, b in zip(parts, parts[1:]):
        assert max(r.key for r in by_part[a]) < min(r.key for r in by_part[b])


def test_exact_split_points_and_range_parts(spark):
    rows = _rows(999, seed=5)
    df = spark.createDataFrame(rows, "key int, value string, id long")
    splits = split_values(exact_split_points(df, "key", 5, partitions=4), "key")
    keys = sorted(k for k, _, _ in rows)
    n = len(keys)
    expected = [keys[math.ceil(i * n / 5) - 1] for i in range(1, 5)]
    assert splits == expected
    parted = df.withColumn("part", range_part("key", splits)).collect()
    for r in parted:
        assert r.part == sum(1 for s in splits if s <= r.key)


def test_split_points_of_text_keys_use_byte_order(spark):
    keys = ["a", "B", "é", "key12", "key0000000012", "", "z", "Z"] * 3
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    splits = split_values(exact_split_points(df, "key", 4), "key")
    ordered = sorted(keys, key=lambda s: s.encode("utf-8"))
    n = len(ordered)
    assert splits == [ordered[math.ceil(i * n / 4) - 1] for i in range(1, 4)]


def test_positions_with_nulls_match_python(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    keys = st.one_of(st.none(), st.integers(-3, 3))
    rows = st.lists(st.tuples(keys, keys, st.text(alphabet="ab", max_size=2)), min_size=1, max_size=40)

    @settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
    @given(rows)
    def check(data):
        data = [(p, k, v, i) for i, (p, k, v) in enumerate(data)]
        df = spark.createDataFrame(data, "p int, k int, v string, i long")
        got = sorted((r.p is None, r.p, r.pos, r.i) for r in with_positions(df, ["k", "v", "i"], ["p"], partitions=3).collect())

        def nulls_first(x):
            return (x is not None, x if x is not None else 0)

        expected = []
        for part in {p for p, _, _, _ in data}:
            members = sorted((r for r in data if r[0] == part), key=lambda r: (nulls_first(r[1]), r[2], r[3]))
            expected += [(part is None, part, n + 1, r[3]) for n, r in enumerate(members)]
        assert got == sorted(expected)

    check()


def test_one_partition_numbers_rows_in_the_plan_itself(spark):
    """Small inputs pay neither for a stored copy nor for a shuffle."""
    rows = [("a", 3), ("b", 1), ("a", 1), ("a", 2)]
    df = spark.createDataFrame(rows, "part string, n long")
    numbered = with_positions(df, ["n"], ["part"], partitions=1)
    totals = with_running_total(df, "n", ["n"], ["part"], partitions=1)
    for got in (numbered, totals):
        assert "Exchange" not in plan_text(got)
    assert sorted(map(tuple, numbered.collect())) == [("a", 1, 1), ("a", 2, 2), ("a", 3, 3), ("b", 1, 1)]
    assert sorted(map(tuple, totals.collect())) == [("a", 1, 0), ("a", 2, 1), ("a", 3, 3), ("b", 1, 0)]
