"""Operators on small made-up tables: sorts, sums, counters, routing."""

from __future__ import annotations

from pyspark.sql import functions as F

from kvbatch.operators.aggregates import record_counters, route_counters, sum_by_key
from kvbatch.operators.records import classify_routes, drop_long_records, number_records, tag_values
from kvbatch.operators.sorts import partial_sort, secondary_sort, total_sort


def test_partial_sort_parts_and_positions(spark):
    rows = [(k, f"v{k}") for k in range(-4, 8)] + [(7, "second")]
    got = partial_sort(spark.createDataFrame(rows, "key int, value string"), parts=3, partitions=4)
    parts = {}
    for r in sorted(got.collect(), key=lambda r: (r.part, r.pos)):
        parts.setdefault(r.part, []).append(r.key)
    assert parts == {0: [-2, 0, 3, 6], 1: [-4, -1, 1, 4, 7, 7], 2: [-3, 2, 5]}


def test_total_sort_with_given_splits(spark):
    rows = [(k % 10, f"v{k}") for k in range(100)]
    got = total_sort(spark.createDataFrame(rows, "key int, value string"), splits=[3, 3, 7], partitions=5).collect()
    assert {r.part for r in got if r.key < 3} == {0}
    assert {r.part for r in got if 3 <= r.key < 7} == {2}
    assert {r.part for r in got if r.key >= 7} == {3}


def test_secondary_sort_groups_are_whole_and_ranked(spark):
    rows = [("b", 2, "w"), ("a", 10, "x"), ("a", 9, "y"), ("b", 1, "z")]
    df = spark.createDataFrame(rows, "key string, seq int, value string")
    got = secondary_sort(df, ["key"], ["seq"], partitions=3)
    tagged = got.withColumn("task", F.spark_partition_id()).collect()
    assert {r.key: r.task for r in tagged if r.key == "a"} == {"a": next(r.task for r in tagged if r.key == "a")}
    ranked = sorted((r.key, r.rank, r.value) for r in tagged)
    assert ranked == [("a", 1, "y"), ("a", 2, "x"), ("b", 1, "z"), ("b", 2, "w")]


def test_sum_by_key_modes(spark):
    df = spark.createDataFrame([("a", 2), ("b", 5), ("a", 4)], "key string, value int")
    assert sorted((r.key, r.total) for r in sum_by_key(df).collect()) == [("a", 6), ("b", 5)]
    assert sorted((r.key, r.total) for r in sum_by_key(df, value=F.lit(1)).collect()) == [("a", 2), ("b", 1)]
    assert sorted((r.key, r.total) for r in sum_by_key(df, value=F.lit(0)).collect()) == [("a", 0), ("b", 0)]
    big = spark.createDataFrame([("w", 2**31 - 1), ("w", 2**31 - 1)], "key string, value int")
    assert sum_by_key(big).first().total == 2 * (2**31 - 1)


def test_record_counters(spark):
    df = spark.createDataFrame([("[0]", "a"), ("[2]", "b"), ("[0]", "cc")], "key string, value string")
    assert {r.counter: r.value for r in record_counters(df).collect()} == {"MAPPER": 3, "REDUCE": 2, "TOTAL": 5}
    assert {r.counter: r.value for r in record_counters(df, groups=False).collect()} == {"MAPPER": 3, "TOTAL": 3}


def test_routing_operators(spark):
    # Made-up routed records for the test.
    rows = [("f", 0, "seq/a"), ("f", 1, "map/x"), ("f", 2, "text/a/b"), ("f", 3, "map/y"), ("f", 4, "csv/a"),
            ("f", 5, "map/x"), ("f", 6, "SEQ/a"), ("f", 7, "/seq"), ("f", 8, "text"), ("f", 9, "/")]
    df = spark.createDataFrame(rows, "src string, offset long, key string")
    kept = classify_routes(df)
    assert sorted(r.offset for r in kept.collect()) == [0, 1, 2, 3, 5, 8]
    maps = number_records(kept.filter(F.col("kind") == "map"), ["src"], ["offset"], "n")
    assert sorted((r.offset, r.n) for r in maps.collect()) == [(1, 1), (3, 2), (5, 3)]
    counts = {(r.kind, r.route): (r.label, r.records) for r in route_counters(kept, {"seq": "S", "text": "T", "map": "M"}).collect()}
    assert counts[("map", None)] == ("M", 3) and counts[("map", "map/x")] == ("M", 2)
    assert counts[("text", None)] == ("T", 2) and counts[("seq", None)] == ("S", 1)


def test_tag_and_length_limit(spark):
    df = spark.createDataFrame([(0, "abc", 4), (4, "abcd", 5), (9, "", 1)], "offset long, value string, length long")
    assert [r.value for r in tag_values(df).orderBy("offset").collect()] == ["abc!", "abcd!", "!"]
    assert [r.offset for r in drop_long_records(df, 5).orderBy("offset").collect()] == [0, 9]
