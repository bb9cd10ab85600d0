"""Split points, closest lookups, regrouping and declared pair types."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kvbatch.operators.lookups import lookup_closest
from kvbatch.operators.sampling import sample_split_points
from kvbatch.operators.splits import exact_split_points
from kvbatch.plans.landing import regrouped


def test_every_file_is_sampled(spark):
    rows = [(f"file{f}", i, 100 * f + i % 100) for f in range(10) for i in range(200)]
    df = spark.createDataFrame(rows, "file string, seq_no long, key int")
    points = sample_split_points(df, "key", ["file", "seq_no"], seed=1)
    assert len(points) == 4
    for i, point in enumerate(points, 1):
        assert abs(point / 1000 - i / 5) <= 0.15


def test_closest_lookup_uses_running_frames(spark):
    table = spark.createDataFrame([("b", "1"), ("d", "2")], "key string, value string")
    probes = spark.createDataFrame([("a",), ("b",), ("c",), ("e",)], "probe string")
    found = lookup_closest(table, probes)
    assert "unboundedfollowing" not in found._jdf.queryExecution().toString().lower()
    assert {r.probe: r.matched_key for r in found.collect()} == {"a": "b", "b": "b", "c": "d", "e": None}


def test_exact_splits_list_one_candidate_each(spark):
    df = spark.createDataFrame([(i * i % 101,) for i in range(1000)], "key int")
    keys = sorted(r.key for r in df.collect())
    for parts in (2, 7, 999, 1500):
        got = [(r.idx, r.key) for r in exact_split_points(df, "key", parts, partitions=5).orderBy("idx").collect()]
        assert got == [(i, keys[-(-i * 1000 // parts) - 1]) for i in range(1, parts)]


def test_common_key_is_spread_in_order(spark):
    rows = [("a/%03d" % i, "[0]" if i % 3 == 0 else f"[{i}]", "v") for i in range(600)]
    df = spark.createDataFrame(rows, "path string, key string, value string")
    tasks = regrouped(df, partitions=8).select(F.spark_partition_id().alias("task"), "key").collect()
    assert [r.key for r in tasks] == sorted(r[1] for r in rows)
    assert len({r.task for r in tasks if r.key == "[0]"}) > 1
