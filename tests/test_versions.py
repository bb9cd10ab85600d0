"""Versioned keyed tables: merges are idempotent and a stop mid-merge leaves
the previous version in force. Records below are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kvbatch.operators.records import to_int_key
from kvbatch.plans.dumps import merge_keyed_batch, merged_table
from kvbatch.sources.versions import current_parts, current_version, new_version_path
from kvbatch.sources.workspace import fresh_dir

SCHEMA = "key int, value string, path string, offset long"


def _rows(table):
    return sorted(tuple(r) for r in table.select("part", "pos", "key", "value", "path", "offset").collect())


def test_merge_is_idempotent_and_survives_a_stop(spark):
    root = fresh_dir(spark, "t-versions")
    old = spark.createDataFrame([(1, "a", "/p", 0), (4, "b", "/p", 2), (4, "b", "/p", 2)], SCHEMA)
    new = spark.createDataFrame([(4, "b", "/p", 2), (-1, "c", "/q", 0)], SCHEMA)
    merge_keyed_batch(spark, root, old)
    first = _rows(merged_table(spark, root))
    assert [r[2] for r in first] == [1, 4]
    merge_keyed_batch(spark, root, new)
    merged = _rows(merged_table(spark, root))
    # A stop mid-merge: a new version folder is written but never committed.
    _, orphan = new_version_path(spark, root)
    spark.createDataFrame([(9, "z", "/x", 0)], SCHEMA).write.parquet(orphan)
    assert _rows(merged_table(spark, root)) == merged
    merge_keyed_batch(spark, root, new)
    assert _rows(merged_table(spark, root)) == merged
    assert merged == [(1, 1, -1, "c", "/q", 0), (1, 2, 1, "a", "/p", 0), (1, 3, 4, "b", "/p", 2)]


def test_merge_writes_only_parts_that_gain_records(spark):
    root = fresh_dir(spark, "t-parts")
    assert merge_keyed_batch(spark, root, spark.createDataFrame([], SCHEMA)) == []
    assert _rows(merged_table(spark, root)) == []
    first = [(0, "a", "/p", 0), (1, "b", "/p", 2), (3, "c", "/p", 4)]
    assert merge_keyed_batch(spark, root, spark.createDataFrame(first, SCHEMA)) == [0, 1]
    before = {part: folder for folder, parts in current_parts(spark, root).items() for part in parts}
    late = spark.createDataFrame([(1, "b", "/p", 2), (0, "b", "/q", 0), (2, "d", "/q", 2)], SCHEMA)
    assert merge_keyed_batch(spark, root, late) == [0, 2]
    after = {part: folder for folder, parts in current_parts(spark, root).items() for part in parts}
    assert after["1"] == before["1"] and after["0"] != before["0"]
    expected = [
        (0, 1, 0, "a", "/p", 0),
        (0, 2, 0, "b", "/q", 0),
        (0, 3, 3, "c", "/p", 4),
        (1, 1, 1, "b", "/p", 2),
        (2, 1, 2, "d", "/q", 2),
    ]
    assert _rows(merged_table(spark, root)) == expected
    # The same batch again writes nothing, not even a commit record.
    commits = spark.read.json(f"{root}/_commits").count()
    assert merge_keyed_batch(spark, root, late) == []
    assert spark.read.json(f"{root}/_commits").count() == commits
    with pytest.raises(ValueError, match="3 parts"):
        merge_keyed_batch(spark, root, late, parts=5)


def test_failing_rekey_stops_the_job(spark):
    df = spark.createDataFrame([("7",), ("x",)], "key string")
    with pytest.raises(Exception, match="invalid integer key"):
        to_int_key(df, on_error="fail").collect()
    assert to_int_key(df.filter(F.col("key") == "7"), on_error="fail").first().key == 7


def test_rerun_with_an_output_folder_replaces_without_deleting(spark, small):
    from kvbatch.plans import tallies

    out = fresh_dir(spark, "t-rerun")
    tallies.sum_by_key(spark, small, out_dir=out)
    first = current_version(spark, out)
    tallies.sum_by_key(spark, small, out_dir=out)
    second = current_version(spark, out)
    assert first != second
    assert spark.read.text(first).count() == spark.read.text(second).count() > 0
