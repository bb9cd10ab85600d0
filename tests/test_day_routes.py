"""Routed outputs by day. The records of the small cases are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kvbatch.plans import day_routes
from kvbatch.sources.versions import current_parts
from kvbatch.sources.workspace import fresh_dir
from tests.oracle import assert_same_rows

SCHEMA = "src_path string, offset long, key string, value string"
FIRST, SECOND = "/in/dt=2026-11-01/a", "/in/dt=2026-11-02/b"
ROWS = [
    (FIRST, 0, "seq/x", "1"),
    (FIRST, 5, "map/x", "2"),
    (FIRST, 9, "map/y", "3"),
    (SECOND, 0, "seq/x", "4"),
    (SECOND, 4, "text", "5"),
    (SECOND, 7, "Seq/x", "rejected"),
    ("/in/dt=2026-02-30/c", 0, "seq/x", "6"),
]
LATE = [("/in/dt=2026-11-01/late", 0, "seq/x", "7"), ("/in/dt=2026-11-01/late", 3, "map/x", "8")]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_rows_match_the_statement(spark, folder, request):
    base = request.getfixturevalue(folder)
    assert_same_rows(day_routes.route_outputs_by_day(spark, base), base, day_routes.DAY_ROUTED_RECORDS_SQL)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_runs_without_records_change_nothing(spark):
    root = fresh_dir(spark, "t-no-records")
    day_routes.route_day_files(spark, spark.createDataFrame([], SCHEMA), root)
    assert current_parts(spark, root) == {}
    assert day_routes.day_records(spark, root).count() == 0


def test_tasks_share_no_folder_of_small_files(spark):
    """Tasks that add files to the same folder wait for each other."""
    root = fresh_dir(spark, "t-folders")
    rows = spark.range(400).selectExpr(f"'{FIRST}' AS src_path", "id AS offset", "concat('map/', id) AS key", "'v' AS value")
    day_routes.route_day_files(spark, rows, root)
    routed = day_routes.day_folder(spark, root, dt.date(2026, 11, 1))
    files = spark.read.option("recursiveFileLookup", True).text(f"{routed}/map").inputFiles()
    assert len(files) == 400 and len({f.rsplit("/", 1)[0] for f in files}) == 8
