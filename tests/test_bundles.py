"""Archives with an index, and merged day files."""

from __future__ import annotations

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from kvbatch.plans import day_files, dumps, landing
from kvbatch.sources import bundles
from kvbatch.sources.versions import current_parts
from kvbatch.sources.workspace import fresh_dir
from tests import brute as B
from tests.oracle import assert_same_rows


def files_under(folder):
    found = {}
    for at, _, names in os.walk(folder.replace("file:", "")):
        found |= {os.path.join(at, n): open(os.path.join(at, n), "rb").read() for n in names if n.startswith("part-")}
    return found


@pytest.mark.parametrize("part_bytes", [bundles.PART_BYTES, 3000])
@pytest.mark.parametrize("base", ["small", "odd"])
def test_archives_give_every_file_back(spark, request, monkeypatch, base, part_bytes):
    monkeypatch.setattr(bundles, "PART_BYTES", part_bytes)
    base = request.getfixturevalue(base)
    got = landing.archive_pack(spark, base).collect()
    wanted = {}
    for _, path, _, content, _ in B.latest(B.files(base, B.LOOSE)):
        cut = path.rfind("/") + 1
        wanted[path[:cut], path[cut:]] = (len(content), hashlib.sha256(content).hexdigest())
    assert {(r.folder, r.name): (r.length, r.sha256) for r in got} == wanted and len(got) == len(wanted)
    ends = {}
    for r in sorted(got, key=lambda r: (r.folder, r.start)):
        assert r.start >= ends.get(r.folder, 0)
        ends[r.folder] = r.start + r.length


@pytest.mark.parametrize("base", ["small", "odd"])
def test_merged_days(spark, request, base):
    base = request.getfixturevalue(base)
    assert_same_rows(day_files.dump_day_merge(spark, base), base, day_files.DAY_LINES_SQL)


def test_a_late_file_changes_only_its_day(spark, monkeypatch):
    root = fresh_dir(spark, "t-days")
    schema = "path string, offset long, line string"
    first = [("/d/dt=2026-10-01/b", 0, "b0"), ("/d/dt=2026-10-01/b", 3, ""), ("/d/dt=2026-10-02/a", 0, "é"), ("/d/x", 0, "none")]
    late = [("/d/dt=2026-10-01/a", 0, "late"), ("/d/dt=2026-10-01/b", 0, "b0")]
    day_files.merge_day_files(spark, spark.createDataFrame(first, schema), root)
    before = files_under(root)
    day_files.merge_day_files(spark, spark.createDataFrame(late, schema), root)
    assert before.items() <= files_under(root).items()
    assert sorted(days for days in current_parts(spark, root).values()) == [["", "2026-10-02"], ["2026-10-01"]]
    got = sorted((str(r.day), r.day_offset, r.path[-1], r.src_offset, r.line) for r in day_files.merged_days(spark, root).collect())
    assert got == [
        ("2026-10-01", 0, "a", 0, "late"),
        ("2026-10-01", 5, "b", 0, "b0"),
        ("2026-10-01", 8, "b", 3, ""),
        ("2026-10-02", 0, "a", 0, "é"),
        ("None", 0, "x", 0, "none"),
    ]
    texts = [text for name, text in files_under(root).items() if name.endswith(".txt")]
    assert b"late\nb0\n\n" in texts and "é\n".encode() in texts


def test_late_landings_without_a_day_folder(spark, tmp_path):
    rows = spark.range(2).select(
        F.concat(F.lit("/d/"), F.when(F.col("id") == 0, "dt=2026-10-01/").otherwise(""), F.lit("a")).alias("path"),
        F.lit("2026-10-03 05:00:00").cast("timestamp").alias("landed"),
    )
    rows.write.parquet(f"{tmp_path}/kv_lines.parquet")
    got = {(str(r.folder_day), r.days_late, r.lines) for r in dumps.late_landings(spark, str(tmp_path)).collect()}
    assert got == {("2026-10-01", 2, 1), ("None", None, 1)}
