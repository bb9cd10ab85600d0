"""Sinks and readers: text, SequenceFiles, MapFiles, keyed tables, routed
outputs and archives, each through real files."""

from __future__ import annotations

import os
import tempfile
import urllib.parse

import pytest
from pyspark.errors import AnalysisException
from kvbatch.sources.text import read_kv_text, read_lines, write_kv_text, write_values
from kvbatch.sources.workspace import fresh_dir


def test_kv_text_round_trip_and_save_modes(spark):
    out = fresh_dir(spark, "t-kv")
    df = spark.createDataFrame([("a", "b\tc"), ("", ""), ("k", None)], "key string, value string")
    write_kv_text(df, out)
    assert sorted(r.value for r in read_lines(spark, out).collect()) == ["\t", "a\tb\tc", "k\t"]
    assert sorted(tuple(r) for r in read_kv_text(spark, out).collect()) == [("", ""), ("a", "b\tc"), ("k", "")]
    with pytest.raises(AnalysisException):
        write_kv_text(df, out)
    write_kv_text(df.limit(1), out, mode="overwrite")
    assert read_lines(spark, out).count() == 1


def test_value_only_text(spark):
    out = fresh_dir(spark, "t-values")
    write_values(spark.createDataFrame([("x", "v1"), ("y", "")], "key string, value string"), out)
    assert sorted(r.value for r in read_lines(spark, out).collect()) == ["", "v1"]


# Routed fixture: the keys below are made up for the test.
ROUTED = [
    ("f", 0, "seq/a", "v1"),
    ("f", 10, "map/x", "v2"),
    ("f", 20, "text/a/b", "v3"),
    ("f", 30, "map/y", "v4"),
    ("f", 40, "csv/a", "v5"),
    ("f", 50, "map/x", "v6"),
    ("f", 60, "SEQ/a", "v7"),
    ("f", 70, "/seq", "v8"),
    ("f", 80, "text", "v9"),
    ("f", 90, "text/../../x", "v10"),
    ("f", 100, "/", "v11"),
]


def _make_archive(folder: str, members: dict[str, bytes]) -> str:
    """Pack members into a Hadoop archive folder (test fixture)."""
    har = os.path.join(folder, "x.har")
    os.makedirs(har)
    index, pos, dirs = [], 0, {}
    with open(os.path.join(har, "part-0"), "wb") as part:
        for name, data in members.items():
            part.write(data)
            index.append(f"{urllib.parse.quote_plus(name)} file part-0 {pos} {len(data)} 0+420+u+g \n")
            pos += len(data)
            segs = name.split("/")
            for d in range(1, len(segs)):
                dirs.setdefault("/".join(segs[:d]) or "/", []).append(segs[d])
    lines = [f"{urllib.parse.quote_plus(d)} dir 0+493+u+g 0 0 {' '.join(sorted(set(k)))} \n" for d, k in dirs.items()]
    body = "".join(lines + index).encode()
    with open(os.path.join(har, "_index"), "wb") as fh:
        fh.write(body)
    with open(os.path.join(har, "_masterindex"), "wb") as fh:
        fh.write(f"3 \n0 2147483647 0 {len(body)} \n".encode())
    return har


def test_recompress_keeps_every_line(spark):
    from kvbatch.sources.text import recompress, write_lines

    src = fresh_dir(spark, "t-plain")
    rows = [("a",), ("",), ("b\tc",), ("a",)]
    write_lines(spark.createDataFrame(rows, "value string"), src, "value")
    packed, plain = fresh_dir(spark, "t-gz"), fresh_dir(spark, "t-none")
    recompress(spark, src, packed, "gzip")
    recompress(spark, packed, plain, "none")
    assert any(name.endswith(".gz") for name in os.listdir(packed.replace("file:", "")))
    assert sorted(r.value for r in read_lines(spark, plain).collect()) == ["", "a", "a", "b\tc"]
