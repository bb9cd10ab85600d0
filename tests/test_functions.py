"""Column expressions: key/value split, strict integer keys, parts, brackets."""

from __future__ import annotations

from pyspark.sql import functions as F

from kvbatch.functions.kv import (
    bracket,
    first_segment,
    hash_part,
    int_key_reason,
    split_key_value,
    strict_int,
)


def test_split_at_first_tab(spark):
    lines = ["INPUT\tVALUE", "a\tb\tc", "solo", "\tv", ""]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    k, v = split_key_value("line")
    got = [tuple(r) for r in df.select(k, v).collect()]
    assert got == [("INPUT", "VALUE"), ("a", "b\tc"), ("solo", ""), ("", "v"), ("", "")]


def test_split_with_regex_special_separator(spark):
    df = spark.createDataFrame([("a|b|c",), ("x",)], "line string")
    k, v = split_key_value("line", "|")
    assert [tuple(r) for r in df.select(k, v).collect()] == [("a", "b|c"), ("x", "")]


def test_strict_int_accepts_and_rejects(spark):
    good = {"+7": 7, "007": 7, "-3": -3, "-0": 0, "2147483647": 2147483647, "-2147483648": -2147483648}
    # Made-up keys for the test, including a non-ASCII digit and a newline.
    bad = [" 7", "7 ", "7.0", "abc", "2147483648", "", "0x1f", "1e3", "٧", "7\n", "+", "-"]
    rows = [(k,) for k in list(good) + bad]
    df = spark.createDataFrame(rows, "key string").select(
        "key", strict_int("key").alias("v"), int_key_reason("key").alias("why")
    )
    got = {r.key: (r.v, r.why) for r in df.collect()}
    for k, v in good.items():
        assert got[k] == (v, None)
    for k in bad:
        assert got[k][0] is None, k
    assert got[""][1] == "empty"
    assert got["2147483648"][1] == "out_of_range"
    assert got["7.0"][1] == "not_integer"


def test_hash_part_places_negative_keys_like_a_masked_modulo(spark):
    keys = list(range(-4, 8)) + [-2147483648, 2147483647]
    df = spark.createDataFrame([(k,) for k in keys], "key int")
    got = {r.key: r.p for r in df.select("key", hash_part("key", 3).alias("p")).collect()}
    for k in keys:
        assert got[k] == (k & 0x7FFFFFFF) % 3
    parts = {p: sorted(k for k in range(-4, 8) if got[k] == p) for p in range(3)}
    assert parts == {0: [-2, 0, 3, 6], 1: [-4, -1, 1, 4, 7], 2: [-3, 2, 5]}


def test_bracket_and_first_segment(spark):
    df = spark.createDataFrame(
        [(42, "seq/a"), (-2147483648, "text"), (0, "/seq"), (7, "")], "n int, key string"
    )
    got = df.select(bracket("n").alias("b"), first_segment("key").alias("k")).collect()
    assert [tuple(r) for r in got] == [("[42]", "seq"), ("[-2147483648]", "text"), ("[0]", ""), ("[7]", "")]
    assert df.select(bracket(F.lit("INPUT")).alias("b")).first().b == "[INPUT]"
