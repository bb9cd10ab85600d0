"""Aggregations over key/value records: sums and counts per key, record
counters. All of them combine partial results per task before the shuffle,
so a hot key costs one row per task in the exchange."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sum_by_key(
    df: DataFrame, key: str = "key", value: str | Column = "value", total: str = "total"
) -> DataFrame:
    """One row per key: ``total`` = sum of ``value`` as a 64-bit integer, and
    ``records`` = the number of rows. Pass ``F.lit(1)`` to count, or
    ``F.lit(0)`` to reproduce a mapper that emits only zeros."""
    v = F.col(value) if isinstance(value, str) else value
    return df.groupBy(key).agg(
        F.sum(v.cast("long")).cast("long").alias(total), F.count(F.lit(1)).alias("records")
    )


def record_counters(df: DataFrame, key: str = "key", groups: bool = True) -> DataFrame:
    """Named counters as (counter, value): MAPPER = rows, REDUCE = distinct
    keys, TOTAL = their sum; with ``groups=False`` no REDUCE row and TOTAL =
    MAPPER."""
    if groups:
        agg = df.agg(
            F.count(F.lit(1)).alias("MAPPER"), F.count_distinct(F.col(key)).alias("REDUCE")
        ).withColumn("TOTAL", F.col("MAPPER") + F.col("REDUCE"))
        names = ["MAPPER", "REDUCE", "TOTAL"]
    else:
        agg = df.agg(F.count(F.lit(1)).alias("MAPPER")).withColumn("TOTAL", F.col("MAPPER"))
        names = ["MAPPER", "TOTAL"]
    return agg.unpivot([], names, "counter", "value")


def route_counters(df: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Rows per kind (route null) and per (kind, route), with the kind's
    display label, from rows carrying ``kind`` and ``route``."""
    counts = df.groupingSets([["kind"], ["kind", "route"]], "kind", "route").agg(
        F.count(F.lit(1)).alias("records")
    )
    label = F.create_map(*[F.lit(x) for kv in labels.items() for x in kv])
    return counts.select("kind", "route", label[F.col("kind")].alias("label"), "records")
