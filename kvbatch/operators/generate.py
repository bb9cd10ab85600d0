"""Generated keyed records: sequential keys, zero-padded keys with a gap, or
seeded uniform random keys, at any row count. Rows come from ``spark.range``,
so generation is spread over tasks like any other scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def random_key(i: str | Column, seed: int, buckets: int = 100) -> Column:
    """A pseudo-random integer in [0, buckets) drawn from (seed, i)."""
    c = F.col(i) if isinstance(i, str) else i
    return F.pmod(F.xxhash64(F.lit(seed), c), F.lit(buckets)).cast("int")


def generate_records(
    spark: SparkSession, n: int, mode: str = "sequential", seed: int = 42
) -> DataFrame:
    """Generated (i, key, value) rows.

    * ``sequential``: key = i, value = 'Line' + i.
    * ``padded``: every i but n // 2; key = 'key' + i zero-padded to 10 digits,
      value = 'value' + the same digits.
    * ``random``: key = a seeded integer in 0..99, value = 'Line' + i
      zero-padded to 4 digits.
    """
    ids = spark.range(n).withColumnRenamed("id", "i")
    if mode == "sequential":
        return ids.select(
            "i", F.col("i").cast("string").alias("key"), F.concat(F.lit("Line"), F.col("i")).alias("value")
        )
    if mode == "padded":
        digits = F.format_string("%010d", F.col("i"))
        return ids.filter(F.col("i") != F.lit(n // 2)).select(
            "i", F.concat(F.lit("key"), digits).alias("key"), F.concat(F.lit("value"), digits).alias("value")
        )
    if mode == "random":
        return ids.select(
            "i",
            random_key("i", seed).cast("string").alias("key"),
            F.format_string("Line%04d", F.col("i")).alias("value"),
        )
    raise ValueError("mode must be 'sequential', 'padded' or 'random'")
