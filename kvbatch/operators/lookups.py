"""Keyed lookups against a table of (key, value) records, for a table of
probes: all matches, one value per probe, or the closest key at or after the
probe (a forward as-of lookup).

Keys compare as Spark orders them; strings compare by their UTF-8 bytes,
unsigned, which is the byte order a sorted key file uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kvbatch.operators.positions import PID, ranged_sorted


def lookup_all(
    table: DataFrame, probes: DataFrame, key: str = "key", probe: str = "probe"
) -> DataFrame:
    """One row per (probe row, table row) with equal keys; null probes match
    nothing. An equi-join: adaptive execution broadcasts a small side at run
    time and splits skewed keys."""
    return probes.join(table, probes[probe] == table[key], "inner")


def smallest_values(table: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """One row per distinct key with the smallest value (byte order), combined
    per task before the shuffle."""
    return table.groupBy(key).agg(F.min(value).alias(value))


def lookup_one(
    table: DataFrame,
    probes: DataFrame,
    key: str = "key",
    value: str = "value",
    probe: str = "probe",
) -> DataFrame:
    """Every probe row with ``found`` and the smallest value of the equal key,
    or found = false and a null value on a miss."""
    best = smallest_values(table, key, value).withColumnRenamed(key, "_lk")
    joined = probes.join(best, probes[probe] == best["_lk"], "left")
    return joined.withColumn("found", F.col("_lk").isNotNull()).drop("_lk")


def lookup_closest(
    table: DataFrame,
    probes: DataFrame,
    key: str = "key",
    value: str = "value",
    probe: str = "probe",
    partitions: int | None = None,
) -> DataFrame:
    """Every probe row with ``matched_key``, the smallest table key >= probe,
    and the smallest value among that key's rows; nulls past the last key.

    Distinct table keys (with their smallest value) and distinct probe values
    are merged into one range-partitioned order in which, for equal strings, a
    probe comes just before the table key. Inside each task a reverse running
    minimum gives the next table key; a probe with none in its task takes the
    first table key of the nearest later task (a table of one row per task).
    Nothing is quadratic and no task receives more than its key range.
    """
    keys = smallest_values(table, key, value).select(
        F.col(key).alias("_k"),
        F.lit(1).alias("_side"),
        F.struct(F.col(key).alias("k"), F.col(value).alias("v")).alias("_hit"),
    )
    asks = probes.select(F.col(probe).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    asks = asks.select(
        "_k", F.lit(0).alias("_side"), F.lit(None).cast(keys.schema["_hit"].dataType).alias("_hit")
    )
    # One numbered copy of the merged order feeds both the in-task scan and the
    # per-task first keys, so both agree on which task holds each key.
    merged = ranged_sorted(keys.unionByName(asks), [], ["_k", "_side"], partitions)
    # Read backwards, the smallest key so far is a running value: one pass.
    after = (
        Window.partitionBy(PID)
        .orderBy(F.desc("_k"), F.desc("_side"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    merged = merged.withColumn("_next", F.min("_hit").over(after))
    firsts = merged.groupBy(PID).agg(F.min("_hit").alias("_first"))
    later = Window.orderBy(F.desc(PID)).rowsBetween(Window.unboundedPreceding, -1)
    carry = firsts.select(F.col(PID).alias("_cpid"), F.min("_first").over(later).alias("_carry"))
    answers = (
        merged.filter(F.col("_side") == 0)
        .join(F.broadcast(carry), F.col(PID) == F.col("_cpid"), "left")
        .select(F.col("_k").alias("_ak"), F.coalesce("_next", "_carry").alias("_ans"))
    )
    out = probes.join(answers, probes[probe] == answers["_ak"], "left")
    return out.select(
        *probes.columns,
        F.col("_ans.k").alias("matched_key"),
        F.col("_ans.v").alias(value),
    )
