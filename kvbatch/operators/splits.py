"""Split points that cut a table into near-equal key ranges, and the range
part of each row given those points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kvbatch.operators.positions import IDX, PID, ranged_sorted


def exact_split_points(
    df: DataFrame, key: str, parts: int = 5, partitions: int | None = None
) -> DataFrame:
    """Exact split points as (idx int, key): split i (1..parts-1) is the smallest
    key k such that at least i/parts of all rows have key <= k.

    That key sits at sorted position ceil(i * n / parts). Only the key column is
    range-partitioned; per-task counts (one row per task) locate each target
    position, and the matching rows are picked by task id and index. A task
    lists only the splits that fall inside it, so there are ``parts - 1``
    candidates in all. Equal split points are kept.
    """
    keys = df.select(F.col(key).alias("_k"))
    ranged = ranged_sorted(keys, [], ["_k"], partitions)
    counts = ranged.groupBy(PID).agg(F.count(F.lit(1)).alias("_c"))
    w_before = Window.orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_start", F.coalesce(F.sum("_c").over(w_before), F.lit(0)))
    counts = counts.withColumn("_total", F.sum("_c").over(Window.partitionBy()))
    targets = (
        counts.withColumn("_from", F.expr(f"_start * {parts} div _total + 1"))
        .withColumn("_to", F.expr(f"least((_start + _c) * {parts} div _total, {parts - 1})"))
        .filter("_from <= _to")
        .withColumn("_i", F.explode(F.sequence("_from", "_to")))
        .withColumn("_r", F.expr(f"(_i * _total + {parts} - 1) div {parts}"))
        .select(
            F.col(PID).alias("_t_pid"),
            (F.col("_r") - F.col("_start") - 1).alias("_t_idx"),
            F.col("_i").cast("int").alias("idx"),
        )
    )
    picked = ranged.join(
        F.broadcast(targets),
        (ranged[PID] == targets["_t_pid"]) & (ranged[IDX] == targets["_t_idx"]),
    )
    return picked.select("idx", F.col("_k").alias(key))


def split_values(split_df: DataFrame, key: str) -> list:
    """Collect split points (at most parts - 1 rows) in idx order."""
    return [r[key] for r in split_df.orderBy("idx").collect()]


def range_part(key: str | Column, splits: Sequence) -> Column:
    """Number of split points <= key: a key equal to a split point goes to the
    higher part, and equal keys share a part.

    Built as a balanced binary search over the sorted split points, so a row
    makes log2(len(splits)) comparisons.
    """
    k = F.col(key) if isinstance(key, str) else key
    points = list(splits)

    def search(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(k >= F.lit(points[mid]), search(mid + 1, hi)).otherwise(search(lo, mid))

    return search(0, len(points)).cast("int")
