"""Sorts of keyed records: partial (hash parts), total (range parts) and
secondary (groups ordered by further columns), each adding ``part`` and
``pos`` (1-based position inside the part)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kvbatch.functions.kv import hash_part
from kvbatch.operators.positions import default_partitions, with_positions
from kvbatch.operators.splits import exact_split_points, range_part, split_values


def partial_sort(
    df: DataFrame,
    key: str = "key",
    order_by: Sequence[str | Column] = ("value",),
    parts: int = 3,
    partitions: int | None = None,
) -> DataFrame:
    """Place rows in ``parts`` parts by (32-bit key AND 0x7fffffff) mod parts
    and number each part in (key, order_by) order; no order between parts."""
    placed = df.withColumn("part", hash_part(key, parts))
    return with_positions(placed, [key, *order_by], ["part"], partitions=partitions, few_parts=True)


def total_sort(
    df: DataFrame,
    key: str = "key",
    order_by: Sequence[str | Column] = ("value",),
    parts: int = 5,
    splits: Sequence | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Range parts whose concatenation is sorted by (key, order_by).

    ``part`` is the number of split points <= key, so equal keys share a part
    and a key equal to a split point goes to the higher part. Without
    ``splits``, exact split points cut the rows into near-equal parts.
    """
    if splits is None:
        splits = split_values(exact_split_points(df, key, parts, partitions), key)
    placed = df.withColumn("part", range_part(key, splits))
    return with_positions(placed, [key, *order_by], ["part"], partitions=partitions, few_parts=True)


def secondary_sort(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    rank: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Group rows by ``group_by`` and order each group by ``order_by``, with
    ``rank`` numbering rows 1, 2, 3 inside each group.

    Each group lies whole and contiguous in one task, in rank order (one hash
    shuffle; the rank window reuses its partitioning and sort).
    """
    n = partitions or default_partitions(df)
    grouped = df.repartition(n, *group_by).sortWithinPartitions(*group_by, *order_by)
    w = Window.partitionBy(*group_by).orderBy(*order_by)
    return grouped.withColumn(rank, F.row_number().over(w).cast("int"))
