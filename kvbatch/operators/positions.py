"""Positions of rows in a sort order, computed without gathering a part in one task.

A window ``row_number() OVER (PARTITION BY part ORDER BY ...)`` sends every
row of a part to one task: with five parts over a large table that is a fifth
of the data per task, and a hot key makes it worse. Instead the rows are
range-partitioned on (part, order...) into many tasks, sorted within each
task, and numbered locally; a small table of per-task counts (at most
``partitions + distinct parts`` rows) supplies each task's starting offset.

The numbered rows are read twice (for the counts and for the positions). The
range bounds come from a sample whose rows depend on the order rows arrive in
after an earlier shuffle, so two separate evaluations could disagree about
which task holds a row. The numbered rows are therefore checkpointed once to
the shared checkpoint folder, and both readers use that copy; the copy also
survives the loss of any executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kvbatch.sources.workspace import ensure_checkpoint_dir

PID = "_kv_pid"
IDX = "_kv_idx"


def default_partitions(df: DataFrame) -> int:
    """The session's shuffle partition count, used when a caller gives none."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _order(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def ranged_sorted(
    df: DataFrame,
    part_by: Sequence[str],
    order_by: Sequence[str | Column],
    partitions: int | None = None,
) -> DataFrame:
    """Range-partition on (part_by, order_by), sort each task, tag each row
    with its task id and its 0-based index inside the task, and checkpoint the
    result so every later reader sees the same numbering.

    The partition count is explicit, so adaptive execution never coalesces this
    exchange.
    """
    n = partitions or default_partitions(df)
    keys = _order(part_by) + _order(order_by)
    ensure_checkpoint_dir(df.sparkSession)
    numbered = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(PID, F.spark_partition_id())
        .withColumn(
            IDX,
            F.monotonically_increasing_id() - F.shiftleft(F.col(PID).cast("long"), 33),
        )
    )
    return numbered.checkpoint(eager=True)


def with_positions(
    df: DataFrame,
    order_by: Sequence[str | Column],
    part_by: Sequence[str] = (),
    pos_col: str = "pos",
    partitions: int | None = None,
    few_parts: bool = False,
) -> DataFrame:
    """Add ``pos_col``: the 1-based position of each row inside its part
    (``part_by``; the whole table when empty) in ``order_by`` order.

    Rows tied on every order column get consecutive positions in an
    unspecified order. ``few_parts`` says the part count is small and known
    (for example 3 or 5), which bounds the offset table by ``partitions +
    parts`` rows and lets it be broadcast; otherwise adaptive execution picks
    the join at run time from its measured size.

    With ``partitions=1``, one task sorts and numbers the rows and no copy is stored.
    A caller that reads them more than once, and whose rows tie, stores them first.
    """
    part_by = list(part_by)
    if partitions == 1:
        inside = Window.partitionBy(*part_by).orderBy(*_order(order_by))
        return df.coalesce(1).withColumn(pos_col, F.row_number().over(inside).cast("long"))
    ranged = ranged_sorted(df, part_by, order_by, partitions)
    stats = ranged.groupBy(PID, *part_by).agg(
        F.min(IDX).alias("_kv_first"), F.count(F.lit(1)).alias("_kv_n")
    )
    before = Window.partitionBy(*part_by).orderBy(PID).rowsBetween(
        Window.unboundedPreceding, -1
    )
    stats = stats.select(
        F.col(PID).alias("_s_pid"),
        *[F.col(c).alias(f"_s_{i}") for i, c in enumerate(part_by)],
        (F.coalesce(F.sum("_kv_n").over(before), F.lit(0)) - F.col("_kv_first") + 1).alias(
            "_kv_shift"
        ),
    )
    if few_parts or not part_by:
        stats = F.broadcast(stats)
    cond = ranged[PID] == stats["_s_pid"]
    for i, c in enumerate(part_by):
        cond = cond & ranged[c].eqNullSafe(stats[f"_s_{i}"])
    out = ranged.join(stats, cond, "inner")
    return out.withColumn(pos_col, F.col(IDX) + F.col("_kv_shift")).drop(
        PID, IDX, "_kv_shift", "_s_pid", *[f"_s_{i}" for i in range(len(part_by))]
    )


def with_running_total(
    df: DataFrame,
    amount: str,
    order_by: Sequence[str | Column],
    part_by: Sequence[str],
    total_col: str = "total",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``total_col``: the sum of ``amount`` over the rows before each row in its
    part (``part_by``), in ``order_by`` order. As with positions, a part is spread
    over many tasks, which add up their own rows and then what comes before them.
    With ``partitions=1``, one task does it all and no copy is stored."""
    if partitions == 1:
        before = Window.partitionBy(*part_by).orderBy(*_order(order_by)).rowsBetween(Window.unboundedPreceding, -1)
        return df.coalesce(1).withColumn(total_col, F.coalesce(F.sum(amount).over(before), F.lit(0)))
    ranged = ranged_sorted(df, part_by, order_by, partitions)
    sums = ranged.groupBy(PID, *part_by).agg(F.sum(amount).alias("_kv_sum"))
    earlier = Window.partitionBy(*part_by).orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(
        F.col(PID).alias("_s_pid"),
        *[F.col(c).alias(f"_s_{i}") for i, c in enumerate(part_by)],
        F.coalesce(F.sum("_kv_sum").over(earlier), F.lit(0)).alias("_kv_before"),
    )
    inside = Window.partitionBy(PID, *part_by).orderBy(IDX).rowsBetween(Window.unboundedPreceding, -1)
    summed = ranged.withColumn("_kv_inside", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
    cond = F.col(PID) == F.col("_s_pid")
    for i, c in enumerate(part_by):
        cond = cond & F.col(c).eqNullSafe(F.col(f"_s_{i}"))
    out = summed.join(sums, cond).withColumn(total_col, F.col("_kv_before") + F.col("_kv_inside"))
    return out.select(*df.columns, total_col)


def range_parts(
    df: DataFrame,
    key_by: Sequence[str | Column],
    order_by: Sequence[str | Column] = (),
    partitions: int | None = None,
    part_col: str = "part",
    pos_col: str = "pos",
) -> DataFrame:
    """Range-partition on the key alone, so all rows of a key share one part,
    sort each part by (key, order_by), and number the rows inside each part.

    ``part_col`` is the task id, so parts are ordered: every key of part i
    sorts before every key of part i+1. Empty parts have no rows.
    """
    n = partitions or default_partitions(df)
    keys = _order(key_by)
    return (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys, *_order(order_by))
        .withColumn(part_col, F.spark_partition_id())
        .withColumn(
            pos_col,
            F.monotonically_increasing_id()
            - F.shiftleft(F.col(part_col).cast("long"), 33)
            + 1,
        )
    )
