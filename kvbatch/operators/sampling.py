"""Seeded key samples, as a total-order sort draws them before it shuffles,
and split points estimated from such a sample."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNIT = float(1 << 53)


def uniform(cols: Sequence[str], seed: int) -> Column:
    """A deterministic value in [0, 1) per row, drawn from a hash of the row's
    identity columns and the seed: the same row always draws the same value,
    whatever order or task it is read in."""
    h = F.xxhash64(*[F.col(c) for c in cols], F.lit(seed))
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(_UNIT)


def choose_files(df: DataFrame, file_col: str, max_files: int, seed: int) -> DataFrame:
    """At most ``max_files`` distinct file names, picked by seeded hash."""
    files = df.select(file_col).distinct()
    return files.orderBy(F.xxhash64(F.col(file_col), F.lit(seed))).limit(max_files)


def sample_records(
    df: DataFrame,
    id_cols: Sequence[str],
    probability: float = 0.1,
    max_rows: int = 50,
    seed: int = 42,
) -> DataFrame:
    """Sample records with ``probability`` each, keeping at most ``max_rows``.

    Rows equal in ``id_cols`` are copies of one record and are sampled at most
    once. When the records are numerous enough that the expected sample reaches
    the cap, exactly ``max_rows`` are kept: the ones with the smallest draws.
    The cap is applied by a distributed top-k, never by collecting records.
    """
    records = df.dropDuplicates(list(id_cols)).withColumn("_u", uniform(id_cols, seed))
    n = records.count()
    if n * probability < max_rows:
        records = records.filter(F.col("_u") < F.lit(probability))
    return records.orderBy("_u").limit(max_rows).drop("_u")


def sample_split_points(
    df: DataFrame,
    key: str,
    id_cols: Sequence[str],
    parts: int = 5,
    probability: float = 0.1,
    max_rows: int = 50,
    seed: int = 42,
) -> list:
    """Split points for a ``parts``-way total sort estimated from a key
    sample: every row of the table is drawn with ``probability``, copies
    included, and the keys of at most ``max_rows`` of the drawn rows, those
    with the smallest draws, come to the driver. Equal candidates are merged,
    so points strictly increase."""
    drawn = df.withColumn("_u", uniform(id_cols, seed)).filter(F.col("_u") < probability)
    sample = drawn.orderBy("_u").limit(max_rows).select(key)
    return sampled_split_points([r[0] for r in sample.collect()], parts)


def sampled_split_points(keys: Sequence, parts: int) -> list:
    """Split points from a sorted sample: the keys at positions
    round(i * len / parts) for i = 1..parts-1, with equal candidates merged so
    the points strictly increase."""
    ordered = sorted(keys)
    if not ordered:
        return []
    step = len(ordered) / parts
    picked = []
    for i in range(1, parts):
        k = min(len(ordered) - 1, int(math.floor(step * i + 0.5)))
        if not picked or ordered[k] > picked[-1]:
            picked.append(ordered[k])
    return picked
