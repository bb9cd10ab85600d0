"""Row-level operators on key/value records: parsing, re-keying, wrapping,
tagging and quarantining. None of them shuffles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvbatch.functions.kv import bracket, int_key_reason, split_key_value, strict_int


def parse_kv(
    df: DataFrame, line: str = "line", sep: str = "\t", key: str = "key", value: str = "value"
) -> DataFrame:
    """Add ``key`` and ``value`` by splitting ``line`` at its first separator."""
    k, v = split_key_value(line, sep)
    return df.withColumn(key, k).withColumn(value, v)


def wrap_key(df: DataFrame, key: str = "key", left: str = "[", right: str = "]") -> DataFrame:
    """Replace ``key`` by left + key + right; numbers print in plain decimal."""
    return df.withColumn(key, bracket(key, left, right))


def to_int_key(df: DataFrame, key: str = "key", on_error: str = "drop") -> DataFrame:
    """Turn a text key into a 32-bit integer under the strict decimal rule.

    ``on_error='drop'`` leaves out rows whose key fails (list them with
    :func:`int_key_rejects`); ``'fail'`` stops the job at the first one.
    """
    ik = strict_int(key)
    if on_error == "drop":
        return df.filter(ik.isNotNull()).withColumn(key, ik)
    if on_error == "fail":
        return df.withColumn(
            key,
            F.when(
                ik.isNull(),
                F.raise_error(F.concat(F.lit("invalid integer key: "), F.col(key))),
            ).otherwise(ik),
        )
    raise ValueError("on_error must be 'drop' or 'fail'")


def int_key_rejects(
    df: DataFrame, key: str = "key", raw: str = "raw_key", reason: str = "reason"
) -> DataFrame:
    """Rows whose key is not a strict 32-bit integer, with the reason:
    'empty', 'out_of_range' or 'not_integer'."""
    why = int_key_reason(key)
    return df.filter(why.isNotNull()).withColumn(reason, why).withColumnRenamed(key, raw)


def tag_values(df: DataFrame, value: str = "value", suffix: str = "!") -> DataFrame:
    """Append a constant marker to every value."""
    return df.withColumn(value, F.concat(F.col(value), F.lit(suffix)))


def line_counts(df: DataFrame, line: str | Column = "value", name: str = "line") -> DataFrame:
    """One row per distinct line with ``n``, its number of occurrences."""
    c = F.col(line) if isinstance(line, str) else line
    return df.groupBy(c.alias(name)).agg(F.count(F.lit(1)).alias("n"))


ROUTE_KINDS = ("seq", "text", "map")


def drop_long_records(df: DataFrame, max_bytes: int, length: str = "length") -> DataFrame:
    """Keep records whose byte length (terminator included) is below
    ``max_bytes``; offsets of the kept records are unchanged."""
    return df.filter(F.col(length) < F.lit(max_bytes))


def classify_routes(
    df: DataFrame, key: str = "key", kinds: tuple[str, ...] = ROUTE_KINDS
) -> DataFrame:
    """Add ``kind`` (key up to its first '/') and ``route`` (the whole key),
    keeping only rows whose kind is exactly one of ``kinds``."""
    from kvbatch.functions.kv import first_segment

    tagged = df.withColumn("kind", first_segment(key)).withColumn("route", F.col(key))
    return tagged.filter(F.col("kind").isin(*kinds))


def number_records(
    df: DataFrame, scope: list[str], order_by: list[str], name: str = "n"
) -> DataFrame:
    """Number rows 1, 2, 3 within each ``scope`` in ``order_by`` order, spread
    over many tasks however large one scope is."""
    from kvbatch.operators.positions import with_positions

    return with_positions(df, order_by, scope, pos_col=name)
