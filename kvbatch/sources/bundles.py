"""Bundles: many small pieces of text or bytes laid end to end in a few files.

Every group of rows becomes one bundle. Its pieces follow each other in a given
order, each ended by a line feed, and an index says where each one starts. A bundle
is one file up to PART_BYTES; a larger one goes on in further files, so that a group
of any size is written and read by many tasks. Positions count through all of them.

Layout: ``data/bundle=<id>/part-<number>...`` and ``index/`` (Parquet). Both are
written with Spark's own sinks, so bundles can lie in any store that Spark writes to.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvbatch.operators.positions import with_positions, with_running_total
from kvbatch.sources.files import read_files

PART_BYTES = 64 * 1024 * 1024
FILE_COLUMNS = ("bundle", "number", "first")


def write_bundles(df: DataFrame, path: str, group: str, order_by: Sequence[str], content: str) -> None:
    """Write one bundle for each value of ``group``, null included.

    ``order_by`` gives the order of a bundle's pieces; together with ``group`` it must
    tell all rows apart. The index holds the other columns of ``df``, ``start`` and
    ``length`` of each piece in bytes, and where its file is. Positions are worked out
    without the contents, which are moved once, to the file they belong to.
    """
    keys = [group, *order_by]
    rest = [c for c in df.columns if c != content]
    sized = df.select(*rest, F.octet_length(content).cast("long").alias("length"))
    placed = with_running_total(sized.withColumn("_taken", F.col("length") + 1), "_taken", order_by, [group], "start")
    placed = placed.drop("_taken").withColumn("_part", F.floor(F.col("start") / PART_BYTES)).withColumn(
        "bundle", F.substring(F.sha2(F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")), 256), 1, 32)
    )
    parts = placed.groupBy("bundle", "_part").agg(F.min("start").alias("first"))
    numbered = with_positions(parts, ["bundle", "_part"]).withColumn("number", (F.col("pos") - 1).cast("int")).drop("pos")
    placed.join(numbered, ["bundle", "_part"]).drop("_part").write.parquet(f"{path}/index")

    index = read_index(df.sparkSession, path)
    same = reduce(and_, [df[k].eqNullSafe(index[k]) for k in keys])
    pieces = df.join(index, same).select(F.col(content).cast("string").alias("value"), "start", "number", "bundle")
    files = (index.agg(F.max("number")).first()[0] or 0) + 1
    (
        pieces.repartitionById(files, "number")
        .sortWithinPartitions("bundle", "start")
        .select("value", "bundle")
        .write.partitionBy("bundle")
        .option("lineSep", "\n")
        .text(f"{path}/data")
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per piece: its own columns, start, length, and its file (``bundle``,
    ``number`` and ``first``, the position at which the file starts)."""
    return spark.read.parquet(f"{path}/index")


def read_pieces(spark: SparkSession, path: str, index: DataFrame | None = None) -> DataFrame:
    """The index with each piece's bytes (``content``), cut out of the bundles at the
    places it names. Pass a filtered index to read some pieces only."""
    index = read_index(spark, path) if index is None else index
    files = read_files(spark, f"{path}/data").select(
        F.regexp_extract("path", r"/part-(\d+)[^/]*$", 1).cast("int").alias("number"), F.col("content").alias("_bytes")
    )
    at = F.col("start") - F.col("first") + 1
    piece = F.substring(F.col("_bytes"), at.cast("int"), F.col("length").cast("int"))
    return index.join(files, "number").withColumn("content", piece).drop("_bytes", *FILE_COLUMNS)
