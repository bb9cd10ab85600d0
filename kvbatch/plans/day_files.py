"""One merged text file per day from the many dump files of that day (table
``kv_lines``), kept up to date as late files arrive.

A day's file is only written anew when lines of that day arrive. Every run commits,
for each day it wrote, the folder that now holds it; readers take the latest commit of
each day, so the files of other days stay as they are and where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvbatch.functions.kv import folder_day
from kvbatch.sources.bundles import read_index, write_bundles
from kvbatch.sources.tables import read_table
from kvbatch.sources.versions import commit_version, current_parts, new_version_path
from kvbatch.sources.workspace import fresh_dir

DAY_LINES_SQL = """
WITH lines AS (
  SELECT DISTINCT path, "offset", line, list_filter(
    list_transform(string_split(path, '/')[:-2],
                   lambda f: CASE WHEN regexp_full_match(f, 'dt=[0-9]{4}-[0-9]{2}-[0-9]{2}')
                             THEN TRY_CAST(substr(f, 4) AS DATE) END),
    lambda d: d IS NOT NULL)[1] AS day
  FROM kv_lines
)
SELECT day, (coalesce(sum(strlen(line) + 1) OVER (
         PARTITION BY day ORDER BY path, "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))::BIGINT AS day_offset,
       path, "offset" AS src_offset, line
FROM lines
"""


def merged_days(spark: SparkSession, root: str) -> DataFrame:
    """Every merged line: day, day_offset (where it starts in the day's file), path and
    src_offset (where it came from) and line."""
    parts = current_parts(spark, root)
    lines = None
    for folder, days in parts.items():
        day = F.coalesce(F.col("day").cast("string"), F.lit(""))
        own = read_index(spark, folder).filter(day.isin(days))
        lines = own if lines is None else lines.unionByName(own)
    if lines is None:
        raise FileNotFoundError(f"no merged days under {root}")
    return lines.select("day", F.col("start").alias("day_offset"), "path", "src_offset", "line")


def merge_day_files(spark: SparkSession, lines: DataFrame, root: str) -> None:
    """Merge dump lines (path, offset, line) into the day files under ``root``.

    A day is the one that a file's folder names; lines without one share a file. Lines
    that are already there, known by path and offset, are not repeated. In a day's file
    lines follow their path, then their offset, each ended by one line feed.
    """
    new = lines.select(folder_day("path").alias("day"), "path", F.col("offset").alias("src_offset"), "line")
    seq, folder = new_version_path(spark, root)
    touched = [r.day for r in new.select("day").distinct().collect()]
    if current_parts(spark, root):
        same_day = F.coalesce(F.col("day").cast("string"), F.lit("")).isin([str(d or "") for d in touched])
        new = merged_days(spark, root).filter(same_day).drop("day_offset").unionByName(new)
    new = new.dropDuplicates(["path", "src_offset"]).withColumn("text", F.col("line"))
    write_bundles(new, folder, "day", ["path", "src_offset"], "text")
    commit_version(spark, root, seq, folder, [str(d or "") for d in touched])


def dump_day_merge(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge all dump lines into one text file per day, and list where each line is now
    and where it came from."""
    root = out_dir or fresh_dir(spark, "dump_day_merge")
    merge_day_files(spark, read_table(spark, base_dir, "kv_lines"), root)
    return merged_days(spark, root)
