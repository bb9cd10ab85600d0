"""Which value an integer key held from which day until which day, from the
daily dump files (table ``kv_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kvbatch.functions.kv import folder_day
from kvbatch.operators.records import parse_kv, to_int_key
from kvbatch.plans.dumps import INT_RECORDS_SQL
from kvbatch.sources.tables import read_table
from kvbatch.sources.versions import commit_output, output_folder

# Records with an integer key and the day that their file's folder names.
DATED_RECORDS_SQL = f"""
SELECT *, list_filter(
  list_transform(string_split(path, '/')[:-2],
                 lambda f: CASE WHEN regexp_full_match(f, 'dt=[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                           THEN TRY_CAST(substr(f, 4) AS DATE) END),
  lambda d: d IS NOT NULL)[1] AS day
FROM ({INT_RECORDS_SQL}) r
"""

KEY_HISTORY_SQL = f"""
WITH dated AS ({DATED_RECORDS_SQL}),
daily AS (
  SELECT DISTINCT ON (key, day) key, day, value FROM dated WHERE day IS NOT NULL
  ORDER BY key, day, landed DESC NULLS LAST, path DESC, "offset" DESC
),
compared AS (SELECT *, lag(value) OVER (PARTITION BY key ORDER BY day) AS before FROM daily)
SELECT key, value, day AS valid_from, lead(day) OVER (PARTITION BY key ORDER BY day) AS valid_to
FROM compared WHERE before IS DISTINCT FROM value
"""


def dated_records(lines: DataFrame) -> DataFrame:
    """Dump lines with an integer key and a day, as (day, landed, path, offset, key,
    value); the others are left out."""
    dated = lines.withColumn("day", folder_day("path")).filter(F.col("day").isNotNull())
    return to_int_key(parse_kv(dated), on_error="drop").select("day", "landed", "path", "offset", "key", "value")


def versions_of(daily: DataFrame) -> DataFrame:
    """Merge successive days with equal values: (key, day, value) rows, one per
    key and day, become (key, value, valid_from, valid_to)."""
    days = Window.partitionBy("key").orderBy("day")
    changed = daily.withColumn("_before", F.lag("value").over(days)).filter(
        ~F.col("value").eqNullSafe(F.col("_before"))
    )
    return changed.select(
        "key", "value", F.col("day").alias("valid_from"), F.lead("day").over(days).alias("valid_to")
    )


def key_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Versions of each integer key's value, written as a table sorted by key.

    A key's value on a day is that of the line that landed last. A day is the
    one that the file's folder names, so late files count for their own day.
    Lines are reduced to one per key and day before the shuffle, which leaves a
    frequent key with as many rows as there are days.
    """
    out = output_folder(spark, out_dir, "key_history")
    records = dated_records(read_table(spark, base_dir, "kv_lines"))
    newest = F.max(F.struct("landed", "path", "offset", "value"))
    daily = records.groupBy("key", "day").agg(newest["value"].alias("value"))
    history = versions_of(daily)
    history.repartitionByRange("key").sortWithinPartitions("key", "valid_from").write.parquet(out)
    commit_output(spark, out_dir, out)
    return spark.read.parquet(out)
