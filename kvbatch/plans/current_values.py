"""The current value of every integer key, and what each new batch of dumps changes,
so that copies of the table can follow without a full reload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvbatch.plans.dumps import REFRESH_CUTOFF
from kvbatch.plans.history import DATED_RECORDS_SQL, dated_records
from kvbatch.sources.tables import read_table
from kvbatch.sources.versions import commit_version, current_version, new_version_path
from kvbatch.sources.workspace import fresh_dir

#: What decides between two lines of a key: the larger wins, column by column.
RECENCY = ["day", "landed", "path", "offset"]
VALUES = "key int, day date, landed timestamp, path string, offset long, value string"

VALUE_CHANGES_SQL = f"""
WITH dated AS (SELECT * FROM ({DATED_RECORDS_SQL}) d WHERE day IS NOT NULL),
before AS (
  SELECT DISTINCT ON (key) key, value FROM dated WHERE landed < TIMESTAMPTZ '2026-12-01 00:00:00+00'
  ORDER BY key, day DESC, landed DESC, path DESC, "offset" DESC
),
after AS (
  SELECT DISTINCT ON (key) key, value FROM dated
  ORDER BY key, day DESC, landed DESC, path DESC, "offset" DESC
)
SELECT after.key, before.value AS old_value, after.value AS new_value
FROM after LEFT JOIN before USING (key)
WHERE before.value IS DISTINCT FROM after.value
"""


def current_values(spark: SparkSession, root: str) -> DataFrame:
    """The table at ``root``: each key's value and the line that it comes from."""
    version = current_version(spark, root)
    if version is None:
        return spark.createDataFrame([], VALUES)
    return spark.read.schema(VALUES).parquet(f"{version}/values")


def update_values(spark: SparkSession, root: str, lines: DataFrame) -> DataFrame:
    """Bring the table at ``root`` up to date with new dump lines (path, offset, line,
    landed), and return what changed: key, old_value (null for a new key), new_value.

    A key's value is that of its line for the latest day, whenever that landed, so late
    lines for earlier days change nothing. Lines without an integer key or a day are
    left out. The changes are stored beside the table (``changes/``); applying them
    twice does no harm. Lines are reduced to one per key before the shuffle.
    """
    newest = F.max(F.struct(*RECENCY, "value"))
    old = current_values(spark, root)
    both = dated_records(lines).withColumn("old_value", F.lit(None).cast("string"))
    both = both.unionByName(old.withColumn("old_value", F.col("value")))
    merged = both.groupBy("key").agg(newest.alias("now"), F.max("old_value").alias("old_value"))
    seq, folder = new_version_path(spark, root)
    merged = merged.select("key", "now.*", "old_value")
    merged.repartitionByRange("key").sortWithinPartitions("key").write.parquet(f"{folder}/values")
    merged = spark.read.schema(f"{VALUES}, old_value string").parquet(f"{folder}/values")
    changed = merged.filter(~F.col("value").eqNullSafe(F.col("old_value")))
    changed.select("key", "old_value", F.col("value").alias("new_value")).write.parquet(f"{folder}/changes")
    commit_version(spark, root, seq, folder)
    return spark.read.schema("key int, old_value string, new_value string").parquet(f"{folder}/changes")


def value_changes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the lines that landed before the cutoff, then the newer ones, and list what
    the newer ones changed."""
    root = out_dir or fresh_dir(spark, "value_changes")
    lines = read_table(spark, base_dir, "kv_lines")
    cutoff = F.lit(REFRESH_CUTOFF).cast("timestamp")
    update_values(spark, root, lines.filter(F.col("landed") < cutoff))
    return update_values(spark, root, lines.filter(F.col("landed") >= cutoff))
