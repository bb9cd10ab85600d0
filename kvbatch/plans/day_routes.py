"""Routed outputs kept apart by day, so that a file which arrives late lands in the
outputs of its own day and leaves those of other days alone.

Each run routes some input files. It writes the outputs of the days that these files
belong to into a folder of its own, together with what those days already held, and
then commits that folder for these days. Readers take the latest folder of each day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvbatch.functions.kv import folder_day
from kvbatch.plans.routes import ROUTED_RECORDS_SQL, with_output_keys
from kvbatch.sources.routed import KIND_LABELS, read_routes, write_routed
from kvbatch.sources.tables import read_table
from kvbatch.sources.versions import commit_version, current_parts, new_version_path
from kvbatch.sources.workspace import fresh_dir

#: The outputs of files whose folders name no day.
NO_DAY = "day-none"
RECORDS = "day date, src_path string, offset long, kind string, route string, out_key string, value string"

DAY_ROUTED_RECORDS_SQL = f"""
SELECT list_filter(
         list_transform(string_split(src_path, '/')[:-2],
                        lambda f: CASE WHEN regexp_full_match(f, 'dt=[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                                  THEN TRY_CAST(substr(f, 4) AS DATE) END),
         lambda d: d IS NOT NULL)[1] AS day,
       src_path, "offset", kind, route, out_key, value
FROM ({ROUTED_RECORDS_SQL}) r
"""


def day_name(day: dt.date | None) -> str:
    """The name under which a day's outputs are kept."""
    return f"day-{day}" if day else NO_DAY


def _named(day: str) -> Column:
    return F.coalesce(F.concat(F.lit("day-"), F.col(day).cast("string")), F.lit(NO_DAY))


def day_records(spark: SparkSession, root: str, days: list[str] | None = None) -> DataFrame:
    """The routed records in force, of all days or of those named ``days``."""
    found = spark.createDataFrame([], RECORDS)
    for folder, held in current_parts(spark, root).items():
        wanted = [d for d in held if days is None or d in days]
        if wanted:
            stored = spark.read.schema(f"{RECORDS}, of_day string").parquet(f"{folder}/records")
            found = found.unionByName(stored.filter(F.col("of_day").isin(wanted)).drop("of_day"))
    return found


def day_folder(spark: SparkSession, root: str, day: dt.date | None) -> str | None:
    """The routed output that holds a day's outputs now. In it, a route's output is
    named ``<day_name>/<route>``."""
    held = [folder for folder, days in current_parts(spark, root).items() if day_name(day) in days]
    return f"{held[0]}/routed" if held else None


def day_counters(spark: SparkSession, root: str) -> DataFrame:
    """Records per day and kind (of_day, kind, label, records), from the manifests."""
    found = spark.createDataFrame([], "of_day string, kind string, records long")
    for folder, held in current_parts(spark, root).items():
        routes = read_routes(spark, f"{folder}/routed").withColumn("of_day", F.substring_index("route", "/", 1))
        found = found.unionByName(routes.filter(F.col("of_day").isin(held)).select("of_day", "kind", "records"))
    labels = F.create_map(*[F.lit(x) for pair in KIND_LABELS.items() for x in pair])
    sums = found.groupBy("of_day", "kind").agg(F.sum("records").alias("records"))
    return sums.select("of_day", "kind", labels[F.col("kind")].alias("label"), "records")


def route_day_files(spark: SparkSession, records: DataFrame, root: str) -> None:
    """Route whole input files, given as (src_path, offset, key, value), to the outputs
    of their days under ``root``.

    A file that was routed before is replaced, so a run can be repeated. Map numbers
    count within a file and don't depend on the run. A run without records changes
    nothing, and one that stops early leaves all outputs as they were.
    """
    records = records.select("src_path", "offset", "key", "value")
    days = [day_name(r.day) for r in records.select(folder_day("src_path").alias("day")).distinct().collect()]
    if not days:
        return
    seq, folder = new_version_path(spark, root)
    routed = with_output_keys(records).withColumn("day", folder_day("src_path"))
    if seq:
        earlier = day_records(spark, root, days).join(records.select("src_path").distinct(), "src_path", "left_anti")
        routed = routed.unionByName(earlier.select(*routed.columns))
    (
        routed.withColumn("of_day", _named("day"))
        .repartitionByRange("of_day", "src_path", "offset")
        .write.partitionBy("of_day")
        .parquet(f"{folder}/records")
    )
    stored = spark.read.schema(f"{RECORDS}, of_day string").parquet(f"{folder}/records")
    output = F.concat_ws("/", "of_day", "route").alias("route")
    write_routed(stored.select("kind", output, "out_key", "value"), f"{folder}/routed")
    commit_version(spark, root, seq, folder, days)


def route_outputs_by_day(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Route all records to seq, text and map outputs of their files' days, and list
    where each went."""
    root = out_dir or fresh_dir(spark, "route_outputs_by_day")
    route_day_files(spark, read_table(spark, base_dir, "route_records"), root)
    return day_records(spark, root)
