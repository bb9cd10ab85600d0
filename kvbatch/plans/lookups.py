"""Lookup jobs against the sorted keyed table ``map_entries`` (key, value)
for the requests in ``key_probes`` (probe_id, probe)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvbatch.operators import lookups
from kvbatch.operators.positions import default_partitions, with_positions
from kvbatch.operators.splits import exact_split_points, range_part, split_values
from kvbatch.sources.keyed import read_keyed_table, write_keyed_table
from kvbatch.sources.sequence import read_sequence_files, write_map_file
from kvbatch.sources.tables import read_table
from kvbatch.sources.versions import commit_output, output_folder

LOOKUP_ALL_SQL = """
SELECT p.probe_id, m.key, m.value FROM key_probes p JOIN map_entries m ON p.probe = m.key
"""

LOOKUP_ONE_SQL = """
SELECT p.probe_id, p.probe, b.key IS NOT NULL AS found, b.value
FROM key_probes p
LEFT JOIN (SELECT key, min(value) AS value FROM map_entries GROUP BY key) b ON p.probe = b.key
"""

LOOKUP_CLOSEST_SQL = """
WITH best AS (SELECT key, min(value) AS value FROM map_entries GROUP BY key)
SELECT p.probe_id, p.probe,
       (SELECT min(key) FROM best WHERE best.key >= p.probe) AS matched_key,
       (SELECT value FROM best WHERE best.key = (SELECT min(key) FROM best WHERE best.key >= p.probe)) AS value
FROM key_probes p
"""

KEYED_TABLE_PROBE_SQL = """
WITH best AS (SELECT key, min(value) AS value FROM map_entries GROUP BY key),
closest AS (
  SELECT p.probe_id, (SELECT min(key) FROM best WHERE best.key >= p.probe) AS ck FROM key_probes p
)
SELECT p.probe_id, p.probe, e.key IS NOT NULL AS found, e.value,
       c.ck AS closest_key, cb.value AS closest_value
FROM key_probes p
LEFT JOIN best e ON p.probe = e.key
JOIN closest c ON c.probe_id = p.probe_id
LEFT JOIN best cb ON cb.key = c.ck
"""


# Range parts cut at exact split points (positions ceil(n/3) and ceil(2n/3)
# of the sorted keys), numbered inside each part.
MAPFILE_PARTS_SQL = """
WITH ranked AS (
  SELECT key, row_number() OVER (ORDER BY key) AS r, count(*) OVER () AS n FROM map_entries
),
splits AS (SELECT key AS s FROM ranked WHERE r IN ((n + 2) // 3, (2 * n + 2) // 3)),
parted AS (
  SELECT m.*, (SELECT count(*) FROM splits WHERE s <= m.key)::INTEGER AS part FROM map_entries m
)
SELECT part, row_number() OVER (PARTITION BY part ORDER BY key, value) AS pos, key, value FROM parted
"""


def entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "map_entries").select("key", "value")


def probes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "key_probes").select("probe_id", "probe")


def lookup_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every table record whose key equals a probe, per probe row."""
    hits = lookups.lookup_all(entries(spark, base_dir), probes(spark, base_dir))
    return hits.select("probe_id", "key", "value")


def lookup_one(spark: SparkSession, base_dir: str) -> DataFrame:
    """One value (the smallest) per probe, or a reported miss."""
    got = lookups.lookup_one(entries(spark, base_dir), probes(spark, base_dir))
    return got.select("probe_id", "probe", "found", "value")


def lookup_closest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The smallest key >= each probe, with the smallest value of that key."""
    got = lookups.lookup_closest(entries(spark, base_dir), probes(spark, base_dir))
    return got.select("probe_id", "probe", "matched_key", "value")


def keyed_table_probe(
    spark: SparkSession, base_dir: str, parts: int = 3, out_dir: str | None = None
) -> DataFrame:
    """Write the entries as a sorted keyed table, then answer exact and
    closest-following lookups for every probe from the written table."""
    out = output_folder(spark, out_dir, "keyed_table_probe")
    write_keyed_table(
        entries(spark, base_dir), out, order_by=["value"], parts=parts, placement="hash"
    )
    table = read_keyed_table(spark, out).select("key", "value")
    asked = probes(spark, base_dir)
    exact = lookups.lookup_one(table, asked)
    near = lookups.lookup_closest(table, asked).select(
        F.col("probe_id").alias("_pid"),
        F.col("matched_key").alias("closest_key"),
        F.col("value").alias("closest_value"),
    )
    both = exact.join(near, exact["probe_id"] == near["_pid"])
    commit_output(spark, out_dir, out)
    return both.select("probe_id", "probe", "found", "value", "closest_key", "closest_value")


def keyed_table_write(
    spark: SparkSession, base_dir: str, parts: int = 3, out_dir: str | None = None
) -> DataFrame:
    """Write the entries as ``parts`` key-sorted parts placed by a hash of the
    key, with the part count and key type recorded; returns the table read
    back."""
    out = output_folder(spark, out_dir, "keyed_table_write")
    write_keyed_table(
        entries(spark, base_dir), out, order_by=["value"], parts=parts, placement="hash"
    )
    commit_output(spark, out_dir, out)
    return read_keyed_table(spark, out).select("part", "pos", "key", "value")


def mapfile_export(
    spark: SparkSession,
    base_dir: str,
    parts: int = 3,
    out_dir: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Export the entries as ``parts`` range parts of MapFiles (sorted data
    plus index) whose concatenation is in key order, then read the parts back
    in order with their positions.

    Parts are cut at exact split points, so equal keys share a part. Each
    part is written by several tasks: task t of part p holds positions
    ``t * per_task + 1`` onwards, so a part's MapFiles, taken in file-name
    order, are one sorted run, and no task holds more than ``per_task`` rows.
    Every file is sorted before it reaches the writer; the MapFile writer
    itself rejects a key lower than its predecessor.
    """
    out = output_folder(spark, out_dir, "mapfile_export")
    df = entries(spark, base_dir)
    n = partitions or default_partitions(df)
    splits = split_values(exact_split_points(df, "key", parts), "key")
    ranked = with_positions(
        df.withColumn("part", range_part("key", splits)), ["key", "value"], ["part"], few_parts=True
    )
    largest = ranked.groupBy("part").count().agg(F.max("count")).first()[0] or 0
    per_part = max(1, n // parts)
    per_task = max(1, -(-largest // per_part))
    task = F.col("part") * F.lit(per_part) + F.floor((F.col("pos") - 1) / F.lit(per_task))
    placed = (
        ranked.withColumn("_task", task.cast("int"))
        .repartitionById(parts * per_part, "_task")
        .sortWithinPartitions("pos")
    )
    write_map_file(placed.select("key", "value"), out)
    files = {str(t): f"{out}/data/part-r-{t:05d}/data" for t in range(parts * per_part)}
    back = read_sequence_files(spark, files, key_type="string", value_type="string", dataset=False)
    t = F.col("file").cast("int")
    commit_output(spark, out_dir, out)
    return back.select(
        (t / F.lit(per_part)).cast("int").alias("part"),
        ((t % F.lit(per_part)) * F.lit(per_task) + F.col("seq_no") + 1).alias("pos"),
        "key",
        "value",
    )
