"""Jobs over tab-separated dump lines (table ``kv_lines``: path, offset, line,
landed): key/value parsing, bracketing, integer re-keying with a quarantine,
counting, regrouping, total sorting, keyed tables and lookups.

SQL constants beside the jobs state the same results over the input tables
for DuckDB; the tests compare each job with its statement.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvbatch.functions.kv import folder_day, hash_part, strict_int
from kvbatch.operators.positions import default_partitions, with_positions
from kvbatch.operators.records import (
    int_key_rejects,
    line_counts,
    parse_kv,
    tag_values as tag_column,
    to_int_key,
    wrap_key,
)
from kvbatch.operators.splits import exact_split_points, range_part, split_values
from kvbatch.sources.keyed import lookup_literal, read_keyed_table, read_layout, write_keyed_table
from kvbatch.sources.sequence import read_sequence_file, write_sequence_file
from kvbatch.sources.tables import read_table
from kvbatch.sources.text import read_lines, write_kv_text
from kvbatch.sources.versions import commit_version, current_parts, new_version_path
from kvbatch.sources.versions import commit_output, output_folder
from kvbatch.sources.workspace import ensure_checkpoint_dir, fresh_dir

# Dump lines split at the first tab, as DuckDB SQL over the kv_lines table.
KV_RECORDS_SQL = """
SELECT path, "offset", line, landed,
       CASE WHEN strpos(line, chr(9)) = 0 THEN line
            ELSE substr(line, 1, strpos(line, chr(9)) - 1) END AS key,
       CASE WHEN strpos(line, chr(9)) = 0 THEN ''
            ELSE substr(line, strpos(line, chr(9)) + 1) END AS value
FROM kv_lines
"""

# Records whose key is a strict 32-bit decimal integer, with that integer.
INT_RECORDS_SQL = f"""
SELECT path, "offset", CAST(key AS INTEGER) AS key, value, landed
FROM ({KV_RECORDS_SQL}) kv
WHERE regexp_full_match(key, '[+-]?[0-9]+')
  AND TRY_CAST(key AS HUGEINT) BETWEEN -2147483648 AND 2147483647
"""

BRACKETED_KEYS_SQL = f"""
SELECT path, "offset", '[' || key || ']' AS key, value FROM ({KV_RECORDS_SQL}) kv
"""

KV_SPLIT_SQL = f"""SELECT path, "offset", key, value FROM ({KV_RECORDS_SQL}) kv"""

KEY_RECORD_COUNTS_SQL = f"""
SELECT key, count(*) AS records FROM ({KV_RECORDS_SQL}) kv GROUP BY key
"""

INT_KEYED_RECORDS_SQL = f"""SELECT path, "offset", key, value FROM ({INT_RECORDS_SQL}) r"""

INT_KEY_REJECTS_SQL = f"""
SELECT path, "offset", key AS raw_key,
       CASE WHEN key = '' THEN 'empty'
            WHEN NOT regexp_full_match(key, '[+-]?[0-9]+') THEN 'not_integer'
            ELSE 'out_of_range' END AS reason
FROM ({KV_RECORDS_SQL}) kv
WHERE NOT (regexp_full_match(key, '[+-]?[0-9]+')
           AND coalesce(TRY_CAST(key AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false))
"""

TAGGED_LINES_SQL = """SELECT path, "offset", line || '!' AS line FROM kv_lines"""

KV_TEXT_LINE_COUNTS_SQL = f"""
SELECT key || chr(9) || value AS line, count(*) AS n FROM ({KV_RECORDS_SQL}) kv GROUP BY 1
"""

TEXT_PAIR_COPIES_SQL = f"""
SELECT key, value, count(*) AS copies FROM ({KV_RECORDS_SQL}) kv GROUP BY key, value
"""

# Rows placed in part (key AND 0x7fffffff) mod 3 and numbered inside each part.
INT_KEYED_TABLE_SQL = f"""
SELECT part, row_number() OVER (PARTITION BY part ORDER BY key, value, path, "offset") AS pos,
       key, value, path, "offset"
FROM (SELECT ((key::BIGINT & 2147483647) % 3)::INTEGER AS part, * FROM ({INT_RECORDS_SQL}) r) t
"""

HOT_KEY_RECORDS_SQL = f"""
SELECT path, "offset", key, value FROM ({INT_RECORDS_SQL}) r WHERE key = 0
"""

PROBED_INT_RECORDS_SQL = f"""
SELECT p.probe_id, r.key, ((r.key::BIGINT & 2147483647) % 3)::INTEGER AS part,
       r.path, r."offset", r.value
FROM key_probes p
JOIN ({INT_RECORDS_SQL}) r
  ON regexp_full_match(p.probe, '[+-]?[0-9]+')
 AND TRY_CAST(p.probe AS HUGEINT) BETWEEN -2147483648 AND 2147483647
 AND TRY_CAST(p.probe AS INTEGER) = r.key
"""

# Exact five-way split points over text keys, then parts and positions.
TEXT_KEY_TOTAL_SORT_SQL = f"""
WITH kv AS ({KV_RECORDS_SQL}),
n AS (SELECT count(*) AS n FROM kv),
ranked AS (SELECT key, row_number() OVER (ORDER BY key) AS r FROM kv),
splits AS (
  SELECT i, (SELECT key FROM ranked WHERE r = (i * n.n + 4) // 5) AS s
  FROM range(1, 5) t(i), n
),
parted AS (
  SELECT kv.*, (SELECT count(*) FROM splits WHERE splits.s <= kv.key)::INTEGER AS part FROM kv
)
SELECT part, row_number() OVER (PARTITION BY part ORDER BY key, value, path, "offset") AS pos,
       key, value, path, "offset"
FROM parted
"""

REFRESH_CUTOFF = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)

# The merged table holds each (path, offset) identity once, from either batch.
REFRESHED_TABLE_SQL = f"""
SELECT part, row_number() OVER (PARTITION BY part ORDER BY key, value, path, "offset") AS pos,
       key, value, path, "offset"
FROM (
  SELECT DISTINCT ON (path, "offset") ((key::BIGINT & 2147483647) % 3)::INTEGER AS part,
         key, value, path, "offset"
  FROM ({INT_RECORDS_SQL}) r
) t
"""


def kv_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dump lines as (path, offset, key, value), split at the first tab."""
    lines = read_table(spark, base_dir, "kv_lines").select("path", "offset", "line")
    return parse_kv(lines).select("path", "offset", "key", "value")


def bracket_keys(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Wrap every key in square brackets and write ``key TAB value`` text.

    Map-only: no shuffle. A rerun replaces the output folder.
    """
    out = output_folder(spark, out_dir, "bracket_keys")
    df = wrap_key(kv_records(spark, base_dir))
    write_kv_text(df, out)
    commit_output(spark, out_dir, out)
    return df


def kv_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split each dump line at its first tab into key and value."""
    return kv_records(spark, base_dir)


def key_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per text key; partial counts are combined before the shuffle,
    so a hot key costs one row per task in the exchange."""
    return kv_records(spark, base_dir).groupBy("key").agg(F.count(F.lit(1)).alias("records"))


def int_rekey(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose key is a strict 32-bit decimal integer, re-keyed as int."""
    return to_int_key(kv_records(spark, base_dir), on_error="drop")


def int_key_quarantine(
    spark: SparkSession, base_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Lines whose key is not a strict 32-bit integer, with the reason.

    The valid records and the quarantined lines are written side by side
    (``records/`` and ``quarantine/``), each by a scan of its own; the
    quarantine is returned as read back.
    """
    out = output_folder(spark, out_dir, "int_key_quarantine")
    kv = kv_records(spark, base_dir)
    tagged = kv.withColumn("_ik", strict_int("key"))
    (
        tagged.filter(F.col("_ik").isNotNull())
        .select("path", "offset", F.col("_ik").alias("key"), "value")
        .write
        .parquet(f"{out}/records")
    )
    int_key_rejects(kv).select("path", "offset", "raw_key", "reason").write.parquet(f"{out}/quarantine")
    commit_output(spark, out_dir, out)
    return spark.read.parquet(f"{out}/quarantine")


def tag_values(spark: SparkSession, base_dir: str, suffix: str = "!") -> DataFrame:
    """Every dump line with a constant marker appended."""
    lines = read_table(spark, base_dir, "kv_lines").select("path", "offset", "line")
    return tag_column(lines, "line", suffix)


def kv_text_write(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write records as ``key TAB value LF`` text, read the folder back, and
    count each distinct line."""
    out = output_folder(spark, out_dir, "kv_text_write")
    write_kv_text(kv_records(spark, base_dir), out)
    commit_output(spark, out_dir, out)
    return line_counts(read_lines(spark, out))


def kv_text_to_sequence(
    spark: SparkSession, base_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert dump lines into Text/Text SequenceFiles, read them back and
    count each distinct (key, value)."""
    out = output_folder(spark, out_dir, "kv_text_to_sequence")
    write_sequence_file(
        kv_records(spark, base_dir), out, key_type="string", value_type="string"
    )
    back = read_sequence_file(spark, out, key_type="string", value_type="string")
    commit_output(spark, out_dir, out)
    return back.groupBy("key", "value").agg(F.count(F.lit(1)).alias("copies"))


def regroup(spark: SparkSession, base_dir: str, parts: int | None = None) -> DataFrame:
    """Bring equal text keys together in key order, keeping every record.

    Parts are key ranges cut at exact split points (``parts`` of them, by
    default the shuffle partition count; equal split points merge), so each
    key lies in one part and every key of part i sorts before those of part
    i+1. Inside a part rows follow key, value, path, offset. The work is
    spread by (part, key, value, path, offset), so a key holding a tenth of
    the rows is still one part but is numbered by several tasks.
    """
    df = kv_records(spark, base_dir)
    n = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    splits = sorted(set(split_values(exact_split_points(df, "key", n), "key")))
    parted = df.withColumn("part", range_part("key", splits))
    ranked = with_positions(parted, ["key", "value", "path", "offset"], part_by=["part"], few_parts=True)
    return ranked.select("part", "pos", "key", "value", "path", "offset")


def total_sort_text_keys(
    spark: SparkSession, base_dir: str, parts: int = 5, out_dir: str | None = None
) -> DataFrame:
    """Sort records globally by text key into ``parts`` range parts cut at
    exact split points; a very frequent key stays whole in one part.

    Positions are computed over many tasks (the hot key is spread by its
    value, path and offset), so no part is sorted by a single task. The parts
    are written in order as ``key TAB value`` text into one folder.
    """
    out = output_folder(spark, out_dir, "total_sort_text_keys")
    df = kv_records(spark, base_dir)
    splits = split_values(exact_split_points(df, "key", parts), "key")
    parted = df.withColumn("part", range_part("key", splits))
    ranked = with_positions(
        parted, ["key", "value", "path", "offset"], part_by=["part"], few_parts=True
    )
    write_kv_text(ranked, f"{out}/text")
    commit_output(spark, out_dir, out)
    return ranked.select("part", "pos", "key", "value", "path", "offset")


def int_keyed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dump records with a strict integer key, re-keyed as int."""
    return to_int_key(kv_records(spark, base_dir), on_error="drop")


def kv_to_keyed_table(
    spark: SparkSession, base_dir: str, parts: int = 3, out_dir: str | None = None
) -> DataFrame:
    """Load dump lines into an integer-keyed table of ``parts`` hash-placed,
    key-sorted parts; lines with bad keys go to ``quarantine/``.

    Returns the written table read back.
    """
    out = output_folder(spark, out_dir, "kv_to_keyed_table")
    kv = kv_records(spark, base_dir)
    int_key_rejects(kv).write.parquet(f"{out}/quarantine")
    write_keyed_table(
        to_int_key(kv, on_error="drop"),
        f"{out}/table",
        order_by=["value", "path", "offset"],
        parts=parts,
        placement="int",
            )
    commit_output(spark, out_dir, out)
    return read_keyed_table(spark, f"{out}/table").select(
        "part", "pos", "key", "value", "path", "offset"
    )


def merged_table(spark: SparkSession, root: str) -> DataFrame:
    """The keyed table at ``root`` (part, pos, key, value, path, offset) after the last
    merge: each part from the folder that was written for it last."""
    table = spark.createDataFrame([], "part int, pos long, key int, value string, path string, offset long")
    for folder, parts in current_parts(spark, root).items():
        stored = read_keyed_table(spark, folder).filter(F.col("part").isin([int(p) for p in parts]))
        table = table.unionByName(stored)
    return table


def merge_keyed_batch(spark: SparkSession, root: str, batch: DataFrame, parts: int = 3) -> list[int]:
    """Merge a batch of int-keyed records into the keyed table at ``root``, and return
    the parts that were written anew.

    Records are identified by (path, offset), and those that the table already holds
    are left out. Only parts that gain records are written, into a folder of their own
    that counts once its commit record exists; a batch that brings nothing new writes
    nothing. A stop mid-merge leaves the table as it was. ``parts`` stays as it was at
    the first merge.
    """
    held = current_parts(spark, root)
    fresh = batch.select("key", "value", "path", "offset").dropDuplicates(["path", "offset"])
    if held:
        stored = read_layout(spark, next(iter(held)))["parts"]
        if stored != parts:
            raise ValueError(f"the table has {stored} parts, not {parts}")
        ensure_checkpoint_dir(spark)
        table = merged_table(spark, root)
        fresh = fresh.join(table.select("path", "offset"), ["path", "offset"], "left_anti").checkpoint()
    gaining = sorted(r.part for r in fresh.select(hash_part("key", parts).alias("part")).distinct().collect())
    if not gaining:
        return []
    if held:
        fresh = table.filter(F.col("part").isin(gaining)).drop("part", "pos").unionByName(fresh)
    seq, path = new_version_path(spark, root)
    write_keyed_table(fresh, path, order_by=["value", "path", "offset"], parts=parts, placement="int")
    commit_version(spark, root, seq, path, [str(p) for p in gaining])
    return gaining


def keyed_table_refresh(
    spark: SparkSession, base_dir: str, parts: int = 3, out_dir: str | None = None
) -> DataFrame:
    """Build the keyed table from lines landed before the cutoff, then merge
    the newer batch into it, twice; the second merge changes nothing.

    Returns the current table after the merges.
    """
    root = out_dir or fresh_dir(spark, "keyed_table_refresh")
    records = int_keyed_records_landed(spark, base_dir)
    cutoff = F.lit(REFRESH_CUTOFF).cast("timestamp")
    older = records.filter(F.col("landed") < cutoff)
    newer = records.filter(F.col("landed") >= cutoff)
    merge_keyed_batch(spark, root, older, parts)
    merge_keyed_batch(spark, root, newer, parts)
    merge_keyed_batch(spark, root, newer, parts)
    return merged_table(spark, root)


def int_keyed_records_landed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Integer-keyed dump records with the time their file landed."""
    lines = read_table(spark, base_dir, "kv_lines").select("path", "offset", "line", "landed")
    return to_int_key(parse_kv(lines), on_error="drop").drop("line")


def partial_sort_lookup(
    spark: SparkSession, base_dir: str, parts: int = 3, out_dir: str | None = None
) -> DataFrame:
    """Re-key dump lines as integers (bad keys quarantined), write ``parts``
    hash-placed key-sorted parts, then return every record for each probe.

    Only the parts some probe can reach are read: the distinct probe parts
    (at most ``parts`` values) become a partition filter on the table's
    folders. The probes then join the table on (part, key), so each probe is
    matched only within its key's part.
    """
    out = output_folder(spark, out_dir, "partial_sort_lookup")
    kv = kv_records(spark, base_dir)
    int_key_rejects(kv).write.parquet(f"{out}/quarantine")
    write_keyed_table(
        to_int_key(kv, on_error="drop"),
        f"{out}/table",
        order_by=["value", "path", "offset"],
        parts=parts,
        placement="int",
            )
    table = read_keyed_table(spark, f"{out}/table")
    probes = (
        read_table(spark, base_dir, "key_probes")
        .select("probe_id", strict_int("probe").alias("pkey"))
        .filter(F.col("pkey").isNotNull())
        .withColumn("ppart", hash_part("pkey", parts))
    )
    reached = [r.ppart for r in probes.select("ppart").distinct().collect()]
    table = table.filter(F.col("part").isin(reached))
    # The table is sorted, so one task would read all records of a frequent key and pair
    # each with all of its probes.
    table = table.repartition(default_partitions(table), "path", "offset")
    hits = table.join(
        probes, (table["part"] == probes["ppart"]) & (table["key"] == probes["pkey"])
    )
    commit_output(spark, out_dir, out)
    return hits.select("probe_id", "key", "part", "path", "offset", "value")


def hot_key_lookup(
    spark: SparkSession, base_dir: str, key: int = 0, parts: int = 3, out_dir: str | None = None
) -> DataFrame:
    """Every record of one literal integer key, reading only its part.

    Builds the integer-keyed table from the dump lines, then filters on the
    literal: the part is folded into a constant and prunes the other parts'
    folders, and Parquet statistics skip row groups outside the key.
    """
    out = output_folder(spark, out_dir, "hot_key_lookup")
    write_keyed_table(
        int_keyed_records(spark, base_dir),
        out,
        order_by=["value", "path", "offset"],
        parts=parts,
        placement="int",
            )
    commit_output(spark, out_dir, out)
    return lookup_literal(spark, out, key).select("path", "offset", "key", "value")


def approx_distinct_keys(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct text keys, from mergeable HyperLogLog++
    sketches built per task: no shuffle of the keys themselves."""
    kv = kv_records(spark, base_dir)
    return kv.agg(F.approx_count_distinct("key", rsd).cast("double").alias("estimate"))


# Dump files with the day named by their dt= folder and the day they landed.
LATE_LANDINGS_SQL = """
SELECT path, CAST(regexp_extract(path, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS folder_day,
       CAST(landed AT TIME ZONE 'UTC' AS DATE) AS landed_day,
       (CAST(landed AT TIME ZONE 'UTC' AS DATE)
        - CAST(regexp_extract(path, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE))::INTEGER AS days_late,
       count(*) AS lines
FROM kv_lines GROUP BY path, landed
"""


def late_landings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each dump file with the day its dt= folder names, the UTC day it
    landed, how many days late that is, and its line count; files that land
    late still belong to their folder's day. Without such a folder, the day and
    the delay are null.

    Days are computed from epoch seconds, so the result does not depend on
    the session time zone.
    """
    lines = read_table(spark, base_dir, "kv_lines").select("path", "landed")
    per_file = lines.groupBy("path", "landed").agg(F.count(F.lit(1)).alias("lines"))
    folder = folder_day("path")
    landed_day = F.date_from_unix_date(F.floor(F.unix_seconds("landed") / 86400).cast("int"))
    return per_file.select(
        "path",
        folder.alias("folder_day"),
        landed_day.alias("landed_day"),
        F.datediff(landed_day, folder).alias("days_late"),
        "lines",
    )
