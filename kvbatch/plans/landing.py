"""Jobs over landed text files (table ``text_files``: file_id, path, archive,
content, modified, arrived): line scans with byte offsets, custom-delimiter
records, codecs chosen by extension, length limits with a quarantine,
offset-keyed regrouping with counters, and re-encoding.

The same jobs read folders of files and archive members through
:mod:`kvbatch.sources.files` and :mod:`kvbatch.sources.archive`; the
``*_in`` functions take such a file DataFrame (path, content).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvbatch.functions.kv import bracket
from kvbatch.operators.aggregates import record_counters as counters_of
from kvbatch.operators.lines import is_compressed, split_records
from kvbatch.operators.records import drop_long_records as drop_long
from kvbatch.operators.records import line_counts
from kvbatch.sources.bundles import read_pieces, write_bundles
from kvbatch.sources.files import latest_deliveries
from kvbatch.sources.sequence import prepare_dataset_dir
from kvbatch.sources.tables import read_table
from kvbatch.sources.text import read_lines, write_kv_text, write_lines
from kvbatch.sources.versions import commit_output, output_folder


def landed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "text_files")


def plain_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivery whose path does not name a codec, one file each."""
    return landed(spark, base_dir).filter(~is_compressed("path"))


def loose_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loose files (not in an archive), latest delivery per path."""
    files = landed(spark, base_dir).filter(F.col("archive").isNull())
    return latest_deliveries(files, ["path"])


def line_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per line of each plain file: (file_id, line_no, line)."""
    recs = split_records(plain_files(spark, base_dir), keep=["file_id"], decompress=False)
    return recs.select("file_id", "line_no", "line")


def line_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per line of each plain file, keyed by its byte offset."""
    recs = split_records(plain_files(spark, base_dir), keep=["file_id"], decompress=False)
    return recs.select("file_id", "offset", "line")


def delimited_records(spark: SparkSession, base_dir: str, delimiter: str = "##") -> DataFrame:
    """Records ended by ``delimiter`` in each plain file, with byte offsets."""
    recs = split_records(
        plain_files(spark, base_dir), keep=["file_id"], delimiter=delimiter, decompress=False
    )
    return recs.select("file_id", "offset", F.col("line").alias("record"))


def compressed_line_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines with offsets of every file, gzip and bzip2 decompressed by
    extension; offsets count decompressed bytes."""
    recs = split_records(landed(spark, base_dir), keep=["file_id"])
    return recs.select("file_id", "offset", "line")


def drop_long_records(spark: SparkSession, base_dir: str, max_bytes: int = 1000) -> DataFrame:
    """Lines of plain files whose bytes plus terminator are fewer than
    ``max_bytes``, with their true offsets (dropped lines shift nothing)."""
    recs = split_records(plain_files(spark, base_dir), keep=["file_id"], decompress=False)
    return drop_long(recs, max_bytes).select("file_id", "offset", "line")


def long_record_quarantine(
    spark: SparkSession, base_dir: str, max_bytes: int = 1000, out_dir: str | None = None
) -> DataFrame:
    """Lines the length limit drops, with offsets and lengths, written to a
    quarantine folder and returned as read back."""
    out = output_folder(spark, out_dir, "long_record_quarantine")
    recs = split_records(plain_files(spark, base_dir), keep=["file_id"], decompress=False)
    long = recs.filter(F.col("length") >= max_bytes).select("file_id", "offset", "length")
    long.write.parquet(f"{out}/quarantine")
    commit_output(spark, out_dir, out)
    return spark.read.parquet(f"{out}/quarantine")


def offset_keyed_lines(files: DataFrame, keep=("path",)) -> DataFrame:
    """Lines of each file keyed by '[' + byte offset + ']'."""
    recs = split_records(files, keep=list(keep))
    return recs.select(*keep, bracket("offset").alias("key"), F.col("line").alias("value"))


def regrouped(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Rows in ascending byte order of key over all tasks, in task order.

    Ranges are cut by all columns after the key as well. Every file has a line
    at offset 0, so that key grows with the number of files; it then lies in
    several successive tasks rather than in one.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["key", *[c for c in df.columns if c != "key"]]
    return df.repartitionByRange(n, *order).sortWithinPartitions(*order)


def write_regrouped(
    df: DataFrame, out: str, mode: str = "error", partitions: int | None = None
) -> None:
    """Write ``key TAB value`` text grouped by key in ascending byte order."""
    write_kv_text(regrouped(df, partitions), out, mode=mode)


def regroup_files(
    files: DataFrame,
    out: str,
    keep=("path",),
    groups: bool = True,
    fail_if_exists: bool = False,
) -> DataFrame:
    """Offset-keyed regroup of a file DataFrame: writes the grouped text to
    ``out/text`` and the counters to ``out/_counters``; returns the lines.
    With ``fail_if_exists`` the job stops before any work if ``out`` exists."""
    spark = files.sparkSession
    lines = offset_keyed_lines(files, keep)
    if fail_if_exists:
        prepare_dataset_dir(spark, out, "error")
    write_regrouped(lines, f"{out}/text")
    counters_of(lines, "key", groups).coalesce(1).write.json(f"{out}/_counters")
    return lines


def read_counters(spark: SparkSession, out: str) -> DataFrame:
    """Counters written by a regroup job, as (counter, value)."""
    return spark.read.schema("counter string, value long").json(f"{out}/_counters")


def offset_regroup(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines of the loose files (latest delivery per path, decompressed by
    extension) keyed by bracketed offset, written grouped by key, with
    MAPPER, REDUCE and TOTAL counters. A rerun replaces the output."""
    out = output_folder(spark, out_dir, "offset_regroup")
    lines = regroup_files(loose_latest(spark, base_dir), out, ["path"], groups=True)
    commit_output(spark, out_dir, out)
    return lines.select("path", "key", "value")


def record_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    """MAPPER (lines), REDUCE (distinct offset keys over all files) and TOTAL
    for the loose files' lines."""
    lines = offset_keyed_lines(loose_latest(spark, base_dir))
    return counters_of(lines, "key", groups=True)


def recompress_text(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the loose files' lines as gzip-compressed text, read the folder
    back and count each distinct line."""
    out = output_folder(spark, out_dir, "recompress_text")
    lines = split_records(loose_latest(spark, base_dir))
    write_lines(lines, out, "line", compression="gzip")
    commit_output(spark, out_dir, out)
    return line_counts(read_lines(spark, out))


def decompress_text(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decompress the loose gzip and bzip2 files into plain text, read the
    folder back and count each distinct line."""
    out = output_folder(spark, out_dir, "decompress_text")
    files = loose_latest(spark, base_dir).filter(is_compressed("path"))
    write_lines(split_records(files), out, "line")
    commit_output(spark, out_dir, out)
    return line_counts(read_lines(spark, out))


def small_file_scan_in(files: DataFrame) -> DataFrame:
    """Lines with offsets of a packed folder read (path, content): the rows do
    not depend on how files are grouped into tasks."""
    return split_records(files, keep=["path"]).select("path", "offset", "line")


def small_file_regroup_in(files: DataFrame, out: str) -> DataFrame:
    """Offset-keyed regroup of a packed folder read, counting mapped records
    only (MAPPER and TOTAL); fails if ``out`` exists."""
    lines = regroup_files(files, out, ["path"], groups=False, fail_if_exists=True)
    return lines.select("path", "key", "value")


def archive_scan_in(members: DataFrame) -> DataFrame:
    """Lines with offsets of archive members (archive, member, content)."""
    recs = split_records(members, name="member", keep=["archive", "member"])
    return recs.select("archive", F.col("member").alias("path"), "offset", "line")


def archive_regroup_in(members: DataFrame, out: str) -> DataFrame:
    """Offset-keyed regroup of archive members, with MAPPER and TOTAL
    counters; fails if ``out`` exists."""
    files = members.withColumnRenamed("member", "path")
    lines = regroup_files(files, out, ["archive", "path"], groups=False, fail_if_exists=True)
    return lines.select("archive", "path", "key", "value")


# Deliveries per file, with the copy the jobs keep (latest arrival, then id).
REDELIVERY_REPORT_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY archive, path ORDER BY arrived DESC, file_id DESC) AS r
  FROM text_files
)
SELECT archive, path, count(*) AS deliveries, count(DISTINCT content) AS distinct_contents,
       min(arrived) AT TIME ZONE 'UTC' AS first_arrived, max(arrived) AT TIME ZONE 'UTC' AS last_arrived,
       max(CASE WHEN r = 1 THEN file_id END) AS kept_file_id
FROM ranked GROUP BY archive, path
"""


def redelivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deliveries per file (archive, path): how many copies arrived, how many
    distinct contents they carried, first and last arrival, and the id of the
    copy the jobs keep (latest arrival, ties by larger id).

    One aggregation over the file table, combined per task before the
    shuffle; contents are compared by fingerprint (SHA-256 and a 64-bit
    hash), so no content is shuffled.
    """
    files = landed(spark, base_dir)
    fingerprint = F.struct(F.xxhash64("content"), F.sha2(F.col("content"), 256))
    return files.groupBy("archive", "path").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct(fingerprint).alias("distinct_contents"),
        F.min("arrived").alias("first_arrived"),
        F.max("arrived").alias("last_arrived"),
        F.max(F.struct("arrived", "file_id"))["file_id"].alias("kept_file_id"),
    )


def archive_pack(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pack the latest delivery of every loose file into one archive per folder, byte
    for byte, and read all files back through the archives' index.

    Returns folder, name, start and length in the archive, and the SHA-256 of the
    bytes that were read back. Thousands of small files thus become a few large ones
    that can still be opened one at a time (:func:`kvbatch.sources.bundles.read_pieces`).
    """
    out = output_folder(spark, out_dir, "archive_pack")
    loose = read_table(spark, base_dir, "text_files").filter(F.col("archive").isNull())
    files = latest_deliveries(loose, ["path"]).select(
        F.regexp_extract("path", r"(?s)\A(.*/)?", 0).alias("folder"),
        F.regexp_extract("path", r"(?s)[^/]*\z", 0).alias("name"),
        "content",
    )
    write_bundles(files, out, "folder", ["name"], "content")
    commit_output(spark, out_dir, out)
    packed = read_pieces(spark, out)
    return packed.select("folder", "name", "start", "length", F.sha2("content", 256).alias("sha256"))
