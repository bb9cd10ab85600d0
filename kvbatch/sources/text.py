"""Plain text sinks and readers for key/value records.

Written lines end in LF and carry no quoting, escaping or header. Reading back
splits at LF only, so a CR inside a record survives a round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvbatch.functions.kv import split_key_value


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def kv_line(key: str | Column, value: str | Column, sep: str = "\t") -> Column:
    """key, sep, value as one string; NULLs are written as ''.

    ``concat_ws`` would drop a NULL together with its separator, so both sides
    are coalesced first and joined with ``concat``.
    """
    return F.concat(
        F.coalesce(_col(key).cast("string"), F.lit("")),
        F.lit(sep),
        F.coalesce(_col(value).cast("string"), F.lit("")),
    )


def write_lines(
    df: DataFrame,
    path: str,
    line: str | Column = "value",
    mode: str = "error",
    compression: str | None = None,
    partition_by: list[str] | None = None,
) -> None:
    """Write one text line per row. ``mode`` is 'error' (fail if the folder
    exists) or 'overwrite' (replace the folder)."""
    cols = [_col(line).alias("value")] + [F.col(c) for c in (partition_by or [])]
    w = df.select(*cols).write.mode(mode).option("lineSep", "\n")
    if compression:
        w = w.option("compression", compression)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.text(path)


def write_kv_text(
    df: DataFrame,
    path: str,
    key: str | Column = "key",
    value: str | Column = "value",
    sep: str = "\t",
    mode: str = "error",
    compression: str | None = None,
) -> None:
    """Write records as ``key TAB value LF`` lines."""
    write_lines(df, path, kv_line(key, value, sep), mode=mode, compression=compression)


def write_values(
    df: DataFrame, path: str, value: str | Column = "value", mode: str = "error"
) -> None:
    """Write only the values, one per line, without key or separator."""
    write_lines(df, path, F.coalesce(_col(value), F.lit("")), mode=mode)


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read text files back as one ``value`` row per LF-terminated line.

    Compressed files are decompressed by extension (.gz, .bz2, .deflate).
    """
    return spark.read.option("lineSep", "\n").text(path)


def read_kv_text(spark: SparkSession, path: str | list[str], sep: str = "\t") -> DataFrame:
    """Read ``key TAB value`` text into (key, value): split at the first tab."""
    k, v = split_key_value("value", sep)
    return read_lines(spark, path).select(k.alias("key"), v.alias("value"))


TEXT_INPUT = "org.apache.hadoop.mapreduce.lib.input.TextInputFormat"


def read_line_offsets(
    spark: SparkSession,
    paths: list[str] | str,
    delimiter: str | None = None,
    max_split_bytes: int | None = None,
) -> DataFrame:
    """Lines of large text files with byte offsets, read by Hadoop's line
    reader as (path, offset, line).

    Unlike whole-file reads, this splits big files across tasks (plain and
    bzip2 files split; gzip does not), so a single multi-gigabyte file is
    read in parallel. LF, CR and CRLF end lines, or ``delimiter`` when given;
    a leading UTF-8 byte-order mark is skipped but counted in offsets, and
    codecs are chosen by file extension. Each path is read as its own input
    so every line keeps its file's name. ``max_split_bytes`` caps the bytes
    per task; offsets do not depend on it.
    """
    sc = spark.sparkContext
    conf = {}
    if delimiter:
        conf["textinputformat.record.delimiter"] = delimiter
    if max_split_bytes:
        conf["mapreduce.input.fileinputformat.split.maxsize"] = str(max_split_bytes)
    rdds = []
    for path in [paths] if isinstance(paths, str) else list(paths):
        rdd = sc.newAPIHadoopFile(
            path,
            TEXT_INPUT,
            "org.apache.hadoop.io.LongWritable",
            "org.apache.hadoop.io.Text",
            conf=conf or None,
        )
        rdds.append(rdd.map(lambda kv, p=path: (p, kv[0], kv[1])))
    rdd = sc.union(rdds) if rdds else sc.emptyRDD()
    return spark.createDataFrame(rdd, "path string, offset long, line string")


def recompress(
    spark: SparkSession, src: str | list[str], dst: str, codec: str = "gzip", mode: str = "error"
) -> None:
    """Re-encode a text dataset with another codec, in parallel: every line
    is kept, file names and bytes are not. Input codecs are chosen by file
    extension; ``codec`` is 'gzip', 'bzip2', 'deflate' or 'none' (plain)."""
    lines = spark.read.text(src)
    write_lines(lines, dst, "value", mode=mode, compression=None if codec == "none" else codec)
