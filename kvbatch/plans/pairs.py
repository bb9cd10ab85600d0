"""Jobs over integer-keyed binary pairs (table ``seq_pairs``: file, seq_no,
key int, value): partial, total and secondary sorts, split points, key
samples, generated records and SequenceFile round trips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvbatch.functions.kv import bracket
from kvbatch.operators import sorts
from kvbatch.operators.generate import generate_records as generate
from kvbatch.operators.positions import with_positions
from kvbatch.operators.sampling import choose_files, sample_records, sample_split_points
from kvbatch.operators.splits import exact_split_points, range_part, split_values
from kvbatch.sources.sequence import (
    COMPRESSION_TYPES,
    WRITABLES,
    count_records,
    declared_types,
    read_pairs,
    read_sequence_file,
    write_sequence_file,
)
from kvbatch.sources.tables import read_table
from kvbatch.operators.records import line_counts
from kvbatch.sources.text import kv_line, read_lines, write_kv_text, write_lines
from kvbatch.sources.versions import commit_output, output_folder

# Rows placed in part (key AND 0x7fffffff) mod 3, numbered inside each part.
PARTIAL_SORT_SQL = """
SELECT part, row_number() OVER (PARTITION BY part ORDER BY key, value, file, seq_no) AS pos,
       key, value, file, seq_no
FROM (SELECT ((key::BIGINT & 2147483647) % 3)::INTEGER AS part, * FROM seq_pairs) t
"""

# Split i is the key at sorted position ceil(i * n / 5).
EXACT_SPLIT_POINTS_SQL = """
WITH ranked AS (SELECT key, row_number() OVER (ORDER BY key) AS r FROM seq_pairs),
n AS (SELECT count(*) AS n FROM seq_pairs)
SELECT i::INTEGER AS idx, (SELECT key FROM ranked WHERE r = (i * n.n + 4) // 5) AS key
FROM range(1, 5) t(i), n
WHERE n.n > 0
"""

TOTAL_SORT_SQL = f"""
WITH splits AS ({EXACT_SPLIT_POINTS_SQL}),
parted AS (
  SELECT p.*, (SELECT count(*) FROM splits s WHERE s.key <= p.key)::INTEGER AS part
  FROM seq_pairs p
)
SELECT part, row_number() OVER (PARTITION BY part ORDER BY key, value, file, seq_no) AS pos,
       key, value, file, seq_no
FROM parted
"""

SECONDARY_SORT_SQL = """
SELECT key, row_number() OVER (PARTITION BY key ORDER BY value, file, seq_no)::INTEGER AS rank,
       value, file, seq_no
FROM seq_pairs
"""

BRACKETED_INT_KEYS_SQL = """
SELECT file, seq_no, '[' || key::VARCHAR || ']' AS key, value FROM seq_pairs
"""

SEQUENCE_ROUND_TRIP_SQL = """
SELECT c.compression, p.key, p.value
FROM seq_pairs p, (VALUES ('NONE'), ('RECORD'), ('BLOCK')) c(compression)
"""

SEQUENCE_DUMP_LINE_COUNTS_SQL = """
SELECT key::VARCHAR || chr(9) || value AS line, count(*) AS n FROM seq_pairs GROUP BY 1
"""


def pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "seq_pairs").select("file", "seq_no", "key", "value")


def wrap_key(
    spark: SparkSession, base_dir: str, left: str = "[", right: str = "]"
) -> DataFrame:
    """Wrap each integer key, printed in plain decimal, in markers. Map-only."""
    df = pairs(spark, base_dir)
    return df.select("file", "seq_no", bracket("key", left, right).alias("key"), "value")


def partial_sort(spark: SparkSession, base_dir: str, parts: int = 3) -> DataFrame:
    """Place records in ``parts`` parts by key hash and sort each part by
    (key, value, file, seq_no); no order between parts."""
    ranked = sorts.partial_sort(pairs(spark, base_dir), "key", ["value", "file", "seq_no"], parts)
    return ranked.select("part", "pos", "key", "value", "file", "seq_no")


def split_points_exact(spark: SparkSession, base_dir: str, parts: int = 5) -> DataFrame:
    """Exact key split points cutting the table into ``parts`` near-equal ranges."""
    return exact_split_points(pairs(spark, base_dir), "key", parts)


def _sorted_parts(df: DataFrame, splits: list, out: str) -> DataFrame:
    """Range parts at ``splits`` with positions; parts written as key TAB value."""
    ranked = sorts.total_sort(df, "key", ["value", "file", "seq_no"], splits=splits)
    write_lines(ranked, out, kv_line("key", "value"), partition_by=["part"])
    return ranked


def total_sort(
    spark: SparkSession, base_dir: str, parts: int = 5, out_dir: str | None = None
) -> DataFrame:
    """Sort records globally into ``parts`` range parts cut at exact split
    points and write them as ``key TAB value`` text, one folder per part."""
    out = output_folder(spark, out_dir, "total_sort")
    df = pairs(spark, base_dir)
    splits = split_values(exact_split_points(df, "key", parts), "key")
    ranked = _sorted_parts(df, splits, out)
    commit_output(spark, out_dir, out)
    return ranked.select("part", "pos", "key", "value", "file", "seq_no")


def sample_keys(
    spark: SparkSession,
    base_dir: str,
    probability: float = 0.1,
    max_keys: int = 50,
    max_files: int = 3,
    seed: int = 42,
) -> DataFrame:
    """The key sample a total-order sort draws: records from at most
    ``max_files`` files, each with ``probability``, at most ``max_keys``."""
    df = pairs(spark, base_dir)
    files = choose_files(df, "file", max_files, seed)
    chosen = df.join(F.broadcast(files), "file", "left_semi")
    return sample_records(chosen, ["file", "seq_no"], probability, max_keys, seed).select(
        "file", "seq_no", "key"
    )


def _sampled_splits(df: DataFrame, id_cols, parts: int, seed: int) -> list:
    return sample_split_points(df, "key", id_cols, parts, 0.1, 50, seed)


def split_points_sampled(
    spark: SparkSession, base_dir: str, parts: int = 5, seed: int = 42
) -> DataFrame:
    """Split points estimated from the sampled keys (at most ``parts - 1``,
    strictly increasing)."""
    splits = _sampled_splits(pairs(spark, base_dir), ["file", "seq_no"], parts, seed)
    return spark.createDataFrame(
        [(i + 1, k) for i, k in enumerate(splits)], "idx int, key int"
    )


def total_sort_pairs(
    spark: SparkSession, base_dir: str, parts: int = 5, seed: int = 42, out_dir: str | None = None
) -> DataFrame:
    """Total sort into ``parts`` range parts at split points taken from a key
    sample; parts written as ``key TAB value`` text."""
    out = output_folder(spark, out_dir, "total_sort_pairs")
    df = pairs(spark, base_dir)
    splits = _sampled_splits(df, ["file", "seq_no"], parts, seed)
    ranked = _sorted_parts(df, splits, out)
    commit_output(spark, out_dir, out)
    return ranked.select("part", "pos", "file", "seq_no", "key", "value")


def secondary_sort(spark: SparkSession, base_dir: str, partitions: int | None = None) -> DataFrame:
    """Group records by key and order each group by (value, file, seq_no).

    Hash partitioning on the key keeps each group whole and contiguous in one
    part; the rank window reuses that partitioning and sort, so there is one
    shuffle.
    """
    ranked = sorts.secondary_sort(
        pairs(spark, base_dir), ["key"], ["value", "file", "seq_no"], partitions=partitions
    )
    return ranked.select("key", "rank", "value", "file", "seq_no")


def sequence_round_trip(
    spark: SparkSession, base_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all (key, value) pairs as SequenceFiles under NONE, RECORD and
    BLOCK compression and read each folder back."""
    out = output_folder(spark, out_dir, "sequence_round_trip")
    df = pairs(spark, base_dir).select("key", "value")
    back = None
    for ct in COMPRESSION_TYPES:
        write_sequence_file(df, f"{out}/{ct.lower()}", compression_type=ct)
        got = read_sequence_file(spark, f"{out}/{ct.lower()}").select(
            F.lit(ct).alias("compression"), "key", "value"
        )
        back = got if back is None else back.unionByName(got)
    commit_output(spark, out_dir, out)
    return back


def generated_total_sort(
    spark: SparkSession, base_dir: str, seed: int = 42, parts: int = 5, out_dir: str | None = None
) -> DataFrame:
    """A total sort end to end from generated input: generate as many random
    records as ``seq_pairs`` holds, store them as SequenceFiles, read them
    back, sample split points and sort into ``parts`` range parts written as
    ``key TAB value`` text."""
    out = output_folder(spark, out_dir, "generated_total_sort")
    n = read_table(spark, base_dir, "seq_pairs").count()
    gen = generate(spark, n, "random", seed).select(
        F.col("key").cast("int").alias("key"),
        F.concat(F.lit("Line... "), F.format_string("%04d", F.col("i"))).alias("value"),
    )
    write_sequence_file(gen, f"{out}/input")
    back = read_sequence_file(spark, f"{out}/input")
    splits = _sampled_splits(back, ["value"], parts, seed)
    parted = back.withColumn("part", range_part("key", splits))
    ranked = with_positions(parted, ["key", "value"], ["part"], few_parts=True)
    write_lines(ranked, f"{out}/sorted", kv_line("key", "value"), partition_by=["part"])
    commit_output(spark, out_dir, out)
    return ranked.select("part", "pos", "key", "value")


def generate_records(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Sequential, padded and random record tables, as many rows as
    ``seq_pairs`` holds, told apart by ``mode``."""
    n = read_table(spark, base_dir, "seq_pairs").count()
    out = None
    for mode in ("sequential", "padded", "random"):
        part = generate(spark, n, mode, seed).select(F.lit(mode).alias("mode"), "i", "key", "value")
        out = part if out is None else out.unionByName(part)
    return out


def sequence_dump(
    spark: SparkSession, pair_files: DataFrame, out_dir: str | None = None
) -> DataFrame:
    """Dump (key int, value) records read from pair files as ``key TAB value``
    text, read the text back and count each distinct line."""
    out = output_folder(spark, out_dir, "sequence_dump")
    write_kv_text(pair_files, out)
    commit_output(spark, out_dir, out)
    return line_counts(read_lines(spark, out))


TYPE_NAMES = {WRITABLES["int"]: "int", WRITABLES["long"]: "long", WRITABLES["string"]: "text"}


def pair_file_types(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """The types, compression and number of records of every pair file in the
    folders: file (its path), key_type, value_type, compression, records, and
    ``accepted``, true for files that an (int, text) scan can take.

    Types are what the file declares, never guessed from its records. Classes other
    than int, long and text keep their full name.
    """
    names = F.create_map(*[F.lit(x) for pair in TYPE_NAMES.items() for x in pair])
    types = declared_types(spark, folders).select(
        "file",
        *[F.coalesce(names[F.col(f"{c}_class")], F.col(f"{c}_class")).alias(f"{c}_type") for c in ("key", "value")],
        "compression",
    )
    accepted = (F.col("key_type") == "int") & (F.col("value_type") == "text")
    return types.join(count_records(spark, folders), "file", "left").select(
        "file",
        "key_type",
        "value_type",
        "compression",
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        F.coalesce(accepted, F.lit(False)).alias("accepted"),
    )


def scan_accepted(spark: SparkSession, types: DataFrame) -> DataFrame:
    """(key, value) of the files that :func:`pair_file_types` accepts; the others
    stay unread."""
    files = [r.file for r in types.filter("accepted").select("file").toLocalIterator()]
    return read_pairs(spark, files) if files else spark.createDataFrame([], "key int, value string")
