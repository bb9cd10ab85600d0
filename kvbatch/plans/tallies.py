"""Jobs over word-count records (table ``tallies``: src, seq_no, key, n):
sums per word and typed SequenceFile round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvbatch.operators.aggregates import sum_by_key as sum_per_key
from kvbatch.sources.sequence import read_sequence_file, write_sequence_file
from kvbatch.sources.tables import read_table
from kvbatch.sources.text import write_kv_text
from kvbatch.sources.versions import commit_output, output_folder

KEY_TOTALS_SQL = """
SELECT key, sum(n)::BIGINT AS total, count(*) AS records FROM tallies GROUP BY key
"""

ZERO_TOTALS_SQL = """SELECT key, 0::BIGINT AS total FROM tallies GROUP BY key"""

TEXT_INT_PAIR_COPIES_SQL = """
SELECT key, n, count(*) AS copies FROM tallies GROUP BY key, n
"""


def tallies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "tallies").select("src", "seq_no", "key", "n")


def sum_by_key(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sum the counts per word as 64-bit integers (no 32-bit wrap), with the
    number of records, and write ``key TAB total`` text."""
    out = output_folder(spark, out_dir, "sum_by_key")
    totals = sum_per_key(tallies(spark, base_dir), "key", "n")
    write_kv_text(totals, out, "key", "total")
    commit_output(spark, out_dir, out)
    return totals


def zero_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct word with a total of 0: the sum job run with a mapper
    that emits 0 for every record, which lists the distinct keys."""
    return sum_per_key(tallies(spark, base_dir), "key", F.lit(0)).select("key", "total")


def sequence_write(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write (key text, n int) records as block-compressed SequenceFiles, read
    them back with the declared types and count each distinct pair."""
    out = output_folder(spark, out_dir, "sequence_write")
    pairs = tallies(spark, base_dir).select("key", F.col("n").alias("value"))
    write_sequence_file(
        pairs, out, key_type="string", value_type="int", compression_type="BLOCK"
    )
    back = read_sequence_file(spark, out, key_type="string", value_type="int")
    commit_output(spark, out_dir, out)
    return back.groupBy("key", F.col("value").alias("n")).agg(F.count(F.lit(1)).alias("copies"))
