"""An index from words to the landed files and lines that hold them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvbatch.operators.lines import split_records
from kvbatch.plans.landing import landed
from kvbatch.sources.files import latest_deliveries
from kvbatch.sources.versions import commit_output, output_folder


def count_words(lines: DataFrame) -> DataFrame:
    """Occurrences of each word in each file, and the offset of the first line
    that holds it. A word is a longest run without spaces and tabs."""
    words = F.filter(F.split("line", "[ \t]+"), lambda w: w != "")
    return (
        lines.select("file", "offset", F.explode(words).alias("word"))
        .groupBy("word", "file")
        .agg(F.count(F.lit(1)).alias("n"), F.min("offset").alias("first_offset"))
    )


def word_index(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Index the latest delivery of every landed file, loose or archived.

    The index is sorted by word over all its files, so a filter on ``word``
    reads only the row groups whose range holds it.
    """
    out = output_folder(spark, out_dir, "word_index")
    files = landed(spark, base_dir).withColumn("file", F.concat(F.coalesce("archive", F.lit("")), "path"))
    lines = split_records(latest_deliveries(files, ["file"]), keep=["file"])
    index = count_words(lines)
    index.repartitionByRange("word", "file").sortWithinPartitions("word", "file").write.parquet(out)
    commit_output(spark, out_dir, out)
    return spark.read.parquet(out)
