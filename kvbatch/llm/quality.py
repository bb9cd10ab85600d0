"""Quality rules whose thresholds follow the data of each language and source.

A fixed cut-off for, say, the share of symbols drops good code pages and keeps
bad prose. Here each (language, source) group sets its own limits: a document
fails when a measure lies far above what is usual in its group.

Usual values come from quantile sketches: counts of documents per logarithmic
value bucket. Sketches of parts of the data merge by adding counts, in any
order, with the same result, so a hot source is combined per task before any
shuffle, sketches of earlier runs can be added, and reruns agree. A quantile
read from them is off by at most one bucket, 2% of its value.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from kvbatch.llm.arrow import slices
from kvbatch.llm.text_stats import COUNTS, text_counts
from kvbatch.sources.tables import read_table
from kvbatch.sources.workspace import ensure_checkpoint_dir

#: Measures with an upper limit, and the least distance of that limit from the
#: group's median.
MEASURES = {"marks": 0.04, "echoes": 0.15}
BUCKET = math.log(1.02)
#: Bucket of values that have none.
NEAR_ZERO = -10_000
#: So many typical documents of its language count in with each group's own, and
#: as many of the whole table with each language's. They decide where a group has
#: hardly any documents, and fade as it grows.
TYPICAL = 5
#: Thresholds are broadcast up to this many groups; beyond it Spark joins.
MOST_BROADCAST = 200_000
MIN_WORDS = 20


@F.arrow_udf(StructType([StructField(c, LongType()) for c in COUNTS]))
def _text_counts(text: pa.Array) -> pa.Array:
    counts = [text_counts(t) for part in slices(text) for t in part.to_pylist()]
    columns = zip(*counts, strict=True) if counts else [[] for _ in COUNTS]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(COUNTS))


# Said to vary, so that Spark counts each text once, not once per use.
_counts = _text_counts.asNondeterministic()


def _measures(counts: Column) -> dict[str, Column]:
    return {
        "marks": counts["n_marks"] / F.greatest(counts["word_chars"], F.lit(1)),
        "echoes": counts["n_echoes"] / F.greatest(counts["n_words"], F.lit(1)),
    }


def base_failed(counts: Column) -> Column:
    """Too short, or more than 30% of the words in repeated passages."""
    return (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > 30 * counts["n_words"]
    )


def quality_sketch(docs: DataFrame, text_col="text", lang_col="lang", source_col="source") -> DataFrame:
    """Documents per (lang, source, measure, bucket) among those that pass the
    base rules. Sketches of several tables merge by union: readers add up."""
    rows = docs.select(
        F.col(lang_col).alias("lang"), F.col(source_col).alias("source"), _counts(text_col).alias("c")
    ).filter(~base_failed(F.col("c")))
    measures = F.array(
        *[
            F.struct(
                F.lit(name).alias("measure"),
                F.when(value > 1e-6, F.ceil(F.log(value) / BUCKET)).alias("bucket"),
            )
            for name, value in _measures(F.col("c")).items()
        ]
    )
    return (
        rows.select("lang", "source", F.explode(measures).alias("m"))
        .groupBy("lang", "source", "m.measure", "m.bucket")
        .agg(F.count(F.lit(1)).alias("docs"))
    )


def _quantiles(sketch: DataFrame, group: list[str], shares: list[float]) -> DataFrame:
    """One row per group and measure; ``at`` has the bucket that each share of
    the group's documents reaches."""
    own = Window.partitionBy(*group, "measure")
    merged = sketch.groupBy(*group, "measure", "bucket").agg(F.sum("docs").alias("docs"))
    return (
        merged.withColumn("below", F.sum("docs").over(own.orderBy("bucket")))
        .withColumn("n", F.sum("docs").over(own))
        .groupBy(*group, "measure")
        .agg(F.array(*[F.min(F.when(F.col("below") >= x * F.col("n"), F.col("bucket"))) for x in shares]).alias("at"))
    )


def _add_typical(sketch: DataFrame, group: list[str], wider: DataFrame, shared: list[str]) -> DataFrame:
    """``sketch`` with TYPICAL more documents in each group, spread evenly over
    those of the wider group that has the same ``shared`` columns."""
    typical = _quantiles(wider, shared, [(i + 0.5) / TYPICAL for i in range(TYPICAL)])
    same = F.lit(True)
    for name in shared:
        typical = typical.withColumnRenamed(name, f"_{name}")
        same = same & F.col(name).eqNullSafe(F.col(f"_{name}"))
    added = sketch.select(*group).distinct().join(F.broadcast(typical), same)
    columns = [*group, "measure", "bucket", "docs"]
    return sketch.select(*columns).unionByName(
        added.select(*group, "measure", F.explode("at").alias("bucket"), F.lit(1).alias("docs"))
    )


def thresholds(sketch: DataFrame) -> DataFrame:
    """One row per (lang, source) with the limit of each measure: the median
    plus seven times its distance from the lower quartile, and at least the
    measure's least distance above the median. Where values lie evenly around
    the median, that is three times the distance between the quartiles above
    the upper one. The upper half has no say, as it may be junk.

    The sketch is read several times, so it should be stored.
    """
    sketch = sketch.withColumn("bucket", F.coalesce("bucket", F.lit(NEAR_ZERO)))
    by_lang = sketch.groupBy("lang", "measure", "bucket").agg(F.sum("docs").alias("docs"))
    by_lang = _add_typical(by_lang, ["lang"], by_lang, [])
    group = ["lang", "source"]
    quartiles = _quantiles(_add_typical(sketch, group, by_lang, ["lang"]), group, [0.25, 0.5])
    low, middle = (F.exp(F.col("at")[i] * BUCKET) for i in range(2))
    least = F.create_map(*[F.lit(x) for pair in MEASURES.items() for x in pair])
    limit = middle + F.greatest(7 * (middle - low), least[F.col("measure")])
    return quartiles.groupBy(F.col("lang").alias("_lang"), F.col("source").alias("_source")).agg(
        F.struct(*[F.max(F.when(F.col("measure") == m, limit)).alias(m) for m in MEASURES]).alias("_limits")
    )


def judge_quality(docs: DataFrame, text_col="text", lang_col="lang", source_col="source") -> DataFrame:
    """``docs`` with a struct column ``quality``: the counts of its text,
    ``base_failed`` and ``kept``.

    The texts are read twice, once for the sketches and once to judge, and
    never shuffled. Null and empty texts fail for want of words. Null
    languages and sources are groups of their own. Repeated rows are judged
    alike, each by itself. A group in which every document fails the base
    rules has no limits and needs none. A column already named ``quality`` is
    replaced.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    limits = thresholds(quality_sketch(docs, text_col, lang_col, source_col).checkpoint()).checkpoint()
    groups = limits.count()
    if groups <= MOST_BROADCAST:
        limits = F.broadcast(limits)
    judged = docs.withColumn("_counts", _counts(text_col)).join(
        limits,
        F.col(lang_col).eqNullSafe(F.col("_lang")) & F.col(source_col).eqNullSafe(F.col("_source")),
        "left",
    )
    usual = F.lit(True)
    for name, value in _measures(F.col("_counts")).items():
        usual = usual & F.coalesce(value <= F.col("_limits")[name], F.lit(True))
    failed = base_failed(F.col("_counts"))
    verdict = F.struct("_counts.*", failed.alias("base_failed"), (~failed & usual).alias("kept"))
    return judged.withColumn("quality", verdict).drop("_counts", "_lang", "_source", "_limits")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    judged = judge_quality(read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang", "source"))
    return judged.select(
        "doc_id",
        *[f"quality.{c}" for c in COUNTS[:5]],
        "quality.base_failed",
        "quality.kept",
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their columns unchanged."""
    wrapped = docs.select(F.struct(*docs.columns).alias("doc"), "text", "lang", "source")
    return judge_quality(wrapped).filter("quality.kept").select("doc.*")
