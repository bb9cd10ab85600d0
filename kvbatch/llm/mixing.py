"""Mix sources to target weights by taking whole documents zero or more times.

A source with target t and size s should take each of its documents t / s
times. The whole part is taken outright; the fraction is a probability that
must become 0 or 1. Pivotal rounding decides documents in pairs: mass moves
from one to the other, in proportion to their sizes, until one of them is
settled. The expected copies of each document and the taken words of the pair
stay the same, so a source ends within half a document of its target.

Documents are rounded in groups of about a thousand; each group passes on the
one document it could not settle, and groups of groups settle those, up to one
per source. A hot source has more groups, not larger ones.
"""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kvbatch.sources.tables import read_table
from kvbatch.sources.workspace import ensure_checkpoint_dir

GROUP = 1000
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2.0


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share=SHARE, weights=WEIGHTS, most=MOST_COPIES) -> DataFrame:
    """One row per source with its size, documents and target.

    Sources in code point order, null last, get ``weights`` in turn and split
    ``share`` of all words in proportion. No target exceeds ``most`` times the
    source; what is over goes to the others by weight. With sources ordered by
    the level at which each is full, one pass finds the common level.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (nth % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    filling = Window.orderBy("full_at", "nth")
    cap = F.col("source_size") * F.lit(float(most))
    levels = (
        sources.select("*", nth.alias("nth"), weight.cast("double").alias("weight"))
        .withColumn("full_at", cap / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) * share - (F.sum(cap).over(filling) - cap))
        .withColumn("open", F.sum("weight").over(everything) - (F.sum("weight").over(filling) - F.col("weight")))
        .withColumn("level", F.col("left") / F.col("open"))
    )
    level = F.min_by(
        F.when(F.col("level") < F.col("full_at"), F.col("level")),
        F.when(F.col("level") < F.col("full_at"), F.struct("full_at", "nth")),
    ).over(everything)
    return levels.withColumn("common", level).select(
        "source",
        "source_size",
        "docs",
        F.least(cap, F.coalesce(F.col("common") * F.col("weight"), cap)).alias("target"),
    )


def settle(sizes: list[int], chances: list[float], draw: random.Random, last: bool) -> list[float]:
    """Pivotal rounding of one group: every chance becomes 0 or 1 but one,
    which ``last`` rounds to the nearer."""
    chances = list(chances)
    held = None
    for i, size in enumerate(sizes):
        if not 0.0 < chances[i] < 1.0:
            continue
        if size == 0:  # takes no words either way
            chances[i] = float(draw.random() < chances[i])
            continue
        if held is None:
            held = i
            continue
        ratio = size / sizes[held]
        p, q = chances[held], chances[i]
        up, down = min(1 - p, q * ratio), min(p, (1 - q) * ratio)
        move = up if draw.random() * (up + down) < down else -down
        p, q = p + move, q - move / ratio
        p, q = (round(x) if abs(x - round(x)) < 1e-9 else x for x in (p, q))
        chances[held], chances[i] = float(p), float(q)
        if not 0.0 < p < 1.0:
            held = i if 0.0 < q < 1.0 else None
    if last and held is not None:
        chances[held] = float(chances[held] >= 0.5)
    return chances


SETTLED = "doc_id long, text_key long, source string, size long, copies long, chance double, bucket long"


def _settle_groups(level: DataFrame, seed: int, depth: int, last: bool) -> DataFrame:
    def run(rows: pa.Table) -> pa.Table:
        # Large documents first: what stays open at the end is small.
        rows = rows.sort_by([("size", "descending"), ("doc_id", "ascending"), ("text_key", "ascending")])
        draw = random.Random(f"{seed} {depth} {rows['source'][0]} {rows['bucket'][0]}")
        chances = settle(rows["size"].to_pylist(), rows["chance"].to_pylist(), draw, last)
        return rows.set_column(rows.schema.get_field_index("chance"), "chance", pa.array(chances, pa.float64()))

    return level.groupBy("source", "bucket").applyInArrow(run, SETTLED)


def mix_sources(
    docs: DataFrame,
    share: float = SHARE,
    weights: tuple[int, ...] = WEIGHTS,
    most: float = MOST_COPIES,
    seed: int = 7,
) -> DataFrame:
    """How often the mix takes each document: one row per row of ``docs`` with
    doc_id, text_key, source, size (words), source_size, target and copies.

    Reads doc_id, text and source; other columns are ignored. Null and empty
    texts have size 0 and take part. Null sources are one source, ordered
    last. ``text_key`` is null but for rows without an id, which it tells
    apart. Reruns with the same seed agree.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    sized = docs.select(
        "doc_id",
        F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("text_key"),
        "source",
        word_count(F.col("text")).alias("size"),
    ).checkpoint()
    targets = source_targets(sized, share, weights, most).checkpoint()
    times = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    whole = F.floor(times + 1e-9)
    groups = F.ceil(F.col("docs") / GROUP)
    level = sized.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).select(
        "doc_id",
        "text_key",
        "source",
        "size",
        whole.alias("copies"),
        F.greatest(times - whole, F.lit(0.0)).alias("chance"),
        F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text_key"), groups).alias("bucket"),
    )
    open_groups = -(-(targets.agg(F.max("docs")).first()[0] or 0) // GROUP)
    settled, depth = [], 0
    while True:
        last = open_groups <= 1
        done = _settle_groups(level, seed, depth, last).checkpoint()
        settled.append(done.filter("chance <= 0 or chance >= 1"))
        if last:
            break
        level = done.filter("chance > 0 and chance < 1").withColumn("bucket", F.floor(F.col("bucket") / GROUP))
        open_groups, depth = -(-open_groups // GROUP), depth + 1
    mixed = settled[0]
    for more in settled[1:]:
        mixed = mixed.unionByName(more)
    return mixed.join(
        targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))
    ).select(
        "doc_id",
        "text_key",
        "source",
        "size",
        "source_size",
        "target",
        (F.col("copies") + F.col("chance").cast("long")).alias("copies"),
    )


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the mix takes from every document."""
    mixed = mix_sources(read_table(spark, sf_dir, "documents"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source"
    )


def take_mix(docs: DataFrame) -> DataFrame:
    """``docs`` with each row as often as the mix takes it, columns unchanged.
    Rows that share an id are one document and are taken alike."""
    copies = (
        mix_sources(docs)
        .groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
        .agg(F.max("copies").alias("_copies"))
        .filter("_copies > 0")
    )
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text"))
    taken = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_id")) & key.eqNullSafe(F.col("_key")))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)
