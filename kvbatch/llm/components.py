"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvbatch.sources.workspace import ensure_checkpoint_dir


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the smallest one around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    around = links.join(least, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return around.unionByName(least.select("a", F.col("low").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that occurs in ``links`` (two columns
    a, b of one orderable type); the component is its smallest node.

    Each round lets every node point at the smallest node it can see, which
    halves long chains. Rounds end when a round changes nothing. Each result
    is checkpointed, so a lost executor costs one round at most. Nodes with
    very many links are combined per task before they are shuffled.
    """
    ensure_checkpoint_dir(links.sparkSession)
    stars = (
        links.filter("a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    size = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before = stars.agg(size).first()
    while True:
        stars = _small_star(_large_star(stars)).distinct().checkpoint()
        now = stars.agg(size).first()
        if now == before:
            break
        before = now
    roots = stars.select(F.col("b").alias("node")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.withColumn("component", F.col("node"))
    )
