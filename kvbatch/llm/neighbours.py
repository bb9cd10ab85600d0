"""Approximate nearest neighbours by a permutation index.

A vector is represented by its nearest pivots, in order: near vectors see the
pivots in a similar order. The index is cut into blocks of vectors. Within a
block each pivot has an inverted file: the vectors that have it among their
nearest, and at which rank. A query reads the files of its own nearest pivots,
which gives the footrule distance between its order and that of every vector
in them; the closest third of the block is reranked by cosine in double
precision. Each block answers with its few best, and those are merged.

Blocks have a bounded size and are independent tasks, so vectors and queries
meet in blocks and never as a list of pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kvbatch.sources.tables import read_table
from kvbatch.sources.workspace import ensure_checkpoint_dir

PIVOTS = 128
NEAREST_PIVOTS = 32
BLOCK_ROWS = 1024
BLOCK_QUERIES = 4096
#: Vectors that pivots are chosen from, at most about this many.
PIVOT_SAMPLE = 4000
#: Share of a block, and least number of vectors, that cosine reranks.
RERANK, LEAST_RERANK = 0.35, 512


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, so that squares of tiny or huge numbers stay in range.
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def pivot_order(vectors: np.ndarray, pivots: np.ndarray, nearest: int) -> np.ndarray:
    """The numbers of each vector's nearest pivots, nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :nearest]


class InvertedFiles:
    """For each pivot, the vectors near it and its rank among their pivots."""

    def __init__(self, orders: np.ndarray, n_pivots: int):
        self.size, self.nearest = orders.shape
        by_pivot = np.argsort(orders, axis=None, kind="stable")
        self.vectors, self.ranks = np.divmod(by_pivot, self.nearest)
        self.starts = np.searchsorted(orders.ravel()[by_pivot], np.arange(n_pivots + 1))

    def agreement(self, order: np.ndarray) -> np.ndarray:
        """How far each vector's footrule distance to ``order`` lies below
        that of a vector without a common pivot. A pivot missing from one of
        the orders counts as ranked right after its last."""
        total = np.zeros(self.size, np.int64)
        for rank, pivot in enumerate(order.tolist()):
            some = slice(self.starts[pivot], self.starts[pivot + 1])
            total[self.vectors[some]] += 2 * (self.nearest - np.maximum(self.ranks[some], rank))
        return total


def search_block(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, pivots: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best ``k`` of the block for each query: query, vector, cosine."""
    by_id = np.argsort(ids, kind="stable")  # among equals smaller ids come first
    ids, vectors = ids[by_id], _unit(vectors[by_id])
    queries = _unit(queries)
    nearest = min(NEAREST_PIVOTS, len(pivots))
    files = InvertedFiles(pivot_order(vectors, pivots, nearest), len(pivots))
    n = len(ids)
    rerank = min(n, max(LEAST_RERANK, k + 1, int(RERANK * n)))
    found = []
    for query_id, query, order in zip(query_ids, queries, pivot_order(queries, pivots, nearest), strict=True):
        ranked = files.agreement(order) * n + np.arange(n - 1, -1, -1)
        some = np.sort(np.argpartition(-ranked, rerank - 1)[:rerank])
        some = some[ids[some] != query_id]
        cosine = (vectors[some] * query).sum(axis=1)
        best = np.lexsort((ids[some], -cosine))[:k]
        found.append((np.full(len(best), query_id), ids[some][best], cosine[best]))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def choose_pivots(vectors: DataFrame, rows: int) -> np.ndarray:
    """Pivots from a bounded sample of the distinct vectors, by hash."""
    mark = F.xxhash64("vector")
    share = max(1, rows // PIVOT_SAMPLE)
    sample = vectors.filter(F.pmod(mark, F.lit(share)) == 0).select("vector").distinct()
    chosen = sample.orderBy(mark).limit(PIVOTS).collect()
    if not chosen:  # few distinct vectors, none of them in the sample
        chosen = vectors.select("vector").limit(1).collect()
    return _unit(np.array([r.vector for r in chosen], np.float64))


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """For each query its ``k`` nearest vectors by cosine, itself left out:
    query_id, rank (from 1), vec_id, score. Equal scores rank smaller ids
    first.

    Null vectors, null ids, vectors of zeros and those with null or non-finite
    components take no part; nor do vectors of another length than most. With
    fewer than k candidates all are returned. Other columns are ignored.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)

    def usable(rows: DataFrame) -> DataFrame:
        vector = F.col("vector")
        finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        return rows.select(
            F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")
        ).filter(F.col("id").isNotNull() & vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0))

    index, asked = usable(vectors), usable(queries)
    lengths = index.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").limit(1).collect()
    if not lengths:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    same_length = F.size("vector") == lengths[0].length
    rows, index, asked = lengths[0]["count"], index.filter(same_length), asked.filter(same_length)
    pivots = choose_pivots(index, rows)
    blocks = -(-rows // BLOCK_ROWS)
    query_blocks = max(1, -(-asked.count() // BLOCK_QUERIES))

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Each row in one block of its own, once for each block of the other side."""
        return df.select(
            "id",
            "vector",
            F.pmod(F.xxhash64("id", "vector"), F.lit(own_blocks)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))).alias(other),
        )

    def search(block: pa.Table, some: pa.Table) -> pa.Table:
        none = np.zeros(0, np.int64)
        found = (none, none, none.astype(np.float64))
        if block.num_rows and some.num_rows:
            found = search_block(
                block["id"].to_numpy(), _matrix(block["vector"]), some["id"].to_numpy(), _matrix(some["vector"]), pivots, k
            )
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    keys = ("block", "query_block")
    answers = (
        dealt(index, "block", blocks, "query_block", query_blocks)
        .groupBy(*keys)
        .cogroup(dealt(asked, "query_block", query_blocks, "block", blocks).groupBy(*keys))
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return answers.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 50 == 0))
