"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint sums up the hashes of its word shingles; documents
that share most of their text have fingerprints that differ in few bits. To
find them without comparing all pairs, fingerprints meet at anchor points (see
``covering``). A fingerprint that meets no other has no near copy. The others
are grouped, whatever their anchors, by the points around them: two
fingerprints are within the distance exactly when they surround a common
point. A point has at most 65 fingerprints around it at distance 2, so
thousands of near copies make no large group and no list of all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvbatch.llm.arrow import map_batches
from kvbatch.llm.components import components
from kvbatch.llm.covering import anchors_within, points_around
from kvbatch.sources.tables import read_table
from kvbatch.sources.workspace import ensure_checkpoint_dir


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of a whole text: a bit is 1 if it is set in over half of
    the hashes of its shingles. Texts with fewer words are one shingle; texts
    without words have fingerprint 0."""
    words = (text or "").encode().lower().split()  # ASCII letters and white space only
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [
            digest(line[a:b], seed)
            for a, b in zip(starts.tolist(), ends[width - 1 :].tolist(), strict=False)
        ],
        "<u8",
    )
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    set_bits = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(set_bits, bitorder="little").view("<u8")[0])


def _fingerprints(batch: pa.RecordBatch, shingle: int) -> dict:
    prints = np.array([fingerprint(t, shingle) for t in batch["text"].to_pylist()], np.uint64)
    return {"doc_id": batch["doc_id"], "print": pa.array(prints.view(np.int64))}


def _to_anchors(batch: pa.RecordBatch, reach: int) -> dict:
    prints = batch["print"].to_numpy().view(np.uint64)
    owners, anchors = anchors_within(prints, reach)
    return {"anchor": pa.array(anchors.view(np.int64)), "print": pa.array(prints[owners].view(np.int64))}


def _to_points(batch: pa.RecordBatch, reach: int) -> dict:
    prints = batch["print"].to_numpy().view(np.uint64)
    points = points_around(prints, reach)
    return {
        "point": pa.array(points.ravel().view(np.int64)),
        "print": pa.array(np.repeat(prints, points.shape[1]).view(np.int64)),
    }


def fingerprint_links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column ``print``) that join
    all those within ``distance`` bits, directly or through others that are.

    ``distance`` is even, so that a point halfway exists.
    """
    if distance % 2:
        raise ValueError("distance must be even")
    reach = distance // 2
    placed = map_batches(prints, lambda b: _to_anchors(b, reach), "anchor long, print long")
    met = placed.groupBy("anchor").agg(F.min("print").alias("low"), F.max("print").alias("high"))
    near = placed.join(met.filter("low < high"), "anchor", "left_semi").select("print").distinct()
    around = map_batches(near, lambda b: _to_points(b, reach), "point long, print long")
    least = around.groupBy("point").agg(F.min("print").alias("b"), F.collect_set("print").alias("all"))
    return least.filter(F.size("all") > 1).select(F.explode("all").alias("a"), "b").filter("a != b")


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: doc_id, print (the fingerprint as a signed
    long) and component_id, the smallest document id reachable over links.

    Null, empty and blank texts have fingerprint 0 and link like any other.
    Rows without an id take part; a group of only such rows has a null
    component. Repeated rows are repeated. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    marked = map_batches(rows, lambda b: _fingerprints(b, shingle), "doc_id long, print long").checkpoint()
    distinct = marked.groupBy("print").agg(F.min("doc_id").alias("first"))
    linked = components(fingerprint_links(distinct.select("print"), distance))
    classes = distinct.join(linked, distinct["print"] == linked["node"], "left").select(
        "print", "first", F.coalesce("component", "print").alias("class")
    )
    lowest = classes.groupBy("class").agg(F.min("first").alias("component_id"))
    return marked.join(classes.join(lowest, "class").select("print", "component_id"), "print")


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_first_copies(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest
    id, with its columns unchanged. Rows without an id cannot be told apart
    by it and stay; rows that share an id are one document."""
    groups = near_duplicate_groups(docs)
    copies = groups.filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
