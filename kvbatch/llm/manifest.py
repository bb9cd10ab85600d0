"""Merkle manifest of a dataset, with a version of the tree for every change.

Each document is a leaf: a digest of its columns. Per language, runs of eight
neighbouring nodes are hashed into one node until a single one is left, the
subroot; the subroots are hashed in the same way into the root. One short string
thus stands for the whole dataset.

The tree is persistent: changing a document never rewrites it. The change makes
a version that copies only the nodes from the leaf up to the root and shares all
others. Runs of eight are aligned, so the copy within a run needs nothing but the
run; each run hands its siblings down to the leaves below, which carry the version
on through the upper levels in parallel.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvbatch.operators.positions import with_positions
from kvbatch.sources.tables import read_table
from kvbatch.sources.workspace import ensure_checkpoint_dir

FAN = 8
#: Up to so many languages, their sizes are broadcast; beyond it Spark joins.
MOST_BROADCAST = 200_000
NO_SIDES = "cast(array() as array<struct<left:string,right:string>>)"


def leaf_digest(text: str | Column = "text") -> Column:
    """SHA-256 of doc_id, source, lang, n_chars and the text. Every value is
    written behind its length, and null as '-', so that no two rows read alike."""
    columns = [F.col(c).cast("string") for c in ("doc_id", "source", "lang", "n_chars")]
    columns.append(F.col(text) if isinstance(text, str) else text)
    written = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in columns]
    return F.sha2(F.concat(*written), 256)


def _levels(nodes: int) -> int:
    """Levels above so many nodes until one is left."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // FAN), levels + 1
    return levels


def _add_sides(nodes: DataFrame, levels: int, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``nodes`` (tree, total, pos, digest and others) with ``sides``: per level
    up to the root, the siblings left and right of the node's ancestor.

    ``total`` is the tree's number of nodes on this level. A tree that is down to
    one node waits for the larger ones; ``finish`` then adds what lies above.
    """
    if levels == 0:
        return finish(nodes)
    own = [c for c in nodes.columns if c not in ("tree", "total")]
    runs = (
        nodes.groupBy("tree", F.floor(F.col("pos") / FAN).alias("run"))
        .agg(F.sort_array(F.collect_list(F.struct("pos", *[c for c in own if c != "pos"]))).alias("members"), F.max("total").alias("total"))
        .withColumn("digests", F.col("members.digest"))
        .checkpoint()
    )
    alone = F.col("total") == 1
    parents = runs.select(
        "tree",
        F.ceil(F.col("total") / FAN).alias("total"),
        F.col("run").alias("pos"),
        F.when(alone, F.col("digests")[0]).otherwise(F.sha2(F.array_join("digests", ""), 256)).alias("digest"),
    )
    above = _add_sides(parents, levels - 1, finish).select("tree", F.col("pos").alias("run"), "sides", "subroot", "root")
    side = F.struct(
        F.array_join(F.slice("digests", 1, F.col("i")), "").alias("left"),
        F.array_join(F.slice("digests", F.col("i") + 2, FAN), "").alias("right"),
    )
    return (
        runs.join(above, ["tree", "run"])
        .select("tree", "total", "digests", "sides", "subroot", "root", F.posexplode("members").alias("i", "member"))
        .select(
            "tree",
            *[f"member.{c}" for c in own],
            F.when(alone, F.col("sides")).otherwise(F.concat(F.array(side), F.col("sides"))).alias("sides"),
            "subroot",
            "root",
        )
    )


def _join_subroots(subroots: DataFrame) -> DataFrame:
    """The tree over the subroots, in the order of their languages."""
    placed = with_positions(subroots.select(F.col("tree").alias("of"), "digest"), ["of"])
    trees = placed.count()
    nodes = placed.select(
        F.lit("").alias("tree"), F.lit(trees).alias("total"), (F.col("pos") - 1).alias("pos"), "digest", "of"
    )
    top = _add_sides(
        nodes,
        _levels(trees),
        lambda root: root.withColumns(
            {"sides": F.expr(NO_SIDES), "subroot": F.lit(None).cast("string"), "root": F.col("digest")}
        ),
    )
    above = top.select(F.col("of").alias("tree"), "sides", F.col("digest").alias("subroot"), "root")
    return subroots.join(above, "tree")


def _copied_nodes(leaf: Column, sides: Column) -> Column:
    """The nodes that a version with this leaf has of its own, up to its root."""
    return F.aggregate(
        sides,
        F.array(leaf),
        lambda nodes, side: F.array_append(
            nodes, F.sha2(F.concat(side["left"], F.element_at(nodes, -1), side["right"]), 256)
        ),
    )


def dataset_manifest(docs: DataFrame, changed_text: Column | None = None) -> DataFrame:
    """One row per row of ``docs``: doc_id, leaf, subroot, root, sides (the proof:
    per level, the siblings on the left and on the right, each joined to one
    string) and version, the nodes of the tree version in which this document alone
    has ``changed_text``, from its leaf to its root. Without ``changed_text``, the
    version repeats the original nodes.

    Leaves ascend by doc_id within their language, nulls first. Rows that share an
    id follow the order of their digests; repeated rows are leaves of their own. An
    empty table gives an empty result. Columns other than doc_id, source, lang,
    n_chars and text are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    changed = leaf_digest("text" if changed_text is None else changed_text)
    # '' stands for no language and comes before '=' and any name.
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), "doc_id", leaf_digest().alias("digest"), changed.alias("changed")).checkpoint()
    totals = leaves.groupBy("tree").agg(F.count(F.lit(1)).alias("total")).checkpoint()
    trees, largest = totals.agg(F.count(F.lit(1)), F.max("total")).first()
    placed = with_positions(leaves, ["doc_id", "digest"], part_by=["tree"]).withColumn("pos", F.col("pos") - 1)
    nodes = placed.join(F.broadcast(totals) if trees <= MOST_BROADCAST else totals, "tree")
    return _add_sides(nodes, _levels(largest or 0), _join_subroots).select(
        "doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        "sides",
        _copied_nodes(F.col("changed"), F.col("sides")).alias("version"),
    )


def document_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Proof of every document against the root. A third of the documents, drawn by
    the checksum of their id, are checked with their text in lower case, which must
    show wherever that changes a letter."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    drawn = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    changed = F.when(drawn, F.translate("text", letters, letters.lower())).otherwise(F.col("text"))
    proofs = dataset_manifest(read_table(spark, sf_dir, "documents"), changed)
    siblings = F.array_join(F.transform("sides", lambda side: F.concat(side["left"], side["right"])), "")
    found = F.element_at("version", -1)
    return proofs.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        found.alias("folded_root"),
        (found == F.col("root")).alias("verified"),
    )
