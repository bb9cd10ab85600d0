"""Shards of near-equal bytes through fixed virtual slots.

Records are hashed into thousands of slots, once and for all. A small table
maps slots to shards; to rebalance, only that table is edited, and only the
records of the slots that move change their shard. Everything here is
DataFrame functions.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kvbatch.sources.tables import read_table
from kvbatch.sources.workspace import ensure_checkpoint_dir, fresh_dir

SLOTS = 8192
#: Bytes that a record takes besides its text.
OVERHEAD = 16


def slot_of(doc_id: Column, text: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a record. The text takes part, so that rows which
    share an id, or have none, spread over slots."""
    return F.pmod(F.xxhash64(doc_id, text), F.lit(slots)).cast("int")


def assign_slots(slot_bytes: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """Map every slot to a shard (columns slot, shard).

    ``slot_bytes`` has slot and bytes. Slots stay in the shard that
    ``current`` gives them while that shard is within its fair share, largest
    first; the others go, largest first, to the shard with the fewest bytes.
    Empty slots are dealt in turn, so that records to come spread evenly.
    The table has one row per slot, a fixed number, whatever the data.
    """
    empty = slot_bytes.filter("bytes = 0").select("slot", (F.col("slot") % shards).alias("shard"))
    slot_bytes = slot_bytes.filter("bytes > 0")
    if current is None:
        placed = slot_bytes.withColumn("shard", F.lit(None).cast("int"))
    else:
        placed = slot_bytes.join(current.select("slot", "shard"), "slot", "left")
    largest = Window.partitionBy("shard").orderBy(F.desc("bytes"), "slot")
    fair = F.sum("bytes").over(Window.partitionBy()) / shards
    fits = (F.sum("bytes").over(largest) <= fair) & (F.col("shard") < shards)
    placed = placed.withColumn("kept", F.when(fits, F.col("shard")))
    slots = placed.agg(
        F.sort_array(
            F.collect_list(F.struct("bytes", "slot", "kept")), asc=False
        ).alias("slots")
    )
    # Slots that stay come first, so that the rest is dealt over their loads.
    ordered = F.concat(
        F.filter("slots", lambda s: s["kept"].isNotNull()), F.filter("slots", lambda s: s["kept"].isNull())
    )
    start = F.struct(
        F.transform(
            F.sequence(F.lit(0), F.lit(shards - 1)),
            lambda i: F.struct(F.lit(0).cast("long").alias("load"), i.alias("shard")),
        ).alias("loads"),
        F.array().cast("array<int>").alias("chosen"),
    )

    def deal(state: Column, slot: Column) -> Column:
        shard = F.coalesce(slot["kept"], F.array_min(state["loads"])["shard"])
        loads = F.transform(
            state["loads"],
            lambda x: F.struct(
                (x["load"] + F.when(x["shard"] == shard, slot["bytes"]).otherwise(0)).alias("load"),
                x["shard"].alias("shard"),
            ),
        )
        return F.struct(loads.alias("loads"), F.array_append(state["chosen"], shard).alias("chosen"))

    dealt = slots.select(ordered.alias("slots")).select(
        F.arrays_zip("slots", F.aggregate("slots", start, deal, lambda s: s["chosen"]).alias("shard")).alias("m")
    )
    return dealt.select(F.explode("m").alias("m")).select("m.slots.slot", "m.shard").unionByName(empty)


def latest_map(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest version of a stored slot map (slot, shard, shards, version), None
    before the first."""
    try:
        versions = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    newest = versions.agg(F.max("version")).first()[0]
    return versions.filter(F.col("version") == newest)


def _slot_bytes(docs: DataFrame, slots: int) -> DataFrame:
    """Bytes of every slot, 0 where it has no records."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + OVERHEAD
    own = docs.groupBy(slot_of(F.col("doc_id"), F.col("text"), slots).alias("slot")).agg(F.sum(size).alias("bytes"))
    every = docs.sparkSession.range(slots).select(F.col("id").cast("int").alias("slot"))
    return every.join(own, "slot", "left").select("slot", F.coalesce("bytes", F.lit(0)).alias("bytes"))


def rebalance(docs: DataFrame, shards: int, map_path: str, slots: int = SLOTS) -> DataFrame:
    """Store a new version of the slot map, edited so that ``docs`` fill ``shards``
    shards evenly, and return it. Earlier versions stay readable. Only the records of
    slots that change their shard have to move."""
    current = latest_map(docs.sparkSession, map_path)
    version = 1 if current is None else current.first().version + 1
    edited = assign_slots(_slot_bytes(docs, slots), shards, current)
    edited = edited.withColumns({"shards": F.lit(shards), "version": F.lit(version)})
    edited.coalesce(1).write.mode("append").parquet(map_path)
    return latest_map(docs.sparkSession, map_path)


def place_records(docs: DataFrame, shards: int, map_path: str, slots: int = SLOTS) -> DataFrame:
    """One row per row of ``docs``: doc_id, size (UTF-8 bytes of the text and
    a fixed overhead), text_crc32, virtual_slot, shard and place, the row's
    number within its shard from 0.

    Follows the newest slot map under ``map_path``. Only where there is none yet, or
    one for another number of shards, a new version is stored first
    (:func:`rebalance`). Null texts have no
    bytes and checksum 0. Repeated rows get places of their own. An empty
    table gives an empty result. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    slot_map = latest_map(docs.sparkSession, map_path)
    if slot_map is None or slot_map.first().shards != shards:
        slot_map = rebalance(docs, shards, map_path, slots)
    rows = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + OVERHEAD).cast("long").alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"),
        slot_of(F.col("doc_id"), F.col("text"), slots).alias("slot"),
    ).checkpoint()
    loads = rows.groupBy("slot").agg(F.count(F.lit(1)).alias("rows"))
    in_shard = Window.partitionBy("shard").orderBy("slot")
    bases = loads.join(slot_map, "slot").select(
        "slot", "shard", (F.sum("rows").over(in_shard) - F.col("rows")).alias("base")
    )
    in_slot = Window.partitionBy("slot").orderBy("doc_id", "text_crc32", "size")
    # One row per slot, a fixed number: safe to broadcast.
    return (
        rows.withColumn("nth", F.row_number().over(in_slot) - 1)
        .join(F.broadcast(bases), "slot")
        .select(
            "doc_id",
            "size",
            "text_crc32",
            "shard",
            (F.col("base") + F.col("nth")).alias("place"),
            F.col("slot").alias("virtual_slot"),
        )
    )


def write_shards(docs: DataFrame, map_path: str, path: str, slots: int = SLOTS) -> None:
    """Write ``docs`` to one folder per shard under ``path``, by the newest slot map.
    The folders are named 'shard=N', or with more underscores in front where ``docs``
    has a column of that name."""
    name = "shard"
    while name in docs.columns:
        name = f"_{name}"
    newest = latest_map(docs.sparkSession, map_path).select(F.col("slot").alias("_of_map"), F.col("shard").alias(name))
    placed = docs.withColumn("_of_row", slot_of(F.col("doc_id"), F.col("text"), slots))
    placed = placed.join(F.broadcast(newest), F.col("_of_row") == F.col("_of_map")).drop("_of_row", "_of_map")
    placed.write.partitionBy(name).parquet(path)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes."""
    placed = place_records(read_table(spark, sf_dir, "documents"), 40, fresh_dir(spark, "slot-map"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )
