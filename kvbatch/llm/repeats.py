"""Removal of passages that repeat earlier text, word for word.

Of every window of ``width`` words that occurs more than once in the corpus, only
the first occurrence stays. Comparing all windows would multiply the corpus, so each
window is first named by the symbols inside it (see ``recompression``), which it
shares with its neighbours: one name for several windows. A name that occurs once
rules all its windows out. What the shared names reveal is then verified by the words
themselves: as a whole stretch, where a name has the same words around it everywhere,
and window by window, where it has not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kvbatch.llm.arrow import lists, map_batches, slices
from kvbatch.llm.recompression import Stretches, inner_symbols
from kvbatch.sources.tables import read_table
from kvbatch.sources.workspace import ensure_checkpoint_dir

WIDTH = 20
#: Bits of the filters that tell tasks which names are shared. They keep this size
#: whatever the data; when they fill up, more text is verified, never less.
FILTER_BITS = 27
CHUNK_BITS = 16
#: Names are compared by their first 40 bits. Those that agree in them by chance are
#: verified like shared ones.
NAME_BITS = np.uint64(0xFFFFFFFFFF000000)
#: Up to so many repeated passages, those go to the texts; beyond it Spark joins both.
MOST_BROADCAST = 2_000_000
FACTORS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        found = self[word] = xxhash.xxh64_intdigest(word, 42)
        return found


class _Stretch:
    """Several documents in a row, in the order of their ids, and their windows:
    neighbouring windows that share a name form one group (from ``start`` up to
    ``end``, counted in windows)."""

    def __init__(self, part: pa.RecordBatch, table: _WordHashes, width: int):
        keys = zip(part["doc_id"].to_pylist(), part["print"].to_pylist(), strict=True)
        # Rows that repeat id and text are one document.
        place = {(doc_id is not None, doc_id or 0, text): i for i, (doc_id, text) in enumerate(keys)}
        part = part.take(pa.array([place[k] for k in sorted(place)], pa.int64()))
        texts = [(t or "").encode().split() for t in part["text"].to_pylist()]
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.words = np.fromiter((table[w] for t in texts for w in t), np.uint64, int(lengths.sum()))
        self.part, self.width = part, width
        self.first_word = np.cumsum(lengths) - lengths
        self.start = self.end = np.zeros(0, np.int64)
        if len(self.words) < width:
            return
        names, places = inner_symbols(self.words, width)
        doc = np.repeat(np.arange(len(texts)), lengths)
        whole = np.flatnonzero(doc[: len(names)] == doc[width - 1 :])
        if not len(whole):
            return
        names, places = names[whole], places[whole]
        heads = (names[1:] != names[:-1]) | (places[1:] != places[:-1]) | (np.diff(whole) > 1)
        heads = np.concatenate([[0], np.flatnonzero(heads) + 1])
        self.start, self.names = whole[heads], names[heads]
        self.end = whole[np.append(heads[1:], len(whole)) - 1] + 1
        self.doc = doc[self.start]
        self.hashes = [Stretches(self.words, f).hashes for f in FACTORS]


def _names(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Names, and hashes of the words around each."""
    table = _WordHashes()
    for batch in batches:
        for part in slices(batch, 4e6):
            own = _Stretch(part, table, width)
            if len(own.start):
                around = own.hashes[0](own.start, own.end + width - 1)
                names = own.names & NAME_BITS
                yield pa.RecordBatch.from_pydict(
                    {"name": pa.array(names.view(np.int64)), "around": pa.array(around.view(np.int64))}
                )


def _in_filter(bits: np.ndarray, names: np.ndarray) -> np.ndarray:
    at = names >> np.uint64(64 - FILTER_BITS)
    return (bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _suspects(batches: Iterator[pa.RecordBatch], width: int, shared: np.ndarray, mixed: np.ndarray):
    """Stretches that may occur elsewhere: a hash of their words (a, b), and where
    they are: ``windows`` windows from word ``start`` of the document.

    Copies within a batch are told apart here (``later``), so that a passage found
    everywhere makes one row a batch to be compared, not one for each copy.
    """
    table = _WordHashes()
    for batch in batches:
        for part in slices(batch, 4e6):
            own = _Stretch(part, table, width)
            if not len(own.start):
                continue
            found = np.flatnonzero(_in_filter(shared, own.names))
            single = _in_filter(mixed, own.names[found])
            start, end, doc = own.start[found], own.end[found], own.doc[found]
            count = np.where(single, end - start, 1)
            again = np.repeat(np.arange(len(found)), count)
            nth = np.arange(len(again)) - np.repeat(np.cumsum(count) - count, count)
            start, doc, single = start[again] + nth, doc[again], single[again]
            end = np.where(single, start + 1, end[again])
            a, b = (h(start, end + width - 1) for h in own.hashes)
            b = (b >> np.uint64(32)).astype(np.uint32)  # 96 bits in all
            windows = end - start
            order = np.lexsort((start, windows, b, a))
            equal = [x[order][1:] == x[order][:-1] for x in (a, b, windows)]
            later = np.zeros(len(a), bool)  # rows stay in the order of the text, which packs well
            later[order[1:]] = equal[0] & equal[1] & equal[2]
            rows = own.part.select(["doc_id", "print"]).take(pa.array(doc))
            yield pa.RecordBatch.from_pydict(
                {
                    # Copies known as such need no partner: a key of their own spreads them.
                    "a": pa.array(np.where(later, a + start.astype(np.uint64) * np.uint64(FACTORS[1]), a).view(np.int64)),
                    "b": pa.array(b.view(np.int32)),
                    "later": pa.array(later),
                    "doc_id": rows["doc_id"],
                    "print": rows["print"],
                    "start": pa.array(start - own.first_word[doc]),
                    "windows": pa.array(windows),
                }
            )


def _packed(bits: pa.ListScalar) -> bytes:
    flags = np.zeros(1 << CHUNK_BITS, np.uint8)
    flags[bits.values.to_numpy()] = 1
    return np.packbits(flags, bitorder="little").tobytes()


def _pack_chunks(batch: pa.RecordBatch) -> dict:
    packed = {name: pa.array(map(_packed, batch[name]), pa.binary()) for name in ("shared", "mixed")}
    return {"chunk": batch["chunk"], **packed}


def _filters_of(names: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Two filters with a bit for every possible start of a name: set for those in
    ``names``, and for those among them that are ``mixed``."""
    start = F.shiftrightunsigned("name", 64 - FILTER_BITS)
    bit = start.bitwiseAND((1 << CHUNK_BITS) - 1)
    chunks = names.groupBy(F.shiftright(start, CHUNK_BITS).alias("chunk")).agg(
        F.collect_set(bit).alias("shared"), F.collect_set(F.when(F.col("mixed"), bit)).alias("mixed")
    )
    size = 1 << (CHUNK_BITS - 3)
    shared, mixed = (np.zeros(1 << (FILTER_BITS - 3), np.uint8) for _ in range(2))
    for row in map_batches(chunks, _pack_chunks, "chunk long, shared binary, mixed binary").toLocalIterator():
        own = slice(row.chunk * size, (row.chunk + 1) * size)
        shared[own], mixed[own] = np.frombuffer(row.shared, np.uint8), np.frombuffer(row.mixed, np.uint8)
    return shared, mixed


def _merge_cuts(batch: pa.RecordBatch, width: int) -> dict:
    """The windows found in a document as passages that don't touch (start, end)."""
    starts, ends, lengths = [], [], []
    for found in batch["found"]:
        start, windows = (found.values.field(name).to_numpy() for name in ("start", "windows"))
        order = np.argsort(start, kind="stable")
        start = start[order]
        end = np.maximum.accumulate(start + windows[order] + width - 1)
        apart = np.flatnonzero(start[1:] > end[:-1])
        starts.append(start[np.append(0, apart + 1)])
        ends.append(end[np.append(apart, len(end) - 1)])
        lengths.append(len(apart) + 1)
    none = [np.zeros(0, np.int64)]
    return {
        "_id": batch["_id"],
        "_print": batch["_print"],
        "starts": lists(np.concatenate(starts + none), np.array(lengths, np.int64)),
        "ends": lists(np.concatenate(ends + none), np.array(lengths, np.int64)),
    }


def _cut(batch: pa.RecordBatch) -> dict:
    n_words, n_removed, kept = [], [], []
    for text, starts, ends in zip(*(batch[c].to_pylist() for c in ("text", "starts", "ends")), strict=True):
        words = (text or "").encode().split()
        stays = np.ones(len(words), bool)
        for start, end in zip(starts or (), ends or (), strict=True):
            stays[start:end] = False
        n_words.append(len(words))
        n_removed.append(len(words) - int(stays.sum()))
        kept.append(b" ".join(w for w, s in zip(words, stays.tolist(), strict=True) if s).decode())
    return {
        "doc_id": batch["doc_id"],
        "n_words": pa.array(n_words, pa.int64()),
        "n_removed": pa.array(n_removed, pa.int64()),
        "kept": pa.array(kept, pa.string()),
    }


def remove_repeats(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_removed and ``kept``, the words
    that stay, joined by spaces.

    A word goes if a window of ``width`` words around it also starts earlier: in a
    document with a smaller id, or further up in the same one. All windows are judged
    by the texts as they came. Words lie between ASCII white space and are compared
    as they are.

    Null and blank texts have no words. Documents without an id come before all
    others. Of different texts that share an id, one comes first throughout; rows
    that repeat id and text are one document and get the same result. An empty table
    gives an empty result. Other columns are ignored.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.hash("text").alias("print"))
    shared = (
        rows.mapInArrow(lambda batches: _names(batches, width), "name long, around long")
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("n"), (F.min("around") != F.max("around")).alias("mixed"))
        .filter("n > 1")
    )
    filters = spark.sparkContext.broadcast(_filters_of(shared))
    suspects = rows.mapInArrow(
        lambda batches: _suspects(batches, width, *filters.value),
        "a long, b int, later boolean, doc_id long, print int, start long, windows long",
    )
    place = F.struct("doc_id", "print", "start")
    found = (
        suspects.withColumn("first", F.min(place).over(Window.partitionBy("a", "b", "windows")))
        .filter(F.col("later") | (place != F.col("first")))
        .groupBy(F.col("doc_id").alias("_id"), F.col("print").alias("_print"))
        .agg(F.collect_set(F.struct("start", "windows")).alias("found"))
    )
    repeats = map_batches(
        found, lambda b: _merge_cuts(b, width), "_id long, _print int, starts array<long>, ends array<long>"
    ).checkpoint()
    if (repeats.agg(F.sum(F.size("starts"))).first()[0] or 0) <= MOST_BROADCAST:
        repeats = F.broadcast(repeats)
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("print") == F.col("_print"))
    joined = rows.join(repeats, same, "left").select("doc_id", "text", "starts", "ends")
    return map_batches(joined, _cut, "doc_id long, n_words long, n_removed long, kept string")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of the rest."""
    cut = remove_repeats(read_table(spark, sf_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
