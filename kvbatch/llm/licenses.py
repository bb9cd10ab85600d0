"""Scan whole texts for license notices by diagonal voting.

Every run of three words in a text is joined with the places where license
texts have the same run. A copied passage gives hits at one distance between
text and license position, a diagonal; words added or left out shift it a
little. Hits are summed up per diagonal, neighbouring diagonals are merged
into spans, and a span counts if enough of the license's words stand in it,
closely enough.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kvbatch.llm.arrow import lists, map_batches
from kvbatch.llm.license_texts import PHRASES, TEMPLATES
from kvbatch.sources.tables import read_table
from kvbatch.sources.workspace import ensure_checkpoint_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
CAPITALS = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
GRAM = 3
#: A notice is recognised by this share of its words, or of this many words.
SHARE, ENOUGH = 0.75, 30
#: Words by which neighbouring diagonals, and hits of one span, may be apart.
SHIFT, GAP = 4, 10
FACTS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")


def words_of(text: str | None) -> list[str]:
    """Letters and digits between other ASCII characters, with A-Z in lower case."""
    return WORD.findall(text.translate(CAPITALS) if not text.isascii() else text.lower()) if text else []


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(self) < 1_000_000:
            self[word] = value
        return value


_HASHES = _WordHashes()


def gram_hashes(words: list[str]) -> np.ndarray:
    """A hash of each run of GRAM words."""
    if len(words) < GRAM:
        return np.zeros(0, np.int64)
    each = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    total = np.zeros(len(words) - GRAM + 1, np.uint64)
    for i in range(GRAM):
        # Odd multipliers keep the order of the words in the hash.
        total = total * np.uint64(0x9E3779B97F4A7C15) + each[i : len(each) - GRAM + 1 + i]
        total ^= total >> np.uint64(29)
    return total.view(np.int64)


def phrase_places(words: list[str]) -> list[tuple[int, str]]:
    """Where a phrase's words stand one after the other, with its label."""
    places = []
    for phrase, label in PHRASES.items():
        parts = phrase.split()
        at = -1
        for _ in range(words.count(parts[-1])):
            at = words.index(parts[-1], at + 1)
            first = at - len(parts) + 1
            if first >= 0 and words[first : at + 1] == parts:
                places.append((first, label))
    return places


def _scan(batch: pa.RecordBatch) -> dict:
    facts, grams = [], []
    for text in batch["text"].to_pylist():
        words = words_of(text)
        places = phrase_places(words)
        starts = [p for p, _ in places]
        labels = sorted({label for _, label in places})
        facts.append((len(words), len(places), min(starts, default=None), max(starts, default=None), labels))
        grams.append(gram_hashes(words))
    n_words, n_base, first, last, labels = zip(*facts, strict=True)
    return {
        "doc_id": batch["doc_id"],
        "n_words": pa.array(n_words, pa.int64()),
        "n_base": pa.array(n_base, pa.int64()),
        "first_word": pa.array(first, pa.int64()),
        "last_word": pa.array(last, pa.int64()),
        "base_labels": pa.array(labels, pa.list_(pa.string())),
        "grams": lists(np.concatenate(grams), np.fromiter(map(len, grams), np.int64, len(grams))),
    }


def template_grams(spark: SparkSession, templates: list[tuple[str, str]]) -> DataFrame:
    """One row per run of words in the license texts."""
    rows = []
    for number, (label, text) in enumerate(templates):
        words = words_of(text)
        rows.extend((int(h), number, label, len(words), i) for i, h in enumerate(gram_hashes(words)))
    return spark.createDataFrame(rows, "gram long, template int, label string, length int, template_pos int")


def _spans(hits: DataFrame) -> DataFrame:
    """Verified spans: row, label, first and last word, and the share of the
    notice found."""
    line = ["row", "template", "diagonal"]
    before = F.lag("pos").over(Window.partitionBy(*line).orderBy("pos"))
    diagonals = (
        hits.withColumn("diagonal", F.col("pos") - F.col("template_pos"))
        .withColumn("new", F.least(F.lit(GRAM), F.coalesce(F.col("pos") - before, F.lit(GRAM))))
        # One long gap on a diagonal is a second copy, not one notice.
        .withColumn("far", F.coalesce(F.col("pos") - before > GRAM + GAP, F.lit(False)).cast("int"))
        .withColumn("piece", F.sum("far").over(Window.partitionBy(*line).orderBy("pos")))
        .groupBy(*line, "piece", "label", "length")
        .agg(F.sum("new").alias("words"), F.min("pos").alias("first"), (F.max("pos") + GRAM - 1).alias("last"))
    )
    order = Window.partitionBy("row", "template").orderBy("first", "diagonal")
    apart = (F.abs(F.col("diagonal") - F.lag("diagonal").over(order)) > SHIFT) | (
        F.col("first") - F.lag("last").over(order) > GAP
    )
    merged = (
        diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("apart").over(order))
        .groupBy("row", "template", "span", "label", "length")
        .agg(F.sum("words").alias("words"), F.min("first").alias("first"), F.max("last").alias("last"))
    )
    share = F.least(F.lit(1.0), F.col("words") / F.least("length", F.lit(ENOUGH)))
    dense = F.col("words") >= 0.6 * (F.col("last") - F.col("first") + 1)
    return merged.select("row", "label", "first", "last", share.alias("share"), dense.alias("dense")).filter(
        (F.col("share") >= SHARE) & F.col("dense")
    )


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words; n_base, first_word,
    last_word and base_labels of the phrases that name a license; and spans,
    the notices found by voting (label, first and last word, share).

    Null and empty texts have no words and no labels. Repeated rows are
    scanned each by itself. Other columns are ignored. The license texts are a
    fixed, small table and are broadcast. Texts are read once and not shuffled.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    scanned = map_batches(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"),
        _scan,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, "
        "base_labels array<string>, grams array<long>",
    )
    # Texts are numbered before their runs are taken apart.
    numbered = scanned.withColumn("row", F.monotonically_increasing_id())
    runs = numbered.select(
        "row", F.struct(*FACTS).alias("facts"), F.posexplode_outer("grams").alias("pos", "gram")
    )
    # Each text's first run stays without a hit, and carries the facts.
    first = F.coalesce("pos", F.lit(0)) == 0
    found = (
        runs.join(F.broadcast(template_grams(spark, templates or TEMPLATES)), "gram", "left")
        .filter(first | F.col("template").isNotNull())
        .select("row", F.when(first, F.col("facts")).alias("facts"), "pos", "template", "label", "length", "template_pos")
        .checkpoint()
    )
    spans = (
        _spans(found.filter("template is not null"))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("first", "last", "label", "share"))).alias("spans"))
    )
    facts = found.filter("facts is not null").groupBy("row").agg(F.first("facts").alias("facts"))
    none = F.array().cast(spans.schema["spans"].dataType)
    return facts.join(spans, "row", "left").select("facts.*", F.coalesce("spans", none).alias("spans"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License phrases, labels and score of every document. A whole phrase
    scores 1, otherwise the share of the best notice counts."""
    found = scan_licenses(read_table(spark, sf_dir, "documents"))
    labels = F.array_sort(F.array_union("base_labels", F.col("spans.label")))
    best = F.coalesce(F.array_max(F.col("spans.share")), F.lit(0.0))
    return found.select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(best).alias("score"),
    )
