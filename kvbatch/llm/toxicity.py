"""Toxicity scores and the passages behind them.

A linear-chain conditional random field tags each word as toxic or not. Only
documents carry labels, so words are labelled first: a word, or a stem of four
to six letters, marks toxic text if it occurs in toxic documents far more often
than chance allows and next to never in others. The chain learns from words so
labelled, in their order. A document's score follows from the chances of its
words; the passages are runs of words that are more likely toxic than not.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvbatch.llm.arrow import map_batches, slices
from kvbatch.llm.crf import Chain, marginals, scores, train
from kvbatch.sources.tables import read_table
from kvbatch.sources.workspace import ensure_checkpoint_dir

WORD = re.compile(r"[^\x00-\x26\x28-\x2F\x3A-\x60\x7B-\x7F]+")
#: Bounds of what is learnt from: labelled documents per class, features, and
#: sequences of words per class.
MOST_DOCS = 2500
MOST_FEATURES = 5000
MOST_SEQUENCES = 4000
SEQUENCE = 40
STEMS = (4, 5, 6)


class ToxicityModel(NamedTuple):
    """Weight of each feature, of none and of the steps between words, and how
    the strongest word and the number of toxic words make a score."""

    weights: dict[str, float]
    bias: float
    steps: np.ndarray
    document: tuple[float, float, float]


def word_features(word: str) -> list[str]:
    """A word and its stems; stems end in '*'."""
    return [word] + [word[:n] + "*" for n in STEMS if len(word) >= n]


def is_held_out(doc_id: Column) -> Column:
    """A fifth of all ids, by checksum, kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def _feature_rows(batch: pa.RecordBatch) -> dict:
    found, toxic = [], []
    for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
        features = {f for w in set(WORD.findall((text or "").lower())) for f in word_features(w)}
        found.extend(features)
        toxic.extend([label] * len(features))
    return {"feature": pa.array(found, pa.string()), "toxic": pa.array(toxic, pa.int32())}


def _telling_features(sample: DataFrame, n_toxic: int, n_clean: int) -> dict[str, bool]:
    """Features whose share of toxic documents is beyond chance among all
    features seen, and whether they mark toxic text by themselves."""
    a, b = F.col("a"), F.col("b")
    share = n_toxic / (n_toxic + n_clean)

    def surprise(n: Column, rate: float) -> Column:
        return F.when(n > 0, 2 * n * F.log(n / ((a + b) * rate))).otherwise(0.0)

    counted = (
        map_batches(sample.select("text", "toxic"), _feature_rows, "feature string, toxic int")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
        .filter(a + b >= 4)
        .withColumn("gain", surprise(a, share) + surprise(b, 1 - share))
    )
    top = counted.filter(F.col("gain") > 2 * math.log(50_000)).orderBy(F.desc("gain"), "feature").limit(MOST_FEATURES)
    # Shares are compared as if both classes had as many documents.
    return {r.feature: r.a / n_toxic > 30 * r.b / n_clean for r in top.collect()}


def _sequences(batch: pa.RecordBatch, telling: dict[str, bool]) -> dict:
    out = {"words": [], "labels": [], "any": []}
    for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
        words = WORD.findall((text or "").lower())
        marks = [int(toxic and any(telling.get(f, False) for f in word_features(w))) for w in words]
        for i in range(0, len(words), SEQUENCE):
            out["words"].append(words[i : i + SEQUENCE])
            out["labels"].append(marks[i : i + SEQUENCE])
            out["any"].append(max(marks[i : i + SEQUENCE]))
    types = {"words": pa.list_(pa.string()), "labels": pa.list_(pa.int32()), "any": pa.int32()}
    return {k: pa.array(v, types[k]) for k, v in out.items()}


def _fit_chain(rows: list, telling: dict[str, bool]) -> tuple[dict[str, int], Chain]:
    numbers = {f: i for i, f in enumerate(telling)}
    width, words = 1 + len(STEMS), [w for r in rows for w in r["words"]]
    features = np.full((len(words), width), len(numbers))
    for i, word in enumerate(words):
        known = [numbers[f] for f in word_features(word) if f in numbers]
        features[i, : len(known)] = known
    labels = np.array([x for r in rows for x in r["labels"]], np.int64)
    lengths = np.array([len(r["words"]) for r in rows], np.int64)
    return numbers, train(features, labels, lengths, len(numbers))


def _fit_document(evidence: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton steps."""
    x = np.column_stack([evidence, np.ones(len(evidence))])
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (toxic - p)) - 0.01 * w
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(w))
        w = w + np.linalg.solve(curve, slope)
    return tuple(w.tolist())


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Learn from ``labels`` (doc_id, toxic 0 or 1) of documents that are not
    held out. At most MOST_DOCS documents per class are used, chosen by a hash
    of their ids. None if either class has no document."""
    ensure_checkpoint_dir(docs.sparkSession)
    known = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    by_hash = known.select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("toxic")).orderBy(
        F.xxhash64("_id"), "_id"
    )
    # At most MOST_DOCS rows of each class: a bounded table.
    chosen = by_hash.filter("toxic = 0").limit(MOST_DOCS).unionByName(by_hash.filter("toxic = 1").limit(MOST_DOCS))
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
        .select("text", "toxic")
        .checkpoint()
    )
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    telling = _telling_features(sample, sizes[1], sizes[0])
    cut = map_batches(sample, lambda b: _sequences(b, telling), "words array<string>, labels array<int>, any int")
    rows = []
    for kind in (0, 1):
        some = cut.filter(F.col("any") == kind).orderBy(F.xxhash64("words")).limit(MOST_SEQUENCES)
        rows.extend(some.collect())
    numbers, chain = _fit_chain(rows, telling)
    weights = dict(zip(numbers, chain.features[:-1].tolist(), strict=True))
    model = ToxicityModel(weights, float(chain.features[-1]), chain.steps, (1.0, 0.0, 0.0))
    judged = map_batches(sample, lambda b: _evidence(b, model), "toxic int, strongest double, amount double")
    seen = judged.toPandas()
    in_all = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    toxic = seen["toxic"].to_numpy()
    weight = np.where(toxic == 1, in_all[1] / sizes[1], in_all[0] / sizes[0])
    document = _fit_document(seen[["strongest", "amount"]].to_numpy(), toxic, weight / weight.mean())
    return model._replace(document=document)


class _WordScores(dict):
    """Score of each word for being toxic, computed when first met."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> float:
        known = self.model.weights
        score = self.model.bias + sum(known.get(f, 0.0) for f in word_features(word))
        if len(self) < 200_000:
            self[word] = score
        return score

    def __reduce__(self):
        return _WordScores, (self.model,)


def _word_chances(
    texts: list[str | None], model: ToxicityModel, known: dict[str, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each word of all texts, and the number of words of each."""
    emit, lengths = [], np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        words = WORD.findall(text.lower()) if text else []
        lengths[i] = len(words)
        emit.append(np.fromiter(map(known.__getitem__, words), np.float64, len(words)))
    chances, _ = marginals(np.concatenate(emit), lengths, model.steps)
    return chances, lengths


def _summary(chances: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of the strongest word, and the logarithm of one more than the
    expected number of toxic words among those more likely toxic than not."""
    strongest, amount = np.full(len(lengths), 1e-6), np.zeros(len(lengths))
    some, starts = lengths > 0, np.cumsum(lengths) - lengths
    if some.any():
        strongest[some] = np.maximum.reduceat(chances, starts[some])
        amount[some] = np.add.reduceat(np.where(chances >= 0.5, chances, 0.0), starts[some])
    strongest = np.clip(strongest, 1e-6, 1 - 1e-6)
    return np.log(strongest / (1 - strongest)), np.log1p(amount)


def _evidence(batch: pa.RecordBatch, model: ToxicityModel) -> dict:
    strongest, amount = _summary(*_word_chances(batch["text"].to_pylist(), model, _WordScores(model)))
    return {"toxic": batch["toxic"], "strongest": pa.array(strongest), "amount": pa.array(amount)}


def _spans(text: str, chances: np.ndarray) -> list[dict]:
    """Runs of words that are more likely toxic than not, as offsets."""
    spans, before = [], -2
    lowered = text.lower()
    if len(lowered) != len(text):  # a few capitals are two letters in lower case
        lowered = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    for i, word in enumerate(WORD.finditer(lowered)):
        if i < len(chances) and chances[i] >= 0.5:
            if before == i - 1:
                spans[-1]["end"] = word.end()
            else:
                spans.append({"start": word.start(), "end": word.end()})
            before = i
    return spans


SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def toxicity(text: str | Column, model: ToxicityModel | None) -> Column:
    """A struct of ``score`` (0 to 1) and ``spans``, the offsets of offending
    passages in characters. Texts without words get the score of no evidence;
    without a model every score is 0."""
    kind = "struct<score: double, spans: array<struct<start: int, end: int>>>"
    if model is None:
        return F.struct(F.lit(0.0).alias("score"), F.array().cast("array<struct<start: int, end: int>>").alias("spans"))

    known = _WordScores(model)

    def judge_some(texts: pa.Array) -> pa.Array:
        rows = texts.to_pylist()
        chances, lengths = _word_chances(rows, model, known)
        strongest, amount = _summary(chances, lengths)
        a, b, c = model.document
        score = 1 / (1 + np.exp(-np.clip(a * strongest + b * amount + c, -30, 30)))
        ends = np.cumsum(lengths)
        spans = [
            _spans(t, chances[e - n : e]) if x > 0 else []
            for t, e, n, x in zip(rows, ends, lengths, amount, strict=True)
        ]
        return pa.StructArray.from_arrays([pa.array(score), pa.array(spans, SPANS)], ["score", "spans"])

    @F.arrow_udf(kind)
    def judge(texts: pa.Array) -> pa.Array:
        empty = pa.array([], pa.struct([("score", pa.float64()), ("spans", SPANS)]))
        return pa.concat_arrays([empty, *map(judge_some, slices(texts, 4e6))])

    return judge(text)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score of every document by a model of the labelled ones."""
    docs = read_table(spark, sf_dir, "documents")
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    judged = docs.select("doc_id", toxicity("text", model).alias("t"))
    return judged.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "t.score",
        (F.col("t.score") >= 0.5).cast("int").alias("predicted"),
        "t.spans",
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score is below one half, columns unchanged."""
    model = train_toxicity(docs, labels)
    wrapped = docs.select(F.struct(*docs.columns).alias("doc"), toxicity("text", model).alias("toxicity"))
    return wrapped.filter("toxicity.score < 0.5").select("doc.*")
