"""Quality rules, toxicity and license scans on small made-up documents."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kvbatch.llm import crf, quality, toxicity
from kvbatch.llm.license_texts import TEMPLATES
from kvbatch.llm.licenses import scan_licenses
from kvbatch.llm.text_stats import COUNTS, text_counts
from tests.llm.conftest import document_rows

WORDS = "river stone light paper garden window silver morning copper basket meadow lantern".split()


def prose(draw, n=60):
    return " ".join(draw.choices(WORDS, k=n)) + "."


def test_counts_equal_a_plain_count():
    draw = random.Random(1)
    for _ in range(300):
        text = "".join(draw.choices(["a ", "b ", "c ", "\n", "é# ", "\t", "<|"], k=draw.randint(0, 60)))
        words = [w for w in text.replace("\t", " ").replace("\n", " ").split(" ") if w]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if x.strip()]
        got = dict(zip(COUNTS, text_counts(text), strict=True))
        assert got["n_words"] == len(words)
        assert got["word_chars"] == sum(map(len, words))
        assert got["n_symbols"] == sum(text.count(c) for c in "#*$%&|<>") * bool(words)
        assert got["n_dup_lines"] == len(lines) - len(set(lines))
        assert got["n_repeat_words"] == len(inside)


def test_limits_follow_the_source(spark):
    draw = random.Random(2)
    rows = [(i, prose(draw), "en", "news") for i in range(300)]
    rows += [(1000 + i, prose(draw).replace(" ", " {} "), "en", "code") for i in range(300)]
    rows += [(2000, prose(draw).replace(" ", " {} "), "en", "news"), (2001, prose(draw), "en", "code")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    dropped = {r.doc_id for r in quality.judge_quality(docs).filter("not quality.kept").collect()}
    assert dropped == {2000}  # marks are usual in code, not in news


@pytest.mark.parametrize("size", [12, 150])
def test_small_source_of_unusual_texts(spark, size):
    draw = random.Random(3)
    rows = [(i, prose(draw), "en", "news") for i in range(600)]
    rows += [(1000 + i, prose(draw).replace(" ", " {} "), "en", "code") for i in range(size)]
    rows += [(2000, prose(draw).replace(" ", " {} "), "en", "news")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    dropped = {r.doc_id for r in quality.judge_quality(docs).filter("not quality.kept").collect()}
    assert dropped == {2000}


def test_source_with_much_junk(spark):
    """The junk is made up."""
    draw = random.Random(5)
    rows = [(i, prose(draw).replace(" ", " #$ " if i % 10 < 3 else " "), "en", "forum") for i in range(400)]
    # One text alone in its source, or in its language, sets no custom either.
    rows += [(1003, rows[0][1], "en", "blog"), (2003, rows[0][1], "fr", "blog")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    dropped = {r.doc_id for r in quality.judge_quality(docs).filter("not quality.kept").collect()}
    assert dropped == {i for i in range(400) if i % 10 < 3} | {1003, 2003}


def test_sketches_merge_to_the_sketch_of_all(odd_docs):
    def total(sketch):
        keys = ("lang", "source", "measure", "bucket")
        return {tuple(r) for r in sketch.groupBy(*keys).agg(F.sum("docs")).collect()}

    halves = [odd_docs.filter(x) for x in ("doc_id < 5", "doc_id >= 5 or doc_id is null")]
    merged = quality.quality_sketch(halves[0]).unionByName(quality.quality_sketch(halves[1]))
    assert total(merged) == total(quality.quality_sketch(odd_docs))


def test_quality_of_odd_rows(odd_docs, no_docs):
    kept = quality.keep_good(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 6, 7]
    assert quality.keep_good(no_docs).count() == 0


def test_chain_equals_enumeration():
    draw = np.random.default_rng(1)
    for n in (1, 2, 6):
        emit, steps = draw.normal(size=n) * 2, draw.normal(size=(2, 2))
        total, ones, best = 0.0, np.zeros(n), (-np.inf, None)
        for labels in itertools.product((0, 1), repeat=n):
            score = emit @ labels + sum(steps[a, b] for a, b in itertools.pairwise(labels))
            total, ones = total + np.exp(score), ones + np.exp(score) * np.array(labels)
            best = max(best, (score, labels))
        # An empty sequence and a shorter one beside it change nothing.
        chance, _ = crf.marginals(np.append(emit, emit[:1]), np.array([n, 0, 1]), steps)
        assert np.allclose(chance[:n], ones / total)
        assert tuple(crf.best_labels(emit, steps)) == best[1]


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents; 'vilegar' and words that start with 'grumbo' stand in for abuse."""
    draw = random.Random(4)
    rows = []
    for i in range(600):
        words, toxic = prose(draw, 40).split(), i % 4 == 0
        if toxic:
            words[draw.randrange(40)] = draw.choice(["vilegar", f"grumbo{draw.choice(WORDS)}"])
        rows.append((i, " ".join(words), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_toxicity_on_held_out_documents(labelled):
    model = toxicity.train_toxicity(labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic"))
    judged = labelled.filter(toxicity.is_held_out(F.col("doc_id"))).withColumn("t", toxicity.toxicity("text", model))
    rows = judged.collect()
    assert len(rows) > 50
    assert np.mean([(r.t.score >= 0.5) == bool(r.toxic) for r in rows]) > 0.95
    for r in rows:
        for span in r.t.spans:
            assert r.text[span.start : span.end].lower().startswith(("vilegar", "grumbo"))


def test_toxicity_of_odd_rows(labelled, odd_docs, no_docs):
    labels = labelled.select("doc_id", "toxic")
    texts = labelled.select("doc_id", "text")
    model = toxicity.train_toxicity(texts, labels)
    scores = [r[0] for r in odd_docs.select(toxicity.toxicity("text", model).score).collect()]
    assert len(scores) == len(document_rows())
    assert all(0 <= s < 0.5 for s in scores)
    assert toxicity.drop_toxic(no_docs, labels).count() == 0
    unlabelled = toxicity.drop_toxic(odd_docs, labels.filter("toxic = 0"))
    assert unlabelled.columns == odd_docs.columns
    assert unlabelled.count() == len(document_rows())


def test_license_spans(spark):
    mit = next(t for name, t in TEMPLATES if name == "mit" and len(t) > 200)
    changed = mit.replace("hereby ", "").replace("modify, merge", "modify, fork, merge")
    rows = [
        (1, f"{'word ' * 40}{changed}{' end' * 40}"),
        (2, "Licensed under CC BY-NC 4.0. Licensed under CC BY-NC 4.0."),
        (3, "licensed under the table, permission is granted"),
        (4, "The MIT License and the Apache License"),
    ]
    found = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [s.label for s in found[1].spans] == ["mit"]
    assert 40 <= found[1].spans[0].first <= 43
    assert [(s.label, s.first) for s in found[2].spans] == [("cc-by-nc", 0), ("cc-by-nc", 7)]
    assert (found[3].spans, found[3].n_base, found[3].first_word) == ([], 0, None)
    assert (found[4].n_base, found[4].first_word, found[4].last_word) == (2, 1, 5)
    assert found[4].base_labels == ["apache", "mit"]


def test_licenses_of_odd_rows(odd_docs, no_docs):
    rows = scan_licenses(odd_docs).collect()
    assert sorted(r.doc_id or 0 for r in rows) == sorted(r[0] or 0 for r in document_rows())
    assert all(r.spans == [] and r.n_base == 0 for r in rows)
    assert scan_licenses(no_docs).count() == 0


def test_texts_laid_out_as_tables_stay(spark):
    prose = " ".join(f"word{i}" for i in range(40))
    rows = [(i, prose + f" {i}", "en", "a") for i in range(300)]
    rows += [(1000 + i, (prose + f" {i}").replace(" ", " | "), "en", "a") for i in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert quality.keep_good(docs).count() == len(rows)
