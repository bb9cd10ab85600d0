"""Collocations and tries against plain counts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from kvbatch.llm import collocations as mining
from kvbatch.llm.tries import Trie

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_trie_counts_every_sequence():
    draw = random.Random(3)
    sequences = sorted({tuple(draw.choices(range(1, 40), k=draw.randint(1, 4))) for _ in range(3000)})
    trie = Trie(sequences)
    text = [draw.randrange(45) for _ in range(5000)]
    counts = np.zeros(len(trie.base), np.int64)
    trie.count(np.zeros(len(text), np.int64), np.array(text), 4, counts)
    plain = Counter(tuple(text[i : i + k]) for k in range(1, 5) for i in range(len(text) - k + 1))
    assert counts[trie.ends].tolist() == [plain[s] for s in sequences]


def expected(rows, least, longest, most, redundant=100):
    found, total = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for k in range(1, longest + 1):
                for i in range(len(words) - k + 1):
                    own = found.setdefault(lang, Counter())
                    own[tuple(words[i : i + k])] += 1
    out = []
    for lang, counts in found.items():
        frequent = {p: a for p, a in counts.items() if a >= least and len(p) > 1}
        inner = Counter()
        for p, a in frequent.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inner[p[i : i + k]] = max(inner[p[i : i + k]], a)
        rows = []
        for p, a in frequent.items():
            if 100 * inner[p] >= redundant * a:
                continue
            cuts = [(counts[p[:k]], counts[p[k:]], k) for k in range(1, len(p))]
            score, _, left, right = min((1000 * a * total[lang] // (x * y), k, x, y) for x, y, k in cuts)
            rows.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def made_up_texts():
    """Random words with frequent phrases, punctuation and odd white space."""
    draw = random.Random(11)
    words = ["New", "york", "city", "hall", "the", "The", "é", "über", "a\x1cb", "x y", "中文"]
    phrases = ["new york city", "the city hall of new york", "éa über", "la la la la la la"]
    rows = []
    for _ in range(400):
        text = []
        for _ in range(draw.randrange(40)):
            text.append(draw.choice(words) if draw.random() < 0.7 else draw.choice(phrases))
            text.append(draw.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "!? ", " \x0b"]))
        rows.append((draw.choice(["en", "en", "en", "de", None]), "".join(text)))
    return [*rows, ("en", None), ("fr", ""), (None, None)]


def test_collocations_equal_plain_counts(spark, monkeypatch):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "lang string, text string")
    wanted = expected(rows, 10, 5, 60)
    assert len({w[0] for w in wanted}) == 3
    assert sorted(tuple(r) for r in mining.collocations(docs, 10, 5, 60).collect()) == wanted
    # Many small sums, and no pairs sent ahead: the same result.
    monkeypatch.setattr(mining, "GATHERED", 50)
    monkeypatch.setattr(mining, "BATCH_SUMS", 7)
    monkeypatch.setattr(mining, "MOST_KNOWN", 0)
    assert sorted(tuple(r) for r in mining.collocations(docs, 10, 5, 60).collect()) == wanted
    assert sorted(tuple(r) for r in mining.collocations(docs, 10, 4, 9, 50).collect()) == expected(rows, 10, 4, 9, 50)


def test_texts_are_read_three_times(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "lang string, text string").mapInArrow(counted, "lang string, text string")
    assert sorted(tuple(r) for r in mining.collocations(docs, 10, 5, 60).collect()) == expected(rows, 10, 5, 60)
    assert read.value == 3 * len(rows)


def test_words_with_equal_hashes_are_told_apart(spark, monkeypatch):
    """The first salt is made to give all words one hash."""
    real = mining.F.xxhash64
    monkeypatch.setattr(mining.F, "xxhash64", lambda salt, *cols: real(salt, *cols) * (salt != "0").cast("long"))
    words = spark.createDataFrame([("en", "a", 9), ("en", "b", 9), ("en", "c", 1)], "lang string, phrase string, n long")
    numbered, (salt, known) = mining._number_words(words, 5)
    assert salt == "1" and len(known) == 2
    assert sorted(r.number for r in numbered.collect()) == [1, 2]


def test_collocations_of_odd_rows(spark, odd_docs, no_docs):
    assert mining.collocations(no_docs).count() == 0
    assert mining.collocations(odd_docs).count() == 0
    rows = [(r.lang, r.text) for r in odd_docs.collect()]
    got = mining.collocations(odd_docs, least=2)
    assert sorted(tuple(r) for r in got.collect()) == expected(rows, 2, 5, 2000)
