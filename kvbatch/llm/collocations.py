"""Collocations: phrases whose words stand together far more often than by chance.

Phrases are mined per language. A phrase can only be frequent if the phrases inside
it are, so pairs are counted only where both words are frequent, and longer phrases
only where all their pairs are. Frequent words have numbers, so that every sum belongs
to one phrase alone, and is exact. The texts are read three times, however many
phrases there are: for words, for pairs, and for all longer phrases. These are counted
together, as the beginnings of the longest run of words that starts at each place.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kvbatch.llm.arrow import slices
from kvbatch.operators.positions import with_positions
from kvbatch.sources.tables import read_table
from kvbatch.sources.workspace import ensure_checkpoint_dir

#: Frequent pairs that tasks are told of (2 to 4 bytes each). Where there are more, longer
#: phrases are counted wherever all their words are frequent.
MOST_KNOWN = 16_000_000
#: Pairs or runs of words gathered in a task before they are summed up.
GATHERED = 2_000_000
#: Sums that a task hands on at once.
BATCH_SUMS = 100_000
BREAK = b"."
BREAKS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", BREAK * 10)
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _streams(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Words of several texts of one language in a row, in lower case. A BREAK
    stands between pieces, which end at punctuation, line ends and text ends."""
    for batch in batches:
        for part in slices(batch, 4e6):
            by_lang: dict[str, list[bytes]] = {}
            for lang, text in zip(part["lang"].to_pylist(), part["text"].to_pylist(), strict=True):
                by_lang.setdefault(lang, []).append(text.encode())
            for lang, texts in by_lang.items():
                pieces = b"\n".join(texts).lower().translate(BREAKS)
                yield lang, pieces.replace(BREAK, b" . ").split()


def _word_counts(lang: str, counts: Counter) -> pa.RecordBatch:
    counts.pop(BREAK, None)
    return pa.RecordBatch.from_pydict(
        {
            "lang": pa.array([lang] * len(counts), pa.string()),
            "phrase": pa.array([w.decode() for w in counts], pa.string()),
            "n": pa.array(counts.values(), pa.int64()),
        }
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    by_lang: dict[str, Counter] = {}
    for lang, words in _streams(batches):
        counts = by_lang.setdefault(lang, Counter())
        counts.update(words)
        if len(counts) > 300_000:
            yield _word_counts(lang, by_lang.pop(lang))
    for lang, counts in by_lang.items():
        yield _word_counts(lang, counts)


class _WordNumbers(dict):
    """Numbers of a language's words: the places (from 1) of their hashes among the
    sorted hashes of all frequent words; 0 for pieces' ends and for rare words."""

    def __init__(self, lang: str, salt: str, known: np.ndarray):
        super().__init__({BREAK: 0})
        self.seed = xxhash.xxh64_intdigest(lang.encode(), xxhash.xxh64_intdigest(salt.encode(), 42))
        self.known = memoryview(known)

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
            self[BREAK] = 0
        found = xxhash.xxh64_intdigest(word, self.seed)
        at = bisect_left(self.known, found)
        self[word] = number = at + 1 if at < len(self.known) and self.known[at] == found else 0
        return number


def _number_words(words: DataFrame, least: int) -> tuple[DataFrame, tuple[str, np.ndarray]]:
    """The frequent words with their numbers (lang, phrase, n, number), and what tasks
    need to find these: a salt and the sorted hashes. With that salt, no other word has
    the hash of a frequent one."""
    for salt in map(str, count()):
        hashed = words.withColumn("id", F.xxhash64(F.lit(salt), "lang", "phrase"))
        frequent = hashed.filter(F.col("n") >= least)
        known = np.unique(_column(frequent, "id").view(np.uint64))
        if hashed.join(frequent.select("id"), "id", "left_semi").count() == len(known):
            break
    unsigned = [F.col("id") < 0, "id"]
    return with_positions(frequent, unsigned, pos_col="number").drop("id"), (salt, known)


def _column(df: DataFrame, name: str) -> np.ndarray:
    return df.select(name).toArrow()[name].to_numpy()


class _Pairs:
    """A set of pairs as a table of bits. It may take a few others for its own."""

    def __init__(self, pairs: np.ndarray):
        size = max(10, (16 * len(pairs)).bit_length())
        self.shift = np.uint64(64 - size)
        cells = np.zeros(1 << size, bool)
        cells[self._cells(pairs)] = True
        self.bits = np.packbits(cells, bitorder="little")

    def _cells(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs.view(np.uint64) * FACTOR >> self.shift).view(np.int64)

    def has(self, pairs: np.ndarray) -> np.ndarray:
        cells = self._cells(pairs)
        return (self.bits[cells >> 3] >> (cells & 7).astype(np.uint8) & 1).astype(bool)


def _sums(columns: list[np.ndarray], names: list[str]) -> Iterator[pa.RecordBatch]:
    """How often each row occurs. Rows are sorted by a hash; where two share one, a row
    may get several sums."""
    mixed = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        mixed = (mixed ^ column.astype(np.uint64)) * FACTOR
        mixed ^= mixed >> np.uint64(32)
    order = np.argsort(mixed)
    columns = [column[order] for column in columns]
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    first = np.flatnonzero(new)
    n = np.diff(first, append=len(order))
    for start in range(0, len(first), BATCH_SUMS):
        some = first[start : start + BATCH_SUMS]
        arrays = [pa.array(column[some]) for column in columns]
        yield pa.RecordBatch.from_arrays([*arrays, pa.array(n[start : start + BATCH_SUMS])], [*names, "n"])


def _count_runs(
    batches: Iterator[pa.RecordBatch], words: tuple[str, np.ndarray], longest: int, pairs: _Pairs | None
) -> Iterator[pa.RecordBatch]:
    """Sums of all pairs of frequent words, if ``longest`` is 2. Otherwise, of the
    longest run of ``pairs`` from each place on, of 3 to ``longest`` words: the first
    two as one number, then each word's, and 0 after the run's end."""
    tables: dict[str, _WordNumbers] = {}
    names = ["pair", *_later(longest)]
    gathered: list[list[np.ndarray]] = []

    def summed() -> Iterator[pa.RecordBatch]:
        columns = [np.concatenate(parts) for parts in zip(*gathered, strict=True)]
        gathered.clear()
        if columns:
            yield from _sums(columns, names)

    for lang, texts in _streams(batches):
        table = tables.setdefault(lang, _WordNumbers(lang, *words))
        numbers = np.zeros(len(texts) + longest, np.int64)
        numbers[: len(texts)] = np.fromiter(map(table.__getitem__, texts), np.int64, len(texts))
        both = numbers[:-1] << 32 | numbers[1:]
        joined = (numbers[:-1] > 0) & (numbers[1:] > 0)
        if pairs is not None:
            joined[joined] = pairs.has(both[joined])
        at = np.flatnonzero(joined if longest == 2 else joined[:-1] & joined[1:])
        run, goes_on = [both[at]], np.ones(len(at), bool)
        for i in range(2, longest):
            goes_on = goes_on & joined[at + i - 1]
            run.append(np.where(goes_on, numbers[at + i], 0).astype(np.int32))
        gathered.append(run)
        if sum(len(run[0]) for run in gathered) > GATHERED:
            yield from summed()
    yield from summed()


def _later(longest: int) -> list[str]:
    """Columns of a phrase's third word and those after it."""
    return [f"word{i}" for i in range(3, longest + 1)]


def count_phrases(texts: DataFrame, words: DataFrame, least: int, longest: int) -> DataFrame:
    """How often each phrase of up to ``longest`` words occurs in ``texts`` (lang, text),
    if ``least`` times or more, as (lang, phrase, n). ``words`` are the counts of all
    single words."""
    words, numbers = _number_words(words, least)
    words = words.checkpoint()
    sent = texts.sparkSession.sparkContext.broadcast(numbers)
    found = (
        texts.mapInArrow(lambda batches: _count_runs(batches, sent.value, 2, None), "pair long, n long")
        .groupBy("pair")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") >= least)
        .checkpoint()
    )
    later = _later(longest)
    if later:
        pairs = None if found.count() > MOST_KNOWN else _Pairs(_column(found, "pair"))
        known = texts.sparkSession.sparkContext.broadcast(pairs)
        runs = texts.mapInArrow(
            lambda batches: _count_runs(batches, sent.value, longest, known.value),
            ", ".join(["pair long", *[f"{word} int" for word in later], "n long"]),
        )
        longer = _beginnings(runs.repartition("pair", "word3"), later, least)
        found = found.unionByName(longer, allowMissingColumns=True)
    return words.select("lang", "phrase", "n").unionByName(_named(found, words, later)).checkpoint()


def _beginnings(runs: DataFrame, later: list[str], least: int) -> DataFrame:
    """Phrases with which ``least`` runs or more begin. The sums for all lengths come from
    the same sorted rows; the first row of those that begin alike hands on their sum."""
    runs = runs.groupBy("pair", *later).agg(F.sum("n").alias("n"))
    phrases = []
    for i, word in enumerate(later):
        total, nth = F.col("n"), F.lit(1)
        if i < len(later) - 1:
            alike = Window.partitionBy("pair", *later[: i + 1]).orderBy(*later[i + 1 :])
            whole = alike.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            runs = runs.select("*", F.sum("n").over(whole).alias(f"n_{word}"), F.row_number().over(alike).alias(f"nth_{word}"))
            total, nth = F.col(f"n_{word}"), F.col(f"nth_{word}")
            if i == 0:  # most runs begin with three words that are rare together
                runs = runs.filter(total >= least)
        words = [(F.col(w) if j <= i else F.lit(0)).alias(w) for j, w in enumerate(later)]
        phrases.append(F.when((nth == 1) & (F.col(word) > 0) & (total >= least), F.struct(*words, total.alias("n"))))
    return runs.select("pair", F.explode(F.array_compact(F.array(*phrases))).alias("phrase")).select("pair", "phrase.*")


def _named(found: DataFrame, words: DataFrame, later: list[str]) -> DataFrame:
    """Phrases in words instead of numbers."""
    named = found.withColumn("word1", F.shiftright("pair", 32)).withColumn("word2", F.col("pair").bitwiseAND(2**32 - 1))
    columns = ["word1", "word2", *later]
    for word in columns:
        own = words.select(F.col("number").alias(word), F.struct("lang", "phrase").alias(f"{word}_is"))
        named = named.join(own, word, "left")
    phrase = F.concat_ws(" ", *[f"{word}_is.phrase" for word in columns])
    return named.select("word1_is.lang", phrase.alias("phrase"), "n")


def _inner_phrases(words):
    """All phrases of two words or more inside a longer one."""
    size = F.size(words)
    return F.flatten(
        F.transform(
            F.sequence(F.lit(2), size - 1),
            lambda k: F.transform(
                F.sequence(F.lit(1), size - k + 1), lambda i: F.array_join(F.slice(words, i, k), " ")
            ),
        )
    )


def collocations(
    docs: DataFrame, least: int = 100, longest: int = 5, most: int = 2000, redundant: int = 100
) -> DataFrame:
    """The ``most`` strongest phrases of each language, with columns lang, rank,
    phrase, a, l, r, n and score.

    ``a`` is how often the phrase occurs, at least ``least`` times. Cut in two, its
    parts occur l and r times, and n is the number of words: the score is 1000 times
    how much more often the parts meet than they would by chance, at the cut where
    that is lowest. Phrases inside a longer one that occurs at least ``redundant``
    percent as often are left out.

    Phrases never span punctuation or line ends; ASCII letters are compared in lower
    case. Null texts have no words; a null language counts as 'und'. Repeated rows
    count again. An empty table gives an empty result. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").filter(F.col("text").isNotNull())
    words = (
        texts.mapInArrow(_count_words, "lang string, phrase string, n long")
        .groupBy("lang", "phrase")
        .agg(F.sum("n").alias("n"))
        .checkpoint()
    )
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    counts = count_phrases(texts, words, least, longest)

    own = F.split("phrase", " ")
    found = counts.withColumnRenamed("n", "a").withColumn("words", own).filter((F.col("a") >= least) & (F.size("words") > 1))
    inside = (
        found.filter(F.size("words") > 2)
        .select("lang", F.explode(_inner_phrases(F.col("words"))).alias("phrase"), "a")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )
    found = found.join(inside, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < redundant * F.col("a"))
    )
    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1))
    cuts = found.select("lang", "phrase", "a", "words", cut.alias("k")).select(
        "lang",
        "phrase",
        "a",
        "k",
        F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("start"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("rest"),
    )
    starts = counts.select("lang", F.col("phrase").alias("start"), F.col("n").alias("l"))
    rests = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    whole = "cast({} as decimal(19, 0))".format
    score = F.expr(f"(1000 * {whole('a')} * {whole('n')}) div ({whole('l')} * {whole('r')})")
    scored = (
        cuts.join(starts, ["lang", "start"])
        .join(rests, ["lang", "rest"])
        .join(totals, "lang")
        .groupBy("lang", "phrase")
        .agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r", "n")).alias("x"))
    )
    order = [F.desc("x.score"), F.desc("x.a"), "phrase"]
    return (
        with_positions(scored, order, part_by=["lang"], pos_col="rank")
        .filter(F.col("rank") <= most)
        .select("lang", "rank", "phrase", "x.a", "x.l", "x.r", "x.n", "x.score")
    )


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language among all documents."""
    return collocations(read_table(spark, sf_dir, "documents"))
