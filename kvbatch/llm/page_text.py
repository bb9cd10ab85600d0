"""The main text of web pages.

A page is a sequence of leaf blocks. A linear-chain conditional random field
labels each as article text or not, from the elements and class names it
stands in and from its own text, and takes its neighbours into account. It is
trained on labelled pages (see ``sample_pages``); a site's own labelled pages
can take their place.
"""

from __future__ import annotations

from collections import Counter
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvbatch.llm.crf import Chain, best_labels, train
from kvbatch.llm.page_blocks import Block, leaf_blocks
from kvbatch.llm.sample_pages import labelled_pages
from kvbatch.sources.tables import read_table

TRAINING_PAGES = 1500


class PageModel(NamedTuple):
    """Number of each feature, and the chain's weights."""

    numbers: dict[str, int]
    chain: Chain


@lru_cache(50_000)
def _place_features(path: tuple) -> frozenset[str]:
    tags = {f"in {tag}" for tag, _ in path}
    names = {f"name {n}" for _, words in path for n in words}
    inner = {f"at {path[-1][0]}"} if path else {"at none"}
    # Inside an article or not matters to headers, forms and asides.
    order = {f"{a} in {b}" for (b, _), (a, _) in zip(path, path[1:], strict=False)}
    return frozenset(tags | names | inner | order)


def block_features(block: Block) -> set[str]:
    """What the label of a block is judged by."""
    words = block.text.count(" ") + 1
    links = block.linked / len(block.text)
    own = {
        f"words {min(words, 64).bit_length()}",
        "mostly links" if links > 0.6 else "some links" if links > 0.1 else "no links",
    }
    if block.text[-1] in ".!?":
        own.add("sentence end")
    if "©" in block.text or "(c)" in block.text.lower():
        own.add("copyright sign")
    return own | _place_features(block.path)


def train_pages(pages: list[tuple[str, list[int]]], least: int = 3) -> PageModel:
    """Learn from pages with a label for each of their blocks."""
    found, labels, lengths = [], [], []
    for page, marks in pages:
        blocks = leaf_blocks(page)
        if len(blocks) != len(marks):
            raise ValueError(f"{len(marks)} labels for {len(blocks)} blocks")
        found.extend(block_features(b) for b in blocks)
        labels.extend(marks)
        lengths.append(len(marks))
    counts = Counter(f for features in found for f in features)
    numbers = {f: i for i, f in enumerate(sorted(f for f, n in counts.items() if n >= least))}
    known = [[numbers[f] for f in sorted(features) if f in numbers] for features in found]
    table = np.full((len(known), max(map(len, known))), len(numbers))
    for row, own in zip(table, known, strict=True):
        row[: len(own)] = own
    return PageModel(numbers, train(table, np.array(labels), np.array(lengths), len(numbers), rounds=120))


@cache
def default_model() -> PageModel:
    """The model of the sample pages."""
    return train_pages(labelled_pages(TRAINING_PAGES))


def main_text(page: str | None, model: PageModel) -> str:
    """The article's blocks in page order, with an empty line between them."""
    blocks = leaf_blocks(page or "")
    if not blocks:
        return ""
    weights, numbers = model.chain.features, model.numbers
    emit = np.array(
        [weights[-1] + sum(weights[numbers[f]] for f in block_features(b) if f in numbers) for b in blocks]
    )
    kept = best_labels(emit, model.chain.steps)
    return "\n\n".join(b.text for b, keep in zip(blocks, kept, strict=True) if keep)


def article_text(html: str | Column, model: PageModel | None = None) -> Column:
    """Main text of an HTML column; empty for null, empty and text-free pages."""
    model = model or default_model()

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p, model) for p in pages.to_pylist()], pa.string())

    return extract(html)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, sf_dir, "pages")
    texts = pages.select("page_id", "url", article_text("html").alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
