"""Documents with every oddity the operators promise to handle."""

from __future__ import annotations

import pytest

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, score string, size string, "
    "copies string, quality string, slot string, shard string, toxic string, row string, component string, "
    "bucket string, print string, `group` string"
)
EXTRA = ["extra"] * 12
PROSE = "the quick brown fox jumps over the lazy dog near a quiet river bank while seven small birds sing loudly today"


def document_rows():
    """Made-up documents: nulls in every column, empty, blank and very long
    texts, ties and repeated rows."""
    texts = [
        (1, PROSE, "en", "a"),
        (2, PROSE, "en", "a"),
        (3, None, "en", "b"),
        (4, "", None, "b"),
        (5, " \n\t ", "en", None),
        (6, PROSE + " é ü 中文 \U0001f600", None, None),
        (7, " ".join(f"word{i}" for i in range(60_000)), "en", "a"),
        (8, "x" * 300_000, "de", "c"),
        (None, PROSE + " more", "en", "a"),
        (None, None, None, None),
        (9, "short text", "en", "c"),
        (9, "short text", "en", "c"),
    ]
    return [(i, t, lang, source, len(t or ""), *EXTRA) for i, t, lang, source in texts]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(document_rows(), SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
