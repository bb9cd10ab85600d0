"""Token files and packing against the tokenizers library itself."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from kvbatch.llm.packing import first_fit_decreasing, pack_documents
from kvbatch.llm.token_files import read_token_files, write_token_files
from kvbatch.llm.tokenizing import encode_texts
from kvbatch.sources.workspace import fresh_dir
from tests.llm.conftest import document_rows

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def direct_ids(path, text, end_id):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]


@pytest.mark.parametrize("path", [WORDS, BYTES])
def test_ids_equal_those_of_whole_texts(path):
    draw = random.Random(3)
    bits = list("ab AB'\"s.,é\n\n \t\r 1２‘’ßİ中文\x1c\x85\xa0-_̸́<​\U0001f600")
    bits += ["<|endoftext|>", "don't", " the", " Straße", "  "]
    texts = ["".join(draw.choices(bits, k=draw.randint(0, 30))) for _ in range(3000)]
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    whole = tokenizer.encode_batch(texts, add_special_tokens=False)
    for text, coded, expected in zip(texts, encode_texts(path, texts, 7), whole, strict=True):
        assert np.frombuffer(coded, "<u4").tolist() == [*expected.ids, 7], repr(text)


def test_token_files_round_trip(spark, odd_docs):
    path = fresh_dir(spark, "token-test")
    write_token_files(odd_docs, path, WORDS, end_id=2)
    rows = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    ids = [r.doc_id for r in rows]
    assert ids == sorted(ids, key=lambda i: (i is not None, i or 0))
    place = 0
    for r in rows:
        assert (r.start, r.n_tokens) == (place, len(r.tokens))
        place += r.n_tokens
    expected = sorted((i or 0, direct_ids(WORDS, t, 2)) for i, t, *_ in document_rows())
    assert sorted((r.doc_id or 0, r.tokens) for r in rows) == expected


def test_token_files_of_an_empty_table(spark, no_docs):
    path = fresh_dir(spark, "token-test")
    write_token_files(no_docs, path, WORDS, end_id=2)
    assert read_token_files(spark, path).count() == 0


def test_metadata_is_read_without_tokens(spark, odd_docs):
    path = fresh_dir(spark, "token-test")
    write_token_files(odd_docs, path, WORDS, end_id=2)
    plan = read_token_files(spark, path).select("doc_id", "start")._jdf.queryExecution().toString()
    assert "tokens:array" not in plan.split("Physical Plan")[1]


def test_first_fit_decreasing_equals_the_plain_rule():
    draw = np.random.default_rng(2)
    for n in (1, 2, 3, 50, 300):
        lengths = draw.integers(1, 101, n)
        bins, offsets = first_fit_decreasing(lengths, 100)
        room = []
        for item in sorted(range(n), key=lambda i: -lengths[i]):
            at = next((b for b, r in enumerate(room) if r >= lengths[item]), len(room))
            if at == len(room):
                room.append(100)
            assert (bins[item], offsets[item]) == (at, 100 - room[at])
            room[at] -= lengths[item]


def test_packing_holds_every_token_once(odd_docs):
    pieces = pack_documents(odd_docs, BYTES, end_id=1, group_docs=5).collect()
    sequences = {}
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        place = 0
        for offset, length in sorted(parts):
            assert offset == place
            place += length
        assert place <= 2048
    numbered = [(i, t) for i, t, *_ in document_rows() if i not in (None, 9)]
    for doc_id, text in numbered:
        own = sorted((p.start, bytes(p.ids)) for p in pieces if p.doc_id == doc_id)
        assert np.frombuffer(b"".join(x for _, x in own), "<u4").tolist() == direct_ids(BYTES, text, 1)
    assert sum(p.doc_id == 9 for p in pieces) == 2


def test_packing_an_empty_table(no_docs):
    assert pack_documents(no_docs, BYTES, end_id=1).count() == 0
