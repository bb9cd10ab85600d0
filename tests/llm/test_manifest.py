"""The Merkle manifest against a plain construction of the same tree."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from kvbatch.llm.manifest import dataset_manifest, document_manifest
from tests.llm.conftest import document_rows


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text):
    values = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)]
    return digest(*values)


def climb(nodes):
    """The top node, and for each node its siblings per level."""
    at, sides = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for i, own in enumerate(at):
            start = own // 8 * 8
            sides[i].append(("".join(nodes[start:own]), "".join(nodes[own + 1 : start + 8])))
            at[i] = own // 8
        nodes = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], sides


def expected(rows):
    """(doc_id, leaf, subroot, root, sides, root with the text in upper case)."""
    by_lang = {}
    for doc_id, text, lang, source, n_chars in rows:
        entry = (doc_id is not None, doc_id or 0, leaf(doc_id, source, lang, n_chars, text))
        changed = leaf(doc_id, source, lang, n_chars, None if text is None else text.upper())
        by_lang.setdefault(lang, []).append((entry, doc_id, changed))
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = [climb([own[0][2] for own in sorted(by_lang[x], key=lambda r: r[0])]) for x in langs]
    root, above = climb([top for top, _ in trees])
    out = []
    for lang, (subroot, sides), upper in zip(langs, trees, above, strict=True):
        for ((_, _, own), doc_id, changed), lower in zip(sorted(by_lang[lang], key=lambda r: r[0]), sides, strict=True):
            for left, right in lower + upper:
                changed = digest(left, changed, right)
            out.append((doc_id, own, subroot, root, tuple(lower + upper), changed))
    return sorted(out, key=repr)


@pytest.mark.parametrize("langs", [["en"], ["en", None, "de"], [f"l{i}" for i in range(11)]])
def test_proofs_and_versions_equal_a_plain_tree(spark, langs):
    rows = [
        (i * 7 % 1000, f"Text {i}" if i % 9 else None, langs[i % len(langs) if i % 4 else 0], None, i % 5 or None)
        for i in range(150)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    got = [
        (r.doc_id, r.leaf, r.subroot, r.root, tuple((s.left, s.right) for s in r.sides), r.version[-1])
        for r in dataset_manifest(docs, F.upper("text")).collect()
    ]
    assert sorted(got, key=repr) == expected(rows)


def test_manifest_of_odd_rows(spark, odd_docs, no_docs):
    assert dataset_manifest(no_docs).count() == 0
    rows = [r[:5] for r in document_rows()]
    got = dataset_manifest(odd_docs).collect()
    assert sorted((r.leaf for r in got)) == sorted(leaf(i, s, lang, n, t) for i, t, lang, s, n in rows)
    assert {r.root for r in got} == {r.version[-1] for r in got} == {r[3] for r in expected(rows)}
    assert dataset_manifest(odd_docs.limit(1)).first().sides == []


def test_changed_documents_fail_the_check(spark, small):
    got = document_manifest(spark, small).collect()
    assert len({r.root for r in got}) == 1
    failed = {r.doc_id for r in got if not r.verified}
    assert failed and all(r.verified == (r.folded_root == r.root) for r in got)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    assert failed == {
        i for i, t in texts.items() if zlib.crc32(str(i).encode()) % 3 == 0 and any("A" <= c <= "Z" for c in t or "")
    }
