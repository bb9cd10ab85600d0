"""Near duplicates, vector search, page text, mixing and sharding."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kvbatch.llm import mixing, near_duplicates, sharding
from kvbatch.llm.components import components
from kvbatch.llm.covering import anchors_within
from kvbatch.llm.neighbours import nearest_neighbours
from kvbatch.llm.page_blocks import leaf_blocks
from kvbatch.llm.page_text import article_text, default_model, main_text
from kvbatch.llm.sample_pages import labelled_pages
from kvbatch.sources.workspace import fresh_dir
from tests.llm.conftest import document_rows


def test_near_fingerprints_share_an_anchor():
    draw = np.random.default_rng(0)
    prints = draw.integers(0, 2**63, 200).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    owners, anchors = anchors_within(prints, 1)
    for i, own in enumerate(prints):
        a, b = draw.choice(64, 2, replace=False)
        other = own ^ np.uint64(1 << int(a)) ^ np.uint64(1 << int(b))
        assert set(anchors[owners == i].tolist()) & set(anchors_within(np.array([other]), 1)[1].tolist())


def test_links_join_exactly_the_near_fingerprints(spark):
    draw = random.Random(5)
    prints = [draw.getrandbits(64) for _ in range(60)]
    for _ in range(240):  # chains and crowds of near copies
        value = draw.choice(prints)
        for _ in range(draw.choice([1, 2, 2, 3])):
            value ^= 1 << draw.randrange(64)
        prints.append(value)
    prints = sorted(set(prints))
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = near_duplicates.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "print long"))
    got = {r.node: r.component for r in components(links).collect()}
    label = list(range(len(prints)))
    near = [[j for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2] for p in prints]
    while (new := [min(label[j] for j in js) for js in near]) != label:
        label = new
    for i, own in enumerate(signed):
        for j, other in enumerate(signed):
            same = got.get(own, own) == got.get(other, other)
            assert same == (label[i] == label[j])


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    groups = {(r.doc_id, r.component_id) for r in near_duplicates.near_duplicate_groups(odd_docs).collect()}
    assert {(1, 1), (2, 1), (3, 3), (4, 3), (5, 3), (None, 3), (9, 9)} <= groups
    kept = near_duplicates.keep_first_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert not {2, 4, 5} & set(ids)
    assert {1, 3, 7, 8, 9, None} <= set(ids)
    assert near_duplicates.keep_first_copies(no_docs).count() == 0


def test_neighbours_against_brute_force(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(20, 16))
    vectors = centres[draw.integers(0, 20, 3000)] + draw.normal(size=(3000, 16)) * 0.5
    vectors[100:140] = vectors[100]  # equal vectors: smaller ids first
    rows = [(i, v.tolist(), "extra") for i, v in enumerate(vectors)]
    rows += [(5000, None, ""), (5050, [0.0] * 16, ""), (5100, [float("nan")] * 16, ""), (5150, [None] * 16, "")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    found = nearest_neighbours(table, table.filter("vec_id % 50 = 0")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 3000, 50):
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        cosine = np.round(unit @ unit[query], 12)
        cosine[query] = -2
        hits += len({r.vec_id for r in own} & set(np.lexsort((np.arange(3000), -cosine))[:5].tolist()))
        assert all(abs(r.score - cosine[r.vec_id]) < 1e-9 for r in own)
    assert hits >= 0.9 * 300
    assert [r.vec_id for r in found if r.query_id == 100] == [101, 102, 103, 104, 105]
    assert len(found) == 300


def test_neighbours_of_few_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0])], "vec_id long, embedding array<double>")
    assert [tuple(r)[:3] for r in nearest_neighbours(table, table.filter("vec_id = 0")).collect()] == [(0, 1, 1)]
    assert nearest_neighbours(table.limit(0), table).count() == 0


def test_page_text_on_held_out_pages():
    model = default_model()
    exact = 0
    for page, labels in labelled_pages(200, seed=77):
        kept = [b.text for b, label in zip(leaf_blocks(page), labels, strict=True) if label]
        exact += main_text(page, model) == "\n\n".join(kept)
    assert exact >= 190


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("", ""),
        ("<p>", ""),
        ("<article><h1>A &amp; B</h1><p>one\n two<p>three<br>four</article><footer>&copy; x</footer>", "A & B\n\none two\n\nthree four"),
        ("<nav><a href='/'>Home</a></nav><main><p>Text.</p></main><script>var t='</p>'</script>", "Text."),
        ("<main><p>Before <svg class='icon' data-x='a>b'/>after.</p><p>The end.</p></main>", "Before after.\n\nThe end."),
        ("<main><p>Before <svg><title/><text>label</text></svg>after.</p><p>The end.</p></main>", "Before after.\n\nThe end."),
        ("<main><p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p><p>The end.</p></main>", "So x=2 holds.\n\nThe end."),
        ("<main><p>Before <math/>after.</p><p>The end.</p></main>", "Before after.\n\nThe end."),
        ("<main><p>An <svg-icon>old</svg-icon> tale.</p><p>The end.</p></main>", "An old tale.\n\nThe end."),
        ("<main><title-bar>A tale.</title-bar><p>The end.</p></main>", "A tale.\n\nThe end."),
    ],
)
def test_page_text(spark, page, text):
    rows = spark.createDataFrame([(page,)], "html string")
    assert rows.select(article_text("html")).first()[0] == text


def test_targets_by_hand(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), (None, 500)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # 2400 words by 3:1:2; a is full at 200, and b and null share 2200 by 1:2 until null is full at 1000.
    assert got == pytest.approx({"a": 200, "b": 1200, None: 1000})


def test_rounding_keeps_the_amount():
    draw = random.Random(6)
    sizes = sorted((draw.randint(0, 500) for _ in range(900)), reverse=True)
    chances = mixing.settle(sizes, [0.3] * 900, draw, last=True)
    assert set(chances) <= {0.0, 1.0}
    assert sum(s * c for s, c in zip(sizes, chances, strict=True)) == pytest.approx(0.3 * sum(sizes), abs=250)


def test_mix_over_several_levels(spark, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP", 10)
    draw = random.Random(7)
    rows = [(i, "w " * draw.randint(1, 50), "hot" if i % 3 else f"s{i % 4}") for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs).toPandas()
    assert sorted(mixed.doc_id) == list(range(1500))
    for _, own in mixed.groupby("source"):
        assert abs((own["copies"] * own["size"]).sum() - own["target"].iloc[0]) <= 50
    assert mixed.copies.max() <= 2
    again = mixing.mix_sources(docs).toPandas()
    assert dict(zip(again.doc_id, again.copies, strict=True)) == dict(zip(mixed.doc_id, mixed.copies, strict=True))


def test_mix_of_odd_rows(odd_docs, no_docs):
    assert mixing.mix_sources(odd_docs).count() == len(document_rows())
    assert mixing.take_mix(odd_docs).columns == odd_docs.columns
    assert mixing.take_mix(no_docs).count() == 0


def test_shards_of_near_equal_bytes(spark, odd_docs, no_docs):
    rows = spark.range(5000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 97).cast("int")).alias("text")
    )
    placed = sharding.place_records(rows, 7, fresh_dir(spark, "map")).toPandas()
    loads = placed.groupby("shard")["size"].sum()
    assert len(loads) == 7
    assert loads.max() - loads.min() < 200
    for _, own in placed.groupby("shard"):
        assert sorted(own.place) == list(range(len(own)))
    assert sharding.place_records(odd_docs, 3, fresh_dir(spark, "map")).count() == len(document_rows())
    assert sharding.place_records(no_docs, 3, fresh_dir(spark, "map")).count() == 0


def test_rebalancing_moves_few_slots(spark):
    loads = spark.range(200).select(F.col("id").cast("int").alias("slot"), (100 + F.col("id") % 7).alias("bytes"))
    before = sharding.assign_slots(loads, 4)
    after = sharding.assign_slots(loads, 5, current=before)
    moved = before.join(after.withColumnRenamed("shard", "new"), "slot").filter("shard != new")
    assert 35 <= moved.count() <= 50
    by_shard = after.join(loads, "slot").groupBy("shard").agg(F.sum("bytes")).collect()
    assert max(r[1] for r in by_shard) - min(r[1] for r in by_shard) <= 300


def test_a_stored_slot_map_serves_later_records(spark):
    path = fresh_dir(spark, "map")
    docs = spark.range(1000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), F.col("id").cast("int") % 90).alias("text"))
    first = sharding.place_records(docs, 40, path).collect()
    assert sorted(sharding.place_records(docs, 40, path).collect()) == sorted(first)
    new = docs.withColumn("doc_id", F.col("doc_id") + 1000).unionByName(docs.withColumn("doc_id", F.col("doc_id") + 2000))
    counts = [r["count"] for r in sharding.place_records(new, 40, path).groupBy("shard").count().collect()]
    assert len(counts) == 40 and max(counts) < 100
    assert {r.version for r in sharding.latest_map(spark, path).collect()} == {1}

    grown = {r.doc_id: r.shard for r in sharding.place_records(docs, 41, path).collect()}
    moved = sum(r.size for r in first if grown[r.doc_id] != r.shard)
    slots = {}
    for r in first:
        slots[r.virtual_slot] = slots.get(r.virtual_slot, 0) + r.size
    # The new shard's fair share has to move, and a shard gives up at most one slot beyond that.
    assert 0 < moved <= sum(slots.values()) / 41 + 40 * max(slots.values())
    assert set(grown.values()) == set(range(41))
    assert {r.version for r in sharding.latest_map(spark, path).collect()} == {2}

    named = docs.withColumn("shard", F.lit("own"))
    sharding.write_shards(named, path, f"{path}-out")
    stored = spark.read.parquet(f"{path}-out").collect()
    assert {r.doc_id: r._shard for r in stored} == grown and {r.shard for r in stored} == {"own"}
