"""Pack documents into token sequences of a fixed length with little padding.

Documents are dealt into random groups. In each group texts are encoded, cut
where they exceed a sequence, and packed by first fit decreasing: pieces from
long to short, each into the first sequence with room. A tournament tree over
the room left in the sequences finds that one in a logarithmic number of
steps. Groups are independent, so packing needs one shuffle of the texts, and
mixing documents of all sources is a by-product.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvbatch.llm.tokenizing import encode_texts
from kvbatch.sources.tables import read_table

LENGTH = 2048
GROUP_DOCS = 2000
PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


def first_fit_decreasing(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item, taken from long to short, each put into
    the first bin with room. Ties keep their order."""
    leaves = 1 << max(1, int(len(lengths) - 1).bit_length())
    most = [room] * (2 * leaves)  # node i covers nodes 2i and 2i + 1
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        size, node = int(lengths[item]), 1
        while node < leaves:
            node *= 2
            if most[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, room - most[node]
        most[node] -= size
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
    return bins, offsets


def pack_group(doc_ids: pa.Array, coded: list[bytes], group: int, room: int) -> pa.Table:
    """Pieces of the encoded documents with their places in sequences.
    ``coded`` holds 4 bytes per token id."""
    tokens = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
    pieces = -(-tokens // room)
    doc = np.repeat(np.arange(len(coded)), pieces)
    starts = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * room
    lengths = np.minimum(tokens[doc] - starts, room)
    bins, offsets = first_fit_decreasing(lengths, room)
    spans = zip(doc.tolist(), (4 * starts).tolist(), (4 * (starts + lengths)).tolist(), strict=True)
    return pa.table(
        {
            "doc_id": doc_ids.take(pa.array(doc)),
            "start": starts,
            "length": lengths,
            "ids": pa.array([coded[d][a:b] for d, a, b in spans], pa.binary()),
            "doc_tokens": tokens[doc],
            "sequence_id": (group << 32) + bins,
            "offset": offsets,
        }
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    room: int = LENGTH,
    group_docs: int = GROUP_DOCS,
    seed: int = 11,
) -> DataFrame:
    """One row per piece: doc_id, start (its document's tokens before it),
    length, ids (32-bit little-endian integers), doc_tokens, sequence_id and
    offset in that sequence.

    Null and empty texts are a document of ``end_id`` alone. Repeated rows and
    rows without an id are packed like any other. Other columns are ignored.
    """
    groups = max(1, -(-docs.count() // group_docs))
    dealt = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.floor(F.rand(seed) * groups).alias("group")
    )

    def pack(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        coded = encode_texts(tokenizer, rows["text"].to_pylist(), end_id)
        return pack_group(rows["doc_id"].combine_chunks(), coded, rows["group"][0].as_py(), room)

    return dealt.groupBy("group").applyInArrow(pack, PIECES)


def _packed(docs: DataFrame) -> DataFrame:
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(docs, tokenizer, end_id=1)


def document_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Places and checksums of the pieces of all documents."""
    return _packed(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def pack_corpus(docs: DataFrame) -> DataFrame:
    """The packed sequences of ``docs``, piece by piece with their ids."""
    return _packed(docs)
