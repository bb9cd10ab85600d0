"""Token ids as Parquet files that can be read selectively.

Files hold documents in ascending id order, one row each: the id, where its
tokens start, how many there are, and the ids as a list column. Token ids are
dictionary encoded; document ids and positions are delta encoded, so metadata
costs little and is read without touching tokens. Row groups and pages are
small enough that a range of document ids reads only the pages that hold it
(Parquet column indexes).
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kvbatch.llm.arrow import lists, map_batches
from kvbatch.llm.tokenizing import encode_texts
from kvbatch.sources.tables import read_table
from kvbatch.sources.workspace import fresh_dir

FORMAT = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#part_start": "false",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "compression": "zstd",
}

#: Text pieces whose ids a worker remembers, about 200 bytes each.
KNOWN_PIECES = 1_200_000


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    partitions: int | None = None,
) -> None:
    """Encode every whole text and write it to ``path`` in ascending id order.

    ``tokenizer`` is a tokenizers JSON file that every executor can read. Null
    and empty texts hold only ``end_id``. Rows without an id come first; rows
    that repeat an id are all kept, ordered by text. An empty table writes a
    readable empty dataset. Other columns are ignored.
    """
    n = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id", "text")

    def encode(batches):
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                coded = encode_texts(tokenizer, some["text"].to_pylist(), end_id, KNOWN_PIECES)
                lengths = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
                ends = start + np.cumsum(lengths)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": some["doc_id"],
                        "part": pa.array(np.full(len(coded), part, np.int32)),
                        "part_start": pa.array(ends - lengths),
                        "n_tokens": pa.array(lengths),
                        "tokens": lists(np.frombuffer(b"".join(coded), "<i4"), lengths),
                    }
                )
                start = int(ends[-1])

    encoded = ordered.mapInArrow(
        encode, "doc_id long, part int, part_start long, n_tokens long, tokens array<int>"
    )
    encoded.write.options(**FORMAT).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start (tokens of all documents before
    it), n_tokens and tokens. Only the columns and pages a query needs are
    read. The starts of the files are sums over one row per file."""
    rows = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy("part")
        .agg(F.sum("n_tokens").alias("n"))
        .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    )
    return rows.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "tokens"
    )


def _checksums(batch: pa.RecordBatch) -> dict:
    tokens = batch["tokens"]
    values = memoryview(np.ascontiguousarray(tokens.flatten().to_numpy(), "<u4")).cast("B")
    ends = np.cumsum(tokens.value_lengths().to_numpy()) * 4
    sums, first = [], 0
    for end in ends.tolist():
        sums.append(zlib.crc32(values[first:end]))
        first = end
    kept = {c: batch[c] for c in ("doc_id", "start", "n_tokens")}
    return kept | {"ids_crc32": pa.array(sums, pa.int64())}


def token_file_digest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token files of all documents and read them back: each
    document's place, length and checksum as found in the files."""
    path = fresh_dir(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_table(spark, sf_dir, "documents"), path, tokenizer, end_id=2)
    return map_batches(
        read_token_files(spark, path),
        _checksums,
        "doc_id long, start long, n_tokens long, ids_crc32 long",
    )
