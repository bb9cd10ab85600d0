"""Split file contents into records with their byte offsets.

Input rows carry a whole file's bytes (from the ``binaryFile`` source, or a
table of landed files). Output rows are the file's records:

* ``offset``: the record's first byte in the (decompressed) file;
* ``line``: its text, UTF-8 with each maximal invalid byte sequence read as
  U+FFFD; a UTF-8 byte-order mark at the start of the file is left out;
* ``length``: its bytes in the file plus its own terminator (BOM excluded);
* ``term``: the terminator's length (2 for CRLF, 1 for LF or CR, the
  delimiter's length, or 0 at the end of the file);
* ``line_no``: its 1-based number in the file.

Lines end at LF, CR or CRLF; empty lines are records; a final unterminated
part is a record; a file ending in a terminator has no extra empty record;
an empty file has none. With ``delimiter``, every non-overlapping occurrence
of that string ends a record instead, and LF and CR are ordinary characters.

Spark has no built-in that splits binary content and reports byte
positions, so this step runs as an Arrow-batched Python function
(``mapInArrow``) over each task's files; decompression uses the standard
gzip and bz2 codecs, chosen by file extension. A task holds one decompressed
file at a time; output batches are cut by records and by bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_FIELDS = [
    T.StructField("offset", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("term", T.IntegerType(), False),
    T.StructField("line_no", T.LongType(), False),
]


def split_records(
    df: DataFrame,
    content: str = "content",
    name: str | None = "path",
    keep: Sequence[str] = (),
    delimiter: str | None = None,
    decompress: bool = True,
    batch_rows: int = 65536,
    batch_bytes: int = 4 * 1024 * 1024,
) -> DataFrame:
    """One row per record of each file: ``keep`` columns plus the record
    fields above. With ``decompress``, files whose ``name`` ends in '.gz' or
    '.bz2' are decompressed first."""
    keep = list(keep)
    inputs = list(dict.fromkeys(keep + [content] + ([name] if name and decompress else [])))
    schema = T.StructType([df.schema[c] for c in keep] + RECORD_FIELDS)
    delim = None if delimiter is None else delimiter.encode("utf-8")
    out_names = keep + [f.name for f in RECORD_FIELDS]
    use_codec = bool(name and decompress)

    def run(batches):
        import bz2
        import gzip
        import re

        import pyarrow as pa

        ends = re.compile(rb"\r\n|\r|\n")
        bom = b"\xef\xbb\xbf"

        def pieces(data):
            pos = 0
            if delim is None:
                for m in ends.finditer(data):
                    yield pos, data[pos : m.start()], m.end() - m.start()
                    pos = m.end()
            else:
                width = len(delim)
                while True:
                    j = data.find(delim, pos)
                    if j < 0:
                        break
                    yield pos, data[pos:j], width
                    pos = j + width
            if pos < len(data):
                yield pos, data[pos:], 0

        for batch in batches:
            blobs = batch.column(content)
            names = batch.column(name).to_pylist() if use_codec else None
            kept = batch.select(keep) if keep else None
            cols = {"idx": [], "offset": [], "line": [], "length": [], "term": [], "line_no": []}

            held = 0

            def flush():
                idx = pa.array(cols["idx"], pa.int64())
                arrays = [kept.column(i).take(idx) for i in range(len(keep))] if keep else []
                arrays += [
                    pa.array(cols["offset"], pa.int64()),
                    pa.array(cols["line"], pa.string()),
                    pa.array(cols["length"], pa.int64()),
                    pa.array(cols["term"], pa.int32()),
                    pa.array(cols["line_no"], pa.int64()),
                ]
                for v in cols.values():
                    v.clear()
                return pa.RecordBatch.from_arrays(arrays, names=out_names)

            for r, blob in enumerate(blobs):
                data = blob.as_py()
                if not data:
                    continue
                if use_codec and names[r] is not None:
                    if names[r].endswith(".gz"):
                        data = gzip.decompress(data)
                    elif names[r].endswith(".bz2"):
                        data = bz2.decompress(data)
                for no, (off, raw, term) in enumerate(pieces(data), 1):
                    if off == 0 and raw.startswith(bom):
                        raw = raw[3:]
                    cols["idx"].append(r)
                    cols["offset"].append(off)
                    cols["line"].append(raw.decode("utf-8", "replace"))
                    cols["length"].append(len(raw) + term)
                    cols["term"].append(term)
                    cols["line_no"].append(no)
                    held += len(raw)
                    if len(cols["idx"]) >= batch_rows or held >= batch_bytes:
                        yield flush()
                        held = 0
            if cols["idx"]:
                yield flush()

    return df.select(*inputs).mapInArrow(run, schema)


def is_compressed(name: str) -> Column:
    """True for names ending in '.gz' or '.bz2'."""
    c = F.col(name)
    return c.endswith(".gz") | c.endswith(".bz2")
