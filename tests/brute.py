"""Plain-Python statements of the line rules, used to check the Spark jobs.

They read the same Parquet tables with DuckDB and split file bytes with
``bytes.splitlines``, an implementation independent of the jobs' own.
"""

from __future__ import annotations

import bz2
import gzip

from tests.oracle import duck_rows

BOM = b"\xef\xbb\xbf"


def decompress(path: str, data: bytes) -> bytes:
    if path.endswith(".gz"):
        return gzip.decompress(data)
    if path.endswith(".bz2"):
        return bz2.decompress(data)
    return data


def lines_of(data: bytes):
    """(offset, text, length incl. terminator, terminator) for each line."""
    out, pos = [], 0
    for piece in data.splitlines(keepends=True):
        body = piece.rstrip(b"\r\n")
        term = len(piece) - len(body)
        text = body[3:] if pos == 0 and body.startswith(BOM) else body
        out.append((pos, text.decode("utf-8", "replace"), len(text) + term, term))
        pos += len(piece)
    return out


def records_of(data: bytes, delim: bytes):
    out, pos = [], 0
    parts = data.split(delim)
    if parts and parts[-1] == b"":
        parts = parts[:-1]
    for p in parts:
        text = p[3:] if pos == 0 and p.startswith(BOM) else p
        out.append((pos, text.decode("utf-8", "replace")))
        pos += len(p) + len(delim)
    return out


def files(base_dir: str, where: str = "true"):
    return duck_rows(
        base_dir,
        f"SELECT file_id, path, archive, content, arrived FROM text_files WHERE {where}",
    )


def latest(rows, key=lambda r: r[1]):
    best = {}
    for r in rows:
        k = key(r)
        if k not in best or (r[4], r[0]) > (best[k][4], best[k][0]):
            best[k] = r
    return list(best.values())


PLAIN = "NOT (path LIKE '%.gz' OR path LIKE '%.bz2')"
LOOSE = "archive IS NULL"
