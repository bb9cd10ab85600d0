"""Small helpers for steps that run over Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def slices(data: pa.RecordBatch | pa.Array, most: float = 16e6) -> Iterator:
    """Parts of at most about ``most`` bytes, more only where one row is
    larger: long texts make large batches."""
    rows = len(data) if isinstance(data, pa.Array) else data.num_rows
    step = max(1, int(rows * most / max(data.nbytes, 1)))
    for start in range(0, rows, step):
        yield data.slice(start, step)


def _apply(fn: Callable[[pa.RecordBatch], dict], batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        for part in slices(batch):
            yield pa.RecordBatch.from_pydict(fn(part))


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Apply ``fn`` to Arrow batches of at most about 16 MB (more only where
    one row is larger); it returns a dict of Arrow arrays in schema order."""
    return df.mapInArrow(partial(_apply, fn), schema)


def lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """A list column from concatenated values and the length of each list."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
