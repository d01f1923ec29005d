"""Run NumPy work over a text column, partition by partition, with Arrow batches.

``annotate`` adds computed columns to a DataFrame. The work function gets the
texts of a few megabytes of rows at a time as raw UTF-8 bytes, so memory is
bounded by the longest single text and not by the batch Spark delivers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_BYTES = 1 << 21
BLOCK_ROWS = 1 << 16


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and its row offsets; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    size = int(bounds[-1] - bounds[0])
    if data is None or size == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8, size, int(bounds[0])), bounds - bounds[0]


def row_blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of at most ``limit`` bytes and 65,536 rows, or of one longer row."""
    low, rows = 0, len(offsets) - 1
    while low < rows:
        high = int(np.searchsorted(offsets, offsets[low] + limit, side="right")) - 1
        high = min(rows, low + BLOCK_ROWS, max(high, low + 1))
        yield low, high
        low = high


def text_blocks(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of a batch with the bytes and row offsets of their texts."""
    data, offsets = text_bytes(batch.column(column))
    for low, high in row_blocks(offsets):
        start, end = offsets[low], offsets[high]
        yield batch.slice(low, high - low), data[start:end], offsets[low : high + 1] - start


def annotate(
    df: DataFrame,
    text: str,
    make_work: Callable[[], Callable[[np.ndarray, np.ndarray], dict[str, pa.Array]]],
    fields: list[T.StructField],
    keep: list[str] | None = None,
) -> DataFrame:
    """Columns ``keep`` of ``df`` (all by default) followed by computed ones.

    ``make_work`` runs once per task and returns the function of (bytes, row
    offsets) that computes the new columns of a block of rows. A kept column
    with the name of a new one gives way to it. Every input row gives one row.
    """
    new = [field.name for field in fields]
    kept = [name for name in (df.columns if keep is None else keep) if name not in new]
    # The text travels under a name of its own, so it can be read and replaced.
    source = df.select(*kept, F.col(text).cast("string").alias("__text"))
    schema = T.StructType([df.schema[name] for name in kept] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make_work()
        for batch in batches:
            for part, data, offsets in text_blocks(batch, "__text"):
                made = work(data, offsets)
                columns = [part.column(name) for name in kept] + [made[name] for name in new]
                yield pa.RecordBatch.from_arrays(columns, names=kept + new)

    return source.mapInArrow(run, schema)


def lists(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column: row ``i`` holds ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values, type=kind))
