"""Whiten vectors: project them on their principal components, each scaled to variance 1.

Components are right singular vectors of the centred rows X, found by Golub-Kahan-Lanczos
bidiagonalisation in blocks. A step takes some directions V, forms X V and from that
X' (X V), and makes both orthogonal to all that came before. Left vectors are as long as
the table and never stored: each is X times a short vector, so one pass over the rows
gives both products. The band matrix that arises is small; its singular vectors lead to
the components.

Entries are first put on a grid of whole numbers, so means and deviations are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlearn.llm.tables import Workspace

_PACK_BYTES = 1 << 20
_LARGEST = 1e12  # entries beyond this have no place on the grid
_ACCURACY = 1e-13  # how far the components may be off, against the largest variance


def _packs(batches: Iterator[pa.RecordBatch], on_grid: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Rows of about a megabyte of vectors of one width: ids, entries as bytes, and exact sums."""
    for batch in batches:
        widths = batch.column("vector").value_lengths().to_numpy()
        for width in np.unique(widths).tolist():
            same = batch.filter(pa.array(widths == width))
            step = max(1, _PACK_BYTES // (8 * width))
            for low in range(0, same.num_rows, step):
                part = same.slice(low, step)
                entries = part.column("vector").flatten().to_numpy()
                total = on_grid(entries.reshape(-1, width)).sum(axis=0)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([width], pa.int32()),
                        pa.array([part.num_rows]),
                        pa.array([entries.tobytes()]),
                        pa.array([total.tolist()], pa.list_(pa.int64())),
                        pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column("id")),
                    ],
                    names=["width", "n", "entries", "total", "ids"],
                )


def _outside(new: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal directions of ``new`` outside ``known``, and what ``new`` is in them."""
    size = np.linalg.norm(new)
    for _ in range(2):
        new = new - known @ (known.T @ new)
    directions, sizes, parts = np.linalg.svd(new, full_matrices=False)
    held = sizes > 1e-13 * size
    return directions[:, held], sizes[held, None] * parts[held]


def leading_components(product: Callable[[np.ndarray], np.ndarray], width: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Right singular vectors of X with the ``count`` largest singular values, and these squared.

    ``product(C)`` is X' (X C) for some columns C. Blocks have ``count`` directions, so
    components of equal size are all found. Ends when the components are exact, at the
    latest when the directions span all dimensions.
    """
    start = np.random.default_rng(1).normal(size=(width, min(count, width)))
    new, _ = _outside(start, np.zeros((width, 0)))
    right = np.zeros((width, 0))
    left = back = np.zeros((width, 0))  # the left vectors are X left, and back is X' (X left)
    band = np.zeros((0, 0))  # X right = (X left) band
    while True:
        right, made = np.hstack([right, new]), product(new)
        inside = left.T @ made
        short, made = new - left @ inside, made - back @ inside
        more = left.T @ made
        short, made, inside = short - left @ more, made - back @ more, inside + more
        squares, turn = np.linalg.eigh(short.T @ made)
        held = squares > 1e-14 * max(squares.max(), np.square(band).sum(axis=0).max(initial=0))
        sizes, turn = np.sqrt(squares[held]), turn[:, held]
        left, back = np.hstack([left, short @ turn / sizes]), np.hstack([back, made @ turn / sizes])
        band = np.block([[band, inside], [np.zeros((len(sizes), band.shape[1])), sizes[:, None] * turn.T]])
        if not band.size:
            return right[:, :0], np.zeros(0)
        new, link = _outside(back[:, back.shape[1] - len(sizes) :], right)
        outer, found, parts = np.linalg.svd(band, full_matrices=False)
        # X' takes the left singular vectors out of the directions seen by this much.
        error = found * np.linalg.norm(link @ outer[len(outer) - len(sizes) :], axis=0)
        if not new.shape[1] or right.shape[1] == width or error[:count].max() <= _ACCURACY * found[0] ** 2:
            return right @ parts[:count].T, found[:count] ** 2


def whiten(df: DataFrame, id: str, vector: str, count: int = 8, grid: int = 1024, shift: int = 0) -> DataFrame:
    """Each vector's ``whitened`` coordinates on the ``count`` leading components, and how these were fitted.

    Entries x count as floor(``grid`` * x) + ``shift``. All vectors are fitted. Columns:
    the id; ``n``, the number of vectors; ``deviation``, the exact squared distance from
    the mean times n squared; ``whitened``; ``explained``, each component's share of the
    variance; ``identity_error``, the largest difference between the covariance of the
    whitened coordinates and the identity, measured on all rows.

    Rows are left out if the vector is null or empty, has an entry that is null, not
    finite or beyond 1e12, or has another length than most. Repeated rows count each.
    There are fewer components if the vectors vary in fewer directions, none if all are
    equal. An empty table gives an empty result. Either sign of a component is right.
    """
    spark = df.sparkSession
    kind = df.schema[vector].dataType.elementType
    source = df.select(F.col(id).alias("id"), F.col(vector).alias("vector")).where(
        (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < _LARGEST))
    )
    stored = np.float32 if isinstance(kind, T.FloatType) else np.float64
    if stored is np.float64:
        source = source.withColumn("vector", F.col("vector").cast("array<double>"))
    id_type = df.schema[id].dataType

    def on_grid(entries: np.ndarray) -> np.ndarray:
        return np.floor(entries.astype(np.float64) * grid).astype(np.int64) + shift

    pack_type = T.StructType.fromDDL("width int, n long, entries binary, total array<long>").add("ids", T.ArrayType(id_type))
    packs = Workspace(df, "whitening").keep(
        source.mapInArrow(lambda batches: _packs(batches, on_grid), pack_type)
    )
    most = packs.groupBy("width").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), F.desc("width")).first()
    made = "n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"
    out_type = T.StructType([T.StructField(id, id_type), *T.StructType.fromDDL(made)])
    if most is None:
        return spark.createDataFrame([], out_type)
    width, n = most
    packs = packs.where(F.col("width") == width)
    sums = packs.select(F.posexplode("total")).groupBy("pos").agg(F.sum("col").alias("total")).toArrow()
    total = np.zeros(width, np.int64)
    total[sums.column("pos").to_numpy()] = sums.column("total").to_numpy()

    def matrices(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Each pack's vectors as n times their exact difference from the mean."""
        for entries in batch.column("entries"):
            yield n * on_grid(np.frombuffer(entries.as_buffer(), stored).reshape(-1, width)) - total

    def summed(work: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum over all vectors of a small matrix: tasks add up theirs, Spark adds those by cell."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            mine = [sum(work(rows / n) for rows in matrices(batch)) for batch in batches if batch.num_rows]
            if mine:
                cells = sum(mine)
                row, column = np.indices(cells.shape).reshape(2, -1)
                columns = [pa.array(row), pa.array(column), pa.array(cells.ravel())]
                yield pa.RecordBatch.from_arrays(columns, names=["row", "column", "value"])

        cells = packs.select("entries").mapInArrow(run, "row long, column long, value double")
        found = cells.groupBy("row", "column").agg(F.sum("value").alias("value")).toArrow()
        row, column, value = (c.to_numpy() for c in found.columns)
        out = np.zeros((row.max() + 1, column.max() + 1))
        out[row, column] = value
        return out

    components, variances = leading_components(lambda c: summed(lambda rows: rows.T @ (rows @ c)), width, min(count, width))
    scaled = components / np.sqrt(variances / n)

    def check(rows: np.ndarray) -> np.ndarray:
        """For the covariance of the whitened coordinates; a row more for the variance of all dimensions."""
        white = rows @ scaled
        return np.vstack([white.T @ white, np.full(white.shape[1], np.square(rows).sum())])

    identity_error, explained = 0.0, []
    if len(variances):
        checked = summed(check) / n
        identity_error = float(np.abs(checked[:-1] - np.eye(len(variances))).max())
        explained = (variances / n / checked[-1, 0]).tolist()

    def rows_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, far in zip(batch.column("ids"), matrices(batch), strict=True):
                # Squares of 64-bit numbers need more bits, so they are added up in three parts.
                high, low = far >> 26, far & ((1 << 26) - 1)
                parts = ((high * high).sum(axis=1), (high * low).sum(axis=1), (low * low).sum(axis=1))
                deviation = [Decimal((a << 52) + (b << 27) + c) for a, b, c in zip(*(p.tolist() for p in parts), strict=True)]
                white = (far / n) @ scaled
                k = len(ids.values)
                bounds = pa.array(np.arange(k + 1, dtype=np.int32) * white.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.values,
                        pa.array(np.full(k, n)),
                        pa.array(deviation, pa.decimal128(38, 0)),
                        pa.ListArray.from_arrays(bounds, pa.array(white.ravel())),
                        pa.array([explained] * k, pa.list_(pa.float64())),
                        pa.array(np.full(k, identity_error)),
                    ],
                    names=out_type.names,
                )

    return packs.select("ids", "entries").mapInArrow(rows_out, out_type)
