"""Embedding vectors as blocks of whole numbers inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20
LARGEST = 2.0 ** 20


def usable_vectors(rows: DataFrame, column: str = "embedding", keys: Sequence[str] = ("vec_id",)) -> DataFrame:
    """``keys`` and ``vector`` (doubles) of the rows whose ``column`` is a usable vector.

    Rows with a null key, a null or empty vector, or an entry that is null, not finite or
    as large as ``LARGEST`` take no part. If vectors differ in length, those of the most
    common length count (the longest of equally common ones). Other columns are left out.
    """
    sound = F.forall(column, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    found = rows.where((F.size(column) > 0) & sound).select(
        *keys, F.col(column).cast("array<double>").alias("vector")).dropna(subset=list(keys))
    length = found.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return found.where(F.size("vector") == (length["length"] if length else 0))


def as_matrix(column: pa.Array, steps: int) -> np.ndarray:
    """Vectors of equal length as a matrix, each entry in whole steps of ``1 / steps``, rounded down."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return np.floor(flat * steps).astype(np.int64).reshape(len(column), -1)


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in blocks of a few megabytes."""
    for batch in batches:
        step = max(1, BLOCK_BYTES * batch.num_rows // max(1, batch.nbytes))
        for at in range(0, batch.num_rows, step):
            yield batch.slice(at, step)


def summed(vectors: DataFrame, steps: int, of_rows: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray | None:
    """The sum, over all vectors, of the matrix that ``of_rows`` makes from a block of them.

    Each task adds up its own blocks, and Spark adds up the tasks cell by cell, so only one
    matrix comes to the driver program. None without vectors. ``kind`` is ``long`` or ``double``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for block in blocks(batches):
            part = of_rows(as_matrix(block.column("vector"), steps))
            total = part if total is None else total + part
        if total is not None:
            i, j = np.indices(total.shape, np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (i, j, total)], ["i", "j", "value"])

    cells = (vectors.select("vector").mapInArrow(run, f"i int, j int, value {kind}")
             .groupBy("i", "j").agg(F.sum("value").alias("value")).collect())
    if not cells:
        return None
    out = np.zeros((1 + max(c["i"] for c in cells), 1 + max(c["j"] for c in cells)),
                   np.int64 if kind == "long" else float)
    for c in cells:
        out[c["i"], c["j"]] = c["value"]
    return out
