"""Running a function over whole texts inside Spark tasks, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paxflow.llm.text_arrays import chunks, encode

PART_BYTES = 4 << 20


def map_texts(rows: DataFrame, schema: str, make: Callable[[], Callable]) -> DataFrame:
    """Apply a function to the rows of each task in parts of a few megabytes.

    ``make()`` runs once per task and returns a function from the part's columns
    (one Python list each, in order) to output columns in the order of
    ``schema``, or to None for no output. If that function has an attribute
    ``finish``, it is called after the last part for a final set of columns.
    The column ``text`` arrives as UTF-8 bytes, null as empty bytes. One row
    longer than a part is handled on its own, so memory follows the part size
    or the longest text.
    """
    names = rows.columns
    target = to_arrow_schema(StructType.fromDDL(schema))

    def as_batch(columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type)
             for c, f in zip(columns, target, strict=True)], schema=target)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            sizes = batch.column(names.index("text")).nbytes // max(1, batch.num_rows)
            step = max(1, min(batch.num_rows, PART_BYTES // max(1, sizes)))
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                columns = {n: part.column(i).to_pylist() for i, n in enumerate(names)}
                columns["text"] = [encode(t) for t in columns["text"]]
                for piece in chunks([len(t) for t in columns["text"]], PART_BYTES):
                    out = work(*(c[piece] for c in columns.values()))
                    if out is not None:
                        yield as_batch(out)
        out = work.finish() if hasattr(work, "finish") else None
        if out is not None:
            yield as_batch(out)

    return rows.mapInArrow(run, schema)


def keyed_texts(docs: DataFrame) -> DataFrame:
    """The two columns that most operators read."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def text_function(schema: str, make: Callable[[], Callable]) -> Callable[[Column], Column]:
    """A column function from texts to structs, for use inside a projection.

    ``make()`` runs once per task and returns a function from a list of UTF-8
    texts (null as empty) to one tuple of ``schema`` values per text. The other
    columns of the row stay in Spark.
    """
    target = pa.struct(list(to_arrow_schema(StructType.fromDDL(schema))))

    @F.arrow_udf(StructType.fromDDL(schema))
    def apply(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = make()
        names = [f.name for f in target]
        for part in parts:
            out = []
            step = max(1, min(len(part), PART_BYTES // max(1, part.nbytes // max(1, len(part)))))
            for at in range(0, len(part), step):
                texts = [encode(t) for t in part.slice(at, step).to_pylist()]
                for piece in chunks([len(t) for t in texts], PART_BYTES):
                    out += work(texts[piece])
            yield pa.array([dict(zip(names, row, strict=True)) for row in out], target)
    return lambda text: apply(text.cast("string"))
