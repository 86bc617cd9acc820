"""A reproducible global shuffle of rows into shards.

Every row gets a global number. A Feistel network over pairs of digits permutes
the numbers, walking on from any value outside the range until it lands inside.
The permuted number modulo the shard count is the shard, the quotient the slot.
Both follow from a formula, in either direction, with no sorting by random keys.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paxflow.llm.text_arrays import mix
from paxflow.session import materialize

ROUNDS = 6
BUCKETS = 4096


class Permutation:
    """A keyed permutation of ``0 .. n - 1``."""

    def __init__(self, n: int, seed: int = 0):
        self.n = n
        self.high = max(1, math.isqrt(max(0, n - 1)) + 1)
        self.low = max(1, -(-n // self.high))
        self.keys = mix(np.arange(ROUNDS, dtype=np.uint64) + np.uint64(seed) * np.uint64(1000003)
                        + np.uint64(1))

    def _turn(self, values: np.ndarray, back: bool) -> np.ndarray:
        high, low = values // self.low, values % self.low
        for r in range(ROUNDS)[::-1 if back else 1]:
            other, size = (low, self.high) if r % 2 == 0 else (high, self.low)
            step = (mix(other.astype(np.uint64) ^ self.keys[r]) % np.uint64(size)).astype(np.int64)
            step = -step if back else step
            if r % 2 == 0:
                high = (high + step) % size
            else:
                low = (low + step) % size
        return high * self.low + low

    def _walk(self, values: np.ndarray, back: bool) -> np.ndarray:
        out = self._turn(np.asarray(values, np.int64), back)
        while (outside := out >= self.n).any():
            out[outside] = self._turn(out[outside], back)
        return out

    def place(self, numbers: np.ndarray) -> np.ndarray:
        """The shuffled position of each row number."""
        return self._walk(numbers, back=False)

    def number(self, places: np.ndarray) -> np.ndarray:
        """The row number at each shuffled position."""
        return self._walk(places, back=True)


def number_rows(rows: DataFrame) -> tuple[DataFrame, int]:
    """``rows`` with a gapless ``row_number`` from 0, and the number of rows.

    Rows are counted per hash bucket of their values and numbered within it in the
    order of all their columns, so the numbers depend on the rows alone, not on
    files or partitions. Only the counts of the fixed number of buckets meet in
    one task.
    """
    bucket = F.pmod(F.xxhash64(*rows.columns), F.lit(BUCKETS))
    counts = materialize(rows.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n")),
                         "row-counts")
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("bucket").orderBy(*rows.columns)
    numbered = (rows.withColumn("bucket", bucket)
                .withColumn("place", F.row_number().over(within))
                .join(F.broadcast(starts), "bucket")
                .withColumn("row_number", F.col("start") + F.col("place") - 1)
                .drop("bucket", "place", "start"))
    return numbered, counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def shuffled_place(number: Column, n: int, seed: int = 0) -> Column:
    """Column of shuffled positions for a column of row numbers."""
    order = Permutation(n, seed)

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(order.place(numbers.to_numpy()))
    return place(number)


def shard_documents(docs: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """Assign every document a shard and a slot; shard sizes differ by one row at most.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``shard`` and ``slot``, which counts from 0 without gaps in each shard. A null
    text has size 1 and the checksum of empty text. Repeated rows each get a
    slot of their own; null ids are numbered like any other. An empty table
    gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    numbered, n = number_rows(rows)
    place = shuffled_place(F.col("row_number"), n, seed)
    return (numbered.withColumn("place", place)
            .select("doc_id", "size", "text_crc32",
                    (F.col("place") % shards).cast("int").alias("shard"),
                    F.floor(F.col("place") / shards).cast("long").alias("slot")))
