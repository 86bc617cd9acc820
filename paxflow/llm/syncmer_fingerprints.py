"""Document fingerprints from closed syncmers.

A stretch of ``STRETCH`` bytes is a closed syncmer if, among the shorter strings inside it,
the one with the smallest hash is the first or the last. Whether that holds depends on
these bytes alone. So a passage has the same anchors wherever it occurs, whatever
stands around it, and two texts can be matched by the positions of their common anchors.
About one stretch in four is an anchor, and no two anchors are further apart than a
stretch is long.

A fingerprint keeps the ``ANCHORS`` anchors of smallest hash in the whole text, each with
its position. Since the same anchors are kept from equal passages, the common part of two
fingerprints shows how much two texts have in common.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxflow.llm.text_arrays import ByteHashes, encode, mix

STRETCH = 16
INNER = 9      # STRETCH - INNER + 1 inner strings, a power of two
ANCHORS = 64


def closed_syncmers(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The byte position and hash of every anchor, by position.

    A shorter text is one anchor as a whole; an empty one has none.
    """
    if len(text) < STRETCH:
        start = np.arange(1 if text else 0)
        return start, mix(ByteHashes(text).of(start, len(text)))
    hashes = ByteHashes(text)
    inner = hashes.of(np.arange(len(text) - INNER + 1), INNER)
    least, width = inner, 1
    while width < STRETCH - INNER + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    start = np.flatnonzero((least == inner[:len(least)]) | (least == inner[-len(least):]))
    return start, mix(hashes.of(start, STRETCH))


def fingerprint(text: bytes, size: int = ANCHORS) -> str:
    """``hash:position`` of the anchors with the smallest hashes, comma-joined by rising hash.

    A stretch that recurs counts where it occurs first.
    """
    start, value = closed_syncmers(text)
    value >>= np.uint64(32)
    least = value
    if len(value) > 4 * size:  # most anchors need no sorting; if many recur, all are sorted after all
        low = np.partition(value, 2 * size)[2 * size]
        few = np.flatnonzero(value <= low)
        if len(np.unique(value[few])) >= size:
            start, least = start[few], value[few]
    least, first = np.unique(least, return_index=True)
    kept = np.stack([least[:size].astype(np.int64), start[first[:size]]], 1)
    return ",".join(["%08x:%d"] * len(kept)) % tuple(kept.ravel().tolist())


def likeness(one: str, other: str, size: int = ANCHORS) -> float:
    """How much two texts have in common by their fingerprints, from 0 to 1.

    Common anchors count where at least two of them lie equally far apart in both texts, so
    passages count and single stock phrases do not. Twice their number is divided by the number
    of anchors of both, up to the hash that both fingerprints reach. Equal fingerprints, two
    empty ones included, give 1.
    """
    if one == other:
        return 1.0
    sides = [{a[:8]: a[9:] for a in f.split(",")} if f else {} for f in (one, other)]
    reach = min((next(reversed(side)) for side in sides if len(side) == size), default="g")
    sizes = [bisect_right(list(side), reach) for side in sides]
    shifts = Counter(int(sides[1][v]) - int(sides[0][v]) for v in sides[0].keys() & sides[1].keys())
    needed = min(2, *sizes)
    return 2 * sum(n for n in shifts.values() if n >= needed) / max(1, sum(sizes))


def fingerprint_of(text: Column) -> Column:
    """The fingerprint of a whole text column. Null counts as empty, and an empty text has an empty one."""
    @F.arrow_udf("string")
    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(encode(t.as_py())) for t in texts], pa.string())
    return apply(text.cast("string"))


def likeness_of(one: Column, other: Column) -> Column:
    """:func:`likeness` of two fingerprint columns; null counts as empty."""
    @F.arrow_udf("double")
    def apply(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([likeness(a.as_py() or "", b.as_py() or "") for a, b in zip(left, right, strict=True)], pa.float64())
    return apply(one, other)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with the ``fingerprint`` of each text. Equal texts have equal ones, repeated rows
    stay, and an existing column of that name is replaced."""
    return docs.withColumn("fingerprint", fingerprint_of(F.col("text")))
