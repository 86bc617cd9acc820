"""Removing passages that an earlier document already holds, byte by byte.

A byte goes if a string of ``LENGTH`` bytes around it also occurs in a document with
a smaller id. Sorting the suffixes at every position of a corpus would move many
times its size, so few positions are sorted:

1. In each window of ``LENGTH`` bytes, the short string with the smallest hash is its
   anchor. Equal windows have equal anchors, so only anchors are compared first.
   Polynomial prefix hashes give the hash of any substring at once.
2. The surroundings of an anchor are the windows that have it as theirs. Where they equal
   those of an earlier document's anchor, all these windows are settled.
3. Where surroundings differ, at the edges of a passage, the suffixes at the anchors
   are sorted. Neighbours in that order tell how far a common passage can reach,
   and only windows within that reach are compared one by one.

Two strings count as equal if two 64-bit hashes agree: one of the anchor, one of
the surroundings or the window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxflow.llm.batches import keyed_texts, map_texts
from paxflow.llm.text_arrays import ByteHashes, chunks, mix
from paxflow.session import materialize

LENGTH = 50
ANCHOR = 16
SPAN = LENGTH - ANCHOR + 1
# A row is known by its id; where ids repeat, ``which`` tells their texts apart.
ROW = ["doc_id", "which"]
POSITION = np.uint64(0xFFFFFFFF)
COLUMNS = ["anchor", "around", "doc_id", "which", "place"]
# A bucket holds the anchors of about so many bytes of text. Small corpora have buckets enough for all tasks.
BUCKET, LEAST_BUCKETS = 16 << 20, 2048
PART = 1 << 17   # bytes of text hashed at once, few enough for a processor's cache


def slide(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The best of each ``width`` neighbouring values, by doubling the width."""
    have = 1
    while 2 * have <= width:
        values = best(values[:-have], values[have:]) if len(values) > have else values[:0]
        have *= 2
    rest = width - have
    return best(values[:-rest], values[rest:]) if rest and len(values) > rest else values if not rest else values[:0]


class Anchors:
    """The anchors of a chunk of texts: their hash (``value``), where they stand (``at``), in which ``text``,
    and where the bytes of all windows that have this anchor ``begin`` and ``end``."""

    def __init__(self, texts: list[bytes]):
        self.hashes = ByteHashes(b"".join(texts))
        self.first = np.cumsum([0, *map(len, texts)])
        sums = self.hashes.sums
        short = (sums[ANCHOR:] - sums[:-ANCHOR]) * self.hashes.down[:max(0, len(sums) - ANCHOR)]
        # Of equal hashes the first counts, so that equal windows have their anchor in the same place.
        ranked = short & ~POSITION | np.arange(len(short), dtype=np.uint64)
        anchor = (slide(ranked, SPAN, np.minimum) & POSITION).astype(np.int64)
        text = np.repeat(np.arange(len(texts)), np.diff(self.first))
        # Windows that would cross into the next text do not count.
        window = np.flatnonzero(text[:len(anchor)] == text[LENGTH - 1:])
        new = np.flatnonzero(np.diff(anchor[window], prepend=-1))
        self.at, self.begin = anchor[window[new]], window[new]
        self.end = window[np.append(new, len(window))[1:] - 1] + LENGTH
        self.text = text[self.at]
        self.value = mix(short[self.at])

    def places(self) -> np.ndarray:
        """Position in the text and the bytes to either side in one number each; see :func:`bounds`."""
        return (self.at - self.first[self.text]) << 12 | (self.at - self.begin) << 6 | (self.end - self.at)


def bounds(places: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, anchor and end of each place."""
    places = np.array(places, np.int64)
    at = places >> 12
    return at - (places >> 6 & 63), at, at + (places & 63)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in any of the columns."""
    out = np.zeros(len(columns[0]), bool)
    out[:1] = True
    for values in columns:
        out[1:] |= values[1:] != values[:-1]
    return out


def find_later(order: np.ndarray, anchor: np.ndarray, around: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
    """Whether each row in ``order`` has equal surroundings in an earlier document; equal rows are neighbours there."""
    first = np.flatnonzero(changes(anchor[order], around[order]))
    ids = doc_id[order]
    earliest = np.minimum.reduceat(ids, first) if len(first) else ids
    return ids > np.repeat(earliest, np.diff(first, append=len(order)))


def pack(columns: np.ndarray) -> bytes:
    """Columns of 64-bit numbers, the first bytes of all numbers first: small numbers then compress well."""
    return columns.view(np.uint8).reshape(*columns.shape, 8).transpose(0, 2, 1).tobytes()


def unpack(packed: bytes, columns: int) -> np.ndarray:
    parts = np.frombuffer(packed, np.uint8).reshape(columns, 8, -1)
    return np.ascontiguousarray(parts.transpose(0, 2, 1)).view(np.int64)[:, :, 0]


def find_anchors(docs: DataFrame, buckets: int) -> DataFrame:
    """The anchors of all texts in packed ``rows`` of :data:`COLUMNS`, dealt into buckets by their hash.

    Copies that lie in one part of the texts are settled at once (their ``place`` is negative). They
    need no comparison with other parts, so they are dealt out by document instead of all
    meeting at their anchor.
    """
    def make():
        def work(doc_ids, texts, which):
            parts = []
            for part in chunks(map(len, texts), PART):
                found = Anchors(texts[part])
                length = found.end - found.begin
                ids, rows = np.array(doc_ids[part], np.int64), np.array(which[part], np.int64)
                around = mix(found.hashes.of(found.begin, length) + length.astype(np.uint64))
                parts.append(np.stack((found.value.view(np.int64), around.view(np.int64), ids[found.text],
                                       rows[found.text], found.places())))
            every = np.concatenate(parts, axis=1)
            anchor, around, doc_id, _, place = every
            order = np.argsort(around)
            done = order[find_later(order, anchor, around, doc_id)]
            anchor[done] = mix((doc_id[done] + (place[done] >> 28)).view(np.uint64)).view(np.int64)
            around[done] = 0
            place[done] = ~place[done]
            bucket = (anchor.view(np.uint64) >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            order = np.argsort(bucket, kind="stable")
            every, bucket = every[:, order], bucket[order]
            first = np.flatnonzero(changes(bucket))
            return bucket[first], [pack(np.ascontiguousarray(every[:, a:b]))
                                   for a, b in zip(first, np.append(first, len(bucket))[1:], strict=True)]
        return work
    return map_texts(docs, "bucket long, rows binary", make)


def compare_anchors(anchors: DataFrame) -> DataFrame:
    """``doc_id``, ``which``, ``place`` and ``settled`` of the anchors that matter: settled ones lie in
    surroundings that an earlier document has too; the others need a closer look. Where a
    document repeats its own surroundings, one look is enough: a row with null marks the repeat.
    """
    def run(bucket: pa.Table) -> pa.Table:
        rows = np.concatenate([unpack(r, len(COLUMNS)) for r in bucket["rows"].to_pylist()], axis=1)
        order = np.lexsort(rows[3::-1])
        settled = find_later(order, *rows[:3])
        anchor, around, doc_id, which, place = rows[:, order]
        settled |= place < 0
        kinds = np.bincount(np.cumsum(changes(anchor)) - 1, changes(anchor, around))
        look = ~settled & changes(anchor, around, doc_id, which)
        own_repeat = ~settled & ~look & np.append(False, look[:-1])
        keep = settled | (look | own_repeat) & (kinds[np.cumsum(changes(anchor)) - 1] > 1)
        return pa.table({"doc_id": doc_id[keep], "which": which[keep], "place": np.where(place < 0, ~place, place)[keep],
                         "settled": pa.array(settled[keep], mask=own_repeat[keep])})
    return anchors.groupBy("bucket").applyInArrow(run, "doc_id long, which long, place long, settled boolean")


def cut_suffixes(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """The texts around the unsettled anchors in ``marks``: ``after`` begins with the anchor,
    ``before`` holds the bytes in front of it, last one first."""
    def make():
        def work(doc_ids, texts, which, marks):
            rows = [(i, w, at, t[at:end], t[begin:at][::-1])
                    for i, t, w, found in zip(doc_ids, texts, which, marks, strict=True)
                    for begin, at, end in zip(*bounds(found), strict=True)]
            return tuple(zip(*rows, strict=True)) or None
        return work
    open_marks = marks.where("not settled").groupBy(*ROW).agg(F.collect_set("place").alias("marks"))
    return map_texts(docs.join(open_marks, ROW).select("doc_id", "text", "which", "marks"),
                     "doc_id long, which long, at int, after binary, before binary", make)


def padded(values: pa.Array) -> np.ndarray:
    """Strings of up to ``LENGTH`` bytes as the rows of a matrix."""
    return np.frombuffer(b"".join(v.ljust(LENGTH, b"\0") for v in values.to_pylist()), np.uint8).reshape(-1, LENGTH)


def common_extension(suffixes: np.ndarray) -> np.ndarray:
    """How many first bytes each sorted suffix shares with any other, at most.

    In sorted order no suffix shares more than a neighbour does. The outer two have
    neighbours elsewhere and count as wholly shared, which costs work but changes no result.
    """
    equal = suffixes[1:] == suffixes[:-1]
    shared = np.where(equal.all(1), LENGTH, equal.argmin(1))
    return np.maximum(np.append(LENGTH, shared), np.append(shared, LENGTH))


def compare_suffixes(suffixes: DataFrame) -> DataFrame:
    """Hashes of the windows that may occur twice: ``anchor``, ``value``, ``doc_id``, ``which`` and start ``at``.

    Suffixes are sorted once forwards and once backwards from their anchor. What
    neighbours have in common bounds how far a shared window can reach to either side.
    """
    def forwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                shared = common_extension(padded(batch["after"]))
                yield batch.append_column("shared", pa.array(shared, pa.int32())).filter(pa.array(shared >= ANCHOR))

    def backwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            before, after = batch["before"].to_pylist(), batch["after"].to_pylist()
            most = np.minimum(common_extension(padded(batch["turned"])) - ANCHOR, [len(b) for b in before])
            least = LENGTH - np.minimum(batch["shared"].to_numpy(), [len(a) for a in after])
            row, left = np.nonzero((np.arange(SPAN) >= least[:, None]) & (np.arange(SPAN) <= most[:, None]))
            width = SPAN - 1 + LENGTH
            hashes = ByteHashes(b"".join(b[::-1].rjust(SPAN - 1, b"\0") + a.ljust(LENGTH, b"\0")
                                         for b, a in zip(before, after, strict=True)))
            middle = row * width + SPAN - 1
            yield pa.RecordBatch.from_arrays([
                pa.array(mix(hashes.of(middle, ANCHOR)).view(np.int64)),
                pa.array(mix(hashes.of(middle - left, LENGTH)).view(np.int64)),
                *(batch[c].take(pa.array(row)) for c in ROW),
                pa.array(batch["at"].to_numpy()[row] - left, pa.int32())], ["anchor", "value", *ROW, "at"])

    def in_order(rows: DataFrame, suffix: str) -> DataFrame:
        order = [suffix, *ROW, "at"]  # the id splits a suffix that very many documents hold
        return rows.repartitionByRange(*order).sortWithinPartitions(*order)

    ahead = in_order(suffixes, "after").mapInArrow(
        forwards, "doc_id long, which long, at int, after binary, before binary, shared int")
    turned = F.concat(F.substring("after", 1, ANCHOR), "before")
    return in_order(ahead.withColumn("turned", turned), "turned").mapInArrow(
        backwards, "anchor long, value long, doc_id long, which long, at int")


def late_windows(windows: DataFrame) -> DataFrame:
    """``doc_id``, ``which`` and start ``at`` of the windows that an earlier document has too."""
    key = ["anchor", "value"]
    earliest = (windows.groupBy(*key).agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
                .where("earliest < latest").drop("latest"))
    return windows.join(earliest, key).where("doc_id > earliest").select(*ROW, "at")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove each byte that a 50-byte string covers which also starts in a document
    with a smaller ``doc_id``.

    Returns one row per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs) and ``kept``, the remaining UTF-8 bytes joined. Strings
    are judged on the input texts. Null texts are empty; texts under 50 bytes
    keep everything, as do rows without ``doc_id``, which are no document's
    predecessor either. Rows with the same ``doc_id`` do not count as earlier than
    each other. Other columns are ignored.
    """
    rows = keyed_texts(docs)
    repeated = materialize(rows.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("again")),
                           "repeated-ids")
    which = F.when(F.col("again").isNotNull(), F.xxhash64("text")).otherwise(0).cast("long")
    rows = rows.join(repeated, F.col("doc_id") == F.col("again"), "left").select("doc_id", "text", which.alias("which"))
    named = rows.where("doc_id is not null")
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    marks = materialize(compare_anchors(find_anchors(named, max(LEAST_BUCKETS, size // BUCKET))), "anchors")
    suffixes = materialize(cut_suffixes(named, marks), "suffixes")
    windows = late_windows(materialize(compare_suffixes(suffixes), "windows"))
    nothing = F.lit(None).cast("int")
    spans = (marks.where("settled or settled is null")
             .select(*ROW, F.when(F.col("settled"), F.col("place")).alias("around"), nothing.alias("at"),
                     F.col("settled").isNull().alias("own_repeats"))
             .unionByName(windows.select(*ROW, F.lit(None).cast("long").alias("around"), "at", F.lit(False).alias("own_repeats")))
             .groupBy(*ROW).agg(F.collect_list("around").alias("around"), F.collect_set("at").alias("at"),
                                F.max("own_repeats").alias("own_repeats")))

    def make():
        def work(doc_ids, texts, _, around, at, own_repeats):
            out = []
            for text, anchors, starts, again in zip(texts, around, at, own_repeats, strict=True):
                edge = np.zeros(len(text) + 1, np.int64)
                (begin, _, end), starts = bounds(anchors or []), np.array(starts or [], np.int64)
                if again and len(starts):
                    hashes = ByteHashes(text)
                    every = hashes.of(np.arange(len(text) - LENGTH + 1), LENGTH)
                    starts = np.flatnonzero(np.isin(every, every[starts]))
                np.add.at(edge, np.concatenate((begin, starts)), 1)
                np.add.at(edge, np.concatenate((end, starts + LENGTH)), -1)
                gone = np.cumsum(edge)[:-1] > 0
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                out.append((len(text), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum()), kept))
            return doc_ids, *zip(*out, strict=True)
        return work
    return map_texts(rows.join(materialize(spans, "passages"), ROW, "left")
                     .select("doc_id", "text", "which", "around", "at", "own_repeats"),
                     "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary", make)
