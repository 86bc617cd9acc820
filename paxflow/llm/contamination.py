"""Test items that leaked into a training corpus.

An item counts as leaked when a document holds at least three quarters of the
item's distinct five-word shingles. Items are short and documents may be very
long, so only the items are sketched, in partitions by size: in MinHash order, an
item keeps its smallest shingle hashes, one more than items of its partition may
miss. Whatever quarter is absent from a document, one kept hash is present, so
looking the sketches of a partition up in the document's shingles finds every leak.
A document searches only the partitions of items that it is large enough to hold.
Each hit is then confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxflow.llm.batches import keyed_texts, map_texts, text_function
from paxflow.llm.text_arrays import encode, mix, shingle_sets
from paxflow.session import materialize

BLOCK_BYTES = 32 << 20


def size_class(size: int) -> int:
    """Upper end of an item's size class; classes grow by an eighth."""
    top = 1
    while top < size:
        top += max(1, top // 8)
    return top


def held(found: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted, non-empty ``found``."""
    return found[np.minimum(np.searchsorted(found, values), len(found) - 1)] == values


class ItemIndex:
    """A block of items: full shingle sets, and sketches partitioned by size.

    The partitions lie one behind the other, small items first, so the ones that a
    document can hold items of are a leading part and are looked up together.
    """

    def __init__(self, items: list[tuple[int, str]], percent: int):
        self.percent = percent
        items = [(i, s) for (i, _), s in zip(items, shingle_sets([encode(t) for _, t in items]),
                                             strict=True) if len(s)]
        self.ids = [i for i, _ in items]
        self.sets = [s for _, s in items]
        classes = defaultdict(list)
        for i, found in enumerate(self.sets):
            classes[size_class(len(found))].append(i)
        values, owners, least = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], []
        for top, members in sorted(classes.items()):
            keep = top * (100 - percent) // 100 + 1
            kept = [self.sets[i][np.argsort(mix(self.sets[i]))[:keep]] for i in members]
            owner = np.repeat(members, [len(k) for k in kept])
            order = np.argsort(np.concatenate(kept), kind="stable")
            values.append(np.concatenate(kept)[order])
            owners.append(owner[order])
            least.append(-(-percent * min(len(self.sets[i]) for i in members) // 100))
        self.values, self.owner = np.concatenate(values), np.concatenate(owners)
        self.ends = np.cumsum([len(v) for v in values])
        self.least = np.array(least, np.int64)  # shingles that a document needs for any item of a partition

    def search(self, found: np.ndarray) -> list[tuple[int, int, int]]:
        """``(item, shared shingles, item shingles)`` of the items in a document."""
        end = self.ends[np.searchsorted(self.least, len(found), "right")]
        if not end:
            return []
        out = []
        for i in np.unique(self.owner[:end][held(found, self.values[:end])]).tolist():
            shared = int(held(found, self.sets[i]).sum())
            if 100 * shared >= self.percent * len(self.sets[i]):
                out.append((self.ids[i], shared, len(self.sets[i])))
        return out


def item_blocks(items: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split the items so that no block's texts exceed the bound by much."""
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n = max(1, -(-total // block_bytes))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(n))
    return [items.where(part == i) for i in range(n)]


def in_passes(items: DataFrame, block_bytes: int, apply: Callable[[Broadcast], DataFrame]) -> Iterator[DataFrame]:
    """``apply`` for each block of items, as broadcast ``(item_id, text)`` tuples; a null text is empty.

    If there are several blocks, the result of each is written before the next block is
    read, so one block at a time is in memory.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"),
                         F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    blocks = item_blocks(items, block_bytes)
    for block in blocks:
        rows = items.sparkSession.sparkContext.broadcast([tuple(r) for r in block.collect()])
        out = apply(rows)
        if len(blocks) > 1:
            out = materialize(out, "leaks")
            rows.unpersist()
        yield out


def find_leaks(docs: DataFrame, items: DataFrame, percent: int = 75,
               block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every pair of a document and a test item that it contains.

    ``items`` has ``item_id`` and ``text``. Returns ``doc_id``, ``item_id``,
    ``n_shared`` and ``n_item`` (distinct shingles). Items shorter than five
    words match a document only if it is just those words. Null and empty texts
    match nothing. Repeated documents or items repeat their pairs. Items are
    broadcast in blocks of about ``block_bytes`` of text, each compared with all
    documents, so a larger test set means more passes, not more memory.
    """
    def search(rows: Broadcast) -> DataFrame:
        def make():
            index = ItemIndex(rows.value, percent)

            def work(doc_ids, texts):
                hits = [(d, *hit) for d, found in zip(doc_ids, shingle_sets(texts), strict=True)
                        for hit in index.search(found)]
                return list(zip(*hits, strict=True)) if hits else None
            return work
        return map_texts(keyed_texts(docs), "doc_id long, item_id long, n_shared long, n_item long", make)

    return reduce(DataFrame.unionByName, in_passes(items, block_bytes, search))


def drop_leaked(docs: DataFrame, items: DataFrame, percent: int = 75,
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents that contain no test item, with all their columns.

    Each row is judged by its own text, so rows without a ``doc_id`` count too.
    Null and empty texts contain nothing and stay, as does everything if there are no items.
    """
    def without(rows: Broadcast) -> DataFrame:
        def make():
            index = ItemIndex(rows.value, percent)
            return lambda texts: [(bool(index.search(found)),) for found in shingle_sets(texts)]
        return docs.where(~text_function("leaked boolean", make)(F.col("text"))["leaked"])

    for kept in in_passes(items, block_bytes, without):
        docs = kept
    return docs
