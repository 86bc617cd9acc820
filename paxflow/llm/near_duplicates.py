"""Near-duplicate documents by MinHash with tensored tables.

Documents are sets of five-word shingles. Two small collections of MinHash keys
are computed for each set, and every pairing of a key of the first with a key of
the second names a place in one hash table. So 40 minimum hashes fill 100 tables
that would otherwise take 400.

Inside a table place, documents are sorted by a sketch of their other minimum
hashes and neighbours become candidates. Their number therefore follows the
number of documents, however many share a place. Candidates are confirmed on the
full shingle sets, and confirmed links are joined into groups.

Where many documents share a template without being linked, they sort between the
two ends of a real link. So groups that have similar neighbours outside are then
searched without sampling, by their rarest shingles: two linked documents differ in
so few shingles that they must share one of these, and a template is not among them.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxflow.llm.batches import keyed_texts, map_texts
from paxflow.llm.text_arrays import mix, shingle_sets
from paxflow.operators.graph import component_labels
from paxflow.session import materialize

PERCENT = 75
COLLECTION = 10           # keys in each of the two collections
ROWS = 2                  # minimum hashes in a key
HASHES = 2 * COLLECTION * ROWS
SKETCH = 48               # four-bit samples kept of further minimum hashes
LEAST_EQUAL = 22          # of the samples; a pair at the threshold has 37 on average
BITMAPS = 512             # pieces of the key filter, 2 MB in all
BITMAP_BITS = 32768       # in each piece, as Spark's bitmap functions make them
_FACTORS = mix(np.arange(1, SKETCH + HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def minimum_hashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of a set under each of the hash functions."""
    best = np.full(len(_FACTORS), 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 2048):
        part = shingles[at:at + 2048]
        best = np.minimum(best, (part * _FACTORS[:, None]).min(1))
    return mix(best)


def sketch_documents(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, a ``digest`` of the shingle set, the
    ``hashes`` that make table keys, and three words of four-bit ``samples``."""
    shifts = np.arange(16, dtype=np.uint64) * np.uint64(4)

    def make():
        def work(doc_ids, texts):
            size, digest, hashes, samples = [], [], [], []
            for found in shingle_sets(texts):
                size.append(len(found))
                digest.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                least = minimum_hashes(found)
                hashes.append(least[:HASHES].view(np.int64))
                nibbles = (least[HASHES:] & np.uint64(15)).reshape(3, 16) << shifts
                samples.append(np.bitwise_or.reduce(nibbles, 1).view(np.int64))
            return doc_ids, size, digest, hashes, *np.array(samples, np.int64).reshape(-1, 3).T
        return work
    return map_texts(keyed_texts(docs), "doc_id long, n_shingles long, digest binary, "
                     "hashes array<long>, s0 long, s1 long, s2 long", make)


def table_places(nodes: DataFrame) -> DataFrame:
    """One row for each document and table: ``place``, the sort key ``near``, ``node``."""
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                least = part["hashes"].flatten().to_numpy().view(np.uint64).reshape(len(part), 2, COLLECTION, ROWS)
                slot = np.arange(2 * COLLECTION, dtype=np.uint64).reshape(2, COLLECTION)
                key = mix(least[..., 0] * np.uint64(0xD6E8FEB86659FD93) + least[..., 1] + slot)
                place = mix(key[:, 0, :, None] * np.uint64(0xA0761D6478BD642F) + key[:, 1, None, :])
                words = np.stack([part[c].to_numpy().view(np.uint64) for c in ("s0", "s1", "s2")], 1)
                turn = np.arange(COLLECTION**2)
                by = (turn % 16 * 4).astype(np.uint64)
                near = words[:, turn % 3]
                near = (near << by) | (near >> (np.uint64(64) - by) % np.uint64(64))
                yield pa.RecordBatch.from_arrays([
                    pa.array(place.reshape(-1).view(np.int64)), pa.array(near.reshape(-1).view(np.int64)),
                    pa.array(np.repeat(part["node"].to_numpy(), COLLECTION**2))], ["place", "near", "node"])
    return nodes.select("node", "hashes", "s0", "s1", "s2").mapInArrow(run, "place long, near long, node long")


def neighbours(places: DataFrame) -> DataFrame:
    """Distinct pairs ``(a, b)``, a < b, of documents next to each other in a place."""
    def run(batches):
        before = None
        for batch in batches:
            place, node = batch["place"].to_numpy(), batch["node"].to_numpy()
            if before is not None:
                place, node = np.append(before[0], place), np.append(before[1], node)
            if len(place):
                before = place[-1], node[-1]
                same = np.flatnonzero((place[1:] == place[:-1]) & (node[1:] != node[:-1]))
                pairs = np.unique(np.sort(np.stack([node[same], node[same + 1]], 1), 1), axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
    order = ["place", "near", "node"]
    return (places.repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(run, "a long, b long").distinct())


def likely(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs whose samples agree often enough, with that number as ``equal``."""
    def side(name: str) -> DataFrame:
        return nodes.select(F.col("node").alias(name), *(F.col(f"s{i}").alias(f"{name}{i}") for i in range(3)))

    def different(i: int):
        bits = F.expr(f"a{i} ^ b{i}")
        for step in (1, 2):
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, step))
        return F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111)))

    equal = F.lit(SKETCH) - different(0) - different(1) - different(2)
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .select("a", "b", equal.alias("equal")).where(F.col("equal") >= LEAST_EQUAL))


def texts_of(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose ``node`` is in ``nodes``.

    A bitmap of hashed nodes first drops most other rows where they are read, so
    their texts are not shuffled. It has ``BITMAPS`` pieces of 4 KB at most, however
    many nodes there are; the join decides on what it lets through.
    """
    def with_place(rows: DataFrame) -> DataFrame:
        place = F.pmod(F.xxhash64("node"), F.lit(BITMAPS * BITMAP_BITS))
        return rows.select("*", F.floor(place / BITMAP_BITS).cast("int").alias("piece"),
                           (place % BITMAP_BITS).cast("int").alias("place"))

    bitmaps = with_place(nodes).groupBy("piece").agg(F.bitmap_construct_agg("place").alias("bits"))
    byte = "cast(conv(hex(substring(bits, cast(place div 8 as int) + 1, 1)), 16, 10) as int)"
    likely_rows = (with_place(texts).join(F.broadcast(materialize(bitmaps, "node-bitmaps")), "piece")
                   .where(f"shiftright({byte}, place % 8) & 1 = 1").select(texts.columns))
    return materialize(likely_rows, "likely-texts").join(nodes, "node", "left_semi")


def confirm(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets have ``percent`` of their union in common."""
    def run(batches):
        for batch in batches:
            keep = []
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                left = shingle_sets([t or b"" for t in part["text_a"].to_pylist()])
                right = shingle_sets([t or b"" for t in part["text_b"].to_pylist()])
                for x, y in zip(left, right, strict=True):
                    shared = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    a = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return pairs.select("a", "b").join(b, "b").join(a, "a").mapInArrow(run, "a long, b long")


def rare_shingles(texts: DataFrame, percent: int) -> DataFrame:
    """The shingles by which a linked document can be found, rarest first.

    ``texts`` has ``node``, ``text`` and ``group``; a node may have several texts.
    Returns ``shingle``, ``node``, ``group``, ``size`` (of the set), ``at`` (the place
    in the order, from 0) and ``short``: whether a partner of the same size or larger
    can be found by it. Shingles of one text alone come first in the order and are
    left out.
    """
    def make():
        def work(nodes, groups, keys, texts):
            found = list(shingle_sets(texts))
            sizes = np.array([len(x) for x in found])
            return (*(np.repeat(np.array(c, np.int64), sizes) for c in (nodes, groups, keys, sizes)),
                    np.concatenate(found).view(np.int64))
        return work

    keyed = texts.select("node", "group", F.xxhash64("text").alias("key"), F.col("text").cast("string").alias("text"))
    every = materialize(map_texts(keyed, "node long, group long, key long, size long, shingle long", make), "shingles")
    shared = every.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Of its own shingles, a document can miss this many in a link with a smaller
    # one, and this many in a link with one that is not smaller.
    missed = F.expr(f"size * {100 - percent} div 100")
    missed_short = F.expr(f"size * {100 - percent} div {100 + percent}")
    listed = every.join(shared, "shingle").groupBy("node", "group", "key", "size").agg(
        F.array_sort(F.collect_set(F.struct("n", "shingle"))).alias("found"))
    alone = F.col("size") - F.size("found")
    return (listed.withColumn("alone", alone).where(F.col("alone") <= missed)
            .select("node", "group", "size", "alone", F.posexplode(
                F.slice("found", F.lit(1), (missed + 1 - F.col("alone")).cast("int"))).alias("i", "x"))
            .select(F.col("x.shingle").alias("shingle"), "node", "group", "size", (F.col("alone") + F.col("i")).alias("at"))
            .withColumn("short", F.col("at") <= missed_short))


def links_by_rare_shingles(texts: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs ``(a, b)``, a < b, that include every link between two groups."""
    rare = materialize(rare_shingles(texts, percent), "rare-shingles")
    x, y = (rare.select("shingle", *(F.col(c).alias(f"{c}_{side}") for c in ("node", "group", "size", "at")), "short")
            for side in "xy")
    # What can still be in common, this shingle being the first that is.
    most = F.least(F.col("size_x") - F.col("at_x"), F.col("size_y") - F.col("at_y"))
    return (x.where("short").drop("short").join(y.drop("short"), "shingle")
            .where("group_x != group_y and (size_x < size_y or size_x = size_y and node_x < node_y)")
            .where((100 + percent) * most >= percent * (F.col("size_x") + F.col("size_y")))
            .select(F.least("node_x", "node_y").alias("a"), F.greatest("node_x", "node_y").alias("b")).distinct())


def between_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs whose ends are in different groups, with ``group_a`` and ``group_b``.
    A node without a group is one of its own."""
    for end in "ab":
        named = groups.select(F.col("node").alias(end), F.col("component").alias(f"group_{end}"))
        pairs = pairs.join(named, end, "left").withColumn(f"group_{end}", F.coalesce(f"group_{end}", end))
    return pairs.where("group_a != group_b")


def group_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Group documents that are linked, directly or over others, by near-equal text.

    Two documents are linked if the intersection of their distinct five-word
    shingles (A-Z lower-cased) is at least ``percent`` of the union. Returns one
    row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest ``doc_id`` of the group) and ``kept`` (whether it is that document).

    A shorter text is one shingle. Null, empty and blank texts have none and are
    linked with nothing. A row without ``doc_id`` is a group of its own, with a
    null ``component_id``, and is kept. Rows that repeat a ``doc_id`` belong to
    one group. Other columns are ignored.
    """
    rows = materialize(sketch_documents(docs), "sketches")
    usable = rows.where("n_shingles > 0 and doc_id is not null")
    owners = materialize(usable.groupBy("digest").agg(F.min("doc_id").alias("node")), "distinct-sets")
    nodes = materialize(usable.join(owners, "digest").where("doc_id = node").drop("doc_id"), "distinct-sketches")
    pairs = materialize(likely(neighbours(table_places(nodes)), nodes), "candidates")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    every = docs.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("string").cast("binary").alias("text"))
    texts = materialize(texts_of(every, ends), "candidate-texts")

    # One link to the most similar neighbour joins most groups. The remaining
    # candidates matter only where they would connect two groups.
    first = pairs.groupBy("b").agg(F.max_by("a", F.struct("equal", "a")).alias("a"))
    links = materialize(confirm(first, texts, percent), "links")
    groups = materialize(component_labels(links), "groups")
    apart = between_groups(pairs, groups).join(first, ["a", "b"], "left_anti")
    more = materialize(confirm(apart, texts, percent), "links")
    # A doc_id with several texts ties their groups together.
    spread = usable.groupBy("doc_id").agg(F.min("digest").alias("x"), F.max("digest").alias("y")).where("x != y")
    twice = materialize(usable.join(spread.select("doc_id"), "doc_id").join(owners, "digest")
                        .select(F.col("doc_id").alias("a"), F.col("node").alias("b")), "repeated-ids")
    stars = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    groups = materialize(component_labels(stars.unionByName(more).unionByName(twice)), "groups")

    # Candidates between groups that are no links show where others may hide links.
    crowded = between_groups(pairs, groups).select(F.explode(F.array("group_a", "group_b")).alias("group")).distinct()
    # Their documents are found by id alone, so that no large group moves its texts to one task.
    ids = (texts.select("node").distinct().join(groups, "node", "left")
           .select("node", F.coalesce("component", "node").alias("group")).join(crowded, "group", "left_semi"))
    members = texts.join(materialize(ids, "crowded-documents"), "node")
    hidden = materialize(links_by_rare_shingles(members, percent), "candidates")
    last = materialize(confirm(hidden, texts, percent), "links")
    stars = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    final = materialize(component_labels(stars.unionByName(last)), "groups")

    named = owners.join(final, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component_id"))
    out = rows.join(materialize(named, "set-groups"), "digest", "left").select(
        "doc_id", "n_shingles",
        F.when(F.expr("n_shingles > 0 and doc_id is not null"), F.col("component_id"))
        .otherwise(F.col("doc_id")).alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def keep_one_of_each(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` without the documents that near-duplicate one with a smaller id."""
    found = group_duplicates(docs, percent)
    dropped = found.where(~F.col("kept")).select(F.col("doc_id").alias("dropped_id")).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")
