"""Hard negatives for contrastive training, found with an inverted multi-index.

For an anchor and one of its positives (a near vector of the same label), a hard
negative is a vector of another label that is nearly, but not quite, as near. The
search is exact. Two codebooks, one for each half of the dimensions, divide vectors
into cells. The two half-scores of a cell's codewords, each with the radius around the
codeword, add up to a bound that no score in the cell exceeds. A heap hands out cells
by falling bound, and the search ends as soon as no open cell can change the result.

Vectors are dealt by a hash of their id into segments of some thousand, and anchors
into blocks. Each task searches one segment for one block of anchors, so no task grows
with the table or with a frequent label, and tasks return only their best few.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paxflow.llm.vectors import as_matrix, usable_vectors
from paxflow.session import materialize

STEPS = 256
SEGMENT_ROWS = 8192
ANCHOR_ROWS = 8192
CODEWORDS = 8
SAMPLE_ROWS = 2048   # vectors that the codebooks are fitted to; every vector is indexed
ROUNDS = 10


def fit_codebook(sample: np.ndarray) -> np.ndarray:
    """Up to ``CODEWORDS`` centres of the sample, by k-means from its first distinct rows."""
    _, first = np.unique(sample, axis=0, return_index=True)
    centres = sample[np.sort(first)[:CODEWORDS]]
    for _ in range(ROUNDS):
        code = nearest(sample, centres)
        centres = np.array([sample[code == k].mean(0) if (code == k).any() else c for k, c in enumerate(centres)])
    return centres


def nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The number of the nearest centre of each row."""
    return ((centres ** 2).sum(1) - 2 * rows @ centres.T).argmin(1)


def fit_codebooks(vectors: DataFrame) -> list[np.ndarray]:
    """One codebook per half of the dimensions, from a bounded sample by hash of the id."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id", "vector").limit(SAMPLE_ROWS).select("vector").toArrow()
    sample = as_matrix(rows.column("vector").combine_chunks(), STEPS).astype(float)
    return [fit_codebook(half) for half in np.array_split(sample, 2, axis=1)]


class Segment:
    """Some vectors, sorted by cell. Scores are exact: doubles hold these whole numbers."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, codebooks: list[np.ndarray]):
        halves = np.array_split(rows, 2, axis=1)
        codes = [nearest(h, c) for h, c in zip(halves, codebooks, strict=True)]
        order = np.lexsort(codes[::-1])
        self.ids, self.labels, self.rows = ids[order], labels[order], rows[order]
        self.codebooks = codebooks
        self.radii = []
        for half, code, centres in zip(halves, codes, codebooks, strict=True):
            radius = np.full(len(centres), -np.inf)
            np.maximum.at(radius, code, np.sqrt(((half - centres[code]) ** 2).sum(1)))
            self.radii.append(radius)
        cell = codes[0][order] * len(codebooks[1]) + codes[1][order]
        self.edges = np.searchsorted(cell, np.arange(len(codebooks[0]) * len(codebooks[1]) + 1)).tolist()

    def cells(self, query: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """``(bound, start, end)`` of each cell by falling bound, from two sorted lists of half-scores."""
        bounds, codes = [], []
        for part, centres, radius in zip(np.array_split(query, 2), self.codebooks, self.radii, strict=True):
            bound = centres @ part + np.sqrt(part @ part) * radius
            code = np.argsort(-bound)[:np.isfinite(radius).sum()]
            bounds.append((bound[code] + 1e-9 * np.abs(bound[code]) + 1e-6).tolist())
            codes.append(code.tolist())
        heap = [(-bounds[0][0] - bounds[1][0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if j + 1 < len(bounds[1]):
                heapq.heappush(heap, (-bounds[0][i] - bounds[1][j + 1], i, j + 1))
            if j == 0 and i + 1 < len(bounds[0]):
                heapq.heappush(heap, (-bounds[0][i + 1] - bounds[1][0], i + 1, 0))
            cell = codes[0][i] * len(self.codebooks[1]) + codes[1][j]
            if self.edges[cell] < self.edges[cell + 1]:
                yield -bound, self.edges[cell], self.edges[cell + 1]

    def best(self, query: np.ndarray, anchor: int, label: int, same: bool, k: int,
             windows: list[tuple[float, float]]) -> list[list[tuple[int, int]]]:
        """For each window of scores, the first ``k`` vectors in it as ``(score, id)``, highest first.

        Only vectors of the anchor's own label count, or only those of others. A window is
        certified once it holds ``k`` scores above the bound of all cells to come, or once that
        bound is below the window.
        """
        found: list[list[tuple[int, int]]] = [[] for _ in windows]
        open_windows = list(range(len(windows)))
        for bound, start, end in self.cells(query):
            open_windows = [w for w in open_windows if bound >= (
                -found[w][-1][0] if len(found[w]) == k else windows[w][0])]
            if not open_windows:
                break
            scores = self.rows[start:end] @ query
            fits = ((self.labels[start:end] == label) == same) & (self.ids[start:end] != anchor)
            for w in open_windows:
                low, high = windows[w]
                if len(found[w]) == k:
                    low = max(low, -found[w][-1][0])
                at = np.flatnonzero(fits & (scores >= low) & (scores <= high))
                if len(at):
                    new = zip((-scores[at]).astype(np.int64).tolist(), self.ids[start:end][at].tolist(), strict=True)
                    found[w] = heapq.nsmallest(k, [*found[w], *new])
        return [[(-s, i) for s, i in rows] for rows in found]


def one_per_id(table: pa.Table) -> pa.Table:
    """The rows with the smallest label and vector of each id."""
    ids = table.column("vec_id").to_pylist()
    if len(set(ids)) == len(ids):
        return table
    order = sorted(range(len(ids)), key=lambda i: (ids[i], table["label"][i].as_py(), table["vector"][i].as_py()))
    return table.take([i for n, i in enumerate(order) if n == 0 or ids[order[n - 1]] != ids[i]])


def search(vectors: DataFrame, anchors: DataFrame, codebooks: list[np.ndarray], sizes: tuple[int, int], k: int,
           same: bool, share: tuple[int, int] | None) -> DataFrame:
    """The best ``k`` vectors per anchor or, with ``share``, per anchor and positive.

    ``anchors`` carry ``positives``, an array of ids and scores. ``share`` gives the window as
    percentages of the positive's score.
    """
    n_segments, n_blocks = (1 + n // rows for n, rows in zip(sizes, (SEGMENT_ROWS, ANCHOR_ROWS), strict=True))

    def dealt(column: str, n: int):
        return F.pmod(F.xxhash64("vec_id", F.lit(column)), F.lit(n)).cast("int").alias(column)

    def every(column: str, n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(column)

    def run(segment: pa.Table, block: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if len(segment) and len(block):
            segment = one_per_id(segment)
            index = Segment(*(segment.column(c).to_numpy() for c in ("vec_id", "label")),
                            as_matrix(segment.column("vector").combine_chunks(), STEPS).astype(float), codebooks)
            queries = as_matrix(block.column("vector").combine_chunks(), STEPS).astype(float)
            for query, anchor, label, positives in zip(queries, *(block.column(c).to_pylist() for c in (
                    "vec_id", "label", "positives")), strict=True):
                windows = [(-np.inf, np.inf)] if share is None else [
                    (p["score"] * share[0] / 100, p["score"] * share[1] / 100) for p in positives]
                for p, rows in zip(positives if share else [{"id": None, "score": None}],
                                   index.best(query, anchor, label, same, k, windows), strict=True):
                    out += [(anchor, p["id"], p["score"], i, s) for s, i in rows]
        names = ["anchor_id", "positive_id", "positive_score", "id", "score"]
        columns = zip(*out, strict=True) if out else [[]] * len(names)
        return pa.table([pa.array(c, pa.int64()) for c in columns], names)

    left = vectors.select("*", dealt("segment", n_segments), every("block", n_blocks))
    right = anchors.select("*", dealt("block", n_blocks), every("segment", n_segments))
    found = left.groupBy("segment", "block").cogroup(right.groupBy("segment", "block")).applyInArrow(
        run, "anchor_id long, positive_id long, positive_score long, id long, score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, anchors: Column, n_positives: int = 5, n_negatives: int = 10,
                        share: tuple[int, int] = (30, 90)) -> DataFrame:
    """The hard negatives of every anchor and positive among all ``rows``.

    ``rows`` have ``vec_id``, ``label`` and ``embedding``; ``anchors`` is true for the anchors. A
    score is the inner product of two vectors whose entries are rounded down to 1/256, in units
    of 1/65536. An anchor's positives are the ``n_positives`` best others of its label. Its
    negatives for a positive are the first ``n_negatives`` vectors of other labels whose score
    lies within ``share`` percent of the positive's. Ties go to the smaller id.

    Rows without a label or a usable vector take no part (see :func:`usable_vectors`). An id that
    occurs repeatedly counts once, with its smallest label and vector. Anchors without positives
    and positives without negatives have no rows. Returns ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    columns = [F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding",
               F.coalesce(anchors, F.lit(False)).alias("is_anchor")]
    found = usable_vectors(rows.select(*columns), keys=("vec_id", "label", "is_anchor"))
    vectors, queries = found.drop("is_anchor"), found.where("is_anchor")
    chosen = materialize(queries.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
                         .select("vec_id", "row.*"), "anchors")
    sizes = vectors.count(), queries.count()
    pair = "array<struct<id: bigint, score: bigint>>"
    if not min(sizes):
        nothing = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        return rows.sparkSession.createDataFrame([], nothing)
    codebooks = fit_codebooks(vectors)
    near = search(vectors, chosen.withColumn("positives", F.array().cast(pair)), codebooks, sizes, n_positives, True, None)
    positives = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.array_sort(F.collect_list(F.struct("id", "score"))).cast(pair).alias("positives"))
    known = materialize(chosen.join(positives, "vec_id"), "anchors-with-positives")
    return search(vectors, known, codebooks, sizes, n_negatives, False, share).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
