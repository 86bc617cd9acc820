"""Whitening, hard negatives and fingerprints against plain restatements of what they compute.

All rows are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from paxflow.llm import corpus_queries, hard_negatives
from paxflow.llm.embedding_whitening import whitened_components
from paxflow.llm.hard_negatives import mine_hard_negatives
from paxflow.llm.syncmer_fingerprints import INNER, STRETCH, closed_syncmers, fingerprint, fingerprint_documents, likeness
from paxflow.llm.text_arrays import ByteHashes

SCHEMA = "vec_id long, embedding array<float>, label int"
NAN, INF = float("nan"), float("inf")
UNUSABLE = [(900, None, 1), (901, [], 1), (902, [None] * 6, 1), (903, [NAN] * 6, 1), (904, [INF, *[0.0] * 5], 1),
            (905, [0.5] * 5, 1), (None, [0.5] * 6, 1)]


def made_vectors(n: int, dims: int = 6, seed: int = 3) -> np.ndarray:
    """Vectors whose dimensions differ in spread and depend on each other; every tenth is the same."""
    draw = np.random.RandomState(seed)
    rows = draw.normal(size=(n, dims)) * np.arange(1, dims + 1) @ draw.normal(size=(dims, dims)) / 10
    rows[::10] = rows[0]
    return rows.astype(np.float32)


def test_whitening_equals_the_covariance_matrix_of_all_rows(spark):
    rows = made_vectors(300)
    table = spark.createDataFrame([(i, v, 0) for i, v in enumerate(rows.tolist())] + UNUSABLE, SCHEMA)
    table = table.repartition(5).select("*", *(F.lit(1).alias(c) for c in ("vector", "i", "value", "component", "n")))
    found = {(r["vec_id"], r["component"]): r for r in whitened_components(table, 4).collect()}
    steps = np.floor(rows.astype(float) * 1024).astype(np.int64)
    far = steps - steps.mean(0)
    size, axes = np.linalg.eigh(far.T @ far / 300)
    assert len(found) == 1200 and {k[1] for k in found} == {1, 2, 3, 4}
    for c in range(1, 5):
        expected = far @ axes[:, -c] / np.sqrt(size[-c])
        got = np.array([found[i, c]["whitened"] for i in range(300)])
        assert np.allclose(got, expected) or np.allclose(got, -expected)
        assert found[0, c]["explained"] == pytest.approx(size[-c] / size.sum())
    assert found[7, 1]["deviation"] == sum((300 * x - s) ** 2 for x, s in zip(steps[7].tolist(), steps.sum(0).tolist()))
    assert found[7, 1]["n"] == 300 and found[7, 1]["identity_error"] < 1e-9


def test_whitening_of_dependent_and_of_equal_vectors(spark):
    line = [(i, [float(i), 2.0 * i, 0.0, 1.0], 0) for i in range(50)]
    found = whitened_components(spark.createDataFrame(line, SCHEMA)).collect()
    assert len(found) == 50 and all(r["explained"] == pytest.approx(1) for r in found)
    assert whitened_components(spark.createDataFrame([(i, [0.5, 1.0], 0) for i in range(9)], SCHEMA)).count() == 0
    assert whitened_components(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("segment_rows", [8192, 40])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, segment_rows):
    monkeypatch.setattr(hard_negatives, "SEGMENT_ROWS", segment_rows)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", segment_rows)
    vectors = made_vectors(400).tolist()
    labels = [None if i % 50 == 1 else i % 3 if i % 2 else 0 for i in range(400)]
    rows = [(i, v, label) for i, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    table = spark.createDataFrame(rows + UNUSABLE + rows[:30] + [(5, [9.0] * 6, 9)], SCHEMA)
    found = mine_hard_negatives(table.withColumn("segment", F.lit(1)), F.col("vec_id") % 4 == 0)
    whole = {i: [int(x) for x in np.floor(np.array(v, float) * 256)] for i, v, label in rows if label is not None}
    expected = []
    for a in (i for i in whole if i % 4 == 0):
        score = {i: sum(x * y for x, y in zip(v, whole[a], strict=True)) for i, v in whole.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            expected += [(a, p, n, i, score[p], score[i]) for n, i in enumerate(fits[:10], 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected) and len(expected) > 1000
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 4 == 0).count() == 0


def test_cells_come_by_falling_bound_and_none_is_passed_over():
    rows = np.floor(made_vectors(500, 7).astype(float) * 256)
    books = [hard_negatives.fit_codebook(h) for h in np.array_split(rows, 2, axis=1)]
    index = hard_negatives.Segment(np.arange(500), np.zeros(500), rows, books)
    cells = list(index.cells(rows[3]))
    assert sum(end - start for _, start, end in cells) == 500
    assert [b for b, _, _ in cells] == sorted((b for b, _, _ in cells), reverse=True)
    assert all((index.rows[start:end] @ rows[3]).max() <= bound for bound, start, end in cells)


def test_anchors_are_closed_syncmers_and_free_of_context():
    draw = random.Random(4)
    text = bytes(draw.choices(b"abcdefgh ", k=3000))

    def chosen(stretch: bytes) -> bool:
        hashes = ByteHashes(stretch)
        inner = [int(hashes.of(np.array([i]), INNER)[0]) for i in range(STRETCH - INNER + 1)]
        return min(inner) in (inner[0], inner[-1])
    start, value = closed_syncmers(text)
    assert start.tolist() == [i for i in range(len(text) - STRETCH + 1) if chosen(text[i:i + STRETCH])]
    assert max(np.diff(start)) <= STRETCH
    moved, same = closed_syncmers(b"other words before " + text[500:900] + b" and behind")
    inside = (start >= 500) & (start <= 900 - STRETCH)
    assert set(zip((start[inside] - 500 + 19).tolist(), value[inside].tolist(), strict=True)) <= set(
        zip(moved.tolist(), same.tolist(), strict=True))


def test_likeness_follows_the_common_part():
    draw = random.Random(5)
    one, other = (" ".join(f"word{draw.randrange(10 ** 6)}" for _ in range(2000)).encode() for _ in range(2))
    for share in (0.0, 0.25, 0.5, 0.9):
        cut = int(len(one) * share)
        assert likeness(fingerprint(one), fingerprint(one[:cut] + other[cut:])) == pytest.approx(share, abs=0.2)
    assert likeness(fingerprint(one), fingerprint(b"a new start. " + one)) > 0.9
    assert likeness("", "") == 1 and likeness("", fingerprint(one)) == 0
    assert fingerprint(b"same " * 5000).count(":") <= 5


def test_fingerprints_of_odd_rows(spark):
    texts = [None, "", "short", "short", "é" * 30, "x" * 100_000, "one passage of some length", "one passage of some length"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("fingerprint", F.lit(1))
    found = {r["doc_id"]: r["fingerprint"] for r in fingerprint_documents(docs).collect()}
    assert len(found) == 8 and found[0] == found[1] == "" and found[2] == found[3] != "" and found[6] == found[7]
    assert fingerprint_documents(docs.limit(0)).count() == 0


def test_named_whitening_query(spark, data_root):
    found = corpus_queries.whitened_embeddings(spark, f"{data_root}/odd")
    usable = spark.read.parquet(f"{data_root}/odd/embeddings.parquet").where("embedding is not null").count()
    assert found.count() == 8 * usable and found.agg(F.max("identity_error")).first()[0] < 1e-4
