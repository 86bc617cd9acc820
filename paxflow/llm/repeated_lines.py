"""Removing lines that many documents share, with levelled runs of line hashes.

What is known about lines lives in runs: tables of line hashes, sorted by hash,
with the number of documents that hold the line and the smallest ``doc_id``
among them. A batch of documents adds one small run. When a level has
collected ``FANOUT`` runs, they are merged into one run of the next level, so
each hash is rewritten only a logarithmic number of times and a lookup merges a
few sorted runs. A new batch is joined with the runs without touching older texts.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxflow.llm.batches import map_texts
from paxflow.llm.text_arrays import BLANKS
from paxflow.session import materialize, new_work_dir

FANOUT = 4
BATCHES = 6
LEAST_DOCUMENTS = 10


def line_key(line: bytes) -> bytes:
    """16 bytes that stand for a line without outer blanks, A-Z lower-cased."""
    return hashlib.blake2b(line.strip(BLANKS).lower(), digest_size=16).digest()


BLANK_LINE = line_key(b"")


def with_row_key(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, and a ``row_key`` made of id and text: rows
    that share it are alike."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    key = F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), F.lit(":"), text)
    return docs.select(F.struct("*").alias("row"),
                       F.struct(F.xxhash64(key).alias("x"), F.xxhash64(F.lit(1), key).alias("y")).alias("row_key"))


def lines_of(docs: DataFrame) -> DataFrame:
    """The distinct non-blank lines of each row: ``row_key``, ``doc_id``, ``line``."""
    def make():
        def work(xs, ys, doc_ids, texts):
            found = [{line_key(x) for x in t.split(b"\n")} - {BLANK_LINE} for t in texts]
            return xs, ys, doc_ids, [sorted(f) for f in found]
        return work
    rows = with_row_key(docs).select("row_key.x", "row_key.y", F.col("row.doc_id").cast("long").alias("doc_id"),
                                     F.col("row.text").cast("string").alias("text"))
    found = map_texts(rows, "x long, y long, doc_id long, lines array<binary>", make)
    return found.select(F.struct("x", "y").alias("row_key"), "doc_id", F.explode("lines").alias("line"))


class LineRuns:
    """Levelled sorted runs below a folder of the shared work directory."""

    def __init__(self, spark: SparkSession, fanout: int = FANOUT):
        self.spark = spark
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []

    @staticmethod
    def merged(runs: DataFrame) -> DataFrame:
        return runs.groupBy("line").agg(F.sum("n_docs").alias("n_docs"), F.min("first_id").alias("first_id"))

    def write(self, run: DataFrame) -> DataFrame:
        path = new_work_dir(self.spark, "line-run")
        run.sortWithinPartitions("line").write.parquet(path)
        return self.spark.read.parquet(path)

    def add(self, lines: DataFrame) -> None:
        """Add the run of a batch (``line``, ``doc_id``) and compact full levels."""
        run = self.write(lines.groupBy("line").agg(F.count(F.lit(1)).alias("n_docs"), F.min("doc_id").alias("first_id")))
        for level in self.levels:
            level.append(run)
            if len(level) < self.fanout:
                return
            run = self.write(self.merged(self.union(level)))
            level.clear()
        self.levels.append([run])

    @staticmethod
    def union(runs: list[DataFrame]) -> DataFrame:
        out = runs[0]
        for run in runs[1:]:
            out = out.unionByName(run)
        return out

    def frequent(self, least_documents: int) -> DataFrame:
        """The lines found in so many documents, with the smallest ``doc_id``."""
        return self.merged(self.union([r for level in self.levels for r in level])).where(
            F.col("n_docs") >= least_documents).select("line", "first_id")


def strip_lines(docs: DataFrame, drops: DataFrame) -> DataFrame:
    """``docs`` without the lines listed per ``row_key`` in ``drops``; adds
    ``n_lines`` (before) and ``n_dropped``, in place of columns of these names."""
    @F.pandas_udf("struct<text: string, n_lines: long, n_dropped: long>")
    def cut(texts, drop):
        out = []
        for text, gone in zip(texts, drop, strict=True):
            lines = (text or "").split("\n")
            if gone is None:
                out.append((text or "", len(lines), 0))
                continue
            gone = set(gone)
            kept = [x for x in lines if line_key(x.encode("utf-8", "surrogatepass")) not in gone]
            out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    # A filter on the outcome must not run the function a second time below the projection.
    done = with_row_key(docs).join(drops, "row_key", "left").select(
        "row", cut.asNondeterministic()(F.col("row.text").cast("string"), F.col("drop")).alias("cut"))
    plain = [F.col("cut.text").alias("text") if c == "text" else F.col(f"row.`{c}`")
             for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return done.select(*plain, "cut.n_lines", "cut.n_dropped")


def drop_repeated_lines(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS,
                        keep_first: bool = False, batches: int = BATCHES) -> DataFrame:
    """Remove every line that at least ``least_documents`` documents share.

    Lines are compared without outer white space and with A-Z lower-cased; blank
    lines always stay. With ``keep_first``, the document with the smallest
    ``doc_id`` among those that share a line keeps it. Returns the columns of
    ``docs`` with the shortened ``text``, ``n_lines`` and ``n_dropped``.

    The rows' lines enter the runs in ``batches`` parts. A null text counts as
    one empty line and becomes empty text. Repeated rows count as documents each;
    a null ``doc_id`` is never the first.
    """
    spark = docs.sparkSession
    lines = materialize(lines_of(docs).withColumn("batch", F.pmod(F.col("row_key.x"), F.lit(batches))), "lines")
    runs = LineRuns(spark)
    for i in range(batches):
        runs.add(lines.where(F.col("batch") == i))
    common = materialize(runs.frequent(least_documents), "frequent-lines")
    found = lines.join(common, "line")
    if keep_first:
        found = found.where(~F.col("doc_id").eqNullSafe(F.col("first_id")))
    drops = materialize(found.groupBy("row_key").agg(F.collect_set("line").alias("drop")), "lines-to-drop")
    return strip_lines(docs, drops)
