"""The text preparation pipeline: from raw documents to token ids.

Each stage is a function of ``(spark, docs, data_dir)`` that takes what its
predecessor kept. All but the last return the columns of the documents table.
Rules drop bad documents first, so later stages neither learn from nor compare
them. Shared lines go before near-duplicates are sought, since they make
different documents look alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxflow.llm.bpe import encode_texts
from paxflow.llm.contamination import drop_leaked
from paxflow.llm.near_duplicates import keep_one_of_each
from paxflow.llm.quality_rules import keep_good, trusted_documents
from paxflow.llm.repeated_lines import drop_repeated_lines
from paxflow.session import new_work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that fail the quality rules."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return keep_good(docs, trusted_documents(docs, labels))


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that ten or more documents share from all but the first of them.

    A document that loses every line goes: earlier documents hold all its text.
    """
    cut = drop_repeated_lines(docs, keep_first=True)
    text = F.when(F.col("n_dropped") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    emptied = (F.col("n_dropped") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return cut.where(~emptied).withColumn("n_chars", text.cast("long")).select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_leaked(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids and decoded text of what is left."""
    return encode_texts(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontaminate),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written before the next reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
