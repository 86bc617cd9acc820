"""Named queries that run each text operator over whole tables.

Each is a function of ``(spark, data_dir)``. Operators return texts, spans and ids;
the queries derive counts and digests from them, so results of any size can be
compared at a glance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paxflow.llm.bpe import encode_texts
from paxflow.llm.compression_quality import choose_examples, fit_model, score_quality
from paxflow.llm.contamination import find_leaks
from paxflow.llm.embedding_whitening import whitened_components
from paxflow.llm.near_duplicates import group_duplicates
from paxflow.llm.personal_data import find_personal_data
from paxflow.llm.quality_rules import measure_quality, trusted_documents
from paxflow.llm.repeated_lines import drop_repeated_lines
from paxflow.llm.repeated_passages import remove_repeated_passages
from paxflow.llm.secret_scan import find_secrets
from paxflow.llm.shuffle_order import shard_documents


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_digest(found: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Counts of the given kinds, a digest of their spans, and all spans written out."""
    base = found.withColumn("base", F.filter("spans", lambda s: s["kind"].isin(*kinds)))
    found_kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(found_kinds, k))).cast("long").alias(f"n_{k}") for k in kinds]
    return base.select("doc_id", *counts, F.sha2(written(F.col("base")), 256).alias("base_sha256"),
                       written(F.col("spans")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return group_duplicates(table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairs of a document and a benchmark item that it contains."""
    return find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the lines that ten or more share."""
    return drop_repeated_lines(table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials found in every document."""
    return span_digest(find_secrets(table(spark, data_dir, "documents")), ("assign", "access", "hex"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the token ids and the decoded text."""
    return encode_texts(table(spark, data_dir, "documents")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return span_digest(find_personal_data(table(spark, data_dir, "documents")), ("email", "ip", "card", "phone"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labels;
    ``held_out`` marks the documents of the other fifth."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = table(spark, data_dir, "labels").where(~held_out).select("doc_id", "quality")
    scored = score_quality(docs, fit_model(choose_examples(docs, labels)))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard and slot for every document, with shard sizes one row apart at most."""
    return shard_documents(table(spark, data_dir, "documents"), shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    return remove_repeated_passages(table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict for every document."""
    docs = table(spark, data_dir, "documents")
    return measure_quality(docs, trusted_documents(docs, table(spark, data_dir, "labels"))).select(
        F.col("doc_id").cast("long").alias("doc_id"), "quality.*")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding."""
    return whitened_components(table(spark, data_dir, "embeddings"))
