"""Session helpers: the shared work folder and tables written below it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder that all executors share: ``spark.checkpoint.dir``, or else a folder
    of the warehouse.

    Intermediate tables, checkpoints and job state live below it, so they survive
    the loss of any executor.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return (path or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/work").rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the shared checkpoint folder."""
    return f"{shared_dir(spark)}/paxflow-{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str = "table") -> DataFrame:
    """Write a small intermediate result to the shared folder and read it back.

    This cuts the lineage (a lost executor re-reads the file instead of
    recomputing the plan), lets several later joins share one computation, and
    gives the optimizer exact file statistics for its join choices.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
