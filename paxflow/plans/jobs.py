"""Jobs that write tables: ingestion, validation, merging and the enriched table.

All writes replace whole outputs or whole year partitions, so re-running a job
after a failure gives the same table as one uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paxflow.operators import current, quality
from paxflow.plans.data import FlightData
from paxflow.schemas import RAW_ROUTE_MONTHS
from paxflow.session import new_work_dir
from paxflow.sources.readers import read_flight_extracts, read_route_months, table_path
from paxflow.sources.sinks import deal_out, unsorted_writes, write_table
from paxflow.streaming.runner import merge_partitions, read_merged

DEFAULT_YEARS = tuple(range(1990, 2025))
PREVIEW_COLUMNS = ["year", "usg_apt", "fg_apt", "usg_gdp", "fg_gdp", "jet_fuel_price"]


def preview_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the key enriched columns, ordered on all of them."""
    return (df.select(*PREVIEW_COLUMNS)
            .orderBy(*[F.asc_nulls_first(c) for c in PREVIEW_COLUMNS]).limit(n))


def write_enriched(data: FlightData, output_path: str) -> DataFrame:
    """Build the enriched table, write it partitioned by year (replacing any
    earlier output), print a five-row preview and return the written table.

    The facts meet by year before the joins make them several times as wide.
    """
    write_table(data.enriched_from(deal_out(data.clean), data.panel), output_path, dealt=True)
    written = data.spark.read.parquet(output_path)
    preview_rows(written).show(truncate=False)
    return written


def read_arrays(spark: SparkSession, paths: Sequence[str], unreadable_path: str) -> DataFrame:
    """Records of files that each hold one JSON array over many lines.

    A file that cannot be read to its end adds no record. The names of these files replace
    the list at ``unreadable_path``, so a file that was repaired since the last run counts.
    """
    schema = T.StructType([*RAW_ROUTE_MONTHS.fields, T.StructField("_corrupt_record", T.StringType())])
    rows = read_flight_extracts(spark, paths, multi_line=True, schema=schema).withColumn("file", F.input_file_name())
    broken = rows.where(F.col("_corrupt_record").isNotNull() & F.col("year").isNull()).select("file").distinct()
    broken.write.mode("overwrite").parquet(unreadable_path)
    names = spark.read.schema("file string").parquet(unreadable_path)
    return rows.join(names, "file", "left_anti").select(*RAW_ROUTE_MONTHS.names)


def ingest(spark: SparkSession, batch_paths: Sequence[str], output_path: str,
           counts_path: str, years: Sequence[int] = DEFAULT_YEARS,
           file_format: str = "json") -> DataFrame | None:
    """Land yearly extract batches into one raw table, every record as delivered.

    Batches are read with the declared all-text schema (absent fields are
    null), appended by column name, and kept where the year text is one of
    ``years``. ``file_format`` is ``json`` (one record per line), ``json_array`` (one
    array per file; unreadable files are listed at ``<counts_path>-unreadable``) or
    a Spark format. The raw table is written partitioned by year, replacing earlier
    output, and a row count per requested year (zero for empty years) plus a
    total row (``year`` null) goes to ``counts_path``. When no row is kept,
    nothing is written and earlier output stays; ``None`` is returned.
    """
    wanted = [str(y) for y in years]
    if not batch_paths:
        return None
    if file_format == "json":
        rows = read_flight_extracts(spark, batch_paths)
    elif file_format == "json_array":
        rows = read_arrays(spark, batch_paths, f"{counts_path}-unreadable")
    else:
        rows = spark.read.schema(RAW_ROUTE_MONTHS).format(file_format).load(list(batch_paths))
    kept = rows.where(F.col("year").isin(wanted))
    if kept.isEmpty():
        return None
    # A file with an array is read by one task and holds few years, so its rows are together.
    write_table(kept, output_path, dealt=file_format == "json_array")
    landed = read_route_months(spark, output_path).select(*RAW_ROUTE_MONTHS.names)
    per_year = landed.groupBy("year").count()
    requested = spark.createDataFrame([(y,) for y in wanted], "year string")
    counts = (requested.join(per_year, "year", "left")
              .select("year", F.coalesce("count", F.lit(0)).cast("bigint").alias("rows")))
    total = counts.agg(F.sum("rows").alias("rows")).select(
        F.lit(None).cast("string").alias("year"), "rows")
    counts.unionByName(total).coalesce(1).write.mode("overwrite").parquet(counts_path)
    return landed


def route_by_validity(raw: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Validate all rows once and write them to ``path``, passing and failing rows apart.

    Returns the passing rows and the failing rows, those with their reasons.
    """
    checked = quality.validate(raw)
    with unsorted_writes(raw.sparkSession):
        checked.withColumn("passed", F.size("reasons") == 0).write.partitionBy("passed").parquet(path)
    written = raw.sparkSession.read.schema(checked.schema.add("passed", "boolean")).parquet(path)
    return (written.where("passed").select(*raw.columns),
            written.where("not passed").select(*raw.columns, "reasons"))


def merge_landed(rows: DataFrame, path: str, batch: int) -> DataFrame:
    """Merge cleaned rows into the stored current route-month table at ``path``.

    The latest version of each route-month wins. A ``batch`` number that is already
    merged changes nothing, so a stopped job can be run again.
    """
    merge_partitions(current.latest_versions(rows), path, batch, "year", current.merge_current)
    found = read_merged(rows.sparkSession, path, rows.schema, "year")
    return rows.limit(0) if found is None else found


def ingest_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the route extract of ``data_dir`` into a fresh raw table and return it."""
    out = new_work_dir(spark, "raw")
    landed = ingest(spark, [table_path(data_dir, "route_months")], out, f"{out}-counts",
                    file_format="parquet")
    return landed if landed is not None else spark.createDataFrame([], RAW_ROUTE_MONTHS)


def enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched table of ``data_dir`` to a fresh folder and return it."""
    data = FlightData(spark, data_dir)
    return write_enriched(data, new_work_dir(spark, "enriched")).select(
        *data.enriched.columns)
