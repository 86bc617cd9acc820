"""Streaming count of observed departures per airport and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from paxflow.operators.traffic import non_null
from paxflow.streaming.runner import StreamPaths, merge_partitions, read_merged, run_until_caught_up

MOVEMENTS = T.StructType([
    T.StructField("movement_id", T.LongType()),
    T.StructField("icao24", T.StringType()),
    T.StructField("callsign", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("first_seen", T.TimestampNTZType()),
    T.StructField("last_seen", T.TimestampNTZType()),
    T.StructField("day", T.DateType()),
])

DAILY_KEY = ["origin", "day"]
DAILY = T.StructType([T.StructField("origin", T.StringType()), T.StructField("day", T.DateType()),
                      T.StructField("flights", T.LongType()), T.StructField("period", T.StringType())])


def _replace_keys(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """``old`` with every key present in ``new`` replaced by ``new``'s row."""
    if old is None:
        return new
    return old.join(new.select(*DAILY_KEY), DAILY_KEY, "left_anti").unionByName(new)


def stream_daily_departures(source: DataFrame, paths: StreamPaths) -> StreamingQuery:
    """Maintain ``paths.table('daily_departures')``: flights per origin and day.

    The running count per (origin, day) is a streaming aggregation whose state
    is kept in the checkpoint, so no day is ever closed and a flight arriving
    late still lands in its day. In update mode each micro-batch emits only
    the changed days with their full counts; these replace the stored rows of
    the same key within their month partition, which a replay repeats
    harmlessly.
    """
    counts = (non_null(source, DAILY_KEY).groupBy(*DAILY_KEY)
              .agg(F.count(F.lit(1)).alias("flights")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        changed = batch.withColumn("period", F.date_format("day", "yyyy-MM")).persist()
        try:
            merge_partitions(changed, paths.table("daily_departures"), batch_id, "period", _replace_keys)
        finally:
            changed.unpersist()

    writer = counts.writeStream.outputMode("update").foreachBatch(write_batch)
    return run_until_caught_up(writer, paths.checkpoint)


def read_daily_departures(spark, paths: StreamPaths) -> DataFrame:
    """The table kept by :func:`stream_daily_departures`."""
    found = read_merged(spark, paths.table("daily_departures"), DAILY, "period")
    return (spark.createDataFrame([], DAILY) if found is None else found).drop("period")
