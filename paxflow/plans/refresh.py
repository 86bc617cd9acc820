"""Incremental refresh of the indicator panel and of the enriched table.

The state of a refresh lies in one folder: the current version of every route-month, merged
year by year; the airport codes in use in each year; every panel written; and one row
per finished run with the newest ``loaded_at`` that it read. A run reads only rows landed
since, merges them into the years they belong to and notes anew which codes those years
use. So a country leaves the panel when restatements take its last row back.

A run counts once its row is written, which is its last step. All steps before give the
same tables when they are repeated, so a stopped run is simply run again.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxflow.operators import current
from paxflow.operators.traffic import non_null
from paxflow.plans.data import FlightData
from paxflow.schemas import CLEAN_TYPES, ENRICHED_COLUMNS, columns
from paxflow.session import new_work_dir
from paxflow.sources.sinks import replace_partitions
from paxflow.streaming.runner import committed, merge_partitions, read_if_present, read_merged

RUNS = columns("run bigint, loaded_at timestamp_ntz, panel string, changed array<int>")
CLEAN = columns(", ".join(f"{c} {t}" for c, t in CLEAN_TYPES))
SCOPE = columns("usg_apt string, fg_apt string, year int")


@dataclass
class Refresh:
    """A prepared run: the new panel, the years in which it ``changed``, and those with new rows."""

    run: int
    newest: datetime
    name: str
    panel: DataFrame
    changed: list[int]
    touched: list[int]


def last_run(spark: SparkSession, state_path: str):
    """The row of the last finished run, or None."""
    runs = read_if_present(spark, f"{state_path}/runs", RUNS)
    return None if runs is None else runs.orderBy(F.desc("run")).first()


def codes_in_use(rows: DataFrame) -> DataFrame:
    """The distinct airport codes of each year, at either end; a null code stands for the year alone."""
    return rows.select(F.explode(F.array("usg_apt", "fg_apt")).alias("usg_apt"), F.lit(None).cast("string").alias("fg_apt"),
                       "year").distinct()


def prepare(data: FlightData, landed: DataFrame, state_path: str) -> Refresh | None:
    """Merge the rows landed since the last run and build the panel that follows; None without such rows."""
    spark = data.spark
    done = last_run(spark, state_path)
    new = landed if done is None else landed.where(F.col("loaded_at") > F.lit(done["loaded_at"]))
    newest = new.agg(F.max("loaded_at")).first()[0]
    if newest is None:
        return None
    rows_path, scope_path = f"{state_path}/current", f"{state_path}/scope"
    rows = non_null(data.clean_from(new.where(F.col("loaded_at") <= F.lit(newest))), current.ROUTE_MONTH_KEY)
    # A number of its own for every attempt: a repeated one may find more rows than the one that stopped.
    years = merge_partitions(rows, rows_path, committed(spark, rows_path)[0] + 1, "year", current.merge_current)
    if years:
        codes = codes_in_use(read_merged(spark, rows_path, CLEAN, "year", years))
        merge_partitions(codes, scope_path, committed(spark, scope_path)[0] + 1, "year")
    scope = read_merged(spark, scope_path, SCOPE, "year")
    built = data.panel_for(spark.createDataFrame([], SCOPE) if scope is None else scope)
    name = f"panel-{uuid.uuid4().hex[:12]}"
    built.write.parquet(f"{state_path}/panels/{name}")
    panel = spark.read.parquet(f"{state_path}/panels/{name}")
    before = panel.limit(0) if done is None else spark.read.parquet(f"{state_path}/panels/{done['panel']}")
    changed = panel.exceptAll(before).unionByName(before.exceptAll(panel)).select("year").distinct().collect()
    return Refresh(0 if done is None else done["run"] + 1, newest, name, panel,
                   sorted(r["year"] for r in changed), sorted(map(int, years)))


def commit(spark: SparkSession, state_path: str, done: Refresh) -> None:
    row = [(done.run, done.newest, done.name, done.changed)]
    spark.createDataFrame(row, RUNS).coalesce(1).write.mode("append").parquet(f"{state_path}/runs")


def refresh_panel(data: FlightData, landed: DataFrame, state_path: str) -> list[int]:
    """Bring the stored panel up to date with ``landed``; return the years in which a row changed."""
    found = prepare(data, landed, state_path)
    if found is None:
        return []
    commit(data.spark, state_path, found)
    return found.changed


def read_panel(spark: SparkSession, state_path: str) -> DataFrame | None:
    """The panel of the last finished run, or None."""
    done = last_run(spark, state_path)
    return None if done is None else spark.read.parquet(f"{state_path}/panels/{done['panel']}")


def refresh_years(data: FlightData, landed: DataFrame, target_path: str, state_path: str) -> dict:
    """Bring the enriched table at ``target_path`` up to date with ``landed``.

    Years with new rows are replaced whole. So are those in which the panel changed, for
    example where a new last year alters how an older gap is filled: the table always equals
    the enriched current rows. All other years keep their stored rows.
    """
    found = prepare(data, landed, state_path)
    if found is None:
        done = last_run(data.spark, state_path)
        return {"mark": done and done["loaded_at"], "years": []}
    years = sorted({*found.touched, *found.changed})
    rows = read_merged(data.spark, f"{state_path}/current", CLEAN, "year", years)
    if rows is not None:
        # The current rows are stored by year, so they need not meet again.
        replace_partitions(data.enriched_from(rows, found.panel), target_path, dealt=True)
    commit(data.spark, state_path, found)
    return {"mark": found.newest, "years": years}


def refresh_indicator_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The indicator panel for current route-months, refreshed from nothing into a fresh folder."""
    data = FlightData(spark, data_dir)
    state = new_work_dir(spark, "panel-state")
    refresh_panel(data, data.raw, state)
    found = read_panel(spark, state)
    return data.panel.limit(0) if found is None else found


def refresh_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched table over current route-months, refreshed from nothing into a fresh folder.

    Later runs with the same target and state folders read only rows landed since.
    """
    data = FlightData(spark, data_dir)
    target = new_work_dir(spark, "refreshed")
    if not refresh_years(data, data.raw, target, f"{target}-state")["years"]:
        return data.enriched_from(data.clean_from(data.raw).limit(0)).select(*ENRICHED_COLUMNS)
    return spark.read.parquet(target).select(*ENRICHED_COLUMNS)
