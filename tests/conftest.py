"""Shared fixtures: a local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder that holds the ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd`` table folders.
"""

from __future__ import annotations

import math
import os
import tempfile
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

TABLES = ["route_months", "code_fixes", "gateways", "country_names", "country_codes",
          "indicator_feed", "fuel_prices", "movements", "aircraft"]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (SparkSession.builder.master("local[8]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        configured = session.conf.get("spark.checkpoint.dir", None)
        session.sparkContext.setCheckpointDir(
            configured or tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return session


def duckdb_rows(data_dir: str, sql: str):
    """Run DuckDB ``sql`` over the tables of ``data_dir`` registered as views."""
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def exact_part(row) -> tuple:
    """The cells of a row that must match exactly, as sortable text; floats are left out."""
    return tuple("" if isinstance(v, float) else str(v.replace(tzinfo=None) if isinstance(v, datetime) else v)
                 for v in row)


def close(a, b) -> bool:
    """Equal cells; floats may differ by rounding."""
    if isinstance(a, (float, Decimal)) and isinstance(b, (float, int, Decimal)):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-6) or (math.isnan(a) and math.isnan(b))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(close, a, b))
    if isinstance(a, datetime) and isinstance(b, datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(spark_df, cols, expected_rows):
    """Spark rows equal the expected rows as multisets, in the same columns."""
    assert spark_df.columns == cols, (spark_df.columns, cols)

    def ordered(rows):
        return sorted(map(tuple, rows), key=lambda r: (exact_part(r), [
            (v is None, 0 if v is None else v) for v in r if v is None or isinstance(v, float)]))
    got, want = ordered(spark_df.collect()), ordered(expected_rows)
    assert len(got) == len(want), f"{len(got)} rows instead of {len(want)}"
    wrong = [(a, b) for a, b in zip(got, want, strict=True) if not all(map(close, a, b))]
    assert not wrong, f"{len(wrong)} rows differ, e.g. {wrong[:2]}"
