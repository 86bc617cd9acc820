"""Streaming jobs and the incremental refresh give the batch results after a
stop and restart.

The landed rows of the ``odd`` tables are split by ``loaded_at`` into three
batches. The first batch is streamed, the job stops, the other two land and
the job restarts from the same checkpoint; the kept table must then equal the
batch query over all rows.
"""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from paxflow.plans import refresh
from paxflow.plans.data import FlightData
from paxflow.session import materialize


def assert_same(got, want):
    got = got.select(*want.columns)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0


def batches_by(df, column, n=3):
    """``df`` split into ``n`` consecutive ranges of ``column`` (nulls first)."""
    ranked = df.withColumn("__b", F.ntile(n).over(Window.orderBy(F.asc_nulls_first(column))))
    return [ranked.where(F.col("__b") == i).drop("__b") for i in range(1, n + 1)]


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return f"{data_root}/odd"


class Landing:
    """A source folder that receives one batch folder at a time."""

    def __init__(self, spark, schema):
        self.spark = spark
        self.schema = schema
        self.folder = tempfile.mkdtemp(prefix="run-src-", dir="/tmp")
        self.count = 0

    def land(self, df):
        df.coalesce(1).write.parquet(f"{self.folder}/part-{self.count:03d}.parquet")
        self.count += 1

    def source(self):
        return self.spark.readStream.schema(self.schema).parquet(f"{self.folder}/*")


def test_a_country_leaves_with_its_last_row(spark, odd_dir, tmp_path):
    data = FlightData(spark, odd_dir)
    some = data.raw.where("fg_apt is not null and usg_apt_id is not null and airlineid is not null and month = '7'")
    used = data.clean_from(some).join(data.airports, F.col("fg_apt") == F.col("iata_code")).join(
        data.alpha3, F.col("iso_country") == F.col("alpha2"))
    abroad = used.where("alpha3 != 'USA' and year = 2010").orderBy("fg_apt").first()
    row = some.where((F.col("fg_apt") == abroad["fg_apt"]) & (F.col("year") == "2010")).limit(1)
    later = row.withColumn("fg_apt", F.lit("none")).withColumn("loaded_at", F.col("loaded_at") + F.expr("INTERVAL 1 YEAR"))
    state = str(tmp_path / "state")
    refresh.refresh_panel(data, materialize(row), state)
    assert refresh.read_panel(spark, state).where(F.col("economy") == abroad["alpha3"]).count() == 1
    assert refresh.refresh_panel(data, materialize(row.unionByName(later)), state) == [2010]
    assert refresh.read_panel(spark, state).where(F.col("economy") == abroad["alpha3"]).count() == 0
