"""Results worked out by hand on small tables, and jobs that stop halfway.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import shutil

import pytest
from pyspark.sql import functions as F

from paxflow.operators import forecast, graph, movements, panel, quality
from paxflow.plans import jobs, model_queries, quality_queries, traffic_queries
from paxflow.plans.data import FlightData
from paxflow.schemas import RAW_TEXT_COLUMNS
from paxflow.sources.readers import read_dimension_csv


def test_rows_landed_between_two_calls_count(spark, data_root, tmp_path):
    folder = str(tmp_path)
    for name in ("code_fixes", "gateways", "country_names"):
        shutil.copy(f"{data_root}/odd/{name}.parquet", f"{folder}/{name}.parquet")
    raw = FlightData(spark, f"{data_root}/odd").raw
    path = f"{folder}/route_months.parquet"
    raw.limit(100).coalesce(1).write.parquet(path)

    def rows():
        return traffic_queries.clean_flights(spark, folder).count()
    assert rows() == 100
    raw.limit(50).coalesce(1).write.mode("append").parquet(path)
    assert rows() == 150


def test_validation_writes_both_tables(spark, data_root, tmp_path):
    raw = FlightData(spark, f"{data_root}/odd").raw
    passed, bad = jobs.route_by_validity(raw, f"{tmp_path}/checked")
    assert bad.count() > 0 and passed.count() > 0 and bad.where("size(reasons) = 0").count() == 0
    assert passed.unionByName(bad.drop("reasons")).exceptAll(raw).count() == 0
    assert bad.count() + passed.count() == raw.count()


def test_merging_landed_rows_in_batches_or_twice(spark, data_root, tmp_path):
    clean = FlightData(spark, f"{data_root}/odd").clean
    once = jobs.merge_landed(clean, f"{tmp_path}/once", 0)
    for i, part in enumerate([clean.where("total % 2 = 0"), clean, clean]):
        parts = jobs.merge_landed(part, f"{tmp_path}/parts", i)
    assert once.count() == parts.count() and once.exceptAll(parts).count() == 0


def test_json_arrays_and_a_cut_off_file(spark, tmp_path):
    records = [{"year": "2019", "usg_apt": " JFK", "total": "1"}, {"year": "2020", "fg_apt": "Ö\"", "total": ""}]
    text = json.dumps(records, indent=2, ensure_ascii=False)
    source = tmp_path / "arrays"
    source.mkdir()
    (source / "a.json").write_text(text)
    (source / "b.json").write_text(text)
    (source / "cut.json").write_text(text[:len(text) * 3 // 4])
    landed = jobs.ingest(spark, [str(source)], f"{tmp_path}/raw", f"{tmp_path}/counts", file_format="json_array")
    assert landed.count() == 4 and landed.where("usg_apt = ' JFK'").count() == 2
    unreadable = spark.read.parquet(f"{tmp_path}/counts-unreadable").collect()
    assert [r["file"].rsplit("/", 1)[1] for r in unreadable] == ["cut.json"]
    counts = {r["year"]: r["rows"] for r in spark.read.parquet(f"{tmp_path}/counts").collect()}
    assert counts["2019"] == 2 and counts["2018"] == 0 and counts[None] == 4


def test_a_repaired_json_array_counts_in_the_next_run(spark, tmp_path):
    text = json.dumps([{"year": "2019", "total": "1"}, {"year": "2020", "total": "2"}], indent=2)
    source = tmp_path / "arrays"
    source.mkdir()
    (source / "whole.json").write_text(text)
    (source / "late.json").write_text(text[:20])

    def landed():
        return jobs.ingest(spark, [str(source)], f"{tmp_path}/raw", f"{tmp_path}/counts", file_format="json_array").count()
    assert landed() == 2
    (source / "late.json").write_text(text)
    assert landed() == 4
    assert spark.read.parquet(f"{tmp_path}/counts-unreadable").count() == 0


def test_feed_rows_that_differ_only_in_where_nulls_lie(spark):
    rows = [("AAA", "NY.GDP.MKTP.CD", "10", None, None, "40"), ("AAA", "NY.GDP.MKTP.CD", "10", "40", None, None)]
    feed = spark.createDataFrame(rows, "economy string, series string, YR2001 string, YR2002 string, YR2003 string, YR2004 string")
    economies = spark.createDataFrame([("AAA",)], "economy string")
    panel_rows = panel.pivot_indicators(panel.filled_indicators(feed, economies, F.lit(2001), F.lit(2004)))
    assert {r["year"]: r["gdp"] for r in panel_rows.collect()} == {2001: 10, 2002: 30, 2003: 35, 2004: 40}


def test_csv_dimension_keeps_na_and_quotes(spark, tmp_path):
    path = tmp_path / "countries.csv"
    path.write_text('id,code,name\n1,NA,"Say ""hello"", world"\n2,,x\n')
    rows = read_dimension_csv(spark, str(path), {"code": "string", "name": "string", "id": "int"}).collect()
    assert [tuple(r) for r in rows] == [("NA", 'Say "hello", world', 1), (None, "x", 2)]


def test_repeated_feed_rows_all_count(spark):
    rows = [("WZI", "NY.GDP.PCAP.CD", v) for v in ("2102230", "2102230", "2425560")]
    feed = spark.createDataFrame(rows, "economy string, series string, YR2015 string")
    assert panel.filled_feed(feed).first()["value"] == pytest.approx(2210006.6667, abs=1e-3)


def test_forecast_of_a_known_series(spark):
    values = {2016: 100, 2017: 112, 2018: 118, 2019: 130, 2020: 0}
    grid = spark.createDataFrame([("EU", dt.date(y, 1, 1), n) for y, n in values.items()],
                                 "g string, data_dte date, passengers long")
    row = forecast.baseline_forecast(grid, ["g"]).first()
    assert (row["expected"], row["std_error"]) == (pytest.approx(139), pytest.approx(3))


def test_median_minutes_of_a_pair(spark):
    start = dt.datetime(2024, 1, 1)
    lengths = [61.5, 60.25, 60.75, 10, 300, 60.5]
    rows = [("A", "B", start, start + dt.timedelta(minutes=m)) for m in lengths] + [("A", "C", start, start)]
    moves = spark.createDataFrame(rows, "origin string, destination string, first_seen timestamp, last_seen timestamp")
    found = {r["destination"]: tuple(r)[2:] for r in movements.flight_durations(moves).collect()}
    assert found == {"B": (6, 10.0, 60.5, 300.0), "C": (1, 0.0, 0.0, 0.0)}


def test_a_long_chain_is_one_component(spark):
    edges = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)] + [("x", "y")]
    found = graph.component_labels(spark.createDataFrame(edges, "a string, b string")).collect()
    assert {r["component"] for r in found if r["node"].startswith("n")} == {"n000"} and len(found) == 63


def test_pagerank_solves_its_equation(spark):
    weights = {("a", "b"): 3.0, ("b", "c"): 1.0, ("a", "d"): 2.0}
    pairs = spark.createDataFrame([(*k, w) for k, w in weights.items()], "a string, b string, weight double")
    rank = {r["airport"]: r["rank"] for r in graph.pagerank(pairs).collect()}
    both = weights | {(b, a): w for (a, b), w in weights.items()}
    out = {v: sum(w for (a, _), w in both.items() if a == v) for v in rank}
    for v in rank:
        flow = sum(rank[a] * w / out[a] for (a, b), w in both.items() if b == v)
        assert rank[v] == pytest.approx(0.15 / 4 + 0.85 * flow, rel=1e-5)
    assert sum(rank.values()) == pytest.approx(1)


def test_two_dense_groups_are_two_communities(spark):
    dense = [(a, b, 10) for g in ("abcd", "wxyz") for i, a in enumerate(g) for b in g[i + 1:]]
    pairs = spark.createDataFrame([*dense, ("a", "w", 1)], "a string, b string, weight long")
    found = {r["airport"]: r["community"] for r in graph.label_communities(pairs).collect()}
    assert len({found[x] for x in "abcd"} & {found[x] for x in "wxyz"}) == 0


def test_approximate_counts_are_close(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact = {r["year"]: r for r in quality_queries.route_count_by_year(spark, folder).collect()}
    for r in quality_queries.approx_distinct_routes(spark, folder).collect():
        for c in ("routes", "usg_airports", "fg_airports"):
            assert r[c] == pytest.approx(exact[r["year"]][c], rel=0.05)


def test_pooled_slopes_lie_between_own_and_common(spark, data_root):
    rows = [r for r in model_queries.hierarchical_effects(spark, f"{data_root}/sf0.001").collect()
            if r["ols_slope"] is not None and r["ols_se"] is not None]
    assert rows
    for r in rows:
        low, high = sorted((r["ols_slope"], r["global_slope"]))
        assert low - 1e-9 <= r["pooled_slope"] <= high + 1e-9


def test_lagging_pairs(spark, data_root):
    found = quality_queries.route_forecast(spark, f"{data_root}/sf0.001")
    assert found.where("data_dte < '2020-01-01'").count() == 0
    per_pair = found.groupBy("usg_apt", "fg_apt").agg(F.count_distinct("lagging").alias("n"))
    assert per_pair.where("n > 1").count() == 0


@pytest.mark.parametrize("network", [graph.label_communities, graph.pagerank])
def test_networks_derive_their_pairs_once(spark, network):
    seen = spark.sparkContext.accumulator(0)
    rows = spark.sparkContext.parallelize([("A", "B", 5), ("B", "C", 3), ("D", "E", 2)], 1)
    pairs = rows.map(lambda row: (seen.add(1), row)[1]).toDF("a string, b string, weight long")
    assert network(pairs).count() == 5
    assert seen.value == 3


def test_duplicates_are_counted_where_equal_rows_meet(spark, capsys):
    text = F.col("id").cast("string")
    raw = spark.range(3).select(*[text.alias(c) for c in RAW_TEXT_COLUMNS], F.timestamp_seconds("id").alias("loaded_at"))
    quality.duplicate_extract_rows(raw).explain()
    steps = capsys.readouterr().out.split("== Physical Plan ==")[1]
    assert steps.rindex("Exchange") > steps.rindex("HashAggregate")   # the lowest step comes first
