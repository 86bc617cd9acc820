"""Travel pathways against a plain shortest-path search, and connections at their limits.

All small rows are made up for the tests.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from paxflow.operators.connections import hub_connections
from paxflow.operators.corrections import correction_candidates, correction_mapping
from paxflow.operators.graph import airport_pairs, likely_pathways


def step_lengths(pairs) -> dict:
    weights = defaultdict(dict)
    for a, b, w in pairs:
        weights[a][b] = weights[b][a] = w
    return {a: {b: 1 - math.log(w / sum(near.values())) for b, w in near.items()} for a, near in weights.items()}


def shortest(steps: dict, source: str) -> dict:
    """Distances from ``source`` by Dijkstra's method."""
    found, heap = {}, [(0.0, source)]
    while heap:
        distance, at = heapq.heappop(heap)
        if at not in found:
            found[at] = distance
            for b, length in steps.get(at, {}).items():
                heapq.heappush(heap, (distance + length, b))
    return found


def assert_shortest(rows, steps: dict, source: str) -> None:
    expected = shortest(steps, source)
    assert {r["airport"] for r in rows} == set(expected)
    for r in rows:
        way = r["pathway"]
        assert way[0] == source and way[-1] == r["airport"]
        assert r["distance"] == pytest.approx(expected[r["airport"]], abs=1e-9)
        assert sum(steps[a][b] for a, b in zip(way, way[1:])) == pytest.approx(r["distance"], abs=1e-9)


def test_pathways_take_detours_over_busy_airports(spark):
    pairs = [("A", "B", 900), ("B", "C", 900), ("C", "D", 900), ("A", "D", 1), ("X", "Y", 5)]
    found = likely_pathways(spark.createDataFrame(pairs, "a string, b string, weight long"), "A")
    assert_shortest(found.collect(), step_lengths(pairs), "A")
    assert {tuple(r["pathway"]) for r in found.collect()} >= {("A", "B", "C", "D"), ("A",)}


def test_no_traffic_gives_no_pathways(spark):
    none = spark.createDataFrame([], "a string, b string, weight long")
    assert likely_pathways(none, None).count() == 0
    assert [r["pathway"] for r in likely_pathways(none, "A").collect()] == [["A"]]


def test_connections_count_at_both_limits_and_across_midnight(spark):
    gateways = spark.createDataFrame([("KAA", "US"), ("KBB", "US"), ("EXX", "FR"), ("EXX", None)], "ident string, iso_country string")
    flights = [("KBB", "KAA", "2024-01-01 20:00:00", f"2024-01-01 {t}") for t in ("20:59:59", "21:00:00", "22:30:00", "23:59:00", "23:59:01")]
    flights += [("KAA", "EXX", "2024-01-02 00:59:00", "2024-01-02 08:00:00"), ("KAA", "EXX", "2024-01-02 01:00:00", "2024-01-02 08:00:00"),
                ("KAA", "EXX", "2024-01-09 12:00:00", "2024-01-09 20:00:00"), ("KAA", "KAA", "2024-01-01 22:00:00", "2024-01-01 22:30:00"),
                ("KAA", None, "2024-01-02 01:00:00", "2024-01-02 02:00:00"), ("EXX", "KAA", "2024-01-01 12:00:00", "2024-01-01 22:00:00")]
    movements = spark.createDataFrame(flights, "origin string, destination string, first_seen string, last_seen string").select(
        "origin", "destination", F.to_timestamp("first_seen").alias("first_seen"), F.to_timestamp("last_seen").alias("last_seen"))
    found = [tuple(r) for r in hub_connections(movements, gateways).collect()]
    # The first departure is reached from 20:59:00 to 23:59:00, the second from 21:00:00 to 24:00:00.
    assert found == [("KAA", 5, 3, 8, 2, pytest.approx(2 / 3))]
    with pytest.raises(ValueError, match="min_minutes"):
        hub_connections(movements, gateways, min_minutes=90, max_minutes=60)


def test_corrections_complete_the_rules(spark):
    """With the candidates as last rules, nothing is left to correct."""
    facts = spark.createDataFrame(
        [(2018, 1, "OLD", 2, "ZZZ", 5), (2019, 1, "NEW", 2, "ZZZ", 7), (2019, 1, "NEW", 2, "ZZZ", None), (2019, 1, "ODD", 2, None, 1),
         (None, 1, "NUL", 2, "ZZZ", 1)], "year int, usg_apt_id long, usg_apt string, fg_apt_id long, fg_apt string, total long")
    gateways = spark.createDataFrame([("OLD",), (None,)], "iata_code string")
    found = correction_candidates(facts, gateways)
    assert sorted(map(tuple, found.collect())) == [
        (1, "ODD", "NEW", 1, 1, 2019, 2019, 0, False), (1, "OLD", "NEW", 1, 5, 2018, 2018, 0, True)]
    rules = found.select(F.lit(1).alias("rule_no"), "old_code", "new_code", F.lit("found").alias("reason"))
    final = correction_mapping(rules)
    code = F.coalesce("final_code", "usg_apt")
    mended = facts.join(final, facts["usg_apt"] == final["old_code"], "left").withColumn("usg_apt", code)
    assert correction_candidates(mended, gateways).count() == 0
