"""Nearest-station distances against a brute-force haversine, and band edges."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from blotter.functions.geo import distance_band
from blotter.operators import proximity
from tests.helpers import station_rows


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371000 * math.asin(math.sqrt(min(a, 1.0)))


def test_nearest_matches_brute_force(spark):
    rng = random.Random(11)
    stations = [(str(i), 41.6 + rng.random() * 0.4, -87.9 + rng.random() * 0.4) for i in range(30)]
    st = proximity.station_points(station_rows(spark, [(d, str(a), str(b)) for d, a, b in stations]))
    points = [(str(i), 41.5 + rng.random() * 0.6, -88.0 + rng.random() * 0.6) for i in range(300)]
    inc = spark.createDataFrame(points, "id string, latitude double, longitude double")
    got = {r.id: r.distance_m for r in proximity.incident_station_distance(inc, st).collect()}
    for id_, lat, lon in points:
        best = min(haversine(lat, lon, a, b) for _, a, b in stations)
        assert got[id_] == pytest.approx(best, abs=1e-6)


def test_antipodes_and_missing_coordinates(spark):
    st = proximity.station_points(station_rows(spark, [("HQ", "0", "0"), ("bad", "x", "1"), ("nan", "NaN", "2")]))
    assert st.count() == 1
    inc = spark.createDataFrame(
        [("a", 0.0, 180.0), ("b", None, 1.0), ("c", float("nan"), 1.0)], "id string, latitude double, longitude double"
    )
    rows = {r.id: r for r in proximity.incident_station_distance(inc, st).collect()}
    assert rows["a"].distance_m == pytest.approx(math.pi * 6371000)
    assert rows["a"].band == ">1500"
    assert rows["b"].distance_m is None and rows["b"].band is None
    assert rows["c"].band is None


def test_no_stations_gives_null_band(spark):
    st = proximity.station_points(station_rows(spark, [("x", None, "1")]))
    inc = spark.createDataFrame([("a", 41.0, -87.0)], "id string, latitude double, longitude double")
    (row,) = proximity.incident_station_distance(inc, st).collect()
    assert row.distance_m is None and row.band is None


@pytest.mark.parametrize(
    "d,band",
    [(0.0, "100"), (100.0, "100"), (100.0000001, "300"), (300.0, "300"), (1500.0, "1500"), (1500.001, ">1500")],
)
def test_band_bounds_inclusive(spark, d, band):
    assert spark.range(1).select(distance_band(F.lit(d)).alias("b")).first().b == band


@pytest.mark.parametrize("count", [1, 23, 25_000])
def test_same_search_for_any_number_of_stations(spark, count):
    rng = random.Random(count)
    # Made-up stations over a wide area, with a few far from all others.
    coords = [(40.0 + rng.random() * 4.0, -90.0 + rng.random() * 6.0) for _ in range(count)]
    coords += [(-33.9, 151.2), (10.0, 179.6)] if count > 1 else []
    st = spark.createDataFrame([(str(i), a, b) for i, (a, b) in enumerate(coords)], "district string, latitude double, longitude double")
    points = [(f"p{i}", 39.5 + rng.random() * 5.0, -90.5 + rng.random() * 7.0) for i in range(60)]
    points += [("beyond", 700.0, -87.0), ("dateline", 10.0, -180.0), ("pole", 90.0, 0.0), ("south", -40.0, 150.0)]
    points += [(f"far{i}", 36.6029, -91.7073) for i in range(300)]
    inc = spark.createDataFrame(
        points + [("null", None, 1.0), ("nan", float("nan"), 1.0)], "id string, latitude double, longitude double"
    )
    got = {r.id: r.distance_m for r in proximity.add_station_distance(inc, st).collect()}
    assert len(got) == len(points) + 2
    assert got["null"] is None and got["nan"] is None
    known = {}
    for id_, lat, lon in points:
        if (lat, lon) not in known:
            known[lat, lon] = min(haversine(lat, lon, a, b) for a, b in coords)
        assert got[id_] == pytest.approx(known[lat, lon], rel=1e-9, abs=1e-6), id_


def test_search_reads_the_incidents_once_beside_the_join(spark, scratch):
    st = spark.createDataFrame([("1", 41.8, -87.6), ("2", 41.9, -87.7)], "district string, latitude double, longitude double")
    points = [("a", 41.8, -87.6), ("a", 41.8, -87.6), (None, 41.9, -87.7), ("b", None, -87.7), ("c", float("nan"), 1.0)]
    spark.createDataFrame(points, "id string, latitude double, longitude double").write.parquet(f"{scratch}/incidents")
    found = proximity.add_station_distance(spark.read.parquet(f"{scratch}/incidents"), st)
    assert sorted((str(r.id), r.distance_m) for r in found.collect()) == [("None", 0.0), ("a", 0.0), ("a", 0.0), ("b", None), ("c", None)]
    ran = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert ran.count("FileScan") == 2 and ran.count("ReusedExchange") == 2
