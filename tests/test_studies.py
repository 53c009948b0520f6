"""Post workload, indicator correlation and district forecasts on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from blotter.operators import forecast, indicators, workload
from blotter.plans import studies
from blotter.sources import tables
from tests.conftest import data_dir
from tests.test_proximity import haversine


def test_workload_equals_brute_force(spark):
    draw = random.Random(4)
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(100)]
    posts = [(i, 41 + draw.random(), -87 + draw.random(), draw.choice([None, *days]), draw.choice([None, *days])) for i in range(80)]
    posts += [(100 + i, *posts[i][1:3], None, None) for i in range(10)]  # same place as another post
    posts += [(200, None, 1.0, None, None), (201, 0.0, 0.0, None, None), (202, 95.0, 0.0, None, None)]
    visits = [(41 + draw.random(), -87 + draw.random(), draw.choice(days)) for _ in range(200)]
    visits += [(36.6, -91.7, days[5])] * 40 + [(-30.0, 170.0, days[9]), (0.0, -179.0, days[9])]
    rows = [(f"{day} 10:00:00", lat, lon) for lat, lon, day in visits] + [("x", 41.0, -87.0), ("2020-01-01 00:00:00", None, 1.0)]
    found = workload.post_workload(
        spark.createDataFrame(rows, "date string, latitude double, longitude double"),
        spark.createDataFrame(posts, "post_id long, latitude double, longitude double, opened_on date, closed_on date"),
    ).collect()
    served = defaultdict(list)
    for lat, lon, day in visits:
        open_ = [p for p in posts if p[1] is not None and p[1] <= 90 and (p[3] is None or p[3] <= day) and (p[4] is None or day < p[4])]
        distance, post = min((haversine(lat, lon, p[1], p[2]), p[0]) for p in open_)
        served[post].append(distance)
    assert {r.post_id: r.crimes_count for r in found} == {p[0]: len(served[p[0]]) for p in posts}
    for r in found:
        mean = statistics.mean(served[r.post_id]) if served[r.post_id] else None
        assert r.mean_distance_m == (mean if mean is None else pytest.approx(mean, abs=1e-6))


def test_no_post_is_ever_open(spark):
    clean = spark.createDataFrame([("2020-01-01 00:00:00", 1.0, 1.0)], "date string, latitude double, longitude double")
    day = dt.date(2021, 1, 1)
    posts = spark.createDataFrame([(1, 1.0, 1.0, day, day)], "post_id long, latitude double, longitude double, opened_on date, closed_on date")
    assert [tuple(r) for r in workload.post_workload(clean, posts).collect()] == [(1, 0, None)]


def test_correlation_signs_and_nulls(spark):
    clean = spark.createDataFrame(
        [(t, a, 2020) for a in (1, 2, 3) for t, n in (("UP", a), ("DOWN", 4 - a), ("EVEN", 1), (None, a == 3)) for _ in range(n)] + [("GONE", 9, 2020)],
        "primary_type string, community_area int, year int",
    )
    census = spark.createDataFrame([(1, 10), (1, 1000), (2, 1000), (3, 1000), (9, 0)], "community_number int, total_population int")
    # Made-up indicators: one rises over the areas, one is the same everywhere, the others are mostly missing.
    social = spark.createDataFrame([(a, *([float(a), 5.0] + [None] * 4 + [1.0 if a == 1 else None])) for a in (1, 2, 3, 9)],
                                   "community_number int, " + ", ".join(f"{i} double" for i in indicators.INDICATORS))
    found = {(r.primary_type, r.indicator): (r.areas, r.correlation) for r in indicators.offence_indicator_correlation(clean, census, social).collect()}
    rising, level, missing, lone = (indicators.INDICATORS[i] for i in (0, 1, 2, 6))
    assert len(found) == 4 * 7
    assert found["UP", rising] == (3, pytest.approx(1)) and found["DOWN", rising] == (3, pytest.approx(-1))
    assert found[None, rising] == (3, pytest.approx(0.8660254))
    assert found["EVEN", rising] == found["UP", level] == (3, None)
    assert found["UP", missing] == (0, None) and found["UP", lone] == (1, None)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_last_year_and_ignores_what_comes_after(spark, scale):
    rows = studies.forecast_district_counts(spark, data_dir(scale)).collect()
    clean = studies.clean_table(spark, data_dir(scale))
    year = clean.where("date >= '2022' and date < '2023' and district is not null").groupBy("district", "month").count().collect()
    before = {(r.district, r.month): r["count"] for r in year if r.month}
    error = sum((r.forecast - r.actual) ** 2 for r in rows)
    naive = sum((before.get((r.district, r.month.month), 0) - r.actual) ** 2 for r in rows)
    assert error <= 0.75 * naive
    assert all(r.forecast >= 0 for r in rows) and len(rows) == 12 * len({r.district for r in rows})
    if scale == "sf0.01":
        known = forecast.forecast_districts(clean.where(F.col("date") < "2023"), "2023-01-01").collect()
        assert {(r.district, r.month, round(r.forecast, 9)) for r in known} == {(r.district, r.month, round(r.forecast, 9)) for r in rows}
        assert sum(r.actual for r in known) == 0


def test_studies_of_no_incidents(spark):
    none = studies.clean_table(spark, data_dir("sf0.001")).where("false")
    folder = data_dir("sf0.001")
    assert forecast.forecast_districts(none, "2023-01-01").collect() == []
    assert workload.post_workload(none, tables.police_posts(spark, folder)).where("crimes_count > 0").collect() == []
    found = indicators.offence_indicator_correlation(none, tables.community_census(spark, folder), tables.community_indicators(spark, folder))
    assert found.collect() == []


def test_a_place_meets_few_posts_of_a_crowded_centre(spark, monkeypatch):
    search, met = workload.near_totals, []

    def counted(*args, **how):
        pairs = search(*args[:4], F.count("*").alias("met"), **how)
        met.append(pairs.agg(F.coalesce(F.sum("met"), F.lit(0))).first()[0])
        return search(*args, **how)

    monkeypatch.setattr(workload, "near_totals", counted)
    posts = spark.range(900).selectExpr(
        "id post_id", "41.8 + (id % 30 - 15) / 2000 latitude", "-87.6 + (id div 30 - 15) / 2000 longitude",
        "cast(null as date) opened_on", "cast(null as date) closed_on",
    )
    visits = spark.sql("select 41.8d latitude, -87.6d longitude, date'2020-01-01' day")
    assert [r.post_id for r in workload.nearest_open_posts(visits, posts).collect()] == [465]
    assert 0 < sum(met) < 150
