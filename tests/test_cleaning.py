"""Hand-computed cases for cleaning, count reports, rates and distances."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from blotter.operators import cleaning, proximity, reports
from tests.helpers import raw_rows, station_rows

HEADER = ["id", "date", "beat", "district", "community_area", "year", "latitude", "longitude"]
CASES = [
    "1,2018-01-05 00:10:00,0111,1.0,1.0,2018,41.0,-87.0",
    "1,2018-01-05 00:10:00,0111,1.0,1.0,2018,41.0,-87.0",
    "2,2018-01-31 23:59:59,111,001,1,2018,41.002,-87.0",
    "3,2020-02-29 12:00:00,1011,10.0,1.0,2020,,",
    "3,2020-02-29 12:00:00,1011,10.0,1.0,2020,41.005,-87.0",
    "4,2020-03-08 02:30:00,211,2.0,2.0,2020,41.008,-87.0",
    "5,2019-12-31 08:00:00,211,2.0,2.0,2020,41.99,-87.0",
    "6,2019-06-01 09:00:00,211,2.0,0.0,2019,41.013,-87.0",
    "7,2019-06-02 10:00:00,211,x,2.0,2019,41.5,-87.0",
    "8,2019-06-03 11:00:00,211,2.0,2.0,2019,,-87.0",
    "9,2019-06-04 12:00:00,211,,2.0,2019,41.0,-87.0",
]


@pytest.fixture(scope="module")
def clean(spark):
    rows = [dict(zip(HEADER, line.split(","))) for line in CASES]
    return cleaning.clean_incidents(raw_rows(spark, rows)).cache()


@pytest.fixture(scope="module")
def stations(spark):
    return proximity.station_points(
        station_rows(spark, [("1", "41.0", "-87.0"), ("Headquarters", "42.0", "-87.0")])
    )


def test_clean_ids_and_choices(clean):
    got = {r.id: r for r in clean.collect()}
    assert sorted(got) == ["1", "2", "3", "4", "5", "6", "7"]
    assert got["3"].latitude == pytest.approx(41.005)
    assert got["4"].hour == 2 and got["4"].month == 3 and got["4"].day == 8
    assert got["7"].district is None
    assert got["2"].district == 1 and got["2"].beat == 111
    assert got["6"].community_area == 0


def test_counts(clean):
    by_year = {r.year: r.crimes_count for r in reports.count_by_year(clean).collect()}
    assert by_year == {2018: 2, 2019: 2, 2020: 3}
    ym = {(r.year, r.month): r.crimes_count for r in reports.count_by_year_month(clean).collect()}
    assert ym == {(2018, 1): 2, (2019, 6): 2, (2020, 2): 1, (2020, 3): 1, (2020, 12): 1}
    rows = reports.count_by_district(clean).collect()
    assert [(r.district, r.crimes_count) for r in rows] == [(None, 1), (1, 2), (2, 3), (10, 1)]


def test_distances_and_bands(clean, stations):
    d = proximity.incident_station_distance(clean, stations)
    got = {r.id: round(r.distance_m, 3) for r in d.collect()}
    assert [got[str(i)] for i in range(1, 8)] == [0.0, 222.390, 555.975, 889.559, 1111.949, 1445.534, 55597.463]
    bands = proximity.count_by_station_distance(clean, stations).collect()
    assert [(r.distance, r.crimes_count) for r in bands] == [
        ("100", 1), ("300", 1), ("600", 1), ("900", 1), ("1200", 1), ("1500", 1), (">1500", 1)
    ]


def test_rates(spark, clean):
    census = spark.createDataFrame(
        [(1, 3000, "1%", "2%", "3%", "4%"), (2, 500, "1%", "2%", "3%", "4%"), (3, 900, "1%", "2%", "3%", "4%")],
        "community_number int, total_population int, hispanic string, non_hispanic_black string, "
        "non_hispanic_white string, non_hispanic_asian string",
    )
    avgs = reports.area_yearly_average(reports.count_by_area_year(clean))
    got = {r.community_area: (r.crimes_avg, r.crime_rate) for r in reports.crime_rate_by_area(avgs, census).collect()}
    assert got == {1: (1.5, 0.5), 2: (1.5, 3.0)}


def test_null_ids_blank_text_and_odd_dates(spark):
    base = {"beat": "1", "district": "1", "community_area": "1", "year": "2020", "latitude": "41", "longitude": "-87"}
    rows = [
        dict(base, id=None, date="2020-01-01 00:00:00", block="a"),
        dict(base, id=None, date="2020-01-01 00:00:00", block="b"),
        dict(base, id="", date="2020-01-01 00:00:00", block="c", case_number=""),
        dict(base, id="13", date="01/02/2020 01:00:00 PM", block="c"),
        dict(base, id="10", date="", block=""),
        dict(base, id="11", date="2019-02-29 10:00:00", block="z", district=" 11.0 "),
        dict(base, id="12", date="2020-05-05 05:05:05", block="z", district="1e1", year="20x0"),
    ]
    clean = cleaning.clean_incidents(raw_rows(spark, rows))
    got = {r.id: r for r in clean.collect()}
    # NULL and empty ids form one group; the copy greatest by later fields wins.
    assert set(got) == {None, "10", "11", "12", "13"}
    assert got[None].block == "b" and got[None].month == 1
    assert got["13"].month is None and got["13"].hour is None
    assert got["10"].date is None and got["10"].block is None
    assert got["11"].district == 11 and got["11"].month is None
    assert got["12"].district == 10 and got["12"].year is None


def test_conflicting_copies_pick_greatest(spark):
    base = {"id": "5", "beat": "1", "district": "1", "community_area": "1", "latitude": "41", "longitude": "-87"}
    rows = [
        dict(base, case_number="A", date="2020-01-01 00:00:00", updated_on="2021"),
        dict(base, case_number="A", date="2020-01-01 00:00:00", updated_on="2022"),
        dict(base, case_number=None, date="2030-01-01 00:00:00", updated_on="2029"),
        dict(base, case_number="B", date="2020-01-01 00:00:00", latitude=""),
    ]
    got = cleaning.clean_incidents(raw_rows(spark, rows)).collect()
    assert len(got) == 1 and got[0].case_number == "A" and got[0].updated_on == "2022"


def test_empty_input(spark):
    empty = raw_rows(spark, [])
    assert cleaning.clean_incidents(empty).count() == 0
    assert reports.count_by_year(cleaning.clean_incidents(empty)).count() == 0


def test_counts_sum_to_clean_rows(clean):
    total = clean.count()
    for rep in (reports.count_by_year, reports.count_by_year_month, reports.count_by_district):
        assert rep(clean).agg(F.sum("crimes_count")).first()[0] == total
