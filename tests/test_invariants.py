"""Invariants: partitioning does not change results; the rate agrees with the attached means."""

from __future__ import annotations

from pyspark.sql import functions as F

from blotter.operators import cleaning, reports
from blotter.plans import batch
from blotter.sources import tables
from tests.conftest import data_dir


def collected(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_results_do_not_depend_on_partitioning(spark):
    folder = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = (collected(batch.count_by_district(spark, folder)), collected(batch.crime_rate_by_area(spark, folder)))
        raw = tables.incident_reports(spark, folder).repartition(11)
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = (
            collected(reports.count_by_district(cleaning.clean_incidents(raw))),
            collected(batch.crime_rate_by_area(spark, folder)),
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_rate_equals_attached_means_joined_to_census(spark):
    folder = data_dir("sf0.001")
    attached = batch.attach_area_average(spark, folder).select("community_area", "crimes_avg").distinct()
    census = tables.community_census(spark, folder)
    via_incidents = attached.join(census, attached.community_area == census.community_number).select(
        "community_area", "crimes_avg"
    ).distinct()
    direct = batch.crime_rate_by_area(spark, folder).select("community_area", "crimes_avg").distinct()
    assert collected(via_incidents) == collected(direct)


def test_zero_population_gives_null_rate(spark):
    means = spark.createDataFrame([(1, 2.0), (2, 3.0)], "community_area int, crimes_avg double")
    census = spark.createDataFrame(
        [(1, 0, "1%", "1%", "1%", "1%"), (2, None, "1%", "1%", "1%", "1%")],
        "community_number int, total_population int, hispanic string, non_hispanic_black string, "
        "non_hispanic_white string, non_hispanic_asian string",
    )
    rates = reports.crime_rate_by_area(means, census).select("crime_rate").collect()
    assert [r.crime_rate for r in rates] == [None, None]


def test_area_average_law(spark):
    folder = data_dir("odd")
    avg = batch.area_yearly_average(spark, folder)
    totals = batch.clean_table(spark, folder).groupBy("community_area").count()
    joined = avg.join(totals, avg.community_area.eqNullSafe(totals.community_area))
    assert joined.where(F.abs(F.col("crimes_avg") * F.col("years") - F.col("count")) > 1e-9).count() == 0
    assert joined.count() == avg.count()


def test_census_repeats_and_conflicts(spark):
    means = spark.createDataFrame([(1, 2.0), (2, 3.0)], "community_area int, crimes_avg double")
    census = spark.createDataFrame(
        [
            (1, 1000, "1%", "2%", "3%", "4%"),
            (1, 1000, "1%", "2%", "3%", "4%"),
            (2, 500, "1%", "2%", "3%", "4%"),
            (2, 600, "1%", "2%", "3%", "4%"),
        ],
        "community_number int, total_population int, hispanic string, non_hispanic_black string, "
        "non_hispanic_white string, non_hispanic_asian string",
    )
    got = sorted((r.community_area, r.total_population) for r in reports.crime_rate_by_area(means, census).collect())
    assert got == [(1, 1000), (2, 500), (2, 600)]


def test_refresh_through_a_connector_format(spark):
    from blotter.plans import refresh

    # The built-in no-op sink stands in for a document-store connector.
    summary = refresh.refresh_reports(spark, data_dir("sf0.001"), document_format="noop").collect()
    assert [r.report for r in summary] == list(refresh.REPORTS)
    assert all(r.documents > 0 and r.location == r.report for r in summary)


def test_line_read_stations_never_bring_incidents_nearer(spark):
    from blotter.operators import proximity
    from blotter.sources.files import drop_multiline_records

    folder = data_dir("sf0.001")
    clean = batch.clean_table(spark, folder)
    every = proximity.station_points(tables.police_stations(spark, folder))
    by_line = proximity.station_points(drop_multiline_records(tables.police_stations(spark, folder)))
    assert by_line.count() == every.count() - 1
    a = {r.id: r.distance_m for r in proximity.incident_station_distance(clean, every).collect()}
    b = {r.id: r.distance_m for r in proximity.incident_station_distance(clean, by_line).collect()}
    assert a.keys() == b.keys()
    assert all((a[k] is None) == (b[k] is None) and (a[k] is None or b[k] >= a[k]) for k in a)
    assert any(b[k] is not None and b[k] > a[k] for k in a)
