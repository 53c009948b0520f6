"""The whole batch flow against reference SQL, and checks on the physical plans."""

from __future__ import annotations

import pytest

from blotter.operators import proximity, reports
from blotter.plans import batch, refresh
from blotter.plans.reference_sql import band_sql, clean_sql, decoded_messages_sql, incident_distance_sql
from blotter.plans.reference_sql import station_points_sql
from blotter.session import run_folder
from blotter.sources import files, tables
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duckdb_frame

HISTORY = f"""
WITH history AS (SELECT * FROM incident_reports UNION ALL ({decoded_messages_sql("incident_messages")})),
clean AS ({clean_sql("history")}),
stations AS ({station_points_sql("police_stations")})
"""

EXPECTED = {
    "count_by_year": HISTORY + "SELECT year, count(*) AS crimes_count FROM clean GROUP BY 1",
    "count_by_year_and_month": HISTORY + "SELECT year, month, count(*) AS crimes_count FROM clean GROUP BY 1, 2",
    "count_by_district": HISTORY + "SELECT district, count(*) AS crimes_count FROM clean GROUP BY 1",
    "count_by_police_station_distance": HISTORY
    + f", d AS ({incident_distance_sql('clean', 'stations')}) "
    + f"SELECT {band_sql('distance_m')} AS distance, count(*) AS crimes_count FROM d GROUP BY 1",
    "crime_rate_by_comuntiy_area_avg": batch.CRIME_RATE_BY_AREA_SQL.replace(
        "WITH clean AS (", f"WITH history AS (SELECT * FROM incident_reports UNION ALL "
        f"({decoded_messages_sql('incident_messages')})), clean AS (", 1
    ).replace(clean_sql("incident_reports"), clean_sql("history"), 1),
}


@pytest.fixture(scope="module")
def refreshed(spark):
    root = run_folder(spark, "refresh-test")
    summary = refresh.refresh_reports(spark, data_dir("odd"), root).collect()
    return root, {r.report: r.documents for r in summary}


@pytest.mark.parametrize("report", sorted(EXPECTED))
def test_refresh_reports_match_sql(spark, refreshed, report):
    root, summary = refreshed
    stored = files.read_documents(spark, f"{root}/reports", report)
    expected = duckdb_frame(data_dir("odd"), EXPECTED[report])
    assert summary[report] == len(expected)
    assert_same_rows(stored.select(*expected.columns), expected, 3)


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _area_averages(clean):
    return reports.area_yearly_average(reports.count_by_area_year(clean))


@pytest.mark.parametrize(
    "job",
    [
        lambda clean, folder: reports.count_by_year(clean),
        lambda clean, folder: proximity.count_by_station_distance(
            clean, proximity.station_points(tables.police_stations(clean.sparkSession, folder))
        ),
        lambda clean, folder: reports.crime_rate_by_area(
            _area_averages(clean), tables.community_census(clean.sparkSession, folder)
        ),
        lambda clean, folder: reports.attach_area_average(clean, _area_averages(clean)),
    ],
)
def test_batch_plans_stay_in_the_jvm(spark, job):
    plan = _plan(job(batch.clean_table(spark, data_dir("sf0.001")), data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_location_filter_reaches_the_scan(spark):
    # The job returns the stored report, so the plan to look at is that of the report itself.
    df = reports.count_by_district(batch.clean_table(spark, data_dir("sf0.001")))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(district)" in text or "IsNotNull(district)" in text.split("PushedFilters")[1]
