"""Batch reports over a folder of incident tables.

Every function takes ``(spark, folder)`` where ``folder`` holds
``incident_reports.parquet`` and the dimension tables, and returns the
result as a DataFrame.  The reports clean the raw history in the same plan,
so one action reads the raw table once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import cleaning, proximity, report_set, reports
from blotter.plans.reference_sql import (
    band_sql,
    clean_sql,
    incident_distance_sql,
    station_points_sql,
)
from blotter.schema import CLEAN_COLUMNS, CLEAN_SCHEMA
from blotter.session import reports_root, run_folder
from blotter.sources import files, tables, versioned
from blotter.sources.files import drop_multiline_records


def clean_table(spark: SparkSession, folder: str) -> DataFrame:
    """The clean incident table computed from the folder's raw history (not stored)."""
    return cleaning.clean_incidents(tables.incident_reports(spark, folder))


def clean_incidents(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Clean the raw history and publish it as a year-partitioned Parquet table.

    The table becomes a new version under ``out_root`` (a fresh run folder by
    default); the returned DataFrame reads the published files, so later
    work starts from the stored table rather than recomputing the dedupe.
    """
    root = out_root or run_folder(spark, "clean_incidents")
    stored = versioned.publish_and_read(clean_table(spark, folder), root, partition_by=["year"], schema=CLEAN_SCHEMA)
    return stored.select(*CLEAN_COLUMNS)


def _published(report: DataFrame, query: str) -> DataFrame:
    """Write a report as its collection, replacing the previous one, and return the stored documents.

    The collection is the one that ``refresh_reports`` writes.  A report has
    one row per key, so a single file holds it in its order.
    """
    spark = report.sparkSession
    root, name = reports_root(spark), report_set.COLLECTIONS[query]
    files.write_documents(report.coalesce(1), name, root=root)
    return files.read_documents(spark, root, name, schema=report.schema)


def count_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Clean incidents per recorded year, ascending, NULL year first."""
    return _published(reports.count_by_year(clean_table(spark, folder)), "count_by_year")


def count_by_year_month(spark: SparkSession, folder: str) -> DataFrame:
    """Clean incidents per recorded year and event month."""
    return _published(reports.count_by_year_month(clean_table(spark, folder)), "count_by_year_month")


def count_by_district(spark: SparkSession, folder: str) -> DataFrame:
    """Clean incidents per police district, ascending, NULL first."""
    return _published(reports.count_by_district(clean_table(spark, folder)), "count_by_district")


def count_by_area_year(spark: SparkSession, folder: str) -> DataFrame:
    """Clean incidents per community area and recorded year."""
    return reports.count_by_area_year(clean_table(spark, folder))


def area_yearly_average(spark: SparkSession, folder: str) -> DataFrame:
    """Mean yearly clean incidents per community area, with the number of years averaged."""
    return reports.area_yearly_average(reports.count_by_area_year(clean_table(spark, folder)))


def attach_area_average(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean incident with a known area, plus that area's mean yearly count."""
    clean = clean_table(spark, folder)
    return reports.attach_area_average(clean, reports.area_yearly_average(reports.count_by_area_year(clean)))


def crime_rate_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Mean yearly clean incidents per 1,000 residents of each community area."""
    averages = reports.area_yearly_average(reports.count_by_area_year(clean_table(spark, folder)))
    return _published(reports.crime_rate_by_area(averages, tables.community_census(spark, folder)), "crime_rate_by_area")


def station_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Every police station with numeric coordinates, headquarters included."""
    return proximity.station_points(tables.police_stations(spark, folder))


def incident_station_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest-station distance in metres and its band for every clean incident."""
    stations = station_layer(spark, folder)
    return proximity.incident_station_distance(clean_table(spark, folder), stations)


def count_by_station_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Clean incidents per band of distance to the nearest station (all stations)."""
    stations = station_layer(spark, folder)
    return _published(proximity.count_by_station_distance(clean_table(spark, folder), stations), "count_by_station_distance")


def count_by_station_distance_line_stations(spark: SparkSession, folder: str) -> DataFrame:
    """The distance-band report with stations as a line-by-line CSV read keeps them.

    A station record holding a line break is lost whole, as it is when its
    file is read one physical line per record with malformed lines dropped.
    """
    stations = proximity.station_points(drop_multiline_records(tables.police_stations(spark, folder)))
    return proximity.count_by_station_distance(clean_table(spark, folder), stations)


def distance_quantiles_by_district(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile nearest-station distance per district."""
    stations = station_layer(spark, folder)
    return proximity.distance_quantiles_by_district(clean_table(spark, folder), stations)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named after the tables).

CLEAN_INCIDENTS_SQL = clean_sql("incident_reports")

COUNT_BY_YEAR_SQL = f"""
WITH clean AS ({CLEAN_INCIDENTS_SQL})
SELECT year, count(*) AS crimes_count FROM clean GROUP BY year ORDER BY year NULLS FIRST
"""

COUNT_BY_YEAR_MONTH_SQL = f"""
WITH clean AS ({CLEAN_INCIDENTS_SQL})
SELECT year, month, count(*) AS crimes_count FROM clean GROUP BY year, month
ORDER BY year NULLS FIRST, month NULLS FIRST
"""

COUNT_BY_DISTRICT_SQL = f"""
WITH clean AS ({CLEAN_INCIDENTS_SQL})
SELECT district, count(*) AS crimes_count FROM clean GROUP BY district ORDER BY district NULLS FIRST
"""

COUNT_BY_AREA_YEAR_SQL = f"""
WITH clean AS ({CLEAN_INCIDENTS_SQL})
SELECT community_area, year, count(*) AS crimes_count FROM clean GROUP BY community_area, year
"""

AREA_YEARLY_AVERAGE_SQL = f"""
WITH clean AS ({CLEAN_INCIDENTS_SQL}),
ay AS (SELECT community_area, year, count(*) AS crimes_count FROM clean GROUP BY community_area, year)
SELECT community_area, avg(crimes_count) AS crimes_avg, count(*) AS years FROM ay GROUP BY community_area
"""

ATTACH_AREA_AVERAGE_SQL = f"""
WITH clean AS ({CLEAN_INCIDENTS_SQL}),
ay AS (SELECT community_area, year, count(*) AS crimes_count FROM clean GROUP BY community_area, year),
av AS (SELECT community_area, avg(crimes_count) AS crimes_avg FROM ay GROUP BY community_area)
SELECT DISTINCT clean.*, av.crimes_avg FROM clean JOIN av USING (community_area)
"""

CRIME_RATE_BY_AREA_SQL = f"""
WITH clean AS ({CLEAN_INCIDENTS_SQL}),
ay AS (SELECT community_area, year, count(*) AS crimes_count FROM clean GROUP BY community_area, year),
av AS (SELECT community_area, avg(crimes_count) AS crimes_avg FROM ay
       WHERE community_area IS NOT NULL GROUP BY community_area)
SELECT DISTINCT av.community_area,
       CASE WHEN c.total_population = 0 THEN NULL
            ELSE av.crimes_avg / CAST(c.total_population AS DOUBLE) * 1000 END AS crime_rate,
       CAST(c.total_population AS BIGINT) AS total_population, av.crimes_avg,
       c.hispanic, c.non_hispanic_black, c.non_hispanic_white, c.non_hispanic_asian
FROM av JOIN community_census c ON c.community_number = av.community_area
"""

STATION_LAYER_SQL = station_points_sql("police_stations")

INCIDENT_STATION_DISTANCE_SQL = f"""
WITH clean AS ({CLEAN_INCIDENTS_SQL}), stations AS ({STATION_LAYER_SQL}),
d AS ({incident_distance_sql("clean", "stations")})
SELECT id, distance_m, {band_sql("distance_m")} AS band FROM d
"""

COUNT_BY_STATION_DISTANCE_SQL = f"""
WITH clean AS ({CLEAN_INCIDENTS_SQL}), stations AS ({STATION_LAYER_SQL}),
d AS ({incident_distance_sql("clean", "stations")})
SELECT {band_sql("distance_m")} AS distance, count(*) AS crimes_count FROM d GROUP BY 1
"""

COUNT_BY_STATION_DISTANCE_LINE_STATIONS_SQL = f"""
WITH clean AS ({CLEAN_INCIDENTS_SQL}),
line_stations AS (
  SELECT * FROM police_stations
  WHERE NOT list_bool_or([coalesce(strpos(x, chr(10)) > 0 OR strpos(x, chr(13)) > 0, false) FOR x IN
        [district, district_name, address, city, state, zip, website, phone, fax, tty,
         x_coordinate, y_coordinate, latitude, longitude, location]])
),
stations AS ({station_points_sql("line_stations")}),
d AS ({incident_distance_sql("clean", "stations")})
SELECT {band_sql("distance_m")} AS distance, count(*) AS crimes_count FROM d GROUP BY 1
"""


