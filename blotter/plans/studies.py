"""Studies of the clean incidents: work of the police posts, social indicators, and next year's counts.

Every function takes ``(spark, folder)`` like the batch reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import forecast, indicators, workload
from blotter.plans.batch import clean_table
from blotter.plans.reference_sql import clean_sql, event_time_sql, haversine_sql
from blotter.sources import tables


def post_workload(spark: SparkSession, folder: str) -> DataFrame:
    """For every police post, the incidents it was the nearest open post to."""
    return workload.post_workload(clean_table(spark, folder), tables.police_posts(spark, folder))


def offence_indicator_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of each offence type's rate with each social indicator over the community areas."""
    census, social = tables.community_census(spark, folder), tables.community_indicators(spark, folder)
    return indicators.offence_indicator_correlation(clean_table(spark, folder), census, social)


def forecast_district_counts(spark: SparkSession, folder: str, cut: str = "2023-01-01") -> DataFrame:
    """Forecast and actual incidents of each district for the twelve months from ``cut`` on."""
    return forecast.forecast_districts(clean_table(spark, folder), cut)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named after the tables).

_ON_MAP = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"

POST_WORKLOAD_SQL = f"""
WITH t AS (
  SELECT row_number() OVER () AS row, latitude, longitude, CAST({event_time_sql("date")} AS DATE) AS day
  FROM ({clean_sql()}) WHERE {_ON_MAP} AND {event_time_sql("date")} IS NOT NULL
),
apart AS (
  SELECT t.row, p.post_id, {haversine_sql("t.latitude", "t.longitude", "p.latitude", "p.longitude")} AS distance_m
  FROM t JOIN (FROM police_posts WHERE {_ON_MAP}) p
    ON coalesce(p.opened_on <= t.day, true) AND coalesce(t.day < p.closed_on, true)
),
nearest AS (SELECT row, min((distance_m, post_id)) AS best FROM apart GROUP BY row)
SELECT p.post_id, count(best) AS crimes_count, avg(best[1]) AS mean_distance_m
FROM police_posts p LEFT JOIN nearest ON best[2] = p.post_id GROUP BY p.post_id
"""

OFFENCE_INDICATOR_CORRELATION_SQL = f"""
WITH people AS (
  SELECT community_number AS area, max(total_population) AS people FROM community_census WHERE total_population > 0 GROUP BY 1
),
areas AS (
  UNPIVOT (
    SELECT area, people, {", ".join(f"CAST(coalesce({i}, 'NaN'::DOUBLE) AS DOUBLE) AS {i}" for i in indicators.INDICATORS)}
    FROM people JOIN community_indicators ON community_number = area
  ) ON {", ".join(indicators.INDICATORS)} INTO NAME indicator VALUE y
),
yearly AS (SELECT primary_type, community_area AS area, year, count(*) AS n FROM ({clean_sql()}) GROUP BY ALL),
means AS (SELECT primary_type, area, avg(n) AS mean FROM yearly WHERE area IN (SELECT area FROM areas) GROUP BY ALL),
every AS (
  SELECT t.primary_type, a.indicator, nullif(a.y, 'NaN'::DOUBLE) AS y, coalesce(m.mean / a.people * 1000, 0) AS x
  FROM (SELECT DISTINCT primary_type FROM means) t CROSS JOIN areas a
  LEFT JOIN means m ON m.primary_type IS NOT DISTINCT FROM t.primary_type AND m.area = a.area
)
SELECT primary_type, indicator, count(y) AS areas,
       CASE WHEN count(y) >= 2 AND min(y) < max(y) AND min(x) FILTER (y IS NOT NULL) < max(x) FILTER (y IS NOT NULL)
            THEN corr(y, x) END AS correlation
FROM every GROUP BY primary_type, indicator
"""
