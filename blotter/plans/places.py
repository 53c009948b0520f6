"""Where incidents happen: districts by boundary, repeats nearby, hot spots and busy blocks.

Every function takes ``(spark, folder)`` like the batch reports and cleans
the raw history first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import boundaries, neighbours, reports
from blotter.plans.batch import clean_table
from blotter.plans.reference_sql import clean_sql, event_time_sql, haversine_sql
from blotter.sources import tables


def locate_incident_districts(spark: SparkSession, folder: str) -> DataFrame:
    """The district whose boundary contains each clean incident, beside the recorded one."""
    return boundaries.located_districts(clean_table(spark, folder), tables.district_features(spark, folder))


def near_repeat_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """How many incidents happened within 300 m of each one in the two weeks before it, and how long ago the last."""
    return neighbours.near_repeats(clean_table(spark, folder))


def incident_hot_spots(spark: SparkSession, folder: str) -> DataFrame:
    """Each recorded year's places where incidents lie within 100 m of one another."""
    return neighbours.hot_spots(clean_table(spark, folder))


def busiest_blocks_by_area(spark: SparkSession, folder: str, places: int = 10) -> DataFrame:
    """The blocks with the most clean incidents in each community area, ties for the last place included."""
    return reports.busiest_blocks(clean_table(spark, folder), places)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named after the tables).

LOCATE_INCIDENT_DISTRICTS_SQL = f"""
WITH clean AS ({clean_sql()}),
polygons AS (
  SELECT feature_pos, dist_num, generate_subscripts(p, 1) AS polygon, unnest(p) AS rings
  FROM (SELECT *, from_json(geometry -> '$.coordinates', '[[[["DOUBLE"]]]]') AS p FROM district_features)
),
rings AS (SELECT feature_pos, polygon, unnest(rings) AS ring FROM polygons),
edges AS (
  SELECT feature_pos, polygon, unnest(list_zip(ring[:-2], ring[2:])) AS e FROM rings
),
crossed AS (
  SELECT c.id, e.feature_pos, e.polygon, count(*) % 2 AS odd
  FROM clean c JOIN (SELECT feature_pos, polygon, e[1][1] AS x1, e[1][2] AS y1, e[2][1] AS x2, e[2][2] AS y2 FROM edges) e
    ON (e.y1 > c.latitude) <> (e.y2 > c.latitude)
   AND c.longitude < (e.x2 - e.x1) * (c.latitude - e.y1) / (e.y2 - e.y1) + e.x1
  GROUP BY ALL
),
found AS (SELECT id, min(feature_pos) AS feature_pos FROM crossed WHERE odd = 1 GROUP BY id)
SELECT c.id, c.district, found.feature_pos,
       CASE WHEN regexp_full_match(trim(f.dist_num), '[+-]?[0-9]+') THEN TRY_CAST(trim(f.dist_num) AS INTEGER) END
         AS located_district
FROM clean c LEFT JOIN found ON found.id IS NOT DISTINCT FROM c.id LEFT JOIN district_features f USING (feature_pos)
"""

_ON_MAP = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"

NEAR_REPEAT_INCIDENTS_SQL = f"""
WITH t AS (
  SELECT id, latitude, longitude, CAST(epoch({event_time_sql("date")}) AS BIGINT) AS at
  FROM ({clean_sql()}) WHERE {_ON_MAP} AND {event_time_sql("date")} IS NOT NULL
),
near AS (
  SELECT a.id, a.at - b.at AS gap FROM t a JOIN t b ON b.at <= a.at - 1 AND b.at >= a.at - 1209600
  WHERE {haversine_sql("a.latitude", "a.longitude", "b.latitude", "b.longitude")} <= 300
)
SELECT t.id, count(near.gap) AS earlier_incidents, min(near.gap) AS last_gap_seconds
FROM t LEFT JOIN near ON near.id IS NOT DISTINCT FROM t.id GROUP BY t.id
"""

INCIDENT_HOT_SPOTS_SQL = f"""
WITH RECURSIVE t AS (SELECT id, year, latitude, longitude FROM ({clean_sql()}) WHERE {_ON_MAP} AND id IS NOT NULL),
near AS (
  SELECT a.id AS a, b.id AS b FROM t a JOIN t b ON a.year IS NOT DISTINCT FROM b.year
  WHERE {haversine_sql("a.latitude", "a.longitude", "b.latitude", "b.longitude")} <= 100
),
crowded AS (SELECT a AS id FROM near GROUP BY a HAVING count(*) >= 3),
links AS (SELECT a, b FROM near WHERE a IN (FROM crowded) AND b IN (FROM crowded)),
reached(a, b) AS (FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b),
member AS (SELECT a AS id, min(b) AS hot_spot FROM reached GROUP BY a),
counts AS (SELECT hot_spot, count(DISTINCT b) AS crimes_count FROM member JOIN near ON a = id GROUP BY hot_spot)
SELECT any_value(year) AS year, hot_spot, any_value(crimes_count) AS crimes_count,
       avg(latitude) AS latitude, avg(longitude) AS longitude
FROM member JOIN t USING (id) JOIN counts USING (hot_spot) GROUP BY hot_spot
"""

BUSIEST_BLOCKS_BY_AREA_SQL = f"""
WITH b AS (
  SELECT community_area, upper(trim(regexp_replace(block, '\\s+', ' ', 'g'))) AS block FROM ({clean_sql()})
  WHERE community_area IS NOT NULL
),
c AS (SELECT community_area, block, count(*) AS crimes_count FROM b WHERE block <> '' GROUP BY ALL)
SELECT community_area, CAST(rank() OVER (PARTITION BY community_area ORDER BY crimes_count DESC) AS INTEGER) AS place,
       block, crimes_count
FROM c QUALIFY place <= 10
"""
