"""Live jobs replayed over the folder's message table until it is exhausted.

Each function runs its streaming job with ``availableNow`` over
``incident_messages`` (read as a file stream with a topic's columns), under a
fresh run folder with its own checkpoint, waits for it, and returns what the
job's sink holds at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.plans.reference_sql import (
    LOCATED,
    decimal_sql,
    decoded_messages_sql,
    event_time_sql,
    key_before_dot_sql,
    typed_sql,
)
from blotter.operators.districts import district_counts_zero_filled, district_feature_json
from blotter.schema import MESSAGE_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from blotter.session import run_folder
from blotter.sources import tables, versioned
from blotter.streaming import bursts, jobs, relay_check, transforms
from blotter.streaming.first_copy import read_clean_incidents

NOW = "availableNow"


def _snapshot(spark: SparkSession, root: str, when_empty) -> DataFrame:
    """The latest published snapshot; ``when_empty()`` if no micro-batch ran (an empty topic)."""
    if versioned.current_path(spark, root) is None:
        return when_empty()
    return versioned.read_current(spark, root)


def _no_messages(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], MESSAGE_SCHEMA)


def _finish(*queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def stream_relay(spark: SparkSession, folder: str) -> DataFrame:
    """Every message value forwarded, without its key (file stand-in for the live topic)."""
    run = run_folder(spark, "stream_relay")
    q = jobs.start_relay(
        tables.message_stream(spark, folder), f"{run}/checkpoint", fmt="parquet", path=f"{run}/out", trigger=NOW
    )
    _finish(q)
    return spark.read.parquet(f"{run}/out")


def stream_district_running_count(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative count per district boundary feature over the whole topic."""
    run = run_folder(spark, "stream_district_running_count")
    q = jobs.start_district_running_count(
        tables.message_stream(spark, folder), tables.district_features(spark, folder),
        f"{run}/snapshots", f"{run}/checkpoint", trigger=NOW,
    )
    _finish(q)
    features = tables.district_features(spark, folder)
    return _snapshot(
        spark, f"{run}/snapshots",
        lambda: district_counts_zero_filled(transforms.district_running_counts(_no_messages(spark)), features),
    )


def stream_district_features(spark: SparkSession, folder: str) -> DataFrame:
    """District features as GeoJSON with running counts and intensity classes."""
    run = run_folder(spark, "stream_district_features")
    q = jobs.start_district_running_count(
        tables.message_stream(spark, folder), tables.district_features(spark, folder),
        f"{run}/snapshots", f"{run}/checkpoint", trigger=NOW, geojson_root=f"{run}/geojson",
    )
    _finish(q)
    features = tables.district_features(spark, folder)

    def empty_layer() -> DataFrame:
        counts = district_counts_zero_filled(transforms.district_running_counts(_no_messages(spark)), features)
        return district_feature_json(counts, features)

    return _snapshot(spark, f"{run}/geojson/features", empty_layer)


def stream_point_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Points of every message with numeric coordinates."""
    run = run_folder(spark, "stream_point_feed")
    q = jobs.start_point_feed(tables.message_stream(spark, folder), f"{run}/out", f"{run}/checkpoint", trigger=NOW)
    _finish(q)
    return spark.read.parquet(f"{run}/out")


def stream_district_window_count(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per district and 2-minute event-time window, all windows kept."""
    run = run_folder(spark, "stream_district_window_count")
    q = jobs.start_window_counts(
        tables.message_stream(spark, folder), f"{run}/snapshots", f"{run}/checkpoint", trigger=NOW
    )
    _finish(q)
    return _snapshot(
        spark, f"{run}/snapshots", lambda: transforms.district_window_counts(_no_messages(spark))
    )


def stream_window_count_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    """Window counts finalised under a 4-minute watermark (late messages dropped)."""
    run = run_folder(spark, "stream_window_count_watermarked")
    q = jobs.start_window_counts_watermarked(
        tables.message_stream(spark, folder), f"{run}/out", f"{run}/checkpoint", trigger=NOW
    )
    _finish(q)
    return spark.read.parquet(f"{run}/out")


def stream_ingest_history(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded messages appended to a raw history folder, exactly once."""
    run = run_folder(spark, "stream_ingest_history")
    q1, q2 = jobs.start_ingest_history(
        tables.message_stream(spark, folder), f"{run}/history", f"{run}/quarantine", f"{run}/checkpoint",
        trigger=NOW,
    )
    _finish(q1, q2)
    return versioned.read_parts(spark, f"{run}/history", RAW_SCHEMA).select(*RAW_COLUMNS)


def stream_clean_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows of ids whose first message is located, appended as they arrive."""
    run = run_folder(spark, "stream_clean_incidents")
    q = jobs.start_clean_incidents(tables.message_stream(spark, folder), f"{run}/out", f"{run}/checkpoint", trigger=NOW)
    _finish(q)
    return read_clean_incidents(spark, f"{run}/out")


def stream_distinct_incidents_by_district(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct incident ids and message count per district."""
    run = run_folder(spark, "stream_distinct_incidents")
    q = jobs.start_distinct_incidents(
        tables.message_stream(spark, folder), f"{run}/snapshots", f"{run}/checkpoint", trigger=NOW
    )
    _finish(q)
    return _snapshot(
        spark, f"{run}/snapshots", lambda: transforms.distinct_incidents_by_district(_no_messages(spark))
    )


def stream_relay_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Published messages that did not reach the live topic within two minutes."""
    run = run_folder(spark, "stream_relay_losses")
    published, relayed = (tables.message_stream(spark, folder, name) for name in ("incident_messages", "live_messages"))
    _finish(relay_check.start_relay_check(published, relayed, f"{run}/state", f"{run}/checkpoint", trigger=NOW))
    return relay_check.read_relay_losses(spark, f"{run}/state")


def stream_incident_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of incidents in one district at most two minutes apart."""
    run = run_folder(spark, "stream_incident_bursts")
    _finish(bursts.start_incident_bursts(tables.message_stream(spark, folder), run, f"{run}/checkpoint", trigger=NOW))
    return bursts.read_incident_bursts(spark, run)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named after the tables) for the final
# state of the jobs whose result is exact.

STREAM_RELAY_SQL = "SELECT value FROM incident_messages"

STREAM_INGEST_HISTORY_SQL = decoded_messages_sql("incident_messages")

STREAM_POINT_FEED_SQL = f"""
SELECT * FROM (
  SELECT {decimal_sql("latitude")} AS latitude, {decimal_sql("longitude")} AS longitude,
         date, primary_type, description
  FROM ({decoded_messages_sql("incident_messages")})
) WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

_TIMED_SQL = f"""
SELECT {event_time_sql("date")} AS et, {key_before_dot_sql("district")} AS district
FROM ({decoded_messages_sql("incident_messages")})
"""

STREAM_DISTRICT_WINDOW_COUNT_SQL = f"""
SELECT timezone('UTC', time_bucket(INTERVAL '2 minutes', et)) AS window_start,
       timezone('UTC', time_bucket(INTERVAL '2 minutes', et) + INTERVAL '2 minutes') AS window_end,
       district, count(*) AS crimes_count
FROM ({_TIMED_SQL}) WHERE et IS NOT NULL
GROUP BY ALL
"""

STREAM_DISTRICT_RUNNING_COUNT_SQL = f"""
WITH counts AS (
  SELECT {key_before_dot_sql("district")} AS district, count(*) AS crimes
  FROM ({decoded_messages_sql("incident_messages")}) GROUP BY 1
),
f AS (
  SELECT feature_pos,
         CASE WHEN regexp_full_match(trim(dist_num), '[+-]?[0-9]+') THEN TRY_CAST(trim(dist_num) AS INTEGER) END
           AS dist_num,
         dist_label
  FROM district_features
),
firsts AS (SELECT *, feature_pos = min(feature_pos) OVER (PARTITION BY dist_num) AS credited FROM f)
SELECT feature_pos, dist_num, dist_label,
       CAST(CASE WHEN credited THEN coalesce(c.crimes, 0) ELSE 0 END AS BIGINT) AS crimes
FROM firsts LEFT JOIN counts c ON c.district = firsts.dist_num
"""

STREAM_CLEAN_INCIDENTS_SQL = f"""
WITH d AS ({decoded_messages_sql("incident_messages", 'timestamp, partition, "offset"')}),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY timestamp, partition, "offset") AS _rn FROM d
  ) WHERE _rn = 1 AND {LOCATED}
)
{typed_sql("firsts")}
"""

STREAM_RELAY_LOSSES_SQL = """
SELECT topic, partition, "offset", key, timestamp FROM incident_messages p
WHERE value IS NOT NULL AND timestamp < (SELECT max(timestamp) FROM live_messages) - INTERVAL 120 SECONDS
  AND NOT EXISTS (
    FROM live_messages l WHERE l.value = p.value
      AND l.timestamp BETWEEN p.timestamp AND p.timestamp + INTERVAL 120 SECONDS
  )
"""

STREAM_INCIDENT_BURSTS_SQL = f"""
WITH m AS (
  SELECT {key_before_dot_sql("district")} AS district, {event_time_sql("date")} AS et, id
  FROM ({decoded_messages_sql("incident_messages")})
),
opened AS (
  SELECT *, coalesce(et - lag(et) OVER (PARTITION BY district ORDER BY et) > INTERVAL 120 SECONDS, true) AS opens
  FROM m WHERE district IS NOT NULL AND et IS NOT NULL AND id IS NOT NULL
),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY district ORDER BY et ROWS UNBOUNDED PRECEDING) AS burst FROM opened)
SELECT district, timezone('UTC', min(et)) AS burst_start, timezone('UTC', max(et)) AS burst_end,
       count(DISTINCT id) AS crimes_count
FROM numbered GROUP BY district, burst HAVING count(DISTINCT id) >= 2
"""
