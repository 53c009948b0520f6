"""Replay schedule and lateness audit over the folder's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import timeline
from blotter.plans.reference_sql import decoded_messages_sql, event_time_sql
from blotter.sources import tables


def replay_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Gap to the next incident in event-time order, raw and scaled for 60-fold replay."""
    return timeline.inter_arrival_gaps(tables.incident_reports(spark, folder), 60.0)


def late_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages more than 4 minutes behind the newest event time seen before them."""
    return timeline.late_messages(tables.incident_messages(spark, folder), 240)


REPLAY_GAPS_SQL = f"""
WITH t AS (
  SELECT id, {event_time_sql("date")} AS ts FROM incident_reports
)
SELECT id, ts,
       CAST(epoch(lead(ts) OVER w) - epoch(ts) AS BIGINT) AS gap_seconds,
       (epoch(lead(ts) OVER w) - epoch(ts)) / 60.0 AS scaled_gap_seconds
FROM t WHERE ts IS NOT NULL
WINDOW w AS (ORDER BY ts, id NULLS FIRST)
"""

LATE_MESSAGES_SQL = f"""
WITH d AS ({decoded_messages_sql("incident_messages", 'timestamp, partition, "offset"')}),
t AS (
  SELECT partition, "offset", timestamp,
         CAST(epoch({event_time_sql("date")}) AS BIGINT) AS et
  FROM d
),
w AS (
  SELECT partition, "offset", et,
         max(et) OVER (ORDER BY timestamp, partition, "offset"
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM t WHERE et IS NOT NULL
)
SELECT partition, "offset", make_timestamptz(et * 1000000) AS event_time, before - et AS behind_seconds
FROM w WHERE before - et > 240
"""
