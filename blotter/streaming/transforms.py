"""Transforms from a message stream to the live tables (also valid on batch input)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import decimal_or_null, key_before_dot
from blotter.functions.time import event_time_utc
from blotter.operators.messages import decode_messages

WINDOW = "2 minutes"
LATENESS = "4 minutes"


def relay_values(messages: DataFrame) -> DataFrame:
    """Every message's value, unchanged and without its key."""
    return messages.select("value")


def with_district(messages: DataFrame, keep=()) -> DataFrame:
    """Decoded messages with ``district`` = number before the first dot of the district text."""
    decoded = decode_messages(messages, keep=keep)
    return decoded.withColumn("district", key_before_dot(F.col("district")))


def district_running_counts(messages: DataFrame) -> DataFrame:
    """Count of decoded messages per district so far, repeats included."""
    return with_district(messages).groupBy("district").agg(F.count(F.lit(1)).alias("crimes"))


def timed_by_district(messages: DataFrame, keep=()) -> DataFrame:
    """Decoded messages with an event instant (date read as UTC) and district number, and the ``keep`` fields."""
    rows = with_district(messages).withColumn("event_time", event_time_utc(F.col("date")))
    return rows.where(F.col("event_time").isNotNull()).select("event_time", "district", *keep)


def _window_count(timed: DataFrame) -> DataFrame:
    return timed.groupBy(F.window("event_time", WINDOW), "district").agg(
        F.count(F.lit(1)).alias("crimes_count")
    ).select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "district",
        "crimes_count",
    )


def district_window_counts(messages: DataFrame) -> DataFrame:
    """Messages per district in 2-minute tumbling event-time windows; nothing dropped."""
    return _window_count(timed_by_district(messages))


def district_window_counts_watermarked(messages: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Final 2-minute window counts, emitted once the watermark passes; later messages dropped."""
    return _window_count(timed_by_district(messages).withWatermark("event_time", lateness))


def point_feed(messages: DataFrame) -> DataFrame:
    """Position, date and offence of every decoded message with both coordinates numeric."""
    decoded = decode_messages(messages)
    points = decoded.select(
        decimal_or_null(F.col("latitude")).alias("latitude"),
        decimal_or_null(F.col("longitude")).alias("longitude"),
        "date",
        "primary_type",
        "description",
    )
    return points.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def distinct_incidents_by_district(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ids and exact message count per district.

    ``approx_count_distinct`` keeps a HyperLogLog++ sketch per district, a
    few kilobytes however many ids arrive; it is capped by the exact count
    of non-NULL ids so it never exceeds the messages.
    """
    rows = with_district(messages)
    agg = rows.groupBy("district").agg(
        F.approx_count_distinct("id", rsd).alias("_approx"),
        F.count("id").alias("_ids"),
        F.count(F.lit(1)).alias("messages"),
    )
    return agg.select(
        "district",
        F.least(F.col("_approx"), F.col("_ids")).cast("bigint").alias("incidents"),
        F.col("messages").cast("bigint").alias("messages"),
    )
