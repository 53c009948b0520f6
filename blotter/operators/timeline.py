"""Event-time order over the whole history: replay gaps and lateness audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.time import event_time_ntz, ntz_seconds
from blotter.operators.messages import decode_messages
from blotter.operators.ordered import next_in_order, prior_max_in_order


def split_at(raw: DataFrame, cut: str) -> tuple[DataFrame, DataFrame]:
    """The rows dated before ``cut`` and those to be replayed, in event-time order.

    A row is replayed if its date reads as 'yyyy-MM-dd HH:mm:ss' and is at or
    after ``cut`` (same form), and it has a latitude, longitude and location;
    replayed rows without one of these are dropped.  All other rows, undated
    ones included, go to the first part.  The replayed rows are partitioned
    by ranges of time, each sorted, so files written from them continue one
    another in the order of their names.
    """
    at = event_time_ntz(F.col("date"))
    live = F.coalesce(at >= F.lit(cut).cast("timestamp_ntz"), F.lit(False))
    located = raw.where(live)
    for c in ("latitude", "longitude", "location"):
        located = located.where(F.col(c).isNotNull() & (F.col(c) != ""))
    # The last key lets rows of the same second and id spread over several ranges.
    order = [F.col("_at"), F.col("id"), F.col("_tie")]
    timed = located.withColumns({"_at": at, "_tie": F.xxhash64(*raw.columns)})
    replayed = timed.repartitionByRange(*order).sortWithinPartitions(*order).drop("_at", "_tie")
    return raw.where(~live), replayed


def inter_arrival_gaps(raw: DataFrame, scale: float = 60.0, partitions: int | None = None) -> DataFrame:
    """Gap from each incident to the next in (event time, id) order, and the gap / ``scale``.

    Rows whose date is not 'yyyy-MM-dd HH:mm:ss' are left out; repeats stay.
    Gaps are true differences in seconds (never wrapped at a day); tied
    rows have gap 0; the last row has NULL gaps.
    """
    timed = raw.select(F.col("id").cast("string").alias("id"), F.col("date").cast("string").alias("date"))
    timed = timed.withColumn("ts", event_time_ntz(F.col("date"))).where(F.col("ts").isNotNull())
    # Rows tied on (time, id) all get gap 0 whatever their order, so a unique
    # last key lets the range partitioner split a huge tie group (say, many
    # NULL-id rows at one instant) across tasks.
    keyed = timed.select("id", "date").withColumn("_tie", F.monotonically_increasing_id())
    order = [F.col("_sec").asc(), F.col("id").asc_nulls_first(), F.col("_tie").asc()]
    nexted = next_in_order(keyed, ntz_seconds(event_time_ntz(F.col("date"))), order, partitions)
    gap = (F.col("next_sec") - F.col("_sec")).cast("bigint")
    return nexted.select(
        "id",
        event_time_ntz(F.col("date")).alias("ts"),
        gap.alias("gap_seconds"),
        (gap / F.lit(float(scale))).alias("scaled_gap_seconds"),
    )


def late_messages(messages: DataFrame, allowed_seconds: int = 240, partitions: int | None = None) -> DataFrame:
    """Messages whose event time is more than ``allowed_seconds`` behind any earlier message.

    Earlier means before in (publish timestamp, partition, offset) order,
    which is how a watermark of that delay would see the topic.  Messages
    without an event time, or undecodable, are ignored.
    """
    decoded = decode_messages(messages, keep=("timestamp", "partition", "offset"))
    timed = decoded.select(
        "timestamp", "partition", "offset", ntz_seconds(event_time_ntz(F.col("date"))).alias("_et")
    ).where(F.col("_et").isNotNull())
    order = [F.col("timestamp").asc(), F.col("partition").asc(), F.col("offset").asc()]
    scanned = prior_max_in_order(timed, F.col("_et"), order, partitions)
    behind = (F.col("prior_max_sec") - F.col("_sec")).cast("bigint")
    return scanned.where(behind > F.lit(allowed_seconds)).select(
        "partition",
        "offset",
        F.timestamp_seconds(F.col("_sec")).alias("event_time"),
        behind.alias("behind_seconds"),
    )
