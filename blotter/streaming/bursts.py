"""Bursts: runs of incidents in one district that follow each other closely.

Messages come in any order, so a burst can grow at both ends and a late
message can join two of them.  Each micro-batch therefore merges its event
times with the stored bursts as intervals, and counts the different ids again
only for those that changed.  A batch repeated after a restart changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.sources import versioned
from blotter.streaming.jobs import query_id, with_trigger
from blotter.streaming.transforms import timed_by_district

GAP_S = 120
#: Length of the stretches of time by which messages find their burst.
STRETCH_S = 3600
BURSTS = "district int, burst_start bigint, burst_end bigint, crimes_count bigint"
MEMBERS = "district int, at bigint, id string"


def burst_members(messages: DataFrame) -> DataFrame:
    """(district, at, id) of every decoded message that has all three; ``at`` is the event time in seconds."""
    timed = timed_by_district(messages, keep=["id"])
    return timed.select("district", F.unix_seconds("event_time").alias("at"), "id").dropna()


def merged_bursts(held: DataFrame, fresh: DataFrame, members: DataFrame, gap_s: int = GAP_S) -> DataFrame:
    """The bursts after the rows of ``fresh`` have come to those of ``held``; ``members`` are all rows so far.

    The window of a district holds a row for each burst and each new second,
    not for each message.
    """
    new = fresh.select("district", F.col("at").alias("burst_start"), F.col("at").alias("burst_end")).distinct()
    spans = held.withColumn("changed", F.lit(False)).union(new.select("*", F.lit(0).cast("bigint"), F.lit(True)))
    by_start = Window.partitionBy("district").orderBy("burst_start", "burst_end")
    reached = F.max("burst_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("burst_start") - reached > gap_s, F.lit(True)).cast("int")
    numbered = spans.withColumn("opens", opens).withColumn("burst", F.sum("opens").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    merged = numbered.groupBy("district", "burst").agg(
        F.min("burst_start").alias("burst_start"), F.max("burst_end").alias("burst_end"),
        F.max("crimes_count").alias("crimes_count"), F.max("changed").alias("changed"),
    ).drop("burst")

    def stretch(at: str) -> F.Column:
        return F.floor(F.col(at) / STRETCH_S)

    changed = merged.where("changed").select(
        "district", "burst_start", "burst_end", F.explode(F.sequence(stretch("burst_start"), stretch("burst_end"))).alias("stretch")
    )
    recounted = (
        members.withColumn("stretch", stretch("at")).join(changed, ["district", "stretch"])
        .where(F.col("at").between(F.col("burst_start"), F.col("burst_end")))
        .select("district", "burst_start", "burst_end", "id").distinct()
        .groupBy("district", "burst_start", "burst_end").agg(F.count("*").alias("crimes_count"))
    )
    return merged.where("not changed").drop("changed").union(recounted)


def start_incident_bursts(messages: DataFrame, root: str, checkpoint: str, *, trigger=None) -> StreamingQuery:
    """Keep all bursts of the incident stream at ``root`` (``read_incident_bursts``), late messages included."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        part = f"{query_id(spark, checkpoint)}-{batch_id}"
        path = versioned.append_part(batch, f"{root}/members", part)
        fresh = spark.read.schema(MEMBERS).parquet(path)
        members = versioned.read_parts(spark, f"{root}/members", MEMBERS)
        versioned.publish(merged_bursts(_held(spark, root), fresh, members), f"{root}/bursts")

    writer = burst_members(messages).writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return with_trigger(writer, trigger).start()


def _held(spark: SparkSession, root: str) -> DataFrame:
    path = versioned.current_path(spark, f"{root}/bursts")
    return spark.createDataFrame([], BURSTS) if path is None else spark.read.schema(BURSTS).parquet(path)


def read_incident_bursts(spark: SparkSession, root: str, least: int = 2) -> DataFrame:
    """Bursts with at least ``least`` different ids: district, times of the first and last message, and number of ids."""
    times = [F.timestamp_seconds(c).alias(c) for c in ("burst_start", "burst_end")]
    return _held(spark, root).where(F.col("crimes_count") >= least).select("district", *times, "crimes_count")
