"""Incident topics: bounded and unbounded reads, and publishing.

With ``fmt="kafka"`` these use Spark's Kafka connector (which must be on the
classpath).  Any other format reads or writes files that carry the Kafka
source's columns (key, value, topic, partition, offset, timestamp,
timestampType), which is how the jobs are exercised without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.schema import MESSAGE_SCHEMA

INCIDENT_TOPIC = "crime-reporting"
LIVE_TOPIC = "realtime-topic"


def _kafka_options(servers: str, topic: str, options: dict | None) -> dict:
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic}
    opts.update(options or {})
    return opts


def read_topic(
    spark: SparkSession,
    topic: str = INCIDENT_TOPIC,
    *,
    servers: str | None = None,
    fmt: str = "kafka",
    path: str | None = None,
    options: dict | None = None,
) -> DataFrame:
    """The whole backlog of a topic as a bounded DataFrame, from the earliest offset."""
    if fmt == "kafka":
        opts = {"startingOffsets": "earliest", "endingOffsets": "latest"}
        opts.update(_kafka_options(servers, topic, options))
        return spark.read.format("kafka").options(**opts).load()
    return spark.read.format(fmt).schema(MESSAGE_SCHEMA).options(**(options or {})).load(path)


def read_topic_stream(
    spark: SparkSession,
    topic: str = INCIDENT_TOPIC,
    *,
    servers: str | None = None,
    fmt: str = "kafka",
    path: str | None = None,
    options: dict | None = None,
) -> DataFrame:
    """A topic as a stream, from the earliest offset on first start.

    After a restart the query's checkpoint decides where reading resumes.
    """
    if fmt == "kafka":
        opts = {"startingOffsets": "earliest"}
        opts.update(_kafka_options(servers, topic, options))
        return spark.readStream.format("kafka").options(**opts).load()
    return spark.readStream.format(fmt).schema(MESSAGE_SCHEMA).options(**(options or {})).load(path)


def publish(
    messages: DataFrame,
    topic: str = INCIDENT_TOPIC,
    *,
    servers: str | None = None,
    fmt: str = "kafka",
    path: str | None = None,
    options: dict | None = None,
) -> None:
    """Publish (key, value) rows to a topic; with files, append them with the topic's columns."""
    if fmt == "kafka":
        opts = {"kafka.bootstrap.servers": servers, "topic": topic}
        opts.update(options or {})
        messages.select("key", "value").write.format("kafka").options(**opts).save()
        return
    rows = messages.select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    rows.write.mode("append").format(fmt).options(**(options or {})).save(path)
