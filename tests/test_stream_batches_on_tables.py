"""Live jobs over the real topic split into several micro-batches equal the batch answer."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from blotter.plans import live
from blotter.schema import MESSAGE_SCHEMA
from blotter.sources import versioned
from blotter.streaming import jobs
from blotter.streaming.first_copy import read_clean_incidents
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duckdb_frame

NOW = "availableNow"
SLICES = 5


@pytest.fixture(scope="module")
def topic(spark, tmp_path_factory):
    """The message table cut by publish time into files, oldest first."""
    folder = str(tmp_path_factory.mktemp("topic"))
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{data_dir('sf0.001')}/incident_messages.parquet")
    ordered = messages.withColumn("_t", F.unix_micros("timestamp"))
    edges = ordered.approxQuantile("_t", [i / SLICES for i in range(1, SLICES)], 0.0)
    bounds = [None] + edges + [None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        part = ordered
        if lo is not None:
            part = part.where(F.col("_t") > F.lit(lo))
        if hi is not None:
            part = part.where(F.col("_t") <= F.lit(hi))
        part.drop("_t").coalesce(1).write.mode("append").parquet(folder)
    return folder


def stream(spark, folder):
    return spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def finish(q):
    q.awaitTermination()
    assert q.exception() is None
    assert q.lastProgress["batchId"] >= SLICES - 1


def test_clean_first_copies_over_batches(spark, topic, scratch):
    finish(jobs.start_clean_incidents(stream(spark, topic), f"{scratch}/out", f"{scratch}/cp", trigger=NOW))
    got = read_clean_incidents(spark, f"{scratch}/out")
    assert_same_rows(got, duckdb_frame(data_dir("sf0.001"), live.STREAM_CLEAN_INCIDENTS_SQL))


def test_running_count_over_batches(spark, topic, scratch):
    features = spark.read.parquet(f"{data_dir('sf0.001')}/district_features.parquet")
    finish(jobs.start_district_running_count(stream(spark, topic), features, f"{scratch}/s", f"{scratch}/cp", trigger=NOW))
    got = versioned.read_current(spark, f"{scratch}/s")
    assert_same_rows(got, duckdb_frame(data_dir("sf0.001"), live.STREAM_DISTRICT_RUNNING_COUNT_SQL))


def test_window_counts_over_batches(spark, topic, scratch):
    finish(jobs.start_window_counts(stream(spark, topic), f"{scratch}/s", f"{scratch}/cp", trigger=NOW))
    got = versioned.read_current(spark, f"{scratch}/s")
    assert_same_rows(got, duckdb_frame(data_dir("sf0.001"), live.STREAM_DISTRICT_WINDOW_COUNT_SQL))


def test_history_and_points_over_batches(spark, topic, scratch):
    q1, q2 = jobs.start_ingest_history(stream(spark, topic), f"{scratch}/h", f"{scratch}/q", f"{scratch}/cp", trigger=NOW)
    finish(q1)
    finish(q2)
    assert_same_rows(versioned.read_parts(spark, f"{scratch}/h"), duckdb_frame(data_dir("sf0.001"), live.STREAM_INGEST_HISTORY_SQL))
    finish(jobs.start_point_feed(stream(spark, topic), f"{scratch}/p", f"{scratch}/cp2", trigger=NOW))
    assert_same_rows(spark.read.parquet(f"{scratch}/p"), duckdb_frame(data_dir("sf0.001"), live.STREAM_POINT_FEED_SQL))
