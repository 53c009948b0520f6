"""Live jobs over several micro-batches, across restarts, and against batch results."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from blotter.schema import MESSAGE_SCHEMA, RAW_COLUMNS
from blotter.sources import files, versioned
from blotter.streaming import jobs, transforms
from blotter.streaming.first_copy import read_clean_incidents

NOW = "availableNow"
UTC = dt.timezone.utc


def payload(**fields) -> bytes:
    """A made-up incident as the producer encodes it: a JSON array of 22 strings."""
    values = {c: "" for c in RAW_COLUMNS}
    values.update({"beat": "111", "community_area": "1", "year": "2024"})
    values.update(fields)
    return json.dumps([values[c] for c in RAW_COLUMNS]).encode()


def message(offset, value, *, partition=0, minute=0):
    ts = dt.datetime(2024, 3, 1, 0, 0, tzinfo=UTC) + dt.timedelta(minutes=minute, seconds=offset)
    return (b"k", value, "crime-reporting", partition, offset, ts, 0)


class Topic:
    """A folder of message files; each added batch becomes one micro-batch."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.offset = 0

    def add(self, values):
        rows = []
        for v in values:
            rows.append(message(self.offset, v))
            self.offset += 1
        self.spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(self.folder)

    def stream(self):
        return (
            self.spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(self.folder)
        )


def located(id_, **extra):
    base = dict(id=id_, date="2024-03-01 00:01:00", district="11.0", latitude="41.8", longitude="-87.6")
    base.update(extra)
    return payload(**base)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_clean_first_copy_across_batches_and_restart(spark, scratch):
    topic = Topic(spark, f"{scratch}/topic")
    out, cp = f"{scratch}/clean", f"{scratch}/cp"
    topic.add([payload(id="A", district="11.0"), located("B"), b"{not json"])
    topic.add([located("A"), located("C", district=" 007 ")])
    run(jobs.start_clean_incidents(topic.stream(), out, cp, trigger=NOW))
    first = {r.id: r for r in read_clean_incidents(spark, out).collect()}
    # A's first message lacks coordinates, so A never appears, even after a located copy.
    assert set(first) == {"B", "C"} and first["C"].district == 7

    topic.add([located("B", description="changed"), located("D")])
    run(jobs.start_clean_incidents(topic.stream(), out, cp, trigger=NOW))
    rows = read_clean_incidents(spark, out).collect()
    assert sorted(r.id for r in rows) == ["B", "C", "D"]
    # B keeps its first message: the later changed description is ignored.
    assert [r.description for r in rows if r.id == "B"] == [None]


def test_clean_first_copy_from_a_lagging_partition(spark, scratch):
    folder, out, cp = f"{scratch}/topic", f"{scratch}/clean", f"{scratch}/cp"

    def add(*rows):
        spark.createDataFrame(list(rows), MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)

    def replay():
        stream = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)
        run(jobs.start_clean_incidents(stream, out, cp, trigger=NOW))
        return {r.id: r.description for r in read_clean_incidents(spark, out).collect()}

    add(message(0, located("A", description="late"), minute=9), message(1, located("B", description="b"), minute=9))
    assert replay() == {"A": "late", "B": "b"}
    # The other partition lags: its messages are earlier, and B's first one has no location.
    add(message(0, located("A", description="early"), partition=1), message(1, payload(id="B"), partition=1))
    add(message(2, located("A", description="later still"), minute=20))
    assert replay() == {"A": "early"}


def test_batch_and_stream_share_one_history(spark, scratch):
    topic = Topic(spark, f"{scratch}/topic")
    hist, quar, cp = f"{scratch}/h", f"{scratch}/q", f"{scratch}/cp"
    old = spark.createDataFrame([("old",)], "id string")
    raw = old.select("id", *[F.lit(None).cast("string").alias(c) for c in RAW_COLUMNS if c != "id"])
    raw.write.parquet(hist)  # a plain folder from before
    expected = ["old"]
    for turn in ("1", "2"):
        files.append_history(raw.withColumn("id", F.lit(f"batch{turn}")), hist)
        topic.add([located(f"stream{turn}")])
        for q in jobs.start_ingest_history(topic.stream(), hist, quar, cp, trigger=NOW):
            run(q)
        expected += [f"batch{turn}", f"stream{turn}"]
        assert sorted(r.id for r in versioned.read_parts(spark, hist).collect()) == sorted(expected)


def test_running_count_survives_restart(spark, scratch):
    topic = Topic(spark, f"{scratch}/topic")
    features = spark.createDataFrame(
        [(0, "11", "11TH", "{}"), (1, "7", "7TH", "{}"), (2, "11", "11TH ANNEX", "{}"), (3, "31", "31ST", "{}")],
        "feature_pos int, dist_num string, dist_label string, geometry string",
    )
    root, cp = f"{scratch}/snap", f"{scratch}/cp"
    topic.add([located("1"), located("2", district="7"), located("3", district="")])
    run(jobs.start_district_running_count(topic.stream(), features, root, cp, trigger=NOW))
    topic.add([located("1"), located("4", district="11")])
    run(jobs.start_district_running_count(topic.stream(), features, root, cp, trigger=NOW))
    got = {r.feature_pos: r.crimes for r in versioned.read_current(spark, root).collect()}
    # Repeats count; the second feature of district 11 gets 0; district 31 has none.
    assert got == {0: 3, 1: 1, 2: 0, 3: 0}


def test_watermarked_windows(spark, scratch):
    """Event times arrive one file per micro-batch; late data beyond 4 minutes is dropped."""
    topic = Topic(spark, f"{scratch}/topic")
    for times in (["00:00:10", "00:02:00"], ["00:05:00"], ["00:01:00"], ["00:20:00"], ["00:20:10"], ["00:00:30"]):
        topic.add([located(f"i{t}", date=f"2024-01-01 {t}") for t in times])
    out, cp = f"{scratch}/out", f"{scratch}/cp"
    run(jobs.start_window_counts_watermarked(topic.stream(), out, cp, trigger=NOW))
    got = sorted((r.window_start.strftime("%H:%M"), r.crimes_count) for r in spark.read.parquet(out).collect())
    assert got == [("00:00", 2), ("00:02", 1), ("00:04", 1)]


def test_window_counts_stream_equals_batch(spark, scratch):
    topic = Topic(spark, f"{scratch}/topic")
    topic.add([located("1", date="2024-03-01 00:00:59"), located("2", date="2024-03-01 00:01:00")])
    topic.add([located("3", date="2024-03-01 00:02:00", district="N/A"), payload(id="4", date="03/01/2024")])
    topic.add([located("1", date="2024-03-01 00:00:59")])
    root, cp = f"{scratch}/snap", f"{scratch}/cp"
    run(jobs.start_window_counts(topic.stream(), root, cp, trigger=NOW))
    streamed = sorted(tuple(r) for r in versioned.read_current(spark, root).collect())
    batch = spark.read.schema(MESSAGE_SCHEMA).parquet(topic.folder)
    expected = sorted(tuple(r) for r in transforms.district_window_counts(batch).collect())
    assert streamed == expected
    assert sum(r[3] for r in streamed) == 4


def test_relay_forwards_everything(spark, scratch):
    topic = Topic(spark, f"{scratch}/topic")
    topic.add([located("1"), b"garbage", None])
    topic.add([located("1")])
    out, cp = f"{scratch}/out", f"{scratch}/cp"
    run(jobs.start_relay(topic.stream(), cp, fmt="parquet", path=out, trigger=NOW))
    values = sorted((r.value or b"") for r in spark.read.parquet(out).collect())
    assert len(values) == 4 and b"garbage" in values


def test_ingest_history_exactly_once(spark, scratch):
    topic = Topic(spark, f"{scratch}/topic")
    topic.add([located("1"), b"[1, 2", payload(id="2")])
    hist, quar, cp = f"{scratch}/h", f"{scratch}/q", f"{scratch}/cp"
    q1, q2 = jobs.start_ingest_history(topic.stream(), hist, quar, cp, trigger=NOW)
    run(q1), run(q2)
    q1, q2 = jobs.start_ingest_history(topic.stream(), hist, quar, cp, trigger=NOW)
    run(q1), run(q2)
    assert versioned.read_parts(spark, hist).count() == 2
    assert [r.reason for r in versioned.read_parts(spark, quar).collect()] == ["invalid"]


def test_distinct_incidents_bounded_by_messages(spark, scratch):
    topic = Topic(spark, f"{scratch}/topic")
    topic.add([located(str(i % 40), district="3") for i in range(100)] + [located(None, district="3")])
    root, cp = f"{scratch}/snap", f"{scratch}/cp"
    run(jobs.start_distinct_incidents(topic.stream(), root, cp, trigger=NOW))
    (row,) = versioned.read_current(spark, root).collect()
    assert row.district == 3 and row.messages == 101
    assert abs(row.incidents - 40) <= 2 and row.incidents <= row.messages


@pytest.mark.parametrize("count,klass", [(0, 1), (5, 1), (6, 2), (49, 9), (50, 9), (500, 9)])
def test_intensity_classes(spark, count, klass):
    from blotter.functions.measures import intensity_class

    got = spark.range(1).select(intensity_class(F.lit(count)).alias("c")).first().c
    assert got == klass


@pytest.fixture()
def large_counts(spark):
    """Counts are joined as those of a large topic are: sorted on both sides, not broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


FEATURES = "feature_pos int, dist_num string, dist_label string, geometry string"


def test_running_count_of_a_large_topic(spark, scratch, large_counts):
    topic = Topic(spark, f"{scratch}/topic")
    topic.add([located(str(i), district=str(i % 40)) for i in range(200)])
    features = spark.createDataFrame([(0, "11", "11TH", "{}")], FEATURES)
    run(jobs.start_district_running_count(topic.stream(), features, f"{scratch}/snap", f"{scratch}/cp", trigger=NOW))
    assert [r.crimes for r in versioned.read_current(spark, f"{scratch}/snap").collect()] == [5]


def test_district_features_of_a_large_topic(spark, scratch, large_counts):
    from blotter.plans import live

    topic = Topic(spark, f"{scratch}/tables/incident_messages.parquet")
    topic.add([located(str(i), district=str(i % 40)) for i in range(400)])
    spark.createDataFrame([(0, "11", "11TH", "{}")], FEATURES).write.parquet(f"{scratch}/tables/district_features.parquet")
    (layer,) = live.stream_district_features(spark, f"{scratch}/tables").collect()
    assert (layer.crimes, layer.intensity_class) == (10, 2)
    assert json.loads(layer.feature)["properties"]["crimes"] == 10


def test_live_map_layers_together(spark, scratch):
    topic = Topic(spark, f"{scratch}/topic")
    features = spark.createDataFrame(
        [(0, "11", "11TH", '{"type": "MultiPolygon", "coordinates": []}')],
        "feature_pos int, dist_num string, dist_label string, geometry string",
    )
    topic.add([located("1"), located("2", latitude=""), b"null"])
    for q in jobs.start_live_map(topic.stream(), features, f"{scratch}/map", trigger=NOW):
        run(q)
    (collection,) = spark.read.text(versioned.current_path(spark, f"{scratch}/map/geojson/collection")).collect()
    fc = json.loads(collection.value)
    assert fc["type"] == "FeatureCollection"
    assert fc["features"][0]["properties"] == {"dist_num": "11", "dist_label": "11TH", "crimes": 2, "intensity_class": 1}
    assert spark.read.parquet(f"{scratch}/map/points").count() == 1


def test_distinct_estimates_continue_after_restart(spark, scratch):
    topic = Topic(spark, f"{scratch}/topic")
    root, cp = f"{scratch}/snap", f"{scratch}/cp"
    topic.add([located(str(i), district="5") for i in range(30)])
    run(jobs.start_distinct_incidents(topic.stream(), root, cp, trigger=NOW))
    topic.add([located(str(i), district="5") for i in range(20, 50)])
    run(jobs.start_distinct_incidents(topic.stream(), root, cp, trigger=NOW))
    (row,) = versioned.read_current(spark, root).collect()
    assert row.messages == 60 and abs(row.incidents - 50) <= 2


def test_live_queries_on_an_empty_topic(spark, scratch):
    from blotter.plans import live

    folder = f"{scratch}/tables"
    spark.createDataFrame([], MESSAGE_SCHEMA).write.parquet(f"{folder}/incident_messages.parquet")
    spark.createDataFrame(
        [(0, "11", "11TH", "{}"), (1, "7", "7TH", "{}")],
        "feature_pos int, dist_num string, dist_label string, geometry string",
    ).write.parquet(f"{folder}/district_features.parquet")
    counts = live.stream_district_running_count(spark, folder).collect()
    assert sorted((r.feature_pos, r.crimes) for r in counts) == [(0, 0), (1, 0)]
    assert [r.intensity_class for r in live.stream_district_features(spark, folder).collect()] == [1, 1]
    assert live.stream_district_window_count(spark, folder).count() == 0
    assert live.stream_distinct_incidents_by_district(spark, folder).count() == 0
    assert live.stream_clean_incidents(spark, folder).count() == 0
    assert live.stream_point_feed(spark, folder).count() == 0
