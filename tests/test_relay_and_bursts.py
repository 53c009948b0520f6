"""Relay losses and bursts over many micro-batches, in any order and across restarts, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from blotter.schema import MESSAGE_SCHEMA, RAW_SCHEMA
from blotter.sources import versioned
from blotter.streaming import bursts, jobs, relay_check
from tests.test_streaming import NOW, Topic, located, run

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def add(spark, folder, rows):
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def stream(spark, folder):
    return spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


@pytest.mark.parametrize("first", ["published", "relayed", "both"])
def test_relay_losses_in_any_interleaving(spark, scratch, first):
    draw = random.Random(5)
    published, relayed = [], []
    for i in range(400):  # made-up messages, 10 seconds apart
        at, value = START + dt.timedelta(seconds=10 * i), None if i % 40 == 0 else f"m{i if i % 7 else 0}".encode()
        published.append((b"k", value, "crimes", i % 2, i, at, 0))
        delay = draw.choice([0, 0.5, 3, 120, 120.001, 300, None])
        if delay is not None:
            relayed.append((None, value, "live", 0, i, at + dt.timedelta(seconds=delay), 0))
    relayed.sort(key=lambda r: r[5])
    folders = {"published": (f"{scratch}/p", published), "relayed": (f"{scratch}/r", relayed)}
    empty = spark.createDataFrame([], MESSAGE_SCHEMA)
    for folder, _ in folders.values():
        empty.write.parquet(folder)

    def check():
        run(relay_check.start_relay_check(*(stream(spark, f) for f, _ in folders.values()), f"{scratch}/state", f"{scratch}/cp", trigger=NOW))

    steps = [(name, part) for part in range(4) for name in folders]
    if first != "both":
        steps.sort(key=lambda s: s[0] != first)
    for step, (name, part) in enumerate(steps):
        folder, rows = folders[name]
        quarter = len(rows) // 4
        add(spark, folder, rows[part * quarter : (part + 1) * quarter if part < 3 else None])
        if step % 3 == 2:
            check()  # each run is a restart
    check()
    newest = max(r[5] for r in relayed)
    copies = defaultdict(list)
    for r in relayed:
        copies[r[1]].append(r[5])
    limit = dt.timedelta(seconds=120)
    expected = {
        p[4] for p in published
        if p[1] is not None and p[5] < newest - limit and not any(p[5] <= at <= p[5] + limit for at in copies[p[1]])
    }
    found = [r.offset for r in relay_check.read_relay_losses(spark, f"{scratch}/state").collect()]
    assert sorted(found) == sorted(expected) and len(expected) > 50


def test_repeated_relay_batch_neither_misses_nor_repeats(spark, scratch):
    row = "kind string, topic string, partition int, offset bigint, key binary, timestamp timestamp, digest string"
    late = START + dt.timedelta(hours=1)
    one = spark.createDataFrame([("waiting", "t", 0, 1, None, START, "a"), ("relayed", "l", 0, 1, None, START, "a")], row)
    two = spark.createDataFrame([("waiting", "t", 0, 2, None, START, "b"), ("relayed", "l", 0, 2, None, late, "c")], row)
    state = relay_check.next_state(spark.createDataFrame([], row), one)
    assert {r.kind for r in state.collect()} == {"relayed", "clock"}
    for _ in range(2):  # the second time stands for the repetition
        versioned.append_part(state, scratch, "0")
        versioned.append_part(relay_check.next_state(state, two), scratch, "1")
    assert [r.offset for r in relay_check.read_relay_losses(spark, scratch).collect()] == [2]


def test_bursts_in_any_order_and_after_restarts(spark, scratch):
    draw = random.Random(2)
    values = []
    for i in range(300):
        at = START + dt.timedelta(seconds=draw.randint(0, 4) * 40_000 + draw.randint(0, 60) * 60)
        values.append(located(draw.choice(["", str(i), str(i % 50)]), date=at.strftime("%Y-%m-%d %H:%M:%S"), district=draw.choice(["1.0", "2", "x"])))
    values += [located("e", date="2024-04-01 00:00:00"), located("f", date="2024-04-01 00:02:00"), located("g", date="2024-04-01 00:04:01")]
    values += [b"{", None]
    draw.shuffle(values)
    topic = Topic(spark, f"{scratch}/topic")
    for part in range(5):
        topic.add(values[part::5])
        if part % 2 == 0:
            run(bursts.start_incident_bursts(topic.stream(), f"{scratch}/out", f"{scratch}/cp", trigger=NOW))
    members = defaultdict(set)
    for r in bursts.burst_members(spark.read.parquet(f"{scratch}/topic")).collect():
        members[r.district].add((r["at"], r.id))
    expected = set()
    for district, rows in members.items():
        group = []
        for at, id_ in [*sorted(rows), (10**12, None)]:
            if group and at - group[-1][0] > 120:
                ids = {i for _, i in group}
                if len(ids) >= 2:
                    expected.add((district, group[0][0], group[-1][0], len(ids)))
                group = []
            group.append((at, id_))
    found = bursts.read_incident_bursts(spark, f"{scratch}/out").selectExpr("district", "unix_seconds(burst_start)", "unix_seconds(burst_end)", "crimes_count")
    assert {tuple(r) for r in found.collect()} == expected and len(expected) > 5


def test_history_survives_a_reset_checkpoint(spark, scratch):
    """A new checkpoint in the place of a lost one counts its batches from 0 again."""
    import shutil

    topic = Topic(spark, f"{scratch}/topic")
    topic.add([located("1"), located("2")])
    run(jobs.start_parts(jobs.decode_messages(topic.stream()), f"{scratch}/history", f"{scratch}/cp", trigger=NOW))
    shutil.move(f"{scratch}/cp", f"{scratch}/lost")
    other = Topic(spark, f"{scratch}/other")
    other.add([located("3")])
    run(jobs.start_parts(jobs.decode_messages(other.stream()), f"{scratch}/history", f"{scratch}/cp", trigger=NOW))
    assert sorted(r.id for r in versioned.read_parts(spark, f"{scratch}/history", RAW_SCHEMA).collect()) == ["1", "2", "3"]
