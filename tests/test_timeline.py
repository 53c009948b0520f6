"""Replay gaps and the lateness audit against brute-force results."""

from __future__ import annotations

import datetime as dt
import json
import random

from blotter.operators import timeline
from blotter.schema import MESSAGE_SCHEMA, RAW_COLUMNS
from tests.helpers import raw_rows


def test_gaps_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    base = dt.datetime(2019, 12, 30, 22, 0, 0)
    for i in range(400):
        t = base + dt.timedelta(seconds=rng.choice([0, 1, 59, 3600, 86399, 200000]) * rng.randint(0, 3))
        rows.append({"id": rng.choice([str(i), str(i % 7), None]), "date": t.strftime("%Y-%m-%d %H:%M:%S")})
    rows += [{"id": "x", "date": "12/31/2019 10:00:00 PM"}, {"id": "y", "date": None}, {"id": "z", "date": ""}]
    raw = raw_rows(spark, rows)
    got = timeline.inter_arrival_gaps(raw, 60.0, partitions=13).collect()

    kept = [(r["id"], dt.datetime.strptime(r["date"], "%Y-%m-%d %H:%M:%S")) for r in rows[:400]]
    kept.sort(key=lambda p: (p[1], p[0] is not None, p[0] or ""))
    expected = []
    for i, (id_, ts) in enumerate(kept):
        gap = int((kept[i + 1][1] - ts).total_seconds()) if i + 1 < len(kept) else None
        expected.append((id_, ts, gap))
    assert len(got) == 400
    def key(r):
        return (r[1], r[0] is not None, r[0] or "", -1 if r[2] is None else r[2])

    assert sorted(((r.id, r.ts, r.gap_seconds) for r in got), key=key) == sorted(expected, key=key)
    assert sum(r.gap_seconds or 0 for r in got) == int((kept[-1][1] - kept[0][1]).total_seconds())
    assert all(r.scaled_gap_seconds == r.gap_seconds / 60.0 for r in got if r.gap_seconds is not None)


def test_late_messages_match_brute_force(spark):
    rng = random.Random(3)
    rows, events = [], []
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    for off in range(300):
        publish = start + dt.timedelta(seconds=off * 30)
        lag = rng.choice([0, 0, 0, 60, 239, 241, 600, 7200])
        event = (publish - dt.timedelta(seconds=lag)).replace(tzinfo=None)
        fields = {c: "" for c in RAW_COLUMNS}
        fields["date"] = event.strftime("%Y-%m-%d %H:%M:%S") if off % 17 else "bad"
        value = json.dumps([fields[c] for c in RAW_COLUMNS]).encode()
        part = off % 3
        rows.append((b"k", value, "t", part, off, publish, 0))
        if off % 17:
            events.append((publish, part, off, event))
    msgs = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    got = {(r.partition, r.offset): r.behind_seconds for r in timeline.late_messages(msgs, 240, partitions=7).collect()}
    expected, newest = {}, None
    for publish, part, off, event in sorted(events):
        if newest is not None and (newest - event).total_seconds() > 240:
            expected[(part, off)] = int((newest - event).total_seconds())
        newest = event if newest is None else max(newest, event)
    assert got == expected and expected


def test_gaps_with_one_huge_tie_group(spark):
    rows = [{"id": None, "date": "2020-01-01 00:00:00"} for _ in range(500)]
    rows += [{"id": "a", "date": "2020-01-01 00:00:30"}, {"id": None, "date": "2019-12-31 23:59:00"}]
    got = timeline.inter_arrival_gaps(raw_rows(spark, rows), partitions=8).collect()
    gaps = sorted((r.gap_seconds is None, r.gap_seconds) for r in got)
    assert len(got) == 502
    assert [g for _, g in gaps].count(0) == 499 and 60 in [g for _, g in gaps] and 30 in [g for _, g in gaps]
    assert sum(g for _, g in gaps if g is not None) == 90
