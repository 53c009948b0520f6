"""Boundaries, near repeats, hot spots, busy blocks and the replay split on made-up incidents, against brute force."""

from __future__ import annotations

import csv
import glob
import json
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from blotter.operators import boundaries, neighbours, reports, timeline
from blotter.plans import ingest
from blotter.schema import RAW_COLUMNS
from tests.conftest import data_dir
from tests.helpers import raw_rows
from tests.test_proximity import haversine

CLEAN = "id string, year int, date string, latitude double, longitude double"


def ring(x, y, size, corners=9, seed=0):
    """A closed, uneven ring around a point."""
    draw = random.Random(seed)
    turns = [2 * math.pi * i / corners for i in range(corners)]
    points = [[x + size * draw.uniform(0.4, 1) * math.cos(t), y + size * draw.uniform(0.4, 1) * math.sin(t)] for t in turns]
    return [*points, points[0]]


def inside(rings, x, y):
    odd = False
    for points in rings:
        for (x1, y1), (x2, y2) in zip(points, points[1:]):
            if (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
                odd = not odd
    return odd


@pytest.mark.parametrize("cells", [4, 1024, 40_000])
def test_containing_feature_equals_ray_casting(spark, monkeypatch, cells):
    monkeypatch.setattr(boundaries, "CELLS_PER_POLYGON", cells)
    shapes = {
        7: [[ring(0, 0, 2, seed=1), ring(0, 0, 0.7, seed=2)]],  # with a hole
        3: [[ring(1.5, 0.5, 1.5, seed=3)], [ring(-3, -3, 0.5, seed=4)], [ring(-3.2, -3, 0.5, seed=5)]],  # overlaps others and itself
        9: [[ring(0, 0, 0.2, seed=6)]],  # in the hole
        11: [[[[-1, 3], [1, 3], [1, 4], [-1, 4], [-1, 3]]]],
    }
    rows = [(k, str(k), "", json.dumps({"type": "MultiPolygon", "coordinates": p})) for k, p in shapes.items()]
    rows[2] = (9, "x", "", json.dumps({"type": "Polygon", "coordinates": shapes[9][0]}))
    rows += [(1, "1", "", None), (2, "2", "", "{"), (4, "4", "", '{"type":"Point","coordinates":[0,0]}')]
    rows += [(5, "5", "", '{"type":"MultiPolygon","coordinates":[[[]],[[[0,0]]],[]]}')]
    features = spark.createDataFrame(rows, "feature_pos int, dist_num string, dist_label string, geometry string")
    draw = random.Random(8)
    points = [(str(i), 5, draw.uniform(-4.5, 4.5), draw.uniform(-4.5, 4.5)) for i in range(1500)]
    points += [("null", 5, None, 0.0), ("nan", 5, float("nan"), 0.0), ("far", 5, 1e300, 0.0)]
    clean = spark.createDataFrame(points, "id string, district int, latitude double, longitude double")
    found = {r.id: (r.feature_pos, r.located_district) for r in boundaries.located_districts(clean, features).collect()}
    assert len(found) == len(points)
    assert found["null"] == found["nan"] == found["far"] == (None, None)
    for i, _, y, x in points[:1500]:
        first = min((k for k, polygons in shapes.items() if any(inside(p, x, y) for p in polygons)), default=None)
        assert found[i] == (first, None if first == 9 else first), (x, y)


def made_up_incidents():
    """A town, one crowded spot, and groups by a pole, the date line and the corner of all cells."""
    draw = random.Random(3)
    places = [(41.8 + draw.uniform(-0.01, 0.01), -87.6 + draw.uniform(-0.01, 0.01)) for _ in range(250)]
    places += [(36.6, -91.7)] * 150
    places += [(89.9995, draw.uniform(-180, 180)) for _ in range(60)]
    places += [(10 + draw.uniform(-0.002, 0.002), draw.choice([-180.0, 180.0, 179.999, -179.999])) for _ in range(60)]
    places += [(draw.uniform(-0.002, 0.002), draw.uniform(-0.002, 0.002)) for _ in range(60)]
    rows = []
    for i, (lat, lon) in enumerate(places):
        day, second = draw.randint(1, 28), draw.choice([0, 0, 30])
        rows.append((str(i), draw.choice([2020, None]), f"2020-{draw.randint(1, 2):02}-{day:02} 12:00:{second:02}", lat, lon))
    return rows


ODD = [
    ("off", 2020, "2020-01-01 00:00:00", 91.0, 0.0), ("null", 2020, "2020-01-01 00:00:00", None, 0.0),
    ("nan", 2020, "2020-01-01 00:00:00", float("nan"), 0.0),
]


def test_near_repeats_equal_brute_force(spark):
    from datetime import datetime

    rows = made_up_incidents()
    undated = [("undated", 2020, "01/02/2020 01:00:00 AM", 36.6, -91.7)]
    found = neighbours.near_repeats(spark.createDataFrame(rows + ODD + undated, CLEAN)).collect()
    times = [datetime.fromisoformat(r[2]).timestamp() for r in rows]
    expected = {}
    for i, a in enumerate(rows):
        gaps = [
            times[i] - times[j] for j, b in enumerate(rows)
            if 1 <= times[i] - times[j] <= 14 * 86_400 and haversine(a[3], a[4], b[3], b[4]) <= 300
        ]
        expected[a[0]] = (len(gaps), min(gaps, default=None))
    assert {r.id: (r.earlier_incidents, r.last_gap_seconds) for r in found} == expected
    assert max(n for n, _ in expected.values()) > 30


def test_near_repeats_at_busy_places_are_the_same(spark, monkeypatch):
    made = spark.createDataFrame(made_up_incidents(), CLEAN)
    by_pairs = sorted(neighbours.near_repeats(made).collect())
    monkeypatch.setattr(neighbours, "BUSY", 2)
    assert sorted(neighbours.near_repeats(made).collect()) == by_pairs


def test_near_pairs_are_counted_where_they_are_found(spark):
    places = spark.range(2_000).selectExpr("41.8 + id % 50 / 1e5 latitude", "-87.6 + id / 5e6 longitude", "id")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = neighbours.near_totals(places, places, 300.0, [], F.count("*").alias("near"))
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # One exchange for each side of the join, none for the millions of pairs.
    assert plan.count("Exchange") == 2
    assert found.agg(F.sum("near")).first()[0] == 2_000 ** 2


def test_hot_spots_equal_brute_force(spark):
    rows = made_up_incidents()
    found = neighbours.hot_spots(spark.createDataFrame(rows + ODD, CLEAN)).collect()
    near = defaultdict(list)
    for a in rows:
        near[a[0]] = [b[0] for b in rows if a[1] == b[1] and haversine(a[3], a[4], b[3], b[4]) <= 100]
    crowded, by_id, expected, done = {i for i, n in near.items() if len(n) >= 3}, {r[0]: r for r in rows}, {}, set()
    for start in sorted(crowded):
        if start in done:
            continue
        group, open_ = {start}, [start]
        while open_:
            more = {b for b in near[open_.pop()] if b in crowded} - group
            group |= more
            open_ += more
        done |= group
        mean = [sum(by_id[i][c] for i in group) / len(group) for c in (3, 4)]
        expected[by_id[start][1], min(group)] = (len({b for i in group for b in near[i]}), *mean)
    assert {(r.year, r.hot_spot) for r in found} == expected.keys() and len(expected) > 4
    for r in found:
        assert (r.crimes_count, r.latitude, r.longitude) == pytest.approx(expected[r.year, r.hot_spot])


def test_blocks_differing_in_case_and_space_are_one(spark):
    rows = [(1, b) for b in ["1 W  élan st", " 1 w Élan\tST ", "1 W ELAN ST", "2 x", "2 x", "3 y", "3 Y", "4 z", " ", None]] + [(None, "1 w"), (2, "2 x")]
    found = reports.busiest_blocks(spark.createDataFrame(rows, "community_area int, block string"), places=2).collect()
    assert {(r.community_area, r.place, r.block, r.crimes_count) for r in found} == {
        (1, 1, "1 W ÉLAN ST", 2), (1, 1, "2 X", 2), (1, 1, "3 Y", 2), (2, 1, "2 X", 1)
    }


def test_replay_files_continue_one_another_in_time(spark, scratch):
    rows = ingest.split_for_replay(spark, data_dir("sf0.01"), out_root=scratch)
    dates = []
    paths = sorted(glob.glob(f"{scratch}/realtime/*.csv"))
    for path in paths:
        with open(path, newline="", encoding="utf-8") as lines:
            dates += [row["Date"] for row in csv.DictReader(lines)]
    assert dates == sorted(dates)
    assert len(dates) == rows.where("part = 'realtime'").count() > 100


def test_replay_ranges_stay_in_order_over_many_parts(spark):
    made = [{"id": str(i % 3), "date": f"2023-01-{1 + i % 28:02} 00:00:00", "case_number": str(i)} for i in range(900)]
    made += [{"date": "2022-12-31 23:59:59"}, {"date": None}, {"date": "01/05/2023 10:00:00 AM"}, {"date": "2023-02-01 00:00:00", "location": ""}]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        batch, live = timeline.split_at(raw_rows(spark, made), "2023-01-01 00:00:00")
        parts = [[r.date for r in part] for part in live.rdd.glom().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(len(p) > 0 for p in parts) > 3
    dates = [d for part in parts for d in part]
    assert dates == sorted(dates) and len(dates) == 900
    assert Counter(r.date for r in batch.collect()) == Counter(r["date"] for r in made[900:903])
    assert live.columns == RAW_COLUMNS
