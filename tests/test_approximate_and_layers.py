"""Jobs without an exact reference query, checked against their stated laws."""

from __future__ import annotations

import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from blotter.plans import batch, ingest, live
from blotter.plans.reference_sql import decoded_messages_sql, event_time_sql, key_before_dot_sql
from tests.conftest import data_dir
from tests.oracle import duckdb_frame


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_distance_quantiles_within_rank_window(spark, scale):
    folder = data_dir(scale)
    got = {r.district: r for r in batch.distance_quantiles_by_district(spark, folder).collect()}
    distances = batch.incident_station_distance(spark, folder).withColumnRenamed("id", "of")
    exact = distances.join(
        batch.clean_table(spark, folder).select("id", "district"), F.col("of").eqNullSafe(F.col("id"))
    ).where(F.col("distance_m").isNotNull())
    groups = {}
    for r in exact.collect():
        groups.setdefault(r.district, []).append(r.distance_m)
    assert set(got) == set(groups)
    for district, values in groups.items():
        values.sort()
        n = len(values)
        row = got[district]
        assert row.incidents == n and row.p50_m <= row.p90_m
        for q, v in ((0.5, row.p50_m), (0.9, row.p90_m)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (district, v)
            assert min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)


def test_distinct_incidents_within_five_percent(spark):
    folder = data_dir("sf0.01")
    got = {r.district: r for r in live.stream_distinct_incidents_by_district(spark, folder).collect()}
    exact = duckdb_frame(
        folder,
        f"SELECT {key_before_dot_sql('district')} AS district, count(DISTINCT id) AS ids, count(*) AS n "
        f"FROM ({decoded_messages_sql('incident_messages')}) GROUP BY 1",
    )
    assert len(exact) == len(got)
    for r in exact.itertuples():
        key = None if pd.isna(r.district) else int(r.district)
        row = got[key]
        assert row.messages == r.n
        assert abs(row.incidents - r.ids) <= 0.05 * r.ids and row.incidents <= row.messages


def test_district_feature_layer(spark):
    folder = data_dir("sf0.001")
    counts = {r.feature_pos: r for r in live.stream_district_running_count(spark, folder).collect()}
    layer = live.stream_district_features(spark, folder).collect()
    source = {r.feature_pos: r for r in spark.read.parquet(f"{folder}/district_features.parquet").collect()}
    assert len(layer) == len(source)
    for r in layer:
        feature = json.loads(r.feature)
        assert feature["type"] == "Feature"
        assert feature["geometry"] == json.loads(source[r.feature_pos].geometry)
        props = feature["properties"]
        assert props["dist_num"] == source[r.feature_pos].dist_num
        assert props["dist_label"] == source[r.feature_pos].dist_label
        assert r.crimes == counts[r.feature_pos].crimes == props["crimes"]
        assert r.intensity_class == props["intensity_class"] == min(9, r.crimes * 9 // 50 + 1)


def test_publish_incidents_round_trip_on_table(spark):
    folder = data_dir("odd")
    msgs = ingest.publish_incidents(spark, folder)
    raw = spark.read.parquet(f"{folder}/incident_reports.parquet")
    assert msgs.count() == raw.count()
    decoded = [tuple(json.loads(bytes(r.value).decode())) for r in msgs.collect()]
    assert all(len(d) == 22 for d in decoded)
    expected = [tuple("" if v is None else v for v in r) for r in raw.collect()]
    assert sorted(decoded) == sorted(expected)
    keys = sorted(bytes(r.key).decode() for r in msgs.collect())
    assert keys == sorted("" if r.id is None else r.id for r in raw.collect())


def test_watermarked_windows_after_one_batch_replay(spark):
    """Replayed in one micro-batch, the final windows are those ending by the last watermark."""
    folder = data_dir("sf0.001")
    final = {(r.window_start, r.district): r.crimes_count for r in live.stream_window_count_watermarked(spark, folder).collect()}
    every = live.stream_district_window_count(spark, folder)
    exact = duckdb_frame(
        folder,
        f"SELECT max(et) AS m FROM (SELECT {event_time_sql('date')} AS et FROM ({decoded_messages_sql('incident_messages')}))",
    ).m[0]
    limit = exact.to_pydatetime() - pd.Timedelta(minutes=4)
    expected = {
        (r.window_start, r.district): r.crimes_count
        for r in every.collect()
        if r.window_end <= limit
    }
    assert final == expected and expected
