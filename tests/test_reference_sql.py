"""Every job with reference SQL gives DuckDB's rows over the same tables."""

from __future__ import annotations

import pytest

from blotter.plans import batch, ingest, live, places, steps, studies, timeline, updates
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duckdb_frame

CHECKED = [
    ("clean_incidents", batch.clean_incidents, batch.CLEAN_INCIDENTS_SQL),
    ("count_by_year", batch.count_by_year, batch.COUNT_BY_YEAR_SQL),
    ("count_by_year_month", batch.count_by_year_month, batch.COUNT_BY_YEAR_MONTH_SQL),
    ("count_by_district", batch.count_by_district, batch.COUNT_BY_DISTRICT_SQL),
    ("count_by_area_year", batch.count_by_area_year, batch.COUNT_BY_AREA_YEAR_SQL),
    ("area_yearly_average", batch.area_yearly_average, batch.AREA_YEARLY_AVERAGE_SQL),
    ("attach_area_average", batch.attach_area_average, batch.ATTACH_AREA_AVERAGE_SQL),
    ("crime_rate_by_area", batch.crime_rate_by_area, batch.CRIME_RATE_BY_AREA_SQL),
    ("station_layer", batch.station_layer, batch.STATION_LAYER_SQL),
    ("incident_station_distance", batch.incident_station_distance, batch.INCIDENT_STATION_DISTANCE_SQL),
    ("count_by_station_distance", batch.count_by_station_distance, batch.COUNT_BY_STATION_DISTANCE_SQL),
    (
        "count_by_station_distance_line_stations",
        batch.count_by_station_distance_line_stations,
        batch.COUNT_BY_STATION_DISTANCE_LINE_STATIONS_SQL,
    ),
    ("replay_gaps", timeline.replay_gaps, timeline.REPLAY_GAPS_SQL),
    ("late_messages", timeline.late_messages, timeline.LATE_MESSAGES_SQL),
    ("ingest_topic_to_history", ingest.ingest_topic_to_history, ingest.INGEST_TOPIC_TO_HISTORY_SQL),
    ("quarantine_messages", ingest.quarantine_messages, ingest.QUARANTINE_MESSAGES_SQL),
    ("ingest_and_clean", ingest.ingest_and_clean, ingest.INGEST_AND_CLEAN_SQL),
    ("upsert_clean_incidents", ingest.upsert_clean_incidents, ingest.UPSERT_CLEAN_INCIDENTS_SQL),
    ("split_for_replay", ingest.split_for_replay, ingest.SPLIT_FOR_REPLAY_SQL),
    ("locate_incident_districts", places.locate_incident_districts, places.LOCATE_INCIDENT_DISTRICTS_SQL),
    ("near_repeat_incidents", places.near_repeat_incidents, places.NEAR_REPEAT_INCIDENTS_SQL),
    ("incident_hot_spots", places.incident_hot_spots, places.INCIDENT_HOT_SPOTS_SQL),
    ("busiest_blocks_by_area", places.busiest_blocks_by_area, places.BUSIEST_BLOCKS_BY_AREA_SQL),
    ("update_count_reports", updates.update_count_reports, updates.UPDATE_COUNT_REPORTS_SQL),
    ("stream_relay_losses", live.stream_relay_losses, live.STREAM_RELAY_LOSSES_SQL),
    ("stream_incident_bursts", live.stream_incident_bursts, live.STREAM_INCIDENT_BURSTS_SQL),
    ("post_workload", studies.post_workload, studies.POST_WORKLOAD_SQL),
    ("offence_indicator_correlation", studies.offence_indicator_correlation, studies.OFFENCE_INDICATOR_CORRELATION_SQL),
    ("stream_relay", live.stream_relay, live.STREAM_RELAY_SQL),
    ("stream_ingest_history", live.stream_ingest_history, live.STREAM_INGEST_HISTORY_SQL),
    ("stream_point_feed", live.stream_point_feed, live.STREAM_POINT_FEED_SQL),
    ("stream_district_window_count", live.stream_district_window_count, live.STREAM_DISTRICT_WINDOW_COUNT_SQL),
    ("stream_district_running_count", live.stream_district_running_count, live.STREAM_DISTRICT_RUNNING_COUNT_SQL),
    ("stream_clean_incidents", live.stream_clean_incidents, live.STREAM_CLEAN_INCIDENTS_SQL),
]

STEPS = [
    "require_location", "cast_area_codes", "cast_coordinates", "dedupe_by_id", "add_date_parts", "add_event_time",
    "message_text", "flatten_payload", "decode_array_messages", "decode_object_messages", "normalize_district_key",
    "incident_points", "district_counts_zero_filled", "add_intensity_class", "topic_batch_scan", "topic_stream_scan",
    "csv_overwrite_sink", "csv_append_sink", "document_overwrite_sink",
]
CHECKED += [(name, getattr(steps, name), getattr(steps, name.upper() + "_SQL")) for name in STEPS]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CHECKED, ids=[c[0] for c in CHECKED])
def test_job_matches_reference_sql(spark, scale, name, job, sql):
    folder = data_dir(scale)
    digits = 3 if "distance" in name else 6
    assert_same_rows(job(spark, folder), duckdb_frame(folder, sql), digits)
