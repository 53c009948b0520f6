"""The individual steps of the jobs, each runnable on its own over the folder's tables.

Every function takes ``(spark, folder)``, reads whole tables and returns one
step's output, so a step can be inspected or reused without running the job
around it.  The ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.measures import intensity_class
from blotter.functions.messages import value_text
from blotter.operators import cleaning, districts, messages, reports
from blotter.plans.reference_sql import (
    LOCATED,
    decimal_sql,
    decoded_messages_sql,
    event_time_sql,
    key_before_dot_sql,
    truncated_int_sql,
)
from blotter.plans.batch import CLEAN_INCIDENTS_SQL, COUNT_BY_YEAR_SQL
from blotter.plans.live import STREAM_DISTRICT_RUNNING_COUNT_SQL, STREAM_POINT_FEED_SQL
from blotter.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from blotter.session import run_folder
from blotter.sources import files, tables, topics, versioned
from blotter.streaming import jobs, transforms


def _blank_raw(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.blanks_to_null(tables.incident_reports(spark, folder))


def require_location(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows whose district, beat, latitude, longitude and area are all present."""
    return cleaning.blanks_to_null(cleaning.require_location(tables.incident_reports(spark, folder)))


def cast_area_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with district, beat and community area as truncated integers."""
    return cleaning.cast_area_codes(_blank_raw(spark, folder))


def cast_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with latitude and longitude as doubles."""
    return cleaning.cast_coordinates(_blank_raw(spark, folder))


def dedupe_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """One raw row per id: the copy greatest by the other fields as text, NULL lowest."""
    return cleaning.dedupe_by_id(_blank_raw(spark, folder), "id", [c for c in RAW_COLUMNS if c != "id"]).select(
        *RAW_COLUMNS
    )


def add_date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with integer month, day and hour read from the date."""
    return cleaning.add_date_parts(_blank_raw(spark, folder))


def add_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with the zone-less event time parsed from the date."""
    return cleaning.add_event_time(_blank_raw(spark, folder))


def message_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every message's key and value as UTF-8 text."""
    m = tables.incident_messages(spark, folder)
    return m.select(value_text(F.col("key")).alias("key"), value_text(F.col("value")).alias("value"))


def flatten_payload(spark: SparkSession, folder: str) -> DataFrame:
    """The 22 raw fields of every decodable message, without its key."""
    return messages.decode_messages(tables.incident_messages(spark, folder))


def _decoded_kind(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    m = tables.incident_messages(spark, folder)
    kinds = messages.with_payload(m, ("key", "topic", "partition", "offset", "timestamp", "timestampType"))
    only = kinds.where(F.col("_kind") == F.lit(kind)).select(
        "key", "value", "topic", "partition", "offset", "timestamp", "timestampType"
    )
    return messages.decode_messages(only)


def decode_array_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows of the messages whose payload is a JSON array (fields by position)."""
    return _decoded_kind(spark, folder, "array")


def decode_object_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows of the messages whose payload is a JSON object (fields by source name)."""
    return _decoded_kind(spark, folder, "object")


def normalize_district_key(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded messages with ``district_key``, the number before the district text's first dot."""
    return messages.with_district_key(messages.decode_messages(tables.incident_messages(spark, folder)))


def incident_points(spark: SparkSession, folder: str) -> DataFrame:
    """Position, date and offence of every decoded message with numeric coordinates."""
    return transforms.point_feed(tables.incident_messages(spark, folder))


def district_counts_zero_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Message count per district boundary feature, 0 where none, first feature credited."""
    counts = transforms.district_running_counts(tables.incident_messages(spark, folder))
    return districts.district_counts_zero_filled(counts, tables.district_features(spark, folder))


def add_intensity_class(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-filled district counts with their 9-level intensity class."""
    counts = district_counts_zero_filled(spark, folder)
    return counts.withColumn("intensity_class", intensity_class(F.col("crimes")))


def geojson_feature_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The district layer as one FeatureCollection text, published and read back."""
    rows = districts.district_feature_json(
        district_counts_zero_filled(spark, folder), tables.district_features(spark, folder)
    )
    root = f"{run_folder(spark, 'geojson')}/collection"
    versioned.publish(districts.feature_collection_text(rows).coalesce(1), root, fmt="text")
    return versioned.read_current(spark, root, fmt="text")


def topic_batch_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The whole topic backlog as a bounded read from the earliest offset."""
    return topics.read_topic(spark, fmt="parquet", path=tables.table_path(folder, "incident_messages"))


def topic_stream_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The topic read as a stream until exhausted, every message kept in a file sink."""
    run = run_folder(spark, "topic_stream_scan")
    q = jobs.start_append(tables.message_stream(spark, folder), f"{run}/out", f"{run}/checkpoint", trigger="availableNow")
    q.awaitTermination()
    return spark.read.parquet(f"{run}/out")


def topic_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row published as a keyed message to a topic (a file stand-in here), read back."""
    path = f"{run_folder(spark, 'topic_publish')}/topic"
    topics.publish(messages.encode_incidents(tables.incident_reports(spark, folder)), fmt="parquet", path=path)
    return topics.read_topic(spark, fmt="parquet", path=path).select("key", "value", "topic")


def csv_overwrite_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table published as a header CSV, read back with its schema."""
    root = f"{run_folder(spark, 'clean_csv')}/clean"
    files.publish_clean_csv(cleaning.clean_incidents(tables.incident_reports(spark, folder)), root)
    back = versioned.read_current(
        spark, root, fmt="csv", schema=CLEAN_SCHEMA, options={"header": "true", "multiLine": "true"}
    )
    return back.select(*CLEAN_COLUMNS)


def csv_append_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded topic rows appended to a header-CSV raw history, read back."""
    path = f"{run_folder(spark, 'history_csv')}/history"
    files.append_incidents_csv(messages.decode_messages(tables.incident_messages(spark, folder)), path)
    return files.read_incidents_csv(spark, path)


def document_overwrite_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The yearly count report written as a document collection, read back."""
    report = reports.count_by_year(cleaning.clean_incidents(tables.incident_reports(spark, folder)))
    root = run_folder(spark, "documents")
    files.write_documents(report, "count_by_year", root=root)
    return files.read_documents(spark, root, "count_by_year", schema=report.schema)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named after the tables).

_BLANK_RAW = "SELECT " + ", ".join(f"NULLIF({c}, '') AS {c}" for c in RAW_COLUMNS) + " FROM incident_reports"


def _raw_with(replacements: dict) -> str:
    cols = [f"{replacements[c]} AS {c}" if c in replacements else c for c in RAW_COLUMNS]
    return f"SELECT {', '.join(cols)} FROM ({_BLANK_RAW})"


REQUIRE_LOCATION_SQL = f"SELECT * FROM ({_BLANK_RAW}) WHERE {LOCATED}"

CAST_AREA_CODES_SQL = _raw_with({c: truncated_int_sql(c) for c in ("beat", "district", "community_area")})

CAST_COORDINATES_SQL = _raw_with({c: decimal_sql(c) for c in ("latitude", "longitude")})

DEDUPE_BY_ID_SQL = f"""
SELECT {", ".join(RAW_COLUMNS)} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in RAW_COLUMNS if c != "id")}
  ) AS _rn FROM ({_BLANK_RAW})
) WHERE _rn = 1
"""

ADD_DATE_PARTS_SQL = f"""
SELECT *, CAST(month({event_time_sql("date")}) AS INTEGER) AS month,
       CAST(day({event_time_sql("date")}) AS INTEGER) AS day,
       CAST(hour({event_time_sql("date")}) AS INTEGER) AS hour
FROM ({_BLANK_RAW})
"""

ADD_EVENT_TIME_SQL = f"SELECT *, {event_time_sql('date')} AS ts FROM ({_BLANK_RAW})"

MESSAGE_TEXT_SQL = 'SELECT try(decode("key")) AS "key", try(decode("value")) AS "value" FROM incident_messages'

FLATTEN_PAYLOAD_SQL = decoded_messages_sql("incident_messages")

DECODE_ARRAY_MESSAGES_SQL = decoded_messages_sql("incident_messages").replace(
    "WHERE _jt IN ('ARRAY', 'OBJECT')", "WHERE _jt = 'ARRAY'"
)

DECODE_OBJECT_MESSAGES_SQL = decoded_messages_sql("incident_messages").replace(
    "WHERE _jt IN ('ARRAY', 'OBJECT')", "WHERE _jt = 'OBJECT'"
)

NORMALIZE_DISTRICT_KEY_SQL = (
    f"SELECT *, {key_before_dot_sql('district')} AS district_key FROM ({decoded_messages_sql('incident_messages')})"
)

INCIDENT_POINTS_SQL = STREAM_POINT_FEED_SQL

DISTRICT_COUNTS_ZERO_FILLED_SQL = STREAM_DISTRICT_RUNNING_COUNT_SQL

ADD_INTENSITY_CLASS_SQL = f"""
SELECT *, CAST(least(9, floor(crimes * 9 / 50) + 1) AS INTEGER) AS intensity_class
FROM ({STREAM_DISTRICT_RUNNING_COUNT_SQL})
"""

TOPIC_BATCH_SCAN_SQL = "SELECT * FROM incident_messages"

TOPIC_STREAM_SCAN_SQL = "SELECT * FROM incident_messages"

CSV_APPEND_SINK_SQL = decoded_messages_sql("incident_messages")

CSV_OVERWRITE_SINK_SQL = CLEAN_INCIDENTS_SQL

DOCUMENT_OVERWRITE_SINK_SQL = COUNT_BY_YEAR_SQL
