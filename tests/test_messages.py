"""Message decoding, quarantine reasons and the publish/decode round trip."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from blotter.operators import messages
from blotter.schema import MESSAGE_SCHEMA, RAW_COLUMNS, SOURCE_NAMES
from tests.helpers import raw_rows


def frame(spark, values):
    rows = [(b"k", v, "t", 0, i, None, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_decode_shapes(spark):
    full = [f"v{i}" for i in range(22)]
    values = [
        json.dumps(full).encode(),  # array of 22
        json.dumps(full[:12]).encode(),  # short array
        json.dumps(full + ["extra"]).encode(),  # 23rd field ignored
        json.dumps({"ID": "9", "Case Number": "C", "District": "7.0", "Latitude": ""}).encode(),
        json.dumps(["", "x"] + ["é"] * 20, ensure_ascii=True).encode(),
        b'"just a string"',
        b'[1, 2',
        None,
        b"  {\"ID\": \"10\"}",
    ]
    rows = messages.decode_messages(frame(spark, values), keep=("offset",)).orderBy("offset").collect()
    assert [r.offset for r in rows] == [0, 1, 2, 3, 4, 8]
    assert [rows[0][c] for c in RAW_COLUMNS] == full
    assert rows[1]["ward"] is None and rows[1]["location"] is None
    assert rows[1]["district"] == "v11"
    assert rows[2]["location"] == "v21"
    assert rows[3].id == "9" and rows[3].case_number == "C" and rows[3].district == "7.0"
    assert rows[3].latitude is None and rows[3].date is None
    assert rows[4].id is None and rows[4].case_number == "x" and rows[4].date == "é"
    assert rows[5].id == "10"


def test_object_names_are_case_sensitive(spark):
    value = json.dumps({"id": "1", "ID": "2", "case number": "x"}).encode()
    (row,) = messages.decode_messages(frame(spark, [value])).collect()
    assert row.id == "2" and row.case_number is None


def test_quarantine_reasons(spark):
    values = [None, b"[1, 2", b"\xff\xfe[]", b"42", b'"s"', b"[]", b"{}"]
    q = messages.quarantine_messages(frame(spark, values)).orderBy("offset").collect()
    assert [(r.offset, r.reason) for r in q] == [(0, "null"), (1, "invalid"), (2, "invalid"), (3, "other"), (4, "other")]
    assert q[0].value is None and q[3].value == "42"
    decoded = messages.decode_messages(frame(spark, values)).count()
    assert decoded + len(q) == len(values)


def test_publish_then_decode_round_trip(spark):
    # Made-up incident rows, with NULLs, empty text, quotes, commas and non-ASCII text.
    rows = [
        {"id": "1", "block": 'a "quoted", block', "description": "naïve café", "district": "11.0"},
        {"id": None, "block": "", "location": "(41.1, -87.2)"},
        {"id": "1", "block": 'a "quoted", block', "description": "naïve café", "district": "11.0"},
    ]
    raw = raw_rows(spark, rows)
    encoded = messages.encode_incidents(raw)
    assert encoded.where(F.col("key").isNull()).count() == 0
    keys = sorted(bytes(r.key) for r in encoded.collect())
    assert keys == [b"", b"1", b"1"]
    for r in encoded.collect():
        assert len(json.loads(bytes(r.value).decode())) == 22
    as_topic = encoded.select(
        "key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.lit(0).cast("bigint").alias("offset"), F.lit(None).cast("timestamp").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    back = messages.decode_messages(as_topic).collect()
    blanked = raw.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in RAW_COLUMNS]).collect()
    assert sorted(map(tuple, back), key=str) == sorted(map(tuple, blanked), key=str)


def test_source_names_line_up():
    assert len(SOURCE_NAMES) == len(RAW_COLUMNS) == 22


def test_only_one_whole_json_value_is_decoded(spark):
    """Made-up payloads: text after the value is invalid, a repeated name is not."""
    expected = {
        '["a"] junk': "invalid", '["a"]]': "invalid", '{"ID":"1"}{"ID":"2"}': "invalid", "42 x": "invalid", '1,"x":2': "invalid",
        '["a"],["b"]': "invalid", "": "invalid", "42": "other", "null": "other", ' ["a"] ': None, '{"ID":"1","ID":"2"}': None,
    }
    rows = [(v.encode(), "t", 0, i) for i, v in enumerate(expected)]
    topic = spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint")
    found = {r.value: r.reason for r in messages.quarantine_messages(topic).collect()}
    assert found == {v: reason for v, reason in expected.items() if reason}
    assert sorted(r.id for r in messages.decode_messages(topic).collect()) == ["2", "a"]
