"""Text and date parsing against plain-Python readings of the same rules."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.functions.text import decimal_or_null, integer_or_null, key_before_dot, truncated_int_or_null
from blotter.functions.time import event_time_ntz

DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def py_decimal(s):
    if s is None:
        return None
    t = s.strip(" ")
    return float(t) if DECIMAL.fullmatch(t) else None


def py_trunc_int(s):
    v = py_decimal(s)
    if v is None or math.isinf(v) or math.isnan(v):
        return None
    v = math.trunc(v)
    return v if -(2**31) <= v < 2**31 else None


def py_int(s):
    if s is None:
        return None
    t = s.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


def py_time(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


codes = st.one_of(
    st.none(),
    st.text(alphabet=" 0123456789.+-eEx", max_size=12),
    st.sampled_from(["11.0", " 011 ", "1e1", "3l", "N/A", "", "NaN", "Infinity", "1d", "99999999999", "-3.7", ".5", "5."]),
)
dates = st.one_of(
    st.none(),
    st.builds(
        lambda y, mo, d, h, mi, s: f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}",
        st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25), st.integers(0, 61),
        st.integers(0, 61),
    ),
    st.sampled_from([
        "2020-02-29 12:00:00", "2019-02-29 12:00:00", "12/01/2010 09:31:00 PM", "", "2020-01-01T00:00:00",
        "2020-01-01 10:00:60", "2020-01-01 24:00:00", "2020-01-01 10:60:00",
    ]),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(codes, min_size=1, max_size=40))
def test_codes_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = df.select(
        decimal_or_null("t").alias("d"), truncated_int_or_null("t").alias("i"), integer_or_null("t").alias("n"),
        key_before_dot("t").alias("k"),
    ).collect()
    for v, r in zip(values, got):
        assert r.d == py_decimal(v), v
        assert r.i == py_trunc_int(v), v
        assert r.n == py_int(v), v
        assert r.k == (None if v is None else py_int(v.split(".", 1)[0])), v


@settings(max_examples=25, deadline=None)
@given(st.lists(dates, min_size=1, max_size=40))
def test_event_time_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = df.select(event_time_ntz(F.col("t")).alias("ts")).collect()
    for v, r in zip(values, got):
        assert r.ts == py_time(v), v


def test_out_of_range_clock_fields(spark):
    values = ["2020-01-01 10:00:60", "2020-01-01 24:00:00", "2020-01-01 10:60:00", "2020-01-01 23:59:59"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r.ts for r in df.select(event_time_ntz(F.col("t")).alias("ts")).collect()]
    assert got == [None, None, None, dt.datetime(2020, 1, 1, 23, 59, 59)]


def py_decode(value):
    """Plain-Python reading of a payload: 22 fields by position or by source name."""
    from blotter.schema import SOURCE_NAMES

    if value is None:
        return None
    try:
        doc = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    if isinstance(doc, list):
        fields = [doc[i] if i < len(doc) else None for i in range(22)]
    elif isinstance(doc, dict):
        fields = [doc.get(name) for name in SOURCE_NAMES]
    else:
        return None
    return tuple(None if f is None or f == "" else f for f in fields)


field = st.one_of(st.none(), st.text(max_size=8), st.just(""))
payloads = st.one_of(
    st.lists(field, max_size=25).map(lambda xs: json.dumps(xs).encode()),
    st.dictionaries(st.sampled_from(["ID", "Date", "District", "Case Number", "id", "Extra"]), field).map(
        lambda d: json.dumps(d, ensure_ascii=False).encode()
    ),
    st.sampled_from([b"", b"[", b"42", b'"x"', b"null", b"\xff[]", b"  [\"a\"]"]),
    st.none(),
)


@settings(max_examples=20, deadline=None)
@given(st.lists(payloads, min_size=1, max_size=30))
def test_decode_matches_python(spark, values):
    from blotter.operators.messages import decode_messages
    from blotter.schema import MESSAGE_SCHEMA, RAW_COLUMNS

    df = spark.createDataFrame([(b"k", v, "t", 0, i, None, 0) for i, v in enumerate(values)], MESSAGE_SCHEMA)
    got = {r.offset: tuple(r[c] for c in RAW_COLUMNS) for r in decode_messages(df, keep=("offset",)).collect()}
    for i, v in enumerate(values):
        assert got.get(i) == py_decode(v), v
