"""Encoding and decoding of incident message payloads.

A payload is UTF-8 JSON.  Producers send a JSON array of the 22 fields in
record order, with ``""`` for a missing field; an older loader expects a JSON
object keyed by the source header names.  Decoding accepts both shapes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.text import blank_to_null
from blotter.schema import RAW_COLUMNS, SOURCE_NAMES

# Why a message could not be decoded.
REASON_NULL = "null"
REASON_INVALID = "invalid"
REASON_OTHER = "other"


def value_text(value: Column) -> Column:
    """The message value as text; invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def parsed_payload(value: Column) -> Column:
    """The value parsed as JSON into a VARIANT; NULL when it is not valid JSON.

    The parser ignores text after the first value.  A text that is valid both
    as an array's only item and as a field's value holds exactly one value.
    """
    raw = value.cast("string")
    as_item = F.try_parse_json(F.concat(F.lit("["), raw, F.lit("]")))
    as_field = F.try_parse_json(F.concat(F.lit('{"v":'), raw, F.lit("}")))
    return F.when(as_item.isNotNull() & as_field.isNotNull(), F.try_parse_json(raw))


def payload_kind(value: Column, parsed: Column) -> Column:
    """'array', 'object', or one of the undecodable reasons for a binary value.

    ``parsed`` is ``parsed_payload(value)``, passed in so one parse serves both
    this test and the field extraction.
    """
    raw = value.cast("string")
    first = F.regexp_extract(raw, r"^\s*(\S)", 1)
    return (
        F.when(value.isNull(), F.lit(REASON_NULL))
        .when(~F.is_valid_utf8(raw) | parsed.isNull(), F.lit(REASON_INVALID))
        .when(first == F.lit("["), F.lit("array"))
        .when(first == F.lit("{"), F.lit("object"))
        .otherwise(F.lit(REASON_OTHER))
    )


def _object_path(name: str) -> str:
    return "$['" + name.replace("'", "\\'") + "']"


def decoded_fields(parsed: Column) -> list[Column]:
    """The 22 raw fields of a parsed payload, named as in RAW_COLUMNS.

    Each field is one path lookup into the VARIANT: by position for an array
    (positions past the last field are ignored, missing ones are NULL) and
    by exact source name for an object; the path that does not fit the
    payload's shape gives NULL.  Empty strings become NULL.
    """
    out = []
    for pos, (name, source) in enumerate(zip(RAW_COLUMNS, SOURCE_NAMES)):
        field = F.coalesce(
            F.try_variant_get(parsed, f"$[{pos}]", "string"),
            F.try_variant_get(parsed, _object_path(source), "string"),
        )
        out.append(blank_to_null(field).alias(name))
    return out


def encoded_value(columns: list[Column]) -> Column:
    """UTF-8 JSON array of the given fields as strings, NULL written as ``""``."""
    return F.encode(
        F.to_json(F.array(*[F.coalesce(c.cast("string"), F.lit("")) for c in columns])),
        "UTF-8",
    )


def encoded_key(c: Column) -> Column:
    """UTF-8 bytes of the key text; empty bytes when it is NULL."""
    return F.coalesce(F.encode(c, "UTF-8"), F.lit(b"").cast("binary"))
