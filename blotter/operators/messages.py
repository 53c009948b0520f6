"""Incident messages: decoding to raw rows, quarantine, and encoding for publishing.

Decoding is a pure projection (parse once into a VARIANT, then read fields
by position or by name), so it runs map-side on every partition of a topic
without a shuffle, in batch and in streaming alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.messages import (
    REASON_INVALID,
    REASON_NULL,
    REASON_OTHER,
    decoded_fields,
    encoded_key,
    encoded_value,
    parsed_payload,
    payload_kind,
    value_text,
)
from blotter.functions.text import key_before_dot
from blotter.functions.time import event_time_utc
from blotter.schema import RAW_COLUMNS

UNDECODABLE = (REASON_NULL, REASON_INVALID, REASON_OTHER)


def with_payload(messages: DataFrame, keep=()) -> DataFrame:
    """Messages with their value parsed (``_parsed``) and classified (``_kind``).

    An object may repeat a name, as JSON allows; the last one counts.  The
    session setting for this is read when the parsing plan is made.
    """
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = messages.select(*keep, "value", parsed_payload(F.col("value")).alias("_parsed"))
    return parsed.select(*keep, "value", "_parsed", payload_kind(F.col("value"), F.col("_parsed")).alias("_kind"))


def decode_messages(messages: DataFrame, keep=()) -> DataFrame:
    """Raw incident rows (22 text columns) of every decodable message.

    Arrays give fields by position and objects by source name; empty text
    becomes NULL.  Repeated messages each give a row.  Columns listed in
    ``keep`` (for example ``timestamp``, ``partition``, ``offset``) are
    carried in front of the fields.
    """
    p = with_payload(messages, keep).where(F.col("_kind").isin("array", "object"))
    row = F.struct(*[F.col(k) for k in keep], *decoded_fields(F.col("_parsed")))
    # A one-row generator materialises the decoded fields once per message.
    # Without it the optimizer may inline the payload lookups into every
    # later use of a field (a date feeds several expressions), repeating
    # the JSON navigation per use.
    return p.select(F.inline(F.array(row)))


def quarantine_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot be decoded, with the reason and the value as text."""
    p = with_payload(messages, ("topic", "partition", "offset"))
    return p.where(F.col("_kind").isin(*UNDECODABLE)).select(
        "topic",
        "partition",
        "offset",
        F.col("_kind").alias("reason"),
        value_text(F.col("value")).alias("value"),
    )


def encode_incidents(raw: DataFrame, columns=RAW_COLUMNS) -> DataFrame:
    """One message per row: key is the id's UTF-8 bytes, value a JSON array of the fields."""
    return raw.select(
        encoded_key(F.col("id").cast("string")).alias("key"),
        encoded_value([F.col(c) for c in columns]).alias("value"),
    )


def with_district_key(rows: DataFrame, source: str = "district", name: str = "district_key") -> DataFrame:
    """Add the district number read from the text before its first dot."""
    return rows.withColumn(name, key_before_dot(F.col(source)))


def with_event_instant(rows: DataFrame, source: str = "date", name: str = "event_time") -> DataFrame:
    """Add the event instant of the date text read as UTC."""
    return rows.withColumn(name, event_time_utc(F.col(source)))
