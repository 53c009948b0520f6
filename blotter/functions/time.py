"""Event-time parsing of the incident date text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted layout of the date field: zone-less local wall-clock time.
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_EVENT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _fields(c: Column) -> list[Column]:
    return [
        F.substring(c, 1, 4).cast("int"),
        F.substring(c, 6, 2).cast("int"),
        F.substring(c, 9, 2).cast("int"),
        F.substring(c, 12, 2).cast("int"),
        F.substring(c, 15, 2).cast("int"),
        F.substring(c, 18, 2).cast("int"),
    ]


def event_time_ntz(c: Column | str) -> Column:
    """Zone-less timestamp of a 'yyyy-MM-dd HH:mm:ss' text, else NULL.

    Built from the text's own fields, so the session time zone cannot move a
    wall-clock time that falls in a daylight-saving gap.  Impossible dates
    such as February 30, hour 24 and second 60 give NULL (Spark's timestamp
    constructor would otherwise roll second 60 into the next minute).
    """
    c = _col(c)
    y, mo, d, h, mi, s = _fields(c)
    return F.when(
        c.rlike(_EVENT_TIME_SHAPE) & (s < 60),
        F.try_make_timestamp_ntz(y, mo, d, h, mi, s),
    )


def event_time_utc(c: Column | str) -> Column:
    """Instant of a 'yyyy-MM-dd HH:mm:ss' text read as UTC, else NULL.

    Streaming watermarks and windows need an instant (TIMESTAMP) column.
    """
    c = _col(c)
    y, mo, d, h, mi, s = _fields(c)
    return F.when(
        c.rlike(_EVENT_TIME_SHAPE) & (s < 60),
        F.try_make_timestamp(y, mo, d, h, mi, s, F.lit("UTC")),
    )


def date_parts(ts: Column) -> dict[str, Column]:
    """Month, day of month and hour of a zone-less timestamp, as integers."""
    return {
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "hour": F.hour(ts),
    }


def ntz_seconds(ts: Column) -> Column:
    """Whole seconds of a zone-less timestamp since 1970-01-01 00:00, free of any zone."""
    return (
        F.unix_date(F.to_date(ts)).cast("bigint") * 86400
        + F.hour(ts) * 3600
        + F.minute(ts) * 60
        + F.second(ts)
    ).cast("bigint")


def event_seconds(c: Column | str) -> Column:
    """Whole seconds of a 'yyyy-MM-dd HH:mm:ss' text since 1970-01-01 00:00, else NULL."""
    return ntz_seconds(event_time_ntz(c))
