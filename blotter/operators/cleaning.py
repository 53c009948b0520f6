"""Cleaning of the raw incident history into the typed clean table.

The steps, in order: blank text to NULL, keep located copies, keep one copy
per id, convert codes and coordinates, add date parts.  All are native
column expressions; the only shuffle is the one keyed dedupe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import (
    blank_to_null,
    decimal_or_null,
    integer_or_null,
    truncated_int_or_null,
)
from blotter.functions.time import date_parts, event_time_ntz
from blotter.schema import (
    CLEAN_COLUMNS,
    COORDINATE_FIELDS,
    INT_CODE_FIELDS,
    LOCATION_FIELDS,
    RAW_COLUMNS,
)


def blanks_to_null(raw: DataFrame, columns=RAW_COLUMNS) -> DataFrame:
    """Treat empty text as missing in every raw field (and keep only those fields)."""
    return raw.select(*[blank_to_null(F.col(c).cast("string")).alias(c) for c in columns])


def require_location(df: DataFrame, fields=LOCATION_FIELDS) -> DataFrame:
    """Keep rows whose location fields are all present: neither NULL nor empty.

    The test is on the text before any cast, so junk such as 'x' passes here
    and becomes a NULL code later.  Written as plain comparisons, it reaches
    the Parquet scan as pushed filters.
    """
    cond = None
    for f in fields:
        c = F.col(f).isNotNull() & (F.col(f) != F.lit(""))
        cond = c if cond is None else cond & c
    return df.where(cond)


def dedupe_by_id(df: DataFrame, key: str = "id", order_columns=None) -> DataFrame:
    """One row per key: the copy greatest by ``order_columns`` compared in order.

    Comparison is on the values as stored (text for a raw table); NULL ranks
    lowest.  NULL keys form one group.  The choice is a ``max`` over a struct,
    so it aggregates partially before the shuffle: a key repeated millions of
    times collapses to one row per map task before it is exchanged.
    """
    if order_columns is None:
        order_columns = [c for c in df.columns if c != key]
    best = F.max(F.struct(*[F.col(c) for c in order_columns])).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in order_columns])


def cast_area_codes(df: DataFrame, fields=INT_CODE_FIELDS) -> DataFrame:
    """District, beat and community area as ints: decimal text truncated toward zero."""
    return df.withColumns({f: truncated_int_or_null(F.col(f)) for f in fields})


def cast_coordinates(df: DataFrame, fields=COORDINATE_FIELDS) -> DataFrame:
    """Latitude and longitude as doubles, NULL unless the text is a decimal number."""
    return df.withColumns({f: decimal_or_null(F.col(f)) for f in fields})


def cast_year(df: DataFrame, field: str = "year") -> DataFrame:
    """The recorded year as an int; it is never derived from the date."""
    return df.withColumn(field, integer_or_null(F.col(field)))


def add_date_parts(df: DataFrame, date_field: str = "date") -> DataFrame:
    """Add integer month, day and hour read from the zone-less date text."""
    ts = event_time_ntz(F.col(date_field))
    return df.withColumns(date_parts(ts))


def add_event_time(df: DataFrame, date_field: str = "date", name: str = "ts") -> DataFrame:
    """Add the zone-less event time parsed from the date text."""
    return df.withColumn(name, event_time_ntz(F.col(date_field)))


def winning_copies(raw: DataFrame) -> DataFrame:
    """The copy of each id that the clean table is made from, as its 22 text fields.

    Winners of a history can be merged with new copies by applying this
    again: no copy that lost before can win later.
    """
    located = blanks_to_null(require_location(raw))
    return dedupe_by_id(located, "id", [c for c in RAW_COLUMNS if c != "id"])


def typed_incidents(winners: DataFrame) -> DataFrame:
    """Clean rows from winning copies: codes, coordinates and year as numbers, date parts added."""
    typed = winners.transform(cast_area_codes).transform(cast_coordinates).transform(cast_year)
    return typed.transform(add_date_parts).select(*CLEAN_COLUMNS)


def clean_incidents(raw: DataFrame) -> DataFrame:
    """The clean incident table from a raw 22-text-column history.

    One row per id that has a located copy; among located copies the one
    greatest by the other 21 fields (as text, in record order, NULL lowest)
    wins.  Codes become ints, coordinates doubles, the year an int, and
    month, day and hour are added.  Filtering before the dedupe is exact:
    an unlocated copy can never be chosen.
    """
    return typed_incidents(winning_copies(raw))
