"""Small builders for test inputs."""

from __future__ import annotations

from blotter.schema import RAW_COLUMNS, RAW_SCHEMA


def raw_rows(spark, rows: list[dict]):
    """A raw incident DataFrame; fields not given hold the constant text 'k'."""
    filled = [tuple(r.get(c, "k") for c in RAW_COLUMNS) for r in rows]
    return spark.createDataFrame(filled, RAW_SCHEMA)


def station_rows(spark, points: list[tuple[str, str | None, str | None]]):
    """Stations with only district, latitude and longitude set."""
    from blotter.sources.tables import STATION_TABLE_SCHEMA

    rows = []
    for district, lat, lon in points:
        rows.append(tuple({"district": district, "latitude": lat, "longitude": lon}.get(c) for c in
                          STATION_TABLE_SCHEMA.fieldNames()))
    return spark.createDataFrame(rows, STATION_TABLE_SCHEMA)
