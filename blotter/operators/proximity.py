"""Distance from each incident to its nearest police station.

Positions are taken as points on the unit sphere, where a smaller straight
distance always means a smaller great-circle distance: poles, the date line
and latitudes out of range need no special care.  Space is cut into cubic
cells.  For each cell that holds incidents, the stations that can be nearest
to any point in it are found by descending from large cells to small ones,
each passing its few remaining stations on to the cells within it.  Incidents
then meet the stations of their own cell in an ordinary join, which adaptive
execution turns into a broadcast or splits at hot cells after measuring both
sides.  The search compares cells, not incidents, with stations, and is the
same for one station as for a million.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.geo import DISTANCE_BOUNDS, OPEN_BAND, band_rank, distance_band, haversine_m
from blotter.functions.text import decimal_or_null

# The smallest cells split each axis of the sphere into 2 ** CELL_BITS parts (about 1.6 km each).
CELL_BITS = 13
# Each step of the descent splits a cell's edge into 2 ** STEP_BITS parts.
STEP_BITS = 4
_AXES = ("_cell_x", "_cell_y", "_cell_z")


def station_points(stations: DataFrame) -> DataFrame:
    """Stations whose latitude and longitude texts are decimal numbers.

    ``district`` keeps its text unchanged (headquarters has a non-numeric one).
    """
    return stations.select(
        F.col("district").cast("string").alias("district"),
        decimal_or_null(F.col("latitude").cast("string")).alias("latitude"),
        decimal_or_null(F.col("longitude").cast("string")).alias("longitude"),
    ).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def _on_sphere(lat: str, lon: str) -> tuple[Column, Column, Column]:
    phi, lam = F.radians(lat), F.radians(lon)
    return F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)


def _with_cell(points: DataFrame) -> DataFrame:
    """Add the smallest cell of each position; NULL where a coordinate is missing or not finite."""
    parts = 1 << CELL_BITS

    def index(x: Column) -> Column:
        return F.when(~F.isnan(x), F.least(F.floor((x + 1) * (parts / 2)), F.lit(parts - 1))).cast("int")

    return points.withColumns(dict(zip(_AXES, map(index, _on_sphere("latitude", "longitude")), strict=True)))


def _stations_by_cell(cells: DataFrame, stations: DataFrame) -> DataFrame:
    """For each of ``cells``, an array of the stations that can be nearest to a point in it.

    A station can be nearest to a point in a cell only if it is at most the
    cell's diagonal further from the cell's centre than the centre's own
    nearest station.
    """
    places = stations.select("latitude", "longitude").distinct()
    found = places.select(
        F.struct("latitude", "longitude").alias("station"), F.array(*_on_sphere("latitude", "longitude")).alias("at")
    )
    for axis in _AXES:  # the eight largest cells: every station may be nearest there
        found = found.withColumn(axis, F.explode(F.array(F.lit(0), F.lit(1))))
    for shift in range(CELL_BITS - 1 - STEP_BITS, -1, -STEP_BITS):
        edge = 2.0 ** (shift + 1 - CELL_BITS)
        inner = cells.select(*[F.shiftright(a, shift).alias(f"{a}_in") for a in _AXES]).distinct()
        inner = inner.select("*", *[F.shiftright(f"{a}_in", STEP_BITS).alias(a) for a in _AXES])
        gaps = [(F.col(f"{a}_in") + 0.5) * edge - 1 - F.col("at")[i] for i, a in enumerate(_AXES)]
        apart = F.sqrt(sum((g * g for g in gaps[1:]), gaps[0] * gaps[0]))
        nearest = F.min("apart").over(Window.partitionBy(*[f"{a}_in" for a in _AXES]))
        pairs = inner.join(found, list(_AXES)).withColumn("apart", apart).withColumn("nearest", nearest)
        # The small constant covers rounding.
        near = pairs.where(F.col("apart") <= F.col("nearest") + edge * math.sqrt(3) + 1e-9)
        found = near.select("station", "at", *[F.col(f"{a}_in").alias(a) for a in _AXES])
    return found.groupBy(*_AXES).agg(F.collect_list("station").alias("_stations"))


def add_station_distance(incidents: DataFrame, stations: DataFrame, *, name: str = "distance_m") -> DataFrame:
    """Add the distance in metres to the nearest station of ``stations`` (station points).

    NULL when the incident lacks a coordinate or there are no stations.
    """
    placed = _with_cell(incidents)
    # All steps of the descent share one scan and shuffle of the incidents: the test of the count keeps this aggregation
    # whole, and columns that are never null need no tests for null, which would differ from step to step.
    occupied = placed.where(F.col(_AXES[0]).isNotNull()).select(*[F.coalesce(a, F.lit(0)).alias(a) for a in _AXES])
    cells = occupied.groupBy(*_AXES).count().where("count > 0")

    def nearer(best: Column, s: Column) -> Column:
        there = {"lat2": s["latitude"], "lon2": s["longitude"]}
        return F.least(best, haversine_m(lat1=F.col("latitude"), lon1=F.col("longitude"), **there))

    found = F.aggregate("_stations", F.lit(None).cast("double"), nearer)
    met = placed.join(_stations_by_cell(cells, stations), list(_AXES), "left")
    return met.select(*incidents.columns, found.alias(name))


def add_distance_band(df: DataFrame, distance: str = "distance_m", name: str = "band") -> DataFrame:
    """Add the band label of a distance column (see ``distance_band``)."""
    return df.withColumn(name, distance_band(F.col(distance)))


def incident_station_distance(clean: DataFrame, stations: DataFrame) -> DataFrame:
    """id, nearest-station distance in metres and its band, for every clean incident."""
    with_d = add_station_distance(clean.select("id", "latitude", "longitude"), stations)
    return add_distance_band(with_d).select("id", "distance_m", "band")


def count_by_station_distance(clean: DataFrame, stations: DataFrame) -> DataFrame:
    """Clean incidents per distance band, nearest band first and the NULL band last."""
    banded = incident_station_distance(clean, stations)
    counts = banded.groupBy(F.col("band").alias("distance")).agg(F.count(F.lit(1)).alias("crimes_count"))
    return counts.orderBy(band_rank(F.col("distance"), DISTANCE_BOUNDS, OPEN_BAND))


def distance_quantiles_by_district(
    clean: DataFrame, stations: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Approximate median and 90th percentile of nearest-station distance per district.

    ``percentile_approx`` keeps a mergeable sketch per group, so the work is
    partial-aggregated like a count; its rank error is at most
    ``incidents / accuracy``.  Districts without any distance are left out.
    """
    keyed = clean.select("district", "latitude", "longitude")
    with_d = add_station_distance(keyed, stations)
    q = F.percentile_approx("distance_m", [0.5, 0.9], accuracy)
    return (
        with_d.groupBy("district")
        .agg(F.count("distance_m").alias("incidents"), q.alias("_q"))
        .where(F.col("incidents") > 0)
        .select(
            "district",
            "incidents",
            F.col("_q")[0].alias("p50_m"),
            F.col("_q")[1].alias("p90_m"),
        )
    )
