"""All count reports from one scan of the clean table.

The period, district, distance-band and area-year counts are grouping sets
of one aggregate: Spark expands each clean row once per set, aggregates
partially in the map tasks and shuffles only the per-key partial counts.
The result has one row per key of each report (a few thousand rows), from
which every report is cut without touching the clean table again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.geo import DISTANCE_BOUNDS, OPEN_BAND, band_rank
from blotter.operators.proximity import add_distance_band, add_station_distance

# Grouping sets in a fixed order; ``grouping_id`` tells them apart.
SETS = {
    "year": ["year"],
    "year_month": ["year", "month"],
    "district": ["district"],
    "band": ["band"],
    "area_year": ["community_area", "year"],
}
_ALL = ["year", "month", "district", "band", "community_area"]

# Names of the report collections, as the dashboards read them (the
# misspelling in the last one is part of the existing name).
COLLECTIONS = {
    "count_by_year": "count_by_year",
    "count_by_year_month": "count_by_year_and_month",
    "count_by_district": "count_by_district",
    "count_by_station_distance": "count_by_police_station_distance",
    "crime_rate_by_area": "crime_rate_by_comuntiy_area_avg",
}


def _gid(keys: list[str]) -> int:
    """grouping_id of a set: bit i (from the left of _ALL) is 1 when column i is not grouped."""
    gid = 0
    for col in _ALL:
        gid = (gid << 1) | (0 if col in keys else 1)
    return gid


def report_counts(clean: DataFrame, stations: DataFrame, weight: Column | None = None) -> DataFrame:
    """One row per key of every count report, tagged with its report set.

    Each clean row counts once, or ``weight`` times, which may be negative.
    """
    weighed = clean.select(
        *[c for c in _ALL if c != "band"], "latitude", "longitude", (F.lit(1) if weight is None else weight).cast("bigint").alias("_weight")
    )
    banded = add_distance_band(add_station_distance(weighed, stations))
    grouped = banded.groupingSets([[F.col(c) for c in keys] for keys in SETS.values()], *_ALL)
    counts = grouped.agg(F.sum("_weight").alias("crimes_count"), F.grouping_id().alias("_gid"))
    tag = F.lit(None).cast("string")
    for name, keys in SETS.items():
        tag = F.when(F.col("_gid") == F.lit(_gid(keys)), F.lit(name)).otherwise(tag)
    return counts.withColumn("report_set", tag).drop("_gid")


def cut(counts: DataFrame, name: str) -> DataFrame:
    """The rows of one report set, keyed by its own columns."""
    return counts.where(F.col("report_set") == F.lit(name)).select(*SETS[name], "crimes_count")


def count_by_year(counts: DataFrame) -> DataFrame:
    return cut(counts, "year").orderBy(F.col("year").asc_nulls_first())


def count_by_year_month(counts: DataFrame) -> DataFrame:
    return cut(counts, "year_month").orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first())


def count_by_district(counts: DataFrame) -> DataFrame:
    return cut(counts, "district").orderBy(F.col("district").asc_nulls_first())


def count_by_station_distance(counts: DataFrame) -> DataFrame:
    bands = cut(counts, "band").withColumnRenamed("band", "distance")
    return bands.orderBy(band_rank(F.col("distance"), DISTANCE_BOUNDS, OPEN_BAND))


def count_by_area_year(counts: DataFrame) -> DataFrame:
    return cut(counts, "area_year")


def count_reports(counts: DataFrame) -> dict[str, DataFrame]:
    """The four count reports cut from ``counts``, by the name of their query."""
    return {
        "count_by_year": count_by_year(counts),
        "count_by_year_month": count_by_year_month(counts),
        "count_by_district": count_by_district(counts),
        "count_by_station_distance": count_by_station_distance(counts),
    }
