"""Count reports and per-capita rates over the clean incident table.

Every count is a ``groupBy().count()``: Spark aggregates partially in each
map task, so a hot key (a district holding a tenth of all rows) is reduced
before the exchange and the shuffle carries one row per key per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.measures import rate_per
from blotter.schema import CENSUS_SHARE_COLUMNS, CLEAN_COLUMNS

COUNT = "crimes_count"


def count_by(df: DataFrame, *keys: str, name: str = COUNT) -> DataFrame:
    """Rows per distinct key tuple; NULL is a key value of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def order_report(report: DataFrame, *keys: str) -> DataFrame:
    """Present a report ascending by its keys, NULL keys first."""
    return report.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def count_by_year(clean: DataFrame) -> DataFrame:
    """Clean incidents per recorded year (the source year, not the date's)."""
    return order_report(count_by(clean, "year"), "year")


def count_by_year_month(clean: DataFrame) -> DataFrame:
    """Clean incidents per recorded year and event month."""
    return order_report(count_by(clean, "year", "month"), "year", "month")


def count_by_district(clean: DataFrame) -> DataFrame:
    """Clean incidents per police district."""
    return order_report(count_by(clean, "district"), "district")


def count_by_area_year(clean: DataFrame) -> DataFrame:
    """Clean incidents per community area and recorded year; no census is consulted."""
    return count_by(clean, "community_area", "year")


def area_yearly_average(area_year_counts: DataFrame) -> DataFrame:
    """Mean yearly count per area over the years in which it had incidents.

    Years without incidents are not zeros; ``years`` is how many year rows
    were averaged, so ``crimes_avg * years`` is the area's total.
    """
    return area_year_counts.groupBy("community_area").agg(
        F.avg(COUNT).alias("crimes_avg"),
        F.count(F.lit(1)).alias("years"),
    )


def attach_area_average(clean: DataFrame, area_averages: DataFrame) -> DataFrame:
    """Each clean incident with a known area, plus its area's mean yearly count.

    The averages hold one row per distinct area, so adaptive execution turns
    this into a broadcast join once it has measured them; no fixed broadcast
    hint is needed.  The inner join drops incidents whose area is NULL.
    """
    means = area_averages.select("community_area", "crimes_avg").where(F.col("community_area").isNotNull())
    return clean.join(means, "community_area", "inner").select(*CLEAN_COLUMNS, "crimes_avg")


def crime_rate_by_area(area_averages: DataFrame, census: DataFrame, base: float = 1000.0) -> DataFrame:
    """Mean yearly incidents per ``base`` residents, beside the census shares.

    Areas without a census row, the NULL area and census rows without
    incidents are absent.  Identical census rows collapse to one output row;
    differing rows for one area give one row each.
    """
    means = area_averages.select("community_area", "crimes_avg").where(F.col("community_area").isNotNull())
    people = census.select(
        F.col("community_number").cast("int").alias("community_area"),
        F.col("total_population").cast("bigint").alias("total_population"),
        *[F.col(c).cast("string").alias(c) for c in CENSUS_SHARE_COLUMNS],
    )
    joined = means.join(people, "community_area", "inner")
    return joined.select(
        "community_area",
        rate_per(F.col("crimes_avg"), F.col("total_population"), base).alias("crime_rate"),
        "total_population",
        "crimes_avg",
        *CENSUS_SHARE_COLUMNS,
    ).distinct()


def busiest_blocks(clean: DataFrame, places: int = 10) -> DataFrame:
    """The blocks with the most incidents in each community area; blocks tied for the last place all appear.

    Blocks are compared in upper case, without white space at their ends and
    with one space for each run of it inside.  Incidents without an area or a
    block are left out.
    """
    block = F.trim(F.regexp_replace(F.upper("block"), r"(?U)\s+", " "))
    counts = (
        clean.where("community_area is not null").select("community_area", block.alias("block")).where("block != ''")
        .groupBy("community_area", "block").agg(F.count(F.lit(1)).alias("crimes_count"))
    )
    by_count = Window.partitionBy("community_area").orderBy(F.desc("crimes_count"))
    return counts.withColumn("place", F.rank().over(by_count)).where(F.col("place") <= places).select(
        "community_area", "place", "block", "crimes_count"
    )
