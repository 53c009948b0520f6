"""Which social indicators go with which offences, over the community areas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.measures import rate_per

INDICATORS = [
    "housing_crowded", "below_poverty", "unemployed", "no_diploma", "under_18_or_over_64", "per_capita_income", "hardship_index",
]


def offence_indicator_correlation(clean: DataFrame, census: DataFrame, indicators: DataFrame) -> DataFrame:
    """Pearson correlation of each offence type's rate with each indicator over the community areas.

    An area takes part if the census gives it residents and it has
    indicators.  Its rate is the type's mean yearly count for each 1,000
    residents, and 0 without any.  The correlation is null over fewer than two
    areas or where either side has one value throughout.

    Areas without incidents of a type add nothing to its sums, so no table of
    all types and areas is needed.
    """
    people = census.where("total_population > 0").groupBy(F.col("community_number").alias("community_area")).agg(
        F.max("total_population").alias("people")
    )
    named = F.explode(F.array(*[F.struct(F.lit(i).alias("indicator"), F.col(i).cast("double").alias("y")) for i in INDICATORS]))
    areas = people.join(indicators.select(F.col("community_number").alias("community_area"), named.alias("i")), "community_area")
    areas = areas.select("community_area", "people", "i.*")

    yearly = clean.groupBy("primary_type", "community_area", "year").agg(F.count("*").alias("n"))
    means = yearly.groupBy("primary_type", "community_area").agg(F.avg("n").alias("mean"))
    rates = means.join(areas, "community_area").withColumn("x", rate_per(F.col("mean"), F.col("people")))

    sides = areas.groupBy("indicator").agg(
        F.count("y").alias("areas"), F.avg("y").alias("middle"), F.var_pop("y").alias("spread"), (F.min("y") < F.max("y")).alias("varies")
    )
    x = F.when(F.col("y").isNotNull(), F.col("x"))
    sums = rates.join(sides.select("indicator", "middle"), "indicator").groupBy("primary_type", "indicator").agg(
        F.count(x).alias("some"), F.sum(x).alias("sx"), F.sum(x * x).alias("sxx"), F.sum(x * (F.col("y") - F.col("middle"))).alias("sxy"),
        F.min(x).alias("low"), F.max(x).alias("high"),
    )
    # Where some areas have no incidents, their rate of 0 differs from the others.
    differs = F.col("varies") & (F.col("some") > 0) & ((F.col("some") < F.col("areas")) | (F.col("low") < F.col("high")))
    n = F.col("areas")
    r = F.col("sxy") / F.sqrt((F.col("sxx") - F.col("sx") * F.col("sx") / n) * F.col("spread") * n)
    return sums.join(sides, "indicator").select(
        "primary_type", "indicator", "areas", F.when((n >= 2) & differs, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("correlation")
    )
