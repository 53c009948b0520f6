"""Monthly incident forecasts by district, from level, season and trend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.time import event_time_ntz

#: Months of history that season and trend are learned from, over all districts together.
HISTORY = 60
#: A month this much older counts half as much for a district's level.
HALF_LIFE = 18
#: Made-up incidents a month that keep the season flat where there are few real ones.
FLATTEN = 20


def forecast_districts(clean: DataFrame, cut: str, months: int = 12) -> DataFrame:
    """district, month, forecast and actual count for each of ``months`` months from ``cut`` (the first day of one) on.

    Every district with a dated incident before the cut has a row for each
    month.  Only incidents before the cut influence the forecast: the
    district's recent level, times the season and the yearly trend of all
    districts together.
    """
    start = F.lit(cut).cast("date")
    month = F.trunc(F.to_date(event_time_ntz("date")), "month")
    counts = clean.where("district is not null").select("district", month.alias("month")).where("month is not null")
    counts = counts.groupBy("district", "month").agg(F.count("*").alias("n"))
    age = F.months_between(start, F.col("month")).cast("int").alias("age")
    past = counts.where(F.col("month") < start).select("district", "month", "n", age)

    # Yearly totals give the trend, as the factor from one month to the next.
    recent = past.where(F.col("age") <= HISTORY).groupBy("month", "age").agg(F.sum("n").alias("n"))
    years = recent.groupBy(F.floor((F.col("age") - 1) / 12).alias("back")).agg(F.sum("n").alias("n"))
    slope, last = years.agg(F.regr_slope(F.log(F.col("n") + FLATTEN), -F.col("back")), F.max("back")).first()
    growth = min(max(2.718281828 ** ((slope or 0.0) / 12), 0.97), 1.03)
    seasons = dict.fromkeys(range(1, 13), float(FLATTEN))
    for row in recent.groupBy(F.month("month").alias("m")).agg(F.sum(F.col("n") * F.pow(F.lit(growth), F.col("age"))).alias("n")).collect():
        seasons[row.m] += row.n
    mean = sum(seasons.values()) / 12
    season = F.create_map(*[F.lit(x) for m, n in seasons.items() for x in (m, n / mean)])

    def expected(month: str, age: F.Column) -> F.Column:
        """What a district with a level of 1 at the cut has in a month ``age`` months before it."""
        return F.element_at(season, F.month(month)) * F.pow(F.lit(growth), -age)

    weight = F.pow(F.lit(0.5), F.col("age") / HALF_LIFE)
    oldest = 12 * ((last or 0) + 1)
    calendar = clean.sparkSession.range(1, oldest + 1).select(F.add_months(start, -F.col("id").cast("int")).alias("month"), F.col("id").alias("age"))
    whole = calendar.agg(F.sum(weight * expected("month", F.col("age")))).first()[0]
    levels = past.groupBy("district").agg((F.sum(F.when(F.col("age") <= oldest, weight * F.col("n")).otherwise(0.0)) / whole).alias("level"))
    coming = F.explode(F.sequence(start, F.add_months(start, months - 1), F.expr("interval 1 month")))
    ahead = levels.select("district", "level", coming.alias("month"))
    ahead = ahead.withColumn("forecast", F.col("level") * expected("month", -F.months_between("month", start)))
    actual = F.coalesce("n", F.lit(0)).alias("actual")
    return ahead.join(counts.where(F.col("month") >= start), ["district", "month"], "left").select("district", "month", "forecast", actual)
