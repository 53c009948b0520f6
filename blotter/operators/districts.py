"""District boundary features joined to incident counts, and their map form."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.measures import intensity_class
from blotter.functions.text import integer_or_null


def district_counts_zero_filled(counts: DataFrame, features: DataFrame, key: str = "district") -> DataFrame:
    """One row per boundary feature with the count of its district, 0 when none.

    When several features share a district number only the one with the
    lowest ``feature_pos`` is credited; the others show 0.  Counts for
    districts without a feature, and the NULL district, appear nowhere.
    ``features`` is the small boundary dimension; ``counts`` holds one row per
    district, so the join is between two bounded tables.
    """
    numbered = features.select(
        "feature_pos",
        integer_or_null(F.col("dist_num")).alias("dist_num"),
        "dist_label",
    )
    first = F.min("feature_pos").over(Window.partitionBy("dist_num"))
    credited = numbered.withColumn("_credited", F.col("feature_pos") == first)
    c = counts.select(F.col(key).alias("_district"), F.col("crimes").alias("_crimes")).where(
        F.col("_district").isNotNull()
    )
    joined = credited.join(
        c, (F.col("dist_num") == F.col("_district")) & F.col("_credited"), "left"
    )
    return joined.select(
        "feature_pos",
        "dist_num",
        "dist_label",
        F.coalesce(F.col("_crimes"), F.lit(0)).cast("bigint").alias("crimes"),
    )


def district_feature_json(zero_filled: DataFrame, features: DataFrame) -> DataFrame:
    """Each feature as a GeoJSON Feature text carrying its count and 9-level intensity class.

    A geometry that is not valid JSON is written as ``null`` rather than
    stopping the live layer.
    """
    geo = features.select("feature_pos", F.col("dist_num").alias("_dist_text"), "geometry")
    rows = zero_filled.join(geo, "feature_pos", "inner").withColumn(
        "intensity_class", intensity_class(F.col("crimes"))
    )
    feature = F.to_json(
        F.struct(
            F.lit("Feature").alias("type"),
            F.struct(
                F.col("_dist_text").alias("dist_num"),
                F.col("dist_label").alias("dist_label"),
                F.col("crimes").alias("crimes"),
                F.col("intensity_class").alias("intensity_class"),
            ).alias("properties"),
            F.try_parse_json(F.col("geometry")).alias("geometry"),
        )
    )
    return rows.select("feature_pos", "crimes", "intensity_class", feature.alias("feature"))


def feature_collection_text(features_json: DataFrame) -> DataFrame:
    """One row holding the GeoJSON FeatureCollection of all features, in feature order.

    The collection has one entry per boundary feature (a fixed dimension),
    so gathering it into one row is bounded.
    """
    ordered = F.array_sort(F.collect_list(F.struct("feature_pos", "feature")))
    body = F.concat_ws(",", F.transform(ordered, lambda s: s["feature"]))
    return features_json.agg(
        F.concat(F.lit('{"type":"FeatureCollection","features":['), body, F.lit("]}")).alias("value")
    )
