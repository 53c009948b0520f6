"""Readers for a folder of Parquet tables, one ``<name>.parquet`` per table.

Each reader fixes the schema rather than trusting the files, so a job sees
the same types whichever writer produced the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from blotter.schema import MESSAGE_SCHEMA, RAW_SCHEMA, STATION_COLUMNS

STATION_TABLE_SCHEMA = StructType([StructField(c, StringType(), True) for c in STATION_COLUMNS])
CENSUS_TABLE_SCHEMA = (
    "community_number int, total_population int, age_0_2 int, age_3_4 int, age_5 int, "
    "age_6_12 int, hispanic string, non_hispanic_black string, non_hispanic_white string, "
    "non_hispanic_asian string, other_or_multiple string"
)
DISTRICT_FEATURE_SCHEMA = "feature_pos int, dist_num string, dist_label string, geometry string"

POST_SCHEMA = "post_id bigint, kind string, latitude double, longitude double, opened_on date, closed_on date"
INDICATOR_SCHEMA = (
    "community_number int, community_name string, housing_crowded double, below_poverty double, unemployed double, "
    "no_diploma double, under_18_or_over_64 double, per_capita_income int, hardship_index int"
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def incident_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The raw incident history: 22 nullable text columns."""
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(folder, "incident_reports"))


def incident_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The incident topic's messages with a topic source's columns."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(folder, "incident_messages"))


def police_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Station records, every field text as in the station file."""
    return spark.read.schema(STATION_TABLE_SCHEMA).parquet(table_path(folder, "police_stations"))


def community_census(spark: SparkSession, folder: str) -> DataFrame:
    """Population and population shares per community area."""
    return spark.read.schema(CENSUS_TABLE_SCHEMA).parquet(table_path(folder, "community_census"))


def district_features(spark: SparkSession, folder: str) -> DataFrame:
    """One row per district boundary feature, in collection order."""
    return spark.read.schema(DISTRICT_FEATURE_SCHEMA).parquet(table_path(folder, "district_features"))


def police_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Places that officers set out from, with the days on which they opened and closed."""
    return spark.read.schema(POST_SCHEMA).parquet(table_path(folder, "police_posts"))


def community_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Social indicators per community area."""
    return spark.read.schema(INDICATOR_SCHEMA).parquet(table_path(folder, "community_indicators"))


def message_stream(spark: SparkSession, folder: str, name: str = "incident_messages") -> DataFrame:
    """A message table replayed as a stream (a file source over its Parquet file)."""
    path = table_path(folder, name)
    # A glob keeps the file source happy with a single-file table.
    return spark.readStream.schema(MESSAGE_SCHEMA).parquet(path[:-1] + "[t]")
