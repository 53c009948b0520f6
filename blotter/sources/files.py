"""CSV and GeoJSON files as the incident exports deliver them, and file sinks.

The readers fix every schema up front (no inference, so no extra pass over
the data) and rename source headers to snake_case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from blotter.schema import (
    CENSUS_COLUMNS,
    CENSUS_SOURCE_NAMES,
    RAW_COLUMNS,
    SOURCE_NAMES,
    SOURCE_SCHEMA,
    STATION_COLUMNS,
    STATION_SOURCE_NAMES,
)
from blotter.sources import versioned

_STATION_SOURCE_SCHEMA = StructType([StructField(c, StringType(), True) for c in STATION_SOURCE_NAMES])
_CENSUS_SOURCE_SCHEMA = StructType(
    [StructField(c, StringType(), True) for c in CENSUS_SOURCE_NAMES]
)


def read_incidents_csv(spark: SparkSession, path: str) -> DataFrame:
    """A header CSV export of incidents (file or folder) as 22 text columns.

    The header must carry the source names in order.  Quoted fields may hold
    line breaks, so a file is read by one task; keep a large history in many
    files.  An empty field, quoted or not, reads as NULL.
    """
    df = (
        spark.read.schema(SOURCE_SCHEMA)
        .option("header", True)
        .option("enforceSchema", False)
        .option("multiLine", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return df.toDF(*RAW_COLUMNS)


def read_stations_csv(spark: SparkSession, path: str) -> DataFrame:
    """Station records, honouring quoted line breaks and quoted commas."""
    df = spark.read.schema(_STATION_SOURCE_SCHEMA).option("header", True).option("multiLine", True).csv(path)
    return df.toDF(*STATION_COLUMNS)


def read_stations_csv_by_line(spark: SparkSession, path: str) -> DataFrame:
    """Station records read one physical line per record, malformed lines dropped.

    A record whose quoted field holds a line break splits into two malformed
    halves and is lost.  Because column pruning can hide a malformed line, the
    caller must still keep only rows with numeric coordinates
    (``proximity.station_points`` does).
    """
    df = (
        spark.read.schema(_STATION_SOURCE_SCHEMA)
        .option("header", True)
        .option("mode", "DROPMALFORMED")
        .csv(path)
    )
    return df.toDF(*STATION_COLUMNS)


def drop_multiline_records(stations: DataFrame) -> DataFrame:
    """Tabular form of a line-by-line read: drop records with a line break in any field."""
    cond = None
    for c in stations.columns:
        has_break = F.coalesce(F.col(c).cast("string").rlike("[\\r\\n]"), F.lit(False))
        cond = has_break if cond is None else cond | has_break
    return stations.where(~cond) if cond is not None else stations


def read_census_csv(spark: SparkSession, path: str) -> DataFrame:
    """The space-separated census file with quoted headers; malformed lines dropped."""
    df = (
        spark.read.schema(_CENSUS_SOURCE_SCHEMA)
        .option("header", True)
        .option("sep", " ")
        .option("mode", "DROPMALFORMED")
        .csv(path)
        .toDF(*CENSUS_COLUMNS)
    )
    ints = ["community_number", "total_population", "age_0_2", "age_3_4", "age_5", "age_6_12"]
    return df.withColumns({c: F.trim(F.col(c)).try_cast("int") for c in ints})


_GEOJSON_SCHEMA = (
    "features array<struct<properties: struct<dist_num: string, dist_label: string>, geometry: string>>"
)


def read_district_geojson(spark: SparkSession, path: str) -> DataFrame:
    """A GeoJSON feature collection as one row per feature, in collection order.

    ``geometry`` stays JSON text: it is only carried through to the map layer.
    """
    fc = spark.read.schema(_GEOJSON_SCHEMA).option("multiLine", True).json(path)
    return fc.select(F.posexplode("features").alias("feature_pos", "f")).select(
        F.col("feature_pos").cast("int").alias("feature_pos"),
        F.col("f.properties.dist_num").alias("dist_num"),
        F.col("f.properties.dist_label").alias("dist_label"),
        F.col("f.geometry").alias("geometry"),
    )


# Keep text exactly: Spark's CSV writer would otherwise trim padded values.
CSV_WRITE_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# A quote inside a field is doubled, which leaves backslashes alone.
INCIDENT_CSV_OPTIONS = {**CSV_WRITE_OPTIONS, "escape": '"', "quoteAll": "true"}


def append_incidents_csv(raw: DataFrame, path: str) -> None:
    """Add raw incident rows to a CSV history that ``read_incidents_csv`` reads."""
    raw.select(*RAW_COLUMNS).toDF(*SOURCE_NAMES).write.mode("append").options(**INCIDENT_CSV_OPTIONS).csv(path)


def write_incidents_csv(raw: DataFrame, path: str) -> None:
    """Write raw incident rows to a new folder of CSV files, as ``append_incidents_csv`` does, in their order."""
    raw.select(*RAW_COLUMNS).toDF(*SOURCE_NAMES).write.options(**INCIDENT_CSV_OPTIONS).csv(path)


def write_csv(df: DataFrame, path: str, *, mode: str = "errorifexists") -> None:
    """Write a header CSV folder (``mode='append'`` adds to an existing history)."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def publish_clean_csv(clean: DataFrame, root: str, *, partition_by=("year",)) -> str:
    """Replace the clean table at ``root`` with a header CSV version of ``clean``."""
    return versioned.publish(clean, root, fmt="csv", partition_by=list(partition_by), options=CSV_WRITE_OPTIONS)


def append_history(df: DataFrame, path: str) -> None:
    """Append decoded rows to the raw history folder; a rerun appends again.

    Read the history with ``versioned.read_parts``; streams add to it in the same way.
    """
    versioned.append_part(df, path)


def write_documents(
    report: DataFrame,
    collection: str,
    *,
    fmt: str = "json",
    root: str | None = None,
    options: dict | None = None,
) -> str:
    """Replace a named collection with ``report``, one document per row.

    With a document-store connector (``fmt`` such as ``mongodb``) the
    connector replaces the collection.  With a file format the collection is
    a folder under ``root`` and the report becomes its new current version.
    """
    if root is None:
        writer = report.write.format(fmt).mode("overwrite").option("collection", collection)
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()
        return collection
    return versioned.publish(report, f"{root.rstrip('/')}/{collection}", fmt=fmt)


def read_documents(spark: SparkSession, root: str, collection: str, *, fmt: str = "json", schema=None) -> DataFrame:
    """The current version of a file-backed collection."""
    return versioned.read_current(spark, f"{root.rstrip('/')}/{collection}", fmt=fmt, schema=schema)
