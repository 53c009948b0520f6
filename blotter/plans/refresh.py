"""The whole batch flow: ingest the backlog, clean once, publish five reports.

Steps and what each pays for:

1. Decode the topic backlog and append it to the raw history (map-only).
2. Clean the combined history once (one shuffle on id) and publish it as a
   year-partitioned Parquet table.
3. Scan the stored clean table once for all count reports (one grouping-sets
   aggregate) and store that small result, cutting the lineage.
4. Cut the four count reports and the rate report from it and publish each
   as a document collection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import cleaning, proximity, report_set, reports
from blotter.plans.ingest import ingest_backlog
from blotter.schema import CLEAN_SCHEMA, RAW_SCHEMA
from blotter.session import reports_root, run_folder
from blotter.sources import files, tables, versioned

FILE_FORMATS = ("json", "parquet", "csv", "orc")

REPORTS = tuple(report_set.COLLECTIONS.values())


def build_reports(clean: DataFrame, stations: DataFrame, census: DataFrame, work: str) -> dict[str, DataFrame]:
    """The five reports from a stored clean table, via one stored grouping-sets aggregate."""
    counts_root = f"{work}/report_counts"
    counts = versioned.publish_and_read(report_set.report_counts(clean, stations), counts_root)
    averages = reports.area_yearly_average(report_set.count_by_area_year(counts))
    built = {**report_set.count_reports(counts), "crime_rate_by_area": reports.crime_rate_by_area(averages, census)}
    return {report_set.COLLECTIONS[query]: report for query, report in built.items()}


def refresh_reports(
    spark: SparkSession,
    folder: str,
    out_root: str | None = None,
    *,
    document_format: str = "json",
    document_root: str | None = None,
    document_options: dict | None = None,
) -> DataFrame:
    """Run the batch flow over the folder's tables and publish the reports.

    With a file format, reports go to ``document_root`` as collections each
    replaced by a new version per run.  It defaults to ``<out_root>/reports``,
    or without ``out_root`` to the session's report folder, which single
    reports replace as well.  Any other ``document_format`` names a document-store connector
    (for example ``mongodb``), which replaces each collection; its
    connection settings come from ``document_options`` or the session.
    Returns one row per published report: its name, number of documents and
    where it was written.
    """
    root = out_root or run_folder(spark, "refresh_reports")
    appended = f"{root}/raw_history_appended"
    ingest_backlog(tables.incident_messages(spark, folder), appended, f"{root}/quarantine")
    added = versioned.read_parts(spark, appended, RAW_SCHEMA)
    history = tables.incident_reports(spark, folder).unionByName(added)

    clean_root = f"{root}/clean"
    clean = versioned.publish_and_read(
        cleaning.clean_incidents(history), clean_root, partition_by=["year"], schema=CLEAN_SCHEMA
    )

    stations = proximity.station_points(tables.police_stations(spark, folder))
    built = build_reports(clean, stations, tables.community_census(spark, folder), root)

    to_files = document_format in FILE_FORMATS
    docs = (document_root or (f"{root}/reports" if out_root else reports_root(spark))) if to_files else None
    summary = []
    for name in REPORTS:
        where = files.write_documents(
            built[name], name, fmt=document_format, root=docs, options=document_options
        )
        if to_files:
            stored = files.read_documents(spark, docs, name, fmt=document_format, schema=built[name].schema)
        else:
            stored = built[name]
        summary.append(stored.agg(F.count(F.lit(1)).alias("documents")).select(
            F.lit(name).alias("report"), "documents", F.lit(where).alias("location")
        ))
    out = summary[0]
    for part in summary[1:]:
        out = out.unionByName(part)
    return out
