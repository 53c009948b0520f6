"""Count reports kept up to date from changed rows, without counting the history again.

Each run stores which ids got another winning copy, with the old and the new
one.  The old copy leaves the documents that counted it and the new one enters
its own, so only the changes are counted.  The changes and the counts that
include them become visible together; a run that is interrupted before that
leaves nothing behind, and one interrupted after it has only the report
collections left to write, which every run does.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import cleaning, messages, proximity, report_set
from blotter.plans.reference_sql import (
    band_sql,
    clean_sql,
    decoded_messages_sql,
    incident_distance_sql,
    station_points_sql,
)
from blotter.schema import RAW_COLUMNS
from blotter.session import reports_root, run_folder, stored
from blotter.sources import files, tables, versioned

_FIELDS = [c for c in RAW_COLUMNS if c != "id"]
_KEYS = ["year", "month", "district", "distance"]
# Report names by the grouping set that holds their counts.
_REPORT_OF = {
    "year": "count_by_year", "year_month": "count_by_year_month", "district": "count_by_district", "band": "count_by_station_distance",
}


def _changed_winners(spark: SparkSession, versions: list[str], new_raw: DataFrame) -> DataFrame:
    """(id, before, after) of the ids whose winning copy ``new_raw`` changes; ``before`` is null for a new id."""
    fields = F.struct(*_FIELDS)
    new = cleaning.winning_copies(new_raw).select("id", F.when(F.lit(False), fields).alias("before"), fields.alias("after"))
    if not versions:
        return new
    old = spark.read.schema(new.schema).parquet(*[f"{v}/changes" for v in versions])
    new = stored(new, "new-winners")
    # Ids alone are matched first, so that whole rows of the history are read past, not exchanged.
    same_id = F.col("id").eqNullSafe(F.col("_id"))
    # The new ids grow with the backlog: they are sorted and merged, never held whole by each executor.
    new_ids = new.select(F.col("id").alias("_id")).hint("merge")
    known = stored(old.select("id").join(new_ids, same_id).select("_id"), "known-ids")
    touched = old.join(known, same_id, "left_semi").select("id", F.col("after").alias("before"), "after")
    # Of two copies the greater wins, in every run alike.
    both = touched.union(new).groupBy("id").agg(F.max("before").alias("before"), F.max("after").alias("after"))
    return both.where(~F.col("before").eqNullSafe(F.col("after")))


def _count_changes(changes: DataFrame, stations: DataFrame, signs: dict[str, int]) -> DataFrame:
    """By how much each count of every report changes; ``signs`` has the weight of each column of copies."""
    sides = [
        cleaning.typed_incidents(changes.where(F.col(side).isNotNull()).select("id", f"{side}.*")).withColumn("_sign", F.lit(sign))
        for side, sign in signs.items()
    ]
    return report_set.report_counts(reduce(DataFrame.union, sides), stations, F.col("_sign"))


def apply_rows(spark: SparkSession, new_raw: DataFrame, stations: DataFrame, root: str) -> str:
    """Bring the counts stored at ``root`` up to date with further raw rows; returns the new version's folder.

    The first call counts everything.  The folder holds ``changes`` (changed
    winning copies) and ``counts`` (all counts, with those before this run).
    """
    versions = versioned.version_paths(spark, root)

    def write(path: str) -> None:
        changed = _changed_winners(spark, versions, new_raw)
        changed.write.parquet(f"{path}/changes")
        changes = spark.read.schema(changed.schema).parquet(f"{path}/changes")
        # In the first run every id is new: no copy leaves the counts.
        delta = _count_changes(changes, stations, {"before": -1, "after": 1} if versions else {"after": 1})
        keys = [c for c in delta.columns if c != "crimes_count"]
        rows = delta.select(*keys, F.lit(0).cast("bigint").alias("crimes_before"), "crimes_count")
        if versions:
            held = spark.read.parquet(f"{versions[-1]}/counts")
            rows = rows.union(held.select(*keys, F.col("crimes_count").alias("crimes_before"), "crimes_count"))
        total = rows.groupBy(*keys).agg(F.sum("crimes_before").alias("crimes_before"), F.sum("crimes_count").alias("crimes_count"))
        total.where("crimes_before <> 0 or crimes_count <> 0").coalesce(1).write.parquet(f"{path}/counts")

    return versioned.publish_tables(spark, root, write)


def update_count_reports(
    spark: SparkSession, folder: str, out_root: str | None = None, document_root: str | None = None
) -> DataFrame:
    """Bring the four stored count reports up to date with the topic backlog and list the documents that changed.

    ``out_root`` keeps what later runs need; without it, or when it is new,
    the reports are first made from the raw history.  Each report collection
    under ``document_root`` (the session's report folder by default) is
    replaced, without the documents whose count fell to 0.
    """
    root = out_root or run_folder(spark, "count-updates")
    stations = proximity.station_points(tables.police_stations(spark, folder))
    if not versioned.version_paths(spark, root):
        apply_rows(spark, tables.incident_reports(spark, folder), stations, root)
    version = apply_rows(spark, messages.decode_messages(tables.incident_messages(spark, folder)), stations, root)
    counts = spark.read.parquet(f"{version}/counts")
    # In one partition, as each is written, the few documents are put in order without an exchange.
    for query, report in report_set.count_reports(counts.where("crimes_count > 0").coalesce(1)).items():
        files.write_documents(report, report_set.COLLECTIONS[query], root=document_root or reports_root(spark))

    named = F.create_map(*[F.lit(x) for pair in _REPORT_OF.items() for x in pair])
    changed = counts.where("crimes_before <> crimes_count").withColumnsRenamed({"band": "distance", "crimes_count": "crimes_after"})
    report = F.try_element_at(named, F.col("report_set"))
    return changed.select(report.alias("report"), *_KEYS, "crimes_before", "crimes_after").where("report is not null")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named after the tables).


def _counts_sql(history: str) -> str:
    """All documents of the four reports over the clean incidents of ``history``."""
    return f"""
SELECT * FROM (
  WITH history AS ({history}), clean AS ({clean_sql("history")}), stations AS ({station_points_sql()}),
  banded AS (SELECT {band_sql("distance_m")} AS distance FROM ({incident_distance_sql("clean", "stations")}))
  SELECT 'count_by_year' AS report, year, NULL::INTEGER AS month, NULL::INTEGER AS district, NULL AS distance, count(*) AS n
  FROM clean GROUP BY year
  UNION ALL SELECT 'count_by_year_month', year, month, NULL, NULL, count(*) FROM clean GROUP BY year, month
  UNION ALL SELECT 'count_by_district', NULL, NULL, district, NULL, count(*) FROM clean GROUP BY district
  UNION ALL SELECT 'count_by_station_distance', NULL, NULL, NULL, distance, count(*) FROM banded GROUP BY distance
)
"""


_BEFORE = "SELECT * FROM incident_reports"

UPDATE_COUNT_REPORTS_SQL = f"""
WITH both_counts AS (
  SELECT *, n AS crimes_before, 0 AS crimes_after FROM ({_counts_sql(_BEFORE)})
  UNION ALL
  SELECT *, 0, n FROM ({_counts_sql(_BEFORE + " UNION ALL (" + decoded_messages_sql() + ")")})
)
SELECT report, year, month, district, distance,
       CAST(sum(crimes_before) AS BIGINT) AS crimes_before, CAST(sum(crimes_after) AS BIGINT) AS crimes_after
FROM both_counts GROUP BY report, year, month, district, distance HAVING sum(crimes_before) <> sum(crimes_after)
"""
