"""Topic backlog into the raw history, and keeping the clean table current.

``ingest_topic_to_history`` appends decoded messages to the raw history and
sets undecodable ones aside; ``ingest_and_clean`` cleans the combined
history; ``upsert_clean_incidents`` brings a stored clean table up to date
from each id's winning copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import cleaning, messages, timeline
from blotter.plans.reference_sql import clean_sql, decoded_messages_sql, event_time_sql, quarantine_sql
from blotter.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from blotter.session import run_folder, stored
from blotter.sources import files, tables, topics, versioned


def ingest_backlog(messages_df: DataFrame, history_path: str, quarantine_path: str) -> None:
    """Append the decoded backlog to ``history_path``; undecodable messages to ``quarantine_path``.

    Both are appends: a rerun adds the same rows again, and cleaning removes
    the repeats.
    """
    files.append_history(messages.decode_messages(messages_df), history_path)
    files.append_history(messages.quarantine_messages(messages_df), quarantine_path)


def ingest_topic_to_history(spark: SparkSession, folder: str, history_path: str | None = None) -> DataFrame:
    """Decode the whole topic backlog and append it to the raw history.

    Returns the history folder's rows after the append; with the default (a
    fresh folder for this run) that is exactly the rows this run decoded.
    """
    root = run_folder(spark, "ingest")
    history = history_path or f"{root}/raw_history"
    ingest_backlog(tables.incident_messages(spark, folder), history, f"{root}/quarantine")
    return versioned.read_parts(spark, history, RAW_SCHEMA).select(*RAW_COLUMNS)


def quarantine_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of the topic that cannot be decoded, with the reason."""
    return messages.quarantine_messages(tables.incident_messages(spark, folder))


def publish_incidents(spark: SparkSession, folder: str, **topic) -> DataFrame:
    """Publish every raw incident row to the incident topic as a keyed message; returns the messages.

    ``topic`` holds arguments of ``topics.publish``, such as ``servers``.
    Without them the topic is a folder of files for this run.
    """
    encoded = messages.encode_incidents(tables.incident_reports(spark, folder))
    if topic:
        topics.publish(encoded, **topic)
        return encoded
    path = run_folder(spark, "topic")
    topics.publish(encoded, fmt="parquet", path=path)
    return topics.read_topic(spark, fmt="parquet", path=path).select("key", "value")


def combined_history(spark: SparkSession, folder: str) -> DataFrame:
    """The raw history plus the decoded topic backlog, repeats included."""
    decoded = messages.decode_messages(tables.incident_messages(spark, folder))
    return tables.incident_reports(spark, folder).unionByName(decoded)


def ingest_and_clean(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Append the backlog to the raw history, then publish the cleaned combined history.

    The raw history here is the folder's export plus this run's appended
    backlog; the clean table is written partitioned by year as a new version.
    """
    root = out_root or run_folder(spark, "ingest_and_clean")
    appended = f"{root}/raw_history_appended"
    ingest_backlog(tables.incident_messages(spark, folder), appended, f"{root}/quarantine")
    history = tables.incident_reports(spark, folder).unionByName(
        versioned.read_parts(spark, appended, RAW_SCHEMA).select(*RAW_COLUMNS)
    )
    clean_root = f"{root}/clean"
    stored = versioned.publish_and_read(
        cleaning.clean_incidents(history), clean_root, partition_by=["year"], schema=CLEAN_SCHEMA
    )
    return stored.select(*CLEAN_COLUMNS)


def merge_winners(winners: DataFrame, new_raw: DataFrame) -> DataFrame:
    """Winning copies after adding ``new_raw``: for each id the greatest of its stored winner and the new copies.

    Only stored winners whose id has new copies are compared with them; the
    others, most of a long history, stay where they are.
    """
    winners = winners.select(*RAW_COLUMNS)
    new = stored(cleaning.winning_copies(new_raw.select(*RAW_COLUMNS)), "new-winners")
    # Ids alone are matched first, so that whole rows need only the few ids found in both.
    both = stored(winners.select("id").join(new.select(F.col("id").alias("touched")), F.col("id").eqNullSafe(F.col("touched"))).select("touched"), "touched-ids")
    touched = F.col("id").eqNullSafe(F.col("touched"))
    changed = cleaning.winning_copies(winners.join(both, touched, "left_semi").unionByName(new))
    return winners.join(both, touched, "left_anti").unionByName(changed)


def upsert_clean_incidents(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Merge the topic backlog into the stored clean table.

    Beside the clean table lies the text of each id's winning copy, which is
    all that a merge needs, whichever earlier backlogs it came from; the raw
    history is read only for the first table.  An interrupted merge leaves
    the previous version current, and a repeated one yields the same rows.
    """
    root = out_root or run_folder(spark, "upsert_clean")
    winners_root, clean_root = f"{root}/winners", f"{root}/clean"
    if versioned.current_path(spark, winners_root) is None:
        versioned.publish(cleaning.winning_copies(tables.incident_reports(spark, folder)), winners_root)
    before = versioned.read_current(spark, winners_root, schema=RAW_SCHEMA)
    new_raw = messages.decode_messages(tables.incident_messages(spark, folder))
    merged = versioned.publish_and_read(merge_winners(before, new_raw), winners_root, schema=RAW_SCHEMA)
    clean = versioned.publish_and_read(
        cleaning.typed_incidents(merged), clean_root, partition_by=["year"], schema=CLEAN_SCHEMA
    )
    return clean.select(*CLEAN_COLUMNS)


def clean_csv_history(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Keep the raw history as CSV files, append the topic backlog to it, and clean it from there.

    A history already under ``out_root`` is added to; the clean table
    becomes a new version.
    """
    root = out_root or run_folder(spark, "csv_history")
    history = f"{root}/history"
    if out_root is None:
        files.append_incidents_csv(tables.incident_reports(spark, folder), history)
    files.append_incidents_csv(messages.decode_messages(tables.incident_messages(spark, folder)), history)
    clean = versioned.publish_and_read(
        cleaning.clean_incidents(files.read_incidents_csv(spark, history)), f"{root}/clean",
        partition_by=["year"], schema=CLEAN_SCHEMA,
    )
    return clean.select(*CLEAN_COLUMNS)


def split_for_replay(
    spark: SparkSession, folder: str, out_root: str | None = None, cut: str = "2023-01-01 00:00:00"
) -> DataFrame:
    """Split the raw history into a batch part and the last part, which the producer replays live.

    Each part is written as CSV files with the source's header under
    ``out_root`` (``batch`` and ``realtime``), the live one in event-time
    order over its files.  Returns the rows of both as read back, with their
    ``part``.
    """
    root = out_root or run_folder(spark, "replay_split")
    parts = dict(zip(("batch", "realtime"), timeline.split_at(tables.incident_reports(spark, folder), cut), strict=True))
    read = []
    for part, rows in parts.items():
        files.write_incidents_csv(rows, f"{root}/{part}")
        read.append(files.read_incidents_csv(spark, f"{root}/{part}").select(F.lit(part).alias("part"), *RAW_COLUMNS))
    return read[0].union(read[1])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named after the tables).

INGEST_TOPIC_TO_HISTORY_SQL = decoded_messages_sql("incident_messages")

QUARANTINE_MESSAGES_SQL = quarantine_sql("incident_messages")

INGEST_AND_CLEAN_SQL = f"""
WITH history AS (
  SELECT * FROM incident_reports
  UNION ALL
  ({decoded_messages_sql("incident_messages")})
)
{clean_sql("history")}
"""

# Merging the backlog into the stored clean table must equal cleaning the
# combined history from scratch.
UPSERT_CLEAN_INCIDENTS_SQL = INGEST_AND_CLEAN_SQL

CLEAN_CSV_HISTORY_SQL = INGEST_AND_CLEAN_SQL

SPLIT_FOR_REPLAY_SQL = f"""
SELECT CASE WHEN live THEN 'realtime' ELSE 'batch' END AS part, {", ".join(f"nullif({c}, '') AS {c}" for c in RAW_COLUMNS)}
FROM (SELECT *, coalesce({event_time_sql("date")} >= TIMESTAMP '2023-01-01 00:00:00', false) AS live FROM incident_reports)
WHERE NOT live OR (latitude <> '' AND longitude <> '' AND location <> '')
"""
