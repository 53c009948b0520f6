"""Replace a stored table without deleting anything first.

Each publish writes a complete new version into a fresh folder and only then
appends the version's name to the table's version log.  Readers take the
newest logged version, so a failed or interrupted write is never seen, a
rerun leaves exactly one current complete table, and no earlier files are
removed by the job.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG = "_versions"


def _new_version(spark: SparkSession, root: str) -> str:
    """A name that sorts after every logged version, whatever the clock says."""
    latest = _latest(spark, root)
    number = int(latest.partition("-")[0]) + 1 if latest else 1
    return f"{number:020d}-{uuid.uuid4().hex[:12]}"


def _latest(spark: SparkSession, root: str) -> str | None:
    try:
        log = spark.read.schema("version string").json(f"{root.rstrip('/')}/{LOG}")
        return log.agg({"version": "max"}).first()[0]
    except AnalysisException:
        return None


def _log(spark: SparkSession, root: str, version: str) -> None:
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("append").json(f"{root.rstrip('/')}/{LOG}")


def version_path(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/v{version}"


def publish(df: DataFrame, root: str, *, fmt: str = "parquet", partition_by=None, options=None) -> str:
    """Write ``df`` as the new current version of the table at ``root``.

    With ``partition_by`` the rows are first rebalanced on those columns:
    adaptive execution then gives each partition value a few well-sized
    files (splitting a hot value across tasks) instead of one small file per
    value from every task.
    """
    version = _new_version(df.sparkSession, root)
    path = version_path(root, version)
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    _log(df.sparkSession, root, version)
    return path


def publish_tables(spark: SparkSession, root: str, write) -> str:
    """Publish several tables that belong together as one new version at ``root``.

    ``write`` gets the version's folder and writes each table to a sub-folder;
    readers see all of them or, if it fails, none.
    """
    version = _new_version(spark, root)
    path = version_path(root, version)
    write(path)
    _log(spark, root, version)
    return path


def version_paths(spark: SparkSession, root: str) -> list[str]:
    """Folders of all published versions, the oldest first."""
    if _latest(spark, root) is None:
        return []
    log = spark.read.schema("version string").json(f"{root.rstrip('/')}/{LOG}")
    return [version_path(root, r.version) for r in log.orderBy("version").collect()]


def publish_and_read(
    df: DataFrame, root: str, *, fmt: str = "parquet", partition_by=None, options=None, schema=None
) -> DataFrame:
    """Publish ``df`` as the new version at ``root`` and read that version back.

    Later steps then start from the stored files, not from ``df``'s plan.
    """
    path = publish(df, root, fmt=fmt, partition_by=partition_by, options=options)
    reader = df.sparkSession.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def current_path(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest published version, or None if nothing was published."""
    latest = _latest(spark, root)
    return None if latest is None else version_path(root, latest)


def read_current(spark: SparkSession, root: str, *, fmt: str = "parquet", schema=None, options=None) -> DataFrame:
    """The current version of the table at ``root``."""
    path = current_path(spark, root)
    if path is None:
        raise FileNotFoundError(f"no published version under {root}")
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


PARTS_LOG = "_parts"


def append_part(df: DataFrame, root: str, part: str | None = None) -> str:
    """Add ``df`` to the append-only table at ``root``.

    Every call writes a folder of its own, so batch jobs and streams can add
    to one table at the same time, and logs it only once its rows are
    complete.  ``part`` (letters, digits and hyphens) names the content: a
    part written again, as a retried micro-batch is, counts once.  Returns
    the folder written.
    """
    attempt = uuid.uuid4().hex
    part = part or attempt
    load = f"{part}-{attempt}"
    df.write.parquet(f"{root.rstrip('/')}/load={load}")
    record = df.sparkSession.createDataFrame([(part, load)], "part string, load string")
    record.coalesce(1).write.json(f"{root.rstrip('/')}/{PARTS_LOG}/{load}")
    return f"{root.rstrip('/')}/load={load}"


def part_paths(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder of each part of an append-only table, by the part's name."""
    try:
        log = spark.read.option("recursiveFileLookup", True).schema("part string, load string")
        parts = log.json(f"{root.rstrip('/')}/{PARTS_LOG}").groupBy("part").agg(F.min("load").alias("load")).collect()
    except AnalysisException:
        return {}
    return {r.part: f"{root.rstrip('/')}/load={r.load}" for r in parts}


def read_parts(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """All rows of an append-only table: one copy of each logged part, and any files that lie directly in ``root``."""
    reader = spark.read.option("recursiveFileLookup", True)
    try:
        rows = (reader.schema(schema) if schema is not None else reader).parquet(root)
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
    try:
        log = spark.read.option("recursiveFileLookup", True).schema("part string, load string")
        parts = log.json(f"{root.rstrip('/')}/{PARTS_LOG}").groupBy("part").agg(F.min("load").alias("_load"))
    except AnalysisException:
        return rows
    kept = parts.select("_load").union(spark.range(1).select(F.lit("")))
    load = F.regexp_extract("_metadata.file_path", r"/load=([^/]+)/[^/]+$", 1)
    return rows.select("*", load.alias("_load")).join(kept, "_load", "left_semi").select(*rows.columns)
