"""First message per incident id, kept in checkpointed streaming state.

Spark's streaming ``dropDuplicates`` keeps whichever copy of a key a task
happens to meet first inside a micro-batch.  Here the choice is fixed: per
id, the copy earliest in (publish timestamp, partition, offset) order wins,
even if a lagging partition delivers it in a later micro-batch.

It is one JVM streaming aggregate per id: the least (timestamp, partition,
offset, batch time, fields) struct, plus the latest micro-batch time at which
the id was seen.  ``current_timestamp()`` is the micro-batch's own time,
recorded in the offset log and reused when a batch is replayed.  In update
mode each batch yields the ids it touched; it brought an id's first message
exactly when that message's batch time is the latest one, and only those
rows are appended, located or not, with their place in the order.  Readers
keep the earliest row per id, so a row written twice does no harm.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.operators.cleaning import (
    add_date_parts,
    cast_area_codes,
    cast_coordinates,
    cast_year,
    require_location,
)
from blotter.operators.messages import decode_messages
from blotter.schema import CLEAN_COLUMNS, MESSAGE_SCHEMA, RAW_COLUMNS, RAW_SCHEMA

ORDER = ["timestamp", "partition", "offset"]
STORED_SCHEMA = StructType([*[MESSAGE_SCHEMA[c] for c in ORDER], *RAW_SCHEMA.fields])


def first_copy_updates(messages: DataFrame) -> DataFrame:
    """Per id touched in a micro-batch: its first message so far, and when the id was last seen."""
    decoded = decode_messages(messages, keep=tuple(ORDER)).withColumn("_seen", F.current_timestamp())
    first = F.min(F.struct(*ORDER, "_seen", *RAW_COLUMNS))
    return decoded.groupBy("id").agg(first.alias("_first"), F.max("_seen").alias("_last_seen"))


def new_first_copies(updates: DataFrame) -> DataFrame:
    """Order and raw fields of the ids whose first message so far arrived in this micro-batch."""
    fresh = updates.where(F.col("_first._seen") == F.col("_last_seen"))
    return fresh.select(*[F.col(f"_first.{c}").alias(c) for c in [*ORDER, *RAW_COLUMNS]])


def read_clean_incidents(spark: SparkSession, root: str) -> DataFrame:
    """The clean table that ``jobs.start_clean_incidents`` keeps at ``root``; empty before its first batch."""
    try:
        stored = spark.read.schema(STORED_SCHEMA).parquet(root)
    except AnalysisException:
        stored = spark.createDataFrame([], STORED_SCHEMA)
    first = stored.groupBy("id").agg(F.min(F.struct(*ORDER, *RAW_COLUMNS)).alias("_first"))
    return clean_rows(first.select(*[F.col(f"_first.{c}").alias(c) for c in RAW_COLUMNS]))


def clean_rows(first_copies: DataFrame) -> DataFrame:
    """Clean rows of first copies that pass the location test, typed as the batch clean table."""
    typed = (
        require_location(first_copies)
        .transform(cast_area_codes)
        .transform(cast_coordinates)
        .transform(cast_year)
        .transform(add_date_parts)
    )
    return typed.select(*CLEAN_COLUMNS)
