"""Scans over a global order without gathering the data into one task.

``lead`` or a running maximum over a window with no partition key would run
in a single task.  Here the rows are range-partitioned on the sort key
(balanced by sampling), each partition is sorted and scanned in Arrow
batches, and the one value that crosses a partition boundary comes from a
per-partition summary: one row per partition, so its size is bounded by the
partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from blotter.session import ensure_checkpoint_dir

PART = "_part"
SEC = "_sec"


def _ranged(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    return ranged.sortWithinPartitions(*order).withColumn(PART, F.spark_partition_id())


def _next_scanner(sec: str):
    """Arrow-batch function adding ``_next_sec``: the next row's ``sec`` in the partition.

    Built as a closure so it is shipped to executors by value.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            if batch.empty:
                continue
            batch = batch.reset_index(drop=True)
            if held is not None:
                following = pd.concat([held[sec].iloc[1:], batch[sec].iloc[:1]], ignore_index=True)
                held["_next_sec"] = following.astype("Int64").values
                yield held
            held = batch
        if held is not None:
            held["_next_sec"] = held[sec].shift(-1).astype("Int64")
            yield held

    return scan


def _prior_max_scanner(sec: str):
    """Arrow-batch function adding ``_prior_max``: the largest ``sec`` of earlier rows in the partition."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        for batch in batches:
            if batch.empty:
                continue
            values = batch[sec].astype("int64")
            running = values.cummax().shift(1)
            if carry is not None:
                running = running.fillna(carry).clip(lower=carry)
            batch = batch.copy()
            batch["_prior_max"] = running.astype("Int64")
            top = int(values.max())
            carry = top if carry is None else max(carry, top)
            yield batch

    return scan


def _with_field(schema: StructType, name: str) -> StructType:
    return StructType(list(schema.fields) + [StructField(name, LongType(), True)])


def _scan_once(df: DataFrame, seconds: Column, order: list[Column], partitions, scanner, field: str) -> DataFrame:
    """Range-partition, sort and scan ``df`` once, then cut the lineage.

    The scanned rows are checkpointed to the shared checkpoint folder, so the
    per-partition summary and the final join read the same partitions: the
    range bounds are sampled once and a lost executor cannot resample them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = _ranged(df.withColumn(SEC, seconds), order, partitions)
    scanned = ranged.mapInPandas(scanner, _with_field(ranged.schema, field))
    return scanned.checkpoint(eager=True)


def next_in_order(df: DataFrame, seconds: Column, order: list[Column], partitions: int | None = None) -> DataFrame:
    """Add ``next_sec``: ``seconds`` of the next row in ``order`` (NULL for the last row).

    ``order`` must start with ``seconds`` so each partition's first row holds
    its smallest value.
    """
    scanned = _scan_once(df, seconds, order, partitions, _next_scanner(SEC), "_next_sec")
    firsts = scanned.groupBy(PART).agg(F.min(SEC).alias("_first"))
    after = Window.orderBy(PART).rowsBetween(1, Window.unboundedFollowing)
    carry = firsts.select(PART, F.min("_first").over(after).alias("_carry"))
    joined = scanned.join(F.broadcast(carry), PART, "left")
    return joined.withColumn("next_sec", F.coalesce(F.col("_next_sec"), F.col("_carry"))).drop(
        PART, "_next_sec", "_carry"
    )


def prior_max_in_order(
    df: DataFrame, seconds: Column, order: list[Column], partitions: int | None = None
) -> DataFrame:
    """Add ``prior_max_sec``: the largest ``seconds`` among all rows before this one in ``order``."""
    scanned = _scan_once(df, seconds, order, partitions, _prior_max_scanner(SEC), "_prior_max")
    tops = scanned.groupBy(PART).agg(F.max(SEC).alias("_top"))
    before = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    carry = tops.select(PART, F.max("_top").over(before).alias("_carry"))
    joined = scanned.join(F.broadcast(carry), PART, "left")
    return joined.withColumn("prior_max_sec", F.greatest(F.col("_prior_max"), F.col("_carry"))).drop(
        PART, "_prior_max", "_carry"
    )
