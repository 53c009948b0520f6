"""Watch the relay: messages of the incident topic that never reached the live topic in time.

Both topics are read by one streaming query.  Each micro-batch adds to what
is waiting: published messages without a relayed copy, and relayed messages
that a published one may still turn out to match, because its topic is read
later.  A message that was published longer ago than the live topic keeps
messages, and a margin more, is settled as lost.  Everything waiting is
stored with the batch's number, so a batch repeated after a restart starts
from where it started before, and neither misses nor repeats a loss.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.sources import versioned
from blotter.streaming.jobs import with_trigger

#: How long after its publication a message may arrive, which is as long as the live topic keeps messages.
KEPT_S = 120
#: How far the messages of one topic may be read out of order without a false loss being settled.
MARGIN_S = 600
ROWS = "kind string, topic string, partition int, offset bigint, key binary, timestamp timestamp, digest string"
LOSS = ["topic", "partition", "offset", "key", "timestamp"]


def relay_events(published: DataFrame, relayed: DataFrame) -> DataFrame:
    """Both topics as one stream; a digest stands for a message's value. Messages without a value are left out."""
    return _events(published, "waiting").union(_events(relayed, "relayed"))


def _events(messages: DataFrame, kind: str) -> DataFrame:
    valued = messages.where("value is not null")
    return valued.select(F.lit(kind).alias("kind"), *LOSS, F.sha2("value", 256).alias("digest"))


def _seconds(name: str, later: int = 0) -> F.Column:
    return F.unix_micros(name) + F.lit(later * 1_000_000)


def _instant(at: datetime | None) -> F.Column:
    return F.unix_micros(F.lit(at).cast("timestamp"))


def without_arrived(rows: DataFrame) -> DataFrame:
    """The ``waiting`` rows that no ``relayed`` row matches: an equal value 0 to KEPT_S seconds later."""
    # Relayed copies meet only the messages of their own and the previous stretch of KEPT_S seconds.
    stretch = F.floor(_seconds("timestamp") / (KEPT_S * 1_000_000))
    relayed = rows.where("kind = 'relayed'").select(
        F.col("digest").alias("_digest"), F.col("timestamp").alias("_at"), F.explode(F.array(stretch, stretch - 1)).alias("_stretch")
    ).distinct()
    arrived = (
        (F.col("digest") == F.col("_digest")) & (stretch == F.col("_stretch"))
        & (F.col("_at") >= F.col("timestamp")) & (_seconds("_at") <= _seconds("timestamp", KEPT_S))
    )
    return rows.where("kind = 'waiting'").join(relayed, arrived, "left_anti")


def next_state(held: DataFrame, batch: DataFrame) -> DataFrame:
    """What waits after ``batch``, with newly settled losses as ``lost``; ``held`` is what waited before it.

    The newest row of each topic stays as its clock.
    """
    rows = held.where("kind <> 'lost'").union(batch)
    published, relayed = rows.agg(
        F.max(F.when(F.col("kind").isin("waiting", "clock"), F.col("timestamp"))), F.max(F.when(F.col("kind") == "relayed", F.col("timestamp")))
    ).first()
    columns = [c for c in rows.columns if c != "kind"]
    lost = _seconds("timestamp", KEPT_S + MARGIN_S) < _instant(relayed)
    waiting = without_arrived(rows).select(F.when(lost, "lost").otherwise("waiting").alias("kind"), *columns)
    copies = rows.where("kind = 'relayed'")
    if published is not None:
        copies = copies.where((_seconds("timestamp", MARGIN_S) >= _instant(published)) | (_seconds("timestamp") == _instant(relayed)))
    clock = [] if published is None else [("clock", None, None, None, None, published, None)]
    return waiting.union(copies).union(rows.sparkSession.createDataFrame(clock, ROWS))


def start_relay_check(published: DataFrame, relayed: DataFrame, root: str, checkpoint: str, *, trigger=None) -> StreamingQuery:
    """Keep the losses of the relay at ``root``; ``read_relay_losses`` lists them.

    ``root`` belongs to ``checkpoint``: a new checkpoint needs a new one.
    """
    def settle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parts = {int(part): path for part, path in versioned.part_paths(spark, root).items()}
        before = max((b for b in parts if b < batch_id), default=None)
        held = spark.createDataFrame([], ROWS) if before is None else spark.read.schema(ROWS).parquet(parts[before])
        versioned.append_part(next_state(held, batch), root, str(batch_id))

    writer = relay_events(published, relayed).writeStream.option("checkpointLocation", checkpoint).foreachBatch(settle)
    return with_trigger(writer, trigger).start()


def read_relay_losses(spark: SparkSession, root: str) -> DataFrame:
    """Published messages that did not arrive, as far as the newest relayed message allows a judgement."""
    parts = {int(part): path for part, path in versioned.part_paths(spark, root).items()}
    if not parts:
        return spark.createDataFrame([], ROWS).select(*LOSS)
    settled = spark.read.schema(ROWS).parquet(*parts.values()).where("kind = 'lost'")
    last = spark.read.schema(ROWS).parquet(parts[max(parts)])
    relayed = last.where("kind = 'relayed'").agg(F.max("timestamp")).first()[0]
    overdue = last.where("kind = 'waiting'").where(_seconds("timestamp", KEPT_S) < _instant(relayed))
    return settled.select(*LOSS).union(overdue.select(*LOSS))
