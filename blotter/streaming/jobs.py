"""Start the live jobs: each wires a transform to a checkpointed sink.

Append-only outputs use Spark's file sink (or the topic sink), which commits
each micro-batch exactly once alongside the checkpointed offsets.  Outputs
that are whole tables refreshed on every trigger (running and windowed
counts) go through ``foreachBatch`` and are published as a new version per
micro-batch, so a replayed batch after a restart simply republishes the
same snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from blotter.operators.districts import (
    district_counts_zero_filled,
    district_feature_json,
    feature_collection_text,
)
from blotter.operators.messages import decode_messages, quarantine_messages
from blotter.session import stored
from blotter.sources import versioned
from blotter.sources.topics import LIVE_TOPIC
from blotter.streaming import transforms
from blotter.streaming.first_copy import first_copy_updates, new_first_copies

REFRESH = "2 seconds"


def with_trigger(writer, trigger):
    """Refresh on every tick by default; ``availableNow`` stops when the stream is exhausted."""
    if trigger is None:
        return writer.trigger(processingTime=REFRESH)
    if trigger == "availableNow":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start_append(
    rows: DataFrame,
    path: str,
    checkpoint: str,
    *,
    fmt: str = "parquet",
    trigger=None,
    options: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Append a stream to a file folder (or another append sink) exactly once."""
    writer = rows.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if name:
        writer = writer.queryName(name)
    writer = with_trigger(writer, trigger)
    return writer.start(path) if path is not None else writer.start()


def query_id(spark: SparkSession, checkpoint: str) -> str:
    """The id of the streaming query that owns ``checkpoint``: restarts keep it, a new checkpoint has a new one."""
    return spark.read.schema("id string").json(f"{checkpoint.rstrip('/')}/metadata").first().id


def start_parts(rows: DataFrame, root: str, checkpoint: str, *, mode: str = "append", trigger=None) -> StreamingQuery:
    """Add each micro-batch as one part of the append-only table at ``root``; a replayed batch counts once."""

    def add(batch: DataFrame, batch_id: int) -> None:
        versioned.append_part(batch, root, f"{query_id(batch.sparkSession, checkpoint)}-{batch_id}")

    writer = rows.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(add)
    return with_trigger(writer, trigger).start()


def start_snapshots(
    table: DataFrame,
    root: str,
    checkpoint: str,
    *,
    to_snapshot=None,
    trigger=None,
    mode: str = "complete",
    extra=None,
) -> StreamingQuery:
    """Keep the current full result of a streaming aggregate as a published table.

    ``to_snapshot`` maps each micro-batch's full result to the stored rows;
    ``extra`` receives the stored rows as well (for derived outputs).

    A micro-batch commits its counts only if every partition of it is read.
    A join in ``to_snapshot`` may pass over some, so it gets a stored copy.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = to_snapshot(stored(batch, "micro-batch")) if to_snapshot else batch
        snapshot = versioned.publish_and_read(rows, root)
        if extra is not None:
            extra(snapshot, batch_id)

    writer = table.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(publish)
    return with_trigger(writer, trigger).start()


def start_relay(
    messages: DataFrame,
    checkpoint: str,
    *,
    topic: str = LIVE_TOPIC,
    fmt: str = "kafka",
    path: str | None = None,
    options: dict | None = None,
    trigger=None,
) -> StreamingQuery:
    """Forward every message value, without its key, to the live topic (at least once)."""
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("topic", topic)
    return start_append(transforms.relay_values(messages), path, checkpoint, fmt=fmt, trigger=trigger, options=opts)


def start_ingest_history(
    messages: DataFrame, history: str, quarantine: str, checkpoint: str, *, trigger=None
) -> tuple[StreamingQuery, StreamingQuery]:
    """Append decoded messages to the raw history and set undecodable ones aside.

    Both folders are append-only tables that batch jobs may add to as well;
    read them with ``versioned.read_parts``.
    """
    q1 = start_parts(decode_messages(messages), history, f"{checkpoint}/history", trigger=trigger)
    q2 = start_parts(quarantine_messages(messages), quarantine, f"{checkpoint}/quarantine", trigger=trigger)
    return q1, q2


def start_point_feed(messages: DataFrame, path: str, checkpoint: str, *, trigger=None) -> StreamingQuery:
    """Append the map's new points on every refresh."""
    return start_append(transforms.point_feed(messages), path, checkpoint, trigger=trigger)


def start_clean_incidents(messages: DataFrame, root: str, checkpoint: str, *, trigger=None) -> StreamingQuery:
    """Keep the first message of each id in the append-only table at ``root``.

    The per-id state lives in the checkpoint with the offsets.  A batch adds
    the ids whose first message it brought, including one that precedes a
    message already stored; ``first_copy.read_clean_incidents`` settles those
    and returns the clean table.
    """

    def append(updates: DataFrame, batch_id: int) -> None:
        new_first_copies(updates).write.mode("append").parquet(f"{root.rstrip('/')}/batch={batch_id}")

    writer = (
        first_copy_updates(messages)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(append)
    )
    return with_trigger(writer, trigger).start()


def start_district_running_count(
    messages: DataFrame,
    features: DataFrame,
    root: str,
    checkpoint: str,
    *,
    trigger=None,
    geojson_root: str | None = None,
) -> StreamingQuery:
    """Running count per district feature (zero-filled), refreshed on every trigger.

    With ``geojson_root`` each refresh also publishes the feature rows with
    their intensity class (``<geojson_root>/features``) and the whole
    FeatureCollection text (``<geojson_root>/collection``).
    """
    counts = transforms.district_running_counts(messages)

    def extra(snapshot: DataFrame, batch_id: int) -> None:
        rows = district_feature_json(snapshot, features)
        versioned.publish(rows, f"{geojson_root}/features")
        versioned.publish(feature_collection_text(rows).coalesce(1), f"{geojson_root}/collection", fmt="text")

    return start_snapshots(
        counts,
        root,
        checkpoint,
        to_snapshot=lambda batch: district_counts_zero_filled(batch, features),
        trigger=trigger,
        extra=extra if geojson_root else None,
    )


def start_window_counts(messages: DataFrame, root: str, checkpoint: str, *, trigger=None) -> StreamingQuery:
    """All 2-minute window counts per district, the full table republished on each refresh."""
    return start_snapshots(transforms.district_window_counts(messages), root, checkpoint, trigger=trigger)


def start_window_counts_watermarked(
    messages: DataFrame, path: str, checkpoint: str, *, trigger=None
) -> StreamingQuery:
    """Final window counts appended once each window closes under the 4-minute watermark."""
    return start_append(transforms.district_window_counts_watermarked(messages), path, checkpoint, trigger=trigger)


def start_distinct_incidents(messages: DataFrame, root: str, checkpoint: str, *, trigger=None) -> StreamingQuery:
    """Approximate distinct ids per district, the full table republished on each refresh."""
    return start_snapshots(transforms.distinct_incidents_by_district(messages), root, checkpoint, trigger=trigger)


def start_live_map(
    messages: DataFrame, features: DataFrame, root: str, *, trigger=None
) -> list[StreamingQuery]:
    """The live map's layers, all refreshed on the same 2-second trigger.

    Starts the zero-filled running count per district feature with its
    GeoJSON layer (``<root>/counts``, ``<root>/geojson``) and the point feed
    (``<root>/points``), each with its own checkpoint under ``<root>``.
    """
    counts = start_district_running_count(
        messages, features, f"{root}/counts", f"{root}/checkpoints/counts",
        trigger=trigger, geojson_root=f"{root}/geojson",
    )
    points = start_point_feed(messages, f"{root}/points", f"{root}/checkpoints/points", trigger=trigger)
    return [counts, points]
