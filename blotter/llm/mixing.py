"""Mixing sources to target weights by proportionate-fair scheduling.

Each source's documents form blocks of equal size, one for each slot.  In the
ideal mix all sources that still have blocks advance at once, at rates in
proportion to their weights.  A block may not run before the slot in which
the ideal mix starts it and must run by the slot in which the ideal mix ends
it.  Filling each slot with the released block of the earliest deadline meets
all deadlines, so at every moment each source is less than one block away
from its exact share.

The order depends only on the weights and on how many blocks each source has.
The driver works it out block by block and stores it piece by piece, so its
memory holds the sources but not all blocks; the documents themselves need no
sequential pass.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StructType, VariantType

from blotter.session import run_folder

BLOCK_ROWS = 16
BUCKET_ROWS = 5_000
STRETCH = 50_000  # slots worked out at a time
STORED_SLOTS = 2_000_000  # slots held in memory before they are stored
ROUNDING = 1e-6  # times this close to a whole slot count as whole


def fair_order(blocks: np.ndarray, weights: np.ndarray, stretch: int = STRETCH) -> Iterator[np.ndarray]:
    """The source of each slot, a stretch of slots at a time; all weights are above 0.

    When a source runs out of blocks, the remaining ones share the slots in
    proportion to their weights from there on.
    """
    # Each source runs its j-th block while a common clock goes from (j - 1) / weight to j / weight.
    ends = blocks / weights
    by_end = np.argsort(ends, kind="stable")
    still = np.append(np.cumsum(weights[by_end][::-1])[::-1][1:], 0.0)
    clock = np.append(0.0, ends[by_end])
    slots = np.append(0.0, np.cumsum(blocks[by_end]) + ends[by_end] * still)
    total, n, stretch = int(blocks.sum()), len(blocks), max(stretch, len(blocks))
    made = np.zeros(n, np.int64)
    release, key = np.zeros(0, np.int64), np.zeros(0, np.int64)
    ready: list[int] = []
    for first in range(0, total, stretch):
        last = min(first + stretch, total)
        upto = np.minimum(blocks, np.ceil(weights * np.interp(last + 1, slots, clock)).astype(np.int64))
        fresh = np.maximum(upto - made, 0)
        lane = np.repeat(np.arange(n), fresh)
        turn = np.arange(len(lane)) - np.repeat(np.cumsum(fresh) - fresh, fresh) + made[lane]
        made += fresh
        starts = np.floor(np.interp(turn / weights[lane], clock, slots) + ROUNDING).astype(np.int64)
        deadline = np.ceil(np.interp((turn + 1) / weights[lane], clock, slots) - ROUNDING).astype(np.int64)
        release, key = np.append(release, starts), np.append(key, deadline * n + lane)
        order = np.argsort(release, kind="stable")
        release, key = release[order], key[order]
        at, keys, k, out = release.tolist(), key.tolist(), 0, []
        for slot in range(first, last):
            while k < len(at) and (at[k] <= slot or not ready):
                heapq.heappush(ready, keys[k])
                k += 1
            out.append(heapq.heappop(ready))
        release, key = release[k:], key[k:]
        yield np.array(out, np.int64) % n


def schedule(blocks: np.ndarray, weights: np.ndarray, stretch: int = STRETCH) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """(sources, their block numbers, first slot) for one stretch of slots after another.

    Sources of weight 0 come last, in equal shares.
    """
    start = 0
    for group, shares in ((weights > 0, weights), (~(weights > 0), np.ones(len(weights)))):
        own = np.flatnonzero(group & (blocks > 0))
        done = np.zeros(len(own), np.int64)
        for lane in fair_order(blocks[own], shares[own], stretch) if len(own) else ():
            ran = np.bincount(lane, minlength=len(own))
            order = np.argsort(lane, kind="stable")
            block = np.empty(len(lane), np.int64)
            block[order] = np.arange(len(lane)) + np.repeat(done - (np.cumsum(ran) - ran), ran)
            done += ran
            yield own[lane], block, start
            start += len(lane)


def block_slots(sizes: DataFrame, block_rows: int) -> DataFrame:
    """(lane, block, slot) of every block, from each lane's number of rows and weight."""
    spark = sizes.sparkSession
    lanes = sizes.select("lane", "rows", "weight").toArrow().sort_by("lane").combine_chunks()
    names = lanes.column("lane").cast(pa.string()).combine_chunks()
    rows, weights = lanes.column("rows").to_numpy(), lanes.column("weight").to_numpy()
    folder = run_folder(spark, "mix-slots")
    columns = "lane string, block long, slot long"
    spark.createDataFrame([], columns).write.mode("append").parquet(folder)

    def store(parts: list[tuple[np.ndarray, np.ndarray, int]]) -> None:
        lane, block = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
        slot = np.arange(parts[0][2], parts[0][2] + len(lane))
        table = pa.table({"lane": names.take(pa.array(lane)), "block": block, "slot": slot})
        spark.createDataFrame(table).write.mode("append").parquet(folder)

    held: list[tuple[np.ndarray, np.ndarray, int]] = []
    for part in schedule(-(-rows // block_rows), weights):
        held.append(part)
        if part[2] + len(part[0]) - held[0][2] >= STORED_SLOTS:
            store(held)
            held = []
    if held:
        store(held)
    return spark.read.schema(columns).parquet(folder)


def mix_sources(
    docs: DataFrame, source_col: str = "source", weights: dict[str, float] | None = None, evenness: float = 0.5,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``mix_slot`` and ``mix_place``; ordering by them interleaves the sources to their target weights.

    ``weights`` gives the target weight of each source; null sources and those
    missing from it weigh 0.  Without it a source of n rows weighs
    n ** (1 - evenness): 0 keeps the natural mix, 1 gives all sources the same
    weight, and null is a source like any other.  Every row is kept, repeated
    rows included, and slots are filled without gaps.  Which rows share a
    block is decided by a hash of all their columns, so it is random but
    repeatable.  Columns named mix_slot or mix_place are replaced.
    """
    spark = docs.sparkSession
    columns = [c for c in docs.columns if c not in ("mix_slot", "mix_place")]
    # Null has a lane of its own, apart from that of the empty name.
    lane = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    unhashed = (ArrayType, BinaryType, MapType, StructType, VariantType)
    hashed = [f.name for f in docs.schema if f.name in columns and not isinstance(f.dataType, unhashed)]
    buckets = max(1, docs.count() // BUCKET_ROWS)
    row = F.struct(*columns)
    spread = (
        docs.select(row.alias("row"), lane.alias("lane"), F.xxhash64(*hashed).alias("draw"))
        .withColumn("bucket", F.pmod("draw", F.lit(buckets)))
    )
    in_bucket = Window.partitionBy("lane", "bucket").orderBy("draw")
    before = Window.partitionBy("lane").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    held = spread.groupBy("lane", "bucket").agg(F.count("*").alias("rows"))
    sizes = held.groupBy("lane").agg(F.sum("rows").alias("rows"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow(F.col("rows").cast("double"), F.lit(1.0 - evenness)))
    else:
        given = spark.createDataFrame([("=" + s, float(w)) for s, w in weights.items()], "lane string, weight double")
        sizes = sizes.join(given, "lane", "left").withColumn("weight", F.coalesce("weight", F.lit(0.0)))

    # Each bucket gets the slots of the blocks that its rows belong to, so the rows are shuffled only once.
    offsets = held.withColumn("offset", F.coalesce(F.sum("rows").over(before), F.lit(0)))
    first, last = F.floor(F.col("offset") / block_rows), F.floor((F.col("offset") + F.col("rows") - 1) / block_rows)
    slots = (
        offsets.select("lane", "bucket", "offset", F.explode(F.sequence(first, last)).alias("block"))
        .join(block_slots(sizes, block_rows), ["lane", "block"])
        .groupBy("lane", "bucket", "offset")
        .agg(F.sort_array(F.collect_list(F.struct("block", "slot"))).getField("slot").alias("slots"))
    )
    ranked = spread.withColumn("rank", F.row_number().over(in_bucket)).join(slots, ["lane", "bucket"])
    rank = F.col("offset") + F.col("rank") - 1
    slot = F.get("slots", (F.floor(rank / block_rows) - first).cast("int"))
    return ranked.select("row.*", slot.alias("mix_slot"), (rank % block_rows).cast("int").alias("mix_place"))


def in_mixed_order(mixed: DataFrame, rows_per_part: int = 50_000) -> DataFrame:
    """The rows in mixed order without the order columns: parts follow one another, and each is sorted.

    There are as many parts as other shuffles have, more if they would hold over ``rows_per_part`` rows.
    """
    columns = [c for c in mixed.columns if c not in ("mix_slot", "mix_place")]
    slots = (mixed.agg(F.max("mix_slot")).first()[0] or 0) + 1
    usual = int(mixed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = min(slots, max(usual, -(-slots * BLOCK_ROWS // rows_per_part)))
    part = F.floor(F.col("mix_slot") * parts / slots).cast("int")
    return mixed.repartitionById(parts, part).sortWithinPartitions("mix_slot", "mix_place").select(*columns)
