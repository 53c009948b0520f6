"""Resharding by minimum-cost flow: even out stored shards while moving as few bytes as possible.

The files of a table are its old shards.  Each holds so many bytes, each new
shard has room for so many, and a byte costs nothing where it stays and
something where it moves.  The cheapest flow from the old shards to the new
ones says how many bytes go where.  Whole blocks of rows carry it out: a row
that is large beside a shard is a block of its own, the other rows of a shard
are spread over blocks by a hash.  Only shards that lose rows are written
anew; a shard that keeps all of its rows keeps its file, and rows that join it
get a file of their own.

The driver holds one entry for each block, whose number depends on the number
of shards and not on the data.  Rows are shuffled once.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.components import stored
from blotter.session import run_folder

#: Blocks in a new shard; a shard is filled to within about one of them.
BLOCKS = 400
FILE_BYTES = 256_000_000
ROW_OVERHEAD = 8


def row_size(text: Column) -> Column:
    """Bytes that a row counts for: those of its text in UTF-8 and a fixed overhead."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_OVERHEAD


def cheapest_flow(supply: np.ndarray, room: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Amounts to send from each source to each target at the least total cost, by successive shortest paths.

    All of ``supply`` is sent; ``room`` must be able to hold it.  ``cost`` has
    a row for each source and a column for each target.
    """
    flow = np.zeros(cost.shape, np.int64)
    supply, room = supply.astype(np.int64).copy(), room.astype(np.int64).copy()
    while supply.any():
        # Distances from any source with supply left; flow already sent may be taken back at its cost.
        # A node's predecessor changes only when its distance falls, so a path never turns back on itself.
        to_source, to_target = np.where(supply > 0, 0.0, np.inf), np.full(len(room), np.inf)
        via, came = np.full(len(supply), -1), np.full(len(room), -1)
        back = np.where(flow > 0, -cost, np.inf)
        while True:
            reach = to_source[:, None] + cost
            nearer = reach.min(0) < to_target - 1e-9
            to_target[nearer], came[nearer] = reach.min(0)[nearer], reach.argmin(0)[nearer]
            returned = to_target[None, :] + back
            better = returned.min(1) < to_source - 1e-9
            if not better.any():
                break
            to_source[better], via[better] = returned.min(1)[better], returned.argmin(1)[better]
        target = int(np.where(room > 0, to_target, np.inf).argmin())
        path, end = [], target
        while True:
            source = int(came[end])
            path.append((source, end))
            if via[source] < 0:
                break
            end = int(via[source])
            path.append((source, end))
        sent = min(supply[source], room[target], *(flow[s, t] for s, t in path[1::2]))
        for step, (s, t) in enumerate(path):
            flow[s, t] += -sent if step % 2 else sent
        supply[source] -= sent
        room[target] -= sent
    return flow


def deal_blocks(old: np.ndarray, sizes: np.ndarray, flow: np.ndarray) -> np.ndarray:
    """New shard of each block so that the blocks carry out ``flow``: the largest first, each to the widest gap."""
    placed = np.zeros(len(old), np.int64)
    missing = np.zeros(flow.shape[1])
    for shard in range(len(flow)):
        # What earlier shards brought too much or too little is made up for here.
        gaps = [(-(flow[shard, t] + missing[t]), t) for t in np.flatnonzero(flow[shard])]
        heapq.heapify(gaps)
        own = np.flatnonzero(old == shard)
        for block in own[np.argsort(-sizes[own], kind="stable")]:
            gap, t = gaps[0]
            placed[block] = t
            heapq.heapreplace(gaps, (gap + int(sizes[block]), t))
        for gap, t in gaps:
            missing[t] = -gap
    return placed


@dataclass
class Resharded:
    """``rows`` with their ``shard`` and gapless ``slot`` in it, and what it took to get there."""

    rows: DataFrame
    folder: str
    moved_bytes: int
    rewritten_shards: int


def reshard_files(table: DataFrame, shards: int, text_col: str = "text", blocks: int = BLOCKS) -> Resharded:
    """Spread a table read from Parquet files over ``shards`` shards of nearly equal size (see ``row_size``).

    The largest files become the first shards; the rows of files beyond
    ``shards`` all move.  Every row is kept, repeated rows and null texts
    included.  Rows that move, and those of shards that lose rows, are written
    to ``folder`` (one sub-folder a shard); all others stay in their files.
    Columns of the table named shard or slot are replaced.  An empty table
    gives no rows and writes nothing.
    """
    spark = table.sparkSession
    columns = [c for c in table.columns if c not in ("shard", "slot")]
    file, number = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    # A row's place in its file tells even repeated rows apart, and is the same whenever the file is read.
    rows = table.select(
        F.struct(*columns).alias("row"), file.alias("file"), row_size(F.col(text_col)).alias("size"),
        F.xxhash64(file, number).alias("draw"),
    )
    files = stored(rows.groupBy("file").agg(F.sum("size").alias("size")), "shard-sizes")
    total = files.agg(F.sum("size")).first()[0]
    if not total:
        return Resharded(table.select(*columns, F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot")), "", 0, 0)

    block_bytes = max(1, total // (shards * blocks))
    kept = files.orderBy(F.desc("size"), "file").limit(shards).toArrow()
    size = kept.column("size").to_numpy()
    old = pa.table({
        "file": kept.column("file"), "old": pa.array(range(len(size)), pa.int32()), "spread": pa.array(1 + size // block_bytes),
    })
    # The files beyond the last shard count as one more old shard, numbered ``shards``.
    rest = 1 + (total - int(size.sum())) // block_bytes
    large = F.col("size") > block_bytes
    in_block = (
        rows.join(F.broadcast(spark.createDataFrame(old)), "file", "left")
        .withColumns({"old": F.coalesce("old", F.lit(shards)), "large": large})
        .withColumn("part", F.when(large, F.col("draw")).otherwise(F.pmod("draw", F.coalesce("spread", F.lit(rest)))))
        .drop("file", "spread")
    )
    plan, moved, rewritten = _plan(in_block, shards, total)
    tasks = plan.column("task").to_numpy().max() + 1
    planned = in_block.join(F.broadcast(spark.createDataFrame(plan)), KEYS).drop("size")

    def numbered(part: DataFrame) -> DataFrame:
        order = Window.partitionBy("shard", "task", *KEYS).orderBy("draw")
        spread = part.repartitionById(int(tasks), F.col("task"))
        slot = (F.col("base") + F.row_number().over(order) - 1).alias("slot")
        return spread.select("row", "shard", slot).select("row.*", "shard", "slot")

    folder = run_folder(spark, "shards")
    written = numbered(planned.where("written"))
    written.write.partitionBy("shard").parquet(folder)
    found = spark.read.schema(written.schema).parquet(folder).select(*columns, "shard", "slot")
    if not all(plan.column("written").to_pylist()):
        found = found.union(numbered(planned.where("not written")))
    return Resharded(found, folder, moved, rewritten)


KEYS = ["old", "large", "part"]


def _plan(rows: DataFrame, shards: int, total: int) -> tuple[pa.Table, int, int]:
    """Where each block goes: its shard, first slot, writing task and whether it is written at all.

    Also the number of bytes that move and of shards written anew.
    """
    held = rows.groupBy(*KEYS).agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    found = held.toArrow().sort_by([(k, "ascending") for k in KEYS])
    old, size, count = (found.column(c).to_numpy() for c in ("old", "size", "rows"))

    supply = np.bincount(old, weights=size, minlength=shards + 1).astype(np.int64)
    room = total // shards + (np.arange(shards) < total % shards)
    cost = np.ones((shards + 1, shards))
    np.fill_diagonal(cost, 0)
    new = deal_blocks(old, size, cheapest_flow(supply, room, cost))

    stays = old == new
    loses = np.zeros(shards + 1, bool)
    loses[old[~stays]] = True
    # The blocks of a shard follow one another, and as many as fill a file go to one task.
    order = np.lexsort((~stays, new))
    first = np.searchsorted(new[order], new[order])
    slot, byte = (np.concatenate([[0], np.cumsum(x[order])]) for x in (count, size))
    base, place = np.empty(len(new), np.int64), np.empty(len(new), np.int64)
    base[order] = slot[:-1] - slot[first]
    place[order] = (byte[:-1] - byte[first]) // FILE_BYTES
    _, task = np.unique(new * (place.max() + 1) + place, return_inverse=True)
    plan = pa.table({
        **{k: found.column(k) for k in KEYS}, "shard": pa.array(new, pa.int32()), "base": base,
        "task": pa.array(task, pa.int32()), "written": pa.array(~stays | loses[new]),
    })
    return plan, int(size[~stays].sum()), int(loses[:shards].sum())
