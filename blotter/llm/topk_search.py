"""Exact top-k inner-product search with a table of distances to pivots.

For each candidate the distances to a few pivot vectors are known.  By the
triangle inequality the largest difference between a query's and a
candidate's distances to the same pivot is a lower bound of the distance
between the two, and so gives an upper bound of their inner product.
Candidates are evaluated in the order of these bounds until the next bound
cannot reach the query's k-th best score any more.

Queries and candidates travel as packed blocks.  Every query block meets
every candidate block once, in tasks that Spark spreads by lanes of candidate
blocks, so no task holds more than two blocks and the running best rows.  The
first lane is searched first; the k-th best score that a query reaches there
is what candidates of all other lanes have to beat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.components import stored

BLOCK_ROWS = 4096
PIVOTS = 64
STEP = 512
LANE_BLOCKS = 64  # candidate blocks in a lane of a large table
LANES = 16  # lanes of a small one
EXACT_IN_FLOAT = 2.0**53
RESULT = "query_id long, vec_id long, score long"
PACKED = "lane int, ids binary, vectors binary, near binary, floors binary"
UNREACHED = -(2**63)


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """Rows (vec_id, v) with every component x as floor(scale * x).

    Vectors that are null or hold a null, NaN or infinite component are left out.
    """
    v = F.col(vector_col).cast("array<double>")
    usable = v.isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.coalesce(usable, F.lit(False))).select(
        F.col(id_col).cast("long").alias("vec_id"), F.transform(v, lambda x: F.floor(x * scale).cast("long")).alias("v")
    )


def _pack(rows: DataFrame, pivots: np.ndarray, lanes: int) -> DataFrame:
    """Blocks of at most BLOCK_ROWS rows (vec_id, v, floor) with their distances to the pivots, each dealt to a lane.

    Shorter vectors are filled up with zeros.
    """
    dims = pivots.shape[1]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = 0
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                out = np.zeros((part.num_rows, dims), np.int64)
                lists = part.column("v")
                lengths = np.diff(lists.offsets.to_numpy())
                out[np.arange(dims) < lengths[:, None]] = lists.flatten().to_numpy()
                ids = part.column("vec_id").to_numpy().astype(np.int64)
                count += 1
                lane = int((ids[0] + count) % lanes)
                near = _distances(out.astype(np.float64), pivots)
                packed = [ids, out, near, part.column("floor").to_numpy()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lane], pa.int32()), *(pa.array([x.tobytes()]) for x in packed)], names=["lane", "ids", "vectors", "near", "floors"]
                )

    return rows.mapInArrow(pack, PACKED)


def best_in_block(queries, query_ids, near_queries, vectors, vector_ids, near_vectors, k, floors):
    """The k best candidates of one block for each query, as (query row, candidate id, score) arrays, and how many were evaluated.

    The ``near`` tables hold the distances to the pivots.  ``floors`` holds a
    score that each query has already reached k times; candidates below it
    are not evaluated.
    """
    wide = queries.astype(np.float64), vectors.astype(np.float64)
    limit = np.abs(wide[0]).max(initial=0) * np.abs(wide[1]).max(initial=0) * queries.shape[1]
    q, v = wide if limit < EXACT_IN_FLOAT else (queries, vectors)
    squares = [(x * x).sum(1) for x in wide]
    rows, ids, scores, evaluated = [], [], [], 0
    for i in range(len(q)):
        apart = np.abs(near_vectors - near_queries[i]).max(1, initial=0)
        # Half a unit of slack keeps rounding in the distances from hiding a candidate.
        bound = (squares[0][i] + squares[1] - apart * apart) * 0.5
        bound += 0.5 + 1e-9 * (squares[0][i] + squares[1])
        reached = float(floors[i])
        order = np.flatnonzero(bound >= reached)
        order = order[np.argsort(-bound[order])]
        best_scores, best_ids = np.zeros(0, np.int64), np.zeros(0, np.int64)
        step, at = STEP, 0
        while at < len(order) and bound[order[at]] >= reached:
            part = order[at : at + step]
            own = part[vector_ids[part] != query_ids[i]]
            evaluated += len(own)
            best_scores = np.concatenate([best_scores, (v[own] @ q[i]).astype(np.int64)])
            best_ids = np.concatenate([best_ids, vector_ids[own]])
            top = np.lexsort((best_ids, -best_scores))[:k]
            best_scores, best_ids = best_scores[top], best_ids[top]
            if len(top) == k:
                reached = max(reached, best_scores[-1])
            at, step = at + step, step * 2
        rows.append(np.full(len(best_ids), i))
        ids.append(best_ids)
        scores.append(best_scores)
    return np.concatenate(rows), np.concatenate(ids), np.concatenate(scores), evaluated


def _distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    square = (x * x).sum(1)[:, None] + (pivots * pivots).sum(1)[None, :] - 2 * x @ pivots.T
    return np.sqrt(np.maximum(square, 0))


def exact_top_k(
    vectors: DataFrame, k: int, is_query, id_col: str = "vec_id", vector_col: str = "embedding",
    scale: int = 1024, pivots: int = PIVOTS,
) -> DataFrame:
    """The k rows with the highest integer inner product for each query row.

    ``is_query`` is a condition on ``vec_id`` that picks the queries; every
    other row is a candidate, a query for other queries included.  Returns
    query_id, rank (from 1), vec_id and score, ties going to the smaller
    vec_id.  A query with fewer than k candidates gets all of them; an empty
    table gives no rows.  Vectors of different length count as filled up
    with zeros; see ``integer_vectors`` for those that take no part.
    """
    rows = stored(integer_vectors(vectors, id_col, vector_col, scale), "integer-vectors")
    count, dims = rows.agg(F.count("*"), F.max(F.size("v"))).first()
    lanes = max(LANES, count // (BLOCK_ROWS * LANE_BLOCKS))
    chosen = rows.orderBy(F.xxhash64("vec_id")).limit(pivots).collect()
    table = np.zeros((len(chosen), dims or 1))
    for row, picked in zip(table, chosen, strict=True):
        row[: len(picked.v)] = picked.v
    unreached = F.lit(UNREACHED).alias("floor")
    candidates = _pack(rows.select("*", unreached), table, lanes)
    asked = rows.where(is_query)

    def best(found: DataFrame) -> DataFrame:
        by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)

    first = stored(best(_search(candidates.where("lane = 0"), _pack(asked.select("*", unreached), table, 1), range(1), k)), "first-lane")
    reached = first.where(F.col("rank") == k).groupBy(F.col("query_id").alias("vec_id")).agg(F.min("score").alias("reached"))
    floors = asked.join(reached, "vec_id", "left").select("vec_id", "v", F.coalesce("reached", F.lit(UNREACHED)).alias("floor"))
    rest = _search(candidates.where("lane > 0"), _pack(floors, table, 1), range(1, lanes), k)
    return best(first.drop("rank").union(rest)).select("query_id", "rank", "vec_id", "score")


def _search(candidates: DataFrame, queries: DataFrame, lanes: range, k: int) -> DataFrame:
    """(query_id, vec_id, score) of the k best candidates of each block for each query; every query visits all ``lanes``."""
    kinds = {"ids": np.int64, "vectors": np.int64, "near": np.float64, "floors": np.int64}
    visiting = queries.select(
        F.explode(F.sequence(F.lit(lanes[0]), F.lit(lanes[-1]))).alias("lane"), *[F.col(c).alias(f"query_{c}") for c in kinds]
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                def block(name: str, kind=np.int64, row=row, batch=batch) -> np.ndarray:
                    return np.frombuffer(batch.column(name)[row].as_buffer(), kind)

                ids, query_ids = block("ids"), block("query_ids")
                shaped = [
                    block(side + name, kind).reshape(n, -1)
                    for side, n in (("query_", len(query_ids)), ("", len(ids))) for name, kind in (("vectors", np.int64), ("near", np.float64))
                ]
                at, found, scores, _ = best_in_block(shaped[0], query_ids, shaped[1], shaped[2], ids, shaped[3], k, block("query_floors"))
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[at]), pa.array(found), pa.array(scores)], names=["query_id", "vec_id", "score"])

    return candidates.drop("floors").join(visiting, "lane").mapInArrow(search, RESULT)
