"""Exact ranked search for a set of items over all documents, with documents in buckets by vector length.

A document's impact vector holds, for each term of the items, the term's
contribution to a score.  A score is the sum of a vector's entries at an
item's terms, so it is at most the square root of the number of terms times
the vector's length.  The vectors are stored from the longest to the
shortest.  The longest ones are searched first; the k-th best scores found
there rule out whole buckets of shorter vectors.  Inside a bucket each
document's score is bounded by its entries at the item's heaviest terms, by
the length of what remains of its vector and by the largest entries that the
bucket holds at the other terms.  A few terms at a time are added, and only
documents that can still rank go on.
All scores are exact 64-bit integers.

Items are searched in blocks of bounded size, so neither the driver nor a
task ever holds more than one block of them; the documents stay spread.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.arrays import HASH_BYTES, slices, word_hashes
from blotter.llm.components import stored

ITEM_BYTES = 4_000_000
#: Share of the vectors in the first search, the second and so on; each tells the next which scores to beat.
LONGEST_SHARES = (1 / 256, 1 / 16, 1.0)
#: Terms of an item, heaviest first, that are added to the scores before the bounds are tested again.
FOCUS = 6
NO_ID = -(2**63)  # stands for a null id inside a search, and sorts first as nulls do

# Terms are runs of ASCII letters, digits and all characters beyond ASCII.
_NO_TERM = np.ones(256, bool)
_NO_TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def _terms_of(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(term hashes, offsets) of one group of texts after another; a null has no terms."""
    filled = texts.fill_null("")
    for a, b in slices(filled, HASH_BYTES):
        yield word_hashes(filled.slice(a, b - a), _NO_TERM)


def item_terms(items: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """(item, terms): the distinct terms, as hashes, of all rows of each item."""

    @F.arrow_udf("array<long>")
    def distinct(texts: pa.Array) -> pa.Array:
        found = []
        for hashes, offsets in _terms_of(texts):
            found += [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        return pa.array(found, pa.list_(pa.int64()))

    terms = items.select(F.col(item_col).alias("item"), F.explode(distinct(F.col(text_col))).alias("term")).distinct()
    return terms.groupBy("item").agg(F.collect_list("term").alias("terms"))


def term_counts(text: Column, known: np.ndarray) -> Column:
    """Struct of ``n``, the number of terms in ``text``, and how often it holds each of the ``known`` ones.

    ``known`` is a sorted array of term hashes; ``terms`` holds places in it.
    """

    @F.arrow_udf("struct<n:long,terms:array<int>,counts:array<int>>")
    def counted(texts: pa.Array) -> pa.Array:
        lengths, starts, terms, counts = [], [np.zeros(1, np.int64)], [], []
        for hashes, offsets in _terms_of(texts):
            lengths.append(np.diff(offsets))
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            hit = np.flatnonzero(known[at] == hashes)
            text_of = np.searchsorted(offsets, hit, side="right") - 1
            pairs, tf = np.unique(text_of * len(known) + at[hit], return_counts=True)
            starts.append(np.searchsorted(pairs, np.arange(1, len(offsets)) * len(known)) + starts[-1][-1])
            terms.append(pairs % len(known))
            counts.append(tf)
        start = pa.array(np.concatenate(starts), pa.int32())
        held = [pa.ListArray.from_arrays(start, pa.array(np.concatenate(x), pa.int32())) for x in (terms, counts)]
        return pa.StructArray.from_arrays([pa.array(np.concatenate(lengths), pa.int64()), *held], ["n", "terms", "counts"])

    return counted(text)


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of ``documents`` documents hold; 0 for one that nearly all hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _impacts(weights: np.ndarray, terms: Column, counts: Column, size_factor: Column) -> Column:
    """A document's contribution to a score for each of its ``terms``, and the length of that vector."""

    @F.arrow_udf("struct<impacts:array<long>,length:double>")
    def computed(terms: pa.Array, counts: pa.Array, size_factor: pa.Array) -> pa.Array:
        sizes = np.diff(terms.offsets.to_numpy())
        term, tf = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
        m = np.repeat(size_factor.to_numpy(), sizes)
        impact = weights[term] * ((1_000_000_000 * tf) // (1000 * tf + 20 * m))
        at = np.concatenate([[0], np.cumsum(sizes)])
        squares = np.concatenate([[0.0], np.cumsum(impact.astype(np.float64) ** 2)])
        lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(impact))
        length = np.sqrt(np.maximum(squares[at[1:]] - squares[at[:-1]], 0) + squares[-1] * 1e-12)
        return pa.StructArray.from_arrays([lists, pa.array(length)], ["impacts", "length"])

    return computed(terms, counts, size_factor)


class ItemSearch:
    """The running k best documents of each item over buckets of vectors that come longest first."""

    def __init__(self, item_terms: list[np.ndarray], weights: np.ndarray, floors: np.ndarray, k: int):
        # The heaviest terms first: they say most about a score.
        self.items = [t[np.argsort(-weights[t], kind="stable")] for t in item_terms]
        self.roots = np.sqrt([len(t) for t in self.items])
        self.weights, self.k = weights, k
        self.floors = floors.astype(np.float64)
        self.best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.scored = 0

    def add(self, ids: np.ndarray, lengths: np.ndarray, starts: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> None:
        """Search one bucket: ``ids`` and vector ``lengths``, and each vector's entries from ``starts`` on."""
        long = lengths.max(initial=0)
        alive = np.flatnonzero(self.roots * long * (1 + 1e-9) + 1 >= self.floors)
        if not len(alive):
            return
        doc = np.repeat(np.arange(len(ids)), np.diff(starts))
        order = np.argsort(terms, kind="stable")
        doc, value = doc[order], impacts[order]
        present, first = np.unique(terms[order], return_index=True)
        largest = np.zeros(len(self.weights), np.int64)
        largest[present] = np.maximum.reduceat(value, first)
        at = np.searchsorted(terms[order], np.arange(len(self.weights) + 1))
        squares = lengths**2
        for i in alive:
            item = self.items[i]
            if largest[item].sum() < self.floors[i]:
                continue
            score, seen, able = np.zeros(len(ids), np.int64), np.zeros(len(ids)), np.arange(len(ids))
            for start in range(0, len(item), FOCUS):
                for t in item[start : start + FOCUS]:
                    held = slice(at[t], at[t + 1])
                    score[doc[held]] += value[held]
                    seen[doc[held]] += value[held].astype(np.float64) ** 2
                rest = item[start + FOCUS :]
                left = np.sqrt(len(rest) * np.maximum(squares[able] - seen[able], 0)) * (1 + 1e-9) + 1e-6 * lengths[able]
                able = able[score[able] + np.minimum(left, largest[rest].sum()) >= self.floors[i]]
                if not len(able):
                    break
            self.scored += len(able)
            self._keep(i, ids, score, able[score[able] > 0])

    def _keep(self, i: int, ids: np.ndarray, score: np.ndarray, rows: np.ndarray) -> None:
        if not len(rows):
            return
        old = self.best.get(i, (ids[:0], score[:0]))
        all_ids, all_scores = np.concatenate([old[0], ids[rows]]), np.concatenate([old[1], score[rows]])
        top = np.lexsort((all_ids, -all_scores))[: self.k]
        self.best[i] = all_ids[top], all_scores[top]
        if len(top) == self.k:
            self.floors[i] = max(self.floors[i], all_scores[top[-1]])


def _search(vectors: DataFrame, item_terms: list[np.ndarray], weights: np.ndarray, floors: np.ndarray, k: int) -> DataFrame:
    """(place, doc_id, score) of documents that can be among the k best of the item at ``place``, all those that are included."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ItemSearch(item_terms, weights, floors, k)
        for batch in batches:
            terms, impacts = batch.column("terms"), batch.column("impacts")
            starts = terms.offsets.to_numpy().astype(np.int64)
            found.add(
                batch.column("doc_id").to_numpy(), batch.column("length").to_numpy(), starts - starts[0],
                terms.flatten().to_numpy(), impacts.flatten().to_numpy(),
            )
        for place, (ids, scores) in found.best.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), place, np.int32)), pa.array(ids), pa.array(scores)], names=["place", "doc_id", "score"]
            )

    return vectors.select("doc_id", "length", "terms", "impacts").mapInArrow(search, "place int, doc_id long, score long")


def _best(found: DataFrame, k: int) -> DataFrame:
    by_score = Window.partitionBy("place").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)


def _rank_block(docs: DataFrame, item_terms: list[np.ndarray], k: int) -> DataFrame | None:
    """(place, rank, doc_id, score) for one block of items, whose terms are given as hashes; None without documents."""
    known = np.unique(np.concatenate(item_terms))
    counted = docs.select("doc_id", term_counts(F.col("text"), known).alias("c")).select("doc_id", "c.*").where("n > 0")
    counts = stored(counted, "term-counts")
    documents, terms = counts.agg(F.count("*"), F.sum("n")).first()
    if not documents:
        return None
    holding = np.zeros(len(known), np.int64)
    for row in counts.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow().to_pylist():
        holding[row["term"]] = row["count"]
    weights = np.array([term_weight(documents, int(h)) for h in holding], np.int64)

    # Decimals, as the product of document length and corpus size can exceed 64 bits.
    size_factor = F.expr(f"50L + (cast(n AS decimal(18,0)) * cast({50 * documents} AS decimal(19,0))) div cast({terms} AS decimal(19,0))")
    vectors = counts.where(F.size("terms") > 0).select("doc_id", "terms", _impacts(weights, F.col("terms"), F.col("counts"), size_factor).alias("v"))
    vectors = vectors.select("doc_id", "terms", "v.*")
    vectors = stored(vectors.repartitionByRange(F.desc("length")).sortWithinPartitions(F.desc("length")), "impact-vectors")

    places = [np.searchsorted(known, t) for t in item_terms]
    cuts = vectors.agg(F.percentile_approx("length", [1 - s for s in LONGEST_SHARES], 10_000)).first()[0]
    if cuts is None:
        return None
    floors, found, above = np.zeros(len(places)), None, None
    for cut in [*cuts[:-1], None]:
        bucket = vectors if above is None else vectors.where(F.col("length") < above)
        bucket = bucket if cut is None else bucket.where(F.col("length") >= cut)
        more = _search(bucket, places, weights, floors, k)
        found = stored(_best(more if found is None else found.select("place", "doc_id", "score").union(more), k), "ranked")
        for row in found.where(F.col("rank") == k).select("place", "score").toArrow().to_pylist():
            floors[row["place"]] = row["score"]
        above = cut
    return found


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """The k documents with the highest scores above 0 for each item: item_id, rank (from 1), doc_id and score.

    Equal scores rank by the smaller document id, null first.  Every row of
    ``docs`` is a document of its own.  Rows with the same item id, null
    included, are one item with the terms of all of them.  Null and empty
    texts have no terms and match nothing; empty tables give no rows.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col(text_col).alias("text"))
    terms = stored(item_terms(items, item_col, item_text_col), "item-terms")
    blocks = 1 + (terms.agg(F.sum(F.size("terms"))).first()[0] or 0) * 8 // ITEM_BYTES
    item_type = terms.schema["item"].dataType.simpleString()
    out = spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")
    for block in range(blocks):
        chosen = terms.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toArrow()
        if not chosen.num_rows:
            continue
        hashes = [np.array(t, np.int64).view(np.uint64) for t in chosen.column("terms").to_pylist()]
        ranked = _rank_block(docs, hashes, k)
        if ranked is not None:
            named = pa.table({"place": pa.array(range(chosen.num_rows), pa.int32()), "item_id": chosen.column("item")})
            known_id = F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id")
            out = out.union(ranked.join(spark.createDataFrame(named), "place").select("item_id", "rank", known_id, "score"))
    return out
