"""Near-duplicate documents by the exact Jaccard similarity of their word shingles.

Documents with equal shingle sets form one class, which is compared once.
Two similar classes must share several shingles among the first few of each, in
an order that puts the corpus's most common shingles last; these shared
shingles define tiles of classes to compare, and a pair counts only if it meets
in several tiles.  Within a tile only classes of
matching size bands meet, and a hashed bitmap of each set bounds their
overlap from above.  What passes the bound is decided by intersecting the
sorted shingle arrays.

A tile is first compared with its most typical member, which joins large
groups of copies in linear time.  Only members of different components are
then compared with each other, in squares of limited size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrays import HASH_BYTES, shingle_hashes, slices
from blotter.llm.components import connected_components, stored

SHARED = 3  # tiles in which two similar classes meet at least
COMMON = 200_000  # shingles whose frequency is known to the order
LOCALLY_COMMON = 5
SHORT_BITS = 512
SQUARE = 2048
MEMBERS = 500
FILTER_BITS = 1 << 25


def shared_tiles(percent: int) -> int:
    """How many tiles two different sets with ``percent`` similarity share at least: SHARED, or fewer if they can overlap in less."""
    return SHARED if percent >= 100 else min(SHARED, -(-percent // (100 - percent)))


def common_shingles(docs: DataFrame, words: int) -> np.ndarray:
    """Hashes of the corpus's most frequent shingles, most frequent last; at most COMMON of them.

    All documents are counted, and a part of some thousand documents reports
    the shingles that are frequent in it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.compute.fill_null(batch.column("text"), "")
            for a, b in slices(texts, HASH_BYTES):
                if b > a:
                    found, n = np.unique(np.concatenate(shingle_hashes(texts.slice(a, b - a), words)), return_counts=True)
                    often = n >= LOCALLY_COMMON
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found[often].view(np.int64)), pa.array(n[often])], names=["shingle", "n"]
                    )

    top = (
        docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "shingle").limit(COMMON).toPandas()
    )
    return top["shingle"].to_numpy(np.int64).view(np.uint64)[::-1].copy()


def _sets(docs: DataFrame, words: int, percent: int, common: np.ndarray) -> DataFrame:
    """Per document: number of shingles, a digest and a bitmap of the set, its tile keys, and how common its shingles are."""
    order = np.argsort(common)
    ranked = common[order]
    share, tiles = percent / 100, shared_tiles(percent)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.compute.fill_null(batch.column("text"), "")
            for a, b in slices(texts, HASH_BYTES):
                sizes, digests, bits, keys, typical = [], [], [], [], []
                for found in shingle_hashes(texts.slice(a, b - a), words) if b > a else []:
                    n = len(found)
                    place = np.zeros(n, np.int64)
                    if len(ranked) and n:
                        at = np.minimum(np.searchsorted(ranked, found), len(ranked) - 1)
                        place = np.where(ranked[at] == found, order[at] + 1, 0)
                    first = n - int(np.ceil(share * n - 1e-9)) + tiles if n else 0
                    rare = found[np.argsort(place, kind="stable")[:first]]
                    sizes.append(n)
                    turned = found * np.uint64(0x9E3779B97F4A7C15)
                    digests.append((found.sum(dtype=np.uint64).tobytes() + ((turned ^ (turned >> np.uint64(29))) * found).sum(dtype=np.uint64).tobytes()))
                    bits.append(bitmap(found))
                    keys.append(rare.view(np.int64))
                    typical.append(float((place > 0).mean()) if n else 0.0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(a, b - a), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                     pa.array([x.tobytes() for x in bits], pa.binary()),
                     pa.array([folded(x, SHORT_BITS).tobytes() for x in bits], pa.binary()), pa.array(keys, pa.list_(pa.int64())), pa.array(typical, pa.float32())],
                    names=["id", "n", "digest", "bits", "short_bits", "keys", "typical"],
                )

    return docs.mapInArrow(describe, "id long, n long, digest binary, bits binary, short_bits binary, keys array<long>, typical float")


def bitmap(found: np.ndarray) -> np.ndarray:
    """Bits that tell whether an odd number of the set's hashes fall on them; two to four bits for each element.

    Every bit in which two bitmaps differ stands for at least one element
    that only one of the sets has, so few differing bits are needed for a
    large overlap.
    """
    width = max(SHORT_BITS, 2 << max(len(found) - 1, 0).bit_length())
    hits = np.bincount((found >> np.uint64(7)).astype(np.int64) % width, minlength=width)
    return np.packbits(hits & 1).view(np.uint64)


def folded(bits: np.ndarray, width: int) -> np.ndarray:
    """The narrower bitmap of the same set."""
    return np.bitwise_xor.reduce(bits.reshape(-1, width // 64), axis=0)


def _without_others(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``docs`` without most documents whose id is not in ``wanted``, so that a join with them moves little text.

    The ids mark a bit table of fixed size; a document stays if its bit is set.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    marked = wanted.select(F.shiftright(slot, 6).alias("word"), (slot % 64).cast("int").alias("bit"))
    words = marked.groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toPandas()
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    table = docs.sparkSession.sparkContext.broadcast(np.unpackbits(table.view(np.uint8), bitorder="little").view(bool))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(table.value[batch.column("slot").to_numpy()])).select(["id", "text"])

    return docs.select("id", "text", slot.alias("slot")).mapInArrow(keep, "id long, text string")


def most_overlap(sizes_a, sizes_b, bits_a, bits_b):
    """Upper bound of the overlap of sets, from their sizes and differing bitmap bits."""
    apart = np.bitwise_count(bits_a ^ bits_b).sum(-1, dtype=np.int64)
    return np.minimum((sizes_a + sizes_b - apart) // 2, np.minimum(sizes_a, sizes_b))


def _similar(overlap, sizes_a, sizes_b, percent: int):
    return 100 * overlap >= percent * (sizes_a + sizes_b - overlap)


def _within_bounds(pairs: DataFrame, shapes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that can be similar by their sizes and bitmaps; ``pairs`` is a stored table."""

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for size_a, size_b, a, b in zip(*(batch.column(c).to_pylist() for c in ("a_n", "b_n", "a_bits", "b_bits")), strict=True):
                width = 8 * min(len(a), len(b))
                apart = [folded(np.frombuffer(x, np.uint64), width) for x in (a, b)]
                kept.append(bool(_similar(most_overlap(size_a, size_b, *apart), size_a, size_b, percent)))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    needed = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    shapes = shapes.join(needed, "id", "left_semi").dropDuplicates(["id"])
    sides = [shapes.select(F.col("id").alias(s), F.col("n").alias(f"{s}_n"), F.col("bits").alias(f"{s}_bits")) for s in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").mapInArrow(bound, "a long, b long")


def _verified(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) that are similar by their sorted shingle arrays.

    Pairs of one neighbourhood are compared in one place, so each text moves
    there once however many pairs it is in.  A neighbourhood of more than
    about MEMBERS documents is cut into squares of that size.
    """
    pairs = stored(pairs, "pairs")
    both = pairs.union(pairs.select("b", "a"))
    area = both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.min("a")).alias("area"))
    sides = [area.select(F.col("id").alias(s), F.col("area").alias(f"area_{s}")) for s in "ab"]
    placed = pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", F.least("area_a", "area_b").alias("area"))
    members = placed.select("area", F.explode(F.array("a", "b")).alias("id")).distinct().groupBy("area").count()
    parts = F.ceil(F.col("count") / MEMBERS)
    squares = stored(placed.join(members, "area").select(
        "a", "b", "area", F.pmod(F.xxhash64("a"), parts).alias("row"), F.pmod(F.xxhash64("b"), parts).alias("col")
    ), "squares")
    square = ["area", "row", "col"]
    needed = squares.select(F.explode(F.array("a", "b")).alias("id"), *square).distinct()
    texts = _without_others(docs.where("text is not null"), needed).join(needed, "id")
    rows = texts.select(*square, F.lit(0).alias("role"), F.col("id").alias("a"), F.lit(0).cast("long").alias("b"), "text").union(
        squares.select(*square, F.lit(1), "a", "b", F.lit(""))
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        before = 1
        for batch in batches:
            for start, end in slices(batch.column("text"), HASH_BYTES):
                part, kept = batch.slice(start, end - start), []
                found = shingle_hashes(part.column("text"), words) if end > start else []
                for role, a, b, own in zip(*(part.column(c).to_pylist() for c in ("role", "a", "b")), found, strict=True):
                    if role < before:  # the texts of the next square begin
                        held.clear()
                    before = role
                    if role == 0:
                        held[a] = own
                    kept.append(role == 1 and _same(held[a], held[b], percent))
                yield part.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return (
        rows.repartition(*square).sortWithinPartitions(*square, "role")
        .select("role", "a", "b", "text").mapInArrow(verify, "a long, b long")
    )


def _same(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = np.concatenate([a, b])
    both.sort()
    return bool(_similar(int((both[1:] == both[:-1]).sum()), len(a), len(b), percent))


def _squares(tiles: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components within each tile that pass the bounds of their sizes and short bitmaps, once for each tile.

    ``tiles`` has key, id, n, bits and component, and of each tile its largest
    component (main), that one's members (mains) and the number of others.  A
    large tile is cut into groups of about SQUARE members.  Groups of others
    meet all groups, but those of the largest component (numbered below 0)
    never meet each other, so a few others cost little in a tile of any size.
    """
    whole, main = F.col("mains") + F.col("others") <= SQUARE, F.col("component") == F.col("main")
    groups, main_groups = (F.ceil(F.col(c) / SQUARE).cast("int") for c in ("others", "mains"))
    drawn = F.xxhash64("id")
    own = F.when(whole, 0).when(main, -1 - F.pmod(drawn, main_groups)).otherwise(F.pmod(drawn, groups)).cast("int")
    met = F.when(whole, F.array(F.lit(0))).otherwise(F.sequence(F.when(main, 0).otherwise(-main_groups), groups - 1))
    dealt = tiles.withColumn("own", own).withColumn("other", F.explode(met)).select(
        "key", F.least("own", "other").alias("row"), F.greatest("own", "other").alias("col"), "own", "id", "n", "bits", "component"
    )

    def found_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(c).to_numpy() for c in ("key", "row", "col")])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
            marks = [0, *cuts.tolist(), batch.num_rows]
            if held and any(held[-1].column(c)[-1].as_py() != batch.column(c)[0].as_py() for c in ("key", "row", "col")):
                yield from _pairs_in_square(held, percent)
                held = []
            for a, b in zip(marks[:-1], marks[1:], strict=True):
                held.append(batch.slice(a, b - a))
                if b < batch.num_rows:
                    yield from _pairs_in_square(held, percent)
                    held = []
        if held:
            yield from _pairs_in_square(held, percent)

    return (
        dealt.repartition("key", "row", "col").sortWithinPartitions("key", "row", "col")
        .mapInArrow(found_in, "a long, b long")
    )


def _pairs_in_square(batches: list[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(batches)
    ids, sizes, components, own = (table[c].to_numpy() for c in ("id", "n", "component", "own"))
    within = table["row"][0] == table["col"][0]  # members of one group are compared only here
    if len(ids) < 2 or (components == components[0]).all():
        return
    bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint64).reshape(len(ids), -1)
    order = np.argsort(sizes, kind="stable")
    ids, sizes, components, own, bits = ids[order], sizes[order], components[order], own[order], bits[order]
    # A partner has at most this many shingles.
    last = np.searchsorted(sizes, sizes * 100 // percent, "right")
    for i in range(len(ids) - 1):
        near = slice(i + 1, last[i])
        passed = _similar(most_overlap(sizes[i], sizes[near], bits[i], bits[near]), sizes[i], sizes[near], percent)
        found = ids[near][passed & (components[near] != components[i]) & (within | (own[near] != own[i]))]
        if len(found):
            a, b = np.minimum(found, ids[i]), np.maximum(found, ids[i])
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    Two documents link when their sets of ``words``-word shingles overlap in
    at least ``percent`` % of their union; a component holds all documents
    reachable over links and is named after its smallest id.  Every link is
    found.  Documents without words link with nothing.  Rows without an id
    are left out, since nothing can refer to them; rows that repeat an id and
    text give repeated result rows.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = stored(_sets(texts, words, percent, common_shingles(texts, words)), "shingle-sets")
    classes = described.where("n > 0").groupBy("digest", "n").agg(
        F.min("id").alias("id"), F.first("keys").alias("keys"), F.first("typical").alias("typical")
    )
    # Tiles are counted before their members are looked up, so a shingle of very many classes is no single task's work.
    keyed = classes.select("id", "typical", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("count"), F.max(F.struct("typical", -F.col("id"))).alias("centre"))
    shared = stored(shared.where("count > 1").select("key", "count", (-F.col("centre.col2")).alias("centre")), "shared-shingles")
    tiles = stored(keyed.select("key", "id").join(shared, "key"), "tiles")

    shapes = described.select("id", "n", "bits")
    short = described.select("id", "n", F.col("short_bits").alias("bits"))

    def possible(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b), given once for each tile, that meet in enough tiles and pass the bounds."""
        often = pairs.groupBy("a", "b").count().where(F.col("count") >= shared_tiles(percent)).select("a", "b")
        return _within_bounds(stored(_within_bounds(stored(often, "pairs"), short, percent), "near-pairs"), shapes, percent)

    # Most tiles of a group of near copies have the same centre, which joins the group in one step.
    spokes = stored(possible(tiles.where("id != centre").select(F.col("id").alias("a"), F.col("centre").alias("b"))), "spokes")
    links = stored(_verified(spokes.groupBy("a").agg(F.min("b").alias("b")), texts, words, percent), "links")
    found = stored(connected_components(links), "components")
    joined = stored(tiles.join(found, F.col("id") == F.col("node"), "left").select(
        "key", "id", F.coalesce("component", "id").alias("component")
    ), "joined-tiles")
    parts = joined.groupBy("key", "component").count()
    largest = parts.groupBy("key").agg(F.max(F.struct("count", "component")).alias("most"), F.sum("count").alias("all"))
    still_open = stored(largest.where("most.count < all").select(
        "key", F.col("most.component").alias("main"), F.col("most.count").alias("mains"), (F.col("all") - F.col("most.count")).alias("others")
    ), "open-tiles")
    mixed = stored(joined.join(still_open, "key"), "open-members")
    # A tile of two is a pair as it is.
    pair = F.col("mains") + F.col("others") == 2
    two = mixed.where(pair).groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("b")).select("a", "b")
    left = possible(_squares(mixed.where(~pair).join(short.dropDuplicates(["id"]), "id"), percent).union(two))
    more = _verified(left, texts, words, percent)
    component = connected_components(links.union(more))

    first = described.where("n > 0").groupBy("digest", "n").agg(F.min("id").alias("first"))
    named = first.join(component, F.col("first") == F.col("node"), "left").select(
        "digest", F.col("n").alias("size"), F.coalesce("component", "first").alias("component_id")
    )
    same = (described["digest"] == named["digest"]) & (described["n"] == named["size"])
    return described.join(named, same, "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )
