"""Ranked search, spelling forms and resharding on small made-up rows, against brute force."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.llm import lexical_search, resharding, spelling

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_ranking(docs, items, k):
    counted = [(i, Counter(TERM.findall((t or "").translate(ASCII_LOWER)))) for i, t in docs]
    counted = [(i, c, sum(c.values())) for i, c in counted if c]
    documents, total = len(counted), sum(n for *_, n in counted)
    holding = Counter(t for _, c, _ in counted for t in c)
    words = defaultdict(set)
    for item, text in items:
        words[item] |= set(TERM.findall((text or "").translate(ASCII_LOWER)))
    best = {}
    for item, terms in words.items():
        scores = []
        for i, c, n in counted:
            m = 50 + 50 * n * documents // total
            score = sum(
                math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                for t in terms & c.keys()
            )
            if score:
                scores.append((-score, i))
        best |= {(item, rank): (i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return best


@pytest.fixture(scope="module")
def documents():
    draw = random.Random(2)
    words = [f"w{i}" for i in range(80)] + ["Été", "ÉTÉ", "日本", "don't"]
    texts = [None, "", "... --", "same text", "same text", "W1 w1 w2" * 3000]
    texts += [" ".join(draw.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=draw.randint(1, 200))) for _ in range(400)]
    return list(enumerate(texts))


def test_ranking_equals_brute_force(spark, documents):
    draw = random.Random(4)
    items = [(n, " ".join(f"w{draw.randint(0, 79)}" for _ in range(draw.randint(1, 30)))) for n in range(12)]
    items += [(20, None), (21, "unknown"), (22, "Same TEXT, don't"), (22, "w3"), (None, "ÉTÉ été")]
    found = lexical_search.rank_documents(
        spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id int, text string"), 7
    )
    assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in found.collect()} == brute_ranking(documents, items, 7)


def test_ranking_in_several_blocks_of_items(spark, documents, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", 64)
    items = [(n, f"w{n} w{n + 1} w{3 * n}") for n in range(10)]
    found = lexical_search.rank_documents(
        spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id int, text string"), 3
    )
    assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in found.collect()} == brute_ranking(documents, items, 3)


def test_short_vectors_are_ruled_out():
    draw = np.random.default_rng(6)
    weights = np.arange(1, 101)[::-1] * 100
    search = lexical_search.ItemSearch([np.arange(12)], weights, np.zeros(1), 5)
    total = 0
    for scale in (1_000_000, 300_000, 1_000):  # made-up vectors of 10 terms, bucket by bucket shorter
        terms = np.concatenate([np.sort(draw.choice(100, 10, replace=False)) for _ in range(500)])
        impacts = weights[terms] * draw.integers(1, scale, len(terms))
        lengths = np.sqrt((impacts.reshape(-1, 10).astype(float) ** 2).sum(1))
        order = np.argsort(-lengths)
        search.add(order + total, lengths[order], np.arange(501) * 10, terms.reshape(-1, 10)[order].ravel(), impacts.reshape(-1, 10)[order].ravel())
        total += 500
    assert search.scored < 0.5 * total
    assert (search.best[0][0] < 500).all()


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("symbols", [2, 8])
def test_spelling_forms_equal_brute_force(spark, symbols):
    draw = random.Random(symbols)
    counts = {}
    for _ in range(25):
        word = "".join(draw.choices("abcdefgàéÉß", k=draw.randint(4, 9)))
        counts[word] = draw.choice([5, 30, 30, 200, 5000])
        for _ in range(8):
            i = draw.randrange(len(word))
            word = word[:i] + draw.choice(["", "a", "é", "b" + word[i]]) + word[i + 1 :]
            if len(word) > 2:
                counts[word] = draw.choice([5, 5, 6, 30, 200])
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None
    expected = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        expected[word] = (form[word], root, counts[word], len(near[word]), counts.get(form[word]))
    found = spelling.spelling_forms(spark.createDataFrame(list(counts.items()), "word string, n long"), symbols=symbols)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found.collect()} == expected
    assert len({root for _, root, *_ in expected.values()}) < len(counts)


def test_vocabulary_of_whole_texts(spark):
    texts = [(None,), ("",), ("Straße straße STRAßE, Àbc àbc short",), ("straße1straße_" + "x" * 100_000,)]
    found = spelling.vocabulary(spark.createDataFrame(texts, "text string"), shortest=6, least=2).collect()
    assert [(r.word, r.n) for r in found] == [("straße", 5)]
    assert spelling.spelling_forms(spark.createDataFrame([], "word string, n long")).collect() == []


def test_flow_is_the_cheapest():
    draw = np.random.default_rng(0)
    for _ in range(100):
        sources, targets = draw.integers(1, 4, 2)
        supply = draw.multinomial(draw.integers(0, 7), np.ones(sources) / sources)
        room = draw.multinomial(supply.sum(), np.ones(targets) / targets)
        cost = draw.integers(0, 4, (sources, targets)).astype(float)
        flow = resharding.cheapest_flow(supply, room, cost)
        assert (flow.sum(1) == supply).all() and (flow.sum(0) == room).all() and (flow >= 0).all()
        units, places = np.repeat(np.arange(sources), supply), np.repeat(np.arange(targets), room)
        best = min(sum(cost[u, t] for u, t in zip(units, order, strict=True)) for order in itertools.permutations(places))
        assert (flow * cost).sum() == best


@pytest.fixture(scope="module")
def stored_files(spark, tmp_path_factory):
    """Three files of very different size, with null and repeated rows and columns named as the result's."""
    folder = str(tmp_path_factory.mktemp("files"))
    draw = random.Random(9)
    for number, rows in enumerate((900, 300, 20)):
        made = [(i, None if i % 50 == 0 else "é" * draw.randint(0, 400), "x", "y") for i in range(rows)]
        table = spark.createDataFrame(made + [made[1]] * 5, "doc_id long, text string, shard string, old string")
        table.coalesce(1).write.parquet(f"{folder}/{number}")
    return [f"{folder}/{number}" for number in range(3)]


@pytest.mark.parametrize("shards", [1, 2, 5])
def test_shards_are_even_complete_and_gapless(spark, stored_files, shards):
    table = spark.read.parquet(*stored_files)
    result = resharding.reshard_files(table, shards)
    rows = result.rows.select("*", resharding.row_size(F.col("text")).alias("size")).collect()
    assert Counter((r.doc_id, r.text, r.old) for r in rows) == Counter((r.doc_id, r.text, r.old) for r in table.collect())
    held = defaultdict(list)
    for r in rows:
        held[r.shard].append(r)
    assert sorted(held) == list(range(shards))
    sizes = [sum(r.size for r in rows) for rows in held.values()]
    assert max(sizes) - min(sizes) <= max(r.size for r in rows)
    assert all(sorted(r.slot for r in rows) == list(range(len(rows))) for rows in held.values())


def test_files_that_lose_nothing_stay(spark, stored_files):
    """Of three files for two shards, only the smallest and the surplus of the largest move."""
    size = F.sum(resharding.row_size(F.col("text"))).alias("size")
    sizes = sorted(spark.read.parquet(path).agg(size).first().size for path in stored_files)
    result = resharding.reshard_files(spark.read.parquet(*stored_files), 2)
    fewest = sizes[0] + sizes[2] - sum(sizes) // 2
    assert result.moved_bytes == pytest.approx(fewest, rel=0.01)
    assert result.rewritten_shards == 1
    assert {r.shard for r in spark.read.parquet(result.folder).select("shard").distinct().collect()} == {0, 1}
    assert spark.read.parquet(result.folder).count() < result.rows.count()
