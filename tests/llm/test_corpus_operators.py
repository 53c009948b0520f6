"""Corpus operators on small made-up rows, against brute force, exact round trips and known answers."""

from __future__ import annotations

import io
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from blotter.llm import (
    jaccard_join, language, mixing, personal_data, quality_rules, sentencepieces, topk_search, toxicity, url_filter, warc,
)
from blotter.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, extra string"


def docs_of(spark, texts, sources=None):
    """Documents with a further column whose name an operator could use itself."""
    sources = sources or ["a"] * len(texts)
    return spark.createDataFrame([(i, t, s, "x") for i, (t, s) in enumerate(zip(texts, sources, strict=True))], DOCS)


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def made_up_texts(n=60, seed=3):
    draw = random.Random(seed)
    alphabet = "ab  \n01é▁日😀zthe.=\x00"
    return ["", " ", "▁", "a" * 500, " " * 40, "<s> <0x41>", *("".join(draw.choices(alphabet, k=draw.randint(0, 300))) for _ in range(n))]


def test_token_ids_equal_the_library_and_decode_back(spark, model_path):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    vocabulary = sentencepieces.load_vocabulary(model_path)
    texts = [*made_up_texts(), None]
    ids = docs_of(spark, texts).withColumn("ids", sentencepieces.token_ids(F.col("text"), vocabulary))
    rows = ids.withColumn("back", sentencepieces.decoded_text(F.col("ids"), vocabulary)).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        assert row.ids == library.encode(text or "")
        assert row.back == library.decode(row.ids)


def test_decoding_arbitrary_ids_equals_the_library(model_path):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    vocabulary = sentencepieces.load_vocabulary(model_path)
    draw = random.Random(5)
    for _ in range(500):
        ids = [draw.choice([draw.randint(0, 262), draw.randint(0, 31_999)]) for _ in range(draw.randint(0, 10))]
        assert sentencepieces.decode_ids(ids, vocabulary) == library.decode(ids)


def brute_components(texts, words, percent):
    sets = {}
    for i, text in enumerate(texts):
        found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()
    component = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = {i: low if c == high else c for i, c in component.items()}
    return {i: (len(sets[i]), component[i]) for i in sets}


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_find_every_link(spark, words, percent):
    draw = random.Random(7)
    vocabulary = [f"w{i}" for i in range(60)]
    texts = [None, "", "one", "ONE", "one two", "one  two"]
    for _ in range(8):
        base = draw.choices(vocabulary, k=draw.randint(20, 120))
        for _ in range(8):
            copy = list(base)
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            texts.append(" ".join(copy))
    found = jaccard_join.near_duplicates(docs_of(spark, texts), words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_components(texts, words, percent)


def test_members_of_a_cut_tile_meet_once(spark, monkeypatch):
    # A tile whose largest component has 20 members, with 9 others in two components.
    monkeypatch.setattr(jaccard_join, "SQUARE", 4)
    component = {i: 0 if i < 20 else 20 + i % 2 for i in range(29)}
    bits = bytes(jaccard_join.SHORT_BITS // 8)
    tile = spark.createDataFrame(
        [(5, i, 10, bytearray(bits), c, 0, 20, 9) for i, c in component.items()],
        "key long, id long, n long, bits binary, component long, main long, mains long, others long",
    )
    met = Counter((r.a, r.b) for r in jaccard_join._squares(tile, 80).collect())
    assert met == Counter((a, b) for a, b in itertools.combinations(component, 2) if component[a] != component[b])


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**dict.fromkeys(range(10, 41), 10), **dict.fromkeys(range(100, 160), 100)}


def test_top_k_equals_brute_force_with_ties_and_unusable_vectors(spark):
    draw = np.random.default_rng(1)
    vectors = [draw.integers(-2, 3, 4).astype(float).tolist() for _ in range(60)]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(60, None), (61, [1.0, None]), (62, [float("nan")] * 4)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = topk_search.exact_top_k(table, 5, F.col("vec_id") % 10 == 0, scale=1).collect()
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found}
    scores = np.array(vectors) @ np.array(vectors).T
    for q in range(0, 60, 10):
        best = sorted((-scores[q][i], i) for i in range(60) if i != q)[:5]
        assert [got[q, n] for n in range(1, 6)] == [(i, -s) for s, i in best]
    assert len(got) == 30
    assert topk_search.exact_top_k(table.where("false"), 5, F.col("vec_id") == 0).count() == 0


def slots_of(blocks, weights, stretch):
    """The source of every slot; each source's blocks must follow one another."""
    order, done = [], [0] * len(blocks)
    for lanes, numbers, start in mixing.schedule(np.array(blocks), np.array(weights, float), stretch):
        assert start == len(order)
        for lane, number in zip(lanes.tolist(), numbers.tolist(), strict=True):
            assert number == done[lane]
            done[lane] += 1
            order.append(lane)
    assert done == list(blocks)
    return np.array(order)


def test_fair_schedule_stays_within_one_block():
    blocks, weights = [500, 170, 90, 40], [0.5, 0.25, 0.15, 0.1]
    order = slots_of(blocks, weights, 100)
    assert len(order) == sum(blocks)
    ran = [0] * 4
    for slot in range(300):
        ran[order[slot]] += 1
        assert all(abs(r - w * (slot + 1)) < 1 + 1e-9 for r, w in zip(ran, weights, strict=True))


@pytest.mark.parametrize("weights", [[1, 1, 1], [1, 1, 1, 4000], [2**0.5, 1, 0.3, 0.0007]])
def test_fair_schedule_does_not_drift(weights):
    share = np.array(weights) / sum(weights)
    order = slots_of(np.ceil(share * 60_000).astype(int).tolist(), weights, 1000)[:59_000]
    for lane, part in enumerate(share):
        assert np.abs(np.cumsum(order == lane) - part * np.arange(1, len(order) + 1)).max() < 1 + 1e-6


def test_every_source_keeps_its_own_weight(spark):
    sources = [f"s{i}" for i in range(700) for _ in range(4)] + ["rare"] * 2
    docs = docs_of(spark, ["a"] * len(sources), sources)
    first = mixing.mix_sources(docs, weights={"rare": 9.0, "s0": 1.0}, block_rows=1).where("mix_slot < 6").collect()
    assert sorted(r.source for r in first) == ["rare", "rare", "s0", "s0", "s0", "s0"]
    even = mixing.mix_sources(docs.where("source != 'rare'"), block_rows=1)
    assert even.where("mix_slot < 700").select("source").distinct().count() == 700


def test_mixing_keeps_every_row(spark):
    docs = docs_of(spark, [None, "a", "a"] * 40, [None, "s", "t"] * 40)
    mixed = mixing.mix_sources(docs, block_rows=4)
    assert sorted(map(str, mixed.select(*docs.columns).collect())) == sorted(map(str, docs.collect()))
    assert mixing.in_mixed_order(mixed).columns == docs.columns
    assert mixing.mix_sources(docs.where("false")).count() == 0


def test_archives_round_trip_and_reject_damage():
    records = [warc.record(f"urn:{i}", "http://a.example/", b"<p>" * i, None, 3 * i, __import__("hashlib").sha256(b"<p>" * i).hexdigest()) for i in range(50)]
    out = io.BytesIO()
    assert warc.write_archive(out, iter(records)) == 50
    assert [r["payload"] for r in warc.read_archive(io.BytesIO(out.getvalue()))] == [b"<p>" * i for i in range(50)]
    with pytest.raises(warc.BadArchive):
        list(warc.read_archive(io.BytesIO(out.getvalue()[:-3])))
    with pytest.raises(warc.BadArchive):
        warc.parse_record(records[9].replace(b"<p>", b"<q>"))


def test_repeated_pages_refer_to_the_smallest_id(spark, scratch):
    html = ["x" * 200, None, "x" * 200, "short", "short", "x" * 200]
    pages = spark.createDataFrame([(i + 5, "http://a.example", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    written = warc.write_archives(warc.page_records(pages, "page_id", "url", "html"), scratch).collect()
    read = warc.read_archives(spark.createDataFrame(written)).collect()
    assert {r.record_id: r.refers_to for r in read if r.record_type == "revisit"} == {"urn:page:7": "urn:page:5", "urn:page:10": "urn:page:5"}
    assert sorted(r.payload_bytes for r in read) == [0, 5, 5, 200, 200, 200]


def test_url_rules_and_host(spark):
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/")]
    urls = ["http://A.Example.NET/en/1?q", "http://b.example.net/de", "http://notexample.net/en/", "ftp:nothing", None, "x://h?a/b"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    found = url_filter.judge_urls(pages, rules).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in found] == [
        ("a.example.net", "/en/1", "example.net/en/"), ("b.example.net", "/de", "net/"), ("notexample.net", "/en/", "net/"),
        ("", "", None), ("", "", None), ("h", "", None),
    ]
    assert {r.verdict for r in found} <= {"allow", "block"}


@pytest.mark.parametrize("learned", [1_000, 30_000])
def test_url_models_tell_new_urls_apart_however_many_they_learned(spark, learned, monkeypatch):
    """Made-up hosts of two kinds: words of plain syllables, and bait words with digits; most names are new each time."""
    monkeypatch.setattr(url_filter, "BLOCK_TEXTS", 1_000)
    draw = random.Random(learned)

    def url(bad, zone):
        name = "".join(draw.choices(["win", "bet", "x7", "777", "pill", "-"] if bad else ["the", "ran", "lo", "mi", "ster", "-"], k=5))
        return f"http://{name}{draw.randint(0, 999)}.{zone}/{draw.randint(0, 10**6)}"

    rows = [(i, url(i % 2, "good" if i % 2 == 0 else "bad")) for i in range(learned)]
    rows += [(-1 - i, url(i % 2, "new")) for i in range(1_000)]
    found = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), [("allow", "good", "/"), ("block", "bad", "/")])
    new = found.where("page_id < 0").collect()
    right = sum((r.verdict == "block") == ((-1 - r.page_id) % 2 == 1) for r in new)
    assert len(new) == 1_000 and right > 970


def test_pivots_rule_out_most_candidates_of_other_clusters():
    """Made-up vectors of equal length in 40 tight clusters: bounds leave little but the query's own cluster."""
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(40, 16))
    vectors = np.repeat(centres / np.linalg.norm(centres, axis=1)[:, None], 100, axis=0) + draw.normal(size=(4000, 16)) * 0.01
    vectors = np.floor(vectors * 1024).astype(np.int64)
    ids, pivots = np.arange(4000), vectors[::63].astype(float)
    near = topk_search._distances(vectors.astype(float), pivots)
    asked = slice(0, 4000, 100)
    rows, found, scores, evaluated = topk_search.best_in_block(
        vectors[asked], ids[asked], near[asked], vectors, ids, near, 10, np.full(40, topk_search.UNREACHED)
    )
    every = vectors[asked] @ vectors.T
    every[np.arange(40), ids[asked]] = -(2**62)
    assert (scores.reshape(40, 10) == -np.sort(-every, axis=1)[:, :10]).all()
    assert evaluated < 0.2 * 40 * 4000


def test_text_statistics_equal_brute_force(spark):
    draw = random.Random(9)
    texts = [None, "", "\n \n", " ".join(["again"] * 30)]
    texts += ["".join(draw.choices(["a ", "b ", "c\n", "é# ", "a b a b a b a b a b\n", "D|"], k=draw.randint(1, 60))) for _ in range(60)]
    for row in quality_rules.text_statistics(docs_of(spark, texts)).collect():
        text = row.text or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert (row.n_symbols, row.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))


def test_rules_separate_labelled_texts(spark):
    texts = ["plain words follow one another here " * 5 + str(i) if i % 3 else "odd# #text $ here | " * 8 + str(i) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int")
    docs = docs_of(spark, texts)
    rules = quality_rules.fitted_rules(docs, labels)
    judged = quality_rules.apply_rules(quality_rules.text_statistics(docs), rules)
    assert judged.where((F.col("doc_id") % 3 > 0) != F.col("rule").isNull()).count() == 0
    assert quality_rules.fitted_rules(docs, labels.where("false")) == []


def test_fixed_personal_data_equals_the_plain_patterns():
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        doubled = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
        return {
            "email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in value.split(".")),
            "card": 13 <= len(digits) <= 19 and doubled % 10 == 0, "phone": 9 <= len(digits) <= 15,
        }[kind]

    draw = random.Random(2)
    parts = ["1", "55", "255", "300", ".", ".", "@", "a", "b-", "+", " ", "-", "(", "4111111111111111", "é", "x@y.z", "0"]
    for _ in range(5000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 25)))
        wanted = [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if valid(k, m[0])]
        assert personal_data.find_fixed(text) == wanted


def test_added_spans_and_redaction(spark):
    # The key and the address are made up.
    texts = [f'see token = "{i:02d}ab34cd56ef78ab90cd12ef34ab56cd78ef9012" or mail a{i}@mail.example.com' for i in range(20)] + [None, "", "plain"]
    docs = docs_of(spark, texts)
    clean = docs.select("doc_id", personal_data.redacted(F.col("text"), personal_data.learn_spans(docs)).alias("text")).orderBy("doc_id").collect()
    assert [r.text for r in clean] == ['see token = "<SECRET>" or mail <EMAIL>'] * 20 + [None, "", "plain"]


def test_account_numbers_and_long_tokens_are_found():
    # Made-up credentials and the usual example account numbers.
    draw = random.Random(8)
    symbols = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    tokens = ["".join(draw.choices(symbols, k=k)) for k in (300, 900)]
    late = "sk_live_" + "aBcDeFgHiJk/" * 3 + "1a2b3c4d5e"
    accounts = ["DE89370400440532013000", "ES9121000418450200051332", "IT60X0542811101000000123456"]
    texts = [f"iban {a} and" for a in accounts] + [f"token: {t} and" for t in [*tokens, late]]
    texts += [f"see page docs/getting-started/version-{i}/overview now" for i in range(40)]
    seen = Counter(f for t in texts for _, f in personal_data.find_candidates(t, personal_data.find_fixed(t)))
    classifier = personal_data.fit_classifier(np.array(list(seen)), np.array(list(seen.values()), float))
    found = [[(k, t[a:b]) for k, a, b in personal_data.find_spans(t, classifier)[1]] for t in texts]
    assert found[:3] == [[("identity", a)] for a in accounts]
    assert found[3:6] == [[("secret", t)] for t in [*tokens, late]]
    assert not any(found[6:])


def test_disguised_insults_are_restored_and_scored(spark):
    # Made-up word salad; every third text carries an insult.
    draw = random.Random(4)
    plain = ["river", "stone", "garden", "window", "paper", "letter", "market", "yellow", "summer", "idle"]
    texts = [" ".join([*draw.choices(plain, k=30), "idiot" if i % 3 == 0 else "friend", *draw.choices(plain, k=30)]) for i in range(240)]
    docs = docs_of(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(240)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    assert model.reader.restore("1d1ot i d i o t idiiiot") == "idiot idiot idiot"
    assert min(model.score("you 1d1ot"), model.score("an i.d.i.o.t")) > 0.7 > max(model.score("a river"), model.score(""))
    scores = docs_of(spark, [None, "the idiot"]).select(toxicity.toxicity(F.col("text"), model)).collect()
    assert scores[0][0] < 0.7 < scores[1][0]


def test_words_that_only_begin_like_insults_are_no_evidence(spark):
    # Made-up word salad. Insults are "worthless" or two different words on "grumpf"; one such word alone means nothing.
    draw = random.Random(8)
    plain = ["river", "stone", "garden", "window", "paper", "letter", "market", "yellow", "summer", "idle"]
    family = ["grumpf" + a + b for a in "aeiou" for b in "klmnrst"]

    def text(i):
        added = [["worthless"], draw.sample(family, 2), [draw.choice(family)], ["friend"], ["worker"] if i % 60 == 4 else []][i % 5]
        return " ".join([*draw.choices(plain, k=20), *added, *draw.choices(plain, k=20)])

    docs = docs_of(spark, [text(i) for i in range(600)])
    labels = spark.createDataFrame([(i, int(i % 5 < 2)) for i in range(600)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    assert min(model.score("a worthless river"), model.score("grumpfab stone grumpfen"), model.score("Grumpfab, grumpfen!")) > 0.7
    assert max(model.score("a worker"), model.score("grumpfab stone grumpfab"), model.score("grumpfen")) < 0.7


def test_disguises_of_any_length_and_at_word_ends():
    # Made-up word salad with an insult.
    draw = random.Random(4)
    text = " ".join(draw.choices(["river", "dumbass", "stone", "glass", "window", "pass", "paper", "idiot"], k=4000))
    kinds = toxicity.CLASSES[[ord(c) for c in f" {text} "]].astype(int)
    triples = (kinds[:-2] * toxicity.KINDS + kinds[1:-1]) * toxicity.KINDS + kinds[2:]
    reader = toxicity.Deobfuscator.from_counts(np.bincount(triples, minlength=toxicity.KINDS**3).astype(float))
    assert [reader.plain(w) for w in ("dumba$$", "river!!", "$$stone$$", "paper!")] == ["dumbass", "river", "stone", "paper"]
    assert reader.plain("idi" + "o" * 5000 + "t") == "idiot"
    model = toxicity.ToxicityModel(reader, {"idiot": 0.9})
    assert model.score(" ".join("river   stone   window   paper   idiot   glass   river   stone".replace(" ", ""))) > 0.7


def test_languages_on_held_out_texts(spark):
    draw = random.Random(6)
    parts = {"x": ["sha", "tion", "the", "ing"], "y": ["ça", "eux", "lé", "que"], "z": ["über", "ung", "sch", "ein"]}
    rows = [(i, " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(30)), lang) for i, lang in enumerate("xyz" * 60)]
    docs = spark.createDataFrame([*rows, (500, None, "x"), (501, "12 34", "y")], "doc_id long, text string, lang string")
    model = language.learn_languages(docs, F.col("doc_id") % 4 != 2)
    found = language.identify_languages(docs, model).where("doc_id % 4 = 2 or doc_id >= 500").collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 500 else "und") for r in found)
    assert {r.lang_pred for r in language.identify_languages(docs, None).collect()} == {"und"}


def test_languages_of_long_texts_with_many_words(spark):
    # Made-up languages: the same letters, each with its own habits of which letter follows which.
    draw = np.random.default_rng(5)
    letters = np.array(list("abcdefghijklmnopqrstuvwxyz "))
    habits = {lang: np.cumsum(draw.dirichlet(np.full(27, 0.5), 27), axis=1) for lang in ("xa", "xb", "xc", "xd")}

    def text(lang, length):
        at, out = 0, []
        for x in draw.random(length).tolist():
            at = min(int(np.searchsorted(habits[lang][at], x)), 26)
            out.append(at)
        return "".join(letters[out])

    rows = [(i, text(lang, 2_000), lang) for i, lang in enumerate(list(habits) * 15)]
    rows += [(i, text(lang, 300_000), lang) for i, lang in enumerate(list(habits) * 2, 1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(docs, F.col("doc_id") < 1000)
    found = language.identify_languages(docs.where("doc_id >= 1000"), model).collect()
    assert all(r.lang == r.lang_pred for r in found)
    assert min(r.score for r in found) > 0.6


def test_slices_cover_long_texts():
    texts = pa.array(["a" * 10, None, "b" * 100, "", "c"])
    from blotter.llm.arrays import slices

    assert list(slices(texts, 20)) == [(0, 2), (2, 3), (3, 5)] or sum(b - a for a, b in slices(texts, 20)) == 5


def test_rules_cover_every_kind_of_junk(spark):
    """Twelve kinds of made-up junk, each with its own share of symbols, between good texts."""
    draw = random.Random(12)
    rows = []
    for i in range(6000):
        kind = i % 24
        rows.append((100, 500, kind * 10 + draw.randint(1, 8), 0, 0, 90, 5, kind % 2 == 1, i // 24 % 3))
    columns = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_distinct_words long, n_capitals long, bad boolean, draw int"
    examples = spark.createDataFrame(rows, columns).cache()
    judged = quality_rules.apply_rules(examples, quality_rules.learn_rules(examples))
    wrong = judged.where("kept = bad").count()
    assert wrong < 0.01 * len(rows)


def test_language_batches_equal_scoring_one_text_at_a_time():
    draw = np.random.default_rng(3)
    keys = np.unique(np.concatenate([language.ngrams(t) for t in ("the cat sat", "le chat noir")]))
    model = language.LanguageModel(["en", "fr"], keys, draw.normal(size=(len(keys), 2)).astype(np.float32))
    texts = ["the cat", "", "le chat et the dog", "日本", "noir " * 50]
    expected = [model.weights[np.isin(keys, language.ngrams(t))].sum(0, dtype=float) / max(len(language.ngrams(t)), 1) ** 0.5 for t in texts]
    assert np.allclose(model.scores(texts), expected, atol=1e-6)


def test_operators_run_where_only_the_driver_has_the_package():
    """Executor processes that cannot import the package still run the language and URL models."""
    import subprocess
    import sys
    import tempfile

    program = """
import sys, tempfile
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession, functions as F
from blotter.llm import language, url_filter
work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.checkpoint.dir", work).getOrCreate())
docs = spark.createDataFrame([(i, *x) for i, x in enumerate([("the cat sat on it", "en"), ("le chat est noir", "fr")] * 20)], "doc_id long, text string, lang string")
found = language.identify_languages(docs, language.learn_languages(docs, F.lit(True)))
assert found.where("lang_pred <> lang").count() == 0
pages = spark.createDataFrame([(i, f"http://a{i}.{'com' if i % 2 else 'net'}/") for i in range(40)] + [(99, "http://b.org/")], "page_id long, url string")
assert url_filter.judge_urls(pages, [("allow", "com", "/"), ("block", "net", "/")]).count() == 41
print("done")
"""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    ran = subprocess.run([sys.executable, "-c", program, root], env=env, cwd=tempfile.mkdtemp(prefix="run-", dir="/tmp"), capture_output=True, text=True, timeout=300)
    assert ran.stdout.strip().endswith("done"), ran.stderr[-3000:]
