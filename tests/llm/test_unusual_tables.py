"""Every corpus query and the pipeline over empty tables, and over rows with nulls, repeats and clashing column names."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from blotter.llm import queries

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "benchmark": "item_id long, text string",
}
#: Names that the operators give to columns of their own.
CLASHING = ["id", "key", "n", "bits", "rule", "row", "copy", "component", "n_words", "score", "found", "slot", "ids", "decoded", "kept", "ratio"]

PER_DOCUMENT = [
    queries.quality_decisions, queries.toxicity_scores, queries.personal_data_spans, queries.token_digests,
    queries.mixed_sources, queries.document_languages, queries.near_duplicate_groups, queries.sharded_documents,
]
OTHERS = [queries.page_archives, queries.nearest_vectors, queries.url_verdicts, queries.ranked_documents]


def write_tables(spark, folder, rows, extra=()):
    for name, schema in SCHEMAS.items():
        table = spark.createDataFrame(rows.get(name, []), schema)
        table.withColumns({c: F.lit("x") for c in extra}).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("empty")), {})


@pytest.fixture(scope="module")
def unusual(spark, tmp_path_factory):
    plain = "the quick brown fox jumps over a lazy dog while seven more animals watch from behind an old wooden fence today"
    texts = [None, "", " \n ", plain, plain, plain + " again", "word " * 50_000, "x" * 200_000, "été 日本語 😀 mail a@b.example"]
    docs = [(i, t, "en" if i % 2 else None, "a" if i % 3 else None, None) for i, t in enumerate(texts)]
    rows = {
        "documents": [*docs, docs[3], docs[0]],
        "labels": [(0, 0, 1), (3, 1, 0), (3, 1, 0), (4, None, None), (None, 1, 1), (5, 0, 1)],
        "pages": [(0, None, None), (1, "no scheme", ""), (2, "http://Example.NET/en/a?b", plain), (3, "http://a.org/fr/", plain), (4, "http://", "é" * 90_000)],
        "benchmark": [(0, None), (1, "brown fox"), (1, "brown fox"), (None, "MAIL")],
        "embeddings": [
            (0, [1.0, 0.5], None), (1, [1.0, None], 1), (2, None, 1), (3, [1.0, 0.5], 1), (4, [float("nan"), 1.0], 1), (100, [0.0, 1.0], 1),
        ],
    }
    return write_tables(spark, str(tmp_path_factory.mktemp("unusual")), rows, CLASHING)


@pytest.mark.parametrize("query", [*PER_DOCUMENT, *OTHERS, corpus_pipeline.run], ids=lambda q: q.__name__)
def test_empty_tables_give_empty_results(spark, empty, query):
    assert query(spark, empty).collect() == []


@pytest.mark.parametrize("query", PER_DOCUMENT, ids=lambda q: q.__name__)
def test_one_result_row_for_each_unusual_document(spark, unusual, query):
    found = sorted(r.doc_id for r in query(spark, unusual).collect())
    assert found == [0, 0, 1, 2, 3, 3, 4, 5, 6, 7, 8]


def test_unusual_pages_and_vectors(spark, unusual):
    pages = {r.page_id: r for r in queries.page_archives(spark, unusual).collect()}
    assert sorted(pages) == [0, 1, 2, 3, 4]
    assert (pages[3].record_type, pages[3].refers_to) == ("revisit", 2)
    assert (pages[0].payload_bytes, pages[4].payload_bytes) == (0, 180_000)
    urls = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in queries.url_verdicts(spark, unusual).collect()}
    assert urls[0][:3] == urls[1][:3] == ("", "", None)
    assert urls[2] == ("example.net", "/en/a", "example.net/en/", "allow")
    assert urls[3] == ("a.org", "/fr/", "org/fr/", "allow")
    near = [(r.query_id, r["rank"], r.vec_id, r.score) for r in queries.nearest_vectors(spark, unusual).collect()]
    assert sorted(near) == [(0, 1, 3, 1024 * 1024 + 512 * 512), (0, 2, 100, 512 * 1024), (100, 1, 0, 512 * 1024), (100, 2, 3, 512 * 1024)]


def test_ranking_of_unusual_items(spark, unusual):
    found = {(r.item_id, r["rank"]): r.doc_id for r in queries.ranked_documents(spark, unusual).collect()}
    assert {k: v for k, v in found.items() if k[0] is None} == {(None, 1): 8}
    assert [found[1, n] for n in range(1, 5)] == [3, 3, 4, 5] and len(found) == 5


def test_pipeline_keeps_good_documents_once(spark, unusual):
    found = sorted(r.doc_id for r in corpus_pipeline.run(spark, unusual).collect())
    assert found == [3]  # 4 is an exact copy, 5 a near one; the others have too few words or repeat themselves
