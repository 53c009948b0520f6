"""The corpus operators applied to a folder of tables, each over its whole table.

Every function takes the session and a folder with ``documents``, ``labels``,
``pages``, ``embeddings`` and ``benchmark`` as Parquet, and returns one row per
input row (per query and rank for the two searches).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import (
    jaccard_join, language, lexical_search, mixing, personal_data, quality_rules, resharding, sentencepieces, topk_search,
    toxicity, url_filter, warc,
)
from blotter.llm.arrays import with_small_batches
from blotter.llm.components import stored
from blotter.session import run_folder
from blotter.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"

#: (verdict, host, path) rules for page URLs.
URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return with_small_batches(spark).read.parquet(table_path(folder, name))


def _fold(folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to; one of them is kept out of learning to measure accuracy."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def quality_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it passes the basic and the learned quality rules."""
    docs = _table(spark, folder, "documents")
    rules = quality_rules.fitted_rules(docs, _table(spark, folder, "labels"))
    judged = quality_rules.apply_rules(quality_rules.text_statistics(docs.select("doc_id", "text")), rules)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"
    )


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, repeated payloads as revisits, and list the records read back."""
    records = warc.page_records(_table(spark, folder, "pages"), "page_id", "url", "html")
    written = stored(warc.write_archives(records, run_folder(spark, "archives")), "archive-list")
    paths = written.repartitionByRange(max(1, written.count()), "path")

    def page(record: str) -> Column:
        return F.regexp_extract(record, r"(-?\d+)$", 1).cast("long")

    return warc.read_archives(paths, payload=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out of learning."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.learn_toxicity(docs, _table(spark, folder, "labels").where(_fold(3) != 1))
    scored = docs.select("doc_id", (_fold(3) == 1).alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data, with counts and a digest of the spans of the fixed patterns."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    classifier = personal_data.learn_spans(docs)
    found = docs.select("doc_id", personal_data.personal_spans(F.col("text"), classifier).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["fixed"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")

    fixed = F.filter("found", lambda s: s["fixed"])
    counts = map(counted, personal_data.BASE_KINDS)
    return found.select("doc_id", *counts, F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def token_digests(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Encode and decode every document; the digests stand for the token ids and the decoded text.

    The model file defaults to PIECE_MODEL in the folder that TOKENIZER_DIR names.
    """
    vocabulary = sentencepieces.load_vocabulary(model_path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    docs = _table(spark, folder, "documents")
    ids = docs.select("doc_id", sentencepieces.token_ids(F.col("text"), vocabulary).alias("ids"))
    both = ids.withColumn("decoded", sentencepieces.decoded_text(F.col("ids"), vocabulary))
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 best inner products for every hundredth embedding, over all embeddings."""
    return topk_search.exact_top_k(_table(spark, folder, "embeddings"), 10, F.col("vec_id") % 100 == 0)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    judged = url_filter.judge_urls(_table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "ratio")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's slot in a mix that evens out the sources."""
    return mixing.mix_sources(_table(spark, folder, "documents").select("doc_id", "source"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out of learning."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.learn_languages(docs, _fold(4) != 2)
    found = language.identify_languages(docs.drop("lang"), model)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 3-word shingles agree by 90 % or more."""
    return jaccard_join.near_duplicates(_table(spark, folder, "documents"), words=3, percent=90)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match the words of each benchmark item best."""
    docs, items = _table(spark, folder, "documents"), _table(spark, folder, "benchmark")
    return lexical_search.rank_documents(docs, items, 50)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal size, rewritten from the files that hold them now."""
    rows = resharding.reshard_files(_table(spark, folder, "documents").select("doc_id", "text"), 24).rows
    return rows.select(
        "doc_id", resharding.row_size(F.col("text")).alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
