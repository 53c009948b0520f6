"""Prepare a document corpus for training, stage by stage.

Low-quality documents go, one document of each group of near copies stays,
personal data is blanked out, the sources are interleaved to even shares and
the texts become token ids.  Each stage is a function of the session, the
documents that its predecessor kept, and the folder with the other tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm import jaccard_join, mixing, personal_data, quality_rules, sentencepieces
from blotter.llm.arrays import with_small_batches
from blotter.llm.components import stored
from blotter.llm.queries import PIECE_MODEL
from blotter.sources.tables import table_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the basic or the learned quality rules."""
    rules = quality_rules.fitted_rules(docs, spark.read.parquet(table_path(folder, "labels")))
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), "text")
    judged = quality_rules.apply_rules(quality_rules.text_statistics(rows), rules)
    return judged.where("kept").select(*["text" if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and of repeated rows one.

    Documents without an id take no part and stay.
    """
    with_small_batches(spark)
    groups = jaccard_join.near_duplicates(docs, words=5, percent=80)
    first = groups.where("doc_id = component_id").select("doc_id")
    copies = Window.partitionBy("doc_id").orderBy(F.xxhash64("text"))
    held = docs.where("doc_id is not null").select("doc_id", F.struct("*").alias("row"), "text")
    kept = held.join(first, "doc_id", "left_semi").withColumn("copy", F.row_number().over(copies)).where("copy = 1")
    return kept.select("row.*").unionByName(docs.where("doc_id is null"))


def blank_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and bring n_chars up to date."""
    with_small_batches(spark)
    clean = docs.withColumn("text", personal_data.redacted(F.col("text"), personal_data.learn_spans(docs)))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def interleave_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the documents in an order in which the sources alternate by their target weights."""
    return mixing.in_mixed_order(mixing.mix_sources(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, and whether decoding them gives the text back."""
    with_small_batches(spark)
    vocabulary = sentencepieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    ids = docs.select("doc_id", "lang", "source", "text", sentencepieces.token_ids(F.col("text"), vocabulary).alias("token_ids"))
    both = ids.withColumn("decoded", sentencepieces.decoded_text(F.col("token_ids"), vocabulary))
    return both.select(
        "doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"),
    )


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", blank_personal_data),
    ("source mixing", interleave_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; each stage's result is stored before the next one starts."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
