"""Grouping of spelling variants: words one edit apart, each led back to its frequent form.

Every letter is mapped to one of a few symbols.  Words one edit apart have
reduced words that are equal or one edit apart, so joining the one-edit
neighbourhoods of the reduced words with the reduced vocabulary finds every
such pair, and the words themselves settle which pairs are real.  Each pair
is generated once: a letter missing in one word is an extra letter in the
other, and a replaced symbol is smaller in one of the two.  The fewer symbols,
the smaller the neighbourhoods and the more pairs there are to verify.

All steps are Spark expressions over the vocabulary, which grows far more
slowly than the texts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.components import stored

SYMBOLS = 8
#: A form must occur this many times as often as the variant that it replaces.
LEAD = 5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = LOWER + "".join(map(chr, range(0xC0, 0x100)))


def latin_words(text: Column, shortest: int = 1) -> Column:
    """The longest possible runs of A-Z, a-z and U+00C0 to U+00FF in ``text`` with at least ``shortest`` letters."""
    return F.regexp_extract_all(text, F.lit(f"[A-Za-zÀ-ÿ]{{{shortest},}}"), F.lit(0))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z, and no other letters, in lower case."""
    return F.translate(text, UPPER, LOWER)


def vocabulary(texts: DataFrame, text_col: str = "text", shortest: int = 6, least: int = 5) -> DataFrame:
    """(word, n) of the words with at least ``shortest`` letters that occur ``least`` times or more in all texts."""
    runs = texts.select(F.explode(latin_words(F.col(text_col), shortest)).alias("word"))
    return runs.groupBy(ascii_lower(F.col("word")).alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= least)


def _reduced(word: Column, symbols: int) -> Column:
    return F.translate(word, LETTERS, "".join(chr(97 + ord(c) % symbols) for c in LETTERS))


def _smaller_neighbours(word: Column, symbols: int) -> Column:
    """Hashes of the reduced word, of it without one symbol, and of it with one symbol replaced by a smaller one."""
    places = F.sequence(F.lit(1), F.length(word))

    def without(i: Column) -> Column:
        return F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word)))

    def replaced(i: Column) -> Column:
        smaller = F.filter(F.array(*[F.lit(chr(97 + s)) for s in range(symbols)]), lambda s: s < F.substring(word, i, F.lit(1)))
        head, tail = F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))
        return F.transform(smaller, lambda s: F.concat(head, s, tail))

    around = F.concat(F.array(word), F.transform(places, without), F.flatten(F.transform(places, replaced)))
    return F.array_distinct(F.transform(around, lambda w: F.xxhash64(w)))


def near_pairs(words: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """(a, n_a, b, n_b): every pair of ``words`` (word, n) exactly one inserted, deleted or replaced letter apart, once."""
    reduced = words.withColumn("reduced", _reduced(F.col("word"), symbols))
    around = reduced.select(
        F.col("word").alias("a"), F.col("n").alias("n_a"),
        F.posexplode(_smaller_neighbours(F.col("reduced"), symbols)).alias("place", "key"),
    )
    held = reduced.select(F.col("word").alias("b"), F.col("n").alias("n_b"), F.xxhash64("reduced").alias("key"))
    # Words with the same reduced word, which comes first in its neighbourhood, meet twice.
    once = (F.col("place") > 0) | (F.col("a") < F.col("b"))
    return around.join(held, "key").where(once & (F.levenshtein("a", "b", 1) == 1)).select("a", "n_a", "b", "n_b")


def spelling_forms(words: DataFrame, lead: int = LEAD, symbols: int = SYMBOLS) -> DataFrame:
    """For every row of ``words`` (word, n) its frequent form, if it has one.

    Returns word, form, root, n, n_near and form_n.  n_near counts the words
    one edit away.  The form is the most frequent of them (of equally frequent
    ones the first in code-point order), if it occurs at least ``lead`` times
    as often as the word; else form and form_n are null.  The root is reached
    by following forms to the last one.  Words must be distinct and of Latin
    letters (see ``vocabulary``); an empty table gives no rows.
    """
    words = stored(words.select("word", "n"), "vocabulary")
    pair = F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("near_n")),
    )
    both = near_pairs(words, symbols).select(F.explode(pair).alias("p")).select("p.*")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = both.groupBy("word").agg(F.count("*").alias("n_near"), best)
    leads = -F.col("best.less") >= lead * F.col("n")
    judged = stored(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(leads, F.col("best.near")).alias("form"), F.when(leads, -F.col("best.less")).alias("form_n"),
        ),
        "spelling-forms",
    )
    # Each form is ``lead`` times as frequent as the word before it, which bounds the way to the root.
    most, least = judged.agg(F.max("n"), F.min("n")).first()
    steps = math.log((most or 1) / (least or 1), lead)
    ways = judged.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1.0, steps))) + 1 if steps >= 1 else 0):
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = ways.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    found = judged.join(ways, "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
