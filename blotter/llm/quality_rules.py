"""Quality rules: a decision list learned from labelled text statistics.

Sequential covering builds the list.  A rule grows condition by condition
(a statistic above or below a threshold) towards the labelled low-quality
texts on one part of the examples and is pruned on the other part; the
examples it covers are then set aside and the next rule is learned.  The
result reads as ordered ``CASE WHEN`` conditions and runs as such.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.session import run_folder

BLANKS = r"[\x20\x09-\x0D]+"
WORD_CHAR = r"[^\x20\x09-\x0D]"
WINDOW = 8
SYMBOL = r"[#*$%&|<>]"
CAPITAL = "[A-Z]"

#: What the rules look at, computed from the counts of ``text_statistics``.
FEATURES: dict[str, Callable[[], Column]] = {
    "words": lambda: F.col("n_words").cast("double"),
    "word_length": lambda: _share("word_chars"),
    "symbols_per_word": lambda: _share("n_symbols"),
    "capitals_per_word": lambda: _share("n_capitals"),
    "repeated_share": lambda: _share("n_repeat_words"),
    "distinct_share": lambda: _share("n_distinct_words"),
    "repeated_lines_per_word": lambda: _share("n_dup_lines"),
}

CUTS = 100
MAX_EXAMPLES = 20_000
MAX_CONDITIONS = 4
MIN_COVERED = 5
MIN_PRECISION = 0.9


def _share(count: str) -> Column:
    return F.when(F.col("n_words") > 0, F.col(count) / F.col("n_words")).otherwise(0.0)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of WINDOW consecutive words that occurs at least twice in ``words``.

    Windows are compared by 64-bit hashes, which are joined from those of
    their halves: of single words, of pairs, of fours.
    """

    def joined(hashes: Column, apart: int) -> Column:
        return _let(hashes, lambda h: F.zip_with(
            h, F.slice(h, F.lit(apart + 1), F.size(h)), lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b))
        ))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    for apart in (1, 2, 4):
        hashes = joined(hashes, apart)
    windows = F.slice(hashes, F.lit(1), F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = _let(placed, lambda s: F.filter(
            s, lambda x, i: (F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"])
        ))
        starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
        return _let(starts, lambda s: F.aggregate(
            F.transform(s, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(s, i + 1) - x, F.lit(WINDOW)))),
            F.lit(0), lambda total, x: total + x,
        ))

    return _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add counts over every whole text; a null text counts as empty.

    n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines
    with a word that equal an earlier line), n_repeat_words (see
    ``repeated_words``), n_distinct_words and n_capitals, all long.
    Columns of these names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.array_remove(F.split(text, BLANKS), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHAR))
    held = docs.withColumns({"__words": words, "__lines": lines})
    counts = {
        "n_words": F.size("__words"),
        "word_chars": F.length(F.array_join("__words", "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
        "n_dup_lines": F.size("__lines") - F.size(F.array_distinct("__lines")),
        "n_repeat_words": repeated_words(F.col("__words")),
        "n_distinct_words": F.size(F.array_distinct("__words")),
        "n_capitals": F.regexp_count(text, F.lit(CAPITAL)),
    }
    return held.withColumns({name: value.cast("long") for name, value in counts.items()}).drop("__words", "__lines")


def fails_basics() -> Column:
    """Too short, or more than 30 % of the words in repeated passages."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = FEATURES[self.feature]()
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _all(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, (c.column() for c in rule), F.lit(True))


def _any(rules: list[Rule]) -> Column:
    return reduce(lambda a, b: a | b, map(_all, rules), F.lit(False))


def labelled_statistics(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Statistics of at most ``max_examples`` labelled texts (picked by a hash of the id), with ``bad`` and ``draw``.

    The picked ids are joined by broadcast; their number is bounded.
    """
    picked = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("__id")).agg((F.min(label_col) == 0).alias("bad"))
        .orderBy(F.xxhash64("__id"), "__id").limit(max_examples)
    )
    rows = docs.select(F.col(id_col).alias("__id"), F.col(text_col).alias("text")).join(F.broadcast(picked), "__id")
    return text_statistics(rows).withColumn("draw", F.pmod(F.xxhash64("__id", F.lit(7)), F.lit(3))).drop("text", "__id")


def learn_rules(examples: DataFrame) -> list[Rule]:
    """Learn an ordered list of rules that cover low-quality examples.

    Needs the columns of ``labelled_statistics``.  Two thirds of the examples
    grow the rules, one third prunes them.  Learning stops when the next rule
    is right for less than MIN_PRECISION of the examples that it covers in
    either part, or covers fewer than MIN_COVERED.  Every step is one small
    aggregation over the examples; no examples give no rules.
    """
    names = list(FEATURES)
    marks = [i / CUTS for i in range(CUTS + 1)]
    found = examples.agg(*(F.percentile_approx(FEATURES[n](), marks, 10_000).alias(n) for n in names)).first()
    # Thresholds lie midway between neighbouring values, not on an example's own value.
    values = {n: sorted(set(found[n] or [])) for n in names}
    cuts = {n: [(a + b) / 2 for a, b in pairwise(v)] for n, v in values.items()}
    rules: list[Rule] = []
    while True:
        left = examples.where(~_any(rules))
        rule = _prune(left.where("draw = 0"), _grow(left.where("draw > 0"), cuts))
        if not rule:
            break
        hits = left.where(_all(rule)).groupBy((F.col("draw") == 0).alias("prune")).agg(
            F.count_if("bad").alias("bad"), F.count("*").alias("all")
        ).collect()
        if any(h.bad < MIN_PRECISION * h.all for h in hits) or sum(h.all for h in hits) < MIN_COVERED:
            break
        rules.append(rule)
    return rules


def _place(feature: str, cuts: list[float]) -> Column:
    """How many of the thresholds the statistic exceeds."""
    value = FEATURES[feature]()
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < value))


def _grow(examples: DataFrame, cuts: dict[str, list[float]]) -> Rule:
    """Add the condition with the highest information gain until no good example is covered."""
    rule: Rule = ()
    while any(cuts.values()) and len(rule) < MAX_CONDITIONS:
        # Each example's place between the cuts of each statistic; their counts give every threshold's coverage.
        places = F.array(*(F.struct(F.lit(n).alias("feature"), _place(n, c).alias("place")) for n, c in cuts.items() if c))
        rows = examples.where(_all(rule)).select("bad", F.inline(places)).groupBy("feature", "place").agg(
            F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")
        ).collect()
        first = [r for r in rows if r.feature == rows[0].feature]
        bad, good = sum(r.bad for r in first), sum(r.good for r in first)
        if not bad or not good:
            return rule
        best, gained = None, 0.0
        for name, values in cuts.items():
            own = [r for r in rows if r.feature == name]
            for i, cut in enumerate(values):
                for above in (True, False):
                    # place > i: the value exceeds cut i
                    side = [r for r in own if (r.place > i) == above]
                    b, g = sum(r.bad for r in side), sum(r.good for r in side)
                    if b >= MIN_COVERED:
                        gain = b * (math.log2(b / (b + g)) - math.log2(bad / (bad + good)))
                        if gain > gained + 1e-9:
                            best, gained = Condition(name, above, cut), gain
        if best is None:
            return rule
        rule = (*rule, best)
    return rule


def _prune(examples: DataFrame, rule: Rule) -> Rule:
    """The shortest beginning of the rule with the best balance of bad and good examples covered."""
    if not rule:
        return rule
    starts = [rule[:n] for n in range(1, len(rule) + 1)]
    sums = examples.agg(*(
        F.count_if(_all(s) & (F.col("bad") == wanted)).alias(f"{kind}{i}")
        for i, s in enumerate(starts) for kind, wanted in (("bad", True), ("good", False))
    )).first()
    worth = [(sums[f"bad{i}"] - sums[f"good{i}"]) / max(1, sums[f"bad{i}"] + sums[f"good{i}"]) for i in range(len(starts))]
    return starts[worth.index(max(worth))]


def fitted_rules(docs: DataFrame, labels: DataFrame, **columns) -> list[Rule]:
    """Learn rules from ``docs`` and ``labels``; the examples' statistics are stored once in the shared work folder."""
    folder = run_folder(docs.sparkSession, "quality-examples")
    labelled_statistics(docs, labels, **columns).write.parquet(folder)
    return learn_rules(docs.sparkSession.read.parquet(folder))


def apply_rules(statistics: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add base_failed, ``rule`` (the first rule that covers the text, as text; else null) and ``kept``."""
    matched = F.lit(None).cast("string")
    for rule in reversed(rules):
        matched = F.when(_all(rule), " and ".join(map(str, rule))).otherwise(matched)
    judged = statistics.withColumns({"base_failed": fails_basics(), "rule": matched})
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
