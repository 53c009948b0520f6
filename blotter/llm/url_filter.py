"""URL filtering: host and path rules first, then a ratio of two character language models.

URLs that a rule decides are the examples: one smoothed variable-order
Markov model learns the accepted ones, one the rejected ones.  A URL without
a rule is judged by the difference of its two log-likelihoods per character,
against a threshold calibrated on examples that the models did not learn from.

The models are a Spark table with the exact count of every context, whatever
its size.  URLs are scored in blocks: the counts of the contexts that occur in
a block are joined to it, so no task and not the driver holds a whole model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrays import mix, text_bytes
from blotter.llm.components import stored

ORDER = 5  # longest context, in bytes
BLOCK_TEXTS = 20_000
HELD_OUT = 5  # one in so many examples calibrates the threshold
BINS = 400
SPAN = 4.0  # differences beyond this many nats a character share the outer bins


def with_host_and_path(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty where the URL is null or has no ``://``."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return pages.withColumns({"host": lower, "path": path})


def matched_rule(rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits ``host`` and ``path``, null where none does.

    A rule is (verdict, host, path); it fits the host itself and all its
    subdomains, where the path starts with the rule's path.
    """
    host, path = F.col("host"), F.col("path")
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        rule = F.when(fits, F.lit(rule_host + rule_path)).otherwise(rule)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return rule, verdict


def _contexts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each byte and context length 0..ORDER, hashes of the context alone and of the context with the byte;
    and the text that each byte belongs to."""
    data, offsets = text_bytes(texts)
    lengths = np.diff(offsets)
    text_of = np.repeat(np.arange(len(texts)), lengths)
    place = np.arange(len(data)) - np.repeat(offsets[:-1], lengths)
    alone = np.zeros((ORDER + 1, len(data)), np.int64)
    joined = np.zeros((ORDER + 1, len(data)), np.int64)
    held = np.zeros(len(data), np.uint64)
    for order in range(ORDER + 1):
        if order:
            back = np.zeros(len(data), np.uint64)
            back[order:] = data[:-order] if order < len(data) else 0
            # Before the first byte stands a start mark.
            held = held * np.uint64(1_000_003) + np.where(place >= order, back + np.uint64(2), np.uint64(1))
        salted = held * np.uint64(64) + np.uint64(order)
        alone[order] = mix(salted).view(np.int64)
        joined[order] = mix(salted * np.uint64(257) + data + np.uint64(1)).view(np.int64)
    return alone, joined, text_of


def context_counts(examples: DataFrame) -> DataFrame:
    """(context, accepted, rejected): how often each context occurs in the rows (text, n, rejected), each counted n times."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alone, joined, text_of = _contexts(batch.column("text"))
            found, at = np.unique(np.concatenate([alone.ravel(), joined.ravel()]), return_inverse=True)
            n = np.tile(batch.column("n").to_numpy()[text_of].astype(float), 2 * (ORDER + 1))
            rejected = np.tile(batch.column("rejected").to_numpy(zero_copy_only=False)[text_of], 2 * (ORDER + 1))
            sums = [np.bincount(at, n * kind, len(found)).astype(np.int64) for kind in (~rejected, rejected)]
            yield pa.RecordBatch.from_arrays([pa.array(found), *map(pa.array, sums)], names=["context", "accepted", "rejected"])

    counts = examples.select("text", "n", "rejected").mapInArrow(count, "context long, accepted long, rejected long")
    return counts.groupBy("context").agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))


def log_ratios(texts: pa.Array, contexts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Log-likelihood per byte of each text as an accepted one minus that as a rejected one; 0 for empty texts.

    ``contexts`` is sorted, and ``counts`` has a row for accepted and one for rejected; contexts missing from it never occurred.
    """
    alone, joined, text_of = _contexts(texts)

    def seen(hashes: np.ndarray, model: int) -> np.ndarray:
        if not len(contexts):
            return np.zeros(len(hashes))
        at = np.minimum(np.searchsorted(contexts, hashes), len(contexts) - 1)
        return np.where(contexts[at] == hashes, counts[model][at], 0)

    logs = []
    for model in (0, 1):
        chance = np.full(alone.shape[1], 1 / 256)
        for order in range(ORDER + 1):
            # Each context's estimate leans on the next shorter one while it has little evidence.
            chance = (seen(joined[order], model) + 2 * chance) / (seen(alone[order], model) + 2)
        logs.append(np.bincount(text_of, np.log(chance), len(texts)))
    return (logs[0] - logs[1]) / np.maximum(np.bincount(text_of, minlength=len(texts)), 1)


def scored_texts(texts: DataFrame, counts: DataFrame) -> DataFrame:
    """(text, ratio) of the distinct ``texts`` under the models of ``counts``."""
    blocks = 1 + texts.count() // BLOCK_TEXTS
    dealt = texts.select(F.pmod(F.xxhash64("text"), F.lit(blocks)).cast("int").alias("block"), "text")

    def occurring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = batch.column("block").to_numpy()
            for b in np.unique(block).tolist():
                alone, joined, _ = _contexts(batch.column("text").filter(pa.array(block == b)))
                found = np.unique(np.concatenate([alone.ravel(), joined.ravel()]))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), b, np.int32)), pa.array(found)], names=["block", "context"])

    wanted = dealt.repartition("block").sortWithinPartitions("block").mapInArrow(occurring, "block int, context long")
    known = counts.join(wanted, "context").select("block", F.lit("").alias("text"), "context", "accepted", "rejected")
    zero = F.lit(0).cast("long")
    rows = known.union(dealt.select("block", "text", zero, F.lit(-1).cast("long"), zero))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A block's counts come before its texts, which are marked by a count of -1.
        held: list[np.ndarray] = []
        model = current = None
        for batch in batches:
            block, *numbers = (batch.column(c).to_numpy() for c in ("block", "context", "accepted", "rejected"))
            texts = numbers[1] < 0
            cuts = np.flatnonzero((block[1:] != block[:-1]) | (texts[1:] != texts[:-1])) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows], strict=True):
                if b == a:
                    continue
                if block[a] != current:
                    held, model, current = [], None, block[a]
                if not texts[a]:
                    held.append(np.stack([x[a:b] for x in numbers]))
                else:
                    if model is None:
                        together = np.concatenate(held, axis=1) if held else np.zeros((3, 0), np.int64)
                        _, first = np.unique(together[0], return_index=True)
                        model = together[:, first]
                    own = batch.column("text").slice(a, b - a)
                    yield pa.RecordBatch.from_arrays([own, pa.array(log_ratios(own, model[0], model[1:]))], names=["text", "ratio"])

    ordered = rows.repartition("block").sortWithinPartitions("block", F.desc("accepted"))
    return ordered.mapInArrow(score, "text string, ratio double")


def calibrated(examples: DataFrame) -> float:
    """The ratio below which a text is rejected: the cut with the lowest mean error rate over rows (ratio, rejected, n).

    Where either kind is missing, everything is accepted.
    """
    place = F.floor((F.col("ratio") + SPAN) * (BINS / (2 * SPAN)))
    spread = examples.groupBy("rejected", F.greatest(F.lit(0), F.least(F.lit(BINS - 1), place)).alias("bin")).agg(F.sum("n").alias("n"))
    found = np.zeros((2, BINS))
    for row in spread.collect():
        found[int(row.rejected), int(row.bin)] = row.n
    if found.sum(1).min() == 0:
        return -np.inf
    share = found / found.sum(1, keepdims=True)
    wrong = np.concatenate([[0], np.cumsum(share[0])]) + 1 - np.concatenate([[0], np.cumsum(share[1])])
    best = np.flatnonzero(wrong <= wrong.min() + 1e-12)
    return float(best[len(best) // 2] * (2 * SPAN / BINS) - SPAN)


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], url_col: str = "url") -> DataFrame:
    """Add host, path, rule, verdict and ratio to every page.

    ``verdict`` is that of the longest fitting rule, else ``allow`` or
    ``block`` by the language models; ``ratio`` is null where a rule decides.
    A null URL has an empty host and path and is judged like any other
    without a rule.  Columns of these names are replaced.  Without examples
    of both kinds everything that no rule blocks is allowed.
    """
    rule, decided = matched_rule(rules)
    parsed = with_host_and_path(pages, url_col).withColumns({"rule": rule, "verdict": decided})
    text = F.concat("host", "path")
    # Pages with the same host and path are scored once.
    texts = stored(
        parsed.groupBy(text.alias("text")).agg(F.count("*").alias("n"), (F.min("verdict") == "block").alias("rejected")), "url-texts"
    )
    held_out = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(HELD_OUT)) == 0
    counts = context_counts(texts.where(F.col("rejected").isNotNull() & ~held_out))
    scored = stored(scored_texts(texts.where(F.col("rejected").isNull() | held_out), counts), "url-ratios")
    threshold = calibrated(texts.where("rejected is not null").join(scored, "text"))

    ratios = scored.select(F.col("text").alias("__text"), F.col("ratio").alias("__ratio"))
    columns = [c for c in parsed.columns if c != "ratio"]
    judged = parsed.join(ratios, F.col("rule").isNull() & (text == F.col("__text")), "left").select(*columns, F.col("__ratio").alias("ratio"))
    by_model = F.when(F.col("ratio") >= F.lit(threshold), "allow").otherwise("block")
    return judged.withColumn("verdict", F.coalesce("verdict", by_model))
