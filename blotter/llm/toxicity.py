"""Toxicity scoring that sees through disguised spelling.

Disguised words ("1d1ot", "i d i o t", "idiiiot") pass a noisy channel: each
character opens a few readings, and a Viterbi search under a character
language model of the corpus picks the most likely word.  A lexicon learned
from labelled documents then scores the restored words.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.arrays import shingle_hashes, slices
from blotter.llm.components import stored
from blotter.session import run_folder

#: Letters that a digit or symbol may stand for.
READINGS = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "¡": "i",
}
SEPARATORS = " .-_*"
SPACED = re.compile(r"(?<!\w)\w(?:[ .\-_*]\w){2,}(?!\w)")
TRIPLE = re.compile(r"(.)\1\1")
OUTER = "!$|+@"
EDGE = ".,;:?\"'`()[]{}<>#%&*-_=~/\\…«»“”„’"
KINDS = 32
SUBSTITUTE, SEPARATE, REPEAT = 0.7, 0.1, 0.5  # costs of reading a character differently, in nats
DROP = 3.0  # cost of leaving out a symbol at either end of a word; reading it costs about as much
CACHE = 300_000

MAX_EXAMPLES = 20_000
PREFIXES = (3, 4, 5, 6, 7)
FAMILY = 2  # words of a text that must share a beginning before it counts as a family
SURE = 0.8  # least chance of an entry of the lexicon
CONFIDENCE = 1.64  # standard deviations by which that chance is lowered
BASE_SCORE = 0.02


def _classes() -> np.ndarray:
    """Character classes of the language model: 0 blank, 1-26 a-z, 27 other letters, 28 digits, 29 the rest."""
    table = np.full(0x10000, 29, np.uint8)
    for c in range(0xD800):
        text = chr(c)
        if text.isalpha():
            table[c] = ord(text) - 96 if "a" <= text <= "z" else 27
        elif text.isdigit():
            table[c] = 28
        elif text.isspace():
            table[c] = 0
    return table


CLASSES = _classes()


def count_trigrams(docs: DataFrame, text_col: str) -> np.ndarray:
    """How often each triple of character classes occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(KINDS**3, np.int64)
        for batch in batches:
            texts = batch.column(0)
            for a, b in slices(texts):
                joined = " " + " ".join(t for t in texts.slice(a, b - a).to_pylist() if t).lower() + " "
                points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
                kinds = CLASSES[np.minimum(points, 0xFFFF)].astype(np.int64)
                total += np.bincount((kinds[:-2] * KINDS + kinds[1:-1]) * KINDS + kinds[2:], minlength=KINDS**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["triple", "n"])

    rows = docs.select(text_col).mapInArrow(count, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n"))
    counts = np.zeros(KINDS**3)
    for row in rows.collect():  # at most KINDS ** 3 rows
        counts[row.triple] = row.n
    return counts


@dataclass
class Deobfuscator:
    """Restores disguised words under a trigram model of character classes."""

    costs: list[float] = field(repr=False)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Deobfuscator:
        triples = counts.reshape(KINDS, KINDS, KINDS)
        pairs = triples.sum(0)
        single = (pairs.sum(0) + 1) / (pairs.sum() + KINDS)
        after_one = (pairs + 5 * single) / (pairs.sum(1, keepdims=True) + 5)
        after_two = (triples + 5 * after_one[None]) / (triples.sum(2, keepdims=True) + 5)
        return cls((-np.log(after_two)).ravel().tolist())

    def word(self, disguised: str) -> str:
        """The most likely plain reading of one disguised word or spaced-out run of letters."""
        # Paths share their beginnings as linked pairs, so the time grows in proportion to the length.
        paths: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
        before = ""
        head = len(disguised) - len(disguised.lstrip(OUTER))
        tail = len(disguised.rstrip(OUTER))
        for place, char in enumerate(disguised):
            options = [(char, 0.0), *((c, SUBSTITUTE) for c in READINGS.get(char, ""))]
            if char in SEPARATORS:
                options.append(("", SEPARATE))
            elif char == before:
                options.append(("", REPEAT))
            if place < head or place >= tail:
                options.append(("", DROP))
            before = char
            reached: dict[int, tuple[float, tuple | None]] = {}
            for state, (cost, text) in paths.items():
                for out, extra in options:
                    if out:
                        kind = int(CLASSES[min(ord(out), 0xFFFF)])
                        new, total = state % KINDS * KINDS + kind, cost + extra + self.costs[state * KINDS + kind]
                    else:
                        new, total = state, cost + extra
                    if new not in reached or total < reached[new][0]:
                        reached[new] = (total, (text, out) if out else text)
            paths = reached
        text = min(((cost + self.costs[state * KINDS], state, text) for state, (cost, text) in paths.items()), key=lambda p: p[:2])[2]
        letters = []
        while text:
            text, out = text
            letters.append(out)
        return "".join(reversed(letters))

    def plain(self, word: str) -> str:
        """A lower-cased word without outer punctuation, restored if it looks disguised."""
        core = word.strip(EDGE)
        if core.isalpha() and not TRIPLE.search(core) or not any(c.isalpha() for c in core):
            return core
        return self.word(core)

    def restore(self, text: str) -> str:
        """The text in lower case with its disguised words restored."""
        joined = SPACED.sub(lambda m: self.word(m[0]), text.lower())
        return re.sub(r"\S+", lambda m: self.plain(m[0]), joined)


def beginnings(word: str) -> list[str]:
    """The beginnings that a word may share with others of its family."""
    return [word[:n] for n in PREFIXES if len(word) > n]


@dataclass
class ToxicityModel:
    """A lexicon of words, of beginnings of words it does not list, and of families.

    Each value is the chance that a document with such a word is toxic.  A
    family is a beginning that counts only if several words of a text share it.
    """

    reader: Deobfuscator
    words: dict[str, float]
    begins: dict[str, float] = field(default_factory=dict)
    families: dict[str, float] = field(default_factory=dict)

    def __post_init__(self):
        self.known: dict[str, tuple[float, tuple[tuple[str, str], ...]]] = {}

    def judge(self, plain: str) -> tuple[float, tuple[tuple[str, str], ...]]:
        """The highest chance of any of the restored words, and the families that they belong to."""
        chances, families = [0.0], []
        for word in plain.split():
            begins = beginnings(word)
            chances += [self.words[word]] if word in self.words else [self.begins.get(b, 0.0) for b in begins]
            families += [(b, word) for b in begins if b in self.families]
        return max(chances), tuple(families)

    def look_up(self, word: str) -> tuple[float, tuple[tuple[str, str], ...]]:
        """The judgement of a lower-cased word as it is written."""
        found = self.known.get(word)
        if found is None:
            if len(self.known) > CACHE:
                self.known.clear()
            found = self.known[word] = self.judge(self.reader.plain(word))
        return found

    def score(self, text: str) -> float:
        """Chance that a word or the surest family makes the text toxic, taken as independent; BASE_SCORE for none."""
        text = text.lower()
        clean = 1 - BASE_SCORE
        members: set[tuple[str, str]] = set()
        judged = [self.look_up(word) for word in set(text.split())]
        judged += [self.judge(self.reader.word(run)) for run in {m[0] for m in SPACED.finditer(text)}]
        for chance, families in judged:
            clean *= 1 - chance
            members.update(families)
        sizes = Counter(family for family, _ in members)
        return 1 - clean * (1 - max((self.families[f] for f, n in sizes.items() if n >= FAMILY), default=0.0))


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Learn the language model from all texts and the lexicon from at most ``max_examples`` labelled ones.

    ``labels`` holds only the rows that may be learned from; a hash of the id
    picks among them.  Near copies of a document count once.  A word, a
    beginning or a family enters the lexicon if toxic documents have it far
    more often than chance allows and few others do.  Without toxic examples the lexicon is empty.
    """
    reader = Deobfuscator.from_counts(count_trigrams(docs, text_col))
    picked = (
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
        .groupBy(F.col(id_col).alias("id")).agg((F.max(label_col) == 1).alias("toxic"))
        .orderBy(F.xxhash64("id"), "id").limit(max_examples)
    )
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column("text")):
                part = batch.slice(a, b - a)
                marks = [int(s[0].view(np.int64)) if len(s) else 0 for s in shingle_hashes(part.column("text"), 5)]
                words = [sorted(set(reader.restore(t).split())) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("toxic"), pa.array(marks, pa.int64()), pa.array(words, pa.list_(pa.string()))],
                    names=["id", "toxic", "mark", "words"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    folder = run_folder(docs.sparkSession, "toxicity-examples")
    rows.join(F.broadcast(picked), "id").select("id", "toxic", "text").mapInArrow(
        describe, f"id {kind}, toxic boolean, mark long, words array<string>"
    ).write.parquet(folder)
    first = Window.partitionBy("mark").orderBy("id")
    examples = docs.sparkSession.read.parquet(folder).withColumn("copy", F.row_number().over(first)).where("copy = 1")
    return _learned(examples, reader)


def _learned(examples: DataFrame, reader: Deobfuscator) -> ToxicityModel:
    total = examples.agg(F.count_if("toxic").alias("toxic"), F.count("*").alias("all")).first()
    if not total.toxic or total.toxic == total.all:
        return ToxicityModel(reader, {})
    # The chance of so many toxic documents by accident is below one in a million for each entry.
    needed = 14 / -math.log(total.toxic / total.all)

    def telling(counts: DataFrame) -> dict[str, float]:
        """Chances of the entries that mark toxic documents: k of the n documents that hold each entry are toxic.

        A chance is a lower bound, so rare entries need clearer evidence.
        """
        share, z = F.col("k") / F.col("n"), CONFIDENCE
        spread = z * F.sqrt(share * (1 - share) / F.col("n") + z * z / (4 * F.col("n") ** 2))
        chance = (share + z * z / (2 * F.col("n")) - spread) / (1 + z * z / F.col("n"))
        found = counts.where(F.col("k") >= needed).select("entry", chance.alias("chance")).where(F.col("chance") >= SURE)
        return {r.entry: r.chance for r in found.collect()}

    words = telling(
        examples.select("toxic", F.explode("words").alias("entry")).groupBy("entry")
        .agg(F.count_if("toxic").alias("k"), F.count("*").alias("n"))
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents by beginning: with a word that is not listed, and with a family."""
        for batch in batches:
            tally: Counter[tuple[str, bool, bool]] = Counter()
            for toxic, held in zip(batch.column("toxic").to_pylist(), batch.column("words").to_pylist(), strict=True):
                # A listed word says nothing about the other words that begin like it.
                tally.update((b, False, toxic) for b in {b for w in held if w not in words for b in beginnings(w)})
                sizes = Counter(b for w in held for b in beginnings(w))
                tally.update((b, True, toxic) for b, n in sizes.items() if n >= FAMILY)
            entries, family, toxic = zip(*tally, strict=True) if tally else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(entries, pa.string()), pa.array(family, pa.bool_()), pa.array(toxic, pa.bool_()), pa.array(tally.values(), pa.int64())],
                names=["entry", "family", "toxic", "n"],
            )

    shared = stored(
        examples.select("toxic", "words").mapInArrow(count, "entry string, family boolean, toxic boolean, n long")
        .groupBy("entry", "family").agg(F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("k"), F.sum("n").alias("n")),
        "word-beginnings",
    )
    return ToxicityModel(reader, words, telling(shared.where("not family")), telling(shared.where("family")))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Column of toxicity scores (0 to 1) of whole texts; a null text scores like an empty one."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array((model.score(t.as_py() or "") for t in texts), pa.float64())

    return score(text)
