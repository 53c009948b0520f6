"""Language identification with a string kernel.

Two texts are as similar as the sets of character n-grams (lengths 1 to 4)
that occur in them.  A sample of labelled texts serves as landmarks; their
kernel matrix gives a low-rank feature space (Nystroem), in which one ridge
regression per language separates it from all others.  New texts are scored
batch by batch with matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.arrays import mix, slices
from blotter.session import run_folder

LONGEST = 4
PIECE = 1_000_000  # characters hashed at a time
EXAMPLES = 400  # labelled texts for each language
LANDMARKS = 300
RIDGE = 1e-2
BATCH_BYTES = 1_000_000  # texts scored in one product
LETTER = r"\p{L}"


def ngrams(text: str) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct character n-grams in a text."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    found = np.zeros(0, np.uint64)
    for start in range(0, len(points), PIECE):
        piece = points[start : start + PIECE + LONGEST - 1]
        held, hashes = np.zeros(len(piece), np.uint64), [found]
        for n in range(1, min(LONGEST, len(piece)) + 1):
            held = held[: len(piece) - n + 1] * np.uint64(0x100000001B3) + piece[n - 1 :] + np.uint64(1)
            hashes.append(mix(held + np.uint64(n)))
        every = np.sort(np.concatenate(hashes))
        found = every[np.append(True, every[1:] != every[:-1])]
    return found


def _places(keys: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Where the members of ``found`` that ``keys`` has stand in it; both are sorted."""
    at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
    return at[keys[at] == found]


@dataclass
class Landmarks:
    """Which landmark texts have each n-gram: ``members`` from one of ``starts`` to the next, for each of ``keys``."""

    keys: np.ndarray
    starts: np.ndarray
    members: np.ndarray
    sizes: np.ndarray  # n-grams of each landmark

    @classmethod
    def of(cls, texts: list[np.ndarray]) -> Landmarks:
        sizes = np.array([len(t) for t in texts])
        every = np.concatenate(texts)
        order = np.argsort(every, kind="stable")
        keys, starts = np.unique(every[order], return_index=True)
        return cls(keys, np.append(starts, len(every)), np.repeat(np.arange(len(texts), dtype=np.int32), sizes)[order], sizes)

    def similarity(self, found: np.ndarray) -> np.ndarray:
        """Cosine of a text's n-gram set with that of each landmark."""
        at = _places(self.keys, found)
        counts = self.starts[at + 1] - self.starts[at]
        entries = np.arange(counts.sum()) + np.repeat(self.starts[at] - (np.cumsum(counts) - counts), counts)
        shared = np.bincount(self.members[entries], minlength=len(self.sizes))
        return shared / np.sqrt(self.sizes * float(max(len(found), 1)))


@dataclass
class LanguageModel:
    """``weights`` has a row for each n-gram in ``keys`` and a column for each language; other n-grams weigh 0."""

    languages: list[str]
    keys: np.ndarray
    weights: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        """The batch's presence matrix (texts by n-grams, given by the places of its ones) times the weights, by text length."""
        found = [ngrams(text) for text in texts]
        sizes = np.array([len(f) for f in found])
        every = np.concatenate(found)
        places = np.minimum(np.searchsorted(self.keys, every), len(self.keys) - 1)
        known = self.keys[places] == every
        ends = np.cumsum(sizes)
        product = np.zeros((len(texts), len(self.languages)))
        for column, weights in enumerate(self.weights.T):
            sums = np.concatenate([[0.0], np.cumsum(weights[places] * known, dtype=np.float64)])
            product[:, column] = sums[ends] - sums[ends - sizes]
        return product / np.sqrt(np.maximum(sizes, 1))[:, None]


def fit(landmarks: Landmarks, kernel: np.ndarray, similar: np.ndarray, languages: list[str]) -> LanguageModel:
    """One-versus-rest kernel ridge regression on the landmarks' feature space.

    ``kernel`` compares the landmarks with each other, ``similar`` each example with the landmarks.
    """
    names = sorted(set(languages))
    target = np.where(np.array(languages)[:, None] == np.array(names)[None, :], 1.0, -1.0)
    values, vectors = np.linalg.eigh(kernel)
    kept = values > 1e-6 * values.max()
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    mapped = similar @ whiten
    # Each language counts alike, however many examples it has.
    share = np.array([languages.count(x) for x in languages], float)
    weighted = mapped / share[:, None]
    beta = np.linalg.solve(weighted.T @ mapped + RIDGE * np.eye(mapped.shape[1]) / len(similar), weighted.T @ target)
    by_landmark = whiten @ beta / np.sqrt(landmarks.sizes)[:, None]
    columns = [np.add.reduceat(column[landmarks.members], landmarks.starts[:-1]) for column in by_landmark.T]
    return LanguageModel(names, landmarks.keys, np.stack(columns, axis=1).astype(np.float32))


def learn_languages(
    docs: DataFrame, allowed, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    examples: int = EXAMPLES,
) -> LanguageModel | None:
    """Learn from at most ``examples`` texts of each language among the rows that meet ``allowed``.

    Which ones is decided by a hash of the id.  Texts without a letter are
    not learned from.  None if there is nothing to learn from.
    """
    usable = docs.where(allowed & F.col(lang_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang")
    )
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    picked = usable.withColumn("n", F.row_number().over(by_hash)).where(F.col("n") <= examples).select("id").distinct()
    texts = (
        docs.where(allowed & F.col(lang_col).isNotNull() & F.col(text_col).rlike(LETTER))
        .join(F.broadcast(picked), F.col(id_col) == F.col("id"), "left_semi")
        .select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("draw"))
    )

    folder = run_folder(docs.sparkSession, "language-examples")
    texts.write.parquet(folder)
    stored = docs.sparkSession.read.parquet(folder)
    chosen = stored.orderBy("draw", "lang").limit(LANDMARKS).select("text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column("text"):
                yield pa.RecordBatch.from_arrays([pa.array([ngrams(text.as_py()).tobytes()])], names=["found"])

    sets = [np.frombuffer(r.found, np.uint64) for r in chosen.mapInArrow(describe, "found binary").toLocalIterator()]
    if not sets:
        return None
    landmarks = Landmarks.of(sets)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [landmarks.similarity(ngrams(text.as_py())) for text in batch.column("text")]
            columns = [batch.column("lang"), pa.array(rows, pa.list_(pa.float64())), batch.column("draw")]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "similar", "draw"])

    compared = stored.mapInArrow(compare, "lang string, similar array<double>, draw long").toPandas()
    rows = compared.sort_values(["draw", "lang"])
    kernel = np.stack([landmarks.similarity(s) for s in sets])
    return fit(landmarks, kernel, np.stack(rows["similar"].tolist()), rows["lang"].tolist())


def identify_languages(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) for every whole text.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text without a model.  Equal scores go to the first language in
    alphabetical order.  Columns of these names are replaced.
    """
    if model is None:
        return docs.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})

    @F.arrow_udf("struct<lang:string,score:double>")
    def classify(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for a, b in slices(texts, BATCH_BYTES):
            if b > a:
                found = model.scores([t or "" for t in texts.slice(a, b - a).to_pylist()])
                names += [model.languages[i] for i in found.argmax(1)]
                scores.append(np.clip((found.max(1) + 1) / 2, 0, 1).astype(float))
        values = np.concatenate(scores) if scores else np.zeros(0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(values)], names=["lang", "score"])

    found = docs.withColumn("__found", classify(F.col(text_col)))
    readable = F.coalesce(F.col(text_col).rlike(LETTER), F.lit(False))
    return found.withColumns({
        "lang_pred": F.when(readable, F.col("__found.lang")).otherwise("und"),
        "score": F.when(readable, F.col("__found.score")).otherwise(0.0),
    }).drop("__found")
