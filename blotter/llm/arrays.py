"""Texts as flat numpy arrays: the shared ground of the vectorised text operators.

An Arrow batch of strings already is one long byte buffer with offsets, so
words can be found and hashed for a whole batch with a few array operations
and no per-word Python object.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

CHUNK_BYTES = 4_000_000
HASH_BYTES = 1_000_000  # texts hashed at a time; each worker keeps two tables of this many numbers
BATCH_ROWS = 1000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_powers: dict[str, np.ndarray] = {}


def with_small_batches(spark: SparkSession) -> SparkSession:
    """Let Spark hand whole texts to Python in batches of at most BATCH_ROWS rows; its own limit suits short rows."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return spark


def slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of ``texts`` that hold about ``limit`` bytes each, so long texts come in small groups."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    start, held = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if held and held + size > limit:
            yield start, i
            start, held = i, 0
        held += size
    yield start, len(sizes)


def in_slices(texts: pa.Array, fn: Callable[[pa.Array], pa.Array], limit: int = CHUNK_BYTES) -> pa.Array:
    """Apply ``fn`` to ``texts`` slice by slice (nulls as empty texts) and join the results."""
    filled = pc.fill_null(texts, "")
    return pa.concat_arrays([fn(filled.slice(a, b - a)) for a, b in slices(filled, limit)])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and the offset at which each text starts (one more at the end)."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    held = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of an odd base and of its inverse, modulo 2**64."""
    if not _powers or len(_powers["up"]) < n:
        size = max(n, HASH_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            out = np.ones(size, np.uint64)
            filled = 1
            while filled < size:
                step = np.uint64(pow(base, filled, 1 << 64))
                take = min(filled, size - filled)
                out[filled : filled + take] = out[:take] * step
                filled += take
            _powers[name] = out
    return _powers["up"], _powers["down"]


def word_hashes(texts: pa.Array, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the index of each text's first word (one more at the end).

    Words are the longest possible runs of bytes for which ``between`` is
    false, by default those other than space, tab and line controls; A-Z
    count as a-z.
    """
    raw, offsets = text_bytes(texts)
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = _LOWER[raw]
    inside = ~between[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    first = inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = _power(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * down[starts]
    hashes = mix(hashes ^ ((ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)))
    return hashes, np.searchsorted(starts, offsets)


def shingle_hashes(texts: pa.Array, words: int) -> list[np.ndarray]:
    """For each text its distinct word shingles as a sorted array of 64-bit hashes.

    A text with fewer than ``words`` words has its whole word sequence as its
    only shingle; one without words has none.
    """
    hashes, offsets = word_hashes(texts)
    factors = [np.uint64(pow(_BASE, 3 + 2 * j, 1 << 64)) for j in range(words)]
    whole = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for j, factor in enumerate(factors):
        whole += hashes[j : j + len(whole)] * factor
    whole = mix(whole)
    out = []
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        if b - a >= words:
            out.append(np.unique(whole[a : b - words + 1]))
        elif b > a:
            short = hashes[a:b] * np.array(factors[: b - a])
            out.append(mix(short.sum(keepdims=True) + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
