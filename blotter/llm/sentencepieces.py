"""SentencePiece BPE encoding and decoding with whole batches of words merged at once.

The distinct words of a batch lie in one flat array of symbols.  In every
round each word finds its best-ranked adjacent pair (a segmented minimum,
the leftmost one on ties) and all words merge that pair at the same time;
words without a pair left are compacted away.  This is the merge order of
the reference algorithm, word by word, so the ids are exactly the same.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.llm.arrays import in_slices

SPACE = "▁"
# A piece never has a space mark after another character, so no merge crosses these words.
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
LONG_WORD = 200
MAX_WORDS = 400_000
SLICE_BYTES = 1_000_000
NO_PAIR = np.int32(1 << 30)


@dataclass
class Vocabulary:
    """Pieces of a BPE model with byte fallback, and the pairs of pieces that merge."""

    pieces: list[str]
    byte_of: dict[int, int]  # id of a byte piece -> its byte
    silent: set[int]  # control pieces, which decode to nothing
    unknown: int
    ranks: np.ndarray = field(repr=False)  # merge order of each piece, lowest first
    mergeable: np.ndarray = field(repr=False)

    def __post_init__(self):
        size = len(self.pieces)
        ids = {self.pieces[i]: i for i in np.flatnonzero(self.mergeable).tolist()}
        self.char_ids = {p: i for p, i in ids.items() if len(p) == 1}
        merges = {}
        for piece, i in ids.items():
            for cut in range(1, len(piece)):
                left, right = ids.get(piece[:cut]), ids.get(piece[cut:])
                if left is not None and right is not None:
                    merges[left * size + right] = i
        self.merges = merges
        self.pair_keys = np.array(sorted(merges), np.int64)
        self.pair_ids = np.array([merges[k] for k in self.pair_keys.tolist()], np.int64)
        self.byte_ids = {b: i for i, b in self.byte_of.items()}

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair merges to, -1 where there is none."""
        if not len(self.pair_keys):
            return np.full(len(left), -1)
        keys = left.astype(np.int64) * len(self.pieces) + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == keys) & (left >= 0) & (right >= 0), self.pair_ids[at], -1)


def load_vocabulary(model_path: str) -> Vocabulary:
    """Read a SentencePiece BPE model file (identity normalisation, leading space mark, byte fallback)."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    size = model.get_piece_size()
    scores = np.array([model.get_score(i) for i in range(size)])
    special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i) for i in range(size)]
    return Vocabulary(
        pieces=[model.id_to_piece(i) for i in range(size)],
        byte_of={i: int(model.id_to_piece(i)[3:5], 16) for i in range(size) if model.is_byte(i)},
        silent={i for i in range(size) if model.is_control(i)},
        unknown=model.unk_id(),
        ranks=np.unique(-scores, return_inverse=True)[1].astype(np.int32),
        mergeable=~np.array(special),
    )


def merge_long_word(symbols: list[int], vocabulary: Vocabulary) -> list[int]:
    """Merge one word with a priority queue; for words so long that a round per merge would be slow."""
    size, merges, ranks = len(vocabulary.pieces), vocabulary.merges, vocabulary.ranks
    after = list(range(1, len(symbols) + 1))
    before = list(range(-1, len(symbols) - 1))
    queue: list[tuple[int, int, int, int]] = []

    def offer(i: int) -> None:
        j = after[i]
        if j < len(symbols) and symbols[i] >= 0 and symbols[j] >= 0:
            piece = merges.get(symbols[i] * size + symbols[j])
            if piece is not None:
                heapq.heappush(queue, (int(ranks[piece]), i, symbols[i], symbols[j]))

    for i in range(len(symbols) - 1):
        offer(i)
    gone = [False] * len(symbols)
    while queue:
        _, i, left, right = heapq.heappop(queue)
        j = after[i]
        if gone[i] or symbols[i] != left or j >= len(symbols) or symbols[j] != right:
            continue
        symbols[i] = merges[left * size + right]
        gone[j] = True
        after[i] = after[j]
        if after[i] < len(symbols):
            before[after[i]] = i
        offer(i)
        if before[i] >= 0:
            offer(before[i])
    return [s for s, dropped in zip(symbols, gone, strict=True) if not dropped]


def encode_words(words: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all words in one flat array, and the offset of each word's ids (one more at the end)."""
    lengths = np.array([len(w) for w in words], np.int64)
    points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    seen, inverse = np.unique(points, return_inverse=True)
    # A character outside the vocabulary keeps its place as a negative symbol, which never merges.
    known = np.array([vocabulary.char_ids.get(chr(c), -1 - int(c)) for c in seen.tolist()], np.int32)
    symbols = known[inverse] if len(points) else np.zeros(0, np.int32)
    word_of = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
    done: list[tuple[np.ndarray, np.ndarray]] = []

    long = lengths > LONG_WORD
    if long.any():
        starts = np.concatenate([[0], np.cumsum(lengths)])
        for w in np.flatnonzero(long).tolist():
            merged = merge_long_word(symbols[starts[w] : starts[w + 1]].tolist(), vocabulary)
            done.append((np.full(len(merged), w, np.int32), np.array(merged, np.int32)))
        rest = ~long[word_of]
        symbols, word_of = symbols[rest], word_of[rest]

    pair, rank = _pairs_at(np.arange(len(symbols)), symbols, word_of, vocabulary)
    while len(symbols):
        starts = np.flatnonzero(np.concatenate([[True], word_of[1:] != word_of[:-1]]))
        counts = np.diff(np.concatenate([starts, [len(symbols)]]))
        best = np.minimum.reduceat(rank, starts)
        if (best == NO_PAIR).any():
            ended = np.repeat(best == NO_PAIR, counts)
            done.append((word_of[ended], symbols[ended]))
            going = np.flatnonzero(~ended)
            symbols, word_of, pair, rank = symbols[going], word_of[going], pair[going], rank[going]
            best, counts = best[best != NO_PAIR], counts[best != NO_PAIR]
            if not len(symbols):
                break
        hits = np.flatnonzero(rank == np.repeat(best, counts))
        hits = hits[np.concatenate([[True], word_of[hits[1:]] != word_of[hits[:-1]]])]
        symbols[hits] = pair[hits]
        keep = np.ones(len(symbols), bool)
        keep[hits + 1] = False
        kept = np.flatnonzero(keep)
        symbols, word_of, pair, rank = symbols[kept], word_of[kept], pair[kept], rank[kept]
        new = hits - np.arange(len(hits))
        for at in (new, np.maximum(new - 1, 0)):
            pair[at], rank[at] = _pairs_at(at, symbols, word_of, vocabulary)

    if not done:
        return np.zeros(0, np.int32), np.zeros(len(words) + 1, np.int64)
    word_of, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
    order = np.argsort(word_of, kind="stable")
    return _spell_unknown(word_of[order], symbols[order], len(words), vocabulary)


def _pairs_at(at, symbols, word_of, vocabulary):
    """The merge of each symbol with the next one of the same word, and its rank; -1 and NO_PAIR where none is."""
    if not len(at):
        return np.zeros(0, np.int32), np.zeros(0, np.int32)
    following = np.minimum(at + 1, len(symbols) - 1)
    joined = (following > at) & (word_of[following] == word_of[at])
    pair = np.where(joined, vocabulary.merged(symbols[at], symbols[following]), -1).astype(np.int32)
    return pair, np.where(pair >= 0, vocabulary.ranks[pair], NO_PAIR)


def _spell_unknown(word_of, symbols, words, vocabulary):
    """Replace characters outside the vocabulary by the pieces of their UTF-8 bytes."""
    if (symbols < 0).any():
        spelt = {
            s: [vocabulary.byte_ids.get(b, vocabulary.unknown) for b in chr(-1 - s).encode("utf-8", "replace")]
            for s in np.unique(symbols[symbols < 0]).tolist()
        }
        sizes = np.ones(len(symbols), np.int64)
        for at in np.flatnonzero(symbols < 0).tolist():
            sizes[at] = len(spelt[int(symbols[at])])
        out = np.repeat(symbols, sizes)
        starts = np.cumsum(sizes) - sizes
        for at in np.flatnonzero(symbols < 0).tolist():
            out[starts[at] : starts[at] + sizes[at]] = spelt[int(symbols[at])]
        word_of, symbols = np.repeat(word_of, sizes), out
    return symbols, np.searchsorted(word_of, np.arange(words + 1))


class WordTable:
    """Ids of the words met so far, so that a word is merged once however many batches it occurs in."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.clear()

    def clear(self) -> None:
        self.codes: dict[str, int] = {}
        self.ids, self.offsets = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def lookup(self, words: list[str]) -> np.ndarray:
        """A code for each word; code c has the ids between offsets c and c + 1."""
        if len(self.codes) > MAX_WORDS:
            self.clear()
        new = [w for w in words if w not in self.codes]
        if new:
            ids, offsets = encode_words(new, self.vocabulary)
            self.codes.update(zip(new, range(len(self.codes), len(self.codes) + len(new)), strict=True))
            self.offsets = np.concatenate([self.offsets, offsets[1:] + len(self.ids)])
            self.ids = np.concatenate([self.ids, ids])
        return np.fromiter(map(self.codes.__getitem__, words), np.int64, len(words))


def encode_texts(texts: pa.Array, table: WordTable) -> pa.Array:
    """Token ids of each text as a list array; an empty text has none."""
    words: list[str] = []
    counts = []
    for text in texts.to_pylist():
        found = WORD.findall(SPACE + text.replace(" ", SPACE)) if text else []
        counts.append(len(found))
        words += found
    coded = pa.array(words, pa.string()).dictionary_encode()
    codes = table.lookup(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
    sizes = np.diff(table.offsets)[codes]
    ends = np.cumsum(sizes)
    flat = np.repeat(table.offsets[codes] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
    marks = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)]
    return pa.ListArray.from_arrays(pa.array(marks, pa.int32()), pa.array(table.ids[flat], pa.int32()))


def decode_ids(ids: list[int], vocabulary: Vocabulary) -> str:
    """The text of token ids: pieces joined, byte pieces read as UTF-8, the leading space mark dropped.

    A byte that belongs to no valid character becomes one replacement character.
    """
    pieces, byte_of = vocabulary.pieces, vocabulary.byte_of
    if vocabulary.silent.isdisjoint(ids) and byte_of.keys().isdisjoint(ids) and vocabulary.unknown not in ids:
        text = "".join(map(pieces.__getitem__, ids))
        return text[text.startswith(SPACE) :].replace(SPACE, " ")
    out: list[str] = []
    held = bytearray()
    first = True
    for i in [*ids, None]:
        if i in byte_of:
            held.append(byte_of[i])
            first = False
            continue
        if held:
            out.append(_utf8(bytes(held)))
            held.clear()
        if i is None or i in vocabulary.silent:
            continue
        piece = " ⁇ " if i == vocabulary.unknown else pieces[i]
        out.append(piece[first and piece.startswith(SPACE) :].replace(SPACE, " "))
        first = False
    return "".join(out)


def _utf8(data: bytes) -> str:
    out, at = [], 0
    while at < len(data):
        try:
            out.append(data[at:].decode())
            break
        except UnicodeDecodeError as wrong:
            out.append(data[at : at + wrong.start].decode() + "�")
            at += wrong.start + 1
    return "".join(out)


def token_ids(text: Column, vocabulary: Vocabulary) -> Column:
    """Column of token ids (array of int) of whole texts; a null or empty text has an empty array."""

    table = WordTable(vocabulary)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield in_slices(texts, lambda part: encode_texts(part, table), SLICE_BYTES)
        table.clear()  # an idle worker keeps no words

    # Spark would otherwise run the encoding again inside every function that takes its result.
    return encode.asNondeterministic()(text)


def decoded_text(ids: Column, vocabulary: Vocabulary) -> Column:
    """Column of the text that an array of token ids stands for; null reads as no tokens."""

    # An ASCII byte piece is a whole character by itself.
    ascii_of = {i: chr(b) for i, b in vocabulary.byte_of.items() if b < 128}
    spelt = pa.array([ascii_of.get(i, piece) for i, piece in enumerate(vocabulary.pieces)], pa.string())
    rare = pa.array([*(vocabulary.byte_of.keys() - ascii_of), *vocabulary.silent, vocabulary.unknown], pa.int32())

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        lists = pc.fill_null(lists, pa.scalar([], lists.type)) if lists.null_count else lists
        joined = pc.binary_join(pa.ListArray.from_arrays(lists.offsets, spelt.take(lists.values)), "")
        texts = pc.replace_substring(pc.replace_substring_regex(joined, f"^{SPACE}", ""), SPACE, " ")
        # Other byte pieces, control and unknown pieces need their neighbours to be read: those few texts are decoded one by one.
        special = np.add.accumulate(np.concatenate([[0], pc.is_in(lists.values, rare).to_numpy(zero_copy_only=False)]))
        marks = lists.offsets.to_numpy()
        odd = special[marks[1:]] > special[marks[:-1]]
        if odd.any():
            own = pa.array([decode_ids(lists[i].as_py(), vocabulary) for i in np.flatnonzero(odd).tolist()], pa.string())
            texts = pc.replace_with_mask(texts, pa.array(odd), own)
        return texts

    return decode(ids)
