"""SentencePiece BPE by rounds of merges over many words at once.

No piece reaches from a letter over the space behind it, so texts are cut into
words there, and each different word of a task's texts is merged once.  All
words lie in one flat array of symbols, cut further wherever no piece of the
vocabulary fits across.  In each round every stretch between two cuts finds its
pair of best rank and merges all places of that rank, leftmost first; the array
is then compacted, and stretches without a pair leave it.  The library merges
one pair at a time, best score first, then leftmost.  A round does the same
merges in the same order: where one of them opens a pair that would come next,
the rest of that stretch waits.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from parcelstar.llm.byte_pairs import _texts_of as joined
from parcelstar.llm.texts import keyed_texts, slices

SPACE = "▁"  # stands for a space in pieces
WORDS = re.compile(r"\n|▁*[^▁\n]+|▁+")
MERGED_BYTES = 8_000_000
LETTERS_AT_ONCE = 500_000  # merging takes some hundred bytes for each letter
NONE = np.int64(2**40)
PROBE = " ﬁ é\t A  b "


def _each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("sentence-pieces", _each_byte)


def _windows(points: np.ndarray, width: int) -> np.ndarray:
    """Each run of two or three code points as one integer."""
    out = points[: len(points) - width + 1].copy()
    for i in range(1, width):
        out = out << 21 | points[i : len(points) - width + 1 + i]
    return out


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)


def _member(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


class Pieces:
    """The pieces of a model file; a symbol is a piece's id, or ``~letter`` for a letter that is none."""

    def __init__(self, path: str):
        library = SentencePieceProcessor(model_file=path)
        ids = range(library.get_piece_size())
        kinds = [(library.is_control(i) or library.is_unknown(i), library.is_byte(i)) for i in ids]
        self.begin, self.end = library.bos_id(), library.eos_id()
        pieces = {library.id_to_piece(i): i for i in ids if kinds[i] == (False, False)}
        if library.normalize(PROBE) != (SPACE + PROBE).replace(" ", SPACE):
            raise ValueError("only models that keep texts as they are and put a space before them are supported")
        if any(WORDS.fullmatch(p) is None for p in pieces):
            raise ValueError("a piece reaches over the end of a word")
        self.bytes = np.array([i for i in ids if kinds[i][1]], np.int64)
        if len(self.bytes) != 256:
            raise ValueError("the model has no pieces for single bytes")
        value = {i: bytes([b]) for b, i in enumerate(self.bytes.tolist())}
        texts = [value.get(i, b"" if kinds[i][0] else library.id_to_piece(i).replace(SPACE, " ").encode()) for i in ids]
        self.texts = pa.array(texts, pa.binary())

        symbol = {c: ~ord(c) for p in pieces for c in p} | pieces
        self.symbols = ~np.arange(0x110000)
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        _, rank = np.unique([-library.get_score(i) for i in ids], return_inverse=True)
        pairs = [
            (symbol[p[:k]] << 32 ^ symbol[p[k:]] & 0xFFFFFFFF, i)
            for p, i in pieces.items() for k in range(1, len(p)) if p[:k] in symbol and p[k:] in symbol
        ]
        table = np.array(sorted(pairs), np.int64).reshape(-1, 2)
        self.pairs, self.merged, self.rank = table[:, 0].copy(), table[:, 1].copy(), rank[table[:, 1]]
        self.twos = np.unique([int(_windows(_points(p), 2)[0]) for p in pieces if len(p) == 2])
        self.threes = np.unique(np.concatenate([_windows(_points(p), 3) for p in pieces if len(p) > 2]))

    def of(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank of each pair of symbols, ``NONE`` where they don't merge, and the piece that they merge to."""
        keys = left << 32 ^ right & 0xFFFFFFFF
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.rank[at], NONE), self.merged[at]

    def _crossed(self, points: np.ndarray) -> np.ndarray:
        """Whether some piece fits across each place between two letters."""
        crossed = _member(_windows(points, 2), self.twos)
        if len(points) > 2:
            three = _member(_windows(points, 3), self.threes)
            crossed[1:] |= three
            crossed[:-1] |= three
        return crossed

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All words' ids in one array, and the number of ids of each word."""
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        start = 0
        while start < len(words):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + LETTERS_AT_ONCE, "right")))
            found.append(self._merge(words[start:stop]))
            start = stop
        ids, counts = zip(*found)
        return np.concatenate(ids), np.concatenate(counts)

    def _merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        points = _points("".join(words))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths)
        done = np.full(len(points), NONE)
        symbols, place = self.symbols[points], np.arange(len(points))
        joined_on = np.append(self._crossed(points), False) if len(points) > 1 else np.array([False])
        joined_on[ends - 1] = False  # whether a symbol's stretch goes on behind it
        rank, merged = np.full(len(symbols), NONE), np.zeros(len(symbols), np.int64)
        new = np.flatnonzero(joined_on)  # pairs with the symbol behind that have not been looked up
        while len(symbols):
            rank[new], merged[new] = self.of(symbols[new], symbols[new + 1])
            first = np.flatnonzero(np.r_[True, ~joined_on[:-1]])
            best = np.minimum.reduceat(rank, first)
            stretch = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(symbols))))
            going = (best < NONE)[stretch]
            done[place[~going]] = symbols[~going]
            at = self._in_order(np.flatnonzero((rank == best[stretch]) & going), stretch, symbols, rank, merged, joined_on)
            symbols[at], joined_on[at], rank[at] = merged[at], joined_on[at + 1], NONE
            going[at + 1] = False
            opened = np.zeros(len(symbols), bool)
            opened[at] = True
            opened[at - 1] = opened[at - 2] = True  # what was before the pair is one or two places back
            symbols, place, joined_on, rank, merged = (x[going] for x in (symbols, place, joined_on, rank, merged))
            new = np.flatnonzero(opened[going] & joined_on)
        return self._ids(done, ends, lengths)

    def _in_order(self, at, stretch, symbols, rank, merged, joined_on) -> np.ndarray:
        """Those of the equally ranked pairs ``at`` that merge before any pair that these merges open."""
        if not len(at):
            return at
        chained = np.r_[False, at[1:] == at[:-1] + 1]  # of overlapping pairs, as in "aaa", every second one merges
        order = np.arange(len(at))
        at = at[(order - np.maximum.accumulate(np.where(chained, 0, order))) % 2 == 0]
        same = np.r_[False, stretch[at[1:]] == stretch[at[:-1]]]
        if not same.any():
            return at
        before = symbols[at - 1]
        touching = np.r_[False, at[1:] == at[:-1] + 2]
        before[touching] = merged[at[np.flatnonzero(touching) - 1]]
        left = np.where((at > 0) & joined_on[at - 1], self.of(before, merged[at])[0], NONE)
        after = np.minimum(at + 2, len(symbols) - 1)
        right = np.where(joined_on[at + 1], self.of(merged[at], symbols[after])[0], NONE)
        opened = np.cumsum(np.minimum(left, right) <= rank[at])
        earlier = np.r_[0, opened[:-1]]
        start = np.maximum.accumulate(np.where(same, 0, order[: len(at)]))
        return at[earlier == earlier[start]]

    def _ids(self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols as ids, with the bytes of letters that are no piece."""
        word = np.repeat(np.arange(len(ends)), lengths)[symbols != NONE]
        symbols = symbols[symbols != NONE]
        other, which = np.unique(symbols[symbols < 0], return_inverse=True)
        spelled = [self.bytes[list(chr(~c).encode())] for c in other.tolist()]
        count = np.ones(len(symbols), np.int64)
        count[symbols < 0] = np.array([len(s) for s in spelled], np.int64)[which]
        ids = np.repeat(symbols, count)
        if spelled:
            starts = np.cumsum([0, *map(len, spelled[:-1])])
            n = count[symbols < 0]
            ids[ids < 0] = np.concatenate(spelled)[np.repeat(starts[which] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        return ids, np.bincount(word, count, len(ends)).astype(np.int64)


@lru_cache(maxsize=2)
def load_pieces(path: str) -> Pieces:
    return Pieces(path)


def encode(df: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``ids``, the ids of every whole text between the begin and the end id.

    ``model`` is the path of a BPE model file with byte pieces that every
    worker can read.  One row for each input row; a NULL or empty text has the
    begin and end ids only.
    """
    rows = keyed_texts(df, id_col, text_col)

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model)
        held: list[tuple[pa.Array, list[np.ndarray]]] = []
        numbers: dict[str, int] = {}
        size = 0
        for batch in slices(batches):
            texts = []
            for text in batch.column("text").to_pylist():
                found = WORDS.findall(SPACE + text.replace(" ", SPACE)) if text else []
                for word in set(found).difference(numbers):
                    numbers[word] = len(numbers)
                texts.append(np.fromiter(map(numbers.__getitem__, found), np.int64, len(found)))
            held.append((batch.column("id"), texts))
            size += batch.column("text").nbytes
            if size >= MERGED_BYTES:
                yield from _texts_ids(pieces, numbers, held)
                held, numbers, size = [], {}, 0
        yield from _texts_ids(pieces, numbers, held)

    out = rows.mapInArrow(encoded, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>")
    return out.withColumnRenamed("id", id_col)


def _texts_ids(pieces: Pieces, numbers: dict[str, int], held: list) -> Iterator[pa.RecordBatch]:
    ids, counts = pieces.encode(list(numbers))
    # Begin and end are two more words, of one id each.
    ids, counts = np.r_[ids, pieces.begin, pieces.end].astype(np.int32), np.r_[counts, 1, 1]
    starts = np.cumsum(counts) - counts
    begin, end = np.array([len(numbers)]), np.array([len(numbers) + 1])
    for keys, texts in held:
        words = np.concatenate([part for text in texts for part in (begin, text, end)])
        length = counts[words]
        ends = np.cumsum(length)
        tokens = ids[np.repeat(starts[words] - ends + length, length) + np.arange(length.sum())]
        bounds = np.r_[0, ends][np.cumsum([0, *(len(t) + 2 for t in texts)])]
        yield pa.RecordBatch.from_arrays([keys, pa.ListArray.from_arrays(bounds.astype(np.int32), tokens)], ["id", "ids"])


def decode(df: DataFrame, model: str, ids_col: str = "ids", out: str = "decoded") -> DataFrame:
    """Add the text that the ids of ``ids_col`` stand for, without the space put before it; NULL for NULL.

    Bytes that are no UTF-8 become U+FFFD, each one.  The id for unknown text,
    which ``encode`` never gives, stands for nothing.
    """
    kept = [c for c in df.columns if c != out]
    schema = df.select(*kept).schema.add(out, "string")

    def decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = load_pieces(model).texts
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                found = joined(part.column(ids_col), texts).to_pylist()
                found = [t if t is None else t.removeprefix(b" ").decode(errors="sentence-pieces") for t in found]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.string())], [*kept, out])

    return df.select(*kept).mapInArrow(decoded, schema)


def pack(df: DataFrame, ids_col: str = "ids", out: str = "packed") -> DataFrame:
    """Add the ids as bytes, four for each, lowest first: the form in which training jobs map them; NULL for NULL."""
    kept = [c for c in df.columns if c != out]
    schema = df.select(*kept).schema.add(out, "binary")

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(ids_col)
            bounds = ids.offsets.to_numpy()
            values = np.ascontiguousarray(ids.values.slice(bounds[0], bounds[-1] - bounds[0]).to_numpy(), "<u4").tobytes()
            ends = ((bounds - bounds[0]) * 4).astype(np.int32)
            found = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(values)])
            found = pc.if_else(ids.is_valid(), found, pa.scalar(None, pa.binary()))
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*kept, out])

    return df.select(*kept).mapInArrow(packed, schema)
