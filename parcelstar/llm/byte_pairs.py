"""Byte-level BPE by replaying merges over many words at once.

A task gathers the different words of its texts and applies the merges to all
of them together, in rank order.  An inverted index from rank to word positions
says where a merge applies; after a merge only the pairs beside it are looked
up again.  Each text's ids are then read off its words.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.llm.texts import keyed_texts, slices

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REPLAY_BYTES = 32_000_000
GAP, GONE = -1, -2


class Merges:
    """A rank file's tokens, and the merged token of every pair of tokens that can be joined."""

    def __init__(self, path: str):
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        joined = []
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
            for i in range(1, len(token)):
                left, right = self.ranks.get(token[:i]), self.ranks.get(token[i:])
                if left is not None and right is not None:
                    joined.append((left << 32 | right, rank))
        table = np.array(sorted(joined), np.int64).reshape(-1, 2)
        self.pairs, self.merged = table[:, 0].copy(), table[:, 1].copy()
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank, which is also the id, that each pair merges to; -1 for none."""
        keys = np.where((left < 0) | (right < 0), -1, left << 32 | right)
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.merged[at], -1)

    def replay(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All words' ids in one array, and the number of ids of each word."""
        lengths = np.array([len(w) for w in words], np.int64)
        gaps = np.cumsum(np.r_[0, lengths + 1])  # a gap before each word and after the last
        symbols = self.bytes[np.frombuffer(b"\0" + b"\0".join(words) + b"\0", np.uint8)]
        symbols[gaps] = GAP
        whole = [(i, self.ranks[w]) for i, w in enumerate(words) if len(w) > 1 and w in self.ranks]
        if whole:  # a word that is a token needs no merge
            which, ids = np.array(whole, np.int64).T
            inside = np.repeat(gaps[which] + 1, lengths[which])
            inside += np.arange(len(inside)) - np.repeat(np.cumsum(lengths[which]) - lengths[which], lengths[which])
            symbols[inside] = GONE
            symbols[gaps[which] + 1] = ids
        after, before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
        rank = np.r_[self.of(symbols[:-1], symbols[1:]), -1]
        waiting: dict[int, list[np.ndarray]] = {}
        ranks: list[int] = []

        def index(positions: np.ndarray) -> None:
            found = rank[positions]
            positions, found = positions[found >= 0], found[found >= 0]
            order = np.argsort(found, kind="stable")
            positions, found = positions[order], found[order]
            cuts = np.flatnonzero(np.r_[True, found[1:] != found[:-1]]) if len(found) else []
            for a, b in zip(cuts, [*cuts[1:], len(found)]):
                r = int(found[a])
                if r not in waiting:
                    waiting[r] = []
                    heapq.heappush(ranks, r)
                waiting[r].append(positions[a:b])

        index(np.flatnonzero(rank >= 0))
        while ranks:
            r = heapq.heappop(ranks)
            at = np.unique(np.concatenate(waiting.pop(r)))
            at = at[rank[at] == r]
            if len(at) > 1:  # of overlapping pairs, as in "aaa", every second one merges
                chained = np.r_[False, after[at[:-1]] == at[1:]]
                if chained.any():
                    place = np.arange(len(at))
                    at = at[(place - np.maximum.accumulate(np.where(chained, 0, place))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            symbols[at], symbols[gone], rank[gone] = r, GONE, -1
            after[at] = after[gone]
            before[after[at]] = at
            left = before[at]
            rank[at] = self.of(symbols[at], symbols[after[at]])
            rank[left] = self.of(symbols[left], symbols[at])
            index(np.concatenate([at, left]))
        starts = gaps[:-1]
        counts = np.add.reduceat((symbols >= 0).astype(np.int64), starts) if len(words) else np.empty(0, np.int64)
        return symbols[symbols >= 0], counts


@lru_cache(maxsize=2)
def load_merges(path: str) -> Merges:
    return Merges(path)


def encode(
    df: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text", pattern: str = SPLIT
) -> DataFrame:
    """``id_col`` and ``ids``, the token ids of every whole text, without special tokens.

    ``ranks`` is the path of a rank file (base64 token and rank per line) that
    every worker can read.  Each match of ``pattern`` is encoded on its own.
    One row for each input row; NULL and empty texts have no ids.
    """
    rows = keyed_texts(df, id_col, text_col)

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(pattern)
        merges = load_merges(ranks)
        held: list[tuple[pa.Array, list[np.ndarray]]] = []
        numbers: dict[str, int] = {}
        size = 0
        for batch in slices(batches):
            texts = []
            for text in batch.column("text").to_pylist():
                found = split.findall(text)
                for word in set(found).difference(numbers):
                    numbers[word] = len(numbers)
                texts.append(np.fromiter(map(numbers.__getitem__, found), np.int32, len(found)))
            held.append((batch.column("id"), texts))
            size += batch.column("text").nbytes
            if size >= REPLAY_BYTES:
                yield from _read_off(merges, numbers, held)
                held, numbers, size = [], {}, 0
        yield from _read_off(merges, numbers, held)

    out = rows.mapInArrow(encoded, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>")
    return out.withColumnRenamed("id", id_col)


def _read_off(merges: Merges, numbers: dict[str, int], held: list) -> Iterator[pa.RecordBatch]:
    ids, counts = merges.replay([w.encode() for w in numbers])
    ids, starts = ids.astype(np.int32), np.cumsum(counts) - counts
    for keys, texts in held:
        words = np.concatenate(texts)
        length = counts[words]
        ends = np.cumsum(length)
        tokens = ids[np.repeat(starts[words] - ends + length, length) + np.arange(length.sum())]
        bounds = np.r_[0, ends][np.cumsum([0, *map(len, texts)])]
        yield pa.RecordBatch.from_arrays([keys, pa.ListArray.from_arrays(bounds.astype(np.int32), tokens)], ["id", "ids"])


def _texts_of(ids: pa.ListArray, tokens: pa.BinaryArray) -> pa.BinaryArray:
    """Each list's tokens as one value: tokens taken in order lie side by side, so a text is a range of them."""
    bounds = ids.offsets.to_numpy()
    taken = tokens.take(ids.values.slice(bounds[0], bounds[-1] - bounds[0]))
    _, offsets, data = taken.buffers()
    ends = np.frombuffer(offsets, np.int32, len(taken) + 1)[bounds - bounds[0]]
    texts = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends.tobytes()), data])
    return pc.if_else(ids.is_valid(), texts, pa.scalar(None, pa.binary()))


def decode(df: DataFrame, ranks: str, ids_col: str = "ids", out: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids of ``ids_col`` stand for; NULL for NULL."""
    kept = [c for c in df.columns if c != out]
    schema = df.select(*kept).withColumn(out, F.lit(b"").cast("binary")).schema

    def decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(load_merges(ranks).tokens, pa.binary())
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                texts = _texts_of(part.column(ids_col), tokens)
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*kept, out])

    return df.select(*kept).mapInArrow(decoded, schema)
