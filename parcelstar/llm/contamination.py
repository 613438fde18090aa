"""Find benchmark passages in documents, also with edits.

By the q-gram lemma an item of ``m`` bytes that occurs with at most ``k`` edits
shares at least ``m - q + 1 - k * q`` of its q-grams with the text, on
diagonals at most ``k`` apart.  Three filters use this, each on what the one
before retains: stretches of text dense enough in the items' q-grams, then
overlapping diagonal bands with enough of one item's, then a banded alignment,
which decides.  None of them can lose a match within the budget.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.llm.alignment import best_match
from parcelstar.llm.texts import MULTIPLIER, keyed_texts, slices

Q = 8  # one 64-bit word
EDIT_SHARE = 0.08
LEAST_BYTES = 32
BLOCK_BYTES = 4_000_000
TABLE_BITS = 22
PLAIN = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))
LIMIT = b"\xff" * Q  # never part of UTF-8, so no q-gram spans two texts
MATCHES = "id {}, item_id {}, edits int, start bigint, end bigint"


def q_grams(data: bytes) -> np.ndarray:
    """The q-gram at every place of ``data``, as one integer each."""
    out = np.empty(max(0, len(data) - Q + 1), np.uint64)
    for i in range(min(Q, len(out))):
        out[i::Q] = np.frombuffer(data, "<u8", (len(data) - i) // Q, i)
    return out


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams * MULTIPLIER) >> np.uint64(64 - TABLE_BITS)


class Items:
    """An index of benchmark items by q-gram; items of similar length form one of up to 32 classes."""

    def __init__(self, items: list[tuple[object, str]]):
        self.ids = [i for i, _ in items]
        self.texts = [t.encode().translate(PLAIN) for _, t in items]
        size = np.array([len(t) for t in self.texts])
        self.budget = np.minimum((size * EDIT_SHARE).astype(int), (size - Q) // Q)
        self.least = size - Q + 1 - self.budget * Q
        steps = np.log(size / size.min()) / np.log(max(1.15, (size.max() / size.min() + 0.01) ** (1 / 31)))
        kinds = steps.astype(int)
        grams = [q_grams(t) for t in self.texts]
        keys, item = np.concatenate(grams), np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        at = np.concatenate([np.arange(len(g)) for g in grams])
        order = np.argsort(keys, kind="stable")
        self.grams, self.item, self.at = keys[order], item[order], at[order]
        self.table = np.zeros(1 << TABLE_BITS, np.uint32)
        np.bitwise_or.at(self.table, _slots(self.grams), np.uint32(1) << kinds[self.item].astype(np.uint32))
        self.classes = [
            (np.uint32(1 << k), int(self.least[kinds == k].min()), int((size + self.budget)[kinds == k].max()))
            for k in np.unique(kinds)
        ]

    def matches(self, data: bytes) -> Iterator[tuple[int, int, int, int]]:
        """(item, edits, start, end) for every stretch of ``data`` that an item matches within its budget."""
        grams = q_grams(data)
        found = self.table[_slots(grams)]
        places = np.flatnonzero(found)
        found = found[places]
        dense = np.zeros(len(places), bool)
        for bit, least, width in self.classes:
            own = np.flatnonzero(found & bit)
            first = np.flatnonzero(places[own[least - 1 :]] - places[own[: len(own) - least + 1]] < width)
            if len(first):
                marks = np.zeros(len(own) + 1, np.int64)
                np.add.at(marks, first, 1)
                np.add.at(marks, first + least, -1)
                dense[own[np.cumsum(marks[:-1]) > 0]] = True
        places = places[dense]
        low, high = (np.searchsorted(self.grams, grams[places], side) for side in ("left", "right"))
        count = high - low
        entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        item = self.item[entry]
        diagonal = np.repeat(places, count) - self.at[entry] + len(data)  # never negative
        width = 2 * self.budget[item] + 1
        bands = np.concatenate([diagonal // width, diagonal // width - 1])
        both = np.concatenate([item, item])
        pairs, hits = np.unique(np.stack([both, bands]), axis=1, return_counts=True)
        for i, b in pairs[:, hits >= self.least[pairs[0]]].T:
            budget = int(self.budget[i])
            start = max(0, int(b) * (2 * budget + 1) - len(data) - budget)
            stop = int(b + 2) * (2 * budget + 1) - len(data) + len(self.texts[i]) + budget
            if stop > start and (match := best_match(self.texts[i], data[start:stop], budget)):
                yield int(i), match[0], start + match[1], start + match[2]


def _blocks(items: DataFrame) -> Iterator[list[tuple[object, str]]]:
    held, size = [], 0
    for row in items.toLocalIterator():
        held.append((row["id"], row["text"]))
        size += len(row["text"])
        if size >= BLOCK_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def find_passages(
    df: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Which benchmark items occur in which documents, with up to 8 edits in 100 bytes.

    Letter case (A-Z) and the kind of white space do not count.  Returns a row
    for each document row and item found in it: ``id_col``, ``item_id``, the
    fewest ``edits`` and where they were needed (``start``, ``end`` in code
    points).  Items of fewer than 32 bytes, and NULL texts, match nothing.
    Items are sent to the tasks in blocks of bounded size, with a pass over the
    documents for each; the documents are not shuffled.
    """
    rows = keyed_texts(df, id_col, text_col)
    wanted = keyed_texts(items, item_id_col, item_text_col).where(F.octet_length("text") >= LEAST_BYTES)
    schema = MATCHES.format(rows.schema["id"].dataType.simpleString(), wanted.schema["id"].dataType.simpleString())
    out = df.sparkSession.createDataFrame([], schema)
    names = out.columns

    for block in _blocks(wanted):
        shared = df.sparkSession.sparkContext.broadcast(block)

        def search(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = None
            for batch in slices(batches):
                index = index or Items(shared.value)
                texts = [t.encode() for t in batch.column("text").to_pylist()]
                starts = np.cumsum([0, *(len(t) + Q for t in texts)])
                best: dict[tuple[int, int], tuple[int, int, int]] = {}
                for item, edits, start, end in index.matches(LIMIT.join(texts).translate(PLAIN)):
                    row = int(np.searchsorted(starts, start, "right")) - 1
                    at = int(starts[row])
                    match = (edits, start - at, end - at)
                    best[row, item] = min(best.get((row, item), match), match)
                if best:
                    letters = lambda row, stop: len(texts[row][:stop].decode(errors="ignore"))
                    found = [(r, i, e, letters(r, a), letters(r, b)) for (r, i), (e, a, b) in best.items()]
                    row, item, edits, start, end = zip(*found)
                    ids = batch.column("id").take(pa.array(row))
                    arrays = [pa.array([index.ids[i] for i in item]), pa.array(edits, pa.int32()), pa.array(start), pa.array(end)]
                    yield pa.RecordBatch.from_arrays([ids, *arrays], names)

        out = out.unionByName(rows.mapInArrow(search, schema))
    return out.withColumnRenamed("id", id_col)
