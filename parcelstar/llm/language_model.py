"""Interpolated modified Kneser-Ney n-gram model, counted in Spark and memory-mapped for scoring.

Words are numbered first, frequent ones low, so that several fit into one
integer.  Each task counts the n-grams of its texts and sends them, packed and
sorted, to the shard that the hash of their numbers falls in; a shard adds them
up, stores its n-grams as one file sorted by hash, and passes on what the next
lower order needs: in how many different contexts each shorter n-gram occurs.
Hash ranges are even, so no frequent word or context makes one task larger than
others, and nothing is dropped.  Workers map the files and look up their sorted
n-grams, reading only the pages needed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.llm.files import map_file, write_file
from parcelstar.llm.texts import hash_runs, keyed_texts, slices, words
from parcelstar.session import release, scratch_root, stored

END = np.uint64(2)  # the hash of the end mark
BEGIN, FIRST = 1, 2  # the numbers of the begin mark and of the first word; 0 is any unknown word
GRAMS_AT_ONCE = 600_000
TEXT_BYTES = 1_000_000
SHARD_BYTES = 8_000_000
PACKED = "kind string, shard int, grams binary, counts binary"

NUMBER = np.dtype([("number", "<u8")])
WORD = np.dtype([("raw", "<i8"), ("count", "<f8")])
GRAM = np.dtype([("count", "<u8")])
CONTEXT = np.dtype([("total", "<f4"), ("rest", "<f4")])


def word_hashes(text: str) -> np.ndarray:
    """The hashes of a text's words, then one end mark."""
    found = words(text)
    hashes = np.empty(len(found) + 1, np.uint64)
    hashes[:-1] = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    hashes[-1] = END
    return hashes


def text_grams(numbers: np.ndarray, lengths: np.ndarray, order: int) -> np.ndarray:
    """The n-grams of texts of ``lengths`` words, one for each word, with begin marks before each text's first word."""
    starts = np.cumsum(lengths + order - 1) - lengths
    padded = np.full(len(numbers) + (order - 1) * len(lengths), BEGIN, np.uint64)
    at = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(len(numbers))
    padded[at] = numbers
    return np.stack([padded[at - back] for back in range(order - 1, -1, -1)])


def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, a place of each, and the sums of its columns of ``values``."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)
    sums = np.add.reduceat(values[:, order], first, axis=1, dtype=np.int64) if len(keys) else values
    return keys[first], order[first], sums


def pack(columns: np.ndarray, width: int) -> np.ndarray:
    """Runs of numbers of ``width`` bits, as many to an integer as fit."""
    each = 64 // width
    out = columns[::each].copy()
    for i, column in enumerate(columns):
        if i % each:
            out[i // each] = out[i // each] << np.uint64(width) | column
    return out


def unpack(packed: np.ndarray, count: int, width: int) -> np.ndarray:
    """The ``count`` columns that ``pack`` was given."""
    each, out = 64 // width, np.empty((count, packed.shape[1]), np.uint64)
    for i in range(count):
        behind = min(count, (i // each + 1) * each) - 1 - i
        out[i] = packed[i // each] >> np.uint64(behind * width) & np.uint64(2**width - 1)
    return out


def _planes(values: np.ndarray) -> bytes:
    """The first bytes of all values, then the second ones and so on: high bytes are mostly zero and compress well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _from_planes(data: pa.Buffer, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _sent(kind: str, bits: int, keys: np.ndarray, columns: np.ndarray, counts: np.ndarray, width: int) -> pa.RecordBatch:
    """Rows that carry sorted ``keys``' columns and counts to the shards that own the keys.

    The columns are packed and sorted, and only the steps between them are sent.
    """
    if not counts.size or counts.max() < 2**32:
        counts = counts.astype("<u4")
    cuts = np.searchsorted(keys >> np.uint64(64 - bits) if bits else keys * np.uint64(0), np.arange((1 << bits) + 1))
    packed = pack(columns, width)
    shards, grams, values = [], [], []
    for shard, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if a < b:
            order = a + np.argsort(packed[0, a:b])
            part = packed[:, order]
            part[0, 1:] = np.diff(part[0])
            shards.append(shard)
            grams.append(_planes(part))
            values.append(_planes(counts[:, order]))
    return pa.RecordBatch.from_arrays(
        [pa.array([kind] * len(shards)), pa.array(shards, pa.int32()), pa.array(grams, pa.binary()), pa.array(values, pa.binary())],
        ["kind", "shard", "grams", "counts"],
    )


def _received(table: pa.Table, count: int, counts: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` columns and the counts of all rows that ``_sent`` made for one shard."""
    grams, values = [], []
    for gram, value in zip(table.column("grams"), table.column("counts")):
        part = _from_planes(gram.as_buffer(), "<u8").reshape(-(-count // (64 // width)), -1)
        part[0] = np.cumsum(part[0], dtype=np.uint64)
        grams.append(unpack(part, count, width))
        data = value.as_buffer()
        values.append(_from_planes(data, "<u4" if data.size == 4 * counts * part.shape[1] else "<i8").reshape(counts, -1))
    return np.concatenate(grams, axis=1), np.concatenate(values, axis=1)


def discounts(ones: int, twos: int, threes: int, fours: int) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and 3 or more; fixed values where a text is too small to estimate them."""
    if not (ones and twos and threes):
        return np.array([0, 0.5, 1.0, 1.5])
    y = ones / (ones + 2 * twos)
    found = np.array([0, 1 - 2 * y * twos / ones, 2 - 3 * y * threes / twos, 3 - 4 * y * fours / threes])
    return np.clip(found, 0, [0, 1, 2, 3])


class Shard:
    """Values by sorted hash, as arrays in one mapped file.

    The leading bits of a hash name its shard, the next ones a bucket of a few
    hashes, so neither is stored.  Of the rest, words keep all bits.  N-grams
    keep 32, which lets one look-up in some 500 million find a value that is
    not its own; and as few of their values differ, each is kept once.
    """

    def __init__(self, uri: str, kind: np.dtype):
        data = map_file(uri)
        self.bucket_bits, *sizes = data[:40].view("<i8").tolist()
        parts = np.split(data[40:], np.cumsum(sizes))
        self.values, self.starts = parts[0].view(kind), parts[1].view("<u4")
        count = int(self.starts[-1])
        self.hashes = parts[2].view(f"<u{sizes[2] // count}")
        self.codes = parts[3].view(f"<u{sizes[3] // count}") if sizes[3] else None

    @staticmethod
    def write(uri: str, bits: int, keys: np.ndarray, values: np.ndarray) -> None:
        bucket_bits = max(1, len(keys).bit_length() - 3)
        bucket, left = Shard._split(keys, bits, bucket_bits)
        parts = [values, np.searchsorted(bucket, np.arange((1 << bucket_bits) + 1)).astype("<u4"), left, np.empty(0, np.uint8)]
        if values.dtype in (GRAM, CONTEXT):
            table, codes = np.unique(values.view(f"<u{values.itemsize}"), return_inverse=True)
            parts = [table, parts[1], (left >> np.uint64(32)).astype("<u4"), codes.astype(np.min_scalar_type(len(table)))]
        head = np.array([bucket_bits, *(part.nbytes for part in parts)], "<i8")
        write_file(uri, [part.tobytes() for part in (head, *parts)])

    @staticmethod
    def _split(keys: np.ndarray, bits: int, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """The bucket of each hash, and the bits behind it moved to the front."""
        left = keys << np.uint64(bits)
        return (left >> np.uint64(64 - bucket_bits)).astype(np.int64), left << np.uint64(bucket_bits)

    def find(self, keys: np.ndarray, bits: int, found: np.ndarray) -> None:
        """Put the value of each key that is stored into ``found``."""
        bucket, left = self._split(keys, bits, self.bucket_bits)
        if self.hashes.itemsize == 4:
            left = (left >> np.uint64(32)).astype("<u4")
        at, end = self.starts[bucket].astype(np.int64), self.starts[bucket + 1]
        open_ = np.flatnonzero(at < end)
        while len(open_):
            place = at[open_]
            stored, wanted = self.hashes[place], left[open_]
            same = stored == wanted
            found[open_[same]] = self.values[place[same] if self.codes is None else self.codes[place[same]]]
            at[open_] += 1
            open_ = open_[(stored < wanted) & (place + 1 < end[open_])]


@dataclass
class Shards:
    """Values spread over files by the leading bits of their hashes, mapped when first needed."""

    prefix: str
    bits: int
    kind: np.dtype
    files: frozenset[str]  # shards without any key have none
    _open: dict[int, Shard] = field(default_factory=dict)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key; zeros where a key is not stored."""
        wanted, back = np.unique(keys, return_inverse=True)
        found = np.zeros(len(wanted), self.kind)
        owner = (wanted >> np.uint64(64 - self.bits)) if self.bits else wanted * np.uint64(0)
        cuts = np.searchsorted(owner, np.arange((1 << self.bits) + 1))
        for shard in np.flatnonzero(np.diff(cuts)).tolist():
            uri, (a, b) = f"{self.prefix}-{shard}", cuts[shard : shard + 2]
            if uri.rpartition("/")[2] in self.files:
                if shard not in self._open:
                    self._open[shard] = Shard(uri, self.kind)
                self._open[shard].find(wanted[a:b], self.bits, found[a:b])
        return found[back]


@dataclass(frozen=True)
class LanguageModel:
    """A stored model: its folder, shards, and per order the counts that its discounts come from."""

    folder: str
    order: int
    bits: int
    discounts: dict[int, np.ndarray]
    tokens: int
    vocabulary: int
    files: frozenset[str]
    unigrams: tuple[float, float]  # sum of the words' counts, and the mass that discounting leaves over

    def score(self, df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Score every whole text; one row for each input row.

        ``n_tokens`` counts the words and the end mark, ``n_known`` those seen
        in training.  ``score`` is the model's log10 probability of the text,
        ``unigram_score`` that of a plain add-half unigram model of the same
        counts.  Perplexity is ``10 ** (-score / n_tokens)``.  A NULL text is
        empty: only its end mark is scored.
        """
        rows = keyed_texts(df, id_col, text_col)

        def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            numbers, vocabulary = self._shards("numbers", NUMBER), self._shards("words", WORD)
            grams = {n: self._shards(f"grams{n}", GRAM) for n in range(2, self.order + 1)}
            contexts = {n: self._shards(f"contexts{n}", CONTEXT) for n in range(2, self.order + 1)}
            for batch in slices(batches, limit=TEXT_BYTES):
                hashes = [word_hashes(t) for t in batch.column("text").to_pylist()]
                lengths = np.array([len(h) for h in hashes])
                starts = np.cumsum(lengths) - lengths
                columns = text_grams(numbers.find(np.concatenate(hashes))["number"], lengths, self.order)
                word = vocabulary.find(hash_runs(columns[-1:]))
                total, rest = self.unigrams
                p = self._kept(1, word["count"]) / total + rest / (self.vocabulary + 1)
                for n in range(2, self.order + 1):
                    context = contexts[n].find(hash_runs(columns[-n:-1]))
                    seen = self._kept(n, grams[n].find(hash_runs(columns[-n:]))["count"])
                    known = context["total"] > 0
                    p[known] = (seen / np.maximum(context["total"], 1) + context["rest"] * p)[known]
                base = np.log10((word["raw"] + 0.5) / (self.tokens + 0.5 * (self.vocabulary + 1)))
                values = [
                    lengths,
                    np.add.reduceat((word["raw"] > 0).astype(np.int64), starts),
                    np.add.reduceat(base, starts),
                    np.add.reduceat(np.log10(p), starts),
                ]
                names = ["id", "n_tokens", "n_known", "unigram_score", "score"]
                yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, values)], names)

        kind = rows.schema["id"].dataType.simpleString()
        schema = f"id {kind}, n_tokens bigint, n_known bigint, unigram_score double, score double"
        return rows.mapInArrow(scored, schema).withColumnRenamed("id", id_col)

    def _shards(self, name: str, kind: np.dtype) -> Shards:
        return Shards(f"{self.folder}/{name}", self.bits, kind, self.files)

    def _kept(self, order: int, counts: np.ndarray) -> np.ndarray:
        return counts.astype(np.float64) - self.discounts[order][np.minimum(counts, 3).astype(np.int64)]


def fit(df: DataFrame, text_col: str = "text", order: int = 3, folder: str | None = None) -> LanguageModel:
    """Count the n-grams of all texts up to ``order`` and store the model in ``folder`` (a new shared one by default).

    ``folder`` must be reachable from every worker.  NULL texts count as empty
    ones.  With no rows the model knows no word and gives every token
    probability one.
    """
    folder = folder or scratch_root(df.sparkSession, "language-model")
    texts = keyed_texts(df.withColumn("__row", F.lit(0)), "__row", text_col)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(0, math.ceil(math.log2(max(1, size / SHARD_BYTES))))

    files, width = _number_words(texts, folder, bits)

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = Shards(f"{folder}/numbers", bits, NUMBER, frozenset(files))
        held: list[np.ndarray] = []
        for batch in slices(batches, limit=TEXT_BYTES):
            hashes = [word_hashes(t) for t in batch.column("text").to_pylist()]
            lengths = np.array([len(h) for h in hashes])
            held.append(pack(text_grams(numbers.find(np.concatenate(hashes))["number"], lengths, order), width))
            if sum(part.shape[1] for part in held) >= GRAMS_AT_ONCE:
                yield sent(held)
                held = []
        if held:
            yield sent(held)

    def sent(held: list[np.ndarray]) -> pa.RecordBatch:
        columns = unpack(np.concatenate(held, axis=1), order, width)
        keys, first, counts = summed(hash_runs(columns), np.ones((1, columns.shape[1]), np.uint32))
        return _sent("gram", bits, keys, columns[:, first], counts, width)

    grams = texts.mapInArrow(counted, PACKED)
    found: dict[int, np.ndarray] = {}
    levels: dict[int, np.ndarray] = {}
    above = ""
    for n in range(order, 0, -1):
        merged = grams.groupBy("shard").applyInArrow(_merge(folder, n, n == order, bits, width), PACKED)
        merged, table = stored(merged, "n-grams")
        # One row of eight numbers for each shard.
        rows = merged.where("kind = 'stats'").select("shard", "counts").collect()
        levels[n] = np.sum([np.frombuffer(r[1], "<i8") for r in rows] or [np.zeros(8, np.int64)], axis=0)
        files |= {f"{f'grams{n}' if n > 1 else 'words'}-{r[0]}" for r in rows}
        found[n] = discounts(*levels[n][:4])
        if n > 1:
            contexts = merged.where("kind = 'context'").groupBy("shard")
            shards, _ = stored(contexts.applyInArrow(_store_contexts(folder, n, found[n], bits, width), "shard int"), "shards")
            files |= {f"contexts{n}-{r[0]}" for r in shards.collect()}
        grams = merged.where("kind = 'gram'")
        if above:
            release(above)
        above = table
    release(above)
    ones, twos, _, _, more, total, vocabulary, tokens = (int(x) for x in levels[1])
    left = float(found[1] @ [0, ones, twos, more])
    return LanguageModel(
        folder, order, bits, found, tokens, vocabulary, frozenset(files), (float(max(total, 1)), left / total if total else 1.0)
    )


def _number_words(texts: DataFrame, folder: str, bits: int) -> tuple[set[str], int]:
    """Store a number for each word; returns the names of the files and the bits that a number takes.

    A word's number is its rank by frequency within its shard, then the shard:
    unique without a global order, and low for words that are frequent.
    """

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in slices(batches, limit=TEXT_BYTES):
            held += [word_hashes(t) for t in batch.column("text").to_pylist()]
            if sum(map(len, held)) >= GRAMS_AT_ONCE:
                yield sent(held)
                held = []
        if held:
            yield sent(held)

    def sent(held: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(held), return_counts=True)
        return _sent("word", bits, keys, keys[None], counts[None], 64)

    def number(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        columns, counts = _received(table, 1, 1, 64)
        keys, _, (counts,) = summed(columns[0], counts)
        records = np.empty(len(keys), NUMBER)
        records["number"][np.argsort(-counts, kind="stable")] = FIRST + (np.arange(len(keys)) << bits) + shard
        Shard.write(f"{folder}/numbers-{shard}", bits, keys, records)
        return pa.table({"shard": pa.array([shard], pa.int32()), "largest": pa.array([int(records["number"].max())])})

    shards = texts.mapInArrow(counted, PACKED).groupBy("shard").applyInArrow(number, "shard int, largest bigint")
    rows = stored(shards, "shards")[0].collect()
    return {f"numbers-{r[0]}" for r in rows}, max([r[1] for r in rows], default=FIRST).bit_length()


def _merge(folder: str, n: int, highest: bool, bits: int, width: int) -> Callable[[pa.Table], pa.Table]:
    def merge(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        columns, values = _received(table, n, 1 if highest else 2, width)
        keys, first, sums = summed(hash_runs(columns), values)
        counts, raw = sums[0], sums[-1]
        columns = columns[:, first]
        if not highest:  # nothing comes before a begin mark, so such n-grams keep their plain count
            counts = np.where(columns[0] == BEGIN, raw, counts)
        records = np.empty(len(keys), GRAM if n > 1 else WORD)
        records["count"] = counts
        if n == 1:
            records["raw"] = raw
        Shard.write(f"{folder}/{f'grams{n}' if n > 1 else 'words'}-{shard}", bits, keys, records)
        classes = [int((counts == k).sum()) for k in (1, 2, 3, 4)]
        stats = np.array([*classes, int((counts > 2).sum()), counts.sum(), len(keys), raw.sum()], np.int64)
        out = [pa.RecordBatch.from_pydict({"kind": ["stats"], "shard": pa.array([shard], pa.int32()), "grams": [b""], "counts": [stats.tobytes()]})]
        if n > 1:
            one, two = counts == 1, counts == 2
            sums = np.stack([counts, one, two, ~(one | two)]).astype(np.int64)
            contexts, first, sums = summed(hash_runs(columns[:-1]), sums)
            out.append(_sent("context", bits, contexts, columns[:-1, first], sums, width))
            shorter, first, sums = summed(hash_runs(columns[1:]), np.stack([np.ones_like(raw), raw]))
            out.append(_sent("gram", bits, shorter, columns[1:, first], sums, width))
        return pa.Table.from_batches(out)

    return merge


def _store_contexts(folder: str, n: int, taken: np.ndarray, bits: int, width: int) -> Callable[[pa.Table], pa.Table]:
    def store(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        columns, values = _received(table, n - 1, 4, width)
        keys, _, (total, *classes) = summed(hash_runs(columns), values)
        records = np.empty(len(keys), CONTEXT)
        records["total"] = total
        records["rest"] = taken[1:] @ np.stack(classes) / total
        Shard.write(f"{folder}/contexts{n}-{shard}", bits, keys, records)
        return pa.table({"shard": pa.array([shard], pa.int32())})

    return store

