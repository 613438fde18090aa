"""Drop repeated lines from a corpus, exact copies and near ones.

A line may differ from its copy by one edit for every 32 bytes, and by
``budget`` edits at least.  Near copies are found by a segment-partition edit
join: of ``edits + 1`` segments of a line, a line that is within ``edits`` of it
holds at least one unchanged.  The segments of all lines are stored as arrays
sorted by hash, and the texts beside them.  Tasks map these and look up
substrings of their own lines where they are.  Shorter lines may shift by a few
bytes only, and probe the lines of their own and slightly smaller lengths with
the few substrings that can meet them; longer lines probe with all.  Lines that
meet are compared by their lengths and letter counts, which edits change
little, and then by edit distance, many pairs at once.  All of this happens
where the segments are looked up, so only links between near lines leave a
task, at most one for each line of a batch and each line it met.

Of a large group of near copies, each line is first compared with a few others.
That mostly ties the group together.  Lines that met more are then compared
with all that are not in their own group yet; stored segments of one group lie
in runs, which are passed over whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from copy import copy
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.llm.alignment import all_within, byte_words, within
from parcelstar.llm.components import connected_components, local_links
from parcelstar.llm.files import map_file, new_file, write_file
from parcelstar.llm.language_model import Shard, Shards
from parcelstar.llm.texts import MULTIPLIER, keyed_texts, slices
from parcelstar.session import release, scratch_root, stored

BUDGET = 2
BYTES_AN_EDIT = 32
LEAST_BYTES = 30
SHARD_BYTES = 8_000_000
MET_AT_ONCE = 300_000
TEXT_AT_ONCE = 4_000_000
SEGMENT = 24  # bytes; lines of 96 bytes or more have one for each edit allowed, and one more
LINES_KEPT = 1_000_000
PARTNERS = 32  # lines that a line is compared with before it is known which of them belong together
SEGMENTS = np.dtype([("key", "<u8"), ("line", "<i8"), ("letters", "<u8"), ("at", "<u4")])
RECORD = np.dtype(SEGMENTS.descr[1:])  # stored column by column
MEETING = np.dtype([("own", "<i8"), ("line", "<i8")])
TEXT = np.dtype([("place", "<i8"), ("size", "<i8")])
PLACE_BITS = 40  # of a place: where the line begins in the file that the bits above name
SIZE_BITS = np.uint64(20)  # the low bits of a segment's key are the size of its line, so one range holds all sizes allowed
LARGEST = np.uint64(2**20 - 1)
ONES = np.uint64(0x0101010101010101)
COUNTS, OVERFLOW = ONES * np.uint64(15), ONES * np.uint64(16)
GROUP = np.dtype([("group", "<i8"), ("open", "<i8")])
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
BYTE_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, np.uint64)


class Lines:
    """The lines of a batch of texts as ranges of one buffer, with a hash for any part of it."""

    def __init__(self, texts: list[str], least: int):
        data = b"\n".join(t.encode() for t in texts).translate(PLAIN) + b"\n"
        raw = np.frombuffer(data, np.uint8)
        ends = np.flatnonzero(raw == 10)
        starts = np.r_[0, ends[:-1] + 1]
        first = np.cumsum([0, *(t.count("\n") + 1 for t in texts)])
        row = np.repeat(np.arange(len(texts)), np.diff(first))
        long = ends - starts >= least
        self.start, self.size, self.row = starts[long], (ends - starts)[long], row[long]
        self.number = (np.arange(len(starts)) - first[row])[long]
        powers = np.full(len(raw), BASE)
        powers[0] = 1
        inverse = np.full(len(raw), INVERSE)
        inverse[0] = 1
        self._inverse = np.multiply.accumulate(inverse)
        self._sums = np.r_[np.uint64(0), np.cumsum(BYTE_VALUES[raw] * np.multiply.accumulate(powers))]
        self.raw = raw
        found = (xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(self.start.tolist(), (self.start + self.size).tolist()))
        self.line = np.fromiter(found, np.uint64, len(self.start)).view(np.int64)
        self._letters: np.ndarray | None = None

    def part(self, use: np.ndarray) -> Lines:
        """Some of the lines, in the same buffer."""
        out = copy(self)
        out.keep(use)
        return out

    def keep(self, use: np.ndarray) -> None:
        """Go on with some of the lines only."""
        for name in ("start", "size", "row", "number", "line"):
            setattr(self, name, getattr(self, name)[use])
        self._letters = None

    def hash(self, start: np.ndarray, size: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
        """A hash of the bytes of each range, the same wherever in a buffer they stand."""
        out = (self._sums[start + size] - self._sums[start]) * self._inverse[start]
        return _mixed(out, (size * 64 + salt).astype(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        """The hash of every range of ``size`` bytes of the buffer."""
        out = (self._sums[size:] - self._sums[:-size]) * self._inverse[: max(0, len(self.raw) - size + 1)]
        return _mixed(out, np.uint64(size * 64))

    def letters(self) -> np.ndarray:
        """How often each of 16 groups of byte values occurs in a line, modulo 16, as one integer."""
        if self._letters is None:
            line = np.repeat(np.arange(len(self.start)), self.size)
            at = np.repeat(self.start - np.cumsum(self.size) + self.size, self.size) + np.arange(len(line))
            counts = np.bincount(line * 16 + (self.raw[at] & 15), minlength=16 * len(self.start)).reshape(-1, 16) & 15
            self._letters = (counts.astype(np.uint64) << (4 * np.arange(16, dtype=np.uint64))).sum(1, dtype=np.uint64)
        return self._letters


def _mixed(hashes: np.ndarray, salt: np.ndarray | np.uint64) -> np.ndarray:
    with np.errstate(over="ignore"):
        hashes ^= salt * MULTIPLIER
    hashes ^= hashes >> np.uint64(31)
    hashes *= MULTIPLIER
    return hashes ^ (hashes >> np.uint64(29))


def allowed(size: np.ndarray | int, budget: int) -> np.ndarray | int:
    """The edits allowed between a line of ``size`` bytes and one that is not shorter."""
    return np.maximum(budget, size // BYTES_AN_EDIT)


def segments(size: np.ndarray, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Start and size of each of the ``budget + 1`` segments of lines of the given sizes; the last ones are longer."""
    parts = budget + 1
    start = np.zeros_like(size)
    for i in range(parts):
        length = size // parts + (i >= parts - size % parts)
        yield start, length
        start = start + length


def sized(keys: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Segment hashes with the size of a line in their low bits; the longest lines count as equally long."""
    return keys & ~LARGEST | np.minimum(np.maximum(size, 0).astype(np.uint64), LARGEST)


def indexed(lines: Lines, budget: int) -> np.ndarray:
    """Records of the segments of each line, one more than the edits allowed."""
    long = lines.size >= BYTES_AN_EDIT * (budget + 1)
    short = np.flatnonzero(~long)
    size = lines.size[short]
    parts = list(segments(size, budget))
    keys = [lines.hash(lines.start[short] + at, n, size * 8192 + i) for i, (at, n) in enumerate(parts)]
    count = np.where(long, allowed(lines.size, budget) + 1, 0)
    line = np.repeat(np.arange(len(count)), count)
    at = (np.arange(len(line)) - np.repeat(np.cumsum(count) - count, count)) * SEGMENT
    keys.append(lines.hash(lines.start[line] + at, np.full(len(line), SEGMENT)))
    line = np.concatenate([*[short] * len(parts), line])
    out = np.empty(len(line), SEGMENTS)
    out["key"], out["line"] = sized(np.concatenate(keys), lines.size[line]), lines.line[line]
    out["letters"], out["at"] = lines.letters()[line], np.concatenate([*(start for start, _ in parts), at])
    return out


def probes(lines: Lines, budget: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes with which lines meet the segments of lines that are near and not longer; the line and the place of each."""
    least = BYTES_AN_EDIT * (budget + 1)
    short = np.flatnonzero(lines.size < least + budget)
    keys, found, places = [], [], []
    for shorter in range(budget + 1):
        target = lines.size[short] - shorter
        for i, (start, size) in enumerate(segments(target, budget)):
            # A shared segment has moved by at most the edits left before it, and behind it.
            low = max(-i, shorter - (budget - i))
            high = min(i, shorter + (budget - i))
            for moved in range(low, high + 1):
                at = start + moved
                use = (at >= 0) & (at + size <= lines.size[short])
                keys.append(lines.hash((lines.start[short] + at)[use], size[use], (target * 8192 + i)[use]))
                found.append(short[use])
                places.append(at[use])
    long = np.flatnonzero(lines.size >= least)
    count = (lines.size - SEGMENT + 1)[long]
    at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    found.append(np.repeat(long, count))
    keys.append(lines.windows(SEGMENT)[lines.start[found[-1]] + at])
    places.append(at)
    return np.concatenate(keys), np.concatenate(found), np.concatenate(places)


class Index:
    """The stored segments: for each shard its sorted keys, their records, and a table of bits for a first look."""

    def __init__(self, folder: str, bits: int, budget: int):
        self.folder, self.bits, self.budget = folder, bits, budget
        self.file = lru_cache(None)(lambda name: np.asarray(map_file(f"{folder}/{name}")))

    @staticmethod
    def write(folder: str, shard: int, held: np.ndarray) -> None:
        held = held[np.lexsort((held["at"], held["line"], held["key"]))]
        held = held[np.r_[True, held[1:] != held[:-1]]]
        table = np.zeros(1 << max(3, (16 * len(held)).bit_length()), np.uint8)
        table[held["key"] >> SIZE_BITS & np.uint64(len(table) - 1)] = 1
        write_file(f"{folder}/keys-{shard}", [held["key"].tobytes()])
        write_file(f"{folder}/records-{shard}", [held[c].tobytes() for c in RECORD.names])
        write_file(f"{folder}/bits-{shard}", [np.packbits(table, bitorder="little").tobytes()])

    def records(self, shard: int) -> dict[str, np.ndarray]:
        """The columns of a shard's records."""
        data, kinds = self.file(f"records-{shard}"), [RECORD[c] for c in RECORD.names]
        ends = np.cumsum([k.itemsize for k in kinds]) * (len(data) // RECORD.itemsize)
        return {c: part.view(k) for c, k, part in zip(RECORD.names, kinds, np.split(data, ends[:-1]))}

    def shards(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The order that puts the keys of each shard side by side, and where each shard begins."""
        owner = (keys >> np.uint64(64 - self.bits) if self.bits else keys & np.uint64(0)).astype(np.uint16)
        return np.argsort(owner, kind="stable"), np.r_[0, np.cumsum(np.bincount(owner, minlength=1 << self.bits))]

    def links(self, lines: Lines, texts: Shards, groups: np.ndarray | None = None) -> pa.RecordBatch:
        """Links ``a, b`` that tie together these lines and those of their ``meetings`` that are near.

        A line that has more partners is linked with itself.
        """
        met, more = self.meetings(lines, groups)
        near = met[self._compared(lines, met, texts)]
        links = local_links(lines.line[near["own"]], near["line"])
        arrays = [pa.concat_arrays([column, pa.array(lines.line[more])]) for column in links.columns]
        return pa.RecordBatch.from_arrays(arrays, ["a", "b"])

    def meetings(self, lines: Lines, groups: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Stored lines that are not longer than one of these and share a segment with it; which lines have more of them.

        Without ``groups``, a line gets a few partners only.  With the group of
        each line, it gets all that are not in its own.
        """
        keys, line, at = probes(lines, self.budget)
        order, cuts = self.shards(keys)
        keys = keys[order]
        found, more = [np.empty(0, MEETING)], [np.empty(0, np.int64)]
        for shard, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if a == b:
                continue
            table, part = self.file(f"bits-{shard}"), keys[a:b]
            slot = part >> SIZE_BITS & np.uint64(8 * len(table) - 1)
            hit = np.flatnonzero(table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1)
            if not len(hit):
                continue
            own, part = order[a:b][hit], part[hit]
            size = lines.size[line[own]]
            held = self.file(f"keys-{shard}").view("<u8")
            low = np.searchsorted(held, sized(part, size - allowed(size, self.budget)), "left")
            high = np.searchsorted(held, sized(part, size), "right")
            met = high > low
            own, low, high = own[met], low[met], high[met]
            if groups is None:
                more.append(line[own[high - low > PARTNERS]])
                spans = [(own, low, np.minimum(high - low, PARTNERS))]
            else:
                spans = self._foreign(shard, groups[line[own]], own, low, high)
            records = self.records(shard)
            found += [self._near(lines, held, records, line[own], at[own], low, count) for own, low, count in spans]
        met = _once(np.concatenate(found))
        if groups is None:
            first = np.flatnonzero(np.r_[True, met["own"][1:] != met["own"][:-1]]) if len(met) else np.empty(0, np.int64)
            few = np.arange(len(met)) - np.repeat(first, np.diff(np.r_[first, len(met)])) < PARTNERS
            more.append(met["own"][~few])
            met = met[few]
        return met, np.unique(np.concatenate(more))

    def _compared(self, lines: Lines, met: np.ndarray, texts: Shards) -> np.ndarray:
        """Numbers of the meetings whose lines are within the edits allowed."""
        near = [np.empty(0, np.int64)]
        if not len(met):
            return near[0]
        order = np.argsort(met["line"], kind="stable")
        new = np.r_[True, met["line"][order][1:] != met["line"][order][:-1]]
        stored_texts, which = texts.find(met["line"][order[new]].view(np.uint64)), np.cumsum(new) - 1
        words, part_of = byte_words(lines.raw), np.cumsum(stored_texts["size"]) // TEXT_AT_ONCE
        for a, b in zip(*_runs(part_of)):
            first, last = np.searchsorted(which, [a, b])
            part, text = order[first:last], stored_texts[a:b]
            held = [self.file(f"text-{p >> PLACE_BITS}")[(at := p & (1 << PLACE_BITS) - 1) : at + n] for p, n in text.tolist()]
            start, size = (v[which[first:last] - a] for v in (np.cumsum(text["size"]) - text["size"], text["size"]))
            own = met["own"][part]
            use = size <= lines.size[own]  # of two very long lines, the longer one finds the other
            part, start, size, own = part[use], start[use], size[use], own[use]
            edits = allowed(size, self.budget)
            near.append(part[all_within(byte_words(np.concatenate(held)), start, size, words, lines.start[own], lines.size[own], edits)])
        return np.concatenate(near)

    def _foreign(self, shard: int, group: np.ndarray, own: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple]:
        """The parts of each range of records that are not of the given group."""
        run, start, of = (self.file(f"{name}-{shard}").view(kind) for name, kind in (("run", "<u4"), ("start", "<i8"), ("group", "<i8")))
        first = run[low].astype(np.int64)
        for probe, place in _each(run[high - 1] - first + 1):
            at = first[probe] + place
            other = of[at] != group[probe]
            probe, at = probe[other], at[other]
            begin = np.maximum(start[at], low[probe])
            yield own[probe], begin, np.minimum(start[at + 1], high[probe]) - begin

    def write_runs(self, shard: int, groups: Shards) -> None:
        """Store where runs of neighbouring records of one group begin."""
        line = self.records(shard)["line"]
        group = group_of(line, groups.find(line.astype(np.int64).view(np.uint64)))
        new = np.r_[True, group[1:] != group[:-1]]
        start = np.flatnonzero(new)
        write_file(f"{self.folder}/run-{shard}", [(np.cumsum(new) - 1).astype("<u4").tobytes()])
        write_file(f"{self.folder}/start-{shard}", [np.r_[start, len(group)].astype("<i8").tobytes()])
        write_file(f"{self.folder}/group-{shard}", [group[start].tobytes()])

    def _near(
        self, lines: Lines, keys: np.ndarray, records: dict[str, np.ndarray], line: np.ndarray, at: np.ndarray, low: np.ndarray, count: np.ndarray
    ) -> np.ndarray:
        """Each line with those of ``count`` records from ``low`` on whose places and letters allow them to be near."""
        found = [np.empty(0, MEETING)]
        for probe, place in _each(count):
            entry, mine = low[probe] + place, line[probe]
            size = (keys[entry] & LARGEST).astype(np.int64)
            edits = allowed(np.where(size < int(LARGEST), size, lines.size[mine]), self.budget)
            near = _letters_apart(lines.letters()[mine], records["letters"][entry]) <= 2 * edits
            probe, entry, mine, size, edits = (v[near] for v in (probe, entry, mine, size, edits))
            # The bytes that a segment has moved by, and those that the rest behind it has, each take an edit.
            moved = np.abs(2 * (at[probe] - records["at"][entry].astype(np.int64)) - lines.size[mine] + size)
            near = (lines.line[mine] != records["line"][entry]) & ((moved <= edits) | (size == int(LARGEST)))
            meetings = np.empty(np.count_nonzero(near), MEETING)
            meetings["own"], meetings["line"] = mine[near], records["line"][entry[near]]
            found.append(_once(meetings))
        return _once(np.concatenate(found))


def _letters_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """By how much the 16 counts of letters in each integer differ in all; every other count is compared at once."""
    out = np.zeros(len(a), np.int64)
    for shift in (np.uint64(0), np.uint64(4)):
        apart = (((a >> shift) & COUNTS | OVERFLOW) - ((b >> shift) & COUNTS)) & COUNTS
        large = apart >> np.uint64(3) & ONES  # 8 or more, so nearer the other way round
        out += (((apart ^ large * np.uint64(15)) + large) * ONES >> np.uint64(56)).astype(np.int64)
    return out


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values begins and ends."""
    cuts = np.flatnonzero(np.diff(values)) + 1
    return np.r_[0, cuts], np.r_[cuts, len(values)]


def _once(meetings: np.ndarray) -> np.ndarray:
    """The meetings in order, each pair of lines once."""
    order = np.lexsort((meetings["line"], meetings["own"]))
    own, line = meetings["own"][order], meetings["line"][order]
    return meetings[order[np.r_[True, (own[1:] != own[:-1]) | (line[1:] != line[:-1])][: len(order)]]]


def _each(count: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """In batches, ``i`` and each number from 0 below ``count[i]``, for every ``i``."""
    ends = np.cumsum(count, dtype=np.int64)
    for a in range(0, int(ends[-1]) if len(ends) else 0, MET_AT_ONCE):
        b = min(a + MET_AT_ONCE, int(ends[-1]))
        first, last = np.searchsorted(ends, [a, b - 1], "right")
        cuts = np.clip(ends[first : last + 1], a, b)
        owner = np.repeat(np.arange(first, last + 1), np.diff(np.r_[a, cuts]))
        yield owner, np.arange(a, b) - (ends - count)[owner]


def group_of(line: np.ndarray, found: np.ndarray) -> np.ndarray:
    """The group of each line; one that is near no other is its own."""
    return np.where(found["group"] == 0, line, found["group"])


def line_places(df: DataFrame, id_col: str, text_col: str, least: int = LEAST_BYTES) -> DataFrame:
    """``id, row, number, line, long`` for every line that is not empty.

    ``row`` is a hash of the line's text, ``number`` its place there from 0,
    ``line`` its own hash; ``long`` lines have at least ``least`` bytes.
    """
    rows = keyed_texts(df, id_col, text_col).withColumn("row", F.xxhash64("text"))

    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=1_000_000):
            lines = Lines(batch.column("text").to_pylist(), 1)
            row = pa.array(lines.row)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(row) for c in ("id", "row")), *map(pa.array, (lines.number, lines.line, lines.size >= least))],
                ["id", "row", "number", "line", "long"],
            )

    return rows.mapInArrow(
        listed, f"id {rows.schema['id'].dataType.simpleString()}, row bigint, number bigint, line bigint, long boolean"
    )


class Candidates:
    """Which lines of a corpus may be near each other: its stored segments, and the texts that look them up."""

    def __init__(self, df: DataFrame, id_col: str, text_col: str, budget: int, least: int = LEAST_BYTES):
        self.texts, self.budget, self.least = keyed_texts(df, id_col, text_col), budget, least
        size = self.texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        self.bits = bits = int(size // SHARD_BYTES).bit_length()
        self.folder = folder = scratch_root(df.sparkSession, "line-segments")

        def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shards = Index(folder, bits, budget).shards
            for lines in _distinct(batches, least):
                held = indexed(lines, budget)
                order, cuts = shards(held["key"])
                parts = [held[order[a:b]].tobytes() for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(range(1 << bits), pa.int32()), pa.array(parts, pa.binary())], ["shard", "held"])

        def write(table: pa.Table) -> pa.Table:
            held = np.concatenate([np.frombuffer(v.as_buffer(), SEGMENTS) for v in table.column("held")])
            Index.write(folder, table.column("shard")[0].as_py(), held)
            return table.select(["shard"]).slice(0, 1)

        shards = self.texts.mapInArrow(spread, "shard int, held binary").groupBy("shard").applyInArrow(write, "shard int")
        self.shards, _ = stored(shards, "line-shards")

        def kept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file, at = TaskContext.get().taskAttemptId() % (1 << 63 - PLACE_BITS), 0
            with new_file(f"{folder}/text-{file}") as out:
                for lines in _distinct(batches, least):
                    out.write(lines.raw)
                    place = lines.start + ((file << PLACE_BITS) + at)
                    at += len(lines.raw)
                    yield pa.RecordBatch.from_arrays([*map(pa.array, (lines.line, place, lines.size))], ["line", "place", "size"])

        texts = self.texts.mapInArrow(kept, "line bigint, place bigint, size bigint")
        self.lines = self._by_line("places", texts.groupBy("line").agg(F.min("place").alias("place"), F.first("size").alias("size")), TEXT)

    def pairs(self, groups: Shards | None = None) -> DataFrame:
        """Links ``a, b`` between hashes of near lines: from a few partners of each line, or from all outside its given group.

        A line that has more than a few is paired with itself.
        """
        folder, bits, budget, least, texts = self.folder, self.bits, self.budget, self.least, self.lines

        def probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = Index(folder, bits, budget)
            for lines in _distinct(batches, least):
                group = None
                if groups is not None:
                    lines.keep(groups.find(lines.line.view(np.uint64))["open"] > 0)
                    if not len(lines.line):
                        continue
                    group = group_of(lines.line, groups.find(lines.line.view(np.uint64)))
                yield index.links(lines, texts, group)

        return self.texts.mapInArrow(probe, "a bigint, b bigint")

    def grouped(self, links: DataFrame, open_lines: DataFrame) -> Shards:
        """Store the group of each linked line, and which lines are to be compared further."""
        folder, bits, budget = self.folder, self.bits, self.budget
        found = connected_components(links).select(F.col("node").alias("line"), F.col("component").alias("group"), F.lit(0).alias("open"))
        found = found.unionByName(open_lines.select("line", F.lit(None).cast("bigint").alias("group"), F.lit(1).alias("open")))
        found = found.groupBy("line").agg(F.coalesce(F.max("group"), "line").alias("group"), F.max("open").cast("bigint").alias("open"))

        groups = self._by_line("lines", found, GROUP)

        def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard in batch.column("shard").to_pylist():
                    Index(folder, bits, budget).write_runs(shard, groups)
                yield batch

        self.shards.repartition(1 << bits).mapInArrow(runs, "shard int").count()
        return groups

    def _by_line(self, name: str, values: DataFrame, kind: np.dtype) -> Shards:
        """Store the columns of ``kind`` for look-ups by ``line``."""
        folder, bits = self.folder, self.bits

        def write(table: pa.Table) -> pa.Table:
            shard = table.column("shard")[0].as_py()
            keys = table.column("line").to_numpy().view(np.uint64)
            order = np.argsort(keys)
            rows = np.empty(len(keys), kind)
            for column in kind.names:
                rows[column] = table.column(column).to_numpy()[order]
            Shard.write(f"{folder}/{name}-{shard}", bits, keys[order], rows)
            return table.select(["shard"]).slice(0, 1)

        shard = F.shiftrightunsigned("line", 64 - bits) if bits else F.lit(0)
        written = values.withColumn("shard", shard.cast("int")).groupBy("shard").applyInArrow(write, "shard int").collect()
        return Shards(f"{folder}/{name}", bits, kind, frozenset(f"{name}-{r[0]}" for r in written))


def _distinct(batches: Iterable[pa.RecordBatch], least: int) -> Iterator[Lines]:
    seen: set[int] = set()  # a line that fills the corpus is taken once by each task, not once for each copy
    for batch in slices(batches, limit=1_000_000):
        lines = Lines(batch.column("text").to_pylist(), least)
        ids, first = np.unique(lines.line, return_index=True)
        lines.keep(np.sort(first[[i not in seen for i in ids.tolist()]]))
        if len(seen) > LINES_KEPT:
            seen.clear()
        seen.update(ids.tolist())
        if len(lines.line):
            yield lines


def near_lines(df: DataFrame, id_col: str, text_col: str, budget: int) -> DataFrame:
    """Links ``a, b`` that tie together the hashes of lines that are near each other (letter case of A-Z aside)."""
    candidates = Candidates(df, id_col, text_col, budget)
    pairs, _ = stored(candidates.pairs(), "line-links")
    links = pairs.where("a != b")
    more = pairs.where("a = b").select(F.col("a").alias("line"))
    if not more.isEmpty():
        pairs, _ = stored(candidates.pairs(candidates.grouped(links, more)), "line-links")
        links = links.unionByName(pairs)
    release(candidates.folder)
    return links


def repeated_lines(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", budget: int = BUDGET) -> DataFrame:
    """Which lines of each text occur earlier: one row for every different ``id_col``.

    ``repeated`` lists, in order and from 0, the lines of at least 30 bytes
    that are near another, directly or over others, that comes first by id and
    place in the text: within one edit for every 32 bytes of the shorter line,
    or ``budget`` edits if that is more.  ``short_repeated`` lists the shorter
    lines that are exact copies; many of these are common in themselves.
    ``long_lines`` counts the lines of at least 30 bytes.  Letter case (A-Z)
    does not count.  NULL and empty texts have no lines.  Rows that repeat an
    id are one document, so an equal line in each is one line; rows without an
    id are one document that comes first.
    """
    places, _ = stored(line_places(df, id_col, text_col), "lines")
    groups = connected_components(near_lines(df, id_col, text_col, budget))
    counts = places.groupBy("line").agg(F.min(F.struct("id", "number")).alias("first"), F.count("*").alias("n"))
    classes = counts.join(groups, counts["line"] == groups["node"], "left")
    classes = classes.select("line", "first", "n", F.coalesce("component", "line").alias("class"))
    firsts = classes.groupBy("class").agg(F.min("first").alias("first"), F.sum("n").alias("n")).where("n > 1")
    shared = classes.select("line", "class").join(firsts, "class").select("line", "first")
    marked = places.join(shared, "line", "left")
    again = F.struct("id", "number") != F.col("first")
    numbers = lambda which: F.array_sort(F.collect_set(F.when(again & which, F.col("number"))))
    out = marked.groupBy("id").agg(
        F.count_distinct(F.when(F.col("long"), F.col("number"))).alias("long_lines"),
        numbers(F.col("long")).alias("repeated"),
        numbers(~F.col("long")).alias("short_repeated"),
    )
    ids = df.select(F.col(f"`{id_col}`").alias("id")).distinct()
    none = F.array().cast("array<bigint>")
    return ids.join(out, ids["id"].eqNullSafe(out["id"]), "left").select(
        ids["id"].alias(id_col),
        F.coalesce("long_lines", F.lit(0)).alias("long_lines"),
        F.coalesce("repeated", none).alias("repeated"),
        F.coalesce("short_repeated", none).alias("short_repeated"),
    )


def drop_repeated_lines(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", budget: int = BUDGET) -> DataFrame:
    """``df`` without repeated lines of at least 30 bytes, and without texts of which only blank lines are left.

    Columns and untouched texts stay as they are, NULL and empty ones too.
    """
    marks = repeated_lines(df, id_col, text_col, budget).where(F.size("repeated") > 0)
    marks = marks.select(F.col(id_col).alias("__id"), F.col("repeated").alias("__repeated"))
    joined = df.join(marks, df[id_col].eqNullSafe(marks["__id"]), "left")
    kept = F.filter(F.split(text_col, "\n"), lambda line, i: ~F.array_contains("__repeated", i.cast("bigint")))
    text = F.when(F.col("__repeated").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    left = F.col("__repeated").isNull() | F.exists(kept, lambda line: line.rlike(r"\S"))
    return joined.where(left).withColumn(text_col, text).select(*df.columns)
