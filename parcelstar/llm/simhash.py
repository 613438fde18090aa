"""Near-duplicate documents by SimHash fingerprints joined over a binary trie.

A fingerprint bit is set when more than half of the document's shingle hashes
have it set.  Fingerprints that differ in few bits are found by a self-join of
a binary trie: pairs of nodes are traversed together, differing bits add up,
and a pair is dropped as soon as it exceeds the budget.

The trie is spread over tasks by the pigeonhole principle.  The 64 bits are
cut into ``distance + 4`` blocks; two fingerprints within ``distance`` bits
agree on at least four blocks, so each choice of four blocks gets its own trie,
whose leading levels are those blocks, and only fingerprints that share them
are compared.  With the default distance a sub-trie leaves at most 22 bits
free, so it can never hold more than 2**22 different fingerprints, however
many copies or near copies of one document there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.llm.components import connected_components, local_links
from parcelstar.llm.texts import keyed_texts, slices, words
from parcelstar.session import stored

BITS = 64
SHARED_BLOCKS = 4
PAIRS_AT_ONCE = 1_000_000
ROWS_AT_ONCE = 4_000_000


def simhash(text: str, shingle: int) -> int:
    """64-bit SimHash over the XXH64 (seed 42) of every ``shingle``-word shingle, repeats included; 0 without words."""
    found = words(text)
    if not found:
        return 0
    if len(found) <= shingle:
        return xxhash.xxh64_intdigest(b" ".join(found), 42)
    runs = map(b" ".join, zip(*(found[i:] for i in range(shingle))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(42)), np.uint64, len(found) - shingle + 1)
    ones = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 10_000 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``id_col`` and ``fingerprint`` (bigint bit pattern) of every row; a NULL text counts as empty."""
    rows = keyed_texts(df, id_col, text_col)

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = np.array([simhash(t, shingle) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(values.view(np.int64))], ["id", "fingerprint"])

    out = rows.mapInArrow(hashed, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint bigint")
    return out.withColumnRenamed("id", id_col)


def block_masks(distance: int) -> list[int]:
    """A bit mask for every choice of four out of ``distance + 4`` blocks of the 64 bits."""
    n = distance + SHARED_BLOCKS
    edges = [BITS * i // n for i in range(n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(blocks, SHARED_BLOCKS)]


def trie_links(values: np.ndarray, masks: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of fingerprints within ``distance`` bits that agree on their mask.

    Rows are sorted by (mask, masked value, value), so every trie node is a
    range of rows, and a node's children are found by counting set bits.
    """
    n = len(values)
    shared = values & masks
    starts = np.flatnonzero(np.r_[True, (shared[1:] != shared[:-1]) | (masks[1:] != masks[:-1])]) if n else np.empty(0, int)
    ends = np.r_[starts[1:], n].astype(np.int64)
    many = ends - starts > 1
    roots = np.stack([starts[many], ends[many], starts[many], ends[many], np.zeros(many.sum(), np.int64)])
    stack = [(BITS - 1, roots)]
    set_bits: dict[int, np.ndarray] = {}

    def ones(bit: int) -> np.ndarray:
        if bit not in set_bits:
            set_bits[bit] = np.r_[0, np.cumsum((values >> np.uint64(bit)) & np.uint64(1)).astype(np.int64)]
        return set_bits[bit]

    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > PAIRS_AT_ONCE:  # depth first in parts, so that memory stays bounded
            half = pairs.shape[1] // 2
            stack += [(bit, pairs[:, half:]), (bit, pairs[:, :half])]
            continue
        a0, a1, b0, b1, budget = pairs
        leaf = (a1 - a0 == 1) & (b1 - b0 == 1)
        if leaf.any():
            left, right = a0[leaf], b0[leaf]
            near = (left != right) & (np.bitwise_count(values[left] ^ values[right]) <= distance)
            yield left[near], right[near]
            a0, a1, b0, b1, budget = pairs[:, ~leaf]
        if bit < 0 or not len(a0):
            continue
        count = ones(bit)
        am, bm = a1 - (count[a1] - count[a0]), b1 - (count[b1] - count[b0])
        same = a0 == b0
        grown = np.concatenate(
            [
                [a0, am, b0, bm, budget],
                [am, a1, bm, b1, budget],
                [a0, am, bm, b1, budget + 1],
                np.array([am, a1, b0, bm, budget + 1])[:, ~same],
            ],
            axis=1,
        )
        stack.append((bit - 1, grown[:, (grown[0] < grown[1]) & (grown[2] < grown[3]) & (grown[4] <= distance)]))


def near_fingerprints(nodes: DataFrame, distance: int = 2) -> DataFrame:
    """Links ``(a, b)`` between ids whose fingerprints differ in at most ``distance`` bits.

    ``nodes`` holds one row for each different fingerprint: ``id`` and
    ``fingerprint``.  Within a task links are reduced to those that keep its
    groups connected, so a dense group yields as many links as it has members.
    """
    choices = F.array(*[F.lit(m - (1 << BITS) if m >> (BITS - 1) else m).cast("bigint") for m in block_masks(distance)])
    spread = (
        nodes.select("id", "fingerprint", F.explode(choices).alias("mask"))
        .withColumn("shared", F.col("fingerprint").bitwiseAND(F.col("mask")))
        .repartition("mask", "shared")
        .sortWithinPartitions("mask", "shared", "fingerprint")
    )

    def groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        """The rows in tables that never split a sub-trie."""
        held: list[pa.RecordBatch] = []
        rows = 0
        for batch in batches:
            if rows >= ROWS_AT_ONCE:
                last = held[-1].slice(held[-1].num_rows - 1).to_pylist()[0]
                keys = zip(batch.column("mask").to_numpy(), batch.column("shared").to_numpy())
                cut = next((i for i, k in enumerate(keys) if k != (last["mask"], last["shared"])), batch.num_rows)
                held.append(batch.slice(0, cut))
                if cut < batch.num_rows:
                    yield pa.Table.from_batches(held)
                    held, rows = [], 0
                batch = batch.slice(cut)
            if batch.num_rows:
                held.append(batch)
                rows += batch.num_rows
        if held:
            yield pa.Table.from_batches(held)

    def joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches):
            values, masks = (table.column(c).to_numpy().view(np.uint64) for c in ("fingerprint", "mask"))
            # Signed and unsigned order agree within a sub-trie unless its top bit is free.
            order = np.lexsort((values, values & masks, masks))
            pairs = list(trie_links(values[order], masks[order], distance))
            ids = table.column("id").to_numpy()[order]
            left, right = (np.concatenate([p[i] for p in pairs] or [np.empty(0, np.int64)]) for i in (0, 1))
            yield local_links(ids[left], ids[right])

    return spread.select("id", "fingerprint", "mask", "shared").mapInArrow(joined, "a bigint, b bigint").distinct()


def near_duplicates(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 2
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or over others.

    Returns one row for each input row: ``id_col`` (an integer), ``fingerprint``
    (bigint) and ``component_id``, the smallest id of the group.  Documents
    without words have fingerprint zero and are linked like any other.  Rows
    that repeat an id are each grouped by their own text.  A row without an id
    joins the group of its fingerprint but links nothing itself.
    """
    prints = fingerprints(df, id_col, text_col, shingle).select(F.col(id_col).cast("bigint").alias("id"), "fingerprint")
    prints, _ = stored(prints, "fingerprints")
    nodes = prints.where(F.col("id").isNotNull()).groupBy("fingerprint").agg(F.min("id").alias("id"), F.count("*").alias("n"))
    nodes, _ = stored(nodes, "fingerprints")
    groups = connected_components(near_fingerprints(nodes, distance))
    grouped = nodes.join(groups, nodes["id"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"), "n", "node"
    )
    # Lone documents are their own group: only shared or linked fingerprints need the join.
    shared = grouped.where((F.col("n") > 1) | F.col("node").isNotNull()).select("fingerprint", "component_id")
    return prints.join(shared, "fingerprint", "left").select(
        F.col("id").alias(id_col), "fingerprint", F.coalesce("component_id", "id").alias("component_id")
    )
