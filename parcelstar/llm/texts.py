"""Shared pieces of the text operators: bounded batches, byte words, hashed runs of words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 4_000_000
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def keyed_texts(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id and the text (NULL read as empty), under the fixed names ``id`` and ``text``."""
    return df.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of ``column`` (or of one row that is longer alone)."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, end - start)
            start = end


def words(text: str) -> list[bytes]:
    """UTF-8 words between ASCII white space, with A-Z in lower case and every other character as it is."""
    return text.encode().lower().split()


def input_partitions(df: DataFrame) -> int:
    """How many tasks read ``df``: it grows with the data and sizes the shards of packed arrays."""
    return max(1, df.rdd.getNumPartitions())


def hash_runs(columns: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each run of words; ``columns`` has a row of word hashes for each place in the run."""
    out = columns[0].copy()
    for column in columns[1:]:
        out ^= out >> np.uint64(31)
        out *= MULTIPLIER
        out += column
    out ^= out >> np.uint64(29)
    out *= MULTIPLIER
    return out ^ (out >> np.uint64(32))
