"""Connected components of a distributed list of links."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.session import release, stored


def local_links(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Links ``(a, b)`` that tie each connected group to its smallest id: one for each other member."""
    ids, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = np.split(ends, 2)
    root = np.arange(len(ids))
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if (low == high).all():
            break
        np.minimum.at(root, high, low)
        while (root != root[root]).any():
            root = root[root]
    moved = root != np.arange(len(ids))
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[root[moved]].astype(np.int64)), pa.array(ids[moved].astype(np.int64))], ["a", "b"]
    )


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest id it can reach, for every id in ``links`` (bigint ``a``, ``b``).

    In turn, every node hands its smallest neighbour to its larger and to its
    smaller neighbours, until all members of a group hang on its smallest id.
    The number of rounds grows with the logarithm of a group's size.  Links
    stay distributed, each round is stored, which cuts it from its past, and a
    hub with many links is reduced by a combining minimum before its join.
    """

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
    links, table = stored(links, "links")
    now = state(links)
    while True:
        # Larger neighbours of each node move to its smallest neighbour.
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        moved = links.join(least, "a").select(F.col("low").alias("a"), "b").distinct()
        # Then each node and its smaller neighbours move to the smallest of them.
        lowest = moved.groupBy("b").agg(F.min("a").alias("low"))
        links, latest = stored(
            moved.join(lowest, "b")
            .select(F.explode(F.array("a", "b")).alias("b"), F.col("low").alias("a"))
            .where("a < b")
            .select("a", "b")
            .distinct(),
            "links",
        )
        release(table)
        table, before, now = latest, now, state(links)
        if now == before:
            break
    members = links.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return members.unionByName(links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
