"""Exact global tiles (SQL ``ntile``) without a single-partition window.

``ntile(k) OVER (ORDER BY ...)`` with no ``PARTITION BY`` makes Spark move every
row into one task.  Here the rows are instead range-partitioned and sorted by
the ordering (which must be total: end it with a unique key), numbered within
each partition, and stored once in the shared scratch folder, because range
boundaries are sampled and must not change between passes.  The per-partition
row counts -- one row per partition, so their size is bounded by the partition
count, not by the data -- give each partition its starting offset, and the
global zero-based rank is offset plus position.  The tile then follows from the
rank and the row count alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelstar.functions import tile_of_rank
from parcelstar.session import stored

_POS = "__tile_pos"
_PART = "__tile_part"
_LOW_BITS = (1 << 33) - 1


def global_rank(df: DataFrame, order_by: Sequence[Column], rank_col: str, count_col: str | None = None) -> DataFrame:
    """Add the zero-based position of each row in the total ordering ``order_by``.

    With ``count_col`` the total row count is added too.  Rows keep their other
    columns; the result reads a scratch table, so a lost executor recomputes from
    stored data, not from a resample.
    """
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    staged, _ = stored(ordered.withColumn(_POS, F.monotonically_increasing_id()), "ranking")

    part = F.shiftright(F.col(_POS), 33)
    counts = staged.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias("__cnt"))
    running = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = counts.select(
        _PART,
        (F.sum("__cnt").over(running) - F.col("__cnt")).alias("__offset"),
        F.sum("__cnt").over(everything).alias("__n"),
    )
    # One row per partition of `staged`: bounded by the partition count.
    joined = staged.withColumn(_PART, part).join(F.broadcast(offsets), _PART)
    rank = (F.col("__offset") + F.col(_POS).bitwiseAND(F.lit(_LOW_BITS))).cast("bigint")
    out = joined.withColumn(rank_col, rank)
    if count_col:
        out = out.withColumn(count_col, F.col("__n").cast("bigint"))
    return out.drop(_POS, _PART, "__offset", "__n")


def global_tile(df: DataFrame, order_by: Sequence[Column], out: str, tiles: int = 4) -> DataFrame:
    """Add ``out``, the ``ntile(tiles)`` of each row over the total ordering ``order_by``."""
    ranked = global_rank(df, order_by, "__rank", "__rows")
    return ranked.withColumn(out, tile_of_rank("__rank", "__rows", tiles)).drop("__rank", "__rows")


def tile_within(df: DataFrame, group: str, order_by: Sequence[Column], out: str, tiles: int = 4) -> DataFrame:
    """Add ``out``, the ``ntile(tiles)`` of each row among those with its value of ``group``.

    Each group may hold any number of rows; the groups themselves must be few,
    because one row for each of them goes to every task.
    """
    ranked = global_rank(df, [F.col(group).asc(), *order_by], "__rank")
    groups = ranked.groupBy(group).agg(F.min("__rank").alias("__start"), F.count(F.lit(1)).alias("__rows"))
    placed = ranked.join(F.broadcast(groups), group)
    return placed.withColumn(out, tile_of_rank(F.col("__rank") - F.col("__start"), "__rows", tiles)).drop(
        "__rank", "__start", "__rows"
    )
