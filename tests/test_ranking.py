"""The distributed tile equals SQL ``ntile`` over a single ordered window, ties and NULLs included."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from parcelstar.operators.ranking import global_rank, global_tile


def _rows(n: int, seed: int):
    rnd = random.Random(seed)
    return [
        (f"k{i:05d}", rnd.choice([None, 1, 1, 1, 2, 3]), rnd.choice([None, 0.5, 1.25, 1.25, 7.0]))
        for i in rnd.sample(range(n * 3), n)
    ]


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 6, 7, 10, 1001])
def test_tile_matches_ntile(spark, n):
    df = spark.createDataFrame(_rows(n, n), "key string, f bigint, m double").repartition(5)
    order = [F.col("m").asc_nulls_last(), F.col("key").asc()]
    got = {r["key"]: r["t"] for r in global_tile(df, order, "t").collect()}
    # A single-partition window is fine for this small check table.
    expected = {r["key"]: r["t"] for r in df.withColumn("t", F.ntile(4).over(Window.orderBy(*order))).collect()}
    assert got == expected


def test_rank_is_a_permutation_and_independent_of_partitioning(spark):
    df = spark.createDataFrame(_rows(500, 7), "key string, f bigint, m double")
    order = [F.col("f").desc_nulls_last(), F.col("key").asc()]
    a = {r["key"]: r["r"] for r in global_rank(df.repartition(3), order, "r").collect()}
    b = {r["key"]: r["r"] for r in global_rank(df.repartition(11), order, "r").collect()}
    assert a == b
    assert sorted(a.values()) == list(range(500))


def test_heavy_ties_do_not_share_one_partition(spark):
    # Nine of ten rows share one frequency; the unique key still spreads them.
    rows = [(f"k{i:05d}", 1 if i % 10 else 2, 0.0) for i in range(4000)]
    df = spark.createDataFrame(rows, "key string, f bigint, m double")
    order = [F.col("f").asc(), F.col("key").asc()]
    ranked = global_tile(df, order, "t")
    counts = {r["t"]: r["count"] for r in ranked.groupBy("t").count().collect()}
    assert counts == {1: 1000, 2: 1000, 3: 1000, 4: 1000}
