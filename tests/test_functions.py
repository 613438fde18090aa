"""Column functions against brute-force Python versions."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from parcelstar.functions import (
    cents_sum,
    days_between,
    holdout_bucket,
    is_strictly_after,
    percent_one_decimal,
    tile_of_rank,
)


def test_percent_rounds_half_away_from_zero_exactly(spark):
    pairs = [(k, n) for n in range(1, 161) for k in range(0, n + 1)]
    df = spark.createDataFrame(pairs, "k bigint, n bigint").select("k", "n", percent_one_decimal("k", "n").alias("p"))
    for r in df.collect():
        expected = float((Decimal(100 * r["k"]) / Decimal(r["n"])).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))
        assert r["p"] == expected, (r["k"], r["n"])


def _ntile(n: int, tiles: int = 4) -> list[int]:
    q, r = divmod(n, tiles)
    out = []
    for t in range(1, tiles + 1):
        out += [t] * (q + 1 if t <= r else q)
    return out


def test_tile_of_rank_matches_ntile(spark):
    rows = [(i, n) for n in range(1, 41) for i in range(n)]
    df = spark.createDataFrame(rows, "i bigint, n bigint").select("i", "n", tile_of_rank("i", "n").alias("t"))
    got = {(r["i"], r["n"]): r["t"] for r in df.collect()}
    for n in range(1, 41):
        assert [got[(i, n)] for i in range(n)] == _ntile(n)


def test_holdout_bucket_is_md5_prefix_mod_100(spark):
    keys = [f"made-up-order-{i}" for i in range(300)] + ["", "é", "0"]
    df = spark.createDataFrame([(k,) for k in keys], "k string").select("k", holdout_bucket(50, "k").alias("b"))
    for r in df.collect():
        digest = hashlib.md5(f"50:{r['k']}".encode()).hexdigest()
        assert r["b"] == int(digest[:8], 16) % 100


def test_days_and_lateness(spark):
    rows = [
        ("2018-01-01 23:00:00", "2018-01-02 01:00:00", "2018-01-02 00:00:00"),
        ("2018-01-02 10:00:00", "2018-01-01 09:00:00", None),
        ("2018-02-28 12:00:00", "2018-03-01 12:00:00", "2018-03-01 12:00:00"),
        ("2016-02-28 00:00:00", "2016-03-01 00:00:00", "2016-02-29 23:59:59"),
    ]
    df = spark.createDataFrame(rows, "a string, b string, e string").select(
        *[F.col(c).cast("timestamp_ntz").alias(c) for c in "abe"]
    )
    got = df.select(days_between("a", "b").alias("d"), is_strictly_after("b", "e").alias("late")).collect()
    for (a, b, e), r in zip(rows, got):
        ta, tb = dt.datetime.fromisoformat(a), dt.datetime.fromisoformat(b)
        assert r["d"] == (tb.date() - ta.date()).days
        assert r["late"] == (e is not None and tb > dt.datetime.fromisoformat(e))


def test_cent_sums_are_exact(spark):
    values = [0.1, 0.2, 0.7, 19.99, 1e-2, 123456.78, None]
    df = spark.createDataFrame([(v,) for v in values * 50], "v double").repartition(7)
    total = df.agg(cents_sum("v").alias("s")).first()["s"]
    expected = sum(Decimal(str(v)) for v in values if v is not None) * 50
    assert total == float(expected)
    assert spark.createDataFrame([(None,)], "v double").agg(cents_sum("v")).first()[0] is None
