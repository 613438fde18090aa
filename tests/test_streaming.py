"""Upserts, the streaming fact table and report, and continuous landing end where batch jobs do."""

from __future__ import annotations

from collections import Counter

from conftest import data_dir
from edge_rows import ITEMS, ORDERS, schema
from pyspark.sql import functions as F

from parcelstar.operators import marts, reports, staging
from parcelstar.plans.star import Star
from parcelstar.sources import read_table
from parcelstar.streaming.facts import start_fact_orders_stream, start_late_delivery_stream
from parcelstar.streaming.landing import read_landed, start_landing_stream
from parcelstar.streaming.merge import read_fact_table
from parcelstar.streaming.upsert import upsert_fact_orders


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _batch_fact(spark, orders, items):
    o = spark.createDataFrame(orders, schema("shop_orders"))
    i = spark.createDataFrame(items, schema("order_items"))
    return marts.fact_orders(staging.stg_orders(o), staging.stg_order_items(i))


def test_upsert_is_idempotent_and_removes_orders_that_stop_qualifying(spark, tmp_path):
    path = str(tmp_path / "fact")
    first, second = ORDERS[:4], ORDERS[4:]
    upsert_fact_orders(spark, path, spark.createDataFrame(first, schema("shop_orders")), spark.createDataFrame(
        [r for r in ITEMS if r[0] in {o[0] for o in first}], schema("order_items")
    ))
    once = _bag(read_fact_table(spark, path))
    upsert_fact_orders(spark, path, spark.createDataFrame(first, schema("shop_orders")), spark.createDataFrame(
        [r for r in ITEMS if r[0] in {o[0] for o in first}], schema("order_items")
    ))
    assert _bag(read_fact_table(spark, path)) == once
    upsert_fact_orders(spark, path, spark.createDataFrame(second, schema("shop_orders")), spark.createDataFrame(
        [r for r in ITEMS if r[0] in {o[0] for o in second}], schema("order_items")
    ))
    assert _bag(read_fact_table(spark, path)) == _bag(_batch_fact(spark, ORDERS, ITEMS))
    # o2 is cancelled later: it must leave the table, and its month becomes empty.
    changed = [("o2", "c1", "canceled", *ORDERS[1][3:])]
    upsert_fact_orders(spark, path, spark.createDataFrame(changed, schema("shop_orders")), spark.createDataFrame(
        [], schema("order_items")
    ))
    ids = {r[0] for r in read_fact_table(spark, path).select("order_id").collect()}
    assert ids == {"o1", "o3", "o4", "o5"}


def _append(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_streaming_facts_revise_totals_and_survive_restarts(spark, tmp_path):
    base = str(tmp_path)
    orders = spark.createDataFrame(ORDERS, schema("shop_orders"))
    items = spark.createDataFrame(ITEMS, schema("order_items"))
    table, ckpt = f"{base}/fact", f"{base}/ckpt"
    # Line 2 of o1 arrives first, then every order, then the remaining lines.
    arrivals = [
        (items.where("order_id = 'o1' AND order_item_id = 2"), None),
        (None, orders),
        (items.where("NOT (order_id = 'o1' AND order_item_id = 2)"), None),
    ]
    for new_items, new_orders in arrivals:
        if new_items is not None:
            _append(new_items, f"{base}/in/items")
        if new_orders is not None:
            _append(new_orders, f"{base}/in/orders")
        _append(items.limit(0), f"{base}/in/items")
        _append(orders.limit(0), f"{base}/in/orders")
        o = spark.readStream.schema(orders.schema).parquet(f"{base}/in/orders")
        i = spark.readStream.schema(items.schema).parquet(f"{base}/in/items")
        q = start_fact_orders_stream(spark, o, i, table, ckpt, trigger={"availableNow": True})
        q.awaitTermination()
        assert q.exception() is None
    assert _bag(read_fact_table(spark, table)) == _bag(_batch_fact(spark, ORDERS, ITEMS))


def test_streaming_report_equals_batch_report(spark, tmp_path):
    folder = data_dir("sf0.001")
    star = Star(spark, folder)
    orders = read_table(spark, folder, "shop_orders")
    base = str(tmp_path)
    halves = orders.randomSplit([0.5, 0.5], seed=3)
    for half in halves:
        _append(half, f"{base}/in")
        stream = spark.readStream.schema(orders.schema).parquet(f"{base}/in")
        q = start_late_delivery_stream(spark, stream, star.dim_customers, base, f"{base}/ckpt", {"availableNow": True})
        q.awaitTermination()
    got = [tuple(r) for r in spark.read.parquet(f"{base}/late_delivery_by_state").orderBy(
        F.col("late_pct").desc_nulls_last(), "customer_state"
    ).collect()]
    expected = [tuple(r) for r in reports.late_delivery_by_state(star.fact_orders, star.dim_customers).collect()]
    assert got == expected


def test_landing_stream_lands_each_file_once(spark, tmp_path):
    folder = data_dir("sf0.001")
    source = read_table(spark, folder, "order_payments")
    base = str(tmp_path)
    parts = source.randomSplit([0.3, 0.3, 0.4], seed=5)
    for n, part in enumerate(parts):
        (
            part.coalesce(1).write.option("header", True).option("quoteAll", True).option("escape", '"')
            .csv(f"{base}/in/part-{n}")
        )
        for _ in range(2):  # a second run finds nothing new
            q = start_landing_stream(
                spark, "order_payments", f"{base}/in", f"{base}/landed", f"{base}/ckpt",
                trigger={"availableNow": True},
            )
            q.awaitTermination()
            assert q.exception() is None
    assert _bag(read_landed(spark, f"{base}/landed", "order_payments")) == _bag(source)
