"""Distances, stages of late orders, segment moves and forecasts on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from edge_rows import write_edge_tables

from parcelstar.modeling import serving
from parcelstar.operators.reports import rfm_segment_moves
from parcelstar.plans import reports


@pytest.fixture(scope="module")
def edge_root(spark, tmp_path_factory):
    return write_edge_tables(spark, str(tmp_path_factory.mktemp("edge")))


def test_distance_keeps_every_delivered_order(spark, edge_root):
    rows = {r["order_id"]: (r["seller_id"], r["distance_km"]) for r in reports.seller_customer_distance(spark, edge_root).collect()}
    assert set(rows) == {"o1", "o2", "o3", "o4", "o5"}
    assert rows["o1"] == ("s1", 0.0)  # the same zip
    assert rows["o4"] == (None, None)  # no lines
    assert rows["o5"] == ("s1", None)  # the customer's zip has no centroid


def test_stages_of_late_orders(spark, edge_root):
    rows = {r["order_id"]: tuple(r)[1:] for r in reports.late_delivery_stages(spark, edge_root).collect()}
    assert rows == {"o2": (0, None, None, None, None), "o5": (3, None, None, None, None)}


def test_segment_moves_follow_each_id(spark):
    day = dt.date
    fact = spark.createDataFrame(
        [("a", day(2017, 1, 5)), ("b", day(2017, 2, 5)), ("b", day(2017, 4, 5)), ("c", day(2017, 5, 1)), ("d", None)],
        "customer_id string, date_id date",
    )
    moves = rfm_segment_moves(fact, [day(2017, 4, 1), day(2017, 7, 1)])
    # First a and b (recency 1 and 2), then a, b and c (1, 2, 3; frequency a 1, c 2, b 3).
    assert {tuple(r) for r in moves.collect()} == {
        (day(2017, 4, 1), "none", "Lost", 1),
        (day(2017, 4, 1), "none", "At Risk", 1),
        (day(2017, 7, 1), "Lost", "Lost", 1),
        (day(2017, 7, 1), "At Risk", "At Risk", 1),
        (day(2017, 7, 1), "none", "Loyal", 1),
    }


def test_open_orders_have_an_exact_open_status_and_no_delivery(spark):
    rows = [("a", "shipped", None), ("b", "shipped", "2018-01-02"), ("c", "Shipped", None), ("d", "canceled", None), ("e", None, None)]
    df = spark.createDataFrame(rows, "order_id string, order_status string, order_delivered_customer_date string")
    assert [r["order_id"] for r in serving.open_orders(df).collect()] == ["a"]
