"""Hand-worked expectations for the edge rows, including sort orders."""

from __future__ import annotations

import datetime as dt

import pytest
from edge_rows import write_edge_tables
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from parcelstar.modeling import features as feat
from parcelstar.modeling import serving
from parcelstar.operators import marts
from parcelstar.operators import reports as ops
from parcelstar.plans import modeling as jobs
from parcelstar.plans.star import Star


@pytest.fixture(scope="module")
def edge_root(spark, tmp_path_factory):
    return write_edge_tables(spark, str(tmp_path_factory.mktemp("edge")))


@pytest.fixture(scope="module")
def star(spark, edge_root):
    return Star(spark, edge_root)


def test_fact_orders(star):
    rows = {r["order_id"]: r for r in star.fact_orders.collect()}
    assert set(rows) == {"o1", "o2", "o3", "o4", "o5"}
    expect = {
        "o1": ("p1", 30.30, 3.50, 1, False),
        "o2": ("p2", 50.00, 5.00, 9, True),
        "o3": ("p3", 7.00, 1.00, 5, False),
        "o4": (None, None, None, 20, False),
        "o5": ("p4", 100.00, 12.00, 12, True),
    }
    for oid, (product, price, freight, days, late) in expect.items():
        r = rows[oid]
        assert (r["product_id"], r["total_price"], r["total_freight"]) == (product, price, freight)
        assert (r["actual_delivery_days"], r["is_late_delivery"]) == (days, late)
    assert rows["o1"]["date_id"] == dt.date(2018, 1, 1)


def test_rfm(star):
    metrics = ops.rfm_metrics(star.fact_orders, "2018-06-01")
    scores = {r["customer_id"]: r for r in ops.rfm_scores(metrics).collect()}
    expect = {
        "c1": (120, 2, 80.30, 1, 4, 2),
        "c2": (92, 1, 7.00, 2, 1, 1),
        "c3": (61, 1, None, 3, 2, 4),
        "c4": (31, 1, 100.00, 4, 3, 3),
    }
    for cid, values in expect.items():
        r = scores[cid]
        assert (r["recency"], r["frequency"], r["monetary"], r["r_score"], r["f_score"], r["m_score"]) == values
    segments = {r["customer_id"]: r["segment"] for r in ops.rfm_segments(ops.rfm_scores(metrics)).collect()}
    assert segments == {"c1": "Lost", "c2": "At Risk", "c3": "Loyal", "c4": "Champions"}


def test_late_delivery_order(star):
    got = [tuple(r) for r in ops.late_delivery_by_state(star.fact_orders, star.dim_customers).collect()]
    assert got == [("BA", 1, 1, 100.0), ("SP", 3, 1, 33.3), ("RJ", 1, None, None)]


def test_centroid_and_dimensions(star):
    geo = {r["zip_code"]: r for r in star.stg_geolocation.collect()}
    assert (geo[1310]["lat"], geo[1310]["lng"], geo[1310]["city"]) == (-24.0, -47.0, "alfa")
    customers = {r["customer_id"]: r for r in star.dim_customers.collect()}
    assert customers["c4"]["lat"] is None and customers["c1"]["customer_city"] == "alpha"
    cats = [r[0] for r in ops.distinct_categories(star.dim_products).collect()]
    assert cats == ["books", "furniture", "jogos", "unknown"]
    states = [r[0] for r in ops.distinct_states(star.dim_customers).collect()]
    assert states == ["AM", "BA", "RJ", "SP"]


def test_training_rows(star):
    training = feat.training_set(star.fact_orders, star.dim_customers, star.dim_products)
    assert sorted(r[0] for r in training.select("order_id").collect()) == ["o1", "o2", "o3", "o5"]
    prepared = feat.prepare_features(training)
    assert sorted(r[0] for r in prepared.select("order_id").collect()) == ["o1", "o2", "o3"]


def test_encoder_drift(star):
    training = feat.prepare_features(feat.training_set(star.fact_orders, star.dim_customers, star.dim_products))
    train_codes = feat.fit_label_encoding(training)
    served = feat.serving_categories(star.fact_orders, star.dim_customers, star.dim_products)
    drift = {(r["column_name"], r["value"]): r for r in serving.encoder_drift(
        train_codes, feat.fit_label_encoding(served)
    ).collect()}
    sp = drift[("customer_state", "SP")]
    assert (sp["train_code"], sp["serving_code"], sp["drifted"]) == (0, 1, True)
    assert drift[("customer_state", "BA")]["train_code"] is None


def test_rejected_requests(spark, star):
    training = feat.prepare_features(feat.training_set(star.fact_orders, star.dim_customers, star.dim_products))
    codes = feat.fit_label_encoding(training)
    requests = spark.createDataFrame(
        [
            ("ok", 10.0, 500.0, "SP", "books"),
            ("state", 10.0, 500.0, "AM", "books"),
            ("category", 10.0, 500.0, "SP", "furniture"),
            ("weight", 10.0, 50001.0, "SP", "books"),
            ("freight", -1.0, 500.0, "SP", "books"),
            ("edge", 500.0, 50000.0, "SP", "books"),
            ("nulls", None, None, None, None),
        ],
        "request_id string, total_freight double, weight_g double, customer_state string, category_name string",
    )
    errors = {r["request_id"]: r["error"] for r in serving.validate_requests(requests, codes).collect()}
    assert errors == {
        "ok": None,
        "state": "state",
        "category": "category",
        "weight": "weight",
        "freight": "freight",
        "edge": None,
        "nulls": "weight",
    }


def test_form_grid(spark, star):
    grid = serving.form_requests(ops.distinct_states(star.dim_customers), ops.distinct_categories(star.dim_products))
    ids = sorted(r[0] for r in grid.select("request_id").collect())
    assert len(ids) == 16 and "form|SP|books" in ids
    assert grid.select(F.min("weight_g"), F.max("total_freight")).first() == (500.0, 20.0)


def test_default_calendar(spark):
    cal = marts.dim_time(spark)
    assert cal.count() == 1461
    assert cal.where("is_peak_season").count() == 368
    assert cal.where(F.col("date_id") == dt.date(2016, 1, 3)).first()["day_of_week"] == 0


def test_estimates_round_half_to_even(spark):
    # A stand-in model whose prediction is the request's freight.
    model = PipelineModel(stages=[SQLTransformer(statement="SELECT *, total_freight AS prediction FROM __THIS__")])
    validated = spark.createDataFrame(
        [("a", 12.5, None), ("b", 13.5, None), ("c", -0.5, None), ("d", 7.0, "weight")],
        "request_id string, total_freight double, error string",
    )
    got = {r["request_id"]: (r["prediction"], r["estimated_days"]) for r in serving.predict_delivery_days(
        model, validated
    ).collect()}
    assert got == {"a": (12.5, 12), "b": (13.5, 14), "c": (-0.5, 0), "d": (None, None)}


def test_model_jobs_on_edge_rows_run(spark, edge_root):
    split = jobs.train_test_split(spark, edge_root)
    assert split.count() == 3
