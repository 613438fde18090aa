"""Plan and property checks: no Python UDFs, no single-task window over customers, stable results."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from parcelstar.operators import reports as ops
from parcelstar.plans import modeling, reports, tables
from parcelstar.plans.star import Star

JOBS = [
    tables.fact_orders,
    tables.dim_customers,
    tables.dim_products,
    reports.late_delivery_by_state,
    reports.late_delivery_by_seller,
    reports.late_delivery_by_state_and_season,
    reports.rfm_scores,
    reports.rfm_segment_counts,
    reports.order_payment_reconciliation,
    reports.mart_integrity_report,
    reports.approx_delivery_days_quantiles_by_state,
    modeling.encode_features,
    modeling.validate_requests,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plans(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_quartiles_do_not_use_a_global_window(spark):
    plan = _plan(reports.rfm_scores(spark, data_dir("sf0.001")))
    assert "ntile" not in plan.lower()


def test_filters_reach_the_scan(spark):
    df = tables.fact_orders(spark, data_dir("sf0.001"))
    scans = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(order_status,delivered)" in scans


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize(
    "job", [tables.fact_orders, reports.late_delivery_by_seller, reports.rfm_scores, reports.rfm_segments_by_person]
)
def test_results_do_not_depend_on_partitioning(spark, job):
    folder = data_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = _bag(job(spark, folder))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = _bag(job(spark, folder))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_marts_have_unique_keys_and_segments_cover_every_customer(spark):
    folder = data_dir("sf0.01")
    checks = {r["check_name"]: r["violations"] for r in reports.mart_integrity_report(spark, folder).collect()}
    for name in ("dim_customers", "dim_products", "dim_time", "fact_orders"):
        assert checks[f"{name}_duplicate_key"] == 0
    assert checks["fact_orders_unknown_customer"] == 0
    counts = reports.rfm_segment_counts(spark, folder).collect()
    assert sum(r["customer_count"] for r in counts) == reports.rfm_metrics(spark, folder).count()
    assert [r["customer_count"] for r in counts] == sorted((r["customer_count"] for r in counts), reverse=True)


def test_approximate_reports_stay_within_their_error(spark):
    folder = data_dir("sf0.01")
    s = Star(spark, folder)
    joined = s.fact_orders.join(s.dim_customers, "customer_id")
    exact = {}
    for r in joined.select("customer_state", "actual_delivery_days", "customer_unique_id").collect():
        exact.setdefault(r[0], []).append((r[1], r[2]))
    quantile_rows = reports.approx_delivery_days_quantiles_by_state(spark, folder).collect()
    quantiles = {r["customer_state"]: r for r in quantile_rows}
    for state, rows in exact.items():
        days = sorted(d for d, _ in rows if d is not None)
        q = quantiles[state]
        assert q["orders"] == len(days)
        for col, p in (("p50", 0.5), ("p90", 0.9)):
            target = -(-int(p * 1000) * len(days) // 1000)
            positions = [i + 1 for i, d in enumerate(days) if d == q[col]]
            assert positions and min(abs(pos - target) for pos in positions) <= 0.01 * len(days) + 1e-9
    buyers = {r["customer_state"]: r for r in reports.approx_distinct_buyers_by_state(spark, folder).collect()}
    for state, rows in exact.items():
        distinct = len({u for _, u in rows})
        b = buyers[state]
        assert b["orders"] == len(rows) and b["buyers"] <= len(rows)
        assert abs(b["buyers"] - distinct) <= max(0.05 * distinct, 2)


def test_as_of_shifts_recency_and_keeps_scores(spark):
    fact = Star(spark, data_dir("sf0.01")).fact_orders
    a = {r["customer_id"]: r for r in ops.rfm_scores(ops.rfm_metrics(fact, "2018-10-01")).collect()}
    b = {r["customer_id"]: r for r in ops.rfm_scores(ops.rfm_metrics(fact, "2019-01-01")).collect()}
    assert a.keys() == b.keys()
    assert {b[k]["recency"] - a[k]["recency"] for k in a} == {92}
    scores = ("r_score", "f_score", "m_score")
    assert all([a[k][c] for c in scores] == [b[k][c] for c in scores] for k in a)


def test_seasons_add_up_to_states_inside_the_calendar(spark):
    s = Star(spark, data_dir("sf0.01"))
    seasonal = ops.late_delivery_by_state_and_season(s.fact_orders, s.dim_customers, s.dim_time)
    summed = {r[0]: r[1] for r in seasonal.groupBy("customer_state").agg(F.sum("total_orders")).collect()}
    inside = s.fact_orders.where(F.col("date_id").between(dt.date(2016, 1, 1), dt.date(2019, 12, 31)))
    by_state = ops.late_delivery_by_state(inside, s.dim_customers).collect()
    per_state = {r["customer_state"]: r["total_orders"] for r in by_state}
    assert summed == per_state
