"""What must hold when jobs run again: after a stop, after new data has landed, with several input files."""

from __future__ import annotations

import pytest
from conftest import data_dir

from parcelstar.plans import reports
from parcelstar.session import release, stored
from parcelstar.sources import ingest_tables, read_raw_csv, read_table, write_table
from parcelstar.streaming import merge
from parcelstar.streaming.facts import keyed_order_events, order_aggregates

# Orders made up for these tests: id, purchase date, price.
FIRST = [("a", "2018-01-05", 10.0), ("b", "2018-01-06", 20.0), ("c", None, 30.0)]


def _merge(spark, path, rows, gone=()):
    facts = spark.createDataFrame(rows, "order_id string, day string, total_price double").selectExpr(
        "order_id", "'k' customer_id", "'p' product_id", "to_date(day) date_id", "total_price", "0D total_freight",
        "1L actual_delivery_days", "false is_late_delivery", "'delivered' order_status",
    )
    touched = facts.select("order_id", "date_id")
    if gone:
        touched = touched.union(spark.createDataFrame(gone, "order_id string, day string").selectExpr("order_id", "to_date(day)"))
    merge.merge_facts(spark, path, touched, facts)


def _stored(spark, path):
    return {r["order_id"]: r["total_price"] for r in merge.read_fact_table(spark, path).collect()}


def test_orders_without_a_purchase_time_keep_each_other(spark, tmp_path):
    path = str(tmp_path / "facts")
    _merge(spark, path, FIRST)
    _merge(spark, path, [("d", None, 40.0)])
    assert _stored(spark, path) == {"a": 10.0, "b": 20.0, "c": 30.0, "d": 40.0}


def test_an_emptied_month_and_a_moved_order(spark, tmp_path):
    path = str(tmp_path / "facts")
    _merge(spark, path, FIRST)
    _merge(spark, path, [("a", "2018-02-01", 11.0)], gone=[("b", "2018-01-06")])
    assert _stored(spark, path) == {"a": 11.0, "c": 30.0}
    _merge(spark, path, [], gone=[("a", "2018-02-01"), ("c", None)])
    assert _stored(spark, path) == {}


def test_a_stopped_merge_leaves_the_table_and_can_run_again(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "facts")
    _merge(spark, path, FIRST)

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(merge.Versions, "add", stop)
        with pytest.raises(RuntimeError):
            _merge(spark, path, [("a", "2018-01-05", 99.0)])
    assert _stored(spark, path) == {"a": 10.0, "b": 20.0, "c": 30.0}
    _merge(spark, path, [("a", "2018-01-05", 99.0)])
    assert _stored(spark, path) == {"a": 99.0, "b": 20.0, "c": 30.0}


def test_the_latest_state_of_an_order_counts(spark):
    columns = "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
    columns += "order_delivered_customer_date string, order_estimated_delivery_date string"
    day = "2018-01-0{} 00:00:00".format
    orders = [("a", "k", "shipped", day(1), None, day(9)), ("a", "k", "delivered", day(1), day(5), day(9))]
    items = spark.createDataFrame([], "order_id string, order_item_id bigint, product_id string, price double, freight_value double")
    for rows in (orders, orders[::-1]):
        found = order_aggregates(keyed_order_events(spark.createDataFrame(rows, columns), items)).first()
        assert found["o"]["order_status"] == "delivered"


def test_a_landed_table_replaces_an_older_file_beside_it(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "extra.parquet"))
    write_table(spark.range(2), str(tmp_path), "extra")
    assert read_table(spark, str(tmp_path), "extra").count() == 2


def test_csv_files_with_other_headers_or_fractions_are_errors(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,one\n")
    (tmp_path / "b.csv").write_text("y,x\ntwo,2\n")
    with pytest.raises(Exception):
        read_raw_csv(spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")], {"x": "bigint", "y": "string"}).collect()
    (tmp_path / "c.csv").write_text("x,y\n12.7,one\n")
    with pytest.raises(Exception, match="whole number"):
        read_raw_csv(spark, str(tmp_path / "c.csv"), {"x": "bigint"}).collect()


def test_a_quoted_carriage_return_stays(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'x,y\n1,"one\r"\n')
    assert read_raw_csv(spark, str(tmp_path / "a.csv"), {"y": "string"}).first()["y"] == "one\r"


def test_segments_do_not_read_order_lines(spark):
    plan = reports.rfm_segment_counts(spark, data_dir("sf0.001"))
    assert plan.count() > 0
    metrics = reports.rfm_metrics(spark, data_dir("sf0.001")).drop("monetary")
    assert "order_items" not in metrics._jdf.queryExecution().executedPlan().toString()


def test_scratch_tables_go_when_released(spark):
    df, folder = stored(spark.range(3), "test")
    assert df.count() == 3
    release(folder)
    with pytest.raises(Exception):
        spark.read.parquet(folder)


def test_landing_under_own_file_names(spark, tmp_path):
    (tmp_path / "s-2018.csv").write_text("seller_id,seller_zip_code_prefix,seller_city,seller_state\ns,01310,x,SP\n")
    ingest_tables(spark, str(tmp_path), str(tmp_path / "raw"), {"sellers": "s-2018.csv"})
    assert read_table(spark, str(tmp_path / "raw"), "sellers").first()["seller_zip_code_prefix"] == 1310
