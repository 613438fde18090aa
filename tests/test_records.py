"""Broken records are set aside, and no good one with them."""

from __future__ import annotations

import pytest
from conftest import data_dir

from parcelstar.plans.warehouse import refresh_by_manifest
from parcelstar.schemas import MART_NAMES
from parcelstar.sources import land_exports, read_rejected, read_table, write_table

# Order lines and reviews made up for these tests, some of them broken.
ITEMS = """price,order_id,order_item_id,product_id,seller_id,shipping_limit_date,freight_value
10.5,a,1,p,s,2018-01-01 00:00:00,1
n/d,a,2,p,s,2018-01-01 00:00:00,1
N/A,b,01,p,s,,2
3,b,1.5,p,s,,x
3,b,2,p,s,
3,b,2,p,s,,1,more
"""
MORE_ITEMS = """order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value\r
"c",1.0,p,"s,t",,1e2,0\r
c,2,p,s,,7\r
"""
REVIEWS = b"""review_id,order_id,review_score,review_comment_title,review_comment_message,review_creation_date,review_answer_timestamp
r,a,5,,"two
lines, ""quoted\""",2018-01-01,2018-01-02
r,a,five,,"two
lines",2018-01-01,2018-01-02
r,a
"""


def test_broken_records_are_set_aside(spark, tmp_path):
    root = str(tmp_path / "raw")
    (tmp_path / "lines-1.csv").write_text(ITEMS)
    (tmp_path / "lines-2.csv").write_bytes(MORE_ITEMS.encode())
    (tmp_path / "r.txt").write_bytes(REVIEWS)
    manifest = {"order_items": ["lines-1.csv", "lines-2.csv"], "order_reviews": "r.txt"}
    for _ in range(2):  # landing again replaces all of it
        rows = land_exports(spark, str(tmp_path), manifest, root).collect()
        assert {r["table_name"]: (r["row_count"], r["rejected_count"]) for r in rows} == {
            "order_items": (3, 5), "order_reviews": (1, 2)
        }
    lines = {tuple(r) for r in read_table(spark, root, "order_items").select("order_id", "order_item_id", "seller_id", "price").collect()}
    assert lines == {("a", 1, "s", 10.5), ("b", 1, "s", None), ("c", 1, "s,t", 100.0)}
    assert read_table(spark, root, "order_reviews").first()["review_comment_message"] == 'two\nlines, "quoted"'
    rejected = read_rejected(spark, root, "order_items").collect()
    fields = "its number of fields is not the header's 7"
    assert sorted((r["file"].rpartition("/")[2], r["reason"]) for r in rejected) == [
        ("lines-1.csv", fields), ("lines-1.csv", fields), ("lines-1.csv", "order_item_id is no bigint: 1.5; freight_value is no double: x"),
        ("lines-1.csv", "price is no double: n/d"), ("lines-2.csv", fields),
    ]
    assert "n/d,a,2,p,s,2018-01-01 00:00:00,1" in {r["record"] for r in rejected}


def test_an_unreadable_export_replaces_nothing(spark, tmp_path):
    root = str(tmp_path / "raw")
    (tmp_path / "lines.csv").write_text(ITEMS)
    land_exports(spark, str(tmp_path), {"order_items": "lines.csv"}, root)
    (tmp_path / "lines.csv").write_text(ITEMS.replace("n/d", "1"))
    (tmp_path / "other.csv").write_text("order_id\na\n")
    with pytest.raises(ValueError, match="lacks the columns"):
        land_exports(spark, str(tmp_path), {"order_items": "lines.csv", "order_payments": "other.csv"}, root)
    assert read_table(spark, root, "order_items").count() == 2


def test_a_refresh_rebuilds_only_what_reads_the_landed_tables(spark, tmp_path):
    raw, marts = str(tmp_path / "raw"), str(tmp_path / "marts")
    for table in ("customers", "geolocations", "products", "shop_orders", "order_items"):
        write_table(read_table(spark, data_dir("sf0.001"), table).limit(50), raw, table)
    (tmp_path / "names.csv").write_text("product_category_name,product_category_name_english\na,A\nb\n")
    manifest = {"product_category_name_translation": "names.csv"}
    rows = refresh_by_manifest(spark, str(tmp_path), manifest, raw, marts).collect()
    assert {r["table_name"] for r in rows if r["refreshed"]} == {*manifest, *MART_NAMES}
    rows = {r["table_name"]: r for r in refresh_by_manifest(spark, str(tmp_path), manifest, raw, marts).collect()}
    assert {t for t, r in rows.items() if r["refreshed"]} == {*manifest, "dim_products"}
    assert tuple(rows["product_category_name_translation"])[2:4] == (1, 1)
    assert (rows["customers"]["layer"], rows["customers"]["rejected_count"], rows["dim_time"]["row_count"]) == ("raw", None, 1461)
