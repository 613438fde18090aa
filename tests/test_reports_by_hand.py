"""Reports on the edge rows, with every expected value worked out by hand."""

from __future__ import annotations

import pytest
from edge_rows import write_edge_tables

from parcelstar.plans import reports

# Orders o1 to o5 are delivered; o2 (a customer in SP) and o5 (in BA) are late.
EXPECTED = {
    "late_delivery_by_category": {("books", 2, 1, 50.0), ("jogos", 1, 1, 100.0), ("unknown", 1, None, None)},
    "late_delivery_by_seller": {("s1", "SP", 4, 2, 50.0)},
    "late_delivery_by_purchase_month": {
        ("2018-01", 1, None, None),
        ("2018-02", 1, 1, 100.0),
        ("2018-03", 1, None, None),
        ("2018-04", 1, None, None),
        ("2018-05", 1, 1, 100.0),
    },
    # Eight days early, and twice on the estimated day; o4 has no estimate.
    "delivery_delay_by_state": {("SP", 3, -8 / 3, 0, 1), ("BA", 1, 3.0, 3, 1)},
    "review_score_by_lateness": {(False, 1, 1, 5.0, 0.0)},
    "order_payment_reconciliation": {
        ("o1", 33.8, 33.8, 1, True),
        ("o2", 55.0, 100.0, 2, False),
        ("o3", 8.0, None, 0, False),
        ("o5", 112.0, None, 0, False),
        ("o7", 10.0, None, 0, False),
    },
    "untranslated_categories": {("jogos", 1)},
    "mart_integrity_report": {
        ("dim_customers_duplicate_key", 0),
        ("dim_products_duplicate_key", 0),
        ("dim_time_duplicate_key", 0),
        ("fact_orders_duplicate_key", 0),
        ("fact_orders_unknown_customer", 0),
        ("fact_orders_unknown_product", 0),
        ("fact_orders_without_items", 1),
        ("fact_orders_outside_calendar", 0),
        ("dim_customers_without_coordinates", 1),
    },
}


@pytest.fixture(scope="module")
def edge_root(spark, tmp_path_factory):
    return write_edge_tables(spark, str(tmp_path_factory.mktemp("edge")))


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_report(spark, edge_root, name):
    rows = [tuple(r) for r in getattr(reports, name)(spark, edge_root).collect()]
    assert len(rows) == len(EXPECTED[name])
    assert set(rows) == EXPECTED[name]
