"""A handful of hand-worked raw rows covering the delivery and RFM edge cases.

All ids, names and values are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from parcelstar.schemas import RAW_TYPES

ORDERS = [
    # Two hours across midnight: 1 day, not late.
    ("o1", "c1", "delivered", "2018-01-01 23:00:00", None, None, "2018-01-02 01:00:00", "2018-01-10 00:00:00"),
    # Delivered at 09:00 on the estimated day: late.
    ("o2", "c1", "delivered", "2018-02-01 10:00:00", None, None, "2018-02-10 09:00:00", "2018-02-10 00:00:00"),
    # Delivered exactly at the estimate: not late.
    ("o3", "c2", "delivered", "2018-03-01 08:00:00", None, None, "2018-03-06 00:00:00", "2018-03-06 00:00:00"),
    # No lines and no estimate.
    ("o4", "c3", "delivered", "2018-04-01 12:00:00", None, None, "2018-04-21 12:00:00", None),
    # Product without a weight.
    ("o5", "c4", "delivered", "2018-05-01 12:00:00", None, None, "2018-05-13 12:00:00", "2018-05-10 00:00:00"),
    # Delivered status but no delivery time: not a fact row.
    ("o6", "c2", "delivered", "2018-05-02 12:00:00", None, None, None, "2018-05-10 00:00:00"),
    # Not delivered.
    ("o7", "c4", "shipped", "2018-05-03 12:00:00", None, None, "2018-05-05 12:00:00", "2018-05-10 00:00:00"),
    # Hand-typed status variants are not 'delivered'.
    ("o8", "c5", "Delivered", "2018-05-04 12:00:00", None, None, "2018-05-06 12:00:00", "2018-05-10 00:00:00"),
    ("o9", "c5", "delivered ", "2018-05-04 12:00:00", None, None, "2018-05-06 12:00:00", "2018-05-10 00:00:00"),
]

ITEMS = [
    # Lines of o1 out of order: the first product is that of line 1.
    ("o1", 2, "p2", "s1", "2018-01-05 00:00:00", 20.20, 2.00),
    ("o1", 1, "p1", "s1", "2018-01-05 00:00:00", 10.10, 1.50),
    ("o2", 1, "p2", "s1", "2018-02-05 00:00:00", 50.00, 5.00),
    ("o3", 1, "p3", "s1", "2018-03-05 00:00:00", 7.00, 1.00),
    ("o5", 1, "p4", "s1", "2018-05-05 00:00:00", 100.00, 12.00),
    ("o7", 1, "p1", "s1", "2018-05-05 00:00:00", 9.00, 1.00),
]

CUSTOMERS = [
    ("c1", "u1", 1310, "alpha", "SP"),
    ("c2", "u2", 1310, "alpha", "SP"),
    ("c3", "u3", 22041, "beta", "RJ"),
    ("c4", "u1", 99999, "gamma", "BA"),
    ("c5", "u5", 22041, "beta", "AM"),
]

GEOLOCATIONS = [
    (1310, -23.0, -46.0, "alpha", "SP"),
    (1310, -23.0, -46.0, "alpha", "SP"),
    (1310, -26.0, -49.0, "alfa", "SP"),
    (22041, -22.5, -43.25, "beta", "RJ"),
]

PRODUCTS = [
    ("p1", "livros", None, None, None, 500.0, 20.0, 5.0, 15.0),
    ("p2", "jogos", None, None, None, 1200.0, 30.0, 10.0, 20.0),
    ("p3", None, None, None, None, 300.0, 10.0, 10.0, 10.0),
    ("p4", "livros", None, None, None, None, 20.0, 5.0, 15.0),
    ("p5", "moveis", None, None, None, 9000.0, 90.0, 40.0, 50.0),
]

TRANSLATION = [("livros", "books"), ("moveis", "furniture")]

SELLERS = [("s1", 1310, "alpha", "SP")]

PAYMENTS = [
    ("o1", 1, "credit_card", 1, 33.80),
    ("o2", 1, "boleto", 1, 50.00),
    ("o2", 1, "boleto", 1, 50.00),
]

REVIEWS = [("r1", "o1", 5, None, 'made-up "quoted" text,\r\nsecond line', "2018-01-03 00:00:00", "2018-01-04 10:00:00")]

ROWS = {
    "shop_orders": ORDERS,
    "order_items": ITEMS,
    "customers": CUSTOMERS,
    "geolocations": GEOLOCATIONS,
    "products": PRODUCTS,
    "product_category_name_translation": TRANSLATION,
    "sellers": SELLERS,
    "order_payments": PAYMENTS,
    "order_reviews": REVIEWS,
}


def schema(table: str) -> str:
    return ", ".join(f"{c} {t}" for c, t in RAW_TYPES[table].items())


def write_edge_tables(spark: SparkSession, root: str) -> str:
    """Write the edge rows as raw Parquet tables under ``root``."""
    for table, rows in ROWS.items():
        spark.createDataFrame(rows, schema(table)).coalesce(1).write.mode("overwrite").parquet(f"{root}/{table}")
    return root
