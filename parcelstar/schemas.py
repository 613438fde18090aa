"""Declared column types of the nine raw order-system tables.

Each table is a mapping of column name to a Spark SQL type string, in the
column order of the export.  CSV files are read as text and cast to these
types by column name, so the file's column order never matters.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_TYPES: dict[str, dict[str, str]] = {
    "shop_orders": {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        "order_purchase_timestamp": "string",
        "order_approved_at": "string",
        "order_delivered_carrier_date": "string",
        "order_delivered_customer_date": "string",
        "order_estimated_delivery_date": "string",
    },
    "order_items": {
        "order_id": "string",
        "order_item_id": "bigint",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": "string",
        "price": "double",
        "freight_value": "double",
    },
    "order_payments": {
        "order_id": "string",
        "payment_sequential": "bigint",
        "payment_type": "string",
        "payment_installments": "bigint",
        "payment_value": "double",
    },
    "order_reviews": {
        "review_id": "string",
        "order_id": "string",
        "review_score": "bigint",
        "review_comment_title": "string",
        "review_comment_message": "string",
        "review_creation_date": "string",
        "review_answer_timestamp": "string",
    },
    "customers": {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "bigint",
        "customer_city": "string",
        "customer_state": "string",
    },
    "sellers": {
        "seller_id": "string",
        "seller_zip_code_prefix": "bigint",
        "seller_city": "string",
        "seller_state": "string",
    },
    "products": {
        "product_id": "string",
        "product_category_name": "string",
        "product_name_lenght": "double",
        "product_description_lenght": "double",
        "product_photos_qty": "double",
        "product_weight_g": "double",
        "product_length_cm": "double",
        "product_height_cm": "double",
        "product_width_cm": "double",
    },
    "geolocations": {
        "geolocation_zip_code_prefix": "bigint",
        "geolocation_lat": "double",
        "geolocation_lng": "double",
        "geolocation_city": "string",
        "geolocation_state": "string",
    },
    "product_category_name_translation": {
        "product_category_name": "string",
        "product_category_name_english": "string",
    },
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_TYPES)

MART_NAMES: tuple[str, ...] = ("dim_customers", "dim_products", "dim_time", "fact_orders")

# Tables whose text columns may hold quoted line breaks (free-text review
# messages).  Multi-line CSV parsing makes a file unsplittable, so it is turned
# on only where needed.
MULTILINE_TABLES: frozenset[str] = frozenset({"order_reviews"})


_SPARK_TYPES = {"string": T.StringType(), "bigint": T.LongType(), "double": T.DoubleType()}


def struct_type(table: str) -> T.StructType:
    """The declared Spark schema of a raw table."""
    return T.StructType([T.StructField(name, _SPARK_TYPES[kind], True) for name, kind in RAW_TYPES[table].items()])
