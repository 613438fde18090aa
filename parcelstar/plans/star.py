"""The staging relations and marts of one storage root, built lazily.

``Star(spark, root)`` exposes every staging relation and mart as a DataFrame
attribute computed on first use; they compose into one logical plan per query,
so Catalyst prunes columns and pushes filters down to the raw Parquet scans.
The module also holds the same relations as DuckDB SQL, which the tests use as
an independent statement of what each one returns.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from parcelstar.operators import marts, staging
from parcelstar.sources.tables import RawTables


class Star:
    """Staging relations and marts over the raw tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, raw: RawTables | None = None):
        self.spark = spark
        self.root = root
        self.raw = raw or RawTables(spark, root)

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.raw.shop_orders)

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw.customers)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.raw.products)

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stg_order_items(self.raw.order_items)

    @cached_property
    def stg_order_payments(self) -> DataFrame:
        return staging.stg_order_payments(self.raw.order_payments)

    @cached_property
    def stg_sellers(self) -> DataFrame:
        return staging.stg_sellers(self.raw.sellers)

    @cached_property
    def stg_categorical(self) -> DataFrame:
        return staging.stg_categorical(self.raw.product_category_name_translation)

    @cached_property
    def stg_geolocation(self) -> DataFrame:
        return staging.stg_geolocation(self.raw.geolocations)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return marts.dim_customers(self.stg_customers, self.stg_geolocation)

    @cached_property
    def dim_products(self) -> DataFrame:
        return marts.dim_products(self.stg_products, self.stg_categorical)

    @cached_property
    def dim_time(self) -> DataFrame:
        return marts.dim_time(self.spark)

    @cached_property
    def order_item_totals(self) -> DataFrame:
        return marts.order_item_totals(self.stg_order_items)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return marts.fact_orders(self.stg_orders, self.stg_order_items)

    def staging_relations(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in STAGING_NAMES}

    def marts(self) -> dict[str, DataFrame]:
        return {
            "dim_customers": self.dim_customers,
            "dim_products": self.dim_products,
            "dim_time": self.dim_time,
            "fact_orders": self.fact_orders,
        }


STAGING_NAMES = (
    "stg_orders",
    "stg_customers",
    "stg_products",
    "stg_order_items",
    "stg_order_payments",
    "stg_sellers",
    "stg_categorical",
    "stg_geolocation",
)

# The same relations in DuckDB SQL over the raw tables, in dependency order.
STAR_SQL: dict[str, str] = {
    "stg_orders": """
        SELECT order_id, customer_id, order_status,
               CAST(order_purchase_timestamp AS TIMESTAMP) AS order_purchase_timestamp,
               order_approved_at, order_delivered_carrier_date,
               CAST(order_delivered_customer_date AS TIMESTAMP) AS order_delivered_customer_date,
               CAST(order_estimated_delivery_date AS TIMESTAMP) AS order_estimated_delivery_date
        FROM shop_orders""",
    "stg_customers": """
        SELECT customer_id, customer_unique_id, CAST(customer_zip_code_prefix AS BIGINT) AS zip_code,
               customer_city AS city, customer_state AS state
        FROM customers""",
    "stg_products": """
        SELECT product_id, product_category_name AS category_name, product_weight_g AS weight_g,
               product_length_cm AS length_cm, product_height_cm AS height_cm, product_width_cm AS width_cm
        FROM products""",
    "stg_order_items": """
        SELECT CAST(order_item_id AS BIGINT) AS order_item_id, order_id, product_id, seller_id, price, freight_value
        FROM order_items""",
    "stg_order_payments": """
        SELECT order_id, CAST(payment_sequential AS BIGINT) AS payment_sequential, payment_type,
               CAST(payment_installments AS BIGINT) AS payment_installments, payment_value
        FROM order_payments""",
    "stg_sellers": """
        SELECT seller_id, CAST(seller_zip_code_prefix AS BIGINT) AS zip_code, seller_city AS city,
               seller_state AS state
        FROM sellers""",
    "stg_categorical": """
        SELECT product_category_name AS category_protuguese, product_category_name_english AS category_english
        FROM product_category_name_translation""",
    "stg_geolocation": """
        SELECT zip_code,
               CASE WHEN n_lat > 0 THEN CAST(sign(u_lat) * ((abs(u_lat) * 2 + n_lat) // (n_lat * 2)) AS DOUBLE)
                    / 1e12 END AS lat,
               CASE WHEN n_lng > 0 THEN CAST(sign(u_lng) * ((abs(u_lng) * 2 + n_lng) // (n_lng * 2)) AS DOUBLE)
                    / 1e12 END AS lng,
               city, state
        FROM (SELECT CAST(geolocation_zip_code_prefix AS BIGINT) AS zip_code,
                     sum(CAST(round(geolocation_lat * 1e12) AS HUGEINT)) AS u_lat, count(geolocation_lat) AS n_lat,
                     sum(CAST(round(geolocation_lng * 1e12) AS HUGEINT)) AS u_lng, count(geolocation_lng) AS n_lng,
                     min(geolocation_city) AS city, min(geolocation_state) AS state
              FROM geolocations
              GROUP BY 1) AS g""",
    "dim_customers": """
        SELECT c.customer_id, c.customer_unique_id, c.city AS customer_city, c.state AS customer_state,
               c.zip_code, g.lat, g.lng
        FROM stg_customers c LEFT JOIN stg_geolocation g ON c.zip_code = g.zip_code""",
    "dim_products": """
        SELECT p.product_id, coalesce(t.category_english, p.category_name, 'unknown') AS category_name,
               p.weight_g, p.length_cm, p.height_cm, p.width_cm
        FROM stg_products p LEFT JOIN stg_categorical t ON p.category_name = t.category_protuguese""",
    "dim_time": """
        SELECT CAST(d AS DATE) AS date_id, year(d) AS year, month(d) AS month, day(d) AS day,
               dayofweek(d) AS day_of_week, month(d) IN (11, 12, 1) AS is_peak_season
        FROM generate_series(DATE '2016-01-01', DATE '2019-12-31', INTERVAL 1 DAY) AS cal(d)""",
    "order_item_totals": """
        SELECT order_id, min(struct_pack(i := order_item_id, p := product_id)).p AS product_id,
               CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS total_price,
               CAST(sum(CAST(freight_value AS DECIMAL(18,2))) AS DOUBLE) AS total_freight
        FROM stg_order_items
        GROUP BY order_id""",
    "fact_orders": """
        SELECT o.order_id, o.customer_id, t.product_id, CAST(o.order_purchase_timestamp AS DATE) AS date_id,
               t.total_price, t.total_freight,
               date_diff('day', CAST(o.order_purchase_timestamp AS DATE),
                         CAST(o.order_delivered_customer_date AS DATE)) AS actual_delivery_days,
               coalesce(o.order_delivered_customer_date > o.order_estimated_delivery_date, false)
                   AS is_late_delivery,
               o.order_status
        FROM stg_orders o LEFT JOIN order_item_totals t ON o.order_id = t.order_id
        WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL""",
}


def star_sql(final: str, extra: dict[str, str] | None = None) -> str:
    """A DuckDB query: the star relations (and ``extra`` CTEs after them) as CTEs, then ``final``."""
    ctes = {**STAR_SQL, **(extra or {})}
    body = ",\n".join(f"{name} AS ({sql}\n)" for name, sql in ctes.items())
    return f"WITH {body}\n{final}"
