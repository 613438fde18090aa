"""Jobs returning the staging relations and marts of a root of raw tables.

Each job takes ``(spark, root)``, where ``root`` holds the raw Parquet tables,
and returns a lazy DataFrame.  ``*_SQL`` constants state the same result in
DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelstar.plans.star import Star, star_sql


def stg_orders(spark: SparkSession, root: str) -> DataFrame:
    """Every order with purchase, delivery and estimate times parsed."""
    return Star(spark, root).stg_orders


def stg_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers with both ids and short location names."""
    return Star(spark, root).stg_customers


def stg_products(spark: SparkSession, root: str) -> DataFrame:
    """Products with category, weight and dimensions under short names."""
    return Star(spark, root).stg_products


def stg_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with ids, price and freight."""
    return Star(spark, root).stg_order_items


def stg_order_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments with order, sequence, type, instalments and value."""
    return Star(spark, root).stg_order_payments


def stg_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Sellers with short location names."""
    return Star(spark, root).stg_sellers


def stg_categorical(spark: SparkSession, root: str) -> DataFrame:
    """Portuguese-to-English category lookup."""
    return Star(spark, root).stg_categorical


def stg_geolocation(spark: SparkSession, root: str) -> DataFrame:
    """One centroid row per zip prefix."""
    return Star(spark, root).stg_geolocation


def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension with zip centroids."""
    return Star(spark, root).dim_customers


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension with English category names."""
    return Star(spark, root).dim_products


def dim_time(spark: SparkSession, root: str) -> DataFrame:
    """Default calendar, 2016-01-01 to 2019-12-31."""
    return Star(spark, root).dim_time


def order_item_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per order: first product and money totals."""
    return Star(spark, root).order_item_totals


def fact_orders(spark: SparkSession, root: str) -> DataFrame:
    """Delivered-order fact table."""
    return Star(spark, root).fact_orders


STG_ORDERS_SQL = star_sql("SELECT * FROM stg_orders")
STG_CUSTOMERS_SQL = star_sql("SELECT * FROM stg_customers")
STG_PRODUCTS_SQL = star_sql("SELECT * FROM stg_products")
STG_ORDER_ITEMS_SQL = star_sql("SELECT * FROM stg_order_items")
STG_ORDER_PAYMENTS_SQL = star_sql("SELECT * FROM stg_order_payments")
STG_SELLERS_SQL = star_sql("SELECT * FROM stg_sellers")
STG_CATEGORICAL_SQL = star_sql("SELECT * FROM stg_categorical")
STG_GEOLOCATION_SQL = star_sql("SELECT * FROM stg_geolocation")
DIM_CUSTOMERS_SQL = star_sql("SELECT * FROM dim_customers")
DIM_PRODUCTS_SQL = star_sql("SELECT * FROM dim_products")
DIM_TIME_SQL = star_sql("SELECT * FROM dim_time")
ORDER_ITEM_TOTALS_SQL = star_sql("SELECT * FROM order_item_totals")
FACT_ORDERS_SQL = star_sql("SELECT * FROM fact_orders")
