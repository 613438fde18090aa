"""Staging relations: renamed, lightly typed projections of the raw tables.

Nothing is filtered or deduplicated here except the geolocation centroid,
which collapses many reported points into one row per zip prefix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.functions import local_time
from parcelstar.functions.columns import fixed_point_mean, fixed_point_sum

ORDER_TIMES = ("order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date")


def stg_orders(orders: DataFrame) -> DataFrame:
    """Every order row and column; purchase, delivery and estimate parsed as local times."""
    return orders.select(
        *[local_time(c).alias(c) if c in ORDER_TIMES else F.col(c) for c in orders.columns]
    )


def stg_customers(customers: DataFrame) -> DataFrame:
    """Both customer ids, and the location under the short names ``zip_code, city, state``."""
    return customers.select(
        "customer_id",
        "customer_unique_id",
        F.col("customer_zip_code_prefix").cast("bigint").alias("zip_code"),
        F.col("customer_city").alias("city"),
        F.col("customer_state").alias("state"),
    )


def stg_products(products: DataFrame) -> DataFrame:
    """Product id, category, weight and dimensions under short names."""
    return products.select(
        "product_id",
        F.col("product_category_name").alias("category_name"),
        F.col("product_weight_g").alias("weight_g"),
        F.col("product_length_cm").alias("length_cm"),
        F.col("product_height_cm").alias("height_cm"),
        F.col("product_width_cm").alias("width_cm"),
    )


def stg_order_items(items: DataFrame) -> DataFrame:
    """Order line ids, price and freight; the shipping limit is dropped."""
    return items.select(
        F.col("order_item_id").cast("bigint").alias("order_item_id"),
        "order_id",
        "product_id",
        "seller_id",
        "price",
        "freight_value",
    )


def stg_order_payments(payments: DataFrame) -> DataFrame:
    """Each payment's order, sequence, type, instalments and value."""
    return payments.select(
        "order_id",
        F.col("payment_sequential").cast("bigint").alias("payment_sequential"),
        "payment_type",
        F.col("payment_installments").cast("bigint").alias("payment_installments"),
        "payment_value",
    )


def stg_sellers(sellers: DataFrame) -> DataFrame:
    """Seller id and location under the short names ``zip_code, city, state``."""
    return sellers.select(
        "seller_id",
        F.col("seller_zip_code_prefix").cast("bigint").alias("zip_code"),
        F.col("seller_city").alias("city"),
        F.col("seller_state").alias("state"),
    )


def stg_categorical(translation: DataFrame) -> DataFrame:
    """Portuguese-to-English category lookup.

    The Portuguese column keeps the historical spelling ``category_protuguese``
    that downstream SQL refers to.
    """
    return translation.select(
        F.col("product_category_name").alias("category_protuguese"),
        F.col("product_category_name_english").alias("category_english"),
    )


def stg_geolocation(geolocations: DataFrame) -> DataFrame:
    """One row per zip prefix: mean coordinates over all its points, smallest city and state.

    Means count repeated points each time and keep outliers; coordinates
    (given to at most 12 decimals) are summed exactly in units of 1e-12 degree
    and the mean is rounded to 12 decimals, so it does not depend on row order.
    City and state are the smallest values by code point, each chosen
    independently.  The aggregation combines partially before the shuffle, so a
    zip with a huge number of points costs one partial row per input task.
    """
    sums = geolocations.groupBy(F.col("geolocation_zip_code_prefix").cast("bigint").alias("zip_code")).agg(
        fixed_point_sum("geolocation_lat").alias("__lat"),
        F.count("geolocation_lat").alias("__n_lat"),
        fixed_point_sum("geolocation_lng").alias("__lng"),
        F.count("geolocation_lng").alias("__n_lng"),
        F.min("geolocation_city").alias("city"),
        F.min("geolocation_state").alias("state"),
    )
    return sums.select(
        "zip_code",
        fixed_point_mean("__lat", "__n_lat").alias("lat"),
        fixed_point_mean("__lng", "__n_lng").alias("lng"),
        "city",
        "state",
    )
