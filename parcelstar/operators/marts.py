"""The star schema: customer, product and calendar dimensions and the delivered-order fact.

Joins leave the choice of algorithm to Spark: the planner broadcasts a side
whose measured size is under ``spark.sql.autoBroadcastJoinThreshold`` (the
category lookup, the calendar), adaptive execution re-checks sizes at run time,
and everything else is a shuffle join on the key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.functions import cents_sum, days_between, is_strictly_after

DEFAULT_CALENDAR = ("2016-01-01", "2019-12-31")
PEAK_MONTHS = (11, 12, 1)


def dim_customers(customers: DataFrame, geo: DataFrame) -> DataFrame:
    """Each staged customer with the centroid of its zip prefix.

    ``customers`` is ``stg_customers`` and ``geo`` is ``stg_geolocation`` (one row
    per zip, so no customer repeats).  City and state are the customer's own;
    a zip without points leaves NULL coordinates.
    """
    return customers.join(geo.select("zip_code", "lat", "lng"), "zip_code", "left").select(
        "customer_id",
        "customer_unique_id",
        F.col("city").alias("customer_city"),
        F.col("state").alias("customer_state"),
        "zip_code",
        "lat",
        "lng",
    )


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Each staged product with its English category, else the original name, else ``'unknown'``.

    ``products`` is ``stg_products`` and ``categories`` is ``stg_categorical``; the
    lookup matches the Portuguese name exactly.
    """
    joined = products.join(categories, products["category_name"] == categories["category_protuguese"], "left")
    return joined.select(
        "product_id",
        F.coalesce(F.col("category_english"), products["category_name"], F.lit("unknown")).alias("category_name"),
        "weight_g",
        "length_cm",
        "height_cm",
        "width_cm",
    )


def dim_time(
    spark: SparkSession,
    start: str | dt.date = DEFAULT_CALENDAR[0],
    end: str | dt.date = DEFAULT_CALENDAR[1],
    peak_months: Iterable[int] = PEAK_MONTHS,
) -> DataFrame:
    """Inclusive daily calendar: ``date_id, year, month, day, day_of_week, is_peak_season``.

    ``day_of_week`` counts from Sunday = 0.  Days are generated by ``spark.range``,
    so the calendar is built in parallel without a driver-side list.
    """
    first = dt.date.fromisoformat(str(start))
    last = dt.date.fromisoformat(str(end))
    days = (last - first).days + 1
    d = F.date_add(F.lit(first), F.col("id").cast("int"))
    peak = [int(m) for m in peak_months]
    return (
        spark.range(0, max(days, 0))
        .select(d.alias("date_id"))
        .select(
            "date_id",
            F.year("date_id").cast("bigint").alias("year"),
            F.month("date_id").cast("bigint").alias("month"),
            F.dayofmonth("date_id").cast("bigint").alias("day"),
            (F.dayofweek("date_id") - 1).cast("bigint").alias("day_of_week"),
            F.month("date_id").isin(peak).alias("is_peak_season"),
        )
    )


def order_item_totals(items: DataFrame) -> DataFrame:
    """Per order: the first line's product and the cent-exact price and freight totals.

    ``items`` is ``stg_order_items``.  The first line is the smallest
    ``(order_item_id, product_id)``, which does not depend on file order even when
    line numbers repeat.  Every line counts toward the totals, repeats included.
    """
    return items.groupBy("order_id").agg(
        F.min(F.struct("order_item_id", "product_id"))["product_id"].alias("product_id"),
        cents_sum("price").alias("total_price"),
        cents_sum("freight_value").alias("total_freight"),
    )


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Orders whose status is exactly ``'delivered'`` and that have a delivery time.

    ``orders`` is ``stg_orders``.  Both conditions reach the Parquet scan as
    pushed filters.
    """
    return orders.where((F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull())


def fact_columns(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Fact rows for already filtered ``orders`` left-joined to ``order_item_totals``."""
    joined = orders.join(totals, "order_id", "left")
    return joined.select(
        "order_id",
        "customer_id",
        "product_id",
        F.col("order_purchase_timestamp").cast("date").alias("date_id"),
        "total_price",
        "total_freight",
        days_between("order_purchase_timestamp", "order_delivered_customer_date").alias("actual_delivery_days"),
        is_strictly_after("order_delivered_customer_date", "order_estimated_delivery_date").alias(
            "is_late_delivery"
        ),
        "order_status",
    )


def fact_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per delivered order with its first product, totals, date, delivery days and late flag.

    ``orders`` is ``stg_orders`` and ``items`` is ``stg_order_items``.  Orders
    without lines keep NULL product and totals.  Delivery days count midnights
    crossed and may be negative; an order is late only when delivered strictly
    after a known estimate.
    """
    return fact_columns(delivered_orders(orders), order_item_totals(items))
