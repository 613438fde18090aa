"""Data-quality reports: mart integrity, payment reconciliation, untranslated categories."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.functions.columns import MONEY

INTEGRITY_CHECKS = (
    "dim_customers_duplicate_key",
    "dim_products_duplicate_key",
    "dim_time_duplicate_key",
    "fact_orders_duplicate_key",
    "fact_orders_unknown_customer",
    "fact_orders_unknown_product",
    "fact_orders_without_items",
    "fact_orders_outside_calendar",
    "dim_customers_without_coordinates",
)


def _stacked(row: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Turn a one-row DataFrame of check columns into ``(check_name, violations)`` rows."""
    pairs = ", ".join(f"'{n}', CAST(`{n}` AS BIGINT)" for n in names)
    return row.select(F.expr(f"stack({len(names)}, {pairs}) AS (check_name, violations)"))


def _key_checks(df: DataFrame, key: str, prefix: str, flags: dict[str, F.Column] | None = None) -> DataFrame:
    """Duplicate-key count (rows minus distinct non-NULL keys) and flag counts, from one row per key."""
    flags = flags or {}
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("__n"), *[F.count(F.when(c, F.lit(1))).alias(n) for n, c in flags.items()]
    )
    totals = per_key.agg(
        (F.coalesce(F.sum("__n"), F.lit(0)) - F.count(F.col(key))).alias(f"{prefix}_duplicate_key"),
        *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in flags],
    )
    return _stacked(totals, (f"{prefix}_duplicate_key", *flags))


def _present(keys: DataFrame, key: str, flag: str) -> DataFrame:
    return keys.select(key).distinct().withColumn(flag, F.lit(True))


def mart_integrity_report(
    dim_customers: DataFrame, dim_products: DataFrame, dim_time: DataFrame, fact: DataFrame
) -> DataFrame:
    """One row per check, ``check_name, violations``; every check is always present.

    Duplicate checks count rows minus distinct keys.  Each mart is read once:
    fact rows get presence flags from the dimensions' distinct keys by left
    joins, and all fact checks come from one aggregation per order and one
    global aggregation (both combining before they shuffle).
    """
    flagged = (
        fact.select("order_id", "customer_id", "product_id", "date_id")
        .join(_present(dim_customers, "customer_id", "__customer"), "customer_id", "left")
        .join(_present(dim_products, "product_id", "__product"), "product_id", "left")
        .join(_present(dim_time, "date_id", "__date"), "date_id", "left")
    )
    fact_checks = _key_checks(
        flagged,
        "order_id",
        "fact_orders",
        {
            "fact_orders_unknown_customer": F.col("__customer").isNull(),
            "fact_orders_unknown_product": F.col("product_id").isNotNull() & F.col("__product").isNull(),
            "fact_orders_without_items": F.col("product_id").isNull(),
            "fact_orders_outside_calendar": F.col("__date").isNull(),
        },
    )
    customer_checks = _key_checks(
        dim_customers, "customer_id", "dim_customers", {"dim_customers_without_coordinates": F.col("lat").isNull()}
    )
    return reduce(
        DataFrame.unionByName,
        [
            customer_checks,
            _key_checks(dim_products, "product_id", "dim_products"),
            _key_checks(dim_time, "date_id", "dim_time"),
            fact_checks,
        ],
    )


def order_payment_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order in either table: item total (price plus freight), paid total, payment rows, match flag.

    Both sides are aggregated per order before the full outer join, so the join
    sees one row per order and side.  Totals are exact in cents.
    """
    item_totals = items.groupBy("order_id").agg(
        F.sum(F.col("price").cast(MONEY) + F.col("freight_value").cast(MONEY)).alias("__items")
    )
    paid = payments.groupBy("order_id").agg(
        F.sum(F.col("payment_value").cast(MONEY)).alias("__paid"),
        F.count(F.lit(1)).alias("__rows"),
    )
    joined = item_totals.join(paid, "order_id", "full_outer")
    return joined.select(
        "order_id",
        F.col("__items").cast("double").alias("items_total"),
        F.col("__paid").cast("double").alias("paid_total"),
        F.coalesce(F.col("__rows"), F.lit(0)).cast("bigint").alias("payment_rows"),
        F.coalesce(F.col("__items") == F.col("__paid"), F.lit(False)).alias("is_match"),
    )


def untranslated_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Non-NULL raw category names with no exact translation, and how many products carry each."""
    names = translation.select("product_category_name")
    return (
        products.select("product_category_name")
        .where(F.col("product_category_name").isNotNull())
        .join(names, "product_category_name", "left_anti")
        .groupBy("product_category_name")
        .agg(F.count(F.lit(1)).cast("bigint").alias("products"))
    )
