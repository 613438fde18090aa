"""Merge changed orders into a stored table that has one row for each order.

The table is a folder with two parts.  ``data`` holds immutable files, one
folder for each merge and purchase month.  ``versions`` says, for each version
of the table, which folder holds each month.  A merge writes the months it
changes to a new folder and then adds a version that names it and, for every
other month, the folder it had.  A merge stopped at any point leaves the
previous version readable, and running it again gives the same table.  If
another writer has added a version meanwhile, the merge starts over from that
one.  Folders that no version needs any more are kept for readers of earlier
versions.

A month that loses its last order is left out of the next version; orders
without a purchase time form a month of their own.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.streaming.versions import Versions

MONTH = "purchase_month"
UNKNOWN = "unknown"
FACT_SCHEMA = (
    "order_id string, customer_id string, product_id string, date_id date, total_price double, "
    "total_freight double, actual_delivery_days bigint, is_late_delivery boolean, order_status string"
)
FACT_COLUMNS = tuple(column.split()[0] for column in FACT_SCHEMA.split(", "))


def month_of(date: Column) -> Column:
    """The part of the table that holds orders of a purchase date."""
    return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit(UNKNOWN))


def _read(spark: SparkSession, path: str, schema: str, folders: dict[str, str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    places = [f"{path}/data/{folder}/{MONTH}={month}" for month, folder in sorted(folders.items())]
    return spark.read.schema(schema).parquet(*places)


def read_orders(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The latest complete version of the table at ``path``."""
    return _read(spark, path, schema, Versions(spark, path).latest()[1])


def merge_orders(
    spark: SparkSession, path: str, schema: str, touched: DataFrame, month: Column, combine: Callable[[DataFrame], DataFrame]
) -> None:
    """Store what ``combine`` makes of the rows of every month that holds a touched order, or will.

    ``touched`` has the ``order_id`` of every incoming order and what the
    expression ``month`` needs; ``month`` also applies to stored rows.
    """
    versions = Versions(spark, path)
    ids = touched.select("order_id", month.alias(MONTH))
    while True:
        number, folders = versions.latest()
        months = ids.select(MONTH)
        if folders:
            # Months that hold an incoming order under an earlier purchase date.
            # Orders meet by short hashes; two that share one only add a month that stays as it is.
            held = _read(spark, path, schema, folders).select(F.xxhash64("order_id").alias("order"), month.alias(MONTH))
            wanted = ids.where("order_id IS NOT NULL").select(F.xxhash64("order_id").alias("order"))
            months = months.union(held.join(wanted, "order", "left_semi").select(MONTH))
        changed = {r[0] for r in months.distinct().collect()}
        rows = combine(_read(spark, path, schema, {m: f for m, f in folders.items() if m in changed}))
        folder = f"{number + 1:06d}-{uuid.uuid4().hex[:8]}"
        # Rebalancing by month lets adaptive execution size each month's files
        # (splitting a large month, merging small ones) instead of one per task.
        rows = rows.withColumn(MONTH, month).hint("rebalance", MONTH)
        rows.write.partitionBy(MONTH).parquet(f"{path}/data/{folder}")
        written = [name.partition("=")[2] for name in versions.names(f"data/{folder}") if name.startswith(MONTH)]
        if versions.add(number + 1, {m: f for m, f in folders.items() if m not in changed} | dict.fromkeys(written, folder)):
            return
        versions.drop(folder)


def read_fact_table(spark: SparkSession, path: str) -> DataFrame:
    """The latest complete version of the stored fact table."""
    return read_orders(spark, path, FACT_SCHEMA)


def merge_facts(spark: SparkSession, path: str, touched: DataFrame, facts: DataFrame) -> None:
    """Replace the rows of every ``touched`` order by its rows in ``facts``.

    ``touched`` holds ``order_id`` and ``date_id`` (purchase date) of every
    incoming order, qualifying or not; ``facts`` holds the fact rows of those
    that qualify.  Orders that no longer qualify are therefore removed.  The
    batch is persisted while it is merged, so it is computed once although
    the merge reads it more than once.
    """
    ids = touched.select("order_id", "date_id").persist()
    incoming = facts.select(*FACT_COLUMNS).persist()
    try:
        replaced = lambda old: old.join(ids, "order_id", "left_anti").unionByName(incoming)
        merge_orders(spark, path, FACT_SCHEMA, ids, month_of(F.col("date_id")), replaced)
    finally:
        ids.unpersist()
        incoming.unpersist()
