"""Maintain the fact table and the late-delivery report while orders and lines stream in.

``start_fact_orders_stream`` unions the order stream and the order-line stream
into one stream keyed by ``order_id`` and keeps, in Spark's state store, one
aggregate per order: the order's own fields, its first line and its cent-exact
totals.  Lines may arrive before or after their order.  In update mode each
micro-batch emits the orders whose aggregate changed, and ``foreachBatch``
merges them into the stored fact table by ``order_id`` (see ``merge``), so an
order's totals are revised when later lines arrive.  The merge is idempotent,
so a micro-batch replayed after a restart leaves the same table.

State holds one entry per order ever seen, because orders may arrive months
late; on a cluster use the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) so that state lives on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelstar.functions import days_between, is_strictly_after, late_rate_aggregates, local_time, percent_one_decimal
from parcelstar.functions.columns import MONEY
from parcelstar.sources.parquet import write_table
from parcelstar.streaming.merge import merge_facts

# An order's latest state has its latest time; of two with equal times, the one that ended the order.
_TIMES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
)
_ENDED = ("delivered", "canceled", "unavailable")
_ORDER_FIELDS = (
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def keyed_order_events(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One stream of order rows and line rows, each tagged with the fields it contributes."""
    times = [F.col(c) for c in _TIMES if c in orders.columns]
    order_rows = orders.select(
        "order_id",
        F.struct(
            F.greatest(*times).alias("latest"),
            F.col("order_status").isin(*_ENDED).alias("ended"),
            *[F.col(c) for c in _ORDER_FIELDS],
        ).alias("o"),
        F.lit(None).cast("struct<order_item_id:bigint,product_id:string>").alias("line"),
        F.lit(None).cast(MONEY).alias("price"),
        F.lit(None).cast(MONEY).alias("freight"),
    )
    line_rows = items.select(
        "order_id",
        F.lit(None).cast(order_rows.schema["o"].dataType).alias("o"),
        F.struct(F.col("order_item_id").cast("bigint").alias("order_item_id"), "product_id").alias("line"),
        F.col("price").cast(MONEY).alias("price"),
        F.col("freight_value").cast(MONEY).alias("freight"),
    )
    return order_rows.unionByName(line_rows)


def order_aggregates(events: DataFrame) -> DataFrame:
    """Per order: the fields of its latest state (once it has arrived), first line and totals over every line seen."""
    return events.groupBy("order_id").agg(
        F.max("o").alias("o"),
        F.min("line").alias("line"),
        F.sum("price").alias("price"),
        F.sum("freight").alias("freight"),
    )


def facts_of_aggregates(aggregates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(touched, facts)`` for a merge: arrived orders, and fact rows of the qualifying ones."""
    arrived = aggregates.where(F.col("o").isNotNull())
    purchase = local_time("o.order_purchase_timestamp")
    delivered = local_time("o.order_delivered_customer_date")
    estimate = local_time("o.order_estimated_delivery_date")
    touched = arrived.select("order_id", purchase.cast("date").alias("date_id"))
    facts = arrived.where((F.col("o.order_status") == "delivered") & delivered.isNotNull()).select(
        "order_id",
        F.col("o.customer_id").alias("customer_id"),
        F.col("line.product_id").alias("product_id"),
        purchase.cast("date").alias("date_id"),
        F.col("price").cast("double").alias("total_price"),
        F.col("freight").cast("double").alias("total_freight"),
        days_between(purchase, delivered).alias("actual_delivery_days"),
        is_strictly_after(delivered, estimate).alias("is_late_delivery"),
        F.col("o.order_status").alias("order_status"),
    )
    return touched, facts


def start_fact_orders_stream(
    spark: SparkSession,
    orders: DataFrame,
    items: DataFrame,
    table_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start maintaining the fact table at ``table_path`` from streaming ``orders`` and ``items``.

    ``orders`` and ``items`` are streaming DataFrames of raw rows.  Progress and
    state live under ``checkpoint``; restarting with the same checkpoint
    resumes without counting anything twice.  ``trigger`` is passed to
    ``DataStreamWriter.trigger`` (for example ``{"availableNow": True}``).
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        updated = batch.persist()
        touched, facts = facts_of_aggregates(updated)
        merge_facts(spark, table_path, touched, facts)
        updated.unpersist()

    writer = (
        order_aggregates(keyed_order_events(orders, items))
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def late_rate_stream(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Streaming late-delivery counts per customer state from raw ``orders`` and static ``dim_customers``."""
    delivered = local_time("order_delivered_customer_date")
    qualifying = orders.where((F.col("order_status") == "delivered") & delivered.isNotNull()).select(
        "customer_id",
        is_strictly_after(delivered, local_time("order_estimated_delivery_date")).alias("is_late_delivery"),
    )
    joined = qualifying.join(customers.select("customer_id", "customer_state"), "customer_id", "inner")
    return joined.groupBy("customer_state").agg(*late_rate_aggregates("is_late_delivery"))


def start_late_delivery_stream(
    spark: SparkSession,
    orders: DataFrame,
    customers: DataFrame,
    report_root: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the stored ``late_delivery_by_state`` report under ``report_root`` current as orders stream in.

    The running counts live in the state store (one entry per state); each
    micro-batch emits the complete, state-sized report, which replaces the
    stored one whole.  Restarting with the same checkpoint never counts an
    order twice.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        report = batch.withColumn("late_pct", percent_one_decimal("late_orders", "total_orders")).orderBy(
            F.col("late_pct").desc_nulls_last(), F.col("customer_state").asc_nulls_last()
        )
        write_table(report, report_root, "late_delivery_by_state")

    writer = (
        late_rate_stream(orders, customers)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(store)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
