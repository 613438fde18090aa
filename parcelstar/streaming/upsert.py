"""Batch upserts of orders into the stored fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.operators import marts, staging
from parcelstar.streaming.merge import merge_facts, read_fact_table


def upsert_fact_orders(spark: SparkSession, path: str, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Merge one batch of raw orders, with all their lines, into the fact table at ``path``.

    An order of the batch that qualifies (exactly ``'delivered'`` with a delivery
    time) is inserted or replaces its earlier row; one that no longer qualifies
    is removed.  Applying a batch twice changes nothing.  Returns the stored
    table after the merge.
    """
    stg = staging.stg_orders(orders)
    touched = stg.select("order_id", F.col("order_purchase_timestamp").cast("date").alias("date_id"))
    facts = marts.fact_orders(stg, staging.stg_order_items(items))
    merge_facts(spark, path, touched, facts)
    return read_fact_table(spark, path)
