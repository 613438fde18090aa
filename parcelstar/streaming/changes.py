"""Keep the orders table current from a stream of changes that arrive late, repeated and out of order.

Every change carries the whole order and a version that grows with each change.
The stored table has, for each order, the row of the highest version received so
far.  That does not depend on when a change arrives, how often, or with which
others, so a micro-batch that runs again after a stop leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelstar.functions import local_time
from parcelstar.schemas import RAW_TYPES
from parcelstar.streaming.merge import merge_orders, month_of, read_orders

ORDER_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in (RAW_TYPES["shop_orders"] | {"version": "bigint"}).items())
ORDER_COLUMNS = (*RAW_TYPES["shop_orders"], "version")


def latest_orders(changes: DataFrame) -> DataFrame:
    """The change of the highest version of each order; of unequal ones with that version, always the same."""
    others = [c for c in ORDER_COLUMNS if c not in ("order_id", "version")]
    latest = changes.groupBy("order_id").agg(F.max(F.struct("version", *others)).alias("latest"))
    return latest.select("order_id", "latest.*").select(*ORDER_COLUMNS)


def read_current_orders(spark: SparkSession, path: str) -> DataFrame:
    """One row for each order received so far, complete at any time, also while changes are being merged."""
    return read_orders(spark, path, ORDER_SCHEMA)


def merge_order_changes(spark: SparkSession, path: str, changes: DataFrame) -> None:
    """Merge a batch of changes: the columns of ``shop_orders`` and ``version``.  Changes without an ``order_id`` are left out."""
    incoming = latest_orders(changes.where(F.col("order_id").isNotNull())).persist()
    month = month_of(local_time("order_purchase_timestamp"))
    try:
        merge_orders(spark, path, ORDER_SCHEMA, incoming, month, lambda old: latest_orders(old.unionByName(incoming)))
    finally:
        incoming.unpersist()


def start_order_changes_stream(
    spark: SparkSession, changes: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start merging a stream of changes into the table at ``table_path``.

    Restarting with the same ``checkpoint`` resumes without losing a change.
    ``trigger`` is passed to ``DataStreamWriter.trigger``.
    """
    writer = changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: merge_order_changes(spark, table_path, batch)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
