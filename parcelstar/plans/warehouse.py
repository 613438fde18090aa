"""Warehouse runs: register staging views, build and store the marts, refresh reports.

A run reads raw tables from one root and writes marts and reports under a
warehouse root; both are any Hadoop filesystem URI.  Every stored table is
replaced whole (Spark's overwrite mode), so rerunning after a failure leaves
the same tables as an uninterrupted run.  The ``(spark, root)`` jobs at the
end write into a fresh folder under the session's checkpoint folder and
report what they stored.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.operators import reports as ops
from parcelstar.plans.reports import (
    DATA_AS_OF,
    DISTINCT_CATEGORIES_SQL,
    DISTINCT_STATES_SQL,
    LATE_DELIVERY_BY_STATE_SQL,
    RFM_SEGMENT_COUNTS_SQL,
)
from parcelstar.plans.star import STAGING_NAMES, Star, star_sql
from parcelstar.schemas import MART_NAMES, RAW_TABLES
from parcelstar.session import scratch_root
from parcelstar.sources.landing import ingest_tables, table_counts
from parcelstar.sources.parquet import read_mart as open_mart
from parcelstar.sources.parquet import read_raw_parquet as scan_raw
from parcelstar.sources.parquet import write_raw_parquet as land_parquet
from parcelstar.sources.parquet import write_table
from parcelstar.sources.records import REJECTED, land_exports
from parcelstar.sources.tables import read_table, table_files

REPORT_NAMES = ("late_delivery_by_state", "rfm_segment_counts", "distinct_categories", "distinct_states")


def register_staging_views(spark: SparkSession, root: str) -> DataFrame:
    """Register the eight staging relations as temp views and report ``(view_name, row_count)``.

    Nothing is stored: each view is the lazy staging plan over the raw tables.
    """
    star = Star(spark, root)
    for name, df in star.staging_relations().items():
        df.createOrReplaceTempView(name)
    parts = [
        spark.sql(f"SELECT '{name}' AS view_name, count(*) AS row_count FROM `{name}`") for name in STAGING_NAMES
    ]
    return reduce(DataFrame.unionByName, parts).select("view_name", F.col("row_count").cast("bigint"))


def build_marts(spark: SparkSession, raw_root: str, warehouse_root: str) -> DataFrame:
    """Rebuild the four marts from the raw tables, store each whole, report ``(mart_name, row_count)``.

    Staging relations are computed on the way and not stored.  Counts are read
    from the stored tables.
    """
    star = Star(spark, raw_root)
    for name, df in star.marts().items():
        write_table(df, warehouse_root, name)
    return table_counts(spark, warehouse_root, MART_NAMES, label="mart_name")


def refresh_reports(spark: SparkSession, warehouse_root: str, as_of=DATA_AS_OF) -> DataFrame:
    """Compute the dashboard reports from the stored marts only, store each whole, report their counts."""
    marts = {name: read_table(spark, warehouse_root, name) for name in MART_NAMES}
    metrics = ops.rfm_metrics(marts["fact_orders"], as_of)
    computed = {
        "late_delivery_by_state": ops.late_delivery_by_state(marts["fact_orders"], marts["dim_customers"]),
        "rfm_segment_counts": ops.rfm_segment_counts(
            ops.rfm_segments(ops.rfm_scores(metrics, scores=("r_score", "f_score")))
        ),
        "distinct_categories": ops.distinct_categories(marts["dim_products"]),
        "distinct_states": ops.distinct_states(marts["dim_customers"]),
    }
    for name, df in computed.items():
        write_table(df, warehouse_root, name)
    return table_counts(spark, warehouse_root, REPORT_NAMES, label="report_name")


def refresh_warehouse(
    spark: SparkSession,
    csv_sources: Mapping[str, str | Sequence[str]] | str,
    raw_root: str,
    warehouse_root: str,
) -> DataFrame:
    """Land every raw CSV export, then rebuild the marts from the landed tables.

    Marts are built only after all tables have landed: if landing raises, no
    mart is touched and the previous marts stay readable.  Reports
    ``(layer, table_name, row_count)`` for the nine raw tables and four marts.
    """
    landed = ingest_tables(spark, csv_sources, raw_root)
    landed_rows = landed.collect()  # one row per raw table: forces landing to finish first
    marts = build_marts(spark, raw_root, warehouse_root)
    raw_part = spark.createDataFrame(
        [("raw", r["table_name"], int(r["row_count"])) for r in landed_rows],
        "layer string, table_name string, row_count bigint",
    )
    mart_part = marts.select(F.lit("mart").alias("layer"), F.col("mart_name").alias("table_name"), "row_count")
    return raw_part.unionByName(mart_part)


# The raw tables that each mart reads.
MART_SOURCES = {
    "dim_customers": {"customers", "geolocations"},
    "dim_products": {"products", "product_category_name_translation"},
    "dim_time": set(),
    "fact_orders": {"shop_orders", "order_items"},
}


def refresh_by_manifest(
    spark: SparkSession, folder: str, manifest: Mapping[str, str | Sequence[str]], raw_root: str, warehouse_root: str
) -> DataFrame:
    """Land the exports that ``manifest`` names, then rebuild the marts that read one of these tables or don't exist yet.

    Broken records are set aside (see ``land_exports``).  Other tables and
    marts stay as they are, and all marts do if landing fails.  Reports, for
    every stored table, ``layer``, ``table_name``, ``row_count``,
    ``rejected_count`` (of its last landing; NULL for marts) and whether this
    run ``refreshed`` it.
    """
    land_exports(spark, folder, manifest, raw_root)
    marts = Star(spark, raw_root).marts()
    old = {name for name in MART_NAMES if table_files(spark, warehouse_root, name)}
    new = [name for name in MART_NAMES if name not in old or MART_SOURCES[name] & set(manifest)]
    for name in new:
        write_table(marts[name], warehouse_root, name)
    landed = [table for table in RAW_TABLES if table_files(spark, raw_root, table)]
    rejects = f"{raw_root.rstrip('/')}/{REJECTED}"
    rejected = table_counts(spark, rejects, [t for t in landed if table_files(spark, rejects, t)])
    raw = table_counts(spark, raw_root, landed).join(
        rejected.withColumnRenamed("row_count", "rejected_count"), "table_name", "left"
    )
    stored_marts = table_counts(spark, warehouse_root, MART_NAMES).withColumn("rejected_count", F.lit(None).cast("bigint"))
    both = raw.withColumn("layer", F.lit("raw")).unionByName(stored_marts.withColumn("layer", F.lit("mart")))
    refreshed = F.col("table_name").isin([*manifest, *new])
    return both.select("layer", "table_name", "row_count", "rejected_count", refreshed.alias("refreshed"))


# Jobs over a root of raw tables -------------------------------------------------


def read_raw_parquet(spark: SparkSession, root: str) -> DataFrame:
    """The landed geolocation points, exactly as stored."""
    return scan_raw(spark, root, "geolocations")


def write_raw_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Land the payments table under a fresh root and return it read back."""
    target = scratch_root(spark, "landed")
    return land_parquet(read_table(spark, root, "order_payments"), target, "order_payments")


def register_staging(spark: SparkSession, root: str) -> DataFrame:
    """Register the staging views over ``root`` and report their row counts."""
    return register_staging_views(spark, root)


def build_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Store the four marts built from ``root`` in a fresh warehouse folder; report their counts."""
    return build_marts(spark, root, scratch_root(spark, "warehouse"))


def read_mart(spark: SparkSession, root: str) -> DataFrame:
    """Store the marts built from ``root``, then read the fact mart back through SQL."""
    warehouse = scratch_root(spark, "warehouse")
    build_marts(spark, root, warehouse).collect()
    return open_mart(spark, warehouse, "fact_orders", "SELECT * FROM fact_orders")


def refresh_dashboard_reports(spark: SparkSession, root: str) -> DataFrame:
    """Store the marts built from ``root``, then store the four dashboard reports computed from them."""
    warehouse = scratch_root(spark, "warehouse")
    build_marts(spark, root, warehouse).collect()
    return refresh_reports(spark, warehouse)


def _counts_sql(label: str, names_and_sql: list[tuple[str, str]]) -> str:
    parts = [f"SELECT '{n}' AS {label}, count(*) AS row_count FROM ({q}) AS t" for n, q in names_and_sql]
    return "\nUNION ALL ".join(parts)


READ_RAW_PARQUET_SQL = "SELECT * FROM geolocations"
WRITE_RAW_PARQUET_SQL = "SELECT * FROM order_payments"
REGISTER_STAGING_SQL = star_sql(_counts_sql("view_name", [(n, f"SELECT * FROM {n}") for n in STAGING_NAMES]))
BUILD_STAR_SCHEMA_SQL = star_sql(_counts_sql("mart_name", [(n, f"SELECT * FROM {n}") for n in MART_NAMES]))
READ_MART_SQL = star_sql("SELECT * FROM fact_orders")
REFRESH_DASHBOARD_REPORTS_SQL = (
    f"SELECT 'late_delivery_by_state' AS report_name, count(*) AS row_count FROM ({LATE_DELIVERY_BY_STATE_SQL}) AS a\n"
    f"UNION ALL SELECT 'rfm_segment_counts', count(*) FROM ({RFM_SEGMENT_COUNTS_SQL}) AS b\n"
    f"UNION ALL SELECT 'distinct_categories', count(*) FROM ({DISTINCT_CATEGORIES_SQL}) AS c\n"
    f"UNION ALL SELECT 'distinct_states', count(*) FROM ({DISTINCT_STATES_SQL}) AS d"
)
