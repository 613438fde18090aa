"""Land raw CSV exports as Parquet tables, one table per export."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.schemas import RAW_TABLES
from parcelstar.sources.csv import read_raw_csv
from parcelstar.sources.parquet import write_table
from parcelstar.sources.tables import table_path

# The nine exports of the order system and the file name each arrives under.
DEFAULT_MANIFEST: dict[str, str] = {table: f"{table}.csv" for table in RAW_TABLES}


def table_counts(spark: SparkSession, root: str, tables: Sequence[str], label: str = "table_name") -> DataFrame:
    """``(label, row_count)`` of stored Parquet tables, counted from the stored files."""
    parts = [
        spark.read.parquet(table_path(root, t)).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias(label), F.col("row_count").cast("bigint")
        )
        for t in tables
    ]
    return reduce(DataFrame.unionByName, parts)


def ingest_tables(
    spark: SparkSession,
    sources: Mapping[str, str | Sequence[str]] | str,
    root: str,
    manifest: Mapping[str, str] | None = None,
) -> DataFrame:
    """Land each export under ``root`` and report ``(table_name, row_count)``.

    ``sources`` maps a raw table name to its CSV path(s); alternatively it is a
    folder holding the files named in ``manifest`` (the nine exports by
    default).  Each table is read with its declared types, binding columns by
    header name, and replaces any earlier landed copy whole; a rerun after a
    failure lands the same tables again.  Counts are taken from the written
    Parquet, repeated rows included.
    """
    if isinstance(sources, str):
        names = manifest or DEFAULT_MANIFEST
        sources = {t: f"{sources.rstrip('/')}/{f}" for t, f in names.items()}
    # Every source is opened (and its header checked) before anything is
    # written, so a missing or malformed export fails the run up front.
    frames = {table: read_raw_csv(spark, path, table) for table, path in sources.items()}
    for table, df in frames.items():
        write_table(df, root, table)
    return table_counts(spark, root, list(sources))
