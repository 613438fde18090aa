"""Parquet storage of raw tables, marts and reports.

``root`` is any Hadoop filesystem URI: a local folder, ``hdfs://`` or an
object store such as ``s3a://bucket/prefix`` (with the endpoint, path-style
access and credentials set as ``fs.s3a.*`` Hadoop options on the session).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelstar.sources.tables import read_table, table_path


def write_table(df: DataFrame, root: str, table: str) -> str:
    """Write ``df`` as the Parquet table ``root/table``, replacing any previous copy whole.

    Spark's overwrite mode removes every earlier file at the location before
    committing the new ones, so a reread never mixes two versions, and a
    rerun after a failed write simply replaces the partial output.
    """
    path = table_path(root, table)
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return path


def write_raw_parquet(df: DataFrame, root: str, table: str) -> DataFrame:
    """Land ``df`` as raw table ``table`` under ``root`` and return it read back."""
    write_table(df, root, table)
    return df.sparkSession.read.parquet(table_path(root, table))


def read_raw_parquet(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Scan a landed raw table; rows and columns come back exactly as stored."""
    return read_table(spark, root, table)


def read_mart(spark: SparkSession, root: str, name: str, sql: str | None = None) -> DataFrame:
    """Open a stored mart and expose it to SQL under its own name.

    With ``sql`` the result of that query is returned (it may refer to the mart
    by ``name``); otherwise the whole mart.
    """
    spark.read.parquet(table_path(root, name)).createOrReplaceTempView(name)
    return spark.sql(sql if sql is not None else f"SELECT * FROM `{name}`")
