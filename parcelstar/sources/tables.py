"""Open the raw tables of one storage root by name."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from parcelstar.schemas import RAW_TABLES, RAW_TYPES

# Partition column of tables landed by a stream.
BATCH = "batch_id"


def table_path(root: str, table: str) -> str:
    """Location of a table under a root folder or URI.

    A root may hold either ``<table>.parquet`` (one file per table, as an export
    writes it) or a ``<table>`` folder (as ``write_raw_parquet`` writes it).
    """
    return f"{root.rstrip('/')}/{table}"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Scan one Parquet table under ``root``: the ``<table>`` folder that landing writes, else ``<table>.parquet``.

    A landed table therefore replaces an older export file beside it.  Columns
    that a landing stream adds for its own use are left out.
    """
    base = table_path(root, table)
    try:
        df = spark.read.parquet(base)
    except AnalysisException:
        return spark.read.parquet(base + ".parquet")
    return df.select(*RAW_TYPES[table]) if table in RAW_TYPES and BATCH in df.columns else df


def table_files(spark: SparkSession, root: str, table: str) -> frozenset[tuple[str, int, int]]:
    """Path, size and time of what a stored table consists of, which change whenever it does; nothing without a table."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for name in (table_path(root, table), table_path(root, table) + ".parquet"):
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
        store = path.getFileSystem(conf)
        if store.exists(path):
            return frozenset((f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in store.listStatus(path))
    return frozenset()


class RawTables:
    """Lazy accessors for the nine raw tables of one root.

    Attribute access (``raw.shop_orders``) scans that table; nothing is read
    until a query runs, so unused tables cost nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)
