"""Land exports record by record: what cannot be read is set aside with its file and reason.

An export of millions of records should not fail for one of them.  Every export
is read with its own header.  A record is set aside when its number of fields
differs from the header's, or when a value does not fit its column's declared
type.  All exports are read before the first table is replaced.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from parcelstar.schemas import MULTILINE_TABLES, RAW_TYPES
from parcelstar.session import release, stored
from parcelstar.sources.csv import MISSING_TOKENS, csv_text_reader
from parcelstar.sources.landing import table_counts
from parcelstar.sources.parquet import write_table
from parcelstar.sources.tables import table_path

REJECTED = "rejected_records"
_BROKEN = "__broken"


def _value(text: Column, kind: str) -> Column:
    """Text in its declared type; NULL where it does not fit."""
    if kind != "bigint":
        return text.try_cast(kind)
    number = text.try_cast("decimal(38,18)")
    return F.when(number == F.floor(number), number.try_cast("bigint"))


def read_records(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Every record of an export: the table's declared columns, and ``file``, ``reason`` and ``record`` of unreadable ones.

    ``reason`` is NULL for good records.  A missing declared column is an error
    of the whole export.
    """
    types = RAW_TYPES[table]
    reader = csv_text_reader(spark, table in MULTILINE_TABLES)
    header = reader.csv(path).columns
    names = [name.rstrip("\r") for name in header]
    if missing := [name for name in types if name not in names]:
        raise ValueError(f"{path} lacks the columns {missing} of {table}; its header is {names}")
    schema = StructType()
    for i in range(len(header)):
        schema = schema.add(f"c{i}", StringType())
    text = (
        reader.option("mode", "PERMISSIVE")
        .option("enforceSchema", True)  # columns are bound by place here, from the header read above
        .option("columnNameOfCorruptRecord", _BROKEN)
        .schema(schema.add(_BROKEN, StringType()))
        .csv(path)
        .select("*", F.col("_metadata.file_path").alias("file"))
    )
    if header[-1].endswith("\r"):  # records end in CR LF
        text = text.withColumn(f"c{len(header) - 1}", F.regexp_replace(f"c{len(header) - 1}", "\r$", ""))
    tokens = F.array(*map(F.lit, MISSING_TOKENS))
    columns, faults = [], []
    for name, kind in types.items():
        raw = F.col(f"c{names.index(name)}")
        given = F.when(~F.array_contains(tokens, raw), raw)
        value = given if kind == "string" else _value(given, kind)
        columns.append(value.alias(name))
        if kind != "string":
            faults.append(F.when(given.isNotNull() & value.isNull(), F.concat(F.lit(f"{name} is no {kind}: "), raw)))
    fields = F.when(F.col(_BROKEN).isNotNull(), F.lit(f"its number of fields is not the header's {len(header)}"))
    wrong = F.concat_ws("; ", *faults) if faults else F.lit("")
    reason = F.coalesce(fields, F.when(wrong != "", wrong))
    whole = F.coalesce(_BROKEN, F.to_csv(F.struct(*(f"c{i}" for i in range(len(header))))))
    return text.select(*columns, "file", reason.alias("reason"), F.when(reason.isNotNull(), whole).alias("record"))


def read_rejected(spark: SparkSession, root: str, table: str) -> DataFrame:
    """``file``, ``reason`` and ``record`` of what was set aside when ``table`` last landed under ``root``."""
    return spark.read.parquet(table_path(f"{root.rstrip('/')}/{REJECTED}", table))


def land_exports(spark: SparkSession, folder: str, manifest: Mapping[str, str | Sequence[str]], root: str) -> DataFrame:
    """Land the exports that ``manifest`` assigns to tables, and report ``table_name, row_count, rejected_count``.

    ``manifest`` maps a table to the name, or names, of its files in
    ``folder``.  Each table replaces its earlier copy under ``root`` whole, and
    so do its rejected records (see ``read_rejected``).  Tables that the
    manifest does not name stay as they are.  If an export cannot be read at
    all, no table is replaced.
    """
    staged = {}
    for table, names in manifest.items():
        paths = [f"{folder.rstrip('/')}/{name}" for name in ([names] if isinstance(names, str) else names)]
        records = reduce(DataFrame.unionByName, [read_records(spark, path, table) for path in paths])
        staged[table] = stored(records, "exports")
    for table, (records, place) in staged.items():
        write_table(records.where("reason IS NULL").select(*RAW_TYPES[table]), root, table)
        rejected = records.where("reason IS NOT NULL").select("file", "reason", "record")
        write_table(rejected, f"{root.rstrip('/')}/{REJECTED}", table)
        release(place)
    rejected = table_counts(spark, f"{root.rstrip('/')}/{REJECTED}", list(manifest))
    return table_counts(spark, root, list(manifest)).join(
        rejected.withColumnRenamed("row_count", "rejected_count"), "table_name"
    )
