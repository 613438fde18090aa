"""Sources and sinks: raw CSV exports, landed Parquet tables and stored marts."""

from parcelstar.sources.csv import MISSING_TOKENS, read_raw_csv
from parcelstar.sources.landing import DEFAULT_MANIFEST, ingest_tables, table_counts
from parcelstar.sources.parquet import read_mart, read_raw_parquet, write_raw_parquet, write_table
from parcelstar.sources.records import land_exports, read_rejected
from parcelstar.sources.tables import RawTables, read_table, table_path

__all__ = [
    "DEFAULT_MANIFEST",
    "MISSING_TOKENS",
    "RawTables",
    "ingest_tables",
    "land_exports",
    "read_mart",
    "read_raw_csv",
    "read_raw_parquet",
    "read_rejected",
    "read_table",
    "table_counts",
    "table_path",
    "write_raw_parquet",
    "write_table",
]
