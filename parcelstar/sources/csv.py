"""Read raw CSV exports into tables of declared types.

Exports have a header row, quote values with double quotes, double quotes
inside values, may keep line breaks inside quotes, and write missing values as
an empty field or as one of a set of tokens.  Every column is read as text,
bound to its declared type by header name (never by position), the missing
tokens become NULL, and only then is the text cast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.schemas import MULTILINE_TABLES, RAW_TYPES

# Field values read as missing, the same set a pandas CSV reader treats as NaN
# by default.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def _without_record_cr(text: DataFrame) -> DataFrame:
    """Drop the CR that a CR LF record ending leaves on the last field.

    Records are split on LF only, so line breaks inside quoted values stay
    byte for byte.  Only a header that itself ends in CR tells that records do.
    """
    last = text.columns[-1]
    if not last.endswith("\r"):
        return text
    return text.withColumn(last.rstrip("\r"), F.regexp_replace(F.col(f"`{last}`"), "\r$", ""))


def _whole(text: Column, name: str) -> Column:
    """Text as a whole number; a fraction other than zero is an error, not rounded."""
    number = text.cast("decimal(38,18)")
    problem = F.concat(F.lit(f"{name} is not a whole number: "), text)
    return F.when(number != F.floor(number), F.raise_error(problem)).otherwise(number).cast("bigint")


def _bind(text: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Null the missing tokens and cast each declared column by its header name."""
    text = _without_record_cr(text)
    missing = [name for name in types if name not in text.columns]
    if missing:
        raise ValueError(f"CSV header lacks declared columns {missing}; header is {text.columns}")
    tokens = F.array(*[F.lit(t) for t in MISSING_TOKENS])
    cols = []
    for name, kind in types.items():
        raw = F.col(f"`{name}`")
        value = F.when(raw.isNull() | F.array_contains(tokens, raw), F.lit(None)).otherwise(raw)
        if kind != "string":
            # Integers written with leading zeros ('01310') or as '12.0' still
            # read as their number.
            value = _whole(value, name) if kind == "bigint" else value.cast(kind)
        cols.append(value.alias(name))
    return text.select(*cols)


def csv_text_reader(spark: SparkSession, multi_line: bool):
    """A ``DataFrameReader`` for exports: header, every column as text, nothing inferred."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("lineSep", "\n")
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)  # files whose header differs from the first one's are an error
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
    )


def read_raw_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    types: Mapping[str, str] | str | None = None,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read CSV file(s) with a header into a table of declared types.

    ``types`` is a raw table name or a mapping of column name to Spark SQL
    type; output columns then follow the declared order whatever the order in
    the file, and undeclared columns are dropped.  Several files must share one
    header; read files with different column orders one by one.  Without ``types`` every
    header column is kept as text.  ``multi_line`` allows quoted line breaks
    (it makes each file a single task); by default it is on only for the
    free-text tables and for files of undeclared tables.
    """
    table = types if isinstance(types, str) else None
    if multi_line is None:
        multi_line = table in MULTILINE_TABLES if table else True
    paths = [path] if isinstance(path, str) else list(path)
    text = csv_text_reader(spark, multi_line).csv(paths)
    if types is None:
        declared = {name.rstrip("\r"): "string" for name in text.columns}
    else:
        declared = RAW_TYPES[types] if isinstance(types, str) else dict(types)
    return _bind(text, declared)
