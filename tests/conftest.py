"""Shared fixtures: one local Spark session, the test-table folder, DuckDB comparison."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import SparkSession

TABLES = (
    "shop_orders",
    "order_items",
    "order_payments",
    "order_reviews",
    "customers",
    "sellers",
    "products",
    "geolocations",
    "product_category_name_translation",
)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("parcelstar-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="parcelstar-test-ckpt-"))
    yield session
    session.stop()


def data_dir(name: str) -> str:
    """Folder of one test scale (``sf0.001``, ``sf0.01``, ``sf0.1``) or the ``odd`` copy."""
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(base, name)
    if not os.path.isdir(path):
        pytest.skip(f"{path} does not exist")
    return path


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return data_dir("odd")


def duckdb_rows(folder: str, sql: str):
    """Run DuckDB SQL with each raw table of ``folder`` registered as a view under its name."""
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v + 0.0 if digits is None else round(v, digits) + 0.0
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    return v


def normalized(rows, digits: int = 6):
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_same_rows(df, folder: str, sql: str, digits: int = 6, ordered: bool = False):
    """The Spark result equals the DuckDB result as a multiset (or list), floats rounded."""
    cols, expected = duckdb_rows(folder, sql)
    got = [tuple(r) for r in df.collect()]
    assert list(df.columns) == list(cols), (df.columns, cols)
    if ordered:
        assert [tuple(_norm(v, digits) for v in r) for r in got] == [
            tuple(_norm(v, digits) for v in r) for r in expected
        ]
    else:
        g, e = normalized(got, digits), normalized(expected, digits)
        missing = e - g
        extra = g - e
        assert not missing and not extra, (
            f"{len(got)} vs {len(expected)} rows; missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
        )
