"""CSV reading, Parquet replacement, landing and mart storage laws."""

from __future__ import annotations

import time
from collections import Counter

import pytest
from conftest import data_dir

from parcelstar.plans import warehouse
from parcelstar.plans.star import Star
from parcelstar.schemas import RAW_TABLES, RAW_TYPES
from parcelstar.session import release, stored
from parcelstar.sources import MISSING_TOKENS, ingest_tables, read_raw_csv, read_table, write_raw_parquet


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _write_text(path, text: str) -> str:
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return str(path)


def test_csv_cases(spark, tmp_path):
    # A made-up export: quoted CR LF and LF, doubled quotes, NA as missing,
    # a zip written with a leading zero, and columns in a different order.
    text = (
        '"customer_state","customer_zip_code_prefix","customer_id","customer_unique_id","customer_city"\r\n'
        '"SP","01310","c1","u1","line one\r\nline two"\r\n'
        '"RJ","22041","c2","u2","say ""hi"""\r\n'
        '"NA",,"c3","u3"," spaced "\r\n'
        '"BA","99999","c4","u4","a\nb"\r\n'
    )
    path = _write_text(tmp_path / "customers.csv", text)
    df = read_raw_csv(spark, path, "customers", multi_line=True)
    assert df.columns == list(RAW_TYPES["customers"])
    rows = {r["customer_id"]: r for r in df.collect()}
    assert rows["c1"]["customer_zip_code_prefix"] == 1310
    assert rows["c1"]["customer_city"] == "line one\r\nline two"
    assert rows["c2"]["customer_city"] == 'say "hi"'
    assert rows["c3"]["customer_state"] is None and rows["c3"]["customer_zip_code_prefix"] is None
    assert rows["c3"]["customer_city"] == " spaced "
    assert rows["c4"]["customer_city"] == "a\nb"


def test_every_missing_token_reads_as_null(spark, tmp_path):
    lines = ['"product_category_name","product_category_name_english"']
    lines += [f'"{t}","x{i}"' for i, t in enumerate(MISSING_TOKENS)]
    path = _write_text(tmp_path / "t.csv", "\n".join(lines) + "\n")
    df = read_raw_csv(spark, path, "product_category_name_translation")
    assert df.where("product_category_name IS NOT NULL").count() == 0
    assert df.count() == len(MISSING_TOKENS)


def _render(df, folder):
    (
        df.select(*reversed(df.columns))
        .coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(folder)
    )
    return folder


@pytest.mark.parametrize("table", RAW_TABLES)
def test_csv_round_trip_of_raw_tables(spark, tmp_path, table):
    folder = data_dir("sf0.001")
    source = read_table(spark, folder, table)
    back = read_raw_csv(spark, _render(source, str(tmp_path / table)), table)
    assert back.dtypes == source.dtypes
    tokens = set(MISSING_TOKENS)
    expected = Counter(
        tuple(None if (isinstance(v, str) and v in tokens) or (isinstance(v, float) and v != v) else v for v in r)
        for r in source.collect()
    )
    assert _bag(back) == expected


def test_write_replaces_whole(spark, tmp_path):
    root = str(tmp_path)
    big = spark.range(100).selectExpr("id", "CAST(id AS STRING) AS s", "id * 2 AS extra")
    small = spark.range(3).selectExpr("id", "CAST(id AS STRING) AS s")
    write_raw_parquet(big, root, "t")
    once = _bag(write_raw_parquet(small, root, "t"))
    again = write_raw_parquet(small, root, "t")
    assert _bag(again) == once and again.columns == ["id", "s"] and again.count() == 3


def test_landing_and_marts_rerun_identically(spark, tmp_path):
    folder = data_dir("sf0.001")
    files = {t: _render(read_table(spark, folder, t), str(tmp_path / "csv" / t)) for t in RAW_TABLES}
    raw = str(tmp_path / "raw")
    counts = {r["table_name"]: r["row_count"] for r in ingest_tables(spark, files, raw).collect()}
    assert counts == {t: read_table(spark, folder, t).count() for t in RAW_TABLES}
    wh = str(tmp_path / "wh")
    first = {r["mart_name"]: r["row_count"] for r in warehouse.build_marts(spark, raw, wh).collect()}
    fact_first = _bag(read_table(spark, wh, "fact_orders"))
    second = {r["mart_name"]: r["row_count"] for r in warehouse.build_marts(spark, raw, wh).collect()}
    assert first == second and first["dim_time"] == 1461
    assert _bag(read_table(spark, wh, "fact_orders")) == fact_first == _bag(Star(spark, folder).fact_orders)


def test_staging_views_are_queryable(spark):
    folder = data_dir("sf0.001")
    counts = {r["view_name"]: r["row_count"] for r in warehouse.register_staging_views(spark, folder).collect()}
    assert len(counts) == 8
    assert spark.sql("SELECT count(*) FROM stg_orders").first()[0] == counts["stg_orders"]


def test_failed_landing_leaves_marts_untouched(spark, tmp_path):
    folder = data_dir("sf0.001")
    files = {t: _render(read_table(spark, folder, t), str(tmp_path / "csv" / t)) for t in RAW_TABLES}
    raw, wh = str(tmp_path / "raw"), str(tmp_path / "wh")
    warehouse.refresh_warehouse(spark, files, raw, wh).collect()
    before = _bag(read_table(spark, wh, "fact_orders"))
    broken = dict(files, order_items=str(tmp_path / "csv" / "missing"))
    with pytest.raises(Exception):
        warehouse.refresh_warehouse(spark, broken, raw, wh).collect()
    assert _bag(read_table(spark, wh, "fact_orders")) == before


def test_csv_without_declared_types_keeps_text(spark, tmp_path):
    # A made-up two-column export.
    path = _write_text(tmp_path / "t.csv", '"b","a"\n"01","NA"\n"x y",""\n')
    df = read_raw_csv(spark, path)
    assert df.columns == ["b", "a"] and df.dtypes == [("b", "string"), ("a", "string")]
    assert sorted(tuple(r) for r in df.collect()) == [("01", None), ("x y", None)]


def test_storing_a_table_leaves_no_shuffle_files(spark):
    def files() -> int:
        found = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return sum(found.apply(i).getName().endswith(".data") for i in range(found.size()))

    before = files()
    table, folder = stored(spark.range(1000).repartition(3, "id"), "numbers")
    wait = time.monotonic() + 20  # they are removed in the background
    while files() > before and time.monotonic() < wait:
        time.sleep(0.1)
    assert files() <= before
    assert table.count() == 1000
    release(folder)
