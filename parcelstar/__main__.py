"""Command line: run one warehouse step or job, e.g. under ``spark-submit``.

    python -m parcelstar land    --exports DIR --raw ROOT
    python -m parcelstar build   --raw ROOT --warehouse ROOT
    python -m parcelstar refresh --exports DIR --raw ROOT --warehouse ROOT
    python -m parcelstar reports --warehouse ROOT
    python -m parcelstar train   --raw ROOT --model PATH
    python -m parcelstar predict --model PATH --requests PATH --out ROOT
    python -m parcelstar forecast --model PATH --raw ROOT --out PATH
    python -m parcelstar job NAME --raw ROOT --out PATH [--as-of YYYY-MM-DD]

``job`` runs any ``(spark, root)`` job of ``parcelstar.plans`` (for example
``late_delivery_by_state``) and stores its result as Parquet at ``--out``;
customer recency is counted to ``--as-of``, today by default.  ``predict``
scores a Parquet table of requests with a stored model, and ``forecast`` the
orders that are still under way.  ``land`` and ``refresh`` take exports under
their own names with ``--manifest``, a JSON file that maps each table to a file
name or a list of them; records that cannot be read are then set aside instead
of failing the run, and other tables stay as they are.
Each command prints the row counts or rows it reports.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import json
import sys
from pathlib import Path

from pyspark.sql import SparkSession

from parcelstar.plans import modeling, reports, tables, warehouse
from parcelstar.sources import ingest_tables, land_exports

JOB_MODULES = (tables, reports, warehouse, modeling)


def find_job(name: str):
    """The ``(spark, root)`` job called ``name`` in the plans modules."""
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="parcelstar", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    land = sub.add_parser("land", help="land the CSV exports of a folder as Parquet tables")
    land.add_argument("--exports", required=True)
    land.add_argument("--raw", required=True)
    land.add_argument("--manifest", help="JSON file: table name to file name(s)")
    build = sub.add_parser("build", help="rebuild and store the marts")
    build.add_argument("--raw", required=True)
    build.add_argument("--warehouse", required=True)
    refresh = sub.add_parser("refresh", help="land the exports, then rebuild the marts")
    refresh.add_argument("--exports", required=True)
    refresh.add_argument("--raw", required=True)
    refresh.add_argument("--warehouse", required=True)
    refresh.add_argument("--manifest", help="JSON file: table name to file name(s)")
    rep = sub.add_parser("reports", help="store the dashboard reports computed from the stored marts")
    rep.add_argument("--warehouse", required=True)
    train = sub.add_parser("train", help="train the candidates and store the best delivery model")
    train.add_argument("--raw", required=True)
    train.add_argument("--model", required=True)
    predict = sub.add_parser("predict", help="estimate delivery days with a stored model")
    predict.add_argument("--model", required=True)
    predict.add_argument("--requests", required=True)
    predict.add_argument("--out", required=True)
    forecast = sub.add_parser("forecast", help="expect the arrival of undelivered orders with a stored model")
    forecast.add_argument("--model", required=True)
    forecast.add_argument("--raw", required=True)
    forecast.add_argument("--out", required=True)
    job = sub.add_parser("job", help="run one job and store its result as Parquet")
    job.add_argument("name")
    job.add_argument("--raw", required=True)
    job.add_argument("--out", required=True)
    job.add_argument("--as-of", type=dt.date.fromisoformat, default=dt.date.today())
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"parcelstar-{args.command}").getOrCreate()
    manifest = json.loads(Path(args.manifest).read_text()) if getattr(args, "manifest", None) else None
    if args.command == "land" and manifest:
        result = land_exports(spark, args.exports, manifest, args.raw)
    elif args.command == "land":
        result = ingest_tables(spark, args.exports, args.raw)
    elif args.command == "build":
        result = warehouse.build_marts(spark, args.raw, args.warehouse)
    elif args.command == "refresh" and manifest:
        result = warehouse.refresh_by_manifest(spark, args.exports, manifest, args.raw, args.warehouse)
    elif args.command == "refresh":
        result = warehouse.refresh_warehouse(spark, args.exports, args.raw, args.warehouse)
    elif args.command == "reports":
        result = warehouse.refresh_reports(spark, args.warehouse)
    elif args.command == "train":
        result = modeling.train_and_store(spark, args.raw, args.model)
    elif args.command == "predict":
        result = modeling.score_requests(spark, args.model, spark.read.parquet(args.requests), args.out)
    elif args.command == "forecast":
        modeling.forecast_open_orders(spark, args.raw, args.model).write.mode("overwrite").parquet(args.out)
        result = spark.read.parquet(args.out).groupBy("error", "misses_estimate").count()
    else:
        found = find_job(args.name)
        more = {"as_of": args.as_of} if "as_of" in inspect.signature(found).parameters else {}
        found(spark, args.raw, **more).write.mode("overwrite").parquet(args.out)
        result = spark.read.parquet(args.out).groupBy().count().withColumnRenamed("count", "rows_written")
    result.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
