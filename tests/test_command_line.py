"""The command line runs jobs and warehouse steps against the shared test session."""

from __future__ import annotations

from conftest import data_dir

from parcelstar.__main__ import main
from parcelstar.plans import reports


def test_job_and_build(spark, tmp_path):
    folder = data_dir("sf0.001")
    assert main(["job", "distinct_states", "--raw", folder, "--out", str(tmp_path / "states")]) == 0
    states = sorted(r[0] for r in spark.read.parquet(str(tmp_path / "states")).collect())
    assert states == [r[0] for r in reports.distinct_states(spark, folder).collect()]
    assert main(["build", "--raw", folder, "--warehouse", str(tmp_path / "wh")]) == 0
    assert spark.read.parquet(str(tmp_path / "wh" / "dim_time")).count() == 1461
