"""Delivery-time model laws: exact least squares, trees beat the mean, storage keeps predictions."""

from __future__ import annotations

import numpy as np
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from parcelstar.modeling import models as mdl
from parcelstar.modeling import serving
from parcelstar.plans import modeling as jobs


@pytest.fixture(scope="module")
def run(spark):
    return jobs.model_run(spark, data_dir("sf0.01"))


def _arrays(df):
    rows = df.collect()
    return [r["order_id"] for r in rows], np.array([r["features"] for r in rows]), np.array(
        [r["actual_delivery_days"] for r in rows], dtype=float
    )


def _mean_rmse(run):
    mean = run.train.agg(F.avg("actual_delivery_days")).first()[0]
    return run.test.select(F.sqrt(F.avg((F.col("actual_delivery_days") - mean) ** 2))).first()[0]


def test_split_share_and_membership(run):
    split = run.split.select("order_id", "is_test")
    n, held = split.count(), split.where("is_test").count()
    assert 0.15 < held / n < 0.25
    again = run.prepared.transform(lambda d: d.repartition(7))
    from parcelstar.modeling.features import train_test_split

    assert {tuple(r) for r in train_test_split(again).select("order_id", "is_test").collect()} == {
        tuple(r) for r in split.collect()
    }


def test_linear_regression_is_least_squares(run):
    encoded = mdl.encode_features(run.split, run.labels).join(run.split.select("order_id", "is_test"), "order_id")
    _, x_train, y_train = _arrays(encoded.where(~F.col("is_test")))
    ids, x_test, _ = _arrays(encoded.where("is_test"))
    design = np.column_stack([np.ones(len(x_train)), x_train])
    beta, *_ = np.linalg.lstsq(design, y_train, rcond=None)
    expected = dict(zip(ids, np.column_stack([np.ones(len(x_test)), x_test]) @ beta))
    scored = mdl.score_holdout(run.model("linear_regression"), run.test).collect()
    got = {r["order_id"]: r["prediction"] for r in scored}
    assert set(got) == set(expected)
    assert max(abs(got[k] - expected[k]) for k in got) < 1e-6


@pytest.mark.parametrize("name", ["random_forest", "gradient_boosting"])
def test_trees_beat_the_training_mean(run, name):
    scored = mdl.score_holdout(run.model(name), run.test)
    rmse = mdl.regression_metrics(scored).first()["rmse"]
    assert rmse < _mean_rmse(run)
    preds = [r["prediction"] for r in scored.collect()]
    assert all(np.isfinite(preds))
    if name == "random_forest":
        lo, hi = run.train.agg(F.min("actual_delivery_days"), F.max("actual_delivery_days")).first()
        assert all(lo <= p <= hi for p in preds)


def test_leaderboard_has_one_winner(run):
    board = {r["model"]: r for r in run.leaderboard().collect()}
    assert [board[m]["position"] for m, _ in mdl.CANDIDATES] == [1, 2, 3]
    winners = [m for m, r in board.items() if r["is_best"]]
    assert len(winners) == 1
    best = min(board.values(), key=lambda r: (r["rmse"], r["position"]))
    assert winners == [best["model"]]
    assert all(r["rmse"] >= r["mae"] >= 0 for r in board.values())


def test_saved_model_predicts_identically_and_keeps_codes(spark, run, tmp_path):
    name, model = run.winner
    path = str(tmp_path / "model")
    mdl.save_model(model, path)
    mdl.save_model(model, path)
    loaded = mdl.load_model(path)
    before = {r["order_id"]: r["prediction"] for r in model.transform(run.test).collect()}
    after = {r["order_id"]: r["prediction"] for r in loaded.transform(run.test).collect()}
    assert before == after
    assert mdl.model_labels(loaded) == run.labels


def test_batch_scoring_flags_and_estimates(spark, run, tmp_path):
    path = str(tmp_path / "model")
    mdl.save_model(run.model("linear_regression"), path)
    requests = run.requests()
    stored = jobs.score_requests(spark, path, requests, str(tmp_path / "out"))
    rows = stored.collect()
    assert len(rows) == requests.count()
    assert all((r["error"] is None) == (r["estimated_days"] is not None) for r in rows)
    codes = serving.encoding_frame(spark, run.labels)
    flagged = serving.validate_requests(requests, codes).where("error IS NOT NULL").count()
    assert sum(r["error"] is not None for r in rows) == flagged


def test_regression_metrics_of_known_errors(spark):
    scored = spark.createDataFrame([(1, 2.0), (5, 2.0), (-3, -3.0)], "actual_delivery_days bigint, prediction double")
    r = mdl.regression_metrics(scored).first()
    assert (r["rmse"], r["mae"], r["rows"]) == (pytest.approx((10 / 3) ** 0.5), pytest.approx(4 / 3), 3)


def test_fits_run_few_tasks_however_the_rows_are_spread(spark, run):
    context = spark.sparkContext
    rows = run.train.repartition(60).persist()
    rows.count()
    context.setJobGroup("spread-fit", "boosting over rows in many parts")
    mdl.fit_gradient_boosting(rows, run.labels, stages=3)
    context.setJobGroup("", "")
    status = context.statusTracker()
    jobs = [status.getJobInfo(j) for j in status.getJobIdsForGroup("spread-fit")]
    stages = [status.getStageInfo(s) for job in jobs for s in job.stageIds]
    wide = [s for s in stages if s and s.numTasks == 60 and s.numCompletedTasks]
    assert len(jobs) > 5 and len(wide) <= 3  # the rows are counted and packed, and not read again for each tree
    rows.unpersist()
