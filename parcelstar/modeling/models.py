"""Delivery-time regressors as MLlib pipelines that carry their own category codes.

A fitted model is a ``PipelineModel`` of: two ``StringIndexerModel``s built
from the fitted codes (never refitted on other rows), a ``SQLTransformer`` that
turns the codes into plain doubles (so trees treat them as ordered numbers, not
as nominal values limited by ``maxBins``), a ``VectorAssembler`` in the feature
order freight, weight, state code, category code, and the regressor.  Saving
and loading the pipeline therefore keeps the codes with the model.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, MutableMapping, Sequence
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelstar.modeling.features import CATEGORICAL_FEATURES, FEATURE_ORDER, LABEL, labels_of
from parcelstar.session import checkpoint_dir

FEATURES = "features"
PREDICTION = "prediction"
_CODE = {"customer_state": "state_code", "category_name": "category_code"}


def feature_stages(labels: Mapping[str, Sequence[str]], more: Sequence[str] = ()) -> list:
    """Stages turning raw freight, weight, state, category and the numbers ``more`` into the ``features`` vector."""
    indexers = [
        StringIndexerModel.from_labels(
            list(labels[c]), inputCol=c, outputCol=f"__{_CODE[c]}_idx", handleInvalid="keep"
        )
        for c in CATEGORICAL_FEATURES
    ]
    plain = SQLTransformer(
        statement="SELECT *, "
        + ", ".join(f"CAST(__{_CODE[c]}_idx AS DOUBLE) + 0.0 AS {_CODE[c]}" for c in CATEGORICAL_FEATURES)
        + " FROM __THIS__"
    )
    assembler = VectorAssembler(
        inputCols=["total_freight", "weight_g", _CODE["customer_state"], _CODE["category_name"], *more],
        outputCol=FEATURES,
        handleInvalid="keep",
    )
    return [*indexers, plain, assembler]


def encode_features(prepared: DataFrame, encoding: DataFrame | Mapping[str, Sequence[str]]) -> DataFrame:
    """``order_id, actual_delivery_days, features``: the encoded feature row as an array of four doubles.

    ``encoding`` is a ``fit_label_encoding`` table or its vocabulary per column.
    """
    labels = labels_of(encoding) if isinstance(encoding, DataFrame) else encoding
    encoded = PipelineModel(stages=feature_stages(labels)).transform(prepared)
    return encoded.select("order_id", LABEL, vector_to_array(FEATURES).alias("features"))


def _with_label(df: DataFrame) -> DataFrame:
    return df.withColumn("__label", F.col(LABEL).cast("double"))


def linear_regression() -> LinearRegression:
    """Least squares with an intercept and no regularisation (normal equations)."""
    return LinearRegression(
        featuresCol=FEATURES,
        labelCol="__label",
        predictionCol=PREDICTION,
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=False,
        solver="normal",
    )


# Split statistics each task may hold for one group of tree nodes.  Tasks run
# concurrently on an executor, so this bounds their total per executor; a
# smaller value trains deep forests in more passes over the data.
NODE_STATS_MB = 64

# Training rows for each task of a fit, once there are enough for every core.
ROWS_A_TASK = 500_000


def random_forest(
    trees: int = 100, seed: int = 50, max_depth: int = 10, max_bins: int = 128, min_leaf: int = 20
) -> RandomForestRegressor:
    """Bagged regression trees considering every feature at each split.

    A leaf must hold ``min_leaf`` training rows: the rare deliveries that arrive
    months late would otherwise get leaves of their own and inflate the error.
    """
    return RandomForestRegressor(
        featuresCol=FEATURES,
        labelCol="__label",
        predictionCol=PREDICTION,
        numTrees=trees,
        seed=seed,
        featureSubsetStrategy="all",
        bootstrap=True,
        subsamplingRate=1.0,
        maxDepth=max_depth,
        maxBins=max_bins,
        minInstancesPerNode=min_leaf,
        maxMemoryInMB=NODE_STATS_MB,
    )


def gradient_boosting(
    stages: int = 100, seed: int = 50, max_depth: int = 3, step: float = 0.1, max_bins: int = 128, min_leaf: int = 50
) -> GBTRegressor:
    """Squared-loss boosted regression trees; ``min_leaf`` as for the forest."""
    return GBTRegressor(
        featuresCol=FEATURES,
        labelCol="__label",
        predictionCol=PREDICTION,
        maxIter=stages,
        seed=seed,
        maxDepth=max_depth,
        stepSize=step,
        lossType="squared",
        subsamplingRate=1.0,
        maxBins=max_bins,
        minInstancesPerNode=min_leaf,
        maxMemoryInMB=NODE_STATS_MB,
    )


BOARD_SCHEMA = "model string, position bigint, rmse double, mae double, is_best boolean"

# Candidates in comparison order; an earlier candidate wins a tie.
CANDIDATES: tuple[tuple[str, Callable[[], object]], ...] = (
    ("linear_regression", linear_regression),
    ("random_forest", random_forest),
    ("gradient_boosting", gradient_boosting),
)


def packed(train: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """Label and features of the training rows in even parts, as few as keep every core busy.

    Trees pass over their rows hundreds of times, and every task of a pass
    sends its own split statistics, so small tasks would cost more than the rows.
    """
    parts = max(train.sparkSession.sparkContext.defaultParallelism, train.count() // ROWS_A_TASK + 1)
    return train.select(LABEL, *FEATURE_ORDER, *more).repartition(parts)


def fit_model(
    train: DataFrame, labels: Mapping[str, Sequence[str]], estimator, more: Sequence[str] = ()
) -> PipelineModel:
    """Fit ``estimator`` on prepared training rows behind the fixed encoding stages."""
    checkpoint_dir(train.sparkSession)  # where boosting cuts the lineage of its stages
    return Pipeline(stages=[*feature_stages(labels, more), estimator]).fit(_with_label(packed(train, more)))


def fit_linear_regression(train: DataFrame, labels: Mapping[str, Sequence[str]]) -> PipelineModel:
    return fit_model(train, labels, linear_regression())


def fit_random_forest(train: DataFrame, labels: Mapping[str, Sequence[str]], trees: int = 100, seed: int = 50):
    return fit_model(train, labels, random_forest(trees, seed))


def fit_gradient_boosting(train: DataFrame, labels: Mapping[str, Sequence[str]], stages: int = 100, seed: int = 50):
    return fit_model(train, labels, gradient_boosting(stages, seed))


def score_holdout(model: PipelineModel, test: DataFrame) -> DataFrame:
    """``order_id, actual_delivery_days, prediction`` for every row of ``test``."""
    return model.transform(test).select("order_id", LABEL, PREDICTION)


def regression_metrics(scored: DataFrame, label: str = LABEL, prediction: str = PREDICTION) -> DataFrame:
    """One row: ``rmse``, ``mae`` (in days) and ``rows``, from a single combining aggregation."""
    err = F.col(prediction) - F.col(label).cast("double")
    return scored.agg(
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.count(F.lit(1)).alias("rows"),
    )


def select_best_model(
    train: DataFrame,
    test: DataFrame,
    labels: Mapping[str, Sequence[str]],
    candidates: Sequence[tuple[str, Callable[[], object]]] = CANDIDATES,
    fitted: MutableMapping[str, PipelineModel] | None = None,
) -> tuple[DataFrame, str, PipelineModel]:
    """Fit each candidate on ``train``, score ``test``, and pick the lowest holdout RMSE.

    Returns the leaderboard (``model, position, rmse, mae, is_best``), the
    winner's name and its fitted pipeline; the earlier candidate wins a tie and
    the winner is not refitted.  ``fitted`` caches pipelines by name across
    calls.  Only the three-row leaderboard is collected.
    """
    models = fitted if fitted is not None else {}
    parts = []
    for position, (name, make) in enumerate(candidates, start=1):
        if name not in models:
            models[name] = fit_model(train, labels, make())
        metrics = regression_metrics(score_holdout(models[name], test))
        parts.append(
            metrics.select(F.lit(name).alias("model"), F.lit(position).cast("bigint").alias("position"), "rmse", "mae")
        )
    # One row per candidate.
    best = F.row_number().over(Window.orderBy(F.col("rmse").asc_nulls_last(), "position")) == 1
    rows = reduce(DataFrame.unionByName, parts).withColumn("is_best", best).collect()
    winner = next(r["model"] for r in rows if r["is_best"])
    return train.sparkSession.createDataFrame(rows, BOARD_SCHEMA), winner, models[winner]


def model_labels(model: PipelineModel) -> dict[str, list[str]]:
    """The category codes stored inside a fitted pipeline, per feature column."""
    out = {}
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel):
            out[stage.getInputCol()] = list(stage.labels)
    return out


def save_model(model: PipelineModel, path: str) -> str:
    """Store the pipeline (model and codes) at ``path``, replacing any earlier model there."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """Restore a stored pipeline with its own codes."""
    return PipelineModel.load(path)
