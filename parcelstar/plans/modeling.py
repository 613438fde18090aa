"""Delivery-time model jobs over a root of raw tables: training, comparison, storage, serving.

One ``ModelRun`` per (Spark application, root) holds the prepared rows, the
category codes fitted on all of them before the split, the persisted split and
the candidates fitted so far, so the jobs below share one fit per candidate
instead of refitting for every report.  Only model statistics, the category
vocabulary and the three-row leaderboard ever reach the driver.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.modeling import features as feat
from parcelstar.modeling import models as mdl
from parcelstar.modeling import serving, trials
from parcelstar.operators import reports as ops
from parcelstar.plans.reports import seller_customer_distance
from parcelstar.plans.star import Star, star_sql
from parcelstar.session import scratch_root
from parcelstar.sources.parquet import write_table
from parcelstar.sources.tables import read_table, table_files

LABEL = feat.LABEL
TRAINED_ON = ("shop_orders", "order_items", "customers", "products", "geolocations", "product_category_name_translation")


class ModelRun:
    """Prepared rows, codes, split and fitted candidates of one root."""

    def __init__(self, spark: SparkSession, root: str, files: frozenset = frozenset()):
        self.spark = spark
        self.files = files
        self.root = root
        self.star = Star(spark, root)
        self._models: dict[str, PipelineModel] = {}
        self.model_saved = False

    @cached_property
    def model_path(self) -> str:
        """Where this run stores its chosen model, under the session's checkpoint folder."""
        return scratch_root(self.spark, "delivery-model")

    @cached_property
    def training(self) -> DataFrame:
        s = self.star
        return feat.training_set(s.fact_orders, s.dim_customers, s.dim_products)

    @cached_property
    def prepared(self) -> DataFrame:
        return feat.prepare_features(self.training)

    @cached_property
    def encoding(self) -> DataFrame:
        # Fitted on every prepared row (the persisted split holds all of them),
        # before and independently of the holdout flag.
        return feat.fit_label_encoding(self.split.drop("is_test"))

    @cached_property
    def labels(self) -> dict[str, list[str]]:
        return feat.labels_of(self.encoding)

    @cached_property
    def split(self) -> DataFrame:
        # Persisted, not checkpointed: a lost block is recomputed from the
        # deterministic lineage, and membership depends only on the order id.
        return feat.train_test_split(self.prepared).persist(StorageLevel.MEMORY_AND_DISK)

    def release(self) -> None:
        """Free the persisted rows; they are computed again if needed."""
        self.split.unpersist()

    @property
    def train(self) -> DataFrame:
        return self.split.where(~F.col("is_test"))

    @property
    def test(self) -> DataFrame:
        return self.split.where(F.col("is_test"))

    def model(self, name: str) -> PipelineModel:
        if name not in self._models:
            make = dict(mdl.CANDIDATES)[name]
            self._models[name] = mdl.fit_model(self.train, self.labels, make())
        return self._models[name]

    def leaderboard(self) -> DataFrame:
        """``model, position, rmse, mae, is_best`` over the shared holdout."""
        return self.selection[0]

    @cached_property
    def selection(self) -> tuple[DataFrame, str, PipelineModel]:
        return mdl.select_best_model(self.train, self.test, self.labels, fitted=self._models)

    @property
    def winner(self) -> tuple[str, PipelineModel]:
        _, name, model = self.selection
        return name, model

    def stored_model(self) -> str:
        """The path of the stored winner, which is stored first when nothing has been stored in this run yet."""
        if not self.model_saved:
            mdl.save_model(self.winner[1], self.model_path)
            self.model_saved = True
        return self.model_path

    def requests(self) -> DataFrame:
        s = self.star
        orders = serving.order_requests(s.fact_orders, s.dim_customers, s.dim_products)
        form = serving.form_requests(ops.distinct_states(s.dim_customers), ops.distinct_categories(s.dim_products))
        return orders.unionByName(form)


_RUNS: dict[tuple[str, str], ModelRun] = {}


def model_run(spark: SparkSession, root: str) -> ModelRun:
    """The shared ``ModelRun`` of ``root`` in this Spark application, a new one once one of its tables has changed."""
    key = (spark.sparkContext.applicationId, root)
    files = frozenset(f for t in TRAINED_ON for f in table_files(spark, root, t))
    run = _RUNS.get(key)
    if run is None or run.files != files:
        if run is not None:
            run.release()
        run = _RUNS[key] = ModelRun(spark, root, files)
    return run


def training_set(spark: SparkSession, root: str) -> DataFrame:
    """Label, freight, late flag, state, category and weight per delivered order with items."""
    return model_run(spark, root).training


def prepare_features(spark: SparkSession, root: str) -> DataFrame:
    """Training rows with label and all four features present."""
    return model_run(spark, root).prepared


def fit_label_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Category codes of state and category over all prepared rows."""
    return model_run(spark, root).encoding


def encode_features(spark: SparkSession, root: str) -> DataFrame:
    """Prepared rows as the four-number feature array the models read."""
    run = model_run(spark, root)
    return mdl.encode_features(run.prepared, run.labels)


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Holdout membership of each prepared row."""
    return model_run(spark, root).split.select("order_id", "is_test")


def serving_categories(spark: SparkSession, root: str) -> DataFrame:
    """State and category of each delivered order usable for serving."""
    s = Star(spark, root)
    return feat.serving_categories(s.fact_orders, s.dim_customers, s.dim_products)


def encoder_drift_audit(spark: SparkSession, root: str) -> DataFrame:
    """Training codes against codes refitted on the serving rows."""
    run = model_run(spark, root)
    serving_codes = feat.fit_label_encoding(serving_categories(spark, root))
    return serving.encoder_drift(run.encoding, serving_codes)


def fit_linear_regression(spark: SparkSession, root: str) -> DataFrame:
    """Held-out predictions of the least-squares model."""
    run = model_run(spark, root)
    return mdl.score_holdout(run.model("linear_regression"), run.test)


def fit_random_forest(spark: SparkSession, root: str) -> DataFrame:
    """Held-out predictions of the random forest."""
    run = model_run(spark, root)
    return mdl.score_holdout(run.model("random_forest"), run.test)


def fit_gradient_boosting(spark: SparkSession, root: str) -> DataFrame:
    """Held-out predictions of the boosted trees."""
    run = model_run(spark, root)
    return mdl.score_holdout(run.model("gradient_boosting"), run.test)


def score_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Every held-out row scored by the least-squares model."""
    return fit_linear_regression(spark, root)


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Holdout errors of predicting the training mean for every row."""
    run = model_run(spark, root)
    mean = run.train.agg(F.avg(F.col(LABEL).cast("double"))).first()[0]
    return mdl.regression_metrics(run.test.withColumn(mdl.PREDICTION, F.lit(mean).cast("double")))


def select_best_model(spark: SparkSession, root: str) -> DataFrame:
    """The three candidates' holdout errors and the winner."""
    return model_run(spark, root).leaderboard()


def _stored_holdout_predictions(run: ModelRun, path: str) -> DataFrame:
    return mdl.load_model(path).transform(run.test).select("order_id", "prediction")


def save_model(spark: SparkSession, root: str) -> DataFrame:
    """Store the winner with its codes (replacing the run's earlier copy), then score the holdout with it read back."""
    run = model_run(spark, root)
    mdl.save_model(run.winner[1], run.model_path)
    run.model_saved = True
    return _stored_holdout_predictions(run, run.model_path)


def load_model(spark: SparkSession, root: str) -> DataFrame:
    """Restore the run's stored winner and score the holdout from raw freight, weight, state and category.

    The model is stored first only when nothing has been stored in this run yet.
    """
    run = model_run(spark, root)
    return _stored_holdout_predictions(run, run.stored_model())


def train_and_store(spark: SparkSession, root: str, model_path: str) -> DataFrame:
    """Fit the candidates, store the lowest-RMSE one with its codes at ``model_path``, return the leaderboard."""
    run = model_run(spark, root)
    board = run.leaderboard()
    mdl.save_model(run.winner[1], model_path)
    run.release()
    return board


def train_delivery_model(spark: SparkSession, root: str) -> DataFrame:
    """Train, compare and store the delivery model as that of ``root``; return the leaderboard."""
    run = model_run(spark, root)
    board = train_and_store(spark, root, run.model_path)
    run.model_saved = True
    return board


def validate_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every order and form request with its first failing check."""
    run = model_run(spark, root)
    return serving.validate_requests(run.requests(), run.encoding).select("request_id", "error")


def predict_delivery_days(spark: SparkSession, root: str) -> DataFrame:
    """Requests scored by the winning model, with whole-day estimates."""
    run = model_run(spark, root)
    validated = serving.validate_requests(run.requests(), run.encoding)
    scored = serving.predict_delivery_days(run.winner[1], validated)
    return scored.select("request_id", "error", "prediction", "estimated_days")


def score_requests(spark: SparkSession, model_path: str, requests: DataFrame, output_root: str) -> DataFrame:
    """Load a stored model, validate ``requests`` with its own codes, estimate days, store the result.

    Returns the stored ``request_id, error, estimated_days`` table.
    """
    model = mdl.load_model(model_path)
    codes = serving.encoding_frame(spark, mdl.model_labels(model))
    scored = serving.predict_delivery_days(model, serving.validate_requests(requests, codes))
    write_table(scored.select("request_id", "error", "estimated_days"), output_root, "scored_requests")
    return read_table(spark, output_root, "scored_requests")


def predict_delivery_batch(spark: SparkSession, root: str) -> DataFrame:
    """Train and store the model, then batch-score every request with the stored model."""
    model_path = scratch_root(spark, "delivery-model")
    train_and_store(spark, root, model_path)
    return score_requests(spark, model_path, model_run(spark, root).requests(), scratch_root(spark, "serving"))


def forecast_open_orders(spark: SparkSession, root: str, model_path: str) -> DataFrame:
    """When each undelivered order will arrive, by the model stored at ``model_path`` and its own codes."""
    s = Star(spark, root)
    model = mdl.load_model(model_path)
    orders = serving.open_orders(s.stg_orders).join(s.order_item_totals, "order_id", "left")
    dates = ("order_purchase_timestamp", "order_estimated_delivery_date")
    requests = serving.order_requests(orders, s.dim_customers, s.dim_products, *dates)
    codes = serving.encoding_frame(spark, mdl.model_labels(model))
    return serving.forecast_arrivals(model, serving.validate_requests(requests, codes))


def open_order_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast every undelivered order with the model that ``train_delivery_model`` has stored; trains nothing.

    Where another process trained, name its model in ``forecast_open_orders``.
    """
    run = model_run(spark, root)
    if not run.model_saved:
        raise ValueError(f"no delivery model of {root} is stored yet; run train_delivery_model first")
    return forecast_open_orders(spark, root, run.model_path)


def distance_feature_trial(spark: SparkSession, root: str) -> DataFrame:
    """Whether the seller's distance improves the delivery model: holdout errors with and without it."""
    run = model_run(spark, root)
    return trials.distance_feature_trial(run.prepared, seller_customer_distance(spark, root), run.labels)


def backtest_delivery_model(spark: SparkSession, root: str) -> DataFrame:
    """How well the candidates would have predicted each past quarter from the orders delivered before it."""
    s = Star(spark, root)
    training = feat.training_set(s.fact_orders, s.dim_customers, s.dim_products, "date_id")
    return trials.backtest(feat.prepare_features(training, "date_id"))


_MODEL_CTES = {
    "training_set": """
        SELECT f.order_id, f.actual_delivery_days, f.total_freight, f.is_late_delivery,
               c.customer_state, p.category_name, p.weight_g
        FROM fact_orders f JOIN dim_customers c ON f.customer_id = c.customer_id
        JOIN dim_products p ON f.product_id = p.product_id""",
    "prepared": """
        SELECT order_id, actual_delivery_days, total_freight, weight_g, customer_state, category_name
        FROM training_set
        WHERE actual_delivery_days IS NOT NULL AND total_freight IS NOT NULL AND weight_g IS NOT NULL
          AND customer_state IS NOT NULL AND category_name IS NOT NULL
          AND NOT isnan(total_freight) AND NOT isnan(weight_g)""",
    "encoding": """
        SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS code
        FROM (SELECT DISTINCT 'customer_state' AS column_name, customer_state AS value FROM prepared
              UNION SELECT DISTINCT 'category_name', category_name FROM prepared) AS v""",
    "split": """
        SELECT order_id, actual_delivery_days,
               CAST(('0x' || substr(md5('50:' || order_id), 1, 8)) AS UBIGINT) % 100 < 20 AS is_test
        FROM prepared""",
    "serving": """
        SELECT f.order_id, c.customer_state, p.category_name
        FROM fact_orders f JOIN dim_customers c ON f.customer_id = c.customer_id
        JOIN dim_products p ON f.product_id = p.product_id
        WHERE f.actual_delivery_days IS NOT NULL AND c.customer_state IS NOT NULL AND p.category_name IS NOT NULL""",
    "serving_encoding": """
        SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS code
        FROM (SELECT DISTINCT 'customer_state' AS column_name, customer_state AS value FROM serving
              UNION SELECT DISTINCT 'category_name', category_name FROM serving) AS v""",
    "requests": """
        SELECT f.order_id AS request_id, f.total_freight, p.weight_g, c.customer_state, p.category_name
        FROM fact_orders f LEFT JOIN dim_products p ON f.product_id = p.product_id
        LEFT JOIN dim_customers c ON f.customer_id = c.customer_id
        UNION ALL
        SELECT 'form|' || s.customer_state || '|' || k.category_name, 20.0, 500.0, s.customer_state, k.category_name
        FROM (SELECT DISTINCT customer_state FROM dim_customers WHERE customer_state IS NOT NULL) AS s,
             (SELECT DISTINCT category_name FROM dim_products WHERE category_name IS NOT NULL) AS k""",
}

TRAINING_SET_SQL = star_sql("SELECT * FROM training_set", _MODEL_CTES)
PREPARE_FEATURES_SQL = star_sql("SELECT * FROM prepared", _MODEL_CTES)
FIT_LABEL_ENCODING_SQL = star_sql("SELECT * FROM encoding", _MODEL_CTES)
TRAIN_TEST_SPLIT_SQL = star_sql("SELECT order_id, is_test FROM split", _MODEL_CTES)
SERVING_CATEGORIES_SQL = star_sql("SELECT * FROM serving", _MODEL_CTES)
ENCODE_FEATURES_SQL = star_sql(
    """
    SELECT p.order_id, p.actual_delivery_days,
           [p.total_freight, p.weight_g, CAST(s.code AS DOUBLE), CAST(k.code AS DOUBLE)] AS features
    FROM prepared p
    JOIN encoding s ON s.column_name = 'customer_state' AND s.value = p.customer_state
    JOIN encoding k ON k.column_name = 'category_name' AND k.value = p.category_name""",
    _MODEL_CTES,
)
ENCODER_DRIFT_AUDIT_SQL = star_sql(
    """
    SELECT coalesce(t.column_name, s.column_name) AS column_name, coalesce(t.value, s.value) AS value,
           t.code AS train_code, s.code AS serving_code,
           coalesce(t.code <> s.code, true) AS drifted
    FROM encoding t FULL OUTER JOIN serving_encoding s
      ON t.column_name = s.column_name AND t.value = s.value""",
    _MODEL_CTES,
)
REGRESSION_METRICS_SQL = star_sql(
    """
    SELECT sqrt(avg((m.v - s.actual_delivery_days) ** 2)) AS rmse, avg(abs(m.v - s.actual_delivery_days)) AS mae,
           count(*) AS rows
    FROM split s, (SELECT avg(CAST(actual_delivery_days AS DOUBLE)) AS v FROM split WHERE NOT is_test) AS m
    WHERE s.is_test""",
    _MODEL_CTES,
)
VALIDATE_REQUESTS_SQL = star_sql(
    """
    SELECT r.request_id,
           CASE WHEN r.weight_g IS NULL OR isnan(r.weight_g) OR r.weight_g < 0 OR r.weight_g > 50000 THEN 'weight'
                WHEN r.total_freight IS NULL OR isnan(r.total_freight) OR r.total_freight < 0
                     OR r.total_freight > 500 THEN 'freight'
                WHEN s.value IS NULL THEN 'state'
                WHEN k.value IS NULL THEN 'category'
           END AS error
    FROM requests r
    LEFT JOIN encoding s ON s.column_name = 'customer_state' AND s.value = r.customer_state
    LEFT JOIN encoding k ON k.column_name = 'category_name' AND k.value = r.category_name""",
    _MODEL_CTES,
)
