"""Batch serving: build requests, validate them against the model's codes, estimate days.

Invalid requests never stop a batch: each gets an ``error`` reason and a NULL
estimate, and the rest are scored.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.modeling.models import PREDICTION

MAX_WEIGHT_G = 50_000.0
MAX_FREIGHT = 500.0
FORM_WEIGHT_G = 500.0
FORM_FREIGHT = 20.0
OPEN_STATUSES = ("created", "approved", "processing", "invoiced", "shipped")
REQUEST_COLUMNS = ("request_id", "total_freight", "weight_g", "customer_state", "category_name")


def order_requests(fact: DataFrame, customers: DataFrame, products: DataFrame, *kept: str) -> DataFrame:
    """One request per fact row, ``request_id`` its order id, with the columns ``kept``; failed lookups leave NULLs."""
    return (
        fact.select("order_id", "customer_id", "product_id", "total_freight", *kept)
        .join(products.select("product_id", "weight_g", "category_name"), "product_id", "left")
        .join(customers.select("customer_id", "customer_state"), "customer_id", "left")
        .select(F.col("order_id").alias("request_id"), *REQUEST_COLUMNS[1:], *kept)
    )


def form_requests(states: DataFrame, categories: DataFrame) -> DataFrame:
    """The prediction form's grid: every offered state with every offered category, at 500 g and 20.0 freight.

    ``states`` and ``categories`` are the form's option lists (``distinct_states``,
    ``distinct_categories``).  The category list is a vocabulary bounded by the
    number of distinct categories; it is evaluated once as a scalar subquery and
    expanded per state, so no join pairs rows of two tables.
    """
    options = categories.select(F.sort_array(F.collect_set("category_name"))).scalar()
    return states.select(
        "customer_state", F.explode(options).alias("category_name")
    ).select(
        F.concat(F.lit("form|"), "customer_state", F.lit("|"), "category_name").alias("request_id"),
        F.lit(FORM_FREIGHT).alias("total_freight"),
        F.lit(FORM_WEIGHT_G).alias("weight_g"),
        "customer_state",
        "category_name",
    )


def encoding_frame(spark, labels: dict[str, list[str]]) -> DataFrame:
    """``(column_name, value, code)`` of a model's stored codes."""
    rows = [(c, v, i) for c, values in labels.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "column_name string, value string, code bigint")


def validate_requests(requests: DataFrame, encoding: DataFrame) -> DataFrame:
    """Add ``error``, the first failing check: ``weight``, ``freight``, ``state``, ``category``; else NULL.

    Weight must lie in 0..50,000 g and freight in 0..500, both inclusive; state
    and category must be values the codes know, by exact text.  The codes are a
    vocabulary the model holds, so they go to the requests, which stay in place.
    """
    known_states = encoding.where(F.col("column_name") == "customer_state").select(
        F.col("value").alias("customer_state"), F.lit(True).alias("__state_known")
    )
    known_categories = encoding.where(F.col("column_name") == "category_name").select(
        F.col("value").alias("category_name"), F.lit(True).alias("__category_known")
    )
    checked = requests.join(F.broadcast(known_states), "customer_state", "left").join(
        F.broadcast(known_categories), "category_name", "left"
    )
    w, f = F.col("weight_g"), F.col("total_freight")
    error = (
        F.when(w.isNull() | F.isnan(w) | (w < 0) | (w > MAX_WEIGHT_G), "weight")
        .when(f.isNull() | F.isnan(f) | (f < 0) | (f > MAX_FREIGHT), "freight")
        .when(F.col("__state_known").isNull(), "state")
        .when(F.col("__category_known").isNull(), "category")
    )
    return checked.select(*requests.columns, error.alias("error"))


def predict_delivery_days(model: PipelineModel, validated: DataFrame) -> DataFrame:
    """Add ``prediction`` (NULL for invalid requests) and ``estimated_days``, rounded half to even.

    The estimate is not clamped at zero.  ``validated`` is ``validate_requests``
    output; the model carries its own codes.
    """
    scored = model.transform(validated)
    prediction = F.when(F.col("error").isNull(), F.col(PREDICTION))
    return scored.select(
        *validated.columns,
        prediction.alias("prediction"),
        F.bround(prediction, 0).cast("bigint").alias("estimated_days"),
    )


def open_orders(orders: DataFrame) -> DataFrame:
    """Orders of ``stg_orders`` that are still under way: an exact open status and no delivery time."""
    return orders.where(F.col("order_status").isin(*OPEN_STATUSES) & F.col("order_delivered_customer_date").isNull())


def forecast_arrivals(model: PipelineModel, validated: DataFrame) -> DataFrame:
    """``order_id, error, estimated_days, expected_date, misses_estimate`` of validated open orders.

    ``validated`` holds ``validate_requests`` output with the order's purchase
    and estimate times.  ``misses_estimate`` compares dates and is NULL when
    either is missing; orders with an ``error`` have no forecast.
    """
    expected = F.date_add(F.col("order_purchase_timestamp").cast("date"), F.col("estimated_days").cast("int"))
    return (
        predict_delivery_days(model, validated)
        .withColumn("expected_date", expected)
        .select(
            F.col("request_id").alias("order_id"),
            "error",
            "estimated_days",
            "expected_date",
            (F.col("expected_date") > F.col("order_estimated_delivery_date").cast("date")).alias("misses_estimate"),
        )
    )


def encoder_drift(train_codes: DataFrame, serving_codes: DataFrame) -> DataFrame:
    """Per ``(column_name, value)`` on either side: both codes and whether they differ or one is missing."""
    t = train_codes.select("column_name", "value", F.col("code").alias("train_code"))
    s = serving_codes.select("column_name", "value", F.col("code").alias("serving_code"))
    joined = t.join(s, ["column_name", "value"], "full_outer")
    drifted = F.coalesce(F.col("train_code") != F.col("serving_code"), F.lit(True))
    return joined.select("column_name", "value", "train_code", "serving_code", drifted.alias("drifted"))
