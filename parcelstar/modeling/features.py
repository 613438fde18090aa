"""Training rows, feature preparation, label encoding and the holdout split.

The model predicts whole delivery days from four features, in this order:
freight, product weight, customer-state code and category code.  Codes number
each column's distinct values 0..k-1 in code-point order and are used as plain
numbers, not one-hot vectors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelstar.functions import holdout_bucket

LABEL = "actual_delivery_days"
NUMERIC_FEATURES = ("total_freight", "weight_g")
CATEGORICAL_FEATURES = ("customer_state", "category_name")
FEATURE_ORDER = ("total_freight", "weight_g", "customer_state", "category_name")
SPLIT_SEED = 50
TEST_PERCENT = 20


def training_set(fact: DataFrame, customers: DataFrame, products: DataFrame, *more: str) -> DataFrame:
    """Per delivered order with a customer and a first product: label, freight, late flag, state, category, weight.

    Inner joins drop orders without lines and orders whose customer or product
    row is missing.  ``more`` names further columns of ``fact`` to keep.
    """
    return (
        fact.select("order_id", "customer_id", "product_id", LABEL, "total_freight", "is_late_delivery", *more)
        .join(customers.select("customer_id", "customer_state"), "customer_id", "inner")
        .join(products.select("product_id", "category_name", "weight_g"), "product_id", "inner")
        .select(
            "order_id", LABEL, "total_freight", "is_late_delivery", "customer_state", "category_name", "weight_g", *more
        )
    )


def prepare_features(training: DataFrame, *more: str) -> DataFrame:
    """Keep label and features (and the columns ``more``), dropping rows with any of them NULL or NaN; the late flag is not a feature."""
    complete = F.lit(True)
    for c in (LABEL, *NUMERIC_FEATURES, *CATEGORICAL_FEATURES):
        complete = complete & F.col(c).isNotNull()
    for c in NUMERIC_FEATURES:
        complete = complete & ~F.isnan(F.col(c))
    return training.where(complete).select("order_id", LABEL, "total_freight", "weight_g", *CATEGORICAL_FEATURES, *more)


def serving_categories(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """State and category of each delivered order usable for serving; pairs repeat once per order.

    Only label, state and category must be present; freight and weight are not
    checked, so this vocabulary can differ from the training one.
    """
    return (
        fact.select("order_id", "customer_id", "product_id", LABEL)
        .join(customers.select("customer_id", "customer_state"), "customer_id", "inner")
        .join(products.select("product_id", "category_name"), "product_id", "inner")
        .where(F.col(LABEL).isNotNull() & F.col("customer_state").isNotNull() & F.col("category_name").isNotNull())
        .select("order_id", "customer_state", "category_name")
    )


def fit_label_encoding(df: DataFrame, cols: tuple[str, ...] = CATEGORICAL_FEATURES) -> DataFrame:
    """``(column_name, value, code)``: each column's distinct non-NULL values numbered 0..k-1 in code-point order.

    One pass over ``df`` yields (column, value) pairs, reduced to one row per
    distinct pair by a combining aggregation; only the vocabulary (bounded by
    the number of distinct values, not rows) is then numbered per column.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
    vocab = (
        df.select(F.explode(pairs).alias("__pair"))
        .select("__pair.column_name", "__pair.value")
        .where(F.col("value").isNotNull())
        .distinct()
    )
    w = Window.partitionBy("column_name").orderBy("value")
    return vocab.select("column_name", "value", (F.row_number().over(w) - 1).cast("bigint").alias("code"))


def train_test_split(
    df: DataFrame, key: str = "order_id", test_percent: int = TEST_PERCENT, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add ``is_test``: held out when ``md5('<seed>:<key>')``'s first eight hex digits mod 100 < ``test_percent``.

    Membership depends only on the seed and the key, never on row order or
    partitioning, so reruns and other engines reproduce it.
    """
    return df.withColumn("is_test", holdout_bucket(seed, key) < F.lit(test_percent))


def labels_of(encoding: DataFrame) -> dict[str, list[str]]:
    """The encoding's vocabulary per column, in code order.

    The vocabulary is model metadata: its size is the number of distinct states
    and categories, so it is collected to the driver to build the encoders.
    """
    rows = encoding.select("column_name", "value", "code").collect()
    out: dict[str, list[str]] = {c: [] for c in CATEGORICAL_FEATURES}
    for r in sorted(rows, key=lambda r: (r["column_name"], r["code"])):
        out.setdefault(r["column_name"], []).append(r["value"])
    return out
