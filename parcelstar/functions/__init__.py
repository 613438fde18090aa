"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from built-in Spark SQL
functions, so it stays inside whole-stage code generation.
"""

from parcelstar.functions.columns import (
    cents_sum,
    days_between,
    holdout_bucket,
    is_strictly_after,
    late_rate_aggregates,
    local_time,
    percent_one_decimal,
    tile_of_rank,
)

__all__ = [
    "cents_sum",
    "days_between",
    "holdout_bucket",
    "is_strictly_after",
    "late_rate_aggregates",
    "local_time",
    "percent_one_decimal",
    "tile_of_rank",
]
