"""Dashboard reports over the marts: late-delivery rates, RFM segments, option lists.

Rates share one rule: ``late_orders`` is NULL (not 0) for a group with no late
order, and ``late_pct`` -- ``100 * late_orders / total_orders`` rounded half away
from zero to one decimal -- is NULL with it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelstar.functions import cents_sum, is_strictly_after, late_rate_aggregates
from parcelstar.functions.columns import percent_one_decimal, with_late_pct
from parcelstar.operators import marts
from parcelstar.operators.ranking import global_tile, tile_within

SEGMENTS = ("Champions", "Loyal", "New Customers", "At Risk", "Lost")


def _late_rate(df: DataFrame, keys: list[str]) -> DataFrame:
    return with_late_pct(df.groupBy(*keys).agg(*late_rate_aggregates("is_late_delivery")))


def late_delivery_by_state(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state as stored: ``total_orders, late_orders, late_pct``, worst first.

    ``fact`` is ``fact_orders`` and ``customers`` is ``dim_customers``; only fact
    rows with a customer row count.  Ordered by ``late_pct`` descending with
    NULLs last, then state.
    """
    joined = fact.select("customer_id", "is_late_delivery").join(
        customers.select("customer_id", "customer_state"), "customer_id", "inner"
    )
    return _late_rate(joined, ["customer_state"]).orderBy(
        F.col("late_pct").desc_nulls_last(), F.col("customer_state").asc_nulls_last()
    )


def late_delivery_by_state_and_season(fact: DataFrame, customers: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per ``(customer_state, is_peak_season)``: late-delivery rate of purchases inside the calendar."""
    joined = (
        fact.select("customer_id", "date_id", "is_late_delivery")
        .join(customers.select("customer_id", "customer_state"), "customer_id", "inner")
        .join(calendar.select("date_id", "is_peak_season"), "date_id", "inner")
    )
    return _late_rate(joined, ["customer_state", "is_peak_season"])


def late_delivery_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per category of each order's first product: late-delivery rate; orders without lines drop out."""
    joined = fact.select("product_id", "is_late_delivery").join(
        products.select("product_id", "category_name"), "product_id", "inner"
    )
    return _late_rate(joined, ["category_name"])


def late_delivery_by_seller(fact: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller: late-delivery rate over the delivered orders holding at least one of its lines.

    ``items`` is ``stg_order_items`` and ``sellers`` is ``stg_sellers``.  An order
    counts once per seller however many of that seller's lines it has.  The
    lines are joined to the facts on ``order_id`` first; the following
    ``(order_id, seller_id)`` deduplication is then already co-partitioned by
    ``order_id`` and needs no shuffle of its own, and the per-seller count
    combines partially, so a seller holding a large share of all lines does
    not overload one task.
    """
    lines = items.select("order_id", "seller_id").join(fact.select("order_id", "is_late_delivery"), "order_id")
    pairs = lines.groupBy("order_id", "seller_id").agg(F.max("is_late_delivery").alias("is_late_delivery"))
    rates = _late_rate(pairs, ["seller_id"])
    return rates.join(sellers.select("seller_id", F.col("state").alias("seller_state")), "seller_id", "left").select(
        "seller_id", "seller_state", "total_orders", "late_orders", "late_pct"
    )


def rfm_metrics(fact: DataFrame, as_of: str | dt.date | None = None, key: str = "customer_id") -> DataFrame:
    """Per ``key``: ``recency`` (days from the latest purchase date to ``as_of``), ``frequency``, ``monetary``.

    ``monetary`` sums item prices without freight, exactly in cents, skipping
    NULLs.  ``as_of`` defaults to today; it shifts every recency equally.
    """
    day = F.current_date() if as_of is None else F.lit(dt.date.fromisoformat(str(as_of)))
    return (
        fact.groupBy(key)
        .agg(
            F.max("date_id").alias("__last"),
            F.count(F.lit(1)).alias("frequency"),
            cents_sum("total_price").alias("monetary"),
        )
        .select(
            key,
            F.datediff(day, F.col("__last")).cast("bigint").alias("recency"),
            F.col("frequency").cast("bigint"),
            "monetary",
        )
    )


def _orderings(key: str) -> dict[str, list[Column]]:
    return {
        "r_score": [F.col("recency").desc_nulls_last(), F.col(key).asc()],
        "f_score": [F.col("frequency").asc_nulls_last(), F.col(key).asc()],
        "m_score": [F.col("monetary").asc_nulls_last(), F.col(key).asc()],
    }


def rfm_scores(
    metrics: DataFrame, key: str = "customer_id", scores: tuple[str, ...] = ("r_score", "f_score", "m_score")
) -> DataFrame:
    """Global quartiles of recency, frequency and spend; 4 is most recent, most frequent, highest spend.

    Ties are split by ``key`` ascending and a NULL spend ranks highest.  Each
    score is an exact distributed ``ntile(4)`` (see ``operators.ranking``).
    ``scores`` selects which of the three to compute.
    """
    order = _orderings(key)
    out = metrics
    for name in scores:
        out = global_tile(out, order[name], name)
    return out.select(*metrics.columns, *scores)


def segment_of(r: str | Column = "r_score", f: str | Column = "f_score") -> Column:
    """The RFM segment label from recency and frequency scores."""
    r = F.col(r) if isinstance(r, str) else r
    f = F.col(f) if isinstance(f, str) else f
    return (
        F.when((r == 4) & (f >= 3), "Champions")
        .when((r >= 3) & (f >= 2), "Loyal")
        .when((r >= 3) & (f == 1), "New Customers")
        .when(r == 2, "At Risk")
        .otherwise("Lost")
    )


def rfm_segments(scores: DataFrame, key: str = "customer_id") -> DataFrame:
    """``key, r_score, f_score, segment``; the spend score is not used."""
    return scores.select(key, "r_score", "f_score", segment_of().alias("segment"))


def rfm_segment_counts(segments: DataFrame) -> DataFrame:
    """``segment, customer_count`` for non-empty segments, largest first."""
    return (
        segments.groupBy("segment")
        .agg(F.count(F.lit(1)).alias("customer_count"))
        .orderBy(F.col("customer_count").desc(), F.col("segment").asc())
    )


def rfm_segment_moves(fact: DataFrame, snapshots: Sequence[dt.date]) -> DataFrame:
    """``as_of, from_segment, to_segment, customers``: how customer ids move between RFM segments.

    Each of the ``snapshots`` (a few dates) segments the orders purchased before
    it, with quartiles of its own.  ``from_segment`` is that of the snapshot
    before, ``'none'`` for ids that it lacks.  Ids that stay are counted too.
    """
    later = F.filter(F.array(*[F.lit(day) for day in sorted(snapshots)]), lambda day: day > F.col("date_id"))
    orders = fact.select("customer_id", "date_id", F.explode(later).alias("as_of"))
    metrics = orders.groupBy("as_of", "customer_id").agg(
        F.datediff("as_of", F.max("date_id")).alias("recency"), F.count(F.lit(1)).alias("frequency")
    )
    order = _orderings("customer_id")
    scores = tile_within(tile_within(metrics, "as_of", order["r_score"], "r_score"), "as_of", order["f_score"], "f_score")
    # Orders never leave later snapshots, so an id's row before is that of the snapshot before.
    before = F.lag("segment", 1, "none").over(Window.partitionBy("customer_id").orderBy("as_of"))
    moves = scores.select("as_of", "customer_id", segment_of().alias("segment"))
    moves = moves.select("as_of", before.alias("from_segment"), F.col("segment").alias("to_segment"))
    return moves.groupBy("as_of", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))


def distinct_categories(products: DataFrame) -> DataFrame:
    """Sorted distinct non-NULL ``category_name`` of ``dim_products``."""
    return (
        products.select("category_name").where(F.col("category_name").isNotNull()).distinct().orderBy("category_name")
    )


def distinct_states(customers: DataFrame) -> DataFrame:
    """Sorted distinct non-NULL ``customer_state`` of ``dim_customers``, exact text."""
    return (
        customers.select("customer_state")
        .where(F.col("customer_state").isNotNull())
        .distinct()
        .orderBy("customer_state")
    )


def approx_delivery_days_quantiles_by_state(
    fact: DataFrame, customers: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Per state: exact ``orders`` with a delivery-days value, approximate ``p50`` and ``p90``.

    ``percentile_approx`` keeps a bounded-size quantile summary per state, merged
    across tasks, so its memory does not grow with the data; its rank error is
    at most ``1/accuracy`` of the state's count and each answer is a value of the
    state.
    """
    joined = fact.select("customer_id", "actual_delivery_days").join(
        customers.select("customer_id", "customer_state"), "customer_id", "inner"
    )
    q = F.percentile_approx("actual_delivery_days", [0.5, 0.9], accuracy)
    return (
        joined.where(F.col("actual_delivery_days").isNotNull())
        .groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("__q"))
        .select(
            "customer_state",
            F.col("orders").cast("bigint"),
            F.col("__q")[0].cast("bigint").alias("p50"),
            F.col("__q")[1].cast("bigint").alias("p90"),
        )
    )


def approx_distinct_buyers_by_state(fact: DataFrame, customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per state: exact joined ``orders`` and an HyperLogLog++ estimate of distinct people, ``buyers``.

    The sketch has a fixed size per state whatever the number of people; the
    estimate is capped at the order count, which bounds it from above.
    """
    joined = fact.select("customer_id").join(
        customers.select("customer_id", "customer_state", "customer_unique_id"), "customer_id", "inner"
    )
    return (
        joined.groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.approx_count_distinct("customer_unique_id", rsd).alias("__buyers"),
        )
        .select(
            "customer_state",
            F.col("orders").cast("bigint"),
            F.least(F.col("__buyers"), F.col("orders")).cast("bigint").alias("buyers"),
        )
    )


def late_delivery_by_purchase_month(fact: DataFrame) -> DataFrame:
    """Per purchase month (``yyyy-MM``): the late-delivery rate, in month order."""
    months = fact.select(F.date_format("date_id", "yyyy-MM").alias("purchase_month"), "is_late_delivery")
    return _late_rate(months, ["purchase_month"]).orderBy("purchase_month")


def delivery_delay_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state: how far deliveries land from their estimate, in days.

    ``orders`` is ``stg_orders``; the rows are the fact table's orders (exactly
    ``'delivered'``, with a delivery time) that have an estimate, taken straight
    from the orders so no join back to the fact table is needed.  Columns:
    ``orders``, ``mean_delay_days`` (delivery date minus estimate date, negative
    when early, an exact mean of whole days), ``max_delay_days`` and
    ``late_orders`` (delivered strictly after the estimate; 0 when none).
    """
    delivered = F.col("order_delivered_customer_date")
    estimate = F.col("order_estimated_delivery_date")
    rows = (
        marts.delivered_orders(orders)
        .where(estimate.isNotNull())
        .select(
            "customer_id",
            F.datediff(delivered.cast("date"), estimate.cast("date")).cast("bigint").alias("__delay"),
            is_strictly_after(delivered, estimate).alias("__late"),
        )
        .join(customers.select("customer_id", "customer_state"), "customer_id", "inner")
    )
    return rows.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        (F.sum("__delay") / F.count("__delay")).cast("double").alias("mean_delay_days"),
        F.max("__delay").alias("max_delay_days"),
        F.count(F.when(F.col("__late"), F.lit(1))).alias("late_orders"),
    )


def review_score_by_lateness(fact: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per late flag: reviewed orders, reviews, mean review score and the share of 1-2 star reviews.

    ``reviews`` is the raw reviews table; rows equal in ``(order_id, review_id)``
    are copies of one review and count once.  An order may have several
    reviews.  Reviews are reduced per order, then per flag.  ``low_score_pct`` is rounded half away from zero to one
    decimal.
    """
    # Joined on order_id first: the copy removal and the per-order reduction
    # then group by supersets of the join key and need no shuffle of their own.
    per_order = (
        reviews.select("order_id", "review_id", "review_score")
        .join(fact.select("order_id", "is_late_delivery"), "order_id", "inner")
        .dropDuplicates(["order_id", "review_id"])
        .groupBy("order_id", "is_late_delivery")
        .agg(
            F.count(F.lit(1)).alias("__n"),
            F.sum("review_score").alias("__score"),
            F.count(F.when(F.col("review_score") <= 2, F.lit(1))).alias("__low"),
        )
    )
    totals = per_order.groupBy("is_late_delivery").agg(
        F.count(F.lit(1)).alias("reviewed_orders"),
        F.sum("__n").alias("reviews"),
        F.sum("__score").alias("__score"),
        F.sum("__low").alias("__low"),
    )
    return totals.select(
        "is_late_delivery",
        "reviewed_orders",
        "reviews",
        (F.col("__score") / F.col("reviews")).cast("double").alias("mean_review_score"),
        percent_one_decimal("__low", "reviews").alias("low_score_pct"),
    )
