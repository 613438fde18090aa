"""Report jobs over a root of raw tables: delivery rates, RFM, option lists, data quality.

Each job takes ``(spark, root)`` and returns a lazy DataFrame.  RFM jobs use
``DATA_AS_OF``, the day after the last purchase in the exports, so that reruns
over the same data give the same recency values; the operators in
``parcelstar.operators.reports`` take any ``as_of`` (today by default).
``*_SQL`` constants state each report in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from parcelstar.operators import logistics, quality
from parcelstar.operators import reports as ops
from parcelstar.plans.star import Star, star_sql

DATA_AS_OF = dt.date(2018, 10, 1)
QUARTERS = tuple(dt.date(2017 + n // 4, n % 4 * 3 + 1, 1) for n in range(8))


def late_delivery_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Late-delivery rate per customer state, worst first."""
    s = Star(spark, root)
    return ops.late_delivery_by_state(s.fact_orders, s.dim_customers)


def late_delivery_by_state_and_season(spark: SparkSession, root: str) -> DataFrame:
    """Late-delivery rate per customer state and peak/off-peak purchase season."""
    s = Star(spark, root)
    return ops.late_delivery_by_state_and_season(s.fact_orders, s.dim_customers, s.dim_time)


def late_delivery_by_seller(spark: SparkSession, root: str) -> DataFrame:
    """Late-delivery rate per seller over the orders holding its lines."""
    s = Star(spark, root)
    return ops.late_delivery_by_seller(s.fact_orders, s.stg_order_items, s.stg_sellers)


def late_delivery_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Late-delivery rate per category of the order's first product."""
    s = Star(spark, root)
    return ops.late_delivery_by_category(s.fact_orders, s.dim_products)


def rfm_metrics(spark: SparkSession, root: str, as_of: dt.date = DATA_AS_OF) -> DataFrame:
    """Recency on the day ``as_of``, frequency and spend per customer id."""
    return ops.rfm_metrics(Star(spark, root).fact_orders, as_of)


def rfm_scores(spark: SparkSession, root: str, as_of: dt.date = DATA_AS_OF) -> DataFrame:
    """Quartile scores per customer id."""
    return ops.rfm_scores(rfm_metrics(spark, root, as_of))


def rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    """RFM segment per customer id; it needs no spend, so order lines are not read."""
    metrics = rfm_metrics(spark, root).drop("monetary")
    return ops.rfm_segments(ops.rfm_scores(metrics, scores=("r_score", "f_score")))


def rfm_segment_counts(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids per RFM segment, largest first."""
    return ops.rfm_segment_counts(rfm_segments(spark, root))


def rfm_segment_moves(spark: SparkSession, root: str, snapshots: tuple[dt.date, ...] = QUARTERS) -> DataFrame:
    """Customer ids that moved between RFM segments from one quarter to the next."""
    return ops.rfm_segment_moves(Star(spark, root).fact_orders, snapshots)


def rfm_segments_by_person(spark: SparkSession, root: str, as_of: dt.date = DATA_AS_OF) -> DataFrame:
    """RFM metrics, scores and segment per person (``customer_unique_id``)."""
    s = Star(spark, root)
    key = "customer_unique_id"
    per_order = s.fact_orders.select("customer_id", "date_id", "total_price").join(
        s.dim_customers.select("customer_id", key), "customer_id", "inner"
    )
    scores = ops.rfm_scores(ops.rfm_metrics(per_order, as_of, key=key), key=key)
    return scores.withColumn("segment", ops.segment_of())


def distinct_categories(spark: SparkSession, root: str) -> DataFrame:
    """Sorted category names offered by the prediction form."""
    return ops.distinct_categories(Star(spark, root).dim_products)


def distinct_states(spark: SparkSession, root: str) -> DataFrame:
    """Sorted customer states offered by the prediction form."""
    return ops.distinct_states(Star(spark, root).dim_customers)


def approx_delivery_days_quantiles_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per state."""
    s = Star(spark, root)
    return ops.approx_delivery_days_quantiles_by_state(s.fact_orders, s.dim_customers)


def approx_distinct_buyers_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct people buying per state."""
    s = Star(spark, root)
    return ops.approx_distinct_buyers_by_state(s.fact_orders, s.dim_customers)


def late_delivery_by_purchase_month(spark: SparkSession, root: str) -> DataFrame:
    """Late-delivery rate per purchase month, in month order."""
    return ops.late_delivery_by_purchase_month(Star(spark, root).fact_orders)


def delivery_delay_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Days between delivery and estimate per customer state."""
    s = Star(spark, root)
    return ops.delivery_delay_by_state(s.stg_orders, s.dim_customers)


def review_score_by_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Review scores of delivered orders, split by whether they arrived late."""
    s = Star(spark, root)
    return ops.review_score_by_lateness(s.fact_orders, s.raw.order_reviews)


def seller_customer_distance(spark: SparkSession, root: str) -> DataFrame:
    """Distance between the seller's and the customer's zip centroids per delivered order."""
    s = Star(spark, root)
    return logistics.seller_customer_distance(
        s.stg_orders, s.stg_order_items, s.dim_customers, s.stg_sellers, s.stg_geolocation
    )


def late_delivery_stages(spark: SparkSession, root: str) -> DataFrame:
    """Days of approval, handling and transit of every late order."""
    s = Star(spark, root)
    return logistics.late_delivery_stages(s.stg_orders, s.raw.order_items)


def order_payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per order, payments against price plus freight."""
    s = Star(spark, root)
    return quality.order_payment_reconciliation(s.stg_order_items, s.stg_order_payments)


def untranslated_categories(spark: SparkSession, root: str) -> DataFrame:
    """Raw categories without an exact translation, with product counts."""
    s = Star(spark, root)
    return quality.untranslated_categories(s.raw.products, s.raw.product_category_name_translation)


def mart_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Key, referential and completeness checks on the marts."""
    s = Star(spark, root)
    return quality.mart_integrity_report(s.dim_customers, s.dim_products, s.dim_time, s.fact_orders)


_LATE_PCT = "CAST((2000 * late_orders + total_orders) // (2 * total_orders) AS DOUBLE) / 10"


def _late_rate_sql(source: str, keys: str) -> str:
    return f"""
        SELECT {keys}, total_orders, late_orders, {_LATE_PCT} AS late_pct
        FROM (SELECT {keys}, count(*) AS total_orders,
                     CAST(sum(CASE WHEN is_late_delivery THEN 1 END) AS BIGINT) AS late_orders
              FROM {source} GROUP BY {keys}) AS g"""


LATE_DELIVERY_BY_STATE_SQL = star_sql(
    _late_rate_sql(
        "(SELECT c.customer_state, f.is_late_delivery FROM fact_orders f "
        "JOIN dim_customers c ON f.customer_id = c.customer_id) AS j",
        "customer_state",
    )
    + "\nORDER BY late_pct DESC NULLS LAST, customer_state ASC NULLS LAST"
)

LATE_DELIVERY_BY_STATE_AND_SEASON_SQL = star_sql(
    _late_rate_sql(
        "(SELECT c.customer_state, t.is_peak_season, f.is_late_delivery FROM fact_orders f "
        "JOIN dim_customers c ON f.customer_id = c.customer_id JOIN dim_time t ON f.date_id = t.date_id) AS j",
        "customer_state, is_peak_season",
    )
)

LATE_DELIVERY_BY_CATEGORY_SQL = star_sql(
    _late_rate_sql(
        "(SELECT p.category_name, f.is_late_delivery FROM fact_orders f "
        "JOIN dim_products p ON f.product_id = p.product_id) AS j",
        "category_name",
    )
)

LATE_DELIVERY_BY_PURCHASE_MONTH_SQL = star_sql(
    _late_rate_sql(
        "(SELECT strftime(date_id, '%Y-%m') AS purchase_month, is_late_delivery FROM fact_orders) AS j",
        "purchase_month",
    )
    + "\nORDER BY purchase_month"
)

DELIVERY_DELAY_BY_STATE_SQL = star_sql(
    """
    SELECT c.customer_state, count(*) AS orders,
           CAST(sum(d.delay) AS DOUBLE) / count(d.delay) AS mean_delay_days,
           max(d.delay) AS max_delay_days,
           count(CASE WHEN f.is_late_delivery THEN 1 END) AS late_orders
    FROM fact_orders f
    JOIN (SELECT order_id, date_diff('day', CAST(order_estimated_delivery_date AS DATE),
                                     CAST(order_delivered_customer_date AS DATE)) AS delay
          FROM stg_orders WHERE order_estimated_delivery_date IS NOT NULL) AS d ON f.order_id = d.order_id
    JOIN dim_customers c ON f.customer_id = c.customer_id
    GROUP BY c.customer_state"""
)

REVIEW_SCORE_BY_LATENESS_SQL = star_sql(
    """
    SELECT is_late_delivery, count(*) AS reviewed_orders, sum(n) AS reviews,
           CAST(sum(score) AS DOUBLE) / sum(n) AS mean_review_score,
           CAST((2000 * sum(low) + sum(n)) // (2 * sum(n)) AS DOUBLE) / 10 AS low_score_pct
    FROM (SELECT r.order_id, f.is_late_delivery, count(*) AS n, sum(r.review_score) AS score,
                 count(CASE WHEN r.review_score <= 2 THEN 1 END) AS low
          FROM (SELECT DISTINCT ON (order_id, review_id) order_id, review_id, review_score FROM order_reviews) AS r
          JOIN fact_orders f ON r.order_id = f.order_id
          GROUP BY r.order_id, f.is_late_delivery) AS per_order
    GROUP BY is_late_delivery"""
)

LATE_DELIVERY_BY_SELLER_SQL = star_sql(
    f"""
    SELECT r.seller_id, s.state AS seller_state, r.total_orders, r.late_orders, r.late_pct
    FROM ({_late_rate_sql(
        "(SELECT DISTINCT i.order_id, i.seller_id, f.is_late_delivery FROM stg_order_items i "
        "JOIN fact_orders f ON i.order_id = f.order_id) AS j",
        "seller_id",
    )}) AS r
    LEFT JOIN stg_sellers s ON r.seller_id = s.seller_id"""
)

_RFM_CTES = {
    "rfm_metrics": f"""
        SELECT customer_id, date_diff('day', max(date_id), DATE '{DATA_AS_OF.isoformat()}') AS recency,
               count(*) AS frequency,
               CAST(sum(CAST(total_price AS DECIMAL(18,2))) AS DOUBLE) AS monetary
        FROM fact_orders GROUP BY customer_id""",
    "rfm_scores": """
        SELECT customer_id, recency, frequency, monetary,
               ntile(4) OVER (ORDER BY recency DESC, customer_id ASC) AS r_score,
               ntile(4) OVER (ORDER BY frequency ASC, customer_id ASC) AS f_score,
               ntile(4) OVER (ORDER BY monetary ASC NULLS LAST, customer_id ASC) AS m_score
        FROM rfm_metrics""",
    "rfm_segments": """
        SELECT customer_id, r_score, f_score,
               CASE WHEN r_score = 4 AND f_score >= 3 THEN 'Champions'
                    WHEN r_score >= 3 AND f_score >= 2 THEN 'Loyal'
                    WHEN r_score >= 3 AND f_score = 1 THEN 'New Customers'
                    WHEN r_score = 2 THEN 'At Risk'
                    ELSE 'Lost' END AS segment
        FROM rfm_scores""",
}

RFM_METRICS_SQL = star_sql("SELECT * FROM rfm_metrics", _RFM_CTES)
RFM_SCORES_SQL = star_sql("SELECT * FROM rfm_scores", _RFM_CTES)
RFM_SEGMENTS_SQL = star_sql("SELECT * FROM rfm_segments", _RFM_CTES)
RFM_SEGMENT_COUNTS_SQL = star_sql(
    "SELECT segment, count(*) AS customer_count FROM rfm_segments GROUP BY segment "
    "ORDER BY customer_count DESC, segment ASC",
    _RFM_CTES,
)

RFM_SEGMENTS_BY_PERSON_SQL = star_sql(
    f"""
    SELECT customer_unique_id, recency, frequency, monetary, r_score, f_score, m_score,
           CASE WHEN r_score = 4 AND f_score >= 3 THEN 'Champions'
                WHEN r_score >= 3 AND f_score >= 2 THEN 'Loyal'
                WHEN r_score >= 3 AND f_score = 1 THEN 'New Customers'
                WHEN r_score = 2 THEN 'At Risk'
                ELSE 'Lost' END AS segment
    FROM (
        SELECT *, ntile(4) OVER (ORDER BY recency DESC, customer_unique_id ASC) AS r_score,
                  ntile(4) OVER (ORDER BY frequency ASC, customer_unique_id ASC) AS f_score,
                  ntile(4) OVER (ORDER BY monetary ASC NULLS LAST, customer_unique_id ASC) AS m_score
        FROM (
            SELECT c.customer_unique_id,
                   date_diff('day', max(f.date_id), DATE '{DATA_AS_OF.isoformat()}') AS recency,
                   count(*) AS frequency,
                   CAST(sum(CAST(f.total_price AS DECIMAL(18,2))) AS DOUBLE) AS monetary
            FROM fact_orders f JOIN dim_customers c ON f.customer_id = c.customer_id
            GROUP BY c.customer_unique_id) AS m) AS s"""
)

RFM_SEGMENT_MOVES_SQL = star_sql(
    """
    SELECT as_of, from_segment, to_segment, count(*) AS customers
    FROM (SELECT as_of, segment AS to_segment,
                 coalesce(lag(segment) OVER (PARTITION BY customer_id ORDER BY as_of), 'none') AS from_segment
          FROM snapshot_segments) AS m
    GROUP BY ALL""",
    {
        "snapshot_scores": """
        SELECT as_of, customer_id,
               ntile(4) OVER (PARTITION BY as_of ORDER BY latest ASC, customer_id ASC) AS r_score,
               ntile(4) OVER (PARTITION BY as_of ORDER BY frequency ASC, customer_id ASC) AS f_score
        FROM (SELECT s.as_of, f.customer_id, max(f.date_id) AS latest, count(*) AS frequency
              FROM fact_orders f
              JOIN (SELECT CAST(d AS DATE) AS as_of
                    FROM generate_series(DATE '2017-01-01', DATE '2018-10-01', INTERVAL 3 MONTH) AS q(d)) AS s
                ON f.date_id < s.as_of
              GROUP BY ALL) AS m""",
        "snapshot_segments": _RFM_CTES["rfm_segments"]
        .replace("customer_id, r_score, f_score", "as_of, customer_id")
        .replace("rfm_scores", "snapshot_scores"),
    },
)

SELLER_CUSTOMER_DISTANCE_SQL = star_sql(
    """
    SELECT f.order_id, l.seller_id,
           2 * 6371.0 * asin(sqrt(CASE WHEN share > 1 THEN 1 ELSE share END)) AS distance_km
    FROM fact_orders f
    LEFT JOIN (SELECT order_id, arg_min(seller_id, struct_pack(i := order_item_id, p := product_id)) AS seller_id
               FROM stg_order_items GROUP BY order_id) AS l ON f.order_id = l.order_id
    LEFT JOIN (SELECT s.seller_id, g.lat, g.lng FROM stg_sellers s JOIN stg_geolocation g ON s.zip_code = g.zip_code)
        AS s ON l.seller_id = s.seller_id
    LEFT JOIN dim_customers c ON f.customer_id = c.customer_id
    LEFT JOIN LATERAL (SELECT sin(radians(c.lat - s.lat) / 2) ** 2 + cos(radians(s.lat)) * cos(radians(c.lat))
                              * sin(radians(c.lng - s.lng) / 2) ** 2 AS share) AS h ON true"""
)

LATE_DELIVERY_STAGES_SQL = star_sql(
    """
    SELECT f.order_id,
           date_diff('day', CAST(o.order_estimated_delivery_date AS DATE), CAST(o.order_delivered_customer_date AS DATE))
               AS days_late,
           date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_approved_at AS DATE)) AS approval_days,
           date_diff('day', CAST(o.order_approved_at AS DATE), CAST(o.order_delivered_carrier_date AS DATE))
               AS handling_days,
           date_diff('day', CAST(o.order_delivered_carrier_date AS DATE), CAST(o.order_delivered_customer_date AS DATE))
               AS transit_days,
           CAST(o.order_delivered_carrier_date AS TIMESTAMP) > i.latest_limit AS handed_over_late
    FROM fact_orders f JOIN stg_orders o ON f.order_id = o.order_id
    LEFT JOIN (SELECT order_id, max(CAST(shipping_limit_date AS TIMESTAMP)) AS latest_limit
               FROM order_items GROUP BY order_id) AS i ON f.order_id = i.order_id
    WHERE f.is_late_delivery"""
)

DISTINCT_CATEGORIES_SQL = star_sql(
    "SELECT DISTINCT category_name FROM dim_products WHERE category_name IS NOT NULL ORDER BY category_name"
)
DISTINCT_STATES_SQL = star_sql(
    "SELECT DISTINCT customer_state FROM dim_customers WHERE customer_state IS NOT NULL ORDER BY customer_state"
)

ORDER_PAYMENT_RECONCILIATION_SQL = star_sql(
    """
    SELECT coalesce(i.order_id, p.order_id) AS order_id,
           CAST(i.items AS DOUBLE) AS items_total, CAST(p.paid AS DOUBLE) AS paid_total,
           coalesce(p.n, 0) AS payment_rows,
           coalesce(i.items = p.paid, false) AS is_match
    FROM (SELECT order_id, sum(CAST(price AS DECIMAL(18,2)) + CAST(freight_value AS DECIMAL(18,2))) AS items
          FROM stg_order_items GROUP BY order_id) AS i
    FULL OUTER JOIN (SELECT order_id, sum(CAST(payment_value AS DECIMAL(18,2))) AS paid, count(*) AS n
                     FROM stg_order_payments GROUP BY order_id) AS p
    ON i.order_id = p.order_id"""
)

UNTRANSLATED_CATEGORIES_SQL = """
    SELECT p.product_category_name, count(*) AS products
    FROM products p
    WHERE p.product_category_name IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM product_category_name_translation t
                      WHERE t.product_category_name = p.product_category_name)
    GROUP BY p.product_category_name"""

MART_INTEGRITY_REPORT_SQL = star_sql(
    """
    SELECT 'dim_customers_duplicate_key' AS check_name,
           count(*) - count(DISTINCT customer_id) AS violations FROM dim_customers
    UNION ALL SELECT 'dim_products_duplicate_key', count(*) - count(DISTINCT product_id) FROM dim_products
    UNION ALL SELECT 'dim_time_duplicate_key', count(*) - count(DISTINCT date_id) FROM dim_time
    UNION ALL SELECT 'fact_orders_duplicate_key', count(*) - count(DISTINCT order_id) FROM fact_orders
    UNION ALL SELECT 'fact_orders_unknown_customer', count(*) FROM fact_orders f
        WHERE NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_id = f.customer_id)
    UNION ALL SELECT 'fact_orders_unknown_product', count(*) FROM fact_orders f
        WHERE f.product_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_id = f.product_id)
    UNION ALL SELECT 'fact_orders_without_items', count(*) FROM fact_orders WHERE product_id IS NULL
    UNION ALL SELECT 'fact_orders_outside_calendar', count(*) FROM fact_orders f
        WHERE NOT EXISTS (SELECT 1 FROM dim_time t WHERE t.date_id = f.date_id)
    UNION ALL SELECT 'dim_customers_without_coordinates', count(*) FROM dim_customers WHERE lat IS NULL"""
)
