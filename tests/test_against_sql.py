"""Each job equals its DuckDB SQL statement over the same raw tables."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, data_dir

from parcelstar.plans import modeling, reports, tables, warehouse

# (job, SQL statement of its result, whether row order is part of the result)
CASES = {
    "stg_orders": (tables.stg_orders, tables.STG_ORDERS_SQL, False),
    "stg_customers": (tables.stg_customers, tables.STG_CUSTOMERS_SQL, False),
    "stg_products": (tables.stg_products, tables.STG_PRODUCTS_SQL, False),
    "stg_order_items": (tables.stg_order_items, tables.STG_ORDER_ITEMS_SQL, False),
    "stg_order_payments": (tables.stg_order_payments, tables.STG_ORDER_PAYMENTS_SQL, False),
    "stg_sellers": (tables.stg_sellers, tables.STG_SELLERS_SQL, False),
    "stg_categorical": (tables.stg_categorical, tables.STG_CATEGORICAL_SQL, False),
    "stg_geolocation": (tables.stg_geolocation, tables.STG_GEOLOCATION_SQL, False),
    "dim_customers": (tables.dim_customers, tables.DIM_CUSTOMERS_SQL, False),
    "dim_products": (tables.dim_products, tables.DIM_PRODUCTS_SQL, False),
    "dim_time": (tables.dim_time, tables.DIM_TIME_SQL, False),
    "order_item_totals": (tables.order_item_totals, tables.ORDER_ITEM_TOTALS_SQL, False),
    "fact_orders": (tables.fact_orders, tables.FACT_ORDERS_SQL, False),
    "late_delivery_by_state": (reports.late_delivery_by_state, reports.LATE_DELIVERY_BY_STATE_SQL, True),
    "late_delivery_by_state_and_season": (
        reports.late_delivery_by_state_and_season,
        reports.LATE_DELIVERY_BY_STATE_AND_SEASON_SQL,
        False,
    ),
    "late_delivery_by_seller": (reports.late_delivery_by_seller, reports.LATE_DELIVERY_BY_SELLER_SQL, False),
    "late_delivery_by_category": (reports.late_delivery_by_category, reports.LATE_DELIVERY_BY_CATEGORY_SQL, False),
    "late_delivery_by_purchase_month": (
        reports.late_delivery_by_purchase_month,
        reports.LATE_DELIVERY_BY_PURCHASE_MONTH_SQL,
        True,
    ),
    "delivery_delay_by_state": (reports.delivery_delay_by_state, reports.DELIVERY_DELAY_BY_STATE_SQL, False),
    "review_score_by_lateness": (reports.review_score_by_lateness, reports.REVIEW_SCORE_BY_LATENESS_SQL, False),
    "rfm_metrics": (reports.rfm_metrics, reports.RFM_METRICS_SQL, False),
    "rfm_scores": (reports.rfm_scores, reports.RFM_SCORES_SQL, False),
    "rfm_segments": (reports.rfm_segments, reports.RFM_SEGMENTS_SQL, False),
    "rfm_segment_counts": (reports.rfm_segment_counts, reports.RFM_SEGMENT_COUNTS_SQL, True),
    "rfm_segments_by_person": (reports.rfm_segments_by_person, reports.RFM_SEGMENTS_BY_PERSON_SQL, False),
    "rfm_segment_moves": (reports.rfm_segment_moves, reports.RFM_SEGMENT_MOVES_SQL, False),
    "seller_customer_distance": (reports.seller_customer_distance, reports.SELLER_CUSTOMER_DISTANCE_SQL, False),
    "late_delivery_stages": (reports.late_delivery_stages, reports.LATE_DELIVERY_STAGES_SQL, False),
    "distinct_categories": (reports.distinct_categories, reports.DISTINCT_CATEGORIES_SQL, True),
    "distinct_states": (reports.distinct_states, reports.DISTINCT_STATES_SQL, True),
    "order_payment_reconciliation": (
        reports.order_payment_reconciliation,
        reports.ORDER_PAYMENT_RECONCILIATION_SQL,
        False,
    ),
    "untranslated_categories": (reports.untranslated_categories, reports.UNTRANSLATED_CATEGORIES_SQL, False),
    "mart_integrity_report": (reports.mart_integrity_report, reports.MART_INTEGRITY_REPORT_SQL, False),
    "read_raw_parquet": (warehouse.read_raw_parquet, warehouse.READ_RAW_PARQUET_SQL, False),
    "write_raw_parquet": (warehouse.write_raw_parquet, warehouse.WRITE_RAW_PARQUET_SQL, False),
    "register_staging": (warehouse.register_staging, warehouse.REGISTER_STAGING_SQL, False),
    "build_star_schema": (warehouse.build_star_schema, warehouse.BUILD_STAR_SCHEMA_SQL, False),
    "read_mart": (warehouse.read_mart, warehouse.READ_MART_SQL, False),
    "refresh_dashboard_reports": (warehouse.refresh_dashboard_reports, warehouse.REFRESH_DASHBOARD_REPORTS_SQL, False),
    "training_set": (modeling.training_set, modeling.TRAINING_SET_SQL, False),
    "prepare_features": (modeling.prepare_features, modeling.PREPARE_FEATURES_SQL, False),
    "fit_label_encoding": (modeling.fit_label_encoding, modeling.FIT_LABEL_ENCODING_SQL, False),
    "encode_features": (modeling.encode_features, modeling.ENCODE_FEATURES_SQL, False),
    "train_test_split": (modeling.train_test_split, modeling.TRAIN_TEST_SPLIT_SQL, False),
    "serving_categories": (modeling.serving_categories, modeling.SERVING_CATEGORIES_SQL, False),
    "encoder_drift_audit": (modeling.encoder_drift_audit, modeling.ENCODER_DRIFT_AUDIT_SQL, False),
    "regression_metrics": (modeling.regression_metrics, modeling.REGRESSION_METRICS_SQL, False),
    "validate_requests": (modeling.validate_requests, modeling.VALIDATE_REQUESTS_SQL, False),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    job, sql, ordered = CASES[name]
    assert_same_rows(job(spark, folder), folder, sql, ordered=ordered)
