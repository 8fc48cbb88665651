"""Every query with a reference SQL statement returns the same rows as DuckDB.

The statements are written the plain way (real fan-out joins, whole-table window
ranks), so they check the distributed plans independently. The ``odd`` tables hold
nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from basketlens.plans import from_folder as q
from basketlens.plans import reference_sql as sql
from tests.conftest import data_dir
from tests.support import assert_same_rows, duck

CASES = {
    "clean_customers": sql.CLEAN_CUSTOMERS,
    "clean_products": sql.CLEAN_PRODUCTS,
    "clean_orders": sql.CLEAN_ORDERS,
    "clean_reviews": sql.CLEAN_REVIEWS,
    "rejected_customers": sql.REJECTED_CUSTOMERS,
    "rejected_products": sql.REJECTED_PRODUCTS,
    "rejected_orders": sql.REJECTED_ORDERS,
    "rejected_reviews": sql.REJECTED_REVIEWS,
    "clean_dataset": sql.CLEANED_PROFILE,
    "dataset_profile": sql.RAW_PROFILE,
    "distinct_rows": sql.DISTINCT_ORDER_ROWS,
    "normalize_gender": sql.NORMALIZED_GENDER,
    "normalize_delivered": sql.NORMALIZED_DELIVERED,
    "normalize_payment_method": sql.NORMALIZED_PAYMENT,
    "strip_review_text": sql.STRIPPED_REVIEW_TEXT,
    "round_money": sql.ROUNDED_MONEY,
    "fill_defaults": sql.FILLED_DEFAULTS,
    "impute_mean_order_value": sql.MEAN_IMPUTED_ORDER_VALUE,
    "impute_median_age": sql.MEDIAN_IMPUTED_AGE,
    "filter_rating_range": sql.RATINGS_IN_RANGE,
    "parse_order_dates": sql.PARSED_ORDER_DATES,
    "age_groups": sql.CUSTOMER_AGE_GROUPS,
    "rfm_segmentation": sql.RFM_SEGMENTATION,
    "rfm_segmentation_vip_first": sql.RFM_SEGMENTATION_VIP_FIRST,
    "top_categories": sql.TOP_CATEGORIES,
    "demographics_detailed": sql.DEMOGRAPHICS_DETAILED,
    "demographics_summary": sql.DEMOGRAPHICS_SUMMARY,
    "loyalty_levels": sql.LOYALTY_LEVELS,
    "rating_insights": sql.RATING_INSIGHTS,
    "customer_ltv": sql.CUSTOMER_LTV,
    "churn_status": sql.CHURN_STATUS,
    "customer_order_facts": sql.CUSTOMER_ORDER_FACTS,
    "vip_threshold": sql.VIP_THRESHOLD,
    "monetary_rank": sql.MONETARY_RANK,
    "shopper_spend": sql.SHOPPER_SPEND,
    "review_order_pairs": sql.REVIEW_ORDER_PAIRS,
    "rating_review_counts": sql.RATING_REVIEW_COUNTS,
    "unknown_customer_orders": sql.UNKNOWN_CUSTOMER_ORDERS,
    "customer_summary": sql.CUSTOMER_SUMMARY,
    "conflicting_order_ids": sql.CONFLICTING_ORDER_IDS,
    "monthly_category_revenue": sql.MONTHLY_CATEGORY_REVENUE,
    "payment_delivery_mix": sql.PAYMENT_DELIVERY_MIX,
    "repeat_purchase_interval": sql.REPEAT_PURCHASE_INTERVAL,
    "segment_migration": sql.SEGMENT_MIGRATION,
    "cohort_retention": sql.COHORT_RETENTION,
    "category_performance": sql.CATEGORY_PERFORMANCE,
    "review_words": sql.REVIEW_WORDS,
    "product_review_summary": sql.PRODUCT_REVIEW_SUMMARY,
    "revenue_restatements": sql.REVENUE_RESTATEMENTS,
}


@pytest.fixture(scope="module")
def odd_duck():
    return duck(data_dir("odd"))


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, odd_duck, name):
    folder = data_dir("odd")
    got = getattr(q, name)(spark, folder).toPandas()
    want = odd_duck.execute(CASES[name]).fetchdf()
    assert_same_rows(got, want)


JOB_CASES = {
    "clean_and_save": sql.CLEANED_PROFILE,
    "save_dataset": sql.SAVED_TABLE_ROUND_TRIP,
    "run_all_reports": sql.REPORT_ROW_COUNTS,
    "resume_reports": sql.REPORT_ROW_COUNTS,
    "scan_table": sql.CLEAN_ORDERS,
    "reprocess_rejected_orders": sql.RECOVERED_ORDERS,
    "publish_dashboard_orders": sql.DASHBOARD_ORDERS,
    "resolve_customers": sql.RESOLVED_CUSTOMERS,
}


@pytest.mark.parametrize("name", sorted(JOB_CASES))
def test_job_matches_reference_sql(spark, odd_duck, out_dir, name):
    spark.conf.set("spark.basketlens.output.dir", out_dir)
    got = getattr(q, name)(spark, data_dir("odd")).toPandas()
    want = odd_duck.execute(JOB_CASES[name]).fetchdf()
    assert_same_rows(got, want)
