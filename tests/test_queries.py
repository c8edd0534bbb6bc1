"""Audit, analysis and inspection jobs against their reference SQL."""

from __future__ import annotations

import pytest

from starloom.plans import jobs
from starloom.plans import reference_sql as R

from row_checks import assert_same_rows

CASES = [
    ("audit_customer_ids", R.AUDIT_CUSTOMER_IDS_SQL),
    ("audit_customer_key_spaces", R.AUDIT_CUSTOMER_KEY_SPACES_SQL),
    ("audit_marital_status_domain", R.AUDIT_MARITAL_STATUS_DOMAIN_SQL),
    ("audit_product_ids", R.AUDIT_PRODUCT_IDS_SQL),
    ("audit_product_name_spaces", R.AUDIT_PRODUCT_NAME_SPACES_SQL),
    ("audit_product_cost", R.AUDIT_PRODUCT_COST_SQL),
    ("audit_product_line_domain", R.AUDIT_PRODUCT_LINE_DOMAIN_SQL),
    ("audit_raw_due_dates", R.AUDIT_RAW_DUE_DATES_SQL),
    ("audit_sales_measures", R.AUDIT_SALES_MEASURES_SQL),
    ("audit_birthdates", R.AUDIT_BIRTHDATES_SQL),
    ("audit_gender_domain", R.AUDIT_GENDER_DOMAIN_SQL),
    ("audit_country_domain", R.AUDIT_COUNTRY_DOMAIN_SQL),
    ("audit_maintenance_domain", R.AUDIT_MAINTENANCE_DOMAIN_SQL),
    ("audit_customer_key_unique", R.AUDIT_CUSTOMER_KEY_UNIQUE_SQL),
    ("audit_product_key_unique", R.AUDIT_PRODUCT_KEY_UNIQUE_SQL),
    ("audit_orphan_sales", R.AUDIT_ORPHAN_SALES_SQL),
    ("audit_null_product_ids", R.AUDIT_NULL_PRODUCT_IDS_SQL),
    ("audit_dimension_natural_keys", R.AUDIT_DIMENSION_NATURAL_KEYS_SQL),
    ("quality_report_summary", R.QUALITY_REPORT_SQL),
    ("sales_by_country_category", R.SALES_BY_COUNTRY_CATEGORY_SQL),
    ("monthly_sales_trend", R.MONTHLY_SALES_TREND_SQL),
    ("customer_sales_summary", R.CUSTOMER_SALES_SUMMARY_SQL),
    ("top_customers_by_country", R.TOP_CUSTOMERS_BY_COUNTRY_SQL),
    ("product_sales_ranking", R.PRODUCT_SALES_RANKING_SQL),
    ("sales_by_birth_decade_gender", R.SALES_BY_BIRTH_DECADE_GENDER_SQL),
    ("sales_by_product_line_year", R.SALES_BY_PRODUCT_LINE_YEAR_SQL),
    ("sales_by_customer_segment_month", R.SALES_BY_CUSTOMER_SEGMENT_MONTH_SQL),
    ("shipping_lag_by_month", R.SHIPPING_LAG_BY_MONTH_SQL),
    ("customer_cohort_retention", R.CUSTOMER_COHORT_RETENTION_SQL),
    ("product_cost_history", R.PRODUCT_COST_HISTORY_SQL),
    ("products_in_id_range", R.PRODUCTS_IN_ID_RANGE_SQL),
    ("unmatched_erp_records", R.UNMATCHED_ERP_RECORDS_SQL),
    ("suggest_customers_for_erp_records", R.SUGGEST_CUSTOMERS_FOR_ERP_RECORDS_SQL),
    ("product_validity_conflicts", R.PRODUCT_VALIDITY_CONFLICTS_SQL),
    ("duplicate_sales_lines", R.DUPLICATE_SALES_LINES_SQL),
    ("profile_columns", R.PROFILE_COLUMNS_SQL),
    ("profile_value_counts", R.PROFILE_VALUE_COUNTS_SQL),
    ("customer_rfm_scores", R.CUSTOMER_RFM_SCORES_SQL),
    ("products_bought_together", R.PRODUCTS_BOUGHT_TOGETHER_SQL),
    ("revenue_restatement_by_month", R.REVENUE_RESTATEMENT_BY_MONTH_SQL),
    ("flag_unusual_deliveries", R.FLAG_UNUSUAL_DELIVERIES_SQL),
    ("delivery_value_shifts", R.DELIVERY_VALUE_SHIFTS_SQL),
    ("compare_clean_sales_versions", R.COMPARE_CLEAN_SALES_VERSIONS_SQL),
    ("reconcile_sales_amount", R.RECONCILE_SALES_AMOUNT_SQL),
]

DROP = {"audit_product_date_order": ("dwh_create_date",), "audit_sales_date_order": ("dwh_create_date",),
        "audit_category_spaces": ("dwh_create_date",), "preview_table": ("dwh_create_date",)}
CASES += [
    ("audit_product_date_order", R.AUDIT_PRODUCT_DATE_ORDER_SQL),
    ("audit_sales_date_order", R.AUDIT_SALES_DATE_ORDER_SQL),
    ("audit_category_spaces", R.AUDIT_CATEGORY_SPACES_SQL),
    ("preview_table", R.PREVIEW_TABLE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference(spark, request, name, sql, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(getattr(jobs, name)(spark, path), sql, path, DROP.get(name, ()))


def test_country_domain_is_sorted(spark, sf001):
    got = [r[0] for r in jobs.audit_country_domain(spark, sf001).collect()]
    assert got == sorted(got, key=lambda v: (v is not None, v or ""))
