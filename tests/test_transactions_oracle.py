"""Transaction jobs against reference SQL over the sf0.01 tables and the odd tables (nulls, repeated rows and keys)."""

from __future__ import annotations

import pytest

from quarry.plans import transactions as t
from tests.compare import assert_same, duck

CASES = [
    ("raw_validation", t.RAW_VALIDATION_SQL, None),
    ("cleaning_summary", t.CLEANING_SUMMARY_SQL, None),
    ("outlier_summary", t.OUTLIER_SUMMARY_SQL, ["method"]),
    ("completeness_report", t.COMPLETENESS_REPORT_SQL, ["column_name"]),
    ("duplicate_report", t.DUPLICATE_REPORT_SQL, None),
    ("outliers_iqr", t.OUTLIERS_IQR_SQL, ["row_id"]),
    ("outliers_zscore", t.OUTLIERS_ZSCORE_SQL, ["row_id"]),
    ("fill_forward", t.FILL_FORWARD_SQL, ["row_id"]),
    ("fill_mean", t.FILL_MEAN_SQL, ["row_id"]),
    ("dedup_keep_first", t.DEDUP_KEEP_FIRST_SQL, ["row_id"]),
    ("transaction_cleaning_job", t.TRANSACTION_CLEANING_JOB_SQL, ["row_id"]),
    ("customer_metrics", t.CUSTOMER_METRICS_SQL, ["customer_id"]),
    ("time_features", t.TIME_FEATURES_SQL, ["row_id"]),
    ("customer_monthly_metrics", t.CUSTOMER_MONTHLY_METRICS_SQL, ["customer_id", "year", "month"]),
    ("monthly_summary", t.MONTHLY_SUMMARY_SQL, ["year", "month"]),
    ("daily_summary", t.DAILY_SUMMARY_SQL, ["transaction_date"]),
    ("weekday_patterns", t.WEEKDAY_PATTERNS_SQL, ["day_of_week"]),
    ("weekend_analysis", t.WEEKEND_ANALYSIS_SQL, ["is_weekend"]),
    ("monthly_trends", t.MONTHLY_TRENDS_SQL, ["month"]),
    ("type_analysis", t.TYPE_ANALYSIS_SQL, ["transaction_type"]),
    ("transaction_insights", t.TRANSACTION_INSIGHTS_SQL, ["analysis", "group_key", "statistic"]),
    ("assign_cohorts", t.ASSIGN_COHORTS_SQL, ["row_id"]),
    ("cohort_table", t.COHORT_TABLE_SQL, ["cohort_month", "period_number"]),
    ("cohort_retention", t.COHORT_RETENTION_SQL, ["cohort_month", "period_number"]),
    ("cohort_summary", t.COHORT_SUMMARY_SQL, None),
    ("rolling_metrics", t.ROLLING_METRICS_SQL, ["transaction_date"]),
    ("growth_rates", t.GROWTH_RATES_SQL, ["transaction_date"]),
    ("trend_summary", t.TREND_SUMMARY_SQL, ["metric"]),
]

# Cent-rounded means may differ by one cent where the exact value is a half-cent tie.
CENTS = {
    c: 0.01
    for c in (
        "amount_mean",
        "transaction_amount_mean",
        "transaction_amount_std",
        "avg_transaction_per_day",
        "value",
    )
}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, request, folder, name, sql, key):
    data = request.getfixturevalue(folder)
    result = getattr(t, name)(spark, data)
    assert_same(result, duck(data), sql, key, loose=CENTS, max_loose=0)
