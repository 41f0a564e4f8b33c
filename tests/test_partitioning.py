"""Results do not depend on how many partitions the shuffles use."""

from __future__ import annotations

import pytest

from quarry.plans import catalog, transactions

QUERIES = [
    (transactions.transaction_cleaning_job, "row_id"),
    (transactions.customer_metrics, "customer_id"),
    (transactions.daily_summary, "transaction_date"),
    (transactions.rolling_metrics, "transaction_date"),
    (transactions.cohort_retention, None),
    (transactions.assign_cohorts, "row_id"),
    (catalog.catalog_consolidation_job, "show_id"),
    (catalog.multi_platform_titles, "show_id"),
]


@pytest.mark.parametrize("query,key", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_same_result_for_any_shuffle_width(spark, odd_dir, query, key):
    results = []
    for width in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", width)
        try:
            rows = query(spark, odd_dir).collect()
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
        results.append(sorted(tuple(r) for r in rows))
    assert results[0] == results[1]
