"""Physical plans: no Python in batch jobs, and the shapes that keep the jobs parallel."""

from __future__ import annotations

import re

import pytest

from quarry.operators import cleaning
from quarry.plans import catalog, transactions, users

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

BATCH_JOBS = [
    transactions.fill_forward,
    transactions.dedup_keep_first,
    transactions.customer_metrics,
    transactions.daily_summary,
    transactions.transaction_insights,
    transactions.cohort_retention,
    transactions.assign_cohorts,
    transactions.trend_summary,
    transactions.outliers_iqr,
    catalog.catalog_staging,
    catalog.multi_platform_titles,
    catalog.top_genres,
    catalog.catalog_validation_report,
    users.user_payload_rejects,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_in_batch_jobs(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_keep_first_limits_before_the_shuffle(spark, sf0001):
    plan = _plan(cleaning.dedup_keep_first(transactions.raw_transactions(spark, sf0001)))
    partial = plan.index("Partial")
    assert "WindowGroupLimit" in plan and plan.rfind("Exchange hashpartitioning") < partial


def test_fill_forward_windows_are_partitioned_by_bucket(spark, sf0001):
    df = cleaning.fill_forward(transactions.raw_transactions(spark, sf0001), bucket_rows=100)
    plan = _plan(df)
    assert "hashpartitioning(_fill_bucket" in plan
    # The only single-partition step is the carry over the per-bucket table, which is broadcast.
    singles = plan.count("SinglePartition")
    assert singles <= 1 and "BroadcastExchange" in plan


def test_catalog_staging_uses_broadcast_joins(spark, sf0001):
    plan = _plan(catalog.catalog_staging(spark, sf0001))
    assert "SortMergeJoin" not in plan
    assert len(re.findall("Broadcast", plan)) >= 2
