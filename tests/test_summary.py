"""Rolling trends, the merged summary, its exports and its checks on hand-built inputs."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from quarry.operators import summary, trends
from quarry.plans import transactions
from quarry.sources.documents import read_json_document, write_json_document

AS_OF = dt.datetime(2024, 1, 2, 3, 4, 5)


def _daily(spark, sums):
    rows = [(dt.date(2023, 1, 1) + dt.timedelta(days=2 * i), float(s), float(s), 1, 1) for i, s in enumerate(sums)]
    return spark.createDataFrame(
        rows, "transaction_date date, amount_sum double, amount_mean double, amount_count long, customer_count long"
    )


def test_rolling_means_count_rows_not_days(spark):
    rolled = trends.rolling_metrics(_daily(spark, [10, 20, 30, 1000])).orderBy("transaction_date")
    assert [r["rolling_sum_7d"] for r in rolled.collect()] == [10.0, 15.0, 20.0, 265.0]


def test_trend_summary_example(spark):
    growth = trends.growth_rates(_daily(spark, [10, 15, 20, 265]).select(
        "transaction_date", *[F.col("amount_sum").alias(c) for c in trends.rolling_columns()]
    ))
    got = {r["metric"]: r for r in trends.trend_summary(growth).collect()}
    assert len(got) == 9
    r = got["rolling_sum_7d"]
    assert (r["recent_growth_rate"], r["trend_direction"], r["volatility"]) == (436.11, "increasing", 683.25)


def test_growth_from_zero_is_null(spark):
    rolling = _daily(spark, [0, 5, 10]).select(
        "transaction_date", *[F.col("amount_sum").alias(c) for c in trends.rolling_columns()]
    )
    got = [r["rolling_sum_7d_growth"] for r in trends.growth_rates(rolling).orderBy("transaction_date").collect()]
    assert got == [None, None, 100.0]


@pytest.fixture(scope="module")
def written_summary(spark, sf0001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("summary") / "summary.json")
    return transactions.write_summary(spark, sf0001, path, AS_OF), path


def test_summary_sections(written_summary):
    doc, _ = written_summary
    row = doc.first()
    assert row["processing_date"] == AS_OF
    assert set(row["transaction_insights"]) == set(
        ["day_of_week_patterns", "weekend_analysis", "monthly_trends", "transaction_type_analysis"]
    )
    assert set(row["transaction_insights"]["weekend_analysis"]) == {"sum", "mean", "count"}
    assert len(row["trend_analysis"]) == 9
    assert row["pipeline_metadata"]["total_processing_stages"] == 9


def test_flatten_one_level_gives_twenty_rows(written_summary):
    doc, _ = written_summary
    flat = {(r["category"], r["metric"]): r["value"] for r in summary.flatten_one_level(doc).collect()}
    assert len(flat) == 20
    assert ("general", "processing_date") in flat
    insight = json.loads(flat[("transaction_insights", "weekend_analysis")])
    assert set(insight) == {"sum", "mean", "count"}
    assert float(flat[("pipeline_metadata", "data_quality_checks")]) == 3


def test_export_json_roundtrip(spark, written_summary, scratch_dir):
    doc, _ = written_summary
    exported = summary.with_export_metadata(doc, AS_OF, "daily_job", None)
    write_json_document(exported, f"{scratch_dir}/export")
    back = read_json_document(spark, f"{scratch_dir}/export", exported.schema)
    assert back.first() == exported.first()
    assert back.first()["export_metadata"]["run_id"] == "unknown"


def test_flatten_all_levels_distinguishes_case(spark):
    doc = spark.sql("SELECT map('purchase', 1.0D, 'Purchase', 2.0D) AS t, named_struct('a', 1) AS s")
    cols = summary.flatten_all_levels(doc).columns
    assert len(cols) == 3 and len({c.lower() for c in cols}) == 3


def test_missing_section_fails_validation(spark):
    doc = spark.sql("SELECT named_struct('total_cohorts', 1L) AS cohort_analysis, CAST(NULL AS map<string,string>) AS trend_analysis")
    checks = summary.summary_validation(doc)
    assert [(r["check"], r["status"]) for r in checks.collect()] == [
        ("cohort_analysis_exists", "PASS"),
        ("transaction_insights_exists", "FAIL"),
        ("trend_analysis_exists", "FAIL"),
    ]
    with pytest.raises(summary.CheckFailed):
        summary.require_all_pass(checks)
