"""Catalog jobs run again into one folder, and summary jobs called as a user calls them."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from quarry.config import shared_root
from quarry.plans import catalog, transactions
from quarry.sources.tables import CATALOG_TITLES_SCHEMA

DAY = dt.date(2023, 1, 1)


def _deliver(spark, folder, titles):
    """Write a data folder in which each (platform, show_id, title) is delivered on one day."""
    rows = [
        (i, platform, DAY, show_id, "Movie", title, None, None, None, None, "2020", None, None, None, None)
        for i, (platform, show_id, title) in enumerate(titles)
    ]
    spark.createDataFrame(rows, CATALOG_TITLES_SCHEMA).write.parquet(f"{folder}/catalog_titles.parquet")
    spark.createDataFrame(
        [("netflix", "Netflix", 1, "n.csv"), ("hulu", "Hulu", 3, "h.csv")],
        "platform string, label string, source_rank int, file_name string",
    ).write.parquet(f"{folder}/platforms.parquet")
    return folder


def test_platform_that_is_no_longer_delivered_leaves_no_titles(spark, scratch_dir):
    both = _deliver(spark, f"{scratch_dir}/both", [("netflix", "s1", "One"), ("hulu", "h1", "Two")])
    fewer = _deliver(spark, f"{scratch_dir}/fewer", [("netflix", "s1", "One")])
    out = f"{scratch_dir}/out"
    first = catalog.catalog_consolidation_job(spark, both, out)
    assert {r["show_id"] for r in first.collect()} == {"netflix_s1", "hulu_h1"}
    second = catalog.catalog_consolidation_job(spark, fewer, out)
    assert {r["show_id"] for r in second.collect()} == {"netflix_s1"}


def test_catalog_without_titles_gives_an_empty_result(spark, scratch_dir):
    empty = _deliver(spark, f"{scratch_dir}/empty", [])
    unified = catalog.catalog_consolidation_job(spark, empty, f"{scratch_dir}/out")
    assert unified.count() == 0
    assert {"show_id", "title", "in_netflix", "in_hulu"} <= set(unified.columns)


@pytest.fixture()
def new_york_clock():
    """Python in another time zone than Spark, which stays in UTC."""
    before = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    yield
    if before is None:
        del os.environ["TZ"]
    else:
        os.environ["TZ"] = before
    time.tzset()


def test_run_time_is_kept_to_the_microsecond_in_any_time_zone(spark, sf0001, new_york_clock):
    as_of = dt.datetime(2024, 1, 2, 3, 4, 5, 123456)
    written = transactions.analysis_summary(spark, sf0001, as_of)
    assert written.selectExpr("cast(processing_date as string)").first()[0] == "2024-01-02 03:04:05.123456"


def test_cohort_matrix_holds_the_retention_rows(spark, sf0001):
    retention = transactions.cohort_retention(spark, sf0001)
    matrix = transactions.cohort_matrix(spark, sf0001)
    cohort = matrix.columns[0]
    assert matrix.count() == retention.select(cohort).distinct().count()


@pytest.mark.parametrize(
    "job",
    [
        transactions.export_summary_csv,
        transactions.export_summary_parquet,
        transactions.export_summary_json,
        transactions.summary_validation,
        transactions.quality_report,
        catalog.search_bulk_export,
    ],
)
def test_jobs_that_write_results_return_rows(spark, sf0001, job):
    assert job(spark, sf0001).count() > 0


@pytest.mark.parametrize("lacking", [None, "customer_id", "transaction_amount"])
def test_quality_report_of_a_failing_table_has_every_check(spark, sf0001, scratch_dir, lacking):
    raw = transactions.raw_transactions(spark, sf0001)
    given = raw.drop(lacking) if lacking else raw.limit(0)
    given.write.parquet(f"{scratch_dir}/customer_transactions.parquet")
    report = {r["check"]: r["status"] for r in transactions.quality_report(spark, scratch_dir).collect()}
    whole = {r["check"] for r in transactions.quality_report(spark, sf0001).collect()}
    assert set(report) == whole - {f"completeness:{lacking}"}
    assert report["overall"] == "FAIL"
    assert report["required_columns"] == ("FAIL" if lacking else "PASS")
    assert report["row_count"] == ("PASS" if lacking else "FAIL")


@pytest.mark.parametrize(
    "job, name",
    [
        (transactions.export_summary_csv, "export_summary_csv/summary.csv"),
        (transactions.export_summary_json, "export_summary_json/summary.json"),
        (transactions.transaction_cleaning_job, "transaction_cleaning_job/cleaned"),
    ],
)
def test_second_run_replaces_the_published_files(spark, sf0001, scratch_dir, job, name):
    raw = transactions.raw_transactions(spark, sf0001)
    raw.where("transaction_date < '2023-03-01'").write.parquet(f"{scratch_dir}/customer_transactions.parquet")
    path = f"{shared_root(spark)}/quarry/published/{name}"
    job(spark, sf0001).collect()
    before = set(os.listdir(path))
    rows = sorted(map(str, job(spark, scratch_dir).collect()))
    after = set(os.listdir(path))
    parts = [f for f in after if f.startswith("part-")]
    assert parts and not before & set(parts)
    assert rows != sorted(map(str, job(spark, sf0001).collect()))
