"""Whole jobs: the daily transaction job's outputs and the catalog delivery replay."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from quarry.plans import catalog as catalog_plans
from quarry.plans import transactions
from quarry.sources.tables import CATALOG_TITLES_SCHEMA


def _same(a, b):
    return sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_transaction_etl_job_outputs(spark, sf0001, scratch_dir):
    out = f"{scratch_dir}/etl"
    report = transactions.transaction_etl_job(spark, sf0001, out, run_id="run-1")
    rows = {r["check"]: r for r in report.collect()}
    assert rows["overall"]["status"] == "PASS"
    assert {"required_columns", "row_count", "duplicates", "outliers_iqr", "trend_analysis_exists"} <= set(rows)
    assert _same(spark.read.parquet(f"{out}/cleaned"), transactions.transaction_cleaning_job(spark, sf0001))
    assert _same(spark.read.parquet(f"{out}/customer_metrics"), transactions.customer_metrics(spark, sf0001))
    assert _same(spark.read.parquet(f"{out}/cohort_retention"), transactions.cohort_retention(spark, sf0001))
    export = json.loads(spark.read.text(f"{out}/exports/summary_export.json").first()[0])
    assert export["export_metadata"]["run_id"] == "run-1"
    assert set(export) >= {"cohort_analysis", "transaction_insights", "trend_analysis"}
    csv_rows = spark.read.option("header", True).csv(f"{out}/exports/summary.csv").count()
    assert csv_rows == 20
    assert len([f for f in os.listdir(f"{out}/exports/summary.csv") if f.endswith(".csv")]) == 1


def _title(row_id, platform, day, show_id, title):
    return (row_id, platform, day, show_id, "Movie", title, None, None, None, None, "2020", None,
            None, None, None)


def test_delivery_replay_keeps_last_accepted_delivery(spark, scratch_dir):
    d1, d2, d3 = dt.date(2023, 1, 1), dt.date(2023, 2, 1), dt.date(2023, 3, 1)
    rows = [
        _title(1, "netflix", d1, "s1", "First"),
        _title(2, "netflix", d2, "s1", "Second"),
        _title(3, "netflix", d2, "s1", "Second copy"),
        _title(4, "hulu", d3, "h1", "first"),
    ]
    data = f"{scratch_dir}/data"
    spark.createDataFrame(rows, CATALOG_TITLES_SCHEMA).write.parquet(f"{data}/catalog_titles.parquet")
    spark.createDataFrame(
        [("netflix", "Netflix", 1, "n.csv"), ("hulu", "Hulu", 3, "h.csv")],
        "platform string, label string, source_rank int, file_name string",
    ).write.parquet(f"{data}/platforms.parquet")
    out = f"{scratch_dir}/replay"
    unified = catalog_plans.catalog_delivery_replay(spark, data, out)
    got = unified.select("show_id", "title", "in_netflix", "in_hulu").collect()
    assert [tuple(r) for r in got] == [("netflix_s1", "First", True, True)]
    rejected = spark.read.parquet(f"{out}/rejected").collect()
    assert [(r["platform"], r["snapshot_date"]) for r in rejected] == [("netflix", d2)]
    again = catalog_plans.catalog_delivery_replay(spark, data, f"{scratch_dir}/replay2")
    assert _same(again, unified)
    staging = spark.read.parquet(f"{out}/staging").filter(F.col("platform") == "netflix")
    assert [r["show_id"] for r in staging.collect()] == ["netflix_s1"]
