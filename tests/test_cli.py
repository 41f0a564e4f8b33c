"""The command line runs one job over a data folder."""

from __future__ import annotations

from quarry.__main__ import main


def test_usage_without_arguments(capsys):
    assert main([]) == 2
    assert "python -m quarry" in capsys.readouterr().out


def test_runs_a_job_and_writes_parquet(spark, sf0001, scratch_dir):
    assert main(["catalog.merge_stats", sf0001, f"{scratch_dir}/out"]) == 0
    row = spark.read.parquet(f"{scratch_dir}/out").first()
    assert row["total_titles"] > 0
