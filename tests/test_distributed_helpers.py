"""Distributed numbering and the hot-key join against their plain equivalents."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.operators.joins import join_splitting_hot_keys
from quarry.operators.ordering import number_rows


def test_number_rows_matches_row_number(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 37).alias("a"), (F.col("id") * 7919 % 5000).alias("b")
    ).repartition(7)
    order = [F.col("a").desc(), F.col("b").asc()]
    got = {(r["a"], r["b"]): r["position"] for r in number_rows(df, order).collect()}
    want = {
        (r["a"], r["b"]): r["p"]
        for r in df.withColumn("p", F.row_number().over(Window.orderBy(*order))).collect()
    }
    assert got == want


def test_hot_key_join_equals_plain_join(spark):
    # One key holds a third of the rows.
    large = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 50).cast("string")).alias("k"),
        F.col("id"),
    )
    per_key = large.groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first"))
    got = join_splitting_hot_keys(large, per_key.select("k", "n", "first"), "k", "n", min_hot_rows=100)
    want = large.join(per_key.drop("n"), "k")
    assert sorted(map(tuple, got.select("k", "id", "first").collect())) == sorted(
        map(tuple, want.select("k", "id", "first").collect())
    )
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_many_heavy_keys_take_one_broadcast(spark):
    # Every key is heavy, but only those above their share of the rows are broadcast.
    large = spark.range(0, 4000).select((F.sqrt(F.col("id")).cast("int")).alias("k"), "id")
    per_key = large.groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first"))
    got = join_splitting_hot_keys(large, per_key, "k", "n", min_hot_rows=1, broadcast_keys=40)
    assert sorted(map(tuple, got.select("k", "id", "first").collect())) == sorted(
        map(tuple, large.join(per_key, "k").select("k", "id", "first").collect())
    )
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("strategy=broadcast") == 2  # one to join them, one to leave them out of the rest
    assert per_key.where(F.col("n") >= 4000 / 40).count() <= 40
