"""Numbering rows in a global order without pulling them into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order``, which must be a strict total order.

    ``row_number`` over an unpartitioned window sorts every row in one task. Here the rows are
    range-partitioned and sorted by ``order``, stored once with ``checkpoint`` (so both passes below
    see the same partitions), counted per partition, and each row gets its partition's offset plus
    its place inside the partition. Only the per-partition counts are gathered in one place.
    """
    sorted_rows = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    ).checkpoint(eager=True)
    offsets = (
        sorted_rows.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(
                    Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_part", "_first", "_offset")
    )
    numbered = sorted_rows.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_mono") - F.col("_first") + 1).cast("int")
    )
    return numbered.drop("_part", "_mono", "_first", "_offset")


def top_rows(df: DataFrame, order: list[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered from 1. Spark keeps a bounded heap per task."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
