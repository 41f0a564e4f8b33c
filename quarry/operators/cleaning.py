"""Cleaning operators that depend on row order: forward fill, mean fill and keep-first dedup.

Row order is data here. Each operator takes the name of a unique order column (``row_id`` in the
landed transactions) instead of relying on the physical order of a DataFrame, so the results do not
depend on partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

# Rows per forward-fill bucket, the fewest rows worth a bucket of its own, and the most buckets
# one fill may use. The carry table holds one row per bucket, so the cap bounds what is
# broadcast back.
FILL_BUCKET_ROWS = 1 << 20
FILL_MIN_BUCKET_ROWS = 1 << 14
FILL_MAX_BUCKETS = 1 << 16


def fill_forward(
    df: DataFrame,
    column: str = "merchant",
    order: str = "row_id",
    default: str | None = "Unknown",
    bucket_rows: int = FILL_BUCKET_ROWS,
    max_buckets: int = FILL_MAX_BUCKETS,
    carry_in: str | None = None,
) -> DataFrame:
    """Fill nulls of ``column`` from the nearest earlier non-null value in ``order``.

    The fill runs across all rows, not per group. Nulls before the first non-null value take
    ``carry_in`` (the last value of earlier input, for incremental runs) or else ``default``.

    A single window over all rows would put the whole table in one task. Instead the order column
    is cut into ranges ("buckets") of about ``bucket_rows`` rows; each bucket fills itself with a window
    partitioned by bucket, and the last non-null value of every bucket is carried forward over a small
    per-bucket table (a small multiple of ``max_buckets`` rows at most), which is broadcast back to close the gaps at
    bucket starts.
    """
    stats = df.agg(
        F.min(order).alias("lo"), F.max(order).alias("hi"), F.count(F.lit(1)).alias("n")
    ).first()
    if stats is None or stats["n"] == 0:
        return df
    # Enough buckets to keep every core busy, none smaller than FILL_MIN_BUCKET_ROWS rows
    # unless asked for, and never more than max_buckets.
    cores = df.sparkSession.sparkContext.defaultParallelism
    by_size = math.ceil(stats["n"] / bucket_rows)
    by_cores = min(2 * cores, math.ceil(stats["n"] / FILL_MIN_BUCKET_ROWS))
    buckets = max(1, min(max_buckets, max(by_size, by_cores)))
    staged = _in_buckets(df, order, stats["lo"], stats["hi"], stats["n"], buckets)

    within = F.last(column, ignorenulls=True).over(
        Window.partitionBy("_fill_bucket")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    last_per_bucket = staged.groupBy("_fill_bucket").agg(
        F.max_by(column, F.when(F.col(column).isNotNull(), F.col(order))).alias("_bucket_last")
    )
    carry = last_per_bucket.select(
        "_fill_bucket",
        F.last("_bucket_last", ignorenulls=True)
        .over(
            Window.orderBy("_fill_bucket").rowsBetween(Window.unboundedPreceding, -1)
        )
        .alias("_carry"),
    )

    fallback = F.lit(carry_in) if carry_in is not None else F.lit(default)
    filled = (
        staged.withColumn("_within", within)
        .join(F.broadcast(carry), "_fill_bucket", "left")
        .withColumn(column, F.coalesce(F.col("_within"), F.col("_carry"), fallback))
    )
    return filled.select(*df.columns)


def _in_buckets(df: DataFrame, order: str, lo: int, hi: int, rows: int, buckets: int) -> DataFrame:
    """``df`` with ``_fill_bucket``: ascending ranges of ``order`` that hold about equally many rows.

    Ranges of equal width do if the order column has no large gaps. Otherwise the rows of every range are
    counted, and each range is cut again between its own least and greatest value, by how many rows it
    holds, until none has more than twice its share. That takes one or two counts for a few gaps.
    """
    width = max(1, math.ceil((hi - lo + 1) / buckets))
    placed = df.withColumn("_fill_bucket", F.floor((F.col(order) - F.lit(lo)) / F.lit(width)).cast("long"))
    share = math.ceil(rows / buckets)
    while buckets > 1 and hi - lo + 1 > 2 * rows:
        counts = placed.groupBy("_fill_bucket").agg(
            F.min(order).alias("_least"), F.max(order).alias("_most"), F.count(F.lit(1)).alias("_rows")
        )
        if counts.agg(F.max("_rows")).first()[0] <= 2 * share:
            break
        parts = F.ceil(F.col("_rows") / share)
        so_far = Window.orderBy("_fill_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        cuts = counts.select(
            "_fill_bucket",
            "_least",
            (F.sum(parts).over(so_far) - parts).alias("_before"),
            F.ceil((F.col("_most") - F.col("_least") + 1) / parts).alias("_width"),
        )
        own = F.floor((F.col(order) - F.col("_least")) / F.col("_width"))
        cut = placed.join(F.broadcast(cuts), "_fill_bucket")
        placed = cut.select(*df.columns, (F.col("_before") + own).cast("long").alias("_fill_bucket"))
    return placed


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ("row_id",)) -> list[str]:
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, NumericType) and f.name not in exclude
    ]


def fill_mean(df: DataFrame, order: str = "row_id") -> DataFrame:
    """Fill nulls of every numeric column (except the order column) with its unrounded mean.

    Text columns are left as they are. A column without any value keeps its nulls.
    """
    cols = numeric_columns(df, exclude=(order,))
    if not cols:
        return df
    means = df.agg(*[F.avg(c).alias(c) for c in cols]).first()
    return df.withColumns(
        {
            c: F.coalesce(F.col(c), F.lit(means[c]).cast(df.schema[c].dataType))
            for c in cols
            if means[c] is not None
        }
    )


DEDUP_SUBSET = ("customer_id", "transaction_date", "transaction_amount")


def dedup_keep_first(
    df: DataFrame, subset: tuple[str, ...] = DEDUP_SUBSET, order: str = "row_id"
) -> DataFrame:
    """Keep, among rows equal in ``subset`` (nulls equal to nulls), the row with the least ``order``.

    ``row_number() == 1`` over the key lets Spark insert a partial group limit before the
    shuffle, so repeated keys are thinned on the map side and a hot key does not land whole in
    one task. ``dropDuplicates`` would keep an arbitrary row instead of the first.
    """
    w = Window.partitionBy(*subset).orderBy(F.col(order))
    return (
        df.withColumn("_keep_rank", F.row_number().over(w))
        .filter(F.col("_keep_rank") == 1)
        .drop("_keep_rank")
    )


REQUIRED_COLUMNS = ("transaction_id", "customer_id", "transaction_date", "transaction_amount")


def require_columns(df: DataFrame, required: tuple[str, ...] = REQUIRED_COLUMNS) -> None:
    """Raise ``ValueError`` when a required column is missing or the table has no rows."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    if df.isEmpty():
        raise ValueError("the table has no rows")


def clean_transactions(
    raw: DataFrame,
    subset: tuple[str, ...] = DEDUP_SUBSET,
    order: str = "row_id",
    validate: bool = True,
) -> DataFrame:
    """Validate, fill merchants forward over all rows, then keep the first row per ``subset``."""
    if validate:
        require_columns(raw)
    return dedup_keep_first(fill_forward(raw, "merchant", order), subset, order)


FILL_STRATEGIES = ("forward_fill", "mean_fill")


def fill_missing(df: DataFrame, strategy: str = "forward_fill", order: str = "row_id") -> DataFrame:
    """Missing-value handling by name: 'forward_fill' (merchants, in ``order``) or 'mean_fill'
    (every numeric column). Any other name raises ``ValueError``."""
    if strategy == "forward_fill":
        return fill_forward(df, "merchant", order)
    if strategy == "mean_fill":
        return fill_mean(df, order)
    raise ValueError(f"unknown fill strategy {strategy!r}; expected one of {FILL_STRATEGIES}")
