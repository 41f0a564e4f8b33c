"""Data-quality checks on landed transactions: schema, completeness, repeats and outliers.

The checks report; apart from ``raw_validation`` they never fail a job. ``row_id`` is the order
column of the landed file and is not counted as a data column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.cleaning import REQUIRED_COLUMNS, require_columns
from quarry.operators.quantiles import approx_quantiles, exact_quantiles

COMPLETENESS_THRESHOLD = 0.95
DUPLICATE_THRESHOLD = 0.05
IQR_FACTOR = 1.5
ZSCORE_LIMIT = 3.0


def data_columns(df: DataFrame, order: str = "row_id") -> list[str]:
    return [c for c in df.columns if c != order]


def table_size(raw: DataFrame, order: str = "row_id") -> DataFrame:
    """One row with the number of rows and of data columns."""
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.lit(len(data_columns(raw, order))).cast("int").alias("total_columns"),
    )


def raw_validation(
    raw: DataFrame, required: tuple[str, ...] = REQUIRED_COLUMNS, order: str = "row_id"
) -> DataFrame:
    """One row (total_rows, total_columns, status); raises when a required column is missing or
    the table is empty."""
    require_columns(raw, required)
    return table_size(raw, order).withColumn("status", F.lit("PASS"))


def completeness_report(
    raw: DataFrame, threshold: float = COMPLETENESS_THRESHOLD, order: str = "row_id"
) -> DataFrame:
    """Non-null share of every data column, flagged when strictly below ``threshold``.

    All columns are counted in one aggregation and then unpivoted to one row per column.
    """
    cols = data_columns(raw, order)
    counts = raw.agg(
        F.count(F.lit(1)).alias("_total"), *[F.count(F.col(c)).alias(c) for c in cols]
    )
    long = counts.unpivot("_total", cols, "column_name", "non_null")
    ratio = F.try_divide(F.col("non_null").cast("double"), F.col("_total"))
    return long.select(
        "column_name",
        F.col("non_null").cast("long").alias("non_null"),
        F.col("_total").cast("long").alias("total_rows"),
        ratio.alias("completeness"),
        (ratio >= F.lit(threshold)).alias("passed"),
    )


def duplicate_report(
    raw: DataFrame, threshold: float = DUPLICATE_THRESHOLD, order: str = "row_id"
) -> DataFrame:
    """Rows that repeat an earlier row in every data column (nulls equal), with rate and warning.

    One shuffle: rows are grouped on all data columns with map-side combining, then the group
    counts are summed.
    """
    groups = raw.groupBy(*data_columns(raw, order)).agg(F.count(F.lit(1)).alias("_n"))
    totals = groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_rows"),
        F.count(F.lit(1)).cast("long").alias("_distinct"),
    )
    rate = F.try_divide(F.col("duplicate_rows").cast("double"), F.col("total_rows"))
    return (
        totals.withColumn("duplicate_rows", F.col("total_rows") - F.col("_distinct"))
        .withColumn("duplicate_rate", F.coalesce(rate, F.lit(0.0)))
        .select(
            "total_rows",
            "duplicate_rows",
            "duplicate_rate",
            (F.col("duplicate_rate") > F.lit(threshold)).alias("exceeds"),
        )
    )


def iqr_fences(q1: float, q3: float, factor: float = IQR_FACTOR) -> tuple[float, float]:
    spread = q3 - q1
    return q1 - factor * spread, q3 + factor * spread


def _flag_outside(raw: DataFrame, column: str, order: str, lo: float, hi: float) -> DataFrame:
    amount = F.col(column)
    return raw.filter((amount < F.lit(lo)) | (amount > F.lit(hi))).select(
        order,
        amount.alias(column),
        F.lit(lo).alias("lower_fence"),
        F.lit(hi).alias("upper_fence"),
    )


def _empty_outliers(raw: DataFrame, column: str, order: str, extra: list[str]) -> DataFrame:
    return raw.limit(0).select(
        order, F.col(column), *[F.lit(None).cast("double").alias(e) for e in extra]
    )


def outliers_iqr(
    raw: DataFrame, column: str = "transaction_amount", order: str = "row_id"
) -> DataFrame:
    """Rows whose amount is strictly outside [Q1 - 1.5 IQR, Q3 + 1.5 IQR], with exact quartiles.

    Nothing is removed; null amounts are never flagged.
    """
    q1, q3 = exact_quantiles(raw, column, [0.25, 0.75])
    if q1 is None:
        return _empty_outliers(raw, column, order, ["lower_fence", "upper_fence"])
    lo, hi = iqr_fences(q1, q3)
    return _flag_outside(raw, column, order, lo, hi)


def outliers_iqr_approx(
    raw: DataFrame, column: str = "transaction_amount", order: str = "row_id", accuracy: int = 10000
) -> DataFrame:
    """As ``outliers_iqr`` with sketch quartiles: one pass, for inputs where exactness is not
    worth extra scans. Quartile ranks are within 0.1% of the exact ones."""
    q1, q3 = approx_quantiles(raw, column, [0.25, 0.75], accuracy)
    if q1 is None:
        return _empty_outliers(raw, column, order, ["lower_fence", "upper_fence"])
    lo, hi = iqr_fences(q1, q3)
    return _flag_outside(raw, column, order, lo, hi)


def outliers_zscore(
    raw: DataFrame,
    column: str = "transaction_amount",
    order: str = "row_id",
    limit: float = ZSCORE_LIMIT,
) -> DataFrame:
    """Rows whose amount is more than ``limit`` sample standard deviations from the mean."""
    stats = raw.agg(F.avg(column).alias("mean"), F.stddev_samp(column).alias("std")).first()
    mean, std = stats["mean"], stats["std"]
    if mean is None or std is None or std == 0:
        return _empty_outliers(raw, column, order, ["z_score"])
    z = F.abs(F.col(column) - F.lit(mean)) / F.lit(std)
    return raw.select(order, F.col(column), z.alias("z_score")).filter(F.col("z_score") > limit)


def outlier_rate(outliers: DataFrame, raw: DataFrame, column: str = "transaction_amount") -> float:
    """Flagged rows over the number of non-null amounts (0 when there are none)."""
    flagged = outliers.count()
    values = raw.filter(F.col(column).isNotNull()).count()
    return flagged / values if values else 0.0


OUTLIER_METHODS = ("iqr", "zscore", "iqr_approx")


def detect_outliers(
    raw: DataFrame, method: str = "iqr", column: str = "transaction_amount", order: str = "row_id"
) -> DataFrame:
    """Outlier rows by method name: 'iqr', 'zscore' or 'iqr_approx'. Any other name raises
    ``ValueError``."""
    if method == "iqr":
        return outliers_iqr(raw, column, order)
    if method == "zscore":
        return outliers_zscore(raw, column, order)
    if method == "iqr_approx":
        return outliers_iqr_approx(raw, column, order)
    raise ValueError(f"unknown outlier method {method!r}; expected one of {OUTLIER_METHODS}")
