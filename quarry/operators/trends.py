"""Rolling means over the daily series, their row-over-row growth, and a trend summary.

The series has one row per date with data, so its size is bounded by the date span, not by the
number of transactions; ordering it in one window is cheap. Frames count rows, not calendar days:
gaps between dates are skipped. The column names keep their historical form: ``rolling_sum_7d``
is the mean of the daily sums over the last 7 rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.money import as_cents, cents_ratio

DATE = "transaction_date"
WINDOWS = (7, 30, 90)
RECENT_ROWS = 30


def rolling_columns(windows: tuple[int, ...] = WINDOWS) -> list[str]:
    cols = []
    for n in windows:
        cols += [f"rolling_sum_{n}d", f"rolling_avg_amount_{n}d", f"rolling_customer_count_{n}d"]
    return cols


def rolling_metrics(daily: DataFrame, windows: tuple[int, ...] = WINDOWS) -> DataFrame:
    """For each N: trailing means over the current and N-1 earlier rows of amount_sum,
    amount_mean (non-null values only) and customer_count, rounded half to even to the cent."""
    out = daily
    for n in windows:
        w = Window.orderBy(DATE).rowsBetween(-(n - 1), Window.currentRow)
        out = out.withColumns(
            {
                f"rolling_sum_{n}d": cents_ratio(
                    F.sum(as_cents("amount_sum")).over(w), F.count("amount_sum").over(w)
                ),
                f"rolling_avg_amount_{n}d": cents_ratio(
                    F.sum(as_cents("amount_mean")).over(w), F.count("amount_mean").over(w)
                ),
                f"rolling_customer_count_{n}d": cents_ratio(
                    F.sum(F.col("customer_count") * 100).over(w),
                    F.count("customer_count").over(w),
                ),
            }
        )
    return out.select(
        DATE, "amount_sum", "amount_mean", "amount_count", "customer_count", *rolling_columns(windows)
    )


def growth_rates(rolling: DataFrame, windows: tuple[int, ...] = WINDOWS) -> DataFrame:
    """``(value / previous value - 1) * 100`` per rolling column, unrounded; null on the first
    row, from a zero base, or when either value is null."""
    w = Window.orderBy(DATE)
    return rolling.select(
        DATE,
        *[
            ((F.try_divide(F.col(c), F.lag(c).over(w)) - 1) * 100).alias(f"{c}_growth")
            for c in rolling_columns(windows)
        ],
    )


def trend_summary(
    growth: DataFrame, windows: tuple[int, ...] = WINDOWS, recent_rows: int = RECENT_ROWS
) -> DataFrame:
    """Per rolling column: mean growth over the last ``recent_rows`` dates (rounded), direction
    ('increasing' only when that unrounded mean is above 0) and the rounded sample deviation of
    all growth values."""
    metrics = rolling_columns(windows)
    # Rank the dates once on the daily series (one row per date), then unpivot; the per-metric
    # aggregation combines partially, so only nine small groups meet after the shuffle.
    recent = F.row_number().over(Window.orderBy(F.col(DATE).desc()))
    long = (
        growth.withColumn("_recent", recent)
        .unpivot([DATE, "_recent"], [f"{m}_growth" for m in metrics], "_growth_column", "growth")
        .withColumn("metric", F.regexp_replace("_growth_column", "_growth$", ""))
    )
    summary = long.groupBy("metric").agg(
        F.avg(F.when(F.col("_recent") <= recent_rows, F.col("growth"))).alias("_recent_mean"),
        F.stddev_samp("growth").alias("_volatility"),
    )
    return summary.select(
        "metric",
        F.bround("_recent_mean", 2).alias("recent_growth_rate"),
        F.when(F.col("_recent_mean") > 0, F.lit("increasing"))
        .otherwise(F.lit("decreasing"))
        .alias("trend_direction"),
        F.bround("_volatility", 2).alias("volatility"),
    )
