"""Monthly acquisition cohorts and their retention.

A customer's cohort is the month of their earliest dated transaction (every type counts); the
period of a transaction is the number of calendar months from the cohort month to its date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.dates import month_index, month_start
from quarry.operators.joins import MIN_HOT_ROWS, join_splitting_hot_keys

CUSTOMER = "customer_id"
DATE = "transaction_date"


def _dated(cleaned: DataFrame) -> DataFrame:
    return cleaned.filter(F.col(CUSTOMER).isNotNull() & F.col(DATE).isNotNull())


def customer_months(cleaned: DataFrame) -> DataFrame:
    """One row per customer with the sorted distinct months (``month_index``) they were active.

    ``collect_set`` combines on the map side, so even a customer with a third of all rows sends
    at most one short month list per task through the shuffle; the list is bounded by the number
    of months in the data.
    """
    return (
        _dated(cleaned)
        .groupBy(CUSTOMER)
        .agg(F.array_sort(F.collect_set(month_index(DATE))).alias("months"))
    )


def cohort_table(cleaned: DataFrame) -> DataFrame:
    """Distinct active customers per (cohort_month, period_number); empty cells have no row."""
    active = customer_months(cleaned).select(
        F.element_at("months", 1).alias("_cohort"), F.explode("months").alias("_month")
    )
    return (
        active.groupBy("_cohort", "_month")
        .agg(F.count(F.lit(1)).alias("active_customers"))
        .select(
            month_start(F.col("_cohort")).alias("cohort_month"),
            (F.col("_month") - F.col("_cohort")).cast("int").alias("period_number"),
            "active_customers",
        )
    )


def cohort_retention(cleaned: DataFrame) -> DataFrame:
    """Each cohort_table cell with the cohort's size and the unrounded share still active.

    The cohort size is its period-0 count; the window is partitioned by cohort and sees one row
    per period, so it stays small.
    """
    cells = cohort_table(cleaned)
    size = F.max(F.when(F.col("period_number") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return cells.withColumn("cohort_size", size).withColumn(
        "retention_rate", F.col("active_customers") / F.col("cohort_size")
    )


def assign_cohorts(
    cleaned: DataFrame, min_hot_rows: int = MIN_HOT_ROWS, materialize: bool = True
) -> DataFrame:
    """Every dated row with its customer's cohort_month and period_number.

    The per-customer first month is joined back to the rows; customers with very many rows are
    joined by broadcast (see ``join_splitting_hot_keys``) so they do not skew the shuffle join.
    The rows are read by both join branches and by the per-customer aggregation, so with
    ``materialize`` their three needed columns are stored once with ``checkpoint`` rather than
    cleaned three times.
    """
    rows = _dated(cleaned).select("row_id", CUSTOMER, DATE)
    if materialize:
        rows = rows.checkpoint()
    first = rows.groupBy(CUSTOMER).agg(
        F.min(month_index(DATE)).alias("_cohort"), F.count(F.lit(1)).alias("_rows")
    )
    if materialize:
        first = first.checkpoint()
    joined = join_splitting_hot_keys(rows, first, CUSTOMER, "_rows", min_hot_rows=min_hot_rows)
    return joined.select(
        "row_id",
        CUSTOMER,
        DATE,
        month_start(F.col("_cohort")).alias("cohort_month"),
        (month_index(DATE) - F.col("_cohort")).cast("int").alias("period_number"),
    )


def cohort_summary(retention: DataFrame, period: int = 1) -> DataFrame:
    """Number of cohorts and the unweighted mean retention at ``period`` over the cohorts that
    reached it (null when none did)."""
    return retention.agg(
        F.count_distinct("cohort_month").alias("total_cohorts"),
        F.avg(F.when(F.col("period_number") == period, F.col("retention_rate"))).alias(
            "avg_retention_month_1"
        ),
    )


def cohort_matrix(retention: DataFrame) -> DataFrame:
    """Wide form: one row per cohort month, ``active_<p>`` and ``retention_<p>`` per period.

    The periods become columns, so they are read first; they are bounded by the number of
    months in the data.
    """
    periods = sorted(
        r[0] for r in retention.select("period_number").distinct().collect()
    )
    wide = retention.groupBy("cohort_month").pivot("period_number", periods).agg(
        F.first("active_customers").alias("active"), F.first("retention_rate").alias("retention")
    )
    cols = ["cohort_month"]
    for p in periods:
        cols += [F.col(f"{p}_active").alias(f"active_{p}"), F.col(f"{p}_retention").alias(f"retention_{p}")]
    return wide.select(*cols)
