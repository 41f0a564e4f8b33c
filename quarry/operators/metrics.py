"""Spending metrics of cleaned transactions: per customer, per period and per calendar group.

Sums are exact decimal sums; means are rounded half to even to the cent from integer cents
(see ``quarry.functions.money``), so results do not depend on how rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.dates import date_parts, year_month_text
from quarry.functions.money import MONEY, as_cents, cents_ratio, cents_sum, money_mean, money_sum

AMOUNT = "transaction_amount"
DATE = "transaction_date"
CUSTOMER = "customer_id"
TYPE = "transaction_type"
DEFAULT_TYPE = "purchase"


def amount_measures(amount: str = AMOUNT) -> list[Column]:
    """amount_sum (exact, 0 if none), amount_mean (cents, half even), amount_count."""
    return [
        money_sum(amount).alias("amount_sum"),
        money_mean(amount).alias("amount_mean"),
        F.count(F.col(amount)).alias("amount_count"),
    ]


def customer_metrics(cleaned: DataFrame) -> DataFrame:
    """Per customer: amount sum, mean, count and sample deviation, first and last date, the most
    frequent type, days between first and last date, and transactions per active day.

    One hash aggregation; every measure combines partially on the map side, so a customer with a
    large share of the rows is reduced before the shuffle.
    """
    per_customer = cleaned.filter(F.col(CUSTOMER).isNotNull()).groupBy(CUSTOMER).agg(
        money_sum(AMOUNT).alias("transaction_amount_sum"),
        cents_sum(AMOUNT).alias("_cents"),
        F.count(F.col(AMOUNT)).alias("transaction_amount_count"),
        F.bround(F.stddev_samp(AMOUNT), 2).alias("transaction_amount_std"),
        F.min(DATE).alias("transaction_date_min"),
        F.max(DATE).alias("transaction_date_max"),
        F.coalesce(F.mode(TYPE, True), F.lit(DEFAULT_TYPE)).alias("transaction_type_mode"),
    )
    days = F.datediff("transaction_date_max", "transaction_date_min")
    return per_customer.select(
        CUSTOMER,
        "transaction_amount_sum",
        cents_ratio(F.col("_cents"), F.col("transaction_amount_count")).alias(
            "transaction_amount_mean"
        ),
        "transaction_amount_count",
        "transaction_amount_std",
        "transaction_date_min",
        "transaction_date_max",
        "transaction_type_mode",
        days.alias("days_active"),
        F.when(
            days.isNotNull(),
            cents_ratio(F.col("transaction_amount_count") * 100, F.greatest(days, F.lit(1))),
        ).alias("avg_transaction_per_day"),
    )


def customer_monthly_metrics(cleaned: DataFrame) -> DataFrame:
    """Per customer and calendar month of the non-null dates: amount sum, mean and count, and
    the number of distinct days with a transaction. One map-side combined aggregation."""
    return (
        cleaned.filter(F.col(CUSTOMER).isNotNull() & F.col(DATE).isNotNull())
        .groupBy(CUSTOMER, F.year(DATE).alias("year"), F.month(DATE).alias("month"))
        .agg(*amount_measures(), F.count_distinct(DATE).alias("active_days"))
    )


def time_features(cleaned: DataFrame, keep: tuple[str, ...] = ("row_id", DATE)) -> DataFrame:
    """Calendar parts of every row's date (Monday is day 0, ISO weeks)."""
    parts = date_parts(DATE)
    return cleaned.select(
        *keep,
        *[
            parts[name].alias(name)
            for name in (
                "year",
                "month",
                "day_of_week",
                "day_of_month",
                "week_of_year",
                "is_weekend",
                "quarter",
            )
        ],
    )


def with_time_features(cleaned: DataFrame) -> DataFrame:
    """All columns of ``cleaned`` plus the calendar parts."""
    return cleaned.withColumns(date_parts(DATE))


def _spend_and_customers(rows: DataFrame, keys: list[str]) -> DataFrame:
    """amount_sum, amount_mean, amount_count and exact distinct customers per ``keys``.

    Two aggregations instead of a distinct count: first per key and customer (map-side combined,
    so a customer with many rows shrinks to one row per key and task), then per key, where the
    customer rows are distinct and simply counted. This avoids the row expansion Spark uses
    for a distinct count next to other aggregates.
    """
    per_customer = rows.groupBy(*keys, CUSTOMER).agg(
        F.sum(F.col(AMOUNT).cast(MONEY)).alias("_sum"),
        F.sum(as_cents(AMOUNT)).alias("_cents"),
        F.count(F.col(AMOUNT)).alias("_n"),
    )
    return per_customer.groupBy(*keys).agg(
        F.coalesce(F.sum("_sum"), F.lit(0).cast(MONEY)).cast("double").alias("amount_sum"),
        cents_ratio(F.sum("_cents"), F.sum("_n")).alias("amount_mean"),
        F.sum("_n").alias("amount_count"),
        F.count(CUSTOMER).alias("customer_count"),
    )


def daily_summary(cleaned: DataFrame) -> DataFrame:
    """Per non-null date: amount sum, mean, count and exact distinct customers."""
    return _spend_and_customers(cleaned.filter(F.col(DATE).isNotNull()), [DATE])


def monthly_summary(cleaned: DataFrame) -> DataFrame:
    """Per calendar (year, month) of the non-null dates: the daily measures over the month."""
    dated = cleaned.filter(F.col(DATE).isNotNull()).withColumns(
        {"year": F.year(DATE), "month": F.month(DATE)}
    )
    return _spend_and_customers(dated, ["year", "month"])


def monthly_customers_approx(cleaned: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct customers per month from HyperLogLog++ sketches (about 1% standard error).

    Sketches merge in any order, so the estimate does not depend on partitioning, and they stay
    a few kilobytes per month however many customers there are.
    """
    return (
        cleaned.filter(F.col(DATE).isNotNull())
        .groupBy(F.year(DATE).alias("year"), F.month(DATE).alias("month"))
        .agg(F.approx_count_distinct(CUSTOMER, rsd).alias("approx_customers"))
    )


def weekday_patterns(cleaned: DataFrame) -> DataFrame:
    """Amount sum, mean and count per day of week (Monday 0); null dates are left out."""
    return (
        cleaned.filter(F.col(DATE).isNotNull())
        .groupBy(F.weekday(DATE).alias("day_of_week"))
        .agg(*amount_measures())
    )


def weekend_analysis(cleaned: DataFrame) -> DataFrame:
    """Amount sum, mean and count for weekend and weekday dates; a null date counts as weekday."""
    return cleaned.groupBy(date_parts(DATE)["is_weekend"].alias("is_weekend")).agg(
        *amount_measures()
    )


def monthly_trends(cleaned: DataFrame) -> DataFrame:
    """Amount sum, mean and count per month keyed ``yyyy-MM``; null dates are left out."""
    return (
        cleaned.filter(F.col(DATE).isNotNull())
        .groupBy(year_month_text(DATE).alias("month"))
        .agg(*amount_measures())
    )


def type_analysis(cleaned: DataFrame) -> DataFrame:
    """Amount sum, mean and count per transaction type exactly as stored; null types left out."""
    return cleaned.filter(F.col(TYPE).isNotNull()).groupBy(TYPE).agg(*amount_measures())


INSIGHT_ANALYSES = (
    "day_of_week_patterns",
    "weekend_analysis",
    "monthly_trends",
    "transaction_type_analysis",
)


def transaction_insights(cleaned: DataFrame) -> DataFrame:
    """The weekday, weekend, monthly and type analyses as long rows
    (analysis, group_key, statistic, value), computed in one grouping-sets pass.
    """
    parts = date_parts(DATE)
    keyed = cleaned.select(
        F.col(AMOUNT),
        parts["day_of_week"].cast("string").alias("_dow"),
        parts["is_weekend"].cast("string").alias("_weekend"),
        year_month_text(DATE).alias("_month"),
        F.col(TYPE).alias("_type"),
    )
    grouped = keyed.groupingSets(
        [["_dow"], ["_weekend"], ["_month"], ["_type"]], "_dow", "_weekend", "_month", "_type"
    ).agg(*amount_measures(), F.grouping_id().alias("_gid"))
    # grouping_id sets a bit for every column that is NOT grouped, first column highest.
    analysis = (
        F.when(F.col("_gid") == 7, F.lit("day_of_week_patterns"))
        .when(F.col("_gid") == 11, F.lit("weekend_analysis"))
        .when(F.col("_gid") == 13, F.lit("monthly_trends"))
        .when(F.col("_gid") == 14, F.lit("transaction_type_analysis"))
    )
    key = F.coalesce("_dow", "_weekend", "_month", "_type")
    wide = grouped.select(
        analysis.alias("analysis"),
        key.alias("group_key"),
        "amount_sum",
        "amount_mean",
        F.col("amount_count").cast("double").alias("amount_count"),
    ).filter(F.col("group_key").isNotNull())
    return wide.select(
        "analysis",
        "group_key",
        F.expr(
            "stack(3, 'sum', amount_sum, 'mean', amount_mean, 'count', amount_count)"
            " as (statistic, value)"
        ),
    )
