"""Jobs on how transaction figures develop: late arrivals, customer activity, refunds and any period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.config import new_run_dir
from quarry.operators import history, returns
from quarry.plans.transactions import CLEANED_TRANSACTIONS_SQL, distinct_transactions, raw_transactions


def daily_revisions_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write how each date's figures changed from arrival day to arrival day, and return it."""
    path = f"{output_dir or new_run_dir(spark, 'daily_revisions')}/revisions"
    history.daily_revisions(raw_transactions(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def customer_lifecycle_job(spark: SparkSession, data_dir: str, window_days: int = 30) -> DataFrame:
    """Active, new, returned and lapsed customers of every date.

    Repeated rows don't change a customer's dates, so the rows need no cleaning first."""
    return history.customer_lifecycle(raw_transactions(spark, data_dir), window_days)


def refund_matching_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed refund with the purchase it pays back, if there is one."""
    return history.refund_matches(raw_transactions(spark, data_dir))


def period_estimates_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store one sketch row per date, and estimate all months, quarters and years from the stored rows."""
    path = f"{output_dir or new_run_dir(spark, 'period_estimates')}/daily_sketches"
    history.daily_sketches(distinct_transactions(spark, data_dir)).write.mode("overwrite").parquet(path)
    return history.period_estimates(spark.read.parquet(path))


def customer_return_job(
    spark: SparkSession, data_dir: str, horizon_days: int = 30, as_of: dt.date | None = None
) -> DataFrame:
    """How likely every customer is to transact within ``horizon_days`` after ``as_of``.

    ``as_of`` defaults to the latest date that leaves that many days to compare with. Repeated rows don't
    matter, so the rows need no cleaning first."""
    raw = raw_transactions(spark, data_dir)
    if as_of is None:
        latest = raw.where(F.col("customer_id").isNotNull()).agg(F.max("transaction_date")).first()[0]
        as_of = (latest or dt.date(1970, 2, 1)) - dt.timedelta(days=horizon_days)
    return returns.return_chances(raw, as_of, horizon_days)


# Reference SQL (DuckDB) over the raw tables, used by the tests as an independent check.

# The daily summary of all rows arrived so far, run again for every arrival date.
DAILY_REVISIONS_SQL = """
WITH runs AS (SELECT DISTINCT created_at::DATE AS run_date FROM customer_transactions),
seen AS (
    SELECT DISTINCT run_date, customer_id, transaction_date, transaction_amount
    FROM runs JOIN customer_transactions ON created_at::DATE <= run_date
    WHERE transaction_date IS NOT NULL
), summaries AS (
    SELECT run_date, transaction_date,
           coalesce(sum(transaction_amount::DECIMAL(18, 2)), 0)::DOUBLE AS amount_sum,
           count(transaction_amount) AS amount_count, count(DISTINCT customer_id) AS customer_count
    FROM seen GROUP BY ALL
)
SELECT * FROM summaries
QUALIFY row(amount_sum, amount_count, customer_count) IS DISTINCT FROM
        lag(row(amount_sum, amount_count, customer_count)) OVER (PARTITION BY transaction_date ORDER BY run_date)
"""

# Every date with all customers of the 30 days up to it, and of the 30 days up to the day before.
CUSTOMER_LIFECYCLE_SQL = f"""
WITH {CLEANED_TRANSACTIONS_SQL},
days AS (
    SELECT DISTINCT customer_id AS c, transaction_date AS d FROM cleaned
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
),
firsts AS (SELECT c, min(d) AS first FROM days GROUP BY c),
calendar AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS day FROM days),
active AS (SELECT DISTINCT day, c FROM calendar JOIN days ON d BETWEEN day - 29 AND day),
states AS (
    SELECT coalesce(a.day, b.day + 1) AS day, coalesce(a.c, b.c) AS c, a.c IS NOT NULL AS today, b.c IS NOT NULL AS earlier
    FROM active a FULL JOIN active b ON a.c = b.c AND a.day = b.day + 1
)
SELECT day AS activity_date, count(*) FILTER (WHERE today) AS active_customers,
       count(*) FILTER (WHERE today AND first = day) AS new_customers,
       count(*) FILTER (WHERE today AND NOT earlier AND first < day) AS returned_customers,
       count(*) FILTER (WHERE NOT today) AS lapsed_customers
FROM calendar LEFT JOIN (states JOIN firsts USING (c)) USING (day) GROUP BY day
"""
