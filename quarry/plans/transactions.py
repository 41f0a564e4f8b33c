"""Transaction jobs: each reads ``customer_transactions`` from a data folder and returns a result.

Checks run on the rows as landed. Analyses run on the cleaned rows: merchants filled forward over
all rows in ``row_id`` order, then the first row kept per (customer_id, transaction_date,
transaction_amount). Jobs that use the cleaned rows several times store them once with
``checkpoint`` in the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.config import new_run_dir, published_path
from quarry.operators import cleaning, cohorts, metrics, quality, summary, trends
from quarry.sources.documents import read_json_document, write_json_document
from quarry.sources.csv import write_csv
from quarry.sources.tables import TRANSACTIONS, read_table

log = logging.getLogger("quarry.transactions")


def raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed transactions of ``data_dir``."""
    return read_table(spark, data_dir, TRANSACTIONS)


# The columns the summary's cohort, insight and trend sections read. Storing only these lets
# Spark skip the merchant fill, which none of them needs.
SUMMARY_INPUT = ("row_id", "customer_id", "transaction_date", "transaction_amount", "transaction_type")


def distinct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned transactions for analyses that ignore merchants, which therefore stay unfilled."""
    raw = raw_transactions(spark, data_dir)
    cleaning.require_columns(raw)
    return cleaning.dedup_keep_first(raw)


def summary_input(cleaned: DataFrame) -> DataFrame:
    """The cleaned columns the summary reads, stored once for its three sections."""
    return cleaned.select(*SUMMARY_INPUT).checkpoint()


# Checks on the landed rows.


def raw_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fails when required columns are missing or there are no rows; else counts rows and data columns."""
    return quality.raw_validation(raw_transactions(spark, data_dir))


def completeness_report(spark: SparkSession, data_dir: str, threshold: float = 0.95) -> DataFrame:
    """Non-null share of every landed data column, flagged below ``threshold``."""
    return quality.completeness_report(raw_transactions(spark, data_dir), threshold)


def duplicate_report(spark: SparkSession, data_dir: str, threshold: float = 0.05) -> DataFrame:
    """Landed rows repeating an earlier row in every data column, with rate and warning."""
    return quality.duplicate_report(raw_transactions(spark, data_dir), threshold)


def outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows whose amount lies outside the exact interquartile fences."""
    return quality.outliers_iqr(raw_transactions(spark, data_dir))


def outliers_iqr_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``outliers_iqr`` with sketch quartiles, for inputs where one pass matters most."""
    return quality.outliers_iqr_approx(raw_transactions(spark, data_dir))


def outliers_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows whose amount is more than three sample deviations from the mean."""
    return quality.outliers_zscore(raw_transactions(spark, data_dir))


# Cleaning.


def fill_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed row with missing merchants filled from the nearest earlier merchant."""
    return cleaning.fill_forward(raw_transactions(spark, data_dir), "merchant", "row_id")


def fill_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed row with missing amounts filled with the mean amount."""
    return cleaning.fill_mean(raw_transactions(spark, data_dir))


def dedup_keep_first(
    spark: SparkSession, data_dir: str, subset: tuple[str, ...] = cleaning.DEDUP_SUBSET
) -> DataFrame:
    """Landed rows without repeats of ``subset``, keeping the first in file order."""
    return cleaning.dedup_keep_first(raw_transactions(spark, data_dir), subset)


@dataclass(frozen=True)
class CleaningRun:
    path: str
    rows_in: int
    rows_out: int

    @property
    def rows_removed(self) -> int:
        return self.rows_in - self.rows_out


def run_cleaning(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> CleaningRun:
    """Validate, clean and write the cleaned table to ``output_dir`` (its published place by default), replacing it.

    Raises before writing anything when required columns are missing or there are no rows.
    """
    raw = raw_transactions(spark, data_dir)
    cleaned = cleaning.clean_transactions(raw)
    path = output_dir or published_path(spark, "transaction_cleaning_job", "cleaned")
    cleaned.write.mode("overwrite").parquet(path)
    rows_in = raw.count()
    rows_out = spark.read.parquet(path).count()
    log.info("cleaned transactions: %d rows left, %d removed", rows_out, rows_in - rows_out)
    return CleaningRun(path, rows_in, rows_out)


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: rows landed, rows left after cleaning and rows removed as repeats."""
    raw = raw_transactions(spark, data_dir)
    landed = raw.agg(F.count(F.lit(1)).alias("rows_in"))
    left = cleaning.clean_transactions(raw).agg(F.count(F.lit(1)).alias("rows_out"))
    both = landed.unionByName(left, allowMissingColumns=True).agg(
        F.max("rows_in").alias("rows_in"), F.max("rows_out").alias("rows_out")
    )
    return both.withColumn("rows_removed", F.col("rows_in") - F.col("rows_out"))


def outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per method ('iqr', 'zscore'): flagged rows, their share of the non-null amounts, and the
    bounds used (the fences for 'iqr', mean plus or minus three deviations for 'zscore').

    The bounds are a few numbers; the flags of both methods are then counted in one scan.
    """
    raw = raw_transactions(spark, data_dir)
    amount = F.col("transaction_amount")
    q1, q3 = quality.exact_quantiles(raw, "transaction_amount", [0.25, 0.75])
    stats = raw.agg(F.avg(amount).alias("m"), F.stddev_samp(amount).alias("s")).first()
    iqr_lo, iqr_hi = quality.iqr_fences(q1, q3) if q1 is not None else (None, None)
    m, sd = stats["m"], stats["s"]
    z_ok = m is not None and sd is not None and sd != 0
    z_lo = m - quality.ZSCORE_LIMIT * sd if z_ok else None
    z_hi = m + quality.ZSCORE_LIMIT * sd if z_ok else None
    iqr_flag = (amount < F.lit(iqr_lo)) | (amount > F.lit(iqr_hi)) if q1 is not None else F.lit(False)
    z_flag = (F.abs(amount - F.lit(m)) / F.lit(sd) > quality.ZSCORE_LIMIT) if z_ok else F.lit(False)
    counts = raw.agg(
        F.count(amount).alias("values"),
        F.count_if(iqr_flag).alias("iqr"),
        F.count_if(z_flag).alias("zscore"),
    )
    rows = F.array(
        F.struct(F.lit("iqr").alias("method"), F.col("iqr").alias("flagged"),
                 F.lit(iqr_lo).cast("double").alias("lower_bound"),
                 F.lit(iqr_hi).cast("double").alias("upper_bound")),
        F.struct(F.lit("zscore").alias("method"), F.col("zscore").alias("flagged"),
                 F.lit(z_lo).cast("double").alias("lower_bound"),
                 F.lit(z_hi).cast("double").alias("upper_bound")),
    )
    return counts.select(F.explode(rows).alias("r"), "values").select(
        "r.method",
        F.col("r.flagged").cast("long").alias("flagged"),
        F.try_divide(F.col("r.flagged").cast("double"), F.col("values")).alias("rate"),
        "r.lower_bound",
        "r.upper_bound",
    )


def transaction_cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned table as written by one cleaning run."""
    run = run_cleaning(spark, data_dir)
    return spark.read.parquet(run.path)


# Analyses of the cleaned rows.


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer spend, activity span, typical type and daily rate of cleaned rows."""
    return metrics.customer_metrics(distinct_transactions(spark, data_dir))


def customer_monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and month: spend and active days of cleaned rows."""
    return metrics.customer_monthly_metrics(distinct_transactions(spark, data_dir))


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of every cleaned row's date."""
    return metrics.time_features(distinct_transactions(spark, data_dir))


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend and distinct customers per calendar month of cleaned rows."""
    return metrics.monthly_summary(distinct_transactions(spark, data_dir))


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend and distinct customers per date of cleaned rows."""
    return metrics.daily_summary(distinct_transactions(spark, data_dir))


def monthly_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of distinct customers per month, for very large inputs."""
    return metrics.monthly_customers_approx(distinct_transactions(spark, data_dir))


def weekday_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per day of week (Monday 0) of cleaned rows."""
    return metrics.weekday_patterns(distinct_transactions(spark, data_dir))


def weekend_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend on weekend versus weekday dates of cleaned rows."""
    return metrics.weekend_analysis(distinct_transactions(spark, data_dir))


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per ``yyyy-MM`` month of cleaned rows."""
    return metrics.monthly_trends(distinct_transactions(spark, data_dir))


def type_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per transaction type as stored, of cleaned rows."""
    return metrics.type_analysis(distinct_transactions(spark, data_dir))


def transaction_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four spend analyses as one long table, from one grouping-sets pass."""
    return metrics.transaction_insights(distinct_transactions(spark, data_dir))


def assign_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned, dated row with its customer's cohort month and period."""
    return cohorts.assign_cohorts(distinct_transactions(spark, data_dir))


def cohort_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active customers per cohort month and period."""
    return cohorts.cohort_table(distinct_transactions(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort cells with cohort size and the share still active."""
    return cohorts.cohort_retention(distinct_transactions(spark, data_dir))


def cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort counts and retention as one wide row per cohort month."""
    retention = cohorts.cohort_retention(distinct_transactions(spark, data_dir)).checkpoint()
    return cohorts.cohort_matrix(retention)


def cohort_summary(spark: SparkSession, data_dir: str, period: int = 1) -> DataFrame:
    """Number of cohorts and mean retention at ``period``."""
    return cohorts.cohort_summary(cohort_retention(spark, data_dir), period)


def rolling_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily summary with trailing 7, 30 and 90-row means."""
    return trends.rolling_metrics(daily_summary(spark, data_dir))


def growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-over-row percent change of every rolling mean."""
    return trends.growth_rates(rolling_metrics(spark, data_dir))


def trend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent growth, direction and volatility per rolling mean."""
    return trends.trend_summary(growth_rates(spark, data_dir))


# The merged summary, its exports and its checks.


def build_summary(cleaned: DataFrame, as_of: datetime | None = None, period: int = 1) -> DataFrame:
    """The nested analysis summary of already cleaned rows."""
    cohort = cohorts.cohort_summary(cohorts.cohort_retention(cleaned), period)
    insights = metrics.transaction_insights(cleaned)
    trend = trends.trend_summary(trends.growth_rates(trends.rolling_metrics(metrics.daily_summary(cleaned))))
    return summary.analysis_summary(cohort, insights, trend, as_of)


def write_summary(
    spark: SparkSession, data_dir: str, path: str, as_of: datetime | None = None
) -> DataFrame:
    """Write the summary document to ``path`` and return it read back."""
    cleaned = summary_input(distinct_transactions(spark, data_dir))
    write_json_document(build_summary(cleaned, as_of), path)
    return read_json_document(spark, path, summary.SUMMARY_SCHEMA)


def analysis_summary(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """The nested analysis summary, written as a JSON document and read back."""
    path = f"{new_run_dir(spark, 'analysis_summary')}/summary.json"
    return write_summary(spark, data_dir, path, as_of)


def export_summary_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The summary flattened one level to (category, metric, value), written as one CSV in place of the last."""
    run = new_run_dir(spark, "export_summary_csv")
    written = write_summary(spark, data_dir, f"{run}/summary.json")
    flat = summary.flatten_one_level(written)
    target = path or published_path(spark, "export_summary_csv", "summary.csv")
    write_csv(flat, target, header=True, single_file=True)
    return flat


def export_summary_parquet(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The summary flattened to one wide row, written as Parquet in place of the last."""
    run = new_run_dir(spark, "export_summary_parquet")
    written = write_summary(spark, data_dir, f"{run}/summary.json")
    wide = summary.flatten_all_levels(written)
    target = path or published_path(spark, "export_summary_parquet", "summary.parquet")
    wide.coalesce(1).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def export_summary_json(
    spark: SparkSession,
    data_dir: str,
    exported_at: datetime | None = None,
    job_id: str = "transaction_etl_job",
    run_id: str | None = None,
    path: str | None = None,
) -> DataFrame:
    """The summary with export metadata, written as JSON in place of the last, and read back."""
    run = new_run_dir(spark, "export_summary_json")
    written = write_summary(spark, data_dir, f"{run}/summary.json")
    exported = summary.with_export_metadata(written, exported_at, job_id, run_id)
    target = path or published_path(spark, "export_summary_json", "summary.json")
    write_json_document(exported, target)
    return read_json_document(
        spark, target, f"{summary.SUMMARY_SCHEMA}, {summary.EXPORT_METADATA}"
    )


def summary_validation(
    spark: SparkSession,
    data_dir: str,
    min_records: int | None = None,
    required_columns: tuple[str, ...] | None = None,
) -> DataFrame:
    """The section checks of a freshly built summary; raises when one fails.

    ``min_records`` and ``required_columns`` are accepted for compatibility and not checked.
    """
    cleaned = summary_input(distinct_transactions(spark, data_dir))
    path = f"{new_run_dir(spark, 'summary_validation')}/checks"
    summary.summary_validation(build_summary(cleaned)).write.mode("overwrite").parquet(path)
    checks = spark.read.parquet(path)
    summary.require_all_pass(checks)
    return checks


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data-quality report of a run, one row per check.

    A table that lacks required columns or has no rows can't be analysed: its report has the same checks, of
    which those that need an analysis fail."""
    raw = raw_transactions(spark, data_dir)
    path = f"{new_run_dir(spark, 'quality_report')}/report"
    missing = [c for c in cleaning.REQUIRED_COLUMNS if c not in raw.columns]
    if missing or raw.isEmpty():
        checks = summary.no_sections(raw)
    else:
        checks = summary.summary_validation(build_summary(summary_input(cleaning.dedup_keep_first(raw))))
    measured = raw if "transaction_amount" in raw.columns else raw.withColumn("transaction_amount", F.lit(None).cast("double"))
    report = _quality_report(spark, raw, checks, quality.outliers_iqr(measured), missing)
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _quality_report(
    spark: SparkSession, raw: DataFrame, checks: DataFrame, flagged: DataFrame, missing: list[str] | tuple[str, ...] = ()
) -> DataFrame:
    count = flagged.count()
    values = 0 if "transaction_amount" in missing else raw.where(F.col("transaction_amount").isNotNull()).count()
    outlier_row = spark.range(1).select(
        F.lit(count).alias("flagged"), F.lit(count / values if values else 0.0).alias("rate")
    )
    return summary.quality_report(
        quality.table_size(raw),
        quality.completeness_report(raw),
        quality.duplicate_report(raw),
        outlier_row,
        checks,
        missing,
    )


def transaction_etl_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, run_id: str | None = None
) -> DataFrame:
    """The whole daily job: checks, cleaning, metrics, cohorts, insights, rolling trends, the
    merged summary and its three exports, summary validation and the quality report.

    Every result is written below ``output_dir``; the quality report is returned. The job fails
    after writing the report when a summary section is missing.
    """
    out = output_dir or new_run_dir(spark, "transaction_etl_job")
    raw = raw_transactions(spark, data_dir)
    quality.raw_validation(raw)
    cleaning.require_columns(raw)
    raw_stats = {
        "completeness": quality.completeness_report(raw),
        "duplicates": quality.duplicate_report(raw),
        "outliers_iqr": quality.outliers_iqr(raw),
    }
    for name, frame in raw_stats.items():
        frame.write.mode("overwrite").parquet(f"{out}/checks/{name}")

    cleaned_path = f"{out}/cleaned"
    cleaning.clean_transactions(raw, validate=False).write.mode("overwrite").parquet(cleaned_path)
    cleaned = spark.read.parquet(cleaned_path)

    enriched = metrics.with_time_features(cleaned)
    results = {
        "customer_metrics": metrics.customer_metrics(cleaned),
        "time_features": enriched,
        "monthly_summary": metrics.monthly_summary(cleaned),
        "cohort_retention": cohorts.cohort_retention(cleaned),
        "transaction_insights": metrics.transaction_insights(cleaned),
    }
    for name, frame in results.items():
        frame.write.mode("overwrite").parquet(f"{out}/{name}")
    rolling = trends.rolling_metrics(metrics.daily_summary(cleaned))
    rolling.write.mode("overwrite").parquet(f"{out}/rolling_metrics")
    growth = trends.growth_rates(spark.read.parquet(f"{out}/rolling_metrics"))
    growth.write.mode("overwrite").parquet(f"{out}/growth_rates")
    trend = trends.trend_summary(spark.read.parquet(f"{out}/growth_rates"))

    doc = summary.analysis_summary(
        cohorts.cohort_summary(spark.read.parquet(f"{out}/cohort_retention")),
        spark.read.parquet(f"{out}/transaction_insights"),
        trend,
    )
    write_json_document(doc, f"{out}/summary.json")
    written = read_json_document(spark, f"{out}/summary.json", summary.SUMMARY_SCHEMA)
    write_csv(summary.flatten_one_level(written), f"{out}/exports/summary.csv", single_file=True)
    wide = summary.flatten_all_levels(written)
    wide.coalesce(1).write.mode("overwrite").parquet(f"{out}/exports/summary.parquet")
    write_json_document(
        summary.with_export_metadata(written, run_id=run_id), f"{out}/exports/summary_export.json"
    )

    checks = summary.summary_validation(written)
    flagged = spark.read.parquet(f"{out}/checks/outliers_iqr")
    report = _quality_report(spark, raw, checks, flagged)
    report.write.mode("overwrite").parquet(f"{out}/quality_report")
    summary.require_all_pass(checks)
    return spark.read.parquet(f"{out}/quality_report")


# Reference SQL (DuckDB) over the raw tables, used by the tests as an independent check. Each
# states its result directly with single-node window functions, without the bucketing, sketches
# or integer cent arithmetic of the Spark jobs.

CLEANED_TRANSACTIONS_SQL = """
filled AS (
    SELECT * REPLACE (
        coalesce(
            last_value(merchant IGNORE NULLS) OVER (
                ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
            'Unknown') AS merchant)
    FROM customer_transactions
),
cleaned AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY customer_id, transaction_date, transaction_amount ORDER BY row_id) AS rn
        FROM filled)
    WHERE rn = 1
)
"""

def _half_even_cents(cents: str, n: str) -> str:
    """SQL for ``cents / n`` rounded half to even, in whole units of 0.01, with integer math."""
    r = f"((({cents}) % ({n}) + ({n})) % ({n}))"
    q = f"((({cents}) - {r}) // ({n}))"
    bump = f"CASE WHEN 2 * {r} > ({n}) OR (2 * {r} = ({n}) AND {q} % 2 <> 0) THEN 1 ELSE 0 END"
    return f"(CASE WHEN ({n}) > 0 THEN ({q} + {bump}) / 100 END)"


_CENTS_SQL = "CAST(sum(CAST(transaction_amount AS DECIMAL(18, 2))) * 100 AS BIGINT)"

_MEASURES_SQL = f"""
    coalesce(sum(CAST(transaction_amount AS DECIMAL(18, 2))), 0)::DOUBLE AS amount_sum,
    {_half_even_cents(_CENTS_SQL, "count(transaction_amount)")} AS amount_mean,
    count(transaction_amount)::BIGINT AS amount_count
"""

CLEANING_SUMMARY_SQL = f"""
WITH {CLEANED_TRANSACTIONS_SQL}
SELECT (SELECT count(*) FROM customer_transactions)::BIGINT AS rows_in,
       (SELECT count(*) FROM cleaned)::BIGINT AS rows_out,
       ((SELECT count(*) FROM customer_transactions) - (SELECT count(*) FROM cleaned))::BIGINT
           AS rows_removed
"""

OUTLIER_SUMMARY_SQL = """
WITH q AS (
    SELECT quantile_cont(transaction_amount, 0.25) AS q1,
           quantile_cont(transaction_amount, 0.75) AS q3,
           avg(transaction_amount) AS m, stddev_samp(transaction_amount) AS sd,
           count(transaction_amount) AS n
    FROM customer_transactions
), b AS (
    SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi, m - 3 * sd AS zlo,
           m + 3 * sd AS zhi, m, sd, n FROM q
)
SELECT 'iqr' AS method,
       (SELECT count(*) FROM customer_transactions, b
        WHERE transaction_amount < lo OR transaction_amount > hi)::BIGINT AS flagged,
       (SELECT count(*) FROM customer_transactions, b
        WHERE transaction_amount < lo OR transaction_amount > hi) / n AS rate,
       lo AS lower_bound, hi AS upper_bound
FROM b
UNION ALL
SELECT 'zscore',
       (SELECT count(*) FROM customer_transactions, b
        WHERE abs(transaction_amount - m) / sd > 3)::BIGINT,
       (SELECT count(*) FROM customer_transactions, b
        WHERE abs(transaction_amount - m) / sd > 3) / n,
       zlo, zhi
FROM b
"""

RAW_VALIDATION_SQL = """
SELECT count(*)::BIGINT AS total_rows, 7 AS total_columns, 'PASS' AS status
FROM customer_transactions
"""

COMPLETENESS_REPORT_SQL = """
WITH counts AS (
    SELECT count(*) AS total,
           count(transaction_id) AS transaction_id, count(customer_id) AS customer_id,
           count(transaction_date) AS transaction_date,
           count(transaction_amount) AS transaction_amount,
           count(transaction_type) AS transaction_type, count(merchant) AS merchant,
           count(created_at) AS created_at
    FROM customer_transactions
)
SELECT column_name, non_null::BIGINT AS non_null, total::BIGINT AS total_rows,
       non_null / total AS completeness, non_null / total >= 0.95 AS passed
FROM counts UNPIVOT (non_null FOR column_name IN (
    transaction_id, customer_id, transaction_date, transaction_amount, transaction_type,
    merchant, created_at))
"""

DUPLICATE_REPORT_SQL = """
WITH d AS (
    SELECT (SELECT count(*) FROM customer_transactions) AS total_rows,
           (SELECT count(*) FROM (SELECT DISTINCT transaction_id, customer_id, transaction_date,
                transaction_amount, transaction_type, merchant, created_at
                FROM customer_transactions)) AS distinct_rows
)
SELECT total_rows::BIGINT AS total_rows, (total_rows - distinct_rows)::BIGINT AS duplicate_rows,
       (total_rows - distinct_rows) / total_rows AS duplicate_rate,
       (total_rows - distinct_rows) / total_rows > 0.05 AS exceeds
FROM d
"""

OUTLIERS_IQR_SQL = """
WITH q AS (
    SELECT quantile_cont(transaction_amount, 0.25) AS q1,
           quantile_cont(transaction_amount, 0.75) AS q3
    FROM customer_transactions
), f AS (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT row_id, transaction_amount, lo AS lower_fence, hi AS upper_fence
FROM customer_transactions, f
WHERE transaction_amount < lo OR transaction_amount > hi
"""

OUTLIERS_ZSCORE_SQL = """
WITH s AS (
    SELECT avg(transaction_amount) AS m, stddev_samp(transaction_amount) AS sd
    FROM customer_transactions
)
SELECT row_id, transaction_amount, abs(transaction_amount - m) / sd AS z_score
FROM customer_transactions, s
WHERE sd > 0 AND abs(transaction_amount - m) / sd > 3
"""

FILL_FORWARD_SQL = f"WITH {CLEANED_TRANSACTIONS_SQL} SELECT * FROM filled"

FILL_MEAN_SQL = """
SELECT * REPLACE (coalesce(transaction_amount,
    (SELECT avg(transaction_amount) FROM customer_transactions)) AS transaction_amount)
FROM customer_transactions
"""

DEDUP_KEEP_FIRST_SQL = """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id, transaction_date, transaction_amount ORDER BY row_id) AS rn
    FROM customer_transactions)
WHERE rn = 1
"""

TRANSACTION_CLEANING_JOB_SQL = f"WITH {CLEANED_TRANSACTIONS_SQL} SELECT * FROM cleaned"

CUSTOMER_METRICS_SQL = f"""
WITH {CLEANED_TRANSACTIONS_SQL},
types AS (
    SELECT customer_id, transaction_type, row_number() OVER (
        PARTITION BY customer_id ORDER BY count(*) DESC, transaction_type) AS rn
    FROM cleaned WHERE customer_id IS NOT NULL AND transaction_type IS NOT NULL
    GROUP BY customer_id, transaction_type
), m AS (
    SELECT customer_id,
           coalesce(sum(CAST(transaction_amount AS DECIMAL(18, 2))), 0)::DOUBLE AS s,
           CAST(sum(CAST(transaction_amount AS DECIMAL(18, 2))) * 100 AS BIGINT) AS cents,
           count(transaction_amount) AS n,
           stddev_samp(transaction_amount) AS sd,
           min(transaction_date) AS dmin, max(transaction_date) AS dmax
    FROM cleaned WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT m.customer_id, s AS transaction_amount_sum,
       {_half_even_cents("cents", "n")} AS transaction_amount_mean,
       n::BIGINT AS transaction_amount_count, round_even(sd, 2) AS transaction_amount_std,
       dmin AS transaction_date_min, dmax AS transaction_date_max,
       coalesce(t.transaction_type, 'purchase') AS transaction_type_mode,
       (dmax - dmin)::INT AS days_active,
       CASE WHEN dmax IS NOT NULL
            THEN {_half_even_cents("n * 100", "greatest(dmax - dmin, 1)")} END
           AS avg_transaction_per_day
FROM m LEFT JOIN types t ON t.customer_id = m.customer_id AND t.rn = 1
"""

CUSTOMER_MONTHLY_METRICS_SQL = f"""
WITH {CLEANED_TRANSACTIONS_SQL}
SELECT customer_id, year(transaction_date)::INT AS year, month(transaction_date)::INT AS month,
       {_MEASURES_SQL}, count(DISTINCT transaction_date)::BIGINT AS active_days
FROM cleaned WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1, 2, 3
"""

TIME_FEATURES_SQL = f"""
WITH {CLEANED_TRANSACTIONS_SQL}
SELECT row_id, transaction_date, year(transaction_date)::INT AS year,
       month(transaction_date)::INT AS month, (isodow(transaction_date) - 1)::INT AS day_of_week,
       day(transaction_date)::INT AS day_of_month, weekofyear(transaction_date)::INT AS week_of_year,
       coalesce(isodow(transaction_date) >= 6, false) AS is_weekend,
       quarter(transaction_date)::INT AS quarter
FROM cleaned
"""

MONTHLY_SUMMARY_SQL = f"""
WITH {CLEANED_TRANSACTIONS_SQL}
SELECT year(transaction_date)::INT AS year, month(transaction_date)::INT AS month, {_MEASURES_SQL},
       count(DISTINCT customer_id)::BIGINT AS customer_count
FROM cleaned WHERE transaction_date IS NOT NULL GROUP BY 1, 2
"""

DAILY_SUMMARY_SQL = f"""
WITH {CLEANED_TRANSACTIONS_SQL}
SELECT transaction_date, {_MEASURES_SQL}, count(DISTINCT customer_id)::BIGINT AS customer_count
FROM cleaned WHERE transaction_date IS NOT NULL GROUP BY 1
"""

WEEKDAY_PATTERNS_SQL = f"""
WITH {CLEANED_TRANSACTIONS_SQL}
SELECT (isodow(transaction_date) - 1)::INT AS day_of_week, {_MEASURES_SQL}
FROM cleaned WHERE transaction_date IS NOT NULL GROUP BY 1
"""

WEEKEND_ANALYSIS_SQL = f"""
WITH {CLEANED_TRANSACTIONS_SQL}
SELECT coalesce(isodow(transaction_date) >= 6, false) AS is_weekend, {_MEASURES_SQL}
FROM cleaned GROUP BY 1
"""

MONTHLY_TRENDS_SQL = f"""
WITH {CLEANED_TRANSACTIONS_SQL}
SELECT strftime(transaction_date, '%Y-%m') AS month, {_MEASURES_SQL}
FROM cleaned WHERE transaction_date IS NOT NULL GROUP BY 1
"""

TYPE_ANALYSIS_SQL = f"""
WITH {CLEANED_TRANSACTIONS_SQL}
SELECT transaction_type, {_MEASURES_SQL}
FROM cleaned WHERE transaction_type IS NOT NULL GROUP BY 1
"""

TRANSACTION_INSIGHTS_SQL = f"""
WITH {CLEANED_TRANSACTIONS_SQL},
groups AS (
    SELECT 'day_of_week_patterns' AS analysis, (isodow(transaction_date) - 1)::VARCHAR AS group_key,
           transaction_amount FROM cleaned WHERE transaction_date IS NOT NULL
    UNION ALL
    SELECT 'weekend_analysis', CASE WHEN isodow(transaction_date) >= 6 THEN 'true' ELSE 'false' END,
           transaction_amount FROM cleaned
    UNION ALL
    SELECT 'monthly_trends', strftime(transaction_date, '%Y-%m'), transaction_amount
    FROM cleaned WHERE transaction_date IS NOT NULL
    UNION ALL
    SELECT 'transaction_type_analysis', transaction_type, transaction_amount
    FROM cleaned WHERE transaction_type IS NOT NULL
), m AS (
    SELECT analysis, group_key, {_MEASURES_SQL} FROM groups GROUP BY 1, 2
)
SELECT analysis, group_key, 'sum' AS statistic, amount_sum AS value FROM m
UNION ALL SELECT analysis, group_key, 'mean', amount_mean FROM m
UNION ALL SELECT analysis, group_key, 'count', amount_count::DOUBLE FROM m
"""

_COHORTS_SQL = f"""
{CLEANED_TRANSACTIONS_SQL},
dated AS (
    SELECT * FROM cleaned WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
), firsts AS (
    SELECT customer_id, date_trunc('month', min(transaction_date))::DATE AS cohort_month
    FROM dated GROUP BY 1
), assigned AS (
    SELECT d.row_id, d.customer_id, d.transaction_date, f.cohort_month,
           ((year(d.transaction_date) * 12 + month(d.transaction_date))
            - (year(f.cohort_month) * 12 + month(f.cohort_month)))::INT AS period_number
    FROM dated d JOIN firsts f USING (customer_id)
), cells AS (
    SELECT cohort_month, period_number, count(DISTINCT customer_id)::BIGINT AS active_customers
    FROM assigned GROUP BY 1, 2
), sizes AS (
    SELECT cohort_month, count(*)::BIGINT AS cohort_size FROM firsts GROUP BY 1
), retention AS (
    SELECT c.*, s.cohort_size, c.active_customers / s.cohort_size AS retention_rate
    FROM cells c JOIN sizes s USING (cohort_month)
)
"""

ASSIGN_COHORTS_SQL = f"WITH {_COHORTS_SQL} SELECT * FROM assigned"

COHORT_TABLE_SQL = f"WITH {_COHORTS_SQL} SELECT * FROM cells"

COHORT_RETENTION_SQL = f"WITH {_COHORTS_SQL} SELECT * FROM retention"

COHORT_SUMMARY_SQL = f"""
WITH {_COHORTS_SQL}
SELECT count(DISTINCT cohort_month)::BIGINT AS total_cohorts,
       avg(CASE WHEN period_number = 1 THEN retention_rate END) AS avg_retention_month_1
FROM retention
"""

_ROLLING_SQL = f"""
{CLEANED_TRANSACTIONS_SQL},
daily AS (
    SELECT transaction_date, {_MEASURES_SQL}, count(DISTINCT customer_id)::BIGINT AS customer_count
    FROM cleaned WHERE transaction_date IS NOT NULL GROUP BY 1
), rolling AS (
    SELECT *,
        {{rolling}}
    FROM daily
    WINDOW w7 AS (ORDER BY transaction_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
           w30 AS (ORDER BY transaction_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
           w90 AS (ORDER BY transaction_date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW)
)
"""


def _rolling_columns_sql() -> str:
    cols = []
    for n in (7, 30, 90):
        cols += [
            _half_even_cents(
                f"sum(CAST(round(amount_sum * 100) AS BIGINT)) OVER w{n}",
                f"count(amount_sum) OVER w{n}",
            )
            + f" AS rolling_sum_{n}d",
            _half_even_cents(
                f"sum(CAST(round(amount_mean * 100) AS BIGINT)) OVER w{n}",
                f"count(amount_mean) OVER w{n}",
            )
            + f" AS rolling_avg_amount_{n}d",
            _half_even_cents(
                f"sum(customer_count * 100) OVER w{n}", f"count(customer_count) OVER w{n}"
            )
            + f" AS rolling_customer_count_{n}d",
        ]
    return ",\n        ".join(cols)


_ROLLING_NAMES = [
    f"rolling_{m}_{n}d" for n in (7, 30, 90) for m in ("sum", "avg_amount", "customer_count")
]

ROLLING_METRICS_SQL = (
    "WITH " + _ROLLING_SQL.replace("{rolling}", _rolling_columns_sql()) + " SELECT * FROM rolling"
)

GROWTH_RATES_SQL = (
    "WITH "
    + _ROLLING_SQL.replace("{rolling}", _rolling_columns_sql())
    + ", growth AS (SELECT transaction_date, "
    + ", ".join(
        f"CASE WHEN lag({c}) OVER w = 0 THEN NULL ELSE ({c} / lag({c}) OVER w - 1) * 100 END"
        f" AS {c}_growth"
        for c in _ROLLING_NAMES
    )
    + " FROM rolling WINDOW w AS (ORDER BY transaction_date)) SELECT * FROM growth"
)

TREND_SUMMARY_SQL = (
    GROWTH_RATES_SQL.replace(" SELECT * FROM growth", "")
    + """, long AS (
    SELECT transaction_date, replace(metric, '_growth', '') AS metric, growth
    FROM growth UNPIVOT INCLUDE NULLS (growth FOR metric IN ("""
    + ", ".join(f"{c}_growth" for c in _ROLLING_NAMES)
    + """))
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY metric ORDER BY transaction_date DESC) AS rn
    FROM long
), s AS (
    SELECT metric, avg(CASE WHEN rn <= 30 THEN growth END) AS recent,
           stddev_samp(growth) AS vol
    FROM ranked GROUP BY metric
)
SELECT metric, round_even(recent, 2) AS recent_growth_rate,
       CASE WHEN recent > 0 THEN 'increasing' ELSE 'decreasing' END AS trend_direction,
       round_even(vol, 2) AS volatility
FROM s
"""
)
