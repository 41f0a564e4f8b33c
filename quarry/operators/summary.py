"""The merged analysis summary of a transaction run, its flat exports and its checks.

The summary is one nested row: cohort figures, the insight tables as nested maps, the trend
figures per rolling metric, and run metadata. It is assembled by one global aggregation over a
handful of small result rows, so no part of it passes through the driver.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

SECTIONS = ("cohort_analysis", "transaction_insights", "trend_analysis")

SUMMARY_SCHEMA = (
    "processing_date timestamp_ntz, "
    "cohort_analysis struct<total_cohorts: bigint, avg_retention_month_1: double>, "
    "transaction_insights map<string, map<string, map<string, double>>>, "
    "trend_analysis map<string, struct<recent_growth_rate: double, trend_direction: string, "
    "volatility: double>>, "
    "pipeline_metadata struct<total_processing_stages: int, data_quality_checks: int, "
    "feature_engineering_steps: int, analysis_components: int>"
)

EXPORT_METADATA = (
    "export_metadata struct<exported_at: timestamp_ntz, export_format: string, job_id: string, "
    "run_id: string>"
)

# Fixed counts that describe the transaction job's stages.
PIPELINE_METADATA = {
    "total_processing_stages": 9,
    "data_quality_checks": 3,
    "feature_engineering_steps": 3,
    "analysis_components": 3,
}


def _ts(as_of: datetime | None) -> Column:
    """The given wall-clock time as it is; as text, since Python datetimes pass through a time zone."""
    if as_of is None:
        return F.localtimestamp()
    return F.lit(as_of.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def analysis_summary(
    cohort_summary: DataFrame,
    insights: DataFrame,
    trends: DataFrame,
    as_of: datetime | None = None,
) -> DataFrame:
    """One row: processing_date, cohort_analysis, transaction_insights, trend_analysis and
    pipeline_metadata.

    ``insights`` is the long (analysis, group_key, statistic, value) table; it is nested into
    analysis -> statistic -> group_key -> value. ``trends`` has one row per rolling metric.
    """
    by_stat = insights.groupBy("analysis", "statistic").agg(
        F.map_from_entries(F.collect_list(F.struct("group_key", "value"))).alias("m")
    )
    by_analysis = by_stat.groupBy("analysis").agg(
        F.map_from_entries(F.collect_list(F.struct("statistic", "m"))).alias("m")
    )
    insight_type = "map<string, map<string, double>>"
    trend_type = "struct<recent_growth_rate: double, trend_direction: string, volatility: double>"
    cohort_type = "struct<total_cohorts: bigint, avg_retention_month_1: double>"
    parts = (
        by_analysis.select(
            F.lit("insight").alias("part"),
            F.col("analysis").alias("name"),
            F.col("m").alias("insight"),
            F.lit(None).cast(trend_type).alias("trend"),
            F.lit(None).cast(cohort_type).alias("cohort"),
        )
        .unionByName(
            trends.select(
                F.lit("trend").alias("part"),
                F.col("metric").alias("name"),
                F.lit(None).cast(insight_type).alias("insight"),
                F.struct("recent_growth_rate", "trend_direction", "volatility").alias("trend"),
                F.lit(None).cast(cohort_type).alias("cohort"),
            )
        )
        .unionByName(
            cohort_summary.select(
                F.lit("cohort").alias("part"),
                F.lit(None).cast("string").alias("name"),
                F.lit(None).cast(insight_type).alias("insight"),
                F.lit(None).cast(trend_type).alias("trend"),
                F.struct("total_cohorts", "avg_retention_month_1").alias("cohort"),
            )
        )
    )

    def entries(part: str, value: str) -> Column:
        picked = F.when(F.col("part") == part, F.struct(F.col("name"), F.col(value)))
        return F.map_from_entries(F.collect_list(picked))

    summary = parts.agg(
        F.first("cohort", ignorenulls=True).alias("cohort_analysis"),
        entries("insight", "insight").alias("transaction_insights"),
        entries("trend", "trend").alias("trend_analysis"),
    )
    metadata = F.struct(*[F.lit(v).cast("int").alias(k) for k, v in PIPELINE_METADATA.items()])
    return summary.select(
        _ts(as_of).alias("processing_date"),
        "cohort_analysis",
        "transaction_insights",
        "trend_analysis",
        metadata.alias("pipeline_metadata"),
    )


def with_export_metadata(
    summary: DataFrame,
    exported_at: datetime | None = None,
    job_id: str = "transaction_etl_job",
    run_id: str | None = None,
) -> DataFrame:
    meta = F.struct(
        _ts(exported_at).alias("exported_at"),
        F.lit("json").alias("export_format"),
        F.lit(job_id).alias("job_id"),
        F.lit(run_id or "unknown").alias("run_id"),
    )
    return summary.withColumn("export_metadata", meta)


def _as_text(c: Column, dtype) -> Column:
    if isinstance(dtype, StringType):
        return c
    if isinstance(dtype, (StructType, MapType, ArrayType)):
        return F.to_json(c, {"ignoreNullFields": "false"})
    return c.cast("string")


def _entry_row(category: str, value_type):
    def row(e: Column) -> Column:
        return F.struct(
            F.lit(category).alias("category"),
            e.getField("key").alias("metric"),
            _as_text(e.getField("value"), value_type).alias("value"),
        )

    return row


def flatten_one_level(summary: DataFrame) -> DataFrame:
    """(category, metric, value) rows: one per child of each top-level object or map, and one per
    top-level scalar under category 'general'. Values are text; nested values are JSON text."""
    pieces: list[Column] = []
    for field in summary.schema.fields:
        name, dtype = field.name, field.dataType
        col = F.col(name)
        if isinstance(dtype, StructType):
            pieces.append(
                F.array(
                    *[
                        F.struct(
                            F.lit(name).alias("category"),
                            F.lit(child.name).alias("metric"),
                            _as_text(col.getField(child.name), child.dataType).alias("value"),
                        )
                        for child in dtype.fields
                    ]
                )
            )
        elif isinstance(dtype, MapType):
            pieces.append(F.transform(F.map_entries(col), _entry_row(name, dtype.valueType)))
        else:
            pieces.append(
                F.array(
                    F.struct(
                        F.lit("general").alias("category"),
                        F.lit(name).alias("metric"),
                        _as_text(col, dtype).alias("value"),
                    )
                )
            )
    return summary.select(F.explode(F.concat(*pieces)).alias("r")).select("r.*")


def flatten_all_levels(doc: DataFrame, sep: str = "_") -> DataFrame:
    """Every leaf of a small nested document (one row) as its own column, names joined by ``sep``.

    Struct fields are known from the schema; map keys are data, so the document's row is read
    once to list them. Names that differ only in case get a numeric suffix so they stay distinct
    columns in case-insensitive tools.
    """
    first = doc.first()
    cols: list[tuple[str, Column]] = []

    def walk(col: Column, dtype, value, name: str) -> None:
        if isinstance(dtype, StructType):
            for child in dtype.fields:
                sub = None if value is None else value[child.name]
                walk(col.getField(child.name), child.dataType, sub, f"{name}{sep}{child.name}")
        elif isinstance(dtype, MapType) and value:
            for key in sorted(value):
                walk(col.getItem(key), dtype.valueType, value[key], f"{name}{sep}{key}")
        elif not isinstance(dtype, MapType):
            cols.append((name, col))

    for field in doc.schema.fields:
        value = None if first is None else first[field.name]
        if isinstance(field.dataType, (StructType, MapType)):
            walk(F.col(field.name), field.dataType, value, field.name)
        else:
            cols.append((field.name, F.col(field.name)))
    seen: dict[str, int] = {}
    out = []
    for name, col in cols:
        n = seen.get(name.lower(), 0)
        seen[name.lower()] = n + 1
        out.append(col.alias(name if n == 0 else f"{name}{sep}{n + 1}"))
    return doc.select(*out)


def summary_validation(summary: DataFrame) -> DataFrame:
    """(check, status, message) for the presence of each required section, in section order."""
    present = set(summary.columns)

    def check(i: int, section: str) -> Column:
        ok = F.col(section).isNotNull() if section in present else F.lit(False)
        return F.struct(
            F.lit(i).alias("_order"),
            F.lit(f"{section}_exists").alias("check"),
            F.when(ok, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
            F.when(ok, F.lit(f"{section} present")).otherwise(F.lit(f"{section} missing")).alias(
                "message"
            ),
        )

    rows = F.array(*[check(i, s) for i, s in enumerate(SECTIONS)])
    return (
        summary.select(F.explode(rows).alias("r"))
        .select("r.*")
        .orderBy("_order")
        .drop("_order")
    )


class CheckFailed(RuntimeError):
    """A check that fails the job did not pass."""


def require_all_pass(checks: DataFrame) -> None:
    """Raise ``CheckFailed`` when any check row has status 'FAIL'."""
    failed = checks.filter(F.col("status") == "FAIL").select("check").limit(20).collect()
    if failed:
        raise CheckFailed("failed checks: " + ", ".join(r["check"] for r in failed))


def quality_report(
    raw_check: DataFrame,
    completeness: DataFrame,
    duplicates: DataFrame,
    outlier_count: DataFrame,
    summary_checks: DataFrame,
    missing: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """One (check, status, value, detail) row per check plus an 'overall' row.

    ``raw_check`` has one row with ``total_rows`` and ``total_columns``, ``outlier_count`` one with ``flagged``
    and ``rate``. ``missing`` names the required columns that the table lacks.
    """
    lacking = f"missing: {', '.join(missing)}" if missing else "all required columns present"
    rows = (
        raw_check.select(
            F.lit("required_columns").alias("check"),
            F.lit("FAIL" if missing else "PASS").alias("status"),
            F.col("total_columns").cast("double").alias("value"),
            F.lit(lacking).alias("detail"),
        )
        .unionByName(
            raw_check.select(
                F.lit("row_count").alias("check"),
                F.when(F.col("total_rows") > 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
                F.col("total_rows").cast("double").alias("value"),
                F.concat(F.col("total_rows").cast("string"), F.lit(" rows")).alias("detail"),
            )
        )
        .unionByName(
            completeness.select(
                F.concat(F.lit("completeness:"), F.col("column_name")).alias("check"),
                F.when(F.col("passed"), F.lit("PASS")).otherwise(F.lit("WARN")).alias("status"),
                F.col("completeness").alias("value"),
                F.format_string("%d of %d values present", "non_null", "total_rows").alias("detail"),
            )
        )
        .unionByName(
            duplicates.select(
                F.lit("duplicates").alias("check"),
                F.when(F.col("exceeds"), F.lit("WARN")).otherwise(F.lit("PASS")).alias("status"),
                F.col("duplicate_rate").alias("value"),
                F.format_string("%d repeated rows", "duplicate_rows").alias("detail"),
            )
        )
        .unionByName(
            outlier_count.select(
                F.lit("outliers_iqr").alias("check"),
                F.lit("PASS").alias("status"),
                F.col("flagged").cast("double").alias("value"),
                F.format_string("outlier rate %.4f", "rate").alias("detail"),
            )
        )
        .unionByName(
            summary_checks.select(
                "check", "status", F.lit(None).cast("double").alias("value"),
                F.col("message").alias("detail"),
            )
        )
    )
    # The check rows and the overall row come from one aggregation over the few check rows,
    # so the checks (and the summary behind them) are computed once.
    checks = F.collect_list(F.struct("check", "status", "value", "detail"))
    overall = F.struct(
        F.lit("overall").alias("check"),
        F.when(F.bool_or(F.col("status") == "FAIL"), F.lit("FAIL")).otherwise(F.lit("PASS")).alias("status"),
        F.lit(None).cast("double").alias("value"),
        F.format_string("%d checks", F.count(F.lit(1))).alias("detail"),
    )
    return rows.agg(F.concat(checks, F.array(overall)).alias("r")).select(
        F.explode("r").alias("r")
    ).select("r.*")


def no_sections(raw: DataFrame) -> DataFrame:
    """The section checks of a run that has no summary: all fail."""
    names = ("check", "status", "message")
    rows = [F.struct(*[F.lit(x).alias(n) for n, x in zip(names, (f"{s}_exists", "FAIL", f"{s} missing"))]) for s in SECTIONS]
    return raw.agg(F.count(F.lit(1))).select(F.inline(F.array(*rows)))
