"""User jobs: flatten fetched API payloads from ``user_payloads`` into a users table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.config import new_run_dir
from quarry.operators import users
from quarry.sources.jdbc import append_jdbc
from quarry.sources.tables import USER_PAYLOADS, read_table

# The users table: six non-null text columns.
USERS_DDL = (
    "firstname STRING, lastname STRING, country STRING, "
    "username STRING, password STRING, email STRING"
)


def payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fetched API responses of ``data_dir``."""
    return read_table(spark, data_dir, USER_PAYLOADS)


def user_payload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetches that give no users row, with the first reason that applies."""
    return users.payload_rejects(payloads(spark, data_dir))


def user_ingestion_job(
    spark: SparkSession, data_dir: str, users_dir: str | None = None, rejects_dir: str | None = None
) -> DataFrame:
    """Append the accepted fetches' users to the users table folder and set rejects apart.

    The table folder is created by the first append. Returns the rows this run appended.
    """
    run = new_run_dir(spark, "user_ingestion")
    classified = users.classify_payloads(payloads(spark, data_dir))
    batch = f"{run}/classified"
    classified.write.mode("overwrite").parquet(batch)
    landed = spark.read.parquet(batch)
    accepted = landed.filter("reason is null").select("fetch_id", *users.USER_COLUMNS)
    rejected = landed.filter("reason is not null").select("fetch_id", "status_code", "reason")
    accepted.write.mode("append").parquet(users_dir or f"{run}/users")
    rejected.write.mode("append").parquet(rejects_dir or f"{run}/rejects")
    return accepted


def users_csv_export(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Header-less CSV lines of the flattened users, written as text files (replacing)."""
    # Stored once, for the files and for the caller.
    lines = users.users_csv_lines(users.flatten_users(payloads(spark, data_dir))).checkpoint()
    path = output_dir or f"{new_run_dir(spark, 'users_csv_export')}/users_csv"
    lines.select("line").write.mode("overwrite").text(path)
    return lines


def users_jdbc_append(
    spark: SparkSession,
    data_dir: str,
    url: str,
    table: str = "users",
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Append the flattened users (without fetch_id) to ``table`` at ``url``, creating it if
    absent. Returns the appended rows."""
    accepted = users.flatten_users(payloads(spark, data_dir))
    # Accepted rows hold no nulls; coalesce marks the columns non-nullable, so a created table
    # declares them NOT NULL.
    rows = accepted.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in users.USER_COLUMNS])
    append_jdbc(rows, url, table, USERS_DDL, properties)
    return rows


# Reference SQL (DuckDB) over the raw tables, used by the tests as an independent check.

_FIELDS_SQL = {
    "firstname": "$.results[0].name.first",
    "lastname": "$.results[0].name.last",
    "country": "$.results[0].location.country",
    "username": "$.results[0].login.username",
    "password": "$.results[0].login.password",
    "email": "$.results[0].email",
}

_CLASSIFIED_SQL = (
    "WITH f AS (SELECT DISTINCT ON (fetch_id) * FROM user_payloads), c AS (SELECT fetch_id, "
    "status_code, "
    + ", ".join(
        f"CASE WHEN json_valid(payload) THEN json_extract_string(payload, '{path}') END AS {name}"
        for name, path in _FIELDS_SQL.items()
    )
    + """,
    CASE WHEN status_code IS NULL OR status_code <> 200 THEN 'status'
         WHEN NOT coalesce(json_valid(payload), false) OR json_type(payload) <> 'OBJECT'
             THEN 'unparseable'
         WHEN json_type(payload, '$.results') IS DISTINCT FROM 'ARRAY'
              OR json_array_length(payload, '$.results') = 0 THEN 'no_results'
         WHEN """
    + " OR ".join(
        f"json_type(payload, '{path}') IS NULL OR json_type(payload, '{path}') = 'NULL'"
        for path in _FIELDS_SQL.values()
    )
    + """ THEN 'missing_field'
    END AS reason
    FROM f)"""
)

USER_INGESTION_JOB_SQL = (
    _CLASSIFIED_SQL
    + " SELECT fetch_id, firstname, lastname, country, username, password, email FROM c"
    + " WHERE reason IS NULL"
)

USER_PAYLOAD_REJECTS_SQL = (
    _CLASSIFIED_SQL + " SELECT fetch_id, status_code, reason FROM c WHERE reason IS NOT NULL"
)
