"""Reading the named source tables of a data folder.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``). Reads go through the
DataFrame reader so that column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRANSACTIONS = "customer_transactions"
CATALOG_TITLES = "catalog_titles"
PLATFORMS = "platforms"
USER_PAYLOADS = "user_payloads"
FEED_UPDATES = "feed_updates"

# Columns of the raw transactions, in table order; ``row_id`` is the order column, not data.
TRANSACTION_COLUMNS = (
    "row_id",
    "transaction_id",
    "customer_id",
    "transaction_date",
    "transaction_amount",
    "transaction_type",
    "merchant",
    "created_at",
)

TRANSACTION_SCHEMA = (
    "row_id bigint, transaction_id string, customer_id string, transaction_date date, "
    "transaction_amount double, transaction_type string, merchant string, created_at timestamp_ntz"
)

CATALOG_TITLES_SCHEMA = (
    "row_id bigint, platform string, snapshot_date date, show_id string, type string, "
    "title string, director string, cast string, country string, date_added string, "
    "release_year string, rating string, duration string, listed_in string, description string"
)

USER_PAYLOADS_SCHEMA = "fetch_id bigint, fetched_at timestamp_ntz, status_code int, payload string"

FEED_SCHEMA = (
    "update_id bigint, batch_id bigint, written_at timestamp_ntz, producer string, body string"
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
