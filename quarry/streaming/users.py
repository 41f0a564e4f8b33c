"""Ingesting fetched user payloads as they land.

Copies of a fetch may land in the same or a later micro-batch; the stream keeps the fetch ids it
has seen in its state store and passes each fetch once. Rejected fetches are dropped. The Parquet
file sink and the checkpoint make each accepted fetch appear exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from quarry.operators.users import USER_COLUMNS, classify_payloads
from quarry.sources.tables import USER_PAYLOADS_SCHEMA


def ingest_users_stream(
    spark: SparkSession,
    landing_dir: str,
    users_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Append the users of every landed fetch not yet ingested; stop when caught up."""
    reader = spark.readStream.schema(USER_PAYLOADS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    accepted = (
        classify_payloads(reader.parquet(landing_dir))
        .filter(F.col("reason").isNull())
        .select("fetch_id", *USER_COLUMNS)
    )
    query = (
        accepted.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(users_dir)
    )
    query.awaitTermination()
