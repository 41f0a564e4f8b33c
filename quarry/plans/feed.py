"""The shared append-only feed: producer runs append, consumers read incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.config import new_run_dir
from quarry.sources.tables import FEED_SCHEMA, FEED_UPDATES, read_table

FEED_COLUMNS = ("update_id", "batch_id", "written_at", "producer", "body")


def append_feed(updates: DataFrame, feed_dir: str) -> None:
    """Append producer runs to ``feed_dir``, in the order of ``batch_id``.

    Files hold ranges of runs: many small runs share a file, and a large run is split over several.
    Existing files are never rewritten, and rows are kept exactly."""
    ordered = updates.repartitionByRange("batch_id", "update_id").sortWithinPartitions("batch_id")
    ordered.write.mode("append").parquet(feed_dir)


def read_feed(spark: SparkSession, feed_dir: str) -> DataFrame:
    """All rows of a feed folder, in the feed's column order and types."""
    return spark.read.schema(FEED_SCHEMA).parquet(feed_dir).select(*FEED_COLUMNS)


def feed_append(spark: SparkSession, data_dir: str, feed_dir: str | None = None) -> DataFrame:
    """Replay ``feed_updates`` into an empty feed folder, run by run, and return its rows."""
    path = feed_dir or f"{new_run_dir(spark, 'feed')}/feed"
    updates = read_table(spark, data_dir, FEED_UPDATES)
    append_feed(updates.select(*FEED_COLUMNS), path)
    return read_feed(spark, path)


# Reference SQL (DuckDB): the feed holds every update row exactly as produced.
FEED_APPEND_SQL = "SELECT update_id, batch_id, written_at, producer, body FROM feed_updates"
