"""Consuming the shared feed incrementally.

The consumer is a file-source stream over the feed folder with a Parquet file sink. The stream's
checkpoint records which files were read and the sink's log records which output was committed,
so after a stop the next run reads only files not yet committed and no row is written twice.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from quarry.plans.feed import FEED_COLUMNS
from quarry.sources.tables import FEED_SCHEMA


def consume_feed(
    spark: SparkSession,
    feed_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Read every feed file not yet consumed into ``sink_dir`` and stop when caught up."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(feed_dir)
        .select(*FEED_COLUMNS)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(sink_dir)
    )
    query.awaitTermination()
