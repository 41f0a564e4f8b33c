"""Appending rows to a relational table over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    column_types: str | None = None,
    properties: dict[str, str] | None = None,
    partitions: int | None = None,
) -> None:
    """Create ``table`` if absent (with ``column_types`` DDL) and append the rows of ``df``.

    Each partition inserts in batches on its own connection; ``partitions`` bounds how many
    connections the database sees. There is no key, so appending the same rows twice stores them
    twice.
    """
    out = df.coalesce(partitions) if partitions else df
    writer = out.write.mode("append").option("batchsize", 10000)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties or {})


def read_jdbc(spark, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties or {})
