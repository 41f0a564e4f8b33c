"""Nested result documents as JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Keeps microseconds, which the default drops when writing.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_json_document(df: DataFrame, path: str) -> None:
    """Write a small result (one or a few rows) as one JSON-lines file, replacing ``path``.

    Null fields are written too, so the document always has every field.
    """
    df.coalesce(1).write.mode("overwrite").option("ignoreNullFields", False).option(
        "timestampNTZFormat", TIMESTAMP_FORMAT
    ).json(path)


def read_json_document(
    spark: SparkSession, path: str, schema: StructType | str | None = None, multiline: bool = False
) -> DataFrame:
    """Read JSON documents, with a declared schema or, without one, objects as structs.

    ``multiline`` reads files that each hold one indented document (each file is one task)
    instead of one document per line.
    """
    reader = spark.read.option("multiLine", multiline)
    reader = reader.option("timestampNTZFormat", TIMESTAMP_FORMAT)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
