"""Bulk-index files for a search engine: an action line, then a document line, per row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bulk_documents(df: DataFrame, id_column: str, index: str) -> DataFrame:
    """(doc_id, action, document): the index action and the row as a JSON object."""
    action = F.to_json(
        F.struct(F.struct(F.lit(index).alias("_index"), F.col(id_column).alias("_id")).alias("index"))
    )
    document = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    return df.select(
        F.col(id_column).alias("doc_id"), action.alias("action"), document.alias("document")
    )


def write_bulk(docs: DataFrame, path: str) -> None:
    """Write newline-delimited bulk text, replacing ``path``; each action is followed by its
    document."""
    lines = docs.select(F.concat_ws("\n", "action", "document").alias("value"))
    lines.write.mode("overwrite").text(path)
