"""CSV files as spreadsheet tools write them: headered, quoted where needed, quotes doubled.

Spark's defaults would trim edge whitespace on write, bind a declared schema by position on read,
and keep ``NA`` as text. These helpers write text unchanged, read columns by header name and turn
the usual missing-value tokens into nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from quarry.functions.text import NULL_TOKENS, null_tokens

WRITE_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
}


def write_csv(df: DataFrame, path: str, header: bool = True, single_file: bool = False) -> None:
    """Write ``df`` as CSV, replacing ``path``. Values are written as they are."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**WRITE_OPTIONS).option("header", header).csv(path)


def read_csv_by_header(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    tokens: tuple[str, ...] = NULL_TOKENS,
    multiline: bool = True,
) -> DataFrame:
    """Read headered CSV and bind ``schema`` to the columns by header name, not position.

    Every column is read as text first; cells equal to one of ``tokens`` become null and the
    rest is cast to the declared type. ``multiline`` allows quoted line breaks but makes every
    file one task, so write large inputs as many files.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    raw = (
        spark.read.option("header", True)
        .option("multiLine", multiline)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"CSV lacks columns: {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        text = null_tokens(F.col(f"`{f.name}`"), tokens)
        cols.append((text if isinstance(f.dataType, StringType) else text.cast(f.dataType)).alias(f.name))
    return raw.select(*cols)
