"""Cleaning transactions as they arrive, with the same result as the batch cleaning job.

Rows arrive in ``row_id`` order: every micro-batch holds higher ids than the one before. The
cleaning runs as two chained streams, each resumable from its own checkpoint:

1. **Fill.** Each micro-batch of landed rows is filled forward with the bucketed fill of
   ``quarry.operators.cleaning``, starting from the last non-null merchant of all earlier
   micro-batches (recorded per epoch in a one-row file). Every filled row, repeats included, is
   written to ``filled/epoch=<n>``.
2. **Keep-first.** A streaming aggregation over the filled rows keeps, per (customer_id,
   transaction_date, transaction_amount), the row with the least ``row_id`` in Spark's state
   store. In update mode it re-emits keys that received new rows; a re-emitted key's first row
   has an id no greater than the greatest id already written, while a new key's first row has a
   greater one, since rows arrive in id order. Only those new first rows are appended.

Output goes to ``epoch=<n>`` folders that are overwritten if an epoch is replayed after a
failure, so a restart neither loses nor repeats rows and written rows stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.cleaning import DEDUP_SUBSET, fill_forward
from quarry.sources.tables import TRANSACTION_COLUMNS, TRANSACTION_SCHEMA

MARK_SCHEMA = "row_id bigint, merchant string"


def _latest_before(spark: SparkSession, marks_dir: str, epoch: int):
    """The mark row (row_id, merchant) of the greatest epoch below ``epoch``, or None."""
    try:
        marks = spark.read.schema(f"{MARK_SCHEMA}, epoch bigint").parquet(marks_dir)
        return marks.filter(F.col("epoch") < epoch).orderBy(F.col("epoch").desc()).first()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


def _write_mark(spark: SparkSession, marks_dir: str, epoch: int, row_id, merchant) -> None:
    spark.createDataFrame([(row_id, merchant)], MARK_SCHEMA).coalesce(1).write.mode(
        "overwrite"
    ).parquet(f"{marks_dir}/epoch={epoch}")


def _fill_epoch(spark: SparkSession, filled_dir: str, marks_dir: str):
    def write(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            mark = _latest_before(spark, marks_dir, epoch)
            carry = None if mark is None else mark["merchant"]
            filled = fill_forward(batch, "merchant", "row_id", carry_in=carry)
            filled.write.mode("overwrite").parquet(f"{filled_dir}/epoch={epoch}")
            last = batch.filter(F.col("merchant").isNotNull()).agg(
                F.max_by("merchant", "row_id").alias("m")
            ).first()
            merchant = last["m"] if last is not None and last["m"] is not None else carry
            _write_mark(spark, marks_dir, epoch, None, merchant)
        finally:
            batch.unpersist()

    return write


def _append_new_firsts(spark: SparkSession, cleaned_dir: str, marks_dir: str):
    def write(batch: DataFrame, epoch: int) -> None:
        mark = _latest_before(spark, marks_dir, epoch)
        written = None if mark is None else mark["row_id"]
        firsts = batch.select("first.*").persist()
        try:
            new = firsts if written is None else firsts.filter(F.col("row_id") > written)
            new.write.mode("overwrite").parquet(f"{cleaned_dir}/epoch={epoch}")
            top = new.agg(F.max("row_id")).first()[0]
            _write_mark(spark, marks_dir, epoch, top if top is not None else written, None)
        finally:
            firsts.unpersist()

    return write


def clean_transactions_stream(
    spark: SparkSession,
    landing_dir: str,
    cleaned_dir: str,
    state_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Clean every landed transaction file not yet processed into ``cleaned_dir``; stop when
    caught up. ``state_dir`` holds both streams' checkpoints, the filled rows and the marks."""
    reader = spark.readStream.schema(TRANSACTION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fill = (
        reader.parquet(landing_dir)
        .writeStream.foreachBatch(_fill_epoch(spark, f"{state_dir}/filled", f"{state_dir}/fill_marks"))
        .option("checkpointLocation", f"{state_dir}/fill_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    fill.awaitTermination()

    filled = spark.readStream.schema(f"{TRANSACTION_SCHEMA}, epoch bigint").parquet(
        f"{state_dir}/filled"
    )
    firsts = filled.groupBy(*DEDUP_SUBSET).agg(
        F.min_by(F.struct(*TRANSACTION_COLUMNS), F.col("row_id")).alias("first")
    )
    keep = (
        firsts.writeStream.outputMode("update")
        .foreachBatch(_append_new_firsts(spark, cleaned_dir, f"{state_dir}/keep_marks"))
        .option("checkpointLocation", f"{state_dir}/keep_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    keep.awaitTermination()


def read_cleaned(spark: SparkSession, cleaned_dir: str) -> DataFrame:
    """The cleaned rows written by the stream so far."""
    return spark.read.schema(TRANSACTION_SCHEMA).parquet(cleaned_dir).select(*TRANSACTION_COLUMNS)
