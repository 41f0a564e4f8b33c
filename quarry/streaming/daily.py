"""A live table of daily totals that late transactions correct, however late they are.

Spark's state store remembers which transactions, and which customers of a date, have been seen. What is new in
a micro-batch becomes one row of gains for each date it concerns. Every micro-batch writes its gains, and then the
table they add up to, into folders of its own number: one that is replayed after a failure replaces its
folders, so a restart neither loses nor repeats rows, and readers never meet a half-written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.money import MONEY
from quarry.operators.cleaning import DEDUP_SUBSET
from quarry.operators.metrics import AMOUNT, CUSTOMER, DATE
from quarry.sources.tables import TRANSACTION_SCHEMA

GAINS = "transaction_date date, amount decimal(28,2), n bigint, customers bigint, last_arrival timestamp_ntz"
TABLE = (
    "transaction_date date, amount_sum double, amount_count bigint, customer_count bigint, last_arrival timestamp_ntz"
)


def _gains(landed: DataFrame) -> DataFrame:
    """Streamed rows of gains: amounts of new transactions, new customers of a date, and all arrivals."""
    dated = landed.where(F.col(DATE).isNotNull())
    none = F.lit(None)

    def row(rows: DataFrame, amount=none, n=none, customers=none, arrival=none) -> DataFrame:
        return rows.select(
            DATE,
            amount.cast(MONEY).alias("amount"),
            n.cast("long").alias("n"),
            customers.cast("long").alias("customers"),
            arrival.cast("timestamp_ntz").alias("last_arrival"),
        )

    fresh = row(dated.dropDuplicates(list(DEDUP_SUBSET)), F.col(AMOUNT), F.col(AMOUNT).isNotNull())
    named = dated.where(F.col(CUSTOMER).isNotNull())
    customers = row(named.dropDuplicates([DATE, CUSTOMER]), customers=F.lit(1))
    return fresh.unionByName(customers).unionByName(row(dated, arrival=F.col("created_at")))


def _write_table(spark: SparkSession, table_dir: str):
    def write(batch: DataFrame, epoch: int) -> None:
        gains = batch.groupBy(DATE).agg(
            F.sum("amount").alias("amount"), F.sum("n").alias("n"), F.sum("customers").alias("customers"),
            F.max("last_arrival").alias("last_arrival"),
        )
        gains.write.mode("overwrite").parquet(f"{table_dir}/gains/epoch={epoch}")
        so_far = spark.read.schema(f"{GAINS}, epoch bigint").parquet(f"{table_dir}/gains")
        totals = so_far.where(F.col("epoch") <= epoch).groupBy(DATE).agg(
            F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("amount_sum"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("amount_count"),
            F.coalesce(F.sum("customers"), F.lit(0)).alias("customer_count"),
            F.max("last_arrival").alias("last_arrival"),
        )
        totals.write.mode("overwrite").parquet(f"{table_dir}/daily/epoch={epoch}")

    return write


def live_daily_stream(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Bring the live table up to date with all transaction files landed so far, then stop."""
    reader = spark.readStream.schema(TRANSACTION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        _gains(reader.parquet(landing_dir))
        .writeStream.foreachBatch(_write_table(spark, table_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_live_daily(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table after the last finished micro-batch: exact amount sum and count, distinct customers and the
    latest arrival of every date."""
    tables = spark.read.schema(f"{TABLE}, epoch bigint").parquet(f"{table_dir}/daily")
    last = tables.agg(F.max("epoch")).first()[0]
    return tables.where(F.col("epoch") == last).drop("epoch")
