"""How transaction figures develop: revisions by late arrivals, customer activity, refunds and period sketches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.money import MONEY
from quarry.functions.text import strip_unicode
from quarry.operators.cleaning import DEDUP_SUBSET
from quarry.operators.metrics import AMOUNT, CUSTOMER, DATE, TYPE

ROW, ARRIVAL = "row_id", "created_at"


def daily_revisions(raw: DataFrame) -> DataFrame:
    """The daily summary as of every arrival date, for the dates whose figures changed on it.

    A transaction counts from its first arrival on, and so does a customer for a date. So each arrival date
    only adds to the figures before it, and running totals per date give what a rerun of the daily summary
    over all rows arrived so far would give. Few rows are repeats, so they are dealt out first and sorted once
    for both: a task then holds its share of the rows, however large the files are that they come from. A date's
    running totals have one row for each arrival date.
    """
    arrived = raw.where(F.col(DATE).isNotNull()).select(*DEDUP_SUBSET, F.to_date(ARRIVAL).alias("run_date"))
    repeats = Window.partitionBy(CUSTOMER, DATE, AMOUNT).orderBy(F.asc_nulls_last("run_date"))
    first = arrived.repartition(CUSTOMER, DATE).withColumn("repeat", F.row_number().over(repeats)).where("repeat = 1")
    # Amounts tell a customer's transactions of one date apart, so just one of them is the earliest.
    arrival = F.when(F.col("run_date").isNotNull(), F.struct("run_date", AMOUNT))
    joins = F.col(CUSTOMER).isNotNull() & (arrival == F.min(arrival).over(Window.partitionBy(CUSTOMER, DATE)))
    gains = first.withColumn("joins", joins.cast("long")).groupBy(DATE, "run_date").agg(
        F.coalesce(F.sum(F.col(AMOUNT).cast(MONEY)), F.lit(0)).alias("amount"),
        F.count(AMOUNT).alias("n"),
        F.sum("joins").alias("joins"),
    )
    runs = Window.partitionBy(DATE).orderBy("run_date")
    so_far = runs.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    changed = (F.row_number().over(runs) == 1) | (F.col("amount") != 0) | (F.col("n") > 0) | (F.col("joins") > 0)
    return gains.select(
        "run_date",
        DATE,
        F.sum("amount").over(so_far).cast("double").alias("amount_sum"),
        F.sum("n").over(so_far).alias("amount_count"),
        F.sum("joins").over(so_far).alias("customer_count"),
        changed.alias("changed"),
    ).where("changed").drop("changed")


def customer_lifecycle(cleaned: DataFrame, window_days: int = 30) -> DataFrame:
    """Active, new, returned and lapsed customers for every calendar date.

    A customer is active on the date of a row and the ``window_days`` - 1 days after it. Each customer's dates
    become intervals without a gap; then only the starts and ends of intervals are counted per date and
    added up. So the work follows the rows, not the rows times the length of the window.
    """
    days = cleaned.where(F.col(CUSTOMER).isNotNull() & F.col(DATE).isNotNull()).select(CUSTOMER, DATE).distinct()
    own = Window.partitionBy(CUSTOMER).orderBy(DATE)
    placed = days.select(DATE, F.lag(DATE).over(own).alias("before"), F.lead(DATE).over(own).alias("after"))
    starts = F.col("before").isNull() | (F.datediff(DATE, "before") > window_days)
    ends = F.col("after").isNull() | (F.datediff("after", DATE) > window_days)
    event = F.array(
        F.struct(F.col(DATE).alias("date"), F.col("before").isNull().cast("long").alias("new"),
                 (starts & F.col("before").isNotNull()).cast("long").alias("returned"), F.lit(0).cast("long").alias("lapsed")),
        F.struct(F.date_add(DATE, window_days).alias("date"), F.lit(0).cast("long").alias("new"),
                 F.lit(0).cast("long").alias("returned"), ends.cast("long").alias("lapsed")),
    )
    per_date = placed.select(F.explode(event).alias("e")).select("e.*").groupBy("date").agg(
        *[F.sum(c).alias(c) for c in ("new", "returned", "lapsed")]
    )
    bounds = days.agg(F.min(DATE).alias("first"), F.max(DATE).alias("last")).where("first IS NOT NULL")
    calendar = bounds.select(F.explode(F.sequence("first", "last")).alias("date"))
    # One row per calendar date from here on.
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = calendar.join(per_date, "date", "left").fillna(0, ["new", "returned", "lapsed"])
    return counts.select(
        F.col("date").alias("activity_date"),
        F.sum(F.col("new") + F.col("returned") - F.col("lapsed")).over(so_far).alias("active_customers"),
        F.col("new").alias("new_customers"),
        F.col("returned").alias("returned_customers"),
        F.col("lapsed").alias("lapsed_customers"),
    )


def refund_matches(raw: DataFrame) -> DataFrame:
    """Every refund with the purchase it pays back: the latest open one of that customer and amount.

    Repeats of a customer, date, amount and kind count once. Refunds choose in order of date, so purchases and
    refunds of one customer and amount pair up like brackets. The number of open brackets gives each
    purchase and its refund the same level, on which they are neighbours; two windows find all pairs. There is at
    most one purchase and one refund a day in a window, so even the busiest customer's stay small.
    """
    kind = F.lower(strip_unicode(TYPE))
    counted = (
        raw.withColumn("kind", kind)
        .where(F.col("kind").isin("purchase", "refund"))
        .groupBy(CUSTOMER, DATE, AMOUNT, "kind")
        .agg(F.min(ROW).alias(ROW))
    )
    refund = F.col("kind") == "refund"
    whole = F.col(CUSTOMER).isNotNull() & F.col(DATE).isNotNull() & F.col(AMOUNT).isNotNull()
    # On one date the purchase comes first: "purchase" sorts before "refund".
    own = Window.partitionBy(CUSTOMER, AMOUNT).orderBy(DATE, "kind")
    opened = F.sum(F.when(refund, -1).otherwise(1)).over(own.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    levels = counted.where(whole).withColumn("level", opened + refund.cast("int"))
    on_level = Window.partitionBy(CUSTOMER, AMOUNT, "level").orderBy(DATE, "kind")
    before = F.lag(F.when(~refund, F.struct(F.col(ROW).alias("row"), F.col(DATE).alias("date")))).over(on_level)
    matched = levels.withColumn("purchase", before).where(refund).select(
        F.col(ROW).alias("refund_row_id"),
        F.col("purchase.row").alias("purchase_row_id"),
        F.datediff(DATE, "purchase.date").alias("days_to_refund"),
    )
    unknown = counted.where(refund & ~whole).select(
        F.col(ROW).alias("refund_row_id"),
        F.lit(None).cast("long").alias("purchase_row_id"),
        F.lit(None).cast("int").alias("days_to_refund"),
    )
    return matched.unionByName(unknown)


#: Accuracy of the stored sketches: 2 ** 13 counters (about 1 % standard error) and 1,000 kept amounts
#: (ranks right within about 0.3 %).
CUSTOMER_SKETCH_BITS, AMOUNT_SKETCH_SIZE = 13, 1000
QUARTILES = {"approx_q1": 0.25, "approx_median": 0.5, "approx_q3": 0.75}


def daily_sketches(cleaned: DataFrame) -> DataFrame:
    """One small summary per date: a sketch of its customers and one of its amounts."""
    return (
        cleaned.where(F.col(DATE).isNotNull())
        .groupBy(DATE)
        .agg(
            F.hll_sketch_agg(CUSTOMER, CUSTOMER_SKETCH_BITS).alias("customers"),
            F.count(AMOUNT).alias("amount_count"),
            F.kll_sketch_agg_double(AMOUNT, AMOUNT_SKETCH_SIZE).alias("amounts"),
        )
    )


def sketch_estimates(sketches: DataFrame, *period: Column) -> DataFrame:
    """Distinct customers and quartiles of the amounts per ``period``, from the sketches of its dates alone.

    Quartiles are null for a period without amounts.
    """
    merged = sketches.groupBy(*period).agg(
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"),
        F.sum("amount_count").alias("_n"),
        F.kll_merge_agg_double(F.when(F.col("amount_count") > 0, F.col("amounts"))).alias("_amounts"),
    )
    quartiles = {
        name: F.when(F.col("_n") > 0, F.kll_sketch_get_quantile_double("_amounts", F.lit(rank)))
        for name, rank in QUARTILES.items()
    }
    return merged.withColumns(quartiles).drop("_n", "_amounts")


def period_estimates(sketches: DataFrame) -> DataFrame:
    """Estimates for every calendar month ('2023-03'), quarter ('2023-Q1') and year ('2023') with rows."""
    year = F.date_format(DATE, "yyyy")
    names = [F.date_format(DATE, "yyyy-MM"), F.concat(year, F.lit("-Q"), F.quarter(DATE).cast("string")), year]
    return reduce(DataFrame.unionByName, [sketch_estimates(sketches, name.alias("period")) for name in names])
