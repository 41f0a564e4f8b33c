"""Exact money arithmetic on two-decimal amounts.

Amounts arrive as doubles holding two decimals. Float sums depend on the order in which partitions
are added, so sums are taken as decimals, and means are rounded to cents half to even from exact
integer cents rather than from a float quotient. The results therefore do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

MONEY = DecimalType(18, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_cents(c: Column | str) -> Column:
    """A two-decimal amount as exact whole cents (bigint); null stays null."""
    return (_col(c).cast(MONEY) * 100).cast(LongType())


def money_sum(c: Column | str) -> Column:
    """Aggregate: exact decimal sum of the non-null amounts as a double, 0 when there are none."""
    return F.coalesce(F.sum(_col(c).cast(MONEY)), F.lit(0).cast(MONEY)).cast("double")


def cents_sum(c: Column | str) -> Column:
    """Aggregate: exact sum of the non-null amounts in cents (bigint), null when there are none."""
    return F.sum(as_cents(c))


def half_even_quotient(num: Column, den: Column) -> Column:
    """``num / den`` rounded half to even to a whole number, using integer arithmetic only.

    ``num`` and ``den`` are bigint columns; ``den`` must be positive. A null or non-positive
    denominator gives null.
    """
    num = num.cast(LongType())
    den = den.cast(LongType())
    den = F.when(den > 0, den)
    rem = F.pmod(num, den)
    quo = F.call_function("div", num - rem, den)  # "/" would go through a double
    twice = rem * 2
    bumped = (
        F.when(twice > den, quo + 1)
        .when((twice == den) & (F.pmod(quo, F.lit(2)) == 1), quo + 1)
        .otherwise(quo)
    )
    return F.when(den.isNotNull(), bumped)


def cents_ratio(num_cents: Column, den: Column) -> Column:
    """``num_cents / den`` as an amount rounded half to even to the cent (double)."""
    return half_even_quotient(num_cents, den) / F.lit(100.0)


def money_mean(c: Column | str) -> Column:
    """Aggregate: mean of the non-null amounts, rounded half to even to the cent; null if none."""
    return cents_ratio(cents_sum(c), F.count(_col(c)))


def round_half_even(c: Column | str, scale: int = 2) -> Column:
    """Round a double half to even at ``scale`` decimals (for values that are not exact cents)."""
    return F.bround(_col(c), scale)
