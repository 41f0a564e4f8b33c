"""Calendar parts with Monday-based weekdays and ISO weeks, and calendar-month offsets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_parts(c: Column | str) -> dict[str, Column]:
    """year, month, day_of_week (Monday 0), day_of_month, ISO week_of_year, is_weekend, quarter.

    A null date gives null parts and ``is_weekend`` false. The ISO week sits beside the calendar
    year, so 2023-01-01 is year 2023, week 52.
    """
    d = _col(c)
    dow = F.weekday(d)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "day_of_week": dow,
        "day_of_month": F.dayofmonth(d),
        "week_of_year": F.weekofyear(d),
        "is_weekend": F.coalesce(dow.isin(5, 6), F.lit(False)),
        "quarter": F.quarter(d),
    }


def month_index(c: Column | str) -> Column:
    """Months since year 0: ``year * 12 + month - 1``; differences count calendar months crossed."""
    d = _col(c)
    return F.year(d) * 12 + F.month(d) - 1


def month_start(index: Column) -> Column:
    """First day of the month with the given ``month_index``."""
    year = F.floor(index / 12).cast("int")
    month = (F.pmod(index, F.lit(12)) + 1).cast("int")
    return F.make_date(year, month, F.lit(1))


def year_month_text(c: Column | str) -> Column:
    """The month of a date as ``yyyy-MM``."""
    return F.date_format(_col(c), "yyyy-MM")
