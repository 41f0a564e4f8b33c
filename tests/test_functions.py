"""Column expressions on small hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quarry.functions import (
    as_cents,
    cents_ratio,
    coerce_int,
    date_parts,
    month_index,
    normalize_title,
    split_list,
    strip_unicode,
)


def test_half_even_cents(spark):
    rows = [(101, 2), (103, 2), (-101, 2), (-103, 2), (100, 3), (200, 3), (5, 0), (None, 2)]
    df = spark.createDataFrame(rows, "num long, den long")
    got = [r[0] for r in df.select(cents_ratio(F.col("num"), F.col("den"))).collect()]
    assert got == [0.5, 0.52, -0.5, -0.52, 0.33, 0.67, None, None]


def test_cents_are_exact(spark):
    df = spark.createDataFrame([(1.015,), (87.95,), (0.1,), (None,)], "x double")
    assert [r[0] for r in df.select(as_cents("x")).collect()] == [102, 8795, 10, None]


def test_coerce_int(spark):
    texts = ["2019", "2019.0", "2019.7", " 2005 ", "n.d.", "-1", "", None, "-2.5", "NaN", "1e12", "\t2001　"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(coerce_int("t")).collect()]
    assert got == [2019, 2019, 2019, 2005, 0, -1, 0, 0, -2, 0, 0, 2001]


def test_unicode_strip_and_title_key(spark):
    # Titles with tabs, no-break and ideographic spaces, as catalog files carry them.
    rows = [("\tThe Movie ",), ("　THE movie ",), ("a  b",), (None,), ("   ",)]
    df = spark.createDataFrame(rows, "t string")
    keys = [r[0] for r in df.select(normalize_title("t")).collect()]
    assert keys == ["the movie", "the movie", "a  b", "", ""]
    assert df.select(strip_unicode("t")).first()[0] == "The Movie"


def test_split_list(spark):
    rows = [("A , ,B, A",), ("",), (None,), ("  ",), ("Drama",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(split_list("t")).collect()]
    assert got == [["A", "B", "A"], [], [], [], ["Drama"]]


def test_date_parts_monday_zero_iso_week(spark):
    days = [dt.date(2023, 1, 1), dt.date(2023, 1, 2), dt.date(2024, 12, 30), None]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    parts = date_parts("d")
    got = df.select(*[parts[k].alias(k) for k in ("year", "day_of_week", "week_of_year", "is_weekend")]).collect()
    assert [tuple(r) for r in got] == [
        (2023, 6, 52, True),
        (2023, 0, 1, False),
        (2024, 0, 1, False),
        (None, None, None, False),
    ]


def test_month_offset_counts_calendar_months(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 31), dt.date(2023, 2, 1))], "a date, b date")
    assert df.select(month_index("b") - month_index("a")).first()[0] == 1
