"""Order-dependent cleaning on hand-built rows, checked against plain Python versions."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from quarry.operators.cleaning import _in_buckets, clean_transactions, dedup_keep_first, fill_forward, fill_mean
from quarry.sources.tables import TRANSACTION_SCHEMA


def _rows(n: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        merchant = rng.choice([None, None, "Acme", " ", "", "Café ", "店"])
        if 40 <= i < 90:
            merchant = None
        rows.append(
            (
                i * 3 + 7,
                f"TXN_{i:012d}",
                rng.choice(["CUST_1", "CUST_2", None]),
                rng.choice([dt.date(2023, 1, 1), dt.date(2023, 1, 2), None]),
                rng.choice([1.5, 2.25, None]),
                rng.choice(["purchase", "Refund", None]),
                merchant,
                dt.datetime(2023, 1, 1, 0, 0, 0),
            )
        )
    rows[0] = rows[0][:6] + (None,) + rows[0][7:]
    return rows


def _python_fill(rows):
    out, last = [], None
    for r in sorted(rows, key=lambda r: r[0]):
        last = r[6] if r[6] is not None else last
        out.append(r[:6] + (last if last is not None else "Unknown",) + r[7:])
    return out


def _python_dedup(rows):
    seen, out = set(), []
    for r in sorted(rows, key=lambda r: r[0]):
        k = (r[2], r[3], r[4])
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


@pytest.mark.parametrize("bucket_rows,partitions", [(1, 7), (5, 3), (1000, 1)])
def test_fill_forward_matches_python(spark, bucket_rows, partitions):
    rows = _rows(300, 1)
    df = spark.createDataFrame(rows, TRANSACTION_SCHEMA).repartition(partitions)
    got = sorted(tuple(r) for r in fill_forward(df, bucket_rows=bucket_rows).collect())
    assert got == sorted(_python_fill(rows))


def test_fill_forward_leading_nulls_and_blank_values(spark):
    rows = [(i, None, None, None, None, None, m, None) for i, m in enumerate([None, None, " ", None, "", None])]
    df = spark.createDataFrame(rows, TRANSACTION_SCHEMA)
    got = [r["merchant"] for r in fill_forward(df, bucket_rows=2).orderBy("row_id").collect()]
    assert got == ["Unknown", "Unknown", " ", " ", "", ""]


def test_dedup_keeps_first_with_null_keys(spark):
    rows = _rows(300, 2)
    df = spark.createDataFrame(rows, TRANSACTION_SCHEMA).repartition(5)
    got = sorted(tuple(r) for r in dedup_keep_first(df).collect())
    assert got == sorted(_python_dedup(rows))


def test_cleaning_is_idempotent_and_partition_independent(spark):
    rows = _rows(400, 3)
    one = clean_transactions(spark.createDataFrame(rows, TRANSACTION_SCHEMA).coalesce(1))
    many = clean_transactions(spark.createDataFrame(rows, TRANSACTION_SCHEMA).repartition(9))
    a = sorted(tuple(r) for r in one.collect())
    assert a == sorted(tuple(r) for r in many.collect())
    again = clean_transactions(spark.createDataFrame(a, TRANSACTION_SCHEMA))
    assert sorted(tuple(r) for r in again.collect()) == a
    assert a == _python_dedup(_python_fill(rows))


def test_cleaning_rejects_missing_columns_and_empty_tables(spark):
    df = spark.createDataFrame(_rows(5, 4), TRANSACTION_SCHEMA)
    with pytest.raises(ValueError, match="transaction_amount"):
        clean_transactions(df.drop("transaction_amount"))
    with pytest.raises(ValueError, match="no rows"):
        clean_transactions(df.limit(0))


def test_fill_mean_fills_numbers_only(spark):
    rows = [(1, "a", None, None, 1.0, None, None, None), (2, "b", None, None, None, None, None, None),
            (3, "c", None, None, 4.0, None, None, None)]
    df = spark.createDataFrame(rows, TRANSACTION_SCHEMA)
    got = fill_mean(df).orderBy("row_id").collect()
    assert [r["transaction_amount"] for r in got] == [1.0, 2.5, 4.0]
    assert [r["merchant"] for r in got] == [None, None, None]


def test_unknown_strategy_and_method_raise(spark):
    from quarry.operators.cleaning import fill_missing
    from quarry.operators.quality import detect_outliers

    df = spark.createDataFrame(_rows(5, 6), TRANSACTION_SCHEMA)
    with pytest.raises(ValueError):
        fill_missing(df, "median_fill")
    with pytest.raises(ValueError):
        detect_outliers(df, "mad")
    assert fill_missing(df, "forward_fill").filter("merchant is null").count() == 0


def test_fill_forward_buckets_stay_even_across_large_gaps(spark):
    """Ids in two dense stretches far apart, and one id on its own."""
    ids = [*range(5000), *range(10**12, 10**12 + 3000), 10**15]
    rows = [(i, f"m{i}" if n % 700 == 3 else None) for n, i in enumerate(ids)]
    df = spark.createDataFrame(rows, "row_id long, merchant string")
    last, wanted = "Unknown", []
    for i, merchant in rows:
        last = merchant or last
        wanted.append((i, last))
    assert sorted(map(tuple, fill_forward(df, bucket_rows=500).collect())) == wanted
    staged = _in_buckets(df, "row_id", ids[0], ids[-1], len(ids), 16)
    sizes = [r["count"] for r in staged.groupBy("_fill_bucket").count().collect()]
    assert len(sizes) <= 3 * 16 and max(sizes) <= 2 * len(ids) / 16
    order = staged.groupBy("_fill_bucket").agg({"row_id": "min"}).orderBy("_fill_bucket").collect()
    assert [r[1] for r in order] == sorted(r[1] for r in order)
