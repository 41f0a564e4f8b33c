"""Revisions, lifecycle, refunds and period sketches against SQL and plain Python."""

import datetime as dt
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from quarry.operators import history as operators
from quarry.operators.history import customer_lifecycle, refund_matches
from quarry.plans import history, transactions
from tests.compare import assert_same, duck

FOLDERS = pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
DAY = dt.date(2023, 1, 1)


@FOLDERS
def test_revisions_equal_reruns(spark, request, folder):
    data = request.getfixturevalue(folder)
    revisions = history.daily_revisions_job(spark, data)
    assert_same(revisions, duck(data), history.DAILY_REVISIONS_SQL, ["run_date", "transaction_date"])
    last = revisions.groupBy("transaction_date").agg({"run_date": "max"}).withColumnRenamed("max(run_date)", "run_date")
    last = last.join(revisions, ["run_date", "transaction_date"]).drop("run_date")
    daily = transactions.daily_summary(spark, data).select(*last.columns)
    assert sorted(last.collect()) == sorted(daily.collect())


def test_revisions_deal_transactions_out_before_gathering_them(spark, sf0001, capsys):
    operators.daily_revisions(transactions.raw_transactions(spark, sf0001)).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning(customer_id") == 1
    assert "keys=[customer_id" not in plan and "keys=[transaction_date#" in plan  # hash tables hold dates only


@FOLDERS
def test_lifecycle_equals_a_count_per_window(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same(history.customer_lifecycle_job(spark, data), duck(data), history.CUSTOMER_LIFECYCLE_SQL, ["activity_date"])


def test_lifecycle_edges(spark):
    days = [("a", 0), ("a", 2), ("a", 5), ("b", 0), ("b", 0), ("c", None), (None, 9)]
    rows = [(c, None if d is None else DAY + dt.timedelta(d)) for c, d in days]
    df = spark.createDataFrame(rows, "customer_id string, transaction_date date")
    found = [tuple(r)[1:] for r in customer_lifecycle(df, 2).orderBy("activity_date").collect()]
    assert found == [(2, 2, 0, 0), (2, 0, 0, 0), (1, 0, 0, 1), (1, 0, 0, 0), (0, 0, 0, 1), (1, 0, 1, 0)]
    assert customer_lifecycle(df.limit(0)).count() == 0


def plain_matches(rows):
    """Each refund in order of date takes the latest open purchase."""
    kept = {}
    for row_id, customer, date, amount, kind in rows:
        kind = kind and kind.strip().lower()
        kept[customer, date, amount, kind] = min(row_id, kept.get((customer, date, amount, kind), row_id))
    open_, found = defaultdict(list), []
    for (customer, date, amount, kind), row in sorted(kept.items(), key=lambda x: (x[0][1] or DAY, x[0][3] or "")):
        if kind == "purchase" and date:
            open_[customer, amount].append((date, row))
        if kind == "refund":
            taken = None not in (customer, date, amount) and open_[customer, amount]
            day, purchase = taken.pop() if taken else (None, None)
            found.append((row, purchase, day and (date - day).days))
    return sorted(found, key=lambda r: r[0])


COLUMNS = ["row_id", "customer_id", "transaction_date", "transaction_amount", "transaction_type"]


def test_refunds_equal_a_row_by_row_matching(spark, odd_dir):
    rng = random.Random(4)
    kinds = ["purchase", "refund", " Refund　", "subscription", None]
    rows = []
    for i in range(6000):
        customer = "busy" if rng.random() < 0.4 else rng.choice("abcdefgh")
        date = DAY + dt.timedelta(rng.randint(0, 60)) if rng.random() > 0.02 else None
        rows.append((i, customer if i % 50 else None, date, rng.choice([20.0, 5.5, None]), rng.choice(kinds)))
    schema = "row_id long, customer_id string, transaction_date date, transaction_amount double, transaction_type string"
    given = spark.createDataFrame(rows, schema)
    for df in (given, given.limit(0), transactions.raw_transactions(spark, odd_dir).select(*COLUMNS)):
        found = sorted(map(tuple, refund_matches(df).collect()), key=lambda r: r[0])
        assert found == plain_matches(map(tuple, df.collect()))


def within_rank(values, estimate, q):
    """At most 1 % of the values more than stated lie on either side of the estimate."""
    if not values:
        return estimate is None
    below, above = bisect_left(values, estimate), len(values) - bisect_right(values, estimate)
    return below <= (q + 0.01) * len(values) + 1 and above <= (1 - q + 0.01) * len(values) + 1


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_period_estimates_are_near(spark, request, folder):
    data = request.getfixturevalue(folder)
    customers, amounts = defaultdict(set), defaultdict(list)
    for r in transactions.distinct_transactions(spark, data).where("transaction_date IS NOT NULL").collect():
        d = r.transaction_date
        for period in (f"{d:%Y-%m}", f"{d.year}-Q{(d.month + 2) // 3}", f"{d.year}"):
            customers[period] |= {r.customer_id} - {None}
            amounts[period] += [] if r.transaction_amount is None else [r.transaction_amount]
    found = {r.period: r for r in history.period_estimates_job(spark, data).collect()}
    assert set(found) == set(customers)
    for period, r in found.items():
        assert abs(r.approx_customers - len(customers[period])) <= 0.05 * len(customers[period])
        values = sorted(amounts[period])
        assert all(within_rank(values, r[name], q) for name, q in operators.QUARTILES.items())


def test_period_without_amounts_has_no_quartiles(spark):
    schema = "customer_id string, transaction_date date, transaction_amount double"
    df = spark.createDataFrame([(None, DAY, None), ("a", dt.date(2023, 2, 1), 3.0)], schema)
    found = {r.period: tuple(r)[1:] for r in operators.period_estimates(operators.daily_sketches(df)).collect()}
    assert found == {p: (1, 3.0, 3.0, 3.0) for p in ("2023-02", "2023-Q1", "2023")} | {"2023-01": (0, None, None, None)}
