"""Chances of a return against who did return."""

import datetime as dt
from bisect import bisect_left, bisect_right

from quarry.operators.returns import return_chances
from quarry.plans import history, transactions

DAY = dt.date(2023, 6, 1)


def test_chances_order_and_match_who_returned(spark, sf001):
    rows = transactions.raw_transactions(spark, sf001).select("customer_id", "transaction_date").dropna().collect()
    as_of = max(r.transaction_date for r in rows) - dt.timedelta(30)
    returned = {r.customer_id for r in rows if r.transaction_date > as_of}
    found = dict(map(tuple, history.customer_return_job(spark, sf001).collect()))
    assert set(found) == {r.customer_id for r in rows if r.transaction_date <= as_of}
    assert all(0 <= p <= 1 for p in found.values())
    yes = sorted(p for c, p in found.items() if c in returned)
    no = [p for c, p in found.items() if c not in returned]
    right = sum(len(yes) - (bisect_left(yes, p) + bisect_right(yes, p)) / 2 for p in no)
    assert right / (len(yes) * len(no)) >= 0.7
    assert abs(sum(found.values()) / len(found) - len(yes) / len(found)) <= 0.1


def test_later_rows_change_nothing(spark, sf0001):
    raw = transactions.raw_transactions(spark, sf0001)
    early = raw.where("transaction_date <= '2023-06-01'")
    assert sorted(return_chances(raw, DAY).collect()) == sorted(return_chances(early, DAY).collect())


def test_chances_without_a_past(spark):
    schema = "customer_id string, transaction_date date"
    rows = [("a", DAY), ("a", DAY), (None, DAY), ("b", None), ("late", DAY + dt.timedelta(1))]
    df = spark.createDataFrame(rows, schema)
    assert list(map(tuple, return_chances(df, DAY).collect())) == [("a", 0.5)]
    assert return_chances(df.limit(0), DAY).count() == 0
    # Nobody came back before, so nobody is expected to.
    gone = spark.createDataFrame([("a", dt.date(2023, 1, 1)), ("b", dt.date(2023, 2, 1))], schema)
    assert all(r.return_probability < 0.5 for r in return_chances(gone, DAY).collect())
