"""Customer metrics and period summaries on hand-built rows with odd values."""

from __future__ import annotations

import datetime as dt

from quarry.operators.metrics import customer_metrics, daily_summary, transaction_insights
from quarry.sources.tables import TRANSACTION_SCHEMA

D1, D2 = dt.date(2023, 1, 1), dt.date(2023, 1, 11)


def _t(row_id, customer, day, amount, type_):
    return (row_id, f"TXN_{row_id}", customer, day, amount, type_, "m", dt.datetime(2023, 1, 1))


def test_customer_metrics_edge_rules(spark):
    rows = [
        _t(1, "A", D1, 1.01, "refund"),
        _t(2, "A", D2, 2.02, "purchase"),
        _t(3, "A", D2, None, "Purchase"),
        _t(4, "B", None, 5.0, None),
        _t(5, "C", D1, 3.0, None),
        _t(6, "C", D1, 4.0, "zeta"),
        _t(7, None, D1, 9.0, "purchase"),
        _t(8, "D", D1, None, "refund"),
    ]
    got = {r["customer_id"]: r for r in customer_metrics(spark.createDataFrame(rows, TRANSACTION_SCHEMA)).collect()}
    assert set(got) == {"A", "B", "C", "D"}
    a = got["A"]
    assert (a["transaction_amount_sum"], a["transaction_amount_mean"], a["transaction_amount_count"]) == (3.03, 1.52, 2)
    assert a["transaction_type_mode"] == "Purchase"
    assert a["days_active"] == 10 and a["avg_transaction_per_day"] == 0.2
    b = got["B"]
    assert b["transaction_date_min"] is None and b["days_active"] is None
    assert b["avg_transaction_per_day"] is None and b["transaction_type_mode"] == "purchase"
    assert b["transaction_amount_std"] is None
    c = got["C"]
    assert c["days_active"] == 0 and c["avg_transaction_per_day"] == 2.0
    assert c["transaction_type_mode"] == "zeta"
    d = got["D"]
    assert (d["transaction_amount_sum"], d["transaction_amount_mean"], d["transaction_amount_count"]) == (0.0, None, 0)


def test_daily_mean_rounds_half_to_even(spark):
    # 0.01 + 0.02 = 0.03 over 2 rows: 1.5 cents, a tie that rounds to 2 cents.
    rows = [_t(1, "A", D1, 0.01, "x"), _t(2, "B", D1, 0.02, "x"), _t(3, "A", D2, 0.01, "x"), _t(4, "A", D2, 0.04, "x")]
    got = {r["transaction_date"]: r for r in daily_summary(spark.createDataFrame(rows, TRANSACTION_SCHEMA)).collect()}
    assert got[D1]["amount_mean"] == 0.02 and got[D1]["customer_count"] == 2
    assert got[D2]["amount_mean"] == 0.02 and got[D2]["customer_count"] == 1


def test_insight_keys(spark):
    rows = [_t(1, "A", D1, 1.0, "purchase"), _t(2, "A", None, 2.0, None)]
    got = {(r["analysis"], r["group_key"], r["statistic"]): r["value"]
           for r in transaction_insights(spark.createDataFrame(rows, TRANSACTION_SCHEMA)).collect()}
    assert got[("day_of_week_patterns", "6", "sum")] == 1.0
    assert got[("weekend_analysis", "true", "count")] == 1.0
    assert got[("weekend_analysis", "false", "sum")] == 2.0
    assert got[("monthly_trends", "2023-01", "mean")] == 1.0
    assert ("transaction_type_analysis", None, "sum") not in got
    assert len(got) == 15
