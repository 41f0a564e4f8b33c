"""Approximate jobs stay within their stated error of the exact ones."""

from __future__ import annotations

import pytest

from quarry.plans import transactions


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_monthly_customers_within_five_percent(spark, request, folder):
    d = request.getfixturevalue(folder)
    exact = {(r["year"], r["month"]): r["customer_count"] for r in transactions.monthly_summary(spark, d).collect()}
    approx = {(r["year"], r["month"]): r["approx_customers"]
              for r in transactions.monthly_customers_approx(spark, d).collect()}
    assert approx.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_sketch_fences_only_move_rows_between_fences(spark, request, folder):
    d = request.getfixturevalue(folder)
    exact = transactions.outliers_iqr(spark, d).collect()
    approx = transactions.outliers_iqr_approx(spark, d).collect()
    if not exact or not approx:
        assert not exact and not approx
        return
    lo_e, hi_e = exact[0]["lower_fence"], exact[0]["upper_fence"]
    lo_a, hi_a = approx[0]["lower_fence"], approx[0]["upper_fence"]
    e = {r["row_id"]: r["transaction_amount"] for r in exact}
    a = {r["row_id"]: r["transaction_amount"] for r in approx}
    for row_id in e.keys() ^ a.keys():
        amount = e.get(row_id, a.get(row_id))
        between_low = min(lo_e, lo_a) <= amount <= max(lo_e, lo_a)
        between_high = min(hi_e, hi_a) <= amount <= max(hi_e, hi_a)
        assert between_low or between_high
