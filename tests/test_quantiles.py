"""Exact quantiles against numpy, including ties, nulls and forced histogram passes."""

from __future__ import annotations

import random

import numpy as np
import pytest

from quarry.operators import quantiles
from quarry.operators.quantiles import exact_quantiles


def test_linear_interpolation_small(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    assert exact_quantiles(df, "x", [0.25, 0.75]) == [1.75, 3.25]


def test_empty_and_single(spark):
    assert exact_quantiles(spark.createDataFrame([(None,)], "x double"), "x", [0.5]) == [None]
    assert exact_quantiles(spark.createDataFrame([(7.5,)], "x double"), "x", [0.25, 0.75]) == [7.5, 7.5]


@pytest.mark.parametrize("direct_limit,bins", [(quantiles.DIRECT_LIMIT, 4096), (3, 4), (1, 2)])
def test_matches_numpy(spark, monkeypatch, direct_limit, bins):
    monkeypatch.setattr(quantiles, "DIRECT_LIMIT", direct_limit)
    monkeypatch.setattr(quantiles, "HISTOGRAM_BINS", bins)
    monkeypatch.setattr(quantiles.values_at_ranks, "__defaults__", (None, bins, direct_limit))
    rng = random.Random(5)
    values = [round(rng.lognormvariate(4, 2), 2) for _ in range(3000)] + [5.0] * 400 + [-1e6, 1e9]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)] * 10, "x double").repartition(6)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0]
    got = exact_quantiles(df, "x", probs)
    want = np.quantile(np.array(values), probs, method="linear")
    assert np.allclose(got, want, rtol=1e-12, atol=1e-9)
