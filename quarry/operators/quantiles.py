"""Exact quantiles without buffering a column in one task.

Spark's exact ``percentile`` merges a value-count map of the whole column in one task, which does
not fit at scale. Here each needed order statistic is found in a few distributed passes:

1. one aggregation gives the count, the range and sketch quantiles (``percentile_approx``) just
   below and above each wanted quantile, which bracket its rank;
2. one aggregation counts the values below and inside every bracket, which proves (or refutes)
   that the bracket holds the rank;
3. when a bracket is small (at most ``direct_limit`` values, a fixed bound), its values are read
   and sorted directly; otherwise it is narrowed with equal-width histograms of ``bins`` bins,
   each an aggregation that returns at most ``bins`` rows per bracket, until it is small.

Every pass is a map-side combined aggregation or a filter; nothing unbounded reaches the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HISTOGRAM_BINS = 4096
DIRECT_LIMIT = 1 << 16
MAX_PASSES = 64
SKETCH_ACCURACY = 10000


def _values(df: DataFrame, column: str) -> DataFrame:
    v = F.col(column).cast("double")
    return df.select(v.alias("v")).filter(F.col("v").isNotNull() & ~F.isnan("v"))


def _verify(vals: DataFrame, brackets: dict[int, tuple[float, float]]) -> dict[int, tuple[int, int]]:
    """(values below, values inside) of each rank's bracket, in one aggregation."""
    intervals = sorted(set(brackets.values()))
    aggs = []
    for i, (a, b) in enumerate(intervals):
        aggs.append(F.count_if(F.col("v") < a).alias(f"below{i}"))
        aggs.append(F.count_if(F.col("v").between(a, b)).alias(f"inside{i}"))
    row = vals.agg(*aggs).first()
    out = {}
    for r, interval in brackets.items():
        i = intervals.index(interval)
        out[r] = (int(row[f"below{i}"]), int(row[f"inside{i}"]))
    return out


def _read_small(vals: DataFrame, pending: dict[int, tuple[float, float, int, int]]) -> dict[int, float]:
    """Resolve ranks whose brackets hold few values by sorting those values (one pass)."""
    intervals = sorted({(a, b) for a, b, _, _ in pending.values()})
    cond = F.lit(False)
    for a, b in intervals:
        cond = cond | F.col("v").between(a, b)
    values = sorted(r[0] for r in vals.filter(cond).collect())
    found = {}
    for r, (a, b, below, _) in pending.items():
        inside = [v for v in values if a <= v <= b]
        found[r] = inside[r - below]
    return found


def _narrow(vals: DataFrame, pending: dict, bins: int) -> dict:
    """One histogram pass: replace every bracket by the bin that holds its rank."""
    intervals = sorted({(a, b) for a, b, _, _ in pending.values()})
    tagged = []
    for i, (a, b) in enumerate(intervals):
        scaled = F.floor((F.col("v") - F.lit(a)) / F.lit(b - a) * F.lit(bins))
        tagged.append(
            F.when(
                F.col("v").between(a, b),
                F.struct(F.lit(i).alias("t"), F.least(scaled.cast("long"), F.lit(bins - 1)).alias("b")),
            )
        )
    hist = (
        vals.select(F.explode(F.filter(F.array(*tagged), lambda x: x.isNotNull())).alias("k"), "v")
        .groupBy("k.t", "k.b")
        .agg(F.count("v").alias("c"), F.min("v").alias("lo"), F.max("v").alias("hi"))
        .collect()
    )
    by_interval: dict[int, list] = {}
    for row in hist:
        by_interval.setdefault(row["t"], []).append(row)
    narrowed = {}
    for r, (a, b, below, _) in pending.items():
        seen = below
        for row in sorted(by_interval[intervals.index((a, b))], key=lambda x: x["b"]):
            if r < seen + row["c"]:
                narrowed[r] = (float(row["lo"]), float(row["hi"]), seen, int(row["c"]))
                break
            seen += row["c"]
    return narrowed


def values_at_ranks(
    vals: DataFrame,
    ranks: list[int],
    n: int,
    lo: float,
    hi: float,
    brackets: dict[int, tuple[float, float]] | None = None,
    bins: int = HISTOGRAM_BINS,
    direct_limit: int = DIRECT_LIMIT,
) -> dict[int, float]:
    """The value of each 0-based rank among the ``n`` values of column ``v`` of ``vals``.

    ``brackets`` optionally proposes a value interval per rank; an interval is used only after a
    count proves it holds the rank, else the search starts from the full range [lo, hi].
    """
    pending = {r: (lo, hi, 0, n) for r in set(ranks)}
    if brackets:
        counts = _verify(vals, brackets)
        for r, (a, b) in brackets.items():
            below, inside = counts[r]
            if below <= r < below + inside:
                pending[r] = (a, b, below, inside)
    found: dict[int, float] = {}
    for _ in range(MAX_PASSES):
        for r, (a, b, _, _) in list(pending.items()):
            if a == b:
                found[r] = a
                del pending[r]
        small = {r: p for r, p in pending.items() if p[3] <= direct_limit}
        if small:
            found.update(_read_small(vals, small))
            for r in small:
                del pending[r]
        if not pending:
            return found
        pending = _narrow(vals, pending, bins)
    raise RuntimeError("quantile search did not converge")


def exact_quantiles(
    df: DataFrame, column: str, probs: list[float], accuracy: int = SKETCH_ACCURACY
) -> list[float | None]:
    """Quantiles of the non-null ``column`` with linear interpolation between order statistics.

    On 1, 2, 3, 4 the 0.25 and 0.75 quantiles are 1.75 and 3.25. None when there are no values.
    """
    vals = _values(df, column)
    margin = 2.0 / accuracy
    edges = sorted({max(0.0, p - margin) for p in probs} | {min(1.0, p + margin) for p in probs})
    stats = vals.agg(
        F.count("v").alias("n"),
        F.min("v").alias("lo"),
        F.max("v").alias("hi"),
        F.percentile_approx("v", edges, accuracy).alias("q"),
    ).first()
    n = int(stats["n"])
    if n == 0:
        return [None for _ in probs]
    sketch = dict(zip(edges, stats["q"]))
    spots, brackets = [], {}
    for p in probs:
        pos = p * (n - 1)
        low = int(math.floor(pos))
        high = min(low + 1, n - 1)
        spots.append((low, high, pos - low))
        bracket = (float(sketch[max(0.0, p - margin)]), float(sketch[min(1.0, p + margin)]))
        brackets[low] = brackets[high] = bracket
    at = values_at_ranks(
        vals, sorted(brackets), n, float(stats["lo"]), float(stats["hi"]), brackets
    )
    return [at[low] + (at[high] - at[low]) * frac for low, high, frac in spots]


def approx_quantiles(
    df: DataFrame, column: str, probs: list[float], accuracy: int = SKETCH_ACCURACY
) -> list[float | None]:
    """Quantiles from Spark's mergeable sketch; each is an actual value whose rank is off by at
    most about ``n / accuracy`` (``accuracy`` 10000 keeps it within 0.1% of the ranks)."""
    row = _values(df, column).agg(
        F.percentile_approx("v", list(probs), accuracy).alias("q")
    ).first()
    q = row["q"]
    return [None for _ in probs] if q is None else [float(x) for x in q]
