"""Mixtures: exact targets, totals near them, and the same result for every partitioning."""

import random
from fractions import Fraction

import pytest

from quarry.llm.mixture import document_mixture, flight, mix_sources, targets
from tests.llm.samples import sentence


def plain_targets(sizes, weights, total, most):
    """One source after the other is filled up, always the one that is full first."""
    left, out = dict(enumerate(sizes)), {}
    while left:
        unit = total / sum(weights[i] for i in left)
        first = min(left, key=lambda i: Fraction(most * sizes[i], weights[i]))
        if most * sizes[first] > unit * weights[first]:
            return [out[i] if i in out else unit * weights[i] for i in range(len(sizes))]
        out[first] = Fraction(most * left.pop(first))
        total -= out[first]
    return [out[i] for i in range(len(sizes))]


def test_targets_share_what_is_over():
    rng = random.Random(1)
    for _ in range(200):
        sizes = [rng.choice([0, 1, 10, rng.randint(1, 1000)]) for _ in range(rng.randint(1, 8))]
        weights = [rng.randint(1, 3) for _ in sizes]
        total = Fraction(3 * sum(sizes), 2)
        found = targets(sizes, weights, total, 2)
        assert found == plain_targets(sizes, weights, total, 2) and sum(found) == total


def test_flight_keeps_number_and_size():
    rng = random.Random(2)
    taken = [0] * 40
    sizes = [rng.choice([5, 5, rng.randint(1, 5000)]) for _ in taken]
    for seed in range(2000):
        after = flight(sizes, [0.3] * len(sizes), random.Random(seed))
        assert sum(0 < x < 1 for x in after) <= 2
        assert sum(after) == pytest.approx(12)
        assert sum(s * x for s, x in zip(sizes, after)) == pytest.approx(0.3 * sum(sizes))
        taken = [a + b for a, b in zip(taken, after)]
    assert all(0.25 < x / 2000 < 0.35 for x in taken)  # every document keeps its chance


def corpus(spark):
    rng = random.Random(3)
    rows = [(i, sentence(i, rng.randint(1, 90)), rng.choice(["a", "a", "a", "B", "é", None])) for i in range(1500)]
    rows += rows[:20] + [(None, "x y", "a")] * 30 + [(9000, None, "a"), (9001, " \n", "empty"), (9002, "", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 AS size", "2 AS block")


@pytest.mark.parametrize("block", [40, 10_000])
def test_mixture_comes_near_its_targets(spark, block):
    docs = corpus(spark)
    rows = mix_sources(docs, block=block).collect()
    sizes = sorted((r.doc_id or -1, len((r.text or "").split())) for r in docs.collect())
    assert sorted((r.doc_id or -1, r["size"]) for r in rows) == sizes
    assert all(r.taken in (0, r["size"], 2 * r["size"]) for r in rows)
    by_source = {}
    for r in rows:
        by_source.setdefault((r.source_size, r.target), []).append(r)
    assert sum(target for _, target in by_source) == pytest.approx(1.5 * sum(s for _, s in sizes))
    for (size, target), own in by_source.items():
        assert sum(r["size"] for r in own) == size and target <= 2 * size
        assert abs(sum(r.taken for r in own) - target) <= max(r["size"] for r in own)


def test_same_mixture_for_every_partitioning(spark):
    docs = corpus(spark).where("doc_id IS NOT NULL")
    one, other = (sorted(map(tuple, mix_sources(docs.repartition(n), block=100).collect())) for n in (2, 7))
    assert one == other
    assert mix_sources(docs.limit(0)).count() == 0


def test_registered_mixture(spark, odd_dir):
    rows = document_mixture(spark, odd_dir).collect()
    assert len(rows) == spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    assert sum(r.taken for r in rows) == pytest.approx(1.5 * sum(r["size"] for r in rows), rel=0.05)
