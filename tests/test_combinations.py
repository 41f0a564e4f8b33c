"""Recurring combinations against all intersections of lists."""

import random

import pytest

from quarry.operators.combinations import frequent_combinations
from quarry.plans import catalog, catalog_review


def all_closed(lists, least):
    """What any number of lists share, counted over all lists."""
    lists = [frozenset(x) for x in lists]
    shared = set(lists)
    new = shared
    while new:
        new = {a & b for a in new for b in set(lists)} - shared
        shared |= new
    counts = {s: sum(s <= x for x in lists) for s in shared if len(s) > 1}
    return sorted((sorted(s), n) for s, n in counts.items() if n >= least)


@pytest.mark.parametrize("least", [1, 2, 3])
def test_combinations_equal_all_intersections(spark, least):
    rng = random.Random(9)
    lists = [rng.choices("abcdefgé", k=rng.randint(0, 6)) for _ in range(60)]
    lists += [list("xyz")] * 3 + [["Drama", *rng.choices("abc", k=2)] for _ in range(30)]
    lists += [[f"m{i}" for i in range(25)]] * 3  # has 2 ** 25 subsets, and one closed set
    df = spark.createDataFrame(list(enumerate(lists)), "id long, names array<string>")
    found = frequent_combinations(df, "id", "names", least).collect()
    assert sorted((r.members, r.list_count) for r in found) == all_closed(lists, least)
    assert frequent_combinations(df.limit(0), "id", "names", least).count() == 0


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_recurring_combinations_of_the_catalog(spark, request, folder):
    data = request.getfixturevalue(folder)
    titles = catalog.title_lists(spark, data).collect()
    found = catalog_review.recurring_combinations_job(spark, data).collect()
    for name, column in (("cast", "cast_members"), ("genres", "genres")):
        own = sorted((r.members, r.title_count) for r in found if r.list_name == name)
        assert own == all_closed([r[column] for r in titles], 3)
