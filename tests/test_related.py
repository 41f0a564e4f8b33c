"""Related titles against all pairs."""

import random

import pytest

from quarry.operators import related
from quarry.operators.related import related_titles
from quarry.plans import catalog, catalog_review


def by_all_pairs(titles, k):
    """``titles`` holds id, people and genres; every pair is compared."""
    found = []
    titles = [(i, set(people), set(genres)) for i, people, genres in titles]
    for i, people, genres in titles:
        others = [(-len(people & p), -len(genres & g), j) for j, p, g in titles if j != i and people & p]
        found += [(i, n, j, -p, -g) for n, (p, g, j) in enumerate(sorted(others)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("frequent", [0, 4, 20, 1000])
def test_related_equals_all_pairs(spark, frequent):
    rng = random.Random(4)
    names = ["star"] * 30 + [f"often {i % 4}" for i in range(24)] + [f"rare {i}" for i in range(60)]
    rows = [(f"t{i}", rng.choices(names, k=rng.randint(0, 5)), rng.choices("abcD", k=rng.randint(0, 3))) for i in range(150)]
    rows += [(f"same{i}", ["star", "often 1"], ["a"]) for i in range(30)] + [("alone", ["Star"], ["a"]), ("none", [], ["a"])]
    df = spark.createDataFrame(rows, "show_id string, people array<string>, genres array<string>")
    for k in (1, 5):
        assert sorted(tuple(r) for r in related_titles(df, k, frequent).collect()) == by_all_pairs(rows, k)
    assert related_titles(df.limit(0), 5, frequent).count() == 0


def test_many_genres_and_frequent_people(spark):
    rng = random.Random(5)
    people = [f"often {i}" for i in range(6)]
    rows = [(f"t{i:03}", rng.sample(people, rng.randint(1, 4)), rng.sample("abcdefghij", rng.choice((0, 1, 2, 6, 7, 10)))) for i in range(120)]
    df = spark.createDataFrame(rows, "show_id string, people array<string>, genres array<string>")
    assert sorted(tuple(r) for r in related_titles(df, 3, 5).collect()) == by_all_pairs(rows, 3)


def test_one_frequent_person_needs_no_pairs(spark):
    """Titles that share only one frequent person meet its first titles by genre, not all others."""
    rows = [((["star"], [f"genre {i}"]), [f"t{i:04}"]) for i in range(300)]
    kinds = spark.createDataFrame(rows, "kind struct<frequent: array<string>, genres: array<string>>, ids array<string>")
    assert related._compared(kinds, kinds, 2, 5).count() == 0
    assert related._by_one_person(kinds, 5).count() == 300 * (6 + 1)


def test_related_titles_of_the_catalog(spark, sf0001):
    def pieces(text):
        return [x.strip() for x in text.split(",") if x.strip()]

    rows = catalog.unified_catalog(spark, sf0001).select("show_id", "cast", "director", "listed_in").collect()
    titles = [(r.show_id, pieces(r.cast) + pieces(r.director), pieces(r.listed_in)) for r in rows]
    found = catalog_review.related_titles_job(spark, sf0001).collect()
    assert sorted(tuple(r) for r in found) == by_all_pairs(titles, 5)
