"""Catalog conforming and merging on hand-built deliveries with odd values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.operators import catalog, catalog_queries
from quarry.sources.tables import CATALOG_TITLES_SCHEMA

DAY = dt.date(2023, 12, 31)
OLD = dt.date(2023, 6, 30)
PLATFORMS = [("netflix", "Netflix", 1, "n.csv"), ("disney", "Disney+", 2, "d.csv"),
             ("hulu", "Hulu", 3, "h.csv"), ("prime", "Prime Video", 4, "p.csv")]


def _row(row_id, platform, show_id, title, director=None, cast=None, year=None, day=DAY,
         type_="Movie", listed_in=None):
    return (row_id, platform, day, show_id, type_, title, director, cast, None, None, year, None,
            None, listed_in, None)


@pytest.fixture()
def platforms(spark):
    return spark.createDataFrame(PLATFORMS, "platform string, label string, source_rank int, file_name string")


def test_merge_rules(spark, platforms):
    rows = [
        _row(5, "hulu", "h1", " The Film\t", director="Hulu Dir", year="2019.7"),
        _row(2, "netflix", "n1", "the film", director="", cast="A, B", year="0"),
        _row(9, "prime", "p1", "THE FILM　", director="Prime Dir", cast="C", year="2001"),
        _row(1, "disney", "d1", "Other", director=" ", year=" 2005 "),
        _row(3, "disney", "d2", "NA", director="NA", year="n.d."),
        _row(4, "prime", "p2", None, director="X", year="-1"),
        _row(7, "netflix", "n9", "Old", day=OLD),
    ]
    titles = spark.createDataFrame(rows, CATALOG_TITLES_SCHEMA)
    merged = catalog.merge_titles(catalog.staging(titles, platforms))
    got = {r["show_id"]: r for r in merged.collect()}
    assert set(got) == {"netflix_n1", "disney_d1", "disney_d2"}
    film = got["netflix_n1"]
    assert film["title"] == "the film"
    assert film["director"] == "Hulu Dir"
    assert film["cast"] == "A, B"
    assert film["release_year"] == 2019
    assert (film["in_netflix"], film["in_disney"], film["in_hulu"], film["in_prime"]) == (True, False, True, True)
    assert got["disney_d1"]["director"] == " "
    assert got["disney_d1"]["release_year"] == 2005
    blank = got["disney_d2"]
    assert blank["title"] == "" and blank["in_prime"] and blank["release_year"] == 0
    assert blank["director"] == "X"


def test_repeated_ids_fail_the_load(spark, platforms):
    rows = [_row(1, "netflix", "s1", "A"), _row(2, "netflix", "s1", "B")]
    staged = catalog.staging(spark.createDataFrame(rows, CATALOG_TITLES_SCHEMA), platforms)
    with pytest.raises(catalog.KeyViolation):
        catalog.require_unique_ids(staged)


def test_unknown_platform_fails(spark):
    titles = spark.createDataFrame([_row(1, "netflix", "s1", "A")], CATALOG_TITLES_SCHEMA)
    with pytest.raises(ValueError):
        catalog.source_load(titles, "hbo")


def test_empty_catalog_counts_are_zero(spark, platforms):
    titles = spark.createDataFrame([], CATALOG_TITLES_SCHEMA)
    merged = catalog.merge_titles(catalog.staging(titles, platforms))
    stats = catalog_queries.platform_stats(merged).first()
    assert tuple(stats) == (0, 0, 0, 0, 0)
    assert catalog_queries.exclusive_counts(merged).count() == 4


def test_genre_pattern_is_case_sensitive_like(spark, platforms):
    rows = [
        _row(1, "netflix", "a", "A", listed_in="Action & Adventure"),
        _row(2, "netflix", "b", "B", listed_in="action"),
        _row(3, "netflix", "c", "C", listed_in="Act_on"),
    ]
    merged = catalog.merge_titles(catalog.staging(spark.createDataFrame(rows, CATALOG_TITLES_SCHEMA), platforms))
    ids = {r["show_id"] for r in catalog_queries.titles_by_genre(merged, "Act_on").collect()}
    assert ids == {"netflix_a", "netflix_c"}


def test_title_files_load_like_the_table(spark, sf001, scratch_dir):
    from quarry.plans import catalog as plans
    from quarry.sources.csv import write_csv

    current = catalog.latest_deliveries(plans.titles(spark, sf001))
    platforms_table = plans.platforms(spark, sf001)
    for source in platforms_table.collect():
        rows = current.filter(F.col("platform") == source["platform"]).orderBy("row_id")
        if source["platform"] != "prime":
            write_csv(rows.drop("row_id", "platform", "snapshot_date"), f"{scratch_dir}/{source['file_name']}",
                      single_file=True)
    loaded = plans.read_title_files(spark, scratch_dir, platforms_table, DAY)
    from_files = catalog.merge_titles(catalog.staging(loaded, platforms_table)).drop("show_id")
    from_table = catalog.merge_titles(
        catalog.staging(current.filter(F.col("platform") != "prime"), platforms_table)
    ).drop("show_id")
    assert sorted(map(tuple, from_files.collect())) == sorted(map(tuple, from_table.collect()))
