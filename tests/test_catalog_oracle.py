"""Catalog jobs against reference SQL over the sf0.01 tables and the odd tables (nulls, repeated rows and keys)."""

from __future__ import annotations

import pytest

from quarry.plans import catalog as c
from tests.compare import assert_same, duck

CASES = [
    ("catalog_staging", c.CATALOG_STAGING_SQL, ["row_id"]),
    ("catalog_source_load", c.CATALOG_SOURCE_LOAD_SQL, ["row_id"]),
    ("catalog_consolidation_job", c.CATALOG_CONSOLIDATION_JOB_SQL, ["show_id"]),
    ("catalog_delivery_replay", c.CATALOG_DELIVERY_REPLAY_SQL, ["show_id"]),
    ("catalog_constraint_violations", c.CATALOG_CONSTRAINT_VIOLATIONS_SQL, ["platform", "snapshot_date", "show_id"]),
    ("title_merge_keys", c.TITLE_MERGE_KEYS_SQL, ["row_id"]),
    ("title_lists", c.TITLE_LISTS_SQL, ["show_id"]),
    ("multi_platform_titles", c.MULTI_PLATFORM_TITLES_SQL, ["show_id"]),
    ("exclusive_titles", c.EXCLUSIVE_TITLES_SQL, ["show_id"]),
    ("titles_by_platform", c.TITLES_BY_PLATFORM_SQL, ["show_id"]),
    ("recent_movies", c.RECENT_MOVIES_SQL, ["show_id"]),
    ("titles_by_genre", c.TITLES_BY_GENRE_SQL, ["show_id"]),
    ("merge_stats", c.MERGE_STATS_SQL, None),
    ("type_counts", c.TYPE_COUNTS_SQL, None),
    ("platform_stats", c.PLATFORM_STATS_SQL, None),
    ("exclusive_counts", c.EXCLUSIVE_COUNTS_SQL, ["platform"]),
    ("overlap_distribution", c.OVERLAP_DISTRIBUTION_SQL, ["category"]),
    ("recent_movie_counts", c.RECENT_MOVIE_COUNTS_SQL, ["platform"]),
    ("genre_movie_counts", c.GENRE_MOVIE_COUNTS_SQL, ["platform"]),
    ("top_genres", c.TOP_GENRES_SQL, ["genre"]),
    ("catalog_validation_report", c.CATALOG_VALIDATION_REPORT_SQL, ["metric"]),
    ("catalog_etl_job", c.CATALOG_VALIDATION_REPORT_SQL, ["metric"]),
    ("top_recent_multi_platform", c.TOP_RECENT_MULTI_PLATFORM_SQL, ["show_id"]),
    ("top_by_platform_count", c.TOP_BY_PLATFORM_COUNT_SQL, ["show_id"]),
    ("top_directors", c.TOP_DIRECTORS_SQL, ["director"]),
    ("rich_exclusive_movies", c.RICH_EXCLUSIVE_MOVIES_SQL, ["show_id"]),
    ("sample_multi_platform", c.SAMPLE_MULTI_PLATFORM_SQL, ["show_id"]),
    ("catalog_csv_roundtrip", c.CATALOG_CSV_ROUNDTRIP_SQL, ["row_id"]),
]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name,sql,key", CASES, ids=[x[0] for x in CASES])
def test_matches_reference_sql(spark, request, folder, name, sql, key):
    data = request.getfixturevalue(folder)
    assert_same(getattr(c, name)(spark, data), duck(data), sql, key)
