"""Questions answered from the unified catalog: availability, listings, counts and rankings.

Counts that the reports need together are taken in one aggregation of conditional counts.
Unbounded listings are numbered with ``number_rows`` (distributed); top-k lists use a bounded sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import contains_pattern, split_list
from quarry.operators.catalog import (
    CATALOG_COLUMNS,
    FLAGS,
    PLATFORM_LABELS,
    PLATFORMS,
    check_platform,
)
from quarry.operators.ordering import number_rows, top_rows

MOVIE = "Movie"
TV_SHOW = "TV Show"


def platform_count() -> Column:
    """Number of platforms a title is on."""
    return sum((F.col(f).cast("int") for f in FLAGS), F.lit(0)).cast("int")


def platforms_list() -> Column:
    """Labels of the title's platforms in the fixed platform order, joined by ', '."""
    labels = F.array(
        *[F.when(F.col(f"in_{p}"), F.lit(PLATFORM_LABELS[p])) for p in PLATFORMS]
    )
    return F.array_join(F.array_compact(labels), ", ")


def only_on(platform: str) -> Column:
    """The title is on ``platform`` and on no other."""
    check_platform(platform)
    others = [F.col(f"in_{p}") for p in PLATFORMS if p != platform]
    cond = F.col(f"in_{platform}")
    for o in others:
        cond = cond & ~o
    return cond


def title_lists(catalog: DataFrame) -> DataFrame:
    return catalog.select(
        "show_id",
        split_list("listed_in").alias("genres"),
        split_list("cast").alias("cast_members"),
        platform_count().alias("platform_count"),
        platforms_list().alias("platforms"),
    )


def multi_platform_titles(catalog: DataFrame, min_platforms: int = 2) -> DataFrame:
    rows = catalog.withColumn("platform_count", platform_count()).filter(
        F.col("platform_count") >= min_platforms
    )
    numbered = number_rows(
        rows,
        [F.col("platform_count").desc(), F.col("release_year").desc(), F.col("show_id").asc()],
    )
    return numbered.select("position", *CATALOG_COLUMNS, "platform_count")


def exclusive_titles(catalog: DataFrame, platform: str) -> DataFrame:
    return catalog.filter(only_on(platform)).select(*CATALOG_COLUMNS)


def titles_by_platform(
    catalog: DataFrame, platform: str, content_type: str | None = None
) -> DataFrame:
    check_platform(platform)
    rows = catalog.filter(F.col(f"in_{platform}"))
    if content_type is not None:
        rows = rows.filter(F.col("type") == F.lit(content_type))
    numbered = number_rows(rows, [F.col("release_year").desc(), F.col("show_id").asc()])
    return numbered.select("position", *CATALOG_COLUMNS)


def recent_movies(
    catalog: DataFrame, platform: str | None = None, year_threshold: int = 2015
) -> DataFrame:
    rows = catalog.filter((F.col("type") == MOVIE) & (F.col("release_year") > year_threshold))
    if platform in PLATFORMS:
        rows = rows.filter(F.col(f"in_{platform}"))
    numbered = number_rows(
        rows, [F.col("release_year").desc(), F.col("title").asc(), F.col("show_id").asc()]
    )
    return numbered.select("position", *CATALOG_COLUMNS)


def titles_by_genre(catalog: DataFrame, genre: str) -> DataFrame:
    rows = catalog.filter(contains_pattern("listed_in", genre))
    numbered = number_rows(rows, [F.col("release_year").desc(), F.col("show_id").asc()])
    return numbered.select("position", *CATALOG_COLUMNS)


def _count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("long")


def merge_stats(catalog: DataFrame) -> DataFrame:
    return catalog.agg(
        F.count(F.lit(1)).alias("total_titles"),
        _count_if(platform_count() > 1).alias("multi_platform_titles"),
    )


def type_counts(catalog: DataFrame) -> DataFrame:
    return catalog.agg(
        F.count(F.lit(1)).alias("total_titles"),
        _count_if(F.col("type") == MOVIE).alias("movies"),
        _count_if(F.col("type") == TV_SHOW).alias("tv_shows"),
    )


def platform_stats(catalog: DataFrame) -> DataFrame:
    return catalog.agg(
        *[_count_if(F.col(f"in_{p}")).alias(f"{p}_titles") for p in PLATFORMS],
        F.count(F.lit(1)).alias("total_titles"),
    )


def _per_platform(catalog: DataFrame, cond, name: str) -> DataFrame:
    """One row per platform code: count of titles where ``cond(platform)`` holds."""
    wide = catalog.agg(*[_count_if(cond(p)).alias(p) for p in PLATFORMS])
    return wide.unpivot([], list(PLATFORMS), "platform", name)


def exclusive_counts(catalog: DataFrame) -> DataFrame:
    return _per_platform(catalog, only_on, "exclusive_titles")


def overlap_distribution(catalog: DataFrame) -> DataFrame:
    wide = catalog.agg(
        _count_if(platform_count() == 1).alias("Single platform"),
        _count_if(platform_count() >= 2).alias("Multiple platforms"),
    )
    return wide.unpivot([], ["Single platform", "Multiple platforms"], "category", "title_count")


def _recent_movie(p: str, min_year: int) -> Column:
    return F.col(f"in_{p}") & (F.col("type") == MOVIE) & (F.col("release_year") >= min_year)


def recent_movie_counts(catalog: DataFrame, min_year: int = 2020) -> DataFrame:
    return _per_platform(catalog, lambda p: _recent_movie(p, min_year), "recent_movies")


def _genre_movie(p: str, genre: str) -> Column:
    return F.col(f"in_{p}") & (F.col("type") == MOVIE) & contains_pattern("listed_in", genre)


def genre_movie_counts(catalog: DataFrame, genre: str = "Action") -> DataFrame:
    return _per_platform(catalog, lambda p: _genre_movie(p, genre), "genre_movies")


def validation_report(catalog: DataFrame, min_year: int = 2020, genre: str = "Action") -> DataFrame:
    """All catalog counts as (metric, value) rows, from a single aggregation."""
    metrics: list[tuple[str, Column]] = [
        ("total_titles", F.count(F.lit(1))),
        ("unique_titles", F.count(F.lit(1))),
        ("multi_platform_titles", _count_if(platform_count() > 1)),
        ("movies", _count_if(F.col("type") == MOVIE)),
        ("tv_shows", _count_if(F.col("type") == TV_SHOW)),
    ]
    metrics += [(f"{p}_titles", _count_if(F.col(f"in_{p}"))) for p in PLATFORMS]
    metrics += [(f"{p}_exclusive", _count_if(only_on(p))) for p in PLATFORMS]
    metrics += [
        ("single_platform", _count_if(platform_count() == 1)),
        ("multiple_platforms", _count_if(platform_count() >= 2)),
    ]
    metrics += [(f"{p}_recent_movies", _count_if(_recent_movie(p, min_year))) for p in PLATFORMS]
    metrics += [(f"{p}_action_movies", _count_if(_genre_movie(p, genre))) for p in PLATFORMS]
    wide = catalog.agg(*[expr.cast("long").alias(name) for name, expr in metrics])
    return wide.unpivot([], [name for name, _ in metrics], "metric", "value")


def top_genres(catalog: DataFrame, k: int = 10) -> DataFrame:
    """Genres by the number of titles listing them (a title counts once per genre)."""
    genres = catalog.select(F.explode(F.array_distinct(split_list("listed_in"))).alias("genre"))
    counts = genres.groupBy("genre").agg(F.count(F.lit(1)).alias("title_count"))
    top = top_rows(counts, [F.col("title_count").desc(), F.col("genre").asc()], k)
    return top.select("position", "genre", "title_count")


def top_recent_multi_platform(catalog: DataFrame, k: int = 10) -> DataFrame:
    rows = catalog.withColumn("platform_count", platform_count()).filter(
        F.col("platform_count") >= 2
    )
    top = top_rows(rows, [F.col("release_year").desc(), F.col("show_id").asc()], k)
    return top.select(
        "position", "show_id", "title", "release_year", "platform_count",
        platforms_list().alias("platforms"),
    )


def top_by_platform_count(catalog: DataFrame, k: int = 10) -> DataFrame:
    rows = catalog.withColumn("platform_count", platform_count()).filter(
        F.col("platform_count") >= 2
    )
    top = top_rows(
        rows, [F.col("platform_count").desc(), F.col("title").asc(), F.col("show_id").asc()], k
    )
    return top.select(
        "position", "show_id", "title", "release_year", "platform_count",
        platforms_list().alias("platforms"),
    )


def top_directors(catalog: DataFrame, k: int = 10, min_titles: int = 3) -> DataFrame:
    """Directors as stored (not split), by number of titles, counting those with ``min_titles``."""
    counts = (
        catalog.filter(F.col("director") != "")
        .groupBy("director")
        .agg(F.count(F.lit(1)).alias("title_count"))
        .filter(F.col("title_count") >= min_titles)
    )
    top = top_rows(counts, [F.col("title_count").desc(), F.col("director").asc()], k)
    return top.select("position", "director", "title_count")


def rich_exclusive_movies(
    catalog: DataFrame, platform: str = "netflix", k: int = 5, min_cast_chars: int = 50
) -> DataFrame:
    """The newest movies only on ``platform`` with a director and a cast longer than
    ``min_cast_chars`` characters, with their first three cast members."""
    rows = catalog.filter(
        only_on(platform)
        & (F.col("type") == MOVIE)
        & (F.col("director") != "")
        & (F.col("cast") != "")
        & (F.length("cast") > min_cast_chars)
    )
    top = top_rows(rows, [F.col("release_year").desc(), F.col("show_id").asc()], k)
    return top.select(
        "position", "show_id", "title", "release_year", "director",
        F.slice(split_list("cast"), 1, 3).alias("top_cast"),
    )


def sample_multi_platform(merged_with_order: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` multi-platform titles in the order the merge first met them.

    Needs the merge's first-seen columns (``merge_titles(..., keep_first_seen=True)``).
    """
    rows = merged_with_order.withColumn("platform_count", platform_count()).filter(
        F.col("platform_count") >= 2
    )
    top = top_rows(rows, [F.col("first_source_rank").asc(), F.col("first_row_id").asc()], k)
    return top.select(
        "position", "show_id", "title", "release_year", "platform_count",
        platforms_list().alias("platforms"),
    )
