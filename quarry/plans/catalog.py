"""Catalog jobs: each reads ``catalog_titles`` and ``platforms`` from a data folder.

The unified catalog is one row per normalized title, merged from every platform's current
delivery. Listing and counting jobs start from it.
"""

from __future__ import annotations

import logging

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.config import new_run_dir
from quarry.operators import catalog, catalog_queries
from quarry.sources.csv import read_csv_by_header, write_csv
from quarry.sources.search import bulk_documents, write_bulk
from quarry.sources.tables import CATALOG_TITLES, CATALOG_TITLES_SCHEMA, PLATFORMS, read_table

log = logging.getLogger("quarry.catalog")


def titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered title rows of ``data_dir``, every platform and delivery."""
    return read_table(spark, data_dir, CATALOG_TITLES)


def platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The small fixed table of catalog sources."""
    return read_table(spark, data_dir, PLATFORMS)


# Columns of one platform's delivered title file.
TITLE_FILE_SCHEMA = (
    "show_id string, type string, title string, director string, cast string, country string, "
    "date_added string, release_year string, rating string, duration string, listed_in string, "
    "description string"
)


def read_title_files(
    spark: SparkSession, folder: str, platforms_table: DataFrame, snapshot_date: dt.date
) -> DataFrame:
    """Rows of the platforms' delivered CSV title files in ``folder`` as one table.

    Each platform's file is named in ``platforms_table.file_name`` (a small fixed table of
    sources). A missing file is skipped with a warning. Every file is read as one task because
    quoted fields may hold line breaks, so ``row_id`` follows each file's line order.
    """
    frames = []
    for source in platforms_table.select("platform", "file_name").orderBy("source_rank").collect():
        path = f"{folder.rstrip('/')}/{source['file_name']}"
        try:
            rows = read_csv_by_header(spark, path, TITLE_FILE_SCHEMA)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            log.warning("no title file for %s at %s; skipped", source["platform"], path)
            continue
        frames.append(
            rows.select(
                F.monotonically_increasing_id().alias("row_id"),
                F.lit(source["platform"]).alias("platform"),
                F.lit(snapshot_date).alias("snapshot_date"),
                *rows.columns,
            )
        )
    if not frames:
        return spark.createDataFrame([], CATALOG_TITLES_SCHEMA)
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def catalog_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every platform's current delivery, conformed, with platform and merge priority."""
    return catalog.staging(titles(spark, data_dir), platforms(spark, data_dir))


def unified_catalog(spark: SparkSession, data_dir: str, keep_first_seen: bool = False) -> DataFrame:
    """The merged catalog of the current deliveries (not written)."""
    return catalog.merge_titles(catalog_staging(spark, data_dir), keep_first_seen)


def catalog_source_load(
    spark: SparkSession, data_dir: str, platform: str = "netflix", staging_dir: str | None = None
) -> DataFrame:
    """Conform one platform's current delivery and replace its staging partition.

    Raises on an unknown platform or a repeated prefixed show_id, before writing.
    """
    staged = catalog.source_load(titles(spark, data_dir), platform)
    catalog.require_unique_ids(staged)
    root = staging_dir or f"{new_run_dir(spark, 'catalog_staging')}"
    path = f"{root}/platform={platform}"
    staged.write.mode("overwrite").parquet(path)
    return spark.read.schema(staged.schema).parquet(path)


def catalog_consolidation_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load every platform's current delivery, merge, and write the unified catalog.

    All key checks run before anything is written, so a failing platform leaves no output.
    Staging is partitioned by platform; the unified catalog replaces the previous one.
    """
    out = output_dir or new_run_dir(spark, "catalog_consolidation")
    # Stored once so that the key check and the staging write do not each rebuild it.
    staged = catalog_staging(spark, data_dir).checkpoint()
    catalog.require_unique_ids(staged)
    # All of staging is replaced: a platform that is no longer delivered leaves no old rows.
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("platform")
        .parquet(f"{out}/staging")
    )
    merged = catalog.merge_titles(spark.read.schema(staged.schema).parquet(f"{out}/staging"))
    merged.write.mode("overwrite").parquet(f"{out}/unified")
    unified = spark.read.parquet(f"{out}/unified")
    stats = catalog_queries.merge_stats(unified).first()
    log.info(
        "unified catalog: %d unique titles, %d on several platforms",
        stats["total_titles"],
        stats["multi_platform_titles"],
    )
    return unified


def catalog_delivery_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply every delivery in snapshot_date order, one at a time.

    A delivery replaces its platform's staging partition only; one with a repeated prefixed
    show_id is rejected and recorded in ``rejected``. After each delivery the unified catalog is
    rebuilt from staging. The deliveries are listed from a small aggregate, one row each.
    """
    out = output_dir or new_run_dir(spark, "catalog_delivery_replay")
    # Stored by delivery, so that applying one reads only its own rows.
    given = titles(spark, data_dir)
    given.write.mode("overwrite").partitionBy("platform", "snapshot_date").parquet(f"{out}/deliveries")
    raw = spark.read.schema(given.schema).parquet(f"{out}/deliveries")
    ranks = F.broadcast(
        platforms(spark, data_dir)
        .filter(F.col("platform").isin(*catalog.PLATFORMS))
        .select("platform", "source_rank")
    )
    deliveries = (
        raw.groupBy("platform", "snapshot_date")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("snapshot_date", "platform")
        .collect()
    )
    merged = None
    for d in deliveries:
        code, day = d["platform"], d["snapshot_date"]
        rows = raw.filter((F.col("platform") == code) & (F.col("snapshot_date") == day))
        staged = catalog.conform(rows).join(ranks, "platform", "inner")
        bad = catalog.repeated_ids(staged).limit(1).count()
        if bad:
            log.warning("rejected delivery %s %s: repeated show_id", code, day)
            spark.createDataFrame(
                [(code, day, "repeated show_id")], "platform string, snapshot_date date, reason string"
            ).write.mode("append").parquet(f"{out}/rejected")
            continue
        (
            staged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("platform")
            .parquet(f"{out}/staging")
        )
        merged = catalog.merge_titles(spark.read.parquet(f"{out}/staging"))
        merged.write.mode("overwrite").parquet(f"{out}/unified")
    if merged is None:
        return catalog.merge_titles(catalog.staging(raw.limit(0), platforms(spark, data_dir)))
    return spark.read.parquet(f"{out}/unified")


def catalog_etl_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The whole daily catalog job: load and merge every platform's current delivery, write the
    unified catalog, then write the validation report and the analyses computed from it.

    Returns the validation report. Every analysis reads the written unified catalog, so the
    merge runs once.
    """
    out = output_dir or new_run_dir(spark, "catalog_etl_job")
    unified = catalog_consolidation_job(spark, data_dir, out)
    analyses = {
        "validation_report": catalog_queries.validation_report(unified),
        "top_recent_multi_platform": catalog_queries.top_recent_multi_platform(unified),
        "top_by_platform_count": catalog_queries.top_by_platform_count(unified),
        "top_directors": catalog_queries.top_directors(unified),
        "rich_exclusive_movies": catalog_queries.rich_exclusive_movies(unified),
        "top_genres": catalog_queries.top_genres(unified),
    }
    for name, frame in analyses.items():
        frame.write.mode("overwrite").parquet(f"{out}/analyses/{name}")
    staged = spark.read.schema(catalog_staging(spark, data_dir).schema).parquet(f"{out}/staging")
    first_seen = catalog.merge_titles(staged, keep_first_seen=True)
    catalog_queries.sample_multi_platform(first_seen).write.mode("overwrite").parquet(
        f"{out}/analyses/sample_multi_platform"
    )
    return spark.read.parquet(f"{out}/analyses/validation_report")


def catalog_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show ids repeated within a delivery, which would fail its load."""
    return catalog.constraint_violations(titles(spark, data_dir))


def title_merge_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged row with the normalized title it merges under."""
    return catalog.merge_keys(catalog_staging(spark, data_dir))


def title_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title: genre and cast lists, platform count and platform labels."""
    return catalog_queries.title_lists(unified_catalog(spark, data_dir))


def multi_platform_titles(spark: SparkSession, data_dir: str, min_platforms: int = 2) -> DataFrame:
    """Titles on at least ``min_platforms`` platforms, numbered by count then year."""
    return catalog_queries.multi_platform_titles(unified_catalog(spark, data_dir), min_platforms)


def exclusive_titles(spark: SparkSession, data_dir: str, platform: str = "netflix") -> DataFrame:
    """Titles available only on ``platform``."""
    return catalog_queries.exclusive_titles(unified_catalog(spark, data_dir), platform)


def titles_by_platform(
    spark: SparkSession, data_dir: str, platform: str = "netflix", content_type: str | None = None
) -> DataFrame:
    """A platform's titles, optionally of one type, numbered newest first."""
    return catalog_queries.titles_by_platform(unified_catalog(spark, data_dir), platform, content_type)


def recent_movies(
    spark: SparkSession, data_dir: str, platform: str | None = None, year_threshold: int = 2015
) -> DataFrame:
    """Movies newer than ``year_threshold``, optionally on one platform, numbered newest first."""
    return catalog_queries.recent_movies(unified_catalog(spark, data_dir), platform, year_threshold)


def titles_by_genre(spark: SparkSession, data_dir: str, genre: str = "Action") -> DataFrame:
    """Titles whose genre text matches ``%genre%``, numbered newest first."""
    return catalog_queries.titles_by_genre(unified_catalog(spark, data_dir), genre)


def merge_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique titles and titles on several platforms."""
    return catalog_queries.merge_stats(unified_catalog(spark, data_dir))


def type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles in total, as movies and as TV shows."""
    return catalog_queries.type_counts(unified_catalog(spark, data_dir))


def platform_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles per platform and in total."""
    return catalog_queries.platform_stats(unified_catalog(spark, data_dir))


def exclusive_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles only on each platform."""
    return catalog_queries.exclusive_counts(unified_catalog(spark, data_dir))


def overlap_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles on one platform versus several."""
    return catalog_queries.overlap_distribution(unified_catalog(spark, data_dir))


def recent_movie_counts(spark: SparkSession, data_dir: str, min_year: int = 2020) -> DataFrame:
    """Movies from ``min_year`` on, per platform."""
    return catalog_queries.recent_movie_counts(unified_catalog(spark, data_dir), min_year)


def genre_movie_counts(spark: SparkSession, data_dir: str, genre: str = "Action") -> DataFrame:
    """Movies whose genre text contains ``genre``, per platform."""
    return catalog_queries.genre_movie_counts(unified_catalog(spark, data_dir), genre)


def top_genres(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` genres listed by the most titles."""
    return catalog_queries.top_genres(unified_catalog(spark, data_dir), k)


def catalog_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All catalog counts as (metric, value) rows."""
    return catalog_queries.validation_report(unified_catalog(spark, data_dir))


def top_recent_multi_platform(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` newest titles on two or more platforms."""
    return catalog_queries.top_recent_multi_platform(unified_catalog(spark, data_dir), k)


def top_by_platform_count(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` multi-platform titles on the most platforms, then by title."""
    return catalog_queries.top_by_platform_count(unified_catalog(spark, data_dir), k)


def top_directors(
    spark: SparkSession, data_dir: str, k: int = 10, min_titles: int = 3
) -> DataFrame:
    """The ``k`` directors with the most titles, counting those with ``min_titles``."""
    return catalog_queries.top_directors(unified_catalog(spark, data_dir), k, min_titles)


def rich_exclusive_movies(
    spark: SparkSession, data_dir: str, platform: str = "netflix", k: int = 5, min_cast_chars: int = 50
) -> DataFrame:
    """The ``k`` newest movies only on ``platform`` with a director and a long cast."""
    return catalog_queries.rich_exclusive_movies(
        unified_catalog(spark, data_dir), platform, k, min_cast_chars
    )


def sample_multi_platform(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The first ``k`` multi-platform titles in the order the merge met them."""
    return catalog_queries.sample_multi_platform(unified_catalog(spark, data_dir, True), k)


def catalog_csv_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the delivered title rows as headered CSV files and read them back by header."""
    path = output_dir or f"{new_run_dir(spark, 'catalog_csv')}/titles"
    write_csv(titles(spark, data_dir), path, header=True)
    return read_csv_by_header(spark, path, CATALOG_TITLES_SCHEMA)


def search_bulk_export(
    spark: SparkSession, data_dir: str, index: str = "titles", output_dir: str | None = None
) -> DataFrame:
    """The unified catalog as bulk-index action and document lines, written as text files."""
    docs = bulk_documents(unified_catalog(spark, data_dir), "show_id", index)
    docs = docs.checkpoint()  # stored once, for the files and for the caller
    path = output_dir or f"{new_run_dir(spark, 'search_bulk_export')}/bulk"
    write_bulk(docs, path)
    return docs


# Reference SQL (DuckDB) over the raw tables, used by the tests as an independent check.

_TOKENS_SQL = "('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>')"
_WS = r"[\s\x{0B}\x{85}\p{Z}]"


def _blank_sql(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} IN {_TOKENS_SQL} THEN '' ELSE {c} END AS {c}"


def _strip_sql(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _staged_sql(source: str) -> str:
    return f"""
    SELECT c.row_id, c.platform, p.source_rank, c.platform || '_' || c.show_id AS show_id,
           {_blank_sql('type')}, {_blank_sql('title')}, {_blank_sql('director')},
           {_blank_sql('"cast"')}, {_blank_sql('country')},
           coalesce(TRY_CAST(trunc(TRY_CAST({_strip_sql('release_year')} AS DOUBLE)) AS INTEGER), 0)
               AS release_year,
           {_blank_sql('duration')}, {_blank_sql('listed_in')},
           c.platform = 'netflix' AS in_netflix, c.platform = 'disney' AS in_disney,
           c.platform = 'hulu' AS in_hulu, c.platform = 'prime' AS in_prime
    FROM {source} c JOIN platforms p USING (platform)
    """


def _first_filled_sql(c: str) -> str:
    return f"coalesce(first({c} ORDER BY source_rank, row_id) FILTER (WHERE {c} <> ''), '') AS {c}"


_MERGED_SQL = f"""
keyed AS (SELECT *, lower({_strip_sql('title')}) AS merge_key FROM staged),
merged AS (
    SELECT first(show_id ORDER BY source_rank, row_id) AS show_id,
           first(type ORDER BY source_rank, row_id) AS type,
           first(title ORDER BY source_rank, row_id) AS title,
           {_first_filled_sql('director')}, {_first_filled_sql('"cast"')},
           {_first_filled_sql('country')},
           CASE WHEN first(release_year ORDER BY source_rank, row_id) <> 0
                THEN first(release_year ORDER BY source_rank, row_id)
                ELSE coalesce(first(release_year ORDER BY source_rank, row_id)
                              FILTER (WHERE release_year > 0), 0) END AS release_year,
           {_first_filled_sql('duration')}, {_first_filled_sql('listed_in')},
           bool_or(in_netflix) AS in_netflix, bool_or(in_disney) AS in_disney,
           bool_or(in_hulu) AS in_hulu, bool_or(in_prime) AS in_prime,
           first(source_rank ORDER BY source_rank, row_id) AS first_source_rank,
           first(row_id ORDER BY source_rank, row_id) AS first_row_id,
           in_netflix::INT + in_disney::INT + in_hulu::INT + in_prime::INT AS platform_count
    FROM keyed GROUP BY merge_key
)
"""

# The aggregate above cannot name the flag sum before the flags exist; fix it up in a view.
_MERGED_SQL = _MERGED_SQL.replace(
    """,
           in_netflix::INT + in_disney::INT + in_hulu::INT + in_prime::INT AS platform_count
    FROM keyed GROUP BY merge_key
)""",
    """
    FROM keyed GROUP BY merge_key
),
unified AS (
    SELECT *, (in_netflix::INT + in_disney::INT + in_hulu::INT + in_prime::INT) AS platform_count,
           concat_ws(', ', CASE WHEN in_netflix THEN 'Netflix' END,
                     CASE WHEN in_disney THEN 'Disney+' END, CASE WHEN in_hulu THEN 'Hulu' END,
                     CASE WHEN in_prime THEN 'Prime Video' END) AS platforms
    FROM merged
)""",
)

_CURRENT_SQL = f"""
WITH latest AS (SELECT platform, max(snapshot_date) AS sd FROM catalog_titles GROUP BY 1),
cur AS (
    SELECT t.* FROM catalog_titles t
    JOIN latest l ON t.platform = l.platform AND t.snapshot_date = l.sd
),
staged AS ({_staged_sql('cur')}),
{_MERGED_SQL}
"""

_CATALOG = (
    "show_id, type, title, director, \"cast\", country, release_year, duration, listed_in, "
    "in_netflix, in_disney, in_hulu, in_prime"
)

CATALOG_STAGING_SQL = f"{_CURRENT_SQL} SELECT * FROM staged"

CATALOG_SOURCE_LOAD_SQL = (
    f"{_CURRENT_SQL} SELECT * EXCLUDE (platform, source_rank) FROM staged WHERE platform = 'netflix'"
)

CATALOG_CONSOLIDATION_JOB_SQL = f"{_CURRENT_SQL} SELECT {_CATALOG} FROM unified"

CATALOG_DELIVERY_REPLAY_SQL = f"""
WITH bad AS (
    SELECT DISTINCT platform, snapshot_date FROM catalog_titles
    GROUP BY platform, snapshot_date, show_id HAVING count(*) > 1
), accepted AS (
    SELECT platform, max(snapshot_date) AS sd FROM catalog_titles t
    WHERE NOT EXISTS (SELECT 1 FROM bad b
                      WHERE b.platform = t.platform AND b.snapshot_date = t.snapshot_date)
    GROUP BY platform
), cur AS (
    SELECT t.* FROM catalog_titles t
    JOIN accepted a ON t.platform = a.platform AND t.snapshot_date = a.sd
),
staged AS ({_staged_sql('cur')}),
{_MERGED_SQL}
SELECT {_CATALOG} FROM unified
"""

CATALOG_CONSTRAINT_VIOLATIONS_SQL = """
SELECT platform, snapshot_date, show_id, count(*)::BIGINT AS occurrences
FROM catalog_titles GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

TITLE_MERGE_KEYS_SQL = f"{_CURRENT_SQL} SELECT row_id, platform, show_id, merge_key FROM keyed"


def _split_sql(c: str) -> str:
    pieces = f"list_transform(string_split({c}, ','), lambda x: {_strip_sql('x')})"
    return f"list_filter({pieces}, lambda x: x <> '')"


TITLE_LISTS_SQL = f"""{_CURRENT_SQL}
SELECT show_id, {_split_sql('listed_in')} AS genres, {_split_sql('"cast"')} AS cast_members,
       platform_count::INT AS platform_count, platforms
FROM unified
"""

MULTI_PLATFORM_TITLES_SQL = f"""{_CURRENT_SQL}
SELECT row_number() OVER (ORDER BY platform_count DESC, release_year DESC, show_id)::INT
           AS position,
       {_CATALOG}, platform_count::INT AS platform_count
FROM unified WHERE platform_count >= 2
"""

EXCLUSIVE_TITLES_SQL = f"""{_CURRENT_SQL}
SELECT {_CATALOG} FROM unified WHERE in_netflix AND platform_count = 1
"""

TITLES_BY_PLATFORM_SQL = f"""{_CURRENT_SQL}
SELECT row_number() OVER (ORDER BY release_year DESC, show_id)::INT AS position, {_CATALOG}
FROM unified WHERE in_netflix
"""

RECENT_MOVIES_SQL = f"""{_CURRENT_SQL}
SELECT row_number() OVER (ORDER BY release_year DESC, title, show_id)::INT AS position, {_CATALOG}
FROM unified WHERE type = 'Movie' AND release_year > 2015
"""

TITLES_BY_GENRE_SQL = f"""{_CURRENT_SQL}
SELECT row_number() OVER (ORDER BY release_year DESC, show_id)::INT AS position, {_CATALOG}
FROM unified WHERE listed_in LIKE '%Action%'
"""

MERGE_STATS_SQL = f"""{_CURRENT_SQL}
SELECT count(*)::BIGINT AS total_titles,
       count(*) FILTER (WHERE platform_count > 1)::BIGINT AS multi_platform_titles
FROM unified
"""

TYPE_COUNTS_SQL = f"""{_CURRENT_SQL}
SELECT count(*)::BIGINT AS total_titles, count(*) FILTER (WHERE type = 'Movie')::BIGINT AS movies,
       count(*) FILTER (WHERE type = 'TV Show')::BIGINT AS tv_shows
FROM unified
"""

PLATFORM_STATS_SQL = f"""{_CURRENT_SQL}
SELECT count(*) FILTER (WHERE in_netflix)::BIGINT AS netflix_titles,
       count(*) FILTER (WHERE in_disney)::BIGINT AS disney_titles,
       count(*) FILTER (WHERE in_hulu)::BIGINT AS hulu_titles,
       count(*) FILTER (WHERE in_prime)::BIGINT AS prime_titles,
       count(*)::BIGINT AS total_titles
FROM unified
"""


def _per_platform_sql(cond: str, name: str) -> str:
    parts = [
        f"SELECT '{p}' AS platform, count(*) FILTER (WHERE {cond.format(p=p)})::BIGINT AS {name}"
        f" FROM unified"
        for p in ("netflix", "disney", "hulu", "prime")
    ]
    return f"{_CURRENT_SQL} " + " UNION ALL ".join(parts)


EXCLUSIVE_COUNTS_SQL = _per_platform_sql("in_{p} AND platform_count = 1", "exclusive_titles")

RECENT_MOVIE_COUNTS_SQL = _per_platform_sql(
    "in_{p} AND type = 'Movie' AND release_year >= 2020", "recent_movies"
)

GENRE_MOVIE_COUNTS_SQL = _per_platform_sql(
    "in_{p} AND type = 'Movie' AND listed_in LIKE '%Action%'", "genre_movies"
)

OVERLAP_DISTRIBUTION_SQL = f"""{_CURRENT_SQL}
SELECT 'Single platform' AS category, count(*) FILTER (WHERE platform_count = 1)::BIGINT
           AS title_count FROM unified
UNION ALL
SELECT 'Multiple platforms', count(*) FILTER (WHERE platform_count >= 2)::BIGINT FROM unified
"""


def _report_rows_sql() -> str:
    rows = [
        ("total_titles", "true"),
        ("unique_titles", "true"),
        ("multi_platform_titles", "platform_count > 1"),
        ("movies", "type = 'Movie'"),
        ("tv_shows", "type = 'TV Show'"),
    ]
    for p in ("netflix", "disney", "hulu", "prime"):
        rows.append((f"{p}_titles", f"in_{p}"))
    for p in ("netflix", "disney", "hulu", "prime"):
        rows.append((f"{p}_exclusive", f"in_{p} AND platform_count = 1"))
    rows += [("single_platform", "platform_count = 1"), ("multiple_platforms", "platform_count >= 2")]
    for p in ("netflix", "disney", "hulu", "prime"):
        rows.append((f"{p}_recent_movies", f"in_{p} AND type = 'Movie' AND release_year >= 2020"))
    for p in ("netflix", "disney", "hulu", "prime"):
        rows.append((f"{p}_action_movies", f"in_{p} AND type = 'Movie' AND listed_in LIKE '%Action%'"))
    return " UNION ALL ".join(
        f"SELECT '{m}' AS metric, count(*) FILTER (WHERE {c})::BIGINT AS value FROM unified"
        for m, c in rows
    )


CATALOG_VALIDATION_REPORT_SQL = f"{_CURRENT_SQL} {_report_rows_sql()}"

TOP_GENRES_SQL = f"""{_CURRENT_SQL},
g AS (SELECT unnest(list_distinct({_split_sql('listed_in')})) AS genre FROM unified),
c AS (SELECT genre, count(*)::BIGINT AS title_count FROM g GROUP BY genre)
SELECT row_number() OVER (ORDER BY title_count DESC, genre)::INT AS position, genre, title_count
FROM c ORDER BY title_count DESC, genre LIMIT 10
"""

_SHORT = "show_id, title, release_year, platform_count::INT AS platform_count, platforms"

TOP_RECENT_MULTI_PLATFORM_SQL = f"""{_CURRENT_SQL}
SELECT row_number() OVER (ORDER BY release_year DESC, show_id)::INT AS position, {_SHORT}
FROM unified WHERE platform_count >= 2 ORDER BY release_year DESC, show_id LIMIT 10
"""

TOP_BY_PLATFORM_COUNT_SQL = f"""{_CURRENT_SQL}
SELECT row_number() OVER (ORDER BY platform_count DESC, title, show_id)::INT AS position, {_SHORT}
FROM unified WHERE platform_count >= 2 ORDER BY platform_count DESC, title, show_id LIMIT 10
"""

TOP_DIRECTORS_SQL = f"""{_CURRENT_SQL},
c AS (SELECT director, count(*)::BIGINT AS title_count FROM unified WHERE director <> ''
      GROUP BY director HAVING count(*) >= 3)
SELECT row_number() OVER (ORDER BY title_count DESC, director)::INT AS position, director,
       title_count
FROM c ORDER BY title_count DESC, director LIMIT 10
"""

RICH_EXCLUSIVE_MOVIES_SQL = f"""{_CURRENT_SQL}
SELECT row_number() OVER (ORDER BY release_year DESC, show_id)::INT AS position, show_id, title,
       release_year, director, {_split_sql('"cast"')}[1:3] AS top_cast
FROM unified
WHERE in_netflix AND platform_count = 1 AND type = 'Movie' AND director <> '' AND "cast" <> ''
      AND length("cast") > 50
ORDER BY release_year DESC, show_id LIMIT 5
"""

SAMPLE_MULTI_PLATFORM_SQL = f"""{_CURRENT_SQL}
SELECT row_number() OVER (ORDER BY first_source_rank, first_row_id)::INT AS position, {_SHORT}
FROM unified WHERE platform_count >= 2 ORDER BY first_source_rank, first_row_id LIMIT 5
"""

_ALL_TOKENS_SQL = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>')"


def _null_token_sql(c: str) -> str:
    return f"CASE WHEN {c} IN {_ALL_TOKENS_SQL} THEN NULL ELSE {c} END AS {c}"


CATALOG_CSV_ROUNDTRIP_SQL = "SELECT row_id, snapshot_date, " + ", ".join(
    _null_token_sql(c)
    for c in (
        "platform", "show_id", "type", "title", "director", '"cast"', "country", "date_added",
        "release_year", "rating", "duration", "listed_in", "description",
    )
) + " FROM catalog_titles"
