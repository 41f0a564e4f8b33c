"""Title catalogs of several platforms: conforming deliveries, staging and the merge.

Each platform delivers title files; the latest delivery of a platform is its current catalog. A
delivery is conformed (missing text becomes '', the year becomes an integer, ids are prefixed with
the platform and one availability flag is set), checked for repeated ids, and staged. The staged
rows of all platforms merge into one row per normalized title.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.numbers import coerce_int
from quarry.functions.text import blank_na, normalize_title

# Platform codes in merge priority order, with their display labels.
PLATFORMS = ("netflix", "disney", "hulu", "prime")
PLATFORM_LABELS = {"netflix": "Netflix", "disney": "Disney+", "hulu": "Hulu", "prime": "Prime Video"}

FLAGS = tuple(f"in_{p}" for p in PLATFORMS)
TEXT_COLUMNS = ("type", "title", "director", "cast", "country", "duration", "listed_in")
FILL_COLUMNS = ("director", "cast", "country", "duration", "listed_in")
CATALOG_COLUMNS = (
    "show_id",
    "type",
    "title",
    "director",
    "cast",
    "country",
    "release_year",
    "duration",
    "listed_in",
    *FLAGS,
)


class KeyViolation(ValueError):
    """A delivery repeats a prefixed show_id, so it cannot be loaded."""


def check_platform(platform: str) -> str:
    if platform not in PLATFORMS:
        raise ValueError(f"unknown platform {platform!r}; expected one of {', '.join(PLATFORMS)}")
    return platform


def latest_deliveries(titles: DataFrame) -> DataFrame:
    """Rows of each known platform's latest snapshot_date.

    The latest dates come from a partial aggregation with one row per known platform (so at most
    four rows), which is broadcast into a semi join; no window has to hold a platform's rows in
    one task. Rows of other platform codes have no availability flag and are left out.
    """
    known = titles.filter(F.col("platform").isin(*PLATFORMS))
    latest = known.groupBy("platform").agg(F.max("snapshot_date").alias("snapshot_date"))
    return known.join(F.broadcast(latest), ["platform", "snapshot_date"], "left_semi")


def _with_columns(rows: DataFrame) -> DataFrame:
    """Add absent catalog source columns as null text so that conforming can backfill them."""
    missing = [c for c in (*TEXT_COLUMNS, "release_year") if c not in rows.columns]
    return rows.withColumns({c: F.lit(None).cast("string") for c in missing}) if missing else rows


def conform(rows: DataFrame, platform: Column | str | None = None) -> DataFrame:
    """Conform delivered title rows of one or several platforms.

    ``platform`` defaults to the rows' own ``platform`` column. Missing text and missing-value
    tokens become '', release_year becomes an int (0 when unknown), show_id becomes
    ``<platform>_<show_id>`` and the platform's flag is the only true one.
    """
    rows = _with_columns(rows)
    code = F.col("platform") if platform is None else (
        F.lit(platform) if isinstance(platform, str) else platform
    )
    return rows.select(
        "row_id",
        code.alias("platform"),
        F.concat(code, F.lit("_"), F.col("show_id")).alias("show_id"),
        *[blank_na(c).alias(c) for c in ("type", "title", "director", "cast", "country")],
        coerce_int("release_year").alias("release_year"),
        *[blank_na(c).alias(c) for c in ("duration", "listed_in")],
        *[(code == F.lit(p)).alias(f"in_{p}") for p in PLATFORMS],
    )


def repeated_ids(staged: DataFrame) -> DataFrame:
    """Prefixed show_ids that occur more than once, with how often."""
    return (
        staged.groupBy("show_id")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def require_unique_ids(staged: DataFrame) -> None:
    """Raise ``KeyViolation`` when a prefixed show_id repeats."""
    bad = repeated_ids(staged).limit(5).collect()
    if bad:
        shown = ", ".join(f"{r['show_id']} x{r['occurrences']}" for r in bad)
        raise KeyViolation(f"repeated show_id: {shown}")


def constraint_violations(titles: DataFrame) -> DataFrame:
    """Per delivery (platform, snapshot_date), the show_ids occurring more than once in it."""
    return (
        titles.groupBy("platform", "snapshot_date", "show_id")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def source_load(titles: DataFrame, platform: str) -> DataFrame:
    """One platform's current delivery, conformed; raises on an unknown platform."""
    check_platform(platform)
    rows = latest_deliveries(titles.filter(F.col("platform") == platform))
    staged = conform(rows, platform).drop("platform")
    return staged


def staging(titles: DataFrame, platforms: DataFrame) -> DataFrame:
    """The current rows of every platform, conformed, with platform and source_rank.

    ``platforms`` is the small fixed table of sources, broadcast into the join.
    """
    staged = conform(latest_deliveries(titles))
    ranks = F.broadcast(
        platforms.filter(F.col("platform").isin(*PLATFORMS)).select("platform", "source_rank")
    )
    return staged.join(ranks, "platform", "inner").select(
        "row_id", "platform", "source_rank", *[c for c in staged.columns if c not in ("row_id", "platform")]
    )


def _first_of(c: Column) -> Column:
    return F.min_by(c, F.col("_rank"))


def _first_filled(c: str) -> Column:
    return F.coalesce(F.min_by(c, F.when(F.col(c) != "", F.col("_rank"))), F.lit(""))


def merge_titles(staged: DataFrame, keep_first_seen: bool = False) -> DataFrame:
    """One row per normalized title (lower-cased, edge whitespace removed).

    Rows rank by (source_rank, row_id). show_id, type and title come from the first row, and so
    does release_year unless it is 0, in which case the first positive year is used (else 0). The
    other text columns take their first non-empty value, and the flags are ORed.

    Every output is a ``min_by`` or ``bool_or``, both of which combine partially on the map side,
    so a key shared by many rows (blank titles, say) is reduced before the shuffle.
    """
    rank = F.struct("source_rank", "row_id")
    keyed = staged.withColumn("_key", normalize_title("title")).withColumn("_rank", rank)
    merged = keyed.groupBy("_key").agg(
        _first_of(F.struct("show_id", "type", "title", "release_year")).alias("_first"),
        F.min_by("release_year", F.when(F.col("release_year") > 0, F.col("_rank"))).alias("_pos_year"),
        *[_first_filled(c).alias(c) for c in FILL_COLUMNS],
        *[F.bool_or(f).alias(f) for f in FLAGS],
        F.min("_rank").alias("_first_seen"),
    )
    year = F.when(F.col("_first.release_year") != 0, F.col("_first.release_year")).otherwise(
        F.coalesce(F.col("_pos_year"), F.lit(0))
    )
    out = merged.select(
        F.col("_first.show_id").alias("show_id"),
        F.col("_first.type").alias("type"),
        F.col("_first.title").alias("title"),
        "director",
        "cast",
        "country",
        year.alias("release_year"),
        "duration",
        "listed_in",
        *FLAGS,
        F.col("_first_seen.source_rank").alias("first_source_rank"),
        F.col("_first_seen.row_id").alias("first_row_id"),
    )
    return out if keep_first_seen else out.select(*CATALOG_COLUMNS)


def merge_keys(staged: DataFrame) -> DataFrame:
    """Every staged row with the key it merges under."""
    return staged.select("row_id", "platform", "show_id", normalize_title("title").alias("merge_key"))
