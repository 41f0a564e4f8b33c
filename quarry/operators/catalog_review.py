"""Reviewing and searching title catalogs: changes by delivery, missed and doubtful merges, title texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.numbers import coerce_int
from quarry.functions.text import blank_na, normalize_title
from quarry.operators.catalog import latest_deliveries
from quarry.operators.spelling import near_pairs

#: What a delivery may change in a show, in the order of reporting.
COMPARED = ("type", "title", "director", "cast", "country", "release_year", "duration", "listed_in")


def delivery_changes(titles: DataFrame) -> DataFrame:
    """Shows added, removed or changed by each delivery, against the platform's delivery before it.

    Of rows that repeat a show_id within a delivery, the one with the smallest row_id counts. Missing text equals
    '' and years are compared as numbers, as in a catalog load.

    A show's versions meet in one window in order of delivery. Deliveries are numbered per platform, so
    that a gap before a version means the show was added then, and a gap after it that it was removed by
    the next delivery. The numbers come from a table with one row per delivery, which is broadcast.
    """
    values = F.struct(*[(coerce_int(c) if c == "release_year" else blank_na(c)).alias(c) for c in COMPARED])
    first = Window.partitionBy("platform", "snapshot_date", "show_id").orderBy("row_id")
    versions = (
        titles.select("platform", "snapshot_date", "show_id", "row_id", values.alias("now"))
        .withColumn("_rank", F.row_number().over(first))
        .where("_rank = 1")
    )
    by_date = Window.partitionBy("platform").orderBy("snapshot_date")
    deliveries = (
        titles.groupBy("platform", "snapshot_date")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(
            "platform",
            "snapshot_date",
            F.row_number().over(by_date).alias("number"),
            F.lead("snapshot_date").over(by_date).alias("next_date"),
        )
    )
    by_version = Window.partitionBy("platform", "show_id").orderBy("number")
    placed = versions.join(F.broadcast(deliveries), ["platform", "snapshot_date"]).select(
        "*",
        (F.lag("number").over(by_version) == F.col("number") - 1).alias("follows"),
        F.lag("now").over(by_version).alias("before"),
        (F.lead("number").over(by_version) == F.col("number") + 1).alias("goes_on"),
    )
    names = F.array_compact(
        F.array(*[F.when(F.col(f"now.{c}") != F.col(f"before.{c}"), F.lit(c)) for c in COMPARED])
    )
    follows, goes_on = F.coalesce("follows", F.lit(False)), F.coalesce("goes_on", F.lit(False))
    none = F.array().cast("array<string>")

    def event(when, date, change, fields):
        return F.when(when, F.struct(date.alias("date"), F.lit(change).alias("change"), fields.alias("fields")))

    events = F.array(
        event(~follows, F.col("snapshot_date"), "added", none),
        event(follows & (F.size(names) > 0), F.col("snapshot_date"), "changed", names),
        event(~goes_on & F.col("next_date").isNotNull(), F.col("next_date"), "removed", none),
    )
    return placed.select("platform", "show_id", F.explode(F.array_compact(events)).alias("e")).select(
        "platform",
        F.col("e.date").alias("snapshot_date"),
        "show_id",
        F.col("e.change").alias("change"),
        F.col("e.fields").alias("changed_fields"),
    )


def merge_conflicts(staged: DataFrame) -> DataFrame:
    """Unified titles merged from rows that disagree on their type or release year.

    Empty types and years up to 0 are unknown and never disagree. One aggregation that combines on
    the map side, so the shared key of blank titles doesn't gather in one task.
    """
    rank = F.struct("source_rank", "row_id")
    year = F.when(F.col("release_year") > 0, F.col("release_year"))
    merged = staged.groupBy(normalize_title("title").alias("_key")).agg(
        F.min_by(F.struct("show_id", "title"), rank).alias("first"),
        F.count(F.lit(1)).alias("source_rows"),
        F.array_sort(F.collect_set(F.when(F.col("type") != "", F.col("type")))).alias("types"),
        F.min(year).alias("min_year"),
        F.max(year).alias("max_year"),
    )
    conflicting = (F.size("types") > 1) | (F.col("min_year") < F.col("max_year"))
    return merged.where(conflicting).select(
        "first.show_id", "first.title", "source_rows", "types", "min_year", "max_year"
    )


def missed_merges(unified: DataFrame, max_edit_share: float = 0.2) -> DataFrame:
    """Pairs of unified titles by the same director that are spelled almost alike.

    Titles are compared by their merge keys, so case and edge white space don't count.
    """
    named = unified.where(F.col("director") != "").select(
        "show_id", "director", normalize_title("title").alias("merge_key")
    )
    pairs = near_pairs(named, "show_id", "director", "merge_key", max_edit_share)
    return pairs.select(F.col("id_a").alias("show_id_a"), F.col("id_b").alias("show_id_b"), "edits")


def title_texts(titles: DataFrame, platforms: DataFrame) -> DataFrame:
    """``show_id`` and ``text`` of every unified title: its title and its first description in merge order."""
    ranks = F.broadcast(platforms.select("platform", "source_rank"))
    rank = F.struct("source_rank", "row_id")
    rows = latest_deliveries(titles).join(ranks, "platform").select(
        rank.alias("rank"),
        F.concat_ws("_", "platform", "show_id").alias("show_id"),
        blank_na("title").alias("title"),
        blank_na("description").alias("description"),
    )
    described = F.min_by("description", F.when(F.col("description") != "", F.col("rank")))
    merged = rows.groupBy(normalize_title("title").alias("_key")).agg(
        F.min_by(F.struct("show_id", "title"), F.col("rank")).alias("first"),
        F.coalesce(described, F.lit("")).alias("description"),
    )
    return merged.select("first.show_id", F.concat_ws(" ", "first.title", "description").alias("text"))
