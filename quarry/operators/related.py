"""Titles related by the people in them, best first.

People in few titles are compared title by title. Someone in a large share of all titles would relate too many
titles for that. Where two titles share just one such person, only genres and ids decide, so that the first few ids of
every person and set of genres are enough to find the best. Titles that share two frequent people or more are far fewer and
are compared, in groups of titles that have the same frequent people and genres.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.joins import join_splitting_hot_keys

#: People in more titles than this are frequent.
FREQUENT_TITLES = 50
#: Titles with more genres than this are compared, as they have too many sets of genres.
LISTED_GENRES = 6


def _shared(a: str, b: str) -> Column:
    return F.size(F.array_intersect(a, b))


def _best(pairs: DataFrame, owner: str, related: str, k: int) -> DataFrame:
    """The first ``k`` rows of every owner, numbered by ``position``."""
    order = Window.partitionBy(owner).orderBy(F.desc("shared_people"), F.desc("shared_genres"), related)
    return pairs.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)


def _most_shared(pairs: DataFrame, owner: str) -> DataFrame:
    """Each pair once. Of pairs found in several ways, the largest counts are the full ones."""
    counts = F.max(F.struct("shared_people", "shared_genres")).alias("counts")
    return pairs.groupBy(owner, "related_show_id").agg(counts).select(owner, "related_show_id", "counts.*")


def _split_people(titles: DataFrame, frequent_titles: int) -> DataFrame:
    """``show_id``, ``genres``, and the ``frequent`` and ``rare`` people of every title that has any; all sorted."""
    listed = titles.select(
        "show_id",
        F.array_sort(F.array_distinct(F.coalesce("genres", F.array().cast("array<string>")))).alias("genres"),
        F.explode(F.array_distinct("people")).alias("person"),
    )
    counts = listed.groupBy("person").agg(F.count(F.lit(1)).alias("titles"))
    counts = counts.withColumn("often", F.col("titles") > frequent_titles).checkpoint()
    often, person = F.col("often"), F.col("person")
    return join_splitting_hot_keys(listed, counts, "person", "titles").groupBy("show_id", "genres").agg(
        F.array_sort(F.collect_list(F.when(often, person))).alias("frequent"),
        F.array_sort(F.collect_list(F.when(~often, person))).alias("rare"),
    )


def _by_rare_people(titles: DataFrame) -> DataFrame:
    """All pairs of titles that share a rare person, each once per direction, with what they share in all."""
    sides = [
        titles.select(
            F.explode("rare").alias("person"),
            *[F.col(c).alias(f"{c}_{s}") for c in ("show_id", "rare", "frequent", "genres")],
        )
        for s in "ab"
    ]

    def way(a: str, b: str) -> Column:
        return F.struct(F.col(f"show_id_{a}").alias("show_id"), F.col(f"show_id_{b}").alias("related_show_id"))

    first = F.array_min(F.array_intersect("rare_a", "rare_b"))
    pairs = sides[0].join(sides[1], "person").where((F.col("show_id_a") < F.col("show_id_b")) & (first == F.col("person")))
    return pairs.select(
        F.array(way("a", "b"), way("b", "a")).alias("ways"),
        (_shared("rare_a", "rare_b") + _shared("frequent_a", "frequent_b")).alias("shared_people"),
        _shared("genres_a", "genres_b").alias("shared_genres"),
    ).select(F.inline("ways"), "shared_people", "shared_genres")


def _subsets(items: str) -> Column:
    """All sets of some, all or none of the items, each in their order."""
    none = F.array(F.array().cast("array<string>"))
    return F.aggregate(items, none, lambda sets, x: F.concat(sets, F.transform(sets, lambda s: F.concat(s, F.array(x)))))


def _by_one_person(kinds: DataFrame, k: int) -> DataFrame:
    """For every kind, the first ids that have one of its people and any set of its genres."""
    listed = kinds.where(F.size("kind.genres") <= LISTED_GENRES)
    listed = listed.select("kind", "ids", F.explode("kind.frequent").alias("person")).select(
        "kind", "ids", "person", F.explode(_subsets("kind.genres")).alias("genres")
    )
    order = Window.partitionBy("person", "genres").orderBy("related_show_id")
    leading = (
        listed.select("person", "genres", F.explode("ids").alias("related_show_id"))
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= k + 1)
        .groupBy("person", "genres")
        .agg(F.collect_list("related_show_id").alias("leading"))
    )
    return listed.drop("ids").join(leading, ["person", "genres"]).select(
        "kind", F.explode("leading").alias("related_show_id"), F.lit(1).alias("shared_people"), F.size("genres").alias("shared_genres")
    )


def _compared(a: DataFrame, b: DataFrame, people: int, k: int) -> DataFrame:
    """For every kind of ``a``, the best ids of the kinds of ``b`` that share at least ``people`` (1 or 2) people with it."""
    frequent = F.col("kind.frequent")
    if people == 1:
        sets = F.transform(frequent, lambda p: F.array(p))
    else:
        sets = F.flatten(
            F.transform(
                frequent,
                lambda p, i: F.transform(F.slice(frequent, i + 2, F.size(frequent)), lambda q: F.array(p, q)),
            )
        )
    left = a.select(F.explode(sets).alias("together"), F.col("kind").alias("kind_a"))
    right = b.select(F.explode(sets).alias("together"), F.col("kind").alias("kind_b"), "ids")
    first = F.slice(F.array_intersect("kind_a.frequent", "kind_b.frequent"), 1, people)
    pairs = left.join(right, "together").where(first == F.col("together")).select(
        F.col("kind_a").alias("kind"),
        "ids",
        F.col("ids")[0].alias("first_id"),
        _shared("kind_a.frequent", "kind_b.frequent").alias("shared_people"),
        _shared("kind_a.genres", "kind_b.genres").alias("shared_genres"),
    )
    return _best(pairs, "kind", "first_id", k + 1).select(
        "kind", F.explode("ids").alias("related_show_id"), "shared_people", "shared_genres"
    )


def _by_frequent_people(titles: DataFrame, k: int) -> DataFrame:
    """Every title's best ``k`` others by frequent people and genres alone; a few more may be among them."""
    grouped = titles.where(F.size("frequent") > 0).select(F.struct("frequent", "genres").alias("kind"), "show_id")
    # One more than k, as a title may be among its own group's best.
    order = Window.partitionBy("kind").orderBy("show_id")
    leading = grouped.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    kinds = leading.groupBy("kind").agg(F.array_sort(F.collect_list("show_id")).alias("ids")).checkpoint()
    several = F.size("kind.genres") > LISTED_GENRES
    each = (
        _by_one_person(kinds, k)
        .unionByName(_compared(kinds, kinds, 2, k))
        .unionByName(_compared(kinds.where(several), kinds, 1, k))
        .unionByName(_compared(kinds.where(~several), kinds.where(several), 1, k))
    )
    each = _most_shared(each, "kind")
    found = F.struct("related_show_id", "shared_people", "shared_genres")
    best = _best(each, "kind", "related_show_id", k + 1).groupBy("kind").agg(F.collect_list(found).alias("found"))
    sizes = grouped.groupBy("kind").agg(F.count(F.lit(1)).alias("titles"))
    per_kind = best.join(sizes, "kind").checkpoint()
    return (
        join_splitting_hot_keys(grouped, per_kind, "kind", "titles")
        .select("show_id", F.inline("found"))
        .where(F.col("show_id") != F.col("related_show_id"))
    )


def related_titles(titles: DataFrame, k: int = 5, frequent_titles: int = FREQUENT_TITLES) -> DataFrame:
    """The ``k`` titles most related to every title: most shared people, then most shared genres, then smallest id.

    ``titles`` has a unique ``show_id`` and the arrays ``people`` and ``genres``; repeats in them count once. Titles
    that share no person aren't related. ``frequent_titles`` only decides how people are compared, not the result.
    """
    split = _split_people(titles, frequent_titles).checkpoint()
    rare = _best(_by_rare_people(split), "show_id", "related_show_id", k).drop("position")
    pairs = _most_shared(rare.unionByName(_by_frequent_people(split, k)), "show_id")
    return _best(pairs, "show_id", "related_show_id", k).select(
        "show_id", "position", "related_show_id", "shared_people", "shared_genres"
    )
