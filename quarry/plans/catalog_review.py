"""Jobs that review and search the title catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.config import new_run_dir
from quarry.functions.text import split_list
from quarry.operators import catalog_review, combinations, related, search
from quarry.plans.catalog import catalog_staging, platforms, title_lists, titles, unified_catalog

SEARCHES = ("quiet harbor", "Stolen letter, island", "café orchestra")


def catalog_change_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the log of shows that each delivery added, removed or changed, and return it."""
    path = f"{output_dir or new_run_dir(spark, 'catalog_change')}/changes"
    catalog_review.delivery_changes(titles(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def catalog_missed_merges(spark: SparkSession, data_dir: str, max_edit_share: float = 0.2) -> DataFrame:
    """Pairs of unified titles by one director whose titles differ by few edits."""
    unified = unified_catalog(spark, data_dir).select("show_id", "director", "title").checkpoint()
    return catalog_review.missed_merges(unified, max_edit_share)


def catalog_merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unified titles whose merged rows disagree on type or release year."""
    return catalog_review.merge_conflicts(catalog_staging(spark, data_dir))


def title_search_job(
    spark: SparkSession, data_dir: str, queries: tuple[str, ...] = SEARCHES, k: int = 10, output_dir: str | None = None
) -> DataFrame:
    """Write the word index of all titles and descriptions, and answer ``queries`` from it with ``k`` titles each.

    The index is stored in order of words, so that a search reads only the parts that hold its words.
    """
    path = f"{output_dir or new_run_dir(spark, 'title_search')}/index"
    texts = catalog_review.title_texts(titles(spark, data_dir), platforms(spark, data_dir)).checkpoint()
    index = search.word_index(texts, "show_id", "text")
    index.repartitionByRange("word", "id").sortWithinPartitions("word").write.mode("overwrite").parquet(path)
    total = texts.agg(F.count(F.lit(1)), F.coalesce(F.avg(F.size(search.words("text"))), F.lit(0.0))).first()
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string")
    found = search.best_matches(spark.read.schema(index.schema).parquet(path), total[0], total[1], asked, k)
    return found.select("query", "position", F.col("id").alias("show_id"), "score")


def recurring_combinations_job(spark: SparkSession, data_dir: str, min_titles: int = 3) -> DataFrame:
    """Cast members who appear together, and genres that are listed together, in ``min_titles`` titles or more."""
    # Numbered and stored once, as a show_id may be repeated.
    rows = title_lists(spark, data_dir).select("cast_members", "genres")
    lists = rows.withColumn("id", F.monotonically_increasing_id()).checkpoint()
    found = None
    for name, column in (("cast", "cast_members"), ("genres", "genres")):
        sets = combinations.frequent_combinations(lists, "id", column, min_titles)
        named = sets.select(F.lit(name).alias("list_name"), "members", F.col("list_count").alias("title_count"))
        found = named if found is None else found.unionByName(named)
    return found


def related_titles_job(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For every title the ``k`` titles that share most of its cast, directors and genres with it."""
    people = F.concat(split_list("cast"), split_list("director"))
    lists = unified_catalog(spark, data_dir).select(
        "show_id", people.alias("people"), split_list("listed_in").alias("genres")
    )
    return related.related_titles(lists, k)
