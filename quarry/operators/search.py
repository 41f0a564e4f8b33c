"""Ranked text search over a table of texts, by words that are rare elsewhere and frequent in short texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Saturation of a word's repetitions, and how much a text's length counts.
REPEAT, LENGTH = 1.2, 0.75


def words(text: Column | str) -> Column:
    """The words of a text: runs of Unicode letters and decimal digits, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1)), F.lower)


def word_index(texts: DataFrame, id_column: str, text: str) -> DataFrame:
    """The inverted index: per word and text, the word's occurrences and the text's length in words."""
    listed = texts.select(F.col(id_column).alias("id"), words(text).alias("words"))
    return (
        listed.select("id", F.size("words").alias("length"), F.explode("words").alias("word"))
        .groupBy("word", "id", "length")
        .agg(F.count(F.lit(1)).alias("times"))
    )


def best_matches(index: DataFrame, texts: int, mean_length: float, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best texts for every ``query``: position, id and score.

    ``texts`` is the number of texts and ``mean_length`` their mean number of words. ``queries`` is a small table of
    search texts and is broadcast, so only the index entries of searched words are moved. A text scores for each
    distinct word of the query that it holds; equal scores go to the smaller id. Each task first
    keeps its own best ``k`` texts of a query.
    """
    asked = queries.select("query", F.explode(F.array_distinct(words("query"))).alias("word"))
    hits = index.join(F.broadcast(asked), "word")
    # One row per searched word.
    spread = hits.groupBy("query", "word").agg(F.count(F.lit(1)).alias("holding"))
    holding, f = F.col("holding"), F.col("times")
    rarity = F.log(1 + (F.lit(texts) - holding + 0.5) / (holding + 0.5))
    relative = F.col("length") / F.lit(mean_length)
    gain = rarity * f * (REPEAT + 1) / (f + REPEAT * (1 - LENGTH + LENGTH * relative))
    scored = (
        hits.join(F.broadcast(spread), ["query", "word"])
        .groupBy("query", "id")
        .agg(F.round(F.sum(gain), 6).alias("score"))
    )
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = scored.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    return ranked.select("query", "position", "id", "score")
