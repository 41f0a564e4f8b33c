"""Removing runs of lines that an earlier document, or an earlier place, already has.

Lines are hashed, and windows slide over them: from each line as far as it takes to reach a number of
words, and back from each line likewise. Winnowing selects the line with the smallest hash of each window as
a fingerprint, so two equal windows always share one, whatever stands around them. Only the selected places are
joined across documents. Where they meet, they are extended both ways to the ends of their windows, which are
compared as a whole. All but the first occurrence of a window are repeated, and repeated windows that touch form the
runs that are removed. Every repeated run is a union of such windows, so runs are removed from end to end, and the
first occurrence of every line stays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from quarry.operators.joins import join_splitting_hot_keys
from quarry.sources.tables import read_table

#: White space that separates words.
_SPACE = "[ \\t\\n\\x0B\\f\\r]+"


def _key(doc_id: Column, text: Column) -> Column:
    """What tells one text from another; a row with the same id and text is the same document.

    Unlike the id itself, this is never null and can be joined.
    """
    return F.struct(doc_id.alias("doc_id"), F.xxhash64(text).alias("text_hash"))


def _lines(docs: DataFrame) -> DataFrame:
    """Every line with words: its text's key, its place, two hashes and the words before and in it."""
    trimmed = F.regexp_replace("line", f"^{_SPACE}|{_SPACE}$", "")
    before = Window.partitionBy("key").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return (
        docs.select(_key(F.col("doc_id"), F.col("text")).alias("key"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
        .withColumn("line", trimmed)
        .where("line != ''")
        .select(
            "key",
            "place",
            F.xxhash64("line").alias("a"),
            F.xxhash64(F.lit(1), "line").alias("b"),
            F.size(F.split("line", _SPACE)).cast("long").alias("words"),
        )
        .repartition("key")
        .dropDuplicates(["key", "place"])
        .withColumn("from_word", F.coalesce(F.sum("words").over(before), F.lit(0).cast("long")))
        .withColumn("last_word", F.col("from_word") + F.col("words") - 1)
    )


def _windows(
    lines: DataFrame, min_words: int, kept: tuple[str, ...] = ("key",), columns: tuple[Callable[[WindowSpec], Column], ...] = ()
) -> DataFrame:
    """Shortest runs of lines with ``min_words`` words that begin or end at each line.

    Each has the hash and place of its smallest line as ``least``, what its text has ``kept``, and ``columns`` taken
    over its lines.
    """
    ahead = Window.partitionBy("key").orderBy("from_word").rangeBetween(0, min_words - 1)
    back = Window.partitionBy("key").orderBy("last_word").rangeBetween(1 - min_words, 0)

    def over(frame: WindowSpec) -> DataFrame:
        least, held = F.min(F.struct("a", "place")).over(frame), F.sum("words").over(frame)
        found = lines.select(*kept, least.alias("least"), held.alias("held"), *[c(frame) for c in columns])
        return found.where(F.col("held") >= min_words).drop("held")

    return over(ahead).unionByName(over(back))


def _meeting_places(lines: DataFrame, min_words: int) -> DataFrame:
    """Per text, the places of fingerprints that also stand elsewhere, as the array ``met``."""
    selected = _windows(lines, min_words).distinct().select("key", F.col("least.a").alias("fingerprint"), "least.place")
    selected = selected.checkpoint()
    shared = selected.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("places")).where("places > 1").checkpoint()
    meeting = join_splitting_hot_keys(selected, shared, "fingerprint", "places")
    return meeting.groupBy("key").agg(F.collect_list("place").alias("met"))


def repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Runs of lines to remove: the ``key`` of their text, first and last line (from 0)."""
    lines = _lines(docs).checkpoint()
    extended = (
        _windows(
            lines.join(_meeting_places(lines, min_words), "key"),
            min_words,
            ("key", "met"),
            (
                lambda w: F.xxhash64(F.collect_list("a").over(w)).alias("content_a"),
                lambda w: F.xxhash64(F.collect_list("b").over(w)).alias("content_b"),
                lambda w: F.min("place").over(w).alias("start"),
                lambda w: F.max("place").over(w).alias("end"),
            ),
        )
        .where(F.array_contains("met", F.col("least.place")))
        .drop("met", "least")
    )
    content, at = ["content_a", "content_b"], F.struct("key", "start")
    first = extended.groupBy(*content).agg(F.min(at).alias("first"), F.max(at).alias("last")).where("first != last")
    later = extended.join(first.drop("last"), content).where(at > F.col("first")).select("key", "start", "end")
    order = Window.partitionBy("key").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        later.distinct()
        .withColumn("opens", F.coalesce((F.col("start") > reached + 1).cast("int"), F.lit(1)))
        .withColumn("run", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("key", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def remove_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` without the later occurrences of runs of lines of at least ``min_words`` words.

    ``docs`` has ``doc_id`` and ``text``; all columns are returned, with ``text`` shortened, and the
    number of lines taken out as ``removed_lines``. A run is repeated if the same lines, but for white
    space at their ends, stand one after the other in a document of smaller ``doc_id``, or earlier in
    the same one; lines without words don't interrupt a run. Null texts stay null, a text of which all
    lines go becomes empty, and repeated rows (same id and text) are one document: all are shortened
    alike. A null ``doc_id`` counts as the smallest. A column ``removed_lines`` of ``docs`` is replaced.
    """
    runs = (
        repeated_runs(docs.select("doc_id", "text"), min_words)
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("runs"))
        .alias("found")
    )
    docs = docs.drop("removed_lines").alias("docs")
    text, found = F.col("docs.text"), F.col("found.runs")
    same = _key(F.col("docs.doc_id"), text) == F.col("found.key")
    runs_before = F.concat(F.array(F.struct(F.lit(-1).alias("start"), F.lit(-1).alias("end"))), found)
    next_start = F.concat(F.transform(found, lambda r: r["start"]), F.array(F.lit(2**31 - 1)))
    kept = F.zip_with(runs_before, next_start, lambda r, n: F.struct((r["end"] + 1).alias("start"), n.alias("end")))

    def without(lines: Column) -> Column:
        pieces = F.transform(
            kept,
            lambda r: F.slice(lines, r["start"] + 1, F.greatest(F.least(r["end"], F.size(lines)) - r["start"], F.lit(0))),
        )
        return F.array_join(F.flatten(pieces), "\n")

    # The one-element array binds the split lines to a name, so they are split once per text.
    shorter = F.transform(F.array(F.split(text, "\n")), without)[0]
    removed = F.aggregate(found, F.lit(0), lambda n, r: n + r["end"] - r["start"] + 1)
    return docs.join(runs, same, "left").select(
        *[
            F.when(found.isNull(), text).otherwise(shorter).alias("text") if name == "text" else F.col(f"docs.`{name}`")
            for name in docs.columns
        ],
        F.coalesce(removed, F.lit(0)).alias("removed_lines"),
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without repeated runs of lines of 50 words or more."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs)
