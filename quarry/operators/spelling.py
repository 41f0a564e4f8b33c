"""Joining texts of one group that are spelled almost alike, without comparing all pairs.

Two texts within k edits of each other share something exact: cut the shorter one into k + 1 segments, and at
least one of them stands unchanged in the longer one. The first segment up to whose end there are fewer edits than
segments is one of these. Before it, there are as many edits as segments, and the others come after it, so it has moved
by few places only. So the segments of every text are joined with the pieces at those places of texts that are as long or
longer, and only texts that share one are compared by edit distance. In small groups, comparing all texts of similar
length takes less work than cutting them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.joins import join_splitting_hot_keys

#: In groups of up to this many texts, all texts of similar length are compared.
SMALL_GROUP = 100
#: A shorter text and one as long or longer, with their ids and sizes.
PAIR = ("id_s", "text_s", "size_s", "id", "text", "size")
# Keeps whole numbers that a float product misses by a hair, such as 0.29 * 100.
_HAIR = 1e-9


def _segments(size: Column, share: float) -> Column:
    """Into how many segments a text is cut: one more than the edits to any text that is not shorter."""
    longest = F.floor(size / F.lit(1 - share) + _HAIR)
    return F.floor(longest * share + _HAIR) + 1


def _segment_size(size: Column, share: float) -> Column:
    return F.floor(size / _segments(size, share)).cast("int")


def _sharing_a_segment(rows: DataFrame, share: float) -> DataFrame:
    """Texts of one group with those as long or longer that have one of their segments where few edits can have moved it."""

    def cut(size: Column) -> Column:
        """The segments of a text of this size, numbered from 0, with how many come after them."""
        last = (_segments(size, share) - 1).cast("int")
        length = _segment_size(size, share)
        return F.transform(
            F.sequence(F.lit(0), last),
            lambda i: F.struct(
                size.cast("int").alias("size_s"),
                i.alias("segment"),
                (last - i).alias("after"),
                (i * length + 1).alias("place"),
                length.alias("length"),
            ),
        )

    piece = F.substring("text", F.col("place"), F.col("length")).alias("piece")
    shorter = rows.select("group", "text", "id", F.inline(cut(F.col("size")))).select(
        "group", "size_s", "segment", piece, F.col("id").alias("id_s"), F.col("text").alias("text_s")
    )
    least = F.greatest(F.ceil(F.col("size") * (1 - share) - _HAIR), F.lit(1)).cast("int")
    sizes = F.sequence(least, F.col("size"))
    # By how many places a segment can have moved: edits before it move it, those after it make up the rest of the difference.
    more = F.col("size") - F.col("size_s")
    moved = F.sequence(F.greatest(-F.col("segment"), more - F.col("after")), F.least(F.col("segment"), more + F.col("after")))
    longer = (
        rows.select("*", F.inline(F.flatten(F.transform(sizes, cut))))
        .where(more <= F.col("segment") + F.col("after"))
        .withColumn("place", F.explode(F.transform(moved, lambda m: F.col("place") + m)))
        .where((F.col("place") >= 1) & (F.col("place") + F.col("length") <= F.col("size") + 1))
        .select("group", "size_s", "segment", piece, "id", "text", "size")
    )
    return shorter.join(longer, ["group", "size_s", "segment", "piece"]).select(*PAIR)


def near_pairs(
    texts: DataFrame, id_column: str, group: str, text: str, max_edit_share: float = 0.2, small_group: int = SMALL_GROUP
) -> DataFrame:
    """Pairs of rows with an equal ``group`` whose texts differ by few edits.

    A pair counts if the insertions, deletions and substitutions of single characters that turn one text into
    the other are at most ``max_edit_share`` (below 0.5) of the longer text's length. Returns ``id_a``,
    the smaller id, ``id_b`` and ``edits``. Ids are unique; a null group has no pairs, and neither has an
    empty text. The segment join is spread by group, segment and Spark's handling of skewed joins, so a group
    of any size is joined by many tasks. ``small_group`` only decides how texts are compared, not the result.
    """
    if not 0 <= max_edit_share < 0.5:
        raise ValueError(f"max_edit_share must be at least 0 and below 0.5, not {max_edit_share}")
    share = max_edit_share
    rows = texts.select(
        F.col(id_column).alias("id"), F.col(group).alias("group"), F.col(text).alias("text"), F.length(text).alias("size")
    ).where(F.col("group").isNotNull() & (F.col("size") > 0))

    sizes = rows.groupBy("group").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    sizes = sizes.withColumn("small", F.col("texts") <= small_group).checkpoint()
    # Dealt out by id, or Spark would leave all segments of a group in the task that has the group.
    rows = join_splitting_hot_keys(rows, sizes, "group", "texts").repartition("id").checkpoint()
    small = rows.where("small")
    all_pairs = small.select("group", F.col("size").alias("size_s"), F.col("id").alias("id_s"), F.col("text").alias("text_s")).join(
        small.select("group", "id", "text", "size"), "group"
    )
    most = F.floor(F.col("size") * share + _HAIR).cast("int")
    pairs = _sharing_a_segment(rows.where("NOT small"), share).unionByName(all_pairs.select(*PAIR)).where(
        ((F.col("size_s") < F.col("size")) | ((F.col("size_s") == F.col("size")) & (F.col("id_s") < F.col("id"))))
        & (F.col("size") - F.col("size_s") <= most)
    )
    # Stops counting beyond the most edits that are allowed, and is -1 then.
    edits = F.call_function("levenshtein", "text_s", "text", most)
    near = pairs.withColumn("edits", edits).where(F.col("edits") >= 0)
    return near.select(
        F.least("id_s", "id").alias("id_a"), F.greatest("id_s", "id").alias("id_b"), "edits"
    ).distinct()
