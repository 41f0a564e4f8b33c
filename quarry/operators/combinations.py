"""Entries that often occur together in lists: all closed frequent sets, however large.

A set is closed if no further entry is in all of its lists; it then stands for all its subsets with the same
lists, which may be far too many to write down.

Every set is looked for under its rarest entry. For that, each list gives each of its entries the more frequent
ones beside it. The rarer an entry, the fewer lists it has; the more frequent, the fewer entries can be beside
it, and equal ones are counted together before they are shuffled. So an entry that a third of all lists
hold makes no large group. Sets with the same lists are told by a checksum of the lists, and the largest stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Other entries of some lists, the number of these lists, and two checksums of them.
Beside = tuple[frozenset[str], int, int, int]


def closed_sets(rows: list[Beside], least: int) -> Iterator[Beside]:
    """All sets of entries that at least ``least`` of the lists hold and no further entry shares.

    Sets grow by one entry at a time, in alphabetical order, and take in what all their lists share; one that would
    take in an earlier entry is found on that entry's way.
    """

    def grow(rows: list[Beside], shared: frozenset[str], last: str) -> Iterator[Beside]:
        checks = (reduce(int.__xor__, (r[k] for r in rows)) for k in (2, 3))
        yield (shared, sum(r[1] for r in rows), *checks)
        counts: dict[str, int] = {}
        for entries, times, *_ in rows:
            for entry in entries:
                counts[entry] = counts.get(entry, 0) + times
        for entry in sorted(e for e, n in counts.items() if n >= least and e > last and e not in shared):
            some = [r for r in rows if entry in r[0]]
            larger = frozenset.intersection(*(r[0] for r in some))
            if all(e >= entry for e in larger - shared):
                yield from grow(some, larger, entry)

    if sum(r[1] for r in rows) >= least:
        yield from grow(rows, frozenset.intersection(*(r[0] for r in rows)), "")


def frequent_combinations(lists: DataFrame, id_column: str, entries: str, min_lists: int = 3) -> DataFrame:
    """``members`` and ``list_count`` of every closed set of two or more entries in at least ``min_lists`` lists.

    ``lists`` has a unique id and an array of texts; repeats within a list count once. Members are sorted.
    """
    single = lists.select(F.col(id_column).alias("id"), F.explode(F.array_distinct(entries)).alias("entry"))
    frequent = single.groupBy("entry").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_lists)
    ranked = single.join(frequent, "entry").groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("order"), "entry"))).alias("entries")
    )
    beside = (
        ranked.select("id", F.posexplode("entries.entry").alias("place", "entry"), F.col("entries.entry").alias("all"))
        .select("entry", F.slice("all", F.lit(1), F.col("place")).alias("beside"), "id")
        .groupBy("entry", "beside")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.bit_xor(F.xxhash64("id")).alias("check"),
            F.bit_xor(F.xxhash64(F.lit(1), "id")).alias("other_check"),
        )
    )

    def mine(group: pa.Table) -> pa.Table:
        own = group["entry"][0].as_py() if len(group) else ""
        columns = [group[c].to_pylist() for c in ("n", "check", "other_check")]
        rows = [(frozenset(b), *rest) for b, *rest in zip(group["beside"].to_pylist(), *columns)]
        found = [(sorted({own, *s}), n, a, b) for s, n, a, b in closed_sets(rows, min_lists) if s]
        members, *rest = zip(*found) if found else ([],) * 4
        names = ["members", "n", "check", "other_check"]
        return pa.table([pa.array(members, pa.list_(pa.string())), *(pa.array(x, pa.int64()) for x in rest)], names=names)

    sets = beside.groupBy("entry").applyInArrow(
        mine, "members array<string>, n long, check long, other_check long"
    )
    largest = sets.groupBy("n", "check", "other_check").agg(F.max_by("members", F.size("members")).alias("members"))
    return largest.select("members", F.col("n").alias("list_count"))
