"""Groups of documents whose sets of word shingles are nearly equal, found without loss.

Two documents are linked when the Jaccard similarity of their sets of distinct word shingles
reaches a threshold. The search is exact:

1. *Candidates.* A set's elements are ordered by hash, and its first ones, somewhat more than it may
   differ in, are its keys. Linked sets then share a known number of keys. Sets with fewer keys that any
   other set has are alone. Of the others' shared keys, only the rarest are needed for linked sets to
   meet in one; sets that meet are chained by star edges, never listed in pairs.
2. *Tiles.* Connected candidates are compared in tiles of bounded weight: small clusters share a
   tile, large ones are split by size band and block, and only blocks of neighbouring bands meet.
3. *Comparison.* In a tile, common bits of hashed bitmaps bound the overlap from above; only pairs
   that can still reach the threshold have their sorted shingle arrays intersected. Documents that
   are already connected are not compared again, so a tile returns a forest, not all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.storage import stored
from quarry.llm.words import by_bytes, leaving_no_memory, mix, shingle_sets
from quarry.sources.tables import read_table

#: Shingles in a tile, each document counting for DOCUMENT_WEIGHT more.
TILE_WEIGHT = 8_000_000
DOCUMENT_WEIGHT = 2_000
#: Bytes of text that a task takes up at a time.
BATCH_BYTES = 4_000_000
#: Tiles of candidates that may be sent to all executors (under 64 bytes each); more are joined by a shuffle.
BROADCAST_TILES = 500_000
#: Share of a set's size, in percent, that linked sets have in common among their keys. More make more
#: keys, but leave fewer sets to compare.
SHARED_KEYS = 10

TILES = "array<struct<tile:bigint,part:bigint,side:int>>"
FEATURES = "doc_id long, row_key long, n_shingles long, set_a long, set_b long, needed long, keys array<long>"


def size_bands(percent: int, largest: int) -> np.ndarray:
    """Smallest set size of each band; linked sets lie in one band or in two neighbouring ones."""
    starts = [1]
    while starts[-1] <= largest:
        starts.append(-(-100 * starts[-1] // percent))
        if starts[-1] == starts[-2]:
            starts[-1] += 1
    starts.append(-(-100 * starts[-1] // percent) + 1)
    starts.append(-(-100 * starts[-1] // percent) + 1)
    return np.array(starts, dtype=np.int64)


def _set_sums(sets: np.ndarray, at: np.ndarray, full: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(at) - 1, dtype=np.uint64)
    if len(full):
        sums[full] = np.add.reduceat(sets, at[:-1][full])
    return sums


def key_counts(sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For sets of these sizes, the number of keys, and how many of them any linked set has as well.

    A set shares at least ``percent`` % of its elements with a linked one. So if the first ``shared``
    common elements are wanted, they are found among as many elements plus those that may differ. The
    smallest set that can be linked says how many that are at least.
    """
    common = -(-percent * sizes // 100)
    shared = -(-SHARED_KEYS * sizes // 100)
    return np.where(sizes > 0, sizes - common + shared, 0), -(-SHARED_KEYS * common // 100)


def _features(size: int, percent: int):
    """Size, hashes and keys of each text's set; of equal sets in a batch, one has the keys."""

    @leaving_no_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in by_bytes(batch, "text", BATCH_BYTES):
                sets, at = shingle_sets(piece.column("text"), size)
                sizes = np.diff(at)
                full = np.flatnonzero(sizes)
                set_a = _set_sums(mix(sets), at, full)
                set_b = _set_sums(mix(sets ^ np.uint64(0x5851F42D4C957F2D)), at, full)
                # A text without words is alone: its own key stands for its set.
                own = piece.column("row_key").to_numpy()
                set_a[sizes == 0] = mix(own.astype(np.uint64))[sizes == 0]
                set_b[sizes == 0] = own.astype(np.uint64)[sizes == 0]
                counts, needed = key_counts(sizes, percent)
                _, once = np.unique(set_a, return_index=True)
                counts[np.setdiff1d(np.arange(len(sizes)), once)] = 0
                keys_at = np.concatenate([[0], np.cumsum(counts)])
                keys = sets[np.repeat(at[:-1] - keys_at[:-1], counts) + np.arange(keys_at[-1])]
                lists = pa.ListArray.from_arrays(pa.array(keys_at.astype(np.int32)), pa.array(keys.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [
                        piece.column("doc_id"),
                        piece.column("row_key"),
                        pa.array(sizes.astype(np.int64)),
                        pa.array(set_a.view(np.int64)),
                        pa.array(set_b.view(np.int64)),
                        pa.array(needed),
                        lists,
                    ],
                    names=["doc_id", "row_key", "n_shingles", "set_a", "set_b", "needed", "keys"],
                )

    return run


def _arrays(size: int):
    """Sorted shingles of each node's text; a task gives those of repeated rows once."""

    @leaving_no_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for piece in by_bytes(batch, "text", BATCH_BYTES):
                sets, at = shingle_sets(piece.column("text"), size)
                sums = _set_sums(mix(sets), at, np.flatnonzero(np.diff(at))).view(np.int64)
                nodes = piece.column("node").to_numpy()
                same = [d for d in np.flatnonzero(sums == nodes) if not (nodes[d] in seen or seen.add(nodes[d]))]
                yield pa.RecordBatch.from_arrays(
                    [
                        piece.column("tiles").take(pa.array(same, pa.int64())),
                        piece.column("node").take(pa.array(same, pa.int64())),
                        pa.array([sets[at[d] : at[d + 1]].tobytes() for d in same], pa.binary()),
                    ],
                    names=["tiles", "node", "shingles"],
                )

    return run


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """Number of values that two sorted arrays without repeats share."""
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int((b[at] == a).sum())


def link_forest(
    sets: list[np.ndarray], sides: np.ndarray, percent: int
) -> list[tuple[int, int]]:
    """Links that connect all linked sets; with two sides, only sets of different sides are compared."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order], dtype=np.int64)
    width = max(256, 1 << int(16 * sizes[-1] - 1).bit_length())
    bitmaps = np.zeros((len(order), width // 64), dtype=np.uint64)
    for k, i in enumerate(order):
        bits = np.zeros(width, dtype=bool)
        bits[(sets[i] & np.uint64(width - 1)).astype(np.int64)] = True
        bitmaps[k] = np.packbits(bits).view(np.uint64)
    hidden = sizes - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
    sides = sides[order]
    crossing = len(np.unique(sides)) > 1
    group = np.arange(len(order))
    links = []
    for k in range(len(order) - 1):
        end = int(np.searchsorted(sizes, 100 * sizes[k] // percent, side="right"))
        others = np.arange(k + 1, end)
        others = others[group[others] != group[k]]
        if crossing:
            others = others[sides[others] != sides[k]]
        if not len(others):
            continue
        shared = np.bitwise_count(bitmaps[others] & bitmaps[k]).sum(axis=1, dtype=np.int64)
        bound = shared + np.minimum(hidden[others], hidden[k])
        needed = percent * (sizes[others] + sizes[k])
        for j in others[(100 + percent) * bound >= needed]:
            if group[j] == group[k]:
                continue
            both = _common(sets[order[k]], sets[order[j]])
            if 100 * both >= percent * (sizes[k] + sizes[j] - both):
                links.append((int(order[k]), int(order[j])))
                group[group == group[j]] = group[k]
    return links


def _compare(percent: int):
    def run(table: pa.Table) -> pa.Table:
        tiles = table.column("part").to_numpy()
        nodes = table.column("node").to_numpy()
        sides = table.column("side").to_numpy()
        shingles = table.column("shingles")
        order = np.argsort(tiles, kind="stable")
        u, v = [], []
        for rows in np.split(order, np.flatnonzero(np.diff(tiles[order])) + 1):
            if len(rows) < 2:
                continue
            sets = [np.frombuffer(shingles[int(i)].as_buffer(), np.uint64) for i in rows]
            for a, b in link_forest(sets, sides[rows], percent):
                u.append(nodes[rows[a]])
                v.append(nodes[rows[b]])
        return pa.table({"u": pa.array(u, pa.int64()), "v": pa.array(v, pa.int64())})

    return run


def _tiles(members: DataFrame, percent: int) -> DataFrame:
    """``row_key`` and ``node`` of ``members`` with the ``tiles`` they go to: tile, part and side of each.

    A cluster below the weight of a tile is one part of a shared tile. A heavier one is cut into
    blocks by size band and hash; a block meets the blocks of its own band and of the next.
    """
    largest = members.agg(F.max("n")).first()[0] or 1
    starts = size_bands(percent, int(largest)).tolist()
    bands = F.array(*[F.lit(s) for s in starts])
    weight = F.col("n") + DOCUMENT_WEIGHT
    members = members.withColumn("band", F.size(F.filter(bands, lambda s: s <= F.col("n"))))
    blocks = members.groupBy("cluster", "band").agg(
        F.ceil(F.sum(weight) / TILE_WEIGHT).alias("blocks"), F.sum(weight).alias("weight")
    )
    clusters = blocks.groupBy("cluster").agg(
        F.map_from_entries(F.collect_list(F.struct("band", "blocks"))).alias("layout"),
        F.sum("weight").alias("weight"),
    )
    bins = (clusters.agg(F.sum("weight")).first()[0] or 0) // TILE_WEIGHT + 1
    rows = members.join(clusters, "cluster")
    alone = F.struct(
        F.pmod(F.xxhash64("cluster"), F.lit(bins)).alias("tile"), F.col("cluster").alias("part"), F.lit(0).alias("side")
    )
    block = F.pmod(F.xxhash64("node"), F.col("layout")[F.col("band")])

    def meeting(step: int):
        """Tiles of a row with the blocks of the band ``step`` away."""
        count = F.coalesce(F.col("layout")[F.col("band") + step], F.lit(0))
        others = F.when(count > 0, F.sequence(F.lit(0).cast("long"), count - 1))

        def name(other):
            here, there = F.col("block"), other
            if step == 0:
                first, second = F.least(here, there), F.greatest(here, there)
                side = F.when(here == there, 0).when(here < there, 0).otherwise(1)
                tile = F.xxhash64("cluster", "band", first, "band", second)
                return F.struct(tile.alias("tile"), tile.alias("part"), side.alias("side"))
            low = F.least(F.col("band"), F.col("band") + step)
            first, second = (here, there) if step > 0 else (there, here)
            tile = F.xxhash64("cluster", low, first, low + 1, second)
            return F.struct(tile.alias("tile"), tile.alias("part"), F.lit(0 if step > 0 else 1).alias("side"))

        return F.coalesce(F.transform(others, name), F.array().cast(TILES))

    shared = F.concat(meeting(-1), meeting(0), meeting(1))
    tiles = F.when(F.col("weight") <= TILE_WEIGHT, F.array(alone)).otherwise(shared)
    return rows.withColumn("block", block).select("row_key", "node", tiles.cast(TILES).alias("tiles"))


def _candidates(features: DataFrame) -> DataFrame:
    """Edges ``u``, ``v`` that connect all sets which may be linked.

    Keys are counted by aggregation before rows are joined to them, so that a key of very many sets is
    counted in parts, and its rows may be split over tasks.
    """
    keys = features.select(F.col("set_a").alias("v"), "needed", F.explode("keys").alias("key"))
    shared = (
        keys.groupBy("key")
        .agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("low"), F.max("v").alias("high"))
        .where("low != high")
        .select("key", "n")
    )
    held = keys.join(shared, "key").groupBy("v", "needed").agg(F.sort_array(F.collect_set(F.struct("n", "key"))).alias("held"))
    rarest = F.slice("held", 1, F.size("held") - F.col("needed").cast("int") + 1)
    meeting = stored(held.where("size(held) >= needed").select("v", F.explode(rarest["key"]).alias("key")))
    first = meeting.groupBy("key").agg(F.min("v").alias("u"))
    return meeting.join(first, "key").where("u != v").select("u", "v").distinct()


def near_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group of every document, by links of at least ``percent`` % Jaccard similarity.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored. Words are runs of
    characters other than ASCII white space, with A to Z lower-cased, and a set holds the distinct
    runs of ``size`` words, or the whole sequence of a shorter text. Returns a row per row of
    ``docs`` with ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable
    by links. A null, empty or blank text has no shingles and is its own group. Repeated rows are in
    one group; ``component_id`` is null only if every ``doc_id`` of the group is.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # Texts are fetched by a key that rows without an id have as well.
    texts = texts.withColumn("row_key", F.xxhash64("doc_id", "text"))
    features = stored(texts.mapInArrow(_features(size, percent), FEATURES))
    clusters = connected_components(_candidates(features))

    sets = features.groupBy("set_a", "set_b", "n_shingles").agg(
        F.min("doc_id").alias("first_id"), F.min("row_key").alias("row_key")
    )
    members = stored(
        clusters.join(sets, F.col("node") == F.col("set_a")).select(
            F.col("component").alias("cluster"), "node", "row_key", F.col("n_shingles").alias("n")
        )
    )
    # Tiles are dealt before the shingles exist, so these are shuffled once and stored nowhere else.
    dealt = stored(_tiles(members, percent))
    wanted = F.broadcast(dealt) if (dealt.agg(F.sum(F.size("tiles"))).first()[0] or 0) <= BROADCAST_TILES else dealt
    links = (
        texts.join(wanted, "row_key")
        .select("tiles", "node", "text")
        .mapInArrow(_arrays(size), f"tiles {TILES}, node long, shingles binary")
        .select(F.inline("tiles"), "node", "shingles")
        .groupBy("tile")
        .applyInArrow(_compare(percent), "u long, v long")
    )
    linked = connected_components(links)
    named = linked.join(sets, F.col("node") == F.col("set_a"))
    least = named.groupBy("component").agg(F.min("first_id").alias("least_id"))
    groups = linked.join(least, "component").select(F.col("node").alias("set_a"), "least_id")
    return (
        features.select("doc_id", "n_shingles", "set_a", "set_b")
        .join(sets.drop("row_key"), ["set_a", "set_b", "n_shingles"])
        .join(groups, "set_a", "left")
        .select("doc_id", "n_shingles", F.coalesce("least_id", "first_id").alias("component_id"))
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles."""
    return near_groups(read_table(spark, data_dir, "documents"), size=3, percent=90)
