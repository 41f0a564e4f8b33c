"""Nearest neighbours by inner product with randomly rotated one-bit codes.

Every vector is scaled to length one, turned by a random rotation and kept as the signs of its
coordinates, packed into 64-bit words, with one correction scalar. Queries are turned the same way
and rounded to a few bits, so that an inner product is estimated by counting bits. The estimate comes
with an error bound: a candidate is compared exactly, in double precision on the original vectors,
when its upper bound reaches the k-th best lower bound of its tile. Queries and candidates meet in
tiles of bounded size, and each tile returns at most k rows per query.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

#: Candidates and queries of one tile, on average.
TILE_CANDIDATES = 16_384
TILE_QUERIES = 4_096
#: Width of the error bound in standard deviations of the estimate.
ERROR_WIDTH = 3.0
#: Bits of a rounded query coordinate.
QUERY_BITS = 6
#: Pairs whose bits are counted at once.
PAIRS_AT_ONCE = 1 << 20


@lru_cache(maxsize=4)
def rotation(dimensions: int) -> np.ndarray:
    """A random rotation, the same in every process."""
    noise = np.random.default_rng(dimensions).normal(size=(dimensions, dimensions))
    q, r = np.linalg.qr(noise)
    return q * np.sign(np.diag(r))


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit words."""
    width = -(-bits.shape[1] // 64) * 64
    padded = np.zeros((len(bits), width), dtype=bool)
    padded[:, : bits.shape[1]] = bits
    return np.packbits(padded, axis=1).view(np.uint64)


def _unit(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors at length one, and their lengths; squares neither overflow nor vanish."""
    peaks = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / peaks
    lengths = np.sqrt(np.einsum("ij,ij->i", scaled, scaled))
    return scaled / lengths[:, None], lengths * peaks[:, 0]


class Codes:
    """One-bit codes of vectors: packed signs, lengths and the share of each vector they keep."""

    def __init__(self, vectors: np.ndarray) -> None:
        units, self.norms = _unit(vectors)
        turned = units @ rotation(vectors.shape[1])
        self.words = _packed(turned > 0)
        self.ones = np.bitwise_count(self.words).sum(axis=1, dtype=np.int64)
        self.kept = np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])
        spread = np.sqrt(np.maximum(1 - self.kept**2, 0)) / self.kept
        self.error = ERROR_WIDTH * spread / np.sqrt(max(vectors.shape[1] - 1, 1))

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of the inner products of ``queries``, at length one, with all coded vectors."""
        size = queries.shape[1]
        turned = _unit(queries)[0] @ rotation(size)
        low = turned.min(axis=1, keepdims=True)
        step = (turned.max(axis=1, keepdims=True) - low) / (2**QUERY_BITS - 1)
        step[step == 0] = 1
        whole = np.rint((turned - low) / step).astype(np.int64)
        total = np.zeros((len(queries), len(self.words)))
        for bit in range(QUERY_BITS):
            plane = _packed((whole >> bit & 1).astype(bool))
            for k in range(self.words.shape[1]):
                total += np.bitwise_count(plane[:, k, None] & self.words[None, :, k]) * float(1 << bit)
        # Sum of the rounded query over the set bits, then over all signs.
        over_ones = step * total + low * self.ones
        signed = 2 * over_ones - (step[:, 0] * whole.sum(axis=1) + size * low[:, 0])[:, None]
        estimate = signed / np.sqrt(size) / self.kept
        error = self.error + step * 0.5 / self.kept * ERROR_WIDTH / np.sqrt(3)
        return (estimate - error) * self.norms, (estimate + error) * self.norms


def nearest_in_tile(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest of ``vectors`` to each query, its own row left out: query, id and score."""
    codes = Codes(vectors)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    at_once = max(1, PAIRS_AT_ONCE // len(ids))
    for start in range(0, len(queries), at_once):
        lower, upper = codes.bounds(queries[start : start + at_once])
        own = query_ids[start : start + at_once, None] == ids
        lower[own] = upper[own] = -np.inf
        if len(ids) > k:
            reach = np.partition(lower, len(ids) - k, axis=1)[:, len(ids) - k]
        else:
            reach = np.full(len(lower), -np.inf)
        for row in range(len(lower)):
            chosen = np.flatnonzero((upper[row] >= reach[row]) & ~own[row])
            scores = np.add.reduce(vectors[chosen] * queries[start + row], axis=1)
            best = np.lexsort((ids[chosen], -scores))[:k]
            found.append((np.full(len(best), query_ids[start + row]), ids[chosen[best]], scores[best]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _search(k: int):
    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(queries) or not len(candidates):
            none = pa.array([], pa.int64())
            return pa.table({"query_id": none, "vec_id": none, "score": none.cast(pa.float64())})

        def matrix(table: pa.Table) -> np.ndarray:
            lists = table.column("embedding").combine_chunks()
            return lists.flatten().to_numpy().reshape(len(table), -1)

        query_ids, ids, scores = nearest_in_tile(
            queries.column("vec_id").to_numpy(),
            matrix(queries),
            candidates.column("vec_id").to_numpy(),
            matrix(candidates),
            k,
        )
        return pa.table({"query_id": query_ids, "vec_id": ids, "score": scores})

    return run


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` in double precision, without null, zero or non-finite vectors."""
    values = F.col("embedding").cast("array<double>")
    odd = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (
        vectors.select(F.col("vec_id").cast("long"), values.alias("embedding"))
        .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
        .where(~odd & F.exists("embedding", lambda x: x != 0))
    )


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors of largest inner product with each query, from ``rank`` 1.

    Both tables have ``vec_id`` (integer) and ``embedding`` (array of numbers); other columns are
    ignored. A query is not its own neighbour; equal scores go to the smaller ``vec_id``. Vectors that
    are null, all zero, or hold a null or non-finite component take no part, nor do vectors of other
    lengths than the query. Repeated rows count once. With fewer than ``k`` candidates, all are
    returned; an empty table gives an empty result.
    """
    candidates, asked = usable_vectors(vectors).distinct(), usable_vectors(queries).distinct()
    size = F.size("embedding").alias("size")
    counts = candidates.groupBy(size).agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0] or 0
    query_counts = asked.agg(F.count(F.lit(1))).first()[0]
    columns, rows = counts // TILE_CANDIDATES + 1, query_counts // TILE_QUERIES + 1

    def tiles(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Each row in a block of its own side, once for each block of the other side."""
        return df.select(
            "vec_id",
            "embedding",
            size,
            F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(blocks)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other),
        )

    keys = ["size", "query_block", "block"]
    found = (
        tiles(asked, "query_block", rows, "block", columns)
        .groupBy(*keys)
        .cogroup(tiles(candidates, "block", columns, "query_block", rows).groupBy(*keys))
        .applyInArrow(_search(k), "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
