"""Clusters of vectors around centroids, scanning only the vectors whose cluster is in doubt.

Some rounds write every vector with its nearest centroid, its distance to that one and its distance to
the next. As long as the centroids have since moved too little to change the order of the two, the
vector needs no comparison, not even to be read: Spark filters on the two distances, and only what
remains is compared with all centroids. New centroids follow from the last written sums and the vectors
that changed their cluster.

How much nearer another centroid can have come is bounded for all vectors of a cluster at once. They lie
in a sphere around their old centroid. Seen from the middle of a centroid's move, a point at the angle t
to the direction of the move came nearer by at most the length of the move times cos(t), because
its distances to both ends add up to at least twice its distance to the middle. In the plane through the
move and the sphere's centre, the smallest such angle is the angle to the centre less the one that
the sphere's radius takes up. The bound is thus below the full move unless the sphere lies
straight ahead or covers the middle.

All distances that decide are exact: components are whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import stored, written
from quarry.sources.tables import read_table

#: Components are held within this range, so that squared distances fit 64 bits.
LARGEST = 1 << 27
#: Share by which the bounds may err in floating point; a vector within it counts as in doubt.
SLACK = 1e-7
#: Distance to the next centroid where there is none.
FAR = 1e18


def whole_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """``vec_id`` and whole ``components`` of the vectors with ``size`` components, none null or non-finite."""
    values = F.col("embedding").cast("array<double>")
    odd = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    held = F.transform(
        values, lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST))))
    )
    return vectors.where((F.size("embedding") == size) & ~odd).select(
        F.col("vec_id").cast("long"), held.cast("array<int>").alias("components")
    )


def most_nearing(centre: np.ndarray, radius: float, old: np.ndarray, new: np.ndarray) -> float:
    """The most by which a centroid moving from ``old`` to ``new`` comes nearer to a point of a sphere."""
    move = new - old
    drift = float(np.linalg.norm(move))
    away = centre - (old + new) / 2
    distance = float(np.linalg.norm(away))
    if drift == 0 or distance <= radius:
        return drift
    angle = np.arccos(np.clip(away @ move / (distance * drift), -1, 1)) - np.arcsin(radius / distance)
    return drift * max(0.0, float(np.cos(max(0.0, angle))))


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector to every centroid."""
    out = np.empty((len(vectors), len(centroids)), dtype=np.int64)
    for number, centroid in enumerate(centroids):
        apart = vectors - centroid
        out[:, number] = np.einsum("ij,ij->i", apart, apart)
    return out


def _scan(rows: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``rows`` with the nearest centroid of each, its squared distance, and both distances as numbers."""
    kept = [name for name in rows.columns if name in ("vec_id", "components", "former")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch.column("components").flatten().to_numpy()
            found = squared_distances(flat.reshape(len(batch), centroids.shape[1]).astype(np.int64), centroids)
            nearest = found.argmin(axis=1)
            each = np.arange(len(batch))
            own = found[each, nearest]
            found[each, nearest] = np.iinfo(np.int64).max
            others = np.sqrt(found.min(axis=1)) if len(centroids) > 1 else np.full(len(batch), FAR)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in kept), pa.array(nearest.astype(np.int32)), pa.array(own), pa.array(np.sqrt(own)), pa.array(others)],
                names=[*kept, "cluster", "distance", "own", "next"],
            )

    types = {"vec_id": "vec_id long", "components": "components array<int>", "former": "former int"}
    schema = ", ".join(types[name] for name in kept) + ", cluster int, distance long, own double, next double"
    return rows.select(*kept).mapInArrow(run, schema)


def _sums(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Per cluster the sum of ``times``, and of every component that often: a small table of exact numbers."""
    size = centroids.shape[1]
    parts = [F.sum(F.col("components")[i].cast("long") * F.col("times")) for i in range(size)]
    out = np.zeros((len(centroids), size + 1), dtype=object)
    for cluster, *totals in rows.groupBy("cluster").agg(F.sum("times"), *parts).collect():
        out[cluster] = totals
    return out


class Bounds:
    """What is known of vectors since they were written, with the centroids of that time."""

    def __init__(self, table: DataFrame, centroids: np.ndarray) -> None:
        self.table, self.centroids = table, centroids
        reached = table.groupBy("cluster").agg(F.max("own")).collect()
        self.radius = dict(map(tuple, reached))
        self.sums = _sums(table.withColumn("times", F.lit(1)), centroids)

    def in_doubt(self, centroids: np.ndarray) -> Column:
        """Whether another centroid than the written one may be nearest now."""
        old, new = self.centroids.astype(float), centroids.astype(float)
        limits = []
        for i, centre in enumerate(old):
            radius = self.radius.get(i, 0.0)
            nearing = [most_nearing(centre, radius, old[j], new[j]) for j in range(len(old)) if j != i]
            limits.append(float(np.linalg.norm(new[i] - centre)) + max(nearing, default=0.0))
        moved = F.element_at(F.array(*map(F.lit, limits)), F.col("cluster") + 1)
        return (F.col("own") + moved) * (1 + SLACK) + SLACK >= F.col("next") * (1 - SLACK)

    def new_sums(self, centroids: np.ndarray) -> np.ndarray:
        """Sums of the clusters around ``centroids``: the written ones, less and plus what changed."""
        doubtful = self.table.where(self.in_doubt(centroids)).withColumnRenamed("cluster", "former")
        changed = _scan(doubtful.drop("vec_id"), centroids).where("cluster != former")
        ends = F.explode(F.create_map("former", F.lit(-1), "cluster", F.lit(1))).alias("cluster", "times")
        return self.sums + _sums(changed.select("components", ends), centroids)


def cluster_vectors(
    vectors: DataFrame, size: int, clusters: int = 8, rounds: int = 10, seed: int = 3, scale: int = 1024
) -> DataFrame:
    """Cluster the vectors with ``size`` components around ``clusters`` centroids.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored. A component x counts as
    floor(``scale`` * x), held within ``LARGEST``. The vectors with the smallest SHA-256 of
    ``<seed>:<vec_id>`` are the first centroids; each round moves every centroid to the rounded-down
    mean of the vectors nearest to it, and leaves one without vectors in place. Equal distances go to the
    smaller number. Returns for every vector ``vec_id``, ``cluster``, its squared ``distance``, the sums of
    these over its cluster and over all (``cluster_inertia``, ``inertia``), and ``centroid_sha256``, a
    checksum of its centroid's components.

    Vectors of other sizes, null ones, and those with a null or non-finite component are left out. Repeated
    rows each count. Vectors without an id are clustered, but become first centroids only if others
    don't suffice. With fewer vectors than ``clusters`` there are fewer centroids; an empty table gives an
    empty result.
    """
    rows = whole_vectors(vectors, size, scale)
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(name.asc_nulls_last(), "vec_id", "components").limit(clusters).collect()
    centroids = np.array([r.components for r in first], dtype=np.int64).reshape(len(first), size)
    if not len(centroids):
        nothing = "cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        return vectors.sparkSession.createDataFrame([], f"vec_id long, {nothing}")
    known = None
    for turn in range(rounds):
        # Centroids move less and less: vectors are written anew after 1, 2, 4, 8... rounds.
        if turn & (turn - 1) == 0:
            source = known.table if known else rows
            known = Bounds(written(_scan(source.select("vec_id", "components"), centroids)), centroids)
            sums = known.sums
        else:
            sums = known.new_sums(centroids)
        centroids = np.array(
            [[total // n for total in totals] if n else list(old) for (n, *totals), old in zip(sums, centroids)],
            dtype=np.int64,
        )
    source = known.table if known else rows
    found = stored(_scan(source.select("vec_id", "components"), centroids).select("vec_id", "cluster", "distance"))
    inertia = dict(map(tuple, found.groupBy("cluster").agg(F.sum("distance")).collect()))
    sums = F.array(*[F.lit(inertia.get(i, 0)).cast("long") for i in range(len(centroids))])
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    place = F.col("cluster") + 1
    return found.select(
        "vec_id",
        "cluster",
        "distance",
        F.element_at(sums, place).alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        F.element_at(F.array(*map(F.lit, names)), place).alias("centroid_sha256"),
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of all embeddings with 64 components, after ten rounds."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"), 64)
