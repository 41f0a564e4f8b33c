"""Mixing the sources of a corpus to target sizes by balanced sampling with the cube method.

Every source has a target in words: its share by weight, but no document is taken more than a given
number of times. A document is taken as often as its source's target demands, rounded down, and once more
with the probability that is left over. The cube method makes these last decisions so that the number of
documents and of words come out as expected: the probabilities of a few documents are moved along a
direction that changes neither sum, until one of them is 0 or 1, which settles that document; then the next
one joins. When fewer documents are open than such a direction needs, they go on to the next step.

Documents are dealt by hash into blocks of bounded size, each worked on by itself. At most two documents of
a block stay open, so that a few steps leave one block for each source. Its last open documents are
settled so that the source comes as near to its target as they allow.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable
from fractions import Fraction
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.sources.tables import read_table

#: Documents of a block, on average.
BLOCK = 10_000
#: Weights of the sources in order of their names, repeating.
WEIGHTS = (3, 1, 2)
#: Words of the mixture for each word of the corpus, and how often a document may be taken at most.
SHARE, MOST = Fraction(3, 2), 2
#: Probabilities this near to 0 or 1 are settled.
NEAR = 1e-9


def targets(sizes: list[int], weights: list[int], total: Fraction, most: int) -> list[Fraction]:
    """Shares of ``total`` by weight, none above ``most`` times its size; what is over goes to the others."""
    out = [Fraction(0)] * len(sizes)
    open_ = list(range(len(sizes)))
    while open_:
        unit = total / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit >= most * sizes[i]]
        for i in full or open_:
            out[i] = Fraction(most * sizes[i]) if full else weights[i] * unit
        if not full:
            break
        total -= sum(out[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return out


def flight(sizes: list[int], chances: list[float], rng: random.Random) -> list[float]:
    """Move ``chances`` to 0 or 1, all but two at most, keeping the expected number and size of what is taken."""
    chances = list(chances)
    open_: list[int] = []
    for i, chance in enumerate(chances):
        if not NEAR < chance < 1 - NEAR:
            chances[i] = float(round(chance))
            continue
        open_.append(i)
        while len(open_) == 3 or (len(open_) == 2 and sizes[open_[0]] == sizes[open_[1]]):
            if len(open_) == 3:
                a, b, c = (sizes[k] for k in open_)
                move = [b - c, c - a, a - b] if not a == b == c else [1, -1, 0]
            else:
                move = [1, -1]
            up = min(((1 - chances[k]) if m > 0 else chances[k]) / abs(m) for k, m in zip(open_, move) if m)
            down = min((chances[k] if m > 0 else (1 - chances[k])) / abs(m) for k, m in zip(open_, move) if m)
            step = up if rng.random() * (up + down) < down else -down
            for k, m in zip(open_, move):
                chances[k] += step * m
                if not NEAR < chances[k] < 1 - NEAR:
                    chances[k] = float(round(chances[k]))
            open_ = [k for k in open_ if 0 < chances[k] < 1]
    return chances


def landing(sizes: list[int], chances: list[float], missing: float) -> list[float]:
    """Settle the open chances so that the sizes taken by them come nearest to ``missing``."""
    open_ = [i for i, chance in enumerate(chances) if 0 < chance < 1]
    picks = product((0.0, 1.0), repeat=len(open_))
    best = min(picks, key=lambda p: (abs(sum(sizes[i] * x for i, x in zip(open_, p)) - missing), p))
    return [dict(zip(open_, best)).get(i, chance) for i, chance in enumerate(chances)]


def _settle(seed: int, last: bool) -> Callable[[pa.Table], pa.Table]:
    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by([(name, "ascending") for name in ("mixed", "doc_id", "size")])
        rng = random.Random(f"{seed}:{block['part'][0]}:{block['block'][0]}")
        sizes, before = block["size"].to_pylist(), block["chance"].to_pylist()
        after = flight(sizes, before, rng)
        if last:
            expected = math.fsum(s * c for s, c in zip(sizes, before))
            done = sum(s for s, c in zip(sizes, after) if c == 1)
            after = landing(sizes, after, expected - done)
        return block.set_column(block.column_names.index("chance"), "chance", pa.array(after, pa.float64()))

    return run


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: Fraction = SHARE, most: int = MOST, seed: int = 0, block: int = BLOCK
) -> DataFrame:
    """How many words of every document a mixture of the sources takes.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored. A text's ``size`` is its number
    of words between ASCII white space, 0 for a null. The sources, by code point with null last, have
    ``weights`` in turn and share ``share`` times the size of all documents; none gets more than ``most``
    times its own size, and what is over goes to the others by weight. Returns for every row ``doc_id``,
    ``size``, ``source_size``, its source's ``target``, and ``taken``: its size times how often it is taken,
    ``most`` times at most. The same rows and ``seed`` give the same mixture. Repeated rows each count. An empty
    table gives an empty result.

    The totals of all sources pass through the driver: a mixture has few sources, not a share of the documents.
    """
    size = F.regexp_count(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    # Rows without an id are told apart by their place, or they would all meet in one block.
    mixed = F.xxhash64(F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id()))
    rows = stored(
        docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text").select(
            "doc_id", "source", size.cast("long").alias("size"), mixed.alias("mixed")
        )
    )
    totals = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in totals]
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share * sum(sizes), most)
    parts = []
    for i, (r, target) in enumerate(zip(totals, wanted)):
        often = target / r["size"] if r["size"] else Fraction(0)
        whole = math.floor(often)
        parts.append((r["source"], i, r["size"], float(target), whole, float(often - whole), r["n"]))
    schema = "source string, part int, source_size long, target double, whole int, chance double, n long"
    figures = F.broadcast(docs.sparkSession.createDataFrame(parts, schema).withColumnRenamed("source", "name"))
    open_ = rows.join(figures, F.col("source").eqNullSafe(F.col("name"))).drop("source", "name")
    settled, largest = None, max((r["n"] for r in totals), default=0)
    while True:
        blocks = math.ceil(largest / block) or 1
        own = F.ceil(F.col("n") / block).cast("int")
        dealt = open_.withColumn("block", F.pmod(F.xxhash64("mixed", F.lit(blocks)), F.greatest(own, F.lit(1))))
        done = stored(dealt.groupBy("part", "block").applyInArrow(_settle(seed, blocks == 1), dealt.schema))
        ready = done.where("chance IN (0, 1)")
        settled = ready if settled is None else settled.unionByName(ready)
        if blocks == 1:
            break
        # Two documents of each block may be left.
        largest = 2 * blocks
        open_ = done.where("chance > 0 AND chance < 1").withColumn("n", 2 * own)
    taken = F.col("size") * (F.col("whole") + F.col("chance").cast("int"))
    return settled.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mixture of all documents with one and a half times their words."""
    return mix_sources(read_table(spark, data_dir, "documents"))
