"""Benchmark items inside documents, found by their rarest shingles and compared exactly.

A window of a text that is as long as an item, or the whole of a shorter text, is compared with the item by
the share of its five-word shingles, weighted by how few items have them. A window that reaches the threshold lacks little of the item, so
it holds one of any shingles of the item that together weigh more than that. The rarest such
shingles are the item's keys. Only the windows around a key are looked at, and none that can reach the
threshold is left out. An item of fewer words than a shingle is found only in texts that consist of just its words,
as so few words may stand in any text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import by_bytes, leaving_no_memory, shingle_hashes, word_hashes
from quarry.sources.tables import read_table

#: Words of a shingle.
SHINGLE = 5
#: Bytes of item texts that are sent to all executors at once; more items take more passes.
PASS_BYTES = 16_000_000
SLICE_BYTES = 8_000_000
_FILTER_BITS = 22
#: Allowance for rounding in sums of weights.
_ROUNDING = 1e-9


def short_texts(words: np.ndarray, at: np.ndarray) -> dict[bytes, list[int]]:
    """Places of the texts that have words, but too few for a shingle, by their word hashes."""
    found: dict[bytes, list[int]] = {}
    sizes = np.diff(at)
    for i in np.flatnonzero((sizes > 0) & (sizes < SHINGLE)):
        found.setdefault(words[at[i] : at[i + 1]].tobytes(), []).append(int(i))
    return found


class Items:
    """Benchmark items indexed by their keys; ``shared`` has the shingles of several items, sorted, and how many."""

    def __init__(self, ids: list, texts: pa.Array, threshold: float, shared: tuple[np.ndarray, np.ndarray]) -> None:
        words, at = word_hashes(texts)
        every = shingle_hashes(words, SHINGLE)
        self.ids, self.threshold = ids, threshold
        self.sizes = np.diff(at)
        self.shingles = {
            int(i): np.unique(every[at[i] : at[i + 1] - SHINGLE + 1], return_counts=True)
            for i in np.flatnonzero(self.sizes >= SHINGLE)
        }
        self.short = short_texts(words, at)
        self.shared, self.owners = shared
        keys = [self._keys(*own) for own in self.shingles.values()]
        holders = np.repeat(np.array(list(self.shingles), dtype=np.int64), [len(k) for k in keys])
        keys = np.concatenate(keys or [every[:0]])
        order = np.argsort(keys, kind="stable")
        self.keys, self.holders = keys[order], holders[order]
        self.filter = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.filter[(keys >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True

    def weight(self, shingles: np.ndarray) -> np.ndarray:
        """Weight of each shingle; one that no item has counts as much as one that a single item has."""
        if not len(self.shared):
            return np.ones(len(shingles))
        at = np.minimum(np.searchsorted(self.shared, shingles), len(self.shared) - 1)
        return np.where(self.shared[at] == shingles, 1 / self.owners[at], 1.0)

    def _keys(self, own: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The rarest shingles of an item that weigh more than a window may lack."""
        weights = self.weight(own)
        order = np.argsort(-weights, kind="stable")
        total = np.cumsum((weights * counts)[order])
        return own[order[: np.searchsorted(total, (1 - self.threshold) * total[-1] + _ROUNDING, "right") + 1]]

    def hits(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of all keys among the shingles, each with every item that has the key."""
        place = np.flatnonzero(self.filter[(shingles >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)])
        start = np.searchsorted(self.keys, shingles[place])
        count = np.searchsorted(self.keys, shingles[place], "right") - start
        step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(place, count), self.holders[np.repeat(start, count) + step]

    def similarity(self, item: int, shingles: np.ndarray) -> float:
        """Weighted Jaccard similarity of an item and a window, as multisets of shingles."""
        own, own_counts = self.shingles[item]
        other, counts = np.unique(shingles, return_counts=True)
        _, a, b = np.intersect1d(own, other, assume_unique=True, return_indices=True)
        both = float((self.weight(own[a]) * np.minimum(own_counts[a], counts[b])).sum())
        total = float((self.weight(own) * own_counts).sum() + (self.weight(other) * counts).sum())
        return both / (total - both)

    def best_window(self, item: int, shingles: np.ndarray, size: int) -> tuple[float, int]:
        """Similarity and start of the most similar window of ``size`` words; the earliest of several."""
        own, own_counts = self.shingles[item]
        weights = self.weight(shingles)
        at = np.minimum(np.searchsorted(own, shingles), len(own) - 1)
        sums = np.zeros((2, len(shingles) + 1))
        np.cumsum([weights, np.where(own[at] == shingles, weights, 0)], axis=1, out=sums[:, 1:])
        span = size - SHINGLE + 1
        whole, both = sums[:, span:] - sums[:, :-span]
        total = float((self.weight(own) * own_counts).sum())
        both = np.minimum(both, total)
        # Exact but for shingles that a window repeats, which then count too often.
        bound = both / (total + whole - both) + _ROUNDING
        best = (0.0, 0)
        for start in np.argsort(-bound, kind="stable"):
            if bound[start] < max(best[0], self.threshold):
                break
            best = max(best, (self.similarity(item, shingles[start : start + span]), -int(start)))
        return best[0], -best[1]


def _regions(
    hits: np.ndarray, found: np.ndarray, owner: np.ndarray, at: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of text that hold all windows around an item's keys: a hit, first word and end of each."""
    order = np.lexsort((hits, found))
    hits, found, owner = hits[order], found[order], owner[order]
    reach = sizes[found]
    low, high = np.maximum(hits + SHINGLE - reach, at[owner]), np.minimum(hits + reach, at[owner + 1])
    opens = np.append(True, (low[1:] > high[:-1]) | (owner[1:] != owner[:-1]) | (found[1:] != found[:-1]))
    first = np.flatnonzero(opens)
    return order[first], low[first], high[np.append(first[1:], len(hits)) - 1]


def matches(items: Items, texts: pa.Array) -> list[tuple[int, int, int, float]]:
    """Best window of each item in each text: text, item, first word and similarity."""
    words, at = word_hashes(texts)
    shingles = shingle_hashes(words, SHINGLE)
    hits, found = items.hits(shingles)
    owner = np.searchsorted(at, hits, side="right") - 1
    inside = hits + SHINGLE <= at[owner + 1]
    hits, found, owner = hits[inside], found[inside], owner[inside]
    best: dict[tuple[int, int], tuple[float, int]] = {}
    if items.short:
        for text, docs in short_texts(words, at).items():
            best |= {(doc, item): (1.0, 0) for doc in docs for item in items.short.get(text, [])}
    if not len(hits):
        return [(doc, item, -first, score) for (doc, item), (score, first) in sorted(best.items())]
    for hit, low, high in zip(*_regions(hits, found, owner, at, items.sizes)):
        doc, item = int(owner[hit]), int(found[hit])
        size = min(int(items.sizes[item]), int(high - low))
        score, start = items.best_window(item, shingles[low : high - SHINGLE + 1], size)
        if score >= items.threshold:
            value = (score, -int(low + start - at[doc]))
            best[doc, item] = max(best.get((doc, item), value), value)
    return [(doc, item, -first, score) for (doc, item), (score, first) in sorted(best.items())]


def _item_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct shingles of every item."""
    for batch in batches:
        for piece in by_bytes(batch, "text", SLICE_BYTES):
            words, at = word_hashes(piece.column("text"))
            every = shingle_hashes(words, SHINGLE)
            held = [np.unique(every[a : b - SHINGLE + 1]) for a, b in zip(at, at[1:]) if b - a >= SHINGLE]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(held or [every[:0]]).view(np.int64))], ["shingle"])


def _shared_shingles(items: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that several items of the whole benchmark have, sorted, and how many items have each."""
    counts = items.select("text").mapInArrow(_item_shingles, "shingle long").groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    found = counts.where("n > 1").toArrow()
    shingles = found.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], found.column("n").to_numpy()[order]


def benchmark_matches(docs: DataFrame, items: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Documents that hold a benchmark item, whole or nearly so.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are
    ignored. Returns ``doc_id``, ``item_id``, ``first_word`` (the place of the most similar window,
    from 0; the earliest of several) and ``similarity``, at least ``threshold``. Null and empty texts
    match nothing, and items of fewer than five words only texts of the same words; repeated items count once,
    repeated documents each get their rows.
    """
    items = items.select("item_id", F.col("text").cast("string")).where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = int(size // PASS_BYTES) + 1
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    kind = items.schema["item_id"].dataType.simpleString()
    shared = _shared_shingles(items)
    found = None
    for k in range(passes):
        # One pass collects about PASS_BYTES of items at most.
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).toArrow()
        held = rows.mapInArrow(
            _search(part, threshold, shared), f"doc_id long, item_id {kind}, first_word long, similarity double"
        )
        found = held if found is None else found.unionByName(held)
    return found


def _search(part: pa.Table, threshold: float, shared: tuple[np.ndarray, np.ndarray]):
    part = part.combine_chunks()

    @leaving_no_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = part.column("text").combine_chunks()
        items = Items(part.column("item_id").to_pylist(), texts, threshold, shared)
        for batch in batches:
            for piece in by_bytes(batch, "text", SLICE_BYTES):
                found = matches(items, piece.column("text"))
                doc, item, place, score = (list(x) for x in zip(*found)) if found else ([], [], [], [])
                yield pa.RecordBatch.from_arrays(
                    [
                        piece.column("doc_id").take(pa.array(doc, pa.int64())),
                        pa.array([items.ids[i] for i in item], part.schema.field("item_id").type),
                        pa.array(place, pa.int64()),
                        pa.array(score, pa.float64()),
                    ],
                    names=["doc_id", "item_id", "first_word", "similarity"],
                )

    return run


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return benchmark_matches(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )
