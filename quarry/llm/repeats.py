"""Periodic runs of words: stretches in which the same words come back every few words.

The search for a period only needs a stretch of a few periods, so every octave of periods (8 to 15
words, 16 to 31, ...) has tiles of its own scale. A long document is cut into overlapping tiles that are
dealt to all tasks; one that fits a single tile stays whole. Within a tile, boundaries lie one shortest
period apart. At each, the Z-function of the text from there on says for every period of the octave how
far the words agree with those one period later; from a boundary where they agree for long enough, the
agreement is followed to both sides. That gives fragments, which are brought together by document
and period and joined where they touch.

Words are compared by 64-bit hashes. Two different words of one document are taken for one with a chance
of about one in 10**10, even if it has 100,000 words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.llm.words import WHITE_SPACE, by_bytes, mix, text_bytes, word_spans

#: A run has at least this many words and this many periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: The octaves begin with this period; shorter ones are compared word by word.
FIRST_OCTAVE = 8
#: Longest text that stays whole, in bytes, and words between the first and last boundary of other tiles.
WHOLE_BYTES = 2_000_000
TILE_WORDS = 1 << 18
SLICE_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15


class Agreement:
    """Tells how far two places of a sequence of hashes agree, for many pairs of places at once."""

    def __init__(self, words: np.ndarray) -> None:
        n = len(words)
        self.size = n
        steps = np.full(n + 1, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
        steps[0] = 1
        self.down = np.cumprod(steps)
        steps[1:] = _BASE
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * np.cumprod(steps)[:n], dtype=np.uint64)])

    def blocks(self, at: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """A hash of ``length`` words from each place; places must leave room for them."""
        return (self.sums[at + length] - self.sums[at]) * self.down[at]

    def ahead(self, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
        """Words that agree from places ``a`` and ``b > a`` on, up to ``limit``."""
        return self._common(a, b, np.minimum(limit, self.size - b), 1)

    def behind(self, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
        """Words that agree before places ``a`` and ``b > a``, up to ``limit``."""
        return self._common(a, b, np.minimum(limit, a), -1)

    def _common(self, a: np.ndarray, b: np.ndarray, room: np.ndarray, way: int) -> np.ndarray:
        found = np.zeros(len(a), dtype=np.int64)
        for power in reversed(range(int(room.max(initial=0)).bit_length())):
            step = 1 << power
            open_ = np.flatnonzero(found + step <= room)
            shift = found[open_] if way > 0 else -found[open_] - step
            same = self.blocks(a[open_] + shift, step) == self.blocks(b[open_] + shift, step)
            found[open_[same]] += step
        return found


def _joined(period: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fragments of one period that touch or overlap, as one."""
    order = np.lexsort((start, period))
    period, start, end = period[order], start[order], end[order]
    new = np.ones(len(period), dtype=bool)
    new[1:] = (period[1:] != period[:-1]) | (start[1:] > end[:-1])
    first = np.flatnonzero(new)
    return period[first], start[first], end[np.append(first[1:], len(period)) - 1] if len(first) else end


def _needed(period: np.ndarray) -> np.ndarray:
    """How many words of a run must agree with those one period later."""
    return np.maximum(LEAST_WORDS, LEAST_PERIODS * period) - period


def tile_fragments(
    words: np.ndarray, lowest: int, highest: int, first: int, last: int, open_left: bool, open_right: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the words of a tile agree with those one period later: period, start and end of fragments.

    ``lowest`` and ``highest`` bound the periods, ``first`` and ``last`` the boundaries. On an open side
    the text goes on in other tiles, so that a fragment too short for a run is kept if it reaches there.
    """
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def keep(period: np.ndarray, start: np.ndarray, end: np.ndarray, low: int, high: int) -> None:
        period, start, end = _joined(period, start, end)
        good = end - start >= _needed(period)
        good |= (open_left & (start <= low)) | (open_right & (end >= high))
        found.append((period[good], start[good], end[good]))

    for period in range(lowest, min(highest, FIRST_OCTAVE - 1, len(words) - 1) + 1):
        stop = min(last, len(words) - period)
        same = np.zeros(max(0, stop - first) + 2, dtype=np.int8)
        same[1:-1] = words[first:stop] == words[first + period : stop + period]
        edges = np.diff(same)
        start, end = np.flatnonzero(edges == 1) + first, np.flatnonzero(edges == -1) + first
        keep(np.full(len(start), period), start, end, first, stop)

    octave = max(FIRST_OCTAVE, lowest)
    agreement = Agreement(words) if octave <= highest and 3 * octave <= len(words) else None
    while agreement and octave <= highest and 3 * octave <= len(words):
        blocks = agreement.blocks(np.arange(len(words) - octave + 1), octave)
        places = np.arange(first, min(last, len(words) - 2 * octave + 1), octave)
        # Row i holds the blocks that begin 1 to 2 octaves after boundary i, short of the text's end.
        later = np.full(len(places) * octave, 0, dtype=np.uint64)
        rest = blocks[first + octave : first + octave + len(later)]
        later[: len(rest)] = rest
        row, offset = np.nonzero(later.reshape(-1, octave) == blocks[places][:, None])
        at, period = places[row], offset + octave
        inside = at + period + octave <= len(words)
        at, period = at[inside], period[inside]
        start = at - agreement.behind(at, at + period, octave)
        end = at + agreement.ahead(at, at + period, 2 * octave)
        if len(places):
            keep(period, start, end, int(places[0]), int(places[-1]))
        octave *= 2
    if not found:
        none = np.zeros(0, np.int64)
        return none, none, none
    period, start, end = map(np.concatenate, zip(*found))
    if open_left or open_right:
        return period, start, end
    # A multiple of a run's period gives the same run.
    order = np.lexsort((period, end + period, start))
    runs = np.stack([start, end + period], axis=1)[order]
    same = np.zeros(len(order), dtype=bool)
    same[1:] = (runs[1:] == runs[:-1]).all(axis=1)
    kept = order[~same]
    return period[kept], start[kept], end[kept]


FRAGMENTS = "array<struct<period: int, first: long, last: long>>"
RUNS = "array<struct<start: long, length: long, period: long>>"
_FRAGMENT = pa.struct([("period", pa.int32()), ("first", pa.int64()), ("last", pa.int64())])
_TILE = ("lowest", "highest", "first", "last", "open_left", "open_right")


def _fragment_lists(found: tuple[np.ndarray, np.ndarray, np.ndarray], sizes: np.ndarray) -> pa.ListArray:
    period, start, end = found
    rows = pa.StructArray.from_arrays(
        [pa.array(period.astype(np.int32)), pa.array(start.astype(np.int64)), pa.array(end.astype(np.int64))],
        fields=list(_FRAGMENT),
    )
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), rows)


def _spaced(raw: np.ndarray, firsts: np.ndarray, ends: np.ndarray, words_at: np.ndarray) -> pa.Array:
    """The given words of every text, joined by one space."""
    sizes = ends - firsts + 1
    at = np.concatenate([[0], np.cumsum(sizes)])
    out = np.full(at[-1], 32, dtype=np.uint8)
    places = np.arange(at[-1]) - np.repeat(at[:-1] - firsts, sizes)
    inside = np.ones(at[-1], dtype=bool)
    inside[at[1:] - 1] = False
    out[inside] = raw[places[inside]]
    bounds = at[words_at]
    data = out.tobytes()
    return pa.array([data[a : max(a, b - 1)].decode() for a, b in zip(bounds, bounds[1:])], pa.string())


def _search_whole(texts: DataFrame) -> DataFrame:
    """Fragments of texts that each fit a tile, and their words joined by one space."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in by_bytes(batch, "text", SLICE_BYTES):
                raw, at = text_bytes(piece.column("text"))
                hashes, firsts, ends = word_spans(raw, at, fold=False)
                words_at = np.searchsorted(firsts, at)
                # A word of its own between two texts keeps runs from crossing.
                breaks = mix(np.arange(1, len(piece) + 1, dtype=np.uint64) * np.uint64(_BASE))
                words = np.insert(hashes, words_at[1:], breaks)
                begins = words_at[:-1] + np.arange(len(piece))
                highest = int(np.diff(words_at).max(initial=0)) // LEAST_PERIODS
                period, start, end = tile_fragments(words, 1, highest, 0, len(words), False, False)
                owner = np.searchsorted(begins, start, side="right") - 1
                order = np.argsort(owner, kind="stable")
                found = tuple(x[order] for x in (period, start - begins[owner], end - begins[owner]))
                lists = _fragment_lists(found, np.bincount(owner, minlength=len(piece)))
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), _spaced(raw, firsts, ends, words_at), lists],
                    names=["doc_id", "text", "fragments"],
                )

    return texts.mapInArrow(run, f"doc_id long, text string, fragments {FRAGMENTS}")


def tiles_of(words: int, tile: int) -> Iterator[tuple[int, int, int, int]]:
    """Lowest and highest period, first and last boundary of the tiles of a text with so many words."""
    octave = max(FIRST_OCTAVE, tile // 8)
    low, high, size = 1, octave - 1, tile
    while low <= words // LEAST_PERIODS:
        for first in range(0, words, size):
            yield low, high, first, min(words, first + size)
        low, high, size = octave, 2 * octave - 1, 8 * octave
        octave *= 2


def _search_tiles(texts: DataFrame, tile: int) -> DataFrame:
    """Fragments of texts of any length, each cut into tiles that are searched on their own."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in (batch.slice(i, 1) for i in range(len(batch))):
                hashes, _, _ = word_spans(*text_bytes(piece.column("text")), fold=False)
                signed = hashes.view(np.int64)
                for low, high, first, last in tiles_of(len(hashes), tile):
                    # Fragments reach one shortest period back and two on, and compare two further on.
                    reach = (high + 1) // 2
                    begin, end = max(0, first - reach), min(len(hashes), last + 4 * reach)
                    numbers = (low, high, first - begin, last - begin)
                    yield pa.RecordBatch.from_arrays(
                        [
                            piece.column("key"),
                            pa.array([signed[begin:end]], pa.list_(pa.int64())),
                            pa.array([begin]),
                            *(pa.array([x]) for x in numbers),
                            pa.array([first > 0]),
                            pa.array([last < len(hashes)]),
                        ],
                        names=["key", "words", "begin", *_TILE],
                    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                words = batch.column("words")[row].values.to_numpy().view(np.uint64)
                period, start, end = tile_fragments(words, *(batch.column(name)[row].as_py() for name in _TILE))
                begin = batch.column("begin")[row].as_py()
                lists = _fragment_lists((period, start + begin, end + begin), np.array([len(period)]))
                yield pa.RecordBatch.from_arrays([batch.column("key").slice(row, 1), lists], names=["key", "fragments"])

    numbers = "lowest long, highest long, first long, last long, open_left boolean, open_right boolean"
    tiles = texts.select("key", "text").mapInArrow(cut, f"key string, words array<long>, begin long, {numbers}")
    dealt = tiles.repartition("key", "lowest", "begin")
    return dealt.mapInArrow(search, f"key string, fragments {FRAGMENTS}")


def stitched_runs(fragments: DataFrame) -> DataFrame:
    """``key`` and ``runs`` in order, from ``key`` and ``fragments`` of all tiles."""
    # Rows of repeated documents give the same fragments.
    single = fragments.select("key", F.inline("fragments")).distinct()
    order = Window.partitionBy("key", "period").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    numbered = single.withColumn("new", F.coalesce((F.col("first") > reached).cast("int"), F.lit(1)))
    pieces = numbered.withColumn("part", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    whole = pieces.groupBy("key", "period", "part").agg(F.min("first").alias("start"), F.max("last").alias("last"))
    length = F.col("last") + F.col("period") - F.col("start")
    least = F.greatest(F.lit(LEAST_WORDS), LEAST_PERIODS * F.col("period"))
    runs = whole.select("key", "start", length.alias("length"), "period").where(F.col("length") >= least)
    # A multiple of a run's period gives the same run.
    smallest = runs.groupBy("key", "start", "length").agg(F.min("period").cast("long").alias("period"))
    ordered = F.array_sort(F.collect_list(F.struct("start", "period", "length")))
    return smallest.groupBy("key").agg(
        F.transform(ordered, lambda r: F.struct(r.start.alias("start"), r.length.alias("length"), r.period.alias("period"))).alias("runs")
    )


def _collapsed(rows: DataFrame) -> DataFrame:
    """``rows`` with the words of every run after its first period left out, the rest joined by one space."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in by_bytes(batch, "text", SLICE_BYTES):
                raw, at = text_bytes(piece.column("text"))
                _, firsts, ends = word_spans(raw, at, fold=False)
                words_at = np.searchsorted(firsts, at)
                change = np.zeros(len(firsts) + 1, dtype=np.int64)
                for base, runs in zip(words_at, piece.column("runs").to_pylist()):
                    for r in runs:
                        change[base + r["start"] + r["period"]] += 1
                        change[base + r["start"] + r["length"]] -= 1
                kept = np.cumsum(change[:-1]) == 0
                left = np.concatenate([[0], np.cumsum(kept)])[words_at]
                texts = _spaced(raw, firsts[kept], ends[kept], left)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), piece.column("runs"), texts], names=["doc_id", "runs", "text"]
                )

    return rows.select("doc_id", "text", "runs").mapInArrow(run, f"doc_id long, runs {RUNS}, text string")


def collapse_repeats(docs: DataFrame, whole_bytes: int = WHOLE_BYTES, tile_words: int = TILE_WORDS) -> DataFrame:
    """Find the periodic runs of words in every text, and leave out all of a run but its first period.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are separated by ASCII white
    space, and case counts. A run is a stretch with a smallest period of p words that is at least
    ``LEAST_WORDS`` words and ``LEAST_PERIODS`` periods long and can't be extended with that period. Returns a
    row per row with ``doc_id``, ``runs`` (``start`` and ``length`` in words, ``period``, in order of start and
    period) and the shortened ``text``, its words joined by one space. A null text counts as empty and
    gives an empty text. Repeated rows, and rows without an id, each get their row. Texts longer than
    ``whole_bytes`` are cut into tiles with boundaries over ``tile_words`` words or more.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    key = F.sha2(F.concat_ws(":", F.col("doc_id").cast("string"), "text"), 256).alias("key")
    searched = _search_whole(texts.where(F.octet_length("text") <= whole_bytes))
    long_texts = texts.where(F.octet_length("text") > whole_bytes).select("doc_id", "text", key)
    # Only texts with fragments are stored and joined with their runs; the others are ready.
    repeating = stored(searched.where(F.size("fragments") > 0).select("doc_id", "text", key, "fragments"))
    runs = stitched_runs(repeating.select("key", "fragments").unionByName(_search_tiles(long_texts, tile_words)))
    concerned = repeating.drop("fragments").unionByName(long_texts).join(runs, "key", "left")
    none = F.array().cast(RUNS)
    changed = _collapsed(concerned.withColumn("runs", F.coalesce("runs", none)))
    return searched.where(F.size("fragments") == 0).select("doc_id", none.alias("runs"), "text").unionByName(changed)


def repeat_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with most periods, and checksums of all runs and of the shortened text.

    Of runs with equally many periods, the first one counts, then the one with the smaller period.
    ``exponent_milli`` is the number of periods in thousandths, rounded down.
    """
    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    most = F.reduce(
        "runs", none, lambda a, r: F.when(a.isNull() | (r.length * a.period > a.length * r.period), r).otherwise(a)
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return collapse_repeats(docs).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        most.alias("most"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id",
        "n_runs",
        "most.start",
        "most.length",
        "most.period",
        F.floor(F.call_function("div", F.col("most.length") * 1000, F.col("most.period"))).alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
