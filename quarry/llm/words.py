"""Hashing the words of whole Arrow text columns at once.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return; the letters A to Z count as a to z. Hashes have 64 bits and are the same in every
process. Nothing here makes one Python object per word, so a task's memory stays near the size of
the Arrow batch it reads, and texts of any length pass through in slices.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; a slice ends at white space, so only a longer single word exceeds it.
SLICE_BYTES = 1 << 16
#: New words whose rows are computed at a time, which bounds the memory for what is made from them.
WORDS_AT_ONCE = 20_000

_BASE = 0x9E3779B97F4A7C15
_EXACT = np.arange(1, 257, dtype=np.uint64)
_FOLDED = _EXACT.copy()
_FOLDED[65:91] += np.uint64(32)


def _separators(characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters)] = True
    return table


#: ASCII white space, and the space alone.
WHITE_SPACE = _separators(b" \t\n\v\f\r")
ONLY_SPACE = _separators(b" ")

_power_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n - 1 of the hash base and of its inverse, modulo 2**64."""
    size = max(SLICE_BYTES, n)
    if size not in _power_tables:
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps))
        if size > SLICE_BYTES:
            return tables[0], tables[1]
        _power_tables[size] = (tables[0], tables[1])
    return _power_tables[size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offset of each text in them; a null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def _slice_end(raw: np.ndarray, start: int, separators: np.ndarray) -> int:
    size = SLICE_BYTES
    while start + size < len(raw):
        spaces = np.flatnonzero(separators[raw[start : start + size]])
        if len(spaces):
            return start + int(spaces[-1]) + 1
        size *= 2
    return len(raw)


def word_spans(
    raw: np.ndarray, at: np.ndarray, separators: np.ndarray = WHITE_SPACE, fold: bool = True
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of every word, in order; without ``fold``, case counts."""
    values = _FOLDED if fold else _EXACT
    hashes, firsts, ends = [], [], []
    start = 0
    while start < len(raw):
        end = _slice_end(raw, start, separators)
        part = raw[start:end]
        space = separators[part]
        cut = np.zeros(len(part) + 1, dtype=bool)
        cut[0] = cut[-1] = True
        cut[1:-1] = space[:-1] | space[1:]
        breaks = at[np.searchsorted(at, start) : np.searchsorted(at, end)] - start
        cut[breaks] = True
        word = ~space
        s = np.flatnonzero(word & cut[:-1])
        e = np.flatnonzero(word & cut[1:]) + 1
        up, down = _powers(len(part))
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(values[part] * up[: len(part)], out=sums[1:])
        hashes.append(mix((sums[e] - sums[s]) * down[s]))
        firsts.append(s + start)
        ends.append(e + start)
        start = end
    if not hashes:
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), none, none
    return np.concatenate(hashes), np.concatenate(firsts), np.concatenate(ends)


def by_bytes(batch: pa.RecordBatch, column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of at most ``limit`` bytes of text; a longer text is alone in one."""
    at = text_bytes(batch.column(column))[1]  # without the bytes, which may be a copy
    start = 0
    while start < len(batch):
        end = max(start + 1, int(np.searchsorted(at, at[start] + limit, side="right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and for each text (and the end) the index of its first word."""
    raw, at = text_bytes(texts)
    hashes, firsts, _ = word_spans(raw, at)
    return hashes, np.searchsorted(firsts, at)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; entry i starts at word i (runs may cross texts)."""
    n = max(0, len(words) - size + 1)
    out = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        out = mix(out * np.uint64(_BASE) + words[k : k + n])
    return out


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text, one after the other, and where each begins.

    A text with fewer words than ``size`` has its whole sequence as its one shingle; a text without
    words has none.
    """
    words, at = word_hashes(texts)
    every = shingle_hashes(words, size)
    counts = np.diff(at)
    lengths = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_at = np.concatenate([[0], np.cumsum(lengths)])
    out = np.empty(out_at[-1], dtype=np.uint64)
    for d in np.flatnonzero(lengths):
        a, b = out_at[d], out_at[d + 1]
        if counts[d] >= size:
            out[a:b] = every[at[d] : at[d] + b - a]
            out[a:b].sort()
        else:
            out[a] = shingle_hashes(words[at[d] : at[d + 1]], int(counts[d]))[0]
    keep = np.ones(len(out), dtype=bool)
    keep[1:] = out[1:] != out[:-1]
    keep[out_at[:-1][lengths > 0]] = True
    kept = np.concatenate([[0], np.cumsum(keep)])
    return out[keep], kept[out_at]


_kept: dict[str, object] = {}


def kept_alone(make: Callable) -> Callable:
    """Remember the last result of ``make`` in this process, in place of any other so remembered.

    Worker processes outlive a job, so the tables of one operator would else stay while the next runs.
    """

    def get(*args: object) -> object:
        if "key" not in _kept or _kept["key"] != (make, args):
            _kept.clear()
            _kept.update(value=make(*args), key=(make, args))
        return _kept["value"]

    return get


def free_reserves() -> None:
    """Hand what Arrow and numpy hold in reserve back to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def free_memory() -> None:
    """Forget what ``kept_alone`` remembers, and free the reserves."""
    _kept.clear()
    free_reserves()


def leaving_no_memory(run: Callable) -> Callable:
    """``run``, a function for ``mapInArrow``, with ``free_memory`` before and after it.

    Worker processes stay beside their executor when a task is done. What they hold would be missing there while
    the executor joins, sorts and writes.
    """

    def tidy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_memory()
        yield from run(batches)
        free_memory()

    return tidy


class WordTable:
    """Rows of numbers computed once per distinct word and remembered by hash."""

    def __init__(self, compute: Callable[[list[str]], np.ndarray], width: int, limit: int) -> None:
        self.compute, self.limit = compute, limit
        self.hashes = np.zeros(0, np.uint64)
        self.values = np.zeros((0, width))

    def rows(self, raw: np.ndarray, hashes: np.ndarray, firsts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The row of every word given by its hash and span; beyond ``limit`` words it starts anew."""
        distinct, example, place = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > self.limit:
            self.hashes, self.values = self.hashes[:0], self.values[:0]
        places = np.searchsorted(self.hashes, distinct)
        new = np.flatnonzero(places == np.searchsorted(self.hashes, distinct, side="right"))
        if len(new):
            data = raw.tobytes()
            parts = []
            for k in range(0, len(new), WORDS_AT_ONCE):
                some = example[new[k : k + WORDS_AT_ONCE]]
                parts.append(self.compute([data[firsts[i] : ends[i]].decode() for i in some]))
            self.values = np.insert(self.values, places[new], np.concatenate(parts), axis=0)
            self.hashes = np.insert(self.hashes, places[new], distinct[new])
        return self.values[np.searchsorted(self.hashes, distinct)][place]
