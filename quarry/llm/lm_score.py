"""Scoring texts with an n-gram language model kept as a memory-mapped Elias-Fano trie.

The trie has three levels: words, pairs and triples. An entry of a level has a number, its place in
the order of the level, and an entry of the next level is known by the number of its context and the
number of its last word. Each level holds these as one monotone sequence, with monotone pointers to
where each context's successors begin, running counts, and for each entry its share of the context,
rounded to one byte. Tasks map the files into memory and only touch the pages they ask for.

A level is cut into shards, one file each. Words are dealt by their hash. For the next levels the
running counts say which share of all training tokens follows a context, so that every shard gets
about as many tokens, and the successors of a frequent context fill as many shards as they need.

Smoothing is Witten-Bell's: a context that was seen C times with T different successors gives the
share C / (C + T) to the successors it had, by their counts, and the rest to what the context without
its first word says; a word alone has its plain frequency.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.elias_fano import EliasFano
from quarry.llm.storage import shared_dir
from quarry.llm.words import by_bytes, word_hashes
from quarry.sources.tables import read_table

#: Words of the longest entries.
ORDER = 3
#: Training tokens of a shard, about, and bytes of text that a task takes up at a time.
SHARD_TOKENS = 1 << 21
SLICE_BYTES = 8_000_000
#: One step of the rounded shares, as a decimal logarithm: a byte reaches down to 1e-9.
STEP = 9 / 255
#: The mark at the end of a text, which is also the context of the first word.
END = np.uint64(0xFFFFFFFFFFFFFFFF)

_BLOCKS = "shard long, first long, keys binary, counts binary"
_SUMMARY = "shard long, entries long, tokens long, first long, first_size long, last long, last_size long"


def _squeezed(keys: np.ndarray) -> bytes:
    """Sorted numbers as the byte planes of their differences, which compress well."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _restored(data: pa.Buffer) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64)[:, 0], dtype=np.uint64)


def _runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each distinct one of sorted values and where it stands."""
    edges = np.flatnonzero(np.diff(values, prepend=-1, append=-1)) if len(values) else []
    for a, b in zip(edges[:-1], edges[1:]):
        yield int(values[a]), slice(a, b)


def _word_shards(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), np.int64)


def _write(path: str, arrays: list[np.ndarray]) -> None:
    """Write arrays of 8-byte numbers (the last may be of bytes) behind a header of their lengths."""
    part = f"{path}.{uuid.uuid4().hex}"
    with open(part, "wb") as file:
        file.write(np.array([len(arrays), *map(len, arrays)], dtype=np.int64).tobytes())
        for array in arrays:
            file.write(array.tobytes())
    os.replace(part, path)  # a task that runs twice writes the same file


class Trie(NamedTuple):
    """Where a model's files are, how many bits of a hash deal the words, and the tokens of a later shard."""

    folder: str
    bits: int
    shard_tokens: int


class Shard:
    """One memory-mapped file of a level."""

    def __init__(self, path: str) -> None:
        raw = np.asarray(np.memmap(path, dtype=np.uint8, mode="r"))
        count = int(raw[:8].view(np.int64)[0])
        lengths = raw[8 : 8 + 8 * count].view(np.int64)
        parts, at = [], 8 + 8 * count
        for k, length in enumerate(lengths):
            size = int(length) * (1 if k == count - 1 else 8)
            parts.append(raw[at : at + size])
            at += size
        sequences = []
        for k in range(0, count - 1, 4):
            size, bits = (int(x) for x in parts[k].view(np.int64))
            low, high, ranks = (parts[k + 1].view(np.uint64), parts[k + 2].view(np.uint64), parts[k + 3].view(np.int64))
            sequences.append(EliasFano(low, high, ranks, size, bits))
        self.keys, self.sums, self.pointers = sequences
        self.codes = parts[-1]


class Entries(NamedTuple):
    """Entries of a level: number (or -1), count, tokens counted before it, and share of its context."""

    number: np.ndarray
    count: np.ndarray
    before: np.ndarray
    share: np.ndarray

    @classmethod
    def unknown(cls, size: int) -> Entries:
        return cls(np.full(size, -1), np.zeros(size, np.int64), np.zeros(size, np.int64), np.zeros(size))


class Level:
    """All shards of one level; the words of the trie are its first."""

    def __init__(self, trie: Trie, order: int) -> None:
        self.path, self.shard_tokens = f"{trie.folder}/{order}", trie.shard_tokens
        summary = np.load(f"{self.path}.npy")
        self.places = {int(s): k for k, s in enumerate(summary[:, 0])}
        self.entries_at = np.concatenate([[0], np.cumsum(summary[:, 1])])
        self.tokens_at = np.concatenate([[0], np.cumsum(summary[:, 2])])
        self.firsts = summary[:, 3]
        # A context that goes on in the next shard is the last of one and the first of the other.
        lasts = np.where(summary[:, 5] == self.firsts, 0, summary[:, 6])
        self.edges, place = np.unique(summary[:, [3, 5]].T, return_inverse=True)
        self.edge_sizes = np.bincount(place.ravel(), np.concatenate([summary[:, 4], lasts]), len(self.edges))
        self.shards: dict[int, Shard] = {}

    @property
    def size(self) -> int:
        return int(self.entries_at[-1])

    @property
    def tokens(self) -> int:
        return int(self.tokens_at[-1])

    def shard(self, k: int) -> Shard:
        if k not in self.shards:
            self.shards[k] = Shard(f"{self.path}-{k}.trie")
        return self.shards[k]

    def find(
        self, shards: np.ndarray, keys: np.ndarray, contexts: np.ndarray | None, words: int, counts: bool = True
    ) -> Entries:
        """Entries by sorted shards: words by hash, others by context and the number of the last word.

        Without ``counts``, only numbers and shares are read.
        """
        found = Entries.unknown(len(keys))
        for s, part in _runs(shards):
            k = self.places.get(s)
            if k is None:
                continue
            shard, asked, at = self.shard(s), keys[part], np.arange(part.start, part.stop)
            if contexts is not None:
                own = contexts[part] - self.firsts[k]
                inside = (own >= 0) & (own < shard.pointers.size - 1)
                asked, at = own[inside].astype(np.uint64) * np.uint64(words) + asked[inside].astype(np.uint64), at[inside]
            place = shard.keys.find(asked)
            at, place = at[place >= 0], place[place >= 0]
            found.number[at] = self.entries_at[k] + place
            if counts:
                begin, end = (x.astype(np.int64) for x in shard.sums.get_with_next(place))
                found.count[at], found.before[at] = end - begin, self.tokens_at[k] + begin
            if contexts is not None:
                found.share[at] = 10.0 ** (-STEP * shard.codes[place].astype(float))
        return found

    def counts(self, numbers: np.ndarray) -> np.ndarray:
        """Counts of the entries with these sorted numbers."""
        out, names = np.zeros(len(numbers), np.int64), list(self.places)
        for k, part in _runs(np.searchsorted(self.entries_at, numbers, side="right") - 1):
            place, sums = numbers[part] - self.entries_at[k], self.shard(names[k]).sums
            begin, end = sums.get_with_next(place)
            out[part] = (end - begin).astype(np.int64)
        return out

    def different(self, contexts: Entries, words: int) -> np.ndarray:
        """How many different successors each of the sorted contexts has; 0 for one that is unknown."""
        out = np.zeros(len(contexts.number), np.int64)
        shards = shard_of(contexts, np.zeros(1), words, self.shard_tokens)
        split = (contexts.number >= 0) & (shards != shard_of(contexts, np.full(1, words - 1), words, self.shard_tokens))
        if len(self.edges):
            place = np.minimum(np.searchsorted(self.edges, contexts.number[split]), len(self.edges) - 1)
            out[split] = np.where(self.edges[place] == contexts.number[split], self.edge_sizes[place], 0)
        whole = np.flatnonzero((contexts.number >= 0) & ~split)
        for s, part in _runs(shards[whole]):
            k = self.places.get(s)
            if k is not None:
                pointers, own = self.shard(s).pointers, contexts.number[whole[part]] - self.firsts[k]
                inside = (own >= 0) & (own < pointers.size - 1)
                begin, end = pointers.get_with_next(own[inside])
                out[whole[part][inside]] = (end - begin).astype(np.int64)
        return out


def shard_of(contexts: Entries, last: np.ndarray, words: int, shard_tokens: int) -> np.ndarray:
    """The shard of each context with the word of the number ``last``: it never falls in their order."""
    return ((contexts.before + contexts.count * (last / words)) // shard_tokens).astype(np.int64)


@lru_cache(maxsize=1)
def _levels(trie: Trie, orders: int) -> list[Level]:
    return [Level(trie, order) for order in range(1, orders + 1)]


class Grams(NamedTuple):
    """The distinct runs of some words in a slice of text, in the order of their level."""

    at: np.ndarray  # for each token, which run ends there, or -1
    left: np.ndarray  # for each run, which run it extends
    entries: Entries
    counts: np.ndarray


class Slice:
    """The tokens of some texts, looked up in the levels that exist."""

    def __init__(self, texts: pa.Array, levels: list[Level], trie: Trie, longest: int) -> None:
        words, at = word_hashes(texts)
        tokens = np.insert(words, at[1:], END)
        self.levels, self.trie, self.longest = levels, trie, longest
        self.starts, self.length = at[:-1] + np.arange(len(at) - 1), len(tokens)
        self.hashes, place, counts = np.unique(tokens, return_inverse=True, return_counts=True)
        shards = _word_shards(self.hashes, trie.bits)
        entries = levels[0].find(shards, self.hashes, None, 0) if levels else Entries.unknown(len(self.hashes))
        self.words = Grams(place, np.zeros(0, np.int64), entries, counts)

    def extended(self, context: Grams, order: int) -> tuple[Grams, np.ndarray, np.ndarray]:
        """Runs one word longer, with the places among them that may be known and the shards of these."""
        # Every text ends with END, so the last token is also the context of the first.
        before = np.roll(context.at, 1)
        if order > 2:
            before[self.starts] = -1
        has, size = before >= 0, len(self.hashes)
        runs, place, counts = np.unique(before[has] * size + self.words.at[has], return_inverse=True, return_counts=True)
        at = np.full(self.length, -1)
        at[has] = place
        left, right = runs // size, runs % size
        numbers = self.words.entries.number[right]
        known = np.flatnonzero((context.entries.number[left] >= 0) & (numbers >= 0))
        owners = Entries(*(x[left[known]] for x in context.entries))
        shards = shard_of(owners, numbers[known], self.levels[0].size, self.trie.shard_tokens)
        entries = Entries.unknown(len(runs))
        if order <= len(self.levels):
            level, last = self.levels[order - 1], order == self.longest
            found = level.find(shards, numbers[known], owners.number, self.levels[0].size, counts=not last)
            for all_, some in zip(entries, found):
                all_[known] = some
        else:
            entries.number[known] = numbers[known]
        return Grams(at, left, entries, counts), known, shards


def _count(trie: Trie, order: int):
    """Counts of the runs of ``order`` words in each slice of text, one row per shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = _levels(trie, order - 1)
        for batch in batches:
            for piece in by_bytes(batch, "text", SLICE_BYTES):
                texts = Slice(piece.column("text"), levels, trie, order)
                grams, rows = texts.words, []
                if order == 1:
                    for s, part in _runs(_word_shards(texts.hashes, trie.bits)):
                        rows.append((s, 0, texts.hashes[part], grams.counts[part]))
                else:
                    for longer in range(2, order + 1):
                        context = grams
                        grams, known, shards = texts.extended(context, longer)
                    contexts, last = context.entries.number[grams.left[known]], grams.entries.number[known]
                    for s, part in _runs(shards):
                        first = contexts[part][0]
                        keys = (contexts[part] - first) * levels[0].size + last[part]
                        rows.append((s, first, keys.astype(np.uint64), grams.counts[known[part]]))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([r[0] for r in rows], pa.int64()),
                        pa.array([r[1] for r in rows], pa.int64()),
                        pa.array([_squeezed(r[2]) for r in rows], pa.binary()),
                        pa.array([r[3].astype(np.uint32).tobytes() for r in rows], pa.binary()),
                    ],
                    names=["shard", "first", "keys", "counts"],
                )

    return run


def _build(trie: Trie, order: int):
    """Write the shard of all its rows; returns its size and how its first and last contexts go on."""

    def run(table: pa.Table) -> pa.Table:
        levels = _levels(trie, order - 1)
        words = levels[0].size if levels else 0
        firsts = table.column("first").to_numpy()
        first = int(firsts.min())
        keys = np.concatenate(
            [_restored(x.as_buffer()) + np.uint64((int(f) - first) * words) for x, f in zip(table.column("keys"), firsts)]
        )
        counts = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in table.column("counts")])
        ranks = np.argsort(keys, kind="stable")
        keys = keys[ranks]
        new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        keys, counts = keys[new], np.add.reduceat(counts[ranks].astype(np.int64), new)
        sums = np.concatenate([[0], np.cumsum(counts)])
        if levels:
            owners = (keys // np.uint64(words)).astype(np.int64)
            sizes = np.bincount(owners)
            used = np.flatnonzero(sizes)
            totals = np.zeros(len(sizes), np.int64)
            totals[used] = levels[-1].counts(first + used)
            codes = np.clip(np.rint(np.log10(totals[owners] / counts) / STEP), 0, 255).astype(np.uint8)
            universe = len(sizes) * words
        else:
            sizes, codes, universe = np.zeros(1, np.int64), np.zeros(0, np.uint8), 1 << 64
        pointers = np.concatenate([[0], np.cumsum(sizes)])
        arrays = []
        for values, end in ((keys, universe), (sums, sums[-1] + 1), (pointers, pointers[-1] + 1)):
            level = EliasFano.encode(values, end)
            arrays += [np.array([level.size, level.bits]), level.low, level.high, level.ranks]
        shard = table.column("shard")[0].as_py()
        _write(f"{trie.folder}/{order}-{shard}.trie", [*arrays, codes])
        row = [shard, len(keys), sums[-1], first, sizes[0], first + len(sizes) - 1, sizes[-1]]
        return pa.table({name.split()[0]: [int(x)] for name, x in zip(_SUMMARY.split(", "), row)})

    return run


def _score(trie: Trie, longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = _levels(trie, longest)
        tokens, words = levels[0].tokens, levels[0].size
        for batch in batches:
            for piece in by_bytes(batch, "text", SLICE_BYTES):
                texts = Slice(piece.column("text"), levels, trie, longest)
                grams, starts = texts.words, texts.starts
                counts = grams.entries.count
                plain = ((counts + 1) / (tokens + words + 1))[grams.at]
                model = plain.copy()
                for order in range(2, longest + 1):
                    context = grams
                    grams, _, _ = texts.extended(context, order)
                    different = levels[order - 1].different(context.entries, max(words, 1))
                    seen = np.where(different > 0, context.entries.count, 0)
                    rest = np.where(different > 0, different / np.maximum(seen + different, 1), 1.0)
                    has = grams.at >= 0
                    runs = grams.at[has]
                    left = grams.left[runs]
                    model[has] = grams.entries.share[runs] * (1 - rest[left]) + rest[left] * model[has]
                yield pa.RecordBatch.from_arrays(
                    [
                        piece.column("doc_id"),
                        piece.column("held_out"),
                        pa.array(np.diff(np.append(starts, texts.length))),
                        pa.array(np.add.reduceat((counts > 0).astype(np.int64)[texts.words.at], starts)),
                        pa.array(np.full(len(starts), tokens, dtype=np.int64)),
                        pa.array(np.add.reduceat(np.log10(plain), starts)),
                        pa.array(np.add.reduceat(np.log10(model), starts)),
                    ],
                    names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    return run


def model_folder(spark: SparkSession) -> str:
    """A new folder for a model below the shared folder, as a path that tasks can map files from."""
    shared = urlparse(shared_dir(spark))
    if shared.scheme not in ("", "file"):
        raise ValueError("memory-mapped models need spark.checkpoint.dir on a mounted file system")
    folder = f"{shared.path}/language-model-{uuid.uuid4().hex}"
    os.makedirs(folder)
    return folder


def train(texts: DataFrame, longest: int = ORDER, shard_tokens: int = SHARD_TOKENS) -> Trie:
    """Write the trie of a ``text`` column, level by level up to runs of ``longest`` words."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = int(size // 6 // shard_tokens).bit_length()
    trie = Trie(model_folder(texts.sparkSession), bits, shard_tokens)
    for order in range(1, longest + 1):
        counted = texts.mapInArrow(_count(trie, order), _BLOCKS)
        built = counted.groupBy("shard").applyInArrow(_build(trie, order), _SUMMARY)
        rows = sorted(tuple(r) for r in built.collect())  # one short row per shard
        np.save(f"{trie.folder}/{order}.npy", np.array(rows, dtype=np.int64).reshape(-1, 7))
    return trie


def score_texts(
    docs: DataFrame, held_out: Column, longest: int = ORDER, shard_tokens: int = SHARD_TOKENS
) -> DataFrame:
    """Log10 probability of every text under a model of the texts that are not held out.

    ``docs`` has ``doc_id`` and ``text``; ``held_out`` is a boolean column of it, and null counts as
    false. Tokens are words (runs of characters other than ASCII white space, A to Z lower-cased) and
    one end mark per text; a null text has only its end mark. Returns a row per row with ``n_tokens``,
    ``n_known`` (tokens that occur in training), ``train_tokens``, ``base_score`` (word frequencies with
    one added) and ``score`` (the model, which knows runs of up to ``longest`` words). Repeated rows are
    learned and scored one by one. Without training texts all tokens are unknown.
    """
    rows = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("text").cast("string"),
    )
    trie = train(rows.where(~F.col("held_out")).select("text"), longest, shard_tokens)
    schema = (
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double"
    )
    return rows.mapInArrow(_score(trie, longest), schema)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; one in seven, chosen by a checksum of the id, is held out."""
    docs = read_table(spark, data_dir, "documents")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
