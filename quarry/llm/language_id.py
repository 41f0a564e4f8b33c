"""Language of texts whose words may switch language, by a linear-chain conditional random field.

Every word gets a score per language from its beginning and end, the letter groups in it and, for
words that are common in training, the word itself. Learned transitions say how likely the language
changes from one word to the next. Forward-backward sums give each word's probability per language;
a text's language is the one with the largest expected number of words.

The field is trained on the driver, on a bounded sample of labelled lines. Labels belong to texts,
so training also joins pieces of differently labelled texts to show changes of language.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import WordTable, by_bytes, free_reserves, leaving_no_memory, text_bytes, word_spans
from quarry.sources.tables import read_table

#: Labelled texts drawn per language, about; lines drawn from each, and words drawn from a line.
SAMPLE_TEXTS, SAMPLE_LINES, SAMPLE_WORDS = 300, 3, 30
#: A word seen this often in the sample is a feature itself.
LEXICON_COUNT = 4
#: Training steps, their size, and the weight of the penalty on large weights.
STEPS, RATE, PENALTY = 30, 0.3, 1e-4
#: A chain of words ends with its line, or after this many words.
CHAIN_WORDS = 512
#: Bytes of text labelled at a time; a task needs about 50 times as much for it.
SLICE_BYTES = 500_000
REMEMBERED_WORDS = 1_000_000
UNDETERMINED = "und"
#: Words of usual familiarity that are added to every text, so that a few odd words don't decide on a short one.
USUAL_WORDS = 5


def letters(word: str) -> str:
    """The letters of a word in lower case."""
    return (word if word.isalpha() else "".join(filter(str.isalpha, word))).lower()


def word_features(word: str) -> list[str]:
    """Names of the features of a word of letters: affixes, letter groups and the word itself."""
    if not word:
        return []
    marked = f"^{word}$"
    pairs, triples = map("".join, zip(marked, marked[1:])), map("".join, zip(marked, marked[1:], marked[2:]))
    return ["=" + word, "<" + word[:3], "<" + word[:4], ">" + word[-3:], ">" + word[-4:], *pairs, *triples]


@dataclass(eq=False)
class Chains:
    """Where chains of words begin in a sequence, and each chain's length."""

    starts: np.ndarray
    lengths: np.ndarray
    order: np.ndarray = field(init=False)
    active: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.order = np.argsort(-self.lengths, kind="stable")
        longest = int(self.lengths.max(initial=0))
        # Number of chains that have a word at each step; longer chains come first.
        self.active = len(self.lengths) - np.searchsorted(np.sort(self.lengths), np.arange(longest), "right")

    def steps(self) -> Iterator[np.ndarray]:
        starts = self.starts[self.order]
        for step, count in enumerate(self.active):
            yield starts[:count] + step


def across_cuts(
    scores: np.ndarray, moves: np.ndarray, chains: Chains, goes_on: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """What the rest of its line says about the labels of each chain's first and last word.

    ``goes_on`` marks the chains that continue the line of the chain before them. The effect of a whole chain on what
    passes through it is one small matrix; all chains get theirs at once, and only these are multiplied in turn.
    """
    entry, leaving = np.ones((2, len(chains.starts), len(moves)))
    cut = np.flatnonzero(goes_on | np.append(goes_on[1:], False))
    if not len(cut):
        return entry, leaving
    change = np.exp(moves)
    parts = Chains(chains.starts[cut], chains.lengths[cut])
    passing = np.tile(np.eye(len(moves)), (len(cut), 1, 1))
    for step, at in enumerate(parts.steps()):
        weights = np.exp(scores[at] - scores[at].max(axis=1, keepdims=True))[:, None, :]
        value = (passing[: len(at)] @ change if step else passing[: len(at)]) * weights
        passing[: len(at)] = value / value.sum(axis=(1, 2), keepdims=True)
    matrix = dict(zip(cut[parts.order].tolist(), passing))
    later = np.flatnonzero(goes_on)
    for i in later:
        value = entry[i - 1] @ matrix[i - 1] @ change
        entry[i] = value / value.sum()
    for i in later[::-1]:
        value = change @ (matrix[i] @ leaving[i])
        leaving[i - 1] = value / value.sum()
    return entry, leaving


def forward_backward(
    scores: np.ndarray, moves: np.ndarray, chains: Chains, goes_on: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label at each word, and the expected number of each change of label within chains.

    ``goes_on`` marks chains that continue the line of the chain before them; without it, each is a whole line.
    """
    weights = np.exp(scores - scores.max(axis=1, keepdims=True))
    change = np.exp(moves)
    places = list(chains.steps())
    ahead, behind = np.empty_like(weights), np.ones_like(weights)
    if goes_on is None:
        goes_on = np.zeros(len(chains.starts), dtype=bool)
    entry, leaving = across_cuts(scores, moves, chains, goes_on)
    behind[chains.starts + chains.lengths - 1] = leaving
    for step, at in enumerate(places):
        value = (entry[chains.order] if step == 0 else ahead[at - 1] @ change) * weights[at]
        ahead[at] = value / value.sum(axis=1, keepdims=True)
    changes = np.zeros_like(moves)
    for at in reversed(places[1:]):
        later = behind[at] * weights[at]
        value = later @ change.T
        both = np.einsum("ni,ij,nj->nij", ahead[at - 1], change, later)
        changes += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        behind[at - 1] = value / value.sum(axis=1, keepdims=True)
    chance = ahead * behind
    return chance / chance.sum(axis=1, keepdims=True), changes


@dataclass(eq=False)
class Field:
    """A trained field: languages, a row of weights per feature, and the scores of changes.

    ``familiar`` is the share of a language's words of which all affixes and letter groups are known
    from other lines.
    """

    languages: list[str]
    index: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray
    familiar: np.ndarray

    def scores(self, words: list[str]) -> np.ndarray:
        """Scores of each word per language, whether all its parts are known, and whether it has letters."""
        words = [letters(word) for word in words]
        features = [word_features(word) for word in words]
        named = [[i for f in own if (i := self.index.get(f)) is not None] for own in features]
        sizes = np.array([len(x) for x in named], dtype=np.int64)
        chosen = np.fromiter(chain.from_iterable(named), np.int64, int(sizes.sum()))
        out = np.zeros((len(words), len(self.languages) + 2))
        some = np.flatnonzero(sizes)
        if len(some):
            starts = (np.cumsum(sizes) - sizes)[some]
            out[some, :-2] = np.add.reduceat(self.weights[chosen], starts)
        # Rare words are no features themselves.
        out[:, -2] = [bool(own) and size >= len(own) - 1 for own, size in zip(features, sizes)]
        out[:, -1] = [bool(word) for word in words]
        return out


def usual_familiarity(lines: list[tuple[list[str], int]], languages: int) -> np.ndarray:
    """Share of each language's words of which all affixes and letter groups occur in other lines as well."""
    lines = sorted({(tuple(words), label) for words, label in lines})
    parts = {word: word_features(word)[1:] for words, _ in lines for word in words}
    seen = Counter(chain.from_iterable({f for word in words for f in parts[word]} for words, _ in lines))
    known = {word: all(seen[f] > 1 for f in own) for word, own in parts.items()}
    totals = np.zeros((2, languages))
    for words, label in lines:
        totals[:, label] += sum(known[word] for word in words), len(words)
    return totals[0] / np.maximum(totals[1], 1)


def train_field(lines: list[tuple[list[str], str]]) -> Field:
    """Fit a field to ``lines``, each a list of words and its language."""
    languages = sorted({language for _, language in lines})
    lines = [([w for w in map(letters, words) if w], languages.index(lang)) for words, lang in lines]
    lines = [line for line in lines if line[0]]
    label_of, words = [], []
    lengths = []
    for k, (own, label) in enumerate(lines):
        other, other_label = lines[(k * 7919 + 1) % len(lines)]
        half = other[: len(other) // 2] if k % 4 == 0 else []
        words += own + half
        label_of += [label] * len(own) + [other_label] * len(half)
        lengths.append(len(own) + len(half))
    labels = np.eye(len(languages))[label_of] if words else np.zeros((0, len(languages)))
    lengths = np.array(lengths, dtype=np.int64)
    chains = Chains(np.cumsum(lengths) - lengths, lengths)

    counts = Counter(words)
    distinct = {word: i for i, word in enumerate(counts)}
    place = np.array([distinct[w] for w in words], dtype=np.int64)
    index: dict[str, int] = {}
    owners, features = [], []
    for word, i in distinct.items():
        for name in word_features(word):
            if name[0] != "=" or counts[word] >= LEXICON_COUNT:
                owners.append(i)
                features.append(index.setdefault(name, len(index)))
    owners, features = np.array(owners, np.int64), np.array(features, np.int64)

    def gather(values: np.ndarray, groups: np.ndarray, size: int) -> np.ndarray:
        return np.stack([np.bincount(groups, v, size) for v in values.T], axis=1)

    weights, moves = np.zeros((len(index), len(languages))), np.zeros((len(languages),) * 2)
    inner = np.ones(len(words), dtype=bool)
    inner[chains.starts] = False
    after = np.flatnonzero(inner)
    seen_changes = labels[after - 1].T @ labels[after]
    sizes = [np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)]
    for _ in range(STEPS if len(languages) > 1 else 0):
        scores = gather(weights[features], owners, len(distinct))[place]
        chance, changes = forward_backward(scores, moves, chains)
        by_word = gather(labels - chance, place, len(distinct))
        slopes = (
            gather(by_word[owners], features, len(index)) / len(words) - PENALTY * weights,
            (seen_changes - changes) / len(words) - PENALTY * moves,
        )
        for value, slope, size in zip((weights, moves), slopes, sizes):
            size += slope**2
            value += RATE * slope / np.sqrt(size)
    return Field(languages, index, weights, moves, usual_familiarity(lines, len(languages)))


def sample_lines(docs: DataFrame, train: Column) -> list[tuple[list[str], str]]:
    """Words and language of lines of labelled texts: a bounded sample, chosen by hashes."""
    labelled = docs.where(train & F.col("lang").isNotNull() & F.col("text").isNotNull())
    labelled = labelled.select("doc_id", F.col("lang").cast("string"), F.col("text").cast("string"))
    counts = labelled.groupBy("lang").count().collect()
    if not counts:
        return []
    chance = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], SAMPLE_TEXTS / r["count"])])
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < chance[F.col("lang")] * 1_000_003
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike("\\p{L}"))
    mixed = F.array_sort(F.transform(lines, lambda line: F.struct(F.xxhash64(line).alias("h"), line.alias("line"))))
    words = F.split(F.trim("line.line"), "\\s+")
    start = F.pmod(F.col("line.h"), F.greatest(F.size("words") - SAMPLE_WORDS, F.lit(0)) + 1) + 1
    rows = (
        labelled.where(drawn)
        .select("lang", F.explode(F.slice(mixed, 1, SAMPLE_LINES)).alias("line"))
        .select("lang", "line", words.alias("words"))
        .select("lang", "line.h", F.slice("words", start.cast("int"), SAMPLE_WORDS).alias("words"))
    )
    found = sorted(rows.collect(), key=lambda r: (r["h"], r["lang"], r["words"]))
    return [(r["words"], r["lang"]) for r in found]


def label_texts(
    model: Field, table: WordTable, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Best language (an index) of each text, its share of the words, its fit, and whether it has letters.

    ``table`` remembers the model's scores of words from one call to the next.
    """
    raw, at = text_bytes(texts)
    hashes, firsts, ends = word_spans(raw, at)
    rows = table.rows(raw, hashes, firsts, ends)
    scores, familiar, counted = rows[:, :-2], rows[:, -2], rows[:, -1]
    words_at = np.searchsorted(firsts, at)
    lines = np.searchsorted(firsts, np.flatnonzero(raw == 10))
    begins = np.unique(np.concatenate([words_at[:-1], lines]))
    begins = begins[begins < len(firsts)]
    lengths = np.diff(np.append(begins, len(firsts)))
    pieces = -(-lengths // CHAIN_WORDS)
    part = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(begins, pieces) + part * CHAIN_WORDS
    chains = Chains(starts, np.diff(np.append(starts, len(firsts))))
    chance, _ = forward_backward(scores, model.moves, chains, part > 0)
    sums = np.concatenate([np.zeros((1, chance.shape[1])), np.cumsum(chance * counted[:, None], axis=0)])
    totals = np.maximum(sums[words_at[1:]] - sums[words_at[:-1]], 0)
    size = totals.sum(axis=1)
    best = totals.argmax(axis=1)
    share = totals[np.arange(len(best)), best] / np.maximum(size, 1e-9)
    counts = np.concatenate([np.zeros((1, 2)), np.cumsum(np.stack([familiar, counted], axis=1), axis=0)])
    held, words = (counts[words_at[1:]] - counts[words_at[:-1]]).T
    usual = model.familiar[best]
    fit = (held + USUAL_WORDS * usual) / np.maximum((words + USUAL_WORDS) * usual, 1e-9)
    return best, np.clip(share, 0, 1), np.where(usual > 0, fit, 1), size > 0.5


def identify_languages(docs: DataFrame, held_out: Column) -> DataFrame:
    """Language of every text, learned from the labelled texts that are not held out.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; ``held_out`` is a boolean column of it. Returns a
    row per row with ``doc_id``, ``held_out``, ``lang_pred``, ``score``, the share of the text's
    words that are expected to be in that language, and ``fit``: how many of its words are built from
    known parts, against what is usual in that language (about 1). A text in a language that was not
    learned has a low fit. A null text, or one without letters, is ``und`` with score and fit 0; if no
    text is labelled, all texts are, and their fit is null.
    """
    held_out = F.coalesce(held_out, F.lit(False))
    lines = sample_lines(docs, ~held_out)
    model = train_field(lines) if lines else None

    @leaving_no_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Every task has its own copy of the model, so no later one could use the table.
        table = WordTable(model.scores, len(model.languages) + 2, REMEMBERED_WORDS) if model else None
        for batch in batches:
            for piece in by_bytes(batch, "text", SLICE_BYTES):
                names = np.full(len(piece), UNDETERMINED, dtype=object)
                scores, fits = np.zeros((2, len(piece)))
                if model:
                    best, share, fit, known = label_texts(model, table, piece.column("text"))
                    names[known] = np.array(model.languages, dtype=object)[best[known]]
                    scores[known], fits[known] = share[known], fit[known]
                fits = pa.array(fits) if model else pa.nulls(len(piece), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), piece.column("held_out"), pa.array(names, pa.string()), pa.array(scores), fits],
                    names=["doc_id", "held_out", "lang_pred", "score", "fit"],
                )
                free_reserves()

    rows = docs.select(F.col("doc_id").cast("long"), held_out.alias("held_out"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, held_out boolean, lang_pred string, score double, fit double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all documents; one in four, chosen by a checksum of the id, is held out."""
    docs = read_table(spark, data_dir, "documents")
    return identify_languages(docs, F.crc32(F.col("doc_id").cast("string")) % 4 == 2).drop("fit")
