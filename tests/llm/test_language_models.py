"""Language identification, language-model scores and the sequences the model is stored in."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm.elias_fano import EliasFano
from quarry.llm.language_id import Chains, forward_backward, identify_languages
from quarry.llm.lm_score import Level, score_texts, train
from quarry.llm.words import word_hashes
from tests.llm.samples import documents, odd_rows

_SYLLABLES = {"aa": ["ka", "ti", "mo", "ra"], "bb": ["sch", "er", "un", "ei"]}


def invented(language: str, seed: int, size: int = 30) -> str:
    rng = random.Random(f"{language}{seed}")
    return " ".join("".join(rng.choices(_SYLLABLES[language], k=3)) for _ in range(size))


def test_languages_of_held_out_texts(spark):
    rows = [(i, invented(lang, i), lang, 1) for i, lang in enumerate(["aa", "bb"] * 60)]
    rows += [(200, invented("aa", 1, 40) + "\n" + invented("bb", 2, 10), None, 1), (201, None, "aa", 1), (202, "12 34 !", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    found = {r.doc_id: r for r in identify_languages(docs, F.col("doc_id") % 4 == 2).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang, _ in rows[:120])
    assert found[200].lang_pred == "aa" and 0.7 < found[200].score < 0.9
    assert [(found[i].lang_pred, found[i].score) for i in (201, 202)] == [("und", 0.0)] * 2
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.lang_pred for r in identify_languages(unlabelled, F.lit(False)).collect()} == {"und"}


def test_lines_cut_into_chains_keep_their_chances():
    rng = np.random.default_rng(3)
    scores, moves = rng.normal(size=(900, 4)), 3 * np.eye(4) + rng.normal(size=(4, 4))
    lines = np.array([0, 5, 640, 641])
    whole, _ = forward_backward(scores, moves, Chains(lines, np.diff(np.append(lines, 900))))
    starts = np.unique(np.concatenate([lines, np.arange(5, 640, 50), np.arange(641, 900, 50)]))
    goes_on = ~np.isin(starts, lines)
    parts = Chains(starts, np.diff(np.append(starts, 900)))
    assert np.allclose(forward_backward(scores, moves, parts, goes_on)[0], whole)
    assert not np.allclose(forward_backward(scores, moves, parts)[0], whole, atol=0.01)


def test_scores(spark):
    texts = [invented("aa", i) for i in range(40)]
    docs = documents(spark, texts)
    found = score_texts(docs, F.col("doc_id") % 7 == 2).collect()
    rows = {i: text for text, i, *_ in [(t, i) for i, t in enumerate(texts)] + odd_rows()}
    tokens = {i: (text or "").lower().split() + [None] for i, text in rows.items()}
    counts = Counter(w for i, words in tokens.items() if i is None or i % 7 != 2 for w in words)
    total, distinct = sum(counts.values()), len(counts)
    for r in found:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own))
        assert r.score < 0
    held = [r for r in found if r.held_out and r.n_tokens > 20]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert score_texts(docs.limit(0), F.lit(False)).count() == 0
    assert {r.n_known for r in score_texts(docs, F.lit(True)).collect()} == {0}


def smoothed(training: list[list], texts: list[list], longest: int) -> list[float]:
    """Witten-Bell scores from plain counts; every list of tokens ends with None, the end mark."""
    counts, followers = Counter(), Counter()
    for tokens in training:
        line = [None, *tokens]
        counts.update((w,) for w in tokens)
        for n in range(2, longest + 1):
            runs = [tuple(line[i : i + n]) for i in range(len(line) - n + 1)]
            followers.update(run[:-1] for run in set(runs) - counts.keys())
            counts.update(runs)
    total, distinct = sum(len(t) for t in training), sum(len(run) == 1 for run in counts)
    scores = []
    for tokens in texts:
        line, score = [None, *tokens], 0.0
        for i in range(1, len(line)):
            chance = (counts[(line[i],)] + 1) / (total + distinct + 1)
            for n in range(2, min(longest, i + 1) + 1):
                run = tuple(line[i - n + 1 : i + 1])
                if different := followers[run[:-1]]:
                    chance = (counts[run] + different * chance) / (counts[run[:-1]] + different)
            score += math.log10(chance)
        scores.append(score)
    return scores


def test_scores_equal_plain_counts_when_a_word_fills_many_shards(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdef", k=4)) for _ in range(300)]
    phrases = [" ".join(["the", rng.choice(words), "the", *rng.choices(words, k=2)]) for _ in range(150)]
    texts = [" ".join(rng.choices(phrases, k=rng.randint(0, 12))) for _ in range(120)]
    docs = documents(spark, texts, odd=False).repartition(5)
    tokens = [text.split() + [None] for text in texts]
    totals = {}
    for longest in (2, 3):
        found = score_texts(docs, F.col("doc_id") % 4 == 2, longest, shard_tokens=100).orderBy("doc_id").collect()
        exact = smoothed([t for i, t in enumerate(tokens) if i % 4 != 2], tokens, longest)
        # A rounded share is off by half a step of 9 / 255 at most.
        assert all(abs(r.score - score) < 0.018 * r.n_tokens for r, score in zip(found, exact, strict=True))
        assert abs(sum(r.score for r in found) - sum(exact)) < 0.003 * sum(r.n_tokens for r in found)
        totals[longest] = sum(r.score for r in found if r.held_out)
    assert totals[3] > totals[2]

    trie = train(docs.select("text"), shard_tokens=100)
    words_of, pairs = Level(trie, 1), Level(trie, 2)
    hashed = word_hashes(pa.array(["the"]))[0]
    the = words_of.find((hashed >> np.uint64(64 - trie.bits)).astype(np.int64), hashed, None, 0).number[0]
    holding = [k for k, s in enumerate(pairs.places) if pairs.firsts[k] <= the < pairs.firsts[k] + pairs.shard(s).pointers.size - 1]
    assert len(holding) > 5
    assert max(pairs.shard(s).keys.size for s in pairs.places) < 100


@pytest.mark.parametrize("size,universe", [(0, 5), (1, 1), (5000, 6000), (5000, 1 << 40), (900, 1 << 62), (1, 1 << 63)])
def test_sequences_keep_their_values(size, universe):
    rng = np.random.default_rng(size)
    values = np.unique(rng.integers(0, universe, size, dtype=np.uint64))
    coded, places = EliasFano.encode(values, universe), np.arange(len(values))
    assert (coded.get(places) == values).all() and (coded.find(values) == places).all()
    begin, end = coded.get_with_next(places[:-1])
    assert (begin == values[:-1]).all() and (end == values[1:]).all()
    others = rng.integers(0, universe, 500, dtype=np.uint64)
    assert (coded.find(others) >= 0).tolist() == np.isin(others, values).tolist()
