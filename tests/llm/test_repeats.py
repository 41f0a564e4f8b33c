"""Periodic runs against a plain search that tries every period at every word."""

import random
import re

import numpy as np
import pytest

from quarry.llm import repeats
from quarry.llm.repeats import collapse_repeats, repeat_report
from tests.llm.samples import documents, sentence


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(24, 3 * period):
                found.setdefault((start, length), period)
            start = max(end, start) + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_text(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def texts(seed: int = 3) -> list[str]:
    rng = random.Random(seed)
    made = [" ".join(["a"] * 100), " ".join(["a"] * 23), "a b " * 12, "a b " * 11 + "a", "A a " * 40]
    nested = ("x y " * 30 + "z ") * 5  # runs inside the periods of a longer run
    made += [nested, nested + nested[:60], sentence(5, 300)]
    for _ in range(60):
        words = []
        while len(words) < rng.randint(20, 900):
            block = rng.choices("abcdefgh" if rng.random() < 0.5 else "ab", k=rng.randint(1, 60))
            words += (block * rng.randint(1, 6))[: rng.randint(1, 400)]
        made.append(rng.choice([" ", "\n", " \t "]).join(words))
    return made


@pytest.mark.parametrize("whole_bytes, tile", [(1 << 20, 1 << 18), (60, 64), (60, 150)])
def test_runs_equal_plain_ones(spark, whole_bytes, tile):
    df = documents(spark, texts())
    df = df.unionByName(df.limit(5)).selectExpr("*", "1 AS runs", "2 AS key")
    wanted = []
    for r in df.collect():
        words = [w for w in re.split("[ \t-\r]+", r.text or "") if w]
        # The one very long text has no repeats, and trying all periods on it takes too long.
        runs = plain_runs(words) if len(words) < 5000 else []
        wanted.append((r.doc_id if r.doc_id is not None else -1, runs, plain_text(words, runs)))
    found = collapse_repeats(df, whole_bytes, tile).collect()
    got = [(r.doc_id if r.doc_id is not None else -1, [tuple(x) for x in r.runs], r.text) for r in found]
    assert sorted(got) == sorted(wanted)


def test_report_names_the_run_with_most_periods(spark):
    run = repeat_report(documents(spark, ["a b c " * 10 + "x " + "d e " * 15 + "f g " * 15], odd=False)).first()
    assert (run.n_runs, run.start, run.length, run.period, run.exponent_milli) == (3, 31, 30, 2, 15000)
    none = repeat_report(documents(spark, [None], odd=False)).first()
    assert none.n_runs == 0 and none.period is None and none.runs_sha256 == none.collapsed_sha256
    assert repeat_report(documents(spark, ["a"], odd=False).limit(0)).count() == 0


def test_a_long_text_of_one_word_is_searched_fast():
    words = np.full(200_000, 7, dtype=np.uint64)
    found = repeats.tile_fragments(words, 1, len(words) // 3, 0, len(words), False, False)
    assert [x.tolist() for x in found] == [[1], [0], [len(words) - 1]]
