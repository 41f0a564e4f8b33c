"""Groups of near copies against a comparison of all pairs."""

import random

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import ngram_join, words
from tests.llm.samples import SCHEMA, documents, odd_rows, sentence


def edited(text: str, seed: int, changes: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"x{rng.randrange(99)}"
    return " ".join(words)


def expected(rows, size, percent):
    sets, ids = [], []
    for text, doc_id, *_ in rows:
        words = (text or "").lower().split()
        whole = {tuple(words)} if words else set()
        sets.append({tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or whole)
        ids.append(doc_id)
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((d for d, h in zip(ids, group) if h == g and d is not None), default=None) for g in group}
    return sorted(((d, len(s), least[g]) for d, s, g in zip(ids, sets, group)), key=str)


@pytest.mark.parametrize("percent,tile_weight", [(90, None), (80, 30_000)])
def test_groups_equal_all_pairs(spark, monkeypatch, percent, tile_weight):
    if tile_weight:  # clusters are then cut into size bands and blocks
        monkeypatch.setattr(ngram_join, "TILE_WEIGHT", tile_weight)
    base = [sentence(i, 20 + 25 * i) for i in range(6)]
    texts = [edited(base[i % 6], i, i % 5) for i in range(70)] + base + base[:2]
    docs = documents(spark, texts)
    found = ngram_join.near_groups(docs, size=3, percent=percent).collect()
    rows = [tuple(r) for r in docs.collect()]
    assert sorted(map(tuple, found), key=str) == expected(rows, 3, percent)


def test_repeated_rows_and_empty_table(spark):
    rows = [(sentence(1), 5, "a", "b")] * 3 + [(sentence(1) + " more", 9, "a", "b")]
    found = ngram_join.near_groups(spark.createDataFrame(rows, SCHEMA), 3, 90).collect()
    assert [r.component_id for r in found] == [5] * 4
    assert ngram_join.near_groups(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_share_the_needed_keys(percent):
    rng = np.random.default_rng(3)
    for size in (1, 3, 10, 19, 40, 200, 1000):
        for only_a, only_b in [(0, 0), *rng.integers(0, size // 4 + 1, (40, 2))]:
            if 100 * size < percent * (size + only_a + only_b):
                continue
            values = rng.permutation(size + only_a + only_b)
            sets = [np.sort(values[: size + only_a]), np.sort(np.append(values[:size], values[size + only_a :]))]
            counts, needed = ngram_join.key_counts(np.array([len(s) for s in sets]), percent)
            shared = np.intersect1d(*[s[:n] for s, n in zip(sets, counts)])
            assert len(shared) >= needed.max() >= 1


def test_texts_without_ids_are_linked(spark):
    rows = [(sentence(1), None, "a", "b"), (sentence(1) + " more", 9, "a", "b"), (sentence(2), None, "a", "b")]
    found = ngram_join.near_groups(spark.createDataFrame(rows, SCHEMA), 3, 90).collect()
    assert sorted((str(r.doc_id), r.component_id) for r in found if r.component_id) == [("9", 9), ("None", 9)]


def test_odd_rows_stand_alone(spark):
    found = ngram_join.near_groups(spark.createDataFrame(odd_rows(), SCHEMA))
    assert all(r.doc_id == r.component_id for r in found.collect())


def test_worker_keeps_no_tables_of_earlier_jobs(monkeypatch):
    monkeypatch.setattr(words, "_kept", {})
    words.kept_alone(lambda: "a large table")()
    assert words._kept
    texts = pa.RecordBatch.from_pydict({"doc_id": [1], "row_key": [2], "text": [sentence(1)]})
    assert [len(found) for found in ngram_join._features(5, 80)(iter([texts]))] == [1]
    assert not words._kept
