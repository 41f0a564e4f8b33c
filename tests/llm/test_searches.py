"""Vectors, benchmark items and URLs: small cases with known answers."""

import math

import numpy as np
import pytest

from quarry.llm import ann_search, decontaminate
from quarry.llm.ann_search import nearest_neighbours
from quarry.llm.decontaminate import benchmark_matches
from quarry.llm.url_filters import judge_urls, rule_table
from tests.llm.samples import documents, sentence


@pytest.mark.parametrize("candidates,queries", [(16_384, 4_096), (150, 12)])
def test_neighbours_equal_all_inner_products(spark, monkeypatch, candidates, queries):
    monkeypatch.setattr(ann_search, "TILE_CANDIDATES", candidates)
    monkeypatch.setattr(ann_search, "TILE_QUERIES", queries)
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(600, 48)) * rng.uniform(0.5, 2, size=(600, 1))
    vectors[300:330] = vectors[7]  # ties go to the smaller id
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    bad = [None, [0.0] * 48, [math.nan] + [1.0] * 47, [None] + [1.0] * 47, [math.inf] + [1.0] * 47, []]
    rows += [(700 + i, v, 0) for i, v in enumerate(bad)] + rows[:3]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int")
    found = nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=10).collect()
    right = 0
    for query in range(0, 600, 20):
        scores = np.add.reduce(vectors * vectors[query], axis=1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(600), -scores))[:10]
        own = sorted((r.rank, r.vec_id) for r in found if r.query_id == query)
        assert [rank for rank, _ in own] == list(range(1, 11))
        right += len({i for _, i in own} & set(best.tolist()))
        assert all(r.score == scores[r.vec_id] for r in found if r.query_id == query)
    assert len(found) == 300 and right >= 0.98 * 300
    assert nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_items_are_found_whole_and_nearly_whole(spark):
    items = [(i, sentence(50 + i, 40 + i)) for i in range(8)] + [(20, None), (21, ""), (22, "two words")]
    benchmark = spark.createDataFrame(items + items[:2], "item_id int, text string")
    near = items[3][1].split()
    near[0] = "changed"
    part = " ".join(items[4][1].split()[:15])
    texts = [f"{sentence(1)} {items[0][1].upper()} {sentence(2)}", " ".join(near), part, sentence(3) + " two words"]
    found = benchmark_matches(documents(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word) for r in found) == [(0, 0, 60), (1, 3, 0)]
    assert benchmark_matches(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_texts_shorter_than_the_item_are_compared_whole(spark):
    benchmark = spark.createDataFrame([(1, sentence(9, 44))], "item_id int, text string")
    words = sentence(9, 44).split()
    texts = [" ".join(part) for part in (words[:-1], words[5:], words[:30], words[:4])]
    found = benchmark_matches(documents(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.first_word, r.similarity) for r in found) == [(0, 0, 39 / 40), (1, 0, 35 / 40)]


@pytest.mark.parametrize("scale", [1e160, 1e-170])
def test_neighbours_of_extreme_vectors(spark, scale):
    vectors = np.random.default_rng(6).normal(size=(60, 16))
    vectors[7] *= scale
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.where("vec_id in (0, 7)"), k=10).collect()
    for query in (0, 7):
        with np.errstate(over="ignore"):  # only its product with itself is too large
            scores = np.add.reduce(vectors * vectors[query], axis=1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(60), -scores))[:10]
        rows = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert rows == [(n, i, scores[i]) for n, i in enumerate(best, 1)]


def test_items_shorter_than_a_shingle_match_only_the_same_text(spark):
    benchmark = spark.createDataFrame([(1, "one two Three four"), (2, "word"), (3, ""), (4, sentence(9))], "item_id int, text string")
    found = benchmark_matches(documents(spark, ["One  two three four", "one two three four five", "two", sentence(9)]), benchmark)
    # The last document of the odd rows with the single word also matches.
    assert sorted((r.doc_id, r.item_id, r.first_word, r.similarity) for r in found.collect()) == [
        (0, 1, 0, 1.0), (3, 4, 0, 1.0), (903, 2, 0, 1.0)
    ]


def test_similarities_do_not_depend_on_the_number_of_passes(spark, monkeypatch):
    common = sentence(1, 20)
    items = [(i, f"{common} {sentence(30 + i, 20)}") for i in range(12)]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    # The shared words at the start weigh little, so leaving out some of them keeps the similarity high.
    docs = documents(spark, [text.split(" ", 6)[6] for _, text in items])
    whole = sorted(map(tuple, benchmark_matches(docs, benchmark).collect()))
    monkeypatch.setattr(decontaminate, "PASS_BYTES", 400)
    parts = sorted(map(tuple, benchmark_matches(docs, benchmark).collect()))
    assert len(whole) == 12 and [x[:3] for x in parts] == [x[:3] for x in whole]
    assert np.allclose([x[3] for x in parts], [x[3] for x in whole])


def test_windows_just_at_the_threshold_equal_all_windows(spark):
    items = [(i, sentence(500 + i, 50)) for i in range(60)]
    texts = []
    for i, text in items:
        # 41 of 51 shingles are shared with five other words at the end, 40 of 52 with six.
        kept = text.split()[: 45 - i % 2]
        texts.append(" ".join([sentence(600 + i, 20), *kept, sentence(700 + i, 20)]))
    expected = set()
    for doc, text in enumerate(texts):
        runs = [tuple(text.split()[k : k + 5]) for k in range(len(text.split()) - 4)]
        for item, whole in items:
            own = {tuple(whole.split()[k : k + 5]) for k in range(46)}
            shared = max(len(own & set(runs[k : k + 46])) for k in range(len(runs) - 45))
            if shared >= 0.8 * (92 - shared):
                expected.add((doc, item))
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = benchmark_matches(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected == {(i, i) for i in range(0, 60, 2)}


def test_aliases_take_over_decisions(spark):
    link = '<link rel="canonical" href="{}">'
    pages = [
        (1, "http://a.bad.org/x", ""),
        (2, "https://mirror.io/x?q=1", link.format("http://a.bad.org/x")),
        (3, "https://mirror.io/y", '<meta http-equiv="refresh" content="0; url=http://mirror.io/x?q=1">'),
        (4, "http://BAD.org/good/1", ""),
        (5, "http://other.io/1", link.format("http://bad.org/good/1")),
        (6, "http://bad.org/z", link.format("http://bad.org/good/1")),
        (7, None, None),
        (8, "no scheme", link.format("http://a.bad.org/x")),
        (9, "http://clean.io", None),
    ]
    table = spark.createDataFrame(pages + pages[-1:], "page_id int, url string, html string")
    rules = rule_table(spark, [("block", "bad.org", "/"), ("allow", "bad.org", "/good/")])
    found = {r.page_id: (r.rule, r.verdict, r.from_alias) for r in judge_urls(table, rules).collect()}
    assert found == {
        1: ("bad.org/", "block", False),
        2: (None, "block", True),
        3: (None, "block", True),
        4: ("bad.org/good/", "allow", False),
        5: (None, "allow", True),
        6: ("bad.org/", "block", False),
        7: (None, "allow", False),
        8: (None, "allow", False),
        9: (None, "allow", False),
    }
    assert judge_urls(table, rules).count() == 10
    assert judge_urls(table.limit(0), rules).count() == 0
