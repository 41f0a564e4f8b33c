"""Title search against scoring every title in plain Python."""

import math
import re
from collections import Counter, defaultdict

import pytest

from quarry.operators import search
from quarry.plans import catalog, catalog_review
from tests.test_catalog_review import TOKENS


def words(text):
    """Runs of letters and digits; underscores are neither."""
    return [w.lower() for w in re.findall(r"[^\W_]+", text)]


def plain_search(texts, queries, k):
    counts = {i: Counter(words(t)) for i, t in texts.items()}
    mean = sum(sum(c.values()) for c in counts.values()) / max(1, len(texts))
    holding = Counter(w for c in counts.values() for w in c)
    found = []
    for query in queries:
        scores = defaultdict(float)
        for w in set(words(query)):
            for i, c in counts.items():
                if f := c[w]:
                    rarity = math.log(1 + (len(texts) - holding[w] + 0.5) / (holding[w] + 0.5))
                    scores[i] += rarity * 2.2 * f / (f + 0.3 + 0.9 * sum(c.values()) / mean)
        best = sorted((-round(s, 6), i) for i, s in scores.items())[:k]
        found += [(query, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    return found


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_search_equals_scoring_every_title(spark, request, folder):
    data = request.getfixturevalue(folder)
    keys = {r.row_id: r.merge_key for r in catalog.title_merge_keys(spark, data).collect()}
    ranks = {r.platform: r.source_rank for r in catalog.platforms(spark, data).collect()}
    given = [r for r in catalog.titles(spark, data).collect() if r.row_id in keys]
    merged = {}
    for r in sorted(given, key=lambda r: (ranks[r.platform], r.row_id)):
        title, description = ("" if x in TOKENS else x for x in (r.title, r.description))
        first = merged.setdefault(keys[r.row_id], [f"{r.platform}_{r.show_id}", title, ""])
        first[2] = first[2] or description
    texts = {i: f"{title} {description}" for i, title, description in merged.values()}
    for queries, k in ((catalog_review.SEARCHES, 10), (("the a THE", "?!", "zzz", "a"), 3)):
        found = catalog_review.title_search_job(spark, data, queries, k).collect()
        wanted = plain_search(texts, queries, k)
        order = {q: i for i, q in enumerate(queries)}
        found = sorted((tuple(r) for r in found), key=lambda r: (order[r[0]], r[1]))
        assert [r[:3] for r in found] == [r[:3] for r in wanted]
        assert [r[3] for r in found] == pytest.approx([r[3] for r in wanted], abs=2e-6)


def test_words_are_letters_and_digits(spark):
    df = spark.createDataFrame([("Café_7 ÉTÉ, l'été 日本 ٣",), (None,)], "t string").select(search.words("t"))
    assert [r[0] for r in df.collect()] == [["café", "7", "été", "l", "été", "日本", "٣"], None]
