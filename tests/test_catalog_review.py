"""Delivery changes, merge conflicts and missed merges against plain Python."""

import random
from collections import defaultdict
from itertools import combinations, groupby

import pytest

from quarry.operators.catalog_review import COMPARED, missed_merges
from quarry.operators.spelling import _sharing_a_segment, near_pairs
from quarry.plans import catalog, catalog_review

TOKENS = ("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", None)


def year(text):
    try:
        return int(float(text.strip()))
    except (AttributeError, ValueError, OverflowError):
        return 0


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_changes_equal_a_comparison_of_deliveries(spark, request, folder):
    data = request.getfixturevalue(folder)
    deliveries = defaultdict(dict)
    for r in catalog.titles(spark, data).orderBy("row_id").collect():
        values = [year(r[c]) if c == "release_year" else ("" if r[c] in TOKENS else r[c]) for c in COMPARED]
        deliveries[r.platform, r.snapshot_date].setdefault(r.show_id, values)
    wanted, current = [], {}
    for platform, dates in groupby(sorted(deliveries), key=lambda d: d[0]):
        before = {}
        for _, date in dates:
            now = deliveries[platform, date]
            for show in before.keys() | now.keys():
                if show not in before or show not in now:
                    wanted.append((platform, date, show, "added" if show in now else "removed", []))
                elif fields := [c for c, a, b in zip(COMPARED, before[show], now[show]) if a != b]:
                    wanted.append((platform, date, show, "changed", fields))
            before = now
        current[platform] = len(before)
    found = list(map(tuple, catalog_review.catalog_change_job(spark, data).collect()))
    assert sorted(found) == sorted(wanted)
    for platform, size in current.items():
        changes = [r[3] for r in found if r[0] == platform]
        assert changes.count("added") - changes.count("removed") == size


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_conflicts_equal_a_look_at_every_group(spark, request, folder):
    data = request.getfixturevalue(folder)
    keys = {r.row_id: r.merge_key for r in catalog.title_merge_keys(spark, data).collect()}
    groups = defaultdict(list)
    for r in catalog.catalog_staging(spark, data).orderBy("source_rank", "row_id").collect():
        groups[keys[r.row_id]].append(r)
    wanted = []
    for rows in groups.values():
        types = sorted({r.type for r in rows} - {""})
        years = {r.release_year for r in rows if r.release_year > 0}
        if len(types) > 1 or len(years) > 1:
            span = (min(years), max(years)) if years else (None, None)
            wanted.append((rows[0].show_id, rows[0].title, len(rows), types, *span))
    found = map(tuple, catalog_review.catalog_merge_conflicts(spark, data).collect())
    assert wanted and sorted(found, key=str) == sorted(wanted, key=str)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def all_pairs(rows, share):
    """Every pair of one group, compared in full; (id, group, text)."""
    found = []
    by_group = defaultdict(list)
    for name, group, text in rows:
        if group is not None and text:
            by_group[group].append((name, text))
    for own in by_group.values():
        for (a, x), (b, y) in combinations(own, 2):
            longer = max(len(x), len(y))
            if abs(len(x) - len(y)) / longer <= share and edits(x, y) / longer <= share:
                found.append((min(a, b), max(a, b), edits(x, y)))
    return sorted(found)


@pytest.mark.parametrize("share", [0.0, 0.1, 0.2, 0.29, 0.45])
def test_near_pairs_equal_all_pairs(spark, share):
    rng = random.Random(6)
    texts = []
    for _ in range(250):
        base = list(rng.choice(texts)) if texts and rng.random() < 0.7 else rng.choices("abcé 🎉", k=rng.randint(1, 40))
        for _ in range(rng.randint(0, 6)):
            at = rng.randint(0, len(base))
            base[at : at + rng.randint(0, 1)] = rng.choices("abcé 🎉", k=rng.randint(0, 1))
        texts.append("".join(base))
    rows = [(f"t{i:04d}", "g" if i % 4 else rng.choice(["h", None]), text) for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "id string, name string, words string")
    found = sorted(map(tuple, near_pairs(df, "id", "name", "words", share).collect()))
    assert len(found) == len({r[:2] for r in found}) and found == all_pairs(rows, share)


def test_texts_with_a_piece_at_different_places_are_not_compared(spark):
    texts = ["abc uvwxyz 123456789", "___abc" + "-" * 14, "abc" + "." * 17]
    rows = [(f"t{i}", "g", text, len(text)) for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "id string, `group` string, text string, size int")
    met = _sharing_a_segment(df, 0.2).where("id_s < id").select("id_s", "id").distinct().collect()
    assert sorted(map(tuple, met)) == [("t0", "t2")]


def test_missed_merges_of_a_busy_director(spark):
    rng = random.Random(7)
    words = ["".join(rng.choices("aeilmnorst", k=rng.randint(3, 8))) for _ in range(300)]
    titles = [" ".join(rng.choices(words, k=rng.randint(1, 4))) for _ in range(3000)]
    titles += [t[:-1] + "x" for t in titles[:100]]
    rows = [(f"s{i}", "Busy" if i % 10 else "", f" {t.title()} ") for i, t in enumerate(dict.fromkeys(titles))]
    unified = spark.createDataFrame(rows, "show_id string, director string, title string")
    found = sorted(map(tuple, missed_merges(unified).collect()))
    names = [(s, d or None, t.strip().lower()) for s, d, t in rows]
    close = [(s, d, t) for s, d, t in names if d]
    sharing = set(found)
    assert len(sharing) == len(found) > 80
    # All pairs are too many for plain Python here; those of 300 titles are not.
    some = {s for s, _, _ in close[:150] + close[-150:]}
    assert sorted(p for p in found if {p[0], p[1]} <= some) == all_pairs([r for r in close if r[0] in some], 0.2)


def test_missed_merges_of_the_catalog(spark, sf001):
    keys = {r.show_id: r.merge_key for r in catalog.title_merge_keys(spark, sf001).collect()}
    unified = catalog.unified_catalog(spark, sf001).collect()
    wanted = all_pairs([(r.show_id, r.director or None, keys[r.show_id]) for r in unified], 0.2)
    found = sorted(map(tuple, catalog_review.catalog_missed_merges(spark, sf001).collect()))
    assert wanted and found == wanted


def test_share_must_leave_segments(spark):
    with pytest.raises(ValueError):
        near_pairs(spark.createDataFrame([("a", "b", "c")], "id string, g string, t string"), "id", "g", "t", 0.5)
