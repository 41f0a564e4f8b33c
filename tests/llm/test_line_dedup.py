"""Removing repeated runs of lines against a comparison of all runs."""

from quarry.llm.line_dedup import remove_repeated_lines
from tests.llm.samples import SCHEMA, documents, sentence


def expected(rows, min_words):
    seen, out = set(), {}
    for text, doc_id, *_ in sorted(rows, key=lambda r: -1 if r[1] is None else r[1]):
        lines = [] if text is None else text.split("\n")
        places = [i for i, line in enumerate(lines) if line.split()]
        gone = set()
        for a in range(len(places)):
            words = 0
            for b in range(a, min(len(places), a + 40)):
                words += len(lines[places[b]].split())
                run = tuple(lines[i].strip() for i in places[a : b + 1])
                if words >= min_words and run in seen:
                    gone.update(range(places[a], places[b] + 1))
                elif words >= min_words:
                    seen.add(run)
        kept = "\n".join(line for i, line in enumerate(lines) if i not in gone)
        out[doc_id] = (None if text is None else kept, len(gone))
    return out


def test_runs_equal_all_runs(spark):
    pool = [sentence(i, 4 + i % 23) for i in range(14)]
    texts = ["\n".join(pool[(i * k) % 14] for k in range(1, 12)) for i in range(1, 25)]
    texts += [pool[3] + "\n\n" + pool[4] + " \n" + pool[5], "\n".join([pool[2]] * 30), sentence(500, 60), sentence(500, 60)]
    docs = documents(spark, texts)
    found = {r.doc_id: (r.text, r.removed_lines) for r in remove_repeated_lines(docs, 30).collect()}
    assert found == expected([tuple(r) for r in docs.collect()], 30)


def test_short_repeats_stay_and_columns_are_kept(spark):
    docs = documents(spark, ["thank you\n" + sentence(1), "thank you\n" + sentence(2)], odd=False)
    found = remove_repeated_lines(docs)
    assert found.columns == [*docs.columns, "removed_lines"]
    assert {r.text for r in found.collect()} == {r.text for r in docs.collect()}


def test_repeated_rows_are_one_document(spark):
    rows = [(sentence(1), 5, "a", "b")] * 3
    assert [r.text for r in remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()] == [sentence(1)] * 3
    assert remove_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_columns_may_have_any_name(spark):
    rows = [(sentence(1), i, "k", i, "r", 7) for i in range(2)]
    docs = spark.createDataFrame(rows, "text string, doc_id long, key string, `a.b` long, runs string, removed_lines int")
    found = remove_repeated_lines(docs)
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect())) == [("", 1, "k", 1, "r", 1), (sentence(1), 0, "k", 0, "r", 0)]
