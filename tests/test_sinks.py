"""Round trips of the CSV, JSON and bulk-index writers with odd values."""

from __future__ import annotations

import datetime as dt
import json

from quarry.sources.csv import read_csv_by_header, write_csv
from quarry.sources.documents import read_json_document, write_json_document
from quarry.sources.search import bulk_documents, write_bulk

ODD = ["  lead", "trail\t", "　ideo　", 'say "hi"', "a,b", "line\nbreak", "NA", "", None, "Ünïcode 店", "null"]


def test_csv_roundtrip_keeps_text_and_nulls_tokens(spark, scratch_dir):
    rows = [(i, v, dt.date(2023, 1, 1)) for i, v in enumerate(ODD)]
    df = spark.createDataFrame(rows, "id bigint, text string, d date").repartition(3)
    write_csv(df.select("d", "text", "id"), f"{scratch_dir}/csv")
    back = read_csv_by_header(spark, f"{scratch_dir}/csv", "id bigint, text string, d date")
    got = {r["id"]: r["text"] for r in back.collect()}
    want = {i: (None if v in ("NA", "", "null", None) else v) for i, v in enumerate(ODD)}
    assert got == want


def test_json_document_roundtrip_keeps_nulls(spark, scratch_dir):
    df = spark.sql(
        "SELECT map('a', map('x', 1.5D, 'y', CAST(NULL AS DOUBLE))) AS m, "
        "named_struct('n', CAST(NULL AS BIGINT), 's', 'ok') AS st"
    )
    write_json_document(df, f"{scratch_dir}/doc")
    text = spark.read.text(f"{scratch_dir}/doc").first()[0]
    assert '"n":null' in text
    back = read_json_document(spark, f"{scratch_dir}/doc", df.schema)
    assert back.first() == df.first()


def test_bulk_lines_pair_action_and_document(spark, scratch_dir):
    df = spark.createDataFrame([("id1", "Zoë \"q\"", True, 2001), ("id2", None, False, 0)],
                               "show_id string, title string, in_x boolean, release_year int")
    docs = bulk_documents(df, "show_id", "titles")
    write_bulk(docs, f"{scratch_dir}/bulk")
    lines = [r[0] for r in spark.read.text(f"{scratch_dir}/bulk").collect()]
    pairs = {json.loads(a)["index"]["_id"]: json.loads(d) for a, d in zip(lines[::2], lines[1::2])}
    assert pairs["id1"] == {"show_id": "id1", "title": 'Zoë "q"', "in_x": True, "release_year": 2001}
    assert pairs["id2"]["title"] is None
