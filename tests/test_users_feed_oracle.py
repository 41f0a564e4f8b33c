"""User and feed jobs against reference SQL, and round trips of their written outputs."""

from __future__ import annotations

import csv
import io

import pytest

from quarry.plans import feed, users
from tests.compare import assert_same, duck


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_user_ingestion_matches_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_same(users.user_ingestion_job(spark, d), duck(d), users.USER_INGESTION_JOB_SQL, ["fetch_id"])


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_user_rejects_match_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_same(
        users.user_payload_rejects(spark, d), duck(d), users.USER_PAYLOAD_REJECTS_SQL, ["fetch_id"]
    )


def test_accepted_and_rejected_cover_all_fetches(spark, odd_dir):
    accepted = {r[0] for r in users.user_ingestion_job(spark, odd_dir).select("fetch_id").collect()}
    rejected = {r[0] for r in users.user_payload_rejects(spark, odd_dir).select("fetch_id").collect()}
    payloads = users.payloads(spark, odd_dir).select("fetch_id").distinct().collect()
    assert not accepted & rejected
    assert accepted | rejected == {r[0] for r in payloads}


def test_users_csv_lines_parse_back(spark, sf001):
    lines = {r["fetch_id"]: r["line"] for r in users.users_csv_export(spark, sf001).collect()}
    rows = {r["fetch_id"]: r for r in users.user_ingestion_job(spark, sf001).collect()}
    assert lines.keys() == rows.keys()
    for fid, line in lines.items():
        parsed = next(csv.reader(io.StringIO(line)))
        assert parsed == [rows[fid][c] for c in users.users.USER_COLUMNS]


def test_feed_append_holds_every_row(spark, odd_dir):
    assert_same(feed.feed_append(spark, odd_dir), duck(odd_dir), feed.FEED_APPEND_SQL)
