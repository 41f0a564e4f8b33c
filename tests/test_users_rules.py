"""User payload classification on made-up API responses with odd shapes."""

from __future__ import annotations

import datetime as dt
import json

from quarry.operators.users import classify_payloads, users_csv_lines
from quarry.sources.tables import USER_PAYLOADS_SCHEMA

# Made-up users for the test; not real people or credentials.
USER = {
    "name": {"title": "Mx", "first": "Zoë, \"Z\"", "last": "O'Brien"},
    "location": {"country": "Ísland"},
    "login": {"username": "zo1", "password": "pw,1"},
    "email": "zo@example.test",
}
AT = dt.datetime(2023, 1, 1)


def _body(users, escape=False):
    return json.dumps({"results": users, "info": {}}, ensure_ascii=escape)


def test_reasons_and_values(spark):
    missing = {k: v for k, v in USER.items() if k != "email"}
    null_country = dict(USER, location={"country": None})
    rows = [
        (1, AT, 200, _body([USER])),
        (2, AT, 200, _body([USER], escape=True)),
        (3, AT, 500, _body([USER])),
        (4, AT, 200, _body([USER])[:40]),  # a body cut off mid-text, made up for the test
        (5, AT, 200, _body([])),
        (6, AT, 200, _body([missing])),
        (7, AT, 200, _body([null_country])),
        (8, AT, 200, '{"info": {}}'),
        (9, AT, 200, _body([USER, missing])),
        (9, AT, 200, _body([USER, missing])),
        (10, AT, 429, ""),
    ]
    got = {r["fetch_id"]: r for r in classify_payloads(spark.createDataFrame(rows, USER_PAYLOADS_SCHEMA)).collect()}
    assert len(got) == 10
    reasons = {k: v["reason"] for k, v in got.items()}
    assert reasons == {1: None, 2: None, 3: "status", 4: "unparseable", 5: "no_results",
                       6: "missing_field", 7: "missing_field", 8: "no_results", 9: None, 10: "status"}
    for fid in (1, 2, 9):
        r = got[fid]
        assert (r["firstname"], r["lastname"], r["country"], r["email"]) == (
            'Zoë, "Z"', "O'Brien", "Ísland", "zo@example.test")


def test_csv_lines_quote_only_when_needed(spark):
    rows = [(1, AT, 200, _body([USER]))]
    users = classify_payloads(spark.createDataFrame(rows, USER_PAYLOADS_SCHEMA)).drop("status_code", "reason")
    line = users_csv_lines(users).first()["line"]
    assert line == '"Zoë, ""Z""",O\'Brien,Ísland,zo1,"pw,1",zo@example.test'
