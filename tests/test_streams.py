"""Streams over small hand-landed files: equal to the batch result across stops and restarts."""

from __future__ import annotations

import datetime as dt
import json
import random

from quarry.operators.cleaning import clean_transactions
from quarry.operators.users import flatten_users
from quarry.plans.feed import append_feed, read_feed
from quarry.sources.tables import FEED_SCHEMA, TRANSACTION_SCHEMA, USER_PAYLOADS_SCHEMA
from quarry.streaming.daily import live_daily_stream, read_live_daily
from quarry.streaming.feed import consume_feed
from quarry.streaming.transactions import clean_transactions_stream, read_cleaned
from quarry.streaming.users import ingest_users_stream


def _transactions(n: int) -> list[tuple]:
    rng = random.Random(11)
    rows = []
    for i in range(n):
        merchant = None if i < 3 or rng.random() < 0.4 else rng.choice(["Acme", " ", "Café"])
        rows.append((i, f"TXN_{i}", rng.choice(["C1", "C2", None]), rng.choice([dt.date(2023, 1, 1), None]),
                     rng.choice([1.0, 2.5, None]), "purchase", merchant, dt.datetime(2023, 1, 1)))
    return rows


def test_cleaning_stream_equals_batch_across_restarts(spark, scratch_dir):
    rows = _transactions(120)
    landing = f"{scratch_dir}/landing"
    for part, (a, b) in enumerate([(0, 30), (30, 60), (60, 90), (90, 120)]):
        spark.createDataFrame(rows[a:b], TRANSACTION_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        if part in (1, 3):
            clean_transactions_stream(spark, landing, f"{scratch_dir}/cleaned", f"{scratch_dir}/state", 1)
    got = sorted(map(tuple, read_cleaned(spark, f"{scratch_dir}/cleaned").collect()))
    want = sorted(map(tuple, clean_transactions(spark.createDataFrame(rows, TRANSACTION_SCHEMA)).collect()))
    assert got == want


def test_user_stream_passes_each_fetch_once(spark, scratch_dir):
    # Made-up users for the test; not real people.
    def body(i):
        user = {"name": {"first": f"F{i}", "last": "L"}, "location": {"country": "X"},
                "login": {"username": f"u{i}", "password": "p"}, "email": f"u{i}@example.test"}
        return json.dumps({"results": [user]})

    at = dt.datetime(2023, 1, 1)
    first = [(i, at, 200, body(i)) for i in range(10)] + [(10, at, 500, "")]
    second = [(3, at, 200, body(3)), (11, at, 200, body(11))]
    landing = f"{scratch_dir}/landing"
    for batch in (first, second):
        spark.createDataFrame(batch, USER_PAYLOADS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        ingest_users_stream(spark, landing, f"{scratch_dir}/users", f"{scratch_dir}/checkpoint")
    got = sorted(map(tuple, spark.read.parquet(f"{scratch_dir}/users").collect()))
    want = sorted(map(tuple, flatten_users(spark.createDataFrame(first + second, USER_PAYLOADS_SCHEMA)).collect()))
    assert got == want and len(got) == 11


def test_feed_stream_holds_every_row_once(spark, scratch_dir):
    at = dt.datetime(2023, 1, 1)
    rows = [(i, i // 5, at, "producer-main", None if i == 7 else "producer update") for i in range(30)]
    rows.append(rows[4])
    feed, sink = f"{scratch_dir}/feed", f"{scratch_dir}/sink"
    updates = spark.createDataFrame(rows, FEED_SCHEMA)
    append_feed(updates.filter("batch_id < 3"), feed)
    consume_feed(spark, feed, sink, f"{scratch_dir}/checkpoint", 2)
    append_feed(updates.filter("batch_id >= 3"), feed)
    consume_feed(spark, feed, sink, f"{scratch_dir}/checkpoint", 2)
    assert sorted(map(tuple, read_feed(spark, sink).collect())) == sorted(rows)


def test_live_table_follows_every_batch_and_restart(spark, scratch_dir):
    """Late rows, repeats in later files and a stop after every file."""
    at, day = dt.datetime(2023, 1, 1), dt.date(2023, 1, 1)
    rng = random.Random(8)
    landing, table = f"{scratch_dir}/landing", f"{scratch_dir}/table"
    seen = []
    for part in range(4):
        rows = []
        for i in range(40):
            date = day + dt.timedelta(rng.randint(0, part)) if rng.random() > 0.1 else None
            amount, customer = rng.choice([None, 1.1, 2.2]), rng.choice(["a", "b", "c", None])
            arrival = at + dt.timedelta(hours=part * 40 + i)
            rows.append((part * 40 + i, f"t{i}", customer, date, amount, "purchase", None, arrival))
        spark.createDataFrame(rows, TRANSACTION_SCHEMA).write.mode("append").parquet(landing)
        live_daily_stream(spark, landing, table, f"{scratch_dir}/checkpoint", 3)
        seen += rows
        wanted = []
        for d in sorted({r[3] for r in seen if r[3]}):
            own = {(r[2], r[4]) for r in seen if r[3] == d}
            amounts = [a for _, a in own if a is not None]
            last = max(r[7] for r in seen if r[3] == d)
            wanted.append((d, round(sum(amounts), 2), len(amounts), len({c for c, _ in own} - {None}), last))
        assert sorted(map(tuple, read_live_daily(spark, table).collect())) == wanted
