"""Alerts for abandoned carts against a replay of the log, for any split and after restarts."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfwise.plans.streams import abandoned_cart_stream
from shelfwise.streaming.abandoned import AbandonedCartStream
from shelfwise.tables import CART_EVENTS, read_table
from tests.cart_replay import valid_rows
from tests.test_streams import late_count, not_late, split_log

LATE, IDLE, TTL = timedelta(hours=12), timedelta(days=1), timedelta(days=7)


def replayed_alerts(rows):
    """``(event_id, user_id, idle_since, product_ids, quantity)`` of every alert due by the end of the log."""
    top, users, out = max(r["ts"] for r in rows), {}, []
    for r in sorted(valid_rows(not_late(rows, LATE)), key=lambda r: (r["ts"], r["event_id"])):
        users.setdefault(r["user_id"], []).append(r)
    for user, events in users.items():
        cart = {}
        for i, e in enumerate(events):
            if i and e["ts"] - events[i - 1]["ts"] >= TTL:
                cart = {}
            if e["action"] == "add":
                cart[e["product_id"]] = cart.get(e["product_id"], 0) + 1
            elif e["action"] == "remove":
                cart.pop(e["product_id"], None)
            elif e["action"] == "checkout":
                cart = {}
            left_alone = i + 1 == len(events) or events[i + 1]["ts"] - e["ts"] >= IDLE
            if cart and left_alone and e["ts"] + IDLE + LATE <= top:
                out.append((e["event_id"], user, e["ts"], sorted(cart), sum(cart.values())))
    return sorted(out)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def log(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    rows = [r.asDict() for r in read_table(spark, base, "cart_events").collect()]
    return base, rows, replayed_alerts(rows)


def test_alerts_of_the_whole_log(spark, log):
    base, _, want = log
    assert want and rows_of(abandoned_cart_stream(spark, base)) == want


def test_alerts_of_a_split_and_restarted_stream(spark, log):
    base, rows, want = log
    folder, out = split_log(os.path.join(base, "cart_events.parquet"), 5), tempfile.mkdtemp(prefix="shelfwise-out-")
    stream = AbandonedCartStream(spark, folder, out)
    stream.run_available(stop_after_batches=3)
    early = rows_of(stream.alerts())
    assert early and set(map(str, early)) < set(map(str, want))
    stream = AbandonedCartStream(spark, folder, out)
    stream.run_available()
    assert rows_of(stream.alerts()) == want
    assert stream.dropped_late() == late_count(rows, LATE)


def test_alerts_fall_due_to_the_second(spark, tmp_path):
    # Made-up log, one event a batch: pauses of exactly a day, and of a second less.
    at = lambda hour, second=0: datetime(2024, 1, 1, 20) + timedelta(hours=hour, seconds=second)
    rows = [
        (1, at(0), 1, "add", 5),
        (2, at(0), 2, "add", 5),
        (3, at(24), 1, "touch", None),
        (4, at(24, -1), 2, "add", 6),
        (5, at(36, -1), 3, "checkout", None),
        (6, at(36), 3, "touch", None),
        (7, at(60), 3, "touch", None),
    ]
    types = [pa.int64(), pa.timestamp("us", "UTC"), pa.int64(), pa.string(), pa.int64()]
    columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
    pq.write_table(pa.table(columns, CART_EVENTS.names), tmp_path / "log.parquet")
    folder, due = split_log(str(tmp_path / "log.parquet"), len(rows)), []
    for _ in rows:
        stream = AbandonedCartStream(spark, folder, str(tmp_path / "out"))
        stream.run_available(stop_after_batches=1)
        due.append([r["event_id"] for r in stream.alerts().orderBy("event_id").collect()])
    assert due == [[], [], [], [], [], [1], [1, 3, 4]]
