"""Cart outcomes against a replay of the log, one event at a time."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timedelta

import pytest

from shelfwise.operators.cart_outcomes import cart_outcomes
from shelfwise.plans.carts import cart_outcomes_job, cart_state, orders_from_cart_events
from shelfwise.tables import CART_EVENTS, read_table

TTL = timedelta(days=7)


def replayed_outcomes(rows, products):
    """Every cart of the log: ``{start_event_id: (user, start, end, outcome, products, quantity)}``."""
    as_of = max((r["ts"] for r in rows), default=None)
    valid = {
        r["event_id"]: r
        for r in rows
        if r["user_id"] is not None
        and r["action"] in ("add", "remove", "checkout", "touch")
        and (r["product_id"] is not None or r["action"] in ("checkout", "touch"))
    }
    carts, begun, last, out = {}, {}, {}, {}

    def end(user, at, outcome):
        cart = carts.pop(user, None)
        if cart:
            out[begun[user][0]] = (user, begun[user][1], at, outcome, sorted(cart), sum(cart.values()))

    for r in sorted(valid.values(), key=lambda r: (r["ts"], r["event_id"])):
        user, cart = r["user_id"], carts.get(r["user_id"], {})
        if user in last and r["ts"] - last[user] >= TTL:
            end(user, last[user] + TTL, "expired")
            cart = {}
        last[user] = r["ts"]
        if r["action"] == "add":
            if not cart:
                begun[user] = (r["event_id"], r["ts"])
            carts[user] = cart | {r["product_id"]: cart.get(r["product_id"], 0) + 1}
        elif r["action"] == "remove" and r["product_id"] in cart:
            if len(cart) == 1:
                end(user, r["ts"], "emptied")
            else:
                del cart[r["product_id"]]
        elif r["action"] == "checkout":
            end(user, r["ts"], "bought" if set(cart) <= products else "rejected")
    for user in list(carts):
        expired = last[user] + TTL <= as_of
        end(user, last[user] + TTL if expired else None, "expired" if expired else "open")
    return out


def outcomes_of(df):
    got = [tuple(r) for r in df.collect()]
    assert len({r[0] for r in got}) == len(got)
    return {r[0]: r[1:] for r in got}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_outcomes_equal_the_replay(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    rows = [r.asDict() for r in read_table(spark, base, "cart_events").collect()]
    products = {r["product_id"] for r in read_table(spark, base, "products").collect()}
    want = replayed_outcomes(rows, products)
    assert len(Counter(r[3] for r in want.values())) >= 4
    assert outcomes_of(cart_outcomes_job(spark, base)) == want


def test_bought_and_open_carts_match_orders_and_carts(spark, small_dir):
    got = cart_outcomes_job(spark, small_dir).collect()
    orders = orders_from_cart_events(spark, small_dir).groupBy("user_id", "event_id").agg({"quantity": "sum"}).collect()
    assert sorted((r[0], r[2]) for r in orders) == sorted((r["user_id"], r["quantity"]) for r in got if r["outcome"] == "bought")
    lines = {(r["user_id"], r["product_id"]) for r in cart_state(spark, small_dir).collect()}
    assert lines == {(r["user_id"], p) for r in got if r["outcome"] == "open" for p in r["product_ids"]}


def test_odd_carts(spark):
    # Made-up log: a cart emptied and begun again at once, an expiry at the very moment of an event.
    at = lambda day, second=0: datetime(2024, 1, 1) + timedelta(days=day, seconds=second)
    rows = [
        (1, at(0), 1, "remove", 5),
        (2, at(0), 1, "add", 5),
        (3, at(0), 1, "add", 5),
        (4, at(0), 1, "remove", 5),
        (5, at(0), 1, "add", 6),
        (6, at(1), 1, "add", 7),
        (7, at(1), 1, "remove", 6),
        (8, at(8), 1, "add", 99),
        (9, at(9), 1, "checkout", None),
        (9, at(9), 1, "checkout", None),
        (10, at(9), 1, "checkout", None),
        (11, at(9, 1), 2, "add", 7),
    ]
    products = spark.createDataFrame([(5,), (6,), (7,)], "product_id bigint")
    log = spark.createDataFrame(rows, CART_EVENTS)
    assert outcomes_of(cart_outcomes(log, products)) == {
        2: (1, at(0), at(0), "emptied", [5], 2),
        5: (1, at(0), at(8), "expired", [7], 1),
        8: (1, at(8), at(9), "rejected", [99], 1),
        11: (2, at(9, 1), None, "open", [7], 1),
    }
    assert outcomes_of(cart_outcomes(log.limit(0), products)) == {}
