"""Checkouts added to the order history, against a replay in Python."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest

from shelfwise.operators.online_orders import online_orders
from shelfwise.plans.carts import online_orders_load_job
from shelfwise.session import output_root
from shelfwise.sources import model_store
from shelfwise.tables import CART_EVENTS, ORDER_LINES, SHOP_ORDERS, read_table
from tests.cart_replay import replay


def replayed_orders(events, products, orders, lines):
    """The added lines, from one checkout to the next."""
    made, time_of = {}, {e["event_id"]: e["ts"] for e in events}
    for event, user, product, _, position in replay(events, products)[1]:
        made.setdefault((event, user), []).append((product, position))
    last_id = max([r["order_id"] for r in [*orders, *lines]], default=0)
    ids = {event: last_id + i + 1 for i, (event, _) in enumerate(sorted(made))}
    user_of = {o["order_id"]: o["user_id"] for o in orders}
    number, bought, before, out = {}, set(), {}, []
    for o in orders:
        number[o["user_id"]] = max(o["order_number"], number.get(o["user_id"], 0))
    bought = {(user_of[r["order_id"]], r["product_id"]) for r in lines if r["order_id"] in user_of}
    for event, user in sorted(made, key=lambda k: (time_of[k[0]], k[0])):
        at = time_of[event]
        number[user] = number.get(user, 0) + 1
        gap = min((at - before[user]).days, 30) if user in before else None
        before[user] = at
        for product, position in made[event, user]:
            again = (user, product) in bought
            out.append((ids[event], product, user, "prod", number[user], at.isoweekday() % 7, at.hour, gap, position, again))
        bought |= {(user, product) for product, _ in made[event, user]}
    return sorted(out, key=str)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_equals_the_replay_and_adds_nothing_twice(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    names = ["cart_events", "products", "shop_orders", "order_lines"]
    events, products, orders, lines = [[r.asDict() for r in read_table(spark, base, name).collect()] for name in names]
    want = replayed_orders(events, {p["product_id"] for p in products}, orders, lines)
    assert want and rows_of(online_orders_load_job(spark, base)) == want
    assert rows_of(online_orders_load_job(spark, base)) == want
    store = f"{output_root(spark)}/order_history"
    stored = {name: model_store.current_version(spark, store, name) for name in ("shop_orders", "order_lines")}
    assert stored["shop_orders"].count() == len(orders) + len({r[0] for r in want})
    assert stored["order_lines"].count() == len(lines) + len(want)
    assert stored["order_lines"].where("eval_set = 'prod'").join(stored["shop_orders"], "order_id").count() == len(want)


def test_orders_of_one_user(spark):
    # Made-up log: two checkouts at one moment, a third 40 days later; copies of an event.
    at = lambda day: datetime(2024, 3, 3, 23, 30) + timedelta(days=day)
    events = [
        (1, at(0), 1, "add", 5),
        (2, at(0), 1, "checkout", None),
        (3, at(0), 1, "add", 5),
        (4, at(0), 1, "checkout", None),
        (4, at(0), 1, "checkout", None),
        (5, at(40), 1, "add", 6),
        (6, at(40), 1, "add", 7),
        (7, at(40), 1, "checkout", None),
    ]
    log = spark.createDataFrame(events, CART_EVENTS)
    products = spark.createDataFrame([(5,), (6,), (7,)], "product_id bigint")
    orders = spark.createDataFrame([(90, 1, "prior", 3, 0, 0, None)], SHOP_ORDERS)
    lines = spark.createDataFrame([(90, 7, 1, False, "prior"), (95, 6, 1, False, "prior")], ORDER_LINES)
    assert rows_of(online_orders(log, products, orders, lines)) == [
        (96, 5, 1, "prod", 4, 0, 23, None, 0, False),
        (97, 5, 1, "prod", 5, 0, 23, 0, 0, True),
        (98, 6, 1, "prod", 6, 5, 23, 30, 0, False),
        (98, 7, 1, "prod", 6, 5, 23, 30, 1, True),
    ]
    assert online_orders(log.limit(0), products, orders, lines).count() == 0
