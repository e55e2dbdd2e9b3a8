"""Cart cookies: parsing, details and checkout against Python's json module."""

from __future__ import annotations

import json
import re

import pytest
from shelfwise.plans import carts as PC
from shelfwise.plans import shop as PSh
from shelfwise.plans.recommend import CART_ITEMS_SQL
from shelfwise.sources.batches import BatchTables
from shelfwise.tables import TYPED_SHOP_ORDERS, read_table
from tests.conftest import assert_same_rows

WHOLE = re.compile(r"^[0-9]+$")


def pairs_of(cart):
    """(position, key, value) of a JSON object in text order; [] when not an object."""
    if cart is None or not cart.lstrip().startswith("{"):
        return []
    try:
        pairs = json.loads(cart, object_pairs_hook=lambda p: p)
    except ValueError:
        return []
    return [(i, k, v) for i, (k, v) in enumerate(pairs)]


def exploded(rows):
    out = set()
    for user, cart in rows:
        for pos, key, value in pairs_of(cart):
            k = key.strip(" ")
            if WHOLE.match(k):
                q = value if type(value) is int else None
                out.add((user, pos, int(k), q))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_explode_carts_matches_json_module(spark, folder):
    rows = [(r.user_id, r.cart) for r in read_table(spark, folder, "cart_cookies").collect()]
    got = {tuple(r) for r in PSh.explode_carts(spark, folder).collect()}
    assert got == exploded(rows)


def expected_checkout(rows, product_ids, max_order_id):
    accepted, lines = [], []
    for user, cart in sorted(rows):
        pairs = pairs_of(cart)
        if not pairs:
            continue
        keys = [k.strip(" ") for _, k, _ in pairs]
        if not all(WHOLE.match(k) for k in keys):
            continue
        ids = [int(k) for k in keys]
        if len(set(ids)) < len(ids) or not all(i in product_ids for i in ids):
            continue
        accepted.append((user, ids))
    for rank, (user, ids) in enumerate(accepted, start=1):
        for pos, pid in enumerate(ids):
            lines.append((max_order_id + rank, user, pid, pos, False))
    return sorted(lines)


def test_checkout_matches_json_module(spark, folder):
    products = read_table(spark, folder, "products")
    ids = {r.product_id for r in products.select("product_id").collect()}
    orders = read_table(spark, folder, "shop_orders")
    max_id = orders.agg({"order_id": "max"}).first()[0]
    rows = [(r.user_id, r.cart) for r in read_table(spark, folder, "cart_cookies").collect()]
    got = sorted(tuple(r) for r in PC.checkout_carts(spark, folder).collect())
    assert got == expected_checkout(rows, ids, max_id)


def test_checkout_retry_appends_nothing_twice(spark, sf_dir, tmp_path):
    t = {n: read_table(spark, sf_dir, n) for n in ("cart_cookies", "products", "shop_orders")}
    first = PC.checkout_carts_into(spark, t["cart_cookies"], t["products"], t["shop_orders"], str(tmp_path))
    again = PC.checkout_carts_into(spark, t["cart_cookies"], t["products"], t["shop_orders"], str(tmp_path))
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    appended = spark.read.parquet(str(tmp_path / "order_lines"))
    assert appended.count() == first.count()
    orders = spark.read.parquet(str(tmp_path / "shop_orders"))
    assert orders.count() == first.select("order_id").distinct().count()
    assert {r.eval_set for r in orders.select("eval_set").distinct().collect()} == {"prod"}


#: Made-up carts for two checkouts of a small shop, whose last order is 90.
MONDAY = [(1, '{"5": 1, "6": 2}'), (2, '{"6": 1}'), (3, '{"7": 1}')]
TUESDAY = [(1, '{"5": 4}'), (4, '{"6": 1, "5": 1}')]


@pytest.fixture
def small_shop(spark):
    products = spark.createDataFrame([(5,), (6,)], "product_id bigint")
    orders = spark.createDataFrame([(90,)], "order_id bigint")
    cookies = lambda rows: spark.createDataFrame(rows, "user_id bigint, cart string")
    return products, orders, cookies


def appended_orders(spark, folder):
    rows = BatchTables(spark, folder).read("shop_orders", TYPED_SHOP_ORDERS).collect()
    return sorted((r.order_id, r.user_id) for r in rows)


def test_checkouts_share_no_order_id(spark, small_shop, tmp_path):
    products, orders, cookies = small_shop
    for rows in (MONDAY, TUESDAY):
        PC.checkout_carts_into(spark, cookies(rows), products, orders, str(tmp_path))
    assert appended_orders(spark, str(tmp_path)) == [(91, 1), (92, 2), (93, 1), (94, 4)]
    rejected = BatchTables(spark, str(tmp_path)).read("rejected_carts", "user_id bigint, reason string")
    assert [tuple(r) for r in rejected.collect()] == [(3, "unknown_product")]


def test_retry_with_appended_orders_in_the_shop_adds_nothing(spark, small_shop, tmp_path):
    products, orders, cookies = small_shop
    first = PC.checkout_carts_into(spark, cookies(MONDAY), products, orders, str(tmp_path))
    later = orders.union(first.select("order_id"))
    again = PC.checkout_carts_into(spark, cookies(MONDAY), products, later, str(tmp_path))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))
    assert appended_orders(spark, str(tmp_path)) == [(91, 1), (92, 2)]


@pytest.mark.parametrize("step", ["order_lines", "commit"])
def test_checkout_after_a_failed_write(spark, small_shop, tmp_path, monkeypatch, step):
    products, orders, cookies = small_shop
    write = BatchTables.write

    def fail(tables, attempt, name, rows):
        if name == step:
            raise OSError("storage is full")
        write(tables, attempt, name, rows)

    def fail_last(tables, batch, attempt):
        raise OSError("storage is full")

    with monkeypatch.context() as broken:
        broken.setattr(BatchTables, "write", fail)
        if step == "commit":
            broken.setattr(BatchTables, "commit", fail_last)
        with pytest.raises(OSError):
            PC.checkout_carts_into(spark, cookies(MONDAY), products, orders, str(tmp_path))
    assert appended_orders(spark, str(tmp_path)) == []
    lines = PC.checkout_carts_into(spark, cookies(MONDAY), products, orders, str(tmp_path))
    assert lines.count() == 3
    assert appended_orders(spark, str(tmp_path)) == [(91, 1), (92, 2)]


CART_DETAILS_SQL = f"""
SELECT DISTINCT user_id, product_id, product_name, aisle_id, department
FROM ({CART_ITEMS_SQL}) JOIN products USING (product_id) JOIN departments USING (department_id)"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cart_details_of_every_cart(spark, data_root, folder):
    details = PSh.cart_details(spark, f"{data_root}/{folder}")
    assert not details.isEmpty()
    assert_same_rows(details, f"{data_root}/{folder}", CART_DETAILS_SQL)
