"""Purchase paths, taste vectors and the sales cube."""

from __future__ import annotations

import random
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.operators import sales_cube as cube
from shelfwise.operators.paths import purchase_paths
from shelfwise.operators.tastes import taste_recommendations
from shelfwise.plans import segments as plans
from shelfwise.plans.recommend import taste_recommendations_job
from shelfwise.tables import ShopTables
from tests.conftest import run_duckdb

FACTS = "user_id bigint, product_id bigint, order_number int"


def followed_paths(rows, min_support):
    """Every path by trying all orders of all products."""
    starts = {}
    for user, product, number in rows:
        mine = starts.setdefault(user, {})
        mine[product] = min(number, mine.get(product, number))

    def followers(path):
        times = [[s.get(p) for p in path] for s in starts.values()]
        return sum(None not in t and all(a < b for a, b in zip(t, t[1:])) for t in times)

    products, out = {r[1] for r in rows}, {}
    for length in range(2, len(products) + 1):
        for path in permutations(products, length):
            n = followers(path)
            if n and n / len(starts) >= min_support:
                out[path] = (n, n / len(starts), n / followers(path[:-1]))
    return out


@pytest.mark.parametrize("seed,min_support", [(1, 0.05), (2, 0.2), (3, 0.4)])
def test_paths_equal_all_orders_tried(spark, seed, min_support):
    pick = random.Random(seed)
    rows = [(u, p, pick.randint(1, 6)) for u in range(20) for p in range(6) for _ in range(2) if pick.random() < 0.5]
    got = purchase_paths(spark.createDataFrame(rows, FACTS), min_support).collect()
    assert {tuple(r["path"]): (r["customers"], r["support"], r["confidence"]) for r in got} == followed_paths(rows, min_support)
    assert len({tuple(r["path"]) for r in got}) == len(got) > 0


def test_no_paths(spark):
    assert purchase_paths(spark.createDataFrame([], FACTS), 0.05).count() == 0
    together = spark.createDataFrame([(1, 1, 1), (1, 2, 1)], FACTS)
    assert purchase_paths(together, 0.05).count() == 0


# ---------------------------------------------------------------- tastes


def best_vectors(fixed, weights, bought):
    """The least-squares vectors of the rows of ``weights``, given those of its columns."""
    out = []
    for w, b in zip(weights, bought):
        held = 0.1 * b.sum() * np.eye(fixed.shape[1])
        out.append(np.linalg.solve((fixed * w[:, None]).T @ fixed + held, fixed.T @ (w * b)))
    return np.array(out)


def test_taste_vectors_fit_the_purchases(spark, small_dir):
    t = ShopTables(spark, small_dir)
    rows = taste_recommendations_job(spark, small_dir).collect()
    users = {r["id"]: r for r in rows if r["kind"] == "customer"}
    products = sorted(r["id"] for r in rows if r["kind"] == "product")
    place = {p: i for i, p in enumerate(products)}
    counts = np.zeros((len(users), len(products)))
    row_of = {u: i for i, u in enumerate(users)}
    facts = plans._facts(t).join(t.products, "product_id", "left_semi").groupBy("user_id", "product_id").count()
    for u, p, n in facts.collect():
        counts[row_of[u], place[p]] = n
    bought, weights = (counts > 0).astype(float), 1 + counts
    mine = np.array([users[u]["vector"] for u in users])
    vectors = {r["id"]: r["vector"] for r in rows if r["kind"] == "product"}
    theirs = np.array([vectors[p] for p in products])

    def loss(a, b):
        held = (a**2).sum(axis=1) @ bought.sum(axis=1) + (b**2).sum(axis=1) @ bought.sum(axis=0)
        return (weights * (bought - a @ b.T) ** 2).sum() + 0.1 * held

    now = loss(mine, theirs)
    assert now <= 0.85 * (weights * bought).sum()
    assert now - loss(best_vectors(theirs, weights, bought), theirs) <= 0.002 * now
    assert now - loss(mine, best_vectors(mine, weights.T, bought.T)) <= 0.002 * now
    scores = mine @ theirs.T
    for u, i in row_of.items():
        picks = [place[p] for p in users[u]["recommended"]]
        unseen = np.flatnonzero(bought[i] == 0)
        assert len(set(picks)) == 20 and set(picks) <= set(unseen)
        assert np.allclose(scores[i, picks], np.sort(scores[i, unseen])[::-1][:20], atol=1e-5)


def test_tastes_of_few_products(spark):
    schema = "order_id bigint, user_id bigint, product_id bigint"
    wide = 1 << 40  # ids beyond 32 bits
    facts = spark.createDataFrame([(1, wide, wide), (1, wide, 7), (2, 5, 7)], schema)
    rows = {(r["kind"], r["id"]): r["recommended"] for r in taste_recommendations(facts, 20, seed=1, steps=2).collect()}
    assert rows == {("customer", wide): [], ("customer", 5): [wide], ("product", 7): None, ("product", wide): None}
    assert taste_recommendations(facts.limit(0), 20, seed=1).count() == 0


# ---------------------------------------------------------------- sales cube


def compare_cubes(got, want):
    got = {tuple(r)[:4]: tuple(r)[4:] for r in got}
    want = {r[:4]: r[4:] for r in want}
    assert got.keys() == want.keys() and want
    for key, (*exact, customers) in want.items():
        assert list(got[key][:3]) == exact, key
        assert abs(got[key][3] - customers) <= max(2, 0.05 * customers), key


def test_sales_cube_and_later_orders(spark, small_dir):
    want = run_duckdb(small_dir, plans.SALES_CUBE_SQL)[1]
    compare_cubes(plans.sales_cube_job(spark, small_dir).collect(), want)
    t = ShopTables(spark, small_dir)
    facts = plans.sales_facts(t.order_lines, t.shop_orders, t.products, plans.user_segments(t))
    early, late = [cube.cube_cells(facts.where(F.col("order_id") % 2 == part)) for part in (0, 1)]
    compare_cubes(cube.sales_cube(cube.merge_cells(early, late)).collect(), want)


def test_orders_added_to_the_stored_cube(spark, small_dir):
    t = ShopTables(spark, small_dir)
    before = plans.sales_cube_job(spark, small_dir).where("coalesce(cluster, department_id, order_dow, order_hour_of_day) IS NULL").first()
    row = (-1, -1, 1, True, 3, None, 19, 0)
    names = "order_id bigint, user_id bigint, product_id bigint, reordered boolean, order_dow int, order_hour_of_day int, department_id bigint, cluster int"
    after = plans.add_to_sales_cube(spark, small_dir, t.spark.createDataFrame([row], names))
    total = after.where("coalesce(cluster, department_id, order_dow, order_hour_of_day) IS NULL").first()
    assert [total[c] - before[c] for c in ("lines", "reorders", "orders")] == [1, 1, 1]


def test_customers_of_large_groups(spark):
    facts = spark.range(200_000).selectExpr(
        "id AS order_id", "id % 60000 AS user_id", "true AS reordered", "0 AS cluster", "id % 3 AS department_id", "0 AS order_dow", "1 AS order_hour_of_day"
    )
    total = cube.sales_cube(cube.cube_cells(facts)).where("department_id IS NULL AND cluster IS NULL").first()
    assert total["orders"] == 200_000 and abs(total["customers"] - 60_000) < 3_000
