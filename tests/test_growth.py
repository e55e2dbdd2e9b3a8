"""Work that must stay small per task, and passes that must stay few, as the shop's history grows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from shelfwise import tables
from shelfwise.operators import catalog, mining, pair_counts, ranking, reorders, tastes
from shelfwise.operators import cluster_choice as K
from shelfwise.operators import lines as L
from shelfwise.plans.recommend import multi_item_rules
from shelfwise.sources.files import write_json_records


def test_copies_for_a_join_by_item_are_not_broadcast_by_their_size_before_copying(spark):
    by_item = spark.range(1_000_000).where("id < 1000").selectExpr("id AS item").distinct().selectExpr("item", "item AS wanted")
    lines = spark.range(2_000_000).selectExpr("id AS order_id", "id % 5000 AS item")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100000")
    try:
        joined = L.join_by_item(lines, by_item, "order_id")
        assert len(joined.where("order_id < 10000").collect()) == 2000
        plan = joined.groupBy().count()
        assert plan.collect()[0][0] == 400_000
        assert "BroadcastHashJoin" not in plan._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_more_order_lines_are_dealt_into_more_parts(spark, monkeypatch):
    monkeypatch.setattr(tables, "LINES_PER_PART", 100)
    lines = spark.range(5000).selectExpr("id div 5 AS order_id", "id % 7 AS product_id")
    for dealt in (L.basket_items(lines), L.baskets(lines), tables.distinct_lines(lines)):
        assert dealt.rdd.getNumPartitions() == 50


def test_steps_near_borders_equal_steps_over_all_points(spark, monkeypatch):
    monkeypatch.setattr(K, "BORDER_POINTS", 300)
    x = np.random.default_rng(5).gamma(2, 1, (4000, 2))
    points = spark.createDataFrame(x.tolist(), "a double, b double")
    start = x[:4]
    passes, steps_at_once = [], K.steps_at_once
    monkeypatch.setattr(K, "steps_at_once", lambda *args: passes.append(1) or steps_at_once(*args))
    found = K.settle(points, {4: start, 1: x[:1]}, x[::4])
    steps, centers, before = 0, start, None
    while before is None or not np.allclose(centers, before, rtol=0, atol=1e-13):
        label = ((x[:, None] - centers[None]) ** 2).sum(axis=2).argmin(axis=1)
        steps, before, centers = steps + 1, centers, np.stack([x[label == j].mean(axis=0) for j in range(4)])
    assert np.allclose(found[4], centers) and np.allclose(found[1], x.mean(axis=0))
    assert len(passes) < steps


def test_passes_over_all_points_stay_few_as_points_grow(spark, monkeypatch):
    monkeypatch.setattr(K, "BORDER_POINTS", 300)
    monkeypatch.setattr(K, "SAMPLE_POINTS", 300)
    x = np.random.default_rng(5).gamma(2, 1, (40_000, 2))
    points = spark.createDataFrame(x.tolist(), "a double, b double").persist()
    passes, steps_at_once = [], K.steps_at_once
    monkeypatch.setattr(K, "steps_at_once", lambda rows, *args: passes.append(rows.count()) or steps_at_once(rows, *args))
    centers = K.fit_many(points, [6])[6]
    label = ((x[:, None] - centers[None]) ** 2).sum(axis=2).argmin(axis=1)
    assert np.allclose(centers, np.stack([x[label == j].mean(axis=0) for j in range(6)]))
    assert passes.count(40_000) <= 12
    points.unpersist()


def test_json_lines_are_stored_compressed(spark, tmp_path):
    records = spark.range(1000).selectExpr("id AS order_id", """'{"eval_set":"prior"}' AS record""")
    write_json_records(records, f"{tmp_path}/jsonl")
    written = list(tmp_path.glob("jsonl/part-*"))
    assert written and sum(p.stat().st_size for p in written) < 10_000
    assert spark.read.json(f"{tmp_path}/jsonl").where("eval_set = 'prior'").count() == 1000


def test_candidates_are_ranked_where_they_are_hashed(spark, monkeypatch):
    plans, stored = [], ranking.stored
    monkeypatch.setattr(ranking, "stored", lambda df, purpose: plans.append(df._jdf.queryExecution().executedPlan().toString()) or stored(df, purpose))
    requests = spark.range(300).selectExpr("id AS visit_id", "1 AS cluster")
    lists = spark.sql("SELECT 1 AS cluster, sequence(1L, 100L) AS candidates")
    picks = ranking.sample_candidates(requests, "visit_id", lists, ["cluster"], 4)
    assert picks.groupBy("visit_id").count().where("count = 4").count() == 300
    above_candidates, found, _ = plans[-1].partition("Generate")
    assert found and "Exchange" not in above_candidates


def test_details_of_few_orders_stay_dealt_by_order(spark):
    lines = spark.range(5000).selectExpr("id div 5 AS order_id", "id % 5 AS product_id", "1 AS add_to_cart_order")
    products = spark.range(5).selectExpr("id AS product_id", "'tea' AS product_name", "1L AS aisle_id", "1L AS department_id")
    departments = spark.sql("SELECT 1L AS department_id, 'pantry' AS department")
    details = catalog.order_line_details(spark.range(0, 1000, 2).toDF("order_id"), lines, products, departments)
    assert details.count() == 2500
    assert details.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_few_steps_of_the_taste_vectors_see_all_customers(spark, monkeypatch):
    monkeypatch.setattr(tastes, "STARTING_CUSTOMERS", 500)
    seen, one_step = [], tastes.one_step
    monkeypatch.setattr(tastes, "one_step", lambda rows, *args: seen.append(rows.count()) or one_step(rows, *args))
    taste = "id % 5 * 8 + pmod(xxhash64(id, n), 8 + id % 3)"
    facts = spark.range(4000).selectExpr("id", "explode(sequence(1, 12)) AS n").selectExpr("id AS user_id", f"{taste} AS product_id")
    rows = tastes.taste_recommendations(facts, 3, seed=1)
    assert rows.where("kind = 'customer' AND size(recommended) = 3").count() == 4000
    assert 1 <= seen.count(4000) <= 5 < len(seen)


def test_few_passes_over_all_rows_fit_every_reorder_model(spark, monkeypatch):
    monkeypatch.setattr(reorders, "STARTING_ROWS", 1000)
    seen, likelihood_sums = [], reorders.likelihood_sums
    monkeypatch.setattr(reorders, "likelihood_sums", lambda rows, fits: seen.append(rows.count()) or likelihood_sums(rows, fits))
    names = list(reorders.features())
    rows = spark.range(20_000).select(
        (F.col("id") / 5).cast("long").alias("user_id"), *[F.randn(i).alias(name) for i, name in enumerate(names)], F.rand(99).alias("luck")
    )
    label = (F.col("luck") < 1 / (1 + F.exp(1 - 2 * F.col(names[0]) + F.col(names[3])))).cast("double")
    scored, model = reorders.predict_reorders(rows.withColumn("label", label).drop("luck").cache())
    weights = model.stages[-1].coefficients.toArray()
    assert np.allclose(weights, [2, 0, 0, -1] + [0] * (len(names) - 4), atol=0.15)
    assert scored.where("probability BETWEEN 0 AND 1").count() == 20_000
    assert 1 <= seen.count(20_000) <= 4


def growing_baskets(spark):
    """2,000 baskets of the products 1 to 3, 4 or 5."""
    return spark.range(2000).selectExpr("id AS order_id", "explode(sequence(1L, 3L + id % 3)) AS item")


def test_itemsets_are_found_without_shuffling_baskets(spark, monkeypatch):
    plans, stored = [], mining.stored
    monkeypatch.setattr(mining, "stored", lambda df, purpose: plans.append((purpose, df._jdf.queryExecution().executedPlan().toString())) or stored(df, purpose))
    found = {tuple(r["items"]): r["freq"] for r in mining.frequent_itemsets(growing_baskets(spark), 0.5).collect()}
    assert len(found) == 15 and found[(1, 2, 3)] == 2000 and found[(1, 2, 3, 4)] == 1333
    occurrences = [plan for purpose, plan in plans if purpose == "occurrences"]
    assert occurrences and not any("Exchange hashpartitioning" in plan for plan in occurrences)


def test_rules_read_baskets_that_are_grouped_once(spark, monkeypatch):
    grouped, stored = [], L.stored
    monkeypatch.setattr(L, "stored", lambda df, purpose: grouped.append(purpose) or stored(df, purpose))
    baskets = L.baskets(growing_baskets(spark), "item")
    assert multi_item_rules(baskets, 0.5, 0.01).where("size(items) = 4").count() == 15
    assert grouped == ["baskets"]


def test_pairs_are_counted_within_their_basket(spark):
    pairs = pair_counts.count_baskets(growing_baskets(spark)).pairs
    assert {(r["first"], r["second"]): r["n"] for r in pairs.collect()}[(3, 5)] == 666
    assert pairs.count() == 10
    assert "Join" not in pairs._jdf.queryExecution().executedPlan().toString()
