"""Recommender evaluation, reorder prediction, silhouettes and incremental edges."""

from __future__ import annotations

import math
import os
import random
import shutil

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from shelfwise.operators import cluster_choice, evaluation, pair_counts, reorders
from shelfwise.plans import evaluation as plans
from shelfwise.plans import recommend
from shelfwise.session import fresh_folder, output_root
from shelfwise.tables import ShopTables, read_table
from tests.conftest import assert_same_rows


def distances(a, b):
    return np.sqrt(((a[:, None] - b[None]) ** 2).sum(axis=2))


def exact_silhouette(x, centers):
    """Mean silhouette from all pairs of points."""
    label = distances(x, centers).argmin(axis=1)
    apart, scores = distances(x, x), []
    for i, own in enumerate(label):
        n = {c: (label == c).sum() - (c == own) for c in range(len(centers))}
        mean = {c: apart[i][label == c].sum() / n[c] for c in n if n[c]}
        a, b = mean.pop(own, None), min(mean.values())
        scores.append(0 if a is None or max(a, b) == 0 else (b - a) / max(a, b))
    return np.mean(scores)


# ---------------------------------------------------------------- silhouettes


def test_silhouettes_of_customers(spark, small_dir):
    rows = plans.silhouette_curve(spark, small_dir).collect()
    scaled = plans.S.standardize(plans.features_of(ShopTables(spark, small_dir))).select(*plans.S.FEATURES)
    x = np.array([tuple(r) for r in scaled.collect()])
    assert [r["k"] for r in rows] == list(range(2, 15))
    for r in rows:
        centers = np.array(r["centers"])
        label = distances(x, centers).argmin(axis=1)
        means = np.array([x[label == c].mean(axis=0) for c in range(r["k"])])
        assert np.allclose(means, centers, atol=1e-9)
        assert r["silhouette"] == pytest.approx(exact_silhouette(x, centers), abs=1e-6)


def test_silhouettes_from_few_cells_are_close_and_within_bounds(spark):
    rng = np.random.default_rng(5)
    x = np.concatenate([rng.normal(m, 1, (400, 3)) for m in (0, 3, 8)] + [np.full((50, 3), 2.0)])
    points = spark.createDataFrame(x.tolist(), "a double, b double, c double").repartition(4)
    fits = cluster_choice.fit_many(points, [2, 3, 5], starts=3)
    for k, (mean, low, high) in cluster_choice.silhouettes(points, fits, n_cells=150).items():
        exact = exact_silhouette(x, fits[k])
        assert low <= exact <= high and abs(mean - exact) < 0.005


def test_no_more_clusters_than_distinct_points(spark):
    points = spark.createDataFrame([(0.0, 0.0)] * 3 + [(1.0, 0.0), (5.0, 5.0)], "a double, b double")
    fits = cluster_choice.fit_many(points, [2, 3, 4])
    assert list(fits) == [2, 3] and sorted(map(tuple, fits[3])) == [(0, 0), (1, 0), (5, 5)]
    assert cluster_choice.silhouettes(points, fits)[3][0] == pytest.approx(3 / 5)
    assert cluster_choice.fit_many(points.limit(0), [2]) == cluster_choice.silhouettes(points, {}) == {}


# ---------------------------------------------------------------- recommenders


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_recommender_evaluation_equals_full_lists(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    assert_same_rows(plans.recommender_evaluation_job(spark, base), base, plans.RECOMMENDER_EVALUATION_SQL)


def test_ranks_of_made_up_baskets(spark):
    """Ties, baskets holding the best products, a product that no list has, a basket of one."""
    lines = [(1, 10, 1), (1, 11, 2), (1, 12, 3), (2, 13, 1), (2, 99, 1), (3, 10, 1)]
    tests = evaluation.hide_last(spark.createDataFrame(lines, "order_id bigint, product_id bigint, add_to_cart_order int"))
    assert {r["order_id"]: r["product_id"] for r in tests.where("hidden").collect()} == {1: 12, 2: 99}
    scores = spark.createDataFrame([(10, 5), (11, 5), (12, 3), (9, 3), (13, 1)], "product_id bigint, score bigint")
    assert [tuple(r) for r in evaluation.list_ranks(tests, scores, []).collect()] == [(1, 2)]
    edges = [(10, 11, 0.9), (10, 12, 0.5), (11, 7, 0.5), (11, 20, 0.5), (10, 8, 0.6), (11, 8, 0.6)]
    edges = spark.createDataFrame(edges, "item bigint, related_item bigint, confidence double")
    ranks = evaluation.edge_ranks(tests, edges)
    assert [tuple(r) for r in ranks.collect()] == [(1, 3)]
    methods = {"edges": ranks}
    found = evaluation.summarize_ranks(evaluation.ranks_by_method(tests, methods), ["edges", "none"]).collect()
    assert sorted(map(tuple, found)) == [("edges", 2, 1, 0.5, 1 / 6), ("none", 0, 0, None, None)]


# ---------------------------------------------------------------- reorders


def test_reorder_predictions(spark, sf_dir):
    got = plans.reorder_prediction_job(spark, sf_dir).toPandas()
    t = ShopTables(spark, sf_dir)
    targets = t.shop_orders.where("eval_set <> 'prior'").select("order_id", "user_id", "eval_set")
    prior = t.shop_orders.where("eval_set = 'prior'").select("order_id", "user_id").join(t.order_lines.drop("eval_set"), "order_id")
    want = targets.join(prior.select("user_id", "product_id").distinct(), "user_id")
    keys = ["order_id", "product_id", "user_id", "eval_set"]
    assert set(got[keys].itertuples(index=False, name=None)) == {tuple(r) for r in want.select(*keys).collect()}
    assert not got.duplicated(["order_id", "product_id"]).any() and got["probability"].between(0, 1).all()

    train = got[got["eval_set"] == "train"]
    lines = {tuple(r) for r in t.order_lines.select("order_id", "product_id").collect()}
    bought = np.array([pair in lines for pair in zip(train["order_id"], train["product_id"])])
    p = train["probability"].clip(1e-6, 1 - 1e-6).to_numpy()
    loss, share = -np.log(np.where(bought, p, 1 - p)).mean(), bought.mean()
    assert loss <= 0.8 * -(share * math.log(share) + (1 - share) * math.log(1 - share))
    ranks = train["probability"].rank().to_numpy()
    area = (ranks[bought].sum() - bought.sum() * (bought.sum() + 1) / 2) / (bought.sum() * (~bought).sum())
    assert area >= 0.85
    stored = spark.read.json(f"{output_root(spark)}/reorder_prediction-*/quality").first()
    assert stored["roc_area"] == pytest.approx(area, abs=1e-3) and stored["log_loss"] == pytest.approx(loss)
    model = next(d for d in os.listdir(output_root(spark).removeprefix("file:")) if d.startswith("reorder_prediction-"))
    assert PipelineModel.load(f"{output_root(spark)}/{model}/model").stages[-1].numFeatures == len(reorders.features())


def test_customers_are_scored_by_a_model_without_them(spark, small_dir):
    """Turning one customer's labels around changes others' scores, never their own."""
    t = ShopTables(spark, small_dir)
    candidates = reorders.reorder_candidates(t.shop_orders, t.order_lines).cache()
    user = candidates.where("label = 1").agg(F.min("user_id")).first()[0]
    turned = candidates.withColumn("label", F.when(F.col("user_id") == user, 1 - F.col("label")).otherwise(F.col("label")))
    scores = [
        {(r["user_id"], r["product_id"]): r["probability"] for r in reorders.predict_reorders(c.coalesce(1))[0].where("label IS NOT NULL").collect()}
        for c in (candidates, turned)
    ]
    own = [key for key in scores[0] if key[0] == user]
    assert own and all(scores[0][key] == pytest.approx(scores[1][key], rel=1e-6) for key in own)
    assert any(abs(scores[0][key] - scores[1][key]) > 1e-6 for key in scores[0])


def test_reorders_without_train_orders(spark, small_dir):
    t = ShopTables(spark, small_dir)
    candidates = reorders.reorder_candidates(t.shop_orders.where("eval_set <> 'train'"), t.order_lines)
    scored, model = reorders.predict_reorders(candidates)
    assert model is None and scored.count() > 0 and scored.where("probability NOT BETWEEN 0 AND 1").count() == 0


# ---------------------------------------------------------------- edges from stored counts


def test_item_to_item_update_equals_counting_everything(spark, small_dir):
    assert_same_rows(recommend.item_to_item_update_job(spark, small_dir), small_dir, recommend.ITEM_TO_ITEM_UPDATE_SQL)


def test_batches_add_up_and_count_once(spark):
    rng = random.Random(3)
    rows = [(order, item) for order in range(60) for item in rng.sample(range(12), rng.randint(1, 5))]
    items = spark.createDataFrame(rows, "order_id bigint, item bigint")
    store = fresh_folder(spark, "counts")
    batches = [items.where(F.pmod("order_id", F.lit(3)) == i) for i in range(3)]
    for batch in [batches[0], batches[1], batches[1], batches[2], batches[0]]:
        edges = recommend.update_item_to_item(spark, store, batch)
    whole = pair_counts.pair_edges(pair_counts.count_baskets(items), recommend.PAIR_MIN_SUPPORT, recommend.PAIR_MIN_CONFIDENCE)
    assert sorted(edges.collect()) == sorted(whole.collect()) and whole.count() > 0


def test_recommendations_follow_their_input(spark, small_dir, tmp_path):
    """After new order lines arrive, stored edges of the old ones are not used."""
    base = str(tmp_path)
    for name in ("products", "aisles", "departments", "cart_cookies"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), base)
    lines = read_table(spark, small_dir, "order_lines")
    lines.write.parquet(f"{base}/order_lines.parquet")
    assert recommend.cart_recommendations(spark, base).count() > 0
    lines.limit(0).write.mode("overwrite").parquet(f"{base}/order_lines.parquet")
    assert recommend.cart_recommendations(spark, base).count() == 0
