"""Jobs that judge or predict: recommenders on hidden products, reorders, the number of segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import cluster_choice as K
from shelfwise.operators import evaluation as E
from shelfwise.operators import pair_counts as P
from shelfwise.operators import reorders as R
from shelfwise.operators import segments as S
from shelfwise.plans.recommend import PAIR_MIN_CONFIDENCE, PAIR_MIN_SUPPORT
from shelfwise.plans.segments import READ_USER_SEGMENTS_SQL, SEED, features_of, user_segments
from shelfwise.session import fresh_folder, reliable_checkpoint
from shelfwise.tables import ShopTables, distinct_lines

LEAST_SEGMENTS, MOST_SEGMENTS = 2, 14


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def recommender_evaluation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each of the shop's recommenders finds the last product of a train basket.

    Best sellers overall, best sellers of the buyer's segment and item-to-item
    edges, all from ``prior`` orders. Every hidden product's ranks are written
    below the output folder.
    """
    t = ShopTables(spark, base_dir)
    folder = fresh_folder(spark, "recommender_evaluation")
    orders = t.shop_orders.select("order_id", "user_id", F.col("eval_set").alias("kind"))
    lines = distinct_lines(t.order_lines).select("order_id", "product_id", "add_to_cart_order").join(orders, "order_id")
    history = _stored(lines.where("kind = 'prior'").select("order_id", "user_id", "product_id"), f"{folder}/history")
    segments = user_segments(t)
    buyers = lines.where("kind = 'train'").join(segments, "user_id", "left").fillna(0, ["cluster"])
    tests = _stored(E.hide_last(buyers), f"{folder}/tests")
    popular = history.groupBy("product_id").agg(F.count(F.lit(1)).alias("score"))
    of_segment = history.join(segments, "user_id").groupBy("cluster", "product_id").agg(F.count(F.lit(1)).alias("score"))
    counts = P.count_baskets(history.select("order_id", F.col("product_id").alias("item")), PAIR_MIN_SUPPORT)
    edges = _stored(P.pair_edges(counts, PAIR_MIN_SUPPORT, PAIR_MIN_CONFIDENCE), f"{folder}/edges")
    methods = {
        "popular": E.list_ranks(tests, popular, []),
        "segment": E.list_ranks(tests, of_segment, ["cluster"]),
        "item_to_item": E.edge_ranks(tests, edges),
    }
    ranks = _stored(E.ranks_by_method(tests, methods), f"{folder}/ranks")
    return E.summarize_ranks(ranks, list(methods))


def reorder_prediction_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each customer's open order, and their last known one, holds each earlier product.

    The predictions, their quality over the train orders (``quality``) and the
    model that scored the open orders (``model``) are stored below the output
    folder.
    """
    t = ShopTables(spark, base_dir)
    folder = fresh_folder(spark, "reorder_prediction")
    candidates = _stored(R.reorder_candidates(t.shop_orders, t.order_lines), f"{folder}/candidates")
    scored, model = R.predict_reorders(candidates)
    scored = _stored(scored.select(*R.KEYS, "label", "probability"), f"{folder}/predictions")
    R.prediction_quality(scored).write.mode("errorifexists").json(f"{folder}/quality")
    if model is not None:
        model.save(f"{folder}/model")
    return scored.select(*R.KEYS, "probability")


def silhouette_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean silhouette of all customers for 2 to 14 segments, to choose their number."""
    scaled = S.standardize(reliable_checkpoint(features_of(ShopTables(spark, base_dir))))
    points = reliable_checkpoint(scaled.select(*S.FEATURES))
    fits = K.fit_many(points, list(range(LEAST_SEGMENTS, MOST_SEGMENTS + 1)), seed=SEED)
    means = K.silhouettes(points, fits, seed=SEED)
    rows = [(k, means[k][0], centers.tolist()) for k, centers in fits.items()]
    return spark.createDataFrame(rows, "k int, silhouette double, centers array<array<double>>")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over views named after the tables.

#: Every method's full list for every test order, ranked by window functions.
RECOMMENDER_EVALUATION_SQL = f"""
WITH seg AS ({READ_USER_SEGMENTS_SQL}),
lines AS (
  SELECT DISTINCT order_id, user_id, product_id, add_to_cart_order, o.eval_set AS kind
  FROM order_lines l JOIN shop_orders o USING (order_id)),
history AS (SELECT order_id, user_id, product_id FROM lines WHERE kind = 'prior'),
tests AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY add_to_cart_order DESC, product_id DESC) = 1 AS hidden
  FROM lines WHERE kind = 'train' QUALIFY count(*) OVER (PARTITION BY order_id) >= 2),
sought AS (
  SELECT order_id, product_id, coalesce(cluster, 0) AS cluster
  FROM tests LEFT JOIN seg USING (user_id) WHERE hidden),
cart AS (SELECT order_id, product_id FROM tests WHERE NOT hidden),
c AS (SELECT product_id, count(*) AS n FROM history GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS a, b.product_id AS b, count(*) AS n
  FROM history a JOIN history b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL),
edges AS (
  SELECT a, b, pairs.n / ca.n AS confidence
  FROM pairs JOIN c ca ON ca.product_id = a JOIN c cb ON cb.product_id = b, (SELECT count(DISTINCT order_id) AS total FROM history)
  WHERE pairs.n * 10000 >= total AND pairs.n * 1000 >= ca.n AND pairs.n * total > ca.n * cb.n),
scores AS (
  SELECT 'popular' AS method, s.order_id, c.product_id, c.n::DOUBLE AS score FROM sought s, c
  UNION ALL
  SELECT 'segment', s.order_id, h.product_id, h.n::DOUBLE
  FROM sought s JOIN (SELECT cluster, product_id, count(*) AS n FROM history JOIN seg USING (user_id) GROUP BY ALL) h USING (cluster)
  UNION ALL
  SELECT 'item_to_item', order_id, b, max(confidence) FROM cart JOIN edges ON a = product_id GROUP BY order_id, b),
ranks AS (
  SELECT method, order_id, product_id, row_number() OVER (PARTITION BY method, order_id ORDER BY score DESC, product_id) AS rank
  FROM scores ANTI JOIN cart USING (order_id, product_id)),
found AS (
  SELECT method, rank FROM (SELECT unnest(['popular', 'segment', 'item_to_item']) AS method) CROSS JOIN sought
  LEFT JOIN ranks USING (method, order_id, product_id))
SELECT method, count(*)::BIGINT AS orders, count(*) FILTER (rank <= 20)::BIGINT AS hits,
       count(*) FILTER (rank <= 20) / count(*) AS hit_rate,
       avg(CASE WHEN rank <= 20 THEN 1 / rank ELSE 0 END) AS mean_reciprocal_rank
FROM found GROUP BY method"""
