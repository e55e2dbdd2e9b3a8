"""Recommendation jobs and the shop's offline model jobs.

The offline jobs write their models below the session's output folder (see
:mod:`shelfwise.session`) and return the stored table read back, so what a
caller sees is exactly what the shop would load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import carts as C
from shelfwise.operators import lines as L
from shelfwise.operators import mining as M
from shelfwise.operators import pair_counts as P
from shelfwise.operators import recommend as Rec
from shelfwise.operators import segments as S
from shelfwise.operators.tastes import taste_recommendations
from shelfwise.plans import segments as PS
from shelfwise.plans.mining import itemset_ctes
from shelfwise.plans.segments import READ_USER_SEGMENTS_SQL, SEGMENT_BESTSELLERS_SQL, TOP_PRODUCTS_SQL
from shelfwise.session import fresh_folder, output_root, stored
from shelfwise.sources import files as Files
from shelfwise.sources import model_store as Store
from shelfwise.tables import ShopTables, by_order, line_parts, table_path

# Thresholds of the basket completion job (all lines, multi-item itemsets).
COMPLETION_MIN_SUPPORT = 0.0005
COMPLETION_MIN_CONFIDENCE = 0.01
# Thresholds of the item-to-item job (train lines, pairs, positive lift).
PAIR_MIN_SUPPORT = 0.0001
PAIR_MIN_CONFIDENCE = 0.001
PAIR_MAX_LENGTH = 2
# Relations used to complete train baskets, and the firing confidence.
SUGGEST_MIN_SUPPORT = 0.01
SUGGEST_MIN_CONFIDENCE = 0.01
FIRE_MIN_CONFIDENCE = 0.1
# Aisle-level rules for shelf placement.
AISLE_MIN_SUPPORT = 0.01
AISLE_MIN_CONFIDENCE = 0.01
# New products that a customer's taste vector recommends.
TASTE_PRODUCTS = 20

RULE_TABLE = ["items", "antecedent", "consequent", "support", "confidence", "lift"]


def _input_state(spark: SparkSession, base_dir: str, *tables: str) -> str:
    """Tells the tables' present files from earlier ones, so that no model outlives its data."""
    return f"{base_dir} {Store.files_digest(spark, *[table_path(base_dir, name) for name in tables])}"


def _known_lines(t: ShopTables) -> DataFrame:
    """Lines whose product is in the catalog and whose aisle is known."""
    return L.enrich_lines(t.order_lines, t.products, t.aisles)


def multi_item_rules(baskets: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Rules of itemsets of two or more items, confidence at least ``min_confidence``."""
    itemsets = M.frequent_itemsets(baskets, min_support)
    rules = M.association_rules(itemsets).where(
        (F.size("items") >= 2) & (F.col("confidence") >= min_confidence)
    )
    return rules.select(*RULE_TABLE)


def basket_completion_rules(spark: SparkSession, base_dir: str, store: str | None = None) -> tuple[DataFrame, bool]:
    """Mine the completion rules, or reuse those stored with the same thresholds.

    Returns ``(rules, reused)``.
    """
    store = store or f"{output_root(spark)}/basket_completion_rules"
    params = {
        "input": _input_state(spark, base_dir, "order_lines", "products", "aisles"),
        "min_support": COMPLETION_MIN_SUPPORT,
        "min_confidence": COMPLETION_MIN_CONFIDENCE,
        "min_items": 2,
    }
    t = ShopTables(spark, base_dir)
    return Store.load_or_compute(
        spark,
        store,
        params,
        lambda: multi_item_rules(
            L.baskets(_known_lines(t), "product_id"), COMPLETION_MIN_SUPPORT, COMPLETION_MIN_CONFIDENCE
        ),
    )


def basket_completion_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product rules over all known lines at the shop's thresholds, stored for reuse."""
    return basket_completion_rules(spark, base_dir)[0]


def item_to_item_edges(t: ShopTables) -> DataFrame:
    """Pair rules of train baskets with positive lift: ``(item, related_item, confidence)``."""
    train = t.order_lines.where(F.col("eval_set") == "train").join(
        F.broadcast(t.products.select("product_id")), "product_id", "left_semi"
    )
    itemsets = M.frequent_itemsets(L.baskets(train, "product_id"), PAIR_MIN_SUPPORT, PAIR_MAX_LENGTH)
    rules = M.association_rules(itemsets, include_empty_antecedent=False)
    kept = rules.where((F.col("confidence") >= PAIR_MIN_CONFIDENCE) & (F.col("lift") > 1.0))
    return kept.select(
        F.col("antecedent")[0].alias("item"),
        F.col("consequent")[0].alias("related_item"),
        "confidence",
    )


def _edge_version(spark: SparkSession, base_dir: str) -> tuple[str, dict]:
    """The store of product-to-product tables, and what tells this input's table apart."""
    state = _input_state(spark, base_dir, "order_lines", "products")
    params = {"input": state, "min_support": PAIR_MIN_SUPPORT, "min_confidence": PAIR_MIN_CONFIDENCE}
    return f"{output_root(spark)}/item_to_item", params


def item_to_item_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mine the product-to-product table anew and store it for the cart page."""
    store, params = _edge_version(spark, base_dir)
    return Store.save_version(spark, store, params, item_to_item_edges(ShopTables(spark, base_dir)))


def update_item_to_item(spark: SparkSession, store: str, new_items: DataFrame) -> DataFrame:
    """Take a batch of new orders into the stored counts and return the new table of edges.

    ``store`` keeps the counts of all orders taken in so far, and ``new_items`` has
    the baskets of orders that are not among them, as distinct ``(order_id, item)``
    pairs or as stored baskets with their sorted ``items``. Old orders are not read.
    The store notes the batch by its content: taken in again, it changes nothing.
    """
    params = {"min_support": PAIR_MIN_SUPPORT, "min_confidence": PAIR_MIN_CONFIDENCE}
    content = F.sum(F.xxhash64("order_id", "item").cast("decimal(38,0)")).cast("string")
    baskets = new_items if "items" in new_items.columns else L.stored_baskets(new_items)
    lines = baskets.select("order_id", F.explode("items").alias("item"))
    batch = lines.agg(F.count(F.lit(1)).alias("n_lines"), F.coalesce(content, F.lit("")).alias("content"))
    batch = spark.createDataFrame(batch.collect(), batch.schema)
    known = {name: Store.load_version(spark, store, params, name) for name in [*P.BasketCounts._fields, "batches", "edges"]}
    counts, batches = P.count_baskets(baskets), batch
    if known["batches"] is not None:
        if not known["batches"].intersect(batch).isEmpty():
            return known["edges"]
        counts = P.add_counts(P.BasketCounts(*[known[name] for name in P.BasketCounts._fields]), counts)
        batches = known["batches"].unionByName(batch)
    counts = P.BasketCounts(*[stored(table, "counts") for table in counts])
    edges = P.pair_edges(counts, PAIR_MIN_SUPPORT, PAIR_MIN_CONFIDENCE)
    return Store.save_bundle(spark, store, params, {**counts._asdict(), "batches": batches, "edges": edges})["edges"]


def item_to_item_update_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The item-to-item table before and after the train orders come in, edge by edge."""
    t = ShopTables(spark, base_dir)
    catalog = t.products.select("product_id", F.col("product_id").alias("item"))
    lines = t.order_lines.join(F.broadcast(catalog), "product_id", "left")
    lines = by_order(lines.select("order_id", "item", (F.col("eval_set") == "train").alias("is_train")))
    orders = lines.groupBy("order_id").agg(
        F.array_sort(F.collect_set("item")).alias("items"), F.coalesce(F.bool_or("is_train"), F.lit(False)).alias("is_new")
    )
    orders = stored(orders.where(F.size("items") > 0), "baskets")
    store = fresh_folder(spark, "item_to_item_counts")
    old_edges = update_item_to_item(spark, store, orders.where(~F.col("is_new")))
    new_edges = update_item_to_item(spark, store, orders.where("is_new"))
    pair = ["item", "related_item"]
    return old_edges.withColumnRenamed("confidence", "old_confidence").join(
        new_edges.withColumnRenamed("confidence", "new_confidence"), pair, "full"
    ).select(*pair, "old_confidence", "new_confidence")


def aisle_basket_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Aisle-level rules of itemsets of two or more aisles."""
    t = ShopTables(spark, base_dir)
    aisle_baskets = L.baskets(_known_lines(t), "aisle_id")
    return multi_item_rules(aisle_baskets, AISLE_MIN_SUPPORT, AISLE_MIN_CONFIDENCE)


def suggestion_relations(t: ShopTables) -> DataFrame:
    """Multi-item relations used to complete baskets."""
    relations = M.mine_relations(
        L.baskets(t.order_lines, "product_id"), SUGGEST_MIN_SUPPORT, SUGGEST_MIN_CONFIDENCE, 0.0
    )
    return M.multi_item_relations(relations)


def complete_baskets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products suggested to complete every train basket."""
    t = ShopTables(spark, base_dir)
    train = L.basket_items(t.order_lines.where(F.col("eval_set") == "train"), "product_id")
    return Rec.complete_baskets(train, suggestion_relations(t), FIRE_MIN_CONFIDENCE).select(
        "order_id", "product_id"
    )


def completion_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completion of every one- and two-product basket over the relations' products."""
    t = ShopTables(spark, base_dir)
    relations = suggestion_relations(t)
    items = relations.select(F.explode("items").alias("item")).distinct()
    return Rec.completion_sweep(items, relations, FIRE_MIN_CONFIDENCE)


def itemset_support(spark: SparkSession, base_dir: str) -> DataFrame:
    """Basket support of every stored cart's product set."""
    t = ShopTables(spark, base_dir)
    pairs = C.cart_pairs(t.cart_cookies)
    itemsets = t.cart_cookies.select("user_id").join(
        pairs.where(F.col("product_id").isNotNull())
        .groupBy("user_id")
        .agg(F.array_sort(F.collect_set("product_id")).alias("items")),
        "user_id",
        "left",
    ).select("user_id", F.coalesce("items", F.array().cast("array<bigint>")).alias("items"))
    items_long = L.basket_items(t.order_lines, "product_id")
    return M.itemset_support(items_long, itemsets, "user_id")


def cart_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item-to-item suggestions for every stored cart, highest 100 ids.

    Served from the table that ``item_to_item_job`` stored last for this
    input; without one, the table is mined and stored first.
    """
    t = ShopTables(spark, base_dir)
    edges, _ = Store.load_or_compute(spark, *_edge_version(spark, base_dir), lambda: item_to_item_edges(t))
    return Rec.cart_recommendations(C.explode_carts(t.cart_cookies), edges, t.products, t.departments, limit=100)


def user_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twenty segment best sellers for every user with a stored cart."""
    t = ShopTables(spark, base_dir)
    return Rec.recommend_for_users(
        t.cart_cookies.select("user_id"),
        PS.user_segments(t),
        PS.bestsellers_of(t),
        t.products,
        t.departments,
        n=PS.BESTSELLERS_PER_SEGMENT,
        seed=PS.SEED,
    )


def _shown_at(visits: DataFrame, t: ShopTables) -> DataFrame:
    return Rec.recommend_for_visitors(
        visits,
        PS.user_segments(t),
        PS.bestsellers_of(t),
        PS.top_products_of(t),
        t.products,
        t.departments,
        n=4,
        seed=PS.SEED,
    )


def visitor_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four products for every home-page visit."""
    t = ShopTables(spark, base_dir)
    return _shown_at(t.visits, t)


def recommendation_uptake_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product, how often home-page recommendations end up in the visitor's cart."""
    t = ShopTables(spark, base_dir)
    visits = t.visits.where(F.col("user_id").isNotNull())
    shown = _shown_at(visits, t).join(visits, "visit_id")
    return Rec.recommendation_uptake(shown, t.cart_events)


def taste_recommendations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Taste vectors of customers and products, and 20 products new to each customer; stored for the shop."""
    t = ShopTables(spark, base_dir)
    lines = L.basket_items(t.order_lines).withColumnRenamed("item", "product_id")
    known = lines.join(F.broadcast(t.products.select("product_id")), "product_id", "left_semi")
    facts = known.join(t.shop_orders.select("order_id", "user_id"), "order_id").select("user_id", "product_id")
    facts = facts.repartition(line_parts(t.order_lines), "user_id")
    params = {"input": _input_state(spark, base_dir, "order_lines", "shop_orders", "products"), "shown": TASTE_PRODUCTS}
    return Store.save_version(
        spark, f"{output_root(spark)}/tastes", params, taste_recommendations(facts, TASTE_PRODUCTS, PS.SEED)
    )


def user_segmentation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features, k-means segments and the label export the shop loads."""
    t = ShopTables(spark, base_dir)
    segmented = S.segment_users(PS.features_of(t), k=PS.SEGMENTS, seed=PS.SEED)
    folder = fresh_folder(spark, "user_segmentation")
    segmented.write.mode("errorifexists").parquet(f"{folder}/features")
    written = spark.read.parquet(f"{folder}/features")
    Files.write_user_segments_file(written.select("user_id", "cluster"), f"{folder}/user_clusters_csv")
    return written


def segment_model_bundle(spark: SparkSession, base_dir: str) -> DataFrame:
    """User segments and each segment's 20 best sellers, stored together."""
    t = ShopTables(spark, base_dir)
    tables = {
        "user_segments": PS.user_segments(t).select("user_id", "cluster"),
        "segment_products": PS.bestsellers_of(t).select("cluster", "product_id", "rank", "purchase_count"),
    }
    params = {"input": base_dir, "products": PS.BESTSELLERS_PER_SEGMENT}
    model = Store.save_bundle(spark, f"{output_root(spark)}/segment_model", params, tables)
    return model["segment_products"].select("cluster", "rank", "product_id", "purchase_count")


def popularity_list_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 1,000 most bought products, stored for anonymous visitors."""
    top = PS.top_products_of(ShopTables(spark, base_dir))
    stored = Store.save_version(spark, f"{output_root(spark)}/popular_products", {"input": base_dir}, top)
    return stored.select("rank", "product_id", "purchase_count")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over views named after the tables.

KNOWN_PRODUCT_LINES_SQL = """
SELECT DISTINCT l.order_id, l.product_id AS item
FROM order_lines l JOIN products p USING (product_id) JOIN aisles a ON a.aisle_id = p.aisle_id"""

KNOWN_AISLE_LINES_SQL = """
SELECT DISTINCT l.order_id, p.aisle_id AS item
FROM order_lines l JOIN products p USING (product_id) JOIN aisles a ON a.aisle_id = p.aisle_id"""

BASKET_COMPLETION_JOB_SQL = f"""
WITH {itemset_ctes(COMPLETION_MIN_SUPPORT, KNOWN_PRODUCT_LINES_SQL)}
SELECT items, antecedent, consequent, support, confidence, lift FROM rules
WHERE len(items) >= 2 AND confidence >= {COMPLETION_MIN_CONFIDENCE!r}"""

AISLE_BASKET_RULES_SQL = f"""
WITH {itemset_ctes(AISLE_MIN_SUPPORT, KNOWN_AISLE_LINES_SQL)}
SELECT items, antecedent, consequent, support, confidence, lift FROM rules
WHERE len(items) >= 2 AND confidence >= {AISLE_MIN_CONFIDENCE!r}"""

ITEM_TO_ITEM_EDGES_SQL = f"""
WITH lines AS (
  SELECT DISTINCT l.order_id, l.product_id AS item
  FROM order_lines l JOIN products p USING (product_id) WHERE l.eval_set = 'train'),
n AS (SELECT count(DISTINCT order_id)::DOUBLE AS n FROM lines),
singles AS (SELECT item, count(*) / (SELECT n FROM n) AS support FROM lines GROUP BY item),
pairs AS (
  SELECT a.item AS a, b.item AS b, count(*) / (SELECT n FROM n) AS support
  FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.item < b.item
  GROUP BY a.item, b.item HAVING count(*) / (SELECT n FROM n) >= {PAIR_MIN_SUPPORT!r}),
directed AS (
  SELECT a AS item, b AS related_item, support FROM pairs
  UNION ALL SELECT b AS item, a AS related_item, support FROM pairs),
rules AS (
  SELECT d.item, d.related_item, d.support / si.support AS confidence,
         d.support / si.support / sr.support AS lift
  FROM directed d JOIN singles si ON si.item = d.item JOIN singles sr ON sr.item = d.related_item)
SELECT item, related_item, confidence FROM rules
WHERE confidence >= {PAIR_MIN_CONFIDENCE!r} AND lift > 1.0"""

CART_ITEMS_SQL = """
SELECT user_id, position, product_id FROM (
  SELECT user_id, (generate_subscripts(keys, 1) - 1)::INT AS position, unnest(keys) AS key
  FROM (SELECT user_id, json_keys(cart) AS keys FROM cart_cookies
        WHERE CASE WHEN json_valid(cart) THEN json_type(cart) = 'OBJECT' ELSE false END))
CROSS JOIN LATERAL (SELECT TRY_CAST(trim(key) AS BIGINT) AS product_id)
WHERE regexp_full_match(trim(key), '[0-9]+')"""

CART_RECOMMENDATIONS_SQL = f"""
WITH edges AS ({ITEM_TO_ITEM_EDGES_SQL}),
cart AS (SELECT DISTINCT user_id, product_id FROM ({CART_ITEMS_SQL})),
cands AS (
  SELECT c.user_id, e.related_item AS product_id, max(e.confidence) AS confidence
  FROM cart c JOIN edges e ON e.item = c.product_id GROUP BY c.user_id, e.related_item),
known AS (
  SELECT c.*, p.product_name, p.aisle_id, d.department
  FROM cands c JOIN products p USING (product_id) JOIN departments d ON d.department_id = p.department_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY product_id DESC)::INT AS rank FROM known)
SELECT user_id, product_id, confidence, rank, product_name, aisle_id, department FROM ranked WHERE rank <= 100"""

ITEMSET_SUPPORT_SQL = f"""
WITH lines AS (SELECT DISTINCT order_id, product_id FROM order_lines),
n AS (SELECT count(DISTINCT order_id)::DOUBLE AS n FROM lines),
cart AS (SELECT DISTINCT user_id, product_id FROM ({CART_ITEMS_SQL})),
sets AS (
  SELECT c.user_id, coalesce(list(DISTINCT i.product_id ORDER BY i.product_id)
                               FILTER (WHERE i.product_id IS NOT NULL), []) AS items
  FROM cart_cookies c LEFT JOIN cart i USING (user_id) GROUP BY c.user_id),
members AS (SELECT user_id, unnest(items) AS product_id, len(items) AS k FROM sets),
hits AS (
  SELECT m.user_id, l.order_id FROM members m JOIN lines l USING (product_id)
  GROUP BY m.user_id, l.order_id HAVING count(*) = any_value(m.k)),
counts AS (SELECT user_id, count(*) AS c FROM hits GROUP BY user_id)
SELECT s.user_id, s.items,
       CASE WHEN len(s.items) = 0 THEN 1.0 ELSE coalesce(c.c, 0) / (SELECT n FROM n) END AS support
FROM sets s LEFT JOIN counts c USING (user_id)"""

_FIRING_RULES = f"""
{itemset_ctes(SUGGEST_MIN_SUPPORT)},
relation_rules AS (
  SELECT items, antecedent, consequent, confidence FROM rules
  WHERE len(items) >= 2 AND confidence >= {SUGGEST_MIN_CONFIDENCE!r} AND lift >= 0.0),
firing AS (SELECT * FROM relation_rules WHERE confidence >= {FIRE_MIN_CONFIDENCE!r})"""

COMPLETE_BASKETS_SQL = f"""
WITH {_FIRING_RULES},
train AS (SELECT order_id, list(DISTINCT product_id) AS basket FROM order_lines
          WHERE eval_set = 'train' GROUP BY order_id),
fired AS (
  SELECT t.order_id, f.consequent, t.basket FROM train t JOIN firing f
  ON list_has_all(t.basket, f.antecedent) AND list_has_any(t.basket, f.items)),
added AS (SELECT order_id, unnest(list_filter(consequent, lambda x: NOT list_contains(basket, x))) AS product_id
          FROM fired)
SELECT DISTINCT order_id, product_id FROM added"""

COMPLETION_SWEEP_SQL = f"""
WITH {_FIRING_RULES},
items AS (SELECT DISTINCT unnest(items) AS item FROM relation_rules),
baskets AS (
  SELECT [item] AS basket FROM items
  UNION ALL SELECT [a.item, b.item] FROM items a JOIN items b ON a.item < b.item),
fired AS (
  SELECT b.basket, f.consequent FROM baskets b JOIN firing f
  ON list_has_all(b.basket, f.antecedent) AND list_has_any(b.basket, f.items)),
added AS (SELECT basket, unnest(list_filter(consequent, lambda x: NOT list_contains(basket, x))) AS product_id
          FROM fired)
SELECT basket, list(DISTINCT product_id ORDER BY product_id) AS predicted FROM added GROUP BY basket"""

USER_RECOMMENDATIONS_SQL = f"""
WITH seg AS ({READ_USER_SEGMENTS_SQL}), best AS ({SEGMENT_BESTSELLERS_SQL}),
users AS (SELECT c.user_id, coalesce(s.cluster, 0)::INT AS cluster FROM cart_cookies c LEFT JOIN seg s USING (user_id)),
picked AS (
  SELECT u.user_id, u.cluster, b.product_id,
         row_number() OVER (PARTITION BY u.user_id
                            ORDER BY md5('42:' || u.user_id::VARCHAR || ':' || b.product_id::VARCHAR), b.product_id) AS r
  FROM users u JOIN best b USING (cluster)),
known AS (
  SELECT p.user_id, p.cluster, p.product_id, pr.product_name, pr.aisle_id, d.department
  FROM picked p JOIN products pr USING (product_id) JOIN departments d ON d.department_id = pr.department_id
  WHERE p.r <= 20)
SELECT user_id, cluster, row_number() OVER (PARTITION BY user_id ORDER BY product_id DESC)::INT AS rank,
       product_id, product_name, aisle_id, department
FROM known"""

VISITOR_RECOMMENDATIONS_SQL = f"""
WITH seg AS ({READ_USER_SEGMENTS_SQL}), best AS ({SEGMENT_BESTSELLERS_SQL}), top AS ({TOP_PRODUCTS_SQL}),
v AS (SELECT visit_id, user_id, coalesce(s.cluster, 0)::INT AS cluster FROM visits LEFT JOIN seg s USING (user_id)),
cands AS (
  SELECT v.visit_id, b.product_id FROM v JOIN best b ON v.user_id IS NOT NULL AND b.cluster = v.cluster
  UNION ALL
  SELECT v.visit_id, t.product_id FROM v JOIN top t ON v.user_id IS NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY visit_id
                               ORDER BY md5('42:' || visit_id::VARCHAR || ':' || product_id::VARCHAR), product_id) AS r
  FROM cands)
SELECT r.visit_id, r.product_id, p.product_name
FROM ranked r JOIN products p USING (product_id) JOIN departments d ON d.department_id = p.department_id
WHERE r.r <= 4"""

SEGMENT_MODEL_BUNDLE_SQL = SEGMENT_BESTSELLERS_SQL
POPULARITY_LIST_JOB_SQL = TOP_PRODUCTS_SQL

RECOMMENDATION_UPTAKE_SQL = f"""
WITH shown AS (
    SELECT r.visit_id, r.product_id, v.user_id, v.ts
    FROM ({VISITOR_RECOMMENDATIONS_SQL}) r JOIN visits v USING (visit_id)
    WHERE v.user_id IS NOT NULL
), adds AS (
    SELECT DISTINCT event_id, ts, user_id, product_id FROM cart_events
    WHERE action = 'add' AND user_id IS NOT NULL AND product_id IS NOT NULL
), credited AS (
    SELECT a.event_id, s.product_id, s.visit_id
    FROM adds a JOIN shown s ON s.user_id = a.user_id AND s.product_id = a.product_id
        AND s.ts <= a.ts AND a.ts < s.ts + INTERVAL 7 DAY
    QUALIFY row_number() OVER (PARTITION BY a.event_id ORDER BY s.ts DESC, s.visit_id DESC) = 1
), per_product AS (
    SELECT product_id, count(*) AS adds, count(DISTINCT visit_id) AS taken FROM credited GROUP BY product_id
)
SELECT s.product_id, s.shown, coalesce(c.adds, 0) AS adds, coalesce(c.taken, 0) AS taken,
    coalesce(c.taken, 0) / s.shown AS uptake
FROM (SELECT product_id, count(*) AS shown FROM shown GROUP BY product_id) s LEFT JOIN per_product c USING (product_id)
"""


def _edges_sql(orders: str) -> str:
    """Edges of the baskets that satisfy a condition on ``is_new``."""
    return f"""
  SELECT a.item, b.item AS related_item, count(*) / any_value(ca.n) AS confidence
  FROM known a JOIN known b ON a.order_id = b.order_id AND a.item <> b.item
  JOIN (SELECT item, count(*) AS n FROM known WHERE {orders} GROUP BY item) ca ON ca.item = a.item
  JOIN (SELECT item, count(*) AS n FROM known WHERE {orders} GROUP BY item) cb ON cb.item = b.item,
  (SELECT count(DISTINCT order_id) AS total FROM known WHERE {orders})
  WHERE a.{orders} GROUP BY a.item, b.item
  HAVING count(*) * 10000 >= any_value(total) AND count(*) * 1000 >= any_value(ca.n)
     AND count(*) * any_value(total) > any_value(ca.n) * any_value(cb.n)"""


ITEM_TO_ITEM_UPDATE_SQL = f"""
WITH known AS (
  SELECT order_id, product_id AS item, bool_or(bool_or(eval_set = 'train')) OVER (PARTITION BY order_id) AS is_new, true AS every
  FROM order_lines SEMI JOIN products USING (product_id) GROUP BY order_id, product_id),
old_edges AS ({_edges_sql("is_new = false")}),
new_edges AS ({_edges_sql("every")})
SELECT item, related_item, o.confidence AS old_confidence, n.confidence AS new_confidence
FROM old_edges o FULL JOIN new_edges n USING (item, related_item)"""
