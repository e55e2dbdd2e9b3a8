"""Segmentation and popularity jobs over a folder of shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import lines as L
from shelfwise.operators import ranking as R
from shelfwise.operators import sales_cube as Cube
from shelfwise.operators import segments as S
from shelfwise.session import output_root
from shelfwise.sources import model_store as Store
from shelfwise.tables import ShopTables, distinct_lines

SEGMENTS = 10
SEED = 42
BESTSELLERS_PER_SEGMENT = 20
POPULAR_LIST_SIZE = 1000


def _facts(t: ShopTables) -> DataFrame:
    return L.order_facts(t.shop_orders, t.order_lines)


def user_purchase_features(spark: SparkSession, base_dir: str) -> DataFrame:
    t = ShopTables(spark, base_dir)
    return S.user_purchase_features(_facts(t))


def user_cadence_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.user_cadence_features(ShopTables(spark, base_dir).shop_orders)


def features_of(t: ShopTables) -> DataFrame:
    return S.user_features(_facts(t), t.shop_orders)


def user_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six segmentation features of every customer with lines."""
    return features_of(ShopTables(spark, base_dir))


def standardize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.standardize(features_of(ShopTables(spark, base_dir)))


def segment_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten k-means segments of the customers, largest first."""
    seg = S.segment_users(features_of(ShopTables(spark, base_dir)), k=SEGMENTS, seed=SEED)
    return seg.select("user_id", "cluster")


def elbow_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Within-cluster sum of squares for k = 1 to 15."""
    curve = S.elbow_curve(features_of(ShopTables(spark, base_dir)), max_k=15, seed=SEED)
    return spark.createDataFrame(curve, "k int, inertia double")


def user_segments(t: ShopTables) -> DataFrame:
    """Segments as the shop serves them, from the export file."""
    return S.read_user_segments(t.cluster_exports)


def read_user_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The export read as one cluster per user, later lines winning."""
    return user_segments(ShopTables(spark, base_dir))


def _visit_users(t: ShopTables) -> DataFrame:
    return t.visits.select("user_id").where(F.col("user_id").isNotNull()).distinct()


def lookup_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Served segment of every signed-in visitor, 0 when the export lacks them."""
    t = ShopTables(spark, base_dir)
    return S.lookup_segment(_visit_users(t), user_segments(t), default=0)


def user_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features and served segment of every signed-in visitor with lines."""
    t = ShopTables(spark, base_dir)
    return S.user_profile(_visit_users(t), features_of(t), user_segments(t))


def segment_facts_of(t: ShopTables) -> DataFrame:
    return S.segment_facts(distinct_lines(t.order_lines), t.shop_orders, user_segments(t))


def segment_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    return segment_facts_of(ShopTables(spark, base_dir))


def segment_product_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.segment_product_counts(segment_facts_of(ShopTables(spark, base_dir)))


def bestsellers_of(t: ShopTables) -> DataFrame:
    counts = S.segment_product_counts(segment_facts_of(t))
    return S.segment_bestsellers(counts, BESTSELLERS_PER_SEGMENT)


def segment_bestsellers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 most bought products of every served segment."""
    return bestsellers_of(ShopTables(spark, base_dir))


def product_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.product_frequency(ShopTables(spark, base_dir).order_lines)


def top_products_of(t: ShopTables) -> DataFrame:
    return R.top_products(R.product_frequency(t.order_lines), POPULAR_LIST_SIZE)


def top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 1,000 most bought products."""
    return top_products_of(ShopTables(spark, base_dir))


def sample_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three seeded visits per signed-in user."""
    visits = ShopTables(spark, base_dir).visits.where(F.col("user_id").isNotNull())
    return R.sample_per_key(visits.select("user_id", "visit_id"), ["user_id"], "visit_id", n=3, seed=SEED)


def sales_facts(lines: DataFrame, orders: DataFrame, products: DataFrame, segments: DataFrame) -> DataFrame:
    """Facts of catalog products with the product's department and the buyer's segment (0 when unknown)."""
    catalog = F.broadcast(products.select("product_id", "department_id"))
    facts = L.order_facts(orders, lines).select("order_id", "user_id", "product_id", "reordered", "order_dow", "order_hour_of_day")
    return facts.join(catalog, "product_id").join(segments, "user_id", "left").fillna(0, ["cluster"])


def sales_cube_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales by segment, department, weekday and hour with all subtotals.

    The cube's cells are stored below the output folder; ``add_to_sales_cube``
    takes later orders into them.
    """
    t = ShopTables(spark, base_dir)
    cells = Cube.cube_cells(sales_facts(t.order_lines, t.shop_orders, t.products, user_segments(t)))
    return Cube.sales_cube(Store.save_version(spark, _cube_store(spark, base_dir), {}, cells))


def _cube_store(spark: SparkSession, base_dir: str) -> str:
    return f"{output_root(spark)}/sales_cube-{Store.params_digest({'tables': base_dir.rstrip('/')})}"


def add_to_sales_cube(spark: SparkSession, base_dir: str, facts: DataFrame) -> DataFrame:
    """The cube of ``base_dir`` with the :func:`sales_facts` of later orders added; only these are read.

    The orders must not be in the cube yet.
    """
    store = _cube_store(spark, base_dir)
    cells = Store.current_version(spark, store)
    if cells is None:
        raise FileNotFoundError(f"no sales cube of {base_dir} is stored yet")
    return Cube.sales_cube(Store.save_version(spark, store, {}, Cube.merge_cells(cells, Cube.cube_cells(facts))))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over views named after the tables.

_FACTS = """
facts AS (
  SELECT l.order_id, l.product_id, o.user_id, o.order_number
  FROM (SELECT DISTINCT order_id, product_id FROM order_lines) l JOIN shop_orders o USING (order_id))"""

USER_PURCHASE_FEATURES_SQL = f"""
WITH {_FACTS}
SELECT user_id, max(order_number)::BIGINT AS total_orders, count(*)::BIGINT AS total_products,
       count(DISTINCT product_id)::BIGINT AS total_unique_products,
       count(*)::DOUBLE / count(DISTINCT product_id) AS avg_products_per_order
FROM facts GROUP BY user_id"""

USER_CADENCE_FEATURES_SQL = """
SELECT user_id,
       avg(CASE WHEN isnan(days_since_prior_order) THEN NULL ELSE days_since_prior_order END)
         AS avg_days_since_prior,
       avg(order_dow::DOUBLE) AS avg_order_dow
FROM shop_orders GROUP BY user_id"""

USER_FEATURES_SQL = f"""
WITH purchase AS ({USER_PURCHASE_FEATURES_SQL}), cadence AS ({USER_CADENCE_FEATURES_SQL})
SELECT user_id, total_orders, total_products, total_unique_products, avg_products_per_order,
       coalesce(avg_days_since_prior, 0.0) AS avg_days_since_prior,
       coalesce(avg_order_dow, 0.0) AS avg_order_dow
FROM purchase JOIN cadence USING (user_id)"""


def _z(col: str) -> str:
    return (
        f"CASE WHEN stddev_pop({col}) OVER () = 0 THEN 0.0 "
        f"ELSE ({col} - avg({col}) OVER ()) / stddev_pop({col}) OVER () END AS {col}"
    )


STANDARDIZE_FEATURES_SQL = f"""
WITH f AS ({USER_FEATURES_SQL})
SELECT user_id, {", ".join(_z(c) for c in ["total_orders", "total_products", "total_unique_products",
                                          "avg_products_per_order", "avg_days_since_prior", "avg_order_dow"])}
FROM f"""

READ_USER_SEGMENTS_SQL = """
SELECT trim(user_id)::BIGINT AS user_id, arg_max(trim(cluster)::INT, line_no) AS cluster
FROM cluster_exports
WHERE regexp_full_match(trim(user_id), '[+-]?[0-9]+') AND regexp_full_match(trim(cluster), '[+-]?[0-9]+')
GROUP BY trim(user_id)::BIGINT"""

LOOKUP_SEGMENT_SQL = f"""
WITH seg AS ({READ_USER_SEGMENTS_SQL})
SELECT v.user_id, coalesce(s.cluster, 0)::INT AS cluster
FROM (SELECT DISTINCT user_id FROM visits WHERE user_id IS NOT NULL) v LEFT JOIN seg s USING (user_id)"""

USER_PROFILE_SQL = f"""
WITH seg AS ({READ_USER_SEGMENTS_SQL}), f AS ({USER_FEATURES_SQL})
SELECT f.*, s.cluster
FROM (SELECT DISTINCT user_id FROM visits WHERE user_id IS NOT NULL) v
JOIN f USING (user_id) LEFT JOIN seg s USING (user_id)"""

SEGMENT_FACTS_SQL = f"""
WITH seg AS ({READ_USER_SEGMENTS_SQL}), {_FACTS}
SELECT f.order_id, f.product_id, f.user_id, s.cluster FROM facts f JOIN seg s USING (user_id)"""

SEGMENT_PRODUCT_COUNTS_SQL = f"""
WITH sf AS ({SEGMENT_FACTS_SQL})
SELECT cluster, product_id, count(*)::BIGINT AS purchase_count FROM sf GROUP BY cluster, product_id"""

SEGMENT_BESTSELLERS_SQL = f"""
WITH c AS ({SEGMENT_PRODUCT_COUNTS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY cluster ORDER BY purchase_count DESC, product_id)::INT AS rank
      FROM c)
SELECT cluster, rank, product_id, purchase_count FROM r WHERE rank <= 20"""

PRODUCT_FREQUENCY_SQL = """
SELECT product_id, count(*)::BIGINT AS purchase_count
FROM (SELECT DISTINCT order_id, product_id FROM order_lines) GROUP BY product_id"""

TOP_PRODUCTS_SQL = f"""
WITH f AS ({PRODUCT_FREQUENCY_SQL}),
r AS (SELECT *, row_number() OVER (ORDER BY purchase_count DESC, product_id)::INT AS rank FROM f)
SELECT rank, product_id, purchase_count FROM r WHERE rank <= 1000"""

SAMPLE_PER_KEY_SQL = """
WITH h AS (
  SELECT user_id, visit_id,
         row_number() OVER (PARTITION BY user_id
                            ORDER BY md5('42:' || user_id::VARCHAR || ':' || visit_id::VARCHAR), visit_id) AS r
  FROM visits WHERE user_id IS NOT NULL)
SELECT user_id, visit_id FROM h WHERE r <= 3"""


def reorder_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each product is bought again, with its aisle and department."""
    t = ShopTables(spark, base_dir)
    return R.reorder_rates(t.order_lines, t.products)


REORDER_RATES_SQL = """
WITH lines AS (SELECT DISTINCT order_id, product_id, reordered FROM order_lines),
counts AS (SELECT product_id, count(*)::BIGINT AS n_lines,
                  count(*) FILTER (WHERE reordered)::BIGINT AS n_reordered
           FROM lines GROUP BY product_id)
SELECT c.product_id, p.aisle_id, p.department_id, c.n_lines, c.n_reordered,
       c.n_reordered / c.n_lines AS reorder_rate
FROM counts c LEFT JOIN products p USING (product_id)"""

#: Customers are counted exactly here.
SALES_CUBE_SQL = f"""
WITH seg AS ({READ_USER_SEGMENTS_SQL}),
facts AS (
  SELECT l.order_id, o.user_id, l.reordered, coalesce(cluster, 0) AS cluster, department_id, order_dow, order_hour_of_day
  FROM (SELECT DISTINCT * FROM order_lines) l JOIN shop_orders o USING (order_id) JOIN products USING (product_id)
  LEFT JOIN seg USING (user_id))
SELECT cluster, department_id, order_dow, order_hour_of_day, count(*) AS lines, count(*) FILTER (reordered) AS reorders,
       count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS customers
FROM facts GROUP BY CUBE (cluster, department_id, order_dow, order_hour_of_day)
HAVING grouping(order_hour_of_day) = 1 OR order_hour_of_day IS NOT NULL"""
