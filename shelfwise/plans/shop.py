"""Catalog, order and line jobs over a folder of shop tables.

Each function takes ``(spark, base_dir)`` and returns a DataFrame that
answers the shop's question for every key at once (every aisle, every
user, every order), where the web shop answered one request at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import carts as C
from shelfwise.operators import catalog as K
from shelfwise.operators import lines as L
from shelfwise.tables import ShopTables

# The aisle used by the catalog filter and delete examples.
EXAMPLE_AISLE = 54


def union_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prior and train lines stacked by column name, copies kept."""
    lines = ShopTables(spark, base_dir).order_lines
    return L.union_order_lines(lines.where(F.col("eval_set") == "prior"), lines.where(F.col("eval_set") == "train"))


def enrich_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line with its product and aisle; unknown ones drop out."""
    t = ShopTables(spark, base_dir)
    return L.enrich_lines(t.order_lines, t.products, t.aisles)


def named_baskets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product names of every order in cart order, NULL for unknown products."""
    t = ShopTables(spark, base_dir)
    return L.named_baskets(t.order_lines, t.products)


def order_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct lines with their order's user and attributes."""
    t = ShopTables(spark, base_dir)
    return L.order_facts(t.shop_orders, t.order_lines)


def filter_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products of the example aisle among those named in the cart log."""
    t = ShopTables(spark, base_dir)
    ids = t.cart_events.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return K.filter_products(t.products, aisle_id=EXAMPLE_AISLE, product_ids=ids)


def product_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """First catalog page (10 products, newest first) of every aisle."""
    t = ShopTables(spark, base_dir)
    return K.product_listing(t.products, t.aisles, t.departments, t.aisles, limit=10, page=1)


def catalog_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All catalog pages of every department, and of the products in every stored cart."""
    t = ShopTables(spark, base_dir)
    departments = t.departments.select(F.lit("department").alias("filter"), F.col("department_id").alias("request_id"))
    in_department = t.products.join(F.broadcast(departments), F.col("department_id") == F.col("request_id"))
    carts = C.explode_carts(t.cart_cookies).select(
        F.lit("product_ids").alias("filter"), F.col("user_id").alias("request_id"), "product_id"
    )
    in_cart = carts.distinct().join(F.broadcast(t.products), "product_id")
    return K.catalog_pages(in_department.unionByName(in_cart), t.aisles, t.departments)


def list_aisles(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.list_aisles(ShopTables(spark, base_dir).aisles)


def list_departments(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.list_departments(ShopTables(spark, base_dir).departments)


def paginate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Third page of ten products, highest id first."""
    products = ShopTables(spark, base_dir).products
    page = K.paginate(products, [F.col("product_id").desc()], limit=10, page=3)
    return page.select("position", "product_id", "product_name", "aisle_id", "department_id")


def page_info(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paging metadata of page 2 of every aisle's product list."""
    t = ShopTables(spark, base_dir)
    per_aisle = t.products.groupBy("aisle_id").agg(F.count(F.lit(1)).alias("n"))
    counts = t.aisles.select("aisle_id").join(per_aisle, "aisle_id", "left").select(
        "aisle_id", F.coalesce("n", F.lit(0)).alias("total_records")
    )
    return K.page_info(counts, limit=10, page=2).select(
        "aisle_id", "total_records", "current_page", "total_pages", "next_page", "prev_page"
    )


def order_line_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of every train order with catalog details."""
    t = ShopTables(spark, base_dir)
    train = t.shop_orders.where(F.col("eval_set") == "train")
    return K.order_line_details(train, t.order_lines, t.products, t.departments)


def order_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """First history page of every customer with lines nested."""
    t = ShopTables(spark, base_dir)
    return K.order_history(t.shop_orders, t.order_lines, t.products, t.departments, limit=10, page=1)


def cart_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog details of everything in the stored carts."""
    t = ShopTables(spark, base_dir)
    return K.cart_details(C.explode_carts(t.cart_cookies), t.products, t.departments)


def product_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every product with its image path and placeholder price."""
    t = ShopTables(spark, base_dir)
    return K.product_cards(t.products, t.departments, seed=42)


def explode_carts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored cart cookies as one row per item."""
    return C.explode_carts(ShopTables(spark, base_dir).cart_cookies)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over views named after the tables.

UNION_ORDER_LINES_SQL = """
SELECT * FROM order_lines WHERE eval_set = 'prior'
UNION ALL
SELECT * FROM order_lines WHERE eval_set = 'train'"""

ENRICH_LINES_SQL = """
SELECT l.order_id, l.product_id, l.add_to_cart_order, l.reordered, l.eval_set,
       p.product_name, p.aisle_id, p.department_id, a.aisle
FROM order_lines l JOIN products p USING (product_id) JOIN aisles a ON a.aisle_id = p.aisle_id"""

NAMED_BASKETS_SQL = """
SELECT l.order_id, list(p.product_name ORDER BY l.add_to_cart_order, l.product_id) AS names
FROM (SELECT DISTINCT * FROM order_lines) l LEFT JOIN products p USING (product_id)
GROUP BY l.order_id"""

ORDER_FACTS_SQL = """
SELECT l.order_id, l.product_id, l.add_to_cart_order, l.reordered, l.eval_set,
       o.user_id, o.order_number, o.order_dow, o.order_hour_of_day,
       CASE WHEN isnan(o.days_since_prior_order) THEN NULL
            ELSE o.days_since_prior_order::INT END AS days_since_prior_order
FROM (SELECT DISTINCT * FROM order_lines) l JOIN shop_orders o USING (order_id)"""

FILTER_PRODUCTS_SQL = f"""
SELECT * FROM products
WHERE aisle_id = {EXAMPLE_AISLE}
  AND product_id IN (SELECT product_id FROM cart_events WHERE product_id IS NOT NULL)"""

PRODUCT_LISTING_SQL = """
WITH catalog AS (
  SELECT p.aisle_id, p.product_id, p.product_name, a.aisle, d.department,
         row_number() OVER (PARTITION BY p.aisle_id ORDER BY p.product_id DESC)::INT AS position
  FROM products p JOIN aisles a ON a.aisle_id = p.aisle_id
  JOIN departments d ON d.department_id = p.department_id)
SELECT aisle_id, position, product_id, product_name, aisle, department
FROM catalog WHERE position <= 10"""

LIST_AISLES_SQL = """
SELECT row_number() OVER (ORDER BY aisle_id DESC)::INT AS position, aisle_id, aisle FROM aisles"""

LIST_DEPARTMENTS_SQL = """
SELECT row_number() OVER (ORDER BY department_id DESC)::INT AS position, department_id, department
FROM departments"""

PAGINATE_SQL = """
SELECT (row_number() OVER (ORDER BY product_id DESC) + 20)::INT AS position, *
FROM (SELECT * FROM products ORDER BY product_id DESC LIMIT 10 OFFSET 20)"""

PAGE_INFO_SQL = """
WITH counts AS (
  SELECT a.aisle_id, count(p.product_id)::BIGINT AS total_records
  FROM aisles a LEFT JOIN products p ON p.aisle_id = a.aisle_id GROUP BY a.aisle_id)
SELECT aisle_id, total_records, 2 AS current_page, ceil(total_records / 10)::BIGINT AS total_pages,
       CASE WHEN 2 < ceil(total_records / 10) THEN 3 END::INT AS next_page, 1 AS prev_page
FROM counts"""

ORDER_LINE_DETAILS_SQL = """
SELECT DISTINCT l.order_id, l.product_id, p.product_name, p.aisle_id, d.department, l.add_to_cart_order
FROM order_lines l JOIN products p USING (product_id)
JOIN departments d ON d.department_id = p.department_id
WHERE l.order_id IN (SELECT order_id FROM shop_orders WHERE eval_set = 'train')"""

ORDER_HISTORY_SQL = """
WITH paged AS (
  SELECT user_id, order_id, order_dow, order_hour_of_day,
         row_number() OVER (PARTITION BY user_id ORDER BY order_id DESC)::INT AS position
  FROM shop_orders),
lines AS (
  SELECT DISTINCT l.order_id, l.product_id, p.product_name, p.aisle_id, d.department, l.add_to_cart_order
  FROM order_lines l JOIN products p USING (product_id)
  JOIN departments d ON d.department_id = p.department_id),
nested AS (
  SELECT order_id,
         list(struct_pack(product_id := product_id, product_name := product_name,
                          aisle_id := aisle_id, department := department)
              ORDER BY add_to_cart_order, product_id) AS products
  FROM lines GROUP BY order_id)
SELECT p.user_id, p.position, p.order_id, p.order_dow, p.order_hour_of_day,
       coalesce(n.products, []) AS products
FROM paged p LEFT JOIN nested n USING (order_id) WHERE p.position <= 10"""

PRODUCT_CARDS_SQL = """
SELECT p.product_id, p.product_name, d.department,
       '/images/' || d.department || '.png' AS image,
       ((10 + (('0x' || substr(md5('42:' || p.product_id::VARCHAR), 1, 8))::UBIGINT % 191)) * 10)::INT AS price
FROM products p LEFT JOIN departments d USING (department_id)"""
