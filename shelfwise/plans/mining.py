"""Market-basket jobs over a folder of shop tables.

Each function takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` and returns a DataFrame. Product baskets are built from every
order line, whether or not the order is in ``shop_orders`` and whether or
not the product is in the catalog; exact copies count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import lines as L
from shelfwise.operators import mining as M
from shelfwise.operators.paths import purchase_paths
from shelfwise.tables import ShopTables

# Support threshold for the product itemset reports. The miner's own default
# of 0.1 leaves only the carrier bag, which is in most orders.
REPORT_MIN_SUPPORT = 0.01
# Confidence default of the command-line miner, used for nested relations.
RELATION_MIN_CONFIDENCE = 0.5
# Share of the customers who take up products in the order of a path.
PATH_MIN_SUPPORT = 0.05


def product_basket_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct ``(order_id, item)`` pairs of all order lines."""
    return L.basket_items(ShopTables(spark, base_dir).order_lines, "product_id")


def product_baskets(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.baskets(ShopTables(spark, base_dir).order_lines, "product_id")


def baskets(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per order: the sorted set of its product ids."""
    return product_baskets(spark, base_dir).select("order_id", "items")


def item_supports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Baskets holding each product and their share of all baskets."""
    items = product_basket_items(spark, base_dir)
    return M.item_supports(items).select(
        F.col("item").alias("product_id"), "freq", "support"
    )


def encode_baskets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sparse one-hot rows of every basket over the sorted product vocabulary."""
    return M.encode_baskets(product_basket_items(spark, base_dir))


def frequent_itemsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product itemsets in at least one percent of baskets."""
    return M.frequent_itemsets(product_baskets(spark, base_dir), REPORT_MIN_SUPPORT)


def _report_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    itemsets = M.frequent_itemsets(product_baskets(spark, base_dir), REPORT_MIN_SUPPORT)
    return M.association_rules(itemsets)


def association_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """All rules of the one-percent itemsets, empty antecedents included."""
    return _report_rules(spark, base_dir).select(*M.RULE_COLUMNS)


def filter_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rules with confidence at least 0.5 and lift at least 1."""
    return M.filter_rules(_report_rules(spark, base_dir), 0.5, 1.0).select(*M.RULE_COLUMNS)


def rule_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rules with both sides non-empty and confidence at least 0.001, scored."""
    return M.rule_metrics(_report_rules(spark, base_dir), 0.001)


def positive_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored rules with lift above 1."""
    return M.positive_rules(M.rule_metrics(_report_rules(spark, base_dir), 0.001)).select(
        *M.RULE_COLUMNS
    )


def item_affinity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest positive-lift rule confidence per product pair."""
    rules = M.positive_rules(M.rule_metrics(_report_rules(spark, base_dir), 0.001))
    return M.item_affinity(rules)


def mine_relations(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-percent itemsets with their rules of confidence at least 0.5, nested."""
    return M.mine_relations(
        product_baskets(spark, base_dir), REPORT_MIN_SUPPORT, RELATION_MIN_CONFIDENCE, 0.0
    )


def multi_item_relations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nested relations of two or more products."""
    return M.multi_item_relations(mine_relations(spark, base_dir))


def rule_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products that appear in any multi-item relation, and how many."""
    return M.rule_coverage(multi_item_relations(spark, base_dir))


def purchase_paths_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The orders in which at least a twentieth of the customers take up products."""
    t = ShopTables(spark, base_dir)
    orders = t.shop_orders.select("order_id", "user_id", "order_number")
    facts = t.order_lines.select("order_id", "product_id").join(orders, "order_id")
    return purchase_paths(facts, PATH_MIN_SUPPORT)


# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements over views named after the tables, stating what each
# job returns. Itemsets are found level by level (Apriori): the frequent
# k-itemsets held by each basket are extended by a larger frequent item of
# the same basket and counted. The statements stop at SQL_LEVELS items; a
# result with no itemset of that size is therefore complete.

SQL_LEVELS = 12
PRODUCT_LINES_SQL = "SELECT DISTINCT order_id, product_id AS item FROM order_lines"


def itemset_ctes(min_support: float, lines_sql: str = PRODUCT_LINES_SQL, levels: int = SQL_LEVELS) -> str:
    """WITH-clause bodies defining ``n``, ``itemsets`` and ``rules``."""
    s = repr(min_support)
    parts = [
        f"lines AS ({lines_sql})",
        "n AS (SELECT count(DISTINCT order_id)::DOUBLE AS n FROM lines)",
        f"""f1 AS (SELECT [item] AS items, count(*)::BIGINT AS freq FROM lines GROUP BY item
           HAVING count(*) / (SELECT n FROM n) >= {s})""",
        "frequent_lines AS (SELECT l.order_id, l.item FROM lines l JOIN f1 ON f1.items = [l.item])",
        "o1 AS (SELECT order_id, [item] AS items, item AS last FROM frequent_lines)",
    ]
    for k in range(2, levels + 1):
        parts.append(
            f"""c{k} AS (SELECT o.order_id, list_append(o.items, l.item) AS items, l.item AS last
           FROM o{k - 1} o JOIN frequent_lines l ON l.order_id = o.order_id AND l.item > o.last)"""
        )
        parts.append(
            f"""f{k} AS (SELECT items, count(*)::BIGINT AS freq FROM c{k} GROUP BY items
           HAVING count(*) / (SELECT n FROM n) >= {s})"""
        )
        parts.append(f"o{k} AS (SELECT c.* FROM c{k} c SEMI JOIN f{k} USING (items))")
    union = " UNION ALL ".join(f"SELECT items, freq FROM f{k}" for k in range(1, levels + 1))
    parts.append(f"itemsets AS (SELECT items, freq, freq / (SELECT n FROM n) AS support FROM ({union}))")
    parts.append(
        """masks AS (
  SELECT items, support, unnest(range(1, (1 << len(items))::BIGINT)) AS mask FROM itemsets)"""
    )
    parts.append(
        """splits AS (
  SELECT items, support,
         list_filter(items, lambda x, i: ((mask >> (i - 1)) & 1) = 0) AS antecedent,
         list_filter(items, lambda x, i: ((mask >> (i - 1)) & 1) = 1) AS consequent
  FROM masks)"""
    )
    parts.append(
        """rules AS (
  SELECT s.items, s.antecedent, s.consequent, s.support,
         coalesce(a.support, 1.0) AS antecedent_support, c.support AS consequent_support,
         s.support / coalesce(a.support, 1.0) AS confidence,
         s.support / coalesce(a.support, 1.0) / c.support AS lift
  FROM splits s LEFT JOIN itemsets a ON a.items = s.antecedent
  JOIN itemsets c ON c.items = s.consequent)"""
    )
    return ",\n".join(parts)


BASKETS_SQL = """
SELECT order_id, list(DISTINCT product_id ORDER BY product_id) AS items
FROM order_lines GROUP BY order_id"""

ITEM_SUPPORTS_SQL = """
WITH lines AS (SELECT DISTINCT order_id, product_id FROM order_lines),
     n AS (SELECT count(DISTINCT order_id)::DOUBLE AS n FROM lines)
SELECT product_id, count(*)::BIGINT AS freq, count(*) / (SELECT n FROM n) AS support
FROM lines GROUP BY product_id"""

ENCODE_BASKETS_SQL = """
WITH lines AS (SELECT DISTINCT order_id, product_id FROM order_lines),
     vocab AS (SELECT product_id, (row_number() OVER (ORDER BY product_id) - 1)::INT AS idx
               FROM (SELECT DISTINCT product_id FROM lines))
SELECT order_id, (SELECT count(*) FROM vocab)::INT AS size, list(idx ORDER BY idx) AS indices
FROM lines JOIN vocab USING (product_id) GROUP BY order_id"""

FREQUENT_ITEMSETS_SQL = f"""
WITH {itemset_ctes(REPORT_MIN_SUPPORT)}
SELECT items, freq, support FROM itemsets"""

ASSOCIATION_RULES_SQL = f"""
WITH {itemset_ctes(REPORT_MIN_SUPPORT)}
SELECT antecedent, consequent, support, confidence, lift FROM rules"""

FILTER_RULES_SQL = f"""
WITH {itemset_ctes(REPORT_MIN_SUPPORT)}
SELECT antecedent, consequent, support, confidence, lift FROM rules
WHERE confidence >= 0.5 AND lift >= 1.0"""

RULE_METRICS_SQL = f"""
WITH {itemset_ctes(REPORT_MIN_SUPPORT)}
SELECT antecedent, consequent, antecedent_support, consequent_support, support, confidence, lift,
       support - antecedent_support * consequent_support AS leverage,
       CASE WHEN confidence = 1.0 THEN NULL ELSE (1 - consequent_support) / (1 - confidence) END AS conviction
FROM rules WHERE len(antecedent) > 0 AND confidence >= 0.001"""

POSITIVE_RULES_SQL = f"""
WITH {itemset_ctes(REPORT_MIN_SUPPORT)}
SELECT antecedent, consequent, support, confidence, lift
FROM rules WHERE len(antecedent) > 0 AND confidence >= 0.001 AND lift > 1.0"""

ITEM_AFFINITY_SQL = f"""
WITH {itemset_ctes(REPORT_MIN_SUPPORT)},
kept AS (SELECT * FROM rules WHERE len(antecedent) > 0 AND confidence >= 0.001 AND lift > 1.0),
sides AS (SELECT unnest(antecedent) AS item, consequent, confidence FROM kept),
pairs AS (SELECT item, unnest(consequent) AS related_item, confidence FROM sides)
SELECT item, related_item, max(confidence) AS confidence FROM pairs GROUP BY item, related_item"""


def relations_sql(min_support: float, min_confidence: float, min_items: int = 1) -> str:
    return f"""
WITH {itemset_ctes(min_support)}
SELECT items, support,
       list(struct_pack(items_base := antecedent, items_add := consequent,
                        confidence := confidence, lift := lift)
            ORDER BY len(antecedent), antecedent) AS ordered_statistics
FROM rules WHERE confidence >= {min_confidence!r} AND lift >= 0.0 AND len(items) >= {min_items}
GROUP BY items, support"""


MINE_RELATIONS_SQL = relations_sql(REPORT_MIN_SUPPORT, RELATION_MIN_CONFIDENCE)

MULTI_ITEM_RELATIONS_SQL = relations_sql(REPORT_MIN_SUPPORT, RELATION_MIN_CONFIDENCE, 2)

RULE_COVERAGE_SQL = f"""
WITH relations AS ({MULTI_ITEM_RELATIONS_SQL}),
     items AS (SELECT DISTINCT unnest(items) AS item FROM relations)
SELECT count(item)::BIGINT AS n_items, coalesce(list(item ORDER BY item), []) AS items FROM items"""
