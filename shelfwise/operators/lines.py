"""Order-line operators: stacking, enrichment, facts and baskets.

A basket is the set of items of one order, in one of two forms: long, with
distinct ``(order_id, item)`` pairs, or one row per order with its sorted
``items``. What is bought together is counted on the second form, since a
basket's pairs are then found in its own row, without a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import stored
from shelfwise.tables import by_order, clean_gap, distinct_lines


def union_order_lines(prior: DataFrame, train: DataFrame) -> DataFrame:
    """UNION ALL of two line tables by column name; repeats stay."""
    return prior.unionByName(train)


def enrich_lines(order_lines: DataFrame, products: DataFrame, aisles: DataFrame) -> DataFrame:
    """Lines with product name, aisle and department; unknown ids drop out.

    The catalog tables are dimension tables of fixed size (tens of thousands
    of products, about a hundred aisles), so both joins are broadcast and the
    line table is never shuffled.
    """
    prod = products.select("product_id", "product_name", "aisle_id", "department_id")
    return (
        order_lines.join(F.broadcast(prod), "product_id", "inner")
        .join(F.broadcast(aisles.select("aisle_id", "aisle")), "aisle_id", "inner")
        .select(
            "order_id",
            "product_id",
            "add_to_cart_order",
            "reordered",
            "eval_set",
            "product_name",
            "aisle_id",
            "department_id",
            "aisle",
        )
    )


def order_facts(shop_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Each distinct line with its order's user and attributes (inner join)."""
    orders = shop_orders.select(
        "order_id",
        "user_id",
        "order_number",
        "order_dow",
        "order_hour_of_day",
        clean_gap().alias("days_since_prior_order"),
    )
    return distinct_lines(order_lines).join(orders, "order_id", "inner").select(
        "order_id",
        "product_id",
        "add_to_cart_order",
        "reordered",
        "eval_set",
        "user_id",
        "order_number",
        "order_dow",
        "order_hour_of_day",
        "days_since_prior_order",
    )


def basket_items(lines: DataFrame, item_col: str = "product_id") -> DataFrame:
    """Long-form baskets: distinct ``(order_id, item)`` pairs, dealt by order."""
    return by_order(lines.select("order_id", F.col(item_col).alias("item"))).dropDuplicates()


#: Parts that the lines of one item are spread over when they meet what belongs to the item.
ITEM_PARTS = 32


def join_by_item(basket_lines: DataFrame, by_item: DataFrame, basket_col: str, on: tuple[str, ...] = ("item",)) -> DataFrame:
    """Basket lines with the rows of their ``item``, or other columns ``on``, in ``by_item``.

    An item in most baskets would send its lines to one task. Its lines are
    split by basket, and the rows of ``by_item``, the far smaller table, are
    copied to every part. The copies are dealt out before the join, so that
    Spark judges by their real size whether every task can hold them all.
    """
    part = F.pmod(F.xxhash64(basket_col), F.lit(ITEM_PARTS)).cast("int")
    parts = F.explode(F.sequence(F.lit(0), F.lit(ITEM_PARTS - 1)))
    keys = [*on, "_part"]
    copies = by_item.withColumn("_part", parts).repartition(*keys)
    return basket_lines.withColumn("_part", part).join(copies, keys).drop("_part")


def baskets(lines: DataFrame, item_col: str = "product_id") -> DataFrame:
    """One row per order: ``items`` = its distinct items sorted ascending.

    ``item_col="aisle_id"`` on enriched lines gives aisle baskets.
    """
    dealt = by_order(lines.select("order_id", F.col(item_col).alias("item")))
    return dealt.groupBy("order_id").agg(F.array_sort(F.collect_set("item")).alias("items"))


def stored_baskets(baskets_or_items: DataFrame) -> DataFrame:
    """``order_id`` and sorted, distinct ``items`` per basket, from either form, written once.

    Compressed, a basket takes a few bytes an item, so that every count reads it
    anew instead of shuffling lines or keeping them in memory.
    """
    if "items" not in baskets_or_items.columns:
        return stored(baskets(baskets_or_items, "item"), "baskets")
    order_id = F.col("order_id") if "order_id" in baskets_or_items.columns else F.lit(None).cast("bigint").alias("order_id")
    items = F.array_sort(F.array_distinct("items")).alias("items")
    return stored(baskets_or_items.select(order_id, items), "baskets")


def each_with_later(rows: DataFrame, name: str) -> DataFrame:
    """A row for each of a row's ``items``, as column ``name``; ``items`` keeps those after it."""
    others = [c for c in rows.columns if c != "items"]
    taken = rows.select(*others, "items", F.posexplode("items").alias("_at", name))
    return taken.select(*others, name, F.expr("slice(items, _at + 2, size(items))").alias("items"))


def named_baskets(order_lines: DataFrame, products: DataFrame, first: int | None = None) -> DataFrame:
    """Product names per order in cart order; unknown products stay as NULL.

    Names follow ``add_to_cart_order`` then ``product_id``. ``first`` keeps
    the first N orders by id (``None`` keeps all).
    """
    names = products.select("product_id", "product_name")
    lines = distinct_lines(order_lines.select("order_id", "product_id", "add_to_cart_order"))
    out = (
        lines.join(F.broadcast(names), "product_id", "left")
        .groupBy("order_id")
        .agg(
            F.array_sort(
                F.collect_list(F.struct("add_to_cart_order", "product_id", "product_name"))
            ).alias("lines")
        )
        .select("order_id", F.transform("lines", lambda s: s["product_name"]).alias("names"))
    )
    if first is not None:
        out = out.orderBy("order_id").limit(first)
    return out
