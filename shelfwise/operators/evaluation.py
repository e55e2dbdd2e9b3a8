"""How well recommenders find the product that a basket lacks.

The last product of every test basket is hidden, and each method is asked for
it, given the others. Only the hidden product's rank matters, so no list is
built: for a ranked list it is the product's place less the basket's own
products before it, for item-to-item scores one more than the number of products
that score higher.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.operators.lines import join_by_item

#: Products that a customer is shown.
SHOWN = 20


def hide_last(lines: DataFrame) -> DataFrame:
    """Lines of the baskets with two or more products, the last one marked ``hidden``.

    ``lines`` has one row per ``order_id`` and ``product_id``; the last is the one
    with the highest ``add_to_cart_order``, then ``product_id``. Other columns stay.
    """
    basket = Window.partitionBy("order_id")
    last = F.row_number().over(basket.orderBy(F.desc_nulls_last("add_to_cart_order"), F.desc("product_id")))
    return lines.select("*", (last == 1).alias("hidden"), F.count(F.lit(1)).over(basket).alias("size")).where("size >= 2")


def list_ranks(tests: DataFrame, scores: DataFrame, keys: list[str]) -> DataFrame:
    """``order_id, rank`` of the hidden product in the list of products that its keys share.

    ``scores`` has ``keys, product_id, score``; lists go by score descending, then
    product. Products without a score are in no list: their orders have no row.
    """
    listed = Window.partitionBy(*keys or [F.lit(0)]).orderBy(F.desc("score"), "product_id")
    places = scores.select(*keys, "product_id", F.row_number().over(listed).alias("place"))
    in_basket = Window.partitionBy("order_id")
    sought = F.max(F.when(F.col("hidden"), F.col("place"))).over(in_basket)
    placed = tests.join(places, [*keys, "product_id"]).select("order_id", "place", sought.alias("sought"))
    ranks = placed.where(F.col("place") <= F.col("sought")).groupBy("order_id", "sought")
    # The hidden product itself is among those counted.
    return ranks.agg((F.col("sought") - F.count(F.lit(1)) + 1).alias("rank")).select("order_id", "rank")


def edge_ranks(tests: DataFrame, edges: DataFrame, shown: int = SHOWN) -> DataFrame:
    """``order_id, rank`` of the hidden product by the best edge from a product of the basket.

    ``edges`` has ``item, related_item, confidence``. Ranks up to ``shown`` are exact,
    others are higher than that. Of each product's edges, those after the first
    ``shown`` plus the basket's size can not be among the first ``shown`` outside the
    basket, which bounds what popular products add.
    """
    best_first = Window.partitionBy("item").orderBy(F.desc("confidence"), "related_item")
    hidden = tests.where("hidden").select("order_id", F.col("product_id").alias("sought"))
    shown_items = tests.where("not hidden").select("order_id", F.col("product_id").alias("item"), "size")
    asked = shown_items.join(hidden, "order_id")
    direct = edges.select("item", F.col("related_item").alias("sought"), "confidence")
    reached = asked.join(direct, ["item", "sought"]).groupBy("order_id", "sought").agg(F.max("confidence").alias("score"))
    ahead = (F.col("confidence") > F.col("score")) | ((F.col("confidence") == F.col("score")) & (F.col("related_item") < F.col("sought")))
    places = edges.withColumn("place", F.row_number().over(best_first))
    before = (
        join_by_item(shown_items.join(reached, "order_id"), places, "order_id")
        .where((F.col("place") <= F.col("size") + shown) & ahead)
        .select("order_id", F.col("related_item").alias("item"))
        .distinct()
        .join(shown_items.select("order_id", "item"), ["order_id", "item"], "left_anti")
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return reached.join(before, "order_id", "left").select("order_id", (F.coalesce("n", F.lit(0)) + 1).alias("rank"))


def ranks_by_method(tests: DataFrame, methods: dict[str, DataFrame], shown: int = SHOWN) -> DataFrame:
    """``order_id, product_id, method, rank`` of every hidden product; NULL where it is not shown."""
    hidden = tests.where("hidden").select("order_id", "product_id")

    def of(name: str, ranks: DataFrame) -> DataFrame:
        rank = F.when(F.col("rank") <= shown, F.col("rank")).cast("int").alias("rank")
        return hidden.join(ranks, "order_id", "left").select("order_id", "product_id", F.lit(name).alias("method"), rank)

    first, *rest = [of(name, ranks) for name, ranks in methods.items()]
    for other in rest:
        first = first.unionByName(other)
    return first


def summarize_ranks(ranks: DataFrame, methods: list[str]) -> DataFrame:
    """``method, orders, hits, hit_rate, mean_reciprocal_rank``; both rates are NULL without orders."""
    found: Column = F.coalesce(1 / F.col("rank"), F.lit(0.0))
    summary = ranks.groupBy("method").agg(
        F.count(F.lit(1)).alias("orders"), F.count("rank").alias("hits"), F.avg(found).alias("mean_reciprocal_rank")
    )
    every = ranks.sparkSession.createDataFrame([(m,) for m in methods], "method string")
    return every.join(summary, "method", "left").select(
        "method",
        F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("hits", F.lit(0)).alias("hits"),
        (F.col("hits") / F.col("orders")).alias("hit_rate"),
        "mean_reciprocal_rank",
    )
