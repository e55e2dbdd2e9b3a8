"""In which order customers take up products: paths over their successive orders.

A customer follows a path in at most one way, since only the first purchase of
each product counts. So every level keeps one row per customer and path, with
the start of the path's last product, and the next level extends these rows by
a product that the customer took up later. A path can only be frequent if the
path without its first product is too, which limits the products tried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import reliable_checkpoint


def first_purchases(facts: DataFrame) -> DataFrame:
    """``user_id, product_id, start``: the lowest ``order_number`` in which a customer bought a product."""
    return facts.groupBy("user_id", "product_id").agg(F.min("order_number").alias("start"))


def _frequent(grown: DataFrame, total: int, min_support: float) -> DataFrame:
    """Paths among ``grown`` that enough customers follow, each with an id."""
    counts = grown.groupBy("before_id", "product_id").agg(F.count(F.lit(1)).alias("customers"))
    kept = counts.where(F.col("customers") / total >= min_support)
    return reliable_checkpoint(kept.withColumn("path_id", F.monotonically_increasing_id()))


def _extensions(paths: DataFrame) -> DataFrame:
    """``before_id, product_id``: paths with the products that may follow them.

    ``b`` may follow path ``a`` if ``a`` without its first product, and then
    ``b``, is a frequent path.
    """
    length = F.size("path")
    ends = paths.select("path_id", F.slice("path", F.lit(2), length - 1).alias("shared"))
    starts = paths.select(F.slice("path", F.lit(1), length - 1).alias("shared"), F.col("path")[length - 1].alias("product_id"))
    return ends.join(starts, "shared").select(F.col("path_id").alias("before_id"), "product_id")


def purchase_paths(facts: DataFrame, min_support: float) -> DataFrame:
    """Paths of two or more products that a share of ``min_support`` of all customers follow.

    ``facts`` has ``user_id, product_id, order_number``; repeated rows don't matter.
    Returns ``path, customers, support, confidence``. ``confidence`` is the share of
    those who follow the path without its last product. Products started in the
    same order do not follow each other. No purchases give no rows.
    """
    spark = facts.sparkSession
    starts = reliable_checkpoint(first_purchases(facts))
    total = starts.select("user_id").distinct().count()
    result = spark.createDataFrame([], "path array<bigint>, customers bigint, support double, confidence double")
    if not total:
        return result
    products = starts.withColumn("before_id", F.lit(0).cast("long"))
    frequent = _frequent(products, total, min_support)
    paths = frequent.select("path_id", F.array("product_id").alias("path"), "customers")
    # Only frequent products can be on a path; from here on rows stay together by customer.
    starts = starts.join(frequent.select("product_id", "path_id"), "product_id").repartition("user_id")
    starts = reliable_checkpoint(starts)
    followed = starts.select("user_id", F.col("path_id").alias("before_id"), F.col("start").alias("reached"))
    starts = starts.drop("path_id")
    extensions = None
    while True:
        if extensions is None:
            grown = followed.join(starts, "user_id")
        else:
            grown = followed.join(extensions, "before_id").join(starts, ["user_id", "product_id"])
        grown = grown.where(F.col("start") > F.col("reached")).select("user_id", "before_id", "product_id", "start")
        frequent = _frequent(grown, total, min_support)
        if frequent.isEmpty():
            return result
        before = paths.select(F.col("path_id").alias("before_id"), F.col("path").alias("head"), F.col("customers").alias("came"))
        paths = reliable_checkpoint(
            frequent.join(before, "before_id").select(
                "path_id", F.concat("head", F.array("product_id")).alias("path"), "customers", "came"
            )
        )
        result = result.unionByName(
            paths.select(
                "path",
                "customers",
                (F.col("customers") / total).alias("support"),
                (F.col("customers") / F.col("came")).alias("confidence"),
            )
        )
        extensions = reliable_checkpoint(_extensions(paths))
        if extensions.isEmpty():
            return result
        kept = grown.join(frequent.drop("customers"), ["before_id", "product_id"])
        followed = reliable_checkpoint(
            kept.select("user_id", F.col("path_id").alias("before_id"), F.col("start").alias("reached"))
        )
