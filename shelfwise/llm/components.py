"""Connected components of a link table, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in the links ``a, b``.

    The component is the smallest id that links reach. Each step replaces
    every id by the smallest among itself and its neighbours and drops links
    that end where they start, so groups collapse in a few steps, and a large
    group in the first ones; the driver only sees whether links are left.
    """
    links = stored(links.select("a", "b").where("a != b").distinct(), "links")
    found = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = stored(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("to")), "smallest")
        if found is None:
            found = smallest.select(F.col("a").alias("id"), F.col("to").alias("component"))
        else:
            moved = smallest.select(F.col("a").alias("component"), "to")
            found = found.join(moved, "component", "left").select("id", F.coalesce("to", "component").alias("component"))
        ends = [smallest.select(F.col("a").alias(c), F.col("to").alias(f"{c}_to")) for c in ("a", "b")]
        links = links.join(ends[0], "a").join(ends[1], "b").select(F.col("a_to").alias("a"), F.col("b_to").alias("b"))
        links = stored(links.where("a != b").distinct(), "links")
        if links.isEmpty():
            return found
