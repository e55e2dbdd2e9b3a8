"""Counts of products and product pairs in baskets, and the edges they make.

The counts of several sets of baskets add up, so stored ones can take in new
orders without the old ones being read again. Thresholds are compared in whole
numbers: no edge depends on how a fraction was rounded.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.lines import each_with_later, stored_baskets
from shelfwise.session import stored


class BasketCounts(NamedTuple):
    """``baskets`` (one row, ``n``), ``singles`` (``item, n``) and ``pairs`` (``first < second, n``)."""

    baskets: DataFrame
    singles: DataFrame
    pairs: DataFrame


def count_baskets(baskets: DataFrame, min_share: float | None = None) -> BasketCounts:
    """Counts over baskets: distinct ``(order_id, item)`` pairs, or stored baskets with their sorted ``items``.

    With ``min_share``, pairs of items that are in a smaller share of the baskets
    are not counted, which saves most of the work where no edge could use them.
    """
    if "items" not in baskets.columns:
        baskets = stored_baskets(baskets)
    total = baskets.agg(F.count("order_id").alias("n"))
    singles = baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    first = each_with_later(baskets.select("items"), "first")
    if min_share is None:
        pairs = each_with_later(first, "second")
    else:
        singles = stored(singles, "singles")
        frequent = singles.where(at_least(F.col("n"), min_share, F.lit(total.first()["n"]))).select("item")
        first = first.join(frequent.toDF("first"), "first", "left_semi")
        pairs = each_with_later(first, "second").join(frequent.toDF("second"), "second", "left_semi")
    return BasketCounts(total, singles, pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("n")))


def add_counts(old: BasketCounts, new: BasketCounts) -> BasketCounts:
    """The counts of both sets of baskets, which must not share any."""
    return BasketCounts(
        old.baskets.unionByName(new.baskets).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")),
        old.singles.unionByName(new.singles).groupBy("item").agg(F.sum("n").alias("n")),
        old.pairs.unionByName(new.pairs).groupBy("first", "second").agg(F.sum("n").alias("n")),
    )


def at_least(count: Column, share: float, whole: Column) -> Column:
    """Whether ``count / whole`` is at least the share, which is taken as the decimal number it was written as."""
    exact = Fraction(str(share))
    return count * exact.denominator >= whole * exact.numerator


def pair_edges(counts: BasketCounts, min_support: float, min_confidence: float) -> DataFrame:
    """``item, related_item, confidence`` of all pairs bought together more often than by chance."""
    n = counts.baskets.first()["n"] or 0
    single = counts.singles.select(F.col("item").alias("of"), F.col("n").alias("n_of"))
    frequent = counts.pairs.where(at_least(F.col("n"), min_support, F.lit(n)))
    known = frequent.join(single.toDF("first", "n_first"), "first").join(single.toDF("second", "n_second"), "second")
    big = lambda c: F.col(c).cast("decimal(19,0)")
    linked = known.where(big("n") * F.lit(n).cast("decimal(19,0)") > big("n_first") * big("n_second"))
    both = F.inline(
        F.array(
            F.struct(F.col("first").alias("item"), F.col("second").alias("related_item"), F.col("n_first").alias("n_item")),
            F.struct(F.col("second").alias("item"), F.col("first").alias("related_item"), F.col("n_second").alias("n_item")),
        )
    )
    return (
        linked.select("n", both)
        .where(at_least(F.col("n"), min_confidence, F.col("n_item")))
        .select("item", "related_item", (F.col("n") / F.col("n_item")).alias("confidence"))
    )
