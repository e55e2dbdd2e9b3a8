"""Carts that their users leave alone: the cart as it was when a pause began.

A pause is at least a whole day long, so only a user's last event of a day can
begin one. Days are therefore summed up first, and only these sums are put in
order. A product is in the cart at a pause if it was added before and not
removed between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.operators.carts import ADD, CHECKOUT, DAY_MICROS, REMOVE


def pauses(segmented: DataFrame, idle_days: int) -> DataFrame:
    """Events that the user's next one follows ``idle_days`` (1 or more) later, or never.

    Takes the result of :func:`~shelfwise.operators.carts.segment_events` and
    returns ``event_id, user_id, seg, idle_since, paused``, the last being the
    event's key. Checkouts leave no cart and begin no pause.
    """
    days = segmented.groupBy("user_id", F.shiftright("key", 32).alias("day")).agg(
        F.max("key").alias("paused"),
        F.max_by("event_id", "key").alias("event_id"),
        F.max_by("seg", "key").alias("seg"),
        F.max_by("code", "key").alias("code"),
        F.max("ts").alias("idle_since"),
        F.min("ts").alias("first_ts"),
    )
    following = F.lead("first_ts").over(Window.partitionBy("user_id").orderBy("day"))
    idle = F.unix_micros("following") - F.unix_micros("idle_since") >= idle_days * DAY_MICROS
    return (
        days.withColumn("following", following)
        .where((F.col("code") != CHECKOUT) & (F.col("following").isNull() | idle))
        .select("event_id", "user_id", "seg", "idle_since", "paused")
    )


def carts_at(segmented: DataFrame, paused: DataFrame) -> DataFrame:
    """``event_id, user_id, idle_since, product_ids, quantity`` of the pauses with a filled cart."""
    later = Window.partitionBy("user_id", "seg", "product_id").orderBy("key").rowsBetween(1, Window.unboundedFollowing)
    adds = (
        segmented.where(F.col("code").isin(ADD, REMOVE))
        .select("user_id", "seg", "product_id", "code", "qty", "key", F.min(F.when(F.col("code") == REMOVE, F.col("key"))).over(later).alias("removed"))
        .where(F.col("code") == ADD)
    )
    held = (F.col("key") <= F.col("paused")) & (F.col("removed").isNull() | (F.col("removed") > F.col("paused")))
    return (
        adds.join(paused, ["user_id", "seg"])
        .where(held)
        .groupBy("event_id", "user_id", "idle_since")
        .agg(F.array_sort(F.collect_set("product_id")).alias("product_ids"), F.sum("qty").alias("quantity"))
    )
