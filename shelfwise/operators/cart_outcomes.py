"""How every cart in the event log ended: bought, rejected, emptied, expired or still open.

Checkouts and expiries already cut a user's log into segments (see
:mod:`shelfwise.operators.carts`). Within a segment a cart begins when its
number of lines rises from zero and is emptied when it falls back to zero, so a
segment holds any number of emptied carts and at most one that lasts to its
end. The number of lines is a running sum of the events that open or drop a
line; it runs day by day with the sums of earlier days carried over, so that
one very active user doesn't land on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.operators.carts import (
    ADD,
    CHECKOUT,
    DEFAULT_TTL_DAYS,
    REMOVE,
    segment_events,
    segment_lines,
    valid_events,
)
from shelfwise.session import reliable_checkpoint

SEGMENT = ["user_id", "seg"]


def line_changes(segmented: DataFrame) -> DataFrame:
    """Events that open (``change`` 1) or drop (-1) a cart line, with the quantity dropped."""
    of_product = Window.partitionBy(*SEGMENT, "product_id").orderBy("key")
    earlier = of_product.rowsBetween(Window.unboundedPreceding, -1)
    events = segmented.where(F.col("code").isin(ADD, REMOVE)).select(
        *SEGMENT,
        "product_id",
        "key",
        "event_id",
        "ts",
        "code",
        F.lag("code").over(of_product).alias("before"),
        F.sum(F.when(F.col("code") == ADD, F.col("qty"))).over(earlier).alias("added"),
        F.row_number().over(of_product).alias("n"),
    )
    # The adds since the last remove: everything added before, less what was added up to that remove.
    dropped = F.max(F.when(F.col("code") == REMOVE, F.coalesce("added", F.lit(0)))).over(earlier)
    change = F.when((F.col("code") == ADD) & (F.coalesce("before", F.lit(REMOVE)) == REMOVE), 1).when(
        (F.col("code") == REMOVE) & (F.col("before") == ADD), -1
    )
    return events.select(
        *SEGMENT, "product_id", "key", "event_id", "ts", change.alias("change"), (F.col("added") - F.coalesce(dropped, F.lit(0))).alias("quantity")
    ).where(F.col("change").isNotNull())


def cart_bounds(changes: DataFrame) -> DataFrame:
    """One row per cart: its first event and, if it was emptied, the event and line that it ended with."""
    changes = changes.withColumn("day", F.shiftright("key", 32))
    in_day = Window.partitionBy(*SEGMENT, "day").orderBy("key")
    before = Window.partitionBy(*SEGMENT).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = changes.groupBy(*SEGMENT, "day").agg(F.sum("change").alias("net"))
    days = days.select(*SEGMENT, "day", F.coalesce(F.sum("net").over(before), F.lit(0)).alias("carried"))
    n_lines = F.col("carried") + F.sum("change").over(in_day)
    bounds = (
        changes.join(days, [*SEGMENT, "day"])
        .withColumn("n_lines", n_lines)
        .where((F.col("n_lines") == 0) | ((F.col("n_lines") == 1) & (F.col("change") == 1)))
    )
    in_turn = Window.partitionBy(*SEGMENT).orderBy("key")
    return bounds.select(
        *SEGMENT,
        F.col("event_id").alias("start_event_id"),
        F.col("ts").alias("started_at"),
        "change",
        F.lead("ts").over(in_turn).alias("emptied_at"),
        F.lead("product_id").over(in_turn).alias("last_product"),
        F.lead("quantity").over(in_turn).alias("last_quantity"),
    ).where("change = 1").drop("change")


def cart_outcomes(events: DataFrame, products: DataFrame, ttl_days: int = DEFAULT_TTL_DAYS, as_of=None) -> DataFrame:
    """One row per cart: ``start_event_id, user_id, started_at, ended_at, outcome, product_ids, quantity``.

    A cart begins with an add to an empty cart. ``outcome`` is ``bought`` or
    ``rejected`` (a checkout, rejected if ``products`` lacks one of its products),
    ``emptied`` (its last line was removed), ``expired`` (``ttl_days`` without a
    valid event of the user, by ``as_of``, which defaults to the log's largest
    ``ts``) or ``open``. The products and their total quantity are those held just
    before the end. Events after ``as_of`` don't count.
    """
    if as_of is None:
        as_of = events.agg(F.max("ts")).first()[0]
    as_of = F.lit(as_of).cast("timestamp")
    segmented = reliable_checkpoint(segment_events(valid_events(events.where(F.col("ts") <= as_of)), ttl_days))
    carts = reliable_checkpoint(cart_bounds(line_changes(segmented)))
    emptied = carts.where(F.col("emptied_at").isNotNull()).select(
        "start_event_id",
        "user_id",
        "started_at",
        F.col("emptied_at").alias("ended_at"),
        F.lit("emptied").alias("outcome"),
        F.array("last_product").alias("product_ids"),
        F.col("last_quantity").cast("bigint").alias("quantity"),
    )
    known = F.broadcast(products.select("product_id", F.lit(True).alias("known")))
    held = (
        segment_lines(segmented)
        .join(known, "product_id", "left")
        .groupBy(*SEGMENT)
        .agg(
            F.array_sort(F.collect_list("product_id")).alias("product_ids"),
            F.sum("quantity").cast("bigint").alias("quantity"),
            F.count_if(F.col("known").isNull()).alias("unknown"),
        )
    )
    ends = segmented.groupBy(*SEGMENT).agg(F.max("ts").alias("last_ts"), F.max((F.col("code") == CHECKOUT).cast("int")).alias("checkout"))
    expiry = F.col("last_ts") + F.make_dt_interval(F.lit(ttl_days))
    checked_out = F.col("checkout") == 1
    lasting = carts.where(F.col("emptied_at").isNull()).join(held, SEGMENT).join(ends, SEGMENT)
    return lasting.select(
        "start_event_id",
        "user_id",
        "started_at",
        F.when(checked_out, F.col("last_ts")).when(expiry <= as_of, expiry).alias("ended_at"),
        F.when(checked_out & (F.col("unknown") > 0), "rejected")
        .when(checked_out, "bought")
        .when(expiry <= as_of, "expired")
        .otherwise("open")
        .alias("outcome"),
        "product_ids",
        "quantity",
    ).unionByName(emptied)
