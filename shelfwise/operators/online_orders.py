"""The web shop's checkouts as orders of the order history.

A user's checkouts are numbered day by day, with the counts of earlier days
carried over, so that one very active user doesn't land on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.operators.carts import DAY_MICROS, checkout_orders, sequential_rank
from shelfwise.session import reliable_checkpoint

HOUR_MICROS = DAY_MICROS // 24
#: The order history gives longer gaps as this many days.
LONGEST_GAP = 30
#: 1970-01-01 was a Thursday; Sunday is 0.
FIRST_WEEKDAY = 4
ONLINE = "prod"


def number_checkouts(checkouts: DataFrame) -> DataFrame:
    """Add ``turn`` (1, 2, ... for each user by ``us, event_id``) and ``previous_us`` to checkouts."""
    checkouts = checkouts.withColumn("day", F.floor(F.col("us") / DAY_MICROS))
    in_day = Window.partitionBy("user_id", "day").orderBy("us", "event_id")
    by_day = Window.partitionBy("user_id").orderBy("day")
    days = checkouts.groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("n"), F.max("us").alias("last_us"))
    days = days.select(
        "user_id",
        "day",
        F.coalesce(F.sum("n").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("carried"),
        F.lag("last_us").over(by_day).alias("day_before_us"),
    )
    ranked = checkouts.select("*", F.row_number().over(in_day).alias("seq"), F.lag("us").over(in_day).alias("before_us"))
    return ranked.join(days, ["user_id", "day"]).select(
        *[c for c in checkouts.columns if c != "day"],
        (F.col("carried") + F.col("seq")).alias("turn"),
        F.coalesce("before_us", "day_before_us").alias("previous_us"),
    )


def online_orders(events: DataFrame, products: DataFrame, shop_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """One row per line of every order made in the cart log, as the order history has it.

    Order ids go on from the largest in either table, by checkout event. Orders
    follow all the user's earlier ones, so ``order_number`` goes on from the
    highest; weekday and hour are UTC. ``days_since_prior_order`` is known between
    online orders only. ``reordered`` tells whether an earlier order of the user,
    online or not, holds the product.
    """
    lines = reliable_checkpoint(checkout_orders(events, products)[0])
    times = events.where("action = 'checkout'").select("event_id", F.unix_micros("ts").alias("us")).distinct()
    checkouts = number_checkouts(lines.select("event_id", "user_id").distinct().join(times, "event_id"))
    used = shop_orders.select("order_id").unionByName(order_lines.select("order_id")).agg(F.max("order_id")).first()[0] or 0
    buyers = lines.select("user_id").distinct()
    earlier = shop_orders.select("order_id", "user_id", "order_number").join(buyers, "user_id", "left_semi")
    highest = earlier.groupBy("user_id").agg(F.max("order_number").alias("highest"))
    gap = F.floor((F.col("us") - F.col("previous_us")) / DAY_MICROS)
    orders = sequential_rank(checkouts, "event_id").join(highest, "user_id", "left")
    orders = orders.select(
        "event_id",
        (F.col("rank") + used).alias("order_id"),
        (F.coalesce("highest", F.lit(0)) + F.col("turn")).cast("int").alias("order_number"),
        F.pmod(F.floor(F.col("us") / DAY_MICROS) + FIRST_WEEKDAY, F.lit(7)).cast("int").alias("order_dow"),
        F.floor(F.pmod("us", F.lit(DAY_MICROS)) / HOUR_MICROS).cast("int").alias("order_hour_of_day"),
        F.when(gap > LONGEST_GAP, LONGEST_GAP).otherwise(gap).cast("int").alias("days_since_prior_order"),
    )
    online = reliable_checkpoint(lines.join(orders, "event_id"))
    held = ["user_id", "product_id"]
    first_online = online.groupBy(*held).agg(F.min("order_number").alias("first"))
    bought = order_lines.select("order_id", "product_id").join(earlier, "order_id").select(*held).distinct()
    firsts = first_online.join(bought.withColumn("bought", F.lit(True)), held, "left")
    return online.join(firsts, held).select(
        "order_id",
        "product_id",
        "user_id",
        F.lit(ONLINE).alias("eval_set"),
        "order_number",
        "order_dow",
        "order_hour_of_day",
        "days_since_prior_order",
        F.col("position").alias("add_to_cart_order"),
        (F.col("bought").isNotNull() | (F.col("order_number") > F.col("first"))).alias("reordered"),
    )
