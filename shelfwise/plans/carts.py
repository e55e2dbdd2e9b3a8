"""Cart jobs: current carts, orders from the log, and checkout of cookies."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import carts as C
from shelfwise.operators.cart_outcomes import cart_outcomes
from shelfwise.operators.online_orders import online_orders
from shelfwise.session import fresh_folder, output_root, reliable_checkpoint
from shelfwise.sources import model_store as Store
from shelfwise.sources.batches import BatchTables
from shelfwise.tables import ORDER_LINES, SHOP_ORDERS, TYPED_SHOP_ORDERS, ShopTables, table_path


def cart_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every user's current cart as of the log's last event (7-day expiry).

    The events that the fold skips are written with the reason below the
    output folder.
    """
    events = ShopTables(spark, base_dir).cart_events
    C.invalid_events(events).write.parquet(fresh_folder(spark, "invalid_cart_events"))
    return C.cart_state(events)


def invalid_cart_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cart events the fold skips, with the reason."""
    return C.invalid_events(ShopTables(spark, base_dir).cart_events)


def orders_from_cart_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines made by every checkout in the cart log.

    Checkouts rejected for unknown products are written with those products
    below the output folder.
    """
    t = ShopTables(spark, base_dir)
    lines, rejected = C.checkout_orders(t.cart_events, t.products)
    rejected.write.mode("errorifexists").parquet(fresh_folder(spark, "rejected_checkouts"))
    return lines


def cart_outcomes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each cart in the log ended and what it held, to follow up abandoned ones."""
    t = ShopTables(spark, base_dir)
    return cart_outcomes(t.cart_events, t.products)


def checkout_carts_into(
    spark: SparkSession,
    cookies: DataFrame,
    products: DataFrame,
    shop_orders: DataFrame,
    tables_dir: str,
) -> DataFrame:
    """Check out every cart cookie and append the new orders and lines.

    The tables ``shop_orders``, ``order_lines`` and ``rejected_carts`` (with
    the reason) below ``tables_dir`` take the rows; read them with
    :class:`~shelfwise.sources.batches.BatchTables`. A batch is known by the
    content of its cookies, so a retry returns the orders made the first
    time. Order ids go on from the largest in ``shop_orders`` or appended by
    an earlier batch. Returns the batch's lines with their user.
    """
    tables = BatchTables(spark, tables_dir)
    content = cookies.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("user_id", "cart").cast("decimal(38,0)")).alias("h"),
    ).first()
    batch = f"{content['n']}:{content['h']}"
    done = tables.finished(batch)
    if done is None:
        appended = tables.read("shop_orders", TYPED_SHOP_ORDERS)
        used = shop_orders.select("order_id").unionByName(appended.select("order_id"))
        orders, lines, rejected = C.checkout_carts(cookies, products, used.agg(F.max("order_id")).first()[0] or 0)
        attempt = tables.new_attempt()
        tables.write(attempt, "shop_orders", orders)
        tables.write(attempt, "order_lines", lines.drop("user_id").withColumn("eval_set", F.lit("prod")))
        tables.write(attempt, "rejected_carts", rejected)
        tables.commit(batch, attempt)
    else:
        attempt = done["attempt"]
    users = tables.read_attempt("shop_orders", TYPED_SHOP_ORDERS, attempt).select("order_id", "user_id")
    return tables.read_attempt("order_lines", ORDER_LINES, attempt).join(users, "order_id")


def checkout_carts(spark: SparkSession, base_dir: str) -> DataFrame:
    """New orders and lines from every stored cart, appended to the shop's tables.

    Each tables folder has an output folder of its own.
    """
    t = ShopTables(spark, base_dir)
    shop = hashlib.sha256(base_dir.rstrip("/").encode()).hexdigest()[:16]
    return checkout_carts_into(
        spark, t.cart_cookies, t.products, t.shop_orders, f"{output_root(spark)}/shop_tables-{shop}"
    ).select("order_id", "user_id", "product_id", "add_to_cart_order", "reordered")


def online_orders_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order history with the web shop's checkouts added; returns the added lines.

    ``shop_orders`` and ``order_lines`` are written as a new version of both
    tables below the output folder, and the given ones stay as they are. A
    repeated run on the same files finds that version and adds nothing. After new
    events it makes another version from the given tables, again with every order once.
    """
    t = ShopTables(spark, base_dir)
    inputs = [table_path(base_dir, name) for name in ("cart_events", "products", "shop_orders", "order_lines")]
    store, params = f"{output_root(spark)}/order_history", {"tables": base_dir.rstrip("/"), "input": Store.files_digest(spark, *inputs)}
    stored = Store.load_version(spark, store, params, "online_lines")
    if stored is not None:
        return stored
    added = reliable_checkpoint(online_orders(t.cart_events, t.products, t.shop_orders, t.order_lines))
    orders = added.select(*[F.col(f.name).cast(f.dataType) for f in SHOP_ORDERS]).distinct()
    tables = {
        "shop_orders": t.shop_orders.unionByName(orders),
        "order_lines": t.order_lines.unionByName(added.select(*ORDER_LINES.names)),
        "online_lines": added,
    }
    return Store.save_bundle(spark, store, params, tables)["online_lines"]
