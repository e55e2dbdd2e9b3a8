"""Streaming jobs over the cart log of a folder of shop tables.

Each job streams the ``cart_events`` table, a file or a folder of files, to completion
(trigger "available now"), with its checkpoint and state in a new folder
below the session's output folder, and returns the final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import fresh_folder
from shelfwise.streaming.abandoned import AbandonedCartStream
from shelfwise.streaming.carts import CartLogStream
from shelfwise.tables import ShopTables, table_path


def cart_state_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open carts kept by the stream, once the whole log has been read."""
    log = table_path(base_dir, "cart_events")
    stream = CartLogStream(spark, log, fresh_folder(spark, "cart_stream"), files_per_batch=None)
    stream.run_available()
    return stream.current_carts()


def checkout_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders made by the stream's checkouts, once the whole log has been read."""
    log, products = table_path(base_dir, "cart_events"), ShopTables(spark, base_dir).products
    stream = CartLogStream(spark, log, fresh_folder(spark, "checkout_stream"), products, files_per_batch=None)
    stream.run_available()
    stream.finish()
    return stream.committed_orders()


def abandoned_cart_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts for filled carts left alone for a day, once the whole log has been read."""
    log = table_path(base_dir, "cart_events")
    stream = AbandonedCartStream(spark, log, fresh_folder(spark, "abandoned_carts"), files_per_batch=None)
    stream.run_available()
    return stream.alerts()
