"""Schemas of the shop's tables and readers that apply them.

Every table is read with an explicit schema, so a scan never infers types
and Parquet column pruning and filter pushdown always apply. Ids are
``bigint``. ``days_since_prior_order`` arrives as a double where NaN also
means "missing"; :func:`clean_gap` turns it into a nullable int, because
Spark's ``avg`` does not skip NaN.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

AISLES = T.StructType(
    [T.StructField("aisle_id", T.LongType()), T.StructField("aisle", T.StringType())]
)
DEPARTMENTS = T.StructType(
    [T.StructField("department_id", T.LongType()), T.StructField("department", T.StringType())]
)
PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("aisle_id", T.LongType()),
        T.StructField("department_id", T.LongType()),
    ]
)
SHOP_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("eval_set", T.StringType()),
        T.StructField("order_number", T.IntegerType()),
        T.StructField("order_dow", T.IntegerType()),
        T.StructField("order_hour_of_day", T.IntegerType()),
        T.StructField("days_since_prior_order", T.DoubleType()),
    ]
)
ORDER_LINES = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("add_to_cart_order", T.IntegerType()),
        T.StructField("reordered", T.BooleanType()),
        T.StructField("eval_set", T.StringType()),
    ]
)
CART_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("product_id", T.LongType()),
    ]
)
CART_COOKIES = T.StructType(
    [T.StructField("user_id", T.LongType()), T.StructField("cart", T.StringType())]
)
VISITS = T.StructType(
    [
        T.StructField("visit_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
    ]
)
CLUSTER_EXPORTS = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("cluster", T.StringType()),
    ]
)
BASKET_FILE = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())]
)

SCHEMAS: dict[str, T.StructType] = {
    "aisles": AISLES,
    "departments": DEPARTMENTS,
    "products": PRODUCTS,
    "shop_orders": SHOP_ORDERS,
    "order_lines": ORDER_LINES,
    "cart_events": CART_EVENTS,
    "cart_cookies": CART_COOKIES,
    "visits": VISITS,
    "cluster_exports": CLUSTER_EXPORTS,
    "basket_file": BASKET_FILE,
}

# Typed form of shop_orders once the gap is repaired (NaN -> NULL, int).
TYPED_SHOP_ORDERS = T.StructType(
    [f for f in SHOP_ORDERS.fields if f.name != "days_since_prior_order"]
    + [T.StructField("days_since_prior_order", T.IntegerType())]
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one shop table from ``<base_dir>/<name>.parquet`` with its schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class ShopTables:
    """Lazy accessors for the tables of one folder.

    Nothing is read until a table is used; each access builds a new scan so
    Catalyst prunes columns and pushes filters per query.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)


def clean_gap(col: Column | str = "days_since_prior_order") -> Column:
    """``days_since_prior_order`` as int, with NaN and NULL both NULL.

    A value no int can hold (an infinity) also reads as NULL instead of
    failing the job.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None)).otherwise(c).try_cast("int")


def typed_orders(shop_orders: DataFrame) -> DataFrame:
    """shop_orders with the gap repaired to a nullable int."""
    return shop_orders.withColumn("days_since_prior_order", clean_gap())


#: Most order lines, on average, that a task takes when lines are dealt by order.
LINES_PER_PART = 1_000_000


def line_parts(lines: DataFrame) -> int:
    """Into how many parts order lines are dealt: more, the more lines there are."""
    usual = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(usual, -(-lines.count() // LINES_PER_PART))


def by_order(lines: DataFrame) -> DataFrame:
    """Lines dealt by ``order_id``, into more parts the more lines there are.

    A task's memory then stays the same however long the history grows, and
    what follows by order (copies, baskets, the order's attributes) needs no
    further shuffle of the lines.
    """
    return lines.repartition(line_parts(lines), "order_id")


def distinct_lines(order_lines: DataFrame) -> DataFrame:
    """Order lines with exact copies kept once, dealt by order.

    Rows equal in (order_id, product_id) are equal in full, so deduplicating
    on the key is exact.
    """
    return by_order(order_lines).dropDuplicates(["order_id", "product_id"])
