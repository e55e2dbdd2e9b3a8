"""Reading the shop tables from the shop's relational database over JDBC.

The database names differ from the names used here (``categories`` for
aisles, ``orders_products`` for order lines, ``id`` for keys); the reader
renames them. Large tables are read in parallel slices of their id, so no
single connection reads a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.tables import SCHEMAS

# Database table and column names of each shop table, as the shop's DDL
# declares them: (database table, {database column: our column}).
DATABASE_NAMES = {
    "aisles": ("categories", {"id": "aisle_id", "category_name": "aisle"}),
    "departments": ("departments", {"id": "department_id", "department_name": "department"}),
    "products": (
        "products",
        {"id": "product_id", "product_name": "product_name", "category_id": "aisle_id", "department_id": "department_id"},
    ),
    "shop_orders": (
        "orders",
        {
            "id": "order_id",
            "user_id": "user_id",
            "eval_set": "eval_set",
            "order_number": "order_number",
            "order_dow": "order_dow",
            "order_hour_of_day": "order_hour_of_day",
            "days_since_prior_order": "days_since_prior_order",
        },
    ),
    "order_lines": (
        "orders_products",
        {
            "order_id": "order_id",
            "product_id": "product_id",
            "add_to_cart_order": "add_to_cart_order",
            "reordered": "reordered",
            "eval_set": "eval_set",
        },
    ),
}


def read_retail_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    num_partitions: int = 16,
) -> DataFrame:
    """One shop table read over JDBC, renamed and cast to its schema here.

    Reads are split into ``num_partitions`` ranges of the table's first id
    column, bounded by its smallest and largest value.
    """
    db_table, columns = DATABASE_NAMES[table]
    props = dict(properties or {})
    split_col = next(iter(columns))
    bounds = (
        spark.read.jdbc(url, f"(SELECT min({split_col}) AS lo, max({split_col}) AS hi FROM {db_table}) b", properties=props)
        .first()
    )
    if bounds is None or bounds["lo"] is None:
        raw = spark.read.jdbc(url, db_table, properties=props)
    else:
        raw = spark.read.jdbc(
            url,
            db_table,
            column=split_col,
            lowerBound=int(bounds["lo"]),
            upperBound=int(bounds["hi"]) + 1,
            numPartitions=num_partitions,
            properties=props,
        )
    schema = SCHEMAS[table]
    return raw.select(
        *[F.col(db).cast(schema[ours].dataType).alias(ours) for db, ours in columns.items()]
    ).select(*schema.fieldNames())
