"""Sales by segment, department, weekday and hour, with all subtotals.

What is stored are the cube's cells: one row per combination of the four, with
sums and a mergeable sketch of the customers. Subtotals come from the cells
alone, and later orders are added by merging their cells, so that old orders
are never read again. The number of cells is bounded by the four columns'
values, however many orders there are.

Orders need no sketch: a new order's lines arrive together and share segment,
weekday and hour. Only its departments differ, so a cell counts its orders
twice: all of them, and those of which it holds the lowest department. The
second count adds up over departments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DIMENSIONS = ["cluster", "department_id", "order_dow", "order_hour_of_day"]
#: Sketches of 2^14 registers: a standard error of 0.8 percent, and 16 KB at most.
SKETCH_BITS = 14
_SUMS = ["lines", "reorders", "orders", "first_of_orders"]


def cube_cells(facts: DataFrame) -> DataFrame:
    """Cells of ``facts``: ``DIMENSIONS``, sums and the sketch ``buyers``.

    ``facts`` has one row per order and product with ``order_id, user_id,
    reordered`` and the dimensions, of which all but the department belong to the
    order.
    """
    of_order = ["order_id", "user_id", *DIMENSIONS]
    parts = facts.groupBy(*of_order).agg(F.count(F.lit(1)).alias("lines"), F.count_if("reordered").alias("reorders"))
    lowest = F.row_number().over(Window.partitionBy("order_id").orderBy("department_id")) == 1
    return (
        parts.withColumn("lowest", lowest)
        .groupBy(*DIMENSIONS)
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("reorders").alias("reorders"),
            F.count(F.lit(1)).alias("orders"),
            F.count_if("lowest").alias("first_of_orders"),
            F.hll_sketch_agg("user_id", SKETCH_BITS).alias("buyers"),
        )
    )


def merge_cells(cells: DataFrame, later: DataFrame) -> DataFrame:
    """Stored cells with those of later orders added."""
    sums = [F.sum(name).alias(name) for name in _SUMS]
    return cells.unionByName(later).groupBy(*DIMENSIONS).agg(*sums, F.hll_union_agg("buyers").alias("buyers"))


def sales_cube(cells: DataFrame) -> DataFrame:
    """Every subtotal of the cells: ``DIMENSIONS, lines, reorders, orders, customers``.

    NULL in a dimension means all of its values. Facts that lack a value, such as
    an order's hour, count only where that dimension is not told apart.
    ``customers`` is estimated from the sketches, all else is exact.
    """
    split = {name: F.grouping(name) == 0 for name in DIMENSIONS}
    totals = cells.cube(*DIMENSIONS).agg(
        F.sum("lines").alias("lines"),
        F.sum("reorders").alias("reorders"),
        F.when(F.grouping("department_id") == 0, F.sum("orders")).otherwise(F.sum("first_of_orders")).alias("orders"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("customers"),
        *[is_split.alias(f"by_{name}") for name, is_split in split.items()],
    )
    for name in DIMENSIONS:
        totals = totals.where(~F.col(f"by_{name}") | F.col(name).isNotNull())
    return totals.select(*DIMENSIONS, "lines", "reorders", "orders", "customers")
