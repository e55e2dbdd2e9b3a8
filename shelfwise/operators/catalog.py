"""Catalog, paging and order-history operators.

The catalog (aisles, departments, products) is a set of dimension tables of
fixed size: about a hundred aisles, a few dozen departments and tens of
thousands of products, independent of how many orders the shop has. Joins
to them are broadcast, so the large side (lines, orders, carts) is never
shuffled for a lookup.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.functions import placeholder_price
from shelfwise.tables import distinct_lines


def _check_paging(limit: int, page: int) -> None:
    if limit < 1 or page < 1:
        raise ValueError("limit and page must be at least 1")


def filter_products(
    products: DataFrame,
    aisle_id: int | None = None,
    department_id: int | None = None,
    product_ids: DataFrame | Sequence[int] | None = None,
) -> DataFrame:
    """Products meeting every given condition; ``None`` filters nothing.

    ``product_ids`` may be a list (an empty list matches nothing) or a
    one-column DataFrame of ids, applied as a left semi join so an id table
    of any size works.
    """
    out = products
    if aisle_id is not None:
        out = out.where(F.col("aisle_id") == F.lit(aisle_id))
    if department_id is not None:
        out = out.where(F.col("department_id") == F.lit(department_id))
    if product_ids is not None:
        if isinstance(product_ids, DataFrame):
            ids = product_ids.select(F.col(product_ids.columns[0]).alias("product_id"))
            out = out.join(ids, "product_id", "left_semi")
        else:
            ids_list = list(product_ids)
            out = out.where(F.col("product_id").isin(ids_list)) if ids_list else out.where(F.lit(False))
    return out


def catalog_view(products: DataFrame, aisles: DataFrame, departments: DataFrame) -> DataFrame:
    """Products with their aisle and department names; unknown ids drop out."""
    return products.join(
        F.broadcast(aisles.select("aisle_id", "aisle")), "aisle_id", "inner"
    ).join(F.broadcast(departments.select("department_id", "department")), "department_id", "inner")


def paginate(df: DataFrame, order_by: Sequence[Column], limit: int = 10, page: int = 1) -> DataFrame:
    """One page by offset paging, with ``position`` = rank in the whole order.

    The page is a top-k (``offset + limit`` rows per partition, then a
    merge), so no full sort of the table is needed; the positions are
    numbered within the page, which holds at most ``limit`` rows.
    """
    _check_paging(limit, page)
    skip = (page - 1) * limit
    page_rows = df.orderBy(*order_by).offset(skip).limit(limit) if skip else df.orderBy(*order_by).limit(limit)
    w = Window.orderBy(*order_by)
    return page_rows.withColumn("position", (F.row_number().over(w) + F.lit(skip)).cast("int"))


def paginate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int = 10, page: int = 1
) -> DataFrame:
    """One page per key: rows ranked within each key, ``position`` from 1.

    The rank filter becomes a window group limit, which keeps only the top
    ``page * limit`` rows per key in each task before the shuffle.
    """
    _check_paging(limit, page)
    w = Window.partitionBy(*keys).orderBy(*order_by)
    lo = (page - 1) * limit
    return (
        df.withColumn("position", F.row_number().over(w).cast("int"))
        .where((F.col("position") > lo) & (F.col("position") <= lo + limit))
    )


def page_info(counts: DataFrame, limit: int = 10, page: int = 2) -> DataFrame:
    """Paging metadata from a ``total_records`` column.

    ``total_pages = ceil(total_records / limit)`` (0 rows give 0 pages);
    ``next_page`` when there is a later page; ``prev_page`` is ``page - 1``
    for any page above 1, not clamped to the last page.
    """
    _check_paging(limit, page)
    total_pages = F.ceil(F.col("total_records") / F.lit(limit)).cast("long")
    return counts.select(
        *[c for c in counts.columns if c != "total_records"],
        F.col("total_records").cast("long").alias("total_records"),
        F.lit(page).cast("int").alias("current_page"),
        total_pages.alias("total_pages"),
        F.when(F.lit(page) < total_pages, F.lit(page + 1)).cast("int").alias("next_page"),
        (F.lit(page - 1) if page > 1 else F.lit(None)).cast("int").alias("prev_page"),
    )


def catalog_pages(
    matches: DataFrame, aisles: DataFrame, departments: DataFrame, limit: int = 10
) -> DataFrame:
    """All pages of many catalog requests, newest product id first, with their totals.

    ``matches`` holds the products that each request ``(filter, request_id)``
    asks for. Products of an unknown aisle or department count in the totals
    but are not listed, so last pages can be empty.
    """
    _check_paging(limit, 1)
    aisle = aisles.select("aisle_id", "aisle", F.lit(True).alias("_in_aisle"))
    department = departments.select("department_id", "department", F.lit(True).alias("_in_department"))
    named = matches.join(F.broadcast(aisle), "aisle_id", "left").join(F.broadcast(department), "department_id", "left")
    listed = F.col("_in_aisle").isNotNull() & F.col("_in_department").isNotNull()
    request = Window.partitionBy("filter", "request_id")
    place = F.row_number().over(request.orderBy(listed.desc(), F.col("product_id").desc()))
    numbered = named.withColumn("position", place).withColumn("total_records", F.count(F.lit(1)).over(request))
    return numbered.where(listed).select(
        "filter",
        "request_id",
        F.ceil(F.col("position") / F.lit(limit)).cast("int").alias("page"),
        "position",
        "product_id",
        "product_name",
        "aisle",
        "department",
        "total_records",
        F.ceil(F.col("total_records") / F.lit(limit)).cast("bigint").alias("total_pages"),
    )


def product_listing(
    products: DataFrame,
    aisles: DataFrame,
    departments: DataFrame,
    aisle_ids: DataFrame,
    limit: int = 10,
    page: int = 1,
) -> DataFrame:
    """A catalog page for each requested aisle, newest product id first.

    ``aisle_ids`` is a table of requests (one ``aisle_id`` per row). Each
    row carries the aisle's own name (not the department's) and the
    department name.
    """
    view = catalog_view(products, aisles, departments).join(
        aisle_ids.select("aisle_id").distinct(), "aisle_id", "left_semi"
    )
    paged = paginate_by_key(view, ["aisle_id"], [F.col("product_id").desc()], limit, page)
    return paged.select("aisle_id", "position", "product_id", "product_name", "aisle", "department")


def list_aisles(aisles: DataFrame) -> DataFrame:
    """All aisles, highest id first, with their position in that order."""
    w = Window.orderBy(F.col("aisle_id").desc())
    return aisles.select(F.row_number().over(w).cast("int").alias("position"), "aisle_id", "aisle")


def list_departments(departments: DataFrame) -> DataFrame:
    """All departments, highest id first, with their position in that order."""
    w = Window.orderBy(F.col("department_id").desc())
    return departments.select(
        F.row_number().over(w).cast("int").alias("position"), "department_id", "department"
    )


def product_cards(products: DataFrame, departments: DataFrame, seed: int = 42) -> DataFrame:
    """Products with the shop's display fields: image path and placeholder price."""
    dept = F.broadcast(departments.select("department_id", "department"))
    return products.join(dept, "department_id", "left").select(
        "product_id",
        "product_name",
        "department",
        F.concat(F.lit("/images/"), F.col("department"), F.lit(".png")).alias("image"),
        placeholder_price("product_id", seed).alias("price"),
    )


def order_line_details(
    orders: DataFrame, order_lines: DataFrame, products: DataFrame, departments: DataFrame
) -> DataFrame:
    """Distinct lines of the given orders with product name, aisle id and department name.

    Lines whose product or department is unknown drop out. All lines are dealt
    by order first and stay there, so a task's share is bounded however many
    there are. The wanted orders are joined, not semi-joined: Spark would move
    a semi join, with a shuffle of its own, below the dealing.
    """
    prod = F.broadcast(products.select("product_id", "product_name", "aisle_id", "department_id"))
    dept = F.broadcast(departments.select("department_id", "department"))
    return (
        distinct_lines(order_lines)
        .join(orders.select("order_id").distinct(), "order_id")
        .join(prod, "product_id", "inner")
        .join(dept, "department_id", "inner")
        .select("order_id", "product_id", "product_name", "aisle_id", "department", "add_to_cart_order")
    )


def order_history(
    shop_orders: DataFrame,
    order_lines: DataFrame,
    products: DataFrame,
    departments: DataFrame,
    limit: int = 10,
    page: int = 1,
) -> DataFrame:
    """One page of every user's orders, newest id first, lines nested.

    Orders are paged first and only the lines of the paged orders get their
    names and are nested. An order with no known lines gets an empty list.
    """
    paged = paginate_by_key(
        shop_orders.select("user_id", "order_id", "order_dow", "order_hour_of_day"),
        ["user_id"],
        [F.col("order_id").desc()],
        limit,
        page,
    )
    details = order_line_details(paged, order_lines, products, departments)
    nested = details.groupBy("order_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    "add_to_cart_order",
                    "product_id",
                    "product_name",
                    "aisle_id",
                    "department",
                )
            )
        ).alias("lines")
    )
    product_struct = "struct<product_id:bigint,product_name:string,aisle_id:bigint,department:string>"
    return paged.join(nested, "order_id", "left").select(
        "user_id",
        "position",
        "order_id",
        "order_dow",
        "order_hour_of_day",
        F.coalesce(
            F.transform(
                "lines",
                lambda s: F.struct(
                    s["product_id"].alias("product_id"),
                    s["product_name"].alias("product_name"),
                    s["aisle_id"].alias("aisle_id"),
                    s["department"].alias("department"),
                ),
            ),
            F.array().cast(f"array<{product_struct}>"),
        ).alias("products"),
    )


def cart_details(cart_items: DataFrame, products: DataFrame, departments: DataFrame) -> DataFrame:
    """Distinct cart products with catalog details; quantities are not shown."""
    prod = F.broadcast(products.select("product_id", "product_name", "aisle_id", "department_id"))
    dept = F.broadcast(departments.select("department_id", "department"))
    return (
        cart_items.select("user_id", "product_id")
        .where(F.col("product_id").isNotNull())
        .dropDuplicates()
        .join(prod, "product_id", "inner")
        .join(dept, "department_id", "inner")
        .select("user_id", "product_id", "product_name", "aisle_id", "department")
    )
