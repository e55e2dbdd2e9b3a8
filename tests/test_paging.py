"""Paging metadata and offset paging on small tables built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import catalog as K


@pytest.mark.parametrize(
    "rows,page,expected",
    [
        (0, 1, (0, 1, 0, None, None, 0)),
        (25, 1, (25, 1, 3, 2, None, 10)),
        (25, 3, (25, 3, 3, None, 2, 5)),
        (25, 9, (25, 9, 3, None, 8, 0)),
    ],
)
def test_page_info_and_page(spark, rows, page, expected):
    counts = spark.createDataFrame([(rows,)], "total_records bigint")
    info = K.page_info(counts, limit=10, page=page).first()
    df = spark.range(rows).withColumnRenamed("id", "product_id")
    got = K.paginate(df, [F.col("product_id").desc()], limit=10, page=page)
    assert (info.total_records, info.current_page, info.total_pages, info.next_page, info.prev_page, got.count()) == expected


def test_page_positions_are_global(spark):
    df = spark.range(25).withColumnRenamed("id", "product_id")
    got = [(r.position, r.product_id) for r in K.paginate(df, [F.col("product_id").desc()], 10, 3).orderBy("position").collect()]
    assert got == [(21 + i, 4 - i) for i in range(5)]


@pytest.mark.parametrize("limit,page", [(0, 1), (10, 0), (-1, 2)])
def test_paging_rejects_non_positive_arguments(spark, limit, page):
    df = spark.range(3)
    with pytest.raises(ValueError):
        K.paginate(df, [F.col("id")], limit, page)


def test_filter_products_empty_id_list_matches_nothing(spark):
    df = spark.createDataFrame([(1, "a", 5, 7)], "product_id long, product_name string, aisle_id long, department_id long")
    assert K.filter_products(df, product_ids=[]).count() == 0
    assert K.filter_products(df).count() == 1
    assert K.filter_products(df, aisle_id=5, department_id=7, product_ids=[1]).count() == 1
