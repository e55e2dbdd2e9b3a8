"""Catalog pages, nested order records and recommendation uptake on built rows."""

from __future__ import annotations

import json

import pytest

from shelfwise.operators.catalog import catalog_pages
from shelfwise.operators.mining import encode_baskets, itemset_support
from shelfwise.plans import recommend as PR
from shelfwise.sources.files import order_records
from tests.conftest import assert_same_rows


def test_catalog_pages_count_products_they_do_not_list(spark):
    products = [("department", 1, p, f"p{p}", 7 if p != 3 else 99, 1) for p in range(1, 6)]
    matches = spark.createDataFrame(
        products, "filter string, request_id long, product_id long, product_name string, aisle_id long, department_id long"
    )
    aisles = spark.createDataFrame([(7, "tea")], "aisle_id long, aisle string")
    departments = spark.createDataFrame([(1, "drinks")], "department_id long, department string")
    rows = catalog_pages(matches, aisles, departments, limit=2).orderBy("position").collect()
    assert [(r.page, r.position, r.product_id) for r in rows] == [(1, 1, 5), (1, 2, 4), (2, 3, 2), (2, 4, 1)]
    assert {(r.aisle, r.department, r.total_records, r.total_pages) for r in rows} == {("tea", "drinks", 5, 3)}


def test_order_records_hold_their_lines_without_nulls(spark):
    orders = spark.createDataFrame([(1, float("nan")), (2, 3.0)], "order_id long, days_since_prior_order double")
    lines = [(1, 8, 2, None, "prior"), (1, 9, 1, True, "prior"), (1, 9, 1, True, "prior"), (5, 9, 1, True, "prior")]
    lines = spark.createDataFrame(
        lines, "order_id long, product_id long, add_to_cart_order int, reordered boolean, eval_set string"
    )
    products = spark.createDataFrame([(9, 'Th\u00e9 "vert"')], "product_id long, product_name string")
    records = {r.order_id: json.loads(r.record) for r in order_records(orders, lines, products).collect()}
    assert records == {
        1: {
            "order_id": 1,
            "lines": [
                {"add_to_cart_order": 1, "product_id": 9, "reordered": True, "eval_set": "prior", "product_name": 'Th\u00e9 "vert"'},
                {"add_to_cart_order": 2, "product_id": 8, "eval_set": "prior"},
            ],
        },
        2: {"order_id": 2, "days_since_prior_order": 3.0, "lines": []},
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recommendation_uptake(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_same_rows(PR.recommendation_uptake_job(spark, base), base, PR.RECOMMENDATION_UPTAKE_SQL)


def test_lines_are_not_shuffled_by_item_alone(spark):
    """One item is in most baskets; without broadcasts its lines still go to many tasks."""
    items = spark.range(1000).selectExpr("id div 2 AS order_id", "IF(id % 2 = 0, 0, id % 7 + 1) AS item")
    sets = spark.createDataFrame([(1, [0, 1]), (2, [0, 2])], "set_id long, items array<long>")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        support = itemset_support(items, sets, "set_id")._jdf.queryExecution().executedPlan().toString()
        encoded = encode_baskets(items)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "_part" in support and "BroadcastHashJoin" in encoded
