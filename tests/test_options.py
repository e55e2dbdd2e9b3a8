"""Operator options beyond the shop's defaults, against plain restatements."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F
from shelfwise.operators import integrity as I
from shelfwise.plans import files as PF
from shelfwise.tables import ShopTables, read_table


def _expected_cart_recs(cart, edges, catalog, limit, rank_by, exclude_cart):
    c = cart.rename(columns={"product_id": "item"}).drop_duplicates()
    m = c.merge(edges, on="item").groupby(["user_id", "related_item"], as_index=False)["confidence"].max()
    m = m.rename(columns={"related_item": "product_id"})
    if exclude_cart:
        inner = m.merge(cart.drop_duplicates(), on=["user_id", "product_id"], how="left", indicator=True)
        m = inner[inner["_merge"] == "left_only"].drop(columns="_merge")
    m = m[m["product_id"].isin(catalog)]
    keys = ["product_id"] if rank_by == "product_id" else ["confidence", "product_id"]
    m = m.sort_values(["user_id", *keys], ascending=[True] + [False] * len(keys))
    m["rank"] = m.groupby("user_id").cumcount() + 1
    m = m[m["rank"] <= limit]
    return sorted(zip(m.user_id, m.product_id, m["rank"]))


def test_cascade_from_departments_and_orders(spark, sf_dir):
    t = ShopTables(spark, sf_dir)
    tables = {n: getattr(t, n) for n in PF.SHOP_TABLES}
    dept = spark.createDataFrame([(4,)], "department_id bigint")
    after = I.cascade_delete(tables, "departments", dept)
    gone = {r.product_id for r in t.products.where("department_id = 4").collect()}
    assert after["departments"].where("department_id = 4").count() == 0
    assert after["products"].where("department_id = 4").count() == 0
    assert after["order_lines"].where(F.col("product_id").isin(list(gone))).count() == 0
    kept_lines = t.order_lines.where(~F.col("product_id").isin(list(gone))).count()
    assert after["order_lines"].count() == kept_lines
    orders = t.shop_orders.limit(5).select("order_id")
    after_o = I.cascade_delete(tables, "shop_orders", orders)
    ids = [r.order_id for r in orders.collect()]
    assert after_o["shop_orders"].count() == t.shop_orders.count() - 5
    assert after_o["order_lines"].count() == t.order_lines.where(~F.col("order_id").isin(ids)).count()


def test_load_from_csv_exports(spark, small_dir, tmp_path):
    # The shop's CSV export layout, written from the small tables for the test.
    names = {
        "aisles": "aisles.csv",
        "departments": "departments.csv",
        "products": "products.csv",
        "shop_orders": "orders.csv",
    }
    for table, file in names.items():
        pdf = pd.read_parquet(f"{small_dir}/{table}.parquet")
        pdf.to_csv(tmp_path / file, index=False)
    lines = pd.read_parquet(f"{small_dir}/order_lines.parquet")
    for which, file in (("prior", "order_products__prior.csv"), ("train", "order_products__train.csv")):
        part = lines[lines.eval_set == which].drop(columns="eval_set")
        part.assign(reordered=part.reordered.astype(int)).to_csv(tmp_path / file, index=False)
    loaded = PF.read_csv_exports(spark, str(tmp_path))
    for name in PF.SHOP_TABLES:
        want = read_table(spark, small_dir, name)
        if name == "shop_orders":
            want = want.withColumn("days_since_prior_order", want.days_since_prior_order)
            got = loaded[name].toPandas().sort_values("order_id").reset_index(drop=True)
            exp = want.toPandas().sort_values("order_id").reset_index(drop=True)
            assert got["order_id"].tolist() == exp["order_id"].tolist()
            gaps = exp["days_since_prior_order"].where(exp["days_since_prior_order"].notna(), None)
            assert [None if pd.isna(g) else int(g) for g in got["days_since_prior_order"]] == [
                None if pd.isna(g) else int(g) for g in gaps
            ]
        elif name == "order_lines":
            keep = want.where(want.eval_set.isin("prior", "train"))
            assert sorted(map(tuple, loaded[name].collect())) == sorted(map(tuple, keep.collect()))
        else:
            assert sorted(map(tuple, loaded[name].collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
