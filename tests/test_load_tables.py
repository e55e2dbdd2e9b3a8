"""Typed loading with quarantine, against a pandas restatement of the rules."""

from __future__ import annotations

import pandas as pd
import pytest

from shelfwise.plans import files as PF
from shelfwise.tables import SCHEMAS

RULES = {
    "aisles": (["aisle_id"], ["aisle_id", "aisle"], ["aisle"], []),
    "departments": (["department_id"], ["department_id", "department"], ["department"], []),
    "products": (
        ["product_id"],
        ["product_id", "product_name", "aisle_id", "department_id"],
        ["product_name"],
        [("aisle_id", "aisles", "aisle_id"), ("department_id", "departments", "department_id")],
    ),
    "shop_orders": (["order_id"], ["order_id", "user_id", "eval_set", "order_number", "order_dow", "order_hour_of_day"], [], []),
    "order_lines": (
        ["order_id", "product_id"],
        ["order_id", "product_id", "add_to_cart_order", "reordered", "eval_set"],
        [],
        [("order_id", "shop_orders", "order_id"), ("product_id", "products", "product_id")],
    ),
}


def expected_counts(folder):
    kept, out = {}, []
    for name, (key, not_null, unique, foreign) in RULES.items():
        raw = pd.read_parquet(f"{folder}/{name}.parquet")
        if name == "shop_orders":
            raw["days_since_prior_order"] = raw["days_since_prior_order"].astype("Float64")
        once = raw.drop_duplicates()
        bad = once[not_null].isna().any(axis=1)
        bad |= once.duplicated(key, keep=False) & once[key].notna().all(axis=1)
        for c in unique:
            bad |= once.duplicated([c], keep=False) & once[c].notna()
        for col, parent, pcol in foreign:
            bad |= ~once[col].isin(set(kept[parent][pcol].dropna()))
        kept[name] = once[~bad]
        out.append((name, len(raw), len(raw) - len(once), int(bad.sum()), len(once) - int(bad.sum())))
    return sorted(out)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_load_counts(spark, data_root, which):
    folder = f"{data_root}/{which}"
    got = sorted(tuple(r) for r in PF.load_retail_tables(spark, folder).collect())
    assert got == expected_counts(folder)


def test_quarantined_rows_and_their_rules(spark, tmp_path):
    # Made-up tables in which every rule is broken once.
    tables = {
        "aisles": [(1, "tea"), (2, "bread"), (2, "rolls"), (3, None)],
        "departments": [(1, "drinks")],
        "products": [(1, "green tea", 1, 1), (2, "toast", 2, 1), (3, "twin", 1, 1), (4, "twin", 1, 1)],
        "shop_orders": [(1, 7, "prior", 1, 0, 9, float("nan")), (2, 7, "prior", 2, 0, None, 3.0)],
        "order_lines": [(1, 1, 1, False, "prior"), (1, 1, 1, False, "prior"), (1, 2, 2, False, "prior"), (2, 1, 1, True, "prior")],
    }
    frames = {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in tables.items()}
    PF.load_tables_into(spark, frames, str(tmp_path))

    def stored(kind, name):
        return spark.read.parquet(f"{tmp_path}/{kind}/{name}").collect()

    assert {(n, r[0], r[1], r["rule"]) for n in tables for r in stored("quarantine", n)} == {
        ("aisles", 2, "bread", "primary_key"),
        ("aisles", 2, "rolls", "primary_key"),
        ("aisles", 3, None, "not_null"),
        ("products", 2, "toast", "foreign_key"),
        ("products", 3, "twin", "unique"),
        ("products", 4, "twin", "unique"),
        ("shop_orders", 2, 7, "not_null"),
        ("order_lines", 1, 2, "foreign_key"),
        ("order_lines", 2, 1, "foreign_key"),
    }
    assert [tuple(r) for r in stored("tables", "order_lines")] == [(1, 1, 1, False, "prior")]
    assert [tuple(r) for r in stored("tables", "shop_orders")] == [(1, 7, "prior", 1, 0, 9, None)]
