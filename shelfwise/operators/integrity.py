"""Schema rules of the shop tables: checks, typed loading and cascading deletes.

The shop's schema declares, per table, a primary key, NOT NULL columns,
unique names and foreign keys:

- aisles(aisle_id PK, aisle NOT NULL UNIQUE)
- departments(department_id PK, department NOT NULL UNIQUE)
- products(product_id PK, product_name NOT NULL UNIQUE,
  aisle_id -> aisles, department_id -> departments)
- shop_orders(order_id PK; every column NOT NULL but days_since_prior_order)
- order_lines((order_id, product_id) PK, order_id -> shop_orders,
  product_id -> products)

Every check is a group-by or an anti join, so it runs on tables of any size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.tables import clean_gap


@dataclass(frozen=True)
class TableRules:
    name: str
    key: tuple[str, ...]
    not_null: tuple[str, ...]
    unique: tuple[str, ...] = ()
    foreign: tuple[tuple[str, str, str], ...] = ()  # (column, parent table, parent column)


SHOP_RULES: tuple[TableRules, ...] = (
    TableRules("aisles", ("aisle_id",), ("aisle_id", "aisle"), ("aisle",)),
    TableRules("departments", ("department_id",), ("department_id", "department"), ("department",)),
    TableRules(
        "products",
        ("product_id",),
        ("product_id", "product_name", "aisle_id", "department_id"),
        ("product_name",),
        (("aisle_id", "aisles", "aisle_id"), ("department_id", "departments", "department_id")),
    ),
    TableRules(
        "shop_orders",
        ("order_id",),
        ("order_id", "user_id", "eval_set", "order_number", "order_dow", "order_hour_of_day"),
    ),
    TableRules(
        "order_lines",
        ("order_id", "product_id"),
        ("order_id", "product_id", "add_to_cart_order", "reordered", "eval_set"),
        (),
        (("order_id", "shop_orders", "order_id"), ("product_id", "products", "product_id")),
    ),
)


def _violation(table: str, rule: str, cols, count_col) -> DataFrame:
    return count_col.select(
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        F.lit(",".join(cols)).alias("column_name"),
        F.col("violations").cast("long").alias("violations"),
    )


def _shared_rows(df: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """Rows in groups of two or more sharing non-NULL ``cols`` (copies included)."""
    groups = (
        df.where(F.greatest(*[F.col(c).isNull() for c in cols]) == F.lit(False))
        if len(cols) > 1
        else df.where(F.col(cols[0]).isNotNull())
    )
    return groups.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("violations")
    )


def constraint_check(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per check with at least one violation.

    Columns: ``table_name, rule, column_name, violations``. Key and unique
    checks count every row of a group of two or more rows sharing the
    value; not-null counts NULL rows (a NaN gap counts as NULL but is
    allowed); a foreign key counts rows whose non-NULL value is missing
    from the parent.
    """
    parts = []
    for r in SHOP_RULES:
        df = tables[r.name]
        parts.append(_violation(r.name, "primary_key", r.key, _shared_rows(df, r.key)))
        nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in r.not_null])
        for c in r.not_null:
            parts.append(_violation(r.name, "not_null", (c,), nulls.select(F.col(c).alias("violations"))))
        for c in r.unique:
            parts.append(_violation(r.name, "unique", (c,), _shared_rows(df, (c,))))
        for col, parent, pcol in r.foreign:
            keys = tables[parent].select(F.col(pcol).alias(col)).where(F.col(col).isNotNull()).distinct()
            missing = df.where(F.col(col).isNotNull()).join(keys, col, "left_anti")
            parts.append(_violation(r.name, "foreign_key", (col,), missing.agg(F.count(F.lit(1)).alias("violations"))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("violations") > 0)


def _typed(name: str, df: DataFrame) -> DataFrame:
    if name == "shop_orders":
        return df.withColumn("days_since_prior_order", clean_gap())
    return df


def flag_rows(rules: TableRules, df: DataFrame, parents_kept: dict[str, DataFrame]) -> DataFrame:
    """One table's rows, copies removed, each with the first rule it breaks (or NULL).

    Exact copies are kept once (they are dropped, not quarantined). A row
    breaks ``not_null`` when a column other than the gap is NULL,
    ``primary_key`` when its key is shared with a different row,
    ``unique`` when its name is shared (all rows sharing it), and
    ``foreign_key`` when a reference does not resolve against
    ``parents_kept``, the kept rows of the parent tables.
    """
    once = _typed(rules.name, df).dropDuplicates()
    null_any = F.lit(False)
    for c in rules.not_null:
        null_any = null_any | F.col(c).isNull()
    checks = [("not_null", null_any)]
    checks.append(("primary_key", F.count(F.lit(1)).over(Window.partitionBy(*rules.key)) > 1))
    for c in rules.unique:
        checks.append(("unique", F.col(c).isNotNull() & (F.count(F.lit(1)).over(Window.partitionBy(c)) > 1)))
    flagged = once
    for i, (_, cond) in enumerate(checks):
        flagged = flagged.withColumn(f"_c{i}", cond)
    rule = F.lit(None).cast("string")
    for i, (name, _) in enumerate(checks):
        rule = F.when(rule.isNull() & F.col(f"_c{i}"), F.lit(name)).otherwise(rule)
    flagged = flagged.withColumn("rule", rule).drop(*[f"_c{i}" for i in range(len(checks))])
    for col, parent, pcol in rules.foreign:
        parent_keys = parents_kept[parent].select(F.col(pcol).alias(col)).distinct().withColumn("_ok", F.lit(True))
        flagged = (
            flagged.join(parent_keys, col, "left")
            .withColumn(
                "rule",
                F.when(F.col("rule").isNull() & F.col("_ok").isNull(), F.lit("foreign_key")).otherwise(F.col("rule")),
            )
            .drop("_ok")
        )
    return flagged.select(*df.columns, "rule")


def quarantine_split(tables: dict[str, DataFrame]) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Split each table into kept and quarantined rows (see :func:`flag_rows`).

    Parents are settled before their children. Returns ``{name: (kept,
    quarantined)}``; quarantined rows carry ``rule``.
    """
    out: dict[str, tuple[DataFrame, DataFrame]] = {}
    for r in SHOP_RULES:
        flagged = flag_rows(r, tables[r.name], {name: pair[0] for name, pair in out.items()})
        kept = flagged.where(F.col("rule").isNull()).drop("rule")
        out[r.name] = (kept, flagged.where(F.col("rule").isNotNull()))
    return out


def cascade_delete(tables: dict[str, DataFrame], table: str, keys: DataFrame) -> dict[str, DataFrame]:
    """New tables with the given rows of ``table`` and everything that depends on them removed.

    ``keys`` holds the key values to delete (one column named as the
    table's key). Deletes follow the schema's cascading references: an
    aisle or department takes its products, a product its order lines, an
    order its lines. Rows not reached stay, also rows that already broke a
    reference. Copies count as separate rows. Keys are applied with anti
    joins, so a delete of many keys works like a delete of one.
    """
    children = {
        "aisles": [("products", "aisle_id")],
        "departments": [("products", "department_id")],
        "products": [("order_lines", "product_id")],
        "shop_orders": [("order_lines", "order_id")],
        "order_lines": [],
    }
    key_of = {r.name: r.key[0] for r in SHOP_RULES}
    out = dict(tables)
    pending = [(table, key_of[table], keys.select(F.col(keys.columns[0]).alias(key_of[table])).distinct())]
    while pending:
        name, col, gone = pending.pop(0)
        before = out[name]
        out[name] = before.join(gone, col, "left_anti").select(*before.columns)
        for child, ref in children[name]:
            if name in ("aisles", "departments", "shop_orders"):
                child_gone = gone.select(F.col(col).alias(ref))
                if child == "products":
                    removed = out["products"].join(child_gone, ref, "left_semi").select("product_id").distinct()
                    pending.append(("products", "product_id", removed))
                else:
                    pending.append((child, ref, child_gone))
            else:
                pending.append((child, ref, gone.select(F.col(col).alias(ref))))
    return out


def cascade_delete_aisle(tables: dict[str, DataFrame], aisle_id: int) -> dict[str, DataFrame]:
    """:func:`cascade_delete` of one aisle."""
    keys = tables["aisles"].sparkSession.createDataFrame([(aisle_id,)], "aisle_id bigint")
    return cascade_delete(tables, "aisles", keys)
