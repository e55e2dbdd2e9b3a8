"""File jobs: parsing the shop's exports and writing what it exchanges.

Writers put their files in a new folder below the session's output folder
and return what was written, read back, so a round trip is checked every
time a job runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators import integrity as I
from shelfwise.operators.lines import union_order_lines
from shelfwise.plans import mining as PM
from shelfwise.session import fresh_folder
from shelfwise.sources import files as Files
from shelfwise.tables import (
    AISLES,
    DEPARTMENTS,
    ORDER_LINES,
    PRODUCTS,
    SHOP_ORDERS,
    TYPED_SHOP_ORDERS,
    ShopTables,
)

SHOP_TABLES = ["aisles", "departments", "products", "shop_orders", "order_lines"]


def read_retail_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """An orders CSV export read into the typed orders schema."""
    return Files.read_retail_csv(spark, csv_path, TYPED_SHOP_ORDERS)


def read_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The transactions file (one numbered line per row) split into baskets."""
    lines = ShopTables(spark, base_dir).basket_file
    return Files.parse_transactions(lines).select("line_no", "items")


def write_relations_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mined relations written as JSON lines and read back."""
    folder = fresh_folder(spark, "relations_json")
    Files.write_relations_json(PM.mine_relations(spark, base_dir), folder)
    return Files.read_relations_json(spark, folder)


def write_pair_rules_tsv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pair rules written as a headerless TSV and read back as text columns."""
    folder = fresh_folder(spark, "pair_rules_tsv")
    Files.write_pair_rules_tsv(PM.association_rules(spark, base_dir), folder)
    return Files.read_pair_rules_tsv(spark, folder)


def export_records_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order as a JSON record without null fields, written as JSON lines."""
    return _written_records(Files.json_records(ShopTables(spark, base_dir).shop_orders, "order_id"))


def export_nested_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order with its lines inside as a JSON record, written as JSON lines."""
    t = ShopTables(spark, base_dir)
    return _written_records(Files.order_records(t.shop_orders, t.order_lines, t.products))


def _written_records(records: DataFrame) -> DataFrame:
    spark = records.sparkSession
    folder = fresh_folder(spark, "order_records")
    records.write.mode("errorifexists").parquet(f"{folder}/records")
    stored = spark.read.parquet(f"{folder}/records")
    Files.write_json_records(stored, f"{folder}/jsonl")
    return stored


def _shop_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    t = ShopTables(spark, base_dir)
    return {name: getattr(t, name) for name in SHOP_TABLES}


def constraint_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of each shop table that break a declared key, not-null, unique or reference rule."""
    return I.constraint_check(_shop_tables(spark, base_dir))


def cascade_delete(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delete the example aisle with its products and their lines; new tables are written."""
    before = _shop_tables(spark, base_dir)
    after = I.cascade_delete_aisle(before, aisle_id=54)
    folder = fresh_folder(spark, "after_delete")
    rows = []
    for name in SHOP_TABLES:
        after[name].write.mode("errorifexists").parquet(f"{folder}/{name}")
        rows.append((name, before[name].count(), spark.read.parquet(f"{folder}/{name}").count()))
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")


def load_retail_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the five shop tables into typed tables, quarantining rows that break the schema.

    Kept rows go to ``<out>/tables/<name>``, quarantined rows with their rule
    to ``<out>/quarantine/<name>``. Returns one count row per table.
    """
    return load_tables_into(spark, _shop_tables(spark, base_dir), fresh_folder(spark, "typed_tables"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over views named after the tables.

WRITE_PAIR_RULES_TSV_SQL = f"""
WITH rules AS ({PM.ASSOCIATION_RULES_SQL})
SELECT antecedent[1] AS base, consequent[1] AS "add",
       printf('%.8f', support) AS support, printf('%.8f', confidence) AS confidence,
       printf('%.8f', lift) AS lift
FROM rules WHERE len(antecedent) = 1 AND len(consequent) = 1"""

WRITE_RELATIONS_JSON_SQL = PM.MINE_RELATIONS_SQL


def _key_check(table: str, cols: str, rule: str) -> str:
    where = " AND ".join(f"{c.strip()} IS NOT NULL" for c in cols.split(","))
    return f"""
SELECT '{table}' AS table_name, '{rule}' AS rule, '{cols}' AS column_name, coalesce(sum(n), 0)::BIGINT AS violations
FROM (SELECT count(*) AS n FROM {table} WHERE {where} GROUP BY {cols} HAVING count(*) >= 2)"""


def _null_check(table: str, col: str) -> str:
    return f"""
SELECT '{table}', 'not_null', '{col}', count(*)::BIGINT FROM {table} WHERE {col} IS NULL"""


def _fk_check(table: str, col: str, parent: str, pcol: str) -> str:
    return f"""
SELECT '{table}', 'foreign_key', '{col}', count(*)::BIGINT FROM {table}
WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)"""


CONSTRAINT_CHECK_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    [
        _key_check("aisles", "aisle_id", "primary_key"),
        _null_check("aisles", "aisle_id"),
        _null_check("aisles", "aisle"),
        _key_check("aisles", "aisle", "unique"),
        _key_check("departments", "department_id", "primary_key"),
        _null_check("departments", "department_id"),
        _null_check("departments", "department"),
        _key_check("departments", "department", "unique"),
        _key_check("products", "product_id", "primary_key"),
        *[_null_check("products", c) for c in ("product_id", "product_name", "aisle_id", "department_id")],
        _key_check("products", "product_name", "unique"),
        _fk_check("products", "aisle_id", "aisles", "aisle_id"),
        _fk_check("products", "department_id", "departments", "department_id"),
        _key_check("shop_orders", "order_id", "primary_key"),
        *[
            _null_check("shop_orders", c)
            for c in ("order_id", "user_id", "eval_set", "order_number", "order_dow", "order_hour_of_day")
        ],
        _key_check("order_lines", "order_id,product_id", "primary_key"),
        *[
            _null_check("order_lines", c)
            for c in ("order_id", "product_id", "add_to_cart_order", "reordered", "eval_set")
        ],
        _fk_check("order_lines", "order_id", "shop_orders", "order_id"),
        _fk_check("order_lines", "product_id", "products", "product_id"),
    ]
) + ") WHERE violations > 0"

CASCADE_DELETE_SQL = """
WITH gone AS (SELECT DISTINCT product_id FROM products WHERE aisle_id = 54)
SELECT 'aisles' AS table_name, (SELECT count(*) FROM aisles)::BIGINT AS rows_before,
       (SELECT count(*) FROM aisles WHERE aisle_id IS DISTINCT FROM 54)::BIGINT AS rows_after
UNION ALL SELECT 'departments', (SELECT count(*) FROM departments), (SELECT count(*) FROM departments)
UNION ALL SELECT 'products', (SELECT count(*) FROM products),
                 (SELECT count(*) FROM products WHERE aisle_id IS DISTINCT FROM 54)
UNION ALL SELECT 'shop_orders', (SELECT count(*) FROM shop_orders), (SELECT count(*) FROM shop_orders)
UNION ALL SELECT 'order_lines', (SELECT count(*) FROM order_lines),
                 (SELECT count(*) FROM order_lines WHERE product_id NOT IN (SELECT product_id FROM gone))"""


# File names of the shop's CSV exports.
CSV_EXPORTS = {
    "aisles": "aisles.csv",
    "departments": "departments.csv",
    "products": "products.csv",
    "shop_orders": "orders.csv",
    "prior_lines": "order_products__prior.csv",
    "train_lines": "order_products__train.csv",
}


def read_csv_exports(spark: SparkSession, csv_dir: str) -> dict[str, DataFrame]:
    """The shop tables from its CSV exports, typed and named as here.

    Prior and train lines come in two files without an ``eval_set`` column;
    each is tagged with its set and the two are stacked.
    """

    def read(name, schema):
        return Files.read_retail_csv(spark, f"{csv_dir.rstrip('/')}/{CSV_EXPORTS[name]}", schema)

    line_schema = T.StructType([f for f in ORDER_LINES.fields if f.name != "eval_set"])
    prior = read("prior_lines", line_schema).withColumn("eval_set", F.lit("prior"))
    train = read("train_lines", line_schema).withColumn("eval_set", F.lit("train"))
    return {
        "aisles": read("aisles", AISLES),
        "departments": read("departments", DEPARTMENTS),
        "products": read("products", PRODUCTS),
        "shop_orders": read("shop_orders", SHOP_ORDERS),
        "order_lines": union_order_lines(prior, train),
    }


def load_tables_into(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write typed tables and quarantined rows below ``out_dir``; return the counts.

    Each table is flagged once, written to the shared work folder and read
    back for its kept rows (``tables/<name>``), its quarantined rows with
    their rule (``quarantine/<name>``) and the counts, so that no table has
    to fit in the executors' memory. A child checks its references against
    its parents' kept rows as written, so no parent is recomputed.
    """
    written: dict[str, DataFrame] = {}
    rows = []
    for rules in I.SHOP_RULES:
        name = rules.name
        flagged_dir = fresh_folder(spark, f"flagged-{name}")
        I.flag_rows(rules, tables[name], written).write.parquet(flagged_dir)
        flagged = spark.read.parquet(flagged_dir)
        flagged.where(F.col("rule").isNull()).drop("rule").write.mode("errorifexists").parquet(
            f"{out_dir}/tables/{name}"
        )
        flagged.where(F.col("rule").isNotNull()).withColumn("table_name", F.lit(name)).write.mode(
            "errorifexists"
        ).parquet(f"{out_dir}/quarantine/{name}")
        stats = flagged.agg(
            F.count(F.lit(1)).alias("once"), F.count_if(F.col("rule").isNotNull()).alias("quarantined")
        ).first()
        written[name] = spark.read.parquet(f"{out_dir}/tables/{name}")
        rows_in = tables[name].count()
        rows.append(
            (name, rows_in, rows_in - stats["once"], stats["quarantined"], stats["once"] - stats["quarantined"])
        )
    return spark.createDataFrame(
        rows, "table_name string, rows_in bigint, copies_dropped bigint, rows_quarantined bigint, rows_kept bigint"
    )


def load_retail_csvs(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """Load the shop's CSV exports into typed tables with quarantine (see :func:`load_retail_tables`)."""
    return load_tables_into(spark, read_csv_exports(spark, csv_dir), out_dir)
