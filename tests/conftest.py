"""Shared fixtures: one local Spark session, the test-data folder, DuckDB."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import Row, SparkSession

SHOP_TABLES = [
    "aisles",
    "departments",
    "products",
    "shop_orders",
    "order_lines",
    "cart_events",
    "cart_cookies",
    "visits",
    "cluster_exports",
    "basket_file",
]
CORPUS_TABLES = ["documents", "labels"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("shelfwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfwise-test-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def run_duckdb(base_dir: str, sql: str):
    con = duckdb.connect()
    for t in [*SHOP_TABLES, *CORPUS_TABLES]:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def normalize(value):
    if isinstance(value, Row):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, float) and math.isnan(value):
        return None
    return value


def _sort_key(value):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        return (1, float(f"{value:.9g}"))
    if isinstance(value, bool):
        return (1, int(value))
    if isinstance(value, int):
        return (1, value)
    if isinstance(value, tuple):
        return (2, tuple(_sort_key(v) for v in value))
    return (3, str(value))


def close(a, b, rel=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, base_dir: str, sql: str):
    """The Spark DataFrame equals the DuckDB result as a multiset of rows."""
    columns, expected = run_duckdb(base_dir, sql)
    assert list(df.columns) == list(columns), (df.columns, columns)
    got = sorted((normalize(r) for r in df.collect()), key=_sort_key)
    want = sorted((normalize(r) for r in expected), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert close(g, w), f"{g} != {w}"
