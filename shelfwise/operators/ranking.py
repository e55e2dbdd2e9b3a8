"""Popularity counts, top-n lists and seeded per-key samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.functions import hex_digest
from shelfwise.session import stored
from shelfwise.tables import distinct_lines


def product_frequency(order_lines: DataFrame) -> DataFrame:
    """Purchases per product over all (distinct) order lines.

    A product in most orders is counted map-side first, so its count is a
    sum of per-task partial counts.
    """
    return (
        distinct_lines(order_lines)
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("purchase_count"))
    )


def top_products(frequency: DataFrame, n: int = 1000) -> DataFrame:
    """The n most bought products, ranked 1..n, ties to the lower id.

    Planned as a top-k (each task keeps n rows), so only n rows per task
    reach the final merge; the rank is numbered on those n rows.
    """
    order = [F.col("purchase_count").desc(), F.col("product_id")]
    top = frequency.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "product_id",
        "purchase_count",
    )


def sample_per_key(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    n: int,
    seed: int = 42,
) -> DataFrame:
    """Exactly ``min(n, group size)`` rows per key, without replacement.

    The rows kept are those with the smallest hash, the lowercase hex MD5 of
    ``seed:key...:id`` (ties by id), so a sample is stable across runs and
    cluster sizes. The rank filter is a window group limit: each task keeps
    n rows per key before the shuffle, so a key with a large share of the
    rows still moves only n rows per task. With no keys, one global sample.
    """
    h = hex_digest(F.lit(seed), *[F.col(k) for k in keys], F.col(id_col))
    hashed = df.withColumn("_h", h)
    if not keys:
        return hashed.orderBy("_h", id_col).limit(n).drop("_h")
    w = Window.partitionBy(*keys).orderBy("_h", id_col)
    return hashed.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_h", "_r")


# Expected survivors of the hash cut per pick; the rare request with fewer
# than it needs is recomputed without the cut.
CUT_OVERSAMPLE = 8
#: Requests, on average, whose candidates one task hashes and ranks.
REQUESTS_PER_PART = 20_000


def sample_candidates(
    requests: DataFrame,
    key_col: str,
    lists: DataFrame,
    list_keys: Sequence[str],
    n: int,
    seed: int = 42,
) -> DataFrame:
    """For each request, the n candidates of its list with the smallest hash.

    ``requests`` has ``key_col`` and ``list_keys``; ``lists`` maps
    ``list_keys`` to ``candidates`` (an array of product ids). The hash of a
    candidate is the lowercase hex MD5 of ``seed:key:product_id``, compared
    as text, ties by product id; returns ``(key_col, product_id, pick)``
    with ``pick`` = 1..min(n, list size).

    ``lists`` is a model table of known, small size (k segment lists, one
    popular list); it is stored first, since it may be counted from all order
    lines, and broadcast. Requests are dealt by key before they
    meet their candidates, which are then hashed and ranked in the same task,
    as plain generated code: only requests are shuffled, never candidates.
    Hashes above a cut that keeps about ``8 n`` of a list's m candidates
    (every candidate when ``8 n >= m``) are left out of the sort. A request
    with fewer than ``min(n, m)`` survivors is ranked again over all its
    candidates, which keeps the answer exact.
    """
    keyed_lists = lists.select(
        *list_keys,
        "candidates",
        F.size("candidates").alias("_m"),
    ).withColumn(
        "_cut",
        F.when(
            F.lit(CUT_OVERSAMPLE * n) < F.col("_m"),
            F.lpad(F.hex(F.ceil(F.lit(65536.0 * CUT_OVERSAMPLE * n) / F.col("_m")).cast("long")), 4, "0"),
        ),
    )
    parts = max(requests.sparkSession.sparkContext.defaultParallelism, -(-requests.count() // REQUESTS_PER_PART))
    dealt = requests.select(key_col, *list_keys).repartition(parts, key_col)
    joined = dealt.join(F.broadcast(stored(keyed_lists, "lists")), list(list_keys), "inner")

    def ranked(rows: DataFrame) -> DataFrame:
        w = Window.partitionBy(key_col).orderBy("_h", "product_id")
        return rows.withColumn("pick", F.row_number().over(w)).where(F.col("pick") <= n)

    def hashed(rows: DataFrame) -> DataFrame:
        exploded = rows.select(key_col, "_m", "_cut", F.explode("candidates").alias("product_id"))
        return exploded.withColumn("_h", hex_digest(F.lit(seed), F.col(key_col), F.col("product_id")))

    cut_rows = hashed(joined).where(F.col("_cut").isNull() | (F.col("_h") < F.lower(F.col("_cut"))))
    # A few rows per request, stored because both the answer and the search
    # for requests left short read them; hashing is what takes the time.
    got = F.count(F.lit(1)).over(Window.partitionBy(key_col))
    first = stored(ranked(cut_rows).select(key_col, "product_id", "pick", "_m", got.alias("_got")), "picks")
    complete = first.where(F.col("_got") >= F.least(F.lit(n), F.col("_m")))
    short = joined.join(complete.where("pick = 1").select(key_col), key_col, "left_anti")
    redo = ranked(hashed(short))
    cols = [key_col, "product_id", F.col("pick").cast("int").alias("pick")]
    return complete.select(*cols).unionByName(redo.select(*cols))


def reorder_rates(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Share of each product's (distinct) lines that are reorders.

    ``(product_id, aisle_id, department_id, n_lines, n_reordered,
    reorder_rate)``; aisle and department are NULL for a product missing
    from the catalog. Counts are partial aggregates, so a product in most
    orders is counted map-side; the catalog side is broadcast.
    """
    counts = distinct_lines(order_lines).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("reordered")).alias("n_reordered"),
    )
    catalog = F.broadcast(products.select("product_id", "aisle_id", "department_id"))
    return counts.join(catalog, "product_id", "left").select(
        "product_id",
        "aisle_id",
        "department_id",
        F.col("n_lines").cast("long").alias("n_lines"),
        F.col("n_reordered").cast("long").alias("n_reordered"),
        (F.col("n_reordered") / F.col("n_lines")).alias("reorder_rate"),
    )
