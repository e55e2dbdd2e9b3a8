"""Customer features, k-means segments and per-segment best sellers.

Six features describe a customer:

- ``total_orders``: the highest order number among orders with lines;
- ``total_products``: number of (distinct) order lines;
- ``total_unique_products``: distinct products bought;
- ``avg_products_per_order``: total_products / total_unique_products, a
  repeat rate kept under its historical name because segments depend on it;
- ``avg_days_since_prior``: mean gap between orders (missing gaps skipped);
- ``avg_order_dow``: mean weekday of all orders.

Segments come from Euclidean k-means on the z-scored features (see
:mod:`shelfwise.operators.cluster_choice`). Starts are settled on a bounded
sample; exact Lloyd steps over all users then make the labelling a fixed
point: every user is at its nearest cluster mean and every mean is the mean
of its users. Nothing that grows with users passes through the driver.
Clusters are numbered by size, largest first.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.functions import whole_number
from shelfwise.operators import cluster_choice as K
from shelfwise.session import reliable_checkpoint
from shelfwise.tables import clean_gap

FEATURES = [
    "total_orders",
    "total_products",
    "total_unique_products",
    "avg_products_per_order",
    "avg_days_since_prior",
    "avg_order_dow",
]


# ---------------------------------------------------------------- features


def user_purchase_features(facts: DataFrame) -> DataFrame:
    """Volume features per user from order facts (distinct lines with their order)."""
    return facts.groupBy("user_id").agg(
        F.max("order_number").cast("long").alias("total_orders"),
        F.count(F.lit(1)).cast("long").alias("total_products"),
        F.count_distinct("product_id").cast("long").alias("total_unique_products"),
    ).withColumn(
        "avg_products_per_order",
        F.col("total_products").cast("double") / F.col("total_unique_products").cast("double"),
    )


def user_cadence_features(shop_orders: DataFrame) -> DataFrame:
    """Mean gap and mean weekday per user over all orders, with lines or not."""
    return shop_orders.groupBy("user_id").agg(
        F.avg(clean_gap().cast("double")).alias("avg_days_since_prior"),
        F.avg(F.col("order_dow").cast("double")).alias("avg_order_dow"),
    )


def user_features(facts: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """The six features per user with facts; a missing average becomes 0."""
    return (
        user_purchase_features(facts)
        .join(user_cadence_features(shop_orders), "user_id", "inner")
        .fillna(0.0, subset=["avg_days_since_prior", "avg_order_dow"])
        .select("user_id", *FEATURES)
    )


def scaling_params(features: DataFrame, cols: list[str] = FEATURES) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each column, from one aggregate row."""
    stats = features.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in cols],
    ).first()
    return {c: (stats[f"m_{c}"], stats[f"s_{c}"]) for c in cols}


def apply_scaling(features: DataFrame, params: dict[str, tuple[float, float]]) -> DataFrame:
    """Z-scores from fixed parameters; a constant (or empty) column becomes 0."""
    out = []
    for c, (mean, sd) in params.items():
        if mean is None or sd is None or sd == 0.0:
            out.append(F.lit(0.0).alias(c))
        else:
            out.append(((F.col(c).cast("double") - F.lit(mean)) / F.lit(sd)).alias(c))
    return features.select("user_id", *out)


def standardize(features: DataFrame, cols: list[str] = FEATURES) -> DataFrame:
    """Z-scores with the population deviation; a constant column becomes 0.

    The means and deviations are one aggregate row, brought back as two
    numbers per column and applied as literals.
    """
    return apply_scaling(features, scaling_params(features, cols))


# ---------------------------------------------------------------- k-means


def _sq_dist(cols: list[str], center: list[float]):
    terms = [(F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v))) for c, v in zip(cols, center)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def _nearest(cols: list[str], centers: list[list[float]]):
    """Index of the nearest centre (lowest index on ties) and its squared distance."""
    d = F.array(*[_sq_dist(cols, c) for c in centers])
    best = F.array_min(d)
    return (F.array_position(d, best) - 1).cast("int"), best


def lloyd_fixed_point(
    points: DataFrame,
    centers: list[list[float]],
    cols: list[str] = FEATURES,
    seed: int = 42,
) -> list[list[float]]:
    """Lloyd steps from ``centers`` until the means stop moving.

    The means are sums over partitions, whose order may change the last
    bit of a double, so "stopped" means a relative move of at most 1e-12.

    A cluster that empties is reseeded with the point farthest from its
    centre, so all k clusters stay non-empty, unless there are fewer distinct
    points than clusters: then each point is a centre and the rest stay empty.
    Returns the final means; the labelling by nearest mean is then a k-means
    fixed point. Each step lowers the inertia, so the loop ends.
    """
    points = points.select(*cols)
    sample = K.sample_points(points, K.SAMPLE_POINTS, seed)
    return K.settle(points, {0: np.array(centers, dtype=np.float64)}, sample)[0].tolist()


def kmeans_centers(
    scaled: DataFrame,
    k: int,
    seed: int = 42,
    cols: list[str] = FEATURES,
    n_init: int = 10,
) -> list[list[float]]:
    """k-means centres on scaled features: the best of ``n_init`` starts, then exact Lloyd steps.

    With fewer distinct points than ``k``, each is a centre and the last is repeated.
    """
    points = scaled.select(*cols)
    fits = K.fit_many(points, [k], n_init, seed)
    if fits:
        return fits[k].tolist()
    distinct = [list(map(float, row)) for row in points.distinct().limit(k).collect()]
    return distinct + distinct[-1:] * (k - len(distinct))


def label_by_size(assigned: DataFrame, label: str = "_label") -> DataFrame:
    """Renumber clusters by size descending, ties by lowest member user id."""
    sizes = assigned.groupBy(label).agg(
        F.count(F.lit(1)).alias("_size"), F.min("user_id").alias("_first")
    )
    order = Window.orderBy(F.col("_size").desc(), F.col("_first"))
    mapping = sizes.select(label, (F.row_number().over(order) - 1).cast("int").alias("cluster"))
    return assigned.join(F.broadcast(mapping), label, "inner").drop(label)


def segment_users(
    features: DataFrame,
    k: int = 10,
    seed: int = 42,
    cols: list[str] = FEATURES,
    n_init: int = 10,
) -> DataFrame:
    """``cluster`` for every user, from k-means on the z-scored features.

    Returns the unscaled features with ``cluster`` added. The features, one
    row per user, are stored first, since every step and the result read them.
    """
    features = reliable_checkpoint(features)
    params = scaling_params(features, cols)
    scaled = apply_scaling(features, params).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        centers = kmeans_centers(scaled, k, seed, cols, n_init=n_init)
    finally:
        scaled.unpersist()
    label, _ = _nearest(cols, centers)
    assigned = apply_scaling(features, params).select("user_id", label.alias("_label"))
    return features.join(label_by_size(assigned), "user_id", "inner").select("user_id", *cols, "cluster")


def inertia(scaled: DataFrame, centers: list[list[float]], cols: list[str] = FEATURES) -> float:
    """Sum of squared distances from each point to its nearest centre."""
    _, dist = _nearest(cols, centers)
    value = scaled.agg(F.sum(dist).alias("w")).first()["w"]
    return float(value or 0.0)


def elbow_curve(features: DataFrame, max_k: int = 15, seed: int = 42, cols: list[str] = FEATURES) -> list[tuple[int, float]]:
    """Within-cluster sum of squares for k = 1 .. max_k inclusive; 0 if every distinct point has a cluster."""
    points = standardize(reliable_checkpoint(features), cols).select(*cols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fits = K.fit_many(points, list(range(1, max_k + 1)), seed=seed)
        spread = K.one_step(points, fits)[1] if fits else {}
        return [(k, float(spread.get(k, 0.0))) for k in range(1, max_k + 1)]
    finally:
        points.unpersist()


# ---------------------------------------------------------------- serving


def read_user_segments(exports: DataFrame) -> DataFrame:
    """One cluster per user from the export; the last valid line wins.

    A line is valid when both fields, trimmed, are whole decimal numbers
    with an optional sign (so ``3.0``, empty text and header lines are not);
    a number too large for its column makes the line invalid too.
    """
    parsed = exports.select(
        "line_no",
        whole_number("user_id", signed=True).alias("uid"),
        whole_number("cluster", signed=True).try_cast("int").alias("cl"),
    ).where(F.col("uid").isNotNull() & F.col("cl").isNotNull())
    return parsed.groupBy("uid").agg(F.max_by("cl", "line_no").alias("cl")).select(
        F.col("uid").alias("user_id"), F.col("cl").alias("cluster")
    )


def lookup_segment(users: DataFrame, user_segments: DataFrame, default: int = 0) -> DataFrame:
    """Cluster of each user; users the export does not know get ``default``."""
    return users.select("user_id").join(user_segments, "user_id", "left").select(
        "user_id", F.coalesce("cluster", F.lit(default)).cast("int").alias("cluster")
    )


def user_profile(users: DataFrame, features: DataFrame, user_segments: DataFrame) -> DataFrame:
    """Features and cluster (NULL when unknown) of the given users that have features."""
    return (
        users.select("user_id")
        .join(features, "user_id", "inner")
        .join(user_segments, "user_id", "left")
        .select("user_id", *FEATURES, F.col("cluster").cast("int").alias("cluster"))
    )


def segment_facts(order_lines_distinct: DataFrame, shop_orders: DataFrame, user_segments: DataFrame) -> DataFrame:
    """Each distinct line of a known order whose buyer has a segment, with that segment.

    Orders are joined to segments first (the smaller join), then lines to
    the result, so the line table is shuffled once.
    """
    seg_orders = shop_orders.select("order_id", "user_id").join(user_segments, "user_id", "inner")
    return order_lines_distinct.select("order_id", "product_id").join(seg_orders, "order_id", "inner").select(
        "order_id", "product_id", "user_id", "cluster"
    )


def segment_product_counts(facts: DataFrame) -> DataFrame:
    """Lines per (cluster, product): purchases, not distinct buyers."""
    return facts.groupBy("cluster", "product_id").agg(F.count(F.lit(1)).alias("purchase_count"))


def top_per_key(counts: DataFrame, key: str, n: int) -> DataFrame:
    """The n most bought products per key, ties to the lower product id.

    The rank filter is planned as a window group limit, which keeps n rows
    per key in each task before the shuffle.
    """
    w = Window.partitionBy(key).orderBy(F.col("purchase_count").desc(), F.col("product_id"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def segment_bestsellers(counts: DataFrame, n: int = 20) -> DataFrame:
    """The n best sellers of every cluster: ``(cluster, rank, product_id, purchase_count)``."""
    return top_per_key(counts, "cluster", n).select("cluster", "rank", "product_id", "purchase_count")
