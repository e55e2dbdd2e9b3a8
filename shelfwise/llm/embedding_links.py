"""Link near-duplicate vectors by counting collisions on random lines.

Vectors are projected on many random lines and sorted along them. Two vectors
collide on a line if one lies in the window around the other. As one line
tells little, each is cut by a coarse grid of a few further projections, so
that windows hold only a few vectors, whatever their number. Pairs that
collide on enough lines are verified with the exact cosine. How many are
enough is calibrated on random pairs that lie exactly at the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.components import components
from shelfwise.llm.tables import read_table, stored

#: Half width of a window, and width of a grid cell, for vectors of length 1.
WINDOW, CELL = 0.5, 1.5
#: Chance that unrelated vectors share a cell on one grid projection, or a window.
SAME_CELL, SAME_WINDOW = 0.39, 0.28


class Lines:
    """Random lines, each with its grid; the same for the same arguments."""

    def __init__(self, dimension: int, n_lines: int, depth: int, seed: int = 11):
        rng = np.random.default_rng([seed, dimension])
        self.n_lines, self.depth = n_lines, depth
        self.axes = rng.standard_normal((n_lines, dimension, depth + 1))
        self.shift = rng.uniform(0, CELL, (n_lines, 1, depth))
        self.mix = rng.integers(1, 2**63, (depth,), dtype=np.int64) | 1

    def __call__(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Grid cell (hashed) and place on every line, each lines x vectors."""
        at = units[None] @ self.axes
        cells = np.floor((at[..., :-1] + self.shift) / CELL).astype(np.int64)
        return (cells * self.mix).sum(axis=-1), at[..., -1]


def calibrated(dimension: int, n: int, cosine: float, recall: float) -> tuple[Lines, int]:
    """Lines for n vectors, and the collisions to ask for.

    The grid is as deep as keeps windows at a few unrelated vectors. Lines are
    added until two collisions find the wanted share of pairs at the threshold.
    """
    depth = max(1, round(np.log(max(n, 64) * SAME_WINDOW / 8) / -np.log(SAME_CELL)))
    rng = np.random.default_rng(3)
    a, b = rng.standard_normal((2, 4000, dimension))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-300)
    b = cosine * a + np.sqrt(1 - cosine**2) * b
    n_lines = 16
    while True:
        lines = Lines(dimension, n_lines, depth)
        (cell_a, at_a), (cell_b, at_b) = lines(a), lines(b)
        hits = ((cell_a == cell_b) & (np.abs(at_a - at_b) <= WINDOW)).sum(axis=0)
        if np.mean(hits >= 2) >= recall:
            return lines, max(c for c in range(2, n_lines + 1) if np.mean(hits >= c) >= recall)
        n_lines += 8


def link_vectors(vectors: DataFrame, cosine: float = 0.95, recall: float = 0.99) -> DataFrame:
    """Links and components of ``vec_id, embedding``: one row per vector.

    ``n_links`` other vectors were found with a cosine of at least ``cosine``;
    ``component_id`` is the smallest vec_id that links reach and ``kept`` marks
    it. Vectors that are null, empty, zero or hold a null, NaN or infinite
    component link with nothing, and neither do vectors of different length.
    Equal vectors are searched once. A row without a vec_id stays in the result.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
    usable = F.coalesce((F.size("v") > 0) & ~F.exists("v", bad) & F.exists("v", lambda x: x != 0), F.lit(False))
    copies = F.when(usable, F.sha2(F.to_json("v").cast("binary"), 256)).otherwise(F.concat(F.lit("vector "), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))))
    rows = stored(rows.withColumn("copies", copies).withColumn("usable", usable), "vectors")
    classes = stored(
        rows.groupBy("copies").agg(F.min("vec_id").alias("id"), F.count("*").alias("n"), F.any_value("v").alias("v"), F.any_value("usable").alias("usable")),
        "vector-classes",
    )
    distinct = classes.where("usable").select("id", "v")
    found = None
    for dimension, n in sorted(tuple(r) for r in distinct.groupBy(F.size("v")).count().collect()):
        lines, enough = calibrated(dimension, n, cosine, recall)
        links = verified(distinct.where(F.size("v") == dimension), lines, enough, cosine)
        found = links if found is None else found.unionByName(links)
    members = rows.select("vec_id", "copies").join(classes.select("copies", "id", F.when(F.col("usable"), F.col("n") - 1).otherwise(0).alias("equal")), "copies")
    if found is None:
        return members.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = stored(found, "vector-links")
    both = found.unionByName(found.select(F.col("b").alias("a"), F.col("a").alias("b")))
    degree = both.join(classes.select(F.col("id").alias("b"), "n"), "b").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("linked"))
    component = F.coalesce("component", "id")
    return (
        members.join(degree, "id", "left")
        .join(components(found), "id", "left")
        .select("vec_id", (F.col("equal") + F.coalesce("linked", F.lit(0))).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
    )


def verified(distinct: DataFrame, lines: Lines, enough: int, cosine: float) -> DataFrame:
    """Pairs ``a < b`` that collide on enough lines and reach the cosine."""

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 2000):
                part = batch.iloc[start : start + 2000]
                units = np.vstack(part["v"])
                units = units / np.abs(units).max(axis=1, keepdims=True)
                units /= np.linalg.norm(units, axis=1, keepdims=True)
                cell, at = lines(units)
                line = np.repeat(np.arange(lines.n_lines), len(part))
                yield pd.DataFrame({"id": np.tile(part["id"], lines.n_lines), "line": line, "cell": cell.ravel(), "at": at.ravel()})

    on_lines = stored(distinct.mapInPandas(project, "id bigint, line int, cell bigint, at double"), "projections")
    stretch = F.floor(F.col("at") / WINDOW)
    left = on_lines.select(F.col("id").alias("a"), "line", "cell", F.col("at").alias("at_a"), stretch.alias("stretch"))
    right = on_lines.select(F.col("id").alias("b"), "line", "cell", F.col("at").alias("at_b"), F.explode(F.array(stretch - 1, stretch, stretch + 1)).alias("stretch"))
    collisions = left.join(right, ["line", "cell", "stretch"]).where((F.col("a") < F.col("b")) & (F.abs(F.col("at_a") - F.col("at_b")) <= WINDOW))
    pairs = stored(collisions.groupBy("a", "b").agg(F.count("*").alias("n")).where(F.col("n") >= enough).select("a", "b"), "vector-pairs")
    compared = pairs.join(distinct.select(F.col("id").alias("a"), F.col("v").alias("x")), "a").join(distinct.select(F.col("id").alias("b"), F.col("v").alias("y")), "b")

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x, y = np.vstack(batch["x"]), np.vstack(batch["y"])
                x, y = x / np.abs(x).max(axis=1, keepdims=True), y / np.abs(y).max(axis=1, keepdims=True)
                near = (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
                yield batch.loc[near >= cosine, ["a", "b"]]

    return compared.mapInPandas(check, "a bigint, b bigint")


def linked_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate links of all vectors at a cosine of 0.95."""
    return link_vectors(read_table(spark, tables_dir, "embeddings"))
