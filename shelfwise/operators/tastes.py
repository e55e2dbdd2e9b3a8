"""Taste vectors of customers and products, and what they recommend.

Alternating least squares factorises how often customers bought products: a pair
bought in ``n`` orders counts ``1 + n`` times, every other pair once, and a
vector's squared length is held down in proportion to the number of pairs it was
learned from. The next products of a customer are then those whose vectors have
the largest dot products with theirs, bought ones left out.

Every customer's purchases are one stored row. A step is one pass over these
rows: the product vectors, which the catalog bounds, go to every task, which finds
its customers' best vectors and adds up what the products' next vectors need. So
neither purchases nor customers' vectors are shuffled, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import stored

RANK = 10
REGULARIZATION = 0.1
STEPS = 25
#: Steps end when new product vectors would lower the loss by no more than this share.
LEAST_GAIN = 0.0005
#: Customers, about, whose purchases give the product vectors that the steps over all customers begin with.
STARTING_CUSTOMERS = 20_000
#: Customers whose vectors are found at once; bounds a task's memory.
SOLVED_TOGETHER = 2048
#: Customers scored against the whole catalog at once; bounds a task's memory.
SCORED_TOGETHER = 256

VECTORS = "kind string, id bigint, vector array<double>, recommended array<bigint>"
#: The places of a symmetric matrix that tell it whole.
ROWS, COLUMNS = np.triu_indices(RANK)


def purchases_of_customers(facts: DataFrame) -> DataFrame:
    """``id, products, times``: what each customer bought, and in how many orders."""
    counts = facts.where("user_id IS NOT NULL").groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
    bought = counts.groupBy(F.col("user_id").alias("id")).agg(F.collect_list(F.struct("product_id", "n")).alias("bought"))
    return bought.select("id", F.col("bought.product_id").alias("products"), F.col("bought.n").alias("times"))


def products_of_pairs(vectors: np.ndarray) -> np.ndarray:
    """For every vector (a column of the result) the products of its components, each pair once."""
    return vectors.T[ROWS] * vectors.T[COLUMNS]


def solve(squares: np.ndarray, sides: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The least-squares vectors; ``squares`` and ``sides`` have a column for each, learned from ``pairs`` pairs."""
    matrices = np.empty((len(pairs), RANK, RANK))
    matrices[:, ROWS, COLUMNS] = matrices[:, COLUMNS, ROWS] = squares.T
    matrices += REGULARIZATION * pairs[:, None, None] * np.eye(RANK)
    return np.linalg.solve(matrices, sides.T[:, :, None])[:, :, 0]


class Customers:
    """The best vectors of some customers, given those of all products (sorted by id)."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.columns, self.squares = ids, np.ascontiguousarray(vectors.T), products_of_pairs(vectors)
        self.total = self.squares.sum(axis=1)

    def find(self, rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """``vectors, sides``, how many products each bought, and the place and times of every product bought."""
        place = np.searchsorted(self.ids, np.concatenate(rows["products"].to_list()))
        times = np.concatenate(rows["times"].to_list()).astype("float64")
        pairs = rows["products"].str.len().to_numpy()
        first = np.cumsum(pairs) - pairs
        squares = np.stack([np.add.reduceat(times * c[place], first) for c in self.squares]) + self.total[:, None]
        sides = np.stack([np.add.reduceat((1 + times) * c[place], first) for c in self.columns])
        return solve(squares, sides, pairs), sides, pairs, place, times


def one_step(customers: DataFrame, ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """The best product vectors for the customers' best ones, and by what share of the loss they lower it."""
    n_squares = len(ROWS)
    names = [f"s{i}" for i in range(n_squares + RANK + 1)]

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Customers(ids, vectors)
        sums, total, loss = np.zeros((len(names), len(ids))), np.zeros(n_squares), 0.0
        for batch in batches:
            for at in range(0, len(batch), SOLVED_TOGETHER):
                found, sides, pairs, place, times = known.find(batch.iloc[at : at + SOLVED_TOGETHER])
                squares = products_of_pairs(found)
                for i, column in enumerate(squares):
                    sums[i] += np.bincount(place, times * np.repeat(column, pairs), len(ids))
                for i, column in enumerate(found.T, n_squares):
                    sums[i] += np.bincount(place, (1 + times) * np.repeat(column, pairs), len(ids))
                sums[-1] += np.bincount(place, minlength=len(ids))
                total += squares.sum(axis=1)
                loss += (1 + times).sum() - (sides * found.T).sum()
        bought = np.flatnonzero(sums[-1])
        yield pd.DataFrame(sums[:, bought].T, columns=names).assign(place=bought)
        yield pd.DataFrame([[*total, loss, *np.zeros(RANK)]], columns=names).assign(place=-1)

    schema = ", ".join(f"{name} double" for name in names) + ", place int"
    parts = customers.select("products", "times").mapInPandas(add_up, schema)
    table = parts.groupBy("place").agg(*[F.sum(name).alias(name) for name in names]).toPandas().sort_values("place")
    whole, table = table[names].to_numpy()[0], table.iloc[1:]
    place, sums = table["place"].to_numpy(), table[names].to_numpy().T
    squares, sides, pairs = sums[:n_squares] + whole[:n_squares, None], sums[n_squares:-1], sums[-1]
    better = np.zeros_like(vectors)
    better[place] = solve(squares, sides, pairs)
    loss = whole[n_squares] + REGULARIZATION * (pairs * (vectors[place] ** 2).sum(axis=1)).sum()
    # Around the best vectors the loss is a parabola.
    change = better[place] - vectors[place]
    doubled = np.where(ROWS == COLUMNS, 1, 2)
    gain = (squares * products_of_pairs(change) * doubled[:, None]).sum() + REGULARIZATION * (pairs * (change**2).sum(axis=1)).sum()
    return better, gain / loss


def learn_products(customers: DataFrame, ids: np.ndarray, seed: int, steps: int = STEPS) -> np.ndarray:
    """Vectors of the products ``ids``, sorted, from the purchases of all customers.

    The first steps see only some customers, chosen by a hash. They give the
    steps over all customers a start from which few are left to take.
    """
    vectors = np.random.default_rng(seed).normal(0, RANK**-0.5, (len(ids), RANK))
    share = customers.count() // STARTING_CUSTOMERS
    some = [stored(customers.where(F.pmod(F.xxhash64("id"), F.lit(share)) == 0), "tastes_start")] if share > 1 else []
    for rows in [*some, customers]:
        for _ in range(steps):
            better, gain = one_step(rows, ids, vectors)
            if gain <= LEAST_GAIN:
                break
            vectors = better
    return vectors


def best_new_products(customers: DataFrame, ids: np.ndarray, vectors: np.ndarray, shown: int) -> DataFrame:
    """``id, vector, recommended``: the ``shown`` best products that each customer never bought.

    Ties go to the smaller product id. The product vectors, 80 bytes for each
    product of the catalog, are held by every task; customers stay distributed.
    """

    def recommend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Customers(ids, vectors)
        for batch in batches:
            for at in range(0, len(batch), SCORED_TOGETHER):
                part = batch.iloc[at : at + SCORED_TOGETHER]
                found, _, pairs, place, _ = known.find(part)
                scores = found @ vectors.T
                scores[np.repeat(np.arange(len(part)), pairs), place] = -np.inf
                picks = []
                for row, bought in zip(scores, pairs):
                    n = min(shown, len(ids) - bought)
                    least = np.partition(row, len(row) - n)[len(row) - n] if n else np.inf
                    among = np.flatnonzero(row >= least)
                    picks.append(ids[among[np.argsort(-row[among], kind="stable")][:n]])
                yield pd.DataFrame({"id": part["id"].to_numpy(), "vector": list(found), "recommended": picks})

    return customers.mapInPandas(recommend, "id bigint, vector array<double>, recommended array<bigint>")


def taste_recommendations(facts: DataFrame, shown: int, seed: int, steps: int = STEPS) -> DataFrame:
    """``kind, id, vector, recommended`` for every customer and product with purchases.

    ``facts`` has one row per order and product, with ``user_id``; dealt by
    customer, it is not shuffled again. Products recommend nothing (NULL).
    Without purchases there are no rows.
    """
    spark = facts.sparkSession
    customers = stored(purchases_of_customers(facts), "purchases")
    ids = customers.select(F.explode("products").alias("id")).distinct().orderBy("id").toPandas()["id"].to_numpy(dtype="int64")
    if not len(ids):
        return spark.createDataFrame([], VECTORS)
    vectors = learn_products(customers, ids, seed, steps)
    products = spark.createDataFrame(zip(ids.tolist(), vectors.tolist()), "id bigint, vector array<double>")
    nothing = F.lit(None).cast("array<bigint>").alias("recommended")
    return best_new_products(customers, ids, vectors, shown).select(F.lit("customer").alias("kind"), "id", "vector", "recommended").unionByName(
        products.select(F.lit("product").alias("kind"), "id", "vector", nothing)
    )
