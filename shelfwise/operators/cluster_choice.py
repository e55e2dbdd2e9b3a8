"""How well customers separate into k clusters, for every k at once.

``fit_many`` runs k-means for all numbers of clusters together: each step is one
pass over the points, whose tasks add up the members of every cluster of every
fit. Each start is seeded and settled on a bounded sample, one start per task.
``settle`` then takes many steps in each pass over all points: while the centres
move little, only points near a border between clusters can change sides, so
these alone are looked at again, and the others stay summed up.

``silhouettes`` needs each point's mean distance to all points of every cluster.
Pairs would grow with the square of the points, so space is cut into a bounded
number of cells, and a cluster's points in a cell are summed up by their number,
mean and variance. For a point at distance d from such a group's mean, the mean
distance to the group lies between d and sqrt(d^2 + variance), which bounds the
error; cells of one point have none. The work is in proportion to the points.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Points that settle the starts and place the cuts between cells.
SAMPLE_POINTS = 10_000
CELLS = 2048
#: Points near the borders of one fit that a task moves between clusters by itself.
BORDER_POINTS = 50_000
#: How many times more points each further share has that centres are settled on.
SHARE_GROWTH = 8
#: Most distances that a task holds at a time.
BLOCK = 4_000_000


def sample_points(points: DataFrame, n: int, seed: int) -> np.ndarray:
    """Up to ``n`` points (all, if there are no more), the same ones in every run."""
    place = F.xxhash64(F.lit(seed), *points.columns)
    return points.orderBy(place, *points.columns).limit(n).toPandas().to_numpy(dtype=np.float64)


def square_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared distances of every point to every centre."""
    square = (points**2).sum(axis=1)[:, None] - 2 * points @ centers.T + (centers**2).sum(axis=1)
    return np.maximum(square, 0)


# ---------------------------------------------------------------- k-means


def seeded_start(sample: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """k-means++ seeds, moved until the sample's points no longer change clusters."""
    centers = sample[[rng.integers(len(sample))]]
    nearest = square_distances(sample, centers)[:, 0]
    while len(centers) < k:
        total = nearest.sum()
        chosen = rng.choice(len(sample), p=nearest / total) if total > 0 else rng.integers(len(sample))
        centers = np.vstack([centers, sample[chosen]])
        nearest = np.minimum(nearest, square_distances(sample, sample[[chosen]])[:, 0])
    before = None
    while True:
        label = square_distances(sample, centers).argmin(axis=1)
        if before is not None and np.array_equal(label, before):
            return centers
        before, counts = label, np.bincount(label, minlength=k)
        sums = np.stack([np.bincount(label, weights=column, minlength=k) for column in sample.T], axis=1)
        centers = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centers)


def settled_starts(spark: SparkSession, sample: np.ndarray, ks: list[int], starts: int, seed: int) -> dict[int, np.ndarray]:
    """``starts`` starts for each k, settled on the sample; the keys are ``k * starts + start``."""
    sample = spark.sparkContext.broadcast(sample)

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [seeded_start(sample.value, int(fit) // starts, np.random.default_rng([seed, int(fit)])) for fit in batch["id"]]
            yield pd.DataFrame({"fit": batch["id"], "centers": [c.ravel() for c in found]})

    fits = spark.range(min(ks) * starts, (max(ks) + 1) * starts, numPartitions=(max(ks) + 1 - min(ks)) * starts)
    rows = fits.where((F.col("id") / starts).cast("int").isin(ks)).mapInPandas(settle, "fit int, centers array<double>").collect()
    return {r["fit"]: np.reshape(r["centers"], (r["fit"] // starts, -1)) for r in rows}


def one_step(points: DataFrame, fits: dict[int, np.ndarray]) -> tuple[dict[int, np.ndarray], dict[int, float]]:
    """The cluster means of every fit after one k-means step, and the squared distances before it, summed.

    An empty cluster moves to the point farthest from its centre; if all points
    are centres, it stays.
    """
    columns = points.columns
    names = ["fit", "cluster", "n", "square", *columns]

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {fit: np.zeros((len(centers), len(names) - 2)) for fit, centers in fits.items()}
        farthest = {fit: (-1.0, None) for fit in fits}
        for batch in batches:
            x = batch.to_numpy(dtype=np.float64)
            for fit, centers in fits.items():
                square = square_distances(x, centers)
                label, square = square.argmin(axis=1), square.min(axis=1)
                for c, column in enumerate([np.ones(len(x)), square, *x.T]):
                    sums[fit][:, c] += np.bincount(label, weights=column, minlength=len(centers))
                if len(x) and square.max() > farthest[fit][0]:
                    farthest[fit] = (square.max(), x[square.argmax()])
        rows = [(fit, j, *row) for fit, table in sums.items() for j, row in enumerate(table) if row[0]]
        rows += [(fit, -1, 0.0, square, *x) for fit, (square, x) in farthest.items() if x is not None]
        yield pd.DataFrame(rows, columns=names)

    schema = "fit int, cluster int, n double, square double, " + ", ".join(f"`{c}` double" for c in columns)
    parts = points.mapInPandas(add_up, schema)
    means = parts.where("cluster >= 0").groupBy("fit", "cluster").agg(
        F.sum("n").alias("n"), F.sum("square").alias("square"), *[(F.sum(c) / F.sum("n")).alias(c) for c in columns]
    )
    far = parts.where("cluster < 0").groupBy("fit").agg(F.max(F.struct("square", *columns)).alias("p"))
    far = far.select("fit", F.lit(-1).alias("cluster"), F.lit(0.0).alias("n"), "p.*")
    centers, spread, found = {fit: c.copy() for fit, c in fits.items()}, dict.fromkeys(fits, 0.0), {fit: set() for fit in fits}
    for fit, j, _, square, *x in sorted(map(tuple, means.unionByName(far).collect()), reverse=True):
        if j >= 0:
            centers[fit][j] = x
            spread[fit] += square
            found[fit].add(j)
        elif square > 0 and len(found[fit]) < len(centers[fit]):
            centers[fit][min(set(range(len(centers[fit]))) - found[fit])] = x
    return centers, spread


def border_width(sample: np.ndarray, centers: np.ndarray, share: float) -> float:
    """The margin that less than ``share`` of the sample stays below.

    A point's margin is how much farther its second nearest centre is than its nearest.
    """
    if share >= 1:
        return np.inf
    if len(centers) == 1:
        return 0.0
    nearest = np.sqrt(np.partition(square_distances(sample, centers), 1, axis=1)[:, :2])
    return float(np.quantile(nearest[:, 1] - nearest[:, 0], share, method="lower"))


def border_steps(centers: np.ndarray, width: float, counts: np.ndarray, sums: np.ndarray, border: np.ndarray) -> tuple[np.ndarray, str]:
    """k-means steps with the same centres as steps over all points, as far as the border points allow.

    ``counts`` and ``sums`` are those of the other points, which keep their clusters
    until a centre has moved by half the width. Returns the centres and whether they
    are ``settled``, have ``moved`` that far, or left a cluster ``empty``.
    """
    start = centers
    while True:
        label = square_distances(border, centers).argmin(axis=1)
        n = counts + np.bincount(label, minlength=len(centers))
        if not n.all():
            return centers, "empty"
        added = np.stack([np.bincount(label, weights=column, minlength=len(centers)) for column in border.T], axis=1)
        before, centers = centers, (sums + added) / n[:, None]
        if np.max(np.abs(centers - before) / (1 + np.abs(before))) <= 1e-12:
            return centers, "settled"
        if np.sqrt(((centers - start) ** 2).sum(axis=1)).max() >= width / 2:
            return centers, "moved"


def steps_at_once(points: DataFrame, fits: dict[int, np.ndarray], widths: dict[int, float]) -> dict[int, tuple[np.ndarray, str]]:
    """The :func:`border_steps` of every fit, from one pass over the points."""
    columns = points.columns
    names = ["fit", "cluster", "n", *columns]

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        inner = {fit: np.zeros((len(centers), len(names) - 2)) for fit, centers in fits.items()}
        for batch in batches:
            x = batch.to_numpy(dtype=np.float64)
            for fit, centers in fits.items():
                square = square_distances(x, centers)
                label = square.argmin(axis=1)
                near = np.full(len(x), np.isinf(widths[fit]))
                if len(centers) > 1 and not np.isinf(widths[fit]):
                    two = np.sqrt(np.partition(square, 1, axis=1)[:, :2])
                    near = two[:, 1] - two[:, 0] < widths[fit]
                for c, column in enumerate([np.ones(len(x)), *x.T]):
                    inner[fit][:, c] += np.bincount(label[~near], weights=column[~near], minlength=len(centers))
                yield pd.DataFrame(x[near], columns=columns).assign(fit=fit, cluster=-1, n=1.0)[names]
        yield pd.DataFrame([(fit, j, *row) for fit, table in inner.items() for j, row in enumerate(table)], columns=names)

    def step(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        centers, inside = fits[key[0]], rows[rows["cluster"] >= 0].groupby("cluster")[names[2:]].sum().sort_index().to_numpy()
        border = rows.loc[rows["cluster"] < 0, columns].to_numpy(dtype=np.float64)
        centers, state = border_steps(centers, widths[key[0]], inside[:, 0], inside[:, 1:], border)
        return pd.DataFrame({"fit": [key[0]], "centers": [centers.ravel()], "state": [state]})

    schema = "fit int, cluster int, n double, " + ", ".join(f"`{c}` double" for c in columns)
    rows = points.mapInPandas(split, schema).groupBy("fit").applyInPandas(step, "fit int, centers array<double>, state string")
    return {r["fit"]: (np.reshape(r["centers"], (-1, len(columns))), r["state"]) for r in rows.collect()}


def settle(points: DataFrame, fits: dict[int, np.ndarray], sample: np.ndarray) -> dict[int, np.ndarray]:
    """Each fit's centres after k-means steps over all points until no mean moves by more than 1e-12 of its size.

    ``sample`` tells how wide a border holds about ``BORDER_POINTS`` points.
    """
    share = BORDER_POINTS / max(points.count(), 1)
    active, settled = dict(fits), {}
    while active:
        widths = {fit: border_width(sample, centers, share) for fit, centers in active.items()}
        empty = {}
        for fit, (centers, state) in steps_at_once(points, active, widths).items():
            active[fit] = centers
            if state == "settled":
                settled[fit] = active.pop(fit)
            elif state == "empty":
                empty[fit] = centers
        if empty:
            for fit, centers in one_step(points, empty)[0].items():
                active[fit] = centers
                if np.max(np.abs(centers - empty[fit]) / (1 + np.abs(empty[fit]))) <= 1e-12:
                    settled[fit] = active.pop(fit)
    return dict(sorted(settled.items()))


def settle_by_shares(points: DataFrame, fits: dict[int, np.ndarray], sample: np.ndarray) -> dict[int, np.ndarray]:
    """:func:`settle`, begun on a share of the points that grows until it is all of them.

    The more points a share has, the less its centres move when others join it, so
    passes over all points stay few however many there are.
    """
    n, share = points.count(), 1
    while n > BORDER_POINTS * SHARE_GROWTH * share:
        share *= SHARE_GROWTH
    while share > 1:
        part = points.where(F.pmod(F.xxhash64(*points.columns), F.lit(share)) == 0).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            most = max(map(len, fits.values()))
            if part.distinct().limit(most).count() == most:
                fits = settle(part, fits, sample)
        finally:
            part.unpersist()
        share //= SHARE_GROWTH
    return settle(points, fits, sample)


def fit_many(points: DataFrame, ks: list[int], starts: int = 10, seed: int = 42) -> dict[int, np.ndarray]:
    """k-means centres for each k, the best of ``starts`` by within-cluster sum of squares.

    Every fit is a fixed point: no mean moves by more than 1e-12 of its size.
    Values of k above the number of distinct points are left out.
    """
    ks = [k for k in ks if k <= points.distinct().limit(max(ks)).count()]
    if not ks:
        return {}
    sample = sample_points(points, SAMPLE_POINTS, seed)
    tried = settled_starts(points.sparkSession, sample, ks, starts, seed)
    moved, spread = one_step(points, tried)
    best = {k: min(range(k * starts, (k + 1) * starts), key=lambda fit: (spread[fit], fit)) for k in ks}
    return settle_by_shares(points, {k: moved[fit] for k, fit in best.items()}, sample)


# ---------------------------------------------------------------- silhouettes


class Cells:
    """Space cut into cells by planes, each across the widest direction of the cell with most spread."""

    def __init__(self, sample: np.ndarray, most: int):
        self.cuts: list[tuple[int, float, int, int]] = []
        self.n = 1
        agenda: list = []
        self._offer(agenda, sample, 0, None)
        while agenda and self.n < most:
            _, _, inside, cell, above, axis, value = heappop(agenda)
            self.cuts.append((axis, value, cell, self.n))
            low = inside[:, axis] <= value
            self._offer(agenda, inside[low], cell, above)
            self._offer(agenda, inside[~low], self.n, above)
            self.n += 1

    def _offer(self, agenda: list, inside: np.ndarray, cell: int, above) -> None:
        if len(inside) == 0:
            return
        width = inside.max(axis=0) - inside.min(axis=0)
        axis = int(width.argmax())
        if width[axis] > 0:
            value = min(np.median(inside[:, axis]), np.unique(inside[:, axis])[-2])
            heappush(agenda, (-inside.var(axis=0).sum() * len(inside), cell, inside, cell, above, axis, float(value)))

    def of(self, points: np.ndarray) -> np.ndarray:
        """The cell of every point."""
        cell = np.zeros(len(points), dtype=np.int64)
        order = {0: np.arange(len(points))}
        for axis, value, old, new in self.cuts:
            rows = order[old]
            above = points[rows, axis] > value
            order[old], order[new] = rows[~above], rows[above]
        for number, rows in order.items():
            cell[rows] = number
        return cell


def cell_groups(points: DataFrame, cells: Cells, fits: dict[int, np.ndarray]) -> pd.DataFrame:
    """Number, sums and squares of the points that share a fit, a cluster and a cell."""
    columns = points.columns
    names = ["fit", "cluster", "cell", "n", "square", *columns]

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = batch.to_numpy(dtype=np.float64)
            cell = cells.of(x)
            for fit, centers in fits.items():
                group = pd.DataFrame(x, columns=columns).assign(
                    cell=cell, cluster=square_distances(x, centers).argmin(axis=1), n=1.0, square=(x**2).sum(axis=1)
                )
                yield group.groupby(["cluster", "cell"], as_index=False).sum().assign(fit=fit)[names]

    schema = "fit int, cluster int, cell int, n double, square double, " + ", ".join(f"`{c}` double" for c in columns)
    sums = points.mapInPandas(add_up, schema).groupBy("fit", "cluster", "cell")
    return sums.agg(*[F.sum(c).alias(c) for c in names[3:]]).toPandas()


class GroupDistances:
    """Mean distances from points to the clusters of one fit."""

    def __init__(self, groups: pd.DataFrame, columns: list[str], k: int):
        n = groups["n"].to_numpy()
        self.means = groups[columns].to_numpy() / n[:, None]
        self.variance = np.maximum(groups["square"].to_numpy() / n - (self.means**2).sum(axis=1), 0)
        self.variance[n == 1] = 0
        self.weights = np.zeros((len(n), k))
        self.weights[np.arange(len(n)), groups["cluster"]] = n
        self.sizes = self.weights.sum(axis=0)
        # Spread across the line of sight adds to a distance, spread along it does not.
        self.across = 1 - 1 / len(columns)

    def silhouettes(self, x: np.ndarray, label: np.ndarray) -> np.ndarray:
        """Estimate, least and largest possible silhouette of each point, as three rows."""
        square = square_distances(x, self.means)
        rows = np.arange(len(x))
        own, other = [], []
        for share in (self.across, 0, 1):
            total = np.sqrt(square + share * self.variance) @ self.weights
            own.append(total[rows, label] / np.maximum(self.sizes[label] - 1, 1))
            mean = total / self.sizes
            mean[rows, label] = np.inf
            other.append(mean.min(axis=1))
        alone = self.sizes[label] == 1

        def score(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            most = np.maximum(a, b)
            return np.where(alone | (most == 0), 0, (b - a) / np.where(most == 0, 1, most))

        return np.stack([score(own[0], other[0]), score(own[2], other[1]), score(own[1], other[2])])


def silhouettes(points: DataFrame, fits: dict[int, np.ndarray], n_cells: int = CELLS, seed: int = 42) -> dict[int, tuple[float, float, float]]:
    """Mean silhouette of all points for each fit, with the least and the largest value it can have.

    ``fits`` gives two or more centres for each k; points belong to the nearest.
    Plain distances; a point alone in its cluster counts 0, as does one without
    any distance to others.
    """
    if not fits:
        return {}
    columns = points.columns
    groups = cell_groups(points, Cells(sample_points(points, SAMPLE_POINTS, seed), n_cells), fits)
    distances = {k: GroupDistances(of_fit, columns, len(fits[k])) for k, of_fit in groups.groupby("fit")}

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = {k: np.zeros(4) for k in fits}
        for batch in batches:
            x = batch.to_numpy(dtype=np.float64)
            for k, centers in fits.items():
                step = max(1, BLOCK // len(distances[k].means))
                for at in range(0, len(x), step):
                    part = x[at : at + step]
                    label = square_distances(part, centers).argmin(axis=1)
                    total[k] += [len(part), *distances[k].silhouettes(part, label).sum(axis=1)]
        yield pd.DataFrame([(k, *sums) for k, sums in total.items()], columns=["k", "n", "s", "low", "high"])

    sums = points.mapInPandas(judge, "k int, n double, s double, low double, high double").groupBy("k")
    means = sums.agg(*[(F.sum(c) / F.sum("n")).alias(c) for c in ("s", "low", "high")])
    return {r["k"]: (r["s"], r["low"], r["high"]) for r in means.collect()}
