"""Score documents for quality with a kernel classifier over text statistics.

Random Fourier features approximate a Gaussian kernel over a document's
statistics. Partitions sum the normal equations of a ridge regression on the
labels, one sum for each fold; the driver solves them. Scores that the folds
give each other fit an isotonic curve that turns a score into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import read_table, stored, texts, tree_sum

#: Random features, folds, and score bins of the calibration.
N_FEATURES, FOLDS, BINS = 256, 5, 512
LOW, HIGH = -0.5, 1.5
PUNCTUATION = b".,;:'\"()-?"
MARKS = b"!#$%&*+/<=>@[\\]^_`{|}~"


def statistics(text: str) -> list[float]:
    """Statistics of a whole text that tell prose from junk; an empty text has zeros."""
    raw = text.encode()
    if not raw:
        return [0.0] * 16
    n = len(raw)
    counts = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    words, lines = raw.split(), raw.split(b"\n")
    n_words = max(1, len(words))
    share = lambda codes: counts[list(codes)].sum() / n
    capitals = sum(1 for w in words if w[:1].isupper())
    letters = max(1, int(counts[65:91].sum() + counts[97:123].sum()))
    used = counts[counts > 0] / n
    return [
        np.log1p(len(words)),
        min(n / n_words, 50.0),
        len(set(words)) / n_words,
        len(set(lines)) / len(lines),
        np.log1p(n_words / len(lines)),
        capitals / n_words,
        counts[65:91].sum() / letters,
        counts[48:58].sum() / n,
        share(PUNCTUATION),
        np.sqrt(share(MARKS)),
        np.sqrt(counts[ord("|")] / n),
        counts[128:].sum() / n,
        counts[[9, 10, 11, 12, 13, 32]].sum() / n,
        counts[:9].sum() / n,
        float(-(used * np.log(used)).sum()),
        len(set(words[i] + b" " + words[i + 1] for i in range(0, len(words) - 1))) / n_words,
    ]


def document_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of each text, stored once for fit and scores."""

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "x": [statistics(t) for t in batch["text"]]})

    return stored(texts(documents).mapInPandas(compute, "doc_id bigint, x array<float>"), "text-statistics")


class KernelFeatures:
    """Random Fourier features of standardised statistics, with a constant one."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, bandwidth: float, seed: int):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = mean, scale
        self.w = rng.standard_normal((len(mean), N_FEATURES - 1)) / bandwidth
        self.b = rng.uniform(0, 2 * np.pi, N_FEATURES - 1)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -8, 8)
        return np.hstack([np.ones((len(x), 1)), np.cos(z @ self.w + self.b) * np.sqrt(2 / N_FEATURES)])


def isotonic(positives: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Non-decreasing rates closest to positives / totals, by pooling neighbours.

    Bins without rows take the rate between their neighbours.
    """
    blocks: list[list[float]] = []
    for i in np.flatnonzero(totals):
        blocks.append([positives[i], totals[i], i, i])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            p, n, _, last = blocks.pop()
            blocks[-1][0] += p
            blocks[-1][1] += n
            blocks[-1][3] = last
    if not blocks:
        return np.full(len(totals), 0.5)
    at = [i for b in blocks for i in (b[2], b[3])]
    return np.interp(np.arange(len(totals)), at, [b[0] / b[1] for b in blocks for _ in (0, 1)])


def score_quality(
    documents: DataFrame, labels: DataFrame, learn: Column | None = None, ridge: float = 1e-3, bandwidth: float = 4.0, seed: int = 5
) -> DataFrame:
    """``doc_id, score``: the probability that a document's quality label is 1.

    ``labels`` has doc_id and quality (0 or 1, others are ignored); ``learn``
    is a condition on doc_id that a label must meet to be learnt from. Scores
    depend on the text alone; null texts count as empty. Without any label to
    learn from every score is 0.5.
    """
    x = document_statistics(documents)
    n = len(statistics("a"))
    moments = x.agg(*[f(F.col("x")[i]).alias(f"{f.__name__}{i}") for f in (F.avg, F.stddev_pop) for i in range(n)]).first()
    values = np.array([0.0 if v is None else v for v in moments])
    features = KernelFeatures(values[:n], np.maximum(values[n:], 1e-6), bandwidth, seed)
    marks = labels.where(F.col("quality").isin(0, 1) & (F.lit(True) if learn is None else learn))
    known = x.join(marks.select("doc_id", F.col("quality").cast("double").alias("y")), "doc_id")
    known = stored(known.withColumn("fold", F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS))), "labelled")

    def equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FOLDS, N_FEATURES, N_FEATURES + 1))
        for batch in batches:
            z, y, fold = features(np.vstack(batch["x"])), batch["y"].to_numpy(), batch["fold"].to_numpy()
            for k in np.unique(fold):
                zk = z[fold == k]
                total[k] += zk.T @ np.hstack([zk, y[fold == k][:, None]])
        if total.any():
            yield pd.DataFrame({"sums": [total.tobytes()]})

    sums = tree_sum(known.mapInPandas(equations, "sums binary"))
    sums = np.zeros(FOLDS * N_FEATURES * (N_FEATURES + 1)) if sums is None else sums
    sums = sums.reshape(FOLDS, N_FEATURES, N_FEATURES + 1)

    def solve(total: np.ndarray) -> np.ndarray:
        penalty = ridge * max(1.0, total[0, 0]) * np.eye(N_FEATURES) / N_FEATURES
        return np.linalg.solve(total[:, :-1] + penalty, total[:, -1])

    weights = solve(sums.sum(axis=0))
    others = np.stack([solve(sums.sum(axis=0) - sums[k]) for k in range(FOLDS)])
    to_bin = lambda s: np.clip((s - LOW) / (HIGH - LOW) * BINS, 0, BINS - 1)

    def fold_scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, BINS))
        for batch in batches:
            scores = (features(np.vstack(batch["x"])) * others[batch["fold"].to_numpy()]).sum(axis=1)
            at = to_bin(scores).astype(int)
            np.add.at(total[0], at, batch["y"].to_numpy())
            np.add.at(total[1], at, 1)
        if total.any():
            yield pd.DataFrame({"sums": [total.tobytes()]})

    counted = tree_sum(known.mapInPandas(fold_scores, "sums binary"))
    curve = isotonic(*(np.zeros((2, BINS)) if counted is None else counted.reshape(2, BINS)))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                at = to_bin(features(np.vstack(batch["x"])) @ weights) - 0.5
                yield pd.DataFrame({"doc_id": batch["doc_id"], "score": np.interp(at, np.arange(BINS), curve)})

    return x.mapInPandas(score, "doc_id bigint, score double")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and decision for every document.

    A third of the documents, by a checksum of their id, is held out: their
    labels are never learnt from and can measure the classifier.
    """
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    scored = score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
