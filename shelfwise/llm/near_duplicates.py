"""Group near-duplicate documents by weighted MinHash.

A document is its set of five-word shingles with TF-IDF weights. Improved
consistent weighted sampling draws values on which two documents agree with a
probability equal to their weighted Jaccard similarity. Documents that agree
on a band of values are candidates, whose similarity is then computed from
the texts. Documents whose bands also hold unlike ones, as pages of one
template do, are searched again by their rarest shingles, which misses none.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.components import components
from shelfwise.llm.tables import read_table, stored, texts, tree_sum

SHINGLE_WORDS = 5
#: A pair at similarity 0.8 agrees on one band of three in eight with 99.7 %.
BANDS, BAND_VALUES = 8, 3
VALUES = BANDS * BAND_VALUES
#: Values to agree on before texts are compared; at similarity 0.8 all but 1 pair in 5,000 do.
LEAST_AGREEING = 12
#: Counters for the frequencies of shingles; several share one in a large corpus.
COUNTERS = 1 << 20
#: Stand-ins for missing ids begin here.
NO_ID = (1 << 63) - (1 << 48)
#: Bits that tell which texts are needed again.
MARKS = 1 << 25
#: Room for the rounding of summed weights, so that no pair at the limit is lost.
ROUNDING = 1e-9
#: Shingles in a larger share of the documents weigh less, down to LEAST_IDF for one in all.
#: The range is narrow so that a large group's own size does not push its members apart.
COMMON_SHARE, LEAST_IDF = 0.01, 0.8
PRIME = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's distinct shingles, sorted, and how often each occurs.

    A text of fewer words than a shingle is one shingle; without words, none.
    """
    words = text.encode().split()
    codes = np.fromiter(map(zlib.crc32, words), dtype=np.uint64, count=len(words))
    n = min(SHINGLE_WORDS, len(codes))
    if not n:
        return codes, np.zeros(0, dtype=np.int64)
    h = np.full(len(codes) - n + 1, n, dtype=np.uint64)
    for i in range(n):
        h = (h ^ codes[i : len(codes) - n + 1 + i]) * PRIME
        h ^= h >> np.uint64(32)
    return np.unique(h, return_counts=True)


class Weights:
    """TF-IDF weights, given the shares of the documents that common shingles are in."""

    def __init__(self, shares: dict[int, float]):
        self.hashes = np.array(sorted(shares), dtype=np.uint64)
        share = np.array([shares[int(h)] for h in self.hashes])
        self.idf = 1 - (1 - LEAST_IDF) * (1 - np.log(np.minimum(share, 1)) / np.log(COMMON_SHARE))

    def __call__(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        weights = 1 + np.log(counts)
        if len(self.hashes) and len(hashes):
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            weights = np.where(self.hashes[at] == hashes, self.idf[at], 1.0) * weights
        return weights

    def of(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and weights of a text's shingles."""
        hashes, counts = shingles(text)
        return hashes, self(hashes, counts)


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Sum of the smaller over sum of the larger weights; 1 for two texts without words.

    Each text is given as the hashes of its shingles and their weights.
    """
    (ha, wa), (hb, wb) = a, b
    _, ia, ib = np.intersect1d(ha, hb, assume_unique=True, return_indices=True)
    common = np.minimum(wa[ia], wb[ib]).sum()
    total = wa.sum() + wb.sum() - common
    return common / total if total else 1.0


class Sampler:
    """Improved consistent weighted sampling with a table of random numbers.

    A shingle's hash picks its entry of the table, another one for each value.
    """

    def __init__(self, seed: int = 23):
        rng = np.random.default_rng(seed)
        self.factors = rng.integers(1, 2**63, (VALUES, 1), dtype=np.uint64) | np.uint64(1)
        self.r = rng.gamma(2, 1, 1 << 16).astype(np.float32)
        self.log_c = np.log(rng.gamma(2, 1, 1 << 16)).astype(np.float32)
        self.beta = rng.uniform(0, 1, 1 << 16).astype(np.float32)

    def __call__(self, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        mixed = hashes * self.factors
        at = (mixed >> np.uint64(48)).astype(np.int32)
        r, beta = self.r.take(at), self.beta.take(at)
        t = np.floor(np.log(weights).astype(np.float32) / r + beta)
        best = (self.log_c.take(at) - r * (t - beta + 1)).argmin(axis=1)
        row = np.arange(VALUES)
        drawn = (mixed[row, best] ^ t[row, best].astype(np.int64).astype(np.uint64)) * PRIME
        return (drawn >> np.uint64(32)).astype(np.uint32).view(np.int32)


def shingle_counters(documents: DataFrame) -> np.ndarray | None:
    """How many documents hold each shingle, at most: the sum over all whose hashes share a counter.

    None if no text has words.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros(COUNTERS, dtype=np.int32)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(n, shingles(text)[0] % COUNTERS, 1)
        if n.any():
            yield pd.DataFrame({"n": [n.tobytes()]})

    return tree_sum(documents.select("text").mapInPandas(count, "n binary"), "int32")


def common_shingles(documents: DataFrame) -> Weights:
    """Weights from the shingles that are in at least a hundredth of all documents.

    Only shingles whose counter gets there are counted one by one, each in all
    documents. No more shingles can be common than a hundred times those of an
    average document, whatever the corpus.
    """
    total = documents.count()
    least, counters = max(2, COMMON_SHARE * total), shingle_counters(documents)

    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [h[counters[h % COUNTERS] >= least] for h in (shingles(t)[0] for t in batch["text"])]
            if found:
                h, n = np.unique(np.concatenate(found), return_counts=True)
                yield pd.DataFrame({"h": h.view(np.int64), "n": n})

    if counters is None:
        return Weights({})
    counts = documents.select("text").mapInPandas(report, "h bigint, n bigint").groupBy("h").agg(F.sum("n").alias("n"))
    return Weights({r["h"] % 2**64: r["n"] / total for r in counts.where(F.col("n") >= least).collect()})


def probably_in(ids: DataFrame) -> Column:
    """Whether ``doc_id`` may be among the ids: true for all of them, and for few others.

    Every id sets one of a fixed number of bits, which tasks combine on the way
    to the driver. The more ids there are, the more others pass.
    """

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        marked = np.zeros(MARKS, dtype=bool)
        for batch in batches:
            marked[place(batch["id"])] = True
        yield pd.DataFrame({"marks": [np.packbits(marked).tobytes()]})

    def place(ids: pd.Series) -> np.ndarray:
        return (ids.to_numpy(dtype=np.int64).view(np.uint64) * PRIME) >> np.uint64(64 - MARKS.bit_length() + 1)

    either = lambda a, b: np.bitwise_or(a, b)
    parts = ids.mapInPandas(mark, "marks binary").rdd.map(lambda row: np.frombuffer(row[0], dtype=np.uint8))
    bits = ids.sparkSession.sparkContext.broadcast(parts.treeAggregate(np.zeros(MARKS // 8, dtype=np.uint8), either, either))

    @F.pandas_udf("boolean")
    def marked(doc_id: pd.Series) -> pd.Series:
        at = place(doc_id)
        return pd.Series((bits.value[at >> np.uint64(3)] >> (np.uint8(7) - (at & np.uint64(7)).astype(np.uint8)) & 1).astype(bool))

    return marked("doc_id")


def band_buckets(drawn: DataFrame) -> DataFrame:
    """``id, key, first`` for ``id, drawn``: a bucket for each band shared with another document, and its first."""
    key = lambda i: F.xxhash64(F.lit(i), *[F.col("drawn")[i * BAND_VALUES + j] for j in range(BAND_VALUES)])
    buckets = drawn.select("id", F.explode(F.array(*map(key, range(BANDS)))).alias("key"))
    buckets = stored(buckets, "buckets")
    shared = stored(buckets.groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("first")).where("n > 1"), "shared-buckets")
    return stored(buckets.join(shared, "key").select("id", "key", "first"), "buckets")


def agreeing(pairs: DataFrame, drawn: DataFrame) -> DataFrame:
    """Distinct pairs ``a, b`` that agree on half of all values."""
    ends = [drawn.select(F.col("id").alias(c), F.col("drawn").alias(f"drawn_{c}")) for c in ("a", "b")]
    same = sum((F.col("drawn_a")[i] == F.col("drawn_b")[i]).cast("int") for i in range(VALUES))
    return pairs.distinct().join(ends[0], "a").join(ends[1], "b").where(same >= LEAST_AGREEING).select("a", "b")


def in_mixed_buckets(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """The distinct ``id`` in buckets that do not lie within one group ``id, component``."""
    grouped = buckets.join(groups, "id", "left").select("id", "key", F.coalesce("component", "id").alias("group"))
    mixed = grouped.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    return buckets.join(mixed, "key", "left_semi").select("id").distinct()


def rare_shingles(documents: DataFrame, weights: Weights, similarity: float) -> DataFrame:
    """``id, h, rest, total``: the shingles by which a document meets all that are similar to it.

    Shingles are ordered from rare to frequent. ``rest`` is the weight of a
    shingle and all after it, ``total`` that of all. Similar documents have at
    least ``similarity * total`` in common, so the first shingle that they
    share has no smaller rest; those after that point are left out. The order
    is the same in all documents; how well it reflects the frequencies only
    decides how many documents meet.
    """

    counters = shingle_counters(documents)

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                h, w = weights.of(text)
                n = counters[h % COUNTERS]
                order = np.lexsort((h, n))
                rest = w[order][::-1].cumsum()[::-1]
                # A shingle that is counted once is in no other document.
                chosen = (rest >= (similarity - ROUNDING) * w.sum()) & (n[order] > 1)
                parts.append((np.full(chosen.sum(), doc_id), h[order][chosen].view(np.int64), rest[chosen], np.full(chosen.sum(), w.sum())))
            if parts:
                yield pd.DataFrame(dict(zip(("id", "h", "rest", "total"), map(np.concatenate, zip(*parts)))))

    return documents.mapInPandas(choose, "id bigint, h bigint, rest double, total double")


def pairs_between(rare: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a < b`` that may be similar and are not in one group ``id, component`` yet.

    What two documents have in common is at most the smaller rest at the first
    shingle that they share. Of a shingle's largest group, members only meet
    documents of other groups.
    """
    rare = stored(rare.join(groups, "id", "left").select("id", "h", "rest", "total", F.coalesce("component", "id").alias("group")), "rare-shingles")
    sizes = rare.groupBy("h", "group").agg(F.count("*").alias("n"))
    mixed = sizes.groupBy("h").agg(F.sum("n").alias("n"), F.max(F.struct("n", "group")).alias("main")).where("n > main.n")
    members = stored(rare.join(mixed.select("h", F.col("main.group").alias("main")), "h"), "shared-shingles")
    x, y = (end.select("h", *[F.col(c).alias(f"{c}_{i}") for c in ("id", "rest", "total", "group")]) for i, end in (("x", members.where("group != main")), ("y", members)))
    least = (similarity - ROUNDING) / (1 + similarity) * (F.col("total_x") + F.col("total_y"))
    alike = (F.col("group_x") != F.col("group_y")) & (F.least("rest_x", "rest_y") >= least)
    return x.join(y, (x["h"] == y["h"]) & alike).select(F.least("id_x", "id_y").alias("a"), F.greatest("id_x", "id_y").alias("b")).distinct()


def group_near_duplicates(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id, group_id, kept``: the group's smallest doc_id, and whether it is this one.

    Rows without a doc_id come after all others: they are kept only in groups where
    none has one, and the ``group_id`` is null there. Rows that share a doc_id, or
    have none and equal texts, are kept or not together.

    Equal texts are one document up to the end (a null text equals an empty
    one). Different texts are linked at a weighted Jaccard similarity of at
    least ``similarity``; groups are what links connect.
    """
    stand_in = F.lit(NO_ID) + F.pmod(F.xxhash64("text"), F.lit((1 << 63) - 1 - NO_ID))
    documents = texts(documents).withColumn("doc_id", F.coalesce("doc_id", stand_in))
    weights = common_shingles(documents)

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sampler = Sampler()
        for batch in batches:
            out = []
            for text in batch["text"]:
                h, w = weights.of(text)
                out.append(sampler(h, w) if len(h) else None)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "same": batch["same"], "drawn": out})

    same = F.md5(F.col("text").cast("binary"))
    rows = stored(documents.withColumn("same", same).mapInPandas(draw, "doc_id bigint, same string, drawn array<int>"), "drawn-values")
    classes = stored(rows.groupBy("same").agg(F.min(F.struct("doc_id", "drawn")).alias("first")).select("same", "first.*"), "text-classes")
    drawn = classes.where("drawn is not null").select(F.col("doc_id").alias("id"), "drawn")
    buckets = band_buckets(drawn)
    # Most texts have no candidate; they stay out of the shuffle.
    candidates = buckets.select("id").distinct()
    shared = documents.where(probably_in(candidates)).join(candidates, F.col("doc_id") == F.col("id"), "left_semi")
    shared = stored(shared, "candidate-texts")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weigh = lru_cache(32)(weights.of)  # pairs come sorted, and many have the first of a group
        for batch in batches:
            near = [weighted_jaccard(weigh(x), weigh(y)) >= similarity for x, y in zip(batch["x"], batch["y"])]
            yield batch.loc[np.array(near, dtype=bool), ["a", "b"]]

    def linked(pairs: DataFrame) -> DataFrame:
        ends = [shared.select(F.col("doc_id").alias(i), F.col("text").alias(t)) for i, t in (("a", "x"), ("b", "y"))]
        pairs = stored(pairs, "pairs")
        return pairs.join(ends[0], "a").join(ends[1], "b").mapInPandas(compare, "a bigint, b bigint")

    # Most groups hang together by their first documents; only what these
    # leave apart is then searched by rare shingles.
    firsts = buckets.where("first != id").select(F.col("first").alias("a"), F.col("id").alias("b"))
    by_first = stored(linked(agreeing(firsts, drawn)), "links")
    groups = stored(components(by_first), "groups")
    apart = stored(shared.join(in_mixed_buckets(buckets, groups), F.col("doc_id") == F.col("id"), "left_semi"), "texts-apart")
    links = by_first.unionByName(linked(pairs_between(rare_shingles(apart, weights, similarity), groups, similarity)))
    members = rows.select("doc_id", "same").join(classes.select("same", F.col("doc_id").alias("id")), "same")
    group: Column = F.coalesce("component", "id")
    real = lambda c: F.when(c < NO_ID, c)
    return members.join(components(links), "id", "left").select(
        real(F.col("doc_id")).alias("doc_id"), real(group).alias("group_id"), (F.col("doc_id") == group).alias("kept")
    )


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document at a similarity of 0.8."""
    return group_near_duplicates(read_table(spark, tables_dir, "documents"))
