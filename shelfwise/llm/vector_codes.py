"""Compress vectors to one byte per part, by a codebook for each part.

A vector's components become integers and are cut into equal consecutive
parts. Every part position has a codebook of up to 64 entries, which rounds of
assigning and averaging fit to all vectors. The nearest entry is found by
slices and bitmasks: each dimension keeps its codebook's coordinates in order,
and for every prefix of them the mask of the entries there. Two prefix masks
give the entries within a radius along one dimension; the masks of all
dimensions, ANDed, give the few entries that can be nearest, which are compared
exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import read_table, stored, tree_sum

#: One bit of a mask for each entry.
MOST_ENTRIES = 64
#: Components are held to this size, so that squared distances fit 64 bits.
LARGEST = 1 << 27
CODES_SCHEMA = "vec_id bigint, label string, code string, error bigint"


class Codebook:
    """The entries of one part position, ready for searches."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.coordinates = np.take_along_axis(entries, order, axis=0)
        bits = np.uint64(1) << order.astype(np.uint64)
        nothing = np.zeros((1, entries.shape[1]), dtype=np.uint64)
        self.prefixes = np.concatenate([nothing, np.bitwise_or.accumulate(bits, axis=0)])
        self.order = order

    def distances(self, points: np.ndarray, entry: np.ndarray | int) -> np.ndarray:
        difference = points - self.entries[entry]
        return np.einsum("ij,ij->i", difference, difference)

    def first_radius(self, points: np.ndarray) -> np.ndarray:
        """A radius within which each point has an entry: that of the best neighbour along a dimension."""
        best = np.full(len(points), np.iinfo(np.int64).max)
        for d in range(points.shape[1]):
            place = np.searchsorted(self.coordinates[:, d], points[:, d]).clip(max=len(self.entries) - 1)
            best = np.minimum(best, self.distances(points, self.order[place, d]))
        return np.ceil(np.sqrt(best.astype(np.float64))).astype(np.int64) + 1

    def candidates(self, points: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Masks of the entries that are within the radius along every dimension."""
        masks = np.full(len(points), ~np.uint64(0))
        for d in range(points.shape[1]):
            low = np.searchsorted(self.coordinates[:, d], points[:, d] - radius, side="left")
            high = np.searchsorted(self.coordinates[:, d], points[:, d] + radius, side="right")
            masks &= self.prefixes[high, d] ^ self.prefixes[low, d]
        return masks

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each point's nearest entry, the lowest on ties, and the squared distance."""
        masks = self.candidates(points, self.first_radius(points))
        index = np.zeros(len(points), dtype=np.int64)
        best = np.full(len(points), np.iinfo(np.int64).max)
        for entry in range(len(self.entries)):
            rows = np.flatnonzero(masks >> np.uint64(entry) & np.uint64(1))
            distance = self.distances(points[rows], entry)
            closer = distance < best[rows]
            index[rows[closer]], best[rows[closer]] = entry, distance[closer]
        return index, best


def whole_components(vectors: pa.Array, width: int, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of vectors without nulls, one row each, filled up with zeros to ``width``."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    whole = np.floor(values * scale).clip(-LARGEST, LARGEST).astype(np.int64)
    return np.pad(whole, ((0, 0), (0, width - whole.shape[1])))


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, label, embedding`` of the vectors that are not null and have only finite components.

    Vectors have to be equally long. Those that are not as long as most (as the
    longer ones, if two lengths are as frequent) are left out, as are empty ones.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = embeddings.select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        F.col("label").cast("string").alias("label"),
        "embedding",
    ).where((F.size("embedding") > 0) & finite)
    lengths = usable.groupBy(F.size("embedding").alias("length")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return usable.where(F.size("embedding") == (most["length"] if most else 0))


def fit_codebooks(
    usable: DataFrame, parts: int = 16, entries: int = MOST_ENTRIES, rounds: int = 2, scale: int = 256
) -> np.ndarray | None:
    """Integer codebooks, an array of (parts, entries, components), or None without vectors.

    They start as the parts of the vectors with the smallest ids (null ids
    last, equal ids by vector). Each round gives every part to its nearest entry
    and replaces an entry by the floor of its parts' mean; unused entries stay.
    Every task adds up its own vectors, so the driver gets sums only.
    """
    if entries > MOST_ENTRIES:
        raise ValueError(f"a codebook holds at most {MOST_ENTRIES} entries")
    first = usable.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select("embedding").toArrow()
    if first.num_rows == 0:
        return None
    vectors = first["embedding"].combine_chunks()
    part = -(-len(vectors[0]) // parts)
    books = whole_components(vectors, parts * part, scale).reshape(-1, parts, part).swapaxes(0, 1)
    for _ in range(rounds):
        sums = tree_sum(usable.select("embedding").mapInArrow(summing(books, scale), "sums binary"), "int64")
        sums = sums.reshape(*books.shape[:2], part + 1)
        count = sums[:, :, -1:]
        books = np.where(count > 0, sums[:, :, :-1] // np.maximum(count, 1), books)
    return books


def summing(books: np.ndarray, scale: int):
    """A function for ``mapInArrow``: components and number of the parts nearest to each entry, summed."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_parts, n_entries, part = books.shape
        searches = [Codebook(book) for book in books]
        sums = np.zeros((n_parts, n_entries, part + 1), dtype=np.int64)
        for batch in batches:
            points = whole_components(batch.column("embedding"), n_parts * part, scale).reshape(-1, n_parts, part)
            for p, search in enumerate(searches):
                index, _ = search.nearest(points[:, p])
                np.add.at(sums[p, :, :-1], index, points[:, p])
                sums[p, :, -1] += np.bincount(index, minlength=n_entries)
        yield pa.RecordBatch.from_pydict({"sums": [sums.tobytes()]})

    return add_up


def encode_vectors(usable: DataFrame, books: np.ndarray, scale: int = 256) -> DataFrame:
    """``vec_id, label, code, error``: the parts' entries as hex digits, and the summed squared distances."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_parts, _, part = books.shape
        searches = [Codebook(book) for book in books]
        for batch in batches:
            points = whole_components(batch.column("embedding"), n_parts * part, scale).reshape(-1, n_parts, part)
            found = [search.nearest(points[:, p]) for p, search in enumerate(searches)]
            codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
            error = np.sum([distance for _, distance in found], axis=0, dtype=np.int64)
            code = pa.array([row.tobytes().hex() for row in codes], pa.string())
            columns = [batch.column("vec_id"), batch.column("label"), code, pa.array(error)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    return usable.mapInArrow(encode, CODES_SCHEMA)


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers with commas between, by part, entry and place."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress_vectors(embeddings: DataFrame, parts: int = 16, entries: int = MOST_ENTRIES, rounds: int = 2, scale: int = 256) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` of every usable vector.

    ``label_error`` is the error summed over all vectors of the label, null
    labels together. Rows with null or repeated vec_ids each keep a row. A
    table without usable vectors gives no rows.
    """
    usable = usable_vectors(embeddings)
    books = fit_codebooks(usable, parts, entries, rounds, scale)
    columns = ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    if books is None:
        nothing = "vec_id bigint, code string, error bigint, label_error bigint, codebooks_sha256 string"
        return embeddings.sparkSession.createDataFrame([], nothing)
    codes = stored(encode_vectors(usable, books, scale), "vector-codes")
    totals = codes.groupBy(F.col("label").alias("of_label")).agg(F.try_sum("error").alias("label_error"))
    return (
        codes.join(totals, F.col("label").eqNullSafe(F.col("of_label")))
        .withColumn("codebooks_sha256", F.lit(codebooks_digest(books)))
        .select(*columns)
    )


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes and errors of all embeddings: 16 parts, 64 entries, two rounds."""
    return compress_vectors(read_table(spark, tables_dir, "embeddings"))
