"""Remove byte strings that already occur earlier in a corpus, keeping the first copy.

A position's longest previous factor is the longest string that starts there
and also starts earlier. In suffix order, where suffixes with a long common
start are neighbours, the earlier match is at the nearest smaller position
before or after. Every byte under a factor of at least ``window`` bytes goes,
so factors are measured up to that length.

Suffixes meet in groups that share an anchor (see ``fragments``), so no task
holds more than a small part of the corpus's suffix array. Stretches that
agree as a whole are settled before, by their first place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.fragments import Units, covered, fragment_groups, split_documents, with_runs
from shelfwise.llm.tables import read_table, stored, texts, with_own_ids

RESULT = "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
CODES = np.random.default_rng(29).integers(0, 2**63, 256, dtype=np.uint64)
ANCHOR_BYTES = 32
#: Bytes of text for which one suffix array is built at a time.
ARRAY_BYTES = 700_000


def byte_codes(text: str) -> np.ndarray:
    return CODES[np.frombuffer(text.encode(), dtype=np.uint8)]


def dense_ranks(values: np.ndarray, bits: int) -> np.ndarray:
    """Rank of every value, of ``bits`` bits, among the distinct ones.

    Values are sorted together with their places where both fit into 64 bits.
    """
    place = len(values).bit_length()
    if bits + place > 64:
        return np.unique(values, return_inverse=True)[1].astype(np.uint64)
    both = np.sort((values << np.uint64(place)) | np.arange(len(values), dtype=np.uint64))
    sorted_values = both >> np.uint64(place)
    rank = np.empty(len(values), dtype=np.uint64)
    rank[both & np.uint64((1 << place) - 1)] = np.cumsum(np.diff(sorted_values, prepend=sorted_values[:1]) != 0)
    return rank


class SuffixOrder:
    """Ranks of all positions of a text by the 8, 16, 32 ... bytes that start there, at least ``depth``."""

    def __init__(self, text: np.ndarray, depth: int):
        self.depth = max(8, 1 << (depth - 1).bit_length())
        rank = np.concatenate([text, np.zeros(self.depth, dtype=np.uint8)]).astype(np.uint64)
        for have in (1, 2):
            rank = (rank[:-have] << np.uint64(8 * have)) | rank[have:]
        self.ranks, have = {8: (rank[:-4] << np.uint64(32)) | rank[4:]}, 4
        rank, bits = dense_ranks(rank, 32), len(rank).bit_length()
        while have < self.depth:
            rank = dense_ranks((rank[:-have] << np.uint64(bits)) | rank[have:], 2 * bits)
            have *= 2
            if have > 8:
                self.ranks[have] = rank.astype(np.uint32)
        self.last = rank

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes the suffixes at ``a`` and ``b`` have in common, up to the depth."""
        length = np.zeros(len(a), dtype=np.int64)
        for step in sorted(self.ranks, reverse=True):
            rank, open_ = self.ranks[step], np.flatnonzero(length + step <= self.depth)
            at = length[open_]
            length[open_[rank[a[open_] + at] == rank[b[open_] + at]]] += step
        open_ = np.flatnonzero(length < self.depth)
        differ = self.ranks[8][a[open_] + length[open_]] ^ self.ranks[8][b[open_] + length[open_]]
        length[open_] += sum((differ >> np.uint64(64 - 8 * k) == 0).astype(np.int64) for k in range(1, 8))
        return length


def smaller_positions(order: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For every position, the nearest smaller ones before and after it in suffix order, or -1."""
    before, after, rising = [-1] * len(order), [-1] * len(order), [-1]
    for position in order:
        while rising[-1] > position:
            after[rising.pop()] = position
        before[position] = rising[-1]
        rising.append(position)
    return np.array(before, dtype=np.int64), np.array(after, dtype=np.int64)


def previous_factors(pieces: list[bytes], counts: np.ndarray, window: int, least: int = 1) -> np.ndarray:
    """Length of the longest previous factor, up to ``window``, at every window of the pieces in turn.

    The pieces come in corpus order and each holds ``count`` windows. Of all
    earlier positions, the two nearest in suffix order share most with one.
    Factors shorter than ``least`` count as 0: a suffix that shares less with
    both its neighbours is left out.
    """
    text = np.frombuffer(b"".join(pieces), dtype=np.uint8)
    begins = np.cumsum([0] + [len(p) for p in pieces[:-1]])
    at = np.repeat(begins - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    suffixes = SuffixOrder(text, window)
    order = np.argsort(suffixes.last[at], kind="stable")
    near = suffixes.common(at[order[:-1]], at[order[1:]]) >= least
    order = order[np.append(near, False) | np.insert(near, 0, False)]
    starts = np.sort(order)
    factor = np.zeros(len(at), dtype=np.int64)
    for earlier in smaller_positions(np.searchsorted(starts, order).tolist()):
        some = np.flatnonzero(earlier >= 0)
        length = suffixes.common(at[starts[some]], at[starts[earlier[some]]])
        factor[starts[some]] = np.maximum(factor[starts[some]], length)
    factor[factor < least] = 0
    return np.minimum(factor, window)


def runs_of(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], factor.astype(np.int8), [0]])))
    return edges[::2], edges[1::2] - edges[::2]


@with_own_ids
def remove_repeated_strings(documents: DataFrame, window: int = 100, keep_text: bool = False) -> DataFrame:
    """What is left of each document without strings of ``window`` bytes that start earlier too.

    Earlier means a smaller doc_id, or the same document and an earlier start;
    overlapping copies count, and strings are judged on the input. Returns
    doc_id, n_bytes, n_removed, n_spans (removed runs) and the digest of the
    bytes kept; with ``keep_text`` also these as ``text`` (characters cut in
    two are left out). A null text has no bytes. Null ids come last; rows that
    share an id follow each other by text.
    """
    more = ", kept string" if keep_text else ""
    units = Units(byte_codes, window, min(ANCHOR_BYTES, window))

    def finish(raw: bytes, gone: np.ndarray | None = None) -> tuple:
        removed = 0 if gone is None else int(gone.sum())
        kept = np.frombuffer(raw, dtype=np.uint8)[~gone].tobytes() if removed else raw
        text = [kept.decode("utf-8", "ignore")] if keep_text else []
        return (len(raw), removed, len(runs_of(gone)[0]) if removed else 0, hashlib.sha256(kept).hexdigest(), *text)

    finished, others = split_documents(texts(documents), units, lambda t: finish(t.encode()), RESULT + more)
    names = finished.columns
    whole, partly = fragment_groups(others)
    later = (F.col("doc_id") != F.col("first_doc")) | (F.col("start") != F.col("first_start"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, runs in batch[["doc_id", "text", "runs"]].itertuples(index=False):
                raw = text.encode()
                rows += [(r["anchor"], doc_id, r["start"], r["count"], raw[r["start"] : r["start"] + r["count"] + window - 1]) for r in runs]
            yield pd.DataFrame(rows, columns=["anchor", "doc_id", "start", "count", "piece"])

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            have = pd.concat(held)
            if have["piece"].str.len().sum() >= ARRAY_BYTES:
                open_anchor = have["anchor"].to_numpy() == have["anchor"].iloc[-1]
                yield from factors(have[~open_anchor])
                held = [have[open_anchor]]
            else:
                held = [have]
        yield from factors(pd.concat(held)) if held else ()

    def factors(pieces: pd.DataFrame) -> Iterator[pd.DataFrame]:
        if len(pieces):
            pieces = pieces.sort_values(["doc_id", "start"])
            counts = pieces["count"].to_numpy()
            factor = previous_factors(pieces["piece"].tolist(), counts, window, window) == window
            # A gap after each piece keeps runs from crossing into the next.
            begins = np.cumsum(counts) - counts
            apart = np.zeros(len(factor) + len(counts), dtype=bool)
            apart[np.arange(len(factor)) + np.repeat(np.arange(len(counts)), counts)] = factor
            starts, lengths = runs_of(apart)
            piece = np.searchsorted(begins + np.arange(len(counts)), starts, side="right") - 1
            inside = starts - begins[piece] - piece
            yield pd.DataFrame({"doc_id": pieces["doc_id"].to_numpy()[piece], "start": pieces["start"].to_numpy()[piece] + inside, "count": lengths})

    lists = partly.groupBy(F.col("doc_id").alias("id")).agg(F.collect_list(F.struct("start", "count", "anchor")).alias("runs"))
    pieces = others.select("doc_id", "text").join(lists, F.col("doc_id") == F.col("id")).drop("id")
    pieces = pieces.mapInPandas(cut, "anchor bigint, doc_id bigint, start bigint, count bigint, piece binary")
    matched = pieces.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(match, "doc_id bigint, start bigint, count bigint")
    runs = whole.where(later).select("doc_id", "start", "count").unionByName(stored(matched, "previous-factors"))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, runs in batch[["doc_id", "text", "runs"]].itertuples(index=False):
                raw = text.encode()
                rows.append((doc_id, *finish(raw, covered(len(raw), runs, window))))
            yield pd.DataFrame(rows, columns=names)

    out = finished.unionByName(with_runs(others, runs).mapInPandas(remove, f"doc_id bigint, {RESULT}{more}"))
    return out.withColumnRenamed("kept", "text") if keep_text else out


@with_own_ids
def shortened_documents(documents: DataFrame, window: int = 100) -> DataFrame:
    """The documents, with all their columns, without strings that start earlier too.

    ``n_chars``, if there is such a column, is the new text's length.
    """
    kept = remove_repeated_strings(documents, window, keep_text=True).select(F.struct("doc_id", "text").alias("kept"))
    rest = documents.select(F.struct(*[c for c in documents.columns if c != "text"]).alias("rest"))
    new = {"text": F.col("kept.text"), "n_chars": F.char_length("kept.text").cast(dict(documents.dtypes).get("n_chars", "bigint"))}
    return rest.join(kept, F.col("rest.doc_id") == F.col("kept.doc_id")).select(
        *[new.get(c, F.col("rest").getField(c)).alias(c) for c in documents.columns]
    )


def deduplicated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the strings of 100 bytes that also start earlier."""
    return remove_repeated_strings(read_table(spark, tables_dir, "documents"))
