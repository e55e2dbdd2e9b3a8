"""Find where texts may repeat each other, without comparing all of their windows.

Every window of a fixed length has an anchor: of the short strings in it, the
one with the smallest hash. Equal windows have equal anchors in equal places,
so a window can repeat only where its anchor does. Consecutive windows with
the same anchor form a fragment; there is one for every few dozen windows.

The steps shared by the operators on repeated strings:

1. count all anchors; documents without a repeated one are finished at once;
2. compare the fragments of repeated anchors as a whole: equal fragments
   have only equal windows;
3. leave to the operator the anchors that have several different fragments,
   whose windows may still be equal in part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import stored

#: Low bits of a combined value that hold a position; no string has more units.
POSITION_BITS = 31
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


class Hashes:
    """Hashes of any stretches of a sequence of 64-bit codes."""

    def __init__(self, codes: np.ndarray):
        n = len(codes)
        powers = np.full(n + 1, BASE)
        inverses = np.full(n + 1, INVERSE)
        powers[0] = inverses[0] = 1
        np.multiply.accumulate(powers, out=powers)
        self.inverses = np.multiply.accumulate(inverses)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(codes * powers[:n], out=self.sums[1:])

    def __call__(self, starts, stops) -> np.ndarray:
        return mixed((self.sums[stops] - self.sums[starts]) * self.inverses[starts])

    def windows(self, length: int) -> np.ndarray:
        """Hash of the window at every start."""
        return mixed((self.sums[length:] - self.sums[: len(self.sums) - length]) * self.inverses[: len(self.sums) - length])


def fragments(codes: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """First window, number of windows, anchor hash and own hash of every fragment; and its doubled anchors.

    The leftmost of equal anchors counts. A text shorter than a window has none.
    The first ``early`` windows of a fragment also hold the string of twice the
    anchor's length that ends with it, the others the one that begins with it
    (for anchors of about a quarter of a window): ``early``, and both hashes.
    """
    if len(codes) < window:
        return (np.zeros(0, dtype=np.int64),) * 7
    hashes = Hashes(codes)
    anchors = hashes.windows(anchor)
    low = np.uint64((1 << POSITION_BITS) - 1)
    least = (anchors & ~low) | np.arange(len(anchors), dtype=np.uint64)
    width, have = window - anchor + 1, 1
    while 2 * have <= width:
        least = np.minimum(least[:-have], least[have:])
        have *= 2
    if have < width:
        least = np.minimum(least[: have - width], least[width - have :])
    at = (least & low).astype(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    counts = np.diff(np.append(starts, len(at)))
    own = hashes(starts, starts + counts + window - 1) ^ mixed((at[starts] - starts).astype(np.uint64))
    at, double = at[starts], min(2 * anchor, window)
    early = np.clip(at + double - window - starts, 0, counts)
    ending = hashes(np.maximum(at + anchor - double, 0), at + anchor)
    beginning = hashes(at, np.minimum(at + double, len(codes)))
    return starts, counts, anchors[at].view(np.int64), own.view(np.int64), early, ending.view(np.int64), beginning.view(np.int64)


DOUBLED = ["early", "ending", "beginning"]


@dataclass
class Units:
    """What a window is made of: how a text becomes codes, and the window's length in them.

    ``doubled`` keeps the doubled anchors of fragments too.
    """

    codes: Callable[[str], np.ndarray]
    window: int
    anchor: int
    doubled: bool = False

    @property
    def parts(self) -> list[str]:
        """Names of what is kept of a fragment, as ``fragments`` returns it."""
        return ["starts", "counts", "anchor", "own", *(DOUBLED if self.doubled else [])]


def repeated_anchors(documents: DataFrame, units: Units) -> DataFrame:
    """``id, anchors``: for documents that have any, the anchors that occur twice or more.

    Hashes are cut to a few bits more than the number of anchors needs. That
    halves what is shuffled and lets about one in 250 single anchors pass.
    """

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [fragments(units.codes(t), units.window, units.anchor)[2] for t in batch["text"]]
            sizes = [len(f) for f in found]
            if sum(sizes):
                yield pd.DataFrame({"anchor": np.concatenate(found), "id": np.repeat(batch["doc_id"].to_numpy(), sizes)})

    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    bits = min(63, int(np.log2(size)) + 4)
    cut = F.shiftrightunsigned("anchor", 64 - bits)
    rows = documents.mapInPandas(anchors, "anchor bigint, id bigint").select(cut.alias("anchor"), "id")
    repeated = stored(rows.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "repeated-anchors")
    found = stored(rows.join(repeated, "anchor"), "anchors-in-documents").groupBy("id").agg(F.collect_set("anchor").alias("anchors"))
    return found.withColumn("bits", F.lit(bits))


def split_documents(documents: DataFrame, units: Units, finish: Callable[[str], tuple], result: str) -> tuple[DataFrame, DataFrame]:
    """Finished rows of documents without a repeated anchor, and the other documents.

    The others have doc_id, text, and the fragments of repeated anchors. Both
    are parts of one stored table, so all texts are shuffled only once.
    """
    names = [c.split()[0] for c in result.split(", ")]
    parts = units.parts

    def divide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text, anchors, bits in batch[["doc_id", "text", "anchors", "bits"]].itertuples(index=False):
                if anchors is None:
                    out.append((doc_id, None, *[None] * len(parts), *finish(text)))
                    continue
                found = fragments(units.codes(text), units.window, units.anchor)
                keep = np.isin(found[2].view(np.uint64) >> np.uint64(64 - int(bits)), anchors.astype(np.uint64))
                out.append((doc_id, text, *[part[keep] for part in found[: len(parts)]], *[None] * len(names)))
            yield pd.DataFrame(out, columns=["doc_id", "text", *parts, *names])

    schema = f"doc_id bigint, text string, {', '.join(f'{part} array<bigint>' for part in parts)}, {result}"
    joined = documents.join(repeated_anchors(documents, units), F.col("doc_id") == F.col("id"), "left").drop("id")
    both = stored(joined.mapInPandas(divide, schema), "documents-in-two")
    return both.where("text is null").select("doc_id", *names), both.where("text is not null").drop(*names)


def fragment_groups(others: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All fragments with their group's size and first place; and the fragments to compare in part.

    A group is the equal fragments of an anchor; its first fragment, in order
    of document and start, stands for it. The second table holds those whose
    anchor has several groups: anchor, doc_id, start, count, the doubled
    anchors if they were kept, and n (group size).
    """
    doubled = [c for c in DOUBLED if c in others.columns]
    zipped = F.explode(F.arrays_zip("starts", "counts", "anchor", "own", *doubled)).alias("f")
    rows = others.select("doc_id", zipped).select(
        "doc_id", F.col("f.starts").alias("start"), F.col("f.counts").alias("count"), *[f"f.{c}" for c in ("anchor", "own", *doubled)]
    )
    groups = rows.groupBy("anchor", "own").agg(F.min(F.struct("doc_id", "start", "count", *doubled)).alias("first"), F.count("*").alias("n"))
    groups = stored(groups, "fragment-groups")
    several = stored(groups.groupBy("anchor").agg(F.count("*").alias("groups")).where("groups > 1").select("anchor"), "split-anchors")
    firsts = groups.where("n > 1").select("anchor", "own", F.col("first.doc_id").alias("first_doc"), F.col("first.start").alias("first_start"))
    return rows.drop(*doubled).join(firsts, ["anchor", "own"]), groups.join(several, "anchor").select("anchor", "first.*", "n")


def with_runs(others: DataFrame, runs: DataFrame) -> DataFrame:
    """``doc_id, text, runs`` with each document's ``start, count`` runs of windows, or null."""
    lists = runs.groupBy(F.col("doc_id").alias("id")).agg(F.collect_list(F.struct("start", "count")).alias("runs"))
    return others.select("doc_id", "text").join(lists, F.col("doc_id") == F.col("id"), "left").drop("id")


def covered(n: int, runs: np.ndarray | None, window: int) -> np.ndarray:
    """Which of n units lie in a window of the runs."""
    change = np.zeros(n + 1, dtype=np.int64)
    for run in [] if runs is None else runs:
        change[run["start"]] += 1
        change[run["start"] + run["count"] + window - 1] -= 1
    return np.cumsum(change[:-1]) > 0
