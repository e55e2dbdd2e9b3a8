"""Remove word sequences that occur more than once in a corpus, every copy of them.

Level-wise doubling: strings of a quarter of the window's length that are
found repeated, and only those, are extended to twice their length and
compared again, then to the whole window, while candidates survive. The first
level samples strings by their hash so that each window holds one of them.
Where the surroundings of a string agree as well, all windows around it are
settled at once.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.fragments import Hashes, Units, covered, fragment_groups, mixed, split_documents, with_runs
from shelfwise.llm.tables import read_table, stored, texts, with_own_ids

RESULT = "n_words bigint, n_removed bigint, kept_sha256 string"


def word_codes(text: str) -> np.ndarray:
    """A 64-bit code for each word; words end at ASCII white space."""
    words = text.encode().split()
    check = np.fromiter(map(zlib.crc32, words), dtype=np.uint64, count=len(words))
    other = np.fromiter(map(zlib.adler32, words), dtype=np.uint64, count=len(words))
    return mixed((check << np.uint64(32)) | other)


def summary(words: list[bytes], removed: int) -> tuple[int, int, str]:
    return len(words) + removed, removed, hashlib.sha256(b" ".join(words)).hexdigest()


def repeated_halves(partly: DataFrame) -> DataFrame:
    """``half, doc_id, start, count, n``: runs of windows around a doubled anchor that occurs again.

    Windows that hold their anchor near the end are compared by the string
    that ends with it, the others by the one that begins with it.
    """
    ends = F.struct(F.col("ending").alias("half"), "start", F.col("early").alias("count"))
    begins = F.struct(F.col("beginning").alias("half"), (F.col("start") + F.col("early")).alias("start"), (F.col("count") - F.col("early")).alias("count"))
    runs = partly.select("doc_id", "n", F.explode(F.array(ends, begins)).alias("run")).select("run.*", "doc_id", "n").where("count > 0")
    runs = stored(runs, "doubled-anchors")
    again = stored(runs.groupBy("half").agg(F.count("*").alias("runs")).where("runs > 1").select("half"), "repeated-halves")
    return runs.join(again, "half")


@with_own_ids
def remove_repeated_passages(documents: DataFrame, window: int = 35, keep_text: bool = False) -> DataFrame:
    """Words left in each document without repeated windows of ``window`` words.

    Returns doc_id, n_words, n_removed and the digest of the words kept, joined
    by one blank; with ``keep_text`` also these words as ``text``. Overlapping
    copies within a document count. A null text has no words. Windows are
    compared by two 64-bit hashes: their own and that of a string in them.
    """
    units = Units(word_codes, window, -(-window // 4), doubled=True)
    more = ", kept string" if keep_text else ""

    def finish(words: list[bytes], removed: int) -> tuple:
        return (*summary(words, removed), *([b" ".join(words).decode()] if keep_text else []))

    finished, others = split_documents(texts(documents), units, lambda t: finish(t.encode().split(), 0), RESULT + more)
    names = finished.columns
    whole, partly = fragment_groups(others)
    halves = repeated_halves(partly)

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, text, runs in batch[["doc_id", "text", "runs"]].itertuples(index=False):
                counts = [r["count"] for r in runs]
                starts = np.concatenate([np.arange(r["start"], r["start"] + r["count"]) for r in runs])
                half, n = (np.repeat([r[c] for r in runs], counts) for c in ("half", "n"))
                h = Hashes(word_codes(text))(starts, starts + window).view(np.int64)
                yield pd.DataFrame({"half": half, "h": h, "doc_id": doc_id, "start": starts, "n": n})

    lists = halves.groupBy(F.col("doc_id").alias("id")).agg(F.collect_list(F.struct("start", "count", "half", "n")).alias("runs"))
    single = others.select("doc_id", "text").join(lists, F.col("doc_id") == F.col("id")).drop("id")
    single = stored(single.mapInPandas(windows, "half bigint, h bigint, doc_id bigint, start bigint, n bigint"), "single-windows")
    again = stored(single.groupBy("half", "h").agg(F.sum("n").alias("n")).where("n > 1").select("half", "h"), "repeated-windows")
    runs = whole.select("doc_id", "start", "count").unionByName(single.join(again, ["half", "h"]).select("doc_id", "start", F.lit(1).cast("bigint").alias("count")))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, runs in batch[["doc_id", "text", "runs"]].itertuples(index=False):
                words = text.encode().split()
                gone = covered(len(words), runs, window)
                rows.append((doc_id, *finish([w for w, g in zip(words, gone.tolist()) if not g], int(gone.sum()))))
            yield pd.DataFrame(rows, columns=names)

    left = with_runs(others, runs).mapInPandas(remove, f"doc_id bigint, {RESULT}{more}")
    out = finished.unionByName(left)
    return out.withColumnRenamed("kept", "text") if keep_text else out


def deduplicated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the windows of 35 words that occur anywhere else."""
    return remove_repeated_passages(read_table(spark, tables_dir, "documents"))
