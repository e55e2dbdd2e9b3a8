"""Mix the sources of a corpus to target weights.

Each source's words are packed into blocks of a fixed length, in document
order. The output is dealt in shards; a shard draws from a multinomial how
many of its slots each source fills. The slots of a source are numbered
through all shards and mapped to its blocks by pseudorandom permutations, one
for each pass over the source, so no block comes up a third time before every
block came up twice. Slots and blocks then meet in a join by block index.

Slots that a source drew beyond its target go to the sources that drew too
few, so the totals hold exactly and the shards stay random.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import read_table, stored, with_own_ids

WORD = r"[^\x20\x09-\x0D]+"
#: Words in a block, and slots in an output shard.
BLOCK_WORDS, SHARD_SLOTS = 64, 16_384
SHARDS_PER_TASK = 16
MIX_SCHEMA = "shard bigint, slot bigint, source_no int, pass int, block bigint"


def source_targets(sizes: Sequence[int], weights: Sequence[float], share: float = 1.5, most: float = 2.0) -> list[float]:
    """Words each source gives: ``share`` of all words by weight, ``most`` times its size at most.

    What a source cannot give is shared among the others by weight, until
    no target is above its limit.
    """
    targets = [0.0] * len(sizes)
    left, open_sources = share * sum(sizes), list(range(len(sizes)))
    while open_sources:
        weight = sum(weights[i] for i in open_sources)
        above = [i for i in open_sources if left * weights[i] > most * sizes[i] * weight]
        for i in above or open_sources:
            targets[i] = most * sizes[i] if above else left * weights[i] / weight
        if not above:
            break
        left -= sum(targets[i] for i in above)
        open_sources = [i for i in open_sources if i not in above]
    return targets


def permuted(index: np.ndarray, n: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Image of each index below n under a permutation of range(n) chosen by key.

    A Feistel network permutes the next power of four; an image outside the
    range is permuted again until it falls inside.
    """
    half = np.maximum(1, np.ceil(np.log2(np.maximum(n, 2)) / 2)).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    n = n.astype(np.uint64)
    while len(todo):
        h, m, k = half[todo], mask[todo], key[todo].astype(np.uint64)
        left, right = out[todo] >> h, out[todo] & m
        for i in range(4):
            mixed = (right + k + np.uint64(i + 1)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & m)
        out[todo] = (left << h) | right
        todo = todo[out[todo] >= n[todo]]
    return out.astype(np.int64)


def word_positions(sizes: DataFrame) -> DataFrame:
    """Add ``first``, the words of the same source before each document.

    ``sizes`` has doc_id, source_no and size. The documents are cut into
    ranges; running totals within ranges and over the ranges' sums add up,
    so no source has to fit one task.
    """
    ranges = stored(
        sizes.repartitionByRange("source_no", "doc_id").withColumn("part", F.spark_partition_id()), "word-ranges"
    )
    before = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranges.groupBy("source_no", "part").agg(F.sum("size").alias("n"))
    sums = sums.select("source_no", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("source_no", "part").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranges.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(sums, ["source_no", "part"])
        .select("doc_id", "source_no", "size", (F.col("offset") + F.col("inside")).alias("first"))
    )


def draw_slots(spark: SparkSession, quotas: list[int], blocks: list[int], shard_slots: int, seed: int) -> DataFrame:
    """Every slot of every shard with its source, pass and block."""
    quota, n_blocks = np.array(quotas, dtype=np.int64), np.array(blocks, dtype=np.int64)
    total = int(quota.sum())
    shards = -(-total // shard_slots)

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                slots = min(shard_slots, total - shard * shard_slots)
                counts = np.random.default_rng([seed, shard]).multinomial(slots, quota / total)
                yield pd.DataFrame({"shard": shard, "source_no": np.arange(len(quota), dtype=np.int32), "n": counts})

    counts = spark.range(shards).mapInPandas(draw, "shard bigint, source_no int, n bigint")
    drawn = np.zeros(len(quota), dtype=np.int64)
    for row in counts.groupBy("source_no").agg(F.sum("n").alias("n")).collect():
        drawn[row["source_no"]] = row["n"]
    surplus_ends = np.cumsum(np.maximum(drawn - quota, 0))
    missing_ends = np.cumsum(np.maximum(quota - drawn, 0))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, source, n, first, slot in batch[["shard", "source_no", "n", "first", "slot"]].itertuples(index=False):
                ordinal, sources = np.arange(first, first + n), np.full(n, source)
                over = ordinal >= quota[source]
                rank = ordinal[over] - quota[source] + surplus_ends[source] - max(drawn[source] - quota[source], 0)
                taker = np.searchsorted(missing_ends, rank, side="right")
                sources[over] = taker
                ordinal[over] = quota[taker] - missing_ends[taker] + rank
                size = n_blocks[sources]
                turn = ordinal // size
                key = (sources + 1) * 1_000_003 + turn * 7919 + seed
                yield pd.DataFrame({"shard": shard, "slot": np.arange(slot, slot + n), "source_no": sources, "pass": turn, "block": permuted(ordinal % size, size, key)})

    earlier = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    in_shard = Window.partitionBy("shard").orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    counts = (
        counts.withColumn("first", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .withColumn("slot", F.coalesce(F.sum("n").over(in_shard), F.lit(0)))
        .where("n > 0")
    )
    # A few counts become many slots: they are dealt by many tasks, and stored so that joins know their size.
    tasks = -(-shards // SHARDS_PER_TASK) or 1
    return stored(counts.repartition(tasks, "shard").mapInPandas(deal, MIX_SCHEMA), "slots")


def mix(
    documents: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = BLOCK_WORDS,
    shard_slots: int = SHARD_SLOTS,
    seed: int = 17,
) -> tuple[DataFrame, DataFrame]:
    """The mix, and the documents with their size and their source's target.

    The mix has a row for each document's part of each slot: shard, slot,
    pass, doc_id, start (words of the document before it) and words. Sources
    in code-point order, null last, take the weights in turn. The number of
    sources is that of the recipe, small enough for one list. A null text has
    no words; an empty table gives an empty mix. Every row needs a doc_id of its own.
    """
    spark = documents.sparkSession
    sizes = stored(
        documents.select(
            F.col("doc_id").cast("bigint").alias("doc_id"),
            F.col("source").cast("string").alias("source"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        ),
        "word-counts",
    )
    totals = {r["source"]: r["n"] for r in sizes.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    names = sorted(totals, key=lambda s: (s is None, s))
    source_sizes = [totals[s] for s in names]
    targets = source_targets(source_sizes, [weights[i % len(weights)] for i in range(len(names))], share, most)
    blocks = [-(-n // block_words) for n in source_sizes]
    quotas = [min(round(t * b / n), int(most * b)) if n else 0 for t, b, n in zip(targets, blocks, source_sizes)]
    recipe = spark.createDataFrame(
        [(i, s, n, float(t)) for i, (s, n, t) in enumerate(zip(names, source_sizes, targets))],
        "source_no int, name string, source_size bigint, target double",
    )
    sized = sizes.join(F.broadcast(recipe), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    placed = word_positions(sized.select("doc_id", "source_no", "size").where("size > 0"))
    stop = F.col("first") + F.col("size")
    block = F.col("block") * block_words
    pieces = (
        placed.withColumn("block", F.explode(F.sequence(F.floor(F.col("first") / block_words), F.floor((stop - 1) / block_words))))
        .withColumn("start", F.greatest(block - F.col("first"), F.lit(0)))
        .withColumn("words", F.least(block + block_words, stop) - F.col("first") - F.col("start"))
        .select("source_no", "block", "doc_id", "start", "words")
    )
    slots = draw_slots(spark, quotas, blocks, shard_slots, seed)
    return slots.join(pieces, ["source_no", "block"]).drop("source_no", "block"), sized


@with_own_ids
def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix as documents, with the columns of the input.

    A document appears once for each pass that takes any of it, with the text
    taken in that pass: the whole text, or the taken runs of words, each as it
    stands in the text, put on lines of their own. ``n_chars``, if there is
    such a column, is the new text's length.
    """
    taken, _ = mix(documents, **options)
    id_name, runs_name = (f"{name}_{'_'.join(documents.columns)}" for name in ("id", "runs"))
    runs = taken.groupBy("doc_id", "pass").agg(F.sort_array(F.collect_list(F.struct("start", "words"))).alias(runs_name))
    runs = runs.select(F.col("doc_id").alias(id_name), runs_name)
    joined = documents.join(runs, documents["doc_id"] == runs[id_name]).drop(id_name)
    word = re.compile(WORD)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, runs in zip(batch["text"], batch.pop(runs_name)):
                spans = [m.span() for m in word.finditer(text)]
                merged: list[list[int]] = []
                for run in runs:
                    if merged and merged[-1][1] == run["start"]:
                        merged[-1][1] += run["words"]
                    else:
                        merged.append([run["start"], run["start"] + run["words"]])
                whole = merged == [[0, len(spans)]]
                out.append(text if whole else "\n".join(text[spans[a][0] : spans[b - 1][1]] for a, b in merged))
            batch["text"] = out
            if "n_chars" in batch:
                batch["n_chars"] = batch["text"].str.len()
            yield batch

    return joined.mapInPandas(cut, documents.schema)


@with_own_ids
def words_taken(documents: DataFrame, **options) -> DataFrame:
    """``doc_id, size, source_size, target, taken``: how many words of every document the mix takes."""
    taken, sized = mix(documents, **options)
    words = taken.groupBy(F.col("doc_id").alias("id")).agg(F.sum("words").alias("taken"))
    return sized.join(words, sized["doc_id"] == words["id"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken")
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes, beside its source's target."""
    return words_taken(read_table(spark, tables_dir, "documents"))
