"""Prepare a corpus of documents for language-model training.

Five stages, each over all that the one before it kept:

1. ``quality``: drop documents that the quality classifier rejects
2. ``near_duplicates``: keep one document of each near-duplicate group
3. ``repeated_strings``: remove strings of 100 bytes that occur earlier
4. ``mixing``: take words from the sources by target weights
5. ``packing``: pack the tokens into sequences of 2,048

Every stage is a function of (spark, docs, tables_dir) and returns a
DataFrame. All but the last return the columns of ``docs``. Each result is
written as Parquet and read again as the input of the next stage, so a failed
run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import mixing, near_duplicates, packing, quality, suffixes
from shelfwise.llm.tables import read_table, stored


def without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """The documents whose doc_id is not in ``gone``."""
    return docs.join(gone.select(F.col("doc_id").alias("gone")), docs["doc_id"] == F.col("gone"), "left_anti")


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are at least as likely good as bad, judged by all labels."""
    scores = quality.score_quality(docs, read_table(spark, tables_dir, "labels"))
    return without(docs, scores.where("score < 0.5"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group."""
    return without(docs, near_duplicates.group_near_duplicates(docs).where("not kept"))


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the strings that earlier ones or they themselves already hold."""
    return suffixes.shortened_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The text that each pass over the sources takes of each document."""
    return mixing.mixed_documents(docs)


def pack_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return packing.pack(packing.token_pieces(docs, packing.read_vocabulary()))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_strings", cut_repeated_strings),
    ("mixing", mix_sources),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
