"""Tables and helpers that the corpus operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_root


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a tables folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def texts(documents: DataFrame) -> DataFrame:
    """``doc_id, text`` of a documents table, null texts as empty ones.

    Other columns, whatever their names, take no part.
    """
    return documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
    )


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A folder name, not yet in use, in the storage that all executors share."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared folder and read it from there.

    Cuts the lineage, survives lost executors, and forgets the partitioning,
    so that later joins shuffle both sides afresh and can split skewed keys.
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_own_ids(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let an operator on documents rely on a ``doc_id`` of its own in every row.

    Where ids are null or repeated, the operator gets row numbers instead, in the
    order of id (null last) and text, and its result gets the ids back.
    """

    @wraps(operator)
    def run(documents: DataFrame, *args, **options) -> DataFrame:
        rows, ids = documents.agg(F.count(F.lit(1)), F.count_distinct("doc_id")).first()
        if rows == ids:
            return operator(documents, *args, **options)
        number = "_".join(["number", *documents.columns])
        order = [F.asc_nulls_last("doc_id"), "text"]
        numbered = documents.repartitionByRange(*order).sortWithinPartitions(*order)
        numbered = stored(numbered.withColumn(number, F.monotonically_increasing_id()), "numbered-documents")
        out = operator(numbered.withColumn("doc_id", F.col(number)).drop(number), *args, **options)
        ids = numbered.select(F.col(number), F.col("doc_id").alias(f"{number}_id"))
        real = {"doc_id": F.col(f"{number}_id").alias("doc_id")}
        return out.join(ids, out["doc_id"] == ids[number]).select(*[real.get(c, out[c]) for c in out.columns])

    return run


def tree_sum(parts: DataFrame, dtype: str = "float64") -> np.ndarray | None:
    """Sum of the vectors that the rows' only column holds as bytes.

    Executors add them up in a tree, so the driver gets few of them, however
    many partitions there are. None if there is no row.
    """
    vectors = parts.rdd.map(lambda row: np.frombuffer(row[0], dtype=dtype))
    add = lambda a, b: b if a is None else a if b is None else a + b
    return vectors.treeAggregate(None, add, add)
