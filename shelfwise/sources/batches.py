"""Tables that batches append to, each batch once, whatever fails in between.

Every attempt at a batch writes to folders of its own, and a row in
``commits``, written last, makes it count::

    <folder>/<table>/attempt=<attempt>/   the rows of one attempt
    <folder>/commits/                     one row per finished batch

An attempt that fails leaves rows that no reader sees, and the retry is not
in their way. One job at a time may append to a folder.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMMITS = "batch string, attempt string, facts map<string,bigint>"


class BatchTables:
    """The tables below one folder, on storage that every executor reaches."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _load(self, fmt: str, path: str, schema: StructType | str) -> DataFrame:
        try:
            return self.spark.read.format(fmt).schema(schema).load(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def commits(self) -> DataFrame:
        """One row per finished batch, with what its job noted about it."""
        return self._load("json", f"{self.folder}/commits", COMMITS)

    def finished(self, batch: str) -> Row | None:
        """The commit of a batch, or None if it has to be done (again)."""
        return self.commits().where(F.col("batch") == batch).first()

    def new_attempt(self) -> str:
        return f"a{uuid.uuid4().hex}"

    def write(self, attempt: str, table: str, rows: DataFrame) -> None:
        rows.write.parquet(f"{self.folder}/{table}/attempt={attempt}")

    def commit(self, batch: str, attempt: str, **facts: int | None) -> None:
        """Make the attempt's rows count, in all tables at once."""
        row = self.spark.createDataFrame([(batch, attempt, facts)], COMMITS)
        row.coalesce(1).write.mode("append").json(f"{self.folder}/commits")

    def read(self, table: str, schema: StructType | str) -> DataFrame:
        """The rows of all finished batches."""
        rows = self._load("parquet", f"{self.folder}/{table}", schema)
        if "attempt" not in rows.columns:
            return rows
        return rows.join(self.commits().select("attempt"), "attempt", "left_semi").drop("attempt")

    def read_attempt(self, table: str, schema: StructType | str, attempt: str) -> DataFrame:
        """The rows that one attempt wrote."""
        return self._load("parquet", f"{self.folder}/{table}/attempt={attempt}", schema)
