"""Stored models: mined rules with their parameters, and serving tables.

A store is a folder. Each write goes to a new subfolder below one named
after a digest of its parameters, with a one-row ``params`` table beside
the data, so:

- a load with the same parameters finds and reuses the stored version;
- different parameters write a new version, which becomes the current one
  (the newest ``params`` row by write time).

Nothing is ever deleted; old versions stay until the operator removes
them. Everything is written and read through Spark, so the store works on
any file system the cluster uses.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def params_digest(params: dict) -> str:
    text = json.dumps(params, sort_keys=True, default=str)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:16]


def files_digest(spark: SparkSession, *paths: str) -> str:
    """Changes whenever a file below the paths is added, removed or written again.

    Only names, sizes and times are read, so models can be told apart by the
    state of the tables that they were made from.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    state = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    row = files.agg(F.count(F.lit(1)).alias("n"), F.sum(state).alias("state")).first()
    return f"{row['n']}:{row['state']}"


def _read_or_none(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException:
        return None


def _params_text(params: dict) -> str:
    return json.dumps(params, sort_keys=True, default=str)


def _newest_write(spark: SparkSession, pattern: str, params: dict | None):
    metas = _read_or_none(spark, pattern, "json")
    if metas is None or "params" not in metas.columns:
        return None
    if params is not None:
        metas = metas.where(F.col("params") == _params_text(params))
    return metas.orderBy(F.col("written_ms").desc()).select("params", "folder").first()


def load_version(spark: SparkSession, store: str, params: dict, table: str = "data") -> DataFrame | None:
    """The newest table written with exactly ``params``, or None."""
    found = _newest_write(spark, f"{store}/v-{params_digest(params)}/w-*/params", params)
    return None if found is None else _read_or_none(spark, f"{found['folder']}/{table}")


def save_bundle(
    spark: SparkSession, store: str, params: dict, tables: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write tables that belong together as one new version; returns them read back.

    They go to a folder of their own; the ``params`` row, written last, marks
    the version complete, so a crash mid-write leaves nothing a later load
    would pick up.
    """
    folder = f"{store}/v-{params_digest(params)}/w-{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
    for name, table in tables.items():
        table.write.mode("errorifexists").parquet(f"{folder}/{name}")
    _make_current(spark, folder, params)
    return {name: spark.read.parquet(f"{folder}/{name}") for name in tables}


def save_version(spark: SparkSession, store: str, params: dict, data: DataFrame) -> DataFrame:
    """Write one table as a new version for ``params`` and return it read back."""
    return save_bundle(spark, store, params, {"data": data})["data"]


def _make_current(spark: SparkSession, folder: str, params: dict) -> None:
    row = (_params_text(params), int(time.time() * 1000), folder)
    row = spark.createDataFrame([row], "params string, written_ms long, folder string")
    row.coalesce(1).write.mode("append").json(f"{folder}/params")


def load_or_compute(
    spark: SparkSession, store: str, params: dict, compute: Callable[[], DataFrame]
) -> tuple[DataFrame, bool]:
    """Reuse the version stored with ``params``, else compute and store it.

    Returns ``(data, reused)``.
    """
    found = _newest_write(spark, f"{store}/v-{params_digest(params)}/w-*/params", params)
    if found is not None:
        _make_current(spark, found["folder"], params)
        return spark.read.parquet(f"{found['folder']}/data"), True
    return save_version(spark, store, params, compute()), False


def current_version(spark: SparkSession, store: str, table: str = "data") -> DataFrame | None:
    """The version of a store that was written or reused last, whatever its parameters."""
    found = _newest_write(spark, f"{store}/v-*/w-*/params", None)
    return None if found is None else _read_or_none(spark, f"{found['folder']}/{table}")
