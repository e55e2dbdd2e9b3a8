"""Spark session helpers and the shared work folder.

Jobs that write tables (stored models, checkpoints, appended orders) put
them below a shared folder that every executor can reach. On a cluster that
folder is the one named by ``spark.checkpoint.dir``; the library never
invents a machine-local folder there. Only in local mode, when nothing is
configured, does it create a fresh temporary folder and register it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "shelfwise.output.dir"


def build_session(
    app_name: str = "shelfwise",
    master: str | None = None,
    shuffle_partitions: int | None = None,
) -> SparkSession:
    """Create or return a session with the settings the jobs are written for.

    AQE re-plans joins and coalesces partitions at run time, skew-join
    splitting is on, and times are UTC so event times compare as stored.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). If
    neither is set and Spark runs in local mode, a new temporary folder is
    created and registered; on a cluster an unset folder is an error.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="shelfwise-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/") if sc.getCheckpointDir() else folder


def output_root(spark: SparkSession) -> str:
    """Folder for the tables that jobs store (models, appended rows).

    ``shelfwise.output.dir`` wins when set; otherwise a folder below the
    checkpoint root, stable for the life of the session so stored models
    can be reused by later calls.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    root = f"{checkpoint_root(spark)}/shelfwise-output-{spark.sparkContext.applicationId}"
    spark.conf.set(OUTPUT_DIR_CONF, root)
    return root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder below the output root."""
    return f"{output_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df):
    """Cut a DataFrame's lineage with a checkpoint in the shared folder.

    The rows are persisted first so they are computed once: an eager
    checkpoint of an unpersisted plan computes it again to write it. The
    checkpointed DataFrame keeps the plan's partitioning, so a later join
    on the same keys needs no new shuffle; the cache is released after.
    """
    from pyspark import StorageLevel

    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def stored(df, purpose: str):
    """The rows written to a new folder as Parquet and read back.

    For rows that are many but narrow: compressed columns take a small part
    of what a checkpoint takes, and nothing is kept in memory.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
