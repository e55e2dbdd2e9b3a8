"""The cart log as a stream: open carts and checkout orders kept up to date.

The cart log is read with Structured Streaming from Parquet files, in table
order (file, then row within the file). Each micro-batch goes through
``foreachBatch``, which:

1. marks late events. An event is late, and dropped, when its ``ts`` is
   more than ``lateness`` before the largest ``ts`` of all rows before it
   in table order. That running maximum is computed without a single-task
   scan: per chunk of rows a maximum, a prefix maximum over the (few)
   chunks, and a running maximum inside each chunk, seeded with the
   maximum of earlier batches;
2. drops re-sent copies (same ``event_id``) against the events still
   pending from earlier batches;
3. folds the events that no later event can precede any more (``ts`` more
   than ``lateness`` before the running maximum) into the stored open
   carts, and keeps the rest pending. Checkouts among the folded events
   become orders;
4. writes the batch's orders and rejected checkouts, the open carts that a
   later event can still reach, and the pending events, and commits them
   all at once (see :mod:`shelfwise.sources.batches`).

A committed batch is never applied again and a failed one leaves nothing
that counts, so a restart from the checkpoint (which may replay the last
batch) neither loses nor repeats an order. :meth:`CartLogStream.finish`
declares the input finished and appends the orders of the pending events.

Why not Spark's watermark: its lateness is judged per micro-batch, so what
gets dropped depends on how the input was split. The rule here depends
only on table order, so every split and every restart gives the same
result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.operators import carts as C
from shelfwise.sources.batches import BatchTables
from shelfwise.tables import CART_EVENTS

DAY_MICROS = C.DAY_MICROS
CHUNK_ROWS = 1 << 20
OPEN_CARTS = "user_id bigint, product_id bigint, quantity int, position int, last_ts timestamp"
ORDER_LINES = "event_id bigint, user_id bigint, product_id bigint, quantity int, position int"
REJECTED = "event_id bigint, user_id bigint, unknown_products array<bigint>"
PENDING = "event_id bigint, ts timestamp, user_id bigint, action string, product_id bigint"


def late_flags(batch: DataFrame, prior_max_micros: int | None, lateness_days: float, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Add ``late`` to rows ordered by ``(_file, _row)``.

    ``prior_max_micros`` is the largest ``ts`` of earlier batches (None at
    the start). Rows are cut into chunks of ``chunk_rows``; no step holds
    more than one chunk in one task.
    """
    ev = batch.withColumn("_chunk", F.floor(F.col("_row") / F.lit(chunk_rows)).cast("long")).withColumn(
        "_us", F.unix_micros("ts")
    )
    chunks = ev.groupBy("_file", "_chunk").agg(F.max("_us").alias("_chunk_max"))
    before = Window.orderBy("_file", "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("_file", "_chunk", F.max("_chunk_max").over(before).alias("_before_chunk"))
    inside = Window.partitionBy("_file", "_chunk").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.lit(prior_max_micros).cast("long") if prior_max_micros is not None else F.lit(None).cast("long")
    ev = ev.join(F.broadcast(chunks), ["_file", "_chunk"], "inner").withColumn(
        "_prev_max", F.greatest(prior, F.col("_before_chunk"), F.max("_us").over(inside))
    )
    late = F.col("_prev_max").isNotNull() & (
        F.col("_us") < F.col("_prev_max") - F.lit(int(lateness_days * DAY_MICROS))
    )
    return ev.withColumn("late", F.coalesce(late, F.lit(False))).drop("_chunk", "_us", "_before_chunk", "_prev_max")


def as_pattern(path: str) -> str:
    """The path as a pattern that only it matches: a stream takes no single file, but any pattern."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]" if path[-1].isalnum() else path


class CartLogStream:
    """Open carts and checkout orders from a stream of cart-log Parquet files.

    ``source`` is the log: one file or a folder of files. Files are read in
    the order of their modification times, ``files_per_batch`` at a time, and
    by name within a batch; with None, all files that are there make one
    batch, so names alone give the table order. ``out_dir`` holds the stream
    checkpoint, the committed state and the orders; it must be on storage
    every executor can reach.
    """

    carts_schema = OPEN_CARTS

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        out_dir: str,
        products: DataFrame | None = None,
        lateness_days: float = 5,
        ttl_days: int = C.DEFAULT_TTL_DAYS,
        files_per_batch: int | None = 1,
    ):
        self.spark = spark
        self.source = source
        self.out_dir = out_dir.rstrip("/")
        self.tables = BatchTables(spark, f"{self.out_dir}/tables")
        self.products = products
        self.lateness_days = lateness_days
        self.ttl_days = ttl_days
        self.files_per_batch = files_per_batch
        self._last = None

    # ------------------------------------------------------------ running

    def events(self) -> DataFrame:
        """The log as a stream, with the place of each row."""
        reader = self.spark.readStream.schema(CART_EVENTS)
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(as_pattern(self.source)).select(
            "*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row")
        )

    def run_available(self, stop_after_batches: int | None = None) -> None:
        """Process every file available now, then stop.

        ``stop_after_batches`` stops early after that many batches in this
        run, as an interrupted job would; a later run resumes from the
        checkpoint. A log without files is an error, and so is reading on
        after :meth:`finish`.
        """
        last = self.last_meta()
        if last is not None and last["finished"]:
            raise ValueError(f"the input of {self.out_dir} was declared finished")
        self._budget = stop_after_batches
        query = (
            self.events()
            .writeStream.foreachBatch(self._process)
            .option("checkpointLocation", f"{self.out_dir}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        except Exception:
            if self._budget is None or self._budget > 0:
                raise
        if self.last_meta() is None and stop_after_batches is None:
            raise FileNotFoundError(f"no cart log files in {self.source}")

    def finish(self) -> None:
        """Declare the input finished: fold the pending events and append their orders."""
        last = self.last_meta()
        if last is not None and not last["finished"]:
            carts, pending = self._state(last)
            self._apply(last["batch_id"] + 1, carts, pending, last["max_us"], last["dropped"], finished=True)

    # ------------------------------------------------------------ state

    def last_meta(self) -> dict | None:
        """The last committed batch: its number, attempt, largest ``ts`` and count of late events so far."""
        if self._last is None:
            row = self.tables.commits().orderBy(F.col("batch").cast("bigint").desc()).first()
            if row is not None:
                self._last = {"batch_id": int(row["batch"]), "attempt": row["attempt"], "max_us": None} | row["facts"]
        return self._last

    def _state(self, meta: dict | None) -> tuple[DataFrame, DataFrame]:
        if meta is None:
            return self.spark.createDataFrame([], self.carts_schema), self.spark.createDataFrame([], PENDING)
        return (
            self.tables.read_attempt("carts", self.carts_schema, meta["attempt"]),
            self.tables.read_attempt("pending", PENDING, meta["attempt"]),
        )

    def _replayed(self, carts: DataFrame, events: DataFrame) -> DataFrame:
        """Stored carts and newer events as one log."""
        return C.replay_open_carts(carts).unionByName(C.valid_events(events).withColumn("qty", F.lit(1).cast("long")))

    # ------------------------------------------------------------ one batch

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        if self._budget is not None:
            if self._budget <= 0:
                raise InterruptedError("stopped on request")
            self._budget -= 1
        last = self.last_meta()
        if last is not None and last["batch_id"] >= batch_id:
            return
        prior_max, dropped = (last["max_us"], last["dropped"]) if last else (None, 0)
        carts, pending = self._state(last)
        flagged = late_flags(batch, prior_max, self.lateness_days).persist()
        try:
            stats = flagged.agg(F.max(F.unix_micros("ts")).alias("top"), F.count_if("late").alias("late")).first()
            tops = [t for t in (prior_max, stats["top"]) if t is not None]
            fresh = flagged.where(~F.col("late")).select(pending.columns)
            fresh = fresh.join(pending.select("event_id"), "event_id", "left_anti")
            events = pending.unionByName(fresh).dropDuplicates(["event_id"])
            self._apply(batch_id, carts, events, max(tops, default=None), dropped + stats["late"])
        finally:
            flagged.unpersist()

    def _apply(
        self, batch_id: int, carts: DataFrame, events: DataFrame, max_us: int | None, dropped: int, finished: bool = False
    ) -> None:
        """Fold the events that are final into the carts, write everything and commit it."""
        horizon = None if max_us is None else max_us - int(self.lateness_days * DAY_MICROS)
        final = F.lit(finished) | F.coalesce(F.unix_micros("ts") < F.lit(horizon), F.lit(False))
        attempt = self.tables.new_attempt()
        events = events.persist()
        # The segmented events feed the carts, the orders and the rejects;
        # they are kept for the length of this batch only.
        segmented = C.segment_events(self._replayed(carts, events.where(final)), self.ttl_days).persist()
        try:
            self.tables.write(attempt, "pending", events.where(~final))
            # No event to come is before the horizon, so carts that expire by then are gone for good.
            alive = F.unix_micros("last_ts") > F.lit(horizon) - F.lit(self.ttl_days * DAY_MICROS)
            self._write_results(attempt, segmented, alive, horizon)
        finally:
            segmented.unpersist()
            events.unpersist()
        facts = {"dropped": dropped, "finished": int(finished)} | ({} if max_us is None else {"max_us": max_us})
        self.tables.commit(str(batch_id), attempt, **facts)
        self._last = {"batch_id": batch_id, "attempt": attempt, "max_us": None} | facts

    def _write_results(self, attempt: str, segmented: DataFrame, alive: Column, horizon: int | None) -> None:
        """Write the carts that are ``alive`` and what the folded events make."""
        self.tables.write(attempt, "carts", C.open_carts(segmented).where(alive))
        if self.products is not None:
            lines, rejected = C.orders_of_segments(segmented, self.products)
            self.tables.write(attempt, "orders", lines)
            self.tables.write(attempt, "rejected_checkouts", rejected)

    # ------------------------------------------------------------ results

    def dropped_late(self) -> int:
        meta = self.last_meta()
        return 0 if meta is None else meta["dropped"]

    def current_carts(self) -> DataFrame:
        """Open carts if the input ends here: pending events folded, expiry as of the last ``ts``."""
        meta = self.last_meta()
        if meta is None or meta["max_us"] is None:
            return C.cart_state_of_valid(self._replayed(*self._state(None)), None)
        as_of = self.spark.range(1).select(F.timestamp_micros(F.lit(meta["max_us"])).alias("t")).first()["t"]
        return C.cart_state_of_valid(self._replayed(*self._state(meta)), as_of, self.ttl_days)

    def committed_orders(self) -> DataFrame:
        """The rows of the ``orders`` table, each order once."""
        return self.tables.read("orders", ORDER_LINES)

    def rejected_checkouts(self) -> DataFrame:
        """Checkouts that made no order, with the products the catalog lacks."""
        return self.tables.read("rejected_checkouts", REJECTED)

    def orders(self) -> DataFrame:
        """All orders if the input ends here: committed ones plus those of pending checkouts."""
        segmented = C.segment_events(self._replayed(*self._state(self.last_meta())), self.ttl_days)
        return self.committed_orders().unionByName(C.orders_of_segments(segmented, self.products)[0])
