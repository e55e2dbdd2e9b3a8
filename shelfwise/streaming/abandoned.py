"""Alerts for filled carts that their users leave alone, from the cart log as a stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import carts as C
from shelfwise.operators.cart_pauses import carts_at, pauses
from shelfwise.streaming.carts import OPEN_CARTS, CartLogStream

ALERTS = "event_id bigint, user_id bigint, idle_since timestamp, product_ids array<bigint>, quantity bigint"


class AbandonedCartStream(CartLogStream):
    """One alert for every pause of ``idle_days`` or more that leaves a cart filled.

    An alert falls due once no event still to come can end the pause in time: when
    the largest ``ts`` read is ``idle_days`` plus ``lateness_days`` after its start. The
    batch that reaches this point writes it, so the alerts don't depend on how
    the log is split, nor on restarts. See :class:`CartLogStream` for the rest.
    """

    #: The event that a user's cart was last touched by stays with it, to name a later alert.
    carts_schema = f"{OPEN_CARTS}, last_event bigint"

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        out_dir: str,
        idle_days: int = 1,
        lateness_days: float = 0.5,
        ttl_days: int = C.DEFAULT_TTL_DAYS,
        files_per_batch: int | None = 1,
    ):
        super().__init__(spark, source, out_dir, None, lateness_days, ttl_days, files_per_batch)
        self.idle_days = idle_days

    def _replayed(self, carts: DataFrame, events: DataFrame) -> DataFrame:
        # No newer event has the time of a folded one, so lines need no order among them.
        lines = carts.select(
            F.col("last_event").alias("event_id"),
            F.col("last_ts").alias("ts"),
            "user_id",
            F.lit("add").alias("action"),
            "product_id",
            F.col("quantity").cast("long").alias("qty"),
        )
        return lines.unionByName(C.valid_events(events).withColumn("qty", F.lit(1).cast("long")))

    def _write_results(self, attempt: str, segmented: DataFrame, alive: Column, horizon: int | None) -> None:
        last_events = segmented.groupBy("user_id").agg(F.max_by("event_id", "key").alias("last_event"))
        self.tables.write(attempt, "carts", C.open_carts(segmented).where(alive).join(last_events, "user_id"))
        idle = self.idle_days * C.DAY_MICROS
        began = F.unix_micros("idle_since")
        due = F.coalesce(began <= F.lit(horizon) - idle, F.lit(False))
        earlier = self.last_meta()
        if earlier is not None and earlier["max_us"] is not None:
            # Carts kept from earlier batches whose alert was due by then.
            due &= began > earlier["max_us"] - int(self.lateness_days * C.DAY_MICROS) - idle
        self.tables.write(attempt, "alerts", carts_at(segmented, pauses(segmented, self.idle_days).where(due)))

    def alerts(self) -> DataFrame:
        """All alerts that have fallen due so far."""
        return self.tables.read("alerts", ALERTS)
