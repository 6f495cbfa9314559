"""Churn alerts for customers who place no order for a full churn horizon.

Orders are grouped into tumbling windows (periods) one horizon long. Gaps within a period cannot
exceed the horizon, so a customer's first and last order per period determine all their alerts.
State per customer grows with the number of periods, not orders, and supports out-of-order data.

Each micro-batch recomputes only its own customers and those whose horizon expires during it. State
is bucketed by customer, and an index partitioned by week tracks orders with an unexpired horizon.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from holdfast.defaults import HORIZON_DAYS, STORE_BUCKETS
from holdfast.functions.times import EPOCH, day_interval, instant, period_number
from holdfast.operators.orders import order_time
from holdfast.plans.inputs import market_orders
from holdfast.sources.tables import glob_paths
from holdfast.sources.versioned import Buckets, VersionedTable
from holdfast.sources.workspace import materialize, result_folder
from holdfast.streaming.batches import replay, start

_WEEK = timedelta(weeks=1)


class ChurnAlerts:
    """A persisted table of alerts that are opened, closed and retracted as orders arrive.

    The clock is the maximum event time seen. An alert opens when the clock reaches the end of an
    order's horizon, closes when the customer orders again, and is retracted if a late-arriving
    order fills the inactivity gap.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        horizon_days: int = HORIZON_DAYS,
        num_buckets: int = STORE_BUCKETS,
    ) -> None:
        bucket_spec = Buckets("customer_id", "customer_id", num_buckets)
        self._alerts = VersionedTable(spark, f"{output}/alerts", ["customer_id"])
        self._periods = VersionedTable(
            spark, f"{output}/periods", ["customer_id"], bucket_spec
        )
        self._spark = spark
        self._waiting = f"{output}/waiting"
        self._clock = VersionedTable(spark, f"{output}/clock")
        self._checkpoint = f"{output}/checkpoint"
        self._horizon_days = horizon_days

    def start(
        self, orders: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query that updates the alerts from a stream of orders."""
        order_times = orders.select("customer_id", "order_date")
        return start(order_times, self.apply, self._checkpoint, trigger_interval)

    def read(self) -> DataFrame:
        """Return the current alerts; ``returned_at`` is null for open alerts."""
        return self._alerts.read()

    def apply(self, orders: DataFrame, batch_id: int) -> None:
        """Process one micro-batch, rewriting only the affected customers. Batch ids start at 0."""
        event_time = order_time()
        period = period_number(event_time, timedelta(days=self._horizon_days)).alias(
            "period"
        )
        events = orders.filter(event_time.isNotNull()).select(
            "customer_id", period, event_time.alias("first"), event_time.alias("last")
        )
        batch_periods = materialize(_merge_periods(events))
        last_order_times = batch_periods.select(F.col("last").alias("clock"))
        previous_clock = (
            self._clock.read(batch_id - 1).first().clock if batch_id else None
        )
        max_event_time = F.greatest(F.max("clock"), instant(previous_clock)).alias(
            "clock"
        )
        self._clock.replace(batch_id, last_order_times.agg(max_event_time))
        clock = self._clock.read(batch_id).first().clock

        periods = batch_periods.filter(F.col("customer_id").isNotNull())
        self._add_to_index(periods.filter(~self._is_due(clock)))
        if batch_id:
            affected_ids = periods.select("customer_id")
            if week_paths := self._weeks_passed(previous_clock, clock):
                pending = self._spark.read.parquet(*week_paths)
                newly_expired = pending.filter(
                    self._is_due(clock) & ~self._is_due(previous_clock)
                )
                affected_ids = affected_ids.union(newly_expired.select("customer_id"))
            stored_periods = self._periods.read_matching(
                affected_ids.distinct(), batch_id - 1
            )
            periods = materialize(_merge_periods(stored_periods.unionByName(periods)))
        self._periods.upsert(batch_id, periods)
        customers = periods.select("customer_id").distinct()
        self._alerts.upsert(batch_id, self._silences(periods, clock), cleared=customers)

    def _add_to_index(self, periods: DataFrame) -> None:
        """Append periods to the index of unexpired horizons.

        The index only selects customers to recompute, so duplicates from retries are harmless.
        """
        week = period_number(F.col("last"), _WEEK).alias("week")
        entries = periods.select("customer_id", "last", week).hint("rebalance", "week")
        entries.write.parquet(self._waiting, mode="append", partitionBy="week")

    def _weeks_passed(
        self, previous_clock: datetime | None, clock: datetime | None
    ) -> list[str]:
        """List the index partitions with horizons that may expire between the two timestamps."""
        if previous_clock is None or clock == previous_clock:
            return []
        horizon = timedelta(days=self._horizon_days)
        bounds = previous_clock - horizon, min(clock - horizon, previous_clock)
        first_week, last_week = ((timestamp - EPOCH) // _WEEK for timestamp in bounds)
        weeks = ",".join(map(str, range(first_week, last_week + 1)))
        return glob_paths(self._spark, self._waiting, f"week={{{weeks}}}")

    def _horizon_end(self) -> Column:
        return F.col("last") + day_interval(self._horizon_days)

    def _is_due(self, clock: datetime | None) -> Column:
        return self._horizon_end() <= instant(clock)

    def _silences(self, periods: DataFrame, clock: datetime | None) -> DataFrame:
        next_order_time = F.lead("first").over(
            Window.partitionBy("customer_id").orderBy("period")
        )
        returned_at = F.col("returned_at")
        return (
            periods.withColumn("returned_at", next_order_time)
            .filter(
                self._is_due(clock)
                & (returned_at.isNull() | (returned_at > self._horizon_end()))
            )
            .select(
                "customer_id",
                F.col("last").alias("last_order_date"),
                self._horizon_end().alias("churned_at"),
                "returned_at",
            )
        )


def _merge_periods(periods: DataFrame) -> DataFrame:
    return periods.groupBy("customer_id", "period").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )


def stream_churn_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the orders as a stream and return all alerts, open and closed."""
    alerts = ChurnAlerts(spark, result_folder(spark, "alerts"))
    orders = market_orders(spark, data_dir).select(
        "order_id", "customer_id", "order_date"
    )
    alerts.start(replay(orders)).awaitTermination()
    return alerts.read()
