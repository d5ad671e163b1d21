"""Serving tables maintained by streaming upserts.

Both upsert jobs must accept arbitrarily late rows, so a watermark could never evict their state.
They are therefore stateless: each micro-batch is merged into the stored table exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.time import HOUR, Duration, floor_to
from clicktide.operators.running import next_value
from clicktide.operators.sequences import match_status
from clicktide.operators.windows import WINDOW_END, WINDOW_END_TIME
from clicktide.plans.orders import (
    EVENTS_BY_ORDER,
    PAYMENT_TIMEOUT,
    is_create,
    is_payment,
    to_order_status,
)
from clicktide.plans.urls import MINUTE_WINDOW, url_counts
from clicktide.sources.feeds import EVENT_TIME, ORDERS, REQUESTS
from clicktide.sources.folders import materialize, temporary_folder
from clicktide.sources.sinks import Sink, batch_name
from clicktide.sources.tables import (
    PartitionUpdate,
    PartitionedTable,
    get_partition_values,
)
from clicktide.streaming.replay import FeedHistory, replay
from clicktide.streaming.runs import Queries, StreamRun

_ORDER_PERIOD = ["order_id", "period"]
_LOG_SCHEMA = f"{ORDERS.schema}, period bigint"


def url_count_table(spark: SparkSession, output: str) -> PartitionedTable:
    """Return the table of request counts per minute and URL, partitioned by hour."""
    schema = "window_end_ms bigint, url string, request_count bigint, hour_ms bigint"
    return PartitionedTable(spark, f"{output}/url_counts", schema, "hour_ms")


def serve_url_counts(requests: DataFrame, output: str, run: StreamRun) -> Queries:
    """Upsert each batch's counts into ``url_count_table``, rewriting only affected partitions."""

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        table = url_count_table(batch_df.sparkSession, output)
        counts = url_counts(batch_df, MINUTE_WINDOW).withColumn(
            "hour_ms", WINDOW_END_TIME.floor(HOUR)
        )

        def merge_counts() -> PartitionUpdate:
            hours = get_partition_values(counts, F.col("hour_ms"))
            merged = (
                table.read(hours)
                .unionByName(counts)
                .groupBy("hour_ms", WINDOW_END, "url")
                .agg(F.sum("request_count").alias("request_count"))
            )
            return PartitionUpdate(hours, merged)

        table.update(batch_name(batch_df.sparkSession, batch_id), merge_counts)

    return run.start(
        requests.sparkSession, url_counts=requests.writeStream.foreachBatch(upsert)
    )


@dataclass(frozen=True)
class OrderStatusStore:
    """Stores the current status of every order and the event log it is derived from.

    An order id carries no time information, so a lookup by id would scan the full history in every
    batch. An order is therefore stored as one summary per ``period`` in which it has events; most
    orders have just one. A batch reads and rewrites only the partitions around its own events, and
    ``read`` aggregates an order's summaries into its current row.
    """

    spark: SparkSession
    folder: str
    within: Duration = PAYMENT_TIMEOUT
    period: Duration = HOUR

    def read(self) -> DataFrame:
        """Return one row per order: ``order_id, event_count, last_type, last_time, status``."""
        last_event = F.max("last_event")
        last_create = F.max("last_create")
        return (
            self._summaries.read()
            .groupBy("order_id")
            .agg(
                F.sum("event_count").alias("event_count"),
                last_event["event_type"].alias("last_type"),
                last_event["event_time"].alias("last_time"),
                F.coalesce(last_create["status"], F.lit("no_create")).alias("status"),
            )
        )

    def merge(self, load_id: str, events: DataFrame) -> None:
        """Upsert the orders affected by ``events``, unless ``load_id`` was already merged."""
        events = EVENTS_BY_ORDER.placeable(events)
        with temporary_folder(self.spark, "orders") as scratch_dir:
            self._summaries.update(
                load_id, lambda: self._revise(load_id, events, scratch_dir)
            )

    @property
    def _summaries(self) -> PartitionedTable:
        schema = (
            "order_id bigint, event_count bigint, "
            "last_event struct<event_time: bigint, seq: bigint, event_type: string>, "
            "last_create struct<event_time: bigint, seq: bigint, status: string>, period bigint"
        )
        return PartitionedTable(
            self.spark, f"{self.folder}/order_status", schema, "period"
        )

    def _revise(
        self, load_id: str, events: DataFrame, scratch_dir: str
    ) -> PartitionUpdate:
        event_log = Sink(f"{self.folder}/order_events", split_by="period")
        new_events = events.withColumn("period", EVENT_TIME.floor(self.period))
        event_log.add(new_events.hint("rebalance", "period"), load_id)
        lookup_keys = materialize(self._reach(events), scratch_dir)
        changed_keys = lookup_keys.filter("changes")
        history = event_log.read(
            self.spark, _LOG_SCHEMA, get_partition_values(lookup_keys, F.col("period"))
        )
        related_events = materialize(
            history.join(lookup_keys, _ORDER_PERIOD, "semi"), scratch_dir
        )
        periods = get_partition_values(changed_keys, F.col("period"))
        unchanged = self._summaries.read(periods).join(
            changed_keys, _ORDER_PERIOD, "anti"
        )
        recomputed = self._summarise(related_events).join(
            changed_keys, _ORDER_PERIOD, "semi"
        )
        return PartitionUpdate(periods, unchanged.unionByName(recomputed))

    def _reach(self, events: DataFrame) -> DataFrame:
        """Return the ``order_id, period`` keys to read; ``changes`` flags those to recompute.

        An event can determine the status of a create up to one timeout earlier, and the status of
        a period's last create can depend on events up to one timeout after the period ends.
        """
        timeout_ticks = EVENT_TIME.ticks(self.within)
        period_ticks = EVENT_TIME.ticks(self.period)
        event_period = EVENT_TIME.floor(self.period)
        first_period = floor_to(EVENT_TIME.column - timeout_ticks, period_ticks)
        periods = F.explode(
            F.sequence(
                first_period,
                event_period + period_ticks + timeout_ticks - 1,
                F.lit(period_ticks),
            )
        )
        needs_recompute = F.bool_or(F.col("period") <= event_period).alias("changes")
        return (
            events.withColumn("period", periods)
            .groupBy(*_ORDER_PERIOD)
            .agg(needs_recompute)
        )

    def _summarise(self, events: DataFrame) -> DataFrame:
        def get_latest(value: Column, condition: Column) -> Column:
            return F.max(F.when(condition, F.struct(*EVENTS_BY_ORDER.order, value)))

        next_event = next_value(F.struct("event_time", is_payment().alias("pays")))
        status = match_status(
            EVENT_TIME, F.col("next.event_time"), F.col("next.pays"), self.within
        )
        return (
            EVENTS_BY_ORDER.arrange(events)
            .with_running(next=next_event)
            .rows.withColumn("status", status)
            .groupBy(*_ORDER_PERIOD)
            .agg(
                F.count("*").alias("event_count"),
                get_latest(F.col("event_type"), F.lit(True)).alias("last_event"),
                get_latest(to_order_status().alias("status"), is_create()).alias(
                    "last_create"
                ),
            )
        )


def serve_order_status(
    events: DataFrame, output: str, run: StreamRun, within: Duration = PAYMENT_TIMEOUT
) -> Queries:
    """Upsert the orders of each batch into an ``OrderStatusStore``."""

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        store = OrderStatusStore(batch_df.sparkSession, output, within)
        store.merge(batch_name(batch_df.sparkSession, batch_id), batch_df)

    return run.start(
        events.sparkSession, order_status=events.writeStream.foreachBatch(upsert)
    )


def stream_url_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all requests and return the serving table of counts per URL and minute."""
    output = replay(
        serve_url_counts, FeedHistory.as_arrived(REQUESTS, spark, data_dir), loads=3
    )
    return url_count_table(spark, output).read().drop("hour_ms")


def stream_order_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all order events and return each order's latest event and payment status."""
    output = replay(serve_order_status, FeedHistory.as_arrived(ORDERS, spark, data_dir))
    return OrderStatusStore(spark, output).read()
