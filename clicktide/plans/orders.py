"""Order payment matching, timeout detection and payment delay statistics."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.time import MILLISECOND, Duration, duration
from clicktide.operators.running import max_before
from clicktide.operators.sequences import (
    INTERRUPTED,
    MATCHED,
    TIMEOUT,
    Timeline,
    label_runs,
    match_next,
)
from clicktide.operators.windows import (
    FIRST_END,
    LAST_END,
    WINDOW_END,
    WINDOW_END_TIME,
    SlidingWindow,
    sum_over_windows,
)
from clicktide.sources.feeds import EVENT_TIME, ORDERS
from clicktide.sources.folders import (
    materialize,
    create_scratch_folder,
    temporary_folder,
)
from clicktide.sources.sinks import Sink, subfolder

PAYMENT_TIMEOUT = "15 minutes"
EVENTS_BY_ORDER = Timeline(("order_id",), EVENT_TIME, ("seq",))
SUCCESS = "success"

_OUTCOME_SCHEMA = "create_seq bigint, order_id bigint, status string, created_time bigint, resolved_time bigint"
_RATE_WINDOW = SlidingWindow("1 hour", "5 minutes")


def is_create() -> Column:
    """Return whether the event type is exactly ``create``."""
    return F.col("event_type") == "create"


def is_payment() -> Column:
    """Return whether the event type is exactly ``pay``."""
    return F.col("event_type") == "pay"


def match_order_creates(
    events: DataFrame, within: Duration = PAYMENT_TIMEOUT, skip_others: bool = False
) -> DataFrame:
    """Return each create event with the ``next`` event and ``status`` from ``match_next``."""
    return match_next(
        events, EVENTS_BY_ORDER, is_create(), is_payment(), within, skip_others
    )


def to_order_status(status_col: str = "status") -> Column:
    """Map a match status to an order status: ``success``, ``timeout`` or ``interrupted``."""
    return F.when(F.col(status_col) == MATCHED, SUCCESS).otherwise(F.col(status_col))


def build_order_outcomes(
    classified_creates: DataFrame, within: Duration = PAYMENT_TIMEOUT
) -> DataFrame:
    """Build success and timeout outcomes from classified creates, excluding interrupted ones."""
    is_paid = F.col("status") == MATCHED
    deadline = F.col("event_time") + EVENT_TIME.ticks(within)
    return classified_creates.filter(F.col("status") != INTERRUPTED).select(
        F.col("seq").alias("create_seq"),
        "order_id",
        to_order_status().alias("status"),
        F.col("event_time").alias("created_time"),
        F.when(is_paid, F.col("next.event_time"))
        .otherwise(deadline)
        .alias("resolved_time"),
    )


def compute_timeout_rates(
    classified_creates: DataFrame, window: SlidingWindow = _RATE_WINDOW
) -> DataFrame:
    """Count create events by status and compute the timeout rate for each window."""
    status = F.col("status")
    counts = {
        "created_count": F.count("*"),
        "success_count": F.count_if(status == MATCHED),
        "timeout_count": F.count_if(status == TIMEOUT),
        "interrupted_count": F.count_if(status == INTERRUPTED),
    }
    panes = (
        window.place(classified_creates, EVENT_TIME)
        .groupBy(FIRST_END, LAST_END)
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    return sum_over_windows(panes, [], window, *counts).withColumn(
        "timeout_rate", F.col("timeout_count") / F.col("created_count")
    )


def filter_complete_windows(
    rates: DataFrame,
    events: DataFrame,
    window: SlidingWindow = _RATE_WINDOW,
    within: Duration = PAYMENT_TIMEOUT,
) -> DataFrame:
    """Keep the windows fully covered by the event time range, including payment deadlines.

    An order that is still open at the end of the input would otherwise count as a timeout.
    """
    start_ms, end_ms = events.select(
        F.min(EVENT_TIME.millis), F.max(EVENT_TIME.millis)
    ).first()
    timeout_ms = WINDOW_END_TIME.ticks(within)
    return rates.filter(
        F.col(WINDOW_END).between(
            F.lit(start_ms) + window.size_ms, F.lit(end_ms) - timeout_ms
        )
    )


def detect_outages(
    rates: DataFrame,
    window: SlidingWindow = _RATE_WINDOW,
    alert_threshold: float = 0.4,
    recovery_threshold: float = 0.3,
    min_creates: int = 20,
) -> DataFrame:
    """Merge consecutive windows with a high timeout rate into incidents.

    An incident opens when a window with at least ``min_creates`` reaches ``alert_threshold``. It
    closes when the rate falls below the lower ``recovery_threshold``, which prevents flapping.
    """
    rate = F.col("timeout_rate")
    window_end = F.col(WINDOW_END)
    is_alert = (rate >= alert_threshold) & (F.col("created_count") >= min_creates)
    gap_threshold = duration(window.slide) + MILLISECOND
    first_end = F.min(F.when(is_alert, window_end))
    last_end = F.max(window_end)
    return (
        label_runs(
            rates,
            Timeline((), WINDOW_END_TIME),
            rate >= recovery_threshold,
            gap_threshold,
        )
        .groupBy("run")
        .agg(
            first_end.alias("first_end_ms"),
            last_end.alias("last_end_ms"),
            ((last_end - first_end) / window.slide_ms + 1)
            .cast("bigint")
            .alias("window_count"),
            F.max(F.when(is_alert, rate)).alias("peak_timeout_rate"),
        )
        .filter(F.isnotnull("first_end_ms"))
        .drop("run")
    )


def find_unmatched_payments(
    events: DataFrame, within: Duration = PAYMENT_TIMEOUT
) -> DataFrame:
    """Return payments not matched to a create event, each with the first applicable ``reason``."""
    sort_key = F.struct(*EVENTS_BY_ORDER.order)
    ordered = EVENTS_BY_ORDER.arrange(events).with_running(
        last_create=max_before(F.when(is_create(), sort_key)),
        last_payment=max_before(F.when(is_payment(), sort_key)),
        last_event=max_before(sort_key),
    )
    last_create = F.col("last_create")
    reason = (
        F.when(last_create.isNull(), "no_create")
        .when(F.col("last_payment") > last_create, "paid_before")
        .when(
            EVENT_TIME.column - last_create["event_time"] >= EVENT_TIME.ticks(within),
            "too_late",
        )
        .when(F.col("last_event") > last_create, INTERRUPTED)
    )
    return ordered.rows.filter(is_payment() & reason.isNotNull()).select(
        "seq",
        "order_id",
        EVENT_TIME.column.alias("paid_time"),
        last_create["event_time"].alias("created_time"),
        reason.alias("reason"),
    )


def compute_payment_delays(events: DataFrame) -> DataFrame:
    """Return each paid order's first create ``event_time`` and ``delay`` to the next payment."""
    valid_events = EVENTS_BY_ORDER.placeable(events)
    creates = valid_events.filter(is_create())
    first_creates = creates.groupBy("order_id").agg(
        F.min("event_time").alias("event_time")
    )
    payments = valid_events.filter(is_payment()).select(
        "order_id", F.col("event_time").alias("paid")
    )
    return (
        first_creates.join(payments.distinct(), "order_id")
        .filter(F.col("paid") >= F.col("event_time"))
        .groupBy("order_id", "event_time")
        .agg((F.min("paid") - F.col("event_time")).alias("delay"))
    )


def estimate_delay_percentiles(
    delays: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate daily delay percentiles using a mergeable sketch with a rank error of 0.01%."""
    quantiles = F.percentile_approx(
        "delay", [p / 100 for p in percentiles], accuracy=10_000
    )
    percentile_pairs = F.arrays_zip(
        F.lit(list(percentiles)).cast("array<bigint>"), "quantiles"
    )
    exploded_percentiles = F.inline(percentile_pairs).alias(
        "percentile", "delay_seconds"
    )
    return (
        delays.groupBy(EVENT_TIME.date.alias("created_date"))
        .agg(quantiles.alias("quantiles"), F.count("*").alias("paid_orders"))
        .select("created_date", exploded_percentiles, "paid_orders")
    )


@dataclass(frozen=True)
class OutcomeSinks:
    """Separate sinks for successful and timed-out orders.

    Successes go to ``<output>/successes`` and timeouts to ``<output>/timeouts``, or to
    ``<timeouts>/timeouts`` if that folder is given. A sink without a folder prints to the console.
    """

    output: str | None
    timeouts: str | None = None

    def route(self, outcomes: DataFrame) -> Iterator[tuple[Sink, DataFrame]]:
        """Yield each sink with the outcomes that match its status."""
        for status, sink in self._by_status.items():
            yield sink, outcomes.filter(F.col("status") == status)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read and union the success and timeout outputs."""
        successes, timeouts = (
            sink.read(spark, _OUTCOME_SCHEMA) for sink in self._by_status.values()
        )
        return successes.unionByName(timeouts)

    @property
    def _by_status(self) -> dict[str, Sink]:
        sort_cols = ("resolved_time", "create_seq")
        return {
            SUCCESS: Sink(subfolder(self.output, "successes"), sort_cols),
            TIMEOUT: Sink(
                subfolder(self.timeouts or self.output, "timeouts"), sort_cols
            ),
        }


def report_order_outcomes(
    events: DataFrame,
    output: str | None,
    timeout_output: str | None = None,
    within: Duration = PAYMENT_TIMEOUT,
) -> None:
    """Write successes and timeouts to their ``OutcomeSinks``. Reruns overwrite both outputs."""
    with temporary_folder(events.sparkSession, "outcomes") as temp_dir:
        outcomes = materialize(
            build_order_outcomes(match_order_creates(events, within), within), temp_dir
        )
        for sink, df in OutcomeSinks(output, timeout_output).route(outcomes):
            sink.replace(df)


def order_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify uninterrupted create events as paid within 15 minutes or timed out."""
    output = create_scratch_folder(spark, "output")
    report_order_outcomes(ORDERS.load(spark, data_dir), output)
    return OutcomeSinks(output).read(spark)


def order_outcomes_relaxed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an outcome for every create event, allowing other events before the payment."""
    return build_order_outcomes(
        match_order_creates(ORDERS.load(spark, data_dir), skip_others=True)
    )


def order_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and next event of every create event, including interrupted ones."""
    return match_order_creates(ORDERS.load(spark, data_dir)).select(
        F.col("seq").alias("create_seq"),
        "order_id",
        F.col("event_time").alias("created_time"),
        "status",
        F.col("next.seq").alias("next_seq"),
        F.col("next.event_type").alias("next_type"),
        F.col("next.event_time").alias("next_time"),
    )


def order_timeout_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order timeout rate per one-hour sliding window to reveal payment outages."""
    return compute_timeout_rates(match_order_creates(ORDERS.load(spark, data_dir)))


def payment_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages that start at an hourly timeout rate of 40% and end below 30%."""
    rates = filter_complete_windows(
        order_timeout_rate(spark, data_dir), ORDERS.load(spark, data_dir)
    )
    return detect_outages(materialize(rates))


def unmatched_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments that the timeout job does not match to an order and may need a refund."""
    return find_unmatched_payments(ORDERS.load(spark, data_dir))


def approx_payment_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily p50, p90 and p99 delay from order creation to payment."""
    return estimate_delay_percentiles(
        compute_payment_delays(ORDERS.load(spark, data_dir))
    )
