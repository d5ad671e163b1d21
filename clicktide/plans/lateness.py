"""Late data analysis: simulate streaming results and compare them with complete batch results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.time import Duration
from clicktide.operators.arrival import (
    LAG,
    first_open_end,
    assign_open_windows,
    with_lag,
)
from clicktide.operators.ranking import top_n_of_panes
from clicktide.operators.running import next_value
from clicktide.operators.sequences import match_status
from clicktide.operators.windows import SlidingWindow, count_panes
from clicktide.plans.items import ITEM_WINDOW, TOP_ITEMS, filter_page_views
from clicktide.plans.logins import detect_consecutive_failures
from clicktide.plans.orders import (
    EVENTS_BY_ORDER,
    PAYMENT_TIMEOUT,
    is_create,
    is_payment,
    to_order_status,
)
from clicktide.plans.urls import TOP_URLS, URL_WINDOW, filter_valid_requests
from clicktide.sources.feeds import (
    BEHAVIORS,
    EVENT_MS,
    EVENT_TIME,
    LOGINS,
    ORDERS,
    REQUESTS,
    stored_row_id,
)
from clicktide.sources.folders import materialize, create_scratch_folder
from clicktide.sources.sinks import Sink

# Default watermark delays of the streaming jobs: one second for the access log, zero elsewhere.
NO_DELAY = "0 seconds"
LOG_DELAY = "1 second"

_LATE_SCHEMA = (
    "seq bigint, url string, event_ms bigint, lag_ms bigint, missed_windows bigint"
)


def find_late_requests(
    requests: DataFrame, window: SlidingWindow = URL_WINDOW, delay: Duration = LOG_DELAY
) -> DataFrame:
    """Return requests that arrived after any of their windows closed, with the number missed."""
    late_events = filter_valid_requests(with_lag(requests, EVENT_MS)).filter(
        F.col(LAG) > EVENT_MS.ticks(delay)
    )
    closed_window_ends = F.filter(
        window.ends(), lambda end: end < first_open_end(EVENT_MS, window, delay)
    )
    return (
        window.place(late_events, EVENT_MS)
        .withColumn("missed_windows", F.size(closed_window_ends).cast("bigint"))
        .select("seq", "url", "event_ms", LAG, "missed_windows")
        .filter(F.col("missed_windows") > 0)
    )


def find_misclassified_orders(
    events: DataFrame, within: Duration = PAYMENT_TIMEOUT
) -> DataFrame:
    """Return the create events whose status changes when out-of-order events are dropped."""
    is_on_time = F.col(LAG) == 0
    event_fields = F.struct("event_time", is_payment().alias("pays"))
    with_next_event = EVENTS_BY_ORDER.arrange(
        materialize(with_lag(events, EVENT_TIME))
    ).with_running(
        true_next=next_value(event_fields),
        live_next=next_value(event_fields, among=is_on_time),
    )
    classified_creates = with_next_event.rows.filter(is_create()).withColumns(
        {
            f"{prefix}_status": match_status(
                EVENT_TIME,
                F.col(f"{prefix}_next.event_time"),
                F.col(f"{prefix}_next.pays"),
                within,
            )
            for prefix in ("live", "true")
        }
    )
    return classified_creates.select(
        F.col("seq").alias("create_seq"),
        "order_id",
        F.col("event_time").alias("created_time"),
        F.when(is_on_time, to_order_status("live_status"))
        .otherwise("dropped")
        .alias("live_status"),
        to_order_status("true_status").alias("true_status"),
    ).filter(F.col("live_status") != F.col("true_status"))


def hot_items_as_arrived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the item leaderboards of a streaming job with no watermark delay."""
    behaviors = BEHAVIORS.load(spark, data_dir).withColumn("row_id", stored_row_id())
    views = filter_page_views(
        with_lag(behaviors, EVENT_TIME, arrival=("seq", "row_id"))
    )
    windowed = assign_open_windows(views, EVENT_TIME, ITEM_WINDOW, NO_DELAY)
    panes = count_panes(windowed, ["item_id"], "view_count")
    return top_n_of_panes(panes, "item_id", ITEM_WINDOW, TOP_ITEMS, "view_count")


def hot_urls_as_arrived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the URL leaderboards of a streaming job with a one-second watermark delay."""
    requests = filter_valid_requests(with_lag(REQUESTS.load(spark, data_dir), EVENT_MS))
    windowed = assign_open_windows(requests, EVENT_MS, URL_WINDOW, LOG_DELAY)
    panes = count_panes(windowed, ["url"], "request_count")
    return top_n_of_panes(panes, "url", URL_WINDOW, TOP_URLS, "request_count")


def late_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests that miss windows in the streaming URL job, saved for later correction."""
    side_output = Sink(f"{create_scratch_folder(spark, 'output')}/late_requests")
    side_output.replace(find_late_requests(REQUESTS.load(spark, data_dir)))
    return side_output.read(spark, _LATE_SCHEMA)


def consecutive_login_fails_as_arrived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate streaming consecutive-failure alerts by dropping late logins before matching."""
    logins_with_lag = with_lag(LOGINS.load(spark, data_dir), EVENT_TIME)
    on_time = materialize(logins_with_lag.filter(F.col(LAG) == 0).drop(LAG))
    return detect_consecutive_failures(on_time).select(
        "seq", "user_id", "ip", "event_time", "first_seq"
    )


def order_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that a streaming job misclassifies, such as timeouts that were paid in time."""
    return find_misclassified_orders(ORDERS.load(spark, data_dir))
