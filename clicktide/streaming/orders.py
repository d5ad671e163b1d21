"""Streaming payment timeout detection for orders and shopping carts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.time import Duration
from clicktide.operators.sequences import TIMEOUT, Timeline
from clicktide.plans.items import is_behavior
from clicktide.plans.lateness import NO_DELAY
from clicktide.plans.orders import (
    EVENTS_BY_ORDER,
    PAYMENT_TIMEOUT,
    OutcomeSinks,
    is_create,
    is_payment,
    build_order_outcomes,
)
from clicktide.sources.feeds import BEHAVIORS, EVENT_TIME, ORDERS
from clicktide.sources.sinks import Sink, subfolder
from clicktide.streaming.patterns import stream_match_next
from clicktide.streaming.replay import FeedHistory, replay
from clicktide.streaming.runs import Queries, StreamRun

# Break ties on is_buy so a purchase in the same second sorts after the cart event and matches it.
_STEPS_BY_CART = Timeline(("user_id", "item_id"), EVENT_TIME, ("is_buy",))


def watch_orders(
    events: DataFrame,
    output: str | None,
    run: StreamRun,
    timeouts: str | None = None,
    within: Duration = PAYMENT_TIMEOUT,
    delay: Duration = NO_DELAY,
) -> Queries:
    """Emit an order's outcome when it is paid, or when the watermark passes its deadline."""

    def write_outcomes(results: DataFrame, batch_id: int) -> None:
        for sink, rows in OutcomeSinks(output, timeouts).route(
            build_order_outcomes(results, within)
        ):
            sink.add(rows, batch_id)

    writer = stream_match_next(
        events,
        EVENTS_BY_ORDER,
        is_create(),
        is_payment(),
        within,
        delay,
        run,
        write_outcomes,
    )
    return run.start(events.sparkSession, outcomes=writer)


def watch_carts(
    behaviors: DataFrame,
    output: str | None,
    run: StreamRun,
    within: Duration = PAYMENT_TIMEOUT,
    delay: Duration = NO_DELAY,
) -> Queries:
    """Emit a timeout for each item that a user added to a cart and did not buy in time."""

    def write_timeouts(results: DataFrame, batch_id: int) -> None:
        abandoned = results.filter(F.col("status") == TIMEOUT).select(
            "user_id",
            "item_id",
            EVENT_TIME.column.alias("cart_time"),
            (EVENT_TIME.column + EVENT_TIME.ticks(within)).alias("timeout_time"),
        )
        _cart_sink(output).add(abandoned, batch_id)

    events = behaviors.select(
        F.when(is_behavior("cart") | is_behavior("buy"), F.col("user_id")).alias(
            "user_id"
        ),
        "item_id",
        "event_time",
        is_behavior("buy").alias("is_buy"),
    )
    is_buy = F.col("is_buy")
    writer = stream_match_next(
        events,
        _STEPS_BY_CART,
        ~is_buy,
        is_buy,
        within,
        delay,
        run,
        write_timeouts,
        skip_others=True,
    )
    return run.start(behaviors.sparkSession, timeouts=writer)


def _cart_sink(output: str | None) -> Sink:
    return Sink(
        subfolder(output, "timeouts"), order=["cart_time", "user_id", "item_id"]
    )


def stream_order_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay order events and return the successful payments and timeouts."""
    output = replay(watch_orders, FeedHistory.in_time_order(ORDERS, spark, data_dir))
    return OutcomeSinks(output).read(spark)


def stream_cart_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay behaviour events and return the cart items not purchased within 15 minutes."""
    output = replay(watch_carts, FeedHistory.in_time_order(BEHAVIORS, spark, data_dir))
    schema = "user_id bigint, item_id bigint, cart_time bigint, timeout_time bigint"
    return _cart_sink(output).read(spark, schema)
