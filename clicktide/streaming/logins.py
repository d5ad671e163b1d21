"""Streaming detection of suspicious login activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.time import Duration
from clicktide.operators.lookback import count_recent
from clicktide.operators.windows import SlidingWindow
from clicktide.plans.items import is_behavior
from clicktide.plans.lateness import NO_DELAY
from clicktide.plans.logins import (
    BURST_SCHEMA,
    PASSWORD_GUESSING_INTERVAL,
    LOGIN_FAILURE_INTERVAL,
    LOGINS_BY_USER,
    MIN_FAILURES,
    PAIR_SCHEMA,
    alert_sink,
    matches_to_alerts,
    is_failure,
    password_guessing_pattern,
    consecutive_failures_pattern,
)
from clicktide.sources.feeds import BEHAVIORS, EVENT_TIME, LOGINS
from clicktide.sources.folders import cached
from clicktide.sources.sinks import Sink, subfolder
from clicktide.streaming.leaderboards import leaderboard_sink
from clicktide.streaming.ordering import EventTimeSlice, process_in_time_order
from clicktide.streaming.patterns import (
    find_matches_ending_in,
    stream_bursts,
    stream_match_sequence,
)
from clicktide.streaming.replay import FeedHistory, replay
from clicktide.streaming.runs import Queries, StreamRun
from clicktide.streaming.windows import rank_completed_windows, max_event_time_before

_ADDRESS_WINDOW = SlidingWindow("1 hour", "5 minutes")


def watch_failure_bursts(
    logins: DataFrame,
    output: str | None,
    run: StreamRun,
    within: Duration = LOGIN_FAILURE_INTERVAL,
    min_failures: int = MIN_FAILURES,
    delay: Duration = NO_DELAY,
) -> Queries:
    """Emit the first failure of each burst once the watermark passes its deadline."""
    write_alerts = alert_sink(output).add
    writer = stream_bursts(
        logins,
        LOGINS_BY_USER,
        is_failure(),
        within,
        delay,
        run,
        write_alerts,
        min_failures,
        "fail_count",
    )
    return run.start(logins.sparkSession, alerts=writer)


def watch_consecutive_failures(
    logins: DataFrame,
    output: str | None,
    run: StreamRun,
    within: Duration = LOGIN_FAILURE_INTERVAL,
    delay: Duration = NO_DELAY,
) -> Queries:
    """Emit an alert for each failed login that directly follows another by the same user."""
    return _start_sequence_alerts(
        consecutive_failures_pattern(), logins, output, run, within, delay
    )


def watch_guessed_passwords(
    logins: DataFrame,
    output: str | None,
    run: StreamRun,
    within: Duration = PASSWORD_GUESSING_INTERVAL,
    delay: Duration = NO_DELAY,
) -> Queries:
    """Emit an alert when a successful login directly follows two failures by the same user."""
    return _start_sequence_alerts(
        password_guessing_pattern(), logins, output, run, within, delay
    )


def _start_sequence_alerts(
    steps: list[Column],
    logins: DataFrame,
    output: str | None,
    run: StreamRun,
    within: Duration,
    delay: Duration,
) -> Queries:
    def write_alerts(matches: DataFrame, batch_id: int) -> None:
        alert_sink(output).add(matches_to_alerts(matches), batch_id)

    writer = stream_match_sequence(
        logins, LOGINS_BY_USER, steps, within, delay, run, write_alerts
    )
    return run.start(logins.sparkSession, alerts=writer)


def watch_alert_addresses(
    logins: DataFrame,
    output: str | None,
    run: StreamRun,
    top: int = 5,
    window: SlidingWindow = _ADDRESS_WINDOW,
    within: Duration = LOGIN_FAILURE_INTERVAL,
    delay: Duration = NO_DELAY,
) -> Queries:
    """Emit the IP addresses with the most consecutive-failure alerts, once per window."""

    def process_slice(time_slice: EventTimeSlice) -> None:
        alerts = find_matches_ending_in(
            time_slice,
            time_slice.events,
            LOGINS_BY_USER,
            consecutive_failures_pattern(),
            within,
        )
        alert_counts = _count_alerts(alerts.filter(F.isnotnull("ip")), "ip")
        leaderboards = rank_completed_windows(
            time_slice, alert_counts, "ip", EVENT_TIME, window, top, "alert_count"
        )
        leaderboard_sink(output).add(leaderboards, time_slice.batch_id)

    window_close_times = F.sequence(
        max_event_time_before(window.first_end(EVENT_TIME.millis), EVENT_TIME),
        max_event_time_before(window.last_end(EVENT_TIME.millis), EVENT_TIME),
        F.lit(EVENT_TIME.ticks(window.slide)),
    )
    deadlines = F.when(is_failure(), window_close_times)
    writer = process_in_time_order(
        [logins], LOGINS_BY_USER, delay, run, process_slice, deadlines
    )
    return run.start(logins.sparkSession, leaderboards=writer)


def watch_purchases_after_alerts(
    logins: DataFrame,
    behaviors: DataFrame,
    output: str | None,
    run: StreamRun,
    horizon: Duration = "1 day",
    within: Duration = LOGIN_FAILURE_INTERVAL,
    delay: Duration = NO_DELAY,
) -> Queries:
    """Flag purchases made less than ``horizon`` after a consecutive-failure alert on the account.

    If either stream runs ahead, its rows are buffered in state until the other catches up, even
    across restarts. A running count avoids the fan-out of a stream-stream join, which would pair
    every purchase on a high-volume account with each of its alerts.
    """

    def process_slice(time_slice: EventTimeSlice) -> None:
        is_purchase = F.isnotnull("item_id")
        new_logins = time_slice.events.filter(~is_purchase)
        new_alerts = find_matches_ending_in(
            time_slice,
            new_logins,
            LOGINS_BY_USER,
            consecutive_failures_pattern(),
            within,
        )
        all_alerts = time_slice.carryover.with_carried(
            "alerts", _count_alerts(new_alerts, "user_id")
        )
        is_active = time_slice.is_ahead(EVENT_TIME.column + EVENT_TIME.ticks(horizon))
        alerts = time_slice.carryover.carry("alerts", all_alerts.filter(is_active))
        purchases = time_slice.events.filter(is_purchase).select(
            "user_id", "item_id", "event_time"
        )
        # The running count makes up to four passes; caching avoids rescanning the slice's logins.
        with cached(purchases):
            counted = count_recent(
                purchases, alerts, "user_id", EVENT_TIME, "alert_count", horizon
            )
            flagged = counted.filter(F.col("recent_count") > 0).toDF(
                "user_id", "item_id", "buy_time", "alert_count", "last_alert_time"
            )
            _purchase_sink(output).add(flagged, time_slice.batch_id)

    buyer = F.when(is_behavior("buy") & F.isnotnull("item_id"), F.col("user_id"))
    streams = [
        logins.drop("ip"),
        behaviors.select(buyer.alias("user_id"), "item_id", "event_time"),
    ]
    writer = process_in_time_order(streams, LOGINS_BY_USER, delay, run, process_slice)
    return run.start(logins.sparkSession, purchases=writer)


def _count_alerts(alerts: DataFrame, key_col: str) -> DataFrame:
    return alerts.groupBy(key_col, "event_time").agg(F.count("*").alias("alert_count"))


def _purchase_sink(output: str | None) -> Sink:
    return Sink(
        subfolder(output, "purchases"), order=["buy_time", "user_id", "item_id"]
    )


def _login_history(spark: SparkSession, data_dir: str) -> FeedHistory:
    return FeedHistory.in_time_order(LOGINS, spark, data_dir)


def stream_login_fail_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay logins and return the failure-burst alerts."""
    output = replay(watch_failure_bursts, _login_history(spark, data_dir))
    return alert_sink(output).read(spark, BURST_SCHEMA)


def stream_consecutive_login_fails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay logins and return the consecutive-failure alerts."""
    output = replay(watch_consecutive_failures, _login_history(spark, data_dir))
    return alert_sink(output).read(spark, PAIR_SCHEMA)


def stream_success_after_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay logins and flag password guessing: two failures, then a success, in under 10 s."""
    output = replay(watch_guessed_passwords, _login_history(spark, data_dir))
    alerts = alert_sink(output).read(
        spark, f"{LOGINS.schema}, first_seq bigint, first_time bigint"
    )
    return alerts.drop("event_type")


def stream_top_alert_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay logins and return the top five IP addresses by alert count per sliding hour."""
    output = replay(watch_alert_addresses, _login_history(spark, data_dir))
    schema = "window_end_ms bigint, rank bigint, ip string, alert_count bigint"
    return leaderboard_sink(output).read(spark, schema)


def stream_buys_after_login_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay login and behaviour events and return purchases within a day after a login alert."""
    behaviors = FeedHistory.in_time_order(BEHAVIORS, spark, data_dir)
    output = replay(
        watch_purchases_after_alerts, _login_history(spark, data_dir), behaviors
    )
    schema = (
        "user_id bigint, item_id bigint, buy_time bigint, alert_count bigint, "
        "last_alert_time bigint"
    )
    return _purchase_sink(output).read(spark, schema)
