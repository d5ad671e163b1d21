"""Streaming job entry points that monitor a directory for new files.

Each returns its streaming queries keyed by name. To use another source, such as a message queue,
pass its streaming DataFrame to the underlying function in ``clicktide.streaming``.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import SparkSession

from clicktide.functions.time import Duration
from clicktide.operators.windows import SlidingWindow
from clicktide.plans.lateness import LOG_DELAY, NO_DELAY
from clicktide.plans.logins import (
    PASSWORD_GUESSING_INTERVAL,
    LOGIN_FAILURE_INTERVAL,
    MIN_FAILURES,
)
from clicktide.plans.orders import PAYMENT_TIMEOUT
from clicktide.plans.reports import HOT_ITEMS, HOT_URLS
from clicktide.sources.feeds import BEHAVIORS, LOGINS, ORDERS, REQUESTS
from clicktide.sources.lines import ACCESS_LOG, BEHAVIOR_CSV
from clicktide.streaming import (
    behaviors,
    dashboard,
    ingest,
    leaderboards,
    logins,
    orders,
    serving,
)
from clicktide.streaming.runs import Queries, StreamRun


def hot_items(
    spark: SparkSession,
    run: StreamRun,
    input_path: str,
    output: str | None = None,
    top: int = HOT_ITEMS.top,
    window: Duration = HOT_ITEMS.window.size,
    slide: Duration = HOT_ITEMS.window.slide,
    delay: Duration = NO_DELAY,
    rejected: str | None = None,
) -> Queries:
    """Publish a text leaderboard of the most viewed items whenever a window closes."""
    leaderboard = replace(HOT_ITEMS, top=top, window=SlidingWindow(window, slide))
    lines = run.follow(spark, BEHAVIOR_CSV.raw, input_path, "text")
    return leaderboards.follow_reports(leaderboard, lines, output, run, delay, rejected)


def hot_urls(
    spark: SparkSession,
    run: StreamRun,
    input_path: str,
    output: str | None = None,
    top: int = HOT_URLS.top,
    window: Duration = HOT_URLS.window.size,
    slide: Duration = HOT_URLS.window.slide,
    delay: Duration = LOG_DELAY,
    rejected: str | None = None,
) -> Queries:
    """Publish a text leaderboard of the most requested URLs whenever a window closes."""
    leaderboard = replace(HOT_URLS, top=top, window=SlidingWindow(window, slide))
    lines = run.follow(spark, ACCESS_LOG.raw, input_path, "text")
    return leaderboards.follow_reports(leaderboard, lines, output, run, delay, rejected)


def login_bursts(
    spark: SparkSession,
    run: StreamRun,
    input_path: str,
    output: str | None = None,
    within: Duration = LOGIN_FAILURE_INTERVAL,
    min_failures: int = MIN_FAILURES,
    delay: Duration = NO_DELAY,
    file_format: str = "parquet",
) -> Queries:
    """Alert on the first failure of each burst of failed logins."""
    events = run.follow(spark, LOGINS, input_path, file_format)
    return logins.watch_failure_bursts(events, output, run, within, min_failures, delay)


def consecutive_fails(
    spark: SparkSession,
    run: StreamRun,
    input_path: str,
    output: str | None = None,
    within: Duration = LOGIN_FAILURE_INTERVAL,
    delay: Duration = NO_DELAY,
    file_format: str = "parquet",
) -> Queries:
    """Alert on each failed login that directly follows another failure."""
    events = run.follow(spark, LOGINS, input_path, file_format)
    return logins.watch_consecutive_failures(events, output, run, within, delay)


def order_timeouts(
    spark: SparkSession,
    run: StreamRun,
    input_path: str,
    output: str | None = None,
    timeouts: str | None = None,
    within: Duration = PAYMENT_TIMEOUT,
    delay: Duration = NO_DELAY,
    file_format: str = "parquet",
) -> Queries:
    """Write orders paid on time and timed-out orders to separate outputs."""
    events = run.follow(spark, ORDERS, input_path, file_format)
    return orders.watch_orders(events, output, run, timeouts, within, delay)


def publish_item_leaderboards(
    spark: SparkSession,
    run: StreamRun,
    input_path: str,
    output: str | None = None,
    delay: Duration = NO_DELAY,
) -> Queries:
    """Publish item leaderboard rows from typed behaviour events."""
    events = run.follow(spark, BEHAVIORS, input_path)
    return leaderboards.follow_leaderboards(HOT_ITEMS, events, output, run, delay)


def publish_url_leaderboards(
    spark: SparkSession,
    run: StreamRun,
    input_path: str,
    output: str | None = None,
    delay: Duration = LOG_DELAY,
) -> Queries:
    """Publish URL leaderboard rows from typed requests."""
    requests = run.follow(spark, REQUESTS, input_path)
    return leaderboards.follow_leaderboards(HOT_URLS, requests, output, run, delay)


def guessed_passwords(
    spark: SparkSession,
    run: StreamRun,
    input_path: str,
    output: str | None = None,
    within: Duration = PASSWORD_GUESSING_INTERVAL,
    delay: Duration = NO_DELAY,
) -> Queries:
    """Alert on each successful login that directly follows two failures."""
    events = run.follow(spark, LOGINS, input_path)
    return logins.watch_guessed_passwords(events, output, run, within, delay)


def alert_addresses(
    spark: SparkSession,
    run: StreamRun,
    input_path: str,
    output: str | None = None,
    delay: Duration = NO_DELAY,
) -> Queries:
    """Rank the source IP addresses of login alerts over a one-hour sliding window."""
    events = run.follow(spark, LOGINS, input_path)
    return logins.watch_alert_addresses(events, output, run, delay=delay)


def purchases_after_alerts(
    spark: SparkSession,
    run: StreamRun,
    login_path: str,
    behavior_path: str,
    output: str | None = None,
    delay: Duration = NO_DELAY,
) -> Queries:
    """Flag purchases made within a day of a login alert on the same account."""
    streams = run.follow(spark, LOGINS, login_path), run.follow(
        spark, BEHAVIORS, behavior_path
    )
    return logins.watch_purchases_after_alerts(*streams, output, run, delay=delay)


def cart_timeouts(
    spark: SparkSession,
    run: StreamRun,
    input_path: str,
    output: str | None = None,
    within: Duration = PAYMENT_TIMEOUT,
    delay: Duration = NO_DELAY,
) -> Queries:
    """Report items added to a cart but not purchased before the timeout."""
    events = run.follow(spark, BEHAVIORS, input_path)
    return orders.watch_carts(events, output, run, within, delay)


def dedup_behaviors(
    spark: SparkSession,
    run: StreamRun,
    input_path: str,
    output: str,
    delay: Duration = behaviors.DEDUPLICATION_DELAY,
) -> Queries:
    """Deduplicate behaviour records and append them to the output table."""
    events = run.follow(spark, BEHAVIORS, input_path)
    return behaviors.follow_distinct_behaviors(events, output, run, delay)


def sessions(
    spark: SparkSession,
    run: StreamRun,
    input_path: str,
    output: str,
    delay: Duration = NO_DELAY,
) -> Queries:
    """Sessionize behaviour events with a 30-minute inactivity gap."""
    events = run.follow(spark, BEHAVIORS, input_path)
    return behaviors.follow_sessions(events, output, run, delay=delay)


def audience(
    spark: SparkSession,
    run: StreamRun,
    input_path: str,
    output: str,
    delay: Duration = NO_DELAY,
) -> Queries:
    """Publish view counts and approximate unique viewers over a one-hour sliding window."""
    events = run.follow(spark, BEHAVIORS, input_path)
    return behaviors.follow_audience(events, output, run, delay=delay)


def item_dashboard(
    spark: SparkSession,
    run: StreamRun,
    input_path: str,
    output: str | None = None,
    top: int = HOT_ITEMS.top,
    delay: Duration = NO_DELAY,
) -> Queries:
    """Publish provisional item leaderboards for the windows that are still open."""
    events = run.follow(spark, BEHAVIORS, input_path)
    return dashboard.serve_dashboard(events, output, run, top, delay=delay)


def url_counts(
    spark: SparkSession,
    run: StreamRun,
    input_path: str,
    output: str,
    delay: Duration = LOG_DELAY,
) -> Queries:
    """Append request counts per URL as each one-minute sliding window closes."""
    requests = run.follow(spark, REQUESTS, input_path)
    return leaderboards.follow_url_counts(requests, output, run, delay=delay)


def serve_url_counts(
    spark: SparkSession, run: StreamRun, input_path: str, output: str
) -> Queries:
    """Maintain a table of request counts per URL and minute, including late-arriving requests."""
    return serving.serve_url_counts(
        run.follow(spark, REQUESTS, input_path), output, run
    )


def serve_order_status(
    spark: SparkSession, run: StreamRun, input_path: str, output: str
) -> Queries:
    """Maintain a table of the latest event and payment status for each order."""
    return serving.serve_order_status(
        run.follow(spark, ORDERS, input_path), output, run
    )


def ingest_lines(
    spark: SparkSession,
    run: StreamRun,
    behavior_path: str,
    access_path: str,
    output: str,
) -> Queries:
    """Ingest new behaviour CSV and access log files into typed tables."""
    behavior_lines = run.follow(spark, BEHAVIOR_CSV.raw, behavior_path, "text")
    access_lines = run.follow(spark, ACCESS_LOG.raw, access_path, "text")
    return ingest.follow_text_feeds(behavior_lines, access_lines, output, run)
