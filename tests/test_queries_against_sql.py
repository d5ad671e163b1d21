"""Compare every exact query with its reference SQL in DuckDB."""

import inspect
from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql import functions as F

from clicktide.plans import (
    events,
    events_sql,
    incremental,
    ingest,
    ingest_sql,
    items,
    items_sql,
    lateness,
    lateness_sql,
    logins,
    logins_sql,
    orders,
    orders_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    shoppers,
    shoppers_sql,
    urls,
    urls_sql,
)
from clicktide.sources.feeds import BEHAVIORS, EVENT_MS, EVENT_TIME
from clicktide.streaming import behaviors as live_behaviors
from clicktide.streaming import ingest as live_ingest
from clicktide.streaming import leaderboards as live_leaderboards
from clicktide.streaming import logins as live_logins
from clicktide.streaming import orders as live_orders
from clicktide.streaming import results_sql
from clicktide.streaming import serving as live_serving
from clicktide.streaming.replay import replay
from tests.support import assert_matches_sql

EXHAUSTIVE = pytest.mark.exhaustive
MAX_ARRIVAL_LAG = "2 hours"

REFERENCE_SQL = {
    events.events_top_users: events_sql.EVENTS_TOP_USERS,
    events.events_next_match: events_sql.EVENTS_NEXT_MATCH,
    events.events_error_bursts: events_sql.EVENTS_ERROR_BURSTS,
    incremental.hot_items_incremental_merge: items_sql.HOT_ITEMS,
    incremental.login_alerts_incremental_merge: logins_sql.LOGIN_ALERT_TABLE,
    incremental.hot_urls_backfill: reports_sql.DATED_HOT_URLS_FROM_LOG,
    ingest.ingest_behavior_csv: ingest_sql.BEHAVIOR_RECORDS,
    ingest.ingest_access_log: ingest_sql.REQUEST_RECORDS,
    ingest.quarantine_rejected_lines: ingest_sql.REJECTED_LINES,
    items.item_window_counts: items_sql.ITEM_WINDOW_COUNTS,
    items.hot_items: items_sql.HOT_ITEMS,
    items.hot_items_trailing_day: items_sql.HOT_ITEMS_TRAILING_DAY,
    items.hot_items_per_category: items_sql.HOT_ITEMS_PER_CATEGORY,
    items.hot_item_rank_changes: items_sql.HOT_ITEM_RANK_CHANGES,
    items.hot_item_streaks: items_sql.HOT_ITEM_STREAKS,
    items.rising_items: items_sql.RISING_ITEMS,
    items.hot_item_conversion: items_sql.HOT_ITEM_CONVERSION,
    items.purchase_funnel: items_sql.PURCHASE_FUNNEL,
    lateness.hot_items_as_arrived: lateness_sql.HOT_ITEMS_AS_ARRIVED,
    lateness.hot_urls_as_arrived: lateness_sql.HOT_URLS_AS_ARRIVED,
    lateness.late_requests: lateness_sql.LATE_REQUESTS,
    lateness.consecutive_login_fails_as_arrived: lateness_sql.CONSECUTIVE_LOGIN_FAILS_AS_ARRIVED,
    lateness.order_late_corrections: lateness_sql.ORDER_LATE_CORRECTIONS,
    logins.login_fail_bursts: logins_sql.LOGIN_FAIL_BURSTS,
    logins.consecutive_login_fails: logins_sql.CONSECUTIVE_LOGIN_FAILS,
    logins.login_fail_whole_input: logins_sql.LOGIN_FAIL_WHOLE_INPUT,
    logins.login_fail_runs: logins_sql.LOGIN_FAIL_RUNS,
    logins.ip_fail_bursts: logins_sql.IP_FAIL_BURSTS,
    logins.login_detector_comparison: logins_sql.LOGIN_DETECTOR_COMPARISON,
    logins.login_alerts_throttled: logins_sql.LOGIN_ALERTS_THROTTLED,
    logins.alert_ip_web_activity: logins_sql.ALERT_IP_WEB_ACTIVITY,
    orders.order_outcomes: orders_sql.ORDER_OUTCOMES,
    orders.order_match_audit: orders_sql.ORDER_MATCH_AUDIT,
    orders.order_outcomes_relaxed: orders_sql.ORDER_OUTCOMES_RELAXED,
    orders.order_timeout_rate: orders_sql.ORDER_TIMEOUT_RATE,
    orders.payment_outages: orders_sql.PAYMENT_OUTAGES,
    orders.unmatched_payments: orders_sql.UNMATCHED_PAYMENTS,
    quality.feed_quality_report: quality_sql.FEED_QUALITY_REPORT,
    quality.feed_disorder_profile: quality_sql.FEED_DISORDER_PROFILE,
    reports.hot_items_report: reports_sql.HOT_ITEMS_REPORT,
    reports.hot_urls_report: reports_sql.HOT_URLS_REPORT,
    shoppers.items_bought_together: shoppers_sql.ITEMS_BOUGHT_TOGETHER,
    shoppers.user_retention_cohorts: shoppers_sql.USER_RETENTION_COHORTS,
    urls.url_window_counts: urls_sql.URL_WINDOW_COUNTS,
    urls.hot_urls: urls_sql.HOT_URLS,
    urls.hot_paths_by_clients: urls_sql.HOT_PATHS_BY_CLIENTS,
    urls.url_traffic_spikes: urls_sql.URL_TRAFFIC_SPIKES,
    live_behaviors.stream_dedup_behaviors: results_sql.DISTINCT_BEHAVIORS,
    live_behaviors.stream_user_sessions: results_sql.USER_SESSIONS,
    live_ingest.stream_ingest_lines: results_sql.LINES_BY_HOUR,
    live_leaderboards.stream_hot_items: items_sql.HOT_ITEMS,
    live_leaderboards.stream_hot_urls: urls_sql.HOT_URLS,
    live_leaderboards.stream_hot_items_report: reports_sql.HOT_ITEMS_REPORT,
    live_leaderboards.stream_hot_urls_report: reports_sql.HOT_URLS_REPORT,
    live_logins.stream_login_fail_bursts: logins_sql.LOGIN_FAIL_BURSTS,
    live_logins.stream_consecutive_login_fails: logins_sql.CONSECUTIVE_LOGIN_FAILS,
    live_logins.stream_success_after_failures: results_sql.SUCCESS_AFTER_FAILURES,
    live_logins.stream_top_alert_ips: results_sql.TOP_ALERT_IPS,
    live_logins.stream_buys_after_login_alert: results_sql.BUYS_AFTER_LOGIN_ALERT,
    live_orders.stream_order_outcomes: orders_sql.ORDER_OUTCOMES,
    live_orders.stream_cart_timeouts: results_sql.CART_TIMEOUTS,
    live_serving.stream_url_counts_upsert: urls_sql.URL_MINUTE_COUNTS,
    live_serving.stream_order_status_upsert: results_sql.ORDER_STATUS,
}

STREAMING_QUERIES = [
    query for query in REFERENCE_SQL if query.__name__.startswith("stream_")
]
MAIN_JOBS = [
    reports.hot_items_report,
    reports.hot_urls_report,
    logins.login_fail_bursts,
    logins.consecutive_login_fails,
    orders.order_outcomes,
]


def parametrize_queries(always):
    """Parametrize over all queries; those not in ``always`` run only with ``-m exhaustive``."""
    cases = [
        pytest.param(
            query, id=query.__name__, marks=[] if query in always else EXHAUSTIVE
        )
        for query in REFERENCE_SQL
    ]
    return pytest.mark.parametrize("query", cases)


@parametrize_queries(always=REFERENCE_SQL.keys() - STREAMING_QUERIES)
def test_matches_sql_on_edge_case_data(spark, awkward_data, query):
    assert (
        assert_matches_sql(
            query(spark, awkward_data), REFERENCE_SQL[query], awkward_data
        )
        > 0
    )


@parametrize_queries(always=MAIN_JOBS)
def test_matches_sql_on_sample_data(spark, medium_data, query):
    assert (
        assert_matches_sql(query(spark, medium_data), REFERENCE_SQL[query], medium_data)
        > 0
    )


@parametrize_queries(always=MAIN_JOBS)
def test_matches_sql_on_empty_feeds(spark, empty_data, query):
    assert_matches_sql(query(spark, empty_data), REFERENCE_SQL[query], empty_data)


def test_items_bought_together_matches_sql_with_chunked_baskets(spark, medium_data):
    item_pairs_df = shoppers.find_items_bought_together(
        BEHAVIORS.load(spark, medium_data), part_items=2
    )
    assert (
        assert_matches_sql(
            item_pairs_df, shoppers_sql.ITEMS_BOUGHT_TOGETHER, medium_data
        )
        > 0
    )


def replay_with_disorder(job, *histories, loads=None):
    """Replay in four batches; if the job accepts a delay, reorder rows within that delay."""
    if "delay" in inspect.signature(job).parameters:
        job = partial(job, delay=MAX_ARRIVAL_LAG)
        histories = [
            replace(h, position=h.position + simulated_arrival_lag(h))
            for h in histories
        ]
    return replay(job, *histories, loads=4)


def simulated_arrival_lag(history):
    event_time = EVENT_MS if history.feed.name.startswith("access") else EVENT_TIME
    return F.pmod(
        F.xxhash64(*history.feed.columns), F.lit(event_time.ticks(MAX_ARRIVAL_LAG))
    )


@pytest.mark.parametrize("query", STREAMING_QUERIES)
def test_streaming_matches_sql_with_out_of_order_events(
    spark, awkward_data, monkeypatch, query
):
    monkeypatch.setattr(inspect.getmodule(query), "replay", replay_with_disorder)
    assert (
        assert_matches_sql(
            query(spark, awkward_data), REFERENCE_SQL[query], awkward_data
        )
        > 0
    )
