"""URL leaderboards and other web traffic analytics."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktide.functions.text import extract_url_path
from clicktide.functions.time import Duration
from clicktide.operators.graphs import page_rank
from clicktide.operators.ranking import sliding_top_n, top_n_of_panes
from clicktide.operators.running import previous_value
from clicktide.operators.sequences import Timeline
from clicktide.operators.windows import (
    LAST_END,
    WINDOW_END,
    SlidingWindow,
    count_distinct_panes,
    count_per_window,
)
from clicktide.sources.feeds import EVENT_MS, REQUESTS

URL_WINDOW = SlidingWindow("1 minute", "5 seconds")
TOP_URLS = 5
MINUTE_WINDOW = SlidingWindow.tumbling("1 minute")
REQUESTS_BY_CLIENT = Timeline(("ip",), EVENT_MS, ("seq",))

# Sketch counters per URL that could reach the share threshold. This keeps the estimation error
# below a tenth of the threshold.
_COUNTERS_PER_FREQUENT_URL = 40


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Keep requests of any HTTP method with a non-null URL and event time, including duplicates."""
    return requests.filter(F.isnotnull("url") & F.isnotnull("event_ms"))


def build_url_leaderboards(
    requests: DataFrame, top: int = TOP_URLS, window: SlidingWindow = URL_WINDOW
) -> DataFrame:
    """Return the top URLs per window as ``window_end_ms, rank, url, request_count``.

    URLs with different query strings are counted separately.
    """
    return sliding_top_n(
        filter_valid_requests(requests), "url", EVENT_MS, window, top, "request_count"
    )


def url_counts(requests: DataFrame, window: SlidingWindow = URL_WINDOW) -> DataFrame:
    """Count requests per window and URL, returning ``window_end_ms, url, request_count``."""
    return count_per_window(
        filter_valid_requests(requests), ["url"], EVENT_MS, window, "request_count"
    )


def build_path_leaderboards(
    requests: DataFrame, top: int = TOP_URLS, window: SlidingWindow = URL_WINDOW
) -> DataFrame:
    """Rank paths by distinct client IPs, so reloads and crawlers cannot inflate the counts."""
    windowed_requests = window.place(
        filter_valid_requests(requests).withColumn(
            "path", extract_url_path(F.col("url"))
        ),
        EVENT_MS,
    )
    panes = count_distinct_panes(
        windowed_requests, ["path"], "ip", window, "client_count", scan_first=True
    )
    return top_n_of_panes(panes, "path", window, top, "client_count")


def detect_traffic_spikes(
    requests: DataFrame,
    factor: int = 5,
    min_requests: int = 5,
    lookback_minutes: int = 10,
) -> DataFrame:
    """Find minutes where a URL's request count is at least ``factor`` times its trailing mean."""
    request_count = F.col("request_count")
    previous_count = F.col("previous_count")
    lookback_window = (
        Window.partitionBy("url")
        .orderBy(WINDOW_END)
        .rangeBetween(-lookback_minutes * MINUTE_WINDOW.size_ms, -1)
    )
    return (
        url_counts(requests, MINUTE_WINDOW)
        .withColumn(
            "previous_count",
            F.coalesce(F.sum(request_count).over(lookback_window), F.lit(0)),
        )
        .filter(
            (request_count >= min_requests)
            & (request_count * lookback_minutes >= previous_count * factor)
        )
    )


def find_frequent_urls(
    requests: DataFrame, min_share: float = 0.01, period: Duration = "1 hour"
) -> DataFrame:
    """Find URLs with at least ``min_share`` of a period's requests, using bounded memory.

    Each task keeps one frequent-items sketch per period and only the sketches are shuffled. Every
    URL that meets the threshold is returned, and none below half the threshold is.
    """
    max_frequent_urls = math.ceil(1 / min_share)
    num_counters = _COUNTERS_PER_FREQUENT_URL * max_frequent_urls
    sketch = F.call_function(
        "approx_top_k", F.col("url"), F.lit(2 * max_frequent_urls), F.lit(num_counters)
    )
    return (
        SlidingWindow.tumbling(period)
        .place(filter_valid_requests(requests), EVENT_MS)
        .groupBy(F.col(LAST_END).alias(WINDOW_END))
        .agg(sketch.alias("frequent"), F.count("*").alias("total_requests"))
        .select(
            WINDOW_END,
            F.inline("frequent").alias("url", "estimated_count"),
            "total_requests",
        )
        .filter(
            F.col("estimated_count") >= F.col("total_requests") * (0.75 * min_share)
        )
    )


def count_page_transitions(
    requests: DataFrame, max_gap: Duration = "30 minutes"
) -> DataFrame:
    """Count direct client transitions between different paths as ``source, target, weight``."""
    page_views = filter_valid_requests(requests).select(
        "ip", "event_ms", "seq", extract_url_path(F.col("url")).alias("path")
    )
    previous_page = previous_value(F.struct("event_ms", "path"))
    transitions = REQUESTS_BY_CLIENT.arrange(page_views).with_running(
        last=previous_page
    )
    return (
        transitions.rows.filter(
            F.col("event_ms") - F.col("last.event_ms") <= EVENT_MS.ticks(max_gap)
        )
        .filter(F.col("path") != F.col("last.path"))
        .groupBy(F.col("last.path").alias("source"), F.col("path").alias("target"))
        .agg(F.count("*").alias("weight"))
    )


def url_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request counts per URL for each one-minute sliding window."""
    return url_counts(REQUESTS.load(spark, data_dir))


def hot_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most requested URLs per one-minute window, sliding every five seconds."""
    return build_url_leaderboards(REQUESTS.load(spark, data_dir))


def hot_paths_by_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five paths by distinct clients for each one-minute sliding window."""
    return build_path_leaderboards(REQUESTS.load(spark, data_dir))


def url_traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return minutes where a URL's traffic is at least five times its trailing ten-minute mean."""
    return detect_traffic_spikes(REQUESTS.load(spark, data_dir))


def approx_hot_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return estimated counts for URLs with at least 1% of an hour's requests."""
    return find_frequent_urls(REQUESTS.load(spark, data_dir))


def url_navigation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PageRank of each path in the page transition graph."""
    ranks = page_rank(count_page_transitions(REQUESTS.load(spark, data_dir)))
    return ranks.toDF("path", "moves_in", "moves_out", "score")
