"""Batch job entry points. Results are printed when no ``output`` is given."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from importlib import import_module

from pyspark.sql import SparkSession

from clicktide.functions.time import DAY, Duration
from clicktide.models import takeover
from clicktide.operators.windows import SlidingWindow
from clicktide.plans import incremental, logins, orders
from clicktide.plans.ingest import LandingZone, load_files
from clicktide.plans.reports import HOT_ITEMS, HOT_URLS, publish_reports
from clicktide.sources.feeds import ACCOUNT_REVIEWS, BEHAVIORS, LOGINS, ORDERS
from clicktide.sources.lines import ACCESS_LOG, BEHAVIOR_CSV
from clicktide.sources.sinks import Sink, subfolder


def hot_items(
    spark: SparkSession,
    input_path: str,
    output: str | None = None,
    top: int = HOT_ITEMS.top,
    window: Duration = HOT_ITEMS.window.size,
    slide: Duration = HOT_ITEMS.window.slide,
    rejected: str | None = None,
) -> None:
    """Build text leaderboards of the most viewed items from behaviour CSV files."""
    leaderboard = replace(HOT_ITEMS, top=top, window=SlidingWindow(window, slide))
    publish_reports(leaderboard, BEHAVIOR_CSV.read(spark, input_path), output, rejected)


def hot_urls(
    spark: SparkSession,
    input_path: str,
    output: str | None = None,
    top: int = HOT_URLS.top,
    window: Duration = HOT_URLS.window.size,
    slide: Duration = HOT_URLS.window.slide,
    rejected: str | None = None,
) -> None:
    """Build text leaderboards of the most requested URLs from access log files."""
    leaderboard = replace(HOT_URLS, top=top, window=SlidingWindow(window, slide))
    publish_reports(leaderboard, ACCESS_LOG.read(spark, input_path), output, rejected)


def login_bursts(
    spark: SparkSession,
    input_path: str,
    output: str | None = None,
    within: Duration = logins.LOGIN_FAILURE_INTERVAL,
    min_failures: int = logins.MIN_FAILURES,
    whole_input: bool = False,
    file_format: str = "parquet",
) -> None:
    """Report the first failure of each burst of failed logins."""
    events = LOGINS.read(spark, input_path, file_format)
    logins.report_failure_bursts(
        events, output, None if whole_input else within, min_failures
    )


def consecutive_fails(
    spark: SparkSession,
    input_path: str,
    output: str | None = None,
    within: Duration = logins.LOGIN_FAILURE_INTERVAL,
    file_format: str = "parquet",
) -> None:
    """Report each failed login that directly follows another failure."""
    logins.report_consecutive_failures(
        LOGINS.read(spark, input_path, file_format), output, within
    )


def order_timeouts(
    spark: SparkSession,
    input_path: str,
    output: str | None = None,
    timeouts: str | None = None,
    within: Duration = orders.PAYMENT_TIMEOUT,
    file_format: str = "parquet",
) -> None:
    """Write orders paid on time and timed-out orders to separate outputs."""
    events = ORDERS.read(spark, input_path, file_format)
    orders.report_order_outcomes(events, output, timeouts, within)


def ingest_behaviors(
    spark: SparkSession, input_path: str, output: str, strict: bool = False
) -> None:
    """Load new behaviour CSV files into a typed table partitioned by date."""
    load_files(spark, input_path, LandingZone(BEHAVIOR_CSV, output), strict)


def ingest_access_log(
    spark: SparkSession, input_path: str, output: str, strict: bool = False
) -> None:
    """Load new access log files into a typed table partitioned by date."""
    load_files(spark, input_path, LandingZone(ACCESS_LOG, output), strict)


def backfill_hot_urls(
    spark: SparkSession, input_path: str, output: str, first_date: date, last_date: date
) -> None:
    """Backfill the stored URL leaderboards for a date range from access log files.

    For logs partitioned by event_date=YYYY-MM-DD, only that range and the preceding day are read.
    """
    lines = ACCESS_LOG.read_dates(spark, input_path, first_date - DAY, last_date)
    incremental.rebuild_url_leaderboards(lines, output, first_date, last_date)


def merge_hot_items(
    spark: SparkSession,
    input_path: str,
    output: str,
    load: str,
    file_format: str = "parquet",
) -> None:
    """Merge a batch of behaviour events into the stored item counts and leaderboards."""
    store = incremental.ItemLeaderboardStore(spark, output)
    store.merge(load, BEHAVIORS.read(spark, input_path, file_format))


def merge_login_alerts(
    spark: SparkSession,
    input_path: str,
    output: str,
    load: str,
    file_format: str = "parquet",
) -> None:
    """Merge a batch of login events into the stored consecutive-failure alerts."""
    store = incremental.LoginAlertStore(spark, output)
    store.merge(load, LOGINS.read(spark, input_path, file_format))


def train_takeover_model(
    spark: SparkSession, input_path: str, reviews: str, model: str
) -> None:
    """Train an account takeover model on login events, with labels from account reviews."""
    features = takeover.build_account_features(LOGINS.read(spark, input_path))
    labels = takeover.build_account_labels(ACCOUNT_REVIEWS.read(spark, reviews))
    takeover.train_takeover_model(features, labels, model)


def score_accounts(
    spark: SparkSession, input_path: str, model: str, output: str | None = None
) -> None:
    """Score the accounts in login events with a saved takeover model."""
    scores = takeover.score_logins(LOGINS.read(spark, input_path), model)
    Sink(subfolder(output, "scores"), order=["score"]).replace(scores)


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a library query by name against a data directory."""
    module_name, _, function_name = name.rpartition(".")
    result = getattr(import_module(f"clicktide.{module_name}"), function_name)(
        spark, data_dir
    )
    Sink(subfolder(output, function_name)).replace(result)
