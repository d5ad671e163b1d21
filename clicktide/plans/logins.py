"""Failed login detection and analysis of the resulting alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.time import Duration
from clicktide.operators.bursts import (
    assign_deadlines,
    build_deadline_and_pair_rows,
    detect_bursts,
)
from clicktide.operators.graphs import connected_components
from clicktide.operators.sequences import Timeline, label_runs, match_sequence
from clicktide.operators.throttle import throttle
from clicktide.sources.feeds import EVENT_TIME, LOGINS, REQUESTS
from clicktide.sources.folders import (
    materialize,
    create_scratch_folder,
    temporary_folder,
)
from clicktide.sources.sinks import Sink, subfolder

LOGIN_FAILURE_INTERVAL = "2 seconds"
PASSWORD_GUESSING_INTERVAL = "10 seconds"
MIN_FAILURES = 2
LOGINS_BY_USER = Timeline(("user_id",), EVENT_TIME, ("seq",))
LOGINS_BY_IP = Timeline(("ip",), EVENT_TIME, ("seq",))

BURST_SCHEMA = f"{LOGINS.schema}, fail_count bigint"
PAIR_SCHEMA = f"{LOGINS.schema}, first_time bigint"

_NOTIFICATION_COOLDOWN = "15 minutes"
_PLACEHOLDER_IPS = ("", "unknown")


def is_failure() -> Column:
    """Return whether the event type is exactly ``fail``."""
    return F.col("event_type") == "fail"


def is_success() -> Column:
    """Return whether the event type is exactly ``success``."""
    return F.col("event_type") == "success"


def detect_failure_bursts(
    logins: DataFrame,
    within: Duration | None = LOGIN_FAILURE_INTERVAL,
    min_failures: int = MIN_FAILURES,
) -> DataFrame:
    """Return the first failure of each per-user burst, with the burst's ``fail_count``."""
    return detect_bursts(
        logins, LOGINS_BY_USER, is_failure(), within, min_failures, "fail_count"
    )


def consecutive_failures_pattern() -> list[Column]:
    """Return the sequence pattern for two consecutive failures."""
    return [is_failure(), is_failure()]


def password_guessing_pattern() -> list[Column]:
    """Return the sequence pattern for two failures directly followed by a success."""
    return [is_failure(), is_failure(), is_success()]


def matches_to_alerts(matches: DataFrame) -> DataFrame:
    """Return each match's last login, with ``first_seq`` and ``first_time`` from the first one."""
    first_event_cols = {
        "first_seq": F.col("first.seq"),
        "first_time": F.col("first.event_time"),
    }
    return matches.withColumns(first_event_cols).drop("first")


def detect_consecutive_failures(
    logins: DataFrame, within: Duration = LOGIN_FAILURE_INTERVAL
) -> DataFrame:
    """Return an alert for each failure that directly follows another by the same user."""
    return matches_to_alerts(
        match_sequence(logins, LOGINS_BY_USER, consecutive_failures_pattern(), within)
    )


def detect_password_guessing(
    logins: DataFrame, within: Duration = PASSWORD_GUESSING_INTERVAL
) -> DataFrame:
    """Return an alert for each success that directly follows two failures by the same user."""
    return matches_to_alerts(
        match_sequence(logins, LOGINS_BY_USER, password_guessing_pattern(), within)
    )


def detect_failure_runs(
    logins: DataFrame, within: Duration = LOGIN_FAILURE_INTERVAL
) -> DataFrame:
    """Return one incident per run of consecutive failures, rather than one alert per pair."""
    return (
        label_runs(logins, LOGINS_BY_USER, is_failure(), within)
        .groupBy(F.col("run.seq").alias("first_seq"), "user_id")
        .agg(
            F.min("event_time").alias("start_time"),
            F.max("event_time").alias("end_time"),
            F.count("*").alias("fail_count"),
            F.count_distinct("ip").alias("ip_count"),
        )
        .filter(F.col("fail_count") >= MIN_FAILURES)
    )


def detect_password_spraying(
    logins: DataFrame, within: Duration = LOGIN_FAILURE_INTERVAL, min_users: int = 2
) -> DataFrame:
    """Group failures by IP and deadline, keeping groups with at least ``min_users`` accounts."""
    return (
        assign_deadlines(logins, LOGINS_BY_IP, is_failure(), within)
        .groupBy("ip", F.col("deadline").alias("deadline_time"))
        .agg(
            F.min("event_time").alias("first_time"),
            F.count("*").alias("fail_count"),
            F.count_distinct("user_id").alias("user_count"),
        )
        .filter(F.col("user_count") >= min_users)
    )


def compare_detectors(
    logins: DataFrame, within: Duration = LOGIN_FAILURE_INTERVAL
) -> DataFrame:
    """Count burst and pair alerts per user and label which detectors flagged the user."""
    caught_by = (
        F.when(F.col("pair_alerts") == 0, "burst")
        .when(F.col("burst_alerts") == 0, "pair")
        .otherwise("both")
    )
    return (
        build_deadline_and_pair_rows(logins, LOGINS_BY_USER, is_failure(), within)
        .groupBy("user_id", "deadline")
        .agg(
            F.count("deadline").alias("failures"),
            F.count_if("opens_pair").alias("pairs"),
        )
        .groupBy("user_id")
        .agg(
            F.count_if(F.col("failures") >= MIN_FAILURES).alias("burst_alerts"),
            F.sum("pairs").alias("pair_alerts"),
        )
        .filter(F.col("burst_alerts") + F.col("pair_alerts") > 0)
        .withColumn("caught_by", caught_by)
    )


def summarize_alert_web_activity(alerts: DataFrame, requests: DataFrame) -> DataFrame:
    """Summarize the alerts, web requests and most requested URL for each IP with an alert."""
    alerts_by_ip = (
        alerts.filter(F.isnotnull("ip"))
        .groupBy("ip")
        .agg(
            F.count("*").alias("alert_count"),
            F.count_distinct("user_id").alias("user_count"),
        )
    )
    activity_by_ip = (
        requests.filter(F.isnotnull("url"))
        .groupBy("ip", "url")
        .count()
        .groupBy("ip")
        .agg(
            F.sum("count").alias("request_count"),
            F.count("*").alias("url_count"),
            F.min(F.struct(-F.col("count"), "url"))["url"].alias("top_url"),
        )
    )
    return alerts_by_ip.join(activity_by_ip, "ip", "left").fillna(
        0, ["request_count", "url_count"]
    )


def find_attack_rings(logins: DataFrame) -> DataFrame:
    """Find the connected components of accounts whose failed logins share IP addresses.

    Each user is linked to the minimum user ID of each of its IPs. This gives the same components
    as linking all user pairs per IP, but needs only one edge per (user, IP) pair.
    """
    failures = logins.filter(
        is_failure() & F.isnotnull("user_id") & ~F.col("ip").isin(*_PLACEHOLDER_IPS)
    )
    with temporary_folder(logins.sparkSession, "rings") as temp_dir:
        user_ips = materialize(failures.select("user_id", "ip").distinct(), temp_dir)
        min_user_by_ip = materialize(
            user_ips.groupBy("ip").agg(F.min("user_id").alias("node")), temp_dir
        )
        edges = (
            user_ips.join(min_user_by_ip, "ip")
            .select("user_id", "node")
            .toDF("source", "target")
        )
        members = connected_components(edges)
        rings = materialize(
            members.join(min_user_by_ip.groupBy("node").count(), "node", "left")
            .groupBy("component")
            .agg(
                F.min("node").alias("ring_id"),
                F.count("*").alias("ring_users"),
                F.sum("count").alias("ring_ips"),
            )
        )
    return (
        members.join(rings, "component")
        .drop("component")
        .withColumnRenamed("node", "user_id")
    )


def alert_sink(output: str | None) -> Sink:
    """Return the login alert sink: ``<output>/alerts``, or the console if no output is set."""
    return Sink(subfolder(output, "alerts"), order=LOGINS_BY_USER.order)


def report_failure_bursts(
    logins: DataFrame,
    output: str | None,
    within: Duration | None = LOGIN_FAILURE_INTERVAL,
    min_failures: int = MIN_FAILURES,
) -> None:
    """Print or write burst alerts for a batch of logins. Reruns overwrite the output."""
    alert_sink(output).replace(detect_failure_bursts(logins, within, min_failures))


def report_consecutive_failures(
    logins: DataFrame, output: str | None, within: Duration = LOGIN_FAILURE_INTERVAL
) -> None:
    """Print or write consecutive failures in a batch of logins. Reruns overwrite the output."""
    alert_sink(output).replace(detect_consecutive_failures(logins, within))


def login_fail_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first failure of each burst of two or more, using a 2-second deadline."""
    output = create_scratch_folder(spark, "output")
    report_failure_bursts(LOGINS.load(spark, data_dir), output)
    return alert_sink(output).read(spark, BURST_SCHEMA)


def consecutive_login_fails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failure that directly follows another by the same user in under 2 seconds."""
    output = create_scratch_folder(spark, "output")
    report_consecutive_failures(LOGINS.load(spark, data_dir), output)
    return alert_sink(output).read(spark, PAIR_SCHEMA)


def login_fail_whole_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first failure of each user who failed at least twice, with no time limit."""
    bursts = detect_failure_bursts(LOGINS.load(spark, data_dir), within=None)
    return bursts.select(
        "user_id", "seq", "ip", "event_type", "event_time", "fail_count"
    )


def login_fail_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of consecutive failures, with its length and distinct IP count."""
    return detect_failure_runs(LOGINS.load(spark, data_dir))


def ip_fail_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect password spraying: one IP failing on several accounts, using a 2-second deadline."""
    return detect_password_spraying(LOGINS.load(spark, data_dir))


def login_detector_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts flagged by the burst detector, the pair detector or both."""
    return compare_detectors(LOGINS.load(spark, data_dir))


def login_alerts_throttled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle notifications to one per user per 15 minutes, counting the alerts each covers."""
    alerts = detect_consecutive_failures(LOGINS.load(spark, data_dir))
    projected_alerts = alerts.select("seq", "user_id", "ip", "event_time")
    return throttle(
        projected_alerts, LOGINS_BY_USER, _NOTIFICATION_COOLDOWN, "alert_count"
    )


def alert_ip_web_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the web activity of IPs that triggered consecutive-failure alerts."""
    alerts = detect_consecutive_failures(LOGINS.load(spark, data_dir))
    return summarize_alert_web_activity(alerts, REQUESTS.load(spark, data_dir))


def login_attack_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into attack rings based on failed logins from shared IPs."""
    return find_attack_rings(LOGINS.load(spark, data_dir))
