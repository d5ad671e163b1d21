"""Top-N, sequence and burst queries over an application event table with microsecond timestamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.time import MICROSECOND, EventTime, epoch_micros
from clicktide.operators.bursts import detect_bursts
from clicktide.operators.ranking import sliding_top_n
from clicktide.operators.sequences import Timeline, match_next
from clicktide.operators.windows import SlidingWindow
from clicktide.sources.feeds import stored_row_id

_TIME = EventTime("time_us", MICROSECOND)
_EVENTS_BY_USER = Timeline(("user_id",), _TIME, ("event_id", "event_type", "row_id"))


def _load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    events = spark.read.parquet(f"{data_dir}/events.parquet")
    return events.select(
        "event_id",
        "user_id",
        "event_type",
        epoch_micros(events, "ts").alias(_TIME.name),
        stored_row_id().alias("row_id"),
    )


def _is_event_type(event_type: str) -> Column:
    return F.col("event_type") == event_type


def events_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most active users per event type in one-day windows sliding every six hours."""
    events = _load_events(spark, data_dir).dropna(subset=["user_id", "event_type"])
    window = SlidingWindow("1 day", "6 hours")
    return sliding_top_n(
        events, "user_id", _TIME, window, 3, "event_count", group=["event_type"]
    )


def events_next_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the user's next event after each signup is a purchase within one day."""
    events = _load_events(spark, data_dir)
    return match_next(
        events,
        _EVENTS_BY_USER,
        _is_event_type("signup"),
        _is_event_type("purchase"),
        "1 day",
    ).select(
        "event_id",
        "user_id",
        _TIME.column.alias("first_us"),
        F.col("next")[_TIME.name].alias("next_us"),
        "status",
    )


def events_error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-day deadlines by which a user has accumulated two or more errors."""
    events = _load_events(spark, data_dir)
    return detect_bursts(
        events, _EVENTS_BY_USER, _is_event_type("error"), "1 day"
    ).select(
        "user_id",
        F.col("deadline").alias("deadline_us"),
        _TIME.column.alias("first_us"),
        F.col("burst_size").alias("error_count"),
    )
