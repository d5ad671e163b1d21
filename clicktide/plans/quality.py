"""Data quality checks for the typed feeds, to be run before downstream jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.time import EventTime
from clicktide.operators.arrival import LAG, with_lag
from clicktide.sources.feeds import (
    BEHAVIORS,
    EVENT_MS,
    EVENT_TIME,
    LOGINS,
    ORDERS,
    REQUESTS,
    Feed,
    stored_row_id,
)

_DELAYS_SECONDS = (0, 1, 10, 60, 900, 3600)


@dataclass(frozen=True)
class FeedColumnMapping:
    """The key, event time and event type columns of a feed."""

    feed: Feed
    key: str
    time: EventTime
    event_type: str


FEED_COLUMN_MAPPINGS = (
    FeedColumnMapping(BEHAVIORS, "item_id", EVENT_TIME, "behavior"),
    FeedColumnMapping(REQUESTS, "url", EVENT_MS, "method"),
    FeedColumnMapping(LOGINS, "user_id", EVENT_TIME, "event_type"),
    FeedColumnMapping(ORDERS, "order_id", EVENT_TIME, "event_type"),
)


def profile_quality_by_type(df: DataFrame, mapping: FeedColumnMapping) -> DataFrame:
    """Count rows, null keys, null event times and duplicates (ignoring ``seq``) per event type."""
    occurrences = F.col("count")
    record_counts = df.groupBy(*(name for name in df.columns if name != "seq")).count()
    return record_counts.groupBy(
        F.lit(mapping.feed.name).alias("feed"),
        F.col(mapping.event_type).alias("type_value"),
    ).agg(
        F.sum(occurrences).alias("row_count"),
        F.sum(F.when(F.isnull(mapping.key), occurrences).otherwise(0)).alias(
            "null_key_rows"
        ),
        F.sum(F.when(F.isnull(mapping.time.name), occurrences).otherwise(0)).alias(
            "null_time_rows"
        ),
        F.sum(occurrences - 1).alias("repeated_rows"),
    )


def count_late_rows_by_delay(
    lags: DataFrame, delays_seconds: Sequence[int] = _DELAYS_SECONDS
) -> DataFrame:
    """Count the late rows that each watermark delay would drop per ``feed``, in a single pass."""
    delay_stats = (
        F.struct(
            F.lit(delay).cast("bigint").alias("delay_seconds"),
            F.count(LAG).alias("row_count"),
            F.count_if(F.col(LAG) > delay * 1000).alias("late_rows"),
            F.coalesce(F.max(LAG), F.lit(0)).alias("max_lag_ms"),
        )
        for delay in delays_seconds
    )
    by_feed = lags.groupBy("feed").agg(F.array(*delay_stats).alias("losses"))
    return by_feed.select("feed", F.inline("losses"))


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data quality of the four typed feeds, failing fast on a schema mismatch."""
    for mapping in FEED_COLUMN_MAPPINGS:
        mapping.feed.check_schema(spark, mapping.feed.path_in(data_dir))
    reports = (
        profile_quality_by_type(mapping.feed.load(spark, data_dir), mapping)
        for mapping in FEED_COLUMN_MAPPINGS
    )
    return reduce(DataFrame.unionByName, reports)


def feed_disorder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile out-of-order arrivals in each typed feed to help choose its watermark delay."""

    def load_arrivals(mapping: FeedColumnMapping) -> DataFrame:
        return mapping.feed.load(spark, data_dir).select(
            F.lit(mapping.feed.name).alias("feed"),
            "seq",
            stored_row_id().alias("row_id"),
            mapping.time.millis.alias(EVENT_MS.name),
        )

    arrivals = reduce(DataFrame.unionByName, map(load_arrivals, FEED_COLUMN_MAPPINGS))
    lags = with_lag(arrivals, EVENT_MS, arrival=("seq", "row_id"), per=["feed"])
    feed_names = F.explode(
        F.lit([mapping.feed.name for mapping in FEED_COLUMN_MAPPINGS])
    ).alias("feed")
    feed_placeholders = spark.range(1, numPartitions=1).select(
        feed_names
    )  # Report empty feeds too.
    return count_late_rows_by_delay(
        lags.unionByName(feed_placeholders, allowMissingColumns=True)
    )
