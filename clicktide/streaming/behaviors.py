"""Deduplication, sessionization and audience metrics for the behavior stream."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.time import MILLISECOND, Duration, duration
from clicktide.operators.windows import SlidingWindow
from clicktide.plans.items import ITEM_WINDOW, is_behavior
from clicktide.plans.lateness import NO_DELAY
from clicktide.sources.feeds import BEHAVIORS, EVENT_TIME
from clicktide.sources.lines import BEHAVIOR_CSV
from clicktide.sources.sinks import Sink, read_output
from clicktide.streaming.replay import FeedHistory, replay
from clicktide.streaming.runs import (
    DUE,
    TIMESTAMP,
    Queries,
    StreamRun,
    due_timestamp,
    to_spark_interval,
)
from clicktide.streaming.windows import window_column, window_end

DEDUPLICATION_DELAY = "12 hours"

# Merge sessions within each partition to avoid shuffling all of a high-volume user's rows to one task.
_MERGE_SESSIONS_LOCALLY = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)

# 2 ** 14 registers give a standard error of 0.8%, in at most 16 KB of state per window.
_SKETCH_BITS = 14


def follow_distinct_behaviors(
    behaviors: DataFrame,
    output: str,
    run: StreamRun,
    delay: Duration = DEDUPLICATION_DELAY,
) -> Queries:
    """Deduplicate the stream and append each distinct record to ``<output>/records`` once.

    A record stays in state until the stream is ``delay`` past its event time. Later arrivals are
    dropped because they can no longer be checked for duplicates. Streaming ``dropDuplicates``
    shuffles all duplicates of a record to one task, so each Arrow batch is deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        _record_sink(output).add(
            batch_df.withColumn("event_date", EVENT_TIME.date), batch_id
        )

    records = behaviors.drop("seq")
    watermarked_df = run.with_watermark(
        records.mapInArrow(deduplicate_batches, records.schema), EVENT_TIME, delay
    )
    deduplicated_df = (
        watermarked_df.select(
            *records.columns, due_timestamp(EVENT_TIME, watermarked_df)
        )
        .dropDuplicates()
        .drop(DUE)
    )
    return run.start(
        behaviors.sparkSession,
        records=deduplicated_df.writeStream.foreachBatch(write_batch),
    )


def follow_sessions(
    behaviors: DataFrame,
    output: str,
    run: StreamRun,
    gap: Duration = "30 minutes",
    delay: Duration = NO_DELAY,
) -> Queries:
    """Append each session to ``<output>/sessions`` once its user is inactive for over ``gap``."""
    watermarked_df = run.with_watermark(
        behaviors, EVENT_TIME, delay, keep=F.isnotnull("user_id")
    )
    # Spark's gap is exclusive, so add 1 ms to keep events exactly one gap apart in the same session.
    session_window = F.session_window(
        TIMESTAMP, to_spark_interval(duration(gap) + MILLISECOND)
    )
    sessions = (
        watermarked_df.groupBy("user_id", session_window)
        .agg(
            F.min("event_time").alias("start_time"),
            F.max("event_time").alias("end_time"),
            F.count("*").alias("event_count"),
            F.count_if(is_behavior("pv")).alias("view_count"),
            F.count_if(is_behavior("buy")).alias("buy_count"),
        )
        .drop("session_window")
    )
    writer = sessions.writeStream.foreachBatch(Sink(f"{output}/sessions").add)
    return run.with_setting(_MERGE_SESSIONS_LOCALLY, "true").start(
        behaviors.sparkSession, sessions=writer
    )


def follow_audience(
    behaviors: DataFrame,
    output: str,
    run: StreamRun,
    window: SlidingWindow = ITEM_WINDOW,
    delay: Duration = NO_DELAY,
) -> Queries:
    """Append each window's view count and estimated distinct viewers to ``<output>/audience``.

    State per window is one counter and one HyperLogLog sketch, regardless of the number of users.
    """
    approx_viewers = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", _SKETCH_BITS))
    audience = (
        run.with_watermark(
            behaviors,
            EVENT_TIME,
            delay,
            keep=is_behavior("pv") & F.isnotnull("item_id"),
        )
        .groupBy(window_column(window))
        .agg(F.count("*").alias("view_count"), approx_viewers.alias("approx_viewers"))
        .select(window_end(), "view_count", "approx_viewers")
    )
    writer = audience.writeStream.foreachBatch(Sink(f"{output}/audience").add)
    return run.start(behaviors.sparkSession, audience=writer)


def _record_sink(output: str) -> Sink:
    return Sink(f"{output}/records", split_by="event_date")


def stream_dedup_behaviors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the behavior feed as a stream and return the deduplicated records."""
    output = replay(
        follow_distinct_behaviors, FeedHistory.in_time_order(BEHAVIORS, spark, data_dir)
    )
    return _record_sink(output).read(spark, BEHAVIOR_CSV.record_schema)


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user sessions with view and purchase counts, using a 30-minute inactivity gap."""
    output = replay(
        follow_sessions, FeedHistory.in_time_order(BEHAVIORS, spark, data_dir)
    )
    schema = (
        "user_id bigint, start_time bigint, end_time bigint, event_count bigint, "
        "view_count bigint, buy_count bigint"
    )
    return read_output(spark, f"{output}/sessions", schema)


def stream_approx_window_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view count and estimated distinct viewers for each one-hour sliding window."""
    output = replay(
        follow_audience, FeedHistory.in_time_order(BEHAVIORS, spark, data_dir)
    )
    schema = "window_end_ms bigint, view_count bigint, approx_viewers bigint"
    return read_output(spark, f"{output}/audience", schema)
