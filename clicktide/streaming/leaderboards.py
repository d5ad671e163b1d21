"""Streaming leaderboards and windowed counts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clicktide.functions.time import Duration
from clicktide.operators.reports import REPORT_SCHEMA, render_reports
from clicktide.operators.windows import WINDOW_END, SlidingWindow
from clicktide.plans.lateness import LOG_DELAY, NO_DELAY
from clicktide.plans.reports import (
    HOT_ITEMS,
    HOT_URLS,
    LeaderboardConfig,
    rejected_sink,
    report_sink,
)
from clicktide.plans.urls import URL_WINDOW
from clicktide.sources.feeds import EVENT_MS, REQUESTS
from clicktide.sources.folders import cached
from clicktide.sources.lines import rejected_lines, valid_records
from clicktide.sources.sinks import Sink, subfolder
from clicktide.streaming.replay import FeedHistory, replay
from clicktide.streaming.runs import BatchHandler, Queries, StreamRun
from clicktide.streaming.windows import WindowCounter


def follow_leaderboards(
    board: LeaderboardConfig,
    records: DataFrame,
    output: str | None,
    run: StreamRun,
    delay: Duration = NO_DELAY,
) -> Queries:
    """Rank a stream of typed records per window and write the rows to ``output`` or the console."""
    rank_batch = _rank_closed_windows(board, delay, run, leaderboard_sink(output).add)
    rows = run.with_end_row(board.keys_and_times(records), board.line_format.time)
    return run.start(
        records.sparkSession, leaderboards=rows.writeStream.foreachBatch(rank_batch)
    )


def follow_reports(
    board: LeaderboardConfig,
    lines: DataFrame,
    output: str | None,
    run: StreamRun,
    delay: Duration = NO_DELAY,
    rejected: str | None = None,
) -> Queries:
    """Emit each window's report once, when event time is ``delay`` past the window end.

    Reports go to ``output`` or the console. Invalid lines go to the ``rejected_sink`` under
    ``rejected``, which defaults to ``output``. Each line is read and parsed once.
    """

    def write_reports(ranked: DataFrame, batch_id: int) -> None:
        report_sink(output).add(render_reports(ranked, board.layout), batch_id)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            rejected_sink(rejected or output).add(rejected_lines(batch), batch_id)
            _rank_closed_windows(board, delay, run, write_reports)(
                valid_records(batch), batch_id
            )

    rows = run.with_end_row(board.parse(lines), board.line_format.time)
    return run.start(
        lines.sparkSession, reports=rows.writeStream.foreachBatch(process_batch)
    )


def _rank_closed_windows(
    board: LeaderboardConfig, delay: Duration, run: StreamRun, write_batch: BatchHandler
) -> BatchHandler:
    """Return a batch handler that updates window counts and writes rankings as windows close."""
    key_col = board.layout.key
    count_col = board.layout.count
    counter = WindowCounter(
        key_col, board.line_format.time, board.window, count_col, delay, run
    )

    def rank_batch(batch: DataFrame, batch_id: int) -> None:
        with counter.advance(batch, batch_id) as step:
            if step.closes_windows:
                write_batch(step.closed_leaderboards(board.top), batch_id)

    return rank_batch


def leaderboard_sink(output: str | None) -> Sink:
    """Return the sink for ranked rows: ``<output>/leaderboards``, or the console in time order."""
    return Sink(subfolder(output, "leaderboards"), order=[WINDOW_END, "rank"])


def follow_url_counts(
    requests: DataFrame,
    output: str,
    run: StreamRun,
    window: SlidingWindow = URL_WINDOW,
    delay: Duration = LOG_DELAY,
) -> Queries:
    """Append each window's URL counts to ``<output>/counts`` once. Windows are never reopened.

    Every batch appends a metrics row to ``<output>/lateness``: the number of requests that were too
    late for some of their windows, the number too late for all, and the total windows missed.
    """
    counter = WindowCounter("url", EVENT_MS, window, "request_count", delay, run)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with counter.advance(batch, batch_id) as step:
            Sink(f"{output}/lateness").add(step.lateness, batch_id)
            if step.closes_windows:
                Sink(f"{output}/counts").add(step.closed_counts(), batch_id)

    rows = run.with_end_row(requests.select("url", EVENT_MS.name), EVENT_MS)
    return run.start(
        requests.sparkSession, counts=rows.writeStream.foreachBatch(process_batch)
    )


def _replay_reports(
    spark: SparkSession, data_dir: str, board: LeaderboardConfig, delay: Duration
) -> DataFrame:
    line_format = board.line_format
    parsed = line_format.parse(line_format.raw.load(spark, data_dir))
    history = FeedHistory(line_format.raw, parsed, line_format.time.column, "text")
    job = partial(follow_reports, board, delay=delay)
    output = replay(job, history)
    return report_sink(output).read(spark, REPORT_SCHEMA)


def _replay_leaderboards(
    spark: SparkSession, data_dir: str, board: LeaderboardConfig, delay: Duration
) -> DataFrame:
    feed = board.line_format.typed
    key_col = board.layout.key
    history = FeedHistory.in_time_order(feed, spark, data_dir, board.line_format.time)
    job = partial(follow_leaderboards, board, delay=delay)
    output = replay(job, history)
    ranking_schema = (
        f"rank bigint, {key_col} {feed.columns[key_col]}, {board.layout.count} bigint"
    )
    return leaderboard_sink(output).read(
        spark, f"window_end_ms bigint, {ranking_schema}"
    )


def stream_hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay typed behaviour events and return the item leaderboard rows."""
    return _replay_leaderboards(spark, data_dir, HOT_ITEMS, NO_DELAY)


def stream_hot_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay typed requests and return the URL leaderboard rows."""
    return _replay_leaderboards(spark, data_dir, HOT_URLS, LOG_DELAY)


def stream_hot_items_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the behaviour CSV feed and return the item reports."""
    return _replay_reports(spark, data_dir, HOT_ITEMS, NO_DELAY)


def stream_hot_urls_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the access log and return the URL reports."""
    return _replay_reports(spark, data_dir, HOT_URLS, LOG_DELAY)


def stream_late_url_counts(
    spark: SparkSession, data_dir: str, loads: int = 4
) -> DataFrame:
    """Count URLs per sliding minute, replaying requests in arrival order in ``loads`` batches."""
    history = FeedHistory.as_arrived(REQUESTS, spark, data_dir)
    output = replay(follow_url_counts, history, loads=loads)
    schema = "window_end_ms bigint, url string, request_count bigint"
    return Sink(f"{output}/counts").read(spark, schema)
