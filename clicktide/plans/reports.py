"""Build text leaderboard reports from raw text files."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.operators.ranking import sliding_top_n
from clicktide.operators.reports import (
    ITEM_LAYOUT,
    REPORT_SCHEMA,
    URL_LAYOUT,
    ReportLayout,
    render_reports,
)
from clicktide.operators.windows import WINDOW_END, SlidingWindow
from clicktide.plans.items import ITEM_WINDOW, TOP_ITEMS, is_behavior
from clicktide.plans.urls import TOP_URLS, URL_WINDOW
from clicktide.sources.folders import (
    materialize,
    create_scratch_folder,
    temporary_folder,
)
from clicktide.sources.lines import (
    ACCESS_LOG,
    BEHAVIOR_CSV,
    LineFormat,
    line_if_invalid,
    rejected_lines,
    valid_records,
)
from clicktide.sources.sinks import Sink, subfolder


@dataclass(frozen=True)
class LeaderboardConfig:
    """Leaderboard report settings. Use ``dataclasses.replace`` to override the top N or window."""

    line_format: LineFormat
    is_counted: Callable[[], Column]
    layout: ReportLayout
    top: int
    window: SlidingWindow

    def keys_and_times(
        self, records: DataFrame, *extra_cols: Column | str
    ) -> DataFrame:
        """Select the key, event time and ``extra_cols``. The key is null for uncounted records."""
        key = F.when(self.is_counted(), F.col(self.layout.key)).alias(self.layout.key)
        return records.select(key, self.line_format.time.name, *extra_cols)

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse lines into keys and event times, with ``line`` and ``reason`` for invalid rows."""
        return self.keys_and_times(
            self.line_format.parse(lines), line_if_invalid(), "reason"
        )


HOT_ITEMS = LeaderboardConfig(
    BEHAVIOR_CSV, lambda: is_behavior("pv"), ITEM_LAYOUT, TOP_ITEMS, ITEM_WINDOW
)
HOT_URLS = LeaderboardConfig(
    ACCESS_LOG, lambda: F.lit(True), URL_LAYOUT, TOP_URLS, URL_WINDOW
)


def report_sink(output: str | None) -> Sink:
    """Return the report sink: ``<output>/reports``, or the console, sorted by window end."""
    return Sink(subfolder(output, "reports"), order=[WINDOW_END], text="report")


def rejected_sink(output: str | None) -> Sink:
    """Return the dead-letter sink for invalid lines: ``<output>/rejected``, or the console."""
    return Sink(subfolder(output, "rejected"))


def publish_reports(
    config: LeaderboardConfig,
    lines: DataFrame,
    output: str | None,
    rejected_output: str | None = None,
) -> None:
    """Print or write one report per window from raw lines. Reruns overwrite the output.

    Invalid lines go to the ``rejected_sink`` under ``rejected_output``, which defaults to
    ``output``. Each line is read and parsed once.
    """
    key_col = config.layout.key
    count_col = config.layout.count
    event_time = config.line_format.time
    with temporary_folder(lines.sparkSession, "parsed") as temp_dir:
        parsed = materialize(config.parse(lines), temp_dir)
        rejected_sink(rejected_output or output).replace(rejected_lines(parsed))
        keyed_records = valid_records(parsed).filter(F.isnotnull(key_col))
        ranked = sliding_top_n(
            keyed_records, key_col, event_time, config.window, config.top, count_col
        )
        report_sink(output).replace(render_reports(ranked, config.layout))


def _report_archived(
    spark: SparkSession, data_dir: str, config: LeaderboardConfig
) -> DataFrame:
    output = create_scratch_folder(spark, "output")
    with config.line_format.unpacked(spark, data_dir) as files:
        publish_reports(config, config.line_format.read(spark, files), output)
    return report_sink(output).read(spark, REPORT_SCHEMA)


def hot_items_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the three most viewed items per one-hour sliding window from CSV lines."""
    return _report_archived(spark, data_dir, HOT_ITEMS)


def hot_urls_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the five most requested URLs per one-minute sliding window from log lines."""
    return _report_archived(spark, data_dir, HOT_URLS)
