"""Incrementally update stored results as loads arrive, without recomputing history.

Loads are identified by name and are idempotent: reapplying a completed load is a no-op, and
retrying an interrupted load completes it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.ranges import compute_quantile_boundaries
from clicktide.functions.time import SECOND, Duration, EventTime
from clicktide.operators.ranking import estimate_top_n_thresholds, top_n
from clicktide.operators.windows import (
    FIRST_END,
    LAST_END,
    WINDOW_END,
    WINDOW_END_TIME,
    SlidingWindow,
    count_panes,
    sum_over_windows,
)
from clicktide.plans.items import ITEM_WINDOW, TOP_ITEMS, filter_page_views
from clicktide.plans.logins import (
    LOGIN_FAILURE_INTERVAL,
    LOGINS_BY_USER,
    detect_consecutive_failures,
)
from clicktide.plans.urls import TOP_URLS, URL_WINDOW, build_url_leaderboards
from clicktide.sources.feeds import BEHAVIORS, EVENT_MS, EVENT_TIME, LOGINS
from clicktide.sources.folders import (
    materialize,
    create_scratch_folder,
    temporary_folder,
)
from clicktide.sources.lines import ACCESS_LOG, valid_records
from clicktide.sources.sinks import Sink
from clicktide.sources.tables import (
    PartitionUpdate,
    PartitionedTable,
    get_partition_values,
)

_EPOCH = date(1970, 1, 1)
_MAX_END_DATE = date(2100, 1, 1)


@dataclass(frozen=True)
class ItemLeaderboardStore:
    """Stores view counts per window and item, and the leaderboards derived from them.

    Both tables are partitioned by window end period, and a load rewrites only affected partitions.
    Within those, only the affected windows are re-aggregated and re-ranked.
    """

    spark: SparkSession
    folder: str
    top: int = TOP_ITEMS
    window: SlidingWindow = ITEM_WINDOW
    period: Duration = "1 hour"

    @property
    def counts(self) -> PartitionedTable:
        schema = (
            "window_end_ms bigint, item_id bigint, view_count bigint, period_ms bigint"
        )
        return PartitionedTable(
            self.spark, f"{self.folder}/counts", schema, "period_ms"
        )

    @property
    def leaderboards(self) -> PartitionedTable:
        schema = "window_end_ms bigint, rank bigint, item_id bigint, view_count bigint, period_ms bigint"
        return PartitionedTable(
            self.spark, f"{self.folder}/leaderboards", schema, "period_ms"
        )

    def merge(self, load: str, behaviors: DataFrame) -> None:
        """Merge a load's page views, however late they arrive, and re-rank the affected windows."""
        windowed_df = self.window.place(filter_page_views(behaviors), EVENT_TIME)
        ranges = windowed_df.select(FIRST_END, LAST_END).distinct()
        windows = ranges.select(
            F.explode(self.window.ends()).alias(WINDOW_END)
        ).distinct()
        with temporary_folder(self.spark, "merge") as temp_dir:
            windows = materialize(windows, temp_dir)
            periods = get_partition_values(windows, WINDOW_END_TIME.floor(self.period))

            def read_affected_counts() -> DataFrame:
                return (
                    self.counts.read(periods)
                    .drop("period_ms")
                    .join(windows, WINDOW_END, "semi")
                )

            def build_update(
                table: PartitionedTable, rows: DataFrame
            ) -> PartitionUpdate:
                unchanged_df = table.read(periods).join(windows, WINDOW_END, "anti")
                rows = rows.withColumn("period_ms", WINDOW_END_TIME.floor(self.period))
                return PartitionUpdate(periods, unchanged_df.unionByName(rows))

            def merge_counts() -> PartitionUpdate:
                return build_update(
                    self.counts, self._add(read_affected_counts(), windowed_df)
                )

            def recompute_ranks() -> PartitionUpdate:
                return build_update(
                    self.leaderboards, self._rank(read_affected_counts(), temp_dir)
                )

            self.counts.update(load, merge_counts)
            self.leaderboards.update(load, recompute_ranks)

    def _add(self, existing_df: DataFrame, windowed_df: DataFrame) -> DataFrame:
        """Merge old and new counts in one aggregation, treating old counts as single-window panes."""
        single_window = {FIRST_END: F.col(WINDOW_END), LAST_END: F.col(WINDOW_END)}
        new_panes = count_panes(windowed_df, ["item_id"], "view_count")
        panes = new_panes.unionByName(
            existing_df.withColumns(single_window).select(*new_panes.columns)
        )
        return sum_over_windows(panes, ["item_id"], self.window, "view_count")

    def _rank(self, counts: DataFrame, temp_dir: str) -> DataFrame:
        group_keys = [WINDOW_END]
        thresholds = materialize(
            estimate_top_n_thresholds(
                counts, group_keys, "item_id", "view_count", self.top
            ),
            temp_dir,
        )
        candidates = (
            counts.join(thresholds, group_keys)
            .filter(F.col("view_count") >= F.col("bar"))
            .drop("bar")
        )
        return top_n(candidates, group_keys, "item_id", "view_count", self.top)


@dataclass(frozen=True)
class LoginAlertStore:
    """Stores consecutive-failure alerts and the login history needed to evaluate later loads."""

    spark: SparkSession
    folder: str
    within: Duration = LOGIN_FAILURE_INTERVAL

    @property
    def alerts(self) -> PartitionedTable:
        schema = (
            "seq bigint, user_id bigint, ip string, event_time bigint, first_seq bigint, "
            "event_date date"
        )
        return PartitionedTable(
            self.spark, f"{self.folder}/alerts", schema, "event_date"
        )

    def merge(self, load: str, logins: DataFrame) -> None:
        """Merge a load's logins, inserting, updating and deleting alerts as needed."""
        logins = LOGINS_BY_USER.placeable(logins)
        with temporary_folder(self.spark, "alerts") as temp_dir:
            self.alerts.update(load, lambda: self._revise(load, logins, temp_dir))

    def _revise(self, load: str, logins: DataFrame, temp_dir: str) -> PartitionUpdate:
        """Recompute alerts per user and day, from the first new login to ``within`` after the last."""
        time = EVENT_TIME.column
        max_gap = EVENT_TIME.ticks(self.within)
        ranges = materialize(
            logins.groupBy(
                F.col("user_id").alias("user"), EVENT_TIME.date.alias("day")
            ).agg(
                (F.min(time) - max_gap).alias("context"),
                F.min(time).alias("start"),
                (F.max(time) + max_gap).alias("end"),
            ),
            temp_dir,
        )

        def join_ranges(
            rows: DataFrame, start_col: str, how: str = "left_semi"
        ) -> DataFrame:
            same_user = F.col("user_id") == F.col("user")
            return rows.join(
                ranges, same_user & time.between(F.col(start_col), F.col("end")), how
            )

        days = F.sequence(
            EventTime("context", SECOND).date, EventTime("end", SECOND).date
        )
        dates = get_partition_values(ranges, F.explode(days))
        history_sink = Sink(f"{self.folder}/logins", split_by="event_date")
        history_sink.add(logins.withColumn("event_date", EVENT_TIME.date), load)
        stored_logins = history_sink.read(
            self.spark, f"{LOGINS.schema}, event_date date", dates
        )
        logins_in_range = materialize(join_ranges(stored_logins, "context"), temp_dir)
        unchanged_alerts = join_ranges(self.alerts.read(dates), "start", "left_anti")
        recomputed_alerts = detect_consecutive_failures(
            logins_in_range, self.within
        ).select(*unchanged_alerts.columns)
        return PartitionUpdate(
            dates, unchanged_alerts.unionByName(join_ranges(recomputed_alerts, "start"))
        )


def url_leaderboard_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the URL leaderboard table, partitioned by the UTC date of the window end."""
    schema = "end_date date, window_end_ms bigint, rank bigint, url string, request_count bigint"
    return PartitionedTable(spark, f"{folder}/leaderboards", schema, "end_date")


def rebuild_url_leaderboards(
    lines: DataFrame,
    folder: str,
    first_date: date = _EPOCH,
    last_date: date = _MAX_END_DATE,
    top: int = TOP_URLS,
    window: SlidingWindow = URL_WINDOW,
) -> None:
    """Rebuild leaderboards from raw log lines, overwriting an inclusive range of window end dates.

    The input must cover one window length before ``first_date``, because a date's earliest windows
    start on the previous day. Partitions outside the range are unchanged.
    """
    if first_date > last_date:
        raise ValueError(
            f"the first date, {first_date}, is after the last, {last_date}"
        )

    def to_epoch_ms(day: date, offset_days: int = 0) -> int:
        return ((day - _EPOCH).days + offset_days) * EVENT_MS.ticks("1 day")

    start_ms = to_epoch_ms(first_date)
    end_ms = to_epoch_ms(last_date, offset_days=1) - 1
    requests = valid_records(ACCESS_LOG.parse(lines))
    requests_in_range = requests.filter(
        EVENT_MS.column.between(start_ms - window.size_ms, end_ms)
    )
    leaderboards = (
        build_url_leaderboards(requests_in_range, top, window)
        .filter(F.col(WINDOW_END).between(start_ms, end_ms))
        .withColumn("end_date", WINDOW_END_TIME.date)
    )
    table = url_leaderboard_table(lines.sparkSession, folder)

    def build_update() -> PartitionUpdate:
        stale_dates = [
            day
            for day in table.partitions()
            if str(first_date) <= day <= str(last_date)
        ]
        return PartitionUpdate(stale_dates, leaderboards)

    table.update(f"rebuild-{uuid.uuid4().hex}", build_update)


def split_loads_by_arrival(
    rows: DataFrame, num_loads: int = 3
) -> Iterator[tuple[str, DataFrame]]:
    """Split a stored feed by ``seq`` into named loads of roughly equal size."""
    seq = F.col("seq")

    def is_at_or_after(bound: int | None, default: bool) -> Column:
        return F.lit(default) if bound is None else seq >= bound

    bounds = [None, *compute_quantile_boundaries(rows.select(seq), num_loads), None]
    for index, (low, high) in enumerate(pairwise(bounds)):
        yield f"load-{index}", rows.filter(
            is_at_or_after(low, True) & ~is_at_or_after(high, False)
        )


def hot_items_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the behaviour feed incrementally and return the stored item leaderboards."""
    store = ItemLeaderboardStore(spark, create_scratch_folder(spark, "output"))
    for load, behaviors in split_loads_by_arrival(BEHAVIORS.load(spark, data_dir)):
        store.merge(load, behaviors)
    return store.leaderboards.read().drop("period_ms")


def login_alerts_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the login feed incrementally and return the stored consecutive-failure alerts."""
    store = LoginAlertStore(spark, create_scratch_folder(spark, "output"))
    for load, logins in split_loads_by_arrival(LOGINS.load(spark, data_dir)):
        store.merge(load, logins)
    return store.alerts.read().drop("event_date")


def hot_urls_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all dates from the raw access log and return the stored URL leaderboards."""
    folder = create_scratch_folder(spark, "output")
    rebuild_url_leaderboards(ACCESS_LOG.raw.load(spark, data_dir), folder)
    return url_leaderboard_table(spark, folder).read()
