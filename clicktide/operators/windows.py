"""Count aggregations over sliding event-time windows.

Spark's ``window`` function copies each row into every window that contains it before aggregating.
These operators pre-aggregate instead. Rows with the same key and the same range of windows form a
*pane*; only panes are shuffled, and they are expanded into windows afterwards, within each task.
A hot key therefore costs at most one row per pane. Tasks buffer panes, never the expanded windows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.time import (
    MILLISECOND,
    Duration,
    EventTime,
    duration_to_ticks,
    floor_to,
)
from clicktide.session import get_parallelism, get_shuffle_partitions

WINDOW_END = "window_end_ms"
WINDOW_END_TIME = EventTime(WINDOW_END, MILLISECOND)

# End times of the first and last windows that a row or pane contributes to.
FIRST_END = "first_end_ms"
LAST_END = "last_end_ms"

_PANES_PER_TASK = 250_000

# A group is hot if it has more than a quarter of the average number of visits per partition.
_HOT_GROUPS_PER_PARTITION = 4
_MAX_HOT_GROUPS = 8_192
_VISITS_PER_SAMPLE = 1_000
_MIN_SAMPLES = 20


@dataclass(frozen=True)
class SlidingWindow:
    """End-exclusive windows of length ``size`` that start at every multiple of ``slide``."""

    size: Duration
    slide: Duration

    def __post_init__(self) -> None:
        if not 0 < self.slide_ms <= self.size_ms:
            raise ValueError(
                f"the slide ({self.slide}) must be positive and at most {self.size}"
            )

    @classmethod
    def tumbling(cls, size: Duration) -> SlidingWindow:
        """Create a tumbling (non-overlapping) window."""
        return cls(size, size)

    @property
    def size_ms(self) -> int:
        return duration_to_ticks(self.size, MILLISECOND)

    @property
    def slide_ms(self) -> int:
        return duration_to_ticks(self.slide, MILLISECOND)

    @property
    def overlap(self) -> int:
        """The maximum number of windows that contain a single timestamp."""
        return -(-self.size_ms // self.slide_ms)

    def first_end(self, timestamp_ms: Column) -> Column:
        """Return the end time of the first window that ends after the timestamp."""
        return floor_to(timestamp_ms - self.size_ms, self.slide_ms) + (
            self.slide_ms + self.size_ms
        )

    def last_end(self, timestamp_ms: Column) -> Column:
        """Return the end time of the last window that contains the timestamp."""
        return floor_to(timestamp_ms, self.slide_ms) + self.size_ms

    def ends(
        self, first: Column | str = FIRST_END, last: Column | str = LAST_END
    ) -> Column:
        """Return an array of window end times from ``first`` to ``last``, inclusive."""
        return F.sequence(first, last, F.lit(self.slide_ms).cast("bigint"))

    def place(self, rows: DataFrame, time: EventTime) -> DataFrame:
        """Add each row's first and last window end times, dropping rows with a null event time."""
        return rows.filter(time.column.isNotNull()).withColumns(
            {
                FIRST_END: self.first_end(time.millis),
                LAST_END: self.last_end(time.millis),
            }
        )


def count_panes(
    windowed_df: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Count rows per key and pane. The input must already have window ranges assigned."""
    return windowed_df.groupBy(*keys, FIRST_END, LAST_END).agg(
        F.count("*").alias(count_col)
    )


def count_distinct_panes(
    windowed_df: DataFrame,
    keys: Sequence[str],
    member: str,
    window: SlidingWindow,
    count_col: str,
    scan_first: bool = False,
) -> DataFrame:
    """Return panes that sum to the exact distinct count of non-null ``member`` values per window.

    A returning member is counted only in the windows that its previous visit does not cover.
    This makes distinct counts additive without storing a set of members.

    Use ``scan_first`` when the input is cheap to rescan. It eagerly samples for skew, avoiding two
    shuffles that only guard against it. Only hot visitors are deduplicated up front and, unless a
    slide is hot, the panes are partitioned by slide, as leaderboards require. The scan affects only
    how the work is distributed; the resulting panes are the same either way.
    """
    visitor_keys = [*keys, member]
    visits = windowed_df.filter(F.col(member).isNotNull()).select(
        *visitor_keys, FIRST_END, LAST_END
    )
    if not scan_first:
        return count_panes(
            _trim_overlapping_windows(visits.distinct(), visitor_keys, window),
            keys,
            count_col,
        )
    visitor_hash = F.xxhash64(*visitor_keys)
    estimated_visits, hot_visitors, has_hot_slide = _estimate_load(visits, visitor_hash)
    if hot_visitors:
        is_hot = visitor_hash.isin(hot_visitors)
        visits = visits.filter(~is_hot).union(visits.filter(is_hot).distinct())
    trimmed_visits = _trim_overlapping_windows(
        gather(visits, visitor_keys, estimated_visits), visitor_keys, window
    )
    if not has_hot_slide:
        # Partial and final aggregation now both follow the shuffle, so tasks hold each pane twice.
        trimmed_visits = gather(trimmed_visits, [LAST_END], 2 * estimated_visits)
    return count_panes(trimmed_visits, keys, count_col)


def _trim_overlapping_windows(
    visits: DataFrame, visitor: Sequence[str], window: SlidingWindow
) -> DataFrame:
    """Trim each visit to the windows not covered by the previous one, dropping it if none remain."""
    window_spec = Window.partitionBy(*visitor).orderBy(LAST_END, FIRST_END)
    first_new_end = F.greatest(
        FIRST_END, F.lag(LAST_END).over(window_spec) + window.slide_ms
    )
    return visits.withColumn(FIRST_END, first_new_end).filter(
        F.col(FIRST_END) <= F.col(LAST_END)
    )


def _estimate_load(visits: DataFrame, visitor: Column) -> tuple[int, list[int], bool]:
    """Sample visits to estimate their count, the hot visitors, and whether any slide is hot."""
    target_groups = _HOT_GROUPS_PER_PARTITION * get_shuffle_partitions(
        visits.sparkSession
    )
    max_hot_groups = min(target_groups, _MAX_HOT_GROUPS)
    largest_groups = (
        visits.sample(1 / _VISITS_PER_SAMPLE, seed=0)
        .select(visitor.alias("visitor"), F.col(LAST_END).alias("slide"))
        .groupingSets([[], ["visitor"], ["slide"]], "visitor", "slide")
        .agg(F.count("*").alias("samples"))
        .filter(F.col("samples") >= _MIN_SAMPLES)
        .orderBy(F.desc("samples"))
        # Fetch the grand total plus the maximum possible number of hot visitors and hot slides.
        .take(1 + 2 * max_hot_groups)
    )
    sample_size = largest_groups[0].samples if largest_groups else 0
    hot_groups = [
        group
        for group in largest_groups
        if group.samples * max_hot_groups > sample_size
    ]
    hot_visitors = [group.visitor for group in hot_groups if group.visitor is not None]
    return (
        sample_size * _VISITS_PER_SAMPLE,
        hot_visitors,
        any(group.slide is not None for group in hot_groups),
    )


def gather(
    panes: DataFrame, keys: Sequence[str], expected_panes: int | None = None
) -> DataFrame:
    """Repartition panes by key, scaling the partition count with ``expected_panes`` if given.

    This limits task size; adaptive query execution never exceeds the session's partition count here.
    """
    if expected_panes is None:
        return panes.repartition(*keys)
    num_partitions = max(
        get_parallelism(panes.sparkSession), expected_panes // _PANES_PER_TASK + 1
    )
    return panes.repartition(num_partitions, *keys)


def sum_over_windows(
    panes: DataFrame,
    keys: Sequence[str],
    window: SlidingWindow,
    *counts: str,
    expected_panes: int | None = None,
) -> DataFrame:
    """Sum panes into one row per window and key. Counts must be integers; null is treated as 0."""
    if keys:
        return sum_gathered(gather(panes, keys, expected_panes), keys, window, *counts)
    by_window = panes.withColumn(WINDOW_END, F.explode(window.ends())).groupBy(
        WINDOW_END
    )
    return by_window.agg(
        *(F.sum(F.zeroifnull(count_col)).alias(count_col) for count_col in counts)
    )


def sum_gathered(
    panes: DataFrame, keys: Sequence[str], window: SlidingWindow, *counts: str
) -> DataFrame:
    """Compute ``sum_over_windows`` without a shuffle for panes already partitioned by key.

    A key's sums change only at the two boundaries where a pane enters or leaves. The running total
    at a boundary applies to all windows up to the next one, so their rows are emitted unbuffered.
    """

    def build_delta(end: Column, sign: int) -> Column:
        changes = (
            (F.zeroifnull(count_col) * sign).alias(count_col) for count_col in counts
        )
        return F.struct(end.alias("_edge"), F.lit(sign).alias("_panes"), *changes)

    deltas = F.array(
        build_delta(F.col(FIRST_END), 1),
        build_delta(F.col(LAST_END) + window.slide_ms, -1),
    )
    window_spec = Window.partitionBy(*keys).orderBy("_edge")
    cumulative_spec = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = panes.select(*keys, F.inline(deltas)).select(
        *keys,
        F.col("_edge").alias(FIRST_END),
        (F.lead("_edge").over(window_spec) - window.slide_ms).alias(LAST_END),
        *(
            F.sum(name).over(cumulative_spec).alias(name)
            for name in ("_panes", *counts)
        ),
    )
    non_empty_ranges = totals.filter(
        (F.col("_panes") > 0) & (F.col(FIRST_END) <= F.col(LAST_END))
    )
    return non_empty_ranges.select(
        F.explode(window.ends()).alias(WINDOW_END), *keys, *counts
    )


def count_per_window(
    rows: DataFrame,
    keys: Sequence[str],
    time: EventTime,
    window: SlidingWindow,
    count_col: str,
) -> DataFrame:
    """Count rows per window and key, omitting combinations with no rows.

    If windows overlap, this eagerly counts the input to size the tasks that sort the panes.
    """
    windowed_df = window.place(rows, time)
    if window.overlap == 1:
        by_window = windowed_df.groupBy(F.col(LAST_END).alias(WINDOW_END), *keys)
        return by_window.agg(F.count("*").alias(count_col))
    panes = count_panes(windowed_df, keys, count_col)
    return sum_over_windows(
        panes, keys, window, count_col, expected_panes=windowed_df.count()
    )
