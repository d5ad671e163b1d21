"""Simulate a streaming job's late-data handling from the arrival order of stored rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.time import MILLISECOND, Duration, EventTime, duration_to_ticks
from clicktide.operators.running import KeyedOrder, max_before
from clicktide.operators.windows import FIRST_END, LAST_END, SlidingWindow

LAG = "lag_ms"


def with_lag(
    df: DataFrame,
    time: EventTime,
    arrival: Sequence[str] = ("seq",),
    per: Sequence[str] = (),
) -> DataFrame:
    """Add ``lag_ms``: how far a row is behind the maximum event time of earlier arrivals, or 0.

    Rows with a null event time are dropped. The running maximum is distributed across partitions to
    avoid a single-task bottleneck. ``per`` lists the key columns that identify independent feeds.
    """
    timestamped = df.filter(time.column.isNotNull())
    with_max_time = (
        KeyedOrder.of(timestamped, per, arrival)
        .with_running(_clock=max_before(time.millis))
        .rows
    )
    lag = F.greatest(F.col("_clock") - time.millis, F.lit(0))
    return with_max_time.withColumn(LAG, lag).drop("_clock")


def first_open_end(time: EventTime, window: SlidingWindow, delay: Duration) -> Column:
    """Return the end of the first window after a row's event time that was open on arrival.

    Requires the ``lag_ms`` column added by ``with_lag``.
    """
    lateness = F.greatest(F.col(LAG) - duration_to_ticks(delay, MILLISECOND), F.lit(0))
    return window.first_end(time.millis + lateness)


def assign_open_windows(
    df_with_lag: DataFrame, time: EventTime, window: SlidingWindow, delay: Duration
) -> DataFrame:
    """Assign windows like ``SlidingWindow.place``, skipping those closed before a row arrived."""
    windowed = window.place(df_with_lag, time).withColumn(
        FIRST_END, first_open_end(time, window, delay)
    )
    return windowed.filter(F.col(FIRST_END) <= F.col(LAST_END))
