"""Throttling: keep at most one event per key in any interval of a given length."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.time import Duration
from clicktide.operators.sequences import Timeline

Batches = Iterator[pa.RecordBatch]


def throttle(
    events: DataFrame, timeline: Timeline, interval: Duration, count_col: str
) -> DataFrame:
    """Keep each key's first event, then each event at least ``interval`` after the last one kept.

    ``count_col`` counts the retained event plus the events it suppressed.

    Each decision depends on the previous one, so this cannot be a window function. Events are first
    aggregated to one row per key and tick, which bounds even a hot key's row count by the length of
    the time range. These rows then stream through a scan that holds one Arrow batch at a time.
    """
    time = timeline.time
    interval_ticks = time.ticks(interval)
    if interval_ticks == 0:
        raise ValueError("the pause must be positive")
    key_window = Window.partitionBy(*timeline.keys).orderBy(time.name)

    def count_up_to(offset: int) -> Column:
        return F.sum(count_col).over(
            key_window.rangeBetween(Window.unboundedPreceding, offset)
        )

    per_tick = (
        timeline.placeable(events)
        .groupBy(*timeline.keys, time.name)
        .agg(
            F.min_by(F.struct(*events.columns), F.struct(*timeline.order)).alias(
                "event"
            ),
            F.count("*").alias(count_col),
        )
        .select(
            "event",
            (count_up_to(interval_ticks - 1) - count_up_to(0) + F.col(count_col)).alias(
                "stands_for"
            ),
            F.least(
                time.column - F.lag(time.name).over(key_window), F.lit(interval_ticks)
            ).alias("gap"),
        )
        .sortWithinPartitions(*timeline.keys, time.name)
    )
    throttled = per_tick.mapInArrow(
        _make_throttle_scan(interval_ticks), per_tick.schema
    )
    return throttled.select("event.*", F.col("stands_for").alias(count_col))


def _make_throttle_scan(interval_ticks: int) -> Callable[[Batches], Batches]:
    """Build a scan that emits a row once ``interval_ticks`` have passed since the last one emitted.

    Each key's first row has a gap of one full interval, so the scan need not track key boundaries.
    """

    def scan(batches: Batches) -> Batches:
        next_allowed_time = interval_ticks
        for batch in batches:
            elapsed = np.cumsum(batch["gap"].to_numpy())
            next_indices = np.searchsorted(elapsed, elapsed + interval_ticks)
            selected_indices = []
            index = np.searchsorted(elapsed, next_allowed_time)
            while index < len(elapsed):
                selected_indices.append(index)
                next_allowed_time = elapsed[index] + interval_ticks
                index = next_indices[index]
            next_allowed_time -= elapsed[-1]
            yield batch.take(np.array(selected_indices, dtype=np.int64))

    return scan
