"""Sliding window counts and leaderboards on streams.

A streaming aggregation over sliding windows keeps and updates one row per key and window, twelve
for the default windows. Here each batch is counted per key and pane, as tables are, and only the
panes of open windows are carried on. They are spread over a window once, when it is wanted.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.time import (
    MICROSECOND,
    MILLISECOND,
    Duration,
    EventTime,
    count_ticks,
)
from clicktide.operators.ranking import top_n_of_panes
from clicktide.operators.windows import (
    FIRST_END,
    LAST_END,
    WINDOW_END,
    SlidingWindow,
    sum_over_windows,
)
from clicktide.sources.folders import cached
from clicktide.streaming.carryover import Carryover
from clicktide.streaming.ordering import Stretch
from clicktide.streaming.runs import TIMESTAMP, StreamRun, interval

LATENESS_SCHEMA = "late_rows bigint, dropped_rows bigint, missed_windows bigint"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WindowCounter:
    """Counts a stream's rows per key and window, batch by batch.

    A window closes after the batch that takes the stream's time ``delay`` past its end. A late row
    misses the windows that have closed and counts in the others. Rows without a key are not
    counted, but move the stream's time.
    """

    key: str
    time: EventTime
    window: SlidingWindow
    count: str
    delay: Duration
    run: StreamRun

    @contextmanager
    def advance(self, rows: DataFrame, batch_id: int) -> Iterator[WindowStep]:
        """Add a batch. It takes effect when the block has delivered its results and ends."""
        carryover = Carryover.into(rows.sparkSession, self.run, batch_id)
        was_first = carryover.note.get("first_open")
        open_from = F.greatest(FIRST_END, F.lit(was_first))
        newest = F.max(self.time.millis).alias("newest")
        placed = self.window.place(rows, self.time).groupBy(
            self.key, FIRST_END, LAST_END
        )
        with cached(placed.agg(F.count("*").alias(self.count), newest)) as fresh:
            clock = F.max("newest") - count_ticks(self.delay, MILLISECOND)
            now_first = F.greatest(self.window.first_end(clock), F.lit(was_first))
            measures = self._lateness(open_from)
            summary = fresh.select(now_first, F.count(self.key), *measures)
            first_open, fresh_panes, late, _, missed = summary.first()
            if late:
                _log.warning(
                    "batch %d: %d late rows missed %d windows", batch_id, late, missed
                )
            counted = fresh.filter(F.isnotnull(self.key)).drop("newest")
            panes = carryover.with_carried("panes", counted).withColumn(
                FIRST_END, open_from
            )
            panes = panes.filter(F.col(FIRST_END) <= F.col(LAST_END))
            closes_windows = first_open != was_first
            size = fresh_panes + carryover.note.get("panes", 0)
            yield WindowStep(
                self, panes, size, first_open, closes_windows, fresh.select(measures)
            )
            still_open = panes.filter(F.col(LAST_END) >= F.lit(first_open))
            carried = carryover.carry(
                "panes", _merge_panes(still_open, self.key, self.count)
            )
        carryover.commit(first_open=first_open, panes=carried.count())

    def _lateness(self, open_from: Column) -> list[Column]:
        def total(weight: Column) -> Column:
            rows = F.when(F.isnotnull(self.key), F.col(self.count))
            return F.coalesce(F.sum(rows * weight.cast("bigint")), F.lit(0))

        missed = F.least(open_from, F.col(LAST_END) + self.window.slide_ms) - F.col(
            FIRST_END
        )
        return [
            total(missed > 0).alias("late_rows"),
            total(open_from > F.col(LAST_END)).alias("dropped_rows"),
            total(missed / self.window.slide_ms).alias("missed_windows"),
        ]


@dataclass(frozen=True)
class WindowStep:
    """The windows after one batch.

    ``panes`` hold all that counts in the windows that were open before it, in at most
    ``expected_panes`` rows. ``lateness`` is one row: how many of the batch's rows missed a window,
    how many missed all, and how many windows they missed.
    """

    counter: WindowCounter
    panes: DataFrame
    expected_panes: int
    first_open: int | None
    closes_windows: bool
    lateness: DataFrame

    @property
    def is_closed(self) -> Column:
        """Whether a row's window is complete."""
        return F.col(WINDOW_END) < F.lit(self.first_open)

    def closed_counts(self) -> DataFrame:
        """The count per key of each window that this batch closes."""
        return self._spread(self._closing_panes())

    def closed_leaderboards(self, top: int) -> DataFrame:
        """The ``top`` keys of each window that this batch closes. The long tail is never sorted."""
        key = self.counter.key
        window = self.counter.window
        count = self.counter.count
        panes = self._closing_panes()
        return top_n_of_panes(
            panes, key, window, top, count, expected_panes=self.expected_panes
        )

    def counts_so_far(self) -> DataFrame:
        """The count per key of each window that this batch closes or leaves open."""
        return self._spread(self.panes)

    def _closing_panes(self) -> DataFrame:
        last_closed = F.lit(self.first_open) - self.counter.window.slide_ms
        closing = self.panes.filter(F.col(FIRST_END) <= last_closed)
        return closing.withColumn(LAST_END, F.least(LAST_END, last_closed))

    def _spread(self, panes: DataFrame) -> DataFrame:
        key = self.counter.key
        window = self.counter.window
        count = self.counter.count
        return sum_over_windows(
            panes, [key], window, count, expected_panes=self.expected_panes
        )


def stream_windows(window: SlidingWindow) -> Column:
    """The grouping column, named ``window``, that puts a row into each of its windows."""
    return F.window(TIMESTAMP, interval(window.size), interval(window.slide))


def window_end() -> Column:
    """The end of the ``window`` column in epoch milliseconds."""
    return F.unix_millis("window.end").alias(WINDOW_END)


def last_tick(end_ms: Column, time: EventTime) -> Column:
    """The latest event time that lies before a window's end."""
    micros = end_ms * 1000 - 1
    return F.call_function("div", micros, F.lit(time.tick // MICROSECOND))


def completed_leaderboards(
    stretch: Stretch,
    counted: DataFrame,
    key: str,
    time: EventTime,
    window: SlidingWindow,
    top: int,
    count: str,
) -> DataFrame:
    """Add a stretch's counted rows to the open windows, and rank those that it completes."""
    placed = window.place(counted, time).select(key, FIRST_END, LAST_END, count)
    was_open = stretch.is_ahead(last_tick(F.col(LAST_END), time))
    known = stretch.carryover.with_carried("panes", placed).filter(was_open)
    panes = stretch.carryover.carry("panes", _merge_panes(known, key, count))
    boards = top_n_of_panes(panes, key, window, top, count)
    return boards.filter(stretch.covers(last_tick(F.col(WINDOW_END), time)))


def _merge_panes(panes: DataFrame, key: str, count: str) -> DataFrame:
    return panes.groupBy(key, FIRST_END, LAST_END).agg(F.sum(count).alias(count))
