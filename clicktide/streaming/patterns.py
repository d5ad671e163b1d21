"""Streaming versions of the pattern matching and burst detection operators.

Each operator returns a writer for ``StreamRun.start``. Results are passed to ``write_batch`` in the
micro-batch that finalizes them, with the same schema as the corresponding batch operator. Events
are deduplicated on all columns, so a stream needs a unique tiebreaker such as ``seq``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clicktide.functions.time import Duration, duration
from clicktide.operators.bursts import detect_bursts
from clicktide.operators.sequences import TIMEOUT, Timeline, match_next, match_sequence
from clicktide.sources.folders import cached
from clicktide.streaming.ordering import EventTimeSlice, process_in_time_order
from clicktide.streaming.runs import BatchHandler, StreamRun


def stream_match_next(
    events: DataFrame,
    timeline: Timeline,
    first: Column,
    second: Column,
    within: Duration,
    delay: Duration,
    run: StreamRun,
    write_batch: BatchHandler,
    skip_others: bool = False,
) -> DataStreamWriter:
    """Resolve each ``first`` event at the key's next event, or at its deadline if none arrives.

    Only pending events are retained in state.
    """
    deadline = timeline.time.column + timeline.time.ticks(within)

    def process_slice(time_slice: EventTimeSlice) -> None:
        combined = time_slice.carryover.with_carried("waiting", time_slice.events)
        is_pending = (F.col("status") == TIMEOUT) & (deadline > time_slice.through)
        with cached(
            match_next(combined, timeline, first, second, within, skip_others)
        ) as results:
            write_batch(results.filter(~is_pending), time_slice.batch_id)
            time_slice.carryover.carry(
                "waiting", results.filter(is_pending).select(*combined.columns)
            )

    deadlines = F.when(first, F.array(deadline))
    return process_in_time_order(
        [events], timeline, delay, run, process_slice, deadlines
    )


def stream_match_sequence(
    events: DataFrame,
    timeline: Timeline,
    steps: Sequence[Column],
    within: Duration,
    delay: Duration,
    run: StreamRun,
    write_batch: BatchHandler,
) -> DataStreamWriter:
    """Emit each match at its last event. A key's state expires after ``within`` of inactivity."""

    def process_slice(time_slice: EventTimeSlice) -> None:
        matches = find_matches_ending_in(
            time_slice, time_slice.events, timeline, steps, within
        )
        write_batch(matches, time_slice.batch_id)

    return process_in_time_order([events], timeline, delay, run, process_slice)


def find_matches_ending_in(
    time_slice: EventTimeSlice,
    events: DataFrame,
    timeline: Timeline,
    steps: Sequence[Column],
    within: Duration,
) -> DataFrame:
    """Return matches ending at one of the slice's ``events``, even if they began before it."""
    combined = time_slice.with_recent("events", events, timeline.time, within)
    matches = match_sequence(combined, timeline, steps, within)
    return matches.filter(time_slice.covers(timeline.time.column))


def stream_bursts(
    events: DataFrame,
    timeline: Timeline,
    condition: Column,
    within: Duration,
    delay: Duration,
    run: StreamRun,
    write_batch: BatchHandler,
    min_count: int = 2,
    count_col: str = "burst_size",
) -> DataStreamWriter:
    """Emit each burst at its deadline. A key's state expires after ``2 * within`` of inactivity."""

    def process_slice(time_slice: EventTimeSlice) -> None:
        # Look back one interval for a deadline's events and another for competing deadlines.
        combined = time_slice.with_recent(
            "events", time_slice.events, timeline.time, 2 * duration(within)
        )
        bursts = detect_bursts(
            combined, timeline, condition, within, min_count, count_col
        )
        write_batch(
            bursts.filter(time_slice.covers(F.col("deadline"))), time_slice.batch_id
        )

    deadlines = F.array(timeline.time.column + timeline.time.ticks(within))
    return process_in_time_order(
        [events], timeline, delay, run, process_slice, deadlines
    )
