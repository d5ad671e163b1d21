"""Burst detection: group each key's matching events by deadline.

Every event, matching or not, sets a deadline for its key a fixed duration later. A matching event
is assigned to the earliest deadline at or after its event time. A non-matching event therefore
never cancels a burst, but its deadline can separate two closely spaced matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.time import Duration
from clicktide.operators.running import (
    KeyedOrder,
    RunningAggregate,
    min_after,
    next_value,
)
from clicktide.operators.sequences import Timeline


def assign_deadlines(
    events: DataFrame, timeline: Timeline, condition: Column, within: Duration
) -> DataFrame:
    """Return the events that match ``condition``, each with its assigned ``deadline``.

    The deadline comes from the key's first event at or after ``time - within``. It is found by
    inserting a copy of the matching event at that earlier time and looking ahead. Unlike a range
    frame, the cost does not depend on how many events fall within the time limit.
    """
    assigned = _with_lookahead_deadlines(events, timeline, condition, within)
    return assigned.filter(~F.col("_sets_deadline")).select(*events.columns, "deadline")


def build_deadline_and_pair_rows(
    events: DataFrame, timeline: Timeline, condition: Column, within: Duration
) -> DataFrame:
    """Build the rows for counting both bursts and adjacent pairs, ordering the events only once.

    Each matching event produces two rows with its keys. One holds its ``deadline``. In the other,
    ``opens_pair`` is true if the next event also matches and occurs less than ``within`` later.
    """
    time = timeline.time.column
    sets_deadline = F.col("_sets_deadline")
    next_match = next_value(F.when(condition, time), among=sets_deadline)
    rows = _with_lookahead_deadlines(
        events, timeline, condition, within, _next_match=next_match
    )
    opens_pair = sets_deadline & (
        F.col("_next_match") - time < timeline.time.ticks(within)
    )
    deadline = F.when(~sets_deadline, F.col("deadline"))
    return rows.filter(condition).select(
        *timeline.keys, deadline.alias("deadline"), opens_pair.alias("opens_pair")
    )


def detect_bursts(
    events: DataFrame,
    timeline: Timeline,
    condition: Column,
    within: Duration | None,
    min_count: int = 2,
    count_col: str = "burst_size",
) -> DataFrame:
    """Return the first event of each burst that has at least ``min_count`` events.

    The burst size is stored in ``count_col``. With a time limit, the result also includes the
    burst's ``deadline``. Without one, all matching events for a key form a single burst.
    """
    if within is None:
        matches = timeline.placeable(events).filter(condition)
        deadline_cols = []
    else:
        matches = assign_deadlines(events, timeline, condition, within)
        deadline_cols = ["deadline"]
    first_event = F.min_by(F.struct(*events.columns), F.struct(*timeline.order))
    return (
        matches.groupBy(*timeline.keys, *deadline_cols)
        .agg(first_event.alias("_first"), F.count("*").alias(count_col))
        .filter(F.col(count_col) >= min_count)
        .select("_first.*", *deadline_cols, count_col)
    )


def _with_lookahead_deadlines(
    events: DataFrame,
    timeline: Timeline,
    condition: Column,
    within: Duration,
    **extra_aggs: RunningAggregate,
) -> DataFrame:
    """Return all events plus a backdated copy of each match that holds its ``deadline``."""
    time = timeline.time.column
    within_ticks = timeline.time.ticks(within)

    def make_marker(sort_time: Column, sets_deadline: bool) -> Column:
        return F.struct(
            sort_time.alias("_place"), F.lit(sets_deadline).alias("_sets_deadline")
        )

    sets_deadline = F.col("_sets_deadline")
    expanded = (
        timeline.placeable(events)
        .select(
            "*",
            F.inline(
                F.array(
                    make_marker(time, True), make_marker(time - within_ticks, False)
                )
            ),
        )
        .filter(sets_deadline | condition)
    )
    ordered = KeyedOrder.of(
        expanded, timeline.keys, ["_place", "_sets_deadline", *timeline.tie_break]
    )
    deadline = min_after(F.when(sets_deadline, time + within_ticks))
    return ordered.with_running(deadline=deadline, **extra_aggs).rows
