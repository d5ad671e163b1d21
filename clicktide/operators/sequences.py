"""Pattern matching over consecutive events for each key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.time import Duration, EventTime
from clicktide.operators.running import KeyedOrder, next_value

MATCHED = "matched"
INTERRUPTED = "interrupted"
TIMEOUT = "timeout"


@dataclass(frozen=True)
class Timeline:
    """The partition keys, event time and tie-breakers that define an event sequence."""

    keys: tuple[str, ...]
    time: EventTime
    tie_break: tuple[str, ...] = ()

    @property
    def order(self) -> tuple[str, ...]:
        return (self.time.name, *self.tie_break)

    @property
    def is_placeable(self) -> Column:
        return reduce(and_, map(F.isnotnull, (*self.keys, self.time.name)))

    def placeable(self, events: DataFrame) -> DataFrame:
        """Drop events with a null key or event time, which are excluded from all patterns."""
        return events.filter(self.is_placeable)

    def arrange(self, events: DataFrame) -> KeyedOrder:
        """Order each key's events by event time and tie-breakers."""
        return KeyedOrder.of(self.placeable(events), self.keys, self.order)


def match_next(
    events: DataFrame,
    timeline: Timeline,
    first_condition: Column,
    next_condition: Column,
    within: Duration,
    skip_unmatched: bool = False,
) -> DataFrame:
    """Classify each event that matches ``first_condition`` by the event that follows it.

    Returns those events with two extra columns. ``next`` is a struct of the key's next event,
    regardless of the time limit, or null. ``status`` is ``timeout`` if no event follows less than
    ``within`` later, ``matched`` if one does and it matches ``next_condition``, and ``interrupted``
    otherwise. With ``skip_unmatched``, only events that match ``next_condition`` can be next, so
    the status is never ``interrupted``.
    """
    candidate = F.struct(
        F.struct(*events.columns).alias("event"), next_condition.alias("fits")
    )
    with_next = timeline.arrange(events).with_running(
        _follower=next_value(
            candidate, among=next_condition if skip_unmatched else None
        )
    )
    next_event = F.col("_follower.event")
    status = match_status(
        timeline.time, next_event[timeline.time.name], F.col("_follower.fits"), within
    )
    return with_next.rows.filter(first_condition).select(
        *events.columns, next_event.alias("next"), status.alias("status")
    )


def match_status(
    time: EventTime, next_time: Column, is_match: Column, within: Duration
) -> Column:
    """Derive an event's status from the next event's time (null if none) and whether it matches."""
    within_limit = next_time - time.column < time.ticks(within)
    return (
        F.when(within_limit & is_match, MATCHED)
        .when(within_limit, INTERRUPTED)
        .otherwise(TIMEOUT)
    )


def match_sequence(
    events: DataFrame, timeline: Timeline, steps: Sequence[Column], within: Duration
) -> DataFrame:
    """Find consecutive events that match ``steps`` in order and span less than ``within``.

    Returns the last event of each match, with the time and tie-breakers of its first event in the
    struct ``first``. Matches may overlap.
    """
    *prior_steps, last_step = steps
    if not prior_steps:
        start = F.struct(*timeline.order)
        return timeline.placeable(events).filter(last_step).withColumn("first", start)
    match_flags = [
        step.alias(f"_fits_{offset}")
        for offset, step in enumerate(reversed(prior_steps))
    ]
    rows = timeline.arrange(events).with_previous(
        "_before", len(prior_steps), *match_flags
    )
    preceding = [F.col("_before")[offset] for offset in range(len(prior_steps))]
    all_match = reduce(
        and_,
        (row[f"_fits_{offset}"] for offset, row in enumerate(preceding)),
        last_step,
    )
    start = F.struct(*(preceding[-1][name].alias(name) for name in timeline.order))
    within_limit = timeline.time.column - start[
        timeline.time.name
    ] < timeline.time.ticks(within)
    return rows.filter(all_match & within_limit).select(
        *events.columns, start.alias("first")
    )


def label_runs(
    events: DataFrame, timeline: Timeline, condition: Column, within: Duration
) -> DataFrame:
    """Group consecutive matching events into runs in which every gap is less than ``within``.

    Returns those events with ``run``, a struct of the time and tie-breakers of the run's start.
    """
    within_ticks = timeline.time.ticks(within)
    time = F.when(condition, timeline.time.column)
    rows = timeline.arrange(events).with_segment(
        "run", time, lambda prev, curr: curr - prev < within_ticks
    )
    return rows.filter(condition).select(*events.columns, "run")
