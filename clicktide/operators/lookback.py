"""Lookback counts: for each row, count recent events with the same key in another table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.time import Duration, EventTime
from clicktide.operators.running import KeyedOrder, max_before, sum_before


def count_recent(
    rows: DataFrame,
    events: DataFrame,
    key: str,
    time: EventTime,
    count_col: str,
    lookback: Duration,
) -> DataFrame:
    """Add ``recent_count``, the key's event count in ``(time - lookback, time]``, to each row.

    ``events`` holds a count per key and time in ``count_col``. Also adds ``last_time``, the time of
    the key's latest event at or before the row, or null. Each event increments a running sum at its
    event time and decrements it ``lookback`` later, which avoids a range join.
    """

    def make_delta(timestamp: Column, amount: Column) -> Column:
        return F.struct(timestamp.alias(time.name), amount.alias("_change"))

    increment = make_delta(time.column, F.col(count_col))
    decrement = make_delta(time.column + time.ticks(lookback), -F.col(count_col))
    deltas = events.select(key, F.inline(F.array(increment, decrement)))
    other_cols = [name for name in rows.columns if name not in (key, time.name)]
    combined = rows.unionByName(deltas, allowMissingColumns=True).withColumn(
        "_is_row", F.isnull("_change")
    )
    counted = KeyedOrder.of(
        combined, [key], [time.name, "_is_row", *other_cols]
    ).with_running(
        recent_count=sum_before(F.col("_change")),
        last_time=max_before(F.when(F.col("_change") > 0, time.column)),
    )
    with_counts = counted.rows.filter("_is_row").fillna(0, ["recent_count"])
    return with_counts.select(*rows.columns, "recent_count", "last_time")
