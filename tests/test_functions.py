"""Tests for duration parsing, event-time conversion and binary search over ranges."""

from bisect import bisect_right
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from clicktide.functions.ranges import with_range_index
from clicktide.functions.time import MICROSECOND, EventTime, duration, epoch_micros
from clicktide.sources.feeds import EVENT_MS, EVENT_TIME
from tests.support import collect_sorted_rows


def test_parses_duration_strings():
    assert duration("15 minutes") == timedelta(minutes=15)
    assert duration("1 hour") == duration(timedelta(hours=1))
    assert EVENT_MS.ticks("5 seconds") == 5000


@pytest.mark.parametrize(
    "length", ["soon", "1.5 seconds", "1500 milliseconds", timedelta(-1)]
)
def test_rejects_durations_not_representable_in_ticks(length):
    with pytest.raises(ValueError):
        EVENT_TIME.ticks(length)


def test_event_times_use_utc_and_round_down(spark):
    event_time = EventTime("micros", MICROSECOND)
    dst_gap_micros = 1_741_487_400_250_000
    df = spark.createDataFrame([(-1,), (dst_gap_micros,)], "micros bigint")
    converted_df = df.select(event_time.millis, event_time.date, event_time.text).toDF(
        "millis", "date", "text"
    )
    assert collect_sorted_rows(converted_df) == [
        (-1, date(1969, 12, 31), "1969-12-31 23:59:59.999"),
        (1_741_487_400_250, date(2025, 3, 9), "2025-03-09 02:30:00.25"),
    ]


def test_timestamp_and_timestamp_ntz_have_same_epoch_micros(spark):
    df = spark.sql(
        "SELECT TIMESTAMP '2025-03-09 02:30:00.000001Z' AS zoned, "
        "TIMESTAMP_NTZ '2025-03-09 02:30:00.000001' AS plain, 1 AS number"
    )
    epoch_values = df.select(
        epoch_micros(df, "zoned"), epoch_micros(df, "plain")
    ).first()
    assert set(epoch_values) == {1_741_487_400_000_001}
    with pytest.raises(TypeError):
        epoch_micros(df, "number")


@pytest.mark.parametrize(
    "cuts", [[], [3], [5, 5, 2], list(range(0, 40, 5)), list(range(31))]
)
def test_range_index_matches_bisect_right(spark, cuts):
    indexed_df = with_range_index(spark.range(-2, 42), "range", F.col("id"), cuts)
    assert collect_sorted_rows(indexed_df) == [
        (n, bisect_right(sorted(cuts), n)) for n in range(-2, 42)
    ]
