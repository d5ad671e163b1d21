"""Duration and event-time utilities.

Event times are integer ticks since the Unix epoch. All arithmetic uses these integers, so results
are independent of the session time zone.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

Duration = timedelta | str

_DURATION = re.compile(
    r"(\d+) *(microsecond|millisecond|second|minute|hour|day|week)s?"
)


def duration(value: Duration) -> timedelta:
    """Parse a duration such as ``"15 minutes"``. A ``timedelta`` is returned unchanged."""
    if isinstance(value, timedelta):
        return value
    match = _DURATION.fullmatch(value.strip())
    if match is None:
        raise ValueError(
            f"{value!r} is not a duration; write it like '2 seconds' or '1 hour'"
        )
    return timedelta(**{f"{match[2]}s": int(match[1])})


def duration_to_ticks(length: Duration, tick: timedelta) -> int:
    """Convert a duration to ticks. Raise ``ValueError`` if it is negative or loses precision."""
    ticks, remainder = divmod(duration(length), tick)
    if remainder or ticks < 0:
        raise ValueError(f"{length} is not a whole, non-negative multiple of {tick}")
    return ticks


def floor_to(value: Column, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step`` using exact arithmetic."""
    return value - F.pmod(value, F.lit(step))


def epoch_micros(df: DataFrame, column: str) -> Column:
    """Convert a timestamp column to epoch microseconds, treating ``timestamp_ntz`` as UTC."""
    data_type = df.schema[column].dataType
    if isinstance(data_type, TimestampType):
        return F.unix_micros(column)
    if isinstance(data_type, TimestampNTZType):
        # A cast or timestamp_diff would use the session time zone, which may have DST gaps.
        days = F.unix_date(F.col(column).cast("date")).cast("bigint")
        minutes = (days * 24 + F.hour(column)) * 60 + F.minute(column)
        seconds = F.extract(F.lit("SECOND"), column)
        return minutes * 60_000_000 + (seconds * 1_000_000).cast("bigint")
    raise TypeError(f"column {column!r} is {data_type.simpleString()}, not a timestamp")


@dataclass(frozen=True)
class EventTime:
    """A ``bigint`` epoch time column and its time unit (``tick``)."""

    name: str
    tick: timedelta

    def ticks(self, length: Duration) -> int:
        """Convert a duration to this column's unit."""
        return duration_to_ticks(length, self.tick)

    def floor(self, length: Duration) -> Column:
        """Round down to the start of an epoch-aligned period, in this column's unit."""
        return floor_to(self.column, self.ticks(length))

    @property
    def column(self) -> Column:
        return F.col(self.name)

    @property
    def timestamp(self) -> Column:
        return F.timestamp_micros(self.column * (self.tick // MICROSECOND))

    @property
    def millis(self) -> Column:
        """Epoch milliseconds, rounded down if the column has finer precision."""
        if self.tick < MILLISECOND:
            return self._periods(MILLISECOND)
        return self.column * (self.tick // MILLISECOND)

    @property
    def date(self) -> Column:
        """The UTC date."""
        return F.date_from_unix_date(self._periods(DAY).cast("int"))

    @property
    def text(self) -> Column:
        """The UTC time as ``yyyy-MM-dd HH:mm:ss``, with fractional seconds only if nonzero."""
        return F.timestamp_add("MILLISECOND", self.millis, _epoch_ntz()).cast("string")

    def _periods(self, length: timedelta) -> Column:
        return F.call_function("div", self.floor(length), F.lit(self.ticks(length)))


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")
