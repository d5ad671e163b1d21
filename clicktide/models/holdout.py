"""Time-based holdout: reserve the latest day so models are evaluated after the training period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.time import DAY
from clicktide.sources.feeds import EVENT_TIME


def start_of_latest_day(df: DataFrame) -> int:
    """Return the start of the UTC day of the latest ``event_time``, or 0 for empty input."""
    (day_start,) = df.select(F.max(EVENT_TIME.floor(DAY))).first()
    return day_start or 0
