"""Predict at creation time whether an order will time out.

Payment outages occur at varying hours, so time of day is a weak signal. The strong signal is the
share of recent orders that are still pending, meaning that they have had no follow-up event.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.time import DAY, SECOND, Duration, EventTime, floor_to
from clicktide.models.holdout import start_of_latest_day
from clicktide.models.probability import fit_probability_model, with_probability
from clicktide.operators.running import min_after, min_before
from clicktide.operators.windows import (
    FIRST_END,
    LAST_END,
    WINDOW_END,
    SlidingWindow,
    sum_over_windows,
)
from clicktide.plans.orders import EVENTS_BY_ORDER, PAYMENT_TIMEOUT, is_create
from clicktide.sources.feeds import EVENT_TIME, ORDERS
from clicktide.sources.folders import materialize

FEATURES = (
    "reused_id",
    "day_sine",
    "day_cosine",
    "recently_slow",
    "recently_timed_out",
)

_RECENT_WINDOW = SlidingWindow("15 minutes", "1 minute")
_REUSE_AGE = "1 hour"

# Smooth the pending rate towards this prior when there are few recent orders.
_PRIOR_RATE = 0.3
_PRIOR_WEIGHT = 10


def create_features(
    events: DataFrame, timeout: Duration = PAYMENT_TIMEOUT
) -> DataFrame:
    """Return create events with the ``timed_out`` label and point-in-time correct ``FEATURES``."""
    time = EVENT_TIME.column
    timeout_ticks = EVENT_TIME.ticks(timeout)
    ordered = EVENTS_BY_ORDER.arrange(events).with_running(
        next_time=min_after(time), first_time=min_before(time)
    )
    age = F.coalesce(time - F.col("first_time"), F.lit(0))
    creates = materialize(
        ordered.rows.filter(is_create()).select(
            "seq",
            "order_id",
            "event_time",
            F.least(F.col("next_time") - time, F.lit(timeout_ticks)).alias("silence"),
            (age > EVENT_TIME.ticks(_REUSE_AGE)).alias("reused_id"),
        )
    )
    thresholds = {
        "recently_slow": timeout_ticks // 3,
        "recently_timed_out": timeout_ticks,
    }
    pending_rates = materialize(
        _compute_pending_rates(creates.filter(~F.col("reused_id")), thresholds)
    )
    angle = (time - EVENT_TIME.floor(DAY)) * (2 * math.pi / EVENT_TIME.ticks(DAY))
    return (
        creates.withColumn(
            WINDOW_END, floor_to(EVENT_TIME.millis, _RECENT_WINDOW.slide_ms)
        )
        .join(pending_rates, WINDOW_END, "left")
        .fillna(_PRIOR_RATE, list(thresholds))
        .withColumns({"day_sine": F.sin(angle), "day_cosine": F.cos(angle)})
        .withColumn("timed_out", F.col("silence") >= timeout_ticks)
    )


def _compute_pending_rates(creates: DataFrame, thresholds: dict[str, int]) -> DataFrame:
    """Compute the smoothed pending rate of the orders reaching each age threshold in a window."""
    known_at = EventTime("known_at", SECOND)
    threshold = F.col("wait")
    observations = creates.withColumn(
        "wait", F.explode(F.lit(list(thresholds.values())))
    )
    panes = (
        _RECENT_WINDOW.place(
            observations.withColumn(known_at.name, EVENT_TIME.column + threshold),
            known_at,
        )
        .groupBy("wait", FIRST_END, LAST_END)
        .agg(
            F.count("*").alias("creates"),
            F.count_if(F.col("silence") >= threshold).alias("silent"),
        )
    )
    pending_rate = (F.col("silent") + _PRIOR_RATE * _PRIOR_WEIGHT) / (
        F.col("creates") + _PRIOR_WEIGHT
    )

    def pending_rate_after(seconds: int) -> Column:
        return F.max(F.when(threshold == seconds, pending_rate))

    by_window = sum_over_windows(
        panes, ["wait"], _RECENT_WINDOW, "creates", "silent"
    ).groupBy(WINDOW_END)
    return by_window.agg(
        *(
            pending_rate_after(seconds).alias(name)
            for name, seconds in thresholds.items()
        )
    )


def predict_timeout_risks(
    events: DataFrame, cutoff: int, timeout: Duration = PAYMENT_TIMEOUT
) -> DataFrame:
    """Predict ``risk`` for orders created from ``cutoff`` on, training on those due by then."""
    creates = create_features(events, timeout)
    training_examples = creates.filter(
        EVENT_TIME.column + EVENT_TIME.ticks(timeout) <= cutoff
    )
    model = fit_probability_model(
        training_examples, FEATURES, "timed_out", penalty=0.001
    )
    risks = with_probability(model, creates.filter(EVENT_TIME.column >= cutoff), "risk")
    return risks.select(
        F.col("seq").alias("create_seq"), "order_id", "timed_out", "risk"
    )


def order_timeout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted timeout risk and actual outcome for each order of the latest day."""
    events = EVENTS_BY_ORDER.placeable(ORDERS.load(spark, data_dir))
    return predict_timeout_risks(
        events, start_of_latest_day(events.filter(is_create()))
    )
