"""Forecast each active item's views for the next hour.

A linear model combines the item's views over the last 15 minutes, few hours and day, adjusted for
daily seasonality. It learns that isolated views are mostly noise and that spikes tend to persist.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktide.functions.time import DAY, HOUR
from clicktide.models.holdout import start_of_latest_day
from clicktide.plans.items import filter_page_views
from clicktide.sources.feeds import BEHAVIORS, EVENT_TIME
from clicktide.sources.folders import materialize

_HOUR = EVENT_TIME.ticks(HOUR)
_DAY = EVENT_TIME.ticks(DAY)
_HOURS_OF_DAY = range(0, _DAY, _HOUR)

# With no training history, fall back to half of the previous hour's views.
_DEFAULT_LAG_COEFFICIENT = 0.5
_SEASONALITY_SMOOTHING = 0.05


def build_hourly_examples(views: DataFrame) -> DataFrame:
    """Build lag features and the ``actual_count`` label per item and hour following a view."""
    item_window = Window.partitionBy("item_id").orderBy("hour_start")

    def sum_views(first_hour: int, last_hour: int) -> Column:
        frame = item_window.rangeBetween(first_hour * _HOUR, last_hour * _HOUR)
        return F.coalesce(F.sum("previous_count").over(frame), F.lit(0))

    offset_in_hour = EVENT_TIME.column - EVENT_TIME.floor(HOUR)
    return (
        views.groupBy((EVENT_TIME.floor(HOUR) + _HOUR).alias("hour_start"), "item_id")
        .agg(
            F.count("*").alias("previous_count"),
            F.count_if(offset_in_hour >= _HOUR * 3 // 4).alias("last_quarter"),
        )
        .withColumns(
            {
                "actual_count": sum_views(1, 1),
                "earlier_hours": sum_views(-2, -1),
                "earlier_day": sum_views(-24, -1),
            }
        )
    )


def forecast_views(views: DataFrame, day_start: int) -> DataFrame:
    """Forecast each hour of a day from earlier views, training only on data before that day."""
    hour_start = F.col("hour_start")
    examples = materialize(build_hourly_examples(views))
    is_training = hour_start < day_start
    seasonality = _daily_seasonality(examples.filter(is_training))
    is_forecast_day = ~is_training & (hour_start < day_start + _DAY)
    if seasonality is None:
        fallback_prediction = F.col("previous_count") * _DEFAULT_LAG_COEFFICIENT
        predictions = examples.withColumn("prediction", fallback_prediction)
    else:
        features = _features(seasonality)
        stages = [
            VectorAssembler(inputCols=list(features), outputCol="features"),
            LinearRegression(labelCol="actual_count", regParam=1e-3, solver="normal"),
        ]
        featurized = examples.withColumns(features)
        predictions = (
            Pipeline(stages=stages)
            .fit(featurized.filter(is_training))
            .transform(featurized)
        )
    return predictions.filter(is_forecast_day).select(
        "hour_start",
        "item_id",
        "previous_count",
        "actual_count",
        F.greatest("prediction", F.lit(0.0)).alias("predicted_count"),
    )


def _daily_seasonality(history: DataFrame) -> list[float] | None:
    """Return smoothed traffic per hour of day relative to the mean, or None without history."""
    hour_of_day = F.pmod(F.col("hour_start") - _HOUR, F.lit(_DAY))
    by_hour = history.groupBy(hour_of_day).sum("previous_count")
    view_counts = dict(by_hour.collect())
    if not view_counts:
        return None
    mean = sum(view_counts.values()) / len(_HOURS_OF_DAY)
    return [
        view_counts.get(hour, 0) / mean + _SEASONALITY_SMOOTHING
        for hour in _HOURS_OF_DAY
    ]


def _features(seasonality: list[float]) -> dict[str, Column]:
    def seasonal_factor(time: Column) -> Column:
        return F.get(
            F.lit(seasonality), (F.pmod(time, F.lit(_DAY)) / _HOUR).cast("int")
        )

    target_factor = seasonal_factor(F.col("hour_start"))
    seasonal_ratio = target_factor / seasonal_factor(F.col("hour_start") - _HOUR)
    expected = F.col("previous_count") * seasonal_ratio
    return {
        "previous_count": F.col("previous_count"),
        "hour_in_rhythm": expected,
        "quarter_in_rhythm": F.col("last_quarter") * seasonal_ratio,
        "earlier_in_rhythm": F.col("earlier_hours") * seasonal_ratio,
        "steady_part": F.least(
            expected, F.col("earlier_day") / len(_HOURS_OF_DAY) * target_factor
        ),
    }


def item_view_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly predicted and actual item views for the latest day."""
    views = filter_page_views(BEHAVIORS.load(spark, data_dir))
    return forecast_views(views, start_of_latest_day(views))
