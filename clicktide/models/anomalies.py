"""Unsupervised anomaly detection to distinguish crawlers and scanners from shoppers.

The baseline is the median and spread of a few features across all clients. Each client counts once,
so the quantiles are robust to the few clients that send most requests. Request volume and all-day
activity are not features, because they would also flag an office sharing one IP address.
Burstiness is therefore measured relative to the client's own mean rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.text import extract_url_path
from clicktide.functions.time import MINUTE
from clicktide.plans.urls import build_url_leaderboards, filter_valid_requests
from clicktide.sources.feeds import EVENT_MS, REQUESTS
from clicktide.sources.folders import materialize, temporary_folder

# Higher values are more suspicious for every feature. The standard deviation has a floor so that
# small deviations in a near-constant feature are not flagged as anomalies.
_MIN_STDDEV = {
    "burstiness": 0.25,
    "no_revisits": 0.05,
    "obscure_paths": 0.05,
    "odd_methods": 0.05,
}
_COMMON_METHODS = ("GET", "POST")
_RARE_PATH_SHARE = 0.002
_ANOMALY_THRESHOLD = 4.0

# Pseudocount added to each rate's denominator to shrink the rates of clients with few requests.
_SMOOTHING_COUNT = 10

# In a normal distribution the 90th percentile lies this many standard deviations above the median.
_SIGMAS_TO_P90 = 1.2816


def _build_client_features(requests: DataFrame, scratch_dir: str) -> DataFrame:
    """Compute ``request_count`` and the anomaly features for each ``ip``."""
    valid_requests = (
        filter_valid_requests(requests)
        .filter(F.isnotnull("ip"))
        .withColumn("path", extract_url_path(F.col("url")))
    )
    is_uncommon_method = ~F.col("method").isin(*_COMMON_METHODS)
    aggregates = F.count("*").alias("n"), F.count_if(is_uncommon_method).alias("odd")
    visits = materialize(
        valid_requests.groupBy("ip", "path").agg(*aggregates), scratch_dir
    )
    clients_per_path = materialize(
        visits.groupBy("path").agg(F.count("*").alias("clients")), scratch_dir
    )
    (max_clients,) = clients_per_path.select(F.max("clients")).first()
    is_rare_path = F.col("clients") - 1 <= F.lit(max_clients) * _RARE_PATH_SHARE

    def smoothed_rate(count: Column) -> Column:
        return count / (F.sum("n") + _SMOOTHING_COUNT)

    request_features = (
        visits.join(clients_per_path, "path")
        .groupBy("ip")
        .agg(
            F.sum("n").alias("request_count"),
            smoothed_rate(F.count("*")).alias("no_revisits"),
            smoothed_rate(F.sum(F.when(is_rare_path, F.col("n")).otherwise(0))).alias(
                "obscure_paths"
            ),
            smoothed_rate(F.sum("odd")).alias("odd_methods"),
        )
    )
    minute = EVENT_MS.floor(MINUTE).alias("minute")
    by_minute = valid_requests.groupBy("ip", minute).agg(F.count("event_ms").alias("n"))
    by_minute = materialize(by_minute, scratch_dir)
    (n_minutes,) = by_minute.select(F.count_distinct("minute")).first()
    burstiness = F.log1p(F.max("n")) - F.log1p(F.sum("n") / max(n_minutes, 1))
    timing_features = by_minute.groupBy("ip").agg(burstiness.alias("burstiness"))
    return request_features.join(timing_features, "ip")


def score_clients(requests: DataFrame) -> DataFrame:
    """Return ``ip, request_count, score, reason, is_unusual`` for every client.

    ``score`` is the distance above the baseline, in robust standard deviations, and ``reason``
    is the feature that contributes most to it.
    """
    with temporary_folder(requests.sparkSession, "traits") as scratch_dir:
        features = materialize(
            _build_client_features(requests, scratch_dir), scratch_dir
        )
        return materialize(_compute_anomaly_scores(features))


def _compute_anomaly_scores(features: DataFrame) -> DataFrame:
    baseline = features.select(
        *(F.percentile_approx(name, [0.5, 0.9]).alias(name) for name in _MIN_STDDEV)
    )
    quantiles = baseline.first()

    def clipped_z_score(name: str) -> Column:
        median, p90 = quantiles[name] or (0.0, 0.0)
        stddev = max((p90 - median) / _SIGMAS_TO_P90, _MIN_STDDEV[name])
        return F.greatest((F.col(name) - median) / stddev, F.lit(0.0))

    score = F.sqrt(sum(clipped_z_score(name) ** 2 for name in _MIN_STDDEV))
    top_feature = F.greatest(
        *(
            F.struct(clipped_z_score(name).alias("excess"), F.lit(name).alias("trait"))
            for name in _MIN_STDDEV
        )
    )
    return features.select(
        "ip",
        "request_count",
        score.alias("score"),
        F.when(score > 0, top_feature["trait"]).alias("reason"),
        (score >= _ANOMALY_THRESHOLD).alias("is_unusual"),
    )


def client_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly score and top contributing feature for each client IP."""
    return score_clients(REQUESTS.load(spark, data_dir))


def hot_urls_of_usual_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the URL leaderboards, excluding requests from anomalous clients."""
    requests = REQUESTS.load(spark, data_dir)
    anomalous_ips = score_clients(requests).filter("is_unusual").select("ip")
    return build_url_leaderboards(requests.join(anomalous_ips, "ip", "left_anti"))
