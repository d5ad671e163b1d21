"""Score account takeover risk from login history.

Failure count alone is a weak signal, since owners mistype and clients retry. The stronger signal is
a successful login from an IP address with a high failure rate that the account used only briefly.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.models.probability import fit_probability_model, with_probability
from clicktide.plans.logins import is_failure, is_success
from clicktide.sources.feeds import ACCOUNT_REVIEWS, EVENT_TIME, LOGINS
from clicktide.sources.folders import (
    materialize,
    create_scratch_folder,
    temporary_folder,
)

_SHORT_USE_DURATION = "1 hour"
_HOLDOUT_MODULUS = 5


def build_account_features(logins: DataFrame) -> DataFrame:
    """Build numeric features per ``user_id`` using only login events."""
    with temporary_folder(logins.sparkSession, "features") as scratch_dir:
        return materialize(_features(logins, scratch_dir))


def _features(logins: DataFrame, scratch_dir: str) -> DataFrame:
    duration = F.max("event_time") - F.min("event_time")
    user_ip_stats = materialize(
        logins.filter(F.isnotnull("user_id"))
        .groupBy("user_id", "ip")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(is_failure()).alias("failures"),
            F.count_if(is_success()).alias("successes"),
            F.count_if(F.col("event_type") == "locked").alias("lockouts"),
            (duration < EVENT_TIME.ticks(_SHORT_USE_DURATION)).alias("brief"),
        ),
        scratch_dir,
    )
    smoothed_failure_rate = (F.sum("failures") + 1) / (F.sum("attempts") + 3)
    ip_failure_rates = user_ip_stats.groupBy("ip").agg(
        smoothed_failure_rate.alias("failure_rate")
    )

    has_success = F.col("successes") > 0
    is_short_use = F.col("brief") & F.isnotnull("ip")

    def max_if(col_name: str, condition: Column) -> Column:
        return F.coalesce(F.max(F.when(condition, F.col(col_name))), F.lit(0))

    features = {
        "log_failures": F.log1p(F.sum("failures")),
        "log_successes": F.log1p(F.sum("successes")),
        "log_lockouts": F.log1p(F.sum("lockouts")),
        "log_addresses": F.log1p(F.count("ip")),
        "log_brief_entries": F.log1p(F.count_if(has_success & is_short_use)),
        "log_guesses_at_brief_entry": F.log1p(
            max_if("failures", has_success & is_short_use)
        ),
        "worst_entry_rate": max_if("failure_rate", has_success),
        "worst_brief_entry_rate": max_if("failure_rate", has_success & is_short_use),
    }
    by_user = user_ip_stats.join(
        materialize(ip_failure_rates, scratch_dir), "ip", "left"
    ).groupBy("user_id")
    return by_user.agg(*(value.alias(name) for name, value in features.items()))


def build_account_labels(reviews: DataFrame) -> DataFrame:
    """Label each ``user_id`` by whether any review marks it compromised; null if all undecided."""
    return reviews.groupBy("user_id").agg(F.bool_or("compromised").alias("label"))


def train_takeover_model(
    features: DataFrame, labels: DataFrame, model_path: str
) -> PipelineModel:
    """Train on the labelled accounts and save the model to ``model_path``, which must not exist."""
    feature_cols = [name for name in features.columns if name != "user_id"]
    model = fit_probability_model(
        features.join(labels, "user_id"), feature_cols, "label", penalty=0.01
    )
    model.save(model_path)
    return model


def score_logins(logins: DataFrame, model_path: str) -> DataFrame:
    """Return ``user_id, score`` for the given logins using a saved model, without retraining."""
    scored = with_probability(
        PipelineModel.load(model_path), build_account_features(logins), "score"
    )
    return scored.select("user_id", "score")


def account_takeover_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's takeover probability. Every fifth id is held out from training."""
    is_holdout = F.col("user_id") % _HOLDOUT_MODULUS == 0
    features = build_account_features(LOGINS.load(spark, data_dir))
    labels = build_account_labels(ACCOUNT_REVIEWS.load(spark, data_dir))
    model_path = f"{create_scratch_folder(spark, 'output')}/takeover_model"
    model = train_takeover_model(features, labels.filter(~is_holdout), model_path)
    scored = with_probability(model, features, "score").join(labels, "user_id", "left")
    return scored.select("user_id", "label", is_holdout.alias("held_out"), "score")
