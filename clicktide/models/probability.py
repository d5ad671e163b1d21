"""Logistic regression on named feature columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Partial sums are merged in nondeterministic order, so a fit's last few digits vary between runs.
_ROUNDING_DIGITS = 8
_PRIOR_WEIGHT = 0.5


def fit_probability_model(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str, penalty: float
) -> PipelineModel:
    """Fit a logistic regression on a boolean label with an L2 ``penalty``, ignoring null labels.

    One pseudo-example per class, weighted 0.5, is added as a prior, so the fit is defined even when
    the training data is empty or has a single class.
    """
    labeled = examples.filter(F.isnotnull(label_col)).select(
        *(F.col(name).cast("double") for name in (*feature_cols, label_col)),
        F.lit(1.0).alias("_weight"),
    )
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        *(F.lit(0.0) for _ in feature_cols),
        F.col("id").cast("double"),
        F.lit(_PRIOR_WEIGHT),
    )
    stages = [
        VectorAssembler(inputCols=list(feature_cols), outputCol="_features"),
        LogisticRegression(
            featuresCol="_features",
            labelCol=label_col,
            weightCol="_weight",
            regParam=penalty,
            tol=1e-4,
        ),
    ]
    return Pipeline(stages=stages).fit(labeled.union(prior))


def with_probability(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the predicted probability of the positive class as ``output_col``."""
    probability = F.round(vector_to_array(F.col("probability"))[1], _ROUNDING_DIGITS)
    return model.transform(df).select(*df.columns, probability.alias(output_col))
