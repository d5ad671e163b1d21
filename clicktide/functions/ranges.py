"""Range bucketing by binary search over a literal array of boundaries."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType


def compute_quantile_boundaries(df: DataFrame, num_buckets: int) -> list[int]:
    """Return boundaries that split a single integer column into roughly equal-sized buckets."""
    quantiles = [i / num_buckets for i in range(1, num_buckets)]
    if not quantiles:
        return []
    (boundaries,) = df.select(F.percentile_approx(df[0], quantiles)).first()
    return boundaries or []


def sorted_array_literal(values: Sequence[object], element_type: DataType) -> Column:
    """Build a sorted array literal, sent to the JVM as JSON in one call regardless of length."""
    return F.sort_array(F.from_json(F.lit(json.dumps(values)), ArrayType(element_type)))


def with_range_index(
    df: DataFrame, output_col: str, value: Column, boundaries: Sequence[object]
) -> DataFrame:
    """Add a column with the number of ``boundaries`` at or below ``value``, or 0 if it is null.

    ``value`` may be a struct, with boundaries given as dictionaries. The binary search is a single
    expression because one projection per step would grow exponentially under predicate pushdown.
    """
    value_df = df.withColumn(output_col, value)
    target = F.col(output_col)
    boundary_array = sorted_array_literal(
        boundaries, value_df.schema[output_col].dataType
    )
    strides = F.lit(
        [1 << bit for bit in reversed(range(len(boundaries).bit_length() or 1))]
    )

    def search_step(acc: Column, stride: Column) -> Column:
        candidate = acc + stride
        return F.when(
            target >= F.get(boundary_array, candidate - 1), candidate
        ).otherwise(acc)

    index = F.when(
        target.isNotNull(), F.aggregate(strides, F.lit(0), search_step)
    ).otherwise(0)
    return value_df.withColumn(output_col, index)
