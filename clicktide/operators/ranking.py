"""Top-N rankings per group or sliding window.

Most keys in a window are in a long tail that cannot reach the top N, yet expanding them into their
windows dominates the cost. Sliding rankings therefore first use a few likely candidates to compute
a threshold (the ``bar`` column), a lower bound on the N-th highest score, and prune the panes that
cannot help a key reach it. The results are exact. The approach follows Cao and Wang, "Efficient
Top-K Query Calculation in Distributed Networks" (2004).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.time import EventTime
from clicktide.operators.windows import (
    LAST_END,
    WINDOW_END,
    SlidingWindow,
    count_panes,
    gather,
    sum_gathered,
)
from clicktide.session import get_parallelism

_BUCKETS_PER_RANK = 4


def top_n(
    scores: DataFrame, group: Sequence[str], key: str, score: str, n: int
) -> DataFrame:
    """Return the top ``n`` rows per group with a 1-based ``rank``, breaking ties by ascending key.

    Spark plans this filter as a limit on both sides of the shuffle, so a large group shuffles only
    ``n`` rows from each task.
    """
    if n < 1:
        raise ValueError(f"a leaderboard needs at least one place, not {n}")
    rank_window = Window.partitionBy(*group).orderBy(F.desc(score), key)
    ranked = scores.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= n
    )
    other_cols = [name for name in scores.columns if name not in (*group, "rank")]
    return ranked.select(*group, F.col("rank").cast("bigint"), *other_cols)


def sliding_top_n(
    rows: DataFrame,
    key: str,
    time: EventTime,
    window: SlidingWindow,
    n: int,
    count_col: str,
    group: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``n`` keys by row count for each window and optional ``group``."""
    panes = count_panes(window.place(rows, time), [*group, key], count_col)
    return top_n_of_panes(panes, key, window, n, count_col, group)


def top_n_of_panes(
    panes: DataFrame,
    key: str,
    window: SlidingWindow,
    n: int,
    count_col: str,
    group: Sequence[str] = (),
    expected_panes: int | None = None,
) -> DataFrame:
    """Return the top ``n`` keys in each window by the sum of their pane counts."""
    keys = [*group, key]
    ranking_keys = [WINDOW_END, *group]
    top_per_pane = top_n(panes, [*group, LAST_END], key, count_col, n)
    # AQE would coalesce these few rows into one partition, unaware of the later fan-out.
    repartitioned = top_per_pane.repartition(get_parallelism(panes.sparkSession), *keys)
    lower_bounds = sum_gathered(repartitioned, keys, window, count_col)
    thresholds = compute_top_n_thresholds(lower_bounds, ranking_keys, key, count_col, n)
    pruned = prune_panes(
        panes, thresholds, key, window, count_col, group, expected_panes
    )
    return top_n(
        sum_gathered(pruned, keys, window, count_col), ranking_keys, key, count_col, n
    )


def compute_top_n_thresholds(
    scores: DataFrame, group: Sequence[str], key: str, score: str, n: int
) -> DataFrame:
    """Return the ``n``-th highest score as ``bar`` for each group with at least ``n`` rows."""
    nth_rows = top_n(scores, group, key, score, n).filter(F.col("rank") == n)
    return nth_rows.select(*group, F.col(score).alias("bar"))


def estimate_top_n_thresholds(
    scores: DataFrame, group: Sequence[str], key: str, score: str, n: int
) -> DataFrame:
    """Return a lower bound, ``bar``, on each group's top ``n`` scores without a full sort.

    Keys are hashed into buckets, so the maxima of ``n`` buckets belong to ``n`` distinct keys.
    """
    bucket = F.pmod(F.hash(key), F.lit(_BUCKETS_PER_RANK * n)).alias("bucket")
    bucket_maxima = scores.groupBy(*group, bucket).agg(F.max(score).alias(score))
    nth_highest = F.get(F.sort_array(F.collect_list(score), asc=False), n - 1)
    return bucket_maxima.groupBy(*group).agg(
        F.coalesce(nth_highest, F.lit(0)).alias("bar")
    )


def prune_panes(
    panes: DataFrame,
    thresholds: DataFrame,
    key: str,
    window: SlidingWindow,
    count_col: str,
    group: Sequence[str] = (),
    expected_panes: int | None = None,
) -> DataFrame:
    """Drop panes whose key is below the threshold (``bar``) in every window containing the pane.

    A key that reaches a window's threshold keeps all its panes in that window; other keys may be
    undercounted. Windows without a threshold are not pruned. The result is partitioned by key.
    """
    keys = [*group, key]
    span_ms = (window.overlap - 1) * window.slide_ms
    # Group by a column other than the join key so that AQE can split a skewed pane.
    min_thresholds = (
        thresholds.withColumn(
            "_from", F.explode(window.ends(F.col(WINDOW_END) - span_ms, WINDOW_END))
        )
        .groupBy(*group, "_from")
        .agg(F.when(F.count("*") == window.overlap, F.min("bar")).alias("_bar"))
        .select(*group, (F.col("_from") + span_ms).alias(LAST_END), "_bar")
    )
    key_window = Window.partitionBy(*keys).orderBy(LAST_END)

    def sum_up_to(offset: int) -> Column:
        frame = key_window.rangeBetween(Window.unboundedPreceding, offset)
        return F.coalesce(F.sum(count_col).over(frame), F.lit(0))

    upper_bound = sum_up_to(window.size_ms - 1) - sum_up_to(-window.size_ms)
    return (
        gather(
            panes.join(min_thresholds, [*group, LAST_END], "left"), keys, expected_panes
        )
        .withColumn("_at_most", upper_bound)
        .filter(F.col("_at_most") >= F.coalesce("_bar", F.lit(0)))
        .select(*panes.columns)
    )
