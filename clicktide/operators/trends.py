"""Window-over-window changes in rankings and counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.time import EventTime, duration
from clicktide.operators.ranking import compute_top_n_thresholds, prune_panes, top_n
from clicktide.operators.windows import (
    FIRST_END,
    LAST_END,
    WINDOW_END,
    SlidingWindow,
    count_panes,
    sum_gathered,
)

# High-count keys are not always growing, so derive the gain threshold from a larger candidate set.
_CANDIDATES_PER_RANK = 8


def compute_rank_changes(
    ranked: DataFrame, key: str, window: SlidingWindow
) -> DataFrame:
    """Return one row per key whose rank changed from the previous window, empty ones included."""
    end = F.col(WINDOW_END)
    rank = F.col("rank")
    previous_rank = F.col("previous_rank")
    exploded = ranked.select(
        key,
        "rank",
        F.posexplode(F.array(end, end + window.slide_ms)).alias("age", WINDOW_END),
    )

    def get_rank_at(lag: int) -> Column:
        return F.max(F.when(F.col("age") == lag, rank))

    movement = (
        F.when(previous_rank.isNull(), "entered")
        .when(rank.isNull(), "left")
        .when(rank < previous_rank, "up")
        .otherwise("down")
    )
    return (
        exploded.groupBy(WINDOW_END, key)
        .agg(get_rank_at(1).alias("previous_rank"), get_rank_at(0).alias("rank"))
        .filter(~rank.eqNullSafe(previous_rank))
        .withColumn("movement", movement)
    )


def find_streaks(
    ranked: DataFrame, key: str, window: SlidingWindow, count_col: str
) -> DataFrame:
    """Return the best rank and ``peak`` for each run of consecutive windows a key is ranked in.

    The input has at most one row per key and window, regardless of the key's event count.
    """
    row_num = (
        F.row_number().over(Window.partitionBy(key).orderBy(WINDOW_END)).cast("bigint")
    )
    return (
        ranked.withColumn("_streak", F.col(WINDOW_END) - row_num * window.slide_ms)
        .groupBy(key, "_streak")
        .agg(
            F.min(WINDOW_END).alias("first_end_ms"),
            F.max(WINDOW_END).alias("last_end_ms"),
            F.count("*").alias("window_count"),
            F.min("rank").alias("best_rank"),
            F.max(count_col).alias("peak"),
        )
        .drop("_streak")
    )


def top_risers(
    rows: DataFrame,
    key: str,
    time: EventTime,
    window: SlidingWindow,
    n: int,
    count_col: str,
) -> DataFrame:
    """Return each window's top ``n`` keys by positive ``gain`` over the window one size earlier."""
    if window.size_ms % window.slide_ms:
        raise ValueError(
            "a window has one directly before it only if the slide divides the size"
        )

    def compute_gains(partitioned_panes: DataFrame) -> DataFrame:
        is_current = F.col("_shift") == 0
        exploded = partitioned_panes.withColumn(
            "_shift", F.explode(F.lit([0, window.size_ms]))
        ).select(
            key,
            *(
                (F.col(end) + F.col("_shift")).alias(end)
                for end in (FIRST_END, LAST_END)
            ),
            F.when(is_current, F.col(count_col)).otherwise(0).alias(count_col),
            F.when(is_current, 0).otherwise(F.col(count_col)).alias("previous_count"),
        )
        counts = sum_gathered(exploded, [key], window, count_col, "previous_count")
        return counts.withColumn(
            "gain", F.col(count_col) - F.col("previous_count")
        ).filter("gain > 0")

    panes = count_panes(window.place(rows, time), [key], count_col)
    candidates = top_n(
        panes.filter(F.col(count_col) > 1),
        [LAST_END],
        key,
        count_col,
        n * _CANDIDATES_PER_RANK,
    )
    candidate_panes = panes.join(
        candidates.select(key).distinct(), key, "left_semi"
    ).repartition(key)
    thresholds = compute_top_n_thresholds(
        compute_gains(candidate_panes), [WINDOW_END], key, "gain", n
    )

    # A pane affects gains for twice the window size. Pruning by count is safe as gain <= count.
    doubled_window = SlidingWindow(2 * duration(window.size), window.slide)
    extended_panes = panes.withColumn(LAST_END, F.col(LAST_END) + window.size_ms)
    pruned = prune_panes(extended_panes, thresholds, key, doubled_window, count_col)
    restored = pruned.withColumn(LAST_END, F.col(LAST_END) - window.size_ms)
    return top_n(compute_gains(restored), [WINDOW_END], key, "gain", n)
