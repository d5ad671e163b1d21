"""Item leaderboards, trends and conversion metrics derived from shopper behaviour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.time import floor_to
from clicktide.operators.ranking import sliding_top_n, top_n
from clicktide.operators.trends import compute_rank_changes, find_streaks, top_risers
from clicktide.operators.windows import (
    WINDOW_END,
    SlidingWindow,
    count_distinct_panes,
    count_panes,
    sum_over_windows,
    count_per_window,
)
from clicktide.sources.feeds import BEHAVIORS, EVENT_TIME
from clicktide.sources.folders import materialize

ITEM_WINDOW = SlidingWindow("1 hour", "5 minutes")
TOP_ITEMS = 3

_TRAILING_DAY = SlidingWindow("1 day", "5 minutes")
_TRAILING_DAY_TOP_ITEMS = 10


def is_behavior(behavior: str) -> Column:
    """Return a predicate that exactly matches a behaviour: ``pv``, ``cart``, ``buy`` or ``fav``."""
    return F.col("behavior") == behavior


def filter_page_views(behaviors: DataFrame) -> DataFrame:
    """Return page views with a non-null item ID and event time. Duplicates are kept."""
    return behaviors.filter(
        is_behavior("pv") & F.isnotnull("item_id") & F.isnotnull("event_time")
    )


def build_item_leaderboards(
    behaviors: DataFrame, top: int = TOP_ITEMS, window: SlidingWindow = ITEM_WINDOW
) -> DataFrame:
    """Return the most viewed items per window as ``window_end_ms, rank, item_id, view_count``."""
    return sliding_top_n(
        filter_page_views(behaviors), "item_id", EVENT_TIME, window, top, "view_count"
    )


def build_category_leaderboards(
    behaviors: DataFrame, top: int = TOP_ITEMS
) -> DataFrame:
    """Return the most viewed items per UTC date and category, with the category's total views."""
    group_keys = ["event_date", "category_id"]
    counts = (
        filter_page_views(behaviors)
        .filter(F.isnotnull("category_id"))
        .groupBy(EVENT_TIME.date.alias("event_date"), "category_id", "item_id")
        .agg(F.count("*").alias("view_count"))
    )
    totals = counts.groupBy(*group_keys).agg(
        F.sum("view_count").alias("category_views")
    )
    return top_n(counts, group_keys, "item_id", "view_count", top).join(
        totals, group_keys
    )


def add_conversion_metrics(
    leaderboards: DataFrame, behaviors: DataFrame, window: SlidingWindow = ITEM_WINDOW
) -> DataFrame:
    """Add each ranked item's distinct viewers, cart and purchase counts, and buy rate per window."""
    ranked_items = materialize(leaderboards)
    # Limit aggregation to rows from the periods spanned by each ranked item's windows.
    period = floor_to(EVENT_TIME.millis, window.size_ms)
    end_period = floor_to(F.col(WINDOW_END), window.size_ms)
    item_periods = ranked_items.select(
        "item_id",
        F.explode(F.array(end_period - window.size_ms, end_period)).alias("period"),
    )
    windowed_df = window.place(behaviors.withColumn("period", period), EVENT_TIME).join(
        item_periods, ["item_id", "period"], "left_semi"
    )
    panes = count_distinct_panes(
        filter_page_views(windowed_df), ["item_id"], "user_id", window, "viewers"
    )
    for behavior in ("cart", "buy"):
        behavior_panes = count_panes(
            windowed_df.filter(is_behavior(behavior)), ["item_id"], f"{behavior}_count"
        )
        panes = panes.unionByName(behavior_panes, allowMissingColumns=True)
    metric_cols = ["viewers", "cart_count", "buy_count"]
    return (
        ranked_items.join(
            sum_over_windows(panes, ["item_id"], window, *metric_cols),
            [WINDOW_END, "item_id"],
            "left",
        )
        .select(
            *leaderboards.columns,
            *(F.coalesce(m, F.lit(0)).alias(m) for m in metric_cols),
        )
        .withColumn("buy_rate", F.col("buy_count") / F.col("view_count"))
    )


def build_daily_funnel(behaviors: DataFrame) -> DataFrame:
    """Count user-item pairs at each funnel stage (view, cart, purchase) by date of first view.

    A pair is carted if it has a cart event at or after its first view, and bought if any such event
    is at or before its last purchase. Only cart events therefore need more than a per-pair min or max.
    """
    pair_keys = ["user_id", "item_id"]
    time = F.col("event_time")
    events = behaviors.dropna(subset=[*pair_keys, "event_time"])
    viewed_pairs = (
        events.filter(is_behavior("pv") | is_behavior("buy"))
        .groupBy(*pair_keys)
        .agg(
            F.min(F.when(is_behavior("pv"), time)).alias("event_time"),
            F.max(F.when(is_behavior("buy"), time)).alias("last_buy"),
        )
        .filter(time.isNotNull())
    )
    carts = (
        events.filter(is_behavior("cart"))
        .select(*pair_keys, time.alias("cart_time"))
        .distinct()
    )
    first_cart = F.min(F.when(F.col("cart_time") >= time, F.col("cart_time")))
    return (
        viewed_pairs.join(carts, pair_keys, "left")
        .groupBy(*viewed_pairs.columns)
        .agg(first_cart.alias("first_cart"))
        .groupBy(EVENT_TIME.date.alias("event_date"))
        .agg(
            F.count("*").alias("viewed_pairs"),
            F.count("first_cart").alias("carted_pairs"),
            F.count_if(F.col("last_buy") >= F.col("first_cart")).alias("bought_pairs"),
        )
    )


def item_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per item in each one-hour sliding window."""
    views = filter_page_views(BEHAVIORS.load(spark, data_dir))
    return count_per_window(views, ["item_id"], EVENT_TIME, ITEM_WINDOW, "view_count")


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most viewed items in one-hour windows sliding every five minutes."""
    return build_item_leaderboards(BEHAVIORS.load(spark, data_dir))


def hot_items_trailing_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed items in 24-hour windows sliding every five minutes."""
    return build_item_leaderboards(
        BEHAVIORS.load(spark, data_dir), _TRAILING_DAY_TOP_ITEMS, _TRAILING_DAY
    )


def hot_items_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most viewed items per category and day."""
    return build_category_leaderboards(BEHAVIORS.load(spark, data_dir))


def hot_item_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items that enter, leave or change rank between consecutive leaderboards."""
    return compute_rank_changes(hot_items(spark, data_dir), "item_id", ITEM_WINDOW)


def hot_item_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's streaks of consecutive windows on the leaderboard."""
    streaks = find_streaks(
        hot_items(spark, data_dir), "item_id", ITEM_WINDOW, "view_count"
    )
    return streaks.withColumnRenamed("peak", "peak_views")


def rising_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three items with the largest hour-over-hour gain in views per sliding window."""
    views = filter_page_views(BEHAVIORS.load(spark, data_dir))
    return top_risers(
        views, "item_id", EVENT_TIME, ITEM_WINDOW, TOP_ITEMS, "view_count"
    )


def hot_item_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most viewed items with their conversion metrics for the same one-hour window."""
    behaviors = BEHAVIORS.load(spark, data_dir)
    return add_conversion_metrics(build_item_leaderboards(behaviors), behaviors)


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the user-item pairs that reach the view, cart and purchase stages, per day."""
    return build_daily_funnel(BEHAVIORS.load(spark, data_dir))
