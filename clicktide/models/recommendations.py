"""Personalised top-N item recommendations.

Users are grouped by their favourite category, and each group's affinity (``taste``) for a few
categories is learned from all its members. The probability that a user views an item is modelled as
the item's recent popularity times that affinity. Item order within a category is then the same for
all users, so the exact top unseen items are among the first unseen ones in a few ranked lists: one
per category the group has an affinity for, plus a global list. The ``shelf`` column identifies the
list and ``place`` is the rank within it. No user is ever scored against the whole catalogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.models.holdout import start_of_latest_day
from clicktide.operators.ranking import top_n
from clicktide.operators.running import KeyedOrder, max_before, min_after, sum_before
from clicktide.plans.items import filter_page_views
from clicktide.session import get_parallelism
from clicktide.sources.feeds import BEHAVIORS, EVENT_TIME
from clicktide.sources.folders import materialize, temporary_folder

_POPULARITY_HALF_LIFE = "3 days"
_AFFINITIES_PER_GROUP = 5
_AFFINITY_WEIGHT = 2.0
_FEW_ITEMS = 10
_CANDIDATES_PER_TASK = 500_000

# Sentinel id for the global list. Category ids are 32-bit, so it cannot collide with one.
_ALL_ITEMS_CATEGORY = 1 << 32


def recommend(history: DataFrame, now: int, top: int = 10) -> DataFrame:
    """Return ``user_id, rank, item_id`` for each user's ``top`` items viewed only by others."""
    user_items = history.groupBy("user_id", "item_id").agg(
        F.max("event_time").alias("event_time"),
        F.min("category_id").alias("category_id"),
    )
    with temporary_folder(history.sparkSession, "recommendations") as scratch_dir:
        interactions = materialize(user_items, scratch_dir)
        rankings = materialize(
            _rank_items_by_category(interactions, now, scratch_dir), scratch_dir
        )
        ranked_interactions = interactions.join(rankings, "item_id").select(
            "user_id", "shelf", "place"
        )
        seen_places = materialize(ranked_interactions, scratch_dir)
        interests = materialize(
            _compute_user_affinities(seen_places, scratch_dir), scratch_dir
        )
        ranks_to_skip = materialize(
            _find_seen_ranks_to_skip(seen_places, top, scratch_dir), scratch_dir
        )
        candidates = materialize(
            _first_unseen_places(interests, ranks_to_skip, top), scratch_dir
        )
        candidate_keys = materialize(
            candidates.select("shelf", "place").distinct(), scratch_dir
        )
        candidate_items = materialize(
            rankings.join(candidate_keys, ["shelf", "place"], "semi"), scratch_dir
        )
        # Candidates compress so well that sizing partitions by bytes would give each too many rows.
        n_partitions = max(
            get_parallelism(history.sparkSession),
            candidates.count() // _CANDIDATES_PER_TASK + 1,
        )
        scores = (
            candidates.join(candidate_items, ["shelf", "place"])
            .repartition(n_partitions, "user_id")
            .groupBy("user_id", "item_id")
            .agg(F.max(F.col("taste") * F.col("popularity")).alias("score"))
        )
        return materialize(
            top_n(scores, ["user_id"], "item_id", "score", top).drop("score")
        )


def _rank_items_by_category(
    interactions: DataFrame, now: int, scratch_dir: str
) -> DataFrame:
    """Rank items from 1 by time-decayed popularity, globally and in their most common category."""
    recency_weight = F.pow(
        0.5, (now - EVENT_TIME.column) / EVENT_TIME.ticks(_POPULARITY_HALF_LIFE)
    )
    items = interactions.groupBy("item_id").agg(
        F.sum(_to_fixed_point(recency_weight)).alias("popularity"),
        F.mode("category_id", deterministic=True).alias("category_id"),
    )
    category = F.explode(
        F.array_compact(F.array(F.lit(_ALL_ITEMS_CATEGORY), "category_id"))
    )
    category_items = materialize(items, scratch_dir).select(
        category.alias("shelf"),
        "item_id",
        "popularity",
        (-F.col("popularity")).alias("obscurity"),
    )
    ordered = KeyedOrder.of(category_items, ["shelf"], ["obscurity", "item_id"])
    ranked = ordered.with_running(ahead=sum_before(F.lit(1))).rows
    rank = F.coalesce("ahead", F.lit(0)) + 1
    return ranked.select("shelf", rank.alias("place"), "item_id", "popularity")


def _compute_user_affinities(seen_places: DataFrame, scratch_dir: str) -> DataFrame:
    """Return ``user_id, shelf, taste``: each user's affinity multiplier per ranked list."""
    counts = materialize(seen_places.groupBy("user_id", "shelf").count(), scratch_dir)
    is_category = F.col("shelf") != _ALL_ITEMS_CATEGORY
    user_totals = counts.filter(~is_category).select(
        "user_id", F.col("count").alias("seen")
    )
    (total_seen,) = user_totals.select(F.sum("seen")).first()
    baseline_share = (F.sum("count") / F.lit(total_seen)).alias("usual")
    baselines = materialize(
        counts.filter(is_category).groupBy("shelf").agg(baseline_share), scratch_dir
    )
    user_category_stats = counts.join(baselines, "shelf").join(user_totals, "user_id")

    excess_count = F.col("count") - F.col("seen") * F.col("usual")
    top_category = F.max_by("shelf", F.struct(excess_count, "shelf")).alias("group")
    user_groups = materialize(
        user_category_stats.groupBy("user_id").agg(top_category), scratch_dir
    )
    group_affinities = materialize(
        _compute_group_affinities(user_category_stats.join(user_groups, "user_id")),
        scratch_dir,
    )
    user_affinities = user_groups.join(group_affinities, "group").drop("group")
    return user_affinities.union(
        user_totals.select("user_id", F.lit(_ALL_ITEMS_CATEGORY), F.lit(1.0))
    )


def _compute_group_affinities(user_category_stats: DataFrame) -> DataFrame:
    """Return ``group, shelf, taste`` for the categories furthest above their baseline share."""
    # Discount the one favourite-category view that put the user in the group (selection bias).
    # Normalise by the user's total so that a crawler cannot dominate its group's affinities.
    adjusted_count = F.col("count") - (F.col("shelf") == F.col("group")).cast("int")
    weights = (
        user_category_stats.filter(adjusted_count > 0)
        .groupBy("group", "shelf", "usual")
        .agg(
            F.sum(_to_fixed_point(adjusted_count / (F.col("seen") + _FEW_ITEMS))).alias(
                "votes"
            )
        )
    )
    with_totals = weights.join(
        weights.groupBy("group").agg(F.sum("votes").alias("all_votes")), "group"
    )
    excess_shares = with_totals.withColumn(
        "excess", F.col("votes") / F.col("all_votes") - F.col("usual")
    )
    top_categories = top_n(
        excess_shares.filter("excess > 0"),
        ["group"],
        "shelf",
        "excess",
        _AFFINITIES_PER_GROUP,
    )
    affinity = 1 + _AFFINITY_WEIGHT * F.col("excess") / F.col("usual")
    return top_categories.select("group", "shelf", affinity.alias("taste"))


def _to_fixed_point(weight: Column) -> Column:
    """Scale a weight to an integer so sums are order-independent and ties are deterministic."""
    return F.ceil(weight * 1000)


def _find_seen_ranks_to_skip(
    seen_places: DataFrame, top: int, scratch_dir: str
) -> DataFrame:
    """Return the seen ranks that may precede one of a user's first ``top`` unseen ranks in a list.

    Ranks beyond the first ``2 * top`` matter only if the user has seen over half of that prefix.
    """
    keys = ["user_id", "shelf"]
    in_prefix = F.col("place") <= 2 * top
    prefix_ranks = seen_places.filter(in_prefix)
    exhausted_keys = materialize(
        prefix_ranks.groupBy(*keys).count().filter(F.col("count") > top), scratch_dir
    )
    return prefix_ranks.unionByName(
        seen_places.filter(~in_prefix).join(exhausted_keys, keys, "semi")
    )


def _first_unseen_places(
    interests: DataFrame, seen_places: DataFrame, top: int
) -> DataFrame:
    """Return the first ``top`` unseen ranks for each user and ranked list in ``interests``.

    They are generated from the gaps after seen ranks, with a sentinel rank 0 treated as seen by
    every user. This is exact even for a crawler that has seen nearly everything.
    """
    rank = F.col("place")
    with_sentinels = interests.withColumn("place", F.lit(0)).unionByName(
        seen_places, allowMissingColumns=True
    )
    ordered = KeyedOrder.of(
        with_sentinels, ["user_id", "shelf"], ["place"]
    ).with_running(
        seen_so_far=sum_before(F.lit(1)),
        earlier_taste=max_before(F.col("taste")),
        next_seen=min_after(rank),
    )
    affinity = F.coalesce("taste", "earlier_taste")
    max_rank = F.least(
        F.col("next_seen") - 1, F.coalesce("seen_so_far", F.lit(0)) + top
    )
    unseen_rank = F.explode(F.sequence(rank + 1, max_rank))
    gaps = ordered.rows.filter(affinity.isNotNull() & (max_rank > rank))
    return gaps.select(
        "user_id", "shelf", unseen_rank.alias("place"), affinity.alias("taste")
    )


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen items per user, based on views before the latest day."""
    views = filter_page_views(BEHAVIORS.load(spark, data_dir)).filter(
        F.isnotnull("user_id")
    )
    cutoff = start_of_latest_day(views)
    return recommend(views.filter(EVENT_TIME.column < cutoff), cutoff)
