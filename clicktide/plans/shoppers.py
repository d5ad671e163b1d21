"""Market basket analysis and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktide.operators.ranking import top_n
from clicktide.plans.items import is_behavior
from clicktide.session import get_shuffle_partitions
from clicktide.sources.feeds import BEHAVIORS, EVENT_TIME
from clicktide.sources.folders import materialize, temporary_folder

_MIN_SHARED_BUYERS = 2


def find_items_bought_together(
    behaviors: DataFrame, top: int = 3, part_items: int = 256
) -> DataFrame:
    """Return the top co-purchased items (partners) for each item.

    The output columns are ``item_id, rank, partner_id, shared_buyers, confidence, lift``. A pair
    needs at least two shared buyers. ``confidence`` is the fraction of the item's buyers who also
    bought the partner, and ``lift`` divides that by the partner's share of all buyers.

    The largest basket is counted but excluded from the self-join: every qualifying pair also
    occurs in another basket. Other baskets are salted into buckets of about ``part_items`` items.
    """
    purchases = (
        behaviors.filter(is_behavior("buy"))
        .select("user_id", "item_id")
        .dropna()
        .distinct()
    )
    with temporary_folder(behaviors.sparkSession, "baskets") as temp_dir:
        purchases = materialize(purchases, temp_dir)
        baskets = materialize(
            purchases.groupBy("user_id").agg(F.count("*").alias("size")), temp_dir
        )
        total_buyers, top_buyer_id = baskets.select(
            F.count("*"), F.max_by("user_id", "size")
        ).first()
        is_largest_basket = F.col("user_id") == F.lit(top_buyer_id)
        item_aggs = F.count("*").alias("buyers"), F.bool_or(is_largest_basket).alias(
            "in_largest"
        )
        items = (
            purchases.groupBy("item_id")
            .agg(*item_aggs)
            .filter(F.col("buyers") >= _MIN_SHARED_BUYERS)
        )
        items = materialize(items, temp_dir)
        num_buckets = F.ceil(F.col("size") / part_items).alias("parts")
        other_baskets = baskets.filter(~is_largest_basket & (F.col("size") > 1)).select(
            "user_id", num_buckets
        )
        eligible_purchases = purchases.join(items, "item_id", "semi").join(
            other_baskets, "user_id"
        )
        both_in_largest = (F.col("in_largest") & F.col("partner_in_largest")).cast(
            "int"
        )
        partners = (
            _count_pairs(materialize(eligible_purchases, temp_dir))
            .join(items, "item_id")
            .join(
                items.toDF("partner_id", "partner_buyers", "partner_in_largest"),
                "partner_id",
            )
            .withColumn("shared_buyers", F.col("count") + both_in_largest)
            .filter(F.col("shared_buyers") >= _MIN_SHARED_BUYERS)
        )
        shared_buyers = F.col("shared_buyers")
        buyers = F.col("buyers").cast("double")
        confidence = (shared_buyers / buyers).alias("confidence")
        lift = shared_buyers * float(total_buyers) / (buyers * F.col("partner_buyers"))
        top_partners = top_n(partners, ["item_id"], "partner_id", "shared_buyers", top)
        columns = ["item_id", "rank", "partner_id", "shared_buyers"]
        return materialize(
            top_partners.select(*columns, confidence, lift.alias("lift"))
        )


def _count_pairs(purchases: DataFrame) -> DataFrame:
    """Count the baskets containing each ordered item pair, using a salted self-join."""
    join_keys = ["user_id", "part"]
    salt = F.pmod(F.xxhash64("item_id"), F.col("parts")).alias("part")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    # AQE would coalesce this small input into one partition, unaware of the join's fan-out.
    num_partitions = get_shuffle_partitions(purchases.sparkSession)
    left = purchases.select("user_id", "item_id", salt).repartition(
        num_partitions, *join_keys
    )
    right = purchases.select("user_id", F.col("item_id").alias("partner_id"), all_salts)
    pairs = left.join(right, join_keys).filter(F.col("item_id") != F.col("partner_id"))
    return pairs.groupBy("item_id", "partner_id").count()


def compute_cohort_retention(behaviors: DataFrame) -> DataFrame:
    """Compute daily active users, buyers and retention rate per cohort (first-seen UTC date)."""
    date = F.col("date")
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_date"))
    return (
        behaviors.dropna(subset=["user_id", "event_time"])
        .groupBy("user_id", EVENT_TIME.date.alias("date"))
        .agg(F.bool_or(is_behavior("buy")).alias("buys"))
        .withColumn("cohort_date", F.min(date).over(Window.partitionBy("user_id")))
        .groupBy(
            "cohort_date",
            F.datediff(date, "cohort_date").cast("bigint").alias("day_offset"),
        )
        .agg(
            F.count("*").alias("active_users"), F.count_if("buys").alias("buying_users")
        )
        .select(
            "cohort_date",
            "day_offset",
            cohort_users.alias("cohort_users"),
            "active_users",
            "buying_users",
            (F.col("active_users") / cohort_users).alias("retention_rate"),
        )
    )


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three co-purchased items for each item, for cross-selling."""
    return find_items_bought_together(BEHAVIORS.load(spark, data_dir))


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily retention and buyer counts for each cohort in the behavior feed."""
    return compute_cohort_retention(BEHAVIORS.load(spark, data_dir))
