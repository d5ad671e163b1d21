"""Streaming ingestion of the raw text feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.time import HOUR
from clicktide.plans.ingest import LandingZone
from clicktide.sources.lines import ACCESS_LOG, BEHAVIOR_CSV, LineFormat
from clicktide.streaming.replay import FeedHistory, replay
from clicktide.streaming.runs import Queries, StreamRun

_HOUR_PREFIX_LENGTH = len("yyyy-MM-dd HH")


def get_landing_zone(output: str, line_format: LineFormat) -> LandingZone:
    """Return the landing zone that ``follow_text_feeds`` writes the given feed to."""
    return LandingZone(line_format, f"{output}/{line_format.name}")


def follow_text_feeds(
    behavior_lines: DataFrame, access_lines: DataFrame, output: str, run: StreamRun
) -> Queries:
    """Append each line exactly once to its feed's parsed records or rejected lines."""
    writers = {
        line_format.name: lines.writeStream.foreachBatch(
            get_landing_zone(output, line_format).add
        )
        for line_format, lines in (
            (BEHAVIOR_CSV, behavior_lines),
            (ACCESS_LOG, access_lines),
        )
    }
    return run.start(behavior_lines.sparkSession, **writers)


def summarize_ingested_lines(
    spark: SparkSession, landing_zone: LandingZone, key_column: str
) -> DataFrame:
    """Count ingested lines and distinct keys per UTC hour, plus the total rejected lines."""
    event_time = landing_zone.line_format.time
    hourly_counts = (
        landing_zone.records(spark)
        .groupBy(event_time.floor(HOUR).alias(event_time.name))
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct(key_column).alias("key_count"),
        )
        .select(
            event_time.text.substr(1, _HOUR_PREFIX_LENGTH).alias("bucket"),
            "line_count",
            "key_count",
        )
    )
    rejected_counts = (
        landing_zone.rejected(spark)
        .groupBy(F.lit("rejected").alias("bucket"))
        .agg(F.count("*").alias("line_count"), F.lit(0).alias("key_count"))
    )
    return hourly_counts.unionByName(rejected_counts).select(
        F.lit(landing_zone.line_format.name).alias("feed"), "*"
    )


def stream_ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both text feeds and return hourly ingestion counts and rejected line totals."""
    histories = (
        FeedHistory(
            line_format.raw,
            spark.read.parquet(line_format.raw.path_in(data_dir)),
            F.col("seq"),
            "text",
        )
        for line_format in (BEHAVIOR_CSV, ACCESS_LOG)
    )
    output = replay(follow_text_feeds, *histories)
    behavior_summary = summarize_ingested_lines(
        spark, get_landing_zone(output, BEHAVIOR_CSV), "item_id"
    )
    return behavior_summary.unionByName(
        summarize_ingested_lines(spark, get_landing_zone(output, ACCESS_LOG), "url")
    )
