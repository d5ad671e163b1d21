"""Provisional item leaderboards for a live dashboard, emitted before windows close."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktide.functions.time import Duration
from clicktide.operators.ranking import top_n
from clicktide.operators.windows import WINDOW_END, SlidingWindow
from clicktide.plans.items import ITEM_WINDOW, TOP_ITEMS, is_behavior
from clicktide.plans.lateness import NO_DELAY
from clicktide.sources.feeds import BEHAVIORS, EVENT_TIME
from clicktide.sources.sinks import Sink, subfolder
from clicktide.streaming.replay import FeedHistory, replay
from clicktide.streaming.runs import Queries, StreamRun
from clicktide.streaming.windows import WindowCounter

REVISION_SCHEMA = (
    "window_end_ms bigint, revision bigint, rank bigint, item_id bigint, view_count bigint, "
    "is_final boolean"
)


def revision_sink(output: str | None) -> Sink:
    """Return a sink for ``<output>/revisions``, or a console sink if ``output`` is ``None``."""
    return Sink(subfolder(output, "revisions"), order=[WINDOW_END, "rank"])


def serve_dashboard(
    behaviors: DataFrame,
    output: str | None,
    run: StreamRun,
    top: int = TOP_ITEMS,
    window: SlidingWindow = ITEM_WINDOW,
    delay: Duration = NO_DELAY,
) -> Queries:
    """After each micro-batch, publish a leaderboard ``revision`` for every window that was open.

    Views are counted in the batch they arrive in; ``delay`` only controls how long windows stay
    open. Late views count only in open windows. A window's last revision is marked ``is_final``.
    """
    counter = WindowCounter("item_id", EVENT_TIME, window, "view_count", delay, run)

    def publish_revision(batch_df: DataFrame, batch_id: int) -> None:
        with counter.advance(batch_df, batch_id) as window_state:
            leaderboards = top_n(
                window_state.counts_so_far(), [WINDOW_END], "item_id", "view_count", top
            )
            revision_columns = {
                "revision": F.lit(batch_id).cast("bigint"),
                "is_final": window_state.is_closed,
            }
            revision_sink(output).add(
                leaderboards.withColumns(revision_columns), batch_id
            )

    item_views = behaviors.select(
        F.when(is_behavior("pv"), F.col("item_id")).alias("item_id"), "event_time"
    )
    writer = run.with_end_row(item_views, EVENT_TIME).writeStream.foreachBatch(
        publish_revision
    )
    return run.start(behaviors.sparkSession, revisions=writer)


def get_latest_leaderboards(revisions: DataFrame) -> DataFrame:
    """Return the latest leaderboard revision for each window."""
    revision_window = Window.partitionBy(WINDOW_END).orderBy(F.desc("revision"))
    ranked_df = revisions.withColumn("_age", F.rank().over(revision_window))
    return ranked_df.filter(F.col("_age") == 1).drop("_age")


def stream_provisional_leaderboard(
    spark: SparkSession, data_dir: str, num_batches: int = 8
) -> DataFrame:
    """Replay the feed in ``num_batches`` batches and return all provisional and final revisions."""
    output = replay(
        serve_dashboard,
        FeedHistory.in_time_order(BEHAVIORS, spark, data_dir),
        loads=num_batches,
    )
    return revision_sink(output).read(spark, REVISION_SCHEMA)
