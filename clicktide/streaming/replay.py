"""Replay historical data through a streaming job.

Stored rows are split into loads and staged unchanged as files, one load per micro-batch. A load is
published by renaming its directory. The rename must be atomic, which Spark's own checkpoints in the
same location also require.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.ranges import compute_quantile_boundaries, with_range_index
from clicktide.functions.time import EventTime
from clicktide.session import (
    CONCURRENT_WRITERS_CONF,
    get_shuffle_partitions,
    with_settings,
)
from clicktide.sources.feeds import EVENT_TIME, Feed
from clicktide.sources.folders import (
    exists,
    make_folder,
    move,
    create_scratch_folder,
    temporary_folder,
)
from clicktide.sources.lines import write_lines
from clicktide.streaming.runs import NO_DATA_BATCHES, Queries, StreamRun, Until, running

_MIN_FILE_ROWS = 25_000


@dataclass(frozen=True)
class FeedHistory:
    """A feed's historical rows and the numeric column used to split them into loads."""

    feed: Feed
    rows: DataFrame
    position: Column
    file_format: str = "parquet"

    @classmethod
    def in_time_order(
        cls,
        feed: Feed,
        spark: SparkSession,
        data_dir: str,
        time: EventTime = EVENT_TIME,
    ) -> FeedHistory:
        """Load a feed for replay in event-time order, so that no rows are late."""
        return cls(feed, feed.load(spark, data_dir), time.column)

    @classmethod
    def as_arrived(cls, feed: Feed, spark: SparkSession, data_dir: str) -> FeedHistory:
        """Load a feed for replay in its original arrival order, given by ``seq``."""
        return cls(feed, feed.load(spark, data_dir), F.col("seq"))


def replay(job: Callable[..., Queries], *histories: FeedHistory, loads: int = 2) -> str:
    """Run ``job(*streams, output, run)`` over the full histories and return its ``output`` path.

    The histories are split into ``loads`` roughly equal parts, regardless of machine or data
    volume. The job is stopped and resumed from its checkpoint before the final load.
    """
    spark = histories[0].rows.sparkSession
    positions = reduce(DataFrame.union, (h.rows.select(h.position) for h in histories))
    boundaries = compute_quantile_boundaries(positions, loads)
    row_count = sum(history.rows.count() for history in histories)
    rows_per_file = max(
        _MIN_FILE_ROWS, row_count // (loads * get_shuffle_partitions(spark))
    )
    # With no-data batches disabled, results finalized by one load are emitted with the next.
    settings = {NO_DATA_BATCHES: "false"}

    output = create_scratch_folder(spark, "output")
    with temporary_folder(spark, "replay") as work_dir:
        sources = [
            _ReplaySource(history, f"{work_dir}/{history.feed.name}")
            for history in histories
        ]

        def publish_load(load_index: int) -> None:
            for source in sources:
                source.deliver(load_index)

        def start_job(until: Until) -> Queries:
            run = StreamRun(
                f"{work_dir}/checkpoint", until, throttled=False, settings=settings
            )
            return job(*(source.stream(run) for source in sources), output, run)

        for source in sources:
            source.stage(boundaries, rows_per_file)
        with running(start_job(Until.STOPPED)) as process_available:
            for load_index in range(len(boundaries)):
                publish_load(load_index)
                process_available()
        publish_load(len(boundaries))
        start_job(Until.END_OF_INPUT)
    return output


@dataclass(frozen=True)
class _ReplaySource:
    """A file source for one feed history, with a watched directory and a staging directory."""

    history: FeedHistory
    folder: str

    @property
    def spark(self) -> SparkSession:
        return self.history.rows.sparkSession

    def stage(self, boundaries: Sequence[int], rows_per_file: int) -> None:
        make_folder(self.spark, f"{self.folder}/inbox")
        indexed = with_range_index(
            self.history.rows, "load", self.history.position, boundaries
        )
        rows = indexed.select(*self.history.feed.columns, "load")
        if self.history.file_format == "text":
            write_lines(rows, f"{self.folder}/staged", "load")
        else:
            writer = rows.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
                "load"
            )
            with with_settings(self.spark, CONCURRENT_WRITERS_CONF):
                writer.save(f"{self.folder}/staged", self.history.file_format)

    def deliver(self, load_index: int) -> None:
        staged_path = f"{self.folder}/staged/load={load_index}"
        if exists(self.spark, staged_path):
            move(self.spark, staged_path, f"{self.folder}/inbox/{load_index}")

    def stream(self, run: StreamRun) -> DataFrame:
        input_glob = f"{self.folder}/inbox/*"
        return run.follow(
            self.spark, self.history.feed, input_glob, self.history.file_format
        )
