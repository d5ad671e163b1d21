"""Start streaming jobs and run them to completion on bounded input.

Spark leaves the final windows and deadlines open when a source is exhausted, so every stateful job
here also reads from a directory inside its own checkpoint. To signal end of input, a sentinel row
with a far-future timestamp is written there. It advances the watermark past all other rows and is
then discarded.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clicktide.functions.time import (
    MICROSECOND,
    MILLISECOND,
    SECOND,
    Duration,
    EventTime,
    duration_to_ticks,
)
from clicktide.session import ROCKSDB_STATE_CONF, with_settings
from clicktide.sources.feeds import Feed
from clicktide.sources.folders import exists, list_names, make_folder

TIMESTAMP = "_timestamp"
DUE = "_due"
NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"

_END_OF_INPUT_SECONDS = 100_000_000_000
_POLL_SECONDS = 1

# By default a file stream silently skips files that are a week older than its newest one.
_MAX_FILE_AGE = "36500d"

Queries = dict[str, StreamingQuery]
BatchHandler = Callable[[DataFrame, int], None]

_log = logging.getLogger(__name__)


class Until(Enum):
    """The termination condition of a streaming job."""

    STOPPED = "stopped"
    """Keep processing input until the queries are stopped."""

    CAUGHT_UP = "caught-up"
    """Process all available input and return. Open windows remain in the checkpoint."""

    END_OF_INPUT = "end-of-input"
    """Process all available input, then permanently close all windows and deadlines."""


class InputEndedError(RuntimeError):
    """Raised when a job is asked to keep reading input that was already marked complete."""


@dataclass(frozen=True)
class StreamRun:
    """One run of a streaming job. A later run with the same checkpoint resumes it.

    ``files_per_batch`` limits the batch size of ``follow`` when processing a backlog. End of input
    is normally handled in a separate pass after the sources are drained; set ``throttled`` to false
    to skip that pass if no source is rate-limited. ``settings`` apply only to this job. The state
    store defaults to RocksDB unless ``settings`` or the session configure another provider.
    """

    checkpoint: str
    until: Until = Until.STOPPED
    files_per_batch: int | None = None
    throttled: bool = True
    settings: Mapping[str, str] = field(default_factory=dict)

    def follow(
        self, spark: SparkSession, feed: Feed, path: str, file_format: str = "parquet"
    ) -> DataFrame:
        """Read a feed's files from ``path`` as a stream, oldest first."""
        reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.load(path, file_format, feed.schema).select(*feed.columns)

    def with_setting(self, key: str, value: str) -> StreamRun:
        """Return a copy of this run with the given setting applied."""
        return replace(self, settings={**self.settings, key: value})

    def with_end_row(self, df: DataFrame, time: EventTime) -> DataFrame:
        """Union ``df`` with the end-of-input sentinel, a row with only a far-future event time."""
        sentinel_time = F.lit(time.ticks(_END_OF_INPUT_SECONDS * SECOND)).alias(
            time.name
        )
        sentinel = self._end_rows(df.sparkSession).select(sentinel_time)
        return df.unionByName(sentinel, allowMissingColumns=True)

    def with_watermark(
        self,
        df: DataFrame,
        time: EventTime,
        delay: Duration,
        keep: Column | None = None,
    ) -> DataFrame:
        """Add a watermarked ``TIMESTAMP`` and drop rows that have a null time or fail ``keep``.

        Rows that fail ``keep`` still advance the watermark. Use ``keep`` rather than filtering the
        result, because Spark would push that filter below the watermark.
        """
        predicate = F.lit(True) if keep is None else keep
        return (
            df.filter(time.column.isNotNull())
            .withColumns({TIMESTAMP: time.timestamp, "_kept": predicate})
            .unionByName(self._end_rows(df.sparkSession), allowMissingColumns=True)
            .withWatermark(TIMESTAMP, to_spark_interval(delay))
            # Referencing the watermarked column prevents predicate pushdown below the watermark.
            .filter(F.when(F.col("_kept"), F.col(TIMESTAMP)).isNotNull())
            .drop("_kept")
        )

    def start(self, spark: SparkSession, **writers: DataStreamWriter) -> Queries:
        """Start one query per writer and await termination unless ``until`` is ``STOPPED``."""
        ended = any(
            name.endswith(".parquet") for name in list_names(spark, self._end_folder)
        )
        if ended and self.until is not Until.END_OF_INPUT:
            raise InputEndedError(
                f"the input of {self.checkpoint} has ended; use a new checkpoint"
            )
        if self.until is Until.STOPPED:
            return self._start(spark, writers)
        has_watermark = exists(spark, self._end_folder)
        if self.until is Until.CAUGHT_UP or not has_watermark:
            return self._drain(spark, writers)
        if not ended:
            if self.throttled:
                self._drain(spark, writers)
            sentinel_time = F.timestamp_seconds(F.lit(_END_OF_INPUT_SECONDS)).alias(
                TIMESTAMP
            )
            sentinel = spark.range(1, numPartitions=1).select(sentinel_time)
            sentinel.write.mode("append").parquet(self._end_folder)
        return self.with_setting(NO_DATA_BATCHES, "true")._drain(spark, writers)

    def _start(
        self, spark: SparkSession, writers: Mapping[str, DataStreamWriter]
    ) -> Queries:
        state_conf = {
            key: spark.conf.get(key, value) for key, value in ROCKSDB_STATE_CONF.items()
        }
        with with_settings(spark, {**state_conf, **self.settings}):
            return {
                name: writer.option(
                    "checkpointLocation", f"{self.checkpoint}/{name}"
                ).start()
                for name, writer in writers.items()
            }

    def _drain(
        self, spark: SparkSession, writers: Mapping[str, DataStreamWriter]
    ) -> Queries:
        bounded = {
            name: writer.trigger(availableNow=True) for name, writer in writers.items()
        }
        queries = self._start(spark, bounded)
        await_queries(queries)
        return queries

    def _end_rows(self, spark: SparkSession) -> DataFrame:
        make_folder(spark, self._end_folder)
        return spark.readStream.schema(f"{TIMESTAMP} timestamp").parquet(
            self._end_folder
        )

    @property
    def _end_folder(self) -> str:
        return f"{self.checkpoint}/end_of_input"


def due_timestamp(time: EventTime, watermarked: DataFrame) -> Column:
    """Return the watermarked ``DUE`` column for per-event state: ``time`` plus one microsecond.

    Spark treats an event time equal to the watermark as late. The extra microsecond prevents a row
    from being dropped when it ties with the latest event time seen so far.
    """
    metadata = watermarked.schema[TIMESTAMP].metadata
    return (time.timestamp + F.lit(MICROSECOND)).alias(DUE, metadata=metadata)


def await_queries(queries: Queries, logged: set[tuple[str, int]] | None = None) -> None:
    """Block until all queries terminate, and log a warning for each batch that drops late data.

    If one query fails, the others are stopped and its error is raised. ``logged`` holds the
    (query name, batch id) pairs that have already been logged.
    """
    active, logged = dict(queries), logged or set()
    try:
        while active:
            for name, query in list(active.items()):
                if query.awaitTermination(_POLL_SECONDS):
                    del active[name]
                _log_watermark_drops(name, query, logged)
    finally:
        for query in queries.values():
            query.stop()


@contextmanager
def running(queries: Queries) -> Iterator[Callable[[], None]]:
    """Yield a function that blocks until available input is processed; stop the queries on exit."""
    logged: set[tuple[str, int]] = set()

    def process_available() -> None:
        for name, query in queries.items():
            query.processAllAvailable()
            _log_watermark_drops(name, query, logged)

    try:
        yield process_available
    finally:
        for query in queries.values():
            query.stop()
    await_queries(queries, logged)


def _log_watermark_drops(
    name: str, query: StreamingQuery, logged: set[tuple[str, int]]
) -> None:
    """Log how many rows the watermark dropped. Spark counts them after pre-aggregation."""
    for progress in query.recentProgress:
        dropped = sum(
            state.numRowsDroppedByWatermark for state in progress.stateOperators
        )
        if dropped and progress.numInputRows and (name, progress.batchId) not in logged:
            logged.add((name, progress.batchId))
            _log.warning(
                "%s: batch %d dropped %d late state rows",
                name,
                progress.batchId,
                dropped,
            )


def to_spark_interval(length: Duration) -> str:
    """Format a duration as an interval string for Spark's streaming functions."""
    return f"{duration_to_ticks(length, MILLISECOND)} milliseconds"
