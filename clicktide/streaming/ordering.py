"""Process streams in event-time order using the batch operators.

A watermarked aggregation buffers each event in Spark's state store until the watermark passes it,
and drops late events. Each micro-batch therefore emits a complete *slice* of event time. A job
processes the slice together with the few earlier rows that are still relevant, which it persists
in a small state table alongside the checkpoint.

The usual alternative, a per-key stateful function, sends all buffered events for a key to one task.
Here state is keyed by the whole event and the batch operators split hot keys. Even a key with a
third of the traffic is distributed across the cluster, and no rows pass through Python.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clicktide.functions.time import Duration, EventTime
from clicktide.operators.sequences import Timeline
from clicktide.sources.folders import (
    list_names,
    make_folder,
    materialize,
    temporary_folder,
)
from clicktide.streaming.carryover import BatchState
from clicktide.streaming.runs import TIMESTAMP, StreamRun, Until, due_timestamp


@dataclass(frozen=True)
class EventTimeSlice:
    """All events in the event-time interval ``(after, through]``."""

    released: DataFrame
    through: int
    carryover: BatchState

    @property
    def batch_id(self) -> int:
        return self.carryover.batch_id

    @property
    def after(self) -> int | None:
        """The end time of the previous slice, or ``None`` for a stream's first slice."""
        return self.carryover.note.get("through")

    @property
    def events(self) -> DataFrame:
        """The distinct events."""
        return self.released.select("_event.*")

    def counted(self, count_col: str) -> DataFrame:
        """Return the distinct events with their occurrence counts in ``count_col``."""
        return self.released.select("_event.*", F.col("count").alias(count_col))

    def is_ahead(self, time: Column) -> Column:
        """Return whether ``time`` is later than all previous slices."""
        return F.lit(True) if self.after is None else time > self.after

    def covers(self, time: Column) -> Column:
        """Return whether ``time`` falls within this slice. Slices never overlap."""
        return self.is_ahead(time) & (time <= self.through)

    def with_recent(
        self, name: str, df: DataFrame, time: EventTime, lookback: Duration
    ) -> DataFrame:
        """Union ``df`` with rows saved by earlier slices and save the last ``lookback`` of rows."""
        combined = self.carryover.with_carried(name, df)
        self.carryover.carry(
            name, combined.filter(time.column > self.through - time.ticks(lookback))
        )
        return combined


def process_in_time_order(
    streams: Sequence[DataFrame],
    timeline: Timeline,
    delay: Duration,
    run: StreamRun,
    process_slice: Callable[[EventTimeSlice], None],
    deadlines: Column | None = None,
) -> DataStreamWriter:
    """Return a writer that calls ``process_slice`` on each completed event-time slice.

    Multiple ``streams`` are unioned by name and advance with the minimum watermark. Rows with a
    null key advance the watermark but are discarded. ``deadlines`` is an array of event-time
    timers: a slice extends to each one as soon as the watermark reaches it, even if no event occurs
    then. ``process_slice`` must produce the same output when a batch is replayed, and must save
    state under the same names in every batch.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Rows with a null event only determine the slice's end time, so they are not materialized.
        metrics = Observation()
        events = batch.observe(metrics, F.max("_time").alias("through")).filter(
            F.isnotnull("_event")
        )
        with temporary_folder(batch.sparkSession, "stretch") as temp_dir:
            # A plan that uses a cached batch twice misses the cache and updates the state again.
            slice_rows = materialize(events.select("_event", "count"), temp_dir)
            slice_end = metrics.get["through"]
            if slice_end is None:
                return
            state = BatchState.into(batch.sparkSession, run, batch_id)
            process_slice(EventTimeSlice(slice_rows, slice_end, state))
        state.commit(through=slice_end)

    if len(streams) == 1:
        merged = run.with_watermark(
            streams[0], timeline.time, delay, timeline.is_placeable
        )
    else:
        merged = _merge_streams(streams, timeline.time, delay, run)
    return _buffer_until_watermark(
        merged, timeline, deadlines
    ).writeStream.foreachBatch(process_batch)


def _merge_streams(
    streams: Sequence[DataFrame], time: EventTime, delay: Duration, run: StreamRun
) -> DataFrame:
    """Union the streams, giving each its own watermark and an ``_input`` index column.

    A restarted query recovers only the minimum watermark, so an input that was ahead would block
    the others until it receives new data. To avoid this, its latest event time is read from the
    state store and reinjected as a row with a null key. A run that ends the input immediately skips
    this scan, because the end-of-input sentinel advances every input's watermark further.
    """
    spark = streams[0].sparkSession
    progress_dir = f"{run.checkpoint}/progress"
    ends_immediately = run.until is Until.END_OF_INPUT and not run.throttled
    for query in [] if ends_immediately else list_names(spark, run.checkpoint):
        if any(
            map(str.isdigit, list_names(spark, f"{run.checkpoint}/{query}/commits"))
        ):
            buffered = spark.read.load(
                f"{run.checkpoint}/{query}", "statestore"
            ).select("key.*")
            max_times = buffered.groupBy("_input").agg(F.max("_time").alias(time.name))
            max_times.toDF("input", time.name).write.parquet(
                progress_dir, "append", partitionBy="input"
            )

    def resume_input(index: int, stream: DataFrame) -> DataFrame:
        make_folder(spark, f"{progress_dir}/input={index}")
        times = spark.readStream.schema(f"{time.name} bigint").parquet(
            f"{progress_dir}/input={index}"
        )
        rows = stream.unionByName(times, allowMissingColumns=True)
        return run.with_watermark(rows, time, delay).withColumn("_input", F.lit(index))

    inputs = starmap(resume_input, enumerate(streams))
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), inputs)


def _buffer_until_watermark(
    df: DataFrame, timeline: Timeline, deadlines: Column | None
) -> DataFrame:
    """Emit each ``_event``, and a null-event row per deadline, once the watermark passes it."""
    times = F.array(timeline.time.column)
    if deadlines is not None:
        times = F.coalesce(F.concat(times, deadlines), times)
    event = F.struct(
        *(name for name in df.columns if name not in (TIMESTAMP, "_input"))
    )
    entries = df.select("*", F.posexplode(times).alias("_entry", "_time")).select(
        due_timestamp(EventTime("_time", timeline.time.tick), df),
        "_time",
        F.when((F.col("_entry") == 0) & timeline.is_placeable, event).alias("_event"),
        *(name for name in df.columns if name == "_input"),
    )
    return entries.groupBy(*entries.columns).count()
