"""Parquet and console sinks for job output."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.sources.folders import exists


@dataclass(frozen=True)
class Sink:
    """A sink that writes to a Parquet directory, or to stdout if ``folder`` is ``None``.

    Parquet output is partitioned by ``split_by`` in a single pass. Console output is sorted by
    ``order`` and shows the ``text`` column if set, otherwise each row as JSON.
    """

    folder: str | None
    order: Sequence[str] = ()
    text: str | None = None
    split_by: str | None = None

    def replace(self, df: DataFrame) -> None:
        """Write a job's full result, overwriting any previous output."""
        if self.folder is None:
            self._print(df)
        else:
            replace_table(df, self.folder, *self._splits)

    def add(self, df: DataFrame, batch_id: int | str) -> None:
        """Write one batch to ``batch=<name>`` partitions. A replay overwrites only those."""
        if self.folder is None:
            self._print(df)
        else:
            batch_df = df.withColumn(
                "batch", F.lit(batch_name(df.sparkSession, batch_id))
            )
            replace_partitions(batch_df, self.folder, *self._splits, "batch")

    def read(
        self,
        spark: SparkSession,
        schema: str,
        partition_values: Iterable[str] | None = None,
    ) -> DataFrame:
        """Read the sink's output, optionally limited to the given ``split_by`` values."""
        if self.folder is None:
            raise ValueError("printed rows cannot be read back")
        partition_dirs = (
            None
            if partition_values is None
            else [f"{self.split_by}={value}" for value in partition_values]
        )
        return read_output(spark, self.folder, schema, partition_dirs)

    @property
    def _splits(self) -> list[str]:
        return [] if self.split_by is None else [self.split_by]

    def _print(self, df: DataFrame) -> None:
        output_column = self.text or F.to_json(
            F.struct("*"), {"ignoreNullFields": "false"}
        )
        sorted_df = df.orderBy(*self.order) if self.order else df
        for (text,) in sorted_df.select(output_column).toLocalIterator():
            print(text, flush=True)


def batch_name(spark: SparkSession, batch_id: int | str) -> str:
    """Return the batch ID, suffixed with the checkpointed query ID for streaming micro-batches.

    Batch IDs restart at 0 with each new checkpoint. Including the query ID lets a job with a new
    checkpoint append to existing output without overwriting or skipping batches.
    """
    query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    is_micro_batch = query_id is not None and isinstance(batch_id, int)
    return f"{batch_id}-of-{query_id}" if is_micro_batch else str(batch_id)


def subfolder(folder: str | None, name: str) -> str | None:
    """Return ``<folder>/<name>``, or ``None`` if ``folder`` is ``None``."""
    return None if folder is None else f"{folder}/{name}"


def replace_partitions(df: DataFrame, folder: str, *partition_by: str) -> None:
    """Overwrite only the partitions present in ``df``, using dynamic partition overwrite."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(folder)


def replace_table(df: DataFrame, folder: str, *partition_by: str) -> None:
    """Overwrite the entire table, regardless of the session's partition overwrite mode."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(folder)


def read_output(
    spark: SparkSession,
    folder: str,
    schema: str,
    partition_dirs: Iterable[str] | None = None,
) -> DataFrame:
    """Read a job's Parquet output, returning an empty DataFrame if there is none yet.

    If ``partition_dirs`` is given, other partitions are neither read nor listed.
    """
    empty_df = spark.createDataFrame([], schema).limit(0)
    paths = (
        [folder]
        if partition_dirs is None
        else [f"{folder}/{name}" for name in partition_dirs]
    )
    paths = [path for path in paths if exists(spark, path)]
    if not paths:
        return empty_df
    reader = spark.read.schema(schema).option("basePath", folder)
    return reader.parquet(*paths).select(*empty_df.columns)
