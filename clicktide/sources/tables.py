"""A partitioned Parquet table with exactly-once updates.

Data is stored in ``<folder>/data`` as a standard partitioned table that any reader can use. An
update writes the affected partitions to ``<folder>/staged``, writes a manifest to mark staging as
complete, and only then copies them into the table. A failure before the manifest is written leaves
the table unchanged; after that point, the next update finishes the copy. Assumes a single writer.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.session import CONCURRENT_WRITERS_CONF, with_settings
from clicktide.sources.folders import exists, list_names, read_metadata, write_note
from clicktide.sources.sinks import Sink, read_output, replace_partitions, replace_table


@dataclass(frozen=True)
class PartitionUpdate:
    """Full replacement data for the listed partitions. Those with no rows are truncated."""

    partitions: Collection[str]
    rows: DataFrame


def get_partition_values(rows: DataFrame, partition_expr: Column) -> list[str]:
    """Return the distinct values of a partition expression, formatted as in directory names."""
    values = (
        rows.select(partition_expr.alias("value"))
        .distinct()
        .select(F.col("value").cast("string"))
    )
    return sorted(value for (value,) in values.collect())


@dataclass(frozen=True)
class PartitionedTable:
    """A table partitioned by one non-null date or integer column of its ``schema``."""

    spark: SparkSession
    folder: str
    schema: str
    partition_by: str

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally limited to the given partitions."""
        sink = Sink(f"{self.folder}/data", split_by=self.partition_by)
        return sink.read(self.spark, self.schema, partitions)

    def partitions(self) -> list[str]:
        """List the existing partition values."""
        return self._partitions_in("data")

    def update(self, load: str, build_update: Callable[[], PartitionUpdate]) -> None:
        """Apply the update returned by ``build_update``, unless this load is already committed.

        ``build_update`` may read the table; it runs only after any pending update is published.
        """
        self._publish_staged()
        if exists(self.spark, self._receipt(load)):
            return
        partition_update = build_update()
        rebalanced_df = partition_update.rows.hint("rebalance", self.partition_by)
        with with_settings(rebalanced_df.sparkSession, CONCURRENT_WRITERS_CONF):
            replace_table(rebalanced_df, f"{self.folder}/staged", self.partition_by)
        manifest = {"load": load, "partitions": sorted(partition_update.partitions)}
        write_note(self.spark, f"{self.folder}/staged.json", manifest)
        self._publish_staged()

    def _publish_staged(self) -> None:
        manifest = read_metadata(self.spark, f"{self.folder}/staged.json")
        if manifest is None or exists(self.spark, self._receipt(manifest["load"])):
            return
        staged_df = read_output(self.spark, f"{self.folder}/staged", self.schema)
        with with_settings(self.spark, CONCURRENT_WRITERS_CONF):
            replace_partitions(staged_df, f"{self.folder}/data", self.partition_by)
        updated_partitions = set(manifest["partitions"]).intersection(self.partitions())
        for partition_value in updated_partitions.difference(
            self._partitions_in("staged")
        ):
            empty_df = staged_df.drop(self.partition_by).limit(0)
            replace_table(
                empty_df, f"{self.folder}/data/{self.partition_by}={partition_value}"
            )
        write_note(self.spark, self._receipt(manifest["load"]), manifest)

    def _partitions_in(self, subdir: str) -> list[str]:
        prefix = f"{self.partition_by}="
        names = list_names(self.spark, f"{self.folder}/{subdir}")
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def _receipt(self, load: str) -> str:
        return f"{self.folder}/loads/{quote(load, safe='')}.json"
