"""State tables and metadata persisted between micro-batches in the checkpoint directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clicktide.sources.folders import read_metadata, write_note
from clicktide.streaming.runs import StreamRun

# Batches alternate between two directories, so a replayed batch's input state is still intact.
_SLOTS = ("a", "b")


@dataclass(frozen=True)
class BatchState:
    """Reads the last committed batch's state and writes the current batch's state.

    ``note`` holds the metadata of the last committed batch.
    """

    spark: SparkSession
    folder: str
    batch_id: int
    note: dict

    @classmethod
    def into(cls, spark: SparkSession, run: StreamRun, batch_id: int) -> BatchState:
        """Load the latest state committed before ``batch_id``, so retries see the same state."""
        folder = f"{run.checkpoint}/carried"
        commits = (read_metadata(spark, f"{folder}/{slot}.json") for slot in _SLOTS)
        previous_commits = [
            metadata
            for metadata in commits
            if metadata is not None and metadata["batch"] < batch_id
        ]
        return cls(
            spark,
            folder,
            batch_id,
            max(previous_commits, key=lambda m: m["batch"], default={}),
        )

    def with_carried(self, table_name: str, df: DataFrame) -> DataFrame:
        """Union ``df`` with the named state table from the last committed batch, if any."""
        if not self.note:
            return df
        return df.unionByName(self._read(self.note["slot"], table_name, df))

    def carry(self, table_name: str, df: DataFrame) -> DataFrame:
        """Save ``df`` as state for the next batch and read it back. No other rows are retained."""
        df.write.mode("overwrite").parquet(f"{self.folder}/{self._slot}/{table_name}")
        return self._read(self._slot, table_name, df)

    def commit(self, **values: int | None) -> None:
        """Commit the saved tables and ``values`` as the next batch's starting state."""
        metadata = {"batch": self.batch_id, "slot": self._slot, **values}
        write_note(self.spark, f"{self.folder}/{self._slot}.json", metadata)

    @property
    def _slot(self) -> str:
        return next(slot for slot in _SLOTS if slot != self.note.get("slot"))

    def _read(self, slot: str, table_name: str, template_df: DataFrame) -> DataFrame:
        return self.spark.read.schema(template_df.schema).parquet(
            f"{self.folder}/{slot}/{table_name}"
        )
