"""Input feed definitions and their fixed schemas.

``seq`` is a record's position in arrival order. It breaks ties between equal event times.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.time import MILLISECOND, SECOND, EventTime

EVENT_TIME = EventTime("event_time", SECOND)
EVENT_MS = EventTime("event_ms", MILLISECOND)


class SchemaMismatchError(ValueError):
    """Raised when stored columns or types do not match the feed's declared schema."""


@dataclass(frozen=True)
class Feed:
    """A named dataset with a fixed schema, stored in a data directory as ``<name>.parquet``."""

    name: str
    columns: Mapping[str, str]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def path_in(self, data_dir: str) -> str:
        """Return this feed's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read this feed from ``data_dir``."""
        return self.read(spark, self.path_in(data_dir))

    def read(
        self, spark: SparkSession, path: str, file_format: str = "parquet"
    ) -> DataFrame:
        """Read Parquet, ORC, JSON, headerless CSV or text files with the fixed schema."""
        return spark.read.load(path, file_format, self.schema).select(*self.columns)

    def from_rows(self, spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
        """Create a DataFrame from in-memory tuples with values in column order."""
        return spark.createDataFrame(list(rows), self.schema)

    def check_schema(self, spark: SparkSession, path: str) -> None:
        """Validate the Parquet schema, raising ``SchemaMismatchError`` with all mismatches."""
        actual_types = dict(spark.read.parquet(path).dtypes)
        mismatches = [
            f"{name} should be {self.columns.get(name, 'absent')} "
            f"but is {actual_types.get(name, 'absent')}"
            for name in {**self.columns, **actual_types}
            if self.columns.get(name) != actual_types.get(name)
        ]
        if mismatches:
            raise SchemaMismatchError(f"{self.name} at {path}: {'; '.join(mismatches)}")


def stored_row_id() -> Column:
    """Return a deterministic row ID hashed from the Parquet file path and row index.

    As a final sort tiebreaker, it lets large groups of exact duplicates be split across tasks.
    """
    return F.xxhash64("_metadata.file_path", "_metadata.row_index")


BEHAVIORS = Feed(
    "behavior_events",
    {
        "seq": "bigint",
        "user_id": "bigint",
        "item_id": "bigint",
        "category_id": "int",
        "behavior": "string",
        "event_time": "bigint",
    },
)
REQUESTS = Feed(
    "access_events",
    {
        "seq": "bigint",
        "ip": "string",
        "user_id": "string",
        "event_ms": "bigint",
        "method": "string",
        "url": "string",
    },
)
LOGINS = Feed(
    "login_events",
    {
        "seq": "bigint",
        "user_id": "bigint",
        "ip": "string",
        "event_type": "string",
        "event_time": "bigint",
    },
)
ORDERS = Feed(
    "order_events",
    {
        "seq": "bigint",
        "order_id": "bigint",
        "event_type": "string",
        "event_time": "bigint",
    },
)
ACCOUNT_REVIEWS = Feed(
    "account_reviews",
    {"user_id": "bigint", "reviewed_at": "timestamp", "compromised": "boolean"},
)
