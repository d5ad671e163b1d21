"""Helpers for building input and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from clicktide.sources.feeds import Feed
from clicktide.streaming.runs import Queries, StreamRun, Until

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


def to_arrow_table(feed: Feed, rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in feed.columns.items()
    )
    return pa.Table.from_pylist(
        [dict(zip(feed.columns, row, strict=True)) for row in rows], schema
    )


def write_feed(data_dir: Path, feed: Feed, rows: Iterable[tuple]) -> None:
    pq.write_table(to_arrow_table(feed, rows), feed.path_in(str(data_dir)))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = map(tuple, df.select(*(columns or df.columns)).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(sql))


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*table.to_pydict().values(), strict=True))


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that column names, types and rows match the SQL result, and return the row count."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert Counter(to_tuples(actual)) == Counter(to_tuples(expected))
    return actual.num_rows


class InputFolder:
    """A source directory where a test writes input files for one feed."""

    def __init__(self, folder: Path, feed: Feed | None = None) -> None:
        folder.mkdir()
        self.folder = folder
        self.feed = feed
        self.path = str(folder)

    def deliver(self, *rows: tuple | str) -> None:
        """Atomically write the rows to a new file: Parquet if a feed is set, otherwise text."""
        file_name = f"part-{len(list(self.folder.iterdir()))}"
        temp_path = self.folder / f".{file_name}"
        if self.feed is None:
            temp_path.write_text(
                "".join(f"{line}\n" for line in rows), encoding="utf-8"
            )
        else:
            pq.write_table(to_arrow_table(self.feed, rows), temp_path)
        temp_path.rename(self.folder / file_name)


class StreamingJobHarness:
    """Run a streaming job, restarting it from its checkpoint for each new input file."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: Path,
        job: Callable[..., Queries],
        feed: Feed | None = None,
        settings: Mapping[str, str] | None = None,
        **options: object,
    ) -> None:
        self.inbox = InputFolder(base_dir / "inbox", feed)
        self.output = base_dir / "output"
        self.checkpoint = base_dir / "checkpoint"
        self.spark = spark
        self.job = job
        self.options = options
        self.settings = settings or {}

    def feed(self, *rows: tuple | str) -> Queries:
        self.inbox.deliver(*rows)
        return self.run(Until.CAUGHT_UP)

    def finish(self) -> Queries:
        return self.run(Until.END_OF_INPUT)

    def run(self, until: Until) -> Queries:
        run = StreamRun(str(self.checkpoint), until, settings=self.settings)
        return self.job(
            self.spark, run, self.inbox.path, str(self.output), **self.options
        )

    def lose_last_commit(self) -> None:
        """Simulate a crash after the last batch wrote its output but before it was committed."""
        for commits_dir in self.checkpoint.glob("*/commits"):
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)

    def delivered(self, output_name: str, schema: str) -> list[tuple]:
        output_dir = self.output / output_name
        if not output_dir.exists():
            return []
        columns = [column.split()[0] for column in schema.split(",")]
        return collect_sorted_rows(
            self.spark.read.schema(schema).parquet(str(output_dir)), *columns
        )
