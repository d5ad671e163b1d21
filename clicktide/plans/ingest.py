"""Ingest raw text files into typed tables and quarantine invalid lines."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.sources.folders import (
    exists,
    escape_glob_path,
    materialize,
    read_metadata,
    create_scratch_folder,
    temporary_folder,
    write_note,
)
from clicktide.sources.lines import (
    ACCESS_LOG,
    BEHAVIOR_CSV,
    REJECTED_SCHEMA,
    LineFormat,
    line_if_invalid,
    rejected_lines,
    valid_records,
)
from clicktide.sources.sinks import Sink, read_output, replace_table

_QUARANTINE_SCHEMA = "feed string, line string, reason string, copies bigint"


class InvalidLineError(ValueError):
    """Raised when a line cannot be parsed in strict mode."""


class ChangedFileError(ValueError):
    """Raised when a previously loaded file has been overwritten or appended to."""


@dataclass(frozen=True)
class LandingZone:
    """Stores a text feed's ``records``, partitioned by ``event_date``, and its ``rejected`` lines."""

    line_format: LineFormat
    folder: str

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Write a batch of lines, overwriting any previous attempt with the same batch ID.

        Each line is read and parsed once, so the two tables reconcile with the input.
        """
        with temporary_folder(lines.sparkSession, "parsed") as temp_dir:
            parsed_df = self.line_format.parse(lines).withColumn(
                "line", line_if_invalid()
            )
            parsed_df = materialize(parsed_df, temp_dir)
            self._rejected.add(rejected_lines(parsed_df), batch_id)
            valid_df = valid_records(parsed_df).withColumn(
                "event_date", self.line_format.time.date
            )
            self._records.add(valid_df, batch_id)

    def records(self, spark: SparkSession) -> DataFrame:
        """Read the typed table of valid records."""
        return self._records.read(
            spark, f"{self.line_format.record_schema}, event_date date"
        )

    def rejected(self, spark: SparkSession) -> DataFrame:
        """Read the invalid lines and their rejection reasons."""
        return self._rejected.read(spark, REJECTED_SCHEMA)

    @property
    def _records(self) -> Sink:
        return Sink(f"{self.folder}/records", split_by="event_date")

    @property
    def _rejected(self) -> Sink:
        return Sink(f"{self.folder}/rejected")


def load_files(
    spark: SparkSession, path: str, landing: LandingZone, strict: bool = False
) -> int:
    """Load unprocessed text files from ``path`` and return the number of new files.

    Files are identified by size and modification time as well as path, so after log rotation the
    renamed file is skipped and the new file at the old path is loaded. A file modified in place
    raises ``ChangedFileError``, because its new lines cannot be distinguished from its old ones.

    With ``strict``, an invalid line raises ``InvalidLineError`` before anything is written. Each
    load writes a file manifest before its data, so the next run can complete an interrupted load.
    """
    line_format = landing.line_format

    def read_lines(files: Iterable[_FileMetadata]) -> DataFrame:
        return line_format.read(spark, [escape_glob_path(file.path) for file in files])

    def commit_batch(batch_id: int, files: Iterable[_FileMetadata]) -> None:
        landing.add(read_lines(files), batch_id)
        write_note(spark, f"{landing.folder}/loads/{batch_id}.done", {})

    listing = _FileListing(spark, path)
    for batch_id in count():
        manifest = read_metadata(spark, f"{landing.folder}/loads/{batch_id}.json")
        if manifest is None:
            break
        files = [listing.recognise(_FileMetadata(*file)) for file in manifest["files"]]
        if not exists(spark, f"{landing.folder}/loads/{batch_id}.done"):
            _raise_if_changed(
                set(files)
                - _list_files(spark, [escape_glob_path(f.path) for f in files])
            )
            commit_batch(batch_id, files)
    _raise_if_changed(file for file in listing.new if file.path in listing.overwritten)
    if new_files := sorted(listing.new):
        if strict and (
            invalid := rejected_lines(line_format.parse(read_lines(new_files))).first()
        ):
            raise InvalidLineError(f"invalid {invalid.reason} in line {invalid.line!r}")
        write_note(
            spark, f"{landing.folder}/loads/{batch_id}.json", {"files": new_files}
        )
        commit_batch(batch_id, new_files)
    return len(new_files)


class _FileMetadata(NamedTuple):
    path: str
    length: int
    modified_ms: int

    @property
    def version(self) -> tuple[int, int]:
        """The file size and modification time, both of which are preserved by a rename."""
        return self.length, self.modified_ms


class _FileListing:
    """Tracks which files at a path are new as earlier load manifests are replayed in order."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.new = _list_files(spark, path)
        self.paths = {file.path for file in self.new}
        self.overwritten: set[str] = set()
        self.by_version: dict[tuple[int, int], list[_FileMetadata]] = {}
        for file in sorted(self.new):
            self.by_version.setdefault(file.version, []).append(file)

    def recognise(self, entry: _FileMetadata) -> _FileMetadata:
        """Mark a manifest entry's file as seen and return its metadata with the current path."""
        current_file = entry if entry in self.new else self._renamed(entry)
        if current_file is not None:
            self.new.remove(current_file)
            self.overwritten.discard(entry.path)
        elif entry.path in self.paths:
            self.overwritten.add(entry.path)
        return current_file or entry

    def _renamed(self, entry: _FileMetadata) -> _FileMetadata | None:
        candidates = [
            file for file in self.by_version.get(entry.version, []) if file in self.new
        ]
        if candidates and (
            entry.path in self.paths or not exists(self.spark, entry.path)
        ):
            return candidates[0]
        return None


def _list_files(spark: SparkSession, path: str | list[str]) -> set[_FileMetadata]:
    files_df = spark.read.load(path, "binaryFile")
    metadata_df = files_df.select("path", "length", F.unix_millis("modificationTime"))
    return {_FileMetadata(*file) for file in metadata_df.collect()}


def _raise_if_changed(files: Iterable[_FileMetadata]) -> None:
    if paths := sorted(file.path for file in files):
        raise ChangedFileError(
            f"changed since they were first read: {', '.join(paths)}"
        )


def quarantine_invalid_lines(
    feeds: list[tuple[LineFormat, DataFrame]], folder: str
) -> None:
    """Write deduplicated invalid lines with a ``copies`` count, partitioned by feed and reason."""
    rejected_dfs = (
        rejected_lines(line_format.parse(lines)).withColumn(
            "feed", F.lit(line_format.name)
        )
        for line_format, lines in feeds
    )
    rejected_df = reduce(DataFrame.unionByName, rejected_dfs)
    line_counts = rejected_df.groupBy("feed", "line", "reason").agg(
        F.count("*").alias("copies")
    )
    replace_table(line_counts, folder, "feed", "reason")


def _ingest_archived(
    spark: SparkSession, data_dir: str, line_format: LineFormat
) -> DataFrame:
    landing = LandingZone(line_format, create_scratch_folder(spark, "output"))
    with line_format.unpacked(spark, data_dir) as input_path:
        load_files(spark, input_path, landing)
    return landing.records(spark)


def ingest_behavior_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the behaviour CSV files and return the typed table."""
    return _ingest_archived(spark, data_dir, BEHAVIOR_CSV)


def ingest_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the access log files and return the typed table."""
    return _ingest_archived(spark, data_dir, ACCESS_LOG)


def quarantine_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine all unparseable lines from both text feeds and return them for repair."""
    folder = f"{create_scratch_folder(spark, 'output')}/quarantine"
    quarantine_invalid_lines(
        [(f, f.raw.load(spark, data_dir)) for f in (BEHAVIOR_CSV, ACCESS_LOG)], folder
    )
    return read_output(spark, folder, _QUARANTINE_SCHEMA)
