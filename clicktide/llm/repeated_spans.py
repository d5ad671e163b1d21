"""Exact substring deduplication of a corpus using a depth-limited suffix sort.

The goal follows Lee et al., "Deduplicating training data makes language models better" (2022), but
no full suffix array is built. Suffixes are radix sorted on their first ``length`` bytes or words,
most significant digit first, and the groups that remain tied are the duplicate windows.

1. Count first digits (see ``suffix_sort``), shuffling only fingerprints. Most text falls in
   singleton buckets, so it is unique and is filtered out here.
2. Split buckets that are too large for one task on subsequent digits, with one shuffle per pass.
3. Finish sorting the remaining buckets in memory within each task.

Fingerprints are used only for partitioning. All removed text has been compared byte for byte or,
when the length is in words, word for word on 64-bit hashes (see ``passage_units``).
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from clicktide.llm.batches import (
    MEBIBYTE,
    Batches,
    split_batches,
    byte_strings,
    get_data_and_offsets,
    concat_ranges,
    split_batches_by_group,
)
from clicktide.llm.corpus import deduplicate_by_key
from clicktide.llm.passage_units import BYTES, TextUnit, merged
from clicktide.llm.scratch import join_to_texts, workspace
from clicktide.llm.suffix_sort import (
    MIN_WINDOW_BYTES,
    find_anchored_runs,
    split_at_pivot,
    find_tied_suffixes,
)
from clicktide.sources.folders import materialize

_SPANS_SCHEMA = "doc_id bigint, start bigint, stop bigint"
_RUNS_SCHEMA = f"{_SPANS_SCHEMA}, is_repeated boolean, bucket bigint, anchor bigint, content binary"
_REMOVAL_SCHEMA = (
    "kept binary, n_removed bigint, spans array<struct<start: bigint, stop: bigint>>"
)

_SPAN_TYPE = pa.struct({"start": pa.int64(), "stop": pa.int64()})
_REMOVAL_TYPE = pa.struct(
    {"kept": pa.binary(), "n_removed": pa.int64(), "spans": pa.list_(_SPAN_TYPE)}
)
_RUN_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "stop": pa.int64(),
        "is_repeated": pa.bool_(),
        "bucket": pa.int64(),
        "anchor": pa.int64(),
        "content": pa.binary(),
    }
)


def remove_repeated_spans(
    documents_df: DataFrame,
    length: int = 400,
    whole_characters: bool = False,
    bucket_runs: int = 1024,
    unit: TextUnit = BYTES,
) -> DataFrame:
    """Remove repeated spans, adding or replacing the ``kept``, ``n_removed`` and ``spans`` columns.

    A byte of the UTF-8 text is removed if it falls in a window of ``length`` bytes that also occurs
    at another position, in the same document or another. Every occurrence is removed. ``spans``
    lists the maximal removed ranges as ``start, stop`` byte offsets, and ``kept`` holds the
    remaining bytes. With ``whole_characters``, partially covered characters are removed too, so
    ``kept`` is valid UTF-8. No task sorts a bucket with more than ``bucket_runs`` runs of windows.

    When ``unit`` is ``WORDS``, ``length`` counts words, and matching ignores ASCII case,
    punctuation and spacing. Spans start and end on word boundaries, so a text with no words is
    unchanged.

    Null text is treated as empty, and texts are searched in full regardless of length. Rows are
    first deduplicated by id with ``deduplicate_by_key``, so a duplicate row does not count as a
    repeated span. Empty input returns an empty DataFrame.
    """
    if length * unit.width < MIN_WINDOW_BYTES:
        raise ValueError(f"length must be at least {MIN_WINDOW_BYTES // unit.width}")
    documents_df = deduplicate_by_key(documents_df).drop("kept", "n_removed", "spans")
    texts_df = documents_df.select(F.col("doc_id").cast("bigint"), "text")
    with workspace(documents_df.sparkSession, "repeats") as scratch_dir:
        spans_df = _find_repeated_spans(
            texts_df, unit, length * unit.width, bucket_runs, scratch_dir
        ).distinct()
        spans_agg = F.collect_list(F.array("start", "stop")).alias("spans")
        doc_spans_df = materialize(spans_df.groupBy("doc_id").agg(spans_agg))
    removal_col = _remove_spans(F.col("text"), F.col("spans"), unit, whole_characters)
    trimmed_df = join_to_texts(documents_df, doc_spans_df, "doc_id", "left").withColumn(
        "spans", removal_col
    )
    return trimmed_df.withColumns(
        {field.name: F.col("spans")[field.name] for field in _REMOVAL_TYPE}
    )


def _find_repeated_spans(
    texts_df: DataFrame, unit: TextUnit, length: int, bucket_runs: int, scratch_dir: str
) -> DataFrame:
    """Return possibly overlapping ``doc_id, start, stop`` rows covering exactly the repeated windows.

    From here on, lengths and offsets are in bytes of the text as encoded by ``unit.spell``.
    """
    runs_df = materialize(
        _find_candidate_runs(texts_df, unit, length, scratch_dir), scratch_dir
    )
    span_dfs, small_bucket_dfs = [], []
    while True:
        span_dfs.append(runs_df.filter("is_repeated").select("doc_id", "start", "stop"))
        runs_df = runs_df.filter(F.isnotnull("bucket"))
        oversized_df = (
            runs_df.groupBy("bucket").count().filter(F.col("count") > bucket_runs)
        )
        oversized_df = materialize(oversized_df.select("bucket"), scratch_dir)
        small_bucket_dfs.append(runs_df.join(oversized_df, "bucket", "anti"))
        if oversized_df.isEmpty():
            break
        sampling_hash = F.xxhash64("bucket", "doc_id", "start")
        pivot_agg = F.min_by(
            F.struct("doc_id", "start", "anchor", "content"), sampling_hash
        ).alias("pivot")
        pivots_df = (
            runs_df.join(oversized_df, "bucket", "semi")
            .groupBy("bucket")
            .agg(pivot_agg)
        )
        runs_df = runs_df.join(materialize(pivots_df, scratch_dir), "bucket")
        runs_df = materialize(
            runs_df.mapInArrow(partial(_rebucket_runs, length=length), _RUNS_SCHEMA),
            scratch_dir,
        )
    buckets_df = (
        reduce(DataFrame.union, small_bucket_dfs)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    bucket_spans_df = buckets_df.mapInArrow(
        partial(_find_repeats_in_buckets, length=length), _SPANS_SCHEMA
    )
    return reduce(DataFrame.union, span_dfs, bucket_spans_df)


def _find_candidate_runs(
    texts_df: DataFrame, unit: TextUnit, length: int, scratch_dir: str
) -> DataFrame:
    """Return the runs of windows that share their first digit with another run."""
    count_anchors = partial(_count_anchors, unit=unit, length=length)
    anchors_df = texts_df.mapInArrow(
        count_anchors, "doc_id bigint, bucket bigint, runs bigint"
    )
    anchors_df = materialize(anchors_df, scratch_dir)
    shared_buckets_df = (
        anchors_df.groupBy("bucket")
        .agg(F.sum("runs").alias("runs"))
        .filter(F.col("runs") > 1)
    )
    candidates_df = (
        anchors_df.join(
            materialize(shared_buckets_df.select("bucket"), scratch_dir),
            "bucket",
            "semi",
        )
        .groupBy("doc_id")
        .agg(F.collect_list("bucket").alias("buckets"))
    )
    extract_runs = partial(_extract_runs, unit=unit, length=length)
    return join_to_texts(texts_df, candidates_df, "doc_id").mapInArrow(
        extract_runs, _RUNS_SCHEMA
    )


class _RunDeduplicator:
    """Deduplicate runs map-side: mark identical runs as repeated and forward only one copy."""

    def __init__(self) -> None:
        self.firsts: dict[bytes, tuple[int, int, int, int]] = {}
        self.copied: set[bytes] = set()
        self.settled: dict[int, list[list[int]]] = {}

    def add(
        self, doc_id: int, start: int, bucket: int, anchor: int, content: bytes
    ) -> None:
        if content in self.firsts:
            self.copied.add(content)
            self.settle(doc_id, start, start + len(content))
        else:
            self.firsts[content] = doc_id, start, bucket, anchor

    def settle(self, doc_id: int, start: int, stop: int) -> None:
        spans = self.settled.setdefault(doc_id, [])
        if spans and start <= spans[-1][1] and spans[-1][0] <= stop:
            spans[-1] = [min(start, spans[-1][0]), max(stop, spans[-1][1])]
        else:
            spans.append([start, stop])

    def to_batch(self) -> pa.RecordBatch:
        rows = [
            (
                doc_id,
                start,
                start + len(content),
                content in self.copied,
                bucket,
                anchor,
                content,
            )
            for content, (doc_id, start, bucket, anchor) in self.firsts.items()
        ]
        for doc_id, spans in self.settled.items():
            rows += [(doc_id, *span, True, None, None, None) for span in merged(spans)]
        return pa.RecordBatch.from_struct_array(pa.array(rows, _RUN_TYPE))


def _count_anchors(batches: Batches, unit: TextUnit, length: int) -> Batches:
    for batch in split_batches(batches, 4 * MEBIBYTE):
        anchor_counts = [
            (doc_id, *np.unique(runs[:, 3], return_counts=True))
            for doc_id, text in zip(
                batch["doc_id"].to_pylist(), unit.spell(batch["text"])
            )
            for runs in find_anchored_runs(text, length)
        ]
        if anchor_counts:
            doc_ids, buckets, counts = zip(*anchor_counts, strict=True)
            doc_ids = np.repeat(
                doc_ids, [len(chunk_buckets) for chunk_buckets in buckets]
            )
            columns = [doc_ids, np.concatenate(buckets), np.concatenate(counts)]
            yield pa.record_batch(columns, ["doc_id", "bucket", "runs"])


def _extract_runs(batches: Batches, unit: TextUnit, length: int) -> Batches:
    for batch in split_batches(batches, 4 * MEBIBYTE):
        deduplicator = _RunDeduplicator()
        doc_ids = batch["doc_id"].to_pylist()
        candidate_buckets = map(set, batch["buckets"].to_pylist())
        for doc_id, text, buckets in zip(
            doc_ids, unit.spell(batch["text"]), candidate_buckets, strict=True
        ):
            for runs in find_anchored_runs(text, length):
                for start, stop, anchor, bucket in runs.tolist():
                    if bucket in buckets:
                        deduplicator.add(
                            doc_id, start, bucket, anchor - start, text[start:stop]
                        )
        yield deduplicator.to_batch()


def _rebucket_runs(batches: Batches, length: int) -> Batches:
    """Rebucket runs by their next digit. The pivot's repeats are recorded by the runs matching it."""
    for batch in batches:
        deduplicator = _RunDeduplicator()
        for run in batch.to_pylist():
            doc_id = run["doc_id"]
            offset = run["start"]
            anchor = run["anchor"]
            pivot = run["pivot"]
            if (doc_id, offset) == (pivot["doc_id"], pivot["start"]):
                continue
            content = run["content"]
            pivot_offset = pivot["start"] + pivot["anchor"] - anchor
            segments = split_at_pivot(
                content, anchor, pivot["content"], pivot["anchor"], length
            )
            for start, stop, digit in segments:
                if digit is None:
                    deduplicator.settle(doc_id, offset + start, offset + stop)
                    deduplicator.settle(
                        pivot["doc_id"], pivot_offset + start, pivot_offset + stop
                    )
                else:
                    bucket = xxh3_64_intdigest(b"%d%b" % (run["bucket"], digit)) >> 1
                    deduplicator.add(
                        doc_id,
                        offset + start,
                        bucket,
                        anchor - start,
                        content[start:stop],
                    )
        yield deduplicator.to_batch()


def _find_repeats_in_buckets(batches: Batches, length: int) -> Batches:
    """Yield the repeated spans in complete buckets: identical runs first, then tied windows.

    A bucket is sorted only if it has multiple distinct runs, at least one of which is not yet known
    to be repeated.
    """
    for batch, bounds in split_batches_by_group(batches, ["bucket"], MEBIBYTE):
        contents = batch["content"].dictionary_encode()
        content_ids = contents.indices.to_numpy()
        _, first_rows, counts = np.unique(
            content_ids, return_index=True, return_counts=True
        )
        yield batch.select(["doc_id", "start", "stop"]).filter(counts[content_ids] > 1)

        bucket_ids = np.searchsorted(bounds, first_rows, side="right")
        is_unresolved = (counts == 1) & ~batch["is_repeated"].to_numpy(
            zero_copy_only=False
        )[first_rows]
        needs_sort = (
            (np.bincount(bucket_ids) > 1) & (np.bincount(bucket_ids, is_unresolved) > 0)
        )[bucket_ids]
        data, offsets = get_data_and_offsets(contents.dictionary)
        n_windows = (np.diff(offsets) - length + 1) * needs_sort
        suffixes = concat_ranges(offsets[:-1], n_windows)
        anchors = (
            bucket_ids * length + offsets[:-1] + batch["anchor"].to_numpy()[first_rows]
        )
        tied_suffixes = find_tied_suffixes(
            data, suffixes, np.repeat(anchors, n_windows) - suffixes, length
        )

        is_tied = np.zeros(len(data), bool)
        is_tied[tied_suffixes] = True
        starts, stops = np.flatnonzero(np.diff(is_tied, prepend=False)).reshape(-1, 2).T
        run_indices = np.searchsorted(offsets, starts, side="right") - 1
        shift = (
            batch["start"].to_numpy()[first_rows[run_indices]] - offsets[run_indices]
        )
        columns = [
            batch["doc_id"].take(first_rows[run_indices]),
            starts + shift,
            stops + shift + length - 1,
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "stop"]).filter(
            is_unresolved[run_indices]
        )


def _remove_spans(
    text: Column, spans: Column, unit: TextUnit, whole_characters: bool
) -> Column:
    @F.arrow_udf(_REMOVAL_SCHEMA)
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = []
        for data, doc_spans in zip(
            byte_strings(texts), span_lists.to_pylist(), strict=True
        ):
            doc_spans = unit.locate(data, doc_spans) if doc_spans else []
            if whole_characters:
                doc_spans = merged(
                    _expand_to_char_boundaries(data, *span) for span in doc_spans
                )
            bounds = [0, *(offset for span in doc_spans for offset in span), len(data)]
            kept_bytes = b"".join(
                data[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
            )
            rows.append((kept_bytes, len(data) - len(kept_bytes), doc_spans))
        return pa.array(rows, _REMOVAL_TYPE)

    # Mark the UDF nondeterministic to prevent filter pushdown, which would evaluate it twice.
    return remove_spans_udf.asNondeterministic()(text, spans)


def _expand_to_char_boundaries(data: bytes, start: int, stop: int) -> list[int]:
    while start > 0 and data[start] & 0xC0 == 0x80:
        start -= 1
    while stop < len(data) and data[stop] & 0xC0 == 0x80:
        stop += 1
    return [start, stop]
