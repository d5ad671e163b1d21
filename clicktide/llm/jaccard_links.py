"""Exact Jaccard verification within groups of candidate texts.

Each group is compared in tiles. A large group usually consists of small variations on a template,
so most of its pairs need no comparison. Given a centre of c shingles, suppose a text is missing m
of them and has e extra. Two texts then have an intersection of at least c - m1 - m2 shingles and a
union of at most c + e1 + e2, so all texts with (c - 2m) / (c + 2e) above the threshold are linked
to each other. Links within this *core* are counted directly, and its members are compared only
with the rest of the group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.llm.batches import MEBIBYTE, Batches, split_batches, counts_to_offsets
from clicktide.llm.links import (
    Pairs,
    compare_in_tiles,
    count_blocks,
    assign_blocks,
    assign_single_block,
    link_cores,
)
from clicktide.llm.words import hash_shingles
from clicktide.sources.folders import materialize

_CENTRE_SAMPLE_SIZE = 7
_MATRIX_COLUMNS = 8192


def verify_groups(
    members: DataFrame,
    shingle_words: int,
    threshold: float,
    block_rows: int,
    work_dir: str,
) -> DataFrame:
    """Find all links in each ``group`` of ``id, text, copies`` rows; return ``id, links, anchor``."""
    members = materialize(
        members.withColumn("n_bytes", F.octet_length("text")), work_dir
    )
    block_counts = members.groupBy("group").agg(
        count_blocks(F.lit(True), block_rows).alias("blocks")
    )
    large_groups = materialize(block_counts.filter(F.col("blocks") > 1), work_dir)
    find_links = partial(
        _find_similar_pairs, shingle_words=shingle_words, threshold=threshold
    )
    small_groups = assign_single_block(members.join(large_groups, "group", "anti"))
    if large_groups.isEmpty():
        return compare_in_tiles(small_groups, ["group"], find_links)
    flagged = _with_core_flag(
        members.join(large_groups, "group", "semi"), shingle_words, threshold, work_dir
    )
    blocked = small_groups.unionByName(
        assign_blocks(flagged, ["group"], block_rows, work_dir)
    )
    core_links = link_cores(flagged.filter("in_core"), ["group"], work_dir)
    return compare_in_tiles(blocked, ["group"], find_links).union(core_links)


def _with_core_flag(
    members: DataFrame, shingle_words: int, threshold: float, work_dir: str
) -> DataFrame:
    """Add ``in_core`` using a centre built from sampled members. Any centre gives the same links."""

    def compute_centres(batches: Batches) -> Batches:
        for batch in batches:
            centres = [
                _majority_shingles(sample.values, shingle_words)
                for sample in batch["voters"]
            ]
            yield pa.record_batch({"group": batch["group"], "centre": centres})

    def flag_core_members(batches: Batches) -> Batches:
        for batch in split_batches(batches, MEBIBYTE):
            sets, centres = (
                _shingle_sets(batch["text"], shingle_words),
                batch["centre"].to_pylist(),
            )
            in_core = [
                bound > threshold
                for bound in map(_similarity_lower_bound, sets, centres)
            ]
            yield batch.drop_columns("centre").append_column(
                "in_core", pa.array(in_core)
            )

    sampled_texts = (
        F.min_by("text", F.xxhash64("id", F.lit(salt)))
        for salt in range(_CENTRE_SAMPLE_SIZE)
    )
    centres = members.groupBy("group").agg(F.array(*sampled_texts).alias("voters"))
    centres = materialize(
        centres.mapInArrow(compute_centres, "group bigint, centre binary"), work_dir
    )
    with_centres = members.join(centres, "group")
    schema = f"{with_centres.drop('centre').schema.toDDL()}, in_core boolean"
    return materialize(with_centres.mapInArrow(flag_core_members, schema), work_dir)


def _majority_shingles(texts: pa.Array, shingle_words: int) -> bytes:
    all_shingles = np.concatenate(_shingle_sets(texts, shingle_words))
    shingles, counts = np.unique(all_shingles, return_counts=True)
    return shingles[2 * counts > len(texts)].tobytes()


def _similarity_lower_bound(tokens: np.ndarray, centre: bytes) -> float:
    """Return a Jaccard lower bound for two sets that differ from the centre as much as ``tokens``."""
    centre_tokens = np.frombuffer(centre, np.uint64)
    n_common = len(np.intersect1d(tokens, centre_tokens, assume_unique=True))
    n_missing = len(centre_tokens) - n_common
    n_extra = len(tokens) - n_common
    return (len(centre_tokens) - 2 * n_missing) / (len(centre_tokens) + 2 * n_extra)


def _find_similar_pairs(
    batch: pa.RecordBatch, bounds: np.ndarray, shingle_words: int, threshold: float
) -> Iterator[Pairs]:
    sets = _shingle_sets(batch["text"], shingle_words)
    for start, stop in pairwise(bounds):
        sizes = np.array([len(tokens) for tokens in sets[start:stop]])
        intersections = _intersection_sizes(np.concatenate(sets[start:stop]), sizes)
        similarity = intersections / (sizes[:, None] + sizes - intersections)
        left, right = np.nonzero(np.triu(similarity >= threshold, 1))
        yield left + start, right + start


def _shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    shingles, offsets = hash_shingles(texts, shingle_words)
    sorted_shingles = (
        np.sort(shingles[start:stop]) for start, stop in pairwise(offsets)
    )
    return [
        tokens[np.append(True, tokens[1:] != tokens[:-1])] for tokens in sorted_shingles
    ]


def _intersection_sizes(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose."""
    order = np.argsort(tokens)
    is_duplicate = np.append(False, np.diff(tokens[order]) == 0)
    is_shared = is_duplicate | np.append(is_duplicate[1:], False)
    rows = np.searchsorted(counts_to_offsets(sizes), order[is_shared], side="right") - 1
    chunk_ids, columns = np.divmod(
        np.cumsum(~is_duplicate[is_shared]) - 1, _MATRIX_COLUMNS
    )
    intersections = np.zeros((len(sizes), len(sizes)))
    for start, stop in pairwise(counts_to_offsets(np.bincount(chunk_ids))):
        incidence = np.zeros((len(sizes), columns[stop - 1] + 1), np.float32)
        incidence[rows[start:stop], columns[start:stop]] = 1
        intersections += incidence @ incidence.T
    return intersections
