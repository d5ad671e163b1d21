"""Compute link counts and duplicate classes from candidate groups, without shuffling pairs.

Each comparison task emits one report per linked row: its link count, and the minimum id reachable
through the links found. Summing the counts and computing connected components over these reports
gives the full result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.llm.batches import MEBIBYTE, Batches, split_batches_by_group
from clicktide.operators.graphs import connected_components
from clicktide.session import get_shuffle_partitions
from clicktide.sources.folders import materialize

# A task compares a block with itself or with one other block.
BLOCK_ROWS = 256
_BLOCK_BYTES = 2 * MEBIBYTE

Pairs = tuple[np.ndarray, np.ndarray]
FindLinks = Callable[[pa.RecordBatch, np.ndarray], Iterable[Pairs]]


def find_shared_buckets(
    members: DataFrame, merge_up_to: int | None = None
) -> DataFrame:
    """Return ``bucket, size`` for each bucket with at least two ``id, bucket`` rows.

    Similar rows collide in many buckets, usually with no other rows. Buckets with identical id sets
    are deduplicated, keeping the minimum ``bucket``, unless their size exceeds ``merge_up_to``.
    """
    size = F.col("size")
    ids_fingerprint = F.struct(F.min("id"), F.bit_xor(F.xxhash64("id"))).alias("ids")
    return (
        members.groupBy("bucket")
        .agg(F.count("*").alias("size"), ids_fingerprint)
        .filter(size > 1)
        .groupBy("size", "ids", F.when(size > F.lit(merge_up_to), F.col("bucket")))
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", "size")
    )


def compare_in_tiles(
    members: DataFrame, group_cols: Sequence[str], find_links: FindLinks
) -> DataFrame:
    """Compare ``id, copies`` rows within each group and return ``id, links, anchor`` reports.

    Each row belongs to a ``block`` of its group and is compared with the first ``partners`` blocks.
    Each such pair of blocks is one tile, which spreads a skewed group across the cluster and limits
    memory per task. ``find_links`` receives complete tiles and their offsets, and returns the
    indices of linked rows. Each link is weighted by the other row's ``copies``.
    """
    block = F.col("block")
    other_block = F.col("other")
    low = F.least(block, other_block)
    high = F.greatest(block, other_block)
    n_partitions = get_shuffle_partitions(members.sparkSession)
    tile_cols = [*group_cols, "tile"]

    def report_links(batches: Batches) -> Batches:
        for batch, offsets in split_batches_by_group(batches, tile_cols, MEBIBYTE):
            linked_pairs = list(find_links(batch, offsets))
            if linked_pairs:
                yield _build_link_report(
                    batch, *map(np.concatenate, zip(*linked_pairs, strict=True))
                )

    return (
        members.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.col("partners") - 1))
        )
        .withColumn("tile", F.shiftright(high * (high + 1), 1) + low)
        .repartitionById(
            n_partitions,
            F.pmod(F.hash(*group_cols) + F.col("tile"), F.lit(n_partitions)).cast(
                "int"
            ),
        )
        .sortWithinPartitions(*tile_cols)
        .mapInArrow(report_links, "id bigint, links bigint, anchor bigint")
    )


def assign_single_block(members: DataFrame) -> DataFrame:
    """Assign all rows to one block, so that each small group forms a single tile."""
    return members.withColumns({"block": F.lit(0), "partners": F.lit(1)})


def assign_blocks(
    members: DataFrame, group_cols: Sequence[str], block_rows: int, folder: str
) -> DataFrame:
    """Hash large groups into blocks so that every pair is compared unless both are ``in_core``.

    Core blocks are numbered last and are compared only with non-core blocks. A group with only core
    rows produces no tiles.
    """
    in_core, non_core_blocks, core_blocks = map(
        F.col, ("in_core", "rest_blocks", "core_blocks")
    )
    block_counts = members.groupBy(*group_cols).agg(
        count_blocks(in_core, block_rows).alias("core_blocks"),
        count_blocks(~in_core, block_rows).alias("rest_blocks"),
    )
    id_hash = F.xxhash64("id")
    assigned = members.join(
        materialize(block_counts, folder), list(group_cols)
    ).withColumns(
        {
            "block": F.when(
                in_core, non_core_blocks + F.pmod(id_hash, core_blocks)
            ).otherwise(F.pmod(id_hash, non_core_blocks)),
            "partners": F.when(in_core, non_core_blocks).otherwise(
                non_core_blocks + core_blocks
            ),
        }
    )
    return assigned.filter(F.col("partners") > 0).drop(
        "in_core", "core_blocks", "rest_blocks"
    )


def link_cores(
    core_members: DataFrame, group_cols: Sequence[str], folder: str
) -> DataFrame:
    """Build link reports for groups known to be cliques, where every pair of rows is linked."""
    aggregations = F.sum("copies").alias("all_copies"), F.min("id").alias("anchor")
    totals = materialize(core_members.groupBy(*group_cols).agg(*aggregations), folder)
    link_count = (F.col("all_copies") - F.col("copies")).alias("links")
    return core_members.join(totals, list(group_cols)).select(
        "id", link_count, "anchor"
    )


def count_blocks(condition: Column, block_rows: int) -> Column:
    """Return an aggregate counting the blocks that matching rows need, by rows or ``n_bytes``."""
    n_rows = F.count_if(condition)
    blocks_by_bytes = F.least(
        F.sum(F.when(condition, F.col("n_bytes"))) / _BLOCK_BYTES, n_rows / 2
    )
    return F.ceil(F.greatest(n_rows / block_rows, blocks_by_bytes))


def pairs_within(offsets: np.ndarray) -> Iterator[Pairs]:
    """Yield all row index pairs within each group, one distance at a time to bound memory use."""
    group_end = np.repeat(offsets[1:], np.diff(offsets))
    indices = np.arange(len(group_end))
    for distance in count(1):
        indices = indices[indices + distance < group_end[indices]]
        if not len(indices):
            return
        yield indices, indices + distance


def find_linked_components(reports: DataFrame, folder: str) -> DataFrame:
    """Return ``id, component`` for every id that a report links to another id."""
    edges = reports.select("id", "anchor").toDF("source", "target")
    edges = materialize(
        edges.filter(F.col("source") != F.col("target")).distinct(), folder
    )
    return connected_components(edges, folder).toDF("id", "component")


def assign_duplicate_classes(
    membership: DataFrame, reports: DataFrame, folder: str
) -> DataFrame:
    """Return ``member, n_links, class_id`` for each ``member, id, copies`` row.

    ``id`` is the minimum id among ``copies`` exact duplicates and represented them in the
    comparisons; it is null for a member with no links. ``class_id`` is the class's minimum member.
    """
    components = find_linked_components(reports, folder)
    class_ids = materialize(
        components.groupBy("component").agg(F.min("id").alias("least")), folder
    )
    link_counts = reports.groupBy("id").agg(F.sum("links").alias("links"))
    linked = materialize(
        components.join(class_ids, "component").join(link_counts, "id"), folder
    )
    n_links = F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
    return (
        membership.withColumn("id", F.coalesce("id", "member"))
        .join(linked, "id", "left")
        .select(
            "member",
            n_links.alias("n_links"),
            F.coalesce("least", "id").alias("class_id"),
        )
    )


def _build_link_report(
    batch: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    block, other_block, copies = (
        batch[name].to_numpy() for name in ("block", "other", "copies")
    )
    # A same-block pair appears in all of that block's tiles, so count it only in the diagonal tile.
    belongs_to_tile = block[right] == other_block[left]
    left = left[belongs_to_tile]
    right = right[belongs_to_tile]
    ids, node_index = np.unique(batch["id"].to_numpy(), return_inverse=True)
    link_counts = np.zeros(len(ids), np.int64)
    np.add.at(link_counts, node_index[left], copies[right])
    np.add.at(link_counts, node_index[right], copies[left])
    root_ids = ids[_find_component_roots(len(ids), node_index[left], node_index[right])]
    return pa.record_batch(
        {"id": ids, "links": link_counts, "anchor": root_ids}
    ).filter(link_counts > 0)


def _find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    root = np.arange(n_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    return root
