"""Near-duplicate vector detection using random-hyperplane locality-sensitive hashing (LSH).

Each hash table maps a vector to the signs of its projections onto random directions (Charikar,
"Similarity estimation techniques from rounding algorithms", 2002). Vectors that share a bucket are
compared exactly, and only in the first table where they collide, so links are never counted twice
and do not need to be shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.llm.batches import MEBIBYTE, Batches, split_batches
from clicktide.llm.corpus import deduplicate_by_key
from clicktide.llm.links import (
    BLOCK_ROWS,
    Pairs,
    assign_duplicate_classes,
    compare_in_tiles,
    assign_blocks,
    assign_single_block,
    link_cores,
    pairs_within,
    find_shared_buckets,
)
from clicktide.llm.scratch import workspace
from clicktide.sources.folders import materialize

_BUCKET_KEYS = ["label", "width", "table", "signature"]
_EXTRA_BITS = 4


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    recall: float = 0.9999,
    copies_per_pass: int = 4,
    block_rows: int = BLOCK_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicate vectors by cosine similarity.

    Takes rows of ``vec_id, embedding, label`` and returns ``vec_id, n_links, component_id, kept``.

    Two vectors with the same label and dimension are linked if their cosine similarity, in double
    precision, is at least ``threshold``. A pair exactly at the threshold is found with probability
    ``recall``, and more similar pairs with higher probability. Each connected component is
    identified by its minimum id, and that vector is kept.

    Each hash table has at least 16 buckets per vector, so random collisions are rare at any scale.
    The number of tables is derived from ``recall``. When vectors collide in many tables, the tables
    are processed in passes that each shuffle about ``copies_per_pass`` copies of the vectors.
    Identical vectors are deduplicated before hashing. A bucket with more than ``block_rows``
    distinct vectors is compared in tiles across tasks, except for its dense core, whose links are
    counted without pairwise comparison.

    A vector is never linked if it is null, empty or all zeros, has a null or non-finite element, or
    has no label. Ids are handled as in ``deduplicate_by_key``. Empty input gives empty output.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    columns = F.col("vec_id").cast("bigint"), "embedding", F.col("label").cast("string")
    vectors = deduplicate_by_key(embeddings.select(*columns), "vec_id", "embedding")
    with workspace(vectors.sparkSession, "vectors") as work_dir:
        distinct = (
            vectors.filter(_is_valid_vector())
            .groupBy("label", "embedding")
            .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
        )
        n_rows = max(vectors.count(), 1)
        bits = n_rows.bit_length() + _EXTRA_BITS
        tables = tables_for_recall(threshold, recall, bits)
        add_signatures = partial(_add_signatures, tables=tables, bits=bits, seed=seed)
        schema = f"{distinct.schema.toDDL()}, signatures array<bigint>"
        hashed = materialize(distinct.mapInArrow(add_signatures, schema), work_dir)
        members = _find_candidate_buckets(hashed, work_dir)
        n_passes = members.count() // (copies_per_pass * n_rows) + 1

        def run_pass(pass_index: int) -> DataFrame:
            subset = members.filter(F.col("table") % n_passes == pass_index)
            return materialize(
                _compare_within_buckets(subset, threshold, block_rows, work_dir),
                work_dir,
            )

        link_reports = reduce(DataFrame.union, map(run_pass, range(n_passes)))
        digests = vectors.select(F.col("vec_id").alias("member"), _vector_digest())
        membership = digests.join(
            hashed.select("id", "copies", _vector_digest()), "digest", "left"
        )
        result = materialize(
            assign_duplicate_classes(membership, link_reports, work_dir)
        )
    result = result.toDF("vec_id", "n_links", "component_id")
    return result.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def tables_for_recall(threshold: float, recall: float, bits: int) -> int:
    """Return the number of hash tables needed to reach ``recall`` for a pair at the threshold."""
    collision_prob = (1 - math.acos(threshold) / math.pi) ** bits
    return math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))


def _is_valid_vector() -> Column:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return (
        F.isnotnull("label")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _vector_digest() -> Column:
    """Return a 128-bit hash of the vector and its label, or null if the vector is invalid."""
    hashes = (F.xxhash64(F.lit(salt), "label", "embedding") for salt in range(2))
    return F.when(_is_valid_vector(), F.struct(*hashes)).alias("digest")


def _find_candidate_buckets(hashed: DataFrame, work_dir: str) -> DataFrame:
    """Return one row per vector and ``table`` where it has candidates, with the bucket ``size``.

    Collisions are detected on ids alone, so a vector with no collisions is never replicated.
    """
    hashed = hashed.withColumn("width", F.size("embedding"))
    exploded = hashed.select(
        "id", "label", "width", F.posexplode("signatures").alias(*_BUCKET_KEYS[2:])
    )
    # Put the table index in the high bits so the minimum bucket id belongs to the earliest table.
    bucket = F.col("table") * (1 << 52) + F.shiftrightunsigned(
        F.xxhash64(*_BUCKET_KEYS), 12
    )
    assignments = exploded.select("id", bucket.alias("bucket"))
    collision = F.struct(F.shiftright("bucket", 52).cast("int").alias("table"), "size")
    collisions = (
        assignments.join(
            materialize(find_shared_buckets(assignments), work_dir), "bucket"
        )
        .groupBy("id")
        .agg(F.collect_list(collision).alias("meetings"))
    )
    members = materialize(hashed.join(collisions, "id"), work_dir).select(
        "*", F.inline("meetings")
    )
    return members.withColumn("signature", F.get("signatures", "table")).drop(
        "meetings"
    )


def _compare_within_buckets(
    members: DataFrame, threshold: float, block_rows: int, work_dir: str
) -> DataFrame:
    """Return link reports for the pairs whose first collision is in these buckets."""
    find_links = partial(_find_similar_pairs, threshold=threshold)
    members = members.withColumn("n_bytes", 8 * F.col("width"))
    is_small = F.col("size") <= block_rows
    small = assign_single_block(members.filter(is_small))
    large = members.filter(~is_small)
    if large.isEmpty():
        return compare_in_tiles(small, _BUCKET_KEYS, find_links)
    flagged = _with_core_flag(large, threshold, work_dir)
    blocked = small.unionByName(
        assign_blocks(flagged, _BUCKET_KEYS, block_rows, work_dir)
    )
    core_links = link_cores(
        flagged.filter(F.col("in_core") & (F.col("table") == 0)), _BUCKET_KEYS, work_dir
    )
    return compare_in_tiles(blocked, _BUCKET_KEYS, find_links).union(core_links)


def _with_core_flag(members: DataFrame, threshold: float, work_dir: str) -> DataFrame:
    """Add an ``in_core`` flag for vectors that do not need to be compared with each other.

    In the first table, these are the vectors within half the threshold angle of a pivot, which are
    all linked to each other. In later tables, they are the vectors that shared the pivot's bucket
    in the first table, so their pairs are already covered.
    """
    half_angle_cosine = math.cos(math.acos(threshold) / 2)

    @F.arrow_udf("boolean")
    def is_near_pivot(vectors: pa.Array, pivots: pa.Array) -> pa.Array:
        return pa.array(
            _cosine_similarities(_to_scaled_matrix(vectors), _to_scaled_matrix(pivots))
            > half_angle_cosine
        )

    first_signature = F.col("signatures")[0]
    pivot = F.min_by(
        F.struct("embedding", first_signature.alias("first")), F.xxhash64("table", "id")
    )
    pivots = materialize(
        members.groupBy(*_BUCKET_KEYS).agg(pivot.alias("pivot")), work_dir
    )
    in_core = F.when(
        F.col("table") == 0, is_near_pivot("embedding", "pivot.embedding")
    ).otherwise(first_signature == F.col("pivot.first"))
    flagged = members.join(pivots, _BUCKET_KEYS).withColumn("in_core", in_core)
    return materialize(flagged.drop("pivot"), work_dir)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.vecdot(left, right) / np.sqrt(
        np.vecdot(left, left) * np.vecdot(right, right)
    )


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Build a zero-padded float64 matrix, scaling each row by a power of two to avoid overflow."""
    widths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), widths.max()))
    matrix[np.arange(widths.max()) < widths[:, None]] = vectors.flatten().to_numpy()
    _, exponent = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponent)


def _add_signatures(batches: Batches, tables: int, bits: int, seed: int) -> Batches:
    for batch in split_batches(batches, MEBIBYTE):
        vectors = _to_scaled_matrix(batch["embedding"])
        # Generated in row-major order, so a shorter vector's hyperplanes do not depend on padding.
        hyperplanes = np.random.default_rng(seed).standard_normal(
            (vectors.shape[1], tables * bits)
        )
        signs = (vectors @ hyperplanes > 0).reshape(-1, bits)
        signatures = signs @ (1 << np.arange(bits))
        offsets = np.arange(0, len(signatures) + 1, tables)
        yield batch.append_column(
            "signatures", pa.ListArray.from_arrays(offsets, signatures)
        )


def _find_similar_pairs(
    batch: pa.RecordBatch, bounds: np.ndarray, threshold: float
) -> Iterator[Pairs]:
    vectors = _to_scaled_matrix(batch["embedding"])
    signatures = batch["signatures"].flatten().to_numpy().reshape(batch.num_rows, -1)
    table = batch["table"].to_numpy()
    for left, right in pairs_within(bounds):
        is_first_collision = (signatures[left] == signatures[right]).argmax(
            axis=1
        ) == table[left]
        left = left[is_first_collision]
        right = right[is_first_collision]
        is_similar = _cosine_similarities(vectors[left], vectors[right]) >= threshold
        yield left[is_similar], right[is_similar]
