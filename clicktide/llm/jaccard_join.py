"""A Jaccard similarity self-join on word shingles, by the chosen-path method.

After Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (2018):

1. Each set is embedded as 128 min-wise sampled tokens, and equal texts become one set.
2. A bucket is split on tokens that its own path chooses; sets stay together where they share them.
   Buckets that are still large are split again, and independent runs raise the recall.
3. A small bucket is compared by brute force on the samples. A large one whose sets are mostly alike
   would not shrink, so all its sets become candidates at once.
4. Candidates are verified on their whole texts (``jaccard_links``). Connected candidates are
   verified together, so a link is counted once, however many runs found it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from clicktide.llm.batches import MEBIBYTE, Batches, split_batches, get_data_and_offsets
from clicktide.llm.corpus import select_document_texts
from clicktide.llm.jaccard_links import verify_groups
from clicktide.llm.links import (
    BLOCK_ROWS,
    Pairs,
    assign_duplicate_classes,
    compare_in_tiles,
    assign_single_block,
    find_linked_components,
    pairs_within,
    find_shared_buckets,
)
from clicktide.llm.scratch import join_to_texts, workspace
from clicktide.llm.words import mix64, hash_shingles
from clicktide.sources.folders import materialize

_NUM_MINHASHES = 128
_MAX_DEPTH = 8
_PROBED_PAIRS = 5


@dataclass(frozen=True)
class PathSearchConfig:
    """The shape of the search.

    A split sends each set down ``branches`` paths, each chosen by ``tokens`` of its samples. Two
    sets in a small bucket are candidates if at least ``min_agreement`` of their samples are equal.
    """

    tokens: int
    branches: int
    runs: int
    min_agreement: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float) -> PathSearchConfig:
        """Repeat runs until a pair at the threshold is found that surely, even at full depth."""
        tokens = min(max(int(math.log(0.5) / math.log(threshold)), 1), 8)
        branches = math.ceil(1.5 / threshold**tokens)
        agreement = np.arange(_NUM_MINHASHES + 1)
        ways = np.array([math.comb(_NUM_MINHASHES, n) for n in agreement], float)
        chance = (
            ways
            * threshold**agreement
            * (1 - threshold) ** (_NUM_MINHASHES - agreement)
        )
        min_agreement = int(np.searchsorted(np.cumsum(chance), (1 - recall) / 100))
        chance[:min_agreement] = 0
        survives = np.ones(len(agreement))
        for _ in range(_MAX_DEPTH):
            survives = (
                1 - (1 - (agreement / _NUM_MINHASHES) ** tokens * survives) ** branches
            )
        runs = next(n for n in count(1) if chance @ (1 - (1 - survives) ** n) >= recall)
        return cls(tokens, branches, runs, min_agreement)


def jaccard_join(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    block_rows: int = BLOCK_ROWS,
    seed: int = 0,
) -> DataFrame:
    """``doc_id, class_id, n_links, kept`` for rows ``doc_id, text``.

    Two documents are linked if their sets of word shingles have a Jaccard similarity of at least
    ``threshold``, ties included. No link is false, and a pair right at the threshold is found with
    probability ``recall`` or more. A class holds all that links connect and is named after its
    least id; that document is kept. No task compares more than about twice ``block_rows`` texts.

    A text of fewer words than a shingle is one shingle, a text without words links only with equal
    texts, and a null text with nothing. Long texts are compared whole. Ids follow ``unique_rows``,
    and no rows give no rows.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    texts = select_document_texts(documents).withColumnRenamed("doc_id", "id")
    with workspace(texts.sparkSession, "jaccard") as folder:
        embed = partial(_compute_minhashes, shingle_words=shingle_words, seed=seed)
        schema = "member bigint, digest binary, samples binary"
        embedded = materialize(texts.mapInArrow(embed, schema), folder)
        sets = materialize(_deduplicate_sets(embedded), folder)
        paths = PathSearchConfig.for_recall(threshold, recall)
        candidates = find_linked_components(
            _find_candidate_edges(sets, paths, block_rows, folder), folder
        )
        groups = candidates.toDF("id", "group").join(sets.select("id", "copies"), "id")
        members = join_to_texts(texts, groups, "id")
        reports = verify_groups(members, shingle_words, threshold, block_rows, folder)
        reports = materialize(reports, folder)
        membership = embedded.join(sets, "digest", "left").select(
            "member", "id", "copies"
        )
        classes = materialize(assign_duplicate_classes(membership, reports, folder))
    kept = (F.col("member") == F.col("class_id")).alias("kept")
    return classes.select(F.col("member").alias("doc_id"), "class_id", "n_links", kept)


def _deduplicate_sets(embedded: DataFrame) -> DataFrame:
    return (
        embedded.filter(F.isnotnull("digest"))
        .groupBy("digest")
        .agg(
            F.min("member").alias("id"),
            F.count("*").alias("copies"),
            F.first("samples").alias("samples"),
        )
    )


def _find_candidate_edges(
    sets: DataFrame, paths: PathSearchConfig, block_rows: int, folder: str
) -> DataFrame:
    """Rows ``id, anchor`` that connect all candidates. All runs share each level's jobs."""
    samples = sets.select("id", "samples")
    crowded = samples.withColumn(
        "bucket", F.explode(F.sequence(F.lit(1), F.lit(paths.runs)))
    )
    small, ties = [], []
    for depth in range(1, _MAX_DEPTH + 1):
        children = _split(crowded, paths)
        sizes = materialize(
            find_shared_buckets(children, merge_up_to=block_rows), folder
        )
        shared = materialize(children.join(sizes, "bucket").join(samples, "id"), folder)
        is_small = F.col("size") <= block_rows
        small.append(shared.filter(is_small))
        if sizes.filter(~is_small).isEmpty():
            break
        crowded = shared.filter(~is_small)
        is_final = (
            F.lit(True)
            if depth == _MAX_DEPTH
            else _is_dense_bucket(paths.min_agreement)
        )
        final = crowded.groupBy("bucket").agg(
            F.min("id").alias("anchor"), is_final.alias("final")
        )
        final = materialize(final.filter("final"), folder)
        ties.append(crowded.join(final, "bucket").select("id", "anchor"))
        crowded = crowded.join(final, "bucket", "anti")
    members = assign_single_block(
        reduce(DataFrame.union, small).withColumn("copies", F.lit(1))
    )
    find_links = partial(_find_candidate_pairs, min_agreement=paths.min_agreement)
    compared = compare_in_tiles(members, ["bucket"], find_links).select("id", "anchor")
    return reduce(DataFrame.union, ties, compared)


def _split(members: DataFrame, paths: PathSearchConfig) -> DataFrame:
    """``id, bucket`` of the children. Bucket and branch choose which sampled tokens must agree."""
    places = (F.xxhash64("bucket", "branch", F.lit(n)) for n in range(paths.tokens))
    tokens = (
        _minhash_at(F.col("samples"), F.pmod(place, F.lit(_NUM_MINHASHES)))
        for place in places
    )
    branched = members.withColumn(
        "branch", F.explode(F.sequence(F.lit(1), F.lit(paths.branches)))
    )
    return branched.select(
        "id", F.xxhash64("bucket", "branch", *tokens).alias("bucket")
    )


def _minhash_at(samples: Column, place: Column) -> Column:
    return F.substring(samples, (2 * place + 1).cast("int"), 2)


def _is_dense_bucket(min_agreement: int) -> Column:
    """An aggregate: whether most of a few random pairs of a bucket's sets would be candidates."""

    def is_alike(draw: int) -> Column:
        luck = F.xxhash64("bucket", "id", F.lit(draw))
        one = F.min_by("samples", luck)
        other = F.max_by("samples", luck)
        places = F.sequence(F.lit(0), F.lit(_NUM_MINHASHES - 1))
        equal = F.filter(
            places, lambda place: _minhash_at(one, place) == _minhash_at(other, place)
        )
        return (F.size(equal) >= min_agreement).cast("int")

    return 2 * sum(map(is_alike, range(_PROBED_PAIRS))) > _PROBED_PAIRS


def _compute_minhashes(batches: Batches, shingle_words: int, seed: int) -> Batches:
    """Sample the shingle that comes first in each of many random orders, and keep 16 bits of it."""
    orders = (
        np.random.default_rng(seed).integers(
            1 << 32, size=_NUM_MINHASHES, dtype=np.uint32
        )
        | 1
    )
    for batch in split_batches(batches, MEBIBYTE // 2):
        shingles, bounds = hash_shingles(batch["text"], shingle_words)
        tokens = shingles.astype(np.uint32)
        firsts = [np.minimum.reduceat(tokens * order, bounds[:-1]) for order in orders]
        samples = mix64(np.stack(firsts, axis=1).astype(np.uint64)).astype(np.uint16)
        digests = [
            xxh3_128_digest(shingles[start:stop]) for start, stop in pairwise(bounds)
        ]
        is_null = batch["text"].is_null().to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            {
                "member": batch["id"],
                "digest": pa.array(digests, pa.binary(), mask=is_null),
                "samples": [row.tobytes() for row in samples],
            }
        )


def _find_candidate_pairs(
    batch: pa.RecordBatch, bounds: np.ndarray, min_agreement: int
) -> Iterator[Pairs]:
    samples = (
        get_data_and_offsets(batch["samples"])[0]
        .view(np.uint16)
        .reshape(-1, _NUM_MINHASHES)
    )
    for left, right in pairs_within(bounds):
        alike = (samples[left] == samples[right]).sum(
            axis=1, dtype=np.uint8
        ) >= min_agreement
        yield left[alike], right[alike]
