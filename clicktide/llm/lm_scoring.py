"""Score documents by cross-entropy difference to select data similar to a trusted target set.

Based on Moore and Lewis, "Intelligent selection of language model training data" (2010). The target
and background n-gram models are matched: they have the same order and smoothing, share the full
corpus vocabulary, and the background counts are scaled to the size of the target.

Nothing is pruned, so the models are about as large as the corpus and never held on one machine.
Documents are hash-partitioned into blocks and n-grams into as many shards. Each block sends its
n-gram counts to their shards, each shard sums them and responds with the totals, and each block
scores its documents from the responses. A block sends each n-gram once, regardless of frequency.

With very many blocks, the shard of a frequent word would still receive too many requests. Counts are
therefore summed by tree aggregation: a group of blocks (a ``team``) pre-aggregates its counts in its
own shards, then sends requests to the next level as a single block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.llm.batches import (
    MEBIBYTE,
    get_data_and_offsets,
    counts_to_offsets,
    concat_ranges,
    slice_bytes,
)
from clicktide.llm.corpus import select_document_texts
from clicktide.llm.scratch import workspace
from clicktide.llm.words import GOLDEN_GAMMA, WordBatch, mix64
from clicktide.sources.folders import materialize

_REQUEST_SCHEMA = "block bigint, shard bigint, ngrams array<bigint>, counts binary"
_RESPONSE_SCHEMA = "block bigint, shard bigint, counts binary"
_RESPONSE_WITH_TOTALS_SCHEMA = f"{_RESPONSE_SCHEMA}, totals array<bigint>"
_LOSS_SCHEMA = (
    "doc_id bigint, n_tokens bigint, target_loss double, background_loss double"
)

_BOUNDARY_HASH = GOLDEN_GAMMA
_BYTES_PER_DOCUMENT = 16


def cross_entropy_difference(
    documents: DataFrame,
    target: DataFrame,
    order: int = 2,
    prior_weight: float = 500.0,
    block_bytes: int = 4 * MEBIBYTE,
    fan_in: int = 8192,
) -> DataFrame:
    """Return ``doc_id, n_tokens, target_loss, background_loss, score`` for each document.

    The target model is trained on documents whose ``doc_id`` is in ``target``, and the background
    model on all documents. Tokens are the words plus an end token, losses are in bits per token, and
    ``score`` is the target loss minus the background loss: lower means more similar to the target.
    A document's own counts are excluded when it is scored (leave-one-out), so being in the training
    data gives it no advantage.

    Unigrams use add-one smoothing, and each higher order uses the one below as a Dirichlet prior
    with a weight of ``prior_weight`` tokens. A task holds about ``block_bytes`` of text, or the
    counts from at most ``fan_in`` other tasks. Neither setting affects the scores.

    Null or empty text has only the end token, and long texts are not truncated. Null, duplicate and
    unknown target ids are ignored; with an empty target, all scores are 0. Document ids are handled
    as in ``deduplicate_by_key``. Empty input returns an empty DataFrame.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    texts = select_document_texts(documents)
    doc_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + _BYTES_PER_DOCUMENT
    n_blocks = math.ceil((texts.select(F.sum(doc_bytes)).first()[0] or 1) / block_bytes)
    team_size = _balanced_fan_in(n_blocks, fan_in)
    target_markers = target.select(
        F.col("doc_id").cast("bigint"), F.lit(None), F.lit(True)
    )
    blocks = (
        texts.withColumn("is_mark", F.lit(False))
        .union(target_markers.dropna(subset="doc_id").distinct())
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)))
        .groupBy("block")
    )

    def build_requests(rows: pa.Table) -> pa.Table:
        return _build_count_requests(
            *_TokenBlock.of(rows).counts(order), rows["block"][0].as_py(), team_size
        )

    with workspace(texts.sparkSession, "language-models") as folder:
        requests = blocks.applyInArrow(build_requests, _REQUEST_SCHEMA)
        responses = materialize(
            _sum_in_levels(requests, team_size, team_size, n_blocks, folder)
        )
    totals = responses.select(*(F.sum(F.col("totals")[i]) for i in range(3))).first()
    model_params = _ModelParams(order, prior_weight, *totals)

    def score_block(rows: pa.Table, answered: pa.Table) -> pa.Table:
        return model_params.losses(
            _TokenBlock.of(rows), _decode_varints(answered.sort_by("shard")["counts"])
        )

    counts = responses.filter(F.isnotnull("block")).drop("totals").groupBy("block")
    losses = blocks.cogroup(counts).applyInArrow(score_block, _LOSS_SCHEMA)
    return losses.withColumn("score", F.col("target_loss") - F.col("background_loss"))


def _balanced_fan_in(n_blocks: int, fan_in: int) -> int:
    """Return the smallest fan-in that needs no more aggregation levels than ``fan_in`` does."""
    levels = 1
    while fan_in**levels < n_blocks:
        levels += 1
    return next(size for size in range(1, fan_in + 1) if size**levels >= n_blocks)


def _sum_in_levels(
    questions: DataFrame, n_shards: int, team_size: int, n_blocks: int, folder: str
) -> DataFrame:
    """Resolve count requests sent to ``n_shards`` shards using tree aggregation.

    Each group has one shard for every original block it covers.
    """
    if n_shards >= n_blocks:
        return questions.groupBy("shard").applyInArrow(
            _resolve_count_requests, _RESPONSE_WITH_TOTALS_SCHEMA
        )
    requests_with_group = materialize(questions, folder).withColumn(
        "team", F.expr(f"block div {team_size}")
    )
    grouped_requests = requests_with_group.groupBy("team", "shard")
    next_n_shards = n_shards * team_size

    def merge_requests(requests: pa.Table) -> pa.Table:
        ngrams, inverse = _requested_ngrams(requests)
        return _build_count_requests(
            ngrams,
            _sum_counts(requests, inverse),
            requests["team"][0].as_py(),
            next_n_shards,
        )

    merged_requests = grouped_requests.applyInArrow(merge_requests, _REQUEST_SCHEMA)
    responses = materialize(
        _sum_in_levels(merged_requests, next_n_shards, team_size, n_blocks, folder),
        folder,
    )
    grouped_responses = (
        responses.filter(F.isnotnull("block"))
        .select(
            "block", "shard", "counts", F.expr(f"shard div {team_size}").alias("asker")
        )
        .groupBy("block", "asker")
    )
    relayed = grouped_requests.cogroup(grouped_responses).applyInArrow(
        _relay_responses, _RESPONSE_SCHEMA
    )
    return relayed.unionByName(
        responses.filter(F.isnull("block")), allowMissingColumns=True
    )


@dataclass(frozen=True)
class _TokenBlock:
    """A block's concatenated tokens, with each token's document index and previous-token index."""

    doc_ids: np.ndarray
    is_target: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray
    owner: np.ndarray
    previous: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> _TokenBlock:
        documents = rows.filter(pc.invert(rows["is_mark"]))
        doc_ids = documents["doc_id"].to_numpy()
        is_target = np.isin(doc_ids, rows["doc_id"].filter(rows["is_mark"]).to_numpy())
        words = WordBatch.of(documents["text"])
        tokens = np.insert(words.hashes, words.bounds[1:], _BOUNDARY_HASH)
        lengths = words.counts + 1
        # Start and end counts are equal, so a document's end token doubles as its start context.
        offsets = counts_to_offsets(lengths)
        previous = np.arange(len(tokens)) - 1
        previous[offsets[:-1]] = offsets[1:] - 1
        doc_index = np.repeat(np.arange(len(lengths)), lengths)
        return cls(doc_ids, is_target, lengths, tokens, doc_index, previous)

    def ngrams(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield n-gram end positions and hashes for each order. Only unigrams have even hashes."""
        hashes = self.tokens
        starts = counts_to_offsets(self.lengths)[:-1]
        yield np.arange(len(hashes)), hashes & ~np.uint64(1)
        for size in range(2, order + 1):
            hashes = mix64(hashes[self.previous] * GOLDEN_GAMMA + self.tokens)
            ends = concat_ranges(
                starts + size - 2, np.maximum(self.lengths - size + 2, 0)
            )
            yield ends, hashes[ends] | 1

    def counts(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-grams sorted by hash, with their target and overall counts."""
        ends, hashes = map(np.concatenate, zip(*self.ngrams(order), strict=True))
        ngrams, inverse = _unique_with_inverse(hashes)
        target_counts = np.bincount(
            inverse[self.is_target[self.owner[ends]]], minlength=len(ngrams)
        )
        return ngrams, np.stack([target_counts, np.bincount(inverse)], axis=1)


@dataclass(frozen=True)
class _ModelParams:
    """Hyperparameters and corpus totals for the target and background models."""

    order: int
    prior_weight: float
    vocabulary: int | None
    target_tokens: int | None
    all_tokens: int | None

    def losses(self, block: _TokenBlock, counts: np.ndarray) -> pa.Table:
        """Score a block, given the target and overall counts of its n-grams sorted by hash."""
        ngrams_by_order = [
            (ends, *_unique_with_inverse(hashes))
            for ends, hashes in block.ngrams(self.order)
        ]
        sorted_ngrams = np.sort(
            np.concatenate([distinct for _, distinct, _ in ngrams_by_order])
        )
        occurrences = []
        for ends, distinct, inverse in ngrams_by_order:
            _, doc_ngram_index = _unique_with_inverse(
                block.owner[ends] * len(distinct) + inverse
            )
            in_doc_counts = np.bincount(doc_ngram_index)[doc_ngram_index]
            occurrences.append(
                (ends, np.searchsorted(sorted_ngrams, distinct)[inverse], in_doc_counts)
            )
        n_target = self.target_tokens or 0
        n_all = self.all_tokens or 1
        all_docs_mask = np.ones_like(block.is_target)
        target_loss = self._loss(
            block, occurrences, counts[:, 0], n_target, block.is_target, 1.0
        )
        background_loss = self._loss(
            block, occurrences, counts[:, 1], n_all, all_docs_mask, n_target / n_all
        )
        column_names = ["doc_id", "n_tokens", "target_loss", "background_loss"]
        return pa.table(
            [block.doc_ids, block.lengths, target_loss, background_loss], column_names
        )

    def _loss(
        self,
        block: _TokenBlock,
        occurrences: list[tuple[np.ndarray, np.ndarray, np.ndarray]],
        counts: np.ndarray,
        total: int,
        in_training_set: np.ndarray,
        scale: float,
    ) -> np.ndarray:
        probs = lower_order_counts = None
        for ends, ngram_index, in_doc_counts in occurrences:
            adjusted_counts = np.zeros(len(block.tokens))
            adjusted_counts[ends] = scale * (
                counts[ngram_index] - in_doc_counts * in_training_set[block.owner[ends]]
            )
            if lower_order_counts is None:
                adjusted_totals = scale * (total - block.lengths * in_training_set)
                probs = (adjusted_counts + 1) / (
                    adjusted_totals[block.owner] + (self.vocabulary or 1)
                )
            else:
                denominator = (
                    lower_order_counts[block.previous[ends]] + self.prior_weight
                )
                probs[ends] = (
                    adjusted_counts[ends] + self.prior_weight * probs[ends]
                ) / denominator
            lower_order_counts = adjusted_counts
        return (
            np.bincount(block.owner, -np.log2(probs), len(block.lengths))
            / block.lengths
        )


def _build_count_requests(
    ngrams: np.ndarray, counts: np.ndarray, block: int, n_shards: int
) -> pa.Table:
    """Split a block's n-grams into one request row per shard. Each shard is a hash range."""
    shard = ((ngrams >> 32) * np.uint64(n_shards) >> 32).view(np.int64)
    offsets = np.append(np.flatnonzero(np.diff(shard, prepend=-1)), len(shard))
    return pa.table(
        {
            "block": np.full(len(offsets) - 1, block),
            "shard": shard[offsets[:-1]],
            "ngrams": pa.ListArray.from_arrays(offsets, ngrams.view(np.int64)),
            "counts": _encode_varints(counts, offsets),
        }
    )


def _resolve_count_requests(questions: pa.Table) -> pa.Table:
    """Return corpus counts for each request, plus a shard summary row with a null ``block``."""
    ngrams, inverse = _requested_ngrams(questions)
    counts = _sum_counts(questions, inverse)
    unigram_counts = counts[ngrams & 1 == 0]
    summary = pa.table(
        {"totals": [[len(unigram_counts), *unigram_counts.sum(axis=0).tolist()]]}
    )
    responses = _build_responses(questions, counts[inverse])
    return pa.concat_tables([responses, summary], promote_options="default")


def _relay_responses(questions: pa.Table, answered: pa.Table) -> pa.Table:
    """Distribute a group's responses from the next aggregation level to its member blocks."""
    _, inverse = _requested_ngrams(questions)
    return _build_responses(
        questions, _decode_varints(answered.sort_by("shard")["counts"])[inverse]
    )


def _requested_ngrams(questions: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return _unique_with_inverse(
        pc.list_flatten(questions["ngrams"]).to_numpy().view(np.uint64)
    )


def _sum_counts(questions: pa.Table, inverse: np.ndarray) -> np.ndarray:
    sums = [
        np.bincount(inverse, counts)
        for counts in _decode_varints(questions["counts"]).T
    ]
    return np.stack(sums, axis=1).astype(np.int64)


def _build_responses(questions: pa.Table, counts: np.ndarray) -> pa.Table:
    offsets = counts_to_offsets(pc.list_value_length(questions["ngrams"]).to_numpy())
    return questions.select(["block", "shard"]).append_column(
        "counts", _encode_varints(counts, offsets)
    )


def _unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(values, return_inverse=True)


def _encode_varints(counts: np.ndarray, pair_offsets: np.ndarray) -> pa.Array:
    """Encode slices of count pairs as varints, so most counts take one byte instead of eight."""
    values = counts.ravel()
    sizes = np.ones(len(values), np.int64)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >> shift > 0
    byte_offsets = counts_to_offsets(sizes)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values & 127 | has_more * np.uint8(128)
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return slice_bytes(data, byte_offsets[2 * pair_offsets])


def _decode_varints(encoded: pa.ChunkedArray) -> np.ndarray:
    data, _ = get_data_and_offsets(encoded.combine_chunks())
    positions = np.flatnonzero(np.roll(data < 128, 1))
    values = np.zeros(len(positions), np.int64)
    pending = np.arange(len(positions))
    shift = 0
    while len(positions):
        values[pending] |= (data[positions] & 127).astype(np.int64) << shift
        has_more = data[positions] > 127
        pending = pending[has_more]
        positions = positions[has_more] + 1
        shift = shift + 7
    return values.reshape(-1, 2)
