"""Benchmark contamination detection using a prefix-filtered containment join.

Each window of a benchmark item is a set of word shingles. Given a global shingle ordering, a text
can contain that set only if it contains the set's prefix, which for full containment is a single
shingle (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008). Shingles are
ordered by ascending corpus frequency, so the prefix generates the fewest candidates. Candidates
whose window would exceed the document bounds are dropped, and the rest are verified word for word.

The corpus is scanned twice and never shuffled. The benchmark can be any size: tasks receive only a
bounded-size Bloom filter of it, and the join removes false positives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.llm.batches import MEBIBYTE, Batches, split_batches
from clicktide.llm.corpus import select_document_texts
from clicktide.llm.scratch import workspace
from clicktide.llm.words import WordBatch, ngram_hashes
from clicktide.sources.folders import materialize

_SHINGLE_WORDS = 4
_SLICE_BYTES = MEBIBYTE // 2

# The Bloom filter has between 2**16 and 2**22 64-bit blocks, so it never exceeds 32 MiB. The high
# bits of a hash select the block, and three groups of six low bits select the bits within it.
_BLOOM_INDEX_BITS = (16, 22)
_BIT_SHIFTS = (0, 6, 12)

_WINDOWS_SCHEMA = "item_id string, phrase binary, size int, shingles array<bigint>"
_PROBES_SCHEMA = "doc_id bigint, n_words bigint, shingle bigint, place bigint, lead bigint, context binary"
_WINDOW_TYPE = pa.struct(
    {
        "item_id": pa.string(),
        "phrase": pa.binary(),
        "size": pa.int32(),
        "shingles": pa.list_(pa.int64()),
    }
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    max_words_per_hit: int = 20,
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, item_ids, contaminated`` for each document.

    A window is any ``window_words`` consecutive words of a benchmark row ``item_id, text``; a
    shorter item forms a single window. ``n_hit`` counts the document's words covered by a matching
    window, and ``item_ids`` lists the matched items as sorted strings. A document is contaminated
    if ``n_hit > 0`` and ``n_hit / n_words >= 1 / max_words_per_hit``.

    Null texts are treated as empty, and long texts are not truncated. Items with a null id or no
    words are ignored, and windows from rows with the same item id are combined. Documents are
    deduplicated with ``deduplicate_by_key``. An empty corpus returns no rows, and an empty
    benchmark produces no hits.
    """
    texts = select_document_texts(documents)
    items = benchmark.select(F.col("item_id").cast("string"), "text").dropna(
        subset="item_id"
    )
    with workspace(texts.sparkSession, "contamination") as temp_dir:
        windows = items.mapInArrow(
            partial(_extract_windows, window_words=window_words), _WINDOWS_SCHEMA
        )
        windows = materialize(windows.distinct(), temp_dir)
        shingle_sizes = F.collect_set(F.least("size", F.lit(_SHINGLE_WORDS)))
        (sizes,) = windows.select(shingle_sizes).first()
        prefixes = materialize(
            _select_prefix_shingles(windows, texts, sizes, temp_dir), temp_dir
        )
        bloom = _bloom_filter(prefixes.select("shingle"))
        probe_fn = partial(
            _generate_probes, wanted=bloom, sizes=sizes, window_words=window_words
        )
        probes = materialize(texts.mapInArrow(probe_fn, _PROBES_SCHEMA), temp_dir)
        matches = materialize(_find_occurrences(probes, prefixes), temp_dir)
        result = materialize(
            probes.filter(F.isnull("shingle"))
            .select("doc_id", "n_words")
            .join(_count_matched_words(matches), "doc_id", "left")
            .join(_collect_matched_items(matches, windows), "doc_id", "left")
        )
    n_hit = F.coalesce("n_hit", F.lit(0))
    return result.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        ((n_hit > 0) & (max_words_per_hit * n_hit >= F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def _select_prefix_shingles(
    windows: DataFrame, texts: DataFrame, sizes: Sequence[int], temp_dir: str
) -> DataFrame:
    """Return ``phrase, size, shingle, offset`` for each window's rarest shingle in the corpus."""
    shingles = windows.select(
        "phrase", "size", F.posexplode("shingles").alias("offset", "shingle")
    )
    count_fn = partial(
        _count_shingles, wanted=_bloom_filter(shingles.select("shingle")), sizes=sizes
    )
    counts = texts.select("text").mapInArrow(count_fn, "shingle bigint, uses bigint")
    counts = materialize(
        counts.groupBy("shingle").agg(F.sum("uses").alias("uses")), temp_dir
    )
    rarest = F.min(F.struct(F.coalesce("uses", F.lit(0)), "shingle", "offset")).alias(
        "rarest"
    )
    return (
        shingles.join(counts, "shingle", "left")
        .groupBy("phrase", "size")
        .agg(rarest)
        .select("phrase", "size", "rarest.shingle", "rarest.offset")
    )


def _find_occurrences(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return ``doc_id, start, stop, phrase`` for each exact match of a window in a document."""
    size, n_words = F.col("size"), F.col("n_words")
    start = F.col("place") - F.col("offset")
    in_bounds = (size <= n_words) & start.between(0, n_words - size)
    words = F.split(F.col("context").cast("string"), " ")
    candidate = F.slice(words, (F.col("lead") - F.col("offset") + 1).cast("int"), size)
    is_match = F.when(
        in_bounds, F.array_join(candidate, " ").cast("binary") == F.col("phrase")
    )
    return (
        probes.join(prefixes, "shingle")
        .filter(is_match)
        .select("doc_id", start.alias("start"), (start + size).alias("stop"), "phrase")
    )


def _count_matched_words(matches: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc_id").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    n_new = F.greatest(
        F.col("stop") - F.greatest("start", prev_max_stop), F.lit(0)
    ).alias("fresh")
    return (
        matches.select("doc_id", n_new)
        .groupBy("doc_id")
        .agg(F.sum("fresh").alias("n_hit"))
    )


def _collect_matched_items(matches: DataFrame, windows: DataFrame) -> DataFrame:
    return (
        matches.select("doc_id", "phrase")
        .distinct()
        .join(windows.select("phrase", "item_id"), "phrase")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )


def _bloom_filter(shingles: DataFrame) -> Broadcast:
    """Build a blocked Bloom filter from the shingle hashes and broadcast it to the executors."""
    (n_distinct,) = shingles.select(F.approx_count_distinct("shingle")).first()
    index_bits = int(np.clip((4 * n_distinct).bit_length(), *_BLOOM_INDEX_BITS))
    block_idx = F.shiftrightunsigned("shingle", 64 - index_bits).alias("cell")
    bits = (
        F.expr(f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))")
        for shift in _BIT_SHIFTS
    )
    masks = shingles.groupBy(block_idx).agg(
        F.bit_or(reduce(Column.bitwiseOR, bits)).alias("bits")
    )
    masks = masks.toArrow()
    blocks = np.zeros(1 << index_bits, np.int64)
    blocks[masks["cell"].to_numpy()] = masks["bits"].to_numpy()
    return shingles.sparkSession.sparkContext.broadcast(blocks)


def _filter_shingles(
    words: WordBatch, size: int, bloom: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return document indices, word offsets and hashes of ``size``-grams that pass the filter."""
    hashes = ngram_hashes(words.hashes, size)
    blocks = bloom[(hashes >> (65 - len(bloom).bit_length())).view(np.int64)]
    hashes = hashes.view(np.int64)
    offsets = np.flatnonzero(blocks != 0)
    for shift in _BIT_SHIFTS:
        offsets = offsets[blocks[offsets] >> (hashes[offsets] >> shift & 63) & 1 == 1]
    doc_idx = np.searchsorted(words.bounds, offsets, side="right") - 1
    in_bounds = offsets + size <= words.bounds[doc_idx + 1]
    return doc_idx[in_bounds], offsets[in_bounds], hashes[offsets[in_bounds]]


def _extract_windows(batches: Batches, window_words: int) -> Batches:
    for batch in split_batches(batches, _SLICE_BYTES):
        words, rows = WordBatch.of(batch["text"]), []
        for item_id, start, count in zip(
            batch["item_id"].to_pylist(), words.bounds, words.counts
        ):
            size = min(count, window_words)
            width = min(size, _SHINGLE_WORDS)
            shingles = ngram_hashes(words.hashes[start : start + count], width).view(
                np.int64
            )
            for offset in range(count - size + 1 if count else 0):
                phrase = words.phrase(start + offset, start + offset + size)
                rows.append(
                    (
                        item_id,
                        phrase,
                        size,
                        shingles[offset : offset + size - width + 1],
                    )
                )
        yield pa.RecordBatch.from_struct_array(pa.array(rows, _WINDOW_TYPE))


def _count_shingles(
    batches: Batches, wanted: Broadcast, sizes: Sequence[int]
) -> Batches:
    for batch in split_batches(batches, _SLICE_BYTES):
        words = WordBatch.of(batch["text"])
        for size in sizes:
            _, _, shingles = _filter_shingles(words, size, wanted.value)
            yield pa.record_batch(
                [*np.unique(shingles, return_counts=True)], ["shingle", "uses"]
            )


def _generate_probes(
    batches: Batches, wanted: Broadcast, sizes: Sequence[int], window_words: int
) -> Batches:
    """Emit one null-shingle row per document, plus one row with context per candidate prefix."""
    column_names = [column.split()[0] for column in _PROBES_SCHEMA.split(",")]
    for batch in split_batches(batches, _SLICE_BYTES):
        words = WordBatch.of(batch["text"])
        nulls = [
            pa.nulls(batch.num_rows, dtype)
            for dtype in [pa.int64()] * 3 + [pa.binary()]
        ]
        yield pa.record_batch([batch["doc_id"], words.counts, *nulls], column_names)
        for size in sizes:
            doc_idx, offsets, shingles = _filter_shingles(words, size, wanted.value)
            context_words = window_words - size if size == _SHINGLE_WORDS else 0
            starts = np.maximum(offsets - context_words, words.bounds[doc_idx])
            stops = np.minimum(
                offsets + size + context_words, words.bounds[doc_idx + 1]
            )
            contexts = pa.array(_extract_phrases(words, starts, stops), pa.binary())
            base_columns = [
                batch["doc_id"].take(doc_idx),
                words.counts[doc_idx],
                shingles,
            ]
            position_columns = [offsets - words.bounds[doc_idx], offsets - starts]
            yield pa.record_batch(
                [*base_columns, *position_columns, contexts], column_names
            )


def _extract_phrases(
    words: WordBatch, starts: np.ndarray, stops: np.ndarray
) -> Iterator[bytes]:
    return map(words.phrase, starts.tolist(), stops.tolist())
