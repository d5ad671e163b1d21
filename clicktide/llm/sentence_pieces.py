"""SentencePiece encoding with deterministic BPE dropout, and decoding.

Byte-pair encoding keeps a priority queue of adjacent symbol pairs that form a piece and always
merges the best-ranked pair. Dropout skips each dequeued candidate with some probability, exposing a
model to many segmentations of the same word (Provilkov, Emelianenko and Voita, "BPE-Dropout", 2020).

The SentencePiece library samples dropout from an RNG, so a retried task would produce different
ids. This module uses a hash of the seed, document, position and piece instead. The result is
independent of partitioning, batching and retries. Use a different seed for each epoch.
"""

from __future__ import annotations

import heapq
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from clicktide.llm.batches import (
    MEBIBYTE,
    Batches,
    split_batches,
    byte_strings,
    get_data_and_offsets,
    counts_to_offsets,
    concat_ranges,
    slice_bytes,
)
from clicktide.llm.corpus import select_document_texts
from clicktide.llm.words import GOLDEN_GAMMA, read_uint64_prefixes, mix64

_ENCODED_SCHEMA = "doc_id bigint, n_pieces bigint, ids array<int>, lossless boolean"
_SPACE_MARK = "▁"

# A model that normalises text, lacks byte fallback or is not BPE encodes this differently.
_VALIDATION_TEXT = "  Ｔhe  ﬁrst\tlanguages' 1066 naïve\ninternationalisations 𐍈 "

# A queue entry packs a candidate's rank in the high bits and its position in the low bits, so the
# minimum entry is the best-ranked, leftmost candidate.
_POSITION_BITS = 32
_NO_MERGE = 1 << 62
_REMOVED = -1
_MAX_VECTORIZED_WORD_LENGTH = 64
_SYMBOLS_PER_AGENDA = 1 << 18


class SentencePieceModel:
    """Lookup tables for a SentencePiece BPE model with byte fallback and no text normalisation."""

    def __init__(self, model_path: str) -> None:
        processor = SentencePieceProcessor(model_file=model_path)
        self.size = processor.vocab_size()
        reserved_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        pieces = {
            processor.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in range(self.size)
            if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
        }
        fallback_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        id_to_bytes = {piece_id: piece.encode() for piece, piece_id in pieces.items()}
        id_to_bytes |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(fallback_ids)
        }
        self.surfaces = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in range(self.size)]
        )
        ascii_ids = [pieces.get(chr(byte), fallback_ids[byte]) for byte in range(128)]
        self.byte_ids = np.array(ascii_ids + fallback_ids[128:])
        char_to_id = {
            piece: piece_id for piece, piece_id in pieces.items() if len(piece) == 1
        }
        self.characters = pd.Index(
            [int.from_bytes(c.encode(), "little") for c in char_to_id]
        )
        self.character_ids = np.array(list(char_to_id.values()))

        merges = self._merges(pieces)
        scores = [-processor.get_score(piece_id) for piece_id in range(self.size)]
        ranks = np.unique(scores, return_inverse=True)[1] << _POSITION_BITS
        self.pairs = pd.Index(list(merges))
        self.merged = np.array([*merges.values(), _REMOVED])
        self.ranks = np.where(self.merged == _REMOVED, _NO_MERGE, ranks[self.merged])
        validation_ids = self.encode(
            pa.array([_VALIDATION_TEXT]), np.zeros(1, np.uint64), 0.0
        )
        if validation_ids.to_pylist() != [processor.encode(_VALIDATION_TEXT)]:
            raise ValueError(
                f"{model_path} is no BPE model with byte fallback and unaltered text"
            )

    def _merges(self, pieces: dict[str, int]) -> dict[int, int]:
        """Map each symbol pair to its merged piece id. Characters that are adjacent only inside a
        longer piece are included too, so no piece can span a pair missing from the map.
        """
        pairs = {pair: _REMOVED for piece in pieces for pair in pairwise(piece)}
        for piece, piece_id in pieces.items():
            pairs |= {
                (piece[:split], piece[split:]): piece_id
                for split in range(1, len(piece))
            }
        return {
            pieces[left] * self.size + pieces[right]: piece_id
            for (left, right), piece_id in pairs.items()
            if left in pieces and right in pieces
        }

    def encode(
        self, texts: pa.Array, doc_seeds: np.ndarray, dropout: float
    ) -> pa.ListArray:
        """Encode each text as piece ids, using its seed to determine which merges are skipped."""
        symbols, offsets = self._symbols(texts)
        start = 0
        while start < len(symbols):
            stop = self._next_word(symbols, start + _SYMBOLS_PER_AGENDA)
            salts = (
                doc_seeds
                + np.maximum(start - offsets[:-1], 0).view(np.uint64) * GOLDEN_GAMMA
            )
            chunk_offsets = np.clip(offsets, start, stop) - start
            _MergeQueue(
                self, symbols[start:stop], chunk_offsets, salts, dropout
            ).work_off()
            start = stop
        remaining = np.flatnonzero(symbols != _REMOVED)
        return pa.ListArray.from_arrays(
            np.searchsorted(remaining, offsets), symbols[remaining].astype("i4")
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to UTF-8 bytes. Control ids produce no output."""
        data, offsets = get_data_and_offsets(self.surfaces.take(ids.flatten()))
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        texts = byte_strings(slice_bytes(data, offsets[counts_to_offsets(lengths)]))
        is_null = ids.is_null().to_numpy(zero_copy_only=False)
        return pa.array(
            [text.removeprefix(b" ") for text in texts], pa.binary(), mask=is_null
        )

    def _next_word(self, symbols: np.ndarray, position: int) -> int:
        """Return the first boundary after ``position`` that no piece spans, or ``len(symbols)``."""
        for start in range(position, len(symbols), _MAX_VECTORIZED_WORD_LENGTH):
            chunk = symbols[start : start + _MAX_VECTORIZED_WORD_LENGTH + 1]
            boundaries = np.flatnonzero(
                self.pairs.get_indexer(chunk[:-1] * self.size + chunk[1:]) < 0
            )
            if len(boundaries):
                return start + int(boundaries[0]) + 1
        return len(symbols)

    def _symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial symbol ids and per-text offsets.

        Non-empty texts are prefixed with a space. Unknown characters fall back to one id per byte.
        """
        prefixed_texts = [text and b" " + text for text in byte_strings(texts)]
        padded = b"".join([*prefixed_texts, bytes(8)])
        data = np.frombuffer(padded, np.uint8)[:-8]
        symbols = self.byte_ids.take(data)
        lead_offsets = np.flatnonzero(data >= 0xC0)
        widths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
        char_indices = self.characters.get_indexer(
            read_uint64_prefixes(padded, lead_offsets, widths).view(np.int64)
        )
        in_vocab = char_indices >= 0
        symbols[lead_offsets[in_vocab]] = self.character_ids[char_indices[in_vocab]]
        continuation_offsets = concat_ranges(
            lead_offsets[in_vocab] + 1, widths[in_vocab] - 1
        )
        offsets = counts_to_offsets([len(text) for text in prefixed_texts])
        return np.delete(symbols, continuation_offsets), offsets - np.searchsorted(
            continuation_offsets, offsets
        )


class _MergeQueue:
    """Priority queue of candidate merges for a batch of texts, applied in place.

    Text is split into words at boundaries that no piece spans. Each vectorized step processes the
    best candidate of every word. A step scans each word in full, so the rare long words use a heap.
    """

    def __init__(
        self,
        model: SentencePieceModel,
        symbols: np.ndarray,
        offsets: np.ndarray,
        doc_seeds: np.ndarray,
        dropout: float,
    ) -> None:
        self.model, self.symbols = model, symbols
        self.skip_below = np.uint64(int(dropout * 2**63))
        positions = np.arange(len(symbols))
        base_salts = doc_seeds - offsets[:-1].view(np.uint64) * GOLDEN_GAMMA
        self.salts = (
            np.repeat(base_salts, np.diff(offsets))
            + positions.view(np.uint64) * GOLDEN_GAMMA
        )
        self.pair = model.pairs.get_indexer(symbols * model.size + np.roll(symbols, -1))
        self.pair[offsets[offsets > 0] - 1] = _REMOVED
        self.entries = np.append(model.ranks[self.pair] + positions, _NO_MERGE)
        self.stops = np.flatnonzero(self.pair == _REMOVED) + 1
        self.starts = np.append(0, self.stops)[:-1]
        self.before = positions - 1
        self.after = positions + 1
        self.before[self.starts] = self.after[self.stops - 1] = _REMOVED

    def work_off(self) -> None:
        lengths = self.stops - self.starts
        word_spans = np.stack([self.starts, self.stops], axis=1)
        for start, stop in word_spans[lengths > _MAX_VECTORIZED_WORD_LENGTH].tolist():
            self._work_off_long_word(start, stop)
        word_spans = word_spans.compress(
            (lengths > 1) & (lengths <= _MAX_VECTORIZED_WORD_LENGTH), axis=0
        )
        while len(word_spans):
            best_entries = np.minimum.reduceat(self.entries, word_spans.ravel())[::2]
            has_candidate = best_entries < _NO_MERGE
            word_spans = word_spans.compress(has_candidate, axis=0)
            self._take(best_entries.compress(has_candidate) & (1 << _POSITION_BITS) - 1)

    def _is_kept(self, positions: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        return (
            mix64(self.salts[positions] ^ pieces.view(np.uint64)) >> 1
            >= self.skip_below
        )

    def _take(self, positions: np.ndarray) -> None:
        """Apply or skip the candidate merges at ``positions``, one per word."""
        self.entries[positions] = _NO_MERGE
        pieces = self.model.merged[self.pair[positions]]
        keep_mask = self._is_kept(positions, pieces)
        positions = positions.compress(keep_mask)
        removed_positions = self.after[positions]
        self.symbols[positions], self.symbols[removed_positions] = (
            pieces.compress(keep_mask),
            _REMOVED,
        )
        self.entries[removed_positions] = _NO_MERGE
        prev_positions = self.before[positions]
        next_positions = self.after[removed_positions]
        self.after[positions] = next_positions
        non_final_positions = positions.compress(next_positions != _REMOVED)
        self.before[self.after[non_final_positions]] = non_final_positions
        changed = np.concatenate(
            [prev_positions.compress(prev_positions != _REMOVED), non_final_positions]
        )
        pairs = (
            self.symbols[changed] * self.model.size + self.symbols[self.after[changed]]
        )
        self.pair[changed] = pairs = self.model.pairs.get_indexer(pairs)
        self.entries[changed] = self.model.ranks[pairs] + changed

    def _work_off_long_word(self, start: int, stop: int) -> None:
        model = self.model
        symbols = self.symbols
        entries = self.entries
        heap = sorted(entries[start:stop].tolist())
        while (entry := heapq.heappop(heap)) < _NO_MERGE:
            position = entry & (1 << _POSITION_BITS) - 1
            if entries[position] != entry:
                continue
            entries[position] = _NO_MERGE
            piece = model.merged[self.pair[position]]
            removed_position = self.after[position]
            with np.errstate(over="ignore"):
                if not self._is_kept(position, piece):
                    continue
            symbols[position], symbols[removed_position], entries[removed_position] = (
                piece,
                _REMOVED,
                _NO_MERGE,
            )
            self.after[position] = next_position = self.after[removed_position]
            for left, right in (
                (self.before[position], position),
                (position, next_position),
            ):
                if left != _REMOVED and right != _REMOVED:
                    self.before[right] = left
                    pair = symbols[left] * model.size + symbols[right]
                    self.pair[left] = (
                        model.pairs.get_loc(pair) if pair in model.pairs else _REMOVED
                    )
                    entries[left] = model.ranks[self.pair[left]] + left
                    heapq.heappush(heap, int(entries[left]))


def encode_pieces(
    documents_df: DataFrame, model_path: str, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Encode each document's full text, returning ``doc_id, n_pieces, ids, lossless``.

    Each candidate merge is skipped with probability ``dropout``, and ties are broken left to right.
    With a dropout of 0, the ids match the SentencePiece library's, except that a literal U+2581 is
    encoded as bytes instead of becoming a space. ``lossless`` is true if the ids decode back to the
    original text.

    Null or empty text produces an empty id list. Rows are deduplicated by id with
    ``deduplicate_by_key``. Empty input returns an empty DataFrame.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")
    seeded_df = select_document_texts(documents_df).withColumn(
        "key", F.xxhash64(F.lit(seed).cast("bigint"), "doc_id")
    )
    encode = partial(_encode, model=SentencePieceModel(model_path), dropout=dropout)
    return seeded_df.mapInArrow(encode, _ENCODED_SCHEMA)


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``doc_id, ids`` rows into ``doc_id, text``.

    A null list decodes to null text, and null ids are skipped. Invalid UTF-8 bytes are replaced with
    U+FFFD. An out-of-vocabulary id raises an error.
    """
    ids_df = encoded_df.select(F.col("doc_id").cast("bigint"), "ids")
    decode = partial(_decode, model=SentencePieceModel(model_path))
    decoded_df = ids_df.mapInArrow(decode, "doc_id bigint, text binary")
    return decoded_df.withColumn(
        "text", F.make_valid_utf8(F.col("text").cast("string"))
    )


def _encode(batches: Batches, model: SentencePieceModel, dropout: float) -> Batches:
    for batch in split_batches(batches, MEBIBYTE // 8):
        ids = model.encode(
            batch["text"], batch["key"].to_numpy().view(np.uint64), dropout
        )
        original = batch["text"].cast(pa.binary()).fill_null(b"")
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_pieces": pc.list_value_length(ids).cast(pa.int64()),
                "ids": ids,
                "lossless": pc.equal(model.decode(ids), original),
            }
        )


def _decode(batches: Batches, model: SentencePieceModel) -> Batches:
    for batch in split_batches(batches, MEBIBYTE // 8):
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "text": model.decode(batch["ids"])}
        )
