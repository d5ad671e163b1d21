"""Compute 64-bit hashes of the words and word n-grams in a batch of texts.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters. Only A-Z is lower-cased.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from clicktide.llm.batches import byte_strings, counts_to_offsets, concat_ranges

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# List characters individually: Java regex matches them by table lookup, much faster than ranges.
WORD_PATTERN = "[^" + "".join(rf"\x{byte:02X}" for byte in _SEPARATORS) + "]+"

# 2**64 divided by the golden ratio, the usual multiplier for combining hashes.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_NORMALIZATION_TABLE = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS)).lower()
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to uint64 values."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sliding_uint64_view(data: bytes | memoryview) -> np.ndarray:
    """Return a zero-copy view of the little-endian uint64 at each byte offset."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def read_uint64_prefixes(
    data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read up to 8 bytes at each start as a uint64. ``data`` must end in 7 bytes of padding."""
    return sliding_uint64_view(data)[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Combine each sliding window of ``size`` hashes into one n-gram hash."""
    count = max(len(hashes) - size + 1, 0)
    combined = hashes[:count].copy()
    for offset in range(1, size):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + count]
    return mix64(combined)


@dataclass(frozen=True)
class WordBatch:
    """The flattened words of a batch of texts. Text ``i`` starts at word index ``bounds[i]``."""

    folded: bytes
    starts: np.ndarray
    stops: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> WordBatch:
        """Split texts into words. Null texts yield no words."""
        raw = byte_strings(texts)
        normalized = b" ".join([b"", *raw, b" " * 8]).translate(_NORMALIZATION_TABLE)
        boundaries = _find_boundaries(normalized)
        starts = boundaries[0::2] + 1
        stops = boundaries[1::2] + 1
        text_offsets = np.searchsorted(
            starts, counts_to_offsets([len(text) + 1 for text in raw])
        )
        return cls(
            normalized,
            starts,
            stops,
            _hash_words(normalized, starts, stops),
            text_offsets,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def phrase(self, start: int, stop: int) -> bytes:
        """Return the words in ``[start, stop)``, joined by single spaces."""
        return b" ".join(self.folded[self.starts[start] : self.stops[stop - 1]].split())


def find_word_boundaries(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop byte offsets of each word in a text."""
    boundaries = _find_boundaries(b" %b " % text.translate(_NORMALIZATION_TABLE))
    return boundaries[0::2], boundaries[1::2]


def hash_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's ``size``-word shingles and each text's offset into them.

    A shorter text yields one shingle, built from all its words or, if it has none, its raw bytes.
    """
    words = WordBatch.of(texts)
    counts = words.counts
    starts = words.bounds[:-1] + size * np.arange(len(counts))
    padded = np.zeros(len(words.hashes) + size * len(counts), np.uint64)
    padded[concat_ranges(starts, counts)] = words.hashes
    fallback_hashes = map(xxh3_64_intdigest, byte_strings(texts.filter(counts == 0)))
    padded[starts[counts == 0]] = np.fromiter(fallback_hashes, np.uint64)
    n_shingles = np.maximum(counts - size + 1, 1)
    return ngram_hashes(padded, size)[
        concat_ranges(starts, n_shingles)
    ], counts_to_offsets(n_shingles)


def _find_boundaries(normalized: bytes) -> np.ndarray:
    in_word = np.frombuffer(normalized, np.uint8) != ord(" ")
    return np.flatnonzero(in_word[1:] != in_word[:-1])


def _hash_words(normalized: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    lengths = stops - starts
    hashes = mix64(read_uint64_prefixes(normalized, starts, lengths))
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        bytes_left = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ read_uint64_prefixes(normalized, starts[pending] + offset, bytes_left)
        )
        pending = pending[bytes_left > 8]
    for index in pending.tolist():
        hashes[index] = xxh3_64_intdigest(normalized[starts[index] : stops[index]])
    return hashes
