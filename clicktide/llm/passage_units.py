"""Units for measuring the length of a repeated passage: bytes or words.

The suffix sort operates on bytes only. To measure in words, each word is encoded as its eight-byte
hash, so a given number of words always has the same byte length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa

from clicktide.llm.batches import byte_strings
from clicktide.llm.words import WordBatch, find_word_boundaries

Spans = list[tuple[int, int]]

_WORD_WIDTH = 8


@dataclass(frozen=True)
class TextUnit:
    """A text encoding for the suffix sort, with ``width`` bytes per unit.

    ``locate`` maps spans in the encoded text to maximal spans of the original UTF-8 bytes.
    """

    width: int
    spell: Callable[[pa.Array], list[bytes]]
    locate: Callable[[bytes, Iterable[Sequence[int]]], Spans]


def merged(spans: Iterable[Sequence[int]]) -> Spans:
    """Sort the spans and merge those that are adjacent or overlapping."""
    merged_spans: Spans = []
    for start, stop in sorted(spans):
        if merged_spans and start <= merged_spans[-1][1]:
            merged_spans[-1] = (merged_spans[-1][0], max(merged_spans[-1][1], stop))
        else:
            merged_spans.append((start, stop))
    return merged_spans


def _locate_bytes(text: bytes, spans: Iterable[Sequence[int]]) -> Spans:
    return merged(spans)


def _encode_words(texts: pa.Array) -> list[bytes]:
    words = WordBatch.of(texts)
    return [
        words.hashes[start:stop].tobytes() for start, stop in pairwise(words.bounds)
    ]


def _locate_words(text: bytes, spans: Iterable[Sequence[int]]) -> Spans:
    """Map spans over word hashes to byte spans of the original text.

    A span may extend into a hash that shares only a prefix or suffix with another. Such partially
    matched words are excluded from the span.
    """
    word_spans = (
        (-(-start // _WORD_WIDTH), stop // _WORD_WIDTH) for start, stop in spans
    )
    starts, stops = find_word_boundaries(text)
    return [
        (int(starts[start]), int(stops[stop - 1])) for start, stop in merged(word_spans)
    ]


BYTES = TextUnit(1, byte_strings, _locate_bytes)
WORDS = TextUnit(_WORD_WIDTH, _encode_words, _locate_words)
