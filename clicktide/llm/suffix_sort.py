"""Task-local steps of a depth-limited, most-significant-digit (MSD) radix sort of suffixes.

Only the first ``length`` bytes of a suffix, its window, are compared. A window's first digit is its
anchor: the short substring with the minimum hash, together with its offset (a minimizer; see
Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Like any digit, it depends only on the window,
so equal windows always share a bucket. Unlike a leading byte, the substring stays the same across
long runs of adjacent windows, so each run can be shuffled as a single slice of text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from clicktide.llm.words import GOLDEN_GAMMA, sliding_uint64_view

MIN_WINDOW_BYTES = 8

_WINDOWS_PER_STEP = 1 << 15
_PIVOT_DIGIT_BYTES = 4
_DIGIT_BYTES = 80


def find_anchored_runs(text: bytes, length: int) -> Iterator[np.ndarray]:
    """Yield ``start, stop, anchor, fingerprint`` arrays, one row per run of same-anchor windows."""
    anchor_width = max(MIN_WINDOW_BYTES, 1 << ((length // 4).bit_length() - 1))
    for offset in range(0, len(text) - length + 1, _WINDOWS_PER_STEP):
        chunk = memoryview(text)[offset : offset + _WINDOWS_PER_STEP + length - 1]
        hashes = _substring_hashes(chunk, anchor_width)
        anchors = _sliding_argmin(hashes, length - anchor_width + 1)
        change_points = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
        bounds = np.concatenate(([0], change_points, [len(anchors)]))
        anchors = anchors[bounds[:-1]]
        starts = bounds[:-1] + offset
        stops = bounds[1:] + (offset + length - 1)
        yield np.array(
            [starts, stops, anchors + offset, hashes[anchors].view(np.int64)]
        ).T


def split_at_pivot(
    content: bytes, anchor: int, pivot: bytes, pivot_anchor: int, length: int
) -> Iterator[tuple[int, int, bytes | None]]:
    """Split a run's windows on the first digit, outward from the anchor, that differs from the pivot.

    Yields ``start, stop, digit`` for each segment, with a digit of ``None`` if its windows match the
    pivot's. Skipping the bytes common to an oversized bucket ensures that every pass splits it.
    """
    n_windows = len(content) - length + 1
    match_stop = anchor + _common_prefix_length(content[anchor:], pivot[pivot_anchor:])
    match_start = anchor - _common_prefix_length(
        content[:anchor][::-1], pivot[:pivot_anchor][::-1]
    )
    match_window_stop = match_stop - length + 1
    segments = [(match_start, match_window_stop, None)]
    for width in range(1, _PIVOT_DIGIT_BYTES + 1):
        # A window that ends inside the digit uses only the digit bytes it covers.
        max_windows = len(content) if width == _PIVOT_DIGIT_BYTES else 1
        start = match_window_stop + width - 1
        stop = match_start - width + 1
        after = content[match_stop : match_stop + width]
        before = content[max(match_start - width, 0) : match_start]
        segments.append(
            (start, start + max_windows, b"+%d:%b" % (match_stop - anchor, after))
        )
        segments.append(
            (
                stop - max_windows,
                min(stop, match_window_stop),
                b"-%d:%b" % (anchor - match_start, before),
            )
        )
    for start, stop, digit in segments:
        start, stop = max(start, 0), min(stop, n_windows)
        if start < stop:
            yield start, stop + length - 1, digit


def find_tied_suffixes(
    data: np.ndarray, suffixes: np.ndarray, first_digits: np.ndarray, length: int
) -> np.ndarray:
    """Return the suffixes of ``data`` that are still tied with another after ``length`` bytes.

    Each pass sorts every group by its next digit and drops singleton groups.
    """
    order = np.argsort(first_digits)
    suffixes = suffixes[order]
    is_group_start = np.diff(first_digits[order], prepend=-1) != 0
    for depth in range(0, length, _DIGIT_BYTES):
        suffixes, is_group_start = _drop_singletons(suffixes, is_group_start)
        if not len(suffixes):
            break
        width = min(_DIGIT_BYTES, length - depth)
        digits = sliding_window_view(data, width).view(f"S{width}")[:, 0][
            suffixes + depth
        ]
        group_ids = np.cumsum(is_group_start)
        needs_sort = np.zeros(group_ids[-1] + 1, bool)
        needs_sort[group_ids[1:][(digits[1:] != digits[:-1]) & ~is_group_start[1:]]] = (
            True
        )
        indices = np.flatnonzero(needs_sort[group_ids])
        order = indices[
            _argsort_by_group_and_digit(group_ids[indices], digits[indices])
        ]
        suffixes[indices], digits = suffixes[order], digits[order]
        is_group_start[indices[1:]] |= digits[1:] != digits[:-1]
    return _drop_singletons(suffixes, is_group_start)[0]


def _argsort_by_group_and_digit(
    group_ids: np.ndarray, digits: np.ndarray
) -> np.ndarray:
    sort_keys = np.empty(len(group_ids), [("group", ">u4"), ("digit", digits.dtype)])
    sort_keys["group"], sort_keys["digit"] = group_ids, digits
    return np.argsort(sort_keys.view(f"S{sort_keys.itemsize}"), kind="stable")


def _drop_singletons(
    suffixes: np.ndarray, is_group_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_tied = ~(is_group_start & np.roll(is_group_start, -1))
    return suffixes[is_tied], is_group_start[is_tied]


def _substring_hashes(data: memoryview, width: int) -> np.ndarray:
    """Hash the ``width``-byte substring at each position using prefix doubling."""
    hashes = sliding_uint64_view(data) * GOLDEN_GAMMA
    hashed_width = 8
    while hashed_width < width:
        prefix_hashes = hashes[:-hashed_width]
        hashes = (prefix_hashes ^ (prefix_hashes >> 29)) * GOLDEN_GAMMA + hashes[
            hashed_width:
        ]
        hashed_width *= 2
    return hashes


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of each sliding window's leftmost minimum, comparing the upper 32 bits."""
    position_mask = np.uint64(0xFFFFFFFF)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        minima = np.minimum(minima[:-step], minima[step:])
        current_size += step
    return (minima & position_mask).view(np.int64)


def _common_prefix_length(left: bytes, right: bytes) -> int:
    min_length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:min_length], "big") ^ int.from_bytes(
        right[:min_length], "big"
    )
    return min_length - (diff_bits.bit_length() + 7) // 8
