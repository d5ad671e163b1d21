"""Compare repeated span removal with a brute-force count of every sliding window."""

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clicktide.llm.corpus import DOCUMENTS
from clicktide.llm.passage_units import WORDS
from clicktide.llm.queries import repeated_passages
from clicktide.llm.repeated_spans import remove_repeated_spans
from clicktide.llm.suffix_sort import (
    find_anchored_runs,
    split_at_pivot,
    find_tied_suffixes,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    documents,
    apply_random_edits,
    generate_random_text,
    words_of,
)
from tests.support import collect_sorted_rows

TWO_SYMBOL_TEXTS = st.text("a\x00", min_size=12, max_size=60).map(str.encode)
HYPOTHESIS_SETTINGS = settings(max_examples=200, deadline=None, database=None)


def brute_force_byte_spans(texts, length):
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[n : n + length] for text in texts for n in range(len(text) - length + 1)
    )
    for doc_id, text in enumerate(texts):
        removed = np.zeros(len(text), bool)
        for n in range(len(text) - length + 1):
            if counts[text[n : n + length]] > 1:
                removed[n : n + length] = True
        bounds = np.flatnonzero(np.diff(removed, prepend=False, append=False)).tolist()
        retained_bytes = np.frombuffer(text, np.uint8)[~removed].tobytes()
        yield doc_id, retained_bytes, removed.sum(), list(
            zip(bounds[::2], bounds[1::2], strict=True)
        )


def brute_force_word_spans(texts, length):
    def extract_windows(text):
        words = words_of(text)
        return [tuple(words[n : n + length]) for n in range(len(words) - length + 1)]

    counts = Counter(window for text in texts for window in extract_windows(text))
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        word_offsets = [word.span() for word in re.finditer(WORD_PATTERN, data.lower())]
        repeated = np.zeros(len(word_offsets), bool)
        removed = np.zeros(len(data), bool)
        for n, window in enumerate(extract_windows(text)):
            repeated[n : n + length] |= counts[window] > 1
        bounds = np.flatnonzero(np.diff(repeated, prepend=False, append=False)).reshape(
            -1, 2
        )
        spans = [
            (word_offsets[first][0], word_offsets[stop - 1][1])
            for first, stop in bounds
        ]
        for start, stop in spans:
            removed[start:stop] = True
        yield doc_id, np.frombuffer(data, np.uint8)[
            ~removed
        ].tobytes(), removed.sum(), spans


def assert_word_spans_match(spark, texts, length, **options):
    actual = remove_repeated_spans(
        documents(spark, texts), length, unit=WORDS, **options
    )
    expected = list(brute_force_word_spans(texts, length))
    assert (
        collect_sorted_rows(actual, "doc_id", "kept", "n_removed", "spans") == expected
    )


def assert_byte_spans_match(spark, texts, length, **options):
    actual = remove_repeated_spans(documents(spark, texts), length, **options)
    expected = list(brute_force_byte_spans(texts, length))
    assert (
        collect_sorted_rows(actual, "doc_id", "kept", "n_removed", "spans") == expected
    )


def test_byte_spans_match_brute_force_on_duplicate_skewed_periodic_and_long_texts(
    spark,
):
    rng = random.Random(1)
    passage = generate_random_text(rng, 90)
    page = generate_random_text(rng, 400)
    long_text = generate_random_text(rng, 15_000)
    at_threshold, too_short, split_text = (
        generate_random_text(rng, 99, "abcdef") for _ in range(3)
    )
    texts = [
        f"{generate_random_text(rng, 30)} {passage} {generate_random_text(rng, 30)}"
        for _ in range(120)
    ]
    texts += [apply_random_edits(rng, page, rng.randint(0, 6)) for _ in range(30)]
    texts += [
        f"<{at_threshold[:400]}>",
        f"[{at_threshold[:400]}]",
        f"<{too_short[:399]}>",
        too_short[:399],
    ]
    texts += [split_text[:250], split_text[250:500], split_text[:500]]
    texts += [
        long_text + long_text[31_000:31_500],
        "a" * 70_000,
        "b" * 400,
        "c" * 401,
        "éx" * 300,
    ]
    assert_byte_spans_match(spark, texts + EDGE_CASE_TEXTS, 400, bucket_runs=8)


@pytest.mark.parametrize("length, bucket_runs", [(8, 1024), (13, 20)])
def test_byte_spans_match_brute_force_on_small_alphabet(spark, length, bucket_runs):
    rng = random.Random(length)
    alphabet = "abc" if length < 10 else "ab"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 80))) for _ in range(60)]
    assert_byte_spans_match(spark, texts, length, bucket_runs=bucket_runs)


def test_word_spans_match_brute_force(spark):
    rng = random.Random(2)
    passage = generate_random_text(rng, 50)
    page = generate_random_text(rng, 400)
    long_text = generate_random_text(rng, 15_000)
    too_short, reformatted, left, right = (
        generate_random_text(rng, n, "abcdef") for n in (49, 50, 50, 50)
    )
    texts = [
        f"{generate_random_text(rng, 9)}. {passage}! {generate_random_text(rng, 9)}"
        for _ in range(300)
    ]
    texts += [f"a{n} {too_short} z{n}" for n in range(300)]
    texts += [apply_random_edits(rng, page, rng.randint(0, 6)) for _ in range(30)]
    texts += [
        f"({reformatted})",
        reformatted.upper().replace(" ", ",\n"),
        left,
        right,
        f"{left}; {right}",
    ]
    texts += [
        f"{long_text} {long_text[27_000:29_000]}",
        "a " * 9000,
        "b " * 50,
        "c " * 51,
    ]
    assert_word_spans_match(spark, texts + EDGE_CASE_TEXTS, 50, bucket_runs=64)


@pytest.mark.parametrize("length, n_distinct", [(1, 2000), (7, 3)])
def test_word_spans_match_brute_force_on_small_vocabulary(spark, length, n_distinct):
    rng = random.Random(length)
    vocabulary = generate_random_text(rng, n_distinct).split()
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 60))) for _ in range(60)]
    assert_word_spans_match(spark, texts + EDGE_CASE_TEXTS, length)


def test_report_uses_byte_threshold_and_shows_original_length(spark, tmp_path):
    many_words = " ".join(f"w{n}" for n in range(60))
    many_bytes = "é" * 200
    texts = [
        f"<{many_words}>",
        f"[{many_words}]",
        f"<{many_bytes}>",
        f"[{many_bytes}]",
        "é",
        None,
    ]
    rows = [(n, text, "en", "web", len(text or "")) for n, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, list(DOCUMENTS.columns))
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    def sha256_hex(text):
        return sha256(text.encode()).hexdigest()

    report = repeated_passages(spark, str(tmp_path))
    assert collect_sorted_rows(
        report, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"
    ) == [
        (0, 231, 0, 0, sha256_hex(texts[0])),
        (1, 231, 0, 0, sha256_hex(texts[1])),
        (2, 402, 400, 1, sha256_hex("<>")),
        (3, 402, 400, 1, sha256_hex("[]")),
        (4, 2, 0, 0, sha256_hex("é")),
        (5, 0, 0, 0, sha256_hex("")),
    ]


def test_whole_characters_option_removes_partially_matched_characters(spark):
    docs = documents(spark, ["1é-repeated-é1", "2ũ-repeated-è2"])
    assert collect_sorted_rows(remove_repeated_spans(docs, 10), "kept") == [
        (b"1\xc3\xa91",),
        (b"2\xc5\xa82",),
    ]
    assert collect_sorted_rows(
        remove_repeated_spans(docs, 10, whole_characters=True), "kept"
    ) == [(b"11",), (b"22",)]


@HYPOTHESIS_SETTINGS
@given(TWO_SYMBOL_TEXTS)
def test_runs_cover_each_window_once_and_equal_windows_share_first_radix_digit(text):
    digit_by_window, starts = {}, []
    for start, stop, anchor, fingerprint in np.concatenate(
        list(find_anchored_runs(text * 2, 12))
    ):
        for n in range(start, stop - 11):
            starts.append(n)
            digit = (anchor - n, fingerprint)
            assert digit_by_window.setdefault((text * 2)[n : n + 12], digit) == digit
    assert starts == list(range(2 * len(text) - 11))


@HYPOTHESIS_SETTINGS
@given(TWO_SYMBOL_TEXTS, TWO_SYMBOL_TEXTS)
def test_pivot_split_assigns_window_same_radix_digit_in_any_run(content, pivot):
    content = content[:19]
    pivot = pivot[:19]
    starts = []
    for start, stop, digit in split_at_pivot(content, 9, pivot, 9, 10):
        for n in range(start, stop - 9):
            starts.append(n)
            window = content[n : n + 10]
            assert list(split_at_pivot(window, 9 - n, pivot, 9, 10)) == [(0, 10, digit)]
            assert (digit is None) == (window == pivot[n : n + 10])
    assert sorted(starts) == list(range(len(content) - 9))


def test_find_tied_suffixes_distinguishes_windows_at_any_offset():
    rng = np.random.default_rng(1)
    data = (rng.random(6000) < 0.01).astype(np.uint8)
    suffixes = np.arange(len(data) - 249)
    counts = Counter(data[n : n + 250].tobytes() for n in suffixes)
    tied = find_tied_suffixes(data, suffixes, np.zeros_like(suffixes), 250)
    assert sorted(tied) == [
        n for n in suffixes if counts[data[n : n + 250].tobytes()] > 1
    ]
