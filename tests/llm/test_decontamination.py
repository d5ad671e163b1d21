"""Tests for benchmark contamination detection, checked against brute-force n-gram matching."""

import random

import numpy as np
import pytest

from clicktide.llm import decontamination
from clicktide.llm.decontamination import find_contamination
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_random_text,
    words_of,
)
from tests.support import collect_sorted_rows


def brute_force_contamination(texts, items):
    ngram_index = {}
    for item_id, text in items:
        words = words_of(text)
        for n in range(max(len(words) - 12, 1) if words and item_id is not None else 0):
            ngram_index.setdefault(tuple(words[n : n + 13]), set()).add(str(item_id))
    for doc_id, words in enumerate(map(words_of, texts)):
        hit_positions, matched_ids = set(), set()
        for size in set(map(len, ngram_index)):
            for n in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[n : n + size])):
                    hit_positions.update(range(n, n + size))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def contamination(spark, texts, items):
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    return collect_sorted_rows(find_contamination(documents(spark, texts), benchmark))


@pytest.mark.parametrize("filter_is_full", [False, True])
def test_matches_brute_force_on_ngrams_short_items_and_edge_cases(
    spark, monkeypatch, filter_is_full
):
    if filter_is_full:
        saturated_filter = spark.sparkContext.broadcast(np.full(4, -1))
        monkeypatch.setattr(
            decontamination, "_bloom_filter", lambda _: saturated_filter
        )
    rng = random.Random(1)
    long_item = generate_random_text(rng, 50)
    ngram_item = generate_random_text(rng, 13)
    short_item = generate_random_text(rng, 5)
    items = [
        (9, long_item),
        (10, f"{long_item[:150]} {short_item}"),
        (2, ngram_item),
        (3, short_item),
        (3, short_item),
    ]
    items += [(4, "Zebra"), (5, "la " * 20), (6, None), (7, "?!"), (None, "x")]
    items += [(8, "q" * 40 + " É")]
    texts = [
        f"{generate_random_text(rng, 20)} {apply_random_edits(rng, long_item, n % 5)}."
        for n in range(40)
    ]
    texts += [f"{ngram_item} {generate_random_text(rng, n)}" for n in (0, 247, 248)]
    texts += [
        ngram_item.rsplit(" ", 1)[0],
        ngram_item.rsplit(" ", 1)[1],
        short_item.replace(" ", " --\n"),
    ]
    texts += [
        " ".join(reversed(ngram_item.split())),
        "ZEBRA zebras zebra",
        "la " * 12,
        "la " * 500,
    ]
    texts += [f"{generate_random_text(rng, 30_000)} {long_item}"]
    texts += ["q" * 40 + " é", "q" * 41 + " É", "Q" * 40 + " É"]
    texts += EDGE_CASE_TEXTS
    actual = contamination(spark, texts, items)
    assert actual == list(brute_force_contamination(texts, items))
    assert actual[0][3] == ["10", "9"]
    assert [row[-1] for row in actual[41:43]] == [True, False]


def test_empty_benchmark_produces_no_matches(spark):
    assert contamination(spark, ["two words"], []) == [(0, 2, 0, [], False)]
