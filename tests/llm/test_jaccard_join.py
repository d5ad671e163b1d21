"""Tests for the Chosen Path similarity join, checked against brute-force pairwise comparison."""

import random

import pytest

from clicktide.llm import jaccard_join as module
from clicktide.llm.jaccard_join import PathSearchConfig, jaccard_join
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_classes,
    documents,
    apply_random_edits,
    generate_random_text,
    words_of,
)
from tests.support import collect_sorted_rows


def expected_classes(texts, shingle_words=5, threshold=0.8):
    def get_shingles(text):
        words = words_of(text) or [text]
        return {
            tuple(words[n : n + shingle_words])
            for n in range(max(len(words) - shingle_words + 1, 1))
        }

    def are_linked(left, right):
        return left and right and len(left & right) / len(left | right) >= threshold

    shingle_sets = [None if text is None else get_shingles(text) for text in texts]
    return brute_force_classes(shingle_sets, are_linked)


def actual_classes(spark, texts, **options):
    classes = jaccard_join(documents(spark, texts), **options)
    return collect_sorted_rows(classes, "doc_id", "n_links", "class_id")


def test_matches_brute_force_on_skew_boilerplate_chains_and_edge_cases(
    spark, monkeypatch
):
    rng = random.Random(1)
    template = generate_random_text(rng, 150)
    boilerplate = generate_random_text(rng, 70)
    long_text = generate_random_text(rng, 60_000)
    chain_words = generate_random_text(rng, 300).split()
    texts = [apply_random_edits(rng, template, rng.randint(0, 3)) for _ in range(150)]
    texts += [
        f"{boilerplate} {generate_random_text(rng, rng.randint(5, 40))}"
        for _ in range(150)
    ]
    texts += [" ".join(chain_words[n : n + 100]) for n in range(0, 200, 8)]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 500),
        long_text[: len(long_text) // 2],
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        None,
        "Two words",
        "two, WORDS!",
        "two",
        "la " * 50,
        "la " * 9,
    ]
    rng.shuffle(texts)
    split_calls = []
    original_split = module._split
    monkeypatch.setattr(
        module,
        "_split",
        lambda *args: split_calls.append(args) or original_split(*args),
    )
    assert actual_classes(spark, texts, block_rows=16) == expected_classes(texts)
    assert len(split_calls) > 1


def test_templated_texts_are_counted_without_pairwise_comparison(spark, compared_rows):
    rng = random.Random(4)
    prefix = generate_random_text(rng, 80)
    suffix = generate_random_text(rng, 80)
    texts = [f"{prefix} {n % 2900} {suffix}" for n in range(3000)]
    assert actual_classes(spark, texts) == [(n, 2999, 0) for n in range(3000)]
    assert compared_rows == [0]


def test_matches_pairs_at_threshold_but_not_below(spark):
    rng = random.Random(2)
    texts = []
    for n in range(200):
        prefix = generate_random_text(rng, 84 - n % 2)
        texts += [
            f"{prefix} {generate_random_text(rng, 10, 'pqr')}",
            f"{prefix} {generate_random_text(rng, 10, 'xyz')}",
        ]
    actual = actual_classes(spark, texts)
    assert actual == expected_classes(texts)
    assert sum(n_links for _, n_links, _ in actual) == 200


def test_supports_custom_shingle_size_and_threshold(spark):
    rng = random.Random(3)
    originals = [generate_random_text(rng, 40), generate_random_text(rng, 60)]
    texts = [
        apply_random_edits(rng, text, rng.randint(0, 9)) for text in originals * 25
    ]
    actual = actual_classes(spark, texts, shingle_words=2, threshold=0.5)
    assert actual == expected_classes(texts, 2, 0.5)


def test_higher_recall_requires_more_runs():
    assert (
        PathSearchConfig.for_recall(0.8, 0.9).runs
        < PathSearchConfig.for_recall(0.8, 0.9999).runs
    )


def test_rejects_recall_of_one(spark):
    with pytest.raises(ValueError):
        jaccard_join(documents(spark, []), recall=1)
