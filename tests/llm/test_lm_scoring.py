"""Compare cross-entropy difference scores with single-machine reference n-gram models."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clicktide.llm import lm_scoring
from clicktide.llm.lm_scoring import cross_entropy_difference
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_random_text, words_of
from tests.support import collect_sorted_rows

BOUNDARY_TOKEN = b"<>"


def extract_ngrams(text, order):
    tokens = [BOUNDARY_TOKEN, *words_of(text), BOUNDARY_TOKEN]
    return [
        [tuple(tokens[end - size : end]) for size in range(1, min(order, end) + 1)]
        for end in range(2, len(tokens) + 1)
    ]


def reference_losses(texts, train_ids, order, target_ids):
    ngrams = [extract_ngrams(text, order) for text in texts]
    doc_counts = [
        Counter(ngram for token in tokens for ngram in token) for tokens in ngrams
    ]
    vocab_size = len({token[0] for tokens in ngrams for token in tokens})
    n_train, n_target = (
        sum(len(ngrams[n]) for n in subset) for subset in (train_ids, target_ids)
    )
    train_counts = sum((doc_counts[n] for n in train_ids), Counter())
    scale = n_target / n_train
    for n, tokens in enumerate(ngrams):
        counts = train_counts - doc_counts[n] if n in train_ids else train_counts
        loss = 0
        for unigram, *higher_order_ngrams in tokens:
            n_remaining = n_train - len(tokens) * (n in train_ids)
            prob = (scale * counts[unigram] + 1) / (scale * n_remaining + vocab_size)
            for ngram in higher_order_ngrams:
                prob = (scale * counts[ngram] + 5 * prob) / (
                    scale * counts[ngram[:-1]] + 5
                )
            loss -= math.log2(prob)
        yield loss / len(tokens)


def ids(spark, values):
    return spark.createDataFrame([(value,) for value in values], "doc_id bigint")


@pytest.mark.parametrize(
    "order, block_bytes, fan_in",
    [(1, 10**7, 100), (2, 4000, 100), (4, 20_000, 100), (2, 4000, 5), (3, 3000, 3)],
)
def test_losses_match_reference_models(spark, order, block_bytes, fan_in):
    rng = random.Random(order)
    texts = [generate_random_text(rng, rng.randint(1, 60), "ab") for _ in range(40)]
    texts += [texts[0]] * 20 + [generate_random_text(rng, 8000, "ab"), *EDGE_CASE_TEXTS]
    target_ids = range(0, len(texts), 3)
    all_ids = range(len(texts))
    target_df = ids(spark, [*target_ids, 0, None, *range(1000, 1100)])
    scored = cross_entropy_difference(
        documents(spark, texts), target_df, order, 5, block_bytes, fan_in
    )
    _, n_tokens, target_loss, background_loss, scores = np.array(
        collect_sorted_rows(scored)
    ).T
    assert n_tokens.tolist() == [len(words_of(text)) + 1 for text in texts]
    assert target_loss == pytest.approx(
        list(reference_losses(texts, target_ids, order, target_ids))
    )
    assert background_loss == pytest.approx(
        list(reference_losses(texts, all_ids, order, target_ids))
    )
    assert scores == pytest.approx(target_loss - background_loss)


def test_unlabelled_in_domain_documents_score_lowest(spark):
    rng = random.Random(1)
    words = generate_random_text(rng, 40).split()

    def generate_strided_text(stride):
        start = rng.randrange(40)
        return " ".join(words[(start + n * stride) % 40] for n in range(80))

    texts = [
        generate_strided_text(1 if n % 3 == 0 else rng.choice([3, 7]))
        for n in range(90)
    ]
    scored = cross_entropy_difference(
        documents(spark, texts), ids(spark, range(0, 45, 3))
    )
    is_in_domain = [
        score < 0 for _, score in collect_sorted_rows(scored, "doc_id", "score")
    ]
    assert is_in_domain == [True, False, False] * 30


def test_scores_are_zero_when_target_is_empty(spark):
    scored = cross_entropy_difference(documents(spark, ["a b a", None]), ids(spark, []))
    assert collect_sorted_rows(scored, "score") == [(0,), (0,)]


def test_shard_fan_in_is_bounded_for_hot_word(spark, monkeypatch):
    observed_fan_ins = []
    sum_in_levels = lm_scoring._sum_in_levels

    def spy_sum_in_levels(requests, n_shards, group_size, *args):
        sender_counts = requests.groupBy(
            F.floor(F.col("block") / group_size), "shard"
        ).count()
        observed_fan_ins.append(sender_counts.select(F.max("count")).first()[0])
        return sum_in_levels(requests, n_shards, group_size, *args)

    monkeypatch.setattr(lm_scoring, "_sum_in_levels", spy_sum_in_levels)
    corpus = documents(spark, ["word"] * 540)
    scored = cross_entropy_difference(
        corpus, ids(spark, [0]), block_bytes=400, fan_in=3
    )
    assert observed_fan_ins == [3, 3, 3]
    assert scored.count() == 540


@pytest.mark.parametrize(
    "n_blocks, size", [(1, 1), (8192, 8192), (8193, 91), (25_000_000, 5000)]
)
def test_balanced_fan_in_is_minimal_for_tree_depth(n_blocks, size):
    assert lm_scoring._balanced_fan_in(n_blocks, 8192) == size


def test_varint_encoding_round_trips():
    counts = np.array([[0, 1], [127, 128], [16_383, 16_384], [2**35, 2**62]])
    encoded = lm_scoring._encode_varints(counts, np.array([0, 1, 1, 4]))
    assert (
        lm_scoring._decode_varints(pa.chunked_array([encoded])).tolist()
        == counts.tolist()
    )
