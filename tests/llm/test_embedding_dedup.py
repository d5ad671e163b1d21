"""Tests for near-duplicate vector detection, checked against brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from clicktide.llm.embedding_dedup import find_near_duplicate_vectors, tables_for_recall
from tests.llm.support import brute_force_classes
from tests.support import collect_sorted_rows

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def are_close(one, other):
    (a, label), (b, other_label) = one, other
    return label == other_label and a @ b / math.sqrt((a @ a) * (b @ b)) >= 0.98


def test_matches_brute_force_on_clusters_duplicates_chains_and_borderline_pairs(spark):
    rng = np.random.default_rng(1)
    centroid, duplicate = rng.normal(size=(2, 32))
    items = [(centroid + rng.normal(size=32) * 0.13, n % 5 // 4) for n in range(150)]
    items += [(duplicate, 0)] * 60 + [
        (duplicate * 3, 0),
        (duplicate, 1),
        (-duplicate, 0),
    ]
    for chain_length, cosine in [(12, 0.985), *[(2, 0.98001), (2, 0.97999)] * 20]:
        (x, y), angle = np.linalg.qr(rng.normal(size=(32, 2)))[0].T, math.acos(cosine)
        items += [
            (x * math.cos(n * angle) + y * math.sin(n * angle), 0)
            for n in range(chain_length)
        ]
    items = [items[n] for n in rng.permutation(len(items))]
    rows = [(n, vector.tolist(), label) for n, (vector, label) in enumerate(items)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    actual = find_near_duplicate_vectors(vectors, copies_per_pass=2, block_rows=16)
    expected = brute_force_classes(items, are_close)
    assert collect_sorted_rows(actual) == [(*row, row[0] == row[2]) for row in expected]


def test_near_identical_vectors_are_counted_without_pairwise_comparison(
    spark, compared_rows
):
    rng = np.random.default_rng(2)
    cluster = rng.normal(size=32) + rng.normal(size=(3000, 32)) * 1e-6
    vectors = spark.createDataFrame(
        [(n, v, 1) for n, v in enumerate(cluster.tolist())], SCHEMA
    )
    assert collect_sorted_rows(find_near_duplicate_vectors(vectors)) == [
        (n, 2999, 0, n == 0) for n in range(3000)
    ]
    assert compared_rows and not any(compared_rows)


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(12, [1.0, 2.0], None), (13, [1.0, 2.0], None), (14, [1.0, 2.0, 0.0], 1)]
    rows += [(20, [1.0, 2.0], 1), (20, [1.0, 2.0], 1), (None, [1.0, 2.0], 1)]
    rows += [(21, [1e300, 2e300], 1), (22, [1e-300, 2e-300], 1)]
    vectors = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "0 AS id", "'x' AS n_links"
    )
    singletons = [(n, 0, n, True) for n in range(15)]
    linked = [(20, 2, 20, True), (21, 2, 20, False), (22, 2, 20, False)]
    assert (
        collect_sorted_rows(find_near_duplicate_vectors(vectors)) == singletons + linked
    )
    assert find_near_duplicate_vectors(vectors.limit(0)).isEmpty()


@pytest.mark.parametrize("bits", [16, 34])
def test_table_count_is_minimal_for_target_recall(bits):
    miss_probability = 1 - (1 - math.acos(0.98) / math.pi) ** bits
    n_tables = tables_for_recall(0.98, 0.999, bits)
    assert miss_probability**n_tables <= 0.001 < miss_probability ** (n_tables - 1)
