"""Compare extendible hashing with a reference implementation that splits buckets recursively."""

import random
import re

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from clicktide.llm.queries import document_shards
from clicktide.llm.sharding import look_up_shards, write_shards
from tests.llm.support import EDGE_CASE_TEXTS, documents, get_executed_plan
from tests.support import collect_sorted_rows


def reference_shards(rows, max_bytes, shard=1):
    if (
        len(rows) <= 1
        or sum(len((text or "").encode()) + 8 for _, text, _ in rows) <= max_bytes
    ):
        return [(doc_id, text, shard) for doc_id, text, _ in rows]
    bit = 64 - shard.bit_length()
    low, high = (
        [row for row in rows if row[2] >> bit & 1 == bit_value] for bit_value in (0, 1)
    )
    return reference_shards(low, max_bytes, 2 * shard) + reference_shards(
        high, max_bytes, 2 * shard + 1
    )


def test_splits_only_oversized_buckets_at_any_depth(spark, tmp_path):
    rng = random.Random(1)
    texts = (
        ["é" * rng.randint(0, 200) for _ in range(200)]
        + ["copy" * 30] * 100
        + EDGE_CASE_TEXTS
    )
    same_hash_prefix_ids = spark.range(1000, 500_000).orderBy(F.xxhash64("id")).limit(3)
    corpus = documents(spark, texts).union(
        same_hash_prefix_ids.select("id", F.lit("long " * 40_000))
    )
    stored, directory = write_shards(corpus, str(tmp_path), 5000)
    expected = sorted(
        reference_shards(
            collect_sorted_rows(corpus.withColumn("h", F.xxhash64("doc_id"))), 5000
        )
    )
    assert collect_sorted_rows(stored) == expected

    shards = collect_sorted_rows(directory)
    assert [shard for shard, *_ in shards] == sorted({shard for *_, shard in expected})
    assert all(
        n_bytes <= 5000 or n_documents == 1 for _, _, n_documents, n_bytes in shards
    )
    assert max(depth for _, depth, *_ in shards) > 12
    assert len(list(tmp_path.glob("documents/shard=*/*.parquet"))) == len(shards)
    assert not re.search(
        "Python|Arrow", get_executed_plan(look_up_shards(corpus, directory))
    )


@pytest.mark.parametrize("limit, n_shards", [(20, 1), (19, 2)])
def test_bucket_at_size_limit_is_not_split(spark, tmp_path, limit, n_shards):
    _, directory = write_shards(documents(spark, ["ab", "cd"]), str(tmp_path), limit)
    assert directory.count() == n_shards
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_shards(documents(spark, ["ab"]), str(tmp_path), limit)


def test_directory_totals_match_stored_shards(spark, small_data):
    by_shard = document_shards(spark, small_data).groupBy(
        "shard", "shard_documents", "shard_bytes"
    )
    totals = collect_sorted_rows(
        by_shard.agg(F.count("*").alias("n"), F.sum("n_bytes").alias("size"))
    )
    assert totals and all(row[1:3] == row[3:] for row in totals)
