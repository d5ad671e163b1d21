"""Check running aggregates against a Python reference and verify that hot keys are split."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from clicktide.operators.running import (
    KeyedOrder,
    max_before,
    min_after,
    next_value,
    previous_value,
    sum_before,
)
from tests.support import collect_sorted_rows

ROWS = 6000
DISTRIBUTIONS = {
    "even": lambda rng: (f"k{rng.randrange(500)}", rng.randrange(1000)),
    "hot key": lambda rng: (
        rng.choice(["hot", None, f"k{rng.randrange(500)}"]),
        rng.randrange(99),
    ),
    "hot instant": lambda rng: rng.choice([("hot", 5), (f"k{rng.randrange(500)}", 6)]),
}


def make_rows(spark, shape):
    rng = random.Random(1)
    rows = [
        (*DISTRIBUTIONS[shape](rng), n, rng.choice([None, rng.randrange(999)]))
        for n in range(ROWS)
    ]
    rng.shuffle(rows)
    return rows, spark.createDataFrame(
        rows, "key string, time bigint, seq bigint, value bigint"
    )


def reference_running_values(rows):
    results = {}
    for _, key_rows in groupby(
        sorted(rows, key=lambda r: (str(r[0]), r[1], r[2])), lambda r: r[0]
    ):
        seq_values = [(seq, value) for _, _, seq, value in key_rows]
        previous = running_max = running_sum = None
        for seq, value in seq_values:
            results[seq] = (previous, running_max, running_sum)
            previous = value
            if value is not None:
                running_max = max(value, running_max or 0)
                running_sum = value + (running_sum or 0)
        following = next_match = running_min = None
        for seq, value in reversed(seq_values):
            results[seq] += (following, next_match, running_min)
            following = value
            if value is not None:
                next_match = value if value > 995 else next_match
                running_min = value if running_min is None else min(value, running_min)
    return [(seq, *values) for seq, values in sorted(results.items())]


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_running_aggregates_match_reference(spark, shape):
    rows, df = make_rows(spark, shape)
    value = F.col("value")
    columns = {
        "previous": previous_value(value),
        "greatest": max_before(value),
        "total": sum_before(value),
        "following": next_value(value),
        "rare": next_value(value, among=value > 995),
        "least": min_after(value),
    }
    ordered = KeyedOrder.of(df, ["key"], ["time", "seq"]).with_running(**columns)
    assert collect_sorted_rows(
        ordered.rows, "seq", *columns
    ) == reference_running_values(rows)


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_preceding_rows_and_segments_span_partitions(spark, shape):
    rows, df = make_rows(spark, shape)
    preceding, segment_starts = {}, {}
    for _, key_rows in groupby(
        sorted(rows, key=lambda r: (str(r[0]), r[1], r[2])), lambda r: r[0]
    ):
        recent_seqs, previous = [None] * 5, None
        for _, _, seq, value in key_rows:
            preceding[seq], recent_seqs = recent_seqs, [seq, *recent_seqs[:-1]]
            same_segment = previous is not None and (value or 0) - previous < 990
            segment_starts[seq], previous = (
                segment_starts[recent_seqs[1]] if same_segment else seq
            ), value or 0
    ordered = KeyedOrder.of(df, ["key"], ["time", "seq"])
    assert (
        dict(
            collect_sorted_rows(ordered.with_previous("before", 5), "seq", "before.seq")
        )
        == preceding
    )
    value = F.coalesce("value", F.lit(0))
    segments_df = ordered.with_segment(
        "start", value, lambda previous, current: current - previous < 990
    )
    assert dict(collect_sorted_rows(segments_df, "seq", "start.seq")) == segment_starts


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_window_partitions_are_not_skewed(spark, shape, keys):
    _, df = make_rows(spark, shape)
    partitioned_df = KeyedOrder.of(df, keys, ["time", "seq"]).pieces
    (max_partition_rows,) = (
        partitioned_df.groupBy(*keys, "_piece").count().select(F.max("count")).first()
    )
    assert max_partition_rows < ROWS / 10


def test_uniform_keys_skip_skew_handling(spark):
    _, df = make_rows(spark, "even")
    assert KeyedOrder.of(df, ["key"], ["time", "seq"]).is_hot is None


def test_plan_scales_to_large_partition_counts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 8192)
    ordered = KeyedOrder.of(session.range(700_000), [], ["id"])
    session.conf.set("spark.sql.shuffle.partitions", 8)
    lagged_df = ordered.with_running(previous=previous_value(F.col("id"))).pieces
    max_partition_id, adjacent_count = lagged_df.select(
        F.max("_piece"), F.count_if(F.col("previous") == F.col("id") - 1)
    ).first()
    assert max_partition_id > 30_000
    assert adjacent_count == 699_999
