"""Tests that sliding counts and leaderboards match a brute-force reference for any size and slide."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clicktide.operators.ranking import prune_panes, sliding_top_n, top_n
from clicktide.operators.trends import top_risers
from clicktide.operators.windows import (
    SlidingWindow,
    count_distinct_panes,
    count_panes,
    sum_over_windows,
    count_per_window,
)
from clicktide.sources.feeds import EVENT_TIME
from tests.support import collect_sorted_rows

WINDOWS = [
    SlidingWindow("60 seconds", "5 seconds"),
    SlidingWindow("50 seconds", "15 seconds"),
    SlidingWindow.tumbling("20 seconds"),
]
parametrize_windows = pytest.mark.parametrize(
    "window", WINDOWS, ids=lambda w: f"{w.size}/{w.slide}"
)


@pytest.fixture(scope="module")
def events():
    """Generate dense and sparse traffic with changing top keys, a steady runner-up and a long tail."""
    rng = random.Random(3)
    times = [rng.randrange(-100, 300) for _ in range(5000)] + rng.sample(
        range(300, 2000), 60
    )
    rows = [
        (int(rng.paretovariate(0.7)) + ts // 20 % 9, ts, rng.randrange(9))
        for ts in times
    ]
    return rows + [(-1, time, None) for time in range(-100, 300)]


@pytest.fixture(scope="module")
def frame(spark, events):
    return spark.createDataFrame(
        [*events, (1, None, 1)], "key bigint, event_time bigint, user int"
    )


def assign_windows(events, window):
    for key, time, user in events:
        start_ms = time * 1000 // window.slide_ms * window.slide_ms
        while start_ms + window.size_ms > time * 1000:
            yield start_ms + window.size_ms, key, user
            start_ms -= window.slide_ms


def count_by_window(events, window):
    return Counter((end, key) for end, key, _ in assign_windows(events, window))


def rank_top_n_per_window(scores, n):
    scores_by_window = defaultdict(list)
    for (end, key), score in scores.items():
        scores_by_window[end].append((-score, key))
    return sorted(
        (end, rank, key, -score)
        for end, window_scores in scores_by_window.items()
        for rank, (score, key) in enumerate(sorted(window_scores)[:n], start=1)
    )


@parametrize_windows
def test_counts(events, frame, window):
    counts = count_per_window(frame, ["key"], EVENT_TIME, window, "n")
    assert {
        (end, key): n for end, key, n in collect_sorted_rows(counts)
    } == count_by_window(events, window)


@parametrize_windows
@pytest.mark.parametrize("scan_first", [False, True])
def test_distinct_counts(events, frame, window, scan_first):
    windowed_df = window.place(frame, EVENT_TIME)
    panes = count_distinct_panes(windowed_df, ["key"], "user", window, "n", scan_first)
    counts = collect_sorted_rows(sum_over_windows(panes, ["key"], window, "n"))
    visits = {visit for visit in assign_windows(events, window) if visit[2] is not None}
    assert {(end, key): n for end, key, n in counts} == Counter(
        visit[:2] for visit in visits
    )


@parametrize_windows
@pytest.mark.parametrize("n", [1, 4])
def test_leaderboards(events, frame, window, n):
    leaderboard_df = sliding_top_n(frame, "key", EVENT_TIME, window, n, "n")
    assert collect_sorted_rows(leaderboard_df) == rank_top_n_per_window(
        count_by_window(events, window), n
    )


@pytest.mark.parametrize(
    "window", [WINDOWS[0], WINDOWS[2]], ids=["sliding", "tumbling"]
)
def test_top_risers(events, frame, window):
    counts = count_by_window(events, window)
    gains = counts - Counter(
        {(end + window.size_ms, key): n for (end, key), n in counts.items()}
    )
    risers = top_risers(frame, "key", EVENT_TIME, window, 2, "n")
    assert collect_sorted_rows(
        risers, "window_end_ms", "rank", "key", "gain"
    ) == rank_top_n_per_window(gains, 2)


def test_long_tail_panes_are_pruned_only_if_all_their_windows_have_a_threshold(spark):
    window = SlidingWindow("20 seconds", "10 seconds")
    events = [("head", 5), ("head", 15), ("tail", 5), ("tail", 45)]
    windowed_df = window.place(
        spark.createDataFrame(events, ["key", "event_time"]), EVENT_TIME
    )
    thresholds = (
        spark.range(10_000, 60_000, 10_000)
        .toDF("window_end_ms")
        .withColumn("bar", F.lit(2))
    )
    retained_panes = prune_panes(
        count_panes(windowed_df, ["key"], "n"), thresholds, "key", window, "n"
    )
    expected = [("head", 20_000), ("head", 30_000), ("tail", 60_000)]
    assert collect_sorted_rows(retained_panes, "key", "last_end_ms") == expected


def test_invalid_parameters_raise_value_error(frame):
    with pytest.raises(ValueError):
        SlidingWindow("1 minute", "2 minutes")
    with pytest.raises(ValueError):
        SlidingWindow("1 minute", "0 seconds")
    with pytest.raises(ValueError):
        top_n(frame, ["user"], "key", "event_time", 0)
    with pytest.raises(ValueError):
        top_risers(frame, "key", EVENT_TIME, WINDOWS[1], 1, "n")
