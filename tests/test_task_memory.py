"""Tests that per-task memory stays bounded while results remain exact."""

import re
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from clicktide.models import recommendations
from clicktide.operators import ranking, windows
from clicktide.plans import items, items_sql, reports_sql, urls, urls_sql
from clicktide.sources import tables
from clicktide.sources.feeds import BEHAVIORS, REQUESTS, Feed
from clicktide.streaming import leaderboards
from tests.support import assert_matches_sql, collect_sorted_rows, write_feed

LEADERS, TAIL, SLIDES = 5, 20, 120


def generate_traffic(slide_seconds):
    """Return ``(seq, key, seconds)`` rows for recurring hot keys and a long tail of one-off keys."""
    visits = [
        (key, slide * slide_seconds)
        for slide in range(SLIDES)
        for key in [*range(LEADERS)] * 3
        + [*range((slide + 1) * TAIL, (slide + 2) * TAIL)]
    ]
    return [(seq, *visit) for seq, visit in enumerate(visits)]


@pytest.fixture
def views(tmp_path):
    write_feed(
        tmp_path,
        BEHAVIORS,
        [(seq, 1, key, 1, "pv", ts) for seq, key, ts in generate_traffic(300)],
    )
    return str(tmp_path)


@pytest.fixture
def spread_tail(monkeypatch):
    """Record the number of long-tail panes passed to each ``sum_gathered`` call."""
    original, pane_counts = windows.sum_gathered, []

    def spy_sum_gathered(panes, keys, window, count_col):
        pane_counts.append(panes.filter(F.col(count_col) == 1).count())
        return original(panes, keys, window, count_col)

    for module in (windows, ranking):
        monkeypatch.setattr(module, "sum_gathered", spy_sum_gathered)
    return pane_counts


def test_streaming_item_leaderboards_prune_long_tail(spark, views, spread_tail):
    assert_matches_sql(
        leaderboards.stream_hot_items(spark, views), items_sql.HOT_ITEMS, views
    )
    assert 0 < sum(spread_tail) < TAIL * SLIDES / 4


@pytest.fixture
def requests(tmp_path):
    rows = [
        (seq, None, "-", ts * 1000, "GET", f"/{key}")
        for seq, key, ts in generate_traffic(5)
    ]
    write_feed(tmp_path, REQUESTS, rows)
    return str(tmp_path)


def has_window_aggregate_or_sort(counts, capsys):
    """Return whether the physical plan aggregates or sorts by ``window_end_ms``."""
    counts.explain()
    return bool(
        re.search(
            r"(Aggregate\(keys=|Sort )\[[^]]*window_end_ms", capsys.readouterr().out
        )
    )


def test_url_counts_avoid_aggregating_or_sorting_by_window(spark, requests, capsys):
    counts = urls.url_window_counts(spark, requests)
    assert not has_window_aggregate_or_sort(counts, capsys)
    assert_matches_sql(counts, urls_sql.URL_WINDOW_COUNTS, requests)


def test_window_sums_handle_adjacent_duplicate_truncated_and_sparse_panes(spark):
    panes = [("a", 10, 30, 1), ("a", 20, 20, 2), ("a", 20, 20, 2), ("a", 40, 40, 0)]
    panes += [("a", 70, 80, 3), (None, 10, 20, 7)]
    panes_df = spark.createDataFrame(
        panes, ["key", windows.FIRST_END, windows.LAST_END, "n"]
    )
    window = windows.SlidingWindow("30 milliseconds", "10 milliseconds")
    expected = [(10, None, 7), (10, "a", 1), (20, None, 7), (20, "a", 5), (30, "a", 1)]
    expected += [(40, "a", 0), (70, "a", 3), (80, "a", 3)]
    assert (
        collect_sorted_rows(windows.sum_over_windows(panes_df, ["key"], window, "n"))
        == expected
    )


def test_recommendations_sort_few_views_and_rank_in_bounded_tasks(spark, monkeypatch):
    def spy_search(interests, seen_ranks, top):
        sort_row_counts.append(seen_ranks.count())
        return original_search(interests, seen_ranks, top)

    def spy_top_n(scores, group_cols, *args):
        if group_cols == ["user_id"]:
            rows_per_task.extend(
                collect_sorted_rows(
                    scores.groupBy(F.spark_partition_id()).count(), "count"
                )
            )
        return ranking.top_n(scores, group_cols, *args)

    original_search = recommendations._first_unseen_places
    sort_row_counts = []
    rows_per_task = []
    monkeypatch.setattr(recommendations, "_first_unseen_places", spy_search)
    monkeypatch.setattr(recommendations, "top_n", spy_top_n)
    monkeypatch.setattr(recommendations, "_CANDIDATES_PER_TASK", 40, raising=False)
    history = BEHAVIORS.from_rows(
        spark, [(0, n // 20, n, 1, "pv", 0) for n in range(4000)]
    )
    recommended_rows = collect_sorted_rows(recommendations.recommend(history, now=0))
    assert recommended_rows == [
        (u, n + 1, n if u else n + 20) for u in range(200) for n in range(10)
    ]
    assert sort_row_counts == [40]
    assert max(rows_per_task) < (200,)


def test_item_counts_avoid_aggregating_or_sorting_by_window(spark, views, capsys):
    counts = items.item_window_counts(spark, views)
    assert not has_window_aggregate_or_sort(counts, capsys)
    assert_matches_sql(counts, items_sql.ITEM_WINDOW_COUNTS, views)


def test_partitioned_table_uses_concurrent_writers_instead_of_sorting(
    spark, tmp_path, monkeypatch
):
    def spy_write(original_write, df, *args):
        writer_limits.append(int(df.sparkSession.conf.get(conf_key)))
        original_write(df, *args)

    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []
    for step in ("replace_table", "replace_partitions"):
        monkeypatch.setattr(tables, step, partial(spy_write, getattr(tables, step)))
    table = tables.PartitionedTable(
        spark, str(tmp_path), "id bigint, part bigint", "part"
    )
    input_df = spark.range(400).withColumn("part", F.col("id") % 40)
    table.update(
        "load", lambda: tables.PartitionUpdate(list(map(str, range(40))), input_df)
    )
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(input_df)
    assert len(writer_limits) == 2 and all(1 < limit < 40 for limit in writer_limits)
    assert spark.conf.get(conf_key) == "0"


def test_streaming_url_leaderboards_prune_long_tail(spark, requests, spread_tail):
    assert_matches_sql(
        leaderboards.stream_hot_urls(spark, requests), urls_sql.HOT_URLS, requests
    )
    assert 0 < sum(spread_tail) < TAIL * SLIDES / 4


def test_streaming_url_reports_prune_long_tail(spark, tmp_path, spread_tail):
    # These access log lines are synthetic.
    template = "10.0.0.1 - - 01/03/2025:00:{:02}:{:02} +0000 GET /{}"
    lines = [
        (seq, template.format(*divmod(ts, 60), key))
        for seq, key, ts in generate_traffic(5)
    ]
    write_feed(
        tmp_path, Feed("access_lines", {"seq": "bigint", "line": "string"}), lines
    )
    reports = leaderboards.stream_hot_urls_report(spark, str(tmp_path))
    assert_matches_sql(reports, reports_sql.HOT_URLS_REPORT, str(tmp_path))
    assert 0 < sum(spread_tail) < TAIL * SLIDES / 4


@pytest.fixture
def panes_by_task(monkeypatch):
    """Record the panes per task in each ``sum_gathered`` call, with the target set to 50."""
    original, pane_counts = windows.sum_gathered, []

    def spy_sum_gathered(panes, *args):
        partition_sizes = panes.groupBy(F.spark_partition_id()).count()
        pane_counts.extend(row["count"] for row in partition_sizes.collect())
        return original(panes, *args)

    monkeypatch.setattr(windows, "_PANES_PER_TASK", 50, raising=False)
    for module in (windows, ranking):
        monkeypatch.setattr(module, "sum_gathered", spy_sum_gathered)
    return pane_counts


def test_item_counts_are_summed_in_bounded_tasks(spark, views, panes_by_task):
    assert_matches_sql(
        items.item_window_counts(spark, views), items_sql.ITEM_WINDOW_COUNTS, views
    )
    assert sum(panes_by_task) == (LEADERS + TAIL) * SLIDES
    assert max(panes_by_task) < 2.5 * SLIDES


def test_streaming_url_leaderboards_rank_many_ties_in_bounded_tasks(
    spark, tmp_path, panes_by_task
):
    rows = [(seq, None, "-", seq * 100, "GET", f"/{seq}") for seq in range(2400)]
    write_feed(tmp_path, REQUESTS, rows)
    leaderboard_df = leaderboards.stream_hot_urls(spark, str(tmp_path))
    assert_matches_sql(leaderboard_df, urls_sql.HOT_URLS, str(tmp_path))
    assert sum(panes_by_task) >= len(rows)
    assert max(panes_by_task) < 140


def test_replayed_log_lines_are_written_without_sorting(
    spark, awkward_data, monkeypatch, capsys
):
    def spy_write_text(writer, path):
        writer._df.explain()
        writer_limits.append(
            int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )
        original_write(writer, path)

    original_write = DataFrameWriter.text
    writer_limits = []
    monkeypatch.setattr(DataFrameWriter, "text", spy_write_text)
    reports = leaderboards.stream_hot_urls_report(spark, awkward_data)
    assert "Sort " not in capsys.readouterr().out
    assert writer_limits[0] > 1
    assert_matches_sql(reports, reports_sql.HOT_URLS_REPORT, awkward_data)
