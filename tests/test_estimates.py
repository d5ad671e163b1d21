"""Check approximate query results against error bounds derived from exact counts."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from clicktide.plans import items_sql, lateness_sql, orders_sql, urls_sql
from clicktide.plans.orders import approx_payment_delay_quantiles
from clicktide.plans.urls import approx_hot_urls, find_frequent_urls
from clicktide.streaming.behaviors import stream_approx_window_viewers
from clicktide.streaming.dashboard import stream_provisional_leaderboard
from clicktide.streaming.leaderboards import stream_late_url_counts
from tests.support import assert_matches_sql, collect_sorted_rows, run_sql, to_tuples


@pytest.fixture(params=["small_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_hot_urls_within_error_bounds(spark, data_dir):
    exact_sql = f"""
        SELECT (event_ms // 3600000 + 1) * 3600000 AS hour, url, count(*),
               (sum(count(*)) OVER (PARTITION BY hour))::BIGINT
        FROM ({urls_sql.REQUESTS}) GROUP BY hour, url
    """
    estimates = {
        (hour, url): rest
        for hour, url, *rest in collect_sorted_rows(approx_hot_urls(spark, data_dir))
    }
    for hour, url, count, total in to_tuples(run_sql(exact_sql, data_dir)):
        if (hour, url) in estimates:
            assert count >= 0.005 * total
            assert estimates.pop((hour, url)) == [
                pytest.approx(count, abs=0.0025 * total),
                total,
            ]
        else:
            assert count < 0.01 * total
    assert not estimates


def test_finds_frequent_urls_when_cardinality_exceeds_sketch_capacity(spark):
    url_expr = "CASE WHEN id % 100 = 0 THEN '/hot' WHEN id % 250 = 1 THEN '/warm' ELSE string(id) END"
    requests_df = spark.range(400_000).selectExpr(
        "id AS event_ms", f"{url_expr} AS url"
    )
    estimates = collect_sorted_rows(
        find_frequent_urls(requests_df), "url", "estimated_count"
    )
    assert estimates == [("/hot", pytest.approx(4000, abs=1000))]


def test_payment_delay_quantiles_within_error_bounds(spark, data_dir):
    delays = defaultdict(list)
    for day, delay in sorted(to_tuples(run_sql(orders_sql.PAYMENT_DELAYS, data_dir))):
        delays[day].append(delay)
    rows = collect_sorted_rows(approx_payment_delay_quantiles(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (day, p) for day in delays for p in (50, 90, 99)
    ]
    for day, percentile, delay, paid_count in rows:
        assert paid_count == len(delays[day])
        assert delay in delays[day]
        assert 100 * bisect_left(delays[day], delay) <= (percentile + 0.5) * paid_count
        assert 100 * bisect_right(delays[day], delay) >= (percentile - 0.5) * paid_count


def test_approx_window_viewers_within_error_bounds(spark, data_dir):
    exact_sql = f"""
        SELECT (event_time // 300 + step) * 300000, count(*), count(DISTINCT user_id)
        FROM (SELECT *, unnest(range(1, 13)) AS step FROM ({items_sql.VIEWS}))
        GROUP BY ALL ORDER BY ALL
    """
    assert collect_sorted_rows(stream_approx_window_viewers(spark, data_dir)) == [
        (end, views, pytest.approx(viewers, rel=0.05))
        for end, views, viewers in to_tuples(run_sql(exact_sql, data_dir))
    ]


def test_late_url_counts_are_between_on_time_and_total_counts(spark, data_dir):
    bounds_sql = f"""
        SELECT window_end_ms, url, count(*) FILTER (NOT is_closed), count(*)
        FROM ({lateness_sql.REQUEST_WINDOWS_ON_ARRIVAL}) GROUP BY ALL
    """
    rows = collect_sorted_rows(stream_late_url_counts(spark, data_dir))
    counts = {(end, url): count for end, url, count in rows}
    assert len(counts) == len(rows)
    for end, url, on_time_count, total in to_tuples(run_sql(bounds_sql, data_dir)):
        assert on_time_count <= counts.pop((end, url), 0) <= total
    assert not counts


def test_final_leaderboard_revisions_match_exact_results(spark, data_dir):
    revisions_df = stream_provisional_leaderboard(spark, data_dir)
    assert not revisions_df.filter("NOT is_final").isEmpty()
    final_df = revisions_df.filter("is_final").drop("revision", "is_final")
    assert_matches_sql(final_df, items_sql.HOT_ITEMS, data_dir)
