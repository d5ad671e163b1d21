"""Check that models beat their baselines on holdout data without target leakage."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clicktide.models import (
    anomalies,
    forecast,
    recommendations,
    takeover,
    timeout_risk,
)
from clicktide.models.holdout import start_of_latest_day
from clicktide.plans import items_sql, orders_sql
from clicktide.plans.items import filter_page_views
from clicktide.sources.feeds import ACCOUNT_REVIEWS, BEHAVIORS, LOGINS, ORDERS, REQUESTS
from tests.support import collect_sorted_rows, run_sql, to_tuples, write_feed

DAY = 86_400


def area_under_curve(scores_and_labels):
    positives = [score for score, label in scores_and_labels if label]
    negatives = [score for score, label in scores_and_labels if not label]
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return u_statistic / (len(positives) * len(negatives))


def squared_error(pairs):
    return sum((predicted - actual) ** 2 for predicted, actual in pairs)


def test_takeover_scores_beat_failure_count_baseline(spark, medium_data):
    failure_counts_sql = """
        SELECT user_id, count(*) FILTER (event_type = 'fail') FROM login_events
        WHERE user_id IS NOT NULL GROUP BY ALL
    """
    failures = dict(to_tuples(run_sql(failure_counts_sql, medium_data)))
    rows = collect_sorted_rows(takeover.account_takeover_scores(spark, medium_data))
    assert [user for user, *_ in rows] == sorted(failures)
    holdout = [
        (user, label, score)
        for user, label, is_holdout, score in rows
        if is_holdout and label is not None
    ]
    model_auc = area_under_curve([(score, label) for _, label, score in holdout])
    assert (
        model_auc
        > area_under_curve([(failures[user], label) for user, label, _ in holdout])
        + 0.1
    )


def test_holdout_labels_do_not_affect_scores(spark, small_data, tmp_path):
    flipped_label = F.col("compromised") != (F.col("user_id") % 5 == 0)
    reviews_df = ACCOUNT_REVIEWS.load(spark, small_data).withColumn(
        "compromised", flipped_label
    )
    reviews_df.write.parquet(ACCOUNT_REVIEWS.path_in(str(tmp_path)))
    LOGINS.load(spark, small_data).write.parquet(LOGINS.path_in(str(tmp_path)))
    before_df = takeover.account_takeover_scores(spark, small_data)
    after_df = takeover.account_takeover_scores(spark, str(tmp_path))
    assert collect_sorted_rows(before_df, "user_id", "label") != collect_sorted_rows(
        after_df, "user_id", "label"
    )
    assert collect_sorted_rows(before_df, "user_id", "score") == collect_sorted_rows(
        after_df, "user_id", "score"
    )


def test_saved_model_scores_new_logins(spark, small_data, tmp_path):
    features_df = takeover.build_account_features(LOGINS.load(spark, small_data))
    labels_df = takeover.build_account_labels(ACCOUNT_REVIEWS.load(spark, small_data))
    takeover.train_takeover_model(features_df, labels_df, str(tmp_path / "model"))
    normal_rows = [
        (n, user, f"home{user}", "success", n * DAY)
        for user in (1, 2)
        for n in range(5)
    ]
    attack_rows = [
        (10 + n, 2, "away", "fail" if n < 8 else "success", n) for n in range(9)
    ]
    new_logins_df = LOGINS.from_rows(spark, normal_rows + attack_rows)
    scores = dict(
        collect_sorted_rows(
            takeover.score_logins(new_logins_df, str(tmp_path / "model"))
        )
    )
    assert scores[2] > 10 * scores[1]


def test_timeout_risk_beats_historical_rate_baseline(spark, medium_data):
    columns = f"create_seq, created_time // {DAY}, status"
    audit_sql = f"SELECT {columns} FROM ({orders_sql.ORDER_MATCH_AUDIT})"
    creates = sorted(to_tuples(run_sql(audit_sql, medium_data)))
    test_day = max(day for _, day, _ in creates)
    train_labels = [status == "timeout" for _, day, status in creates if day < test_day]
    rows = collect_sorted_rows(timeout_risk.order_timeout_risk(spark, medium_data))
    assert [(seq, timed_out) for seq, _, timed_out, _ in rows] == [
        (seq, status == "timeout") for seq, day, status in creates if day == test_day
    ]
    baseline_error = squared_error(
        (sum(train_labels) / len(train_labels), timed_out)
        for _, _, timed_out, _ in rows
    )
    assert (
        squared_error((risk, timed_out) for _, _, timed_out, risk in rows)
        < 0.98 * baseline_error
    )


def test_timeout_risk_does_not_depend_on_future_events(spark, small_data):
    events_df = ORDERS.load(spark, small_data)
    holdout_start = start_of_latest_day(events_df)
    risks = dict(
        collect_sorted_rows(
            timeout_risk.predict_timeout_risks(events_df, holdout_start),
            "create_seq",
            "risk",
        )
    )
    cutoff_event = events_df.filter(
        F.col("seq") == sorted(risks)[len(risks) // 2]
    ).first()
    as_of_df = events_df.filter(
        (F.col("event_time") < cutoff_event.event_time)
        | (F.col("seq") == cutoff_event.seq)
    )
    as_of_risks = dict(
        collect_sorted_rows(
            timeout_risk.predict_timeout_risks(as_of_df, holdout_start),
            "create_seq",
            "risk",
        )
    )
    assert cutoff_event.seq in as_of_risks
    assert as_of_risks == pytest.approx({seq: risks[seq] for seq in as_of_risks})


def test_forecast_beats_persistence_and_zero_baselines(spark, medium_data):
    hourly_sql = f"SELECT event_time // 3600 * 3600, item_id FROM ({items_sql.VIEWS})"
    view_counts = Counter(to_tuples(run_sql(hourly_sql, medium_data)))
    test_day = max(view_counts)[0] // DAY
    rows = collect_sorted_rows(forecast.item_view_forecast(spark, medium_data))
    assert [row[:4] for row in rows] == sorted(
        (hour + 3600, item, count, view_counts[hour + 3600, item])
        for (hour, item), count in view_counts.items()
        if (hour + 3600) // DAY == test_day
    )
    error = squared_error((predicted, actual) for *_, actual, predicted in rows)
    assert error < 0.8 * squared_error(
        (previous, actual) for *_, previous, actual, _ in rows
    )
    assert error < 0.8 * squared_error((0, actual) for *_, actual, _ in rows)


def test_forecast_does_not_depend_on_future_views(spark, small_data):
    views_df = filter_page_views(BEHAVIORS.load(spark, small_data))
    holdout_start = start_of_latest_day(views_df)
    noon = holdout_start + DAY // 2

    def forecast_until_noon(history_df):
        forecast_df = forecast.forecast_views(history_df, holdout_start).filter(
            F.col("hour_start") <= noon
        )
        return {
            (hour, item): value
            for hour, item, _, _, value in collect_sorted_rows(forecast_df)
        }

    assert forecast_until_noon(
        views_df.filter(F.col("event_time") < noon)
    ) == pytest.approx(forecast_until_noon(views_df))


def test_recommendations_beat_popularity_baseline(spark, medium_data):
    daily_sql = f"SELECT user_id, item_id, event_time // {DAY} FROM ({items_sql.VIEWS})"
    views = [
        view
        for view in to_tuples(run_sql(daily_sql, medium_data))
        if view[0] is not None
    ]
    test_day = max(day for _, _, day in views)
    train_pairs = {(user, item) for user, item, day in views if day < test_day}
    test_pairs = {(user, item) for user, item, day in views if day == test_day}
    users = {user for user, _ in train_pairs}
    viewer_counts = Counter(item for _, item in train_pairs)
    popular_items = sorted(viewer_counts, key=lambda item: (-viewer_counts[item], item))
    baseline = {
        (u, i)
        for u in users
        for i in [i for i in popular_items if (u, i) not in train_pairs][:10]
    }

    rows = collect_sorted_rows(recommendations.item_recommendations(spark, medium_data))
    recommended = {(user, item) for user, _, item in rows}
    assert [row[:2] for row in rows] == [
        (u, rank) for u in sorted(users) for rank in range(1, 11)
    ]
    assert len(recommended) == len(rows)
    assert not recommended & train_pairs
    assert len(recommended & test_pairs) >= 1.8 * len(baseline & test_pairs)


def test_recommends_fewer_items_only_when_candidates_are_exhausted(spark):
    seen = {
        1: range(900),
        2: set(range(900)) - {0, 450, 899},
        3: range(0, 900, 2),
        4: [7],
    }
    rows = [
        (0, u, item, item % 7 or None, "pv", 0)
        for u, items in seen.items()
        for item in items
    ]
    recommended = defaultdict(set)
    history_df = BEHAVIORS.from_rows(spark, rows)
    for user, _, item in collect_sorted_rows(
        recommendations.recommend(history_df, now=10**9)
    ):
        recommended[user].add(item)
    assert {user: len(items) for user, items in recommended.items()} == {
        2: 3,
        3: 10,
        4: 10,
    }
    assert all(recommended[user].isdisjoint(items) for user, items in seen.items())


@pytest.mark.parametrize("rate", [1, 10, 100])
def test_leaderboard_excludes_crawler_and_probe_but_keeps_shared_office_ip(
    spark, tmp_path, rate
):
    shoppers = [
        (f"shopper{n}", n * 7000 + step * 20_000, "GET", f"/page{step * n % 9}")
        for n in range(150)
        for step in range(3 + n % 8)
    ]
    crawler = [("crawler", step * 9000, "GET", f"/item{step}") for step in range(300)]
    probe = [("probe", step * 100, "OPTIONS", "/admin") for step in range(40)]
    office = [
        ("office", n * 15_000 // rate, "GET", f"/page{n % 9}")
        for n in range(900 * rate)
    ]
    requests = shoppers + office + crawler + probe
    rows = [(seq, ip, "-", *rest) for seq, (ip, *rest) in enumerate(requests)]
    write_feed(tmp_path, REQUESTS, rows)
    scores_df = anomalies.client_anomaly_scores(spark, str(tmp_path))
    assert collect_sorted_rows(scores_df.filter("is_unusual"), "ip") == [
        ("crawler",),
        ("probe",),
    ]
    leaderboards_df = anomalies.hot_urls_of_usual_clients(spark, str(tmp_path))
    assert set(collect_sorted_rows(leaderboards_df, "url")) == {
        (f"/page{n}",) for n in range(9)
    }


@pytest.mark.parametrize(
    ("query", "estimate"),
    [
        (takeover.account_takeover_scores, "score"),
        (timeout_risk.order_timeout_risk, "risk"),
        (forecast.item_view_forecast, "predicted_count"),
        (recommendations.item_recommendations, "rank"),
        (anomalies.client_anomaly_scores, "score"),
    ],
)
def test_models_handle_edge_case_and_empty_data(
    spark, awkward_data, empty_data, query, estimate
):
    estimates = collect_sorted_rows(query(spark, awkward_data), estimate)
    assert estimates
    assert all(0 <= value < float("inf") for (value,) in estimates)
    assert query(spark, empty_data).isEmpty()
