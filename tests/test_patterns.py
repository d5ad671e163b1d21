"""Test boundary conditions of the login and order rules in batch and streaming modes."""

import random

from pyspark.sql import functions as F

from clicktide.jobs import stream
from clicktide.operators.lookback import count_recent
from clicktide.operators.throttle import throttle
from clicktide.plans.logins import (
    LOGINS_BY_USER,
    compare_detectors,
    detect_consecutive_failures,
    detect_failure_bursts,
    detect_failure_runs,
    detect_password_guessing,
)
from clicktide.plans.orders import (
    match_order_creates,
    build_order_outcomes,
    payment_outages,
)
from clicktide.sources.feeds import EVENT_TIME, LOGINS, ORDERS
from tests.support import StreamingJobHarness, collect_sorted_rows, write_feed

# Each case: (events as type@second, expected burst alert positions, expected pair alert positions).
LOGIN_CASES = [
    ("fail@0 fail@2", [0], []),
    ("fail@0 fail@1 fail@2", [0], [1, 2]),
    ("fail@0 fail@11 fail@12", [1], [2]),
    ("fail@0 success@0 fail@1", [0], []),
    ("success@0 fail@2 fail@3", [], [2]),
    ("fail@0 fail@0", [0], [1]),
    ("fail@0 fail@10", [], []),
    ("fail@0 FAIL@1", [], []),
    ("fail@0 fail@1 fail@2 fail@3 fail@4 fail@5", [0], [1, 2, 3, 4, 5]),
]

# Each case: (events as type@second, expected outcomes keyed by create event position).
ORDER_CASES = [
    ("create@0 pay@1", {0: "success"}),
    ("create@0 pay@899", {0: "success"}),
    ("create@0 pay@900", {0: "timeout"}),
    ("create@0 pay@1006", {0: "timeout"}),
    ("create@0", {0: "timeout"}),
    ("pay@0", {}),
    ("create@0 modify@10 pay@20", {}),
    ("create@0 create@10 pay@20", {1: "success"}),
    ("create@0 pay@10 pay@20", {0: "success"}),
    ("create@0 modify@900", {0: "timeout"}),
    ("pay@0 create@0", {1: "timeout"}),
]


def make_event_rows(scenarios):
    """Yield (seq, key, type, time) rows keyed by scenario index; seq encodes the event position."""
    for key, scenario in enumerate(scenarios):
        for position, event in enumerate(scenario.split()):
            event_type, second = event.split("@")
            yield 100 * key + position, key, event_type, int(second)


def make_login_rows(*scenarios):
    return [
        (seq, user, None, event_type, time)
        for seq, user, event_type, time in make_event_rows(scenarios)
    ]


LOGIN_ROWS = make_login_rows(*(scenario for scenario, _, _ in LOGIN_CASES))
EXPECTED_BURSTS = [
    (100 * key + position,)
    for key, case in enumerate(LOGIN_CASES)
    for position in case[1]
]
EXPECTED_PAIRS = [
    (100 * key + position,)
    for key, case in enumerate(LOGIN_CASES)
    for position in case[2]
]
ORDER_ROWS = list(make_event_rows(scenario for scenario, _ in ORDER_CASES))
EXPECTED_OUTCOMES = [
    (100 * key + position, status)
    for key, (_, outcomes) in enumerate(ORDER_CASES)
    for position, status in outcomes.items()
]


def stream_with_restarts(job, rows, restart_times):
    """Feed rows in event-time batches, restart the job at each boundary, then end the input."""
    for start, end in zip([0, *restart_times], [*restart_times, 10**6], strict=True):
        job.feed(*(row for row in rows if start <= row[-1] < end))
    job.finish()


def test_failure_bursts_batch(spark):
    assert (
        collect_sorted_rows(
            detect_failure_bursts(LOGINS.from_rows(spark, LOGIN_ROWS)), "seq"
        )
        == EXPECTED_BURSTS
    )


def test_consecutive_failures_batch(spark):
    assert (
        collect_sorted_rows(
            detect_consecutive_failures(LOGINS.from_rows(spark, LOGIN_ROWS)), "seq"
        )
        == EXPECTED_PAIRS
    )


def test_order_outcomes_batch(spark):
    outcomes_df = build_order_outcomes(
        match_order_creates(ORDERS.from_rows(spark, ORDER_ROWS))
    )
    assert collect_sorted_rows(outcomes_df, "create_seq", "status") == EXPECTED_OUTCOMES


def test_failure_bursts_streaming(spark, tmp_path):
    job = StreamingJobHarness(spark, tmp_path, stream.login_bursts, LOGINS)
    stream_with_restarts(job, LOGIN_ROWS, [2, 4, 5])
    assert job.delivered("alerts", "seq bigint") == EXPECTED_BURSTS


def test_consecutive_failures_streaming(spark, tmp_path):
    job = StreamingJobHarness(spark, tmp_path, stream.consecutive_fails, LOGINS)
    stream_with_restarts(job, LOGIN_ROWS, [2, 4])
    assert job.delivered("alerts", "seq bigint") == EXPECTED_PAIRS


def test_order_outcomes_streaming(spark, tmp_path):
    job = StreamingJobHarness(spark, tmp_path, stream.order_timeouts, ORDERS)
    stream_with_restarts(job, ORDER_ROWS, [15, 900])
    schema = "create_seq bigint, status string"
    assert job.delivered("successes", schema) == [
        row for row in EXPECTED_OUTCOMES if row[1] == "success"
    ]
    assert job.delivered("timeouts", schema) == [
        row for row in EXPECTED_OUTCOMES if row[1] == "timeout"
    ]


def test_burst_size_and_time_limit_are_configurable(spark):
    logins_df = LOGINS.from_rows(
        spark, make_login_rows("fail@0 fail@10", "fail@0 fail@4 fail@5", "fail@0")
    )
    assert collect_sorted_rows(
        detect_failure_bursts(logins_df, None), "seq", "fail_count"
    ) == [(0, 2), (100, 3)]
    assert collect_sorted_rows(
        detect_failure_bursts(logins_df, "10 seconds", 3), "seq", "fail_count"
    ) == [(100, 3)]


def test_password_guessing_requires_three_consecutive_events_within_time_limit(spark):
    rows = make_login_rows(
        "fail@0 fail@1 fail@2 success@10",
        "fail@0 fail@1 success@10",
        "fail@0 fail@1 locked@2 success@3",
    )
    assert collect_sorted_rows(
        detect_password_guessing(LOGINS.from_rows(spark, rows)), "seq", "first_seq"
    ) == [(3, 1)]


def test_failure_run_spanning_partitions_is_one_incident(spark):
    rows = [(seq, 1, f"10.0.0.{seq % 3}", "fail", seq // 2) for seq in range(3000)]
    assert collect_sorted_rows(detect_failure_runs(LOGINS.from_rows(spark, rows))) == [
        (0, 1, 0, 1499, 3000, 3)
    ]


def test_throttle_matches_reference_across_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = random.Random(5)
    rows = [
        (n, int(rng.expovariate(0.3)), None, "fail", rng.randrange(900))
        for n in range(2000)
    ]
    expected = []
    for seq, user, _, _, time in sorted(rows, key=lambda row: (row[1], row[4], row[0])):
        if expected and expected[-1][1] == user and time - expected[-1][2] < 20:
            expected[-1][3] += 1
        else:
            expected.append([seq, user, time, 1])
    throttled_df = throttle(
        LOGINS.from_rows(session, rows), LOGINS_BY_USER, "20 seconds", "n"
    )
    assert collect_sorted_rows(
        throttled_df, "seq", "user_id", "event_time", "n"
    ) == sorted(map(tuple, expected))


def test_lookback_includes_current_second_and_excludes_lower_bound(spark):
    lookups_df = spark.createDataFrame(
        [(1, 9), (1, 10), (1, 19), (1, 20)], "key int, event_time bigint"
    )
    events_df = spark.createDataFrame(
        [(1, 10, 3), (2, 10, 1)], "key int, event_time bigint, n bigint"
    )
    counts_df = count_recent(
        lookups_df, events_df, "key", EVENT_TIME, "n", "10 seconds"
    )
    assert collect_sorted_rows(counts_df, "event_time", "recent_count") == [
        (9, 0),
        (10, 3),
        (19, 3),
        (20, 0),
    ]
    assert counts_df.filter(F.col("event_time") == 19).first().last_time == 10


def test_flapping_outage_is_one_incident_and_data_boundaries_do_not_alert(
    spark, tmp_path
):
    def is_unpaid(minute):
        unpaid_in_outage = (
            240 <= minute < 600 and minute % (3 if 360 <= minute < 480 else 2) == 0
        )
        return unpaid_in_outage or minute < 15 or minute >= 885

    events = [(minute, "create", minute * 60) for minute in range(900)]
    events += [
        (minute, "pay", minute * 60 + 1)
        for minute in range(900)
        if not is_unpaid(minute)
    ]
    write_feed(tmp_path, ORDERS, [(seq, *event) for seq, event in enumerate(events)])
    (outage,) = payment_outages(spark, str(tmp_path)).collect()
    assert (outage.first_end_ms / 60_000, outage.last_end_ms / 60_000) == (290, 620)


def test_detector_comparison_uses_single_window_operator(spark):
    comparison_df = compare_detectors(LOGINS.from_rows(spark, LOGIN_ROWS))
    counts = [
        (key, len(bursts), len(pairs))
        for key, (_, bursts, pairs) in enumerate(LOGIN_CASES)
    ]
    expected = [row for row in counts if any(row[1:])]
    assert (
        collect_sorted_rows(comparison_df, "user_id", "burst_alerts", "pair_alerts")
        == expected
    )
    assert (
        comparison_df._jdf.queryExecution().optimizedPlan().toString().count("Window [")
        == 1
    )
