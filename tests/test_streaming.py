"""Tests for streaming output timing, late data handling, state eviction and failure recovery."""

import logging
import re
from contextlib import nullcontext

import pytest
from pyspark.errors import StreamingQueryException

from clicktide.jobs import stream
from clicktide.session import SHUFFLE_PARTITIONS
from clicktide.sources.feeds import BEHAVIORS, LOGINS, ORDERS, REQUESTS
from clicktide.sources.sinks import Sink
from clicktide.streaming import windows
from clicktide.streaming.dashboard import (
    REVISION_SCHEMA,
    get_latest_leaderboards,
    revision_sink,
)
from clicktide.streaming.replay import FeedHistory, replay
from clicktide.streaming.runs import (
    NO_DATA_BATCHES,
    InputEndedError,
    StreamRun,
    Until,
    running,
)
from clicktide.streaming.serving import OrderStatusStore, url_count_table
from clicktide.streaming.windows import LATENESS_SCHEMA
from tests.support import InputFolder, StreamingJobHarness, collect_sorted_rows


def fail(seq, time, user=1):
    return seq, user, "10.0.0.1", "fail", time


def action(seq, time, behavior="pv", user=1, item=1):
    return seq, user, item, 1, behavior, time


def request(seq, event_time_ms, url):
    return seq, "10.0.0.1", "-", event_time_ms, "GET", url


def count_state_rows(query):
    return query.lastProgress.stateOperators[0].numRowsTotal


def test_report_is_emitted_once_when_any_event_closes_its_window(spark, tmp_path):
    job = StreamingJobHarness(spark, tmp_path, stream.hot_items, window="10 minutes")
    job.feed("1,10,1,pv,0", "not a record", "1,10,1,buy,299")
    assert job.delivered("reports", "window_end_ms bigint") == []
    job.feed("1,10,1,buy,300")
    assert job.delivered("reports", "window_end_ms bigint") == [(300_000,)]
    assert spark.read.parquet(f"{job.checkpoint}/carried/b/panes").count() == 1
    job.lose_last_commit()
    job.finish()
    assert job.delivered("reports", "window_end_ms bigint") == [(300_000,), (600_000,)]
    assert job.delivered("rejected", "line string") == [("not a record",)]
    assert spark.read.parquet(f"{job.checkpoint}/carried/a/panes").isEmpty()


def test_late_requests_count_only_in_open_windows_and_are_reported(
    spark, tmp_path, caplog
):
    job = StreamingJobHarness(spark, tmp_path, stream.url_counts, REQUESTS)
    job.feed(request(1, 55_999, None))
    with caplog.at_level(logging.WARNING):
        job.feed(
            *(request(2, 0, "/late") for _ in range(1000)), request(3, -90_000, "/lost")
        )
    assert "1001 late rows missed 10012 windows" in caplog.text
    job.lose_last_commit()
    job.finish()
    assert job.delivered("lateness", LATENESS_SCHEMA) == [
        (0, 0, 0),
        (0, 0, 0),
        (1001, 1, 10_012),
    ]
    counts = job.delivered("counts", "window_end_ms bigint, request_count bigint")
    assert counts == [(55_000, 1000), (60_000, 1000)]


def test_order_outcome_is_emitted_as_soon_as_watermark_passes(spark, tmp_path):
    job = StreamingJobHarness(spark, tmp_path, stream.order_timeouts, ORDERS)
    job.feed(
        (1, 1, "create", 0),
        (2, 2, "create", 0),
        (3, 2, "pay", 5),
        (4, None, "ship", 899),
    )
    assert job.delivered("successes", "order_id bigint") == [(2,)]
    assert job.delivered("timeouts", "order_id bigint") == []
    queries = job.feed((5, None, "ship", 901))
    assert job.delivered("timeouts", "order_id bigint") == [(1,)]
    assert count_state_rows(queries["outcomes"]) == 0
    assert (
        "rocksdbGetCount"
        in queries["outcomes"].lastProgress.stateOperators[0].customMetrics
    )
    assert spark.read.parquet(f"{job.checkpoint}/carried/b/waiting").isEmpty()


def test_events_are_reordered_within_watermark_delay_and_dropped_beyond_it(
    spark, tmp_path, caplog
):
    job = StreamingJobHarness(
        spark, tmp_path, stream.consecutive_fails, LOGINS, delay="10 seconds"
    )
    job.feed(
        fail(1, 91), fail(2, 88, user=2), fail(3, 99, user=3), fail(4, 100, user=3)
    )
    job.feed(fail(5, 90), fail(6, 89, user=2), (7, 3, None, "success", 99))
    assert "dropped 1 late state rows" in caplog.text
    job.finish()
    assert job.delivered("alerts", "seq bigint, first_seq bigint") == [(1, 5)]


def test_idle_users_are_evicted_from_state(spark, tmp_path):
    job = StreamingJobHarness(spark, tmp_path, stream.consecutive_fails, LOGINS)
    queries = job.feed(*(fail(user, user, user) for user in range(50)))
    assert count_state_rows(queries["alerts"]) == 1
    retained_events = spark.read.parquet(f"{job.checkpoint}/carried/a/events")
    assert collect_sorted_rows(retained_events, "user_id") == [(47,), (48,)]


def test_output_is_exactly_once_with_crash_before_or_after_sink_write(
    spark, tmp_path, monkeypatch
):
    def raise_disk_full(*_):
        raise OSError("disk full")

    job = StreamingJobHarness(spark, tmp_path, stream.consecutive_fails, LOGINS)
    job.feed(fail(0, 0), fail(1, 1), fail(2, 2))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(Sink, "add", raise_disk_full)
        job.feed(fail(3, 3), fail(4, 4))
    job.run(Until.CAUGHT_UP)
    job.lose_last_commit()
    job.finish()
    assert job.delivered("alerts", "seq bigint") == [(1,), (2,), (3,), (4,)]


def test_batch_is_recomputed_after_cache_loss(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(windows, "cached", nullcontext)
    job = StreamingJobHarness(spark, tmp_path, stream.url_counts, REQUESTS)
    job.feed(request(1, 0, "/"), request(2, 6000, "/"))
    job.feed(request(3, 7000, "/"), request(4, 11_000, "/"))
    counts = job.delivered("counts", "window_end_ms bigint, request_count bigint")
    assert counts == [(5000, 1), (10_000, 3)]


def test_batch_updates_state_once_with_hot_key(spark, tmp_path):
    job = StreamingJobHarness(
        spark, tmp_path, stream.consecutive_fails, LOGINS, {NO_DATA_BATCHES: "false"}
    )
    job.feed(*(fail(seq, seq) for seq in range(1000)))
    queries = job.feed(fail(1000, 1000))
    assert queries["alerts"].lastProgress.stateOperators[0].numRowsUpdated == 1
    assert job.delivered("alerts", "seq bigint") == [(seq,) for seq in range(1, 999)]


def test_end_of_input_is_idempotent_and_prevents_resuming(spark, tmp_path):
    job = StreamingJobHarness(spark, tmp_path, stream.sessions, BEHAVIORS)
    job.inbox.deliver(action(1, 0))
    job.finish()
    job.finish()
    assert job.delivered("sessions", "user_id bigint") == [(1,)]
    with pytest.raises(InputEndedError):
        job.run(Until.CAUGHT_UP)


def test_throttled_source_is_drained_before_end_of_input(spark, tmp_path):
    source = InputFolder(tmp_path / "inbox", LOGINS)
    for seq in range(4):
        source.deliver(fail(seq, 0))
    run = StreamRun(str(tmp_path / "checkpoint"), Until.END_OF_INPUT, files_per_batch=1)
    stream.consecutive_fails(spark, run, source.path, str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "alerts")).count() == 3


def test_running_job_emits_alerts_without_restart(spark, tmp_path):
    job = StreamingJobHarness(spark, tmp_path, stream.login_bursts, LOGINS)
    with running(job.run(Until.STOPPED)) as process_available:
        job.inbox.deliver(fail(1, 0), fail(2, 2), fail(3, 3, user=2))
        process_available()
        assert job.delivered("alerts", "seq bigint, fail_count bigint") == [(1, 2)]


def test_event_at_exact_gap_extends_session_across_batches(spark, tmp_path):
    job = StreamingJobHarness(spark, tmp_path, stream.sessions, BEHAVIORS)
    schema = "start_time bigint, end_time bigint, buy_count bigint"
    job.feed(action(1, 0), action(2, 1800, user=None))
    job.feed(action(3, 1800, "buy"), action(4, 3601))
    assert job.delivered("sessions", schema) == [(0, 1800, 1)]


def test_deduplicates_across_restarts_and_evicts_expired_state(spark, tmp_path):
    job = StreamingJobHarness(
        spark, tmp_path, stream.dedup_behaviors, BEHAVIORS, delay="10 seconds"
    )
    job.feed(action(1, 0, user=None), action(2, 10))
    queries = job.feed(
        action(3, 0, user=None), action(2, 10), action(4, 0), action(5, 99)
    )
    output_rows = job.delivered("records", "event_time bigint, user_id bigint")
    assert output_rows == [(0, None), (0, 1), (10, 1), (99, 1)]
    assert count_state_rows(queries["records"]) == 1


def test_replayed_batch_reemits_its_new_records(spark, tmp_path):
    job = StreamingJobHarness(
        spark, tmp_path, stream.dedup_behaviors, BEHAVIORS, {NO_DATA_BATCHES: "false"}
    )
    job.feed(action(1, 5))
    job.feed(action(2, 5), action(3, 6))
    job.lose_last_commit()
    job.output = tmp_path / "second attempt"
    job.run(Until.CAUGHT_UP)
    assert job.delivered("records", "event_time bigint") == [(6,)]


def test_deduplicates_when_processing_time_moves_backward(spark, tmp_path):
    job = StreamingJobHarness(
        spark, tmp_path, stream.dedup_behaviors, BEHAVIORS, {NO_DATA_BATCHES: "false"}
    )
    job.feed(action(1, 5))
    job.feed(action(2, 5))
    job.lose_last_commit()
    offset_file = job.checkpoint / "records" / "offsets" / "1"
    offset_file.write_text(
        re.sub(r'(?<="batchTimestampMs":)\d+', "1", offset_file.read_text())
    )
    offset_file.with_name(".1.crc").unlink()
    job.run(Until.CAUGHT_UP)
    assert job.delivered("records", "event_time bigint") == [(5,)]


def test_address_leaderboards_are_finalized_without_new_alerts(spark, tmp_path):
    job = StreamingJobHarness(spark, tmp_path, stream.alert_addresses, LOGINS)
    job.feed(fail(1, 0), fail(2, 1), (3, None, None, "success", 900))
    closed_windows = job.delivered(
        "leaderboards", "window_end_ms bigint, alert_count bigint"
    )
    assert closed_windows == [(300_000, 1), (600_000, 1), (900_000, 1)]


@pytest.mark.parametrize("restarts", [False, True])
@pytest.mark.parametrize("ahead", ["logins", "behaviors"])
def test_purchases_are_flagged_regardless_of_stream_arrival_order(
    spark, tmp_path, ahead, restarts
):
    sources = {
        "logins": InputFolder(tmp_path / "logins", LOGINS),
        "behaviors": InputFolder(tmp_path / "behaviors", BEHAVIORS),
    }
    rows = {
        "logins": [fail(1, 10), fail(2, 11), fail(3, 500_000, user=None)],
        "behaviors": [
            action(n, time, "buy") for n, time in enumerate([10, 11, 86_411, 500_000])
        ],
    }
    (behind,) = sources.keys() - {ahead}
    run = StreamRun(str(tmp_path / "checkpoint"))
    paths = [source.path for source in sources.values()]
    for feeds in [[ahead], [behind]] if restarts else [[ahead, behind]]:
        with running(
            stream.purchases_after_alerts(spark, run, *paths, str(tmp_path))
        ) as process_available:
            for feed in feeds:
                sources[feed].deliver(*rows[feed])
                process_available()
    flagged_purchases = spark.read.parquet(str(tmp_path / "purchases"))
    assert collect_sorted_rows(
        flagged_purchases, "buy_time", "alert_count", "last_alert_time"
    ) == [(11, 1, 11)]


def collect_leaderboard_rows(job):
    leaderboard_df = get_latest_leaderboards(
        revision_sink(str(job.output)).read(job.spark, REVISION_SCHEMA)
    )
    return collect_sorted_rows(
        leaderboard_df, "window_end_ms", "item_id", "view_count", "is_final"
    )


def test_dashboard_updates_open_windows_until_they_close(spark, tmp_path):
    job = StreamingJobHarness(spark, tmp_path, stream.item_dashboard, BEHAVIORS, top=1)
    job.feed(action(1, 10, item=5), action(2, 20, "fav"))
    assert collect_leaderboard_rows(job) == [
        (300_000 * n, 5, 1, False) for n in range(1, 13)
    ]
    job.feed(action(3, 310, item=6), action(4, 310, item=6), action(5, 320, "fav"))
    assert collect_leaderboard_rows(job)[:2] == [
        (300_000, 5, 1, True),
        (600_000, 6, 2, False),
    ]
    job.finish()
    assert [is_final for *_, is_final in collect_leaderboard_rows(job)] == [True] * 13


def test_dashboard_counts_out_of_order_views(spark, tmp_path):
    job = StreamingJobHarness(spark, tmp_path, stream.item_dashboard, BEHAVIORS, top=1)
    job.feed(action(1, 100, item=5))
    job.feed(*(action(seq, seq, item=6) for seq in (90, 91, 92)), action(2, 300, "fav"))
    job.feed(*(action(seq, seq, item=7) for seq in range(10, 14)))
    job.finish()
    assert collect_leaderboard_rows(job)[:2] == [
        (300_000, 6, 3, True),
        (600_000, 7, 4, True),
    ]


def test_long_watermark_delay_does_not_block_dashboard_updates(spark, tmp_path):
    job = StreamingJobHarness(
        spark, tmp_path, stream.item_dashboard, BEHAVIORS, top=1, delay="15 minutes"
    )
    job.feed(action(1, 10, item=5), action(2, 800, item=6))
    assert collect_leaderboard_rows(job)[0] == (300_000, 5, 1, False)


def run_with_new_checkpoint(spark, base_dir, job, feed, *batches):
    for index, rows in enumerate(batches):
        source = InputFolder(base_dir / f"inbox{index}", feed)
        source.deliver(*rows)
        run = StreamRun(
            str(base_dir / f"checkpoint{index}"), Until.END_OF_INPUT, throttled=False
        )
        job(spark, run, source.path, str(base_dir))
    return str(base_dir)


@pytest.mark.parametrize(
    ("job", "feed", "event", "name"),
    [
        (stream.login_bursts, LOGINS, fail, "alerts"),
        (stream.sessions, BEHAVIORS, action, "sessions"),
    ],
)
def test_new_checkpoint_appends_to_existing_output(
    spark, tmp_path, job, feed, event, name
):
    batches = ([event(1, 0, user=user), event(2, 1, user=user)] for user in (1, 2))
    output_dir = run_with_new_checkpoint(spark, tmp_path, job, feed, *batches)
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/{name}"), "user_id"
    ) == [(1,), (2,)]


def test_new_checkpoint_merges_into_existing_url_counts(spark, tmp_path):
    batches = [request(1, 0, "/")], [request(2, 0, "/")]
    output_dir = run_with_new_checkpoint(
        spark, tmp_path, stream.serve_url_counts, REQUESTS, *batches
    )
    assert collect_sorted_rows(
        url_count_table(spark, output_dir).read(), "request_count"
    ) == [(2,)]


def test_new_checkpoint_merges_into_existing_order_status(spark, tmp_path):
    batches = [(1, 1, "create", 0)], [(2, 1, "pay", 5)]
    output_dir = run_with_new_checkpoint(
        spark, tmp_path, stream.serve_order_status, ORDERS, *batches
    )
    assert collect_sorted_rows(OrderStatusStore(spark, output_dir).read()) == [
        (1, 2, "pay", 5, "success")
    ]


def test_replay_uses_requested_batch_count_and_shuffle_partitions(spark, small_data):
    session, partition_counts = spark.newSession(), []
    session.conf.set(SHUFFLE_PARTITIONS, 999)

    def start_job(stream_df, _, run):
        def record_partition_count(batch_df, _):
            partition_counts.append(batch_df.sparkSession.conf.get(SHUFFLE_PARTITIONS))

        return run.start(
            session, noted=stream_df.writeStream.foreachBatch(record_partition_count)
        )

    replay(start_job, FeedHistory.as_arrived(LOGINS, session, small_data), loads=5)
    assert partition_counts == ["999"] * 5
