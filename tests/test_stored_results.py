"""Tests that loads, merges and rebuilds are idempotent and touch only the affected data."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from clicktide.jobs import batch
from clicktide.operators.ranking import top_n
from clicktide.plans import incremental
from clicktide.plans.incremental import (
    ItemLeaderboardStore,
    LoginAlertStore,
    rebuild_url_leaderboards,
    url_leaderboard_table,
)
from clicktide.sources import tables
from clicktide.sources.feeds import BEHAVIORS, LOGINS, ORDERS
from clicktide.sources.tables import PartitionUpdate, PartitionedTable
from clicktide.streaming.serving import OrderStatusStore
from tests.support import collect_sorted_rows

DAY = 86_400


def snapshot_files(folder):
    files = sorted(folder.rglob("*.parquet"))
    assert files
    return files


def crash_after(patch, module, name):
    """Patch a function to raise ``OSError`` after the original call completes."""
    original = getattr(module, name)

    def call_then_raise(*args):
        original(*args)
        raise OSError("stopped midway")

    patch.setattr(module, name, call_then_raise)


@pytest.mark.parametrize("step", ["replace_table", "write_note", "replace_partitions"])
def test_interrupted_update_is_applied_exactly_once(spark, tmp_path, monkeypatch, step):
    table = PartitionedTable(spark, str(tmp_path), "total bigint, part int", "part")

    def add_to_total(load_id, amount):
        increment_df = spark.createDataFrame([(amount, 1)], table.schema)

        def build_update():
            grouped = table.read(["1"]).union(increment_df).groupBy("part")
            return PartitionUpdate(["1"], grouped.agg(F.sum("total").alias("total")))

        table.update(load_id, build_update)

    add_to_total("first", 1)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        crash_after(patch, tables, step)
        add_to_total("2025/03/01 10:00", 10)
    add_to_total("third", 100)
    add_to_total("2025/03/01 10:00", 10)
    add_to_total("first", 1)
    assert collect_sorted_rows(table.read()) == [(111, 1)]


def test_late_load_updates_item_rank_without_rewriting_other_partitions(
    spark, tmp_path
):
    def make_views(*item_times):
        return BEHAVIORS.from_rows(
            spark, [(0, 1, item, 1, "pv", ts) for item, ts in item_times]
        )

    store = ItemLeaderboardStore(spark, str(tmp_path), top=1)
    store.merge("a", make_views((1, 0), (1, 0), (2, 0), (3, DAY)))
    other_partition = tmp_path / "counts" / "data" / f"period_ms={DAY * 1000}"
    files_before = snapshot_files(other_partition)
    for _ in range(2):
        store.merge("b", make_views((2, 1), (2, 2)))
    assert set(
        collect_sorted_rows(store.leaderboards.read(), "item_id", "view_count")
    ) == {(2, 3), (3, 1)}
    assert snapshot_files(other_partition) == files_before


def test_merge_ranks_only_affected_windows(spark, tmp_path, monkeypatch):
    def make_views(times):
        return BEHAVIORS.from_rows(spark, [(0, 1, 1, 1, "pv", time) for time in times])

    def spy_top_n(counts, *args):
        ranked_windows.extend(collect_sorted_rows(counts, "window_end_ms"))
        return top_n(counts, *args)

    store = ItemLeaderboardStore(spark, str(tmp_path))
    ranked_windows = []
    store.merge("a", make_views(range(0, 30_000, 300)))
    monkeypatch.setattr(incremental, "top_n", spy_top_n)
    store.merge("b", make_views([9000]))
    assert ranked_windows == [(end * 300_000,) for end in range(31, 43)]
    assert store.leaderboards.read().count() == 111


def test_alerts_are_inserted_updated_and_deleted(spark, tmp_path):
    def merge_and_collect(load_id, *rows):
        logins = [
            (seq, user, None, event_type, time) for seq, user, event_type, time in rows
        ]
        store.merge(load_id, LOGINS.from_rows(spark, logins))
        return collect_sorted_rows(store.alerts.read(), "seq", "first_seq")

    store = LoginAlertStore(spark, str(tmp_path))
    to_delete = [(1, 1, "fail", 5 * DAY - 1), (2, 1, "fail", 5 * DAY)]
    to_update = [(3, 2, "fail", 10), (4, 2, "fail", 11)]
    unchanged = [(5, 3, "fail", 10), (6, 3, "fail", 10)]
    unpaired_failure = (7, 4, "fail", DAY - 1)
    assert merge_and_collect(
        "a", *to_delete, *to_update, *unchanged, unpaired_failure
    ) == [(2, 1), (4, 3), (6, 5)]
    late_logins = [
        (8, 1, "success", 5 * DAY - 1),
        (9, 2, "fail", 10),
        (10, 4, "fail", DAY),
    ]
    assert merge_and_collect("b", *late_logins) == [(4, 9), (6, 5), (9, 3), (10, 7)]
    assert merge_and_collect("b", *late_logins) == [(4, 9), (6, 5), (9, 3), (10, 7)]


def test_late_login_does_not_rewrite_intermediate_partitions(spark, tmp_path):
    def make_failed_logins(*seq_times):
        return LOGINS.from_rows(
            spark, [(seq, 1, None, "fail", time) for seq, time in seq_times]
        )

    store = LoginAlertStore(spark, str(tmp_path))
    store.merge("a", make_failed_logins((1, 5 * DAY), (2, 5 * DAY)))
    files_before = snapshot_files(tmp_path / "alerts" / "data")
    store.merge("b", make_failed_logins((3, 0), (4, 9 * DAY)))
    assert snapshot_files(tmp_path / "alerts" / "data") == files_before


def test_order_row_reflects_latest_event_despite_late_arrivals(spark, tmp_path):
    def merge_and_collect(load_id, *rows):
        store.merge(load_id, ORDERS.from_rows(spark, rows))
        return collect_sorted_rows(store.read(), "event_count", "last_type", "status")

    store = OrderStatusStore(spark, str(tmp_path))
    assert merge_and_collect("a", (1, 1, "pay", DAY + 5)) == [(1, "pay", "no_create")]
    late_create = [(2, 1, "ship", 3 * DAY), (3, 1, "create", DAY - 5)]
    assert merge_and_collect("b", *late_create) == [(3, "ship", "success")]
    assert merge_and_collect("b", *late_create) == [(3, "ship", "success")]


def test_order_status_is_resolved_across_period_boundary(spark, tmp_path):
    store = OrderStatusStore(spark, str(tmp_path))
    events = [
        (1, 1, "create", DAY - 1),
        (2, 1, "pay", DAY + 898),
        (3, 1, "modify", DAY - 3600),
    ]
    statuses = []
    for event in [*events, (4, 1, "cancel", DAY)]:
        store.merge(str(event[0]), ORDERS.from_rows(spark, [event]))
        statuses.append(store.read().first().status)
    assert statuses == ["timeout", "success", "success", "interrupted"]


def test_small_order_batch_does_not_scan_older_history(spark, tmp_path):
    store = OrderStatusStore(spark, str(tmp_path))
    store.merge(
        "a", ORDERS.from_rows(spark, [(n, n, "create", n * 3000) for n in range(9)])
    )
    history = {
        path: path.read_bytes()
        for path in snapshot_files(tmp_path)
        if "staged" not in path.parts
    }
    for path in history:
        path.write_bytes(b"deliberately corrupted, so that reading it fails")
    store.merge("b", ORDERS.from_rows(spark, [(9, 1, "ship", DAY)]))
    for path, content in history.items():
        path.write_bytes(content)
    assert collect_sorted_rows(store.read().filter("order_id = 1")) == [
        (1, 2, "ship", DAY, "timeout")
    ]


def test_backfill_prunes_unneeded_date_partitions(spark, tmp_path):
    log_dirs = {
        day: tmp_path / "logs" / f"event_date=2025-03-0{day}" for day in (1, 2, 3, 4)
    }
    for day, folder in log_dirs.items():
        folder.mkdir(parents=True)
        (folder / "a.log").write_text(
            f"::1 - - {day}/3/2025:23:59:40 +0000 GET /{day}\n"
        )
    for day in (1, 4):
        (log_dirs[day] / "b.log.gz").write_text(
            "deliberately corrupted, so that reading it fails"
        )
    backfill_date = date(2025, 3, 3)
    batch.backfill_hot_urls(
        spark, str(tmp_path / "logs"), str(tmp_path), backfill_date, backfill_date
    )
    leaderboard_df = url_leaderboard_table(spark, str(tmp_path)).read()
    assert collect_sorted_rows(leaderboard_df.groupBy("url").count()) == [
        ("/2", 9),
        ("/3", 3),
    ]


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()
    return folder
