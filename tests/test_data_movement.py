"""Check that jobs avoid unnecessary scans and shuffles while still returning exact results."""

from collections import Counter, defaultdict
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from clicktide.jobs import stream
from clicktide.operators import windows
from clicktide.plans import urls
from clicktide.sources.feeds import BEHAVIORS, EVENT_MS, LOGINS, REQUESTS
from clicktide.streaming.runs import StreamRun, Until
from tests.support import InputFolder, collect_sorted_rows, write_feed


@contextmanager
def moved_rows(spark):
    """Yield a counter that is filled on exit with the ``read`` and ``shuffled`` record counts."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    metrics = Counter()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, context.dagScheduler().nextStageId()):
        stage = context.statusStore().lastStageAttempt(stage_id)
        metrics.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())


class PurchaseAlertHarness:
    """Run the job that flags purchases after alerts, restarting from its checkpoint each time."""

    def __init__(self, spark, base_dir):
        self.spark, self.folder = spark, base_dir
        self.logins = InputFolder(base_dir / "logins", LOGINS)
        self.behaviors = InputFolder(base_dir / "behaviors", BEHAVIORS)

    def run(self, until, throttled=False):
        run = StreamRun(str(self.folder / "checkpoint"), until, throttled=throttled)
        paths = self.logins.path, self.behaviors.path, str(self.folder)
        stream.purchases_after_alerts(self.spark, run, *paths)

    def flagged(self):
        return collect_sorted_rows(
            self.spark.read.parquet(str(self.folder / "purchases")).drop("batch")
        )


def test_purchase_filtering_avoids_redundant_login_scans(spark, tmp_path):
    # Synthetic logins and purchases.
    logins = [(seq, seq, None, "success", seq) for seq in range(100, 4100)]
    logins += [
        (seq, user, None, "fail", 10) for seq, user in enumerate([1, 1, 1, None, None])
    ]
    logins += [
        (5, 2, None, "fail", 10),
        (6, 2, None, None, 10),
        (7, 2, None, "fail", 11),
    ]
    purchases = [
        (seq, user, 7, 1, "buy", 20) for seq, user in enumerate([1, 1, 2, None])
    ] * 2
    # Put a purchase in every file in the range so that scans cannot skip any file.
    purchases += [(seq, seq, 7, 1, "buy", seq) for seq in range(100, 4100, 40)]
    rows_with_nulls = [
        (4, 1, None, 1, "buy", 20),
        (5, 1, 8, 1, "buy", None),
        (6, 1, 9, 1, None, 20),
    ]
    job = PurchaseAlertHarness(spark, tmp_path)
    job.logins.deliver(*logins)
    job.behaviors.deliver(*purchases, *rows_with_nulls)
    with moved_rows(spark) as metrics:
        job.run(Until.END_OF_INPUT)
    assert job.flagged() == [(1, 7, 20, 2, 10)]
    assert len(logins) < metrics["read"] < 6 * len(logins)


@pytest.mark.parametrize("throttled", [False, True])
def test_end_of_input_run_skips_state_scan_unless_throttled(spark, tmp_path, throttled):
    # Synthetic logins and purchases.
    job = PurchaseAlertHarness(spark, tmp_path)
    job.logins.deliver(*((time, 1, None, "fail", time) for time in (10, 11, 500_000)))
    job.run(Until.CAUGHT_UP)
    job.behaviors.deliver((1, 1, 7, 1, "pv", 5), (2, 1, 7, 1, "buy", 11))
    job.run(Until.END_OF_INPUT, throttled)
    assert job.flagged() == [(1, 7, 11, 1, 11)]
    assert any(tmp_path.glob("checkpoint/progress/*/*.parquet")) == throttled


VISITS = 120_000


def make_requests(spark, **skew_values):
    """Generate requests for five hot paths and a long tail, setting ``skew_values`` on a third."""
    row_id = F.col("id")
    page = F.when(row_id % 4 == 0, row_id % 5).otherwise(row_id + 5)
    df = spark.range(VISITS, numPartitions=4).select(
        "id",
        row_id.cast("string").alias("ip"),
        (row_id * 20).alias("event_ms"),
        F.format_string("/%d?from=%d", page, row_id).alias("url"),
    )
    for name, value in skew_values.items():
        df = df.withColumn(name, F.when(row_id % 3 == 0, value).otherwise(F.col(name)))
    return df


def test_path_leaderboards_shuffle_visits_once_and_counts_twice(spark):
    with moved_rows(spark) as metrics:
        leaderboards = collect_sorted_rows(
            urls.build_path_leaderboards(make_requests(spark)), "rank", "path"
        )
    assert {path for _, path in leaderboards} == {f"/{page}" for page in range(5)}
    assert VISITS < metrics["shuffled"] < 3.2 * VISITS


SKEW_CASES = {
    "path": {"url": "/"},
    "slide": {"event_ms": 0},
    "visitor": {"url": "/", "ip": "-"},
    "record": {"url": "/", "ip": "-", "event_ms": 0},
}


@pytest.mark.parametrize("hot", SKEW_CASES)
def test_distinct_count_bounds_partition_size_under_skew(spark, monkeypatch, hot):
    def spy_gather(df, *args):
        gathered = gather(df, *args)
        partition_sizes.extend(
            collect_sorted_rows(
                gathered.groupBy(F.spark_partition_id()).count(), "count"
            )
        )
        return gathered

    windowed_df = urls.URL_WINDOW.place(
        make_requests(spark, **SKEW_CASES[hot]), EVENT_MS
    )
    args = windowed_df, ["url"], "ip", urls.URL_WINDOW, "n"
    expected = windows.count_distinct_panes(*args)
    gather, partition_sizes = windows.gather, []
    monkeypatch.setattr(windows, "_PANES_PER_TASK", VISITS // 10)
    monkeypatch.setattr(windows, "gather", spy_gather)
    assert collect_sorted_rows(
        windows.count_distinct_panes(*args, scan_first=True)
    ) == collect_sorted_rows(expected)
    assert max(partition_sizes) < (VISITS / 8.5,)


# Synthetic requests.
EDGE_CASE_REQUESTS = [
    (0, ip, None, millis, None, url)
    for ip in (None, "", "-", "10.0.0.1")
    for millis in (None, -1, 0, 4_999, 5_000, 60_000, 125_000)
    for url in (None, "", "?", "/a", "/a?b", "/A")
]


def reference_path_leaderboards(rows):
    visits = {
        ((millis // 5_000 + step) * 5_000, url.partition("?")[0], ip)
        for _, ip, _, millis, _, url in rows
        if None not in (ip, millis, url)
        for step in range(1, 13)
    }
    leaderboards = defaultdict(list)
    for (window_end, path), n_clients in Counter(visit[:2] for visit in visits).items():
        leaderboards[window_end].append((-n_clients, path))
    return sorted(
        (window_end, rank, path, -negated_count)
        for window_end, entries in leaderboards.items()
        for rank, (negated_count, path) in enumerate(sorted(entries)[:5], start=1)
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_REQUESTS * 2], ids=["empty", "odd"])
@pytest.mark.parametrize(
    "visits_per_sample", [1, 1_000], ids=["with hot groups", "without"]
)
def test_path_leaderboards_handle_edge_cases(
    spark, tmp_path, monkeypatch, rows, visits_per_sample
):
    monkeypatch.setattr(windows, "_VISITS_PER_SAMPLE", visits_per_sample, raising=False)
    write_feed(tmp_path, REQUESTS, rows)
    assert collect_sorted_rows(
        urls.hot_paths_by_clients(spark, str(tmp_path))
    ) == reference_path_leaderboards(rows)
