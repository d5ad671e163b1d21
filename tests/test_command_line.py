"""End-to-end CLI tests that run the jobs on small sample inputs."""

import json

import pytest

from clicktide.cli import build_parser, main
from tests.support import collect_sorted_rows

BEHAVIOR_CSV = """\
1,10,1,pv,1511658000
2,10,1,pv,1511658010
2,10,1,pv,1511658010
3,30,2,pv,1511658020
4,20,2,pv,1511658030
5,40,2,buy,1511658040
6,40,2,pv,1511658299
7,40,2,pv,1511658300
"""

FIRST_ITEM_REPORT = """\
====================================
时间: 2017-11-26 01:05:00.0
No1:  商品ID=10  浏览量=3
No2:  商品ID=20  浏览量=1
No3:  商品ID=30  浏览量=1
====================================

"""

# Synthetic access log. The last two lines are intentionally invalid.
ACCESS_LOG = """\
10.0.0.1 - - 17/05/2015:10:05:03 +0000 GET /a
10.0.0.2 - bob 17/5/2015:10:05:04 +0800 POST /a
10.0.0.3 - - 17/05/2015:10:05:05 +0000 GET /a?x=1 HTTP/1.1
10.0.0.4 - - 32/05/2015:10:05:05 +0000 GET /b
truncated line
"""

# Sample logins and orders from FIXTURES.md.
LOGIN_CSV = """\
1,1,192.168.0.1,fail,1558430842
2,1,192.168.0.2,fail,1558430843
3,1,192.168.0.3,fail,1558430844
4,2,192.168.10.10,success,1558430845
"""
ORDER_CSV = """\
1,1,create,1558430842
2,1,pay,1558431848
3,2,create,1558430843
4,2,pay,1558430844
"""


@pytest.fixture(params=["batch", "stream"])
def mode(request):
    return request.param


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_job(mode, job, content, *options):
        (tmp_path / "input").mkdir(exist_ok=True)
        (tmp_path / "input" / "data").write_text(content)
        if mode == "stream":
            options += (
                "--checkpoint",
                tmp_path / "checkpoint",
                "--until",
                "end-of-input",
            )
        main([mode, job, "--input", str(tmp_path / "input"), *map(str, options)])
        return capsys.readouterr().out

    return run_job


def printed(stdout, *fields):
    return [
        tuple(json.loads(line)[field] for field in fields)
        for line in stdout.splitlines()
    ]


def test_item_reports_are_printed_in_time_order(run, mode):
    stdout = run(mode, "hot-items", BEHAVIOR_CSV)
    assert stdout.startswith(FIRST_ITEM_REPORT)
    timestamp_lines = [line for line in stdout.splitlines() if line.startswith("时间")]
    assert timestamp_lines == sorted(set(timestamp_lines))
    assert (len(timestamp_lines), stdout.count("商品ID")) == (13, 37)


def test_url_reports_and_invalid_lines_are_stored(spark, tmp_path, run, mode):
    run(mode, "hot-urls", ACCESS_LOG, "--output", tmp_path)
    reports = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "reports")), "window_end_ms", "report"
    )
    assert reports[0][0] == 1_431_857_105_000
    assert "\nNo1:  URL=/a  流量=2\nNo2:  URL=/a?x=1  流量=1\n" in reports[1][1]
    assert sum(report.count("URL=") for _, report in reports) == 24
    rejected = spark.read.parquet(str(tmp_path / "rejected"))
    assert collect_sorted_rows(rejected, "reason") == [("fields",), ("time",)]


def test_login_bursts_reports_first_failure(run, mode):
    stdout = run(mode, "login-bursts", LOGIN_CSV, "--file-format", "csv")
    assert printed(stdout, "user_id", "ip", "event_time") == [
        (1, "192.168.0.1", 1558430842)
    ]


def test_consecutive_fails_reports_second_failure_of_pair(run, mode):
    first_failure_earlier = LOGIN_CSV.replace("1558430842", "1558430832")
    stdout = run(
        mode, "consecutive-fails", first_failure_earlier, "--file-format", "csv"
    )
    assert printed(stdout, "user_id", "ip", "event_type") == [
        (1, "192.168.0.3", "fail")
    ]


def test_timeouts_can_be_stored_while_successes_are_printed(spark, tmp_path, run, mode):
    stdout = run(
        mode,
        "order-timeouts",
        ORDER_CSV,
        "--file-format",
        "csv",
        "--timeouts",
        tmp_path,
    )
    assert printed(stdout, "order_id", "status") == [(2, "success")]
    timeouts = spark.read.parquet(str(tmp_path / "timeouts"))
    assert collect_sorted_rows(timeouts, "order_id", "status") == [(1, "timeout")]


def test_rerun_overwrites_output_and_preserves_sibling_directories(
    spark, tmp_path, run
):
    options = ("--file-format", "csv", "--output", tmp_path)
    run("batch", "order-timeouts", ORDER_CSV, *options)
    run("batch", "order-timeouts", ORDER_CSV, *options, "--within", "1 hour")
    assert spark.read.parquet(str(tmp_path / "successes")).count() == 2
    assert spark.read.parquet(str(tmp_path / "timeouts")).count() == 0
    assert (tmp_path / "input" / "data").exists()


def test_top_n_and_window_are_configurable(run):
    options = ("--top", 1, "--window", "1 day", "--slide", "1 day")
    assert run("batch", "hot-items", BEHAVIOR_CSV, *options).count("No") == 1


def test_any_query_can_be_run_by_name(spark, small_data, capsys):
    main(
        [
            "batch",
            "query",
            "--name",
            "plans.items.purchase_funnel",
            "--data-dir",
            small_data,
        ]
    )
    funnel_counts = printed(
        capsys.readouterr().out, "viewed_pairs", "carted_pairs", "bought_pairs"
    )
    assert funnel_counts
    assert all(viewed >= carted >= bought for viewed, carted, bought in funnel_counts)


@pytest.mark.parametrize(
    "arguments",
    [
        "batch hot-items",
        "batch hot-items --input x --window soon",
        "stream hot-items --input x",
        "batch backfill-hot-urls --input x --output y --first-date 2025-03-01",
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        build_parser().parse_args(arguments.split())
