"""Tests for schema validation, scratch storage and the physical plans of the main queries."""

from types import SimpleNamespace

import pytest

from clicktide.models.anomalies import client_anomaly_scores
from clicktide.models.takeover import account_takeover_scores
from clicktide.operators.sequences import match_sequence
from clicktide.plans import items, logins, quality
from clicktide.session import with_settings
from clicktide.sources.feeds import LOGINS, Feed, SchemaMismatchError
from clicktide.sources.folders import (
    exists,
    list_names,
    read_metadata,
    create_scratch_folder,
    temporary_folder,
)
from tests.awkward_data import write_edge_case_data
from tests.support import write_feed


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_quality_report_raises_on_schema_mismatch(spark, tmp_path):
    write_edge_case_data(tmp_path, rows=0)
    columns = {
        "seq": "bigint",
        "order_id": "string",
        "event_time": "bigint",
        "price": "int",
    }
    write_feed(tmp_path, Feed("order_events", columns), [])
    with pytest.raises(SchemaMismatchError) as error:
        quality.feed_quality_report(spark, str(tmp_path))
    assert "order_id should be bigint but is string" in str(error.value)
    assert "event_type should be string but is absent" in str(error.value)
    assert "price should be absent but is int" in str(error.value)


def test_temporary_folder_is_deleted_on_exit(spark):
    with temporary_folder(spark, "test") as folder:
        assert exists(spark, folder)
    assert not exists(spark, folder)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "test")


def test_truncated_metadata_is_treated_as_missing(spark, tmp_path):
    (tmp_path / "note.json").write_text('{"batch": 1')
    assert read_metadata(spark, str(tmp_path / "note.json")) is None


def test_with_settings_restores_session_config(spark):
    original_conf = spark.conf.getAll
    with with_settings(spark, {"spark.sql.shuffle.partitions": "5", "other": "set"}):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "5"
        assert spark.conf.get("other") == "set"
    assert spark.conf.getAll == original_conf


def test_leaderboards_push_down_filters_and_limit_before_shuffle(
    spark, small_data, capsys
):
    plan = get_query_plan(items.hot_items(spark, small_data), capsys)
    assert "EqualTo(behavior,pv)" in plan
    assert (
        "ReadSchema: struct<item_id:bigint,behavior:string,event_time:bigint>" in plan
    )
    assert "row_number(), 3, Partial" in plan
    for unwanted in ("Python", "Cartesian", "NestedLoop", "SinglePartition"):
        assert unwanted not in plan


def test_detector_shuffles_uniform_keys_once(spark, capsys):
    rows = [(n, n, None, "fail", n) for n in range(2000)]
    plan = get_query_plan(
        logins.detect_failure_bursts(LOGINS.from_rows(spark, rows)), capsys
    )
    assert plan.count("hashpartitioning") == 1


def test_scan_count_is_independent_of_pattern_length_with_hot_key(
    spark, awkward_data, capsys
):
    events_df = LOGINS.load(spark, awkward_data)
    timeline = logins.LOGINS_BY_USER
    assert timeline.arrange(events_df).is_hot is not None
    match_dfs = [
        match_sequence(events_df, timeline, [logins.is_failure()] * n, "1 hour")
        for n in (2, 6)
    ]
    for df in (*match_dfs, logins.detect_failure_runs(events_df)):
        assert get_query_plan(df, capsys).count("ReadSchema") == 2


@pytest.mark.parametrize(
    "query", [logins.login_attack_rings, client_anomaly_scores, account_takeover_scores]
)
def test_unreferenced_scratch_tables_are_cleaned_up(spark, small_data, query):
    root = create_scratch_folder(spark, "test").rpartition("/")[0]
    existing_names = set(list_names(spark, root))
    input_files = " ".join(query(spark, small_data).inputFiles())
    assert all(
        name in input_files
        for name in set(list_names(spark, root)) - existing_names
        if "table" in name
    )
