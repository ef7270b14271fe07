"""Test that streaming results are independent of micro-batch boundaries, failures and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from riskloom.config import Config
from riskloom.sources import outputs
from riskloom.sources.run_log import log_runs
from riskloom.streaming import monitoring, runner, scoring
from riskloom.workspace import Workspace
from tests.helpers import assert_same_rows, read_rows, rows_of, write_table

STREAMING_JOB_CASES = [
    (
        scoring.score_request_stream,
        "score_requests",
        {"responses": "text", "refusals": "text"},
    ),
    (scoring.stream_new_applications, "new_applications", {}),
    (
        scoring.stream_csv_inference,
        "csv_files",
        {"predictions": "parquet", "quarantine": "parquet"},
    ),
    (monitoring.stream_card_delinquency, "card_balances", {}),
    (monitoring.stream_request_summary, "score_requests", {}),
    (monitoring.stream_classification_metrics, "model_scores", {}),
    (monitoring.stream_lead_runs, "run_records", {}),
]


@pytest.mark.parametrize(
    ("job", "table", "ledgers"),
    STREAMING_JOB_CASES,
    ids=[job.__name__ for job, *_ in STREAMING_JOB_CASES],
)
def test_results_are_unaffected_by_batching_and_crash_between_write_and_commit(
    spark, odd_data, tmp_path, monkeypatch, job, table, ledgers
):
    rows = read_rows(odd_data, table)
    baseline_config = Config(odd_data, str(tmp_path / "at_once"))
    source_paths = {table: str(Path(tmp_path, f"{table}.parquet"))}
    config = Config(odd_data, str(tmp_path / "out"), source_paths, files_per_batch=1)
    monkeypatch.setattr(runner, "on_cluster", lambda spark: True)
    original_write = outputs._Output._write

    def write_and_crash(output, df, version, *args):
        original_write(output, df, version, *args)
        if version.tag == "batch-1":
            raise RuntimeError("stopped")
        return version

    for part in (0, 1):
        write_table(tmp_path, table, rows[part::3], part)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(outputs._Output, "_write", write_and_crash)
        job(spark, config)
    write_table(tmp_path, table, rows[2::3], 2)

    assert_same_rows(rows_of(job(spark, config)), rows_of(job(spark, baseline_config)))
    for name, file_format in ledgers.items():
        resumed_df, baseline_df = (
            Workspace(spark, c, job.__name__).ledger(name, file_format).read()
            for c in (config, baseline_config)
        )
        assert_same_rows(rows_of(resumed_df), rows_of(baseline_df))


def test_cluster_uses_rocksdb_state_store_and_restores_session_conf(
    spark, odd_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "on_cluster", lambda spark: True)
    monitoring.stream_card_delinquency(spark, Config(odd_data, str(tmp_path)))
    assert (
        "RocksDB"
        in (
            tmp_path / "stream_card_delinquency" / "checkpoint" / "offsets" / "0"
        ).read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_lead_run_reflects_metric_corrections_and_ignores_stale_updates(
    spark, tmp_path
):
    config = Config(str(tmp_path), str(tmp_path / "out"))
    base_record = {"experiment": "e", "kind": "metric", "entry_name": "test_auc"}
    updates = [(2, 0.7, 5, 2), (1, 0.9, 5, 1), (1, 0.6, 6, 2), (1, 0.95, 4, 2)]
    for part, (run_id, value, logged_at, expected_lead_id) in enumerate(updates):
        record = base_record | {
            "run_id": run_id,
            "metric_value": value,
            "logged_at": logged_at,
        }
        write_table(tmp_path, "run_records", [record], part)
        assert (
            monitoring.stream_lead_runs(spark, config).first()["lead_run_id"]
            == expected_lead_id
        )


def test_restart_rebuilds_card_features_only_after_new_statements(
    spark, odd_data, tmp_path
):
    source_paths = {
        name: str(tmp_path / f"{name}.parquet")
        for name in ("card_balances", "new_applications")
    }
    workspace = Workspace(
        spark,
        Config(odd_data, str(tmp_path / "out"), source_paths),
        "stream_new_applications",
    )
    for part, (days_past_due, expected_builds) in enumerate(
        [(0.0, 1), (None, 1), (9.0, 2)]
    ):
        if days_past_due is not None:
            write_table(
                tmp_path,
                "card_balances",
                [{"sk_id_curr": 7, "sk_dpd": days_past_due}],
                part,
            )
        write_table(tmp_path, "new_applications", [{"sk_id_curr": 7}], part)
        scored_df = scoring.stream_new_applications(spark, workspace.config)
        assert workspace.snapshot("card_features").latest().number == expected_builds
    assert sorted(row["max_dpd_ind"] for row in scored_df.collect()) == [0, 0, 1]


def test_empty_source_dir_returns_empty_result_until_files_arrive(spark, tmp_path):
    (tmp_path / "card_balances.parquet").mkdir()
    config = Config(str(tmp_path), str(tmp_path / "out"))
    assert monitoring.stream_card_delinquency(spark, config).collect() == []
    write_table(
        tmp_path,
        "card_balances",
        [{"sk_id_curr": 7, "sk_dpd": 1.0, "months_balance": -2}],
        part=0,
    )
    assert monitoring.stream_card_delinquency(spark, config).collect() == [
        (7, 1, None, 1, 1, 0)
    ]


def test_stream_with_trigger_interval_tails_run_log_until_stopped(spark, tmp_path):
    tables = {"run_records": f"{tmp_path}/run_log/*"}
    workspace = Workspace(
        spark,
        Config("", str(tmp_path), tables, trigger_interval="200 milliseconds"),
        "stream_lead_runs",
    )
    lead_runs_table = workspace.keyed_table("lead_runs", ["experiment"])

    def wait_for_batch(tag):
        deadline = time.monotonic() + 120
        while not lead_runs_table.latest(tag):
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.1)

    log_runs(workspace.run_log(), "e", {1: ({}, {"test_auc": 0.7})})
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            monitoring.stream_lead_runs, spark, workspace.config
        )
        try:
            wait_for_batch("batch-0")
            log_runs(workspace.run_log(), "e", {2: ({}, {"test_auc": 0.8})})
            wait_for_batch("batch-1")
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert stream_future.result().collect() == [("e", 2, 2, 2, 0.8)]
