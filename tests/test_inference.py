"""Tests for batch inference outputs, reruns and missing-model errors."""

import logging

import pytest

from riskloom.config import Config, FeatureGroups
from riskloom.plans import evaluation, evaluation_sql, inference, inference_sql
from riskloom.sources.models import NoModelError
from riskloom.streaming import scoring
from riskloom.workspace import Workspace
from tests.helpers import (
    assert_same_rows,
    read_csv_rows,
    read_rows,
    rows_of,
    run_sql,
    write_table,
)


def test_rerun_overwrites_csv_and_strings_round_trip(spark, odd_data, tmp_path, caplog):
    inference.batch_inference(spark, Config(odd_data, str(tmp_path)))
    config = Config(odd_data, str(tmp_path), threshold=0.0)
    with caplog.at_level(logging.INFO, "riskloom"):
        predictions = rows_of(inference.batch_inference(spark, config))
    csv_rows = read_csv_rows(
        Workspace(spark, config, "batch_inference")
        .snapshot("predictions_csv")
        .latest()
        .path
    )
    assert list(csv_rows[0]) == list(predictions[0]) and {
        row["prediction"] for row in csv_rows
    } == {"1"}
    pairs = [
        sorted((r["occupation_type"], float(r["probability"])) for r in rows)
        for rows in (csv_rows, predictions)
    ]
    assert pairs[0] == pairs[1]
    assert (
        f"'records': {len(csv_rows)}, 'predicted_positive': {len(csv_rows)}, 'positive_rate': 1.0"
        in caplog.text
    )


def test_predictions_include_actual_label_for_labelled_applicants(spark, small_data):
    config = Config(
        small_data, tables={"new_applications": f"{small_data}/applications.parquet"}
    )
    labels = dict(
        inference.batch_inference(spark, config)
        .select("sk_id_curr", "actual")
        .collect()
    )
    assert labels == {
        row["sk_id_curr"]: row["target"]
        for row in read_rows(small_data, "applications")
    }


@pytest.mark.parametrize(
    "job",
    [
        inference.batch_inference,
        inference.batch_inference_from_csv,
        inference.served_model_inputs,
        scoring.score_request_stream,
        scoring.stream_new_applications,
    ],
)
def test_scoring_without_model_raises_no_model_error(spark, small_data, tmp_path, job):
    write_table(tmp_path, "saved_models", [])
    for name in ("saved_models.parquet", "nowhere"):
        with pytest.raises(NoModelError):
            job(
                spark, Config(small_data, tables={"saved_models": str(tmp_path / name)})
            )
    with pytest.raises(NoModelError):
        job(spark, Config(small_data, model_dir=str(tmp_path / "nowhere")))


def test_rescoring_upserts_one_row_per_applicant_after_each_model_change(
    spark, odd_data, tmp_path
):
    config = Config(
        write_table(tmp_path, "applications", read_rows(odd_data, "applications")),
        str(tmp_path / "out"),
    )
    table = Workspace(spark, config, "rescore_after_model_change").keyed_table(
        "predictions", ["sk_id_curr"]
    )
    for model in sorted(
        read_rows(odd_data, "saved_models"), key=lambda model: model["model_id"]
    ):
        write_table(tmp_path, "saved_models", [model], part=model["model_id"])
        expected = run_sql(
            tmp_path, inference_sql.RESCORE_AFTER_MODEL_CHANGE
        ).to_pylist()
        for _ in range(2):
            assert_same_rows(
                rows_of(inference.rescore_after_model_change(spark, config)), expected
            )
        assert_same_rows(rows_of(table.read()), expected)


def test_backtest_evaluates_all_saved_models_across_multiple_scans(
    spark, odd_data, monkeypatch
):
    monkeypatch.setattr(evaluation, "MODELS_PER_SCAN", 2)
    expected = run_sql(odd_data, evaluation_sql.EVALUATE_SAVED_MODELS).to_pylist()
    assert_same_rows(
        rows_of(evaluation.evaluate_saved_models(spark, odd_data)), expected
    )


def test_served_inputs_come_from_latest_model_regardless_of_feature_config(
    spark, odd_data
):
    model = max(
        read_rows(odd_data, "saved_models"), key=lambda model: model["model_id"]
    )
    actual = inference.served_model_inputs(
        spark, Config(odd_data, features=FeatureGroups(["mob"]))
    ).collect()
    inputs = [
        (i, stats["name"].upper(), "numeric", stats["median"])
        for i, stats in enumerate(model["inputs"])
    ]
    assert actual == [(model["model_id"], *fields, 0.42) for fields in inputs]
