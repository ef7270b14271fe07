"""Tests for the outputs of the experiment run and trial jobs."""

from riskloom.config import Config
from riskloom.operators.learners import rules_of
from riskloom.plans import experiments
from riskloom.workspace import Workspace
from tests.helpers import (
    assert_same_rows,
    read_csv_rows,
    physical_plan,
    read_rows,
    rows_of,
    write_table,
)


def test_log_run_metrics_is_idempotent_and_preserves_existing_records(
    spark, odd_data, tmp_path
):
    scores = read_rows(odd_data, "model_scores")
    records_df = spark.read.parquet(f"{odd_data}/run_records.parquet")
    write_table(tmp_path, "model_scores", scores, part=0)
    config = Config(
        odd_data,
        str(tmp_path / "out"),
        {"model_scores": str(tmp_path / "model_scores.parquet")},
    )
    appended = rows_of(experiments.log_run_metrics(spark, config))
    assert_same_rows(rows_of(experiments.log_run_metrics(spark, config)), appended)

    write_table(
        tmp_path,
        "model_scores",
        [{"run_id": 999, "dataset": "train", "label": 1, "score": 0.5}],
        part=1,
    )
    assert [
        row["run_id"] for row in experiments.log_run_metrics(spark, config).collect()
    ] == [999] * 5
    log_df = Workspace(spark, config).run_log().read()
    added_df = log_df.exceptAll(records_df).filter(
        "kind = 'metric' AND logged_at IS NOT NULL"
    )
    assert log_df.count() - records_df.count() == added_df.count() == len(appended) + 5


def test_run_log_copies_new_source_records_incrementally(spark, odd_data, tmp_path):
    records = [
        row | {"metric_value": 0.5} for row in read_rows(odd_data, "run_records")
    ]
    config = Config(
        odd_data,
        str(tmp_path / "out"),
        {"run_records": str(tmp_path / "run_records.parquet")},
    )
    parts = [records, [records[0], records[0] | {"run_id": 999}]]
    for part, rows in enumerate(parts):
        write_table(tmp_path, "run_records", rows, part)
        for _ in range(2):
            experiments.log_run_metrics(spark, config)
    assert_same_rows(
        rows_of(Workspace(spark, config).run_log().read("copied-*")),
        parts[0] + parts[1],
    )


def test_trials_csv_is_sorted_by_search_and_rank(spark, odd_data, tmp_path):
    config = Config(odd_data, str(tmp_path))
    ranks = (
        experiments.trial_results(spark, config)
        .select("search_id", "rank_test_score")
        .collect()
    )
    csv_rows = read_csv_rows(
        Workspace(spark, config, "trial_results").snapshot("trials_csv").latest().path
    )
    assert [
        (int(row["search_id"]), int(row["rank_test_score"])) for row in csv_rows
    ] == sorted(map(tuple, ranks))
    assert {"settings", "test_scores", "mean_fit_time"} < csv_rows[0].keys()


def test_top_trials_applies_partial_limit_before_shuffle(spark, small_data):
    assert "row_number(), 10, Partial" in physical_plan(
        experiments.top_trials(spark, small_data)
    )


def test_recommendations_load_as_training_config(spark, medium_data, tmp_path):
    config = Config(medium_data, str(tmp_path))
    best_params_df = experiments.best_parameters(spark, config)
    tree_counts = dict(
        best_params_df.filter("param_name = 'n_estimators'")
        .select("search_id", "setting")
        .collect()
    )
    for recommendation in (
        Workspace(spark, config, "best_parameters")
        .snapshot("recommendations")
        .read()
        .collect()
    ):
        (tmp_path / "config.yaml").write_text(recommendation["block"])
        learner = Config.load(tmp_path / "config.yaml", data_dir=medium_data).model
        assert learner.algorithm == recommendation["model_type"]
        assert rules_of(learner).trees == int(tree_counts[recommendation["search_id"]])
