"""Tests for the reports on small datasets with hand-computed expected results."""

import math
from collections import Counter

import pytest

from riskloom.plans import (
    evaluation,
    experiments,
    features,
    inference,
    ingestion,
    profiling,
)
from riskloom.sources.schemas import APPLICATION_SCHEMA, MODEL_INPUTS
from tests.helpers import assert_same_rows, rows_of, write_table

NAN = math.nan
# Three positives and four negatives with one cross-class tie, plus two ignored rows (null label, NaN score).
LABEL_SCORE_PAIRS = [
    (1, 0.9),
    (1, 0.8),
    (0, 0.5),
    (1, 0.42),
    (0, 0.42),
    (0, 0.2),
    (0, 0.1),
    (None, 0.7),
    (1, NAN),
]


def assert_rows_equal(df, *expected):
    assert_same_rows(
        rows_of(df), [dict(zip(df.columns, row, strict=True)) for row in expected]
    )


def scores(pairs, dataset="test", **extra_columns) -> list[dict]:
    rows = [
        {"sk_id_curr": key, "label": label, "score": score}
        for key, (label, score) in enumerate(pairs)
    ]
    return [row | {"run_id": 1, "dataset": dataset, **extra_columns} for row in rows]


def make_trial_row(trial_id, test_scores, setting="3", seconds=1.0) -> dict:
    folds = [{"test_score": score, "fit_seconds": seconds} for score in test_scores]
    params = [{"name": "classifier__max_depth", "setting": setting}]
    return {
        "trial_id": trial_id,
        "search_id": 1,
        "model_type": "random_forest",
        "params": params,
        "folds": folds,
    }


@pytest.fixture
def ranked(tmp_path) -> str:
    return write_table(
        tmp_path,
        "model_scores",
        scores(LABEL_SCORE_PAIRS) + scores([(0, 0.3), (0, 0.15)], "train"),
    )


@pytest.fixture
def modelled(tmp_path) -> str:
    """Write two saved models and the applications to score.

    Model 1 always predicts 1/2. Model 2 predicts 1/2 with its first 50 trees; with the last tree added, it predicts
    3/4 for a low external score (ext_source_3) and 1/4 otherwise.
    """
    inputs = [
        {"name": name, "median": 0.0, "mean": 0.0, "scale": 1.0}
        for name in MODEL_INPUTS
    ]
    zero_tree = [{"leaf_value": 0.0, "cover": 2}]
    stump = [
        {"input_no": 6, "threshold": 0.5, "left_node": 1, "right_node": 2, "cover": 2}
    ]
    stump += [{"leaf_value": sign * math.log(3), "cover": 1} for sign in (1, -1)]
    models = [
        {"model_id": 1, "trees": [zero_tree]},
        {"model_id": 2, "trees": [zero_tree] * 50 + [stump]},
    ]
    write_table(
        tmp_path,
        "saved_models",
        [model | {"base_margin": 0.0, "inputs": inputs} for model in models],
    )
    samples = [(1, 0.1), (1, None), (0, 0.5), (0, 0.9), (1, 0.9)]
    rows = [
        {"sk_id_curr": key, "target": label, "ext_source_3": value}
        for key, (label, value) in enumerate(samples)
    ]
    write_table(tmp_path, "new_applications", rows)
    return write_table(tmp_path, "applications", rows)


@pytest.fixture
def applicants(tmp_path) -> str:
    columns = "target", "name_education_type", "amt_credit", "days_employed"
    values = [
        (1, None, 5.0, -365.0),
        (0, "missing", 5.0, -1825.0),
        (0, "", 9.0, None),
        (0, "", NAN, -400.0),
    ]
    write_table(
        tmp_path,
        "applications",
        [dict(zip(columns, row), sk_id_curr=key) for key, row in enumerate(values)],
    )
    write_table(tmp_path, "new_applications", [])
    return write_table(
        tmp_path,
        "card_balances",
        [{"sk_id_curr": 0, "sk_dpd": 2.0}, {"sk_id_curr": 1, "sk_dpd": NAN}],
    )


@pytest.fixture
def logged(tmp_path) -> str:
    """Write a run log where run 1's AUC is corrected from 0.9 to 0.6, runs 2 and 3 tie at 0.8, and run 4 has no AUC."""
    auc_entries = [(1, 0.9, 1), (1, 0.6, 2), (1, NAN, 3), (2, 0.8, 1), (3, 0.8, 1)]
    rows = [
        {"run_id": run_id, "metric_value": auc, "logged_at": logged_at}
        for run_id, auc, logged_at in auc_entries
    ]
    rows = [row | {"kind": "metric", "entry_name": "test_auc"} for row in rows]
    params = [
        (1, "numeric_features", "A, B,,A"),
        (2, "numeric_features", "A"),
        (3, "numeric_features", "A"),
    ]
    params += [(3, "max_depth", "5"), (4, "flag_features", "C")]
    rows += [
        dict(
            zip(("run_id", "entry_name", "text_value"), param),
            kind="param",
            logged_at=1,
        )
        for param in params
    ]
    return write_table(
        tmp_path, "run_records", [row | {"experiment": "e"} for row in rows]
    )


def test_roc_curve_drops_redundant_intermediate_points(spark, ranked):
    assert_rows_equal(
        evaluation.roc_curve(spark, ranked).drop("run_id"),
        ("test", 0, None, 0, 0, 0.0, 0.0),
        ("test", 1, 0.9, 0, 1, 0.0, 1 / 3),
        ("test", 2, 0.8, 0, 2, 0.0, 2 / 3),
        ("test", 3, 0.5, 1, 2, 1 / 4, 2 / 3),
        ("test", 4, 0.42, 2, 3, 2 / 4, 1.0),
        ("test", 5, 0.1, 4, 3, 1.0, 1.0),
        ("train", 0, None, 0, 0, 0.0, None),
        ("train", 1, 0.3, 1, 0, 0.5, None),
        ("train", 2, 0.15, 2, 0, 1.0, None),
    )


def test_precision_recall_table_keeps_every_distinct_score(spark, ranked):
    assert_rows_equal(
        evaluation.precision_recall_table(spark, ranked).drop("run_id"),
        ("test", 0, None, 1.0, 0.0, 0.0),
        ("test", 1, 0.9, 1.0, 1 / 3, 1 / 2),
        ("test", 2, 0.8, 1.0, 2 / 3, 4 / 5),
        ("test", 3, 0.5, 2 / 3, 2 / 3, 2 / 3),
        ("test", 4, 0.42, 3 / 5, 1.0, 3 / 4),
        ("test", 5, 0.2, 3 / 6, 1.0, 2 / 3),
        ("test", 6, 0.1, 3 / 7, 1.0, 3 / 5),
        ("train", 0, None, 1.0, 0.0, 0.0),
        ("train", 1, 0.3, 0.0, 1.0, 0.0),
        ("train", 2, 0.15, 0.0, 1.0, 0.0),
    )


def test_classification_metrics_count_score_at_threshold_as_positive(spark, ranked):
    assert_rows_equal(
        evaluation.classification_metrics(spark, ranked).drop("run_id"),
        ("test", 0.5, 2, 1, 1, 3, 5 / 7, 2 / 3, 2 / 3, 2 / 3),
        ("test", 0.42, 3, 2, 0, 2, 5 / 7, 3 / 5, 1.0, 3 / 4),
        ("train", 0.5, 0, 0, 0, 2, 1.0, 0.0, 0.0, 0.0),
        ("train", 0.42, 0, 0, 0, 2, 1.0, 0.0, 0.0, 0.0),
    )


def test_threshold_rules_are_evaluated_on_test_set(spark, ranked):
    assert_rows_equal(
        evaluation.compare_threshold_rules(spark, ranked).drop("run_id"),
        ("default", 0.5, 3, 2 / 3, 2 / 3, 2 / 3),
        ("configured", 0.42, 5, 3 / 5, 1.0, 3 / 4),
        ("train_best", 0.15, 6, 1 / 2, 1.0, 2 / 3),
        ("test_best", 0.8, 2, 1.0, 2 / 3, 4 / 5),
    )


def test_fold_summary_excludes_fold_only_for_undefined_metrics(spark, tmp_path):
    rows = scores([(1, 0.9), (0, 0.1)], "cv_test", fold=0) + scores(
        [(0, 0.6), (0, 0.1)], "cv_test", fold=1
    )
    assert_rows_equal(
        evaluation.cv_fold_summary(
            spark, write_table(tmp_path, "model_scores", rows)
        ).drop("run_id", "dataset"),
        ("roc_auc", 1, 1.0, 0.0),
        ("accuracy", 2, 0.75, 0.25),
        *((metric, 2, 0.5, 0.5) for metric in ("precision", "recall", "f1")),
    )


def test_segment_metrics_include_only_matched_test_rows(spark, ranked, applicants):
    assert_rows_equal(
        evaluation.metrics_by_segment(spark, applicants).drop("run_id"),
        ("name_education_type", "missing", 2, 2, None, 1.0, 1.0),
        ("name_education_type", "", 2, 1, 0.0, 0.5, 1.0),
        ("employment_bkt", "0-5 years", 2, 2, None, 1.0, 1.0),
        ("employment_bkt", "5-10 years", 1, 1, None, 1.0, 1.0),
        ("employment_bkt", "Unknown", 1, 0, None, 0.0, 0.0),
    )


def test_saved_models_are_ranked_by_auc(spark, modelled):
    assert_rows_equal(
        evaluation.evaluate_saved_models(spark, modelled),
        (1, 5, 1 / 2, 3 / 5, 0.5, 3 / 4, 5, 3 / 5, 1.0, 0.5, 2),
        (
            2,
            5,
            3.5 / 6,
            2 / 3 * 2 / 3 + 1 / 3 * 3 / 5,
            0.25,
            3 / 4,
            3,
            2 / 3,
            2 / 3,
            0.55,
            1,
        ),
    )


def test_tree_count_sweep_truncates_models_at_grid_values(spark, modelled):
    sweep_df = evaluation.tree_count_sweep(spark, modelled)
    assert_rows_equal(
        sweep_df,
        (1, 1, 1 / 2, 5, 3 / 4),
        (2, 50, 1 / 2, 5, 3 / 4),
        (2, 51, 3.5 / 6, 3, 2 / 3),
    )


def test_prediction_summary(spark, modelled):
    assert_rows_equal(inference.prediction_summary(spark, modelled), (5, 3, 0.6, 0.55))


def test_runs_are_compared_with_best_run_breaking_ties_by_lowest_id(spark, logged):
    assert_rows_equal(
        experiments.compare_runs_with_lead(spark, logged).drop("experiment"),
        (1, "numeric_features", "A, B,,A", "A", 2, 0.2),
        (3, "max_depth", "5", None, 2, 0.0),
        (4, "numeric_features", None, "A", 2, None),
        (4, "flag_features", "C", None, 2, None),
    )


def test_feature_is_counted_once_per_run_with_auc(spark, logged):
    effects_df = experiments.feature_effect_across_runs(spark, logged).drop(
        "experiment"
    )
    assert_rows_equal(
        effects_df, ("A", 3, 2.2 / 3, 0.8, 0, None), ("B", 1, 0.6, 0.6, 2, 0.8)
    )


def test_top_trials_share_rank_on_ties_and_are_limited_to_ten(spark, tmp_path):
    trials = [
        make_trial_row(1, [0.9, None]),
        make_trial_row(2, [0.7, 0.9]),
        make_trial_row(3, [0.8]),
    ] + [make_trial_row(i, [0.5]) for i in range(4, 14)]
    assert_rows_equal(
        experiments.top_trials(
            spark, write_table(tmp_path, "search_trials", trials)
        ).drop("search_id"),
        (1, 2, 1, 0.8, 0.1),
        (2, 3, 1, 0.8, 0.0),
        *((trial_id - 1, trial_id, 3, 0.5, 0.0) for trial_id in range(4, 12)),
    )


def test_failed_trials_count_towards_fit_time_but_not_score(spark, tmp_path):
    trials = [
        make_trial_row(1, [0.6, 0.8]),
        make_trial_row(2, [0.9]),
        make_trial_row(3, [NAN], seconds=5.0),
        make_trial_row(4, [], setting=None),
    ]
    assert_rows_equal(
        experiments.parameter_effects(
            spark, write_table(tmp_path, "search_trials", trials)
        ).drop("model_type"),
        ("max_depth", "3", 3, 1, 0.8, 0.9, 2.0),
        ("max_depth", "None", 1, 1, None, None, None),
    )


def test_feature_separation_does_not_impute_values_or_invert_auc(spark, applicants):
    assert_rows_equal(
        profiling.feature_separation(spark, applicants).filter(
            "feature IN ('amt_credit', 'years_employed', 'mob')"
        ),
        ("amt_credit", 1, 2, 0.25),
        ("years_employed", 1, 2, 0.0),
        ("mob", 0, 0, None),
    )


def test_default_rates_group_nulls_with_literal_missing_category(spark, applicants):
    assert_rows_equal(
        profiling.default_rate_by_segment(spark, applicants).filter(
            "feature IN ('name_education_type', 'max_dpd_ind')"
        ),
        ("name_education_type", "missing", 2, 1, 0.5),
        ("name_education_type", "", 2, 0, 0.0),
        ("max_dpd_ind", "1", 1, 1, 1.0),
        ("max_dpd_ind", "0", 1, 0, 0.0),
        ("max_dpd_ind", "missing", 2, 0, 0.0),
    )


def test_only_null_and_nan_count_as_missing(spark, applicants):
    assert_rows_equal(
        profiling.missing_value_profile(spark, applicants).filter(
            "column_name IN ('name_education_type', 'sk_dpd')"
        ),
        ("applications", "name_education_type", 4, 1, 0.25),
        ("new_applications", "name_education_type", 0, 0, None),
        ("card_balances", "sk_dpd", 2, 1, 0.5),
    )


def test_statement_indicators(spark, tmp_path):
    amount_columns = (
        "amt_balance",
        "amt_credit_limit_actual",
        "amt_receivable_principal",
    )
    columns = (
        *amount_columns,
        "amt_inst_min_regularity",
        "amt_payment_total_current",
        "sk_dpd",
    )
    values = [
        (50, 200, 40, 5, 5, 1),
        (0, 0, 3, 5, 6, 0),
        (50, NAN, None, 0, 0, NAN),
        (50, 25, 50, 5, 50, None),
    ]
    rows = [
        dict(zip(columns, row), sk_id_prev=card_id)
        for card_id, row in enumerate(values)
    ]
    indicators_df = features.card_statement_indicators(
        spark, write_table(tmp_path, "card_balances", rows)
    )
    assert_rows_equal(
        indicators_df.drop("sk_id_curr", "months_balance"),
        (0, 0.25, 0.8, 1, 1, 1),
        (1, None, None, 0, 0, 0),
        (2, None, None, 0, 0, 0),
        (3, 2.0, 1.0, 0, 1, 0),
    )


def test_application_csv_line_numbers_count_blank_and_rejected_lines(spark, tmp_path):
    columns = ["amt_credit", "sk_id_curr", "occupation_type"]
    header = ",".join(
        columns
        + [name for name in APPLICATION_SCHEMA if name not in (*columns, "target")]
    ).upper()
    # Synthetic CSV lines, some intentionally malformed.
    lines = [
        header,
        ' 1e2 ,7,"Cook, ""head"""',
        "",
        "5,7.0,Cook",
        "junk,+8,N/A",
        "junk,+8,N/A",
    ]
    csv_file = {"file_id": 1, "dataset": "application", "content": "\r\n".join(lines)}
    ingested_df = ingestion.ingest_application_csv(
        spark, write_table(tmp_path, "csv_files", [csv_file])
    )
    assert Counter(
        map(tuple, ingested_df.select("line_no", *columns, "target").collect())
    ) == {
        (2, 100.0, 7, 'Cook, "head"', None): 1,
        (5, None, 8, None, None): 1,
        (6, None, 8, None, None): 1,
    }
