"""Tests that each job with a SQL equivalent matches its DuckDB reference query in rows, columns and types."""

import re

import pytest

from riskloom.operators import lookup, order_statistics, ordered
from riskloom.plans import (
    evaluation,
    evaluation_sql,
    experiments,
    experiments_sql,
    features,
    features_sql,
    inference,
    inference_sql,
    ingestion,
    ingestion_sql,
    preprocessing,
    preprocessing_sql,
    profiling,
    profiling_sql,
    requests,
    requests_sql,
)
from riskloom.streaming import monitoring, monitoring_sql, scoring, scoring_sql
from tests.helpers import assert_same_rows, physical_plan, run_sql

SQL_BY_JOB = {
    evaluation.classification_metrics: evaluation_sql.CLASSIFICATION_METRICS,
    evaluation.roc_auc: evaluation_sql.ROC_AUC,
    evaluation.roc_curve: evaluation_sql.ROC_CURVE,
    evaluation.precision_recall_table: evaluation_sql.PRECISION_RECALL_TABLE,
    evaluation.average_precision: evaluation_sql.AVERAGE_PRECISION,
    evaluation.best_threshold: evaluation_sql.BEST_THRESHOLD,
    evaluation.cv_fold_summary: evaluation_sql.CV_FOLD_SUMMARY,
    evaluation.compare_threshold_rules: evaluation_sql.COMPARE_THRESHOLD_RULES,
    evaluation.metrics_by_segment: evaluation_sql.METRICS_BY_SEGMENT,
    evaluation.evaluate_saved_models: evaluation_sql.EVALUATE_SAVED_MODELS,
    evaluation.tree_count_sweep: evaluation_sql.TREE_COUNT_SWEEP,
    experiments.log_run_metrics: experiments_sql.LOG_RUN_METRICS,
    experiments.run_leaderboard: experiments_sql.RUN_LEADERBOARD,
    experiments.compare_runs_with_lead: experiments_sql.COMPARE_RUNS_WITH_LEAD,
    experiments.feature_effect_across_runs: experiments_sql.FEATURE_EFFECT_ACROSS_RUNS,
    experiments.trial_results: experiments_sql.TRIAL_RESULTS,
    experiments.top_trials: experiments_sql.TOP_TRIALS,
    experiments.best_parameters: experiments_sql.BEST_PARAMETERS,
    experiments.parameter_effects: experiments_sql.PARAMETER_EFFECTS,
    features.build_features: features_sql.BUILD_FEATURES,
    features.applicant_features: features_sql.APPLICANT_FEATURES,
    features.card_utilization: features_sql.CARD_UTILIZATION,
    features.card_months_on_book: features_sql.CARD_MONTHS_ON_BOOK,
    features.card_dpd_flags: features_sql.CARD_DPD_FLAGS,
    features.card_payment_behaviour: features_sql.CARD_PAYMENT_BEHAVIOUR,
    features.card_statement_indicators: features_sql.CARD_STATEMENT_INDICATORS,
    features.upsert_card_features: features_sql.UPSERT_CARD_FEATURES,
    inference.batch_inference: inference_sql.BATCH_INFERENCE,
    inference.prediction_summary: inference_sql.PREDICTION_SUMMARY,
    inference.batch_inference_from_csv: inference_sql.BATCH_INFERENCE_FROM_CSV,
    inference.rescore_after_model_change: inference_sql.RESCORE_AFTER_MODEL_CHANGE,
    ingestion.ingest_application_csv: ingestion_sql.INGEST_APPLICATION_CSV,
    ingestion.ingest_card_csv: ingestion_sql.INGEST_CARD_CSV,
    ingestion.audit_csv_files: ingestion_sql.AUDIT_CSV_FILES,
    preprocessing.fit_numeric_preprocessor: preprocessing_sql.FIT_NUMERIC_PREPROCESSOR,
    preprocessing.standardize_new_applications: preprocessing_sql.STANDARDIZE_NEW_APPLICATIONS,
    preprocessing.fit_category_vocabulary: preprocessing_sql.FIT_CATEGORY_VOCABULARY,
    preprocessing.one_hot_encode: preprocessing_sql.ONE_HOT_ENCODE,
    preprocessing.ordinal_encode: preprocessing_sql.ORDINAL_ENCODE,
    preprocessing.feature_matrix: preprocessing_sql.FEATURE_MATRIX,
    profiling.missing_value_profile: profiling_sql.MISSING_VALUE_PROFILE,
    profiling.default_rate_by_segment: profiling_sql.DEFAULT_RATE_BY_SEGMENT,
    profiling.feature_separation: profiling_sql.FEATURE_SEPARATION,
    requests.validate_requests: requests_sql.VALIDATE_REQUESTS,
    requests.request_key_usage: requests_sql.REQUEST_KEY_USAGE,
    monitoring.stream_card_delinquency: monitoring_sql.STREAM_CARD_DELINQUENCY,
    monitoring.stream_request_summary: monitoring_sql.STREAM_REQUEST_SUMMARY,
    monitoring.stream_classification_metrics: monitoring_sql.STREAM_CLASSIFICATION_METRICS,
    monitoring.stream_lead_runs: monitoring_sql.STREAM_LEAD_RUNS,
    scoring.stream_new_applications: scoring_sql.STREAM_NEW_APPLICATIONS,
    scoring.stream_csv_inference: scoring_sql.STREAM_CSV_INFERENCE,
}


def assert_matches_sql(spark, data_dir, job):
    result_df = job(spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(result_df)
    )
    actual = result_df.toArrow()
    expected = run_sql(data_dir, SQL_BY_JOB[job])
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    assert len(expected) > 0
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_matches_sql_on_supplied_tables(spark, medium_data, job):
    assert_matches_sql(spark, medium_data, job)


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_matches_sql_on_edge_cases_with_large_table_plans(
    spark, odd_data, monkeypatch, job
):
    monkeypatch.setattr(ordered, "ROWS_PER_RANGE", 10)
    monkeypatch.setattr(lookup, "ROWS_PER_PIECE", 3)
    monkeypatch.setattr(order_statistics, "FETCH_LIMIT", 2)
    assert_matches_sql(spark, odd_data, job)
