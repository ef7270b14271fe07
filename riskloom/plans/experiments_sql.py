"""DuckDB SQL reference implementations of the run and trial jobs, used by tests to verify their results."""

from riskloom.plans.evaluation_sql import (
    VALID_SCORES,
    areas,
    best_thresholds_sql,
    decisions,
)

_METRICS = (
    "test_auc",
    "train_auc",
    "test_f1",
    "test_precision",
    "test_recall",
    "test_accuracy",
    "cv_roc_auc_mean",
)

RUNS = f"""(
    SELECT experiment, run_id, {", ".join(f"max(metric_value) FILTER (entry_name = '{m}') AS {m}" for m in _METRICS)}
    FROM (SELECT DISTINCT experiment, run_id FROM run_records) LEFT JOIN (
        SELECT * FROM run_records WHERE kind = 'metric' AND NOT isnan(metric_value)
        QUALIFY row_number() OVER (PARTITION BY experiment, run_id, entry_name
                                   ORDER BY logged_at DESC, metric_value DESC) = 1) USING (experiment, run_id)
    GROUP BY experiment, run_id)"""

BEST_RUNS = f"""(
    SELECT experiment, run_id AS lead_run_id, test_auc AS lead_test_auc FROM {RUNS} WHERE test_auc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY test_auc DESC, run_id) = 1)"""

LOG_RUN_METRICS = f"""
WITH scores AS (SELECT * FROM {VALID_SCORES} WHERE dataset IN ('train', 'test')),
metrics AS (
    SELECT run_id, dataset || '_' || unnest(['accuracy', 'precision', 'recall', 'f1', 'auc']) AS entry_name,
           unnest([accuracy, precision, recall, f1, roc_auc]) AS metric_value
    FROM {decisions("scores", "run_id, dataset", "0.5")}
    JOIN {areas("scores", "run_id, dataset")} USING (run_id, dataset)
    UNION ALL
    SELECT run_id, 'optimal_threshold', threshold FROM {best_thresholds_sql("scores", "run_id, dataset")} WHERE dataset = 'test')
SELECT run_id, (SELECT min(experiment) FROM run_records WHERE run_id = metrics.run_id) AS experiment,
       entry_name, metric_value
FROM metrics"""

RUN_LEADERBOARD = f"""
SELECT experiment, run_id, test_auc, train_auc, train_auc - test_auc AS auc_gap, {", ".join(_METRICS[2:])},
       if(test_auc IS NULL, NULL, rank() OVER (PARTITION BY experiment ORDER BY test_auc DESC NULLS LAST))::INT
           AS auc_rank
FROM {RUNS}"""

COMPARE_RUNS_WITH_LEAD = f"""
WITH params AS (
    SELECT experiment, run_id, entry_name AS param_name, text_value FROM run_records
    WHERE kind = 'param' AND text_value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY experiment, run_id, entry_name
                               ORDER BY logged_at DESC, text_value DESC) = 1)
SELECT experiment, run_id, param_name, run_value, lead_value, lead_run_id, lead_test_auc - test_auc AS auc_behind
FROM {RUNS} JOIN {BEST_RUNS} USING (experiment)
JOIN (SELECT DISTINCT experiment, param_name FROM params) USING (experiment)
LEFT JOIN params AS own(experiment, run_id, param_name, run_value) USING (experiment, run_id, param_name)
LEFT JOIN params AS led(experiment, lead_run_id, param_name, lead_value) USING (experiment, lead_run_id, param_name)
WHERE run_value IS DISTINCT FROM lead_value"""

FEATURE_EFFECT_ACROSS_RUNS = f"""
WITH runs AS (SELECT experiment, run_id, test_auc FROM {RUNS} WHERE test_auc IS NOT NULL),
uses AS (
    SELECT DISTINCT experiment, run_id, trim(piece, ' ') AS feature, true AS used
    FROM (SELECT experiment, run_id, unnest(string_split(text_value, ',')) AS piece
          FROM run_records JOIN runs USING (experiment, run_id)
          WHERE kind = 'param'
            AND entry_name IN ('numeric_features', 'categorical_features', 'ordinal_features', 'flag_features'))
    WHERE feature != '')
SELECT experiment, feature, count(used) AS runs_with, avg(test_auc) FILTER (used) AS mean_auc_with,
       max(test_auc) FILTER (used) AS best_auc_with, count(*) - count(used) AS runs_without,
       avg(test_auc) FILTER (used IS NULL) AS mean_auc_without
FROM runs JOIN (SELECT DISTINCT experiment, feature FROM uses) USING (experiment)
LEFT JOIN uses USING (experiment, run_id, feature) GROUP BY experiment, feature"""


def _fold_statistics_sql(field: str, suffix: str) -> str:
    values = f"list_transform(folds, lambda fold: if(isnan(fold.{field}), NULL, fold.{field}))"
    complete_values = f"if(list_count({values}) = len(folds), {values}, NULL)"
    return f"round(list_avg({complete_values}), 9) AS mean_{suffix}, round(list_stddev_pop({complete_values}), 9) AS std_{suffix}"


_TRIALS = f"""(
    SELECT *, (rank() OVER (PARTITION BY search_id ORDER BY mean_test_score DESC NULLS LAST))::INT AS rank_test_score,
           (row_number() OVER (PARTITION BY search_id ORDER BY mean_test_score DESC NULLS LAST, trial_id))::INT
               AS position
    FROM (SELECT *, {_fold_statistics_sql("test_score", "test_score")}, {_fold_statistics_sql("train_score", "train_score")},
                 {_fold_statistics_sql("fit_seconds", "fit_time")}, {_fold_statistics_sql("score_seconds", "score_time")}
          FROM search_trials))"""

_TRIAL_PARAMS = f"""(
    SELECT *, replace(param.name, 'classifier__', '') AS param_name, coalesce(param.setting, 'None') AS setting
    FROM (SELECT *, unnest(params) AS param FROM {_TRIALS}))"""

TRIAL_RESULTS = f"SELECT * EXCLUDE (model_type, params, folds, position) FROM {_TRIALS}"

TOP_TRIALS = f"""
SELECT search_id, position, trial_id, rank_test_score, mean_test_score, std_test_score
FROM {_TRIALS} WHERE position <= 10 AND mean_test_score IS NOT NULL"""

BEST_PARAMETERS = f"""
SELECT search_id, param_name, setting, trial_id, model_type, mean_test_score AS best_score
FROM {_TRIAL_PARAMS} WHERE position = 1 AND mean_test_score IS NOT NULL"""

PARAMETER_EFFECTS = f"""
SELECT model_type, param_name, setting, count(*) AS trials, count(*) - count(mean_test_score) AS failed_trials,
       avg(mean_test_score) AS mean_score, max(mean_test_score) AS best_score,
       list_avg([fold.fit_seconds FOR fold IN flatten(list(folds)) IF NOT isnan(fold.fit_seconds)]) AS mean_fit_seconds
FROM {_TRIAL_PARAMS} GROUP BY model_type, param_name, setting"""
