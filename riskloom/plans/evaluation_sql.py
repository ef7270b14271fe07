"""DuckDB SQL reference implementations of the exact evaluation jobs, used by tests to verify their results."""

from riskloom.plans.features_sql import application_features_sql
from riskloom.plans.inference_sql import scored

VALID_SCORES = (
    "(SELECT * FROM model_scores WHERE label IS NOT NULL AND NOT isnan(score))"
)


def decisions(scores: str, keys: str, threshold: str) -> str:
    return f"""(
    SELECT {keys}, tp, fp, fn, tn,
           coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
           coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
           coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
    FROM (SELECT {keys},
                 count(*) FILTER (label = 1 AND score >= {threshold}) AS tp,
                 count(*) FILTER (label = 0 AND score >= {threshold}) AS fp,
                 count(*) FILTER (label = 1 AND score < {threshold}) AS fn,
                 count(*) FILTER (label = 0 AND score < {threshold}) AS tn
          FROM {scores} GROUP BY {keys}))"""


def areas(scores: str, keys: str) -> str:
    """Build SQL that computes ROC AUC with the rank-sum formula, giving tied scores their mean rank."""
    return f"""(
    SELECT {keys}, count(score) FILTER (label = 1) AS positives, count(score) FILTER (label = 0) AS negatives,
           (sum(mean_rank) FILTER (label = 1 AND score IS NOT NULL) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS roc_auc
    FROM (SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY score NULLS LAST)
                    + (count(*) OVER (PARTITION BY {keys}, score) - 1) / 2 AS mean_rank
          FROM {scores})
    GROUP BY {keys})"""


def _threshold_metrics_sql(scores: str, keys: str) -> str:
    return f"""(
    SELECT *, tp / (tp + fp) AS precision, coalesce(tp / nullif(positives, 0), 1) AS recall,
           2 * tp / (2 * tp + fp + positives - tp) AS f1
    FROM (SELECT DISTINCT {keys}, score AS threshold, dense_rank() OVER downwards AS point_no,
                 count(*) FILTER (label = 1) OVER downwards AS tp,
                 count(*) FILTER (label = 0) OVER downwards AS fp,
                 count(*) FILTER (label = 1) OVER (PARTITION BY {keys}) AS positives,
                 count(*) FILTER (label = 0) OVER (PARTITION BY {keys}) AS negatives
          FROM {scores} WINDOW downwards AS (PARTITION BY {keys} ORDER BY score DESC)))"""


def best_thresholds_sql(scores: str, keys: str) -> str:
    return f"""(
    SELECT {keys}, threshold, f1, precision, recall FROM {_threshold_metrics_sql(scores, keys)}
    QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY f1 DESC, threshold) = 1)"""


def _average_precision_sql(scores: str, keys: str) -> str:
    return f"""(
    SELECT {keys}, sum(gain * precision) AS average_precision, max(positives / (positives + negatives)) AS default_rate
    FROM (SELECT *, recall - lag(recall, 1, 0) OVER (PARTITION BY {keys} ORDER BY point_no) AS gain
          FROM {_threshold_metrics_sql(scores, keys)})
    GROUP BY {keys})"""


_GROUP_KEYS = "run_id, dataset"

CLASSIFICATION_METRICS = f"""
WITH scores AS (SELECT *, unnest([0.5, 0.42])::DOUBLE AS threshold FROM {VALID_SCORES})
SELECT * FROM {decisions("scores", "run_id, dataset, threshold", "threshold")}"""

ROC_AUC = f"SELECT * FROM {areas(VALID_SCORES, _GROUP_KEYS)}"

ROC_CURVE = f"""
WITH kept AS (
    SELECT * FROM {_threshold_metrics_sql(VALID_SCORES, _GROUP_KEYS)}
    WINDOW curve AS (PARTITION BY run_id, dataset ORDER BY point_no)
    QUALIFY coalesce(lag(fp) OVER curve + lead(fp) OVER curve != 2 * fp
                     OR lag(tp) OVER curve + lead(tp) OVER curve != 2 * tp, true)),
points AS (
    SELECT run_id, dataset, row_number() OVER (PARTITION BY run_id, dataset ORDER BY threshold DESC) AS point_no,
           threshold, fp, tp, negatives, positives
    FROM kept
    UNION ALL SELECT DISTINCT run_id, dataset, 0, NULL, 0, 0, negatives, positives FROM kept)
SELECT * EXCLUDE (negatives, positives), fp / nullif(negatives, 0) AS fpr, tp / nullif(positives, 0) AS tpr
FROM points"""

PRECISION_RECALL_TABLE = f"""
SELECT run_id, dataset, point_no, threshold, precision, recall,
       coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1
FROM {_threshold_metrics_sql(VALID_SCORES, _GROUP_KEYS)}
UNION ALL SELECT DISTINCT run_id, dataset, 0, NULL, 1, 0, 0 FROM {VALID_SCORES}"""

AVERAGE_PRECISION = f"SELECT * FROM {_average_precision_sql(VALID_SCORES, _GROUP_KEYS)}"

BEST_THRESHOLD = f"SELECT * FROM {best_thresholds_sql(VALID_SCORES, _GROUP_KEYS)}"

CV_FOLD_SUMMARY = f"""
WITH scores AS (SELECT * FROM {VALID_SCORES} WHERE dataset IN ('cv_train', 'cv_test') AND fold IS NOT NULL)
SELECT run_id, dataset, metric, count(value)::INT AS folds, avg(value) AS mean_score,
       round(stddev_pop(value), 9) AS std_score
FROM (SELECT run_id, dataset, unnest(['roc_auc', 'accuracy', 'precision', 'recall', 'f1']) AS metric,
             unnest([roc_auc, accuracy, precision, recall, f1]) AS value
      FROM {decisions("scores", "run_id, dataset, fold", "0.5")}
      JOIN {areas("scores", "run_id, dataset, fold")} USING (run_id, dataset, fold))
GROUP BY run_id, dataset, metric"""

COMPARE_THRESHOLD_RULES = f"""
WITH best AS {best_thresholds_sql(VALID_SCORES, _GROUP_KEYS)},
rules AS (
    SELECT run_id, unnest(['default', 'configured', 'train_best', 'test_best']) AS rule,
           unnest([0.5, 0.42, train.threshold, test.threshold]) AS threshold
    FROM best AS train JOIN best AS test USING (run_id) WHERE train.dataset = 'train' AND test.dataset = 'test'),
scores AS (SELECT * FROM {VALID_SCORES} JOIN rules USING (run_id) WHERE dataset = 'test')
SELECT run_id, rule, threshold, tp + fp AS predicted_positive, precision, recall, f1
FROM {decisions("scores", "run_id, rule, threshold", "threshold")}"""

METRICS_BY_SEGMENT = f"""
WITH scores AS (
    SELECT run_id, label, score, unnest(['name_education_type', 'employment_bkt']) AS feature,
           unnest([coalesce(name_education_type, 'missing'), employment_bkt]) AS category
    FROM {VALID_SCORES} JOIN {application_features_sql("applications")} USING (sk_id_curr) WHERE dataset = 'test')
SELECT run_id, feature, category, positives + negatives AS records, positives, roc_auc, precision, recall
FROM {areas("scores", "run_id, feature, category")}
JOIN {decisions("scores", "run_id, feature, category", "0.42")} USING (run_id, feature, category)"""

EVALUATE_SAVED_MODELS = f"""
WITH scores AS MATERIALIZED (
    SELECT model_id, target AS label, probability AS score FROM {scored(application_features_sql("applications"), "saved_models")})
SELECT model_id, records, roc_auc, average_precision, best.threshold AS best_threshold, best.f1 AS best_f1,
       tp + fp AS predicted_positive, configured.precision, configured.recall, mean_probability,
       (rank() OVER (ORDER BY roc_auc DESC))::INT AS auc_rank
FROM (SELECT model_id, count(*) AS records, avg(score) AS mean_probability FROM scores GROUP BY model_id)
JOIN {areas("scores", "model_id")} USING (model_id)
JOIN {_average_precision_sql("scores", "model_id")} USING (model_id)
JOIN {best_thresholds_sql("scores", "model_id")} AS best USING (model_id)
JOIN {decisions("scores", "model_id", "0.42")} AS configured USING (model_id)"""

_TREE_COUNTS = "list_append(list_filter([50, 100, 200, 300, 500], lambda n: n < len(trees)), len(trees))"

TREE_COUNT_SWEEP = f"""
WITH scores AS MATERIALIZED (
    SELECT model_id, tree_count, target AS label, probability AS score
    FROM {scored(application_features_sql("applications"), "saved_models", _TREE_COUNTS)})
SELECT model_id, tree_count, roc_auc, tp + fp AS predicted_positive, f1
FROM {areas("scores", "model_id, tree_count")}
JOIN {decisions("scores", "model_id, tree_count", "0.42")} USING (model_id, tree_count)"""
