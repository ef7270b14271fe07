"""DuckDB reference queries that tests use to verify the final results of the monitoring streams."""

from riskloom.plans.evaluation_sql import decisions
from riskloom.plans.experiments_sql import BEST_RUNS, RUNS
from riskloom.plans.features_sql import UPSERT_CARD_FEATURES, nan_to_null_sql
from riskloom.plans.inference_sql import predicted
from riskloom.plans.requests_sql import VALIDATED_REQUESTS

STREAM_CARD_DELINQUENCY = f"""
SELECT sk_id_curr, statements, utilization, max_dpd_ind, max_dpd_l6m_ind, max_dpd_l1m_ind
FROM ({UPSERT_CARD_FEATURES})"""

STREAM_REQUEST_SUMMARY = f"""
WITH requests AS (
    SELECT * REPLACE (ln(if(amt_goods_price > 0, amt_goods_price, NULL)) AS amt_goods_price) FROM {VALIDATED_REQUESTS})
SELECT received_day, count(*) AS requests, count(*) FILTER (status = 'ok') AS scored,
       count(*) FILTER (status = 'no_payload') AS no_payload,
       count(*) FILTER (status = 'missing_features') AS missing_features,
       count(*) FILTER (status = 'inference_failed') AS inference_failed,
       count(*) FILTER (status = 'ok' AND prediction = 1) AS predicted_positive,
       avg(prediction) FILTER (status = 'ok') AS positive_rate,
       avg(probability) FILTER (status = 'ok') AS mean_probability
FROM ({predicted("requests")})
JOIN (SELECT DISTINCT request_id, received_at::DATE AS received_day FROM score_requests) USING (request_id)
GROUP BY received_day"""

STREAM_CLASSIFICATION_METRICS = f"""
SELECT run_id, dataset, arrived - tp - fp - fn - tn AS skipped, tp, fp, fn, tn, accuracy, precision, recall, f1
FROM {decisions(nan_to_null_sql("model_scores"), "run_id, dataset", "0.42")}
JOIN (SELECT run_id, dataset, count(*) AS arrived FROM model_scores GROUP BY run_id, dataset) USING (run_id, dataset)"""

STREAM_LEAD_RUNS = f"""
SELECT experiment, count(*) AS runs, count(test_auc) AS evaluated_runs, lead_run_id, lead_test_auc
FROM {RUNS} LEFT JOIN {BEST_RUNS} USING (experiment) GROUP BY experiment, lead_run_id, lead_test_auc"""
