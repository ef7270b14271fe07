"""DuckDB reference queries that tests use to verify the final results of the scoring streams."""

from riskloom.operators.cards import CARD_FEATURES
from riskloom.plans.inference_sql import BATCH_INFERENCE, BATCH_INFERENCE_FROM_CSV
from riskloom.plans.ingestion_sql import FILES

STREAM_NEW_APPLICATIONS = f"""
SELECT sk_id_curr, {", ".join(CARD_FEATURES)}, prediction, probability FROM ({BATCH_INFERENCE})"""

STREAM_CSV_INFERENCE = f"""
SELECT file_id, missing_columns = [] AS accepted, count(line_no) AS records,
       count(*) FILTER (prediction = 1) AS predicted_positive, avg(prediction) AS positive_rate,
       avg(probability) AS mean_probability
FROM {FILES} LEFT JOIN ({BATCH_INFERENCE_FROM_CSV}) USING (file_id)
WHERE dataset = 'application' GROUP BY file_id, missing_columns"""
