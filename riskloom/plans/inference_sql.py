"""DuckDB reference queries for testing the batch scoring jobs. Trees are traversed node by node."""

from riskloom.operators.cards import CARD_FEATURES
from riskloom.plans.features_sql import (
    all_features,
    cardholder_features_sql,
    application_features_sql,
)
from riskloom.plans.ingestion_sql import INGEST_APPLICATION_CSV, INGEST_CARD_CSV
from riskloom.sources.schemas import MODEL_INPUTS

_CURRENT_MODEL = "(SELECT * FROM saved_models ORDER BY model_id DESC LIMIT 1)"


def scored(
    source: str, models: str = _CURRENT_MODEL, tree_counts: str = "[len(trees)]"
) -> str:
    """Build SQL that scores the cleaned inputs in ``source`` once per model and tree count.

    Adds the model_id, tree_count and probability columns.
    """
    return f"""(
    WITH RECURSIVE numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM {source}),
    nodes AS MATERIALIZED (
        SELECT model_id, tree_no, generate_subscripts(tree, 1) - 1 AS node_no, unnest(tree, recursive := true)
        FROM (SELECT model_id, generate_subscripts(trees, 1) AS tree_no, unnest(trees) AS tree FROM {models})),
    standardized AS MATERIALIZED (
        SELECT row_no, model_id, input_no, (coalesce(value, input.median) - input.mean) / input.scale AS value
        FROM (SELECT row_no, unnest(range(7)) AS input_no, unnest([{", ".join(MODEL_INPUTS)}]) AS value FROM numbered)
        JOIN (SELECT model_id, unnest(range(7)) AS input_no, unnest(inputs) AS input FROM {models}) USING (input_no)),
    visits AS (
        SELECT row_no, model_id, tree_no, node_no
        FROM (SELECT DISTINCT row_no, model_id FROM standardized) JOIN nodes USING (model_id) WHERE node_no = 0
        UNION ALL
        SELECT row_no, model_id, tree_no, if(value <= threshold, left_node, right_node)
        FROM visits JOIN nodes USING (model_id, tree_no, node_no) JOIN standardized USING (row_no, model_id, input_no)),
    probabilities AS (
        SELECT row_no, model_id, tree_count,
               1 / (1 + exp(-base_margin - sum(leaf_value ORDER BY tree_no))) AS probability
        FROM visits JOIN nodes USING (model_id, tree_no, node_no)
        JOIN (SELECT model_id, base_margin, unnest({tree_counts})::INT AS tree_count FROM {models}) USING (model_id)
        WHERE leaf_value IS NOT NULL AND tree_no <= tree_count GROUP BY row_no, model_id, tree_count, base_margin)
    SELECT * EXCLUDE (row_no) FROM numbered JOIN probabilities USING (row_no))"""


def predicted(source: str) -> str:
    return f"""
    SELECT * EXCLUDE (model_id, tree_count, probability), (probability >= 0.42)::INT AS prediction, probability
    FROM {scored(source)}"""


BATCH_INFERENCE = predicted(all_features("new_applications"))

PREDICTION_SUMMARY = f"""
SELECT count(*) AS records, count(*) FILTER (prediction = 1) AS predicted_positive, avg(prediction) AS positive_rate,
       avg(probability) AS mean_probability
FROM ({BATCH_INFERENCE})"""

BATCH_INFERENCE_FROM_CSV = f"""
SELECT file_id, line_no, sk_id_curr, {", ".join(CARD_FEATURES)}, prediction, probability, target AS actual
FROM ({predicted(all_features(f"({INGEST_APPLICATION_CSV})", cardholder_features_sql(f"({INGEST_CARD_CSV})")))})"""

RESCORE_AFTER_MODEL_CHANGE = f"""
SELECT sk_id_curr, model_id, lag(probability) OVER (PARTITION BY sk_id_curr ORDER BY model_id) AS previous_probability,
       probability, (probability >= 0.42)::INT AS prediction, target AS actual,
       CASE prediction - (previous_probability >= 0.42)::INT
            WHEN 1 THEN 'now_high' WHEN -1 THEN 'now_low' WHEN 0 THEN 'same' ELSE 'new' END AS decision_change
FROM {scored(application_features_sql("applications"), "(SELECT * FROM saved_models ORDER BY model_id DESC LIMIT 2)")}
QUALIFY model_id = max(model_id) OVER ()"""
