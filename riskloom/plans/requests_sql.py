"""DuckDB reference queries for testing the request validation jobs.

DuckDB accepts some non-standard JSON, such as NaN and trailing commas; other tests cover those cases.
"""

from riskloom.plans.ingestion_sql import parse_decimal_sql
from riskloom.sources.schemas import MODEL_INPUTS

_EXPECTED_KEYS = [name.upper() for name in MODEL_INPUTS]

_JSON_MEMBERS = """(
    SELECT request_id, member.key, member.type, member.value ->> '$' AS text
    FROM (SELECT DISTINCT request_id, if(json_type(try_cast(body AS JSON)) = 'OBJECT', body, '{}') AS body
          FROM score_requests),
         json_each(body) AS member
    QUALIFY row_number() OVER (PARTITION BY request_id, member.key ORDER BY member.id DESC) = 1)"""

VALIDATED_REQUESTS = f"""(
    SELECT request_id,
           CASE WHEN keys IS NULL THEN 'no_payload' WHEN NOT list_has_all(keys, {_EXPECTED_KEYS}) THEN 'missing_features'
                WHEN unreadable THEN 'inference_failed' ELSE 'ok' END AS status,
           list_filter({_EXPECTED_KEYS}, lambda name: NOT list_contains(keys, name)) AS missing_features,
           {", ".join(MODEL_INPUTS)}
    FROM (SELECT DISTINCT request_id FROM score_requests) LEFT JOIN (
        SELECT request_id, list(key) AS keys,
               bool_or(list_contains({_EXPECTED_KEYS}, key) AND type != 'NULL' AND number IS NULL) AS unreadable,
               {", ".join(f"max(number) FILTER (key = '{name.upper()}') AS {name}" for name in MODEL_INPUTS)}
        FROM (SELECT *, if(type = 'BOOLEAN', (text = 'true')::DOUBLE, {parse_decimal_sql("text")}) AS number
              FROM {_JSON_MEMBERS})
        GROUP BY request_id) USING (request_id))"""

VALIDATE_REQUESTS = (
    f"SELECT request_id, status, missing_features FROM {VALIDATED_REQUESTS}"
)

REQUEST_KEY_USAGE = f"""
WITH members AS {_JSON_MEMBERS}
SELECT key AS request_key, if(list_contains({_EXPECTED_KEYS}, key), 'numeric', 'unknown') AS feature_type,
       count(request_id) AS sent, count(*) FILTER (type = 'NULL') AS sent_null,
       (SELECT count(DISTINCT request_id) FROM members) - count(request_id) AS absent
FROM (SELECT key, request_id, type FROM members UNION ALL SELECT unnest({_EXPECTED_KEYS}), NULL, NULL) GROUP BY key"""
