"""DuckDB reference queries for testing the profiling jobs."""

from riskloom.config import ALL_FEATURES
from riskloom.plans.evaluation_sql import areas
from riskloom.plans.features_sql import nan_to_null_sql
from riskloom.plans.preprocessing_sql import FEATURE_TABLES, unpivot_sql
from riskloom.plans.profiling import PROFILED_TABLES, SEGMENT_FEATURES

MISSING_VALUE_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, column_name, row_count, row_count - present AS missing_count,
           (row_count - present) / nullif(row_count, 0) AS missing_share
    FROM (UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM {nan_to_null_sql(table)})
          ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE present)"""
    for table in PROFILED_TABLES
)

DEFAULT_RATE_BY_SEGMENT = f"""
WITH {FEATURE_TABLES}
SELECT feature, value AS category, count(*) AS applicants, count(*) FILTER (target = 1) AS defaults,
       avg(target) AS default_rate
FROM {unpivot_sql("labelled", SEGMENT_FEATURES, "coalesce({}::VARCHAR, 'missing')")} JOIN labelled USING (row_no)
GROUP BY feature, value"""

FEATURE_SEPARATION = f"""
WITH {FEATURE_TABLES},
scores AS (
    SELECT feature, target AS label, value AS score
    FROM {unpivot_sql("labelled", ALL_FEATURES.numeric, "round({}::DOUBLE, 9)")} JOIN labelled USING (row_no)
    UNION ALL SELECT unnest({list(ALL_FEATURES.numeric)}), NULL, NULL)
SELECT * FROM {areas("scores", "feature")}"""
