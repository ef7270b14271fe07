"""DuckDB reference queries for testing the preprocessing jobs that involve no randomness."""

from collections.abc import Sequence

from riskloom.config import ALL_FEATURES
from riskloom.plans.features_sql import all_features
from riskloom.sources.schemas import MODEL_INPUTS

FEATURE_TABLES = f"""
labelled AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM {all_features("applications")}),
waiting AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM {all_features("new_applications")})"""


def unpivot_sql(table: str, features: Sequence[str], value_template: str) -> str:
    """Build SQL that unpivots ``table`` to one row per input row and feature.

    ``value_template`` is a SQL expression with a ``{}`` placeholder for the feature column.
    """
    selects = [
        f"SELECT row_no, {index} AS feature_no, '{name}' AS feature, {value_template.format(name)} AS value FROM {table}"
        for index, name in enumerate(features)
    ]
    return f"({' UNION ALL '.join(selects)})"


def _one_hot_sql(features: Sequence[str], fill_value: str) -> str:
    value_template = f"coalesce({{}}::VARCHAR, '{fill_value}')"
    return f"""(
    SELECT row_no, list((sent.value = seen.value)::INT ORDER BY feature_no, seen.value) AS elements
    FROM {unpivot_sql("waiting", features, value_template)} AS sent
    JOIN (SELECT DISTINCT feature_no, value FROM {unpivot_sql("labelled", features, value_template)}) AS seen USING (feature_no)
    GROUP BY row_no)"""


_SCALINGS = f"""(
    SELECT feature, count(*) - count(value) AS missing_count, middle AS median, avg(coalesce(value, middle)) AS mean,
           if(min(value) = max(value), 1, stddev_pop(coalesce(value, middle))) AS scale
    FROM (SELECT *, median(value) OVER (PARTITION BY feature) AS middle
          FROM {unpivot_sql("labelled", ALL_FEATURES.numeric, "{}::DOUBLE")})
    WHERE middle IS NOT NULL GROUP BY feature, middle)"""

_STANDARDIZED = f"""(
    SELECT row_no, feature_no, feature, (coalesce(value, median) - mean) / scale AS value
    FROM {unpivot_sql("waiting", ALL_FEATURES.numeric, "{}::DOUBLE")} JOIN {_SCALINGS} USING (feature))"""

_ORDINAL_CODES = f"""(
    SELECT row_no, list(coalesce(code, -1)::INT ORDER BY feature_no) AS elements
    FROM {unpivot_sql("waiting", ALL_FEATURES.ordinal, "coalesce({}, 0)")}
    LEFT JOIN (SELECT DISTINCT feature_no, value, dense_rank() OVER (PARTITION BY feature_no ORDER BY value) - 1 AS code
               FROM {unpivot_sql("labelled", ALL_FEATURES.ordinal, "coalesce({}, 0)")}) USING (feature_no, value)
    GROUP BY row_no)"""

FIT_NUMERIC_PREPROCESSOR = f"WITH {FEATURE_TABLES} SELECT * FROM {_SCALINGS}"

STANDARDIZE_NEW_APPLICATIONS = f"""
WITH {FEATURE_TABLES}
SELECT sk_id_curr, {", ".join(f"max(value) FILTER (feature = '{name}') AS {name}" for name in MODEL_INPUTS)}
FROM (SELECT row_no, sk_id_curr FROM waiting) LEFT JOIN {_STANDARDIZED} USING (row_no) GROUP BY row_no, sk_id_curr"""

FIT_CATEGORY_VOCABULARY = f"""
WITH {FEATURE_TABLES}
SELECT feature, value AS category, (row_number() OVER (ORDER BY feature_no, value) - 1)::INT AS slot,
       count(*) AS applicants
FROM {unpivot_sql("labelled", ALL_FEATURES.categorical, "coalesce({}::VARCHAR, 'missing')")}
GROUP BY feature_no, feature, value"""

ONE_HOT_ENCODE = f"""
WITH {FEATURE_TABLES}
SELECT sk_id_curr, elements AS one_hot, (18 - list_sum(elements))::INT AS unseen
FROM waiting JOIN {_one_hot_sql(ALL_FEATURES.categorical, "missing")} USING (row_no)"""

ORDINAL_ENCODE = f"""
WITH {FEATURE_TABLES}
SELECT sk_id_curr, elements[1] AS cnt_children_code, elements[2] AS cnt_fam_members_code
FROM waiting JOIN {_ORDINAL_CODES} USING (row_no)"""

FEATURE_MATRIX = f"""
WITH {FEATURE_TABLES}
SELECT sk_id_curr, numbers.elements || (categories.elements || codes.elements || flags.elements)::DOUBLE[] AS features
FROM waiting
JOIN (SELECT row_no, list(value ORDER BY feature_no) AS elements FROM {_STANDARDIZED} GROUP BY row_no) AS numbers
    USING (row_no)
JOIN {_one_hot_sql(ALL_FEATURES.categorical, "missing")} AS categories USING (row_no)
JOIN {_ORDINAL_CODES} AS codes USING (row_no)
JOIN {_one_hot_sql(ALL_FEATURES.flag, "UNK")} AS flags USING (row_no)"""
