"""DuckDB reference queries for testing the CSV ingestion jobs."""

from collections.abc import Mapping

from riskloom.functions.text import MISSING_MARKERS
from riskloom.sources.schemas import APPLICATION_SCHEMA, STATEMENT_SCHEMA, TABLE_SCHEMAS

_LINES = r"""(
    SELECT file_id, line_no, line,
           list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                          lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)) AS fields
    FROM (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
          FROM (SELECT file_id, regexp_split_to_array(nullif(regexp_replace(content, '^\x{FEFF}', ''), ''), '\r?\n')
                       AS lines
                FROM csv_files)))"""

FILES = f"""(
    SELECT file_id, dataset, coalesce(fields, []) AS header,
           list_filter(if(dataset = 'card', {sorted(map(str.upper, STATEMENT_SCHEMA))},
                                            {sorted(map(str.upper, TABLE_SCHEMAS["new_applications"]))}),
                       lambda name: NOT list_contains(coalesce(fields, []), name)) AS missing_columns
    FROM csv_files LEFT JOIN (SELECT * FROM {_LINES} WHERE line_no = 1) USING (file_id)
    WHERE dataset IN ('application', 'card'))"""


def parse_decimal_sql(text_expr: str) -> str:
    number_expr = f"try_cast(trim({text_expr}) AS DOUBLE)"
    pattern = r"' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'"
    return f"if(regexp_full_match({text_expr}, {pattern}) AND isfinite({number_expr}), {number_expr}, NULL)"


def _cast_field_sql(name: str, dtype: str) -> str:
    field_expr = f"fields[list_position(header, '{name.upper()}')]"
    if dtype == "string":
        return f"if({field_expr} IN {MISSING_MARKERS}, NULL, {field_expr})"
    if dtype == "double":
        return parse_decimal_sql(field_expr)
    return rf"if(regexp_full_match({field_expr}, ' *[+-]?\d+ *'), try_cast(trim({field_expr}) AS {dtype}), NULL)"


def _typed_lines_sql(dataset: str, schema: Mapping[str, str]) -> str:
    return f"""
    SELECT file_id, line_no, {", ".join(f"{_cast_field_sql(name, dtype)} AS {name}" for name, dtype in schema.items())}
    FROM {FILES} JOIN {_LINES} USING (file_id)
    WHERE dataset = '{dataset}' AND missing_columns = []
      AND line_no > 1 AND line != '' AND len(fields) <= len(header)"""


INGEST_APPLICATION_CSV = f"SELECT * FROM ({_typed_lines_sql('application', APPLICATION_SCHEMA)}) WHERE sk_id_curr IS NOT NULL"

INGEST_CARD_CSV = _typed_lines_sql("card", STATEMENT_SCHEMA)

AUDIT_CSV_FILES = f"""
SELECT file_id, dataset, len(header)::INT AS column_count, count(line_no) AS row_count,
       count(*) FILTER (len(fields) < len(header)) AS short_lines,
       count(*) FILTER (len(fields) > len(header)) AS long_lines,
       list_contains(header, 'TARGET') AS has_target, missing_columns, missing_columns = [] AS accepted
FROM {FILES} LEFT JOIN (SELECT * FROM {_LINES} WHERE line_no > 1 AND line != '') USING (file_id)
GROUP BY file_id, dataset, header, missing_columns"""
