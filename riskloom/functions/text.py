"""Column expressions for parsing CSV lines and numeric strings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring,
    transform,
    when,
)

from riskloom.functions.values import null_if_nan

# Values parsed as null. Matching is case-sensitive and applies to the whole field.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "null",
    "NULL",
    "None",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# A plain cast also accepts "1d", "0x1p3", "Infinity" and tabs. Allowing only these characters limits it to decimals.
_DECIMAL_PATTERN = r"\A[-+.0-9eE ]++\z"
_INTEGER_PATTERN = r"\A[-+0-9 ]++\z"
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD_PATTERN = r'((?:"[^"]*+")++(?=,)|[^,]*+),'


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a finite double, allowing surrounding spaces. Return null for invalid input."""
    # Modulo infinity leaves finite values unchanged and turns an overflow into NaN.
    return when(
        text.rlike(_DECIMAL_PATTERN), null_if_nan(text.try_cast("double") % math.inf)
    )


def parse_field(text: Column, data_type: str) -> Column:
    """Cast an unquoted CSV field to ``data_type``. Return null for missing-value markers and invalid values."""
    if data_type == "double":
        return parse_decimal(text)
    if data_type in ("int", "bigint"):
        return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    return when(~text.isin(*MISSING_MARKERS), text.try_cast(data_type))


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into unquoted fields. Lines without quotes, the common case, use a plain split."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN))
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def csv_width(line: Column) -> Column:
    """Count the fields in a CSV line, ignoring commas inside quotes."""
    stripped_line = when(
        line.contains('"'), regexp_replace(line, '"[^"]*+"', "")
    ).otherwise(line)
    return size(split(stripped_line, ","))


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)
