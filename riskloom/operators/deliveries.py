"""Parse delivered CSV files, stored as table rows, into typed rows entirely in the JVM.

Each file's header is parsed once to find the positions of the declared columns. These positions are attached to the
file's lines, so one query plan handles any column order. Lines are repartitioned in blocks before parsing, so a
single huge file does not cause a straggler task.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    floor,
    get,
    lit,
    posexplode,
    regexp_replace,
    replace,
    size,
    split,
    substring_index,
    transform,
    when,
)

from riskloom.functions.text import split_csv_line, csv_width, parse_field
from riskloom.functions.values import (
    collection_literal,
    prevent_filter_pushdown,
    position_in,
)
from riskloom.sources.schemas import APPLICATION_SCHEMA, KEY, STATEMENT_SCHEMA, TARGET

_LINES_PER_BLOCK = 1_000
_BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True)
class FileSpec:
    """The file schema of a ``dataset``: its columns, which are optional, and an identifier required on every line."""

    dataset: str
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()
    identifier: str | None = None

    @property
    def required_header(self) -> list[str]:
        return sorted(
            name.upper() for name in self.columns if name not in self.optional
        )

    @property
    def by_type(self) -> dict[str, list[str]]:
        """Column names grouped by data type. Casting each group together keeps the plan small even for wide schemas."""
        names_by_type = {}
        for name, data_type in self.columns.items():
            names_by_type.setdefault(data_type, []).append(name)
        return names_by_type


APPLICATION_FILE_SPEC = FileSpec(
    "application", APPLICATION_SCHEMA, optional=(TARGET,), identifier=KEY
)
CARD_FILE_SPEC = FileSpec("card", STATEMENT_SCHEMA)


def read_lines(files_df: DataFrame, spec: FileSpec) -> DataFrame:
    """Return one row with a null ``line_no`` per file, plus a typed row for each non-empty line after its header.

    For a rejected file or line, ``refusal`` holds the reason and ``refused_text`` the raw text. A rejected file
    produces no line rows.
    """
    missing_columns_message = concat(
        lit("required columns absent: "), array_join("missing_columns", ", ")
    )
    file_columns = {
        f"{data_type}_places": _places(names)
        for data_type, names in spec.by_type.items()
    }
    file_columns["refusal"] = when(col("column_count") == 0, "empty file").when(
        size("missing_columns") > 0, missing_columns_message
    )
    lines_df = _split_lines(_with_header(files_df, [spec]).withColumns(file_columns))

    parsed_df = lines_df.withColumns(
        {f"{data_type}_values": _values(data_type) for data_type in spec.by_type}
    )
    typed_columns = {
        name: col(f"{data_type}_values")[i]
        for data_type, names in spec.by_type.items()
        for i, name in enumerate(names)
    }
    rejection_reason = when(col("line_no").isNull(), col("refusal"))
    rejection_reason = rejection_reason.when(
        size("fields") > col("column_count"), "more fields than the header"
    )
    if spec.identifier:
        rejection_reason = rejection_reason.when(
            typed_columns[spec.identifier].isNull(),
            f"no valid {spec.identifier.upper()}",
        )
    rejected_text = when(col("refusal").isNotNull(), col("line")).alias("refused_text")
    validated_df = parsed_df.withColumns(typed_columns | {"refusal": rejection_reason})
    return validated_df.select(
        "file_id", "line_no", *spec.columns, "refusal", rejected_text
    )


def accepted(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter("refusal IS NULL AND line_no IS NOT NULL").drop(
        "refusal", "refused_text"
    )


def get_rejected_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter("refusal IS NOT NULL").select(
        "file_id", "line_no", "refusal", "refused_text"
    )


def audit_files(files_df: DataFrame) -> DataFrame:
    """Report each file's row and column counts, whether it has labels, and any missing required columns.

    Counting a line's fields costs no more than shuffling the line would, so each file is audited without exploding it.
    """
    lines = F.filter(
        split("text", "\n"), lambda line, index: (index > 0) & (line != "")
    )
    widths_df = _with_header(
        files_df, [APPLICATION_FILE_SPEC, CARD_FILE_SPEC]
    ).withColumn("widths", transform(lines, csv_width))
    return widths_df.select(
        "file_id",
        "dataset",
        "column_count",
        size("widths").cast("bigint").alias("row_count"),
        size(F.filter("widths", lambda width: width < col("column_count")))
        .cast("bigint")
        .alias("short_lines"),
        size(F.filter("widths", lambda width: width > col("column_count")))
        .cast("bigint")
        .alias("long_lines"),
        array_contains("header", TARGET.upper()).alias("has_target"),
        "missing_columns",
        (size("missing_columns") == 0).alias("accepted"),
    )


def _with_header(files_df: DataFrame, specs: list[FileSpec]) -> DataFrame:
    """Filter to the datasets in ``specs`` and add ``header``, ``column_count`` and sorted ``missing_columns``."""
    required_by_dataset = {spec.dataset: spec.required_header for spec in specs}
    text = replace(coalesce("content", lit("")), lit("\r\n"), lit("\n"))
    filtered_df = files_df.filter(col("dataset").isin(*required_by_dataset)).withColumn(
        "text", text
    )
    first_line = regexp_replace(
        substring_index("text", "\n", 1), f"^{_BYTE_ORDER_MARK}", ""
    )
    header = when(col("text").isin("", _BYTE_ORDER_MARK), array()).otherwise(
        split_csv_line(first_line)
    )
    required_columns = collection_literal(
        required_by_dataset, "map<string,array<string>>"
    )[col("dataset")]
    header_metadata = {
        "column_count": size("header"),
        "missing_columns": array_except(required_columns, "header"),
    }
    return filtered_df.withColumn(
        "header", prevent_filter_pushdown(header)
    ).withColumns(header_metadata)


def _split_lines(files_df: DataFrame) -> DataFrame:
    """Return one row per file, plus a row with ``line_no``, ``line`` and ``fields`` for each non-empty data line.

    A file with a ``refusal`` is not split: its single row holds the entire content in ``line``.
    """
    lines = when(col("refusal").isNull(), split("text", "\n")).otherwise(
        array("content")
    )
    lines_df = files_df.select("*", posexplode(lines).alias("line_index", "line")).drop(
        "content", "text", "header"
    )
    index = col("line_index")
    repartitioned_df = lines_df.filter((index == 0) | (col("line") != "")).repartition(
        "file_id", floor(index / _LINES_PER_BLOCK)
    )
    numbered_df = repartitioned_df.withColumn(
        "line_no", when(index > 0, index + 1).cast("bigint")
    )
    return numbered_df.withColumn(
        "fields", prevent_filter_pushdown(when(index > 0, split_csv_line(col("line"))))
    )


def _places(names: list[str]) -> Column:
    """Return the zero-based header position of each of ``names``, or -1 if it is missing."""
    header_names = collection_literal([name.upper() for name in names], "array<string>")
    return transform(header_names, lambda name: position_in("header", name))


def _values(data_type: str) -> Column:
    return transform(
        f"{data_type}_places",
        lambda position: parse_field(get("fields", position), data_type),
    )
