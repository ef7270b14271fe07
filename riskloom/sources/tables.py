"""Batch and streaming readers that load Parquet or CSV input tables with their declared schema."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.functions.text import parse_field
from riskloom.sources import files
from riskloom.sources.outputs import resolve_data_paths
from riskloom.sources.schemas import to_ddl

# With enforceSchema off, a file whose header differs from the first file's fails instead of being misread.
_CSV_OPTIONS = {"header": "true", "escape": '"', "enforceSchema": "false"}


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(
    columns: Iterable[str], required: Iterable[str], table: str
) -> None:
    """Raise an error listing all missing required columns. The case of ``columns`` is ignored."""
    present = {name.lower() for name in columns}
    if missing := [name for name in required if name not in present]:
        raise MissingColumnsError(
            f"Required columns are absent from {table}: {', '.join(missing)}"
        )


def read_table(
    spark: SparkSession,
    path: str,
    required: Mapping[str, str],
    optional: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the ``required`` columns of a table and any ``optional`` ones present, by name and declared type.

    A path ending in ``.csv`` or ``.csv.gz`` is read as a CSV file with a header, or a directory of such files.
    Any other path is read as Parquet and may be the output directory of another job.
    """
    paths = resolve_data_paths(spark, path)
    options = _reader_options(path)
    source_schema = dict(spark.read.load(paths, **options).dtypes)
    return _load_with_schema(
        lambda schema: spark.read.load(paths, schema=schema, **options),
        path,
        source_schema,
        required,
        optional,
    )


def stream_table(
    spark: SparkSession,
    path: str,
    required: Mapping[str, str],
    optional: Mapping[str, str] | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Like :func:`read_table`, but stream existing and newly arriving files from a plain directory."""
    options = _reader_options(path)
    try:
        source_schema = dict(spark.read.load(path, **options).dtypes)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        source_schema = required  # No file has arrived yet.
    reader = (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )
    # The file source only accepts directories and globs, so turn a single file's path into a glob matching only it.
    source = f"{path[:-1]}[{path[-1]}]" if files.is_file(spark, path) else path
    return _load_with_schema(
        lambda schema: reader.load(source, schema=schema, **options),
        path,
        source_schema,
        required,
        optional,
    )


def _is_csv(path: str) -> bool:
    return path.rstrip("/").endswith((".csv", ".csv.gz"))


def _reader_options(path: str) -> dict[str, str]:
    return {"format": "csv", **_CSV_OPTIONS} if _is_csv(path) else {"format": "parquet"}


def _load_with_schema(
    load: Callable[[str], DataFrame],
    path: str,
    source_schema: Mapping[str, str],
    required: Mapping[str, str],
    optional: Mapping[str, str] | None,
) -> DataFrame:
    """Check ``source_schema`` for the required columns, then ``load`` the table with an explicit schema."""
    require_columns(source_schema, required, path)
    optional_names = (optional or {}).keys() - required.keys()
    extra_columns = {
        name.lower(): dtype
        for name, dtype in source_schema.items()
        if name.lower() in optional_names
    }
    if not _is_csv(path):
        return load(to_ddl({**required, **extra_columns}))
    columns = {**required, **{name: optional[name] for name in extra_columns}}
    return load(to_ddl(source_schema)).select(
        [parse_field(col(name), dtype).alias(name) for name, dtype in columns.items()]
    )
