"""Jobs that audit incoming CSV files and ingest them into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.config import Config
from riskloom.operators.deliveries import (
    APPLICATION_FILE_SPEC,
    CARD_FILE_SPEC,
    FileSpec,
    accepted,
    audit_files,
    read_lines,
    get_rejected_lines,
)
from riskloom.session import materialize
from riskloom.workspace import Workspace


def ingest_application_csv(spark: SparkSession, config: Config | str) -> DataFrame:
    """Ingest the application CSV files into a typed table and quarantine invalid lines."""
    return _ingest(
        Workspace(spark, config, "ingest_application_csv"),
        APPLICATION_FILE_SPEC,
        "applications",
    )


def ingest_card_csv(spark: SparkSession, config: Config | str) -> DataFrame:
    """Ingest the card CSV files into a typed table and quarantine invalid lines."""
    return _ingest(
        Workspace(spark, config, "ingest_card_csv"), CARD_FILE_SPEC, "statements"
    )


def audit_csv_files(spark: SparkSession, config: Config | str) -> DataFrame:
    """Report each file's row and column counts, its missing required columns and whether it has labels."""
    return audit_files(Workspace(spark, config).table("csv_files"))


def _ingest(space: Workspace, file_spec: FileSpec, output_name: str) -> DataFrame:
    """Write the accepted and quarantined lines, materializing them first so the files are parsed only once."""
    lines = materialize(read_lines(space.table("csv_files"), file_spec))
    return space.replace_all(
        {output_name: accepted(lines), "quarantine": get_rejected_lines(lines)}
    )[output_name]
