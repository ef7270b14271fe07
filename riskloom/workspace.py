"""Resolve a job's input tables and output locations."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping
from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskloom.config import Config
from riskloom.operators.cards import CARD_FEATURES
from riskloom.operators.classifier import Classifier
from riskloom.operators.features import build_feature_table, with_application_features
from riskloom.session import run_concurrently, new_output_path
from riskloom.sources import files
from riskloom.sources.models import NoModelError, load_model, newest_models, save_model
from riskloom.sources.outputs import KeyedTable, AppendOnlyTable, SnapshotTable
from riskloom.sources.schemas import TABLE_SCHEMAS, TARGET
from riskloom.sources.tables import read_table, require_columns, stream_table


class Workspace:
    """Access to a job's tables. Outputs go to ``<output_dir>/<job>/`` and the run log to ``<output_dir>/run_log/``.

    A training run's reports and model are stored in ``<output_dir>/runs/<run id>/``.

    ``config`` may also be the data directory path. If no output directory is configured, a new one is generated under
    ``spark.checkpoint.dir``; set one explicitly to locate the outputs later and to resume after an interruption.
    """

    def __init__(self, spark: SparkSession, config: Config | str, job: str = ""):
        self.spark, self.job = spark, job
        self.config = config if isinstance(config, Config) else Config(str(config))
        if job and not self.config.output_dir:
            self.config = replace(self.config, output_dir=new_output_path(spark))

    def with_config(self, **overrides: Any) -> Workspace:
        return Workspace(self.spark, replace(self.config, **overrides), self.job)

    def path_of(self, table: str) -> str:
        return self.config.tables.get(
            table, f"{self.config.data_dir.rstrip('/')}/{table}.parquet"
        )

    def has_table(self, name: str) -> bool:
        return files.exists(self.spark, self.path_of(name))

    def requiring(self, *tables: str) -> Workspace:
        """Return this workspace, or raise ``FileNotFoundError`` naming the first of ``tables`` that is missing."""
        for name in tables:
            if not self.has_table(name):
                raise FileNotFoundError(
                    f"There is no table {name} at {self.path_of(name)}"
                )
        return self

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path_of(name), *self._columns(name))

    def stream(self, name: str) -> DataFrame:
        return stream_table(
            self.spark,
            self.path_of(name),
            *self._columns(name),
            self.config.files_per_batch,
        )

    def labelled_features(
        self, feature_names: Iterable[str] = CARD_FEATURES, df: DataFrame | None = None
    ) -> DataFrame:
        """Build the feature table for labelled applicants. Pass ``df`` if they have already been read and split."""
        return self._features(
            self.table("applications") if df is None else df,
            feature_names,
            distinct_ids=True,
        )

    def waiting_features(
        self, feature_names: Iterable[str] = CARD_FEATURES
    ) -> DataFrame:
        """Build the feature table for pending applicants."""
        return self._features(
            self.table("new_applications"), feature_names, distinct_ids=False
        )

    def registry(self) -> DataFrame:
        if not self.has_table("saved_models"):
            raise NoModelError(
                f"There is no model registry at {self.path_of('saved_models')}; export a model first"
            )
        return self.table("saved_models")

    def newest_models(self, count: int) -> list[Classifier]:
        return newest_models(self.registry(), count)

    def model(self) -> Classifier:
        """Load the serving model from ``model_dir`` if configured, otherwise the latest model in the registry."""
        if self.config.model_dir:
            return load_model(SnapshotTable(self.spark, self.config.model_dir))
        return self.newest_models(1)[0]

    def run_id(self, tables: list[str], *settings: object) -> int:
        """Derive a deterministic ID from the job, inputs and settings, so a restart does not duplicate log entries."""
        fingerprints = [
            files.path_fingerprint(self.spark, self.path_of(table)) for table in tables
        ]
        run_key = repr([self.job, self.config.run_name, fingerprints, settings])
        return int.from_bytes(hashlib.sha256(run_key.encode()).digest()[:7], "big")

    def of_run(self, run_id: int) -> Workspace:
        """Return a workspace scoped to the given run's output directory."""
        return Workspace(self.spark, self.config, f"runs/{run_id}")

    def serve(self, model: Classifier, run_id: int) -> None:
        """Publish a completed run's model to this job's ``model`` directory."""
        save_model(self.snapshot("model"), model, f"run-{run_id}")

    def served_run_id(self) -> int | None:
        latest = self.snapshot("model").latest()
        return int(latest.tag.removeprefix("run-")) if latest else None

    def output_path(self, name: str) -> str:
        return f"{self.config.output_dir.rstrip('/')}/{self.job}/{name}"

    def snapshot(self, name: str, file_format: str = "parquet") -> SnapshotTable:
        return SnapshotTable(self.spark, self.output_path(name), file_format)

    def ledger(self, name: str, file_format: str = "parquet") -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, self.output_path(name), file_format)

    def keyed_table(self, name: str, keys: list[str]) -> KeyedTable:
        return KeyedTable(self.spark, self.output_path(name), keys)

    def run_log(self) -> AppendOnlyTable:
        return AppendOnlyTable(
            self.spark, f"{self.config.output_dir.rstrip('/')}/run_log"
        )

    def copy_new_rows(self, table: str, target: AppendOnlyTable) -> None:
        """Append the input table's rows that are missing from ``target``. No-op if both are the same table."""
        if not self.reads_from(table, target):
            source_df = self.table(table)
            missing_df = (
                source_df.exceptAll(target.read().select(source_df.columns))
                if target.latest()
                else source_df
            )
            target.append(missing_df, f"copied-{self.run_id([table])}")

    def reads_from(self, table: str, output: AppendOnlyTable) -> bool:
        return self.path_of(table).rstrip("/*") == output.path

    def replace_all(self, outputs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite multiple snapshot tables concurrently and return the written DataFrames by name."""
        writes = [
            partial(self.snapshot(name).replace, df) for name, df in outputs.items()
        ]
        return dict(zip(outputs, run_concurrently(self.spark, *writes)))

    def append_all(self, outputs: Mapping[str, DataFrame], tag: str) -> None:
        """Write to multiple append-only tables concurrently."""
        writes = [
            partial(self.ledger(name).append, df, tag) for name, df in outputs.items()
        ]
        run_concurrently(self.spark, *writes)

    def _features(
        self, df: DataFrame, feature_names: Iterable[str], distinct_ids: bool
    ) -> DataFrame:
        """Build features, joining the card history (by far the largest input) only if a requested feature needs it."""
        if set(feature_names) & set(CARD_FEATURES):
            df = build_feature_table(df, self.table("card_balances"), distinct_ids)
        else:
            df = with_application_features(df)
        require_columns(df.columns, feature_names, "the feature table")
        return df

    def _columns(self, table: str) -> tuple[dict[str, str], dict[str, str]]:
        """Return a table's required and optional columns. Application tables may have features beyond their schema."""
        required = dict(TABLE_SCHEMAS[table])
        optional = {}
        if table == "card_balances":
            optional["loaded_at"] = required.pop("loaded_at")
        if table in ("applications", "new_applications"):
            optional[TARGET] = TABLE_SCHEMAS["applications"][TARGET]
            for features in (self.config.features, self.config.all_features):
                optional |= {
                    name: "double" if features.holds_numbers(name) else "string"
                    for name in features.names
                }
        return required, optional
