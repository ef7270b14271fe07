"""Read and write the append-only log of training runs.

Finished and failed runs have a ``status`` tag. A run with params but no status is still running or was interrupted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import reduce
from operator import xor
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from riskloom.config import FeatureGroups
from riskloom.functions.metrics import METRICS
from riskloom.session import create_local_df
from riskloom.sources.outputs import AppendOnlyTable
from riskloom.sources.schemas import TABLE_SCHEMAS

# Logged param name for each feature group.
FEATURE_LIST_PARAMS = {group: f"{group}_features" for group in FeatureGroups().by_group}

# Logged name for each metric, without the "<dataset>_" prefix.
LOGGED_METRICS = {metric: metric.removeprefix("roc_") for metric in METRICS}

FINISHED, FAILED = "finished", "failed"
_MAX_ERROR_LENGTH = 2_000


def utc_now() -> Column:
    """Return the current UTC time as a ``timestamp_ntz`` literal, matching the table schemas."""
    return lit(datetime.now(timezone.utc).replace(tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )


def feature_params(features: FeatureGroups) -> dict[str, str]:
    """Format the feature lists as params, uppercased to match the source files. Empty lists are omitted."""
    return {
        FEATURE_LIST_PARAMS[group]: ",".join(names).upper()
        for group, names in features.by_group.items()
        if names
    }


def parse_logged_features(params: Mapping[str, Any]) -> dict[str, list[str]]:
    """Parse each logged feature list into deduplicated, lowercase names."""
    raw_names = {
        group: params.get(name, "").lower().split(",")
        for group, name in FEATURE_LIST_PARAMS.items()
    }
    return {
        group: list(filter(None, dict.fromkeys(name.strip(" ") for name in names)))
        for group, names in raw_names.items()
    }


def dataset_metrics(
    metrics_by_dataset: Mapping[str, Mapping[str, float]],
) -> dict[str, float]:
    """Flatten each dataset's ``METRICS`` into a single dict keyed by logged metric name."""
    return {
        f"{dataset}_{LOGGED_METRICS[m]}": values[m]
        for dataset, values in metrics_by_dataset.items()
        for m in METRICS
    }


def runs_tag(run_ids: Iterable[int]) -> str:
    """Return the write tag for a batch of runs. For a single run, this is ``run-<id>``."""
    return f"run-{reduce(xor, run_ids)}"


def log_runs(
    log: AppendOnlyTable,
    experiment: str,
    runs: Mapping[int, tuple[Mapping[str, Any], Mapping[str, float | None]]],
) -> DataFrame:
    """Append the params and metrics of finished runs atomically and idempotently, and return their records."""
    entries = []
    for run_id, (params, metrics) in runs.items():
        entries += _text_entries(run_id, "param", params) + _text_entries(
            run_id, "tag", {"status": FINISHED}
        )
        entries += [
            (run_id, "metric", name, None, value) for name, value in metrics.items()
        ]
    return _append_entries(log, experiment, entries, runs_tag(runs))


@contextmanager
def tracked(
    log: AppendOnlyTable, experiment: str, run_id: int, params: Mapping[str, Any]
) -> Iterator[None]:
    """Log a run's params on entry. If the block raises, log the run as failed with the error and re-raise."""
    _append_entries(
        log, experiment, _text_entries(run_id, "param", params), f"started-{run_id}"
    )
    try:
        yield
    except Exception as error:
        failure_tags = {
            "status": FAILED,
            "error": f"{type(error).__name__}: {error}"[:_MAX_ERROR_LENGTH],
        }
        _append_entries(
            log,
            experiment,
            _text_entries(run_id, "tag", failure_tags),
            f"failed-{run_id}",
        )
        raise


def get_latest_entries(log: AppendOnlyTable, run_id: int) -> dict[str, Any]:
    """Return the latest value of each param, metric and tag of a tracked run, or an empty dict if it has not started."""
    if not log.latest(f"started-{run_id}"):
        return {}
    records = sorted(
        log.read(f"{{started,failed,run}}-{run_id}").collect(),
        key=lambda record: record["logged_at"],
    )
    return {
        r["entry_name"]: r["metric_value" if r["kind"] == "metric" else "text_value"]
        for r in records
    }


def _text_entries(run_id: int, kind: str, values: Mapping[str, Any]) -> list[tuple]:
    return [(run_id, kind, name, str(value), None) for name, value in values.items()]


def _append_entries(
    log: AppendOnlyTable, experiment: str, entries: list[tuple], tag: str
) -> DataFrame:
    schema = "run_id bigint, kind string, entry_name string, text_value string, metric_value double"
    records = create_local_df(log.spark, entries, schema).withColumns(
        {"experiment": lit(experiment), "logged_at": utc_now()}
    )
    return log.append(records.select(*TABLE_SCHEMAS["run_records"]).coalesce(1), tag)
