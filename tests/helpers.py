"""Test helpers for building input tables and comparing results."""

import csv
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from riskloom.sources.schemas import TABLE_SCHEMAS

_NODE_TYPE = pa.struct(
    {
        "input_no": pa.int32(),
        "threshold": pa.float64(),
        "left_node": pa.int32(),
        "right_node": pa.int32(),
        "leaf_value": pa.float64(),
        "cover": pa.int64(),
    }
)
_FOLD_TYPE = pa.struct(
    dict.fromkeys(
        ["fit_seconds", "score_seconds", "train_score", "test_score"], pa.float64()
    )
)
_NESTED_TYPES = {
    "inputs": pa.list_(
        pa.struct(
            {"name": pa.string()}
            | dict.fromkeys(["median", "mean", "scale"], pa.float64())
        )
    ),
    "trees": pa.list_(pa.list_(_NODE_TYPE)),
    "params": pa.list_(pa.struct({"name": pa.string(), "setting": pa.string()})),
    "folds": pa.list_(_FOLD_TYPE),
}
_PRIMITIVE_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_table(folder, name: str, rows: list[dict], part: int | None = None) -> str:
    """Write an input table, or one of its part files, as Parquet. Columns missing from a row are written as null."""
    types = {
        column: _PRIMITIVE_TYPES.get(dtype) or _NESTED_TYPES[column]
        for column, dtype in TABLE_SCHEMAS[name].items()
    }
    schema = pa.schema(types)
    path = (
        Path(folder, f"{name}.parquet")
        if part is None
        else Path(folder, f"{name}.parquet", f"part-{part}.parquet")
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)
    return str(folder)


def read_rows(folder, name: str) -> list[dict]:
    return pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()


def rows_of(df) -> list[dict]:
    return df.toArrow().to_pylist()


def read_csv_rows(folder: str) -> list[dict]:
    rows = []
    for path in sorted(Path(folder).glob("part-*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file)
    return rows


def read_logged_runs(workspace) -> list[dict]:
    """Return each run's log entries, asserting they are unique except for a status change from failed to finished."""
    runs = {}
    for record in rows_of(workspace.run_log().read().orderBy("logged_at")):
        run = runs.setdefault(record["run_id"], {})
        name = record["entry_name"]
        value = record["metric_value" if record["kind"] == "metric" else "text_value"]
        assert name not in run or (name, run[name], value) == (
            "status",
            "failed",
            "finished",
        )
        run[name] = value
    return list(runs.values())


def stop(*arguments):
    """Simulate a job interruption when patched in place of a step."""
    raise RuntimeError("stopped")


def run_sql(folder, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            if (path := Path(folder, f"{name}.parquet")).exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(query))


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match, including duplicates, ignoring order and comparing doubles to nine digits."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def assert_columns_match(df, expected) -> None:
    """Like :func:`assert_same_rows`, but ignore extra keys in the expected rows and treat missing keys as null."""
    assert_same_rows(
        rows_of(df), [{name: row.get(name) for name in df.columns} for row in expected]
    )


def _sort_key(row: dict):
    values = list(_flatten(row))
    exact = [repr(value) for value in values if not isinstance(value, float)]
    return exact, [
        -math.inf if v is None else float(f"{v + 1e-10:.7g}")
        for v in values
        if isinstance(v, float | None)
    ]


def _flatten(value):
    if isinstance(value, dict | list):
        for item in (
            [value[key] for key in sorted(value)] if isinstance(value, dict) else value
        ):
            yield from _flatten(item)
    else:
        yield value


def _is_close(found, wanted) -> bool:
    if isinstance(found, dict) and isinstance(wanted, dict):
        return found.keys() == wanted.keys() and all(
            _is_close(found[key], wanted[key]) for key in found
        )
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, int | float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1.5e-9)
    return found == wanted
