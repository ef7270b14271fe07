"""Spark session setup and helpers for shared storage, materializing DataFrames and shipping code to executors."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor, as_completed
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import Accumulator, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from riskloom.sources import files

_PACKAGE_DIR = Path(__file__).parent
_setup_lock = threading.RLock()
_scratch_folders: dict[str, str] = {}
_shipped_app_ids: set[str] = set()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. If ``master`` is omitted, use the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("riskloom").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            "spark.sql.codegen.cache.maxEntries": "1000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def on_cluster(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] != "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach: ``spark.checkpoint.dir``.

    Only a local session, whose executors are on this machine, may leave it unset and get a temporary one.
    """
    sc = spark.sparkContext
    with _setup_lock:
        shared_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not shared_dir:
            if on_cluster(spark):
                raise ValueError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="riskloom-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_output_path(spark: SparkSession) -> str:
    return f"{get_shared_dir(spark)}/riskloom-output-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory for temporary data scoped to this application."""
    app_id = spark.sparkContext.applicationId
    with _setup_lock:
        if app_id not in _scratch_folders:
            _scratch_folders[app_id] = files.make_temp_dir(spark, get_shared_dir(spark))
    return f"{_scratch_folders[app_id]}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read them back, so the result survives executor loss."""
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid starting Python workers."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )


def ship_task_code(spark: SparkSession) -> None:
    """Make this package importable on the executors, unless it was already shipped as a ``--py-files`` archive."""
    sc = spark.sparkContext
    with _setup_lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
        sc.addPyFile(
            files.write_bytes(
                spark, f"{new_scratch_path(spark)}.zip", buffer.getvalue()
            )
        )
        _shipped_app_ids.add(sc.applicationId)


def create_time_accumulator(spark: SparkSession) -> Accumulator:
    """Create an accumulator for task seconds. Uses a lock because PySpark's ID assignment is not thread-safe."""
    with _setup_lock:
        return spark.sparkContext.accumulator(0.0)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order, raising the first failure."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def run_as_completed(
    spark: SparkSession, actions: Sequence[Callable[[], Any]], max_workers: int
) -> Iterator[Any]:
    """Run up to ``max_workers`` actions at a time, yielding results as they complete. A failure cancels pending actions."""
    pool = ThreadPoolExecutor(max_workers)
    try:
        for future in as_completed(
            [
                pool.submit(inheritable_thread_target(spark)(action))
                for action in actions
            ]
        ):
            yield future.result()
    finally:
        pool.shutdown(cancel_futures=True)
