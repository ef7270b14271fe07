"""Run streaming queries with idempotent writes, so a micro-batch replayed after a restart is applied only once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import on_cluster
from riskloom.sources.outputs import KeyedTable, AppendOnlyTable
from riskloom.workspace import Workspace

# Derives downstream outputs from a micro-batch's written rows. Receives the tag that makes its own writes idempotent.
BatchCallback = Callable[[DataFrame, str], object]

_ROCKSDB_CONFIG = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.changelogCheckpointing.enabled": "true",
}


def append_stream(
    workspace: Workspace,
    rows: DataFrame,
    table: AppendOnlyTable,
    prepare: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    follow_up: BatchCallback | None = None,
) -> None:
    """Append each micro-batch of ``rows`` to ``table``, after any batch-only transformations in ``prepare``."""
    _run_stream(
        workspace,
        rows,
        "append",
        table,
        lambda batch_df, tag: table.append(prepare(batch_df), tag),
        follow_up,
    )


def upsert_stream(
    workspace: Workspace,
    groups: DataFrame,
    table: KeyedTable,
    follow_up: BatchCallback | None = None,
) -> None:
    """Upsert the updated rows of a streaming aggregation into ``table`` on each micro-batch."""

    def upsert_batch(batch_df: DataFrame, tag: str) -> DataFrame:
        table.upsert(batch_df, tag)
        return table.changed_by(tag)

    _run_stream(workspace, groups, "update", table, upsert_batch, follow_up)


def _run_stream(
    workspace: Workspace,
    stream_df: DataFrame,
    output_mode: str,
    output: AppendOnlyTable | KeyedTable,
    write_batch: Callable[[DataFrame, str], DataFrame],
    follow_up: BatchCallback | None,
) -> None:
    """Process all available data and return, or keep running if ``trigger_interval`` is set."""

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        if output.latest(tag):
            # This batch is already written, but it must still be evaluated for the state store to advance.
            batch_df.write.format("noop").mode("append").save()
        written_df = write_batch(batch_df, tag)
        if follow_up:
            follow_up(written_df, tag)

    interval = workspace.config.trigger_interval
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", workspace.output_path("checkpoint")
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _rocksdb_state_store(workspace.spark):
        query = writer.foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, f"batch-{batch_id}")
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not output.latest():
        process_batch(
            workspace.spark.createDataFrame([], stream_df.schema), "nothing-arrived"
        )


@contextmanager
def _rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """On a cluster, use the RocksDB state store for queries started in this block, unless the session overrides it.

    These queries keep state for every request or cardholder seen, which would otherwise exceed executor memory.
    """
    defaults = {
        f"spark.sql.streaming.stateStore.{name}": value
        for name, value in _ROCKSDB_CONFIG.items()
    }
    unset_keys = [
        key
        for key in defaults
        if on_cluster(spark) and spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
