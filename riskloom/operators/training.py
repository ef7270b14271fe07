"""The exact trainer, which fits boosted trees and forests on a bounded number of rows.

``max_fit_rows`` is the only limit. Up to it, all training rows determine every bin edge, split and leaf; above it, a
seeded stratified sample of that size is used. Those rows are binned on the executors, one task per feature, and only
their bins are collected and broadcast. Each boosted model or part of a forest is a separate task, so folds and trials
run in parallel and a lost task is simply retried. Preprocessing, covers, scores and metrics are always computed from all
rows. To fit on all rows of a larger table, use the Spark ML trainer.
"""

from __future__ import annotations

import pickle
import time
import zlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Accumulator, Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id

from riskloom.config import SPARK_ML, FeatureGroups, Learner, TrainingConfig
from riskloom.operators.classifier import Classifier, require_broadcastable
from riskloom.operators.learners import rules_of
from riskloom.operators.preprocessing import Preprocessing, fit_preprocessing
from riskloom.operators.spark_ml import fit_with_spark_ml
from riskloom.operators.splitting import random_sort_key, stratified_sample
from riskloom.session import run_concurrently, create_time_accumulator, ship_task_code
from riskloom.sources.schemas import TARGET
from riskloom.trees.ensemble import Ensemble
from riskloom.trees.growth import base_margin, grow_trees
from riskloom.trees.matrices import BinnedRows, to_columns, to_list_array, iter_matrices
from riskloom.trees.packs import iter_tree_packs, packed, unpack_ensemble
from riskloom.trees.rules import TreeParams

FOREST_TREES_PER_TASK = 100

_BINNED_COLUMN_SCHEMA = "feature_no bigint, content binary"
_ENTRY_DTYPE = np.dtype([("order", np.int64), ("label", np.int8), ("code", np.float64)])


class TrainingSpec(NamedTuple):
    """Defines how to encode the labelled rows and which of them to hold out from training.

    ``features`` optionally limits the model to a subset. Specs that differ only in it are sampled and binned together.
    """

    preprocessing: Preprocessing
    held_out: Column
    features: FeatureGroups | None = None

    @property
    def inputs(self) -> Preprocessing:
        """The preprocessing restricted to the model's input features."""
        return (
            self.preprocessing
            if self.features is None
            else self.preprocessing.only(self.features)
        )

    @property
    def source(self) -> tuple[int, int]:
        """A cache key shared by specs that use the same ``preprocessing`` and ``held_out`` objects."""
        return id(self.preprocessing), id(self.held_out)


class FitResult(NamedTuple):
    """A fitted model, without node covers yet, and the total task time spent fitting it."""

    model: Classifier
    seconds: float


def fit_classifier(
    rows: DataFrame,
    features: FeatureGroups,
    learner: Learner,
    train: TrainingConfig = TrainingConfig(),
) -> Classifier:
    """Fit preprocessing and trees on ``rows``, which is read several times and should be materialized."""
    if learner.trainer == SPARK_ML:
        return fit_with_spark_ml(rows, features, learner)
    rules = rules_of(learner)
    with TrainingSet(
        rows, [TrainingSpec(fit_preprocessing(rows, features), lit(False))], train
    ) as training_set:
        (fit_result,) = training_set.fit(rules)
    return with_covers(fit_result.model, rows)


class TrainingSet:
    """A context manager that bins and broadcasts each spec's training rows, and unpersists them on exit."""

    def __init__(
        self, rows: DataFrame, designs: Sequence[TrainingSpec], train: TrainingConfig
    ):
        self._spark = rows.sparkSession
        self._designs = designs
        ship_task_code(self._spark)
        jobs_by_source = {
            design.source: partial(_build_binned_columns, rows, design, train)
            for design in designs
        }
        self.columns = dict(
            zip(jobs_by_source, run_concurrently(self._spark, *jobs_by_source.values()))
        )
        self._binned = [
            _combine_columns(self.columns[design.source], design.inputs.features)
            for design in designs
        ]
        self._shared = [
            self._spark.sparkContext.broadcast(binned) for binned in self._binned
        ]

    def __enter__(self) -> TrainingSet:
        return self

    def __exit__(self, *error) -> None:
        for broadcast in self._shared:
            broadcast.unpersist()

    def fit(self, rules: TreeParams) -> list[FitResult]:
        """Fit one model per spec concurrently."""
        return run_concurrently(
            self._spark,
            *[partial(self._fetched, i, rules) for i in range(len(self._designs))],
        )

    def grown(
        self,
        design_index: int,
        rules: TreeParams,
        clock: Accumulator,
        to_fetch: bool = False,
    ) -> DataFrame:
        """Return a spec's trees as a DataFrame of serialized packs. Thresholds are bin indices unless ``to_fetch`` is set."""
        trees_per_task = rules.trees if rules.boosted else FOREST_TREES_PER_TASK
        offsets_df = self._spark.range(
            0,
            rules.trees,
            trees_per_task,
            numPartitions=len(range(0, rules.trees, trees_per_task)),
        )
        grow = partial(
            _grow_tree_batches,
            self._shared[design_index],
            rules,
            trees_per_task,
            to_fetch,
            clock,
        )
        return offsets_df.mapInArrow(grow, "first_tree bigint, pack binary")

    def base_margin(self, design_index: int, rules: TreeParams) -> float:
        return base_margin(self._binned[design_index], rules)

    def _fetched(self, design_index: int, rules: TreeParams) -> FitResult:
        fit_timer = create_time_accumulator(self._spark)
        packs = (
            self.grown(design_index, rules, fit_timer, to_fetch=True)
            .toArrow()
            .sort_by("first_tree")["pack"]
        )
        trees = Ensemble.of(
            [tree for pack in packs for tree in unpack_ensemble(pack.as_py())]
        )
        model = Classifier(
            self._designs[design_index].inputs,
            trees,
            self.base_margin(design_index, rules),
            rules.boosted,
        )
        return FitResult(model, fit_timer.value)


def with_covers(model: Classifier, rows: DataFrame) -> Classifier:
    """Return a copy of the model with each node's cover set to the number of ``rows`` that reach it."""
    trees_broadcast = rows.sparkSession.sparkContext.broadcast(model.trees)
    count_leaf_rows = partial(
        _leaf_count_batches, trees_broadcast, model.preprocessing.one_hot_sizes
    )
    partial_counts_df = rows.select(
        model.preprocessing.codes().alias("codes")
    ).mapInArrow(count_leaf_rows, "leaf bigint, rows bigint")
    leaf_counts = (
        partial_counts_df.groupBy("leaf")
        .agg(F.sum("rows").alias("rows"))
        .toArrow()
        .sort_by("leaf")
    )
    trees_broadcast.unpersist()
    nodes = model.trees.nodes.copy()
    nodes["cover"] = model.trees.sum_towards_roots(leaf_counts["rows"].to_numpy())
    return replace(model, trees=Ensemble(nodes, model.trees.starts))


def _build_binned_columns(
    rows: DataFrame, design: TrainingSpec, train: TrainingConfig
) -> dict[str, BinnedRows]:
    """Sample at most ``max_fit_rows`` rows, excluding held-out rows, and bin each feature."""
    sample_df = stratified_sample(
        rows.filter(~design.held_out), train.max_fit_rows, train.random_state
    )
    feature_names = design.preprocessing.features.names
    one_hot_sizes = design.preprocessing.one_hot_sizes
    sort_key = random_sort_key("fit", train.random_state).alias("order")
    codes = design.preprocessing.codes().alias("codes")
    chunks_df = sample_df.select(sort_key, TARGET, codes).mapInArrow(
        partial(_column_batches, len(one_hot_sizes)), _BINNED_COLUMN_SCHEMA
    )
    chunks_by_feature = chunks_df.withColumn(
        "piece_no", monotonically_increasing_id()
    ).groupBy("feature_no")
    binned_df = chunks_by_feature.applyInArrow(
        lambda chunks: _bin_feature_column(one_hot_sizes, chunks), _BINNED_COLUMN_SCHEMA
    )
    serialized_columns = dict(binned_df.collect()) if one_hot_sizes else {}
    if not serialized_columns and sample_df.isEmpty():
        raise ValueError("There are no rows to train on")
    return {
        name: pickle.loads(zlib.decompress(serialized_columns[i]))
        for i, name in enumerate(feature_names)
    }


def _combine_columns(
    columns: Mapping[str, BinnedRows], features: FeatureGroups
) -> BinnedRows:
    if not features.names:
        raise ValueError("No feature has a value in the training rows")
    return BinnedRows.joined([columns[name] for name in features.names])


def _column_batches(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = np.empty((width, len(batch)), _ENTRY_DTYPE)
        entries["order"], entries["label"] = (
            batch["order"].to_numpy(),
            batch[TARGET].to_numpy(),
        )
        entries["code"] = to_columns(batch["codes"], width)
        yield pa.record_batch(
            {
                "feature_no": np.arange(width),
                "content": [column.tobytes() for column in entries],
            }
        )


def _bin_feature_column(
    one_hot_sizes: Sequence[int | None], chunks: pa.Table
) -> pa.Table:
    """Bin one feature of the sample, in a row order that is independent of input order and partitioning.

    The sort is stable: rows with the same key keep their read order, so all features stay aligned.
    """
    entries = np.frombuffer(
        b"".join(chunks.sort_by("piece_no")["content"].to_pylist()), _ENTRY_DTYPE
    )
    feature_index = chunks["feature_no"][0].as_py()
    order = entries["order"].argsort(kind="stable")
    binned = BinnedRows.of(
        to_list_array(entries["code"][order, None]),
        [one_hot_sizes[feature_index]],
        entries["label"][order],
    )
    return pa.table(
        {
            "feature_no": [feature_index],
            "content": [zlib.compress(pickle.dumps(binned), 1)],
        }
    )


def _grow_tree_batches(
    shared: Broadcast,
    rules: TreeParams,
    at_once: int,
    to_fetch: bool,
    clock: Accumulator,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    binned = shared.value if to_fetch else shared.value.by_bin_number()
    for first_tree in (
        offset for batch in batches for offset in batch["id"].to_pylist()
    ):
        start_time = time.perf_counter()
        tree_ids = range(rules.trees)[first_tree : first_tree + at_once]
        node_count = 0
        for trees in iter_tree_packs(grow_trees(binned, rules, tree_ids)):
            node_count += len(trees.nodes)
            if to_fetch:
                # Fail fast on an oversized model, before any of it is collected to the driver.
                require_broadcastable(node_count * rules.trees // len(tree_ids))
            yield pa.record_batch({"first_tree": [first_tree], "pack": [packed(trees)]})
            first_tree += len(trees)
        clock.add(time.perf_counter() - start_time)


def _leaf_count_batches(
    trees: Broadcast,
    one_hot_sizes: Sequence[int | None],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(trees.value.leaf_nodes), np.int64)
    for batch in batches:
        for matrix in iter_matrices(batch["codes"], one_hot_sizes):
            trees.value.count_leaves(matrix, counts)
    yield pa.record_batch({"leaf": np.arange(len(counts)), "rows": counts})
