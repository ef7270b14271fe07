"""Evaluate learners on unseen data with hold-out and k-fold cross-validation."""

from __future__ import annotations

import math
import time
from collections.abc import Iterator, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit

from riskloom.config import EXACT, FeatureGroups, Learner, TrainingConfig
from riskloom.functions.metrics import (
    CONFUSION_COLUMNS,
    CLASSIFICATION_METRICS,
    METRICS,
)
from riskloom.operators import evaluation
from riskloom.operators.block_scoring import RowBlocks, summarize_ranges
from riskloom.operators.learners import rules_of
from riskloom.operators.preprocessing import fit_on_subsets
from riskloom.operators.splitting import TEST, TRAIN, with_folds
from riskloom.operators.training import TrainingSpec, TrainingSet, fit_classifier
from riskloom.session import (
    run_as_completed,
    run_concurrently,
    materialize,
    create_time_accumulator,
    ship_task_code,
)
from riskloom.sources.schemas import TARGET
from riskloom.trees.rules import TreeParams

_EMPTY_METRICS = (
    dict.fromkeys(CONFUSION_COLUMNS, 0)
    | dict.fromkeys(CLASSIFICATION_METRICS, 0.0)
    | {"roc_auc": None}
)


@dataclass(frozen=True)
class EvaluationResult:
    """A model's confusion counts and metrics, keyed by 'train' and 'test' (held-out rows), and its fit and score times."""

    figures: dict[str, dict[str, float]]
    fit_seconds: float
    score_seconds: float


def assess(
    rows: DataFrame,
    designs: Sequence[TrainingSpec],
    learners: Sequence[Learner],
    train: TrainingConfig = TrainingConfig(),
) -> Iterator[tuple[int, list[EvaluationResult]]]:
    """Fit and evaluate every learner on every training spec. Yield each learner's index and results as it finishes.

    Enough learners run concurrently to keep all cores busy, starting with the slowest.
    """
    spark = rows.sparkSession
    tree_params = list(map(rules_of, learners))
    ship_task_code(spark)
    max_concurrency = math.ceil(
        2 * spark.sparkContext.defaultParallelism / len(designs)
    )
    needs_bins = any(learner.trainer == EXACT for learner in learners)
    with (
        TrainingSet(rows, designs, train) if needs_bins else nullcontext()
    ) as training_set:
        blocks = _build_row_blocks(rows, designs, training_set) if needs_bins else []

        def evaluate_learner(index: int) -> tuple[int, list[EvaluationResult]]:
            if learners[index].trainer == EXACT:
                return index, _evaluate_models_batched(
                    training_set, designs, blocks, tree_params[index]
                )
            return index, [
                _evaluate_single_model(rows, design, learners[index])
                for design in designs
            ]

        run_order = sorted(
            range(len(learners)),
            key=lambda index: -_estimate_training_cost(tree_params[index]),
        )
        yield from run_as_completed(
            spark,
            [partial(evaluate_learner, index) for index in run_order],
            max_concurrency,
        )


def cross_validate(
    rows: DataFrame,
    features: FeatureGroups,
    learners: Sequence[Learner],
    train: TrainingConfig,
) -> Iterator[tuple[int, list[EvaluationResult]]]:
    """Run :func:`assess` on stratified folds shared by all learners, fitting each fold's preprocessing on the others."""
    rows = with_folds(rows, train.cv_folds, train.random_state)
    held_out_filters = [col("fold") == fold for fold in range(train.cv_folds)]
    preprocessings = fit_on_subsets(
        rows, features, [~is_held_out for is_held_out in held_out_filters]
    )
    return assess(
        rows, list(map(TrainingSpec, preprocessings, held_out_filters)), learners, train
    )


def _estimate_training_cost(tree_params: TreeParams) -> int:
    """Estimate relative training time: each tree costs its own splits plus a fixed overhead equal to 20 splits."""
    return tree_params.trees * (
        20 + min(tree_params.max_leaves or 256, 2 ** (tree_params.max_depth or 8))
    )


def _build_row_blocks(
    rows: DataFrame, designs: Sequence[TrainingSpec], training_set: TrainingSet
) -> list[RowBlocks]:
    """Build the row blocks for each spec, materializing them once per distinct source."""
    jobs_by_source = {
        d.source: partial(RowBlocks.of, rows, d, training_set.columns[d.source])
        for d in designs
    }
    blocks_by_source = dict(
        zip(
            jobs_by_source,
            run_concurrently(rows.sparkSession, *jobs_by_source.values()),
        )
    )
    return [blocks_by_source[design.source] for design in designs]


def _evaluate_models_batched(
    training_set: TrainingSet,
    designs: Sequence[TrainingSpec],
    blocks: Sequence[RowBlocks],
    tree_params: TreeParams,
) -> list[EvaluationResult]:
    """Train and evaluate every spec's model in one query. Trees stay on the executors; only metrics are collected."""
    spark = blocks[0].stored.sparkSession
    range_dfs = []
    timers = [
        (create_time_accumulator(spark), create_time_accumulator(spark))
        for _ in designs
    ]
    for i, (fit_timer, score_timer) in enumerate(timers):
        packs_df = training_set.grown(i, tree_params, fit_timer)
        base_margin = training_set.base_margin(i, tree_params)
        scored_df = blocks[i].score_ranges(
            packs_df, designs[i].inputs, base_margin, tree_params.boosted, score_timer
        )
        range_dfs.append(scored_df.withColumn("design_no", lit(i).cast("bigint")))
    summaries = summarize_ranges(
        reduce(DataFrame.unionByName, range_dfs), ["design_no", "held_out"]
    ).collect()
    return [
        EvaluationResult(
            _metrics_by_dataset([row for row in summaries if row["design_no"] == i]),
            fit_timer.value,
            score_timer.value,
        )
        for i, (fit_timer, score_timer) in enumerate(timers)
    ]


def _evaluate_single_model(
    rows: DataFrame, design: TrainingSpec, learner: Learner
) -> EvaluationResult:
    start_time = time.perf_counter()
    model = fit_classifier(
        rows.filter(~design.held_out), design.inputs.features, learner
    )
    fit_end_time = time.perf_counter()
    columns = (
        design.held_out.alias("held_out"),
        col(TARGET).alias("label"),
        model.probability().alias("score"),
    )
    metrics_df = evaluation.evaluate(materialize(rows.select(*columns)), ["held_out"])
    metrics = _metrics_by_dataset(
        metrics_df.select("held_out", *CONFUSION_COLUMNS, *METRICS).collect()
    )
    return EvaluationResult(
        metrics, fit_end_time - start_time, time.perf_counter() - fit_end_time
    )


def _metrics_by_dataset(summaries: Sequence[Row]) -> dict[str, dict[str, float]]:
    metrics = {
        TEST if row["held_out"] else TRAIN: {
            name: row[name] for name in CONFUSION_COLUMNS + METRICS
        }
        for row in summaries
    }
    return {TRAIN: _EMPTY_METRICS, TEST: _EMPTY_METRICS} | metrics
