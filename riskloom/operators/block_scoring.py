"""Compute exact metrics without collecting models to the driver, by joining their trees to the rows on the executors.

Rows are binned once, materialized in blocks at about one byte per value, and reused for any number of models. Each task
scores its blocks against a stream of tree packs, keeping one pack in memory at a time. Scores are counted, sorted and
split into ranges, so the shuffle moves one row per block and range rather than one per score.
"""

from __future__ import annotations

import math
import time
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    monotonically_increasing_id,
    try_divide,
)

from riskloom.functions.metrics import (
    CONFUSION_COLUMNS,
    DEFAULT_THRESHOLD,
    decision_metrics,
)
from riskloom.operators.preprocessing import Preprocessing
from riskloom.operators.training import TrainingSpec
from riskloom.session import materialize
from riskloom.sources.schemas import TARGET
from riskloom.trees.growth import sigmoid
from riskloom.trees.matrices import (
    BinnedRows,
    to_columns,
    iter_bin_matrices,
    bin_numbers,
    bin_dtype,
)
from riskloom.trees.packs import unpack_ensemble

ROWS_PER_BLOCK = 1 << 18
ROWS_PER_RANGE = 500_000
_MAX_RANGES = 1 << 12
_PROBES_PER_RANGE = 16


@dataclass(frozen=True)
class RowBlocks:
    """Materialized row blocks, with one bin column per feature and one byte per row for its label and holdout flag.

    Every block starts with the same ``probes`` sample rows. They are excluded from the metrics; their scores give all
    tasks the same range boundaries.
    """

    stored: DataFrame
    names: Sequence[str]
    probes: int

    @classmethod
    def of(
        cls, rows: DataFrame, spec: TrainingSpec, columns: Mapping[str, BinnedRows]
    ) -> RowBlocks:
        """Bin ``rows`` into blocks, taking the bin edges from ``columns`` and the probes from its first rows."""
        row_count = rows.count()
        sizes = spec.preprocessing.one_hot_sizes
        num_partitions = math.ceil(row_count / ROWS_PER_BLOCK)
        num_probes = min(row_count // ROWS_PER_RANGE, _MAX_RANGES) * _PROBES_PER_RANGE
        edges, probe_bins = zip(
            *(
                (column.threshold, column.bins[:num_probes, 0])
                for column in columns.values()
            )
        )
        flags = (2 * spec.held_out.cast("int") + col(TARGET)).cast("byte").alias("kind")
        encoded_df = rows.coalesce(num_partitions).select(
            flags, spec.preprocessing.codes().alias("codes")
        )
        schema = ", ".join(f"{name} binary" for name in _block_columns(len(sizes)))
        blocks_df = encoded_df.mapInArrow(
            partial(_build_block_batches, sizes, edges, probe_bins, ROWS_PER_BLOCK),
            schema,
        )
        materialized_df = materialize(
            blocks_df.withColumn("block_no", monotonically_increasing_id())
        )
        return cls(
            materialized_df.coalesce(num_partitions), list(columns), len(probe_bins[0])
        )

    def score_ranges(
        self,
        packs: DataFrame,
        inputs: Preprocessing,
        base_margin: float,
        boosted: bool,
        clock: Accumulator,
    ) -> DataFrame:
        """Apply the trees in ``packs`` and return distinct scores with counts per block, held_out, label and range."""
        bins = array(
            [f"bins_{self.names.index(name)}" for name in inputs.features.names]
        ).alias("bins")
        blocks_df = self.stored.select("block_no", "kinds", bins)
        # Every scoring task reads this single shuffle partition, so a block is joined to all packs in the same task.
        pairs_df = (
            packs.select("first_tree", "pack")
            .repartition(1)
            .hint("shuffle_replicate_nl")
            .crossJoin(blocks_df)
        )
        score_batches = partial(
            _score_block_batches,
            inputs.one_hot_sizes,
            self.probes,
            base_margin,
            boosted,
            clock,
        )
        return pairs_df.mapInArrow(
            score_batches,
            "held_out boolean, label bigint, range_no bigint, scores binary, counts binary",
        )


def summarize_ranges(ranges_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute confusion counts, derived metrics and ROC AUC per group of ``keys``, which must include held_out."""
    by_range = ranges_df.groupBy(*keys, "range_no")
    schema_fields = [
        f"{name} {data_type}"
        for name, data_type in ranges_df.select(*keys, "range_no").dtypes
    ]
    schema_fields += [
        *(f"{name} bigint" for name in CONFUSION_COLUMNS),
        "pairs_in_order double",
    ]

    def aggregate_range(part: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            [
                {name: part[name][0].as_py() for name in (*keys, "range_no")}
                | _compute_range_counts(part)
            ]
        )

    positives = col("tp") + col("fn")
    negatives = col("fp") + col("tn")
    positives_above = (
        F.sum(positives).over(Window.partitionBy(*keys).orderBy(desc("range_no")))
        - positives
    )
    counts_df = by_range.applyInArrow(aggregate_range, ", ".join(schema_fields))
    counts_df = counts_df.withColumn(
        "pairs_in_order",
        col("pairs_in_order") + negatives * positives_above.cast("double"),
    )
    totals_df = counts_df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in (*CONFUSION_COLUMNS, "pairs_in_order")]
    )
    roc_auc = try_divide("pairs_in_order", positives.cast("double") * negatives)
    return totals_df.withColumns(decision_metrics() | {"roc_auc": roc_auc})


def _block_columns(num_features: int) -> list[str]:
    return ["kinds", *(f"bins_{i}" for i in range(num_features))]


def _build_block_batches(
    sizes: Sequence[int | None],
    edges: Sequence[np.ndarray],
    probes: Sequence[np.ndarray],
    block_rows: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    probe_prefix = [
        b"",
        *(bins.astype(bin_dtype(size)) for bins, size in zip(probes, sizes)),
    ]
    buffer = []

    def build_block() -> pa.RecordBatch:
        return pa.record_batch(
            [[b"".join(chunks)] for chunks in zip(probe_prefix, *buffer)],
            _block_columns(len(sizes)),
        )

    for batch in batches:
        bins = map(bin_numbers, to_columns(batch["codes"], len(sizes)), edges, sizes)
        buffer.append([batch["kind"].to_numpy().tobytes(), *bins])
        if sum(len(row_flags) for row_flags, *_ in buffer) >= block_rows:
            yield build_block()
            buffer.clear()
    if buffer:
        yield build_block()


def _score_block_batches(
    sizes: Sequence[int | None],
    probes: int,
    base_margin: float,
    boosted: bool,
    clock: Accumulator,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    totals, flags_by_block, first_tree = {}, {}, None
    for (pair,) in (
        batch.slice(i, 1).to_pylist() for batch in batches for i in range(len(batch))
    ):
        start_time = time.perf_counter()
        block_no = pair["block_no"]
        if pair["first_tree"] != first_tree:
            first_tree, trees = pair["first_tree"], unpack_ensemble(pair["pack"])
        columns = [
            np.frombuffer(bins, bin_dtype(size))
            for bins, size in zip(pair["bins"], sizes)
        ]
        pack_totals = [
            trees.totals(matrix, [len(trees)])[:, 0]
            for matrix in iter_bin_matrices(columns, sizes)
        ]
        # Sums of leaf values are exact, so the order in which the packs arrive does not matter.
        totals[block_no], flags_by_block[block_no] = (
            totals.get(block_no, 0) + np.concatenate(pack_totals),
            pair["kinds"],
        )
        clock.add(time.perf_counter() - start_time)
    for block_no, total in totals.items():
        scores = (
            sigmoid(base_margin + total)
            if boosted
            else (base_margin + total).clip(0, 1)
        )
        boundaries = np.unique(
            np.sort(scores[:probes])[_PROBES_PER_RANGE::_PROBES_PER_RANGE]
        )
        yield pa.RecordBatch.from_pylist(
            list(
                _split_scores_by_range(
                    scores[probes:],
                    np.frombuffer(flags_by_block[block_no], np.int8),
                    boundaries,
                )
            )
        )


def _split_scores_by_range(
    scores: np.ndarray, row_flags: np.ndarray, boundaries: np.ndarray
) -> Iterator[dict]:
    for flags in range(4):
        distinct_scores, counts = np.unique(
            scores[row_flags == flags], return_counts=True
        )
        split_points = distinct_scores.searchsorted(boundaries)
        group = {"held_out": flags >= 2, "label": flags % 2}
        for range_no, (range_scores, range_counts) in enumerate(
            zip(
                np.split(distinct_scores, split_points),
                np.split(counts.astype(np.int32), split_points),
            )
        ):
            if len(range_scores):
                yield group | {
                    "range_no": range_no,
                    "scores": range_scores.tobytes(),
                    "counts": range_counts.tobytes(),
                }


def _compute_range_counts(part: pa.Table) -> dict[str, float]:
    """Compute one range's confusion counts and concordant positive-negative pairs, counting ties as half."""
    (neg_scores, neg_counts), (pos_scores, pos_counts) = (
        _merge_score_counts(part.filter(part["label"].to_numpy() == label))
        for label in (0, 1)
    )
    cumulative_negatives = np.concatenate([[0], neg_counts.cumsum()])
    negatives_below = (
        cumulative_negatives[neg_scores.searchsorted(pos_scores, "left")]
        + cumulative_negatives[neg_scores.searchsorted(pos_scores, "right")]
    ) / 2
    tp = int(pos_counts[pos_scores >= DEFAULT_THRESHOLD].sum())
    fp = int(neg_counts[neg_scores >= DEFAULT_THRESHOLD].sum())
    counts = {
        "tp": tp,
        "fp": fp,
        "fn": int(pos_counts.sum()) - tp,
        "tn": int(neg_counts.sum()) - fp,
    }
    return counts | {"pairs_in_order": float((pos_counts * negatives_below).sum())}


def _merge_score_counts(part: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Merge the scores and counts of several blocks, sorted by ascending score."""
    scores = np.frombuffer(b"".join(part["scores"].to_pylist()))
    order = scores.argsort()
    return (
        scores[order],
        np.frombuffer(b"".join(part["counts"].to_pylist()), np.int32)[order],
    )
