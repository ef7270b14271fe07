"""Convert encoded rows to NumPy matrices: raw values for scoring and binned values for training."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

# Numeric features with more distinct values than this are binned at approximate quantiles.
MAX_BINS = 256
# Encode batches in slices of this many cells (32 MB) to bound memory regardless of category cardinality.
CELLS_PER_SLICE = 1 << 22


def to_matrix(
    codes: pa.Array | pa.ChunkedArray, one_hot_sizes: Sequence[int | None]
) -> np.ndarray:
    """Convert Arrow lists with one value per feature to an encoded matrix, skipping null lists.

    For a feature with a one-hot size, the value is the category index to set to 1.
    """
    return _encode_columns(to_columns(codes, len(one_hot_sizes)), one_hot_sizes).astype(
        float, copy=False
    )


def iter_matrices(
    codes: pa.Array, one_hot_sizes: Sequence[int | None]
) -> Iterator[np.ndarray]:
    """Apply :func:`to_matrix` to row slices of bounded size. An empty batch yields one empty matrix."""
    slice_size = _rows_per_slice(one_hot_sizes)
    for start in range(0, max(len(codes), 1), slice_size):
        yield to_matrix(codes.slice(start, slice_size), one_hot_sizes)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def to_columns(codes: pa.Array | pa.ChunkedArray, num_features: int) -> np.ndarray:
    if isinstance(codes, pa.ChunkedArray):
        codes = codes.combine_chunks()
    return codes.flatten().to_numpy(zero_copy_only=False).reshape(-1, num_features).T


def bin_dtype(one_hot_size: int | None) -> np.dtype:
    return np.min_scalar_type(one_hot_size or MAX_BINS - 1)


def bin_numbers(
    column: np.ndarray, edges: np.ndarray, one_hot_size: int | None
) -> np.ndarray:
    """Map values to bin indices. Unknown categories share an extra bin; values above all edges use the last bin."""
    bins = (
        np.where(column < 0, one_hot_size, column)
        if one_hot_size
        else np.searchsorted(edges[:-1], column)
    )
    return bins.astype(bin_dtype(one_hot_size))


def iter_bin_matrices(
    columns: Sequence[np.ndarray], one_hot_sizes: Sequence[int | None]
) -> Iterator[np.ndarray]:
    """Like :func:`iter_matrices`, but encode binned columns for trees whose thresholds are bin indices."""
    slice_size = _rows_per_slice(one_hot_sizes)
    for start in range(0, len(columns[0]), slice_size):
        yield _encode_columns(
            [column[start : start + slice_size] for column in columns], one_hot_sizes
        ).astype(bin_dtype(None))


@dataclass(frozen=True, eq=False)
class BinnedRows:
    """Labelled rows with one bin index per feature. Each category has its own bin instead of a one-hot column.

    ``sizes`` and ``firsts`` hold each feature's bin count and starting offset. Each bin maps to a candidate split of
    the encoded matrix at ``input_no`` and ``threshold``, which routes that category, or values above that bin, right.
    """

    bins: np.ndarray
    labels: np.ndarray
    is_category: np.ndarray
    sizes: np.ndarray
    firsts: np.ndarray
    input_no: np.ndarray
    threshold: np.ndarray

    @classmethod
    def of(
        cls,
        codes: pa.Array | pa.ChunkedArray,
        one_hot_sizes: Sequence[int | None],
        labels: np.ndarray,
    ):
        """Bin rows that contain no unknown categories. Bin edges are computed from all rows, without sampling."""
        bins = []
        input_indices = []
        thresholds = []
        offset = 0
        for column, size in zip(to_columns(codes, len(one_hot_sizes)), one_hot_sizes):
            edges = np.full(size, 0.5) if size else _compute_bin_edges(column)
            bins.append(
                (column if size else np.searchsorted(edges, column)).astype(
                    np.min_scalar_type(len(edges) - 1)
                )
            )
            input_indices.append(offset + np.arange(len(edges)) * bool(size))
            thresholds.append(edges)
            offset += size or 1
        sizes = np.array([len(edges) for edges in thresholds])
        is_category = np.array(list(map(bool, one_hot_sizes)))
        splits = np.concatenate(input_indices), np.concatenate(thresholds)
        return cls(
            np.column_stack(bins),
            labels.astype(np.int8),
            is_category,
            sizes,
            sizes.cumsum() - sizes,
            *splits,
        )

    @classmethod
    def joined(cls, columns: Sequence[BinnedRows]) -> BinnedRows:
        """Concatenate independently binned features of the same rows column-wise."""
        metadata = zip(
            *(
                (column.is_category, column.sizes, column.input_no, column.threshold)
                for column in columns
            )
        )
        is_category, sizes, input_indices, threshold = map(np.concatenate, metadata)
        widths = np.where(is_category, sizes, 1)
        input_indices += (widths.cumsum() - widths).repeat(sizes)
        bins = np.hstack([column.bins for column in columns])
        return cls(
            bins,
            columns[0].labels,
            is_category,
            sizes,
            sizes.cumsum() - sizes,
            input_indices,
            threshold,
        )

    def by_bin_number(self) -> BinnedRows:
        """Return a copy with each numeric threshold replaced by its bin index."""
        bin_indices = np.arange(len(self.threshold)) - self.firsts.repeat(self.sizes)
        return replace(
            self,
            threshold=np.where(
                self.is_category.repeat(self.sizes), self.threshold, bin_indices
            ),
        )


def _encode_columns(
    columns: Sequence[np.ndarray], one_hot_sizes: Sequence[int | None]
) -> np.ndarray:
    encoded = [
        column[:, None] == np.arange(size) if size else column
        for column, size in zip(columns, one_hot_sizes)
    ]
    return np.column_stack(encoded)


def _rows_per_slice(one_hot_sizes: Sequence[int | None]) -> int:
    return max(1, CELLS_PER_SLICE // sum(size or 1 for size in one_hot_sizes))


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return the upper edge of each bin."""
    values, counts = np.unique(column, return_counts=True)
    edge_indices = np.arange(len(values))
    if len(values) > MAX_BINS:
        edge_indices = np.unique(
            np.searchsorted(
                counts.cumsum(), np.arange(1, MAX_BINS + 1) * len(column) / MAX_BINS
            )
        )
    gaps = np.diff(values, append=values[-1] + 1)
    # Place edges just below each gap's midpoint, since unseen, evenly spaced amounts could fall exactly on it.
    return values[edge_indices] + 0.499 * gaps[edge_indices]
