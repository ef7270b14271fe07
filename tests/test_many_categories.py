"""Tests that a model with thousands of categories is applied in bounded slices without changing the results."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from riskloom.operators.classifier import Classifier
from riskloom.operators.preprocessing import Preprocessing
from riskloom.operators.training import with_covers
from riskloom.trees.ensemble import LEAF, NODE_DTYPE, Ensemble
from riskloom.trees.matrices import CELLS_PER_SLICE, iter_matrices

NUM_CATEGORIES = 5_000


def test_slices_are_bounded_and_contain_each_non_null_row_once():
    towns = [None if town % 7 == 0 else town for town in range(2_000)]
    codes = pa.array(
        [None if town is None else [0.5, town] for town in towns],
        pa.list_(pa.float64()),
    )
    slices = list(iter_matrices(codes, [None, NUM_CATEGORIES]))
    assert len(slices) > 1 and max(matrix.size for matrix in slices) <= CELLS_PER_SLICE
    actual = np.concatenate([matrix[:, 1:].argmax(axis=1) for matrix in slices])
    assert actual.tolist() == [town for town in towns if town is not None]
    assert [
        matrix.shape for matrix in iter_matrices(codes[:0], [None, NUM_CATEGORIES])
    ] == [(0, NUM_CATEGORIES + 1)]


def test_scores_attributions_and_covers_for_multi_slice_batch(spark):
    stump = [
        (3, 0.5, 1, 2, 0.0, 0),
        (LEAF, 0.0, LEAF, LEAF, -1.0, 0),
        (LEAF, 0.0, LEAF, LEAF, 1.0, 0),
    ]
    preprocessing = Preprocessing(
        categorical={"town": [str(town) for town in range(NUM_CATEGORIES)]}
    )
    df = spark.range(0, 3_000, numPartitions=1).selectExpr(
        "id", "string(id % 4) AS town"
    )
    model = with_covers(
        Classifier(preprocessing, Ensemble.of([np.array(stump, NODE_DTYPE)]), 0.0), df
    )
    assert model.trees.nodes["cover"].tolist() == [3_000, 2_250, 750]

    # The rows excluded by the predicate span one full slice and part of the next.
    explained_df = model.explain(df, where=col("id") >= 1_000).withColumn(
        "scored", model.probability()
    )
    for row in explained_df.collect():
        margin = 1.0 if row["town"] == "3" else -1.0
        assert row["scored"] == pytest.approx(1 / (1 + np.exp(-margin)))
        expected = (
            (margin, pytest.approx([margin + 0.5]))
            if row["id"] >= 1_000
            else (None, None)
        )
        assert (row["margin"], row["attributions"]) == expected
