"""Apply a fitted credit default classifier to batch or streaming DataFrames, adding probabilities and attributions.

Imputation, scaling and category lookups run as JVM expressions. One value per feature is passed in Arrow batches
to Python, where the trees are evaluated. The trees are broadcast after a size check.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, exp, when

from riskloom.functions.metrics import predict_label
from riskloom.operators.preprocessing import Preprocessing
from riskloom.session import ship_task_code
from riskloom.sources.tables import require_columns
from riskloom.trees.ensemble import NODE_DTYPE, Ensemble
from riskloom.trees.matrices import to_list_array, iter_matrices
from riskloom.trees.shapley import Explainer

# Every Python worker keeps its own copy of the trees in memory. The production model takes 0.3 MB.
MAX_TREE_BYTES = 1 << 30


def require_broadcastable(num_nodes: int) -> None:
    if (size := num_nodes * NODE_DTYPE.itemsize) > MAX_TREE_BYTES:
        raise ValueError(
            f"{size} bytes of trees are too many to send to every task; limit their depth or number"
        )


@dataclass(frozen=True)
class Classifier:
    """A tree ensemble with its preprocessing. A row's margin is ``base_margin`` plus its leaf value from each tree.

    The margin is the log-odds of default for boosted trees, and the probability itself for a forest.
    """

    preprocessing: Preprocessing
    trees: Ensemble
    base_margin: float
    boosted: bool = True
    threshold: float | None = None
    model_id: int | None = None

    @property
    def feature_names(self) -> tuple[str, ...]:
        return self.preprocessing.features.names

    @property
    def base_value(self) -> float:
        """The expected margin when no feature is known. Adding a row's attributions to it gives the row's margin."""
        return self.base_margin + Explainer(self.trees).expected_total

    def predict(
        self, df: DataFrame, threshold: float, where: Column | None = None
    ) -> DataFrame:
        """Add ``prediction`` and ``probability`` columns. Both are null for rows that do not match ``where``."""
        require_columns(df.columns, self.feature_names, "the rows to score")
        probability = (
            self.probability() if where is None else when(where, self.probability())
        )
        prediction = predict_label(col("probability"), threshold).alias("prediction")
        return df.withColumn("probability", probability).select(
            *df.columns, prediction, "probability"
        )

    def probability(self) -> Column:
        return self.probabilities_after([len(self.trees)])[0]

    def probabilities_after(self, tree_counts: Sequence[int]) -> list[Column]:
        """Return the probability from the first ``n`` boosted trees for each ``n``, traversing the trees only once."""
        explainer = self._explainer
        sizes = self.preprocessing.one_hot_sizes

        @arrow_udf("array<double>")
        def tree_totals(codes: pa.Array) -> pa.Array:
            trees = explainer.value.trees
            return to_list_array(
                np.concatenate(
                    [
                        trees.totals(matrix, tree_counts)
                        for matrix in iter_matrices(codes, sizes)
                    ]
                )
            )

        totals = tree_totals(self.preprocessing.codes())
        return [
            self._probability_of(totals[i] + self.base_margin)
            for i in range(len(tree_counts))
        ]

    def explain(self, df: DataFrame, where: Column | None = None) -> DataFrame:
        """Add ``margin``, ``probability`` and ``attributions``, which are null for rows that do not match ``where``.

        There is one exact Shapley value per source feature, in model order; a one-hot encoded feature gets the sum
        over its encoded columns.
        """
        explainer = self._explainer
        sizes = self.preprocessing.one_hot_sizes
        feature_offsets = np.cumsum([0] + [size or 1 for size in sizes[:-1]])

        @arrow_udf("total double, attributions array<double>")
        def tree_attributions(codes: pa.Array) -> pa.Array:
            remaining_indices = np.flatnonzero(
                codes.is_valid().to_numpy(zero_copy_only=False)
            )
            trees = explainer.value.trees
            totals = np.zeros(len(codes))
            shap_values = np.zeros((len(codes), len(sizes)))
            for matrix in iter_matrices(codes, sizes):
                row_indices, remaining_indices = np.split(
                    remaining_indices, [len(matrix)]
                )
                totals[row_indices] = trees.totals(matrix, [len(trees)])[:, 0]
                shap_values[row_indices] = np.add.reduceat(
                    explainer.value.attributions(matrix), feature_offsets, axis=1
                )
            fields = {"total": totals, "attributions": to_list_array(shap_values)}
            return pa.StructArray.from_arrays(
                fields.values(), fields.keys(), mask=codes.is_null()
            )

        codes = self.preprocessing.codes()
        explained_df = df.withColumn(
            "explained",
            tree_attributions(codes if where is None else when(where, codes)),
        )
        margin = col("explained.total") + self.base_margin
        attributions = col("explained.attributions")
        output_columns = {
            "margin": margin,
            "probability": self._probability_of(margin),
            "attributions": attributions,
        }
        return explained_df.withColumns(output_columns).drop("explained")

    def _probability_of(self, margin: Column) -> Column:
        if self.boosted:
            return 1 / (1 + exp(-margin))
        return when(margin > 1, 1.0).otherwise(margin)

    @cached_property
    def _explainer(self) -> Broadcast:
        """The explainer and its trees, broadcast once and reused across columns and micro-batches."""
        require_broadcastable(len(self.trees.nodes))
        spark = SparkSession.active()
        ship_task_code(spark)
        return spark.sparkContext.broadcast(Explainer(self.trees))
