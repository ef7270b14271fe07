"""Learners implemented as Spark ML pipelines, which evaluate every split on all rows.

Spark ML grows all trees of a forest in the same few passes, so it is the default for a single forest. Its boosting
runs one job per level of each tree and supports neither a leaf limit nor regularization. A fitted pipeline is converted
to the same :class:`Classifier` that the exact trainer returns, so it is saved, served and explained in the same way.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from riskloom.config import FeatureGroups, Learner
from riskloom.operators.classifier import Classifier, require_broadcastable
from riskloom.operators.learners import rules_of
from riskloom.operators.preprocessing import Preprocessing, fit_preprocessing
from riskloom.session import new_scratch_path, get_shared_dir
from riskloom.sources.schemas import KEY, TARGET
from riskloom.trees.ensemble import NODE_DTYPE, Ensemble

logger = logging.getLogger(__name__)

WEIGHT_COLUMN = "class_weight"

# Spark ML's maximum tree depth, and the hyperparameters it does not support.
MAX_DEPTH = 30
IGNORED_SETTINGS = (
    "num_leaves",
    "reg_alpha",
    "reg_lambda",
    "gamma",
    "min_child_weight",
    "min_samples_split",
)

# Spark ML draws random numbers per partition, so the partition count depends only on the row count, not the cluster.
_ROWS_PER_TASK = 250_000
_MIN_ROWS_PER_TASK = 2_000
_SMALL_INPUT_TASKS = 8


class FeatureEncoder(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """A pipeline stage that fits the preprocessing for all feature groups."""

    groups = Param(Params._dummy(), "groups", "feature names by group")

    def __init__(self, features: FeatureGroups = FeatureGroups()):
        super().__init__()
        self._set(groups=features.by_group)

    def _fit(self, dataset: DataFrame) -> FeatureEncoderModel:
        return FeatureEncoderModel(
            fit_preprocessing(dataset, FeatureGroups(**self.getOrDefault(self.groups)))
        )


class FeatureEncoderModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted pipeline stage that adds the encoded vector as ``features``."""

    fitted = Param(Params._dummy(), "fitted", "the fitted preprocessing as JSON")

    def __init__(self, preprocessing: Preprocessing = Preprocessing()):
        super().__init__()
        self._set(fitted=preprocessing.to_json())

    @property
    def preprocessing(self) -> Preprocessing:
        return Preprocessing.from_json(self.getOrDefault(self.fitted))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            "features", array_to_vector(self.preprocessing.vector())
        )


def create_pipeline(features: FeatureGroups, learner: Learner) -> Pipeline:
    """Build a pipeline of preprocessing and learner. Class balancing requires a ``class_weight`` input column."""
    params = rules_of(learner)
    if ignored := [name for name in learner.settings if name in IGNORED_SETTINGS]:
        logger.warning(
            "Spark ML has no settings %s; they are ignored", ", ".join(ignored)
        )
    if not params.max_depth or params.max_depth > MAX_DEPTH:
        logger.warning("Spark ML grows trees to a depth of %d at most", MAX_DEPTH)
    if params.boosted:
        estimator = GBTClassifier(
            maxIter=params.trees,
            stepSize=params.learning_rate,
            subsamplingRate=params.row_share,
        )
    else:
        estimator = RandomForestClassifier(
            numTrees=params.trees, bootstrap=params.bootstrap
        )
    estimator.setParams(
        labelCol=TARGET, seed=params.seed, minInstancesPerNode=params.min_leaf_rows
    )
    estimator.setMaxDepth(min(params.max_depth or MAX_DEPTH, MAX_DEPTH))
    estimator.setFeatureSubsetStrategy(params.split_columns or str(params.column_share))
    return Pipeline(
        stages=[
            FeatureEncoder(features),
            estimator.setWeightCol(WEIGHT_COLUMN) if params.balanced else estimator,
        ]
    )


def fit_with_spark_ml(
    df: DataFrame, features: FeatureGroups, learner: Learner
) -> Classifier:
    """Fit the pipeline. Its sampling depends on row order, so the input is first repartitioned and sorted by key."""
    get_shared_dir(df.sparkSession)
    class_counts = df.agg(*[count_if(col(TARGET) == label) for label in (0, 1)]).first()
    if not sum(class_counts):
        raise ValueError("There are no rows to train on")
    num_partitions = max(
        1,
        sum(class_counts) // _ROWS_PER_TASK,
        min(_SMALL_INPUT_TASKS, sum(class_counts) // _MIN_ROWS_PER_TASK),
    )
    weighted_df = df.withColumn(
        WEIGHT_COLUMN, lit(rules_of(learner).class_weights(class_counts))[col(TARGET)]
    )
    partitioned_df = weighted_df.repartition(num_partitions, KEY).sortWithinPartitions(
        KEY
    )
    encoder, estimator = create_pipeline(features, learner).getStages()
    return pipeline_to_classifier(
        df.sparkSession,
        Pipeline(stages=[encoder.fit(df), estimator]).fit(partitioned_df),
    )


def pipeline_to_classifier(
    spark: SparkSession, pipeline_model: PipelineModel
) -> Classifier:
    """Convert a fitted pipeline to a :class:`Classifier` by reading the node table that Spark ML saves."""
    encoder, model = pipeline_model.stages
    require_broadcastable(model.totalNumNodes)
    boosted = isinstance(model, GBTClassificationModel)
    path = new_scratch_path(spark)
    model.save(path)
    positive_rate_sql = "coalesce(get(impurityStats, 1) / (impurityStats[0] + get(impurityStats, 1)), 0)"
    nodes_df = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
    nodes_df = nodes_df.selectExpr(
        "treeID AS tree_no",
        "id",
        "split.featureIndex AS input_no",
        "coalesce(get(split.leftCategoriesOrThreshold, 0), 0) AS threshold",
        "leftChild AS left_node",
        "rightChild AS right_node",
        f"{'prediction' if boosted else positive_rate_sql} AS leaf_value",
        "rawCount AS cover",
    )
    table = nodes_df.toArrow().sort_by([("tree_no", "ascending"), ("id", "ascending")])
    nodes = np.zeros(len(table), NODE_DTYPE)
    tree_ids = table["tree_no"].to_numpy()
    for name in NODE_DTYPE.names:
        nodes[name] = table[name]

    # Spark's boosted margin is half the log-odds, and a forest takes the mean of its trees.
    weights = np.array(model.treeWeights)
    nodes["leaf_value"] *= (2 * weights if boosted else weights / len(weights))[
        tree_ids
    ]
    ensemble = Ensemble(nodes, np.searchsorted(tree_ids, range(len(weights) + 1)))
    return Classifier(encoder.preprocessing, ensemble, base_margin=0.0, boosted=boosted)
