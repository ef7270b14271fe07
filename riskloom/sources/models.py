"""Model persistence: the serving registry and the model snapshots written by training jobs.

A registry row stores boosted trees over numeric inputs. A model snapshot stores any classifier, including its
preprocessing and threshold, as a Parquet table with one row per tree and the model metadata in the first row.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, desc, lit, size, when
from pyspark.sql.types import DataType

from riskloom.operators.classifier import (
    MAX_TREE_BYTES,
    Classifier,
    require_broadcastable,
)
from riskloom.operators.preprocessing import (
    Preprocessing,
    Scaling,
    preprocessing_from_vocabulary,
)
from riskloom.session import create_local_df
from riskloom.sources.outputs import SnapshotTable
from riskloom.sources.run_log import utc_now
from riskloom.sources.schemas import TABLE_SCHEMAS, to_ddl
from riskloom.trees.ensemble import LEAF, NODE_DTYPE, Ensemble


class NoModelError(FileNotFoundError):
    """Raised when no saved model is available for scoring."""


def newest_models(registry: DataFrame, limit: int) -> list[Classifier]:
    """Return up to ``limit`` models in descending ID order, starting with the current model."""
    if not (models := _load_latest_models(registry, limit)):
        raise NoModelError(
            "The model registry is empty; train and export a model first"
        )
    return models


def iter_model_batches(
    registry: DataFrame, batch_size: int
) -> Iterator[list[Classifier]]:
    """Yield all models, newest first, in batches of up to ``batch_size`` to limit memory use."""
    batch = newest_models(registry, batch_size)
    while batch:
        yield batch
        batch = (
            _load_latest_models(
                registry.filter(col("model_id") < batch[-1].model_id), batch_size
            )
            if len(batch) == batch_size
            else []
        )


def build_registry_row(
    spark: SparkSession, model: Classifier, input_names: Sequence[str], model_id: int
) -> DataFrame:
    """Serialize ``model`` as a registry row with all ``input_names``, including those with no values in training."""
    if not model.boosted or model.feature_names != tuple(model.preprocessing.numeric):
        raise ValueError(
            "The registry holds boosted trees over numeric inputs only; serve this model from its folder"
        )
    scalings = (
        dict.fromkeys(input_names, Scaling(0.0, 0.0, 1.0)) | model.preprocessing.numeric
    )
    inputs = [
        {"name": name, "median": s.median, "mean": s.mean, "scale": s.scale}
        for name, s in scalings.items()
    ]
    nodes = model.trees.nodes.copy()
    input_indices = [input_names.index(name) for name in model.feature_names]
    nodes["input_no"] = np.where(
        nodes["input_no"] == LEAF, LEAF, np.take(input_indices, nodes["input_no"])
    )
    trees = pa.ListArray.from_arrays(
        [0, len(model.trees)], _to_arrow(Ensemble(nodes, model.trees.starts))
    )
    row = pa.table(
        {
            "model_id": [model_id],
            "base_margin": [model.base_margin],
            "inputs": [inputs],
            "trees": trees,
        }
    )
    return (
        spark.createDataFrame(row)
        .withColumn("saved_at", utc_now())
        .to(DataType.fromDDL(to_ddl(TABLE_SCHEMAS["saved_models"])))
    )


def save_model(snapshot: SnapshotTable, model: Classifier, tag: str = "model") -> None:
    metadata = {
        "preprocessing": model.preprocessing.to_json(),
        "base_margin": model.base_margin,
        "boosted": model.boosted,
        "threshold": model.threshold,
    }
    metadata_column = [json.dumps(metadata)] + [None] * (len(model.trees) - 1)
    arrow_table = pa.table(
        {
            "tree_no": np.arange(len(model.trees)),
            "nodes": _to_arrow(model.trees),
            "model": metadata_column,
        }
    )
    snapshot.replace(snapshot.spark.createDataFrame(arrow_table).coalesce(1), tag)


def load_model(snapshot: SnapshotTable) -> Classifier:
    if not snapshot.latest():
        raise NoModelError(
            f"No model has been saved in {snapshot.path}; train one first"
        )
    trees_df = snapshot.read()
    require_broadcastable(trees_df.agg(F.sum(size("nodes"))).first()[0])
    arrow_table = trees_df.toArrow().sort_by("tree_no")
    metadata = json.loads(arrow_table["model"][0].as_py())
    preprocessing = Preprocessing.from_json(metadata.pop("preprocessing"))
    return Classifier(
        preprocessing, _from_arrow(arrow_table["nodes"].combine_chunks()), **metadata
    )


def save_preprocessing(snapshot: SnapshotTable, preprocessing: Preprocessing) -> None:
    snapshot.replace(
        create_local_df(
            snapshot.spark, [(preprocessing.to_json(),)], "preprocessing string"
        )
    )


def load_preprocessing(snapshot: SnapshotTable) -> Preprocessing:
    """Load preprocessing written by :func:`save_preprocessing`, or build it from a saved category vocabulary."""
    saved_df = snapshot.read()
    if "preprocessing" in saved_df.columns:
        return Preprocessing.from_json(saved_df.first()["preprocessing"])
    return preprocessing_from_vocabulary(saved_df)


def _load_latest_models(registry: DataFrame, limit: int) -> list[Classifier]:
    node_count = aggregate("trees", lit(0), lambda acc, tree: acc + size(tree))
    columns = {
        "nodes": node_count,
        "trees": when(
            node_count <= MAX_TREE_BYTES // NODE_DTYPE.itemsize, col("trees")
        ),
    }
    arrow_table = (
        registry.orderBy(desc("model_id")).limit(limit).withColumns(columns).toArrow()
    )
    require_broadcastable(max(arrow_table["nodes"].to_pylist(), default=0))
    return [
        Classifier(
            Preprocessing(
                {
                    i["name"]: Scaling(i["median"], i["mean"], i["scale"])
                    for i in row["inputs"]
                }
            ),
            _from_arrow(trees.values),
            row["base_margin"],
            model_id=row["model_id"],
        )
        for row, trees in zip(
            arrow_table.drop_columns("trees").to_pylist(), arrow_table["trees"]
        )
    ]


def _from_arrow(trees: pa.ListArray) -> Ensemble:
    arrow_nodes = trees.flatten()
    nodes = np.zeros(len(arrow_nodes), NODE_DTYPE)
    for name in NODE_DTYPE.names:
        nodes[name] = arrow_nodes.field(name).fill_null(
            0 if NODE_DTYPE[name].kind == "f" else LEAF
        )
    offsets = trees.offsets.to_numpy().astype(np.int64)
    return Ensemble(nodes, offsets - offsets[0])


def _to_arrow(trees: Ensemble) -> pa.ListArray:
    """Convert trees to Arrow node lists. Leaves set only value and cover; internal nodes set all fields but value."""
    is_leaf = trees.nodes["input_no"] == LEAF
    null_masks = dict.fromkeys(NODE_DTYPE.names, is_leaf) | {
        "leaf_value": ~is_leaf,
        "cover": None,
    }
    fields = [
        pa.array(trees.nodes[name].copy(), mask=mask)
        for name, mask in null_masks.items()
    ]
    return pa.ListArray.from_arrays(
        trees.starts, pa.StructArray.from_arrays(fields, NODE_DTYPE.names)
    )
