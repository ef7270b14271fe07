"""Brute-force reference implementations of the library's computations, written directly from their definitions."""

import json
import math
import re
import statistics
from itertools import combinations

import numpy as np

from riskloom.sources.schemas import MODEL_INPUTS
from riskloom.trees.ensemble import LEAF, NODE_DTYPE, Ensemble

EXPECTED_KEYS = [name.upper() for name in MODEL_INPUTS]


def get_model_input(row: dict, name: str) -> float | None:
    value = row[name]
    if value is None or math.isnan(value):
        return None
    if name == "amt_goods_price":
        return math.log(value) if value > 0 else None
    return value


def fit_input_scaling(rows: list[dict], name: str) -> dict | None:
    values = [get_model_input(row, name) for row in rows]
    if all(value is None for value in values):
        return None
    median = statistics.median(value for value in values if value is not None)
    imputed = [median if value is None else value for value in values]
    return {
        "name": name,
        "median": median,
        "mean": statistics.mean(imputed),
        "scale": statistics.pstdev(imputed) or 1.0,
    }


def standardize(row: dict, scaling: dict) -> float:
    value = get_model_input(row, scaling["name"])
    return (
        (scaling["median"] if value is None else value) - scaling["mean"]
    ) / scaling["scale"]


def standardized(model: dict, row: dict) -> list[float]:
    return [standardize(row, scaling) for scaling in model["inputs"]]


def tree_value(tree: list[dict], inputs, known, node_idx: int = 0) -> float:
    node = tree[node_idx]
    if node.get("input_no") in (None, LEAF):
        return node["leaf_value"]
    children = node["left_node"], node["right_node"]
    if node["input_no"] in known:
        return tree_value(
            tree,
            inputs,
            known,
            children[int(inputs[node["input_no"]] > node["threshold"])],
        )
    return (
        sum(
            tree[child]["cover"] * tree_value(tree, inputs, known, child)
            for child in children
        )
        / node["cover"]
    )


def margin(model: dict, inputs, known=None) -> float:
    known = range(len(inputs)) if known is None else known
    return model["base_margin"] + sum(
        tree_value(tree, inputs, known) for tree in model["trees"]
    )


def logistic(value: float) -> float:
    return 1 / (1 + math.exp(-value))


def probability(model: dict, row: dict) -> float:
    return logistic(margin(model, standardized(model, row)))


def log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))


def shapley_values(model: dict, inputs) -> list[float]:
    """Sum each input's weighted marginal contributions over all subsets of the other inputs."""
    n = len(inputs)
    subsets = [
        frozenset(known)
        for size in range(n + 1)
        for known in combinations(range(n), size)
    ]
    margins = {known: margin(model, inputs, known) for known in subsets}
    return [
        sum(
            (margins[s | {idx}] - margins[s]) / n / math.comb(n - 1, len(s))
            for s in subsets
            if idx not in s
        )
        for idx in range(n)
    ]


def roc_auc(labels, scores) -> float:
    labels, scores = np.array(labels), np.array(scores)
    negatives = scores[labels == 0]
    concordance = [
        np.mean(score > negatives) + np.mean(score == negatives) / 2
        for score in scores[labels == 1]
    ]
    return float(np.mean(concordance))


def f1(labels, scores, threshold: float) -> float:
    labels = np.array(labels)
    predicted = np.array(scores) >= threshold
    return float(2 * labels[predicted].sum() / max(1, predicted.sum() + labels.sum()))


def parse_request(body: str | None) -> tuple[str, list[str], dict]:
    """Return the status, any missing keys and, for a valid request, the parsed feature values."""

    def reject(text):
        raise ValueError(text)

    def parse_number(value):
        if isinstance(value, str) and not re.fullmatch(
            r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", value
        ):
            reject(value)
        return (
            None
            if value is None
            else float(value) if math.isfinite(float(value)) else reject(value)
        )

    try:
        payload = json.loads(body, parse_constant=reject)
    except (TypeError, ValueError):
        payload = None
    if not payload or not isinstance(payload, dict):
        return "no_payload", [], {}
    if missing_keys := [key for key in EXPECTED_KEYS if key not in payload]:
        return "missing_features", missing_keys, {}
    try:
        return (
            "ok",
            [],
            {key.lower(): parse_number(payload[key]) for key in EXPECTED_KEYS},
        )
    except (TypeError, ValueError, OverflowError):
        return "inference_failed", [], {}


def to_ensemble(trees: list[list[dict]]) -> Ensemble:
    def to_record(node):
        return tuple(
            LEAF if node.get(name) is None else node[name] for name in NODE_DTYPE.names
        )

    return Ensemble.of(
        [np.array([to_record(node) for node in tree], NODE_DTYPE) for tree in trees]
    )


def to_node_dicts(ensemble: Ensemble) -> list[list[dict]]:
    return [
        [dict(zip(NODE_DTYPE.names, node)) for node in tree.tolist()]
        for tree in ensemble
    ]
