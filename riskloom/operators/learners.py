"""Learner registry: defaults, supported hyperparameters and search spaces for each algorithm."""

from __future__ import annotations

import logging
import random
from dataclasses import replace
from itertools import product
from typing import Any

from riskloom.config import Learner
from riskloom.trees.rules import TreeParams

logger = logging.getLogger(__name__)

DEFAULT_HYPERPARAMETERS = {
    "leafwise_boosting": TreeParams(
        boosted=True, trees=100, learning_rate=0.1, max_leaves=31, min_leaf_rows=20
    ),
    "depthwise_boosting": TreeParams(
        boosted=True,
        trees=100,
        learning_rate=0.3,
        max_depth=6,
        min_leaf_hessian=1,
        l2=1,
    ),
    "random_forest": TreeParams(
        boosted=False, trees=100, split_columns="sqrt", bootstrap=True
    ),
}

# Candidate values for hyperparameter search. A max_depth of -1 or None means unlimited.
SEARCH_SPACES = {
    "leafwise_boosting": {
        "n_estimators": (50, 100, 200, 300, 500),
        "max_depth": (3, 5, 7, 9, 11, -1),
        "learning_rate": (0.01, 0.05, 0.1, 0.2),
        "num_leaves": (15, 31, 63, 127),
        "subsample": (0.6, 0.7, 0.8, 0.9, 1.0),
        "colsample_bytree": (0.6, 0.7, 0.8, 0.9, 1.0),
        "min_child_samples": (5, 10, 20, 30),
        "reg_alpha": (0.0, 0.1, 0.5, 1.0),
        "reg_lambda": (0.0, 0.1, 0.5, 1.0),
    },
    "depthwise_boosting": {
        "n_estimators": (50, 100, 200, 300, 500),
        "max_depth": (3, 5, 7, 9, 11),
        "learning_rate": (0.01, 0.05, 0.1, 0.2),
        "subsample": (0.6, 0.7, 0.8, 0.9, 1.0),
        "colsample_bytree": (0.6, 0.7, 0.8, 0.9, 1.0),
        "min_child_weight": (1, 3, 5, 7),
        "gamma": (0.0, 0.1, 0.2, 0.3, 0.4),
    },
    "random_forest": {
        "n_estimators": (50, 100, 200, 300, 500),
        "max_depth": (5, 10, 15, 20, 25, 30, None),
        "min_samples_split": (2, 5, 10, 15, 20),
        "min_samples_leaf": (1, 2, 4, 8, 10),
        "max_features": ("sqrt", "log2", None),
        "bootstrap": (True, False),
        "class_weight": ("balanced", None),
    },
}


def _parse_count(value: Any) -> int:
    if float(value) < 1 or float(value) % 1:
        raise ValueError("a whole number from 1 up is needed")
    return int(float(value))


def _parse_limit(value: Any) -> int | None:
    return None if value is None or float(value) <= 0 else _parse_count(value)


def _share(value: Any) -> float:
    if not 0 < float(value) <= 1:
        raise ValueError("a number above 0 and at most 1 is needed")
    return float(value)


def _parse_penalty(value: Any) -> float:
    if not float(value) >= 0:
        raise ValueError("a number from 0 up is needed")
    return float(value)


def _make_choice_parser(choices: dict):
    def parse_choice(value: Any):
        if value not in choices:
            raise ValueError(f"one of {list(choices)} is needed")
        return choices[value]

    return parse_choice


# Maps each setting to its TreeParams field and the parser that validates its value.
_COMMON_SETTINGS = {
    "n_estimators": ("trees", _parse_count),
    "max_depth": ("max_depth", _parse_limit),
    "class_weight": ("balanced", _make_choice_parser({"balanced": True, None: False})),
    "random_state": ("seed", int),
}
_BOOSTING_SETTINGS = _COMMON_SETTINGS | {
    "learning_rate": ("learning_rate", _share),
    "num_leaves": ("max_leaves", _parse_limit),
    "subsample": ("row_share", _share),
    "colsample_bytree": ("column_share", _share),
    "min_child_samples": ("min_leaf_rows", _parse_count),
    "min_child_weight": ("min_leaf_hessian", _parse_penalty),
    "gamma": ("min_gain", _parse_penalty),
    "reg_alpha": ("l1", _parse_penalty),
    "reg_lambda": ("l2", _parse_penalty),
}
_FOREST_SETTINGS = _COMMON_SETTINGS | {
    "min_samples_split": ("min_split_rows", _parse_count),
    "min_samples_leaf": ("min_leaf_rows", _parse_count),
    "max_features": (
        "split_columns",
        _make_choice_parser({"sqrt": "sqrt", "log2": "log2", None: None}),
    ),
    "bootstrap": ("bootstrap", _make_choice_parser({True: True, False: False})),
}
_KEYWORD_LITERALS = {"None": None, "True": True, "False": False}


def rules_of(learner: Learner) -> TreeParams:
    """Validate and parse a learner config. Values may be strings; unsupported settings are logged and ignored."""
    defaults = DEFAULT_HYPERPARAMETERS[_validate_algorithm(learner.algorithm)]
    supported_settings = _BOOSTING_SETTINGS if defaults.boosted else _FOREST_SETTINGS
    overrides = {}
    for name, value in learner.settings.items():
        if name not in supported_settings:
            logger.warning(
                "%s has no setting %s; it is ignored", learner.algorithm, name
            )
            continue
        field_name, parser = supported_settings[name]
        try:
            overrides[field_name] = parser(_KEYWORD_LITERALS.get(value, value))
        except (TypeError, ValueError) as error:
            raise ValueError(f"{name} cannot be {value!r}: {error}") from error
    return replace(defaults, **overrides)


def sample_trials(algorithm: str, num_trials: int, seed: int) -> list[Learner]:
    """Sample distinct hyperparameter combinations from the search space. Deterministic for a given seed."""
    search_space = SEARCH_SPACES[_validate_algorithm(algorithm)]
    grid = list(product(*search_space.values()))
    samples = random.Random(seed).sample(grid, min(num_trials, len(grid)))
    return [Learner(algorithm, dict(zip(search_space, values))) for values in samples]


def _validate_algorithm(algorithm: str) -> str:
    if algorithm not in DEFAULT_HYPERPARAMETERS:
        raise ValueError(
            f"Unknown learner {algorithm!r}; choose from {', '.join(DEFAULT_HYPERPARAMETERS)}"
        )
    return algorithm
