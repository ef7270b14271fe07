"""Paths, feature lists and settings for all jobs, with defaults and a YAML loader."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, fields, replace
from typing import Any

import yaml

from riskloom.sources.schemas import INDICATOR_COLUMNS, KEY, MODEL_INPUTS, TARGET

# Numeric features that the feature build adds to the model inputs.
ENGINEERED_NUMERIC = (
    "years_employed",
    "utilization",
    "max_utilization",
    "mob",
    "amt_prin_bal_pay_avg",
    "max_install",
)
CARD_INDICATORS = ("max_dpd_ind", "min_pay_ind", "min_pay_2p5_ind")

EXACT, SPARK_ML = "exact", "spark_ml"


@dataclass(frozen=True)
class FeatureGroups:
    """Model input columns, grouped by encoding. Names are case-insensitive."""

    numeric: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()
    ordinal: tuple[str, ...] = ()
    flag: tuple[str, ...] = ()

    def __post_init__(self):
        for group, names in self.by_group.items():
            object.__setattr__(self, group, tuple(name.lower() for name in names or ()))
        if duplicates := sorted(
            {name for name in self.names if self.names.count(name) > 1}
        ):
            raise ValueError(
                f"Features are listed more than once: {', '.join(duplicates)}"
            )
        if {KEY, TARGET} & set(self.names):
            raise ValueError(f"Neither {KEY} nor {TARGET} can be a feature")

    def __add__(self, other: FeatureGroups) -> FeatureGroups:
        return FeatureGroups(
            **{
                group: names + other.by_group[group]
                for group, names in self.by_group.items()
            }
        )

    def without(self, excluded: Collection[str]) -> FeatureGroups:
        remaining = {
            group: [name for name in names if name not in excluded]
            for group, names in self.by_group.items()
        }
        return FeatureGroups(**remaining)

    @property
    def by_group(self) -> dict[str, tuple[str, ...]]:
        return {group.name: getattr(self, group.name) for group in fields(self)}

    @property
    def names(self) -> tuple[str, ...]:
        return self.numeric + self.categorical + self.ordinal + self.flag

    @property
    def types(self) -> dict[str, str]:
        """Mapping from feature name to group, in model input order."""
        return {name: group for group, names in self.by_group.items() for name in names}

    def holds_numbers(self, name: str) -> bool:
        return name in self.numeric or name in self.ordinal


BASE_FEATURES = FeatureGroups(numeric=MODEL_INPUTS)
ALL_FEATURES = FeatureGroups(
    numeric=MODEL_INPUTS + ENGINEERED_NUMERIC,
    categorical=(
        "employment_bkt",
        "occupation_type",
        "name_education_type",
        *INDICATOR_COLUMNS,
        *CARD_INDICATORS,
    ),
    ordinal=("cnt_children", "cnt_fam_members"),
    flag=("flag_own_car", "flag_own_realty"),
)


@dataclass(frozen=True)
class Learner:
    """Algorithm name, hyperparameter overrides and training backend for a learner."""

    algorithm: str
    settings: Mapping[str, Any] = field(default_factory=dict)
    trainer: str = EXACT

    def __post_init__(self):
        if self.trainer not in (EXACT, SPARK_ML):
            raise ValueError(
                f"Unknown trainer {self.trainer!r}; choose {EXACT} or {SPARK_ML}"
            )

    def with_settings(self, **overrides: Any) -> Learner:
        return replace(self, settings={**self.settings, **overrides})


# Hyperparameters of the production classifier.
BOOSTED_TREES = Learner(
    "leafwise_boosting",
    {
        "n_estimators": 300,
        "learning_rate": 0.05,
        "max_depth": 9,
        "num_leaves": 15,
        "min_child_samples": 5,
        "colsample_bytree": 0.8,
        "reg_alpha": 1.0,
        "reg_lambda": 1.0,
    },
)
RANDOM_FOREST = Learner(
    "random_forest",
    {"n_estimators": 50, "max_depth": 10, "min_samples_leaf": 10},
    SPARK_ML,
)


@dataclass(frozen=True)
class TrainingRunConfig:
    """Features and model for one training run, each defined inline or referenced by config section name."""

    features: FeatureGroups | str = "features"
    model: Learner | str = "model"

    def __post_init__(self):
        for name, section_type in {"features": FeatureGroups, "model": Learner}.items():
            if isinstance(value := getattr(self, name), Mapping):
                object.__setattr__(self, name, section_type(**value))

    def sections(self, config: Config) -> dict[str, Any]:
        return {
            name: getattr(config, value) if isinstance(value, str) else value
            for name, value in vars(self).items()
        }


@dataclass(frozen=True)
class TrainingConfig:
    """Train/test split and cross-validation settings, plus the row limit for the exact trainer."""

    test_size: float = 0.2
    random_state: int = 101
    use_cv: bool = False
    cv_folds: int = 5
    max_fit_rows: int = 500_000


@dataclass(frozen=True)
class Tuning:
    """Randomised hyperparameter search settings: learner, trial and fold counts, and the metric to maximise."""

    model_type: str = "leafwise_boosting"
    n_iter: int = 20
    cv_folds: int = 5
    scoring: str = "roc_auc"
    random_state: int = 42
    trainer: str = EXACT


@dataclass(frozen=True)
class SamplingConfig:
    """Applicant sampling settings for feature attribution reports."""

    size: int = 1000
    random_state: int = 42


@dataclass(frozen=True)
class Config:
    """Everything that a job needs to know; ``config.example.yaml`` describes each entry."""

    data_dir: str
    output_dir: str | None = None
    tables: Mapping[str, str] = field(default_factory=dict)
    model_dir: str | None = None
    preprocessing_dir: str | None = None
    experiment: str = "feature-selection"
    tuning_experiment: str = "parameter-search"
    run_name: str = ""
    features: FeatureGroups = BASE_FEATURES
    all_features: FeatureGroups = ALL_FEATURES
    model: Learner = BOOSTED_TREES
    forest: Learner = RANDOM_FOREST
    runs: tuple[TrainingRunConfig, ...] = (
        TrainingRunConfig(),
        TrainingRunConfig("all_features"),
    )
    train: TrainingConfig = TrainingConfig()
    tuning: Tuning = Tuning()
    sample: SamplingConfig = SamplingConfig()
    threshold: float = 0.42
    first_delivery: str = "2026-01-01 00:00:00"
    files_per_batch: int | None = None
    trigger_interval: str | None = None

    @classmethod
    def load(cls, path: str, **overrides: Any) -> Config:
        """Load a YAML config file. Missing or null keys use their defaults; unknown keys raise an error."""
        with open(path, encoding="utf-8") as file:
            raw_config = yaml.safe_load(file) or {}
        entries = {
            name: value
            for name, value in (raw_config | overrides).items()
            if value is not None
        }
        if "runs" in entries:
            entries["runs"] = tuple(TrainingRunConfig(**run) for run in entries["runs"])
        sections = {
            "features": FeatureGroups,
            "all_features": FeatureGroups,
            "model": Learner,
            "forest": Learner,
            "train": TrainingConfig,
            "tuning": Tuning,
            "sample": SamplingConfig,
        }
        return cls(
            **{
                name: sections[name](**value) if name in sections else value
                for name, value in entries.items()
            }
        )
