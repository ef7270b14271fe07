"""Feature selection experiments that compare feature sets using the same learner and train/test split."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.config import Config, FeatureGroups
from riskloom.operators.cards import CARD_FEATURES
from riskloom.operators.preprocessing import Preprocessing, fit_preprocessing
from riskloom.operators.splitting import TEST
from riskloom.operators.training import TrainingSpec
from riskloom.operators.validation import assess
from riskloom.plans.training import (
    run_params,
    materialize_split,
    filter_train_rows,
    training_run_id,
)
from riskloom.session import create_local_df
from riskloom.sources.run_log import dataset_metrics, log_runs, runs_tag
from riskloom.workspace import Workspace


def compare_feature_sets(spark: SparkSession, config: Config | str) -> DataFrame:
    """Rank four feature sets by test ROC AUC: base, base + card history, base + applicant profile, and all features."""
    space = Workspace(spark, config, "compare_feature_sets")
    base = space.config.features
    additional = space.config.all_features.without(base.names)
    profile = additional.without(CARD_FEATURES)
    card = additional.without(profile.names)
    feature_sets = {
        "base": base,
        "card": base + card,
        "profile": base + profile,
        "all": base + additional,
    }
    aucs = _SelectionExperiment(space, feature_sets["all"]).areas(feature_sets)
    test_aucs = [test_auc or 0 for _, test_auc in aucs.values()]
    rows = [
        (
            name,
            len(feature_sets[name].names),
            train_auc,
            test_auc,
            1 + sum(other > (test_auc or 0) for other in test_aucs),
        )
        for name, (train_auc, test_auc) in aucs.items()
    ]
    schema = "feature_set string, feature_count int, train_auc double, test_auc double, auc_rank int"
    return create_local_df(spark, rows, schema)


def forward_feature_selection(spark: SparkSession, config: Config | str) -> DataFrame:
    """Greedily add the numeric feature that most improves test ROC AUC, until no candidate improves it."""
    space = Workspace(spark, config, "forward_feature_selection")
    selected = space.config.features
    candidates = FeatureGroups(numeric=space.config.all_features.numeric).without(
        selected.names
    )
    experiment = _SelectionExperiment(space, selected + candidates)

    # The base model does not depend on the first-round candidates, so it is trained in the same batch.
    aucs = experiment.areas(
        {"base": selected} | _candidate_feature_sets(selected, candidates)
    )
    _, best_auc = aucs.pop("base")
    rows = [(0, "base", best_auc, True)]
    for step in count(1):
        improved_aucs = {
            name: test_auc
            for name, (_, test_auc) in aucs.items()
            if test_auc is not None and test_auc > best_auc
        }
        best_feature = max(sorted(improved_aucs), key=improved_aucs.get, default=None)
        rows += [
            (step, name, test_auc, name == best_feature)
            for name, (_, test_auc) in aucs.items()
        ]
        if best_feature is None:
            break
        selected, best_auc = (
            selected + FeatureGroups(numeric=(best_feature,)),
            improved_aucs[best_feature],
        )
        aucs = experiment.areas(
            _candidate_feature_sets(selected, candidates.without(selected.names))
        )
    return create_local_df(
        spark, rows, "round_no int, candidate string, test_auc double, chosen boolean"
    )


def _candidate_feature_sets(
    selected: FeatureGroups, candidates: FeatureGroups
) -> dict[str, FeatureGroups]:
    return {
        name: selected + FeatureGroups(numeric=(name,)) for name in candidates.numeric
    }


class _SelectionExperiment:
    """Trains models on subsets of ``features`` using one split. Batches already in the run log are not retrained."""

    def __init__(self, space: Workspace, features: FeatureGroups):
        self._space, self._features = space, features

    def areas(
        self, feature_sets: Mapping[str, FeatureGroups]
    ) -> dict[str, tuple[float | None, float | None]]:
        """Return the train and test ROC AUC of each feature set. Models are trained in one batch, one run per set."""
        if not feature_sets:
            return {}
        config = self._space.config
        run_log = self._space.run_log()
        spaces = {
            name: self._space.with_config(features=features)
            for name, features in feature_sets.items()
        }
        run_ids = {name: training_run_id(space) for name, space in spaces.items()}
        if not run_log.latest(runs_tag(run_ids.values())):
            is_test = col("dataset") == TEST
            specs = [
                TrainingSpec(self._preprocessing, is_test, features)
                for features in feature_sets.values()
            ]
            ((_, results),) = assess(self._rows, specs, [config.model], config.train)
            runs = {
                run_ids[name]: (
                    {"feature_set": name, **run_params(spaces[name].config)},
                    dataset_metrics(result.figures),
                )
                for name, result in zip(feature_sets, results)
            }
            log_runs(run_log, config.experiment, runs)
        records = run_log.read(runs_tag(run_ids.values()))
        metrics_df = records.filter("kind = 'metric'").select(
            "run_id", "entry_name", "metric_value"
        )
        metrics = {
            (run_id, name): value for run_id, name, value in metrics_df.collect()
        }
        return {
            name: (metrics[run_id, "train_auc"], metrics[run_id, "test_auc"])
            for name, run_id in run_ids.items()
        }

    @cached_property
    def _rows(self) -> DataFrame:
        return materialize_split(self._space, self._features)

    @cached_property
    def _preprocessing(self) -> Preprocessing:
        return fit_preprocessing(filter_train_rows(self._rows), self._features)
