"""Analysis of hyperparameter search trials: fold statistics, top trials and the effect of each parameter value."""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    isnull,
    lit,
    map_from_entries,
    rank,
    replace,
    row_number,
    size,
    sqrt,
    struct,
    to_json,
    transform,
    try_divide,
)

from riskloom.functions.values import null_if_nan
from riskloom.operators.ordered import with_rank
from riskloom.session import materialize

# Searches prefix each parameter name with its pipeline stage.
PARAM_PREFIX = "classifier__"
NULL_PARAM_VALUE = "None"
DECIMALS = 9
TOP_TRIALS = 10

# Maps each fold field to the suffix of its mean and standard deviation columns.
FOLD_FIELDS = {
    "test_score": "test_score",
    "train_score": "train_score",
    "fit_seconds": "fit_time",
    "score_seconds": "score_time",
}
FOLD_STATISTICS = [
    f"{statistic}_{name}"
    for name in FOLD_FIELDS.values()
    for statistic in ("mean", "std")
]


def with_fold_statistics(
    trials: DataFrame, decimals: int | None = DECIMALS
) -> DataFrame:
    """Add each fold field's mean and population standard deviation; null if there are no folds or a value is missing."""
    fold_values = {name: col("folds")[field] for field, name in FOLD_FIELDS.items()}
    means_df = trials.withColumns(
        {f"mean_{name}": _mean(values) for name, values in fold_values.items()}
    )
    stats_df = means_df.withColumns(
        {
            f"std_{name}": _array_stddev(values, f"mean_{name}")
            for name, values in fold_values.items()
        }
    )
    if decimals is None:
        return stats_df
    return stats_df.withColumns(
        {name: F.round(name, decimals) for name in FOLD_STATISTICS}
    )


def with_search_rank(trials: DataFrame) -> DataFrame:
    """Add ``rank_test_score`` to trials with fold statistics. Ties share a rank; trials with a null mean rank last."""
    sort_key = coalesce("mean_test_score", lit(-sys.float_info.max))
    materialized_df = materialize(trials.withColumn("standing", sort_key))
    return with_rank(
        materialized_df, ["search_id"], "standing", "rank_test_score"
    ).drop("standing")


def select_top_trials(trials: DataFrame, top_n: int) -> DataFrame:
    """Return each search's ``top_n`` trials by mean test score and then trial ID, with ``position`` and rank.

    Spark applies the per-search limit in each task before the shuffle, so no task has to gather an entire search.
    """
    rank_window = Window.partitionBy("search_id").orderBy(desc("mean_test_score"))
    position_window = Window.partitionBy("search_id").orderBy(
        desc("mean_test_score"), "trial_id"
    )
    scored_df = with_fold_statistics(trials).filter("mean_test_score IS NOT NULL")
    top_trials_df = scored_df.withColumn(
        "position", row_number().over(position_window)
    ).filter(col("position") <= top_n)
    return top_trials_df.withColumn("rank_test_score", rank().over(rank_window))


def settings() -> Column:
    """Return a trial's params as structs of ``param_name`` and ``setting``, using the unprefixed training names."""
    return transform(
        "params",
        lambda param: struct(
            replace(param["name"], lit(PARAM_PREFIX)).alias("param_name"),
            coalesce(param["setting"], lit(NULL_PARAM_VALUE)).alias("setting"),
        ),
    )


def model_config_json() -> Column:
    """Serialize a trial as the ``model`` section of a configuration file, in JSON, which is also valid YAML."""
    model_config = struct(
        col("model_type").alias("algorithm"),
        map_from_entries(settings()).alias("settings"),
    )
    return to_json(struct(model_config.alias("model")))


def format_trials_for_csv(ranked_trials: DataFrame) -> DataFrame:
    """Flatten ranked trials for CSV export, sorted by rank within each search."""
    return ranked_trials.orderBy("search_id", "rank_test_score", "trial_id").select(
        "search_id",
        "rank_test_score",
        "trial_id",
        "model_type",
        to_json(map_from_entries(settings())).alias("settings"),
        *FOLD_STATISTICS,
        to_json("folds.test_score").alias("test_scores"),
        to_json("folds.train_score").alias("train_scores"),
    )


def compute_param_effects(trials: DataFrame) -> DataFrame:
    """Aggregate scores and fit times for each parameter value tried, across all searches."""
    fit_times = F.filter(
        "folds.fit_seconds", lambda seconds: null_if_nan(seconds).isNotNull()
    )
    stats_df = with_fold_statistics(trials).withColumns(
        {"timed_folds": size(fit_times), "seconds": _array_sum(fit_times)}
    )
    trial_params_df = stats_df.select(
        "model_type", "mean_test_score", "timed_folds", "seconds", inline(settings())
    )
    return trial_params_df.groupBy("model_type", "param_name", "setting").agg(
        count("*").alias("trials"),
        count_if(isnull("mean_test_score")).alias("failed_trials"),
        avg("mean_test_score").alias("mean_score"),
        F.max("mean_test_score").alias("best_score"),
        try_divide(F.sum("seconds"), F.sum("timed_folds")).alias("mean_fit_seconds"),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _mean(values: Column) -> Column:
    return null_if_nan(try_divide(_array_sum(values), size(values)))


def _array_stddev(values: Column, mean_col: str) -> Column:
    return sqrt(
        _mean(
            transform(
                values, lambda value: (value - col(mean_col)) * (value - col(mean_col))
            )
        )
    )
