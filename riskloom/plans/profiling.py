"""Profiling jobs that measure data quality and the predictive power of features."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.config import CARD_INDICATORS, Config
from riskloom.operators.profiling import (
    compute_default_rates,
    profile_missing_values,
    compute_univariate_auc,
)
from riskloom.workspace import Workspace

PROFILED_TABLES = ("applications", "new_applications", "card_balances")
SEGMENT_FEATURES = (
    "name_education_type",
    "occupation_type",
    "employment_bkt",
    "cnt_fam_members_bkt",
    *CARD_INDICATORS,
)


def missing_value_profile(spark: SparkSession, config: Config | str) -> DataFrame:
    """Count the rows and missing values in every column of the application and card tables."""
    space = Workspace(spark, config)
    profiles = [
        profile_missing_values(space.table(name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in PROFILED_TABLES
    ]
    return reduce(DataFrame.unionByName, profiles)


def default_rate_by_segment(spark: SparkSession, config: Config | str) -> DataFrame:
    """Compute the default rate for each category of the main categorical features."""
    return compute_default_rates(
        Workspace(spark, config).labelled_features(), SEGMENT_FEATURES
    )


def feature_separation(spark: SparkSession, config: Config | str) -> DataFrame:
    """Compute each numeric feature's univariate ROC AUC. An AUC below 0.5 means lower values indicate higher risk."""
    space = Workspace(spark, config)
    return compute_univariate_auc(
        space.labelled_features(), space.config.all_features.numeric
    )
