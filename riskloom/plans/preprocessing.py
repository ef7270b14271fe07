"""Jobs that split the labelled applicants, fit preprocessing on them and apply it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_remove, coalesce, col, size, when

from riskloom.config import Config, FeatureGroups
from riskloom.operators.cards import CARD_FEATURES, card_features
from riskloom.operators.features import with_all_features
from riskloom.operators.preprocessing import (
    Preprocessing,
    build_category_vocabulary,
    fit_on_subsets,
    fit_preprocessing,
    with_ordinal_code,
)
from riskloom.operators.splitting import TRAIN, with_folds, with_split
from riskloom.session import run_concurrently, materialize, create_local_df
from riskloom.sources.models import load_preprocessing, save_preprocessing
from riskloom.sources.outputs import SnapshotTable
from riskloom.sources.schemas import KEY, TARGET
from riskloom.sources.tables import require_columns
from riskloom.workspace import Workspace


def stratified_split(spark: SparkSession, config: Config | str) -> DataFrame:
    """Split the applicants into train and test sets, stratified by target, and write one partition per set."""
    space = Workspace(spark, config, "stratified_split")
    split_df = space.snapshot("applications").replace(
        split_applications(space), partition_by=["dataset"]
    )
    return split_df.select(KEY, TARGET, "dataset")


def stratified_folds(spark: SparkSession, config: Config | str) -> DataFrame:
    """Randomly assign the applicants to cross-validation folds, stratified by target."""
    return _applications_with_folds(Workspace(spark, config)).select(
        KEY, TARGET, "fold"
    )


def fit_numeric_preprocessor(spark: SparkSession, config: Config | str) -> DataFrame:
    """Compute and save the exact median, mean and scale of every numeric feature."""
    return _fit_numeric(
        Workspace(spark, config, "fit_numeric_preprocessor"), exact_medians=True
    )


def fit_numeric_preprocessor_approx(
    spark: SparkSession, config: Config | str
) -> DataFrame:
    """Compute and save approximate medians (rank error at most 0.05%), means and scales in a single pass."""
    return _fit_numeric(
        Workspace(spark, config, "fit_numeric_preprocessor_approx"), exact_medians=False
    )


def fit_category_vocabulary(spark: SparkSession, config: Config | str) -> DataFrame:
    """Build and save the vocabulary of every categorical feature, with each category's one-hot index."""
    space = Workspace(spark, config, "fit_category_vocabulary")
    vocabulary = build_category_vocabulary(
        space.labelled_features(), space.config.all_features.categorical
    )
    return space.snapshot("vocabulary").replace(vocabulary)


def standardize_new_applications(
    spark: SparkSession, config: Config | str
) -> DataFrame:
    """Impute and standardize the numeric features of new applications using statistics from the labelled data."""
    space = Workspace(spark, config)
    features = FeatureGroups(numeric=space.config.features.numeric)
    preprocessor, new_df = _prepare_new_applications(space, features)
    return new_df.select(KEY, *_standardized_columns(preprocessor, features))


def one_hot_encode(spark: SparkSession, config: Config | str) -> DataFrame:
    """One-hot encode the categorical features of new applications and count categories unseen in the labelled data."""
    space = Workspace(spark, config)
    preprocessor, new_df = _prepare_new_applications(
        space, FeatureGroups(categorical=space.config.all_features.categorical)
    )
    encoded_df = new_df.select(
        KEY, preprocessor.vector().cast("array<int>").alias("one_hot")
    )
    return encoded_df.withColumn(
        "unseen", len(preprocessor.categorical) - size(array_remove("one_hot", 0))
    )


def ordinal_encode(spark: SparkSession, config: Config | str) -> DataFrame:
    """Encode the ordinal features of new applications by index in the sorted labelled values, or -1 if unseen."""
    space = Workspace(spark, config)
    names = space.config.all_features.ordinal
    if space.config.preprocessing_dir:
        preprocessor, new_df = _prepare_new_applications(
            space, FeatureGroups(ordinal=names)
        )
        return new_df.select(
            KEY,
            *[preprocessor.ordinal_code(name).alias(f"{name}_code") for name in names],
        )
    new_df = space.waiting_features(names)
    labelled_df = space.labelled_features(names)
    for name in names:
        new_df = with_ordinal_code(new_df, labelled_df, name)
    return new_df.select(KEY, *[f"{name}_code" for name in names])


def feature_matrix(spark: SparkSession, config: Config | str) -> DataFrame:
    """Encode all feature groups of new applications, and save the preprocessor and each vector position's name."""
    space = Workspace(spark, config, "feature_matrix")
    preprocessor, new_df = _prepare_new_applications(space, space.config.all_features)
    position_rows = [
        (index, *names) for index, names in enumerate(preprocessor.positions)
    ]
    positions_df = create_local_df(
        spark, position_rows, "position int, name string, feature string"
    ).coalesce(1)
    preprocessing_table = space.snapshot("preprocessing")
    positions_table = space.snapshot("positions")
    run_concurrently(
        spark,
        lambda: save_preprocessing(preprocessing_table, preprocessor),
        lambda: positions_table.replace(positions_df),
    )
    return new_df.select(KEY, preprocessor.vector().alias("features"))


def prepare_model_matrices(spark: SparkSession, config: Config | str) -> DataFrame:
    """Fit a preprocessor on the train rows only, save it, and write standardized train and test matrices."""
    space = Workspace(spark, config, "prepare_model_matrices")
    features = FeatureGroups(numeric=space.config.features.numeric)
    labelled_df = space.labelled_features(features.names, split_applications(space))
    preprocessor = fit_preprocessing(
        labelled_df.filter(col("dataset") == TRAIN), features
    )
    save_preprocessing(space.snapshot("preprocessing"), preprocessor)
    matrices = labelled_df.select(
        KEY, TARGET, "dataset", *_standardized_columns(preprocessor, features)
    )
    return (
        space.snapshot("matrices")
        .replace(matrices, partition_by=["dataset"])
        .select(matrices.columns)
    )


def standardize_out_of_fold(spark: SparkSession, config: Config | str) -> DataFrame:
    """Impute and standardize each fold using statistics from the other folds to avoid data leakage."""
    space = Workspace(spark, config)
    features = FeatureGroups(numeric=space.config.features.numeric)
    folds = range(space.config.train.cv_folds)
    labelled_df = space.labelled_features(
        features.names, _applications_with_folds(space)
    )
    preprocessors = fit_on_subsets(
        labelled_df, features, [col("fold") != fold for fold in folds]
    )
    standardized_cols = [
        coalesce(
            *[
                when(col("fold") == fold, preprocessors[fold].standardized(name))
                for fold in folds
            ]
        ).alias(name)
        for name in features.numeric
    ]
    return labelled_df.select(KEY, TARGET, "fold", *standardized_cols)


def split_applications(space: Workspace) -> DataFrame:
    return with_split(
        space.table("applications"),
        space.config.train.test_size,
        space.config.train.random_state,
    )


def _applications_with_folds(space: Workspace) -> DataFrame:
    return with_folds(
        space.table("applications"),
        space.config.train.cv_folds,
        space.config.train.random_state,
    )


def _standardized_columns(
    preprocessor: Preprocessing, features: FeatureGroups
) -> list[Column]:
    return [preprocessor.standardized(name).alias(name) for name in features.numeric]


def _fit_numeric(space: Workspace, exact_medians: bool) -> DataFrame:
    features = FeatureGroups(numeric=space.config.all_features.numeric)
    labelled_df = space.labelled_features().select(*features.names)
    preprocessor = fit_preprocessing(
        materialize(labelled_df) if exact_medians else labelled_df,
        features,
        exact_medians,
    )
    save_preprocessing(space.snapshot("preprocessing"), preprocessor)
    rows = [
        (name, s.missing_count, s.median, s.mean, s.scale)
        for name, s in preprocessor.numeric.items()
    ]
    schema = (
        "feature string, missing_count bigint, median double, mean double, scale double"
    )
    return create_local_df(space.spark, rows, schema)


def _prepare_new_applications(
    space: Workspace, features: FeatureGroups
) -> tuple[Preprocessing, DataFrame]:
    """Return the preprocessor for ``features`` and the new applications to apply it to.

    The preprocessor is loaded from ``preprocessing_dir`` if set, and otherwise fitted on the labelled data.
    """
    if space.config.preprocessing_dir:
        saved_preprocessor = load_preprocessing(
            SnapshotTable(space.spark, space.config.preprocessing_dir)
        )
        require_columns(
            saved_preprocessor.features.names,
            features.names,
            space.config.preprocessing_dir,
        )
        return saved_preprocessor.only(features), space.waiting_features(features.names)
    card_cols = [name for name in features.names if name in CARD_FEATURES]
    if not card_cols:
        preprocessor = fit_preprocessing(
            space.labelled_features(features.names), features
        )
        return preprocessor, space.waiting_features(features.names)

    # Materialize the card features so both application tables share a single scan of the statements.
    cardholders_df = materialize(
        card_features(space.table("card_balances")).select(KEY, *card_cols)
    )
    labelled_df = with_all_features(
        space.table("applications"), cardholders_df, distinct_ids=True
    ).select(*features.names)
    preprocessor = fit_preprocessing(
        materialize(labelled_df) if features.numeric else labelled_df, features
    )
    return preprocessor, with_all_features(
        space.table("new_applications"), cardholders_df
    )
