"""Tests for train/test splits, cross-validation folds and fitted preprocessing."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from riskloom.config import Config, FeatureGroups
from riskloom.operators import preprocessing
from riskloom.operators.preprocessing import fit_preprocessing
from riskloom.operators.splitting import uniform_sample, with_folds, with_split
from riskloom.plans import preprocessing as jobs
from riskloom.session import create_local_df
from riskloom.sources.models import load_preprocessing
from riskloom.sources.schemas import MODEL_INPUTS
from riskloom.workspace import Workspace
from tests import brute_force
from tests.helpers import assert_same_rows, physical_plan, read_rows, rows_of


def labelled(spark, negatives: int, positives: int):
    return spark.range(negatives + positives).selectExpr(
        "id AS sk_id_curr", f"int(id >= {negatives}) AS target"
    )


@pytest.mark.parametrize(
    "classes", [(0, 0), (1, 0), (1, 1), (0, 7), (12, 3), (5, 1), (929, 74)]
)
def test_split_and_fold_sizes_are_exact(spark, classes):
    rows = with_folds(with_split(labelled(spark, *classes), 0.2, 101), 5, 101).collect()
    total = sum(classes)
    train_counts = Counter(row["target"] for row in rows if row["dataset"] == "train")
    assert len(rows) == total and train_counts.total() == total - -(-total // 5)
    for label, count in enumerate(classes):
        assert (
            abs(train_counts[label] * total - count * train_counts.total()) <= total / 2
        )
        fold_sizes = [
            sum(row["target"] == label and row["fold"] == fold for row in rows)
            for fold in range(5)
        ]
        assert sum(fold_sizes) == count and max(fold_sizes) - min(fold_sizes) <= 1


def test_sampling_depends_on_seed_but_not_id_order_or_partitioning(spark):
    def split_and_sample(df, seed):
        assignments = (
            with_folds(with_split(df, 0.2, seed), 5, seed)
            .orderBy("sk_id_curr")
            .toPandas()
        )
        sampled_ids = [
            row["sk_id_curr"] for row in uniform_sample(df, 500, seed).collect()
        ]
        return assignments.assign(drawn=assignments["sk_id_curr"].isin(sampled_ids))

    df = labelled(spark, 4500, 500)
    assignments = split_and_sample(df, 101)
    assert assignments.equals(
        split_and_sample(
            df.repartition(7).sortWithinPartitions(desc("sk_id_curr")), 101
        )
    )
    assert (
        not assignments.equals(split_and_sample(df, 102))
        and assignments["drawn"].sum() == 500
    )
    correlations = (
        assignments.assign(dataset=assignments["dataset"] == "test")
        .drop(columns="target")
        .corr()
        .to_numpy()
    )
    assert np.abs(correlations - np.eye(4)).max() < 0.05


def test_applying_split_does_not_shuffle(spark):
    assert "Exchange" not in physical_plan(
        with_split(labelled(spark, 90, 10), 0.2, 101)
    )


def test_split_rejects_rows_without_binary_target(spark):
    with pytest.raises(ValueError, match="3 rows have a target"):
        with_split(labelled(spark, 5, 3).replace(1, None, "target"), 0.2, 101)


def test_train_and_test_partitions_preserve_all_rows_and_columns(
    spark, small_data, tmp_path
):
    split = dict(
        jobs.stratified_split(spark, Config(small_data, str(tmp_path)))
        .drop("target")
        .collect()
    )
    applications = spark.read.parquet(f"{small_data}/applications.parquet")
    for dataset in ("train", "test"):
        written_df = spark.read.parquet(str(next(tmp_path.rglob(f"dataset={dataset}"))))
        expected_df = applications.where(
            col("sk_id_curr").isin([key for key in split if split[key] == dataset])
        )
        assert (
            written_df.count() == expected_df.count() > 0
            and written_df.exceptAll(expected_df).isEmpty()
        )


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
@pytest.mark.parametrize(
    ("job", "part", "learns_from"),
    [
        (
            jobs.prepare_model_matrices,
            "dataset",
            lambda current, other: other == "train",
        ),
        (jobs.standardize_out_of_fold, "fold", lambda current, other: other != current),
    ],
)
def test_statistics_are_fitted_on_training_rows_only(
    spark, request, data, job, part, learns_from
):
    data_dir = request.getfixturevalue(data)
    actual = rows_of(job(spark, data_dir))
    applicants = read_rows(data_dir, "applications")
    expected = []
    subset_by_id = {row["sk_id_curr"]: row[part] for row in actual}
    for subset in set(subset_by_id.values()):
        train_rows = [
            row
            for row in applicants
            if learns_from(subset, subset_by_id[row["sk_id_curr"]])
        ]
        scalers = {
            name: brute_force.fit_input_scaling(train_rows, name)
            for name in MODEL_INPUTS
        }
        for row in (
            row for row in applicants if subset_by_id[row["sk_id_curr"]] == subset
        ):
            values = {
                name: scaler and brute_force.standardize(row, scaler)
                for name, scaler in scalers.items()
            }
            expected.append(
                {
                    "sk_id_curr": row["sk_id_curr"],
                    "target": row["target"],
                    part: subset,
                    **values,
                }
            )
    assert_same_rows(actual, expected)


def test_out_of_fold_values_use_stratified_folds(spark, small_data):
    folds = jobs.stratified_folds(spark, small_data)
    assert_same_rows(
        rows_of(jobs.standardize_out_of_fold(spark, small_data).select(folds.columns)),
        rows_of(folds),
    )


@pytest.mark.parametrize("data", ["odd_data", "large_data"])
def test_approximate_medians_have_small_rank_error_and_moments_match_imputed_values(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    table = Workspace(spark, data_dir).labelled_features().toArrow()
    for (
        feature,
        missing_count,
        median,
        mean,
        scale,
    ) in jobs.fit_numeric_preprocessor_approx(spark, data_dir).collect():
        values = table[feature].drop_null().to_numpy()
        imputed = np.append(values, [median] * missing_count)
        assert (
            len(imputed) == len(table)
            and max(np.mean(values < median), np.mean(values > median)) <= 0.501
        )
        assert (mean, scale) == pytest.approx(
            (imputed.mean(), imputed.std() if np.ptp(imputed) else 1.0)
        )


def test_encoding_matches_hand_computed_vectors(spark):
    schema = "x double, kind string, heads double, car string"
    train_df = create_local_df(
        spark,
        [(1, "b", None, "Y"), (2, "a", 1, None), (10, "c", 2, "Y"), (20, "a", 10, "Y")],
        schema,
    )
    fitted = fit_preprocessing(
        train_df, FeatureGroups(["x"], ["kind"], ["heads"], ["car"])
    )
    new_df = create_local_df(
        spark, [(math.nan, "a", 10, None), (8.25, None, 7, "y")], schema
    )
    assert [vector for (vector,) in new_df.select(fitted.vector()).collect()] == [
        pytest.approx([(6 - 8.25) / np.std([1, 2, 10, 20]), 1, 0, 0, 3, 1, 0]),
        [0, 0, 0, 0, -1, 0, 0],
    ]
    assert [name for name, _ in fitted.positions] == [
        "x",
        "kind=a",
        "kind=b",
        "kind=c",
        "heads",
        "car=UNK",
        "car=Y",
    ]


def test_high_cardinality_categorical_feature_is_rejected(spark, monkeypatch):
    monkeypatch.setattr(preprocessing, "MAX_LEVELS", 10)
    with pytest.raises(ValueError, match="Over 10 distinct values"):
        fit_preprocessing(spark.range(11), FeatureGroups(categorical=["id"]))


def test_saved_preprocessing_reproduces_matrix_and_skips_empty_groups(
    spark, odd_data, tmp_path
):
    config = Config(
        odd_data,
        str(tmp_path),
        all_features=FeatureGroups(numeric=["mob"], flag=["flag_own_car"]),
    )
    matrix = rows_of(jobs.feature_matrix(spark, config))
    workspace = Workspace(spark, config, "feature_matrix")
    vector = load_preprocessing(workspace.snapshot("preprocessing")).vector()
    assert_same_rows(
        rows_of(
            workspace.waiting_features().select("sk_id_curr", vector.alias("features"))
        ),
        matrix,
    )
    source_features = [
        row["feature"]
        for row in workspace.snapshot("positions").read().orderBy("position").collect()
    ]
    assert source_features == ["mob"] + ["flag_own_car"] * (
        len(matrix[0]["features"]) - 1
    )


@pytest.mark.parametrize(
    ("fit", "output", "apply"),
    [
        (
            jobs.fit_numeric_preprocessor,
            "preprocessing",
            jobs.standardize_new_applications,
        ),
        (jobs.fit_category_vocabulary, "vocabulary", jobs.one_hot_encode),
    ],
)
def test_saved_preprocessing_is_applied_without_training_data(
    spark, small_data, tmp_path, fit, output, apply
):
    fit(spark, Config(small_data, str(tmp_path)))
    saved_dir = str(tmp_path / fit.__name__ / output)
    missing_tables = {"applications": str(tmp_path / "nowhere")}
    config = Config(small_data, tables=missing_tables, preprocessing_dir=saved_dir)
    assert_same_rows(rows_of(apply(spark, config)), rows_of(apply(spark, small_data)))
    with pytest.raises(ValueError, match="cnt_children, cnt_fam_members"):
        jobs.ordinal_encode(spark, config)
