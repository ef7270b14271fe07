"""Tests for evaluation metrics: hand-written scores, very large counts and approximation error bounds."""

import numpy as np
import pytest

from riskloom.operators.approximate_evaluation import evaluate_approximately
from riskloom.operators.evaluation import (
    accumulate_steps,
    evaluate,
    labelled,
    summarize_steps,
)
from riskloom.operators.ordered import Ordering
from riskloom.plans.evaluation import evaluate_scores_approx
from riskloom.session import create_local_df
from tests import brute_force


def figures(spark, *rows):
    return evaluate(create_local_df(spark, rows, "label int, score double"), []).first()


def test_roc_auc_gives_half_credit_for_ties(spark):
    assert (
        figures(spark, (1, 0.9), (0, 0.8), (1, 0.7), (0, 0.7), (0, 0.1))["roc_auc"]
        == 0.75
    )


def test_average_precision_is_not_interpolated(spark):
    assert figures(spark, (1, 0.9), (0, 0.8), (1, 0.7))[
        "average_precision"
    ] == pytest.approx(5 / 6)


def test_best_threshold_prefers_lower_value_on_tie(spark):
    assert (
        figures(spark, (1, 0.9), (0, 0.8), (0, 0.7), (1, 0.6), (0, 0.5))["best"][
            "threshold"
        ]
        == 0.6
    )


def test_f1_comparison_exceeds_double_precision_without_overflow(spark):
    n = 100_000_000_000
    counts_df = create_local_df(
        spark,
        [(0.9, n, n - 2), (0.8, 1, 2)],
        "score double, new_tp bigint, new_fp bigint",
    )
    assert 2 * n / (3 * n - 1) == 2 * (n + 1) / (3 * n + 2)
    summary = summarize_steps(
        accumulate_steps(counts_df, [], Ordering("score", descending=True)), []
    ).first()
    assert summary["best"]["threshold"] == 0.9 and summary["roc_auc"] == pytest.approx(
        0.5
    )


def assert_within_error(result_df, scores_df, keys):
    groups = dict(list(labelled(scores_df).toPandas().groupby(keys)))
    rows = result_df.collect()
    assert len(rows) == len(groups)
    for row in rows:
        labels, scores = groups[row[: len(keys)]][["label", "score"]].to_numpy().T
        assert (row["positives"], row["negatives"]) == (
            labels.sum(),
            len(labels) - labels.sum(),
        )
        expected_auc = (
            pytest.approx(brute_force.roc_auc(labels, scores), abs=0.002)
            if np.ptp(labels)
            else None
        )
        assert row["roc_auc"] == expected_auc
        achieved_f1 = brute_force.f1(labels, scores, row["threshold"])
        assert row["f1"] == pytest.approx(achieved_f1)
        assert (
            achieved_f1
            >= max(
                brute_force.f1(labels, scores, threshold) for threshold in set(scores)
            )
            - 0.005
        )


@pytest.mark.parametrize("data", ["medium_data", "odd_data"])
def test_approximate_evaluation_is_within_error_bounds(spark, request, data):
    data_dir = request.getfixturevalue(data)
    scores_df = spark.read.parquet(f"{data_dir}/model_scores.parquet")
    assert_within_error(
        evaluate_scores_approx(spark, data_dir), scores_df, ["run_id", "dataset"]
    )


def test_approximate_evaluation_is_within_error_bounds_when_scores_share_one_bin(spark):
    skewed = [("crowded", int(i > 70), 0.3 + i * 1e-9) for i in range(100)]
    rare = [("rare", 0, i / 4000) for i in range(3000)] + [
        ("rare", 0, 0.9),
        ("rare", 1, 0.9 + 1e-9),
    ]
    scores_df = create_local_df(
        spark,
        skewed + rare + [("plain", 1, 1.0)],
        "run string, label int, score double",
    )
    assert_within_error(evaluate_approximately(scores_df, ["run"]), scores_df, ["run"])
