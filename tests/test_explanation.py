"""Tests that compare the explanation jobs with brute-force Shapley values."""

import numpy as np
import pytest

from riskloom.config import Config, SamplingConfig
from riskloom.plans import explanation
from riskloom.sources.schemas import MODEL_INPUTS
from tests import brute_force
from tests.helpers import assert_columns_match, read_rows


def get_latest_model(data_dir) -> dict:
    return max(read_rows(data_dir, "saved_models"), key=lambda model: model["model_id"])


def explained(model: dict, applicants: list[dict]) -> list[dict]:
    rows = []
    for applicant in applicants:
        inputs = brute_force.standardized(model, applicant)
        margins = {
            "base_value": brute_force.margin(model, inputs, ()),
            "margin": brute_force.margin(model, inputs),
        }
        for name, value, shap in zip(
            MODEL_INPUTS, inputs, brute_force.shapley_values(model, inputs)
        ):
            rows.append(
                applicant
                | margins
                | {"feature": name, "standardized_value": value, "attribution": shap}
            )
    return rows


@pytest.fixture(scope="module")
def expected(odd_data) -> list[dict]:
    return explained(get_latest_model(odd_data), read_rows(odd_data, "applications"))


def importance(rows: list[dict], size_column: str) -> list[dict]:
    means = {
        name: np.mean([abs(r["attribution"]) for r in rows if r["feature"] == name])
        for name in MODEL_INPUTS
    }
    ranked = enumerate(sorted(means, key=lambda name: (-means[name], name)), 1)
    size = {size_column: len(rows) // 7}
    return [
        size | {"feature": name, "importance": means[name], "position": rank}
        for rank, name in ranked
    ]


def test_attributions_for_edge_case_applicants(spark, odd_data, expected):
    assert_columns_match(explanation.explain_applicants(spark, odd_data), expected)


def test_attributions_for_supplied_model(spark, small_data):
    actual_df = explanation.explain_applicants(spark, small_data)
    assert actual_df.count() == 7 * 300
    totals = (
        actual_df.groupBy("sk_id_curr", "base_value", "margin")
        .sum("attribution")
        .collect()
    )
    assert all(
        base + total == pytest.approx(margin) for _, base, margin, total in totals
    )
    sample = read_rows(small_data, "applications")[:8]
    actual_df = actual_df.filter(
        actual_df["sk_id_curr"].isin([row["sk_id_curr"] for row in sample])
    )
    assert_columns_match(actual_df, explained(get_latest_model(small_data), sample))


def test_global_importance_with_unused_feature(spark, odd_data, expected):
    assert importance(expected, "applicants")[-1]["importance"] == 0
    assert_columns_match(
        explanation.global_importance(spark, odd_data),
        importance(expected, "applicants"),
    )


@pytest.mark.parametrize("size", [25, 1000])
def test_sampled_reports_use_same_sample(spark, odd_data, expected, size):
    config = Config(odd_data, sample=SamplingConfig(size))
    points_df = explanation.attribution_summary_points(spark, config)
    sampled_ids = {row["sk_id_curr"] for row in points_df.collect()}
    sample = [row for row in expected if row["sk_id_curr"] in sampled_ids]
    assert len(sampled_ids) == min(size, 120)
    assert_columns_match(points_df, sample)
    assert_columns_match(
        explanation.global_importance_sampled(spark, config),
        importance(sample, "sample_size"),
    )


def test_high_risk_reasons_rank_positive_attributions(spark, odd_data):
    model = get_latest_model(odd_data)
    expected_rows = []
    applicants = read_rows(odd_data, "new_applications")
    applicants = [
        row | {"probability": brute_force.probability(model, row)} for row in applicants
    ]
    for applicant in (row for row in applicants if row["probability"] >= 0.42):
        shap = {
            row["feature"]: row["attribution"]
            for row in explained(model, [applicant])
            if row["attribution"] > 0
        }
        reasons = sorted(shap, key=lambda name: (-shap[name], name))
        expected_rows.append(
            applicant
            | {"reasons": reasons, "attributions": [shap[name] for name in reasons]}
        )
    assert 0 < len(expected_rows) < len(applicants)
    assert_columns_match(explanation.high_risk_reasons(spark, odd_data), expected_rows)
