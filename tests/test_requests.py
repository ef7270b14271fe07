"""Test JSON request handling against Python's json module and brute-force scoring. All request bodies are synthetic."""

import json
from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.config import Config
from riskloom.functions.json_objects import STRING_MARKER, parse_members
from riskloom.plans import requests
from riskloom.streaming.scoring import score_request_stream
from riskloom.workspace import Workspace
from tests import brute_force
from tests.brute_force import EXPECTED_KEYS
from tests.helpers import assert_columns_match, read_rows, write_table

VALID_BODY = json.dumps(dict.fromkeys(EXPECTED_KEYS, 0.5))
EXTREME_NUMERIC_LITERALS = [
    "NaN",
    "Infinity",
    "-Infinity",
    "1e999",
    "-1e999",
    "9" * 400,
    "9" * 40,
    "1e-999",
]
EXTREME_NUMERIC_LITERALS += ["01", "+1", ".5", "5.", "-0", "tru", "True", "nul"]
EXTREME_NUMERIC_LITERALS += [
    '"\\x"',
    '"\\u0031"',
    '"1\\t"',
    '"a\tb"',
    '"\\""',
    '"\\\\"',
    "[1,]",
    '{"a":1,"a":2}',
    "1,",
]
EXTREME_NUMERIC_LITERALS += [
    "/**/1",
    "'1'",
    '"+.5e1 "',
    '"1d"',
    '"false"',
    "[]",
    "{}",
    "0.12345678901234567890123",
    "1E+2",
    '"\'1"',
]
EXTREME_NUMERIC_LITERALS += [
    "0." + "3" * 1100,
    "9" * 1100,
    "[" * 1100 + "]" * 1100,
    "[" * 1100 + "]" * 1099,
    "0." + "3" * 1100 + "e",
]
BODY_SUFFIXES = [",", "]", "]}", " x", '"', "\x00", " \r\n"]
BODY_SUFFIXES += [
    ',{"end":0}',
    ',{"end":0}]}',
    '],"items":[{"a":1}',
    '],"malformed":[1',
]
EDGE_CASE_BODIES = [
    *(
        f'{VALID_BODY[:-1]}, "{key}": {value}}}'
        for key in ("AMT_CREDIT", "note")
        for value in EXTREME_NUMERIC_LITERALS
    ),
    *(VALID_BODY + suffix for suffix in BODY_SUFFIXES),
    *(prefix + VALID_BODY for prefix in ["\ufeff", "\t\n", "null,", "1,", "\f"]),
    '{"AMT_CREDIT": "junk", ' + VALID_BODY[1:],
    VALID_BODY[:-1] + ', "note": "' + 'say \\"yes\\" ' * 50_000 + '"}',
    VALID_BODY[:-1] + ', "note": "' + 'say \\"yes\\" ' * 50_000,
    f'{VALID_BODY[:-1]}, "{"k" * 60_000}": "\\u00e9"}}',
    json.dumps(VALID_BODY),
    VALID_BODY.replace('"', ""),
]


@pytest.fixture(scope="module")
def folder(odd_data, tmp_path_factory):
    folder = tmp_path_factory.mktemp("requests")
    edge_cases = [
        {"request_id": -i, "body": body} for i, body in enumerate(EDGE_CASE_BODIES, 1)
    ]
    rows = read_rows(odd_data, "score_requests") + [
        row | {"received_at": datetime(2026, 1, 5)} for row in edge_cases
    ]
    write_table(folder, "saved_models", read_rows(odd_data, "saved_models"))
    return write_table(folder, "score_requests", rows)


@pytest.fixture(scope="module")
def expected(folder) -> dict[int, dict]:
    model = max(read_rows(folder, "saved_models"), key=lambda model: model["model_id"])
    results = {}
    for request_id, body in {
        row["request_id"]: row["body"] for row in read_rows(folder, "score_requests")
    }.items():
        status, missing, feature_values = brute_force.parse_request(body)
        results[request_id] = {
            "request_id": request_id,
            "status": status,
            "missing_features": missing,
            "body": body,
        }
        if status == "ok":
            probability = brute_force.probability(model, feature_values)
            shap_values = brute_force.shapley_values(
                model, brute_force.standardized(model, feature_values)
            )
            results[request_id] |= {
                "numbers": feature_values,
                "prediction": int(probability >= 0.42),
                "probability": round(probability, 4),
                "threshold": 0.42,
                "verdict": "HIGH RISK" if probability >= 0.42 else "LOW RISK",
                "shap_breakdown": [round(shap_value, 4) for shap_value in shap_values],
            }
    return results


def read_json_lines_by_request_id(folder) -> dict[int, dict]:
    records = [
        json.loads(line)
        for path in Path(folder).rglob("part-*")
        for line in path.read_bytes().splitlines()
    ]
    assert len({record["request_id"] for record in records}) == len(records)
    return {record["request_id"]: record for record in records}


def assert_response(http_status: int, response: dict, expected_result: dict):
    if expected_result["status"] == "no_payload":
        assert (http_status, response) == (400, {"error": "No JSON payload provided"})
    elif expected_result["status"] == "missing_features":
        details = {
            "missing_features": expected_result["missing_features"],
            "expected_features": EXPECTED_KEYS,
        }
        assert (http_status, response) == (
            400,
            {"error": "Missing required features", **details},
        )
    elif expected_result["status"] == "inference_failed":
        assert (
            http_status == 500
            and list(response) == ["error"]
            and response["error"].startswith("Inference failed")
        )
    else:
        payload = json.loads(expected_result["body"])
        assert http_status == 200
        assert response == {
            **{
                name: expected_result[name]
                for name in ("prediction", "probability", "threshold")
            },
            "feature_breakdown": {
                key: {"value": payload[key], "type": "numeric"} for key in EXPECTED_KEYS
            },
            "shap_breakdown": dict(
                zip(EXPECTED_KEYS, expected_result["shap_breakdown"])
            ),
        }
        assert all(
            type(response["feature_breakdown"][key]["value"]) is type(payload[key])
            for key in EXPECTED_KEYS
        )


def test_validation_is_strict_and_saves_rejected_bodies(
    spark, folder, expected, tmp_path
):
    config = Config(folder, str(tmp_path))
    assert_columns_match(requests.validate_requests(spark, config), expected.values())
    rejected_df = (
        Workspace(spark, config, "validate_requests")
        .snapshot("refused_requests")
        .read()
    )
    expected_rejections = [
        request for request in expected.values() if request["status"] != "ok"
    ]
    assert_columns_match(
        rejected_df.dropna(subset="error").drop("error"), expected_rejections
    )


def test_replayed_responses_match_reference_and_output_files(
    spark, folder, expected, tmp_path
):
    responses = requests.request_responses_json(
        spark, Config(folder, str(tmp_path))
    ).collect()
    (version_dir,) = (tmp_path / "request_responses_json" / "responses").glob("0*")
    successes = read_json_lines_by_request_id(version_dir / "outcome=answer")
    errors = read_json_lines_by_request_id(version_dir / "outcome=error")
    assert len(responses) == len(successes) + len(errors) == len(expected)
    for request_id, http_status, response in responses:
        assert_response(http_status, json.loads(response), expected[request_id])
        assert (successes if http_status == 200 else errors)[request_id][
            "response"
        ] == json.loads(response)


def test_stream_processes_each_request_exactly_once(spark, folder, expected, tmp_path):
    assert_columns_match(
        score_request_stream(spark, Config(folder, str(tmp_path))), expected.values()
    )
    responses, rejections = (
        read_json_lines_by_request_id(tmp_path / "score_request_stream" / name)
        for name in ("responses", "refusals")
    )
    assert len(responses) + len(rejections) == len(expected)
    for request_id, record in responses.items():
        assert_response(record["http_status"], record["response"], expected[request_id])
    assert all(
        record["error"] and record["body"] == expected[request_id]["body"]
        for request_id, record in rejections.items()
    )


def test_waterfall_bars_match_reference(spark, folder, expected):
    bars = []
    for request in (row for row in expected.values() if row["status"] == "ok"):
        attributions = sorted(
            zip(EXPECTED_KEYS, request["shap_breakdown"]),
            key=lambda pair: (-abs(pair[1]), pair[0]),
        )
        for position, (key, attribution) in enumerate(attributions, 1):
            bar = {
                "feature": key,
                "feature_value": request["numbers"][key.lower()],
                "attribution": attribution,
            }
            direction = "pull" if attribution < 0 else "push"
            bar |= {
                "position": position,
                "share": abs(attribution / attributions[0][1]),
                "direction": direction,
            }
            bars.append(request | bar)
    assert_columns_match(requests.request_waterfall(spark, folder), bars)


@settings(max_examples=3000, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 60),
            st.sampled_from(["", *'{}[]:,"\\ \n0-.e']),
            st.booleans(),
        ),
        max_size=3,
    )
)
def test_fallback_parser_matches_standard_json_parser(edits):
    text = '{"a": [1, {"b": null}, []], "c\\n": "x", "d": -0.5e3, "a": null}'
    for position, character, is_replacement in edits:
        text = text[:position] + character + text[position + is_replacement :]
    try:
        parsed = json.loads(text)
    except ValueError:
        parsed = None
    tokens = dict(parse_members(text) or ())
    actual = {
        key[1:]: token
        and (token[1:] if token[0] == STRING_MARKER else json.loads(token))
        for key, token in tokens.items()
    }
    assert actual == (parsed if isinstance(parsed, dict) else {})


def test_jobs_handle_input_with_only_rejected_requests(spark, odd_data, tmp_path):
    write_table(tmp_path, "score_requests", [{"request_id": 1, "body": "[]"}])
    config = Config(
        odd_data, tables={"score_requests": str(tmp_path / "score_requests.parquet")}
    )
    assert requests.request_waterfall(spark, config).count() == 0
    assert requests.request_responses_json(spark, config).first()["http_status"] == 400
    usage = sorted(map(tuple, requests.request_key_usage(spark, config).collect()))
    assert usage == [(key, "numeric", 0, 0, 0) for key in sorted(EXPECTED_KEYS)]
