"""Validate, score and respond to JSON scoring requests. Every step supports both batch and streaming input."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    lit,
    min_by,
    posexplode,
    reverse,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from riskloom.config import FeatureGroups
from riskloom.functions import json_objects
from riskloom.functions.json_objects import build_json_object
from riskloom.functions.metrics import predict_label, verdict
from riskloom.functions.values import (
    collection_literal,
    prevent_filter_pushdown,
    position_in,
    safe_divide,
)
from riskloom.operators.classifier import Classifier
from riskloom.operators.features import clean_application_value
from riskloom.session import materialize, ship_task_code, create_local_df

OK = "ok"
NO_PAYLOAD = "no_payload"
MISSING_FEATURES = "missing_features"
INFERENCE_FAILED = "inference_failed"

# The HTTP code returned for each status, and the error message for rejected requests.
HTTP_STATUS = {OK: 200, NO_PAYLOAD: 400, MISSING_FEATURES: 400, INFERENCE_FAILED: 500}
ERROR_MESSAGES = {
    NO_PAYLOAD: "No JSON payload provided",
    MISSING_FEATURES: "Missing required features",
    INFERENCE_FAILED: "Inference failed",
}
DECIMALS = 4


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id``. Streams use no watermark because duplicates can arrive arbitrarily late."""
    return requests.dropDuplicates(["request_id"])


def validate(requests: DataFrame, features: FeatureGroups) -> DataFrame:
    """Add ``status``, ``missing_features``, ``error``, the ``sent`` tokens and one column per feature.

    Features are read from upper-case, top-level keys of the body. For duplicate keys, the last value is used.
    """
    expected_keys = collection_literal(
        [json_objects.STRING_MARKER + name.upper() for name in features.names],
        "array<string>",
    )
    sent_tokens = transform(
        expected_keys, lambda key: get("tokens", position_in("keys", key))
    )
    parsed_df = _with_json_members(requests).withColumns(
        {"sent": sent_tokens, "absent": array_except(expected_keys, "keys")}
    )
    parsed_df = parsed_df.withColumn(
        "numbers", transform("sent", json_objects.token_number)
    )
    parsed_df = parsed_df.withColumns(
        {
            name: _value(i, features.holds_numbers(name))
            for i, name in enumerate(features.names)
        }
    )

    invalid_features = [
        when(col("sent")[i].isNotNull() & col(name).isNull(), name.upper())
        for i, name in enumerate(features.names)
    ]
    status = (
        when(col("absent").isNull(), NO_PAYLOAD)
        .when(size("absent") > 0, MISSING_FEATURES)
        .when(col("unusable") != "", INFERENCE_FAILED)
        .otherwise(OK)
    )
    validated_df = parsed_df.withColumn(
        "unusable", concat_ws(", ", *invalid_features)
    ).withColumn("status", prevent_filter_pushdown(status))
    error_detail = when(
        col("status") == INFERENCE_FAILED, concat(lit(": cannot read "), "unusable")
    ).otherwise("")
    return validated_df.select(
        *requests.columns,
        "status",
        coalesce(transform("absent", json_objects.token_text), array()).alias(
            "missing_features"
        ),
        concat(
            collection_literal(ERROR_MESSAGES, "map<string,string>")[col("status")],
            error_detail,
        ).alias("error"),
        "sent",
        *features.names,
    )


def with_decisions(
    requests: DataFrame, model: Classifier, threshold: float
) -> DataFrame:
    """Validate and add the unrounded ``probability`` and the ``prediction``, which are null for rejected requests."""
    return model.predict(
        _prepare_model_inputs(requests, model), threshold, where=col("status") == OK
    )


def with_responses(
    requests: DataFrame, model: Classifier, threshold: float
) -> DataFrame:
    """Validate, score and explain each request, and add its ``http_status`` and JSON ``response``."""
    features = model.preprocessing.features
    is_valid = col("status") == OK
    prediction = predict_label(col("probability"), threshold)
    scored_df = model.explain(
        _prepare_model_inputs(requests, model), is_valid
    ).withColumns(
        {
            "prediction": prediction,
            "probability": F.round("probability", DECIMALS),
            "threshold": when(is_valid, threshold),
            "verdict": verdict(prediction),
            "shap_breakdown": transform(
                "attributions", lambda attribution: F.round(attribution, DECIMALS)
            ),
            "sent_json": transform("sent", json_objects.token_json),
            "http_status": collection_literal(HTTP_STATUS, "map<string,int>")[
                col("status")
            ],
        }
    )
    return scored_df.withColumn("response", _response_json(features))


def response_json_line() -> Column:
    """Serialize ``request_id``, ``http_status`` and ``response`` as one JSON line."""
    return build_json_object(
        {name: col(name) for name in ("request_id", "http_status", "response")}
    ).alias("value")


def build_waterfall(responses: DataFrame, features: FeatureGroups) -> DataFrame:
    """Build each scored request's waterfall bars, ranked by descending absolute attribution and scaled to the largest."""
    feature_values = array(
        [col("as_sent")[name].try_cast("double") for name in features.names]
    )
    bars = arrays_zip(
        transform("shap_breakdown", lambda attribution: -F.abs(attribution)),
        collection_literal(
            [name.upper() for name in features.names], "array<string>"
        ).alias("feature"),
        feature_values.alias("feature_value"),
        col("shap_breakdown").alias("attribution"),
    )
    sorted_bars_df = responses.filter(col("status") == OK).withColumn(
        "bars", prevent_filter_pushdown(sort_array(bars))
    )
    waterfall_df = sorted_bars_df.withColumn(
        "longest", F.abs(col("bars")[0]["attribution"])
    )
    return waterfall_df.select(
        "request_id", "verdict", "longest", posexplode("bars").alias("place", "bar")
    ).select(
        "request_id",
        "bar.feature",
        "bar.feature_value",
        "verdict",
        "bar.attribution",
        (col("place") + 1).alias("position"),
        safe_divide(F.abs("bar.attribution"), "longest").alias("share"),
        when(col("bar.attribution") >= 0, "push").otherwise("pull").alias("direction"),
    )


def count_key_usage(requests: DataFrame, features: FeatureGroups) -> DataFrame:
    """For each sent or expected key, count the valid request bodies that include it, set it to null or omit it."""
    feature_types = {name.upper(): group for name, group in features.types.items()}
    # Append an empty sentinel key to each body to count the total. It cannot collide with a marker-prefixed key.
    members_df = _with_json_members(requests).withColumn(
        "is_null", transform("tokens", lambda token: token.isNull())
    )
    entries = arrays_zip(
        array_append("keys", "").alias("key"),
        array_append("is_null", False).alias("is_null"),
    )
    exploded_df = members_df.select(
        "request_id", posexplode(entries).alias("place", "entry")
    )
    last_is_null = min_by("entry.is_null", "place").alias("is_null")
    usage_df = (
        exploded_df.groupBy("request_id", "entry.key")
        .agg(last_is_null)
        .drop("request_id")
    )
    expected_key_rows = [
        (json_objects.STRING_MARKER + key, None) for key in feature_types
    ]
    usage_df = usage_df.union(
        create_local_df(
            requests.sparkSession, expected_key_rows, "key string, is_null boolean"
        )
    )
    count_exprs = count("is_null").alias("sent"), count_if("is_null").alias("sent_null")
    counts_df = materialize(usage_df.groupBy("key").agg(*count_exprs))
    body_count = counts_df.filter("key = ''").select("sent").scalar()
    key = json_objects.token_text(col("key"))
    return counts_df.filter("key != ''").select(
        key.alias("request_key"),
        coalesce(
            collection_literal(feature_types, "map<string,string>")[key], lit("unknown")
        ).alias("feature_type"),
        "sent",
        "sent_null",
        (coalesce(body_count, lit(0)) - col("sent")).alias("absent"),
    )


def _with_json_members(requests: DataFrame) -> DataFrame:
    """Add the body's marker-prefixed ``keys`` and its ``tokens``, reversed so lookups find a duplicate key's last value."""
    ship_task_code(requests.sparkSession)
    parsed_df = requests.withColumn(
        "envelope", prevent_filter_pushdown(json_objects.parse_envelope(col("body")))
    )
    members_df = parsed_df.withColumn(
        "members", reverse(json_objects.members(col("envelope"), col("body")))
    )
    return members_df.withColumns(
        {"keys": col("members.key"), "tokens": col("members.value")}
    )


def _value(index: int, is_number: bool) -> Column:
    token = col("sent")[index]
    return (
        col("numbers")[index]
        if is_number
        else when(~json_objects.is_nested(token), json_objects.token_text(token))
    )


def _prepare_model_inputs(requests: DataFrame, model: Classifier) -> DataFrame:
    """Validate requests and clean their features as in training, keeping the original values in ``as_sent``."""
    names = model.feature_names
    inputs = {
        "as_sent": struct(*names),
        **{name: clean_application_value(name, col(name)) for name in names},
    }
    return validate(requests, model.preprocessing.features).withColumns(inputs)


def _response_json(features: FeatureGroups) -> Column:
    keys = [name.upper() for name in features.names]
    feature_breakdown = {
        key: build_json_object(
            {"value": col("sent_json")[i], "type": lit(json.dumps(group))}
        )
        for i, (key, group) in enumerate(zip(keys, features.types.values()))
    }
    success_fields = {
        **{name: col(name) for name in ("prediction", "probability", "threshold")},
        "feature_breakdown": build_json_object(feature_breakdown),
        "shap_breakdown": build_json_object(
            {key: col("shap_breakdown")[i] for i, key in enumerate(keys)}
        ),
    }
    missing_features_error = struct(
        "error",
        "missing_features",
        collection_literal(keys, "array<string>").alias("expected_features"),
    )
    return (
        when(col("status") == OK, build_json_object(success_fields))
        .when(col("status") == MISSING_FEATURES, to_json(missing_features_error))
        .otherwise(to_json(struct("error")))
    )
