"""Tests for feature logic on hand-written rows, physical plans and incremental card feature upserts."""

import logging
import math
import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from riskloom.config import Config
from riskloom.functions.values import bucket
from riskloom.operators.features import FAMILY_SIZE_BUCKETS
from riskloom.plans import features, features_sql, inference
from riskloom.session import create_local_df
from riskloom.sources.schemas import MODEL_INPUTS
from riskloom.sources.tables import MissingColumnsError
from riskloom.workspace import Workspace
from tests.helpers import (
    assert_same_rows,
    physical_plan,
    read_rows,
    rows_of,
    run_sql,
    write_table,
)


def test_bucket_lower_bounds_are_inclusive(spark):
    values = [None, -1.0, 0.0, 0.5, 1.0, 3.9, 4.0, 20.0, math.inf, math.nan]
    df = create_local_df(spark, [(value,) for value in values], "value double")
    labels = [
        label
        for (label,) in df.select(bucket(col("value"), FAMILY_SIZE_BUCKETS)).collect()
    ]
    assert labels == [
        "Unknown",
        "Unknown",
        "0",
        "0",
        "1",
        "3",
        "4 or more",
        "4 or more",
        "Unknown",
        "Unknown",
    ]


def test_card_features_from_hand_written_statements(spark, tmp_path):
    write_table(
        tmp_path,
        "applications",
        [{"sk_id_curr": 1, "target": 0}, {"sk_id_curr": 2, "target": 1}],
    )
    statements = [
        {
            "months_balance": -9,
            "sk_dpd": 3,
            "amt_balance": 10,
            "amt_credit_limit_actual": 0,
        },
        {
            "months_balance": -3,
            "sk_dpd": 0,
            "amt_credit_limit_actual": 40,
            "cnt_instalment_mature_cum": -1,
        },
        {
            "months_balance": -1,
            "sk_dpd": math.nan,
            "amt_inst_min_regularity": 5,
            "amt_payment_total_current": 5,
        },
    ]
    write_table(
        tmp_path, "card_balances", [row | {"sk_id_curr": 1} for row in statements]
    )
    cardholder, non_cardholder = (
        features.build_features(spark, str(tmp_path)).orderBy("sk_id_curr").collect()
    )
    assert cardholder[-10:] == (0.25, None, 9, 1.0, 1, 0, 0, 1, 0, 1.0)
    assert non_cardholder[-10:] == (None,) * 10


def test_error_lists_missing_columns(spark, small_data, tmp_path):
    table = pq.read_table(f"{small_data}/card_balances.parquet").drop_columns(
        ["months_balance", "sk_dpd"]
    )
    pq.write_table(table, tmp_path / "cards.parquet")
    config = Config(
        small_data, tables={"card_balances": str(tmp_path / "cards.parquet")}
    )
    for job in (
        features.build_features,
        features.card_months_on_book,
        inference.batch_inference,
    ):
        with pytest.raises(MissingColumnsError, match="months_balance, sk_dpd"):
            job(spark, config)


def test_rerun_overwrites_feature_table_and_logs_shapes(
    spark, small_data, tmp_path, caplog
):
    config = Config(small_data, str(tmp_path))
    with caplog.at_level(logging.INFO, "riskloom"):
        for _ in range(2):
            features.build_features(spark, config)
    assert (
        Workspace(spark, config, "build_features").snapshot("features").read().count()
        == 300
    )
    assert {
        "applications: 300 rows, 33 columns",
        "features: 300 rows, 51 columns",
    } < set(caplog.messages)


def test_feature_build_scans_statements_once_and_prunes_columns(spark, small_data):
    features_df = Workspace(spark, small_data).labelled_features()
    assert (
        physical_plan(features_df).count("FileScan") == 2
        and physical_plan(features_df).count("partial_sum") > 0
    )
    assert physical_plan(features_df.select(*MODEL_INPUTS)).count("FileScan") == 1
    (read_schema,) = re.findall(
        r"ReadSchema: (.*)", physical_plan(features.card_dpd_flags(spark, small_data))
    )
    assert read_schema == "struct<sk_id_curr:bigint,months_balance:int,sk_dpd:double>"


def test_upsert_is_idempotent_and_writes_only_affected_cardholders(
    spark, odd_data, tmp_path
):
    statements = read_rows(odd_data, "card_balances") + [
        {"sk_id_curr": None, "loaded_at": datetime(2026, 1, 20)}
    ]
    config = Config(
        write_table(tmp_path, "card_balances", statements, part=0),
        str(tmp_path / "out"),
    )
    initial_rows = rows_of(features.upsert_card_features(spark, config))
    assert_same_rows(
        rows_of(features.upsert_card_features(spark, config)), initial_rows
    )

    february_statement = statements[0] | {
        "amt_balance": 3.0,
        "loaded_at": datetime(2026, 2, 1),
    }
    new_rows = [february_statement | {"sk_id_curr": key} for key in (1, 999)]
    write_table(tmp_path, "card_balances", new_rows, part=1)
    expected = run_sql(tmp_path, features_sql.UPSERT_CARD_FEATURES).to_pylist()
    actions = {1: "updated", 999: "inserted"}
    expected = [
        row | {"merge_action": actions.get(row["sk_id_curr"], "kept")}
        for row in expected
    ]
    assert_same_rows(rows_of(features.upsert_card_features(spark, config)), expected)
    table = Workspace(spark, config, "upsert_card_features").keyed_table(
        "card_features", ["sk_id_curr"]
    )
    assert spark.read.parquet(table.latest().path).count() == 2


def test_upsert_processes_late_arriving_file_regardless_of_load_time(
    spark, odd_data, tmp_path
):
    statements = read_rows(odd_data, "card_balances")
    config = Config(
        write_table(tmp_path, "card_balances", statements, part=0),
        str(tmp_path / "out"),
    )
    features.upsert_card_features(spark, config)
    load_times = {
        1: max(row["loaded_at"] for row in statements),
        998: datetime(2026, 1, 1),
        999: datetime(2020, 1, 1),
    }
    late_rows = [
        statements[0] | {"sk_id_curr": key, "loaded_at": loaded_at}
        for key, loaded_at in load_times.items()
    ]
    write_table(tmp_path, "card_balances", late_rows, part=1)

    actions = {1: "updated", 998: "inserted", 999: "inserted"}
    rebuilt = run_sql(tmp_path, features_sql.UPSERT_CARD_FEATURES).to_pylist()
    expected = [
        row | {"merge_action": actions.get(row["sk_id_curr"], "kept")}
        for row in rebuilt
    ]
    for _ in range(2):
        assert_same_rows(
            rows_of(features.upsert_card_features(spark, config)), expected
        )
