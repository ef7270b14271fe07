"""Tests for CSV parsing and ingestion. All input lines, including the malformed ones, are synthetic."""

import csv
import itertools
import math
import re

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from riskloom.config import Config, FeatureGroups
from riskloom.functions.text import split_csv_line, csv_width, parse_field
from riskloom.operators.deliveries import CARD_FILE_SPEC, accepted, read_lines
from riskloom.plans import features, inference, ingestion
from riskloom.session import create_local_df
from riskloom.sources.schemas import STATEMENT_SCHEMA
from riskloom.workspace import Workspace
from tests.helpers import assert_same_rows, physical_plan, rows_of, write_table

CSV_HEADER = ",".join(STATEMENT_SCHEMA).upper()


def test_split_csv_line_matches_stdlib_reader(spark):
    samples = [
        "",
        "a",
        " a ",
        '""',
        '","',
        '""""',
        '"a"",b"',
        '"é,\U0001f600"',
        '"' + 'x"",' * 50_000 + '"',
    ]
    lines = [
        ",".join(fields) for fields in itertools.product(samples[:-1], repeat=3)
    ] + [f"1,{samples[-1]},2"]
    df = create_local_df(spark, [(line,) for line in lines], "line string")
    actual = df.select(split_csv_line(col("line")), csv_width(col("line"))).collect()
    csv.field_size_limit(1 << 20)
    assert actual == [(fields, len(fields)) for fields in csv.reader(lines)]


@pytest.mark.parametrize(
    ("data_type", "pattern", "convert", "limit"),
    [
        (
            "double",
            r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *",
            float,
            math.inf,
        ),
        ("int", r" *[+-]?[0-9]+ *", int, 2**31),
        ("bigint", r" *[+-]?[0-9]+ *", int, 2**63),
    ],
)
def test_parse_field_accepts_only_finite_decimal_numbers(
    spark, data_type, pattern, convert, limit
):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product("1-+.e d", repeat=length)
    ]
    texts += [
        "1e999",
        "1e-999",
        "NaN",
        "inf",
        "0x1p3",
        "1\n",
        "\t1",
        "1_0",
        "١",
        "007",
        "2147483648",
        "9" * 19,
    ]
    df = create_local_df(spark, [(text,) for text in texts], "text string").repartition(
        1
    )
    valid = {
        text
        for text in texts
        if re.fullmatch(pattern, text) and abs(convert(text)) < limit
    }
    expected = {text: convert(text) if text in valid else None for text in texts}
    assert (
        dict(df.select("text", parse_field(col("text"), data_type)).collect())
        == expected
    )


def test_rejected_records_are_quarantined_idempotently_with_reason_and_raw_text(
    spark, tmp_path
):
    extra_fields = "1," * 10
    missing_column = CSV_HEADER.replace("SK_DPD", "sk_dpd") + "\n1"
    contents = [f"{CSV_HEADER}\r\n\r\n{extra_fields}\r\n7,8", missing_column, None]
    files = [
        {"file_id": i, "dataset": "card", "content": content}
        for i, content in enumerate(contents)
    ]
    config = Config(write_table(tmp_path, "csv_files", files), str(tmp_path / "out"))
    for _ in range(2):
        assert [
            row[:5] for row in ingestion.ingest_card_csv(spark, config).collect()
        ] == [(0, 4, 7, 8, None)]
    assert sorted(
        map(
            tuple,
            Workspace(spark, config, "ingest_card_csv")
            .snapshot("quarantine")
            .read()
            .collect(),
        )
    ) == [
        (0, 3, "more fields than the header", extra_fields),
        (1, None, "required columns absent: SK_DPD", missing_column),
        (2, None, "empty file", None),
    ]


def test_audit_plan_has_no_shuffle_or_python_udf(spark, small_data):
    assert not re.search(
        "Exchange|Python", physical_plan(ingestion.audit_csv_files(spark, small_data))
    )


def test_lines_are_parsed_after_repartitioning(spark, small_data):
    lines_df = read_lines(
        Workspace(spark, small_data).table("csv_files"), CARD_FILE_SPEC
    )
    plan = physical_plan(accepted(lines_df).where("sk_id_curr > 0"))
    post_shuffle, pre_shuffle = plan.split("Exchange")
    assert "RLIKE" in post_shuffle and "RLIKE" not in pre_shuffle


@pytest.mark.parametrize(
    ("job", "kinds"),
    [(ingestion.ingest_card_csv, 1), (inference.batch_inference_from_csv, 2)],
)
def test_each_file_type_is_parsed_once(spark, small_data, monkeypatch, job, kinds):
    df_class, plans = type(spark.range(0)), []
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: plans.append(physical_plan(df)) or get_writer(df)),
    )
    job(spark, small_data)
    assert sum("content#" in plan for plan in plans) == kinds < len(plans)


def test_reads_csv_source_tables_with_extra_columns(spark, small_data, tmp_path):
    for name in ("applications", "card_balances"):
        pdf = pd.read_parquet(f"{small_data}/{name}.parquet", dtype_backend="pyarrow")
        pdf = pdf.assign(days_birth=-9000, note="x")
        pdf = pdf.drop(columns="loaded_at", errors="ignore").rename(columns=str.upper)
        pdf[pdf.columns[::-1]].to_csv(
            tmp_path / f"{name}.csv", index=False, na_rep="NA"
        )
    tables = {
        name: str(tmp_path / f"{name}.csv")
        for name in ("applications", "card_balances")
    }
    actual_df = features.build_features(
        spark, Config("", tables=tables, features=FeatureGroups(["DAYS_BIRTH"]))
    )

    # Empty strings in CSV are read as null.
    expected_df = (
        features.build_features(spark, small_data)
        .replace("", "Unknown", "occupation_type")
        .replace("", None)
    )
    assert_same_rows(
        rows_of(actual_df), rows_of(expected_df.withColumn("days_birth", lit(-9000.0)))
    )
