"""Test block-based exact deduplication against direct text comparison."""

import hashlib
import re
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from riskloom.llm import exact_dedup, jobs, jobs_sql
from riskloom.llm.exact_dedup import find_exact_duplicates
from tests.helpers import physical_plan
from tests.llm.texts import ODD_TEXTS, documents, prose, words_of, write_corpus

SIMILAR_TEXTS = ["a" * size for size in range(1, 14)]
SIMILAR_TEXTS += ["ab" * 9, "a b" * 9, "ba" * 9, "abcdwxyz", "wxyzabcd", "éé é", "é éé"]


def brute_force_dedup(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(words_of(text))].append((-len(text or ""), doc_id))
    return sorted(
        (
            doc_id,
            min(group)[1],
            len(group),
            doc_id == min(group)[1],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, group in groups.items()
        for _, doc_id in group
    )


def test_job_handles_edge_cases_and_long_texts(spark, tmp_path):
    text = prose(1, 20_000)
    rows = list(
        enumerate(
            [
                *ODD_TEXTS,
                *SIMILAR_TEXTS,
                text,
                text.replace(" ", "\n "),
                text + "x",
                text[:-1] + "?",
            ],
            -5,
        )
    )
    assert sorted(
        jobs.exact_dedup(spark, write_corpus(tmp_path, rows)).collect()
    ) == brute_force_dedup(rows)


def test_job_matches_reference_sql_without_python_udfs(spark, small_data):
    result_df = jobs.exact_dedup(spark, small_data)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_data}/documents.parquet").create_view(
            "documents"
        )
        assert sorted(result_df.collect()) == sorted(
            connection.sql(jobs_sql.EXACT_DUPLICATES_SQL).fetchall()
        )
    assert not re.search("Python|Arrow|Pandas", physical_plan(result_df))


@pytest.mark.parametrize("every_hash_collides", [False, True])
def test_dedup_is_exact_with_small_and_frequent_blocks(
    spark, monkeypatch, every_hash_collides
):
    monkeypatch.setattr(exact_dedup, "SAMPLE_SHARE", 0.5)
    monkeypatch.setattr(exact_dedup, "MAX_FREQUENT", 3)
    if every_hash_collides:
        monkeypatch.setattr(F, "xxhash64", lambda *columns: lit(-1).cast("bigint"))
    rows = list(enumerate([*ODD_TEXTS, *SIMILAR_TEXTS, *["ab" * 9] * 15]))
    actual = (
        find_exact_duplicates(documents(spark, rows), block_bytes=4)
        .drop("text_key")
        .collect()
    )
    assert sorted(actual) == [row[:4] for row in brute_force_dedup(rows)]


def test_handles_duplicate_rows_shared_ids_and_null_ids(spark):
    rows = [(1, "a b"), (1, "a b"), (2, "ab"), (2, "c"), (None, "a  b")]
    actual = find_exact_duplicates(documents(spark, rows)).drop("text_key").collect()
    assert sorted(actual) == [(1, 1, 2, True), (2, 1, 2, False), (2, 2, 1, True)]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
