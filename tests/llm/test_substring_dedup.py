"""Tests for substring deduplication against a brute-force reference that tracks every window."""

import random

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import jobs, jobs_sql
from riskloom.llm.recompression import find_window_anchors
from riskloom.llm.substring_dedup import remove_duplicate_substrings
from riskloom.llm.words import mix64
from tests.llm.texts import ODD_TEXTS, documents, prose, words_of


def brute_force_dedup(rows, window: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        words, removed = words_of(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        starts = sorted(position for position in removed if position - 1 not in removed)
        stops = sorted(
            position + 1 for position in removed if position + 1 not in removed
        )
        deduped_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        results.append(
            (doc_id, deduped_text, len(words), len(removed), list(zip(starts, stops)))
        )
    return results


def overlapping_rows() -> list[tuple]:
    """Generate rows with overlapping excerpts, a passage shared by a third of them, periodic runs and a two-word vocabulary."""
    rng = random.Random(0)
    source_words = prose(0, 400).split()
    shared_passage = prose(1, 30)
    texts = [
        *ODD_TEXTS,
        "z " * 19,
        "z " * 20,
        "z " * 21,
        "y z " * 40,
        "p q q r " * 30,
        prose(2, 150_000),
    ]
    texts.append(texts[-1][1000:])
    for i in range(150):
        start = rng.randrange(400)
        excerpt = " ".join(
            source_words[start : start + rng.choice([18, 19, 20, 21, 60])]
        )
        texts.append(
            "\n".join(
                [
                    prose(i + 10, rng.randrange(25)),
                    excerpt,
                    shared_passage * (i % 3 == 0),
                ]
            )
        )
    texts += [" ".join(rng.choices("ab", [3, 1], k=300)) for _ in range(10)] + texts[
        -5:
    ]
    return list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(st.integers(0, 2**32), st.integers(1, 6), st.integers(1, 24), st.integers(1, 6))
def test_identical_windows_have_distinct_anchors_with_equal_keys(
    seed, vocab_size, window, rounds
):
    rng = np.random.default_rng(seed)
    phrases = [rng.integers(vocab_size, size=rng.integers(1, 30)) for _ in range(6)]
    words = np.concatenate([phrases[i] for i in rng.integers(6, size=30)])
    anchor_indices, keys = find_window_anchors(
        mix64(words.astype(np.uint64) + np.uint64(seed)), window, rounds
    )
    anchors_by_window = {}
    for start in range(len(words) - window + 1):
        anchors_by_window.setdefault(
            words[start : start + window].tobytes(), []
        ).append(anchor_indices[start])
    for anchors in anchors_by_window.values():
        assert len(set(keys[anchors])) == 1 and len(set(anchors)) == len(anchors)


def test_window_anchors_are_sparse():
    anchor_indices, _ = find_window_anchors(
        mix64(np.arange(50_000, dtype=np.uint64)), 20, 4
    )
    assert np.count_nonzero(np.diff(anchor_indices)) < 0.2 * 50_000


@pytest.mark.parametrize(
    ("window", "rounds", "rows_per_batch"),
    [(20, 4, 10_000), (20, 2, 1), (1, 4, 7), (50, 8, 7)],
)
def test_deduplication_matches_brute_force(spark, window, rounds, rows_per_batch):
    session = spark.newSession()
    rows = overlapping_rows()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
    assert sorted(
        remove_duplicate_substrings(documents(session, rows), window, rounds).collect()
    ) == brute_force_dedup(rows, window)


def test_job_matches_reference_sql(spark, small_data):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_data}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(jobs_sql.REPEATED_PASSAGES_SQL).fetchall()
    assert sorted(jobs.substring_dedup(spark, small_data).collect()) == sorted(expected)


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark):
    text_a, text_b = prose(1, 30), prose(2, 30)
    rows = [
        (None, text_a),
        (1, text_a),
        (1, text_a),
        (2, text_a),
        (2, text_a),
        (2, text_b),
    ]
    actual = (
        remove_duplicate_substrings(documents(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(actual) == [(1, text_a), (1, text_a), (2, ""), (2, ""), (2, text_b)]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_null_or_empty_texts(spark, rows):
    assert sorted(
        remove_duplicate_substrings(documents(spark, rows)).collect()
    ) == brute_force_dedup(rows, 20)
