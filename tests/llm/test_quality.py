"""Tests for the quality classifier: word vectors against a naive reference, and scores on held-out labels."""

import zlib

import numpy as np
import pytest
import xxhash

from riskloom.llm import quality
from riskloom.llm.jobs import quality_scores
from riskloom.llm.learning import fit_temperature, sigmoid
from riskloom.llm.quality import fit_quality_model, fit_word_vectors
from riskloom.session import create_local_df
from tests.helpers import read_rows
from tests.llm.texts import ODD_TEXTS, documents, prose, write_corpus


def held_out(doc_id: int) -> bool:
    return zlib.crc32(b"%d" % doc_id) % 3 == 1


def test_word_vector_sums_neighbour_index_vectors(spark):
    texts = [prose(seed, seed) for seed in range(12)]
    sums = np.zeros((quality.EMBEDDING_DIM, 1 << quality.SLOT_BITS))
    counts = np.zeros(1 << quality.SLOT_BITS)
    for text in texts:
        hashes = [
            xxhash.xxh3_64_intdigest(f"{word} ".encode()) for word in text.split()
        ]
        for position, slot in enumerate(
            word_hash >> 64 - quality.SLOT_BITS for word_hash in hashes
        ):
            counts[slot] += 1
            for neighbour in (
                hashes[max(position - 2, 0) : position]
                + hashes[position + 1 : position + 3]
            ):
                for byte in neighbour.to_bytes(8, "little")[: quality.INDEX_ENTRIES]:
                    sums[byte // 2 % quality.EMBEDDING_DIM, slot] += (
                        1 if byte % 2 else -1
                    )
    sums -= np.outer(sums.sum(axis=1), counts / counts.sum())
    expected = sums / np.maximum(np.linalg.norm(sums, axis=0), 1e-9)
    np.testing.assert_allclose(
        fit_word_vectors(documents(spark, enumerate([*texts, None]))),
        expected,
        atol=1e-6,
    )


def test_predicts_held_out_labels_without_leakage(spark, medium_data, tmp_path):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(medium_data, "labels")}
    predictions = sorted(quality_scores(spark, medium_data).collect())
    assert all(
        (is_held_out, predicted) == (held_out(doc_id), score >= 0.5)
        for doc_id, is_held_out, score, predicted in predictions
    )
    for label in (0, 1):
        scores = np.array(
            [
                row["score"]
                for row in predictions
                if row["held_out"] and labels.get(row["doc_id"]) == label
            ]
        )
        assert (
            np.mean(abs(scores - label) < 0.5) > 0.9
            and np.mean((scores - label) ** 2) < 0.06
        )

    flipped_labels = [
        (doc_id, label ^ held_out(doc_id)) for doc_id, label in labels.items()
    ]
    text_only_rows = [
        (row["doc_id"], row["text"]) for row in read_rows(medium_data, "documents")
    ]
    assert (
        sorted(
            quality_scores(
                spark, write_corpus(tmp_path, text_only_rows, flipped_labels)
            ).collect()
        )
        == predictions
    )


def test_scores_edge_case_rows_and_ignores_invalid_labels(spark):
    junk_texts = [" !! ".join(prose(seed, 40).upper().split()) for seed in range(30)]
    rows = list(
        enumerate(
            [
                *junk_texts,
                *(prose(seed, 60) for seed in range(30)),
                *ODD_TEXTS,
                prose(1, 200_000),
            ]
        )
    )
    docs_df = documents(spark, [*rows, rows[0], (None, junk_texts[0])])
    labels = [(doc_id, int(doc_id >= 30)) for doc_id in range(0, 60, 2)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
        (60, 0),
    ]
    model = fit_quality_model(
        docs_df, create_local_df(spark, labels, "doc_id bigint, label int"), max_rows=25
    )
    scores = docs_df.select("doc_id", model.score(spark)).collect()
    assert len(scores) == len(rows) + 2 and all(0 <= score <= 1 for _, score in scores)
    assert all(
        (score > 0.5) == ((doc_id or 0) >= 30)
        for doc_id, score in scores
        if (doc_id or 0) < 60
    )


@pytest.mark.parametrize(
    ("size", "labels", "expected"),
    [(0, [], 0.5), (3, [], 0.5), (3, [(0, 1), (1, 1)], 0.75)],
)
def test_scores_are_constant_when_a_class_is_missing(spark, size, labels, expected):
    docs_df = documents(spark, [(seed, prose(seed, 9)) for seed in range(size)])
    model = fit_quality_model(
        docs_df, create_local_df(spark, labels, "doc_id bigint, label int")
    )
    scores = [score for (score,) in docs_df.select(model.score(spark)).collect()]
    assert (
        len(scores) == size
        and len(set(scores)) <= 1
        and all(score >= expected for score in scores)
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    log_odds = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < sigmoid(log_odds)).astype(int)
    assert fit_temperature(
        np.column_stack([0 * log_odds, 3 * log_odds]), labels
    ) == pytest.approx(3, rel=0.07)
