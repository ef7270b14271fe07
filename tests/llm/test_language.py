"""Tests for language identification on held-out documents."""

import zlib

import numpy as np
import pytest

from riskloom.llm.jobs import language_id
from riskloom.llm.language import fit_language_model
from tests.helpers import physical_plan, read_rows
from tests.llm.texts import ODD_TEXTS, documents, prose

# Synthetic languages. They share some syllables, so short texts can be ambiguous.
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ne"),
    "bb": ("ka", "lo", "zu", "ße"),
    "cc": ("ka", "да", "не", "ми"),
}


@pytest.fixture(scope="module")
def training(spark):
    languages = ["aa"] * 300 + ["bb"] * 40 + ["cc"] * 20
    rows = [
        (seed, prose(seed, 80, SYLLABLES[lang]), lang)
        for seed, lang in enumerate(languages)
    ]
    invalid_rows = [
        (900, "ka", None),
        (901, None, "dd"),
        (902, "12", "dd"),
        (None, "x", "dd"),
    ]
    return documents(spark, rows + rows[:9] + invalid_rows)


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(
        training, max_rows=60, passages=20_000, min_precision=0.995
    )


def test_predicts_language_of_held_out_documents(spark, medium_data):
    languages = {
        row["doc_id"]: row["lang"] for row in read_rows(medium_data, "documents")
    }
    predictions = language_id(spark, medium_data).collect()
    assert sorted(row[:2] for row in predictions) == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in sorted(languages)
    ]
    assert (
        np.mean(
            [
                row["lang_pred"] == languages[row["doc_id"]]
                for row in predictions
                if row["held_out"]
            ]
        )
        > 0.98
    )


def test_scores_are_calibrated_and_low_confidence_predictions_are_rejected(
    spark, model
):
    rows = [
        (0, prose(seed, 1 + seed % 4, SYLLABLES[lang]), lang)
        for seed in range(1000, 1300)
        for lang in SYLLABLES
    ]
    predictions = model.predict(documents(spark, rows)).toPandas()
    is_correct = predictions["lang_pred"] == predictions["lang"]
    assert model.languages == tuple(SYLLABLES) and predictions[
        "score"
    ].mean() == pytest.approx(is_correct.mean(), abs=0.04)
    assert (
        is_correct[predictions["accepted"]].mean()
        > 0.97
        > 0.8
        > is_correct[~predictions["accepted"]].mean()
    )


def test_handles_edge_case_texts_and_unknown_scripts(spark, model):
    texts = [
        *ODD_TEXTS,
        "日本語 の 文章 です",
        prose(1, 200_000, SYLLABLES["bb"]).upper(),
    ]
    predictions_df = model.predict(documents(spark, enumerate(texts)))
    *edge_case_rows, unknown_script_row, long_text_row = (
        predictions_df.orderBy("doc_id")
        .select("lang_pred", "score", "accepted")
        .collect()
    )
    for text, row in zip(ODD_TEXTS, edge_case_rows):
        assert (
            row[0] in SYLLABLES
            if any(map(str.isalpha, text or ""))
            else row == ("und", 0.0, False)
        )
    assert not unknown_script_row["accepted"] and (
        long_text_row["lang_pred"],
        long_text_row["accepted"],
    ) == ("bb", True)
    assert physical_plan(predictions_df).count("likeliest(") == 1


def test_prediction_ignores_punctuation_and_digits(spark, model):
    text = prose(1, 3, SYLLABLES["bb"])
    rows = [(1, text), (2, f"42 {text}!! $$$".replace(" ", ", | "))]
    clean_score, noisy_score = (
        score
        for (score,) in model.predict(documents(spark, rows)).select("score").collect()
    )
    assert clean_score == pytest.approx(noisy_score)


def test_model_is_independent_of_partitioning(training, model):
    refit_model = fit_language_model(
        training.repartition(5), max_rows=60, passages=20_000, min_precision=0.995
    )
    assert (
        np.array_equal(refit_model.embeddings, model.embeddings)
        and refit_model.min_score == model.min_score
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([(1, "word", "xx")], ("xx", 1.0))]
)
def test_handles_empty_or_single_row_training_set(spark, rows, expected):
    model = fit_language_model(documents(spark, rows), passages=100)
    assert model.predict(documents(spark, [(None, "text")])).select(
        "lang_pred", "score"
    ).collect() == [expected]
    assert model.predict(documents(spark, [])).collect() == []
